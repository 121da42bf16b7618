"""Detect benchmark contamination in documents by approximate word-level matching.

An item that may differ by k edits is split into k + 1 segments. By the pigeonhole principle, every match contains at
least one segment unchanged. Segments are looked up by rolling hash, and only the window around a hit is verified with
Myers' bit-parallel edit distance. There are no false negatives or false positives. The corpus is scanned without a
shuffle.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ridetally.llm.arrays import HashLookup, map_portions, concat_ranges
from ridetally.llm.edit_distance import find_best_match
from ridetally.llm.stages import StagedWorkspace, broadcast
from ridetally.llm.words import SpanHashes, Words, normalised_words

BLOCK_BYTES = 16 << 20
_LEAKS_SCHEMA = (
    "array<struct<item_id: long, edits: long, item_words: long, end_word: long>>"
)
_LEAK_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_id", "edits", "item_words", "end_word")]
)


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (``item_id``, ``text``) found in each document's ``text``.

    An item of m words matches if at most floor(``error_rate`` * m) word edits turn it into a contiguous span of the
    document's words, ignoring case and punctuation. Each leak has the ``item_id``, the minimum number of ``edits``, the
    ``item_words`` count and the exclusive ``end_word`` of the first best match. The list is sorted.

    The benchmark is broadcast in blocks of at most ``block_bytes`` of text, and the corpus is scanned once per block.
    Each row is searched independently and in full, so duplicate rows and null ids are preserved. Null or empty text has
    no leaks, an item without words matches nothing, duplicate items count once, and an existing ``leaks`` column is
    replaced.
    """
    if not 0 <= error_rate < 1:
        raise ValueError(f"error_rate must be in [0, 1), not {error_rate}")
    marked = docs.withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))
    checkpoints = []
    workspace = (
        StagedWorkspace()
    )  # Left open because the result reads the last stored table.
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if (
            block_index
        ):  # Materialise the previous block's scan so that a task never holds two blocks.
            marked = workspace.store(marked)
            workspace.release(*checkpoints)
            checkpoints = [marked]
        block_leaks = _build_leaks_column(docs, _PieceIndex(items, error_rate))
        marked = marked.withColumn(
            "leaks", F.sort_array(F.concat("leaks", block_leaks))
        )
    return marked


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Drop the rows in which :func:`mark_leaks` finds a benchmark item, leaving the rest unchanged."""
    marked = mark_leaks(
        docs.select("text", F.struct("*").alias("row")), benchmark, error_rate
    )
    return marked.filter(F.size("leaks") == 0).select("row.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    items = (
        benchmark.filter(F.col("text").isNotNull())
        .select(F.col("item_id").cast("long"), "text")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block, buffered_bytes = [], 0
    for item in items.repartition(total_bytes // block_bytes + 1).toLocalIterator():
        item_bytes = len(item.text.encode())
        if block and buffered_bytes + item_bytes > block_bytes:
            yield block
            block, buffered_bytes = [], 0
        block.append(item)
        buffered_bytes += item_bytes
    if block:
        yield block


def _build_leaks_column(docs: DataFrame, index: "_PieceIndex") -> Column:
    load_index = broadcast(docs.sparkSession, index)

    @F.arrow_udf(_LEAKS_SCHEMA)
    def find_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = load_index().search
        for texts in batches:
            yield map_portions(search, texts)

    return find_leaks("text")


class _PieceIndex:
    """An index of the segments in one block of benchmark items, keyed by word count and hash."""

    def __init__(self, items: list[Row], error_rate: float) -> None:
        words = normalised_words(pa.array([item.text for item in items]))
        self._ids = [item.item_id for item in items]
        self._hashes = words.hashes
        self._bounds = words.bounds
        self._sizes = words.counts()
        self._budgets = np.floor(error_rate * self._sizes + 1e-9).astype(np.int64)

        segment_counts = np.minimum(self._budgets + 1, self._sizes)
        item_idx = np.repeat(np.arange(len(items)), segment_counts)
        segment_idx = concat_ranges(np.zeros_like(segment_counts), segment_counts)
        offsets = segment_idx * self._sizes[item_idx] // segment_counts[item_idx]
        lengths = (segment_idx + 1) * self._sizes[item_idx] // segment_counts[
            item_idx
        ] - offsets
        hashes = SpanHashes(words).of(words.bounds[item_idx] + offsets, lengths)
        self._pieces = {
            int(length): (
                HashLookup(hashes[lengths == length]),
                item_idx[lengths == length],
                offsets[lengths == length],
            )
            for length in np.unique(lengths)
        }

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks found in each text."""
        words = normalised_words(texts)
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), windows in groupby(
            self._stretches(words), key=lambda window: window[:2]
        ):
            pattern = self._hashes[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            matches = [
                (find_best_match(pattern, words.hashes[start:stop].tolist()), start)
                for *_, start, stop in windows
            ]
            edits, end = min((edits, start + end) for (edits, end), start in matches)
            if edits <= self._budgets[item_idx]:
                leaks[text_idx].append(
                    (
                        self._ids[item_idx],
                        edits,
                        len(pattern),
                        end - words.bounds[text_idx],
                    )
                )
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    def _stretches(self, words: Words) -> list[list[int]]:
        """Return sorted ``[text_idx, item_idx, start, stop]`` windows around segment hits, with overlaps merged."""
        span_hashes, hits = SpanHashes(words), set()
        for length, (lookup, item_indices, offsets) in self._pieces.items():
            positions, segment_idx = lookup.matches(span_hashes.of_all(length))
            text_idx = words.text_of(positions)
            item_idx = item_indices[segment_idx]
            aligned_start = positions - offsets[segment_idx]
            start = np.maximum(
                aligned_start - self._budgets[item_idx], words.bounds[text_idx]
            )
            stop = np.minimum(
                aligned_start + self._sizes[item_idx] + self._budgets[item_idx],
                words.bounds[text_idx + 1],
            )
            hits.update(
                zip(text_idx.tolist(), item_idx.tolist(), start.tolist(), stop.tolist())
            )
        merged: list[list[int]] = []
        for text_idx, item_idx, start, stop in sorted(hits):
            if (
                merged
                and merged[-1][:2] == [text_idx, item_idx]
                and start <= merged[-1][3]
            ):
                merged[-1][3] = max(merged[-1][3], stop)
            else:
                merged.append([text_idx, item_idx, start, stop])
        return merged
