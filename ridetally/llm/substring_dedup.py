"""Remove long repeated spans of words by compacting a de Bruijn graph of the corpus.

1. Edges are word k-mers about half a window long. The graph is sparse: each window contributes only its minimizer, the
   k-mer with the smallest hash. Identical windows share a minimizer, so this saves 90% of rows and misses no repeats.
2. Edges that occur once are dropped. A self-join finds edges that are always followed by the same successor and are
   its only predecessor, and each chain of such links is compacted into one nonbranching path.
3. Paths are joined back to their source positions and verified against the texts. A path at least a window long is
   compared as a single span. A walk through a branch is not necessarily repeated just because its edges are, so
   windows that extend past either end of a path are compared individually.

Spans are compared by two 64-bit hashes, of the path and of the words. No step is iterative, regardless of path length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetally.llm.arrays import (
    to_list_array,
    map_portions,
    concat_ranges,
    run_bounds,
    rebatch_by_text_bytes,
)
from ridetally.llm.corpus import deduplicate_by_key
from ridetally.llm.hot_keys import store_summary
from ridetally.llm.stages import StagedWorkspace
from ridetally.llm.words import SpanHashes, Words, split_words

_EDGE_SCHEMA = "doc_id long, start int, kmer long, next_kmer long, step int"
_CANDIDATE_SPAN_SCHEMA = "doc_id long, start int, words int, path long, digest long"
_SPAN_REMOVAL_SCHEMA = "struct<text: string, n_words: long, n_removed: long, removed_spans: array<struct<start: long, words: long>>>"


def remove_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every word in a span of ``window`` words that also occurs at another position.

    All occurrences are removed, within and across documents, and repeats are detected on the original input. Words
    are split on ASCII whitespace and compared exactly. Whitespace after a removed span is dropped; the rest is kept.
    Adds or replaces ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (0-based ``start``, ``words``).

    Null text stays null and has no words, texts shorter than a window are unchanged, and long texts are not truncated.
    Rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    docs = deduplicate_by_key(docs)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with StagedWorkspace() as workspace:
        edges = workspace.store(
            texts.mapInArrow(partial(_extract_edges, window), _EDGE_SCHEMA)
        )
        paths = store_summary(
            workspace,
            _compact_graph(
                workspace.store(_find_repeated_edges(edges)), _kmer_length(window)
            ),
            "kmer",
        )
        occurrences = paths.join(
            edges.select("kmer", "doc_id", "start")
        ).withColumnRenamed("kmer", "path")
        occurrences = workspace.store(_group_spans_by_document(occurrences, "path"))
        workspace.release(edges)

        candidates = workspace.store(
            texts.join(occurrences, "doc_id").mapInArrow(
                partial(_extract_candidate_spans, window), _CANDIDATE_SPAN_SCHEMA
            )
        )
        duplicates = (
            candidates.groupBy("digest", "path")
            .agg(F.count("*").alias("rows"))
            .filter("rows > 1")
        )
        confirmed = store_summary(
            workspace, duplicates.withColumnRenamed("path", "repeated_on"), "digest"
        ).join(candidates)
        repeated_spans = workspace.keep(
            _group_spans_by_document(confirmed.filter("path = repeated_on"))
        )

    @F.arrow_udf(_SPAN_REMOVAL_SCHEMA)
    def remove_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
        return map_portions(_remove_spans, text, spans)

    column_names = [
        name
        for name in docs.columns
        if name.lower() not in ("n_words", "n_removed", "removed_spans")
    ]
    packed = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    deduplicated = packed.join(repeated_spans, "doc_id", "left").select(
        "row", remove_spans("text", "spans").alias("cut")
    )
    output_cols = [
        F.col("cut" if name == "text" else "row")[name].alias(name)
        for name in column_names
    ]
    return deduplicated.select(
        *output_cols, "cut.n_words", "cut.n_removed", "cut.removed_spans"
    )


def _kmer_length(window: int) -> int:
    """Return a k-mer length that leaves no gap between the minimizers of adjacent windows."""
    return window // 2 + 1


def _find_repeated_edges(edges: DataFrame) -> DataFrame:
    """Return each repeated k-mer with its count (``rows``), first position and ``successor`` if that never varies."""
    summary = edges.groupBy("kmer").agg(
        F.count("*").alias("rows"),
        F.min(F.struct("doc_id", "start")).alias("first"),
        F.expr(
            "CASE WHEN min(next_kmer) = max(next_kmer) AND min(step) = max(step) AND min(step) > 0 "
            "THEN min(next_kmer) END AS successor"
        ),
    )
    return summary.filter("rows > 1").select("kmer", "rows", "successor", "first.*")


def _compact_graph(graph: DataFrame, kmer_length: int) -> DataFrame:
    """Return each nonbranching path's first ``kmer``, length in ``words`` and occurrence count (``rows``).

    If an edge always leads to one that is no more frequent, it is that edge's only predecessor. All edges of a path
    therefore occur together, so their first occurrences are adjacent in one document and can be ordered by position.
    """
    continuations = graph.filter("successor IS NOT NULL").selectExpr(
        "successor AS kmer", "rows", "true AS continues"
    )
    first_kmer = F.last(
        F.when(F.col("continues").isNull(), F.col("kmer")), ignorenulls=True
    )
    path_edges = graph.join(continuations, ["kmer", "rows"], "left").withColumn(
        "kmer", first_kmer.over(Window.partitionBy("doc_id").orderBy("start"))
    )
    length = F.max("start") - F.min("start") + kmer_length
    return (
        path_edges.groupBy("doc_id", "kmer", "rows")
        .agg(length.alias("words"))
        .drop("doc_id")
    )


def _group_spans_by_document(spans: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect spans into one list per document. With at most one span per word, text length bounds the list size."""
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "words", *extra_cols)).alias("spans")
    )


@dataclass(frozen=True)
class _Minimizers:
    """Window minimizers: the k-mer at word ``places[i]`` is selected by windows ``first[i]`` through ``last[i]``."""

    places: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _compute_minimizers(words: Words, spans: SpanHashes, window: int) -> _Minimizers:
    kmers = spans.of_all(_kmer_length(window))
    rolling_min = kmers >> 32 << 32 | np.arange(len(kmers), dtype=np.uint64)
    width = 1
    while step := min(width, window - _kmer_length(window) + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    windows = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts() - window + 1, 0)
    )
    positions = (rolling_min[windows] & 0xFFFFFFFF).view(np.int64)
    runs = run_bounds(positions)
    return _Minimizers(positions[runs[:-1]], windows[runs[:-1]], windows[runs[1:] - 1])


def _extract_edges(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each edge occurrence with the next edge in its text and the distance to it (``step``, 0 for the last)."""
    for batch in rebatch_by_text_bytes(batches):
        words = split_words(batch["text"])
        span_hashes = SpanHashes(words)
        positions = _compute_minimizers(words, span_hashes, window).places
        text_idx = words.text_of(positions)
        kmers = span_hashes.of(positions, _kmer_length(window)).view(np.int64)
        columns = {
            "doc_id": batch["doc_id"].take(text_idx),
            "start": (positions - words.bounds[text_idx]).astype(np.int32),
            "kmer": kmers,
            "next_kmer": np.roll(kmers, -1),
            "step": np.where(
                np.diff(text_idx, append=-1) == 0, np.diff(positions, append=0), 0
            ).astype(np.int32),
        }
        yield pa.record_batch(columns)


def _flatten_spans(spans: pa.ListArray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's start and exclusive end as word offsets within the batch."""
    flat = spans.flatten()
    starts = (
        np.repeat(words.bounds[:-1], spans.value_lengths().fill_null(0))
        + flat.field("start").to_numpy()
    )
    return starts, starts + flat.field("words").to_numpy()


def _extract_candidate_spans(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate spans for each path occurrence. Each window whose minimizer is on the path is in exactly one."""
    for batch in rebatch_by_text_bytes(batches):
        words = split_words(batch["text"])
        span_hashes = SpanHashes(words)
        minimizers = _compute_minimizers(words, span_hashes, window)
        begin, end = _flatten_spans(batch["spans"], words)
        paths = batch["spans"].flatten().field("path").to_numpy()
        first_window = minimizers.first[np.searchsorted(minimizers.places, begin)]
        last_window = minimizers.last[
            np.searchsorted(minimizers.places, end - _kmer_length(window))
        ]

        is_long = end - begin >= window
        n_before = np.where(is_long, begin, last_window + 1) - first_window
        n_after = np.where(is_long, last_window + window - end, 0)
        starts = np.concatenate(
            [
                begin[is_long],
                concat_ranges(first_window, n_before),
                concat_ranges(end - window + 1, n_after),
            ]
        )
        sizes = np.concatenate(
            [(end - begin)[is_long], np.full(n_before.sum() + n_after.sum(), window)]
        )
        text_idx = words.text_of(starts)
        columns = {
            "doc_id": batch["doc_id"].take(text_idx),
            "start": (starts - words.bounds[text_idx]).astype(np.int32),
            "words": sizes.astype(np.int32),
            "path": np.concatenate(
                [paths[is_long], np.repeat(paths, n_before), np.repeat(paths, n_after)]
            ),
            "digest": span_hashes.of(starts, sizes).view(np.int64),
        }
        yield pa.record_batch(columns)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = split_words(texts)
    begin, end = map(np.sort, _flatten_spans(spans, words))
    text_idx = words.text_of(begin)
    is_boundary = np.ones(len(begin) + 1, bool)
    is_boundary[1:-1] = (begin[1:] > end[:-1]) | (text_idx[1:] != text_idx[:-1])
    begin = begin[is_boundary[:-1]]
    end = end[is_boundary[1:]]
    text_idx = text_idx[is_boundary[:-1]]

    data = words.data.data
    text_ends = words.byte_bounds[1:] - 1
    resume_offsets = np.minimum(
        np.append(words.starts, len(data))[end], text_ends[text_idx]
    )
    chunks = [[] for _ in range(len(texts))]
    cursors = words.byte_bounds.tolist()
    for row, stop, resume_offset in zip(
        text_idx.tolist(), words.starts[begin].tolist(), resume_offsets.tolist()
    ):
        chunks[row].append(data[cursors[row] : stop])
        cursors[row] = resume_offset
    cleaned_texts = [
        b"".join([*row_chunks, data[cursor:stop]])
        for row_chunks, cursor, stop in zip(chunks, cursors, text_ends.tolist())
    ]

    removed_spans = pa.StructArray.from_arrays(
        [begin - words.bounds[text_idx], end - begin], ["start", "words"]
    )
    columns = {
        "text": pa.array(
            cleaned_texts,
            pa.string(),
            mask=texts.is_null().to_numpy(zero_copy_only=False),
        ),
        "n_words": words.counts(),
        "n_removed": np.bincount(text_idx, end - begin, len(texts)).astype(np.int64),
        "removed_spans": to_list_array(
            removed_spans, np.bincount(text_idx, minlength=len(texts))
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
