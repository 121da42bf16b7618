"""Remove exact and near-duplicate lines across the corpus.

1. Normalise lines and deduplicate exact matches, keeping the first occurrence.
2. Partition the distinct lines into blocks by length. Two blocks (or one block with itself) form a tile if their
   lengths are close enough to meet the similarity threshold, so every possible match falls in exactly one tile.
3. Each task indexes one block and probes the index with line segments from several tiles. Candidate pairs are
   verified by edit similarity, unless other links already connect them.
4. Keep only the first occurrence in each connected component.

There are no false negatives, but the cost is quadratic in the number of distinct lines of similar length.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.llm.arrays import (
    sizes_to_bounds,
    map_portions,
    concat_ranges,
    run_bounds,
    rebatch_by_text_bytes,
)
from ridetally.llm.components import connected_components
from ridetally.llm.corpus import deduplicate_by_key
from ridetally.llm.edit_groups import edit_groups
from ridetally.llm.hot_keys import store_summary
from ridetally.llm.memory import release_freed_memory
from ridetally.llm.pieces import SegmentIndex, edit_budget, choose_rare_segments
from ridetally.llm.stages import StagedWorkspace
from ridetally.llm.words import SpanHashes, Words, normalised_words

_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
_BLOCK_ROWS = 16384
_CHARACTERS_PER_ROW = 384
# Between these lengths, longer lines need expensive checks for more pairs, so each character uses more block capacity.
_CHEAP_LENGTH, _COSTLY_LENGTH = 1024, 8192
_TILES_PER_TASK = 6
_MIN_BLOCKS_PER_WAVE = 64
_LINE_SCHEMA = "doc_id long, line_no int, digest long, form string"
_LINK_SCHEMA = (
    "a struct<doc_id: long, line_no: int>, b struct<doc_id: long, line_no: int>"
)


def remove_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, *, block_rows: int = _BLOCK_ROWS
) -> DataFrame:
    """Deduplicate similar lines in ``text``, keeping each group's first occurrence by ``doc_id`` and line number.

    Lines are split on line feeds and normalised to lowercase alphanumeric tokens, with every digit replaced by 0.
    Two lines match if ``1 - edit_distance / max_length`` of their normalised forms is at least ``similarity``.
    Lines without letters or digits are always kept. Adds or replaces ``n_lines`` (the count before removal) and
    ``removed_lines`` (zero-based line numbers). ``block_rows`` controls task size and does not affect the result.

    Null text stays null and has no lines, empty text has one line, and long lines are not truncated. Rows with a null
    ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Empty input yields empty output.
    """
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be in (0, 1], not {similarity}")
    docs = deduplicate_by_key(docs)
    line_key = F.struct("doc_id", "line_no")
    with StagedWorkspace() as workspace:
        distinct_lines = extract_normalised_lines(docs).groupBy("digest", "form")
        distinct_lines = distinct_lines.agg(
            F.min(line_key).alias("first"), F.count("*").alias("rows")
        )
        distinct_lines = workspace.store(
            distinct_lines.withColumns(
                {
                    "length": F.length("form").cast("long"),
                    "cut": _segment_sizes_column(similarity),
                }
            )
        )
        duplicate_summary = store_summary(
            workspace,
            distinct_lines.filter("rows > 1").select("digest", "first", "rows"),
            "digest",
        )
        # Reread the documents to avoid storing a third copy of the normalised lines on disk.
        lines = workspace.store(extract_normalised_lines(docs).drop("form"))
        exact_duplicates = duplicate_summary.join(lines).filter(
            line_key != F.col("first")
        )
        exact_duplicates = workspace.store(exact_duplicates.select("doc_id", "line_no"))
        workspace.release(lines)

        links = _find_similar_line_links(
            workspace, distinct_lines, similarity, block_rows
        )
        near_duplicates = (
            connected_components(workspace, links)
            .filter("node != component")
            .select("node.*")
        )

        removed_lines = exact_duplicates.union(near_duplicates).groupBy("doc_id")
        removed_lines = workspace.keep(
            removed_lines.agg(F.sort_array(F.collect_list("line_no")).alias("removed"))
        )
    return _drop_lines(docs, removed_lines)


def extract_normalised_lines(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``line_no``, the normalised ``form`` and its ``digest`` for each line that contains words."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _normalise_line_batches, _LINE_SCHEMA
    )


def _normalise_line_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        words = normalised_words(batch["text"], _DIGITS_AS_ZERO)
        line_ends = np.flatnonzero(words.data == ord("\n"))
        bounds = np.concatenate([[0], np.searchsorted(words.starts, line_ends)])
        line_indices = np.flatnonzero(np.diff(bounds))
        starts = bounds[line_indices]
        word_counts = np.diff(bounds)[line_indices]
        doc_indices = words.text_of(starts)
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "line_no": (
                line_indices
                - np.searchsorted(line_ends, words.byte_bounds)[doc_indices]
            ).astype(np.int32),
            "digest": SpanHashes(words).of(starts, word_counts).view(np.int64),
            "form": _build_normal_forms(words, sizes_to_bounds(word_counts)),
        }
        yield pa.record_batch(columns)


def _build_normal_forms(words: Words, bounds: np.ndarray) -> pa.Array:
    """Join the words between consecutive bounds with single spaces."""
    data = words.data.copy()
    sizes = words.ends - words.starts + 1
    data[words.ends] = ord(" ")
    sizes[bounds[1:] - 1] -= 1
    offsets = sizes_to_bounds(sizes)[bounds].astype(np.int32)
    joined = data[concat_ranges(words.starts, sizes)]
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(joined)
    )


def _segment_sizes_column(similarity: float) -> Column:
    """Return the segment sizes of each ``form``. They are computed once per line and reused across its tiles."""

    @F.arrow_udf("binary")
    def compute_segment_sizes(texts: pa.Array) -> pa.Array:
        return map_portions(
            lambda chunk: pa.array(
                choose_rare_segments(chunk.to_pylist(), similarity), pa.binary()
            ),
            texts,
        )

    return compute_segment_sizes("form") if similarity < 1 else F.lit(b"")


def _find_similar_line_links(
    workspace: StagedWorkspace, lines: DataFrame, similarity: float, block_rows: int
) -> DataFrame:
    """Link similar lines by processing tiles in waves. Each wave shuffles roughly as many blocks as the input has."""
    links = workspace.store(lines.sparkSession.createDataFrame([], _LINK_SCHEMA))
    if similarity == 1:
        return links
    lines, lookbacks = _assign_blocks(lines, similarity, block_rows)
    for wave in _plan_task_waves(lookbacks):
        # Tasks are small in bytes but compute-heavy, so their partitions must not be coalesced by size.
        task_inputs = lines.join(
            F.broadcast(lines.sparkSession.createDataFrame(wave)), "block"
        )
        task_inputs = task_inputs.repartitionById(
            wave["task"][-1].as_py() + 1, "task"
        ).sortWithinPartitions("part")
        new_links = task_inputs.mapInArrow(
            partial(_link_tasks, similarity), _LINK_SCHEMA
        )
        previous_links = links
        links = workspace.store(previous_links.union(new_links).distinct())
        workspace.release(previous_links)
    return links


def _plan_task_waves(lookbacks: np.ndarray) -> Iterator[pa.Table]:
    """Yield a table per wave listing each ``block`` a ``task`` reads, ordered by ``part`` with the largest tasks first.

    A task's first block is marked ``indexed`` (the build side), and blocks marked ``sought`` probe that index.
    """
    blocks = np.arange(len(lookbacks))
    probe_stops = np.searchsorted(blocks - lookbacks, blocks, "right")
    task_counts = -((blocks - probe_stops) // _TILES_PER_TASK)
    indexed_blocks = np.repeat(blocks, task_counts)
    probe_starts = indexed_blocks + _TILES_PER_TASK * concat_ranges(
        np.zeros_like(task_counts), task_counts
    )
    tile_counts = np.minimum(
        probe_stops[indexed_blocks] - probe_starts, _TILES_PER_TASK
    )
    task_order = np.argsort(tile_counts, kind="stable")[::-1]
    n_waves = -(
        -int((tile_counts + (probe_starts > indexed_blocks)).sum())
        // max(len(blocks), _MIN_BLOCKS_PER_WAVE)
    )
    for wave in range(n_waves):
        assignments = []
        for task_id, i in enumerate(task_order[wave::n_waves]):
            indexed_block, probe_blocks = int(indexed_blocks[i]), range(
                probe_starts[i], probe_starts[i] + tile_counts[i]
            )
            assignments += [
                (task_id, block, block == indexed_block, block in probe_blocks)
                for block in sorted({indexed_block, *probe_blocks})
            ]
        task_ids, *other_cols = zip(*assignments)
        columns = [
            np.arange(len(assignments)),
            np.array(task_ids, np.int32),
            *map(pa.array, other_cols),
        ]
        yield pa.table(columns, ["part", "task", "block", "indexed", "sought"])


def _assign_blocks(
    lines: DataFrame, similarity: float, block_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the lines with a ``block`` column and, per block, the number of preceding blocks that may hold a match.

    Only the counts per length are collected to the driver. Lines of equal length are distributed by digest.
    """
    histogram = lines.groupBy("length").count().toArrow().sort_by("length")
    lengths = histogram["length"].to_numpy()
    counts = histogram["count"].to_numpy()
    capacity = block_rows * _CHARACTERS_PER_ROW
    line_costs = (
        lengths * lengths.clip(_CHEAP_LENGTH, _COSTLY_LENGTH) // _CHEAP_LENGTH
    ).clip(_CHARACTERS_PER_ROW, capacity)
    offsets = sizes_to_bounds(counts * line_costs)[:-1]
    block_counts = (
        (offsets + (counts - 1) * line_costs) // capacity - offsets // capacity + 1
    )
    min_match_blocks = (
        offsets[np.searchsorted(lengths, lengths - edit_budget(lengths, similarity))]
        // capacity
    )
    blocks = concat_ranges(offsets // capacity, block_counts)
    lookbacks = np.zeros(blocks.max(initial=-1) + 1, np.int64)
    np.maximum.at(lookbacks, blocks, blocks - np.repeat(min_match_blocks, block_counts))

    layout = pa.table(
        {"length": lengths, "peers": counts, "room": line_costs, "start": offsets}
    )
    lines = lines.join(
        F.broadcast(lines.sparkSession.createDataFrame(layout)), "length"
    )
    block = F.expr(f"(start + pmod(digest, peers) * room) DIV {capacity}")
    lines = lines.select("*", "first.*", block.alias("block"))
    return lines.drop("first", "digest", "rows", "peers", "room", "start"), lookbacks


def _link_tasks(
    similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reassemble blocks one at a time, sorted by line length, and yield the links found in each task."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_bounds(batch["part"].to_numpy()))
    )
    runs_by_part = groupby(runs, lambda run: run["part"][0].as_py())
    blocks = (
        pa.concat_batches(list(part_runs)).sort_by("length")
        for _, part_runs in runs_by_part
    )
    for _, task_blocks in groupby(blocks, lambda block: block["task"][0].as_py()):
        yield from _link_tiles(similarity, task_blocks)
        release_freed_memory()


def _link_tiles(
    similarity: float, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each line to the root of its connected component within each tile."""
    indexed_block = next(blocks)
    if not indexed_block["indexed"][
        0
    ].as_py():  # No lines hashed to the task's indexed block.
        return
    indexed_texts = indexed_block["form"].to_pylist()
    index = SegmentIndex(indexed_texts, similarity)
    for probe_block in chain(
        [indexed_block] if indexed_block["sought"][0].as_py() else [], blocks
    ):
        release_freed_memory()
        texts, probe_start = (
            (indexed_texts, 0)
            if probe_block is indexed_block
            else (indexed_texts + probe_block["form"].to_pylist(), len(indexed_block))
        )
        roots = edit_groups(
            texts, similarity, probe_start, index, probe_block["cut"].to_pylist()
        )
        key_batches = [
            block.select(["doc_id", "line_no"])
            for block in (indexed_block[:probe_start], probe_block)
        ]
        line_keys = pa.concat_batches(key_batches).to_struct_array()
        yield pa.record_batch({"a": line_keys, "b": line_keys.take(roots)}).filter(
            roots != np.arange(len(roots))
        )


def _drop_lines(docs: DataFrame, removed_lines: DataFrame) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    # Force a sort-merge join. Most documents have removed lines, and the lists compress so well that Spark would
    # broadcast a table many times larger than its size estimate.
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        removed_lines.hint("merge"), "doc_id", "left"
    )
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        rebuild_text(F.col("lines"))
    )
    input_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("n_lines", "removed_lines")
    ]
    return joined.withColumn("lines", F.split("row.text", "\n")).select(
        *(
            (text if name == "text" else F.col("row")[name]).alias(name)
            for name in input_cols
        ),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("removed", F.array()).alias("removed_lines"),
    )
