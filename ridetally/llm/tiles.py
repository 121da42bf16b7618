"""Compare rows pairwise within buckets of any size, using bounded tasks and without materializing a row per pair.

A large bucket is hash-partitioned into blocks. Each pair of blocks (including a block with itself) forms a tile, so
every pair of members is compared in exactly one tile. Tiles are processed in two passes: a cheap signature filter lists
each member's candidate partners, then texts are fetched for exact verification only for members of a candidate pair.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.llm.arrays import (
    MAX_CHUNK_BYTES,
    to_list_array,
    byte_lengths,
    count_per_segment,
    chunk_by_size,
    concat_ranges,
    run_bounds,
)
from ridetally.llm.memory import iter_with_memory_release
from ridetally.llm.stages import get_shuffle_partitions

BLOCK_ROWS = 1024
_WORDS_PER_ROW = 256
_PAIRS_PER_BATCH = 1 << 16

PairFilter = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def member_weight() -> Column:
    """Return a member's weight for block sizing: its ``words`` count, with a fixed minimum per row."""
    return F.greatest("words", F.lit(_WORDS_PER_ROW))


def block_count(row_count: Column, total_weight: Column, block_rows: int) -> Column:
    """Return the number of blocks needed for a bucket with the given row count and total weight."""
    return F.least(F.ceil(total_weight / (_WORDS_PER_ROW * block_rows)), row_count)


def count_bucket_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Count the ``rows`` and ``blocks`` in each ``bucket``."""
    blocks = block_count(F.count("*"), F.sum(member_weight()), block_rows)
    return members.groupBy("bucket").agg(
        F.count("*").alias("rows"), blocks.alias("blocks")
    )


def screen_pairs(
    members: DataFrame,
    make_filter: Callable[[pa.RecordBatch], PairFilter],
    id_cols: Sequence[str],
    resolved_col: str | None = None,
) -> DataFrame:
    """Return the members of pairs that pass a filter. The input needs ``bucket`` and ``blocks`` columns.

    ``make_filter(rows)`` builds the filter for one batch, which takes two arrays of row indices and returns the pairs
    to keep. ``id_cols`` identify a member and are passed through. In the output, ``place`` is a member's position in
    its tile and ``partners`` lists the later positions it is paired with.

    ``resolved_col`` names a boolean column marking members that need no comparison with each other. The bucket's first
    ``open_blocks`` blocks hold the unmarked members; marked members go in later blocks and are compared only with the
    unmarked ones.
    """
    block = F.pmod(F.xxhash64(*id_cols), F.col("blocks"))
    other_block = F.col("other")
    block_limit = F.col("blocks")
    if resolved_col:
        id_hash = F.xxhash64(*id_cols)
        open_blocks = F.col("open_blocks")
        block = F.when(
            F.col(resolved_col),
            open_blocks + F.pmod(id_hash, block_limit - open_blocks),
        ).otherwise(F.pmod(id_hash, open_blocks))
        block_limit = F.when(F.col(resolved_col), open_blocks).otherwise(block_limit)
    tiles = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), block_limit - 1))
    ).withColumns(
        {
            "tile": F.least(block, other_block) * F.col("blocks")
            + F.greatest(block, other_block),
            "side": F.signum(block - other_block).cast("byte"),
        }
    )
    key_cols = ["bucket", "tile", *id_cols]
    schema = tiles.select(
        *key_cols,
        F.lit(0).alias("place"),
        F.lit(None).cast("array<int>").alias("partners")
    ).schema

    def screen_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _iter_complete_tiles(batches):
            pair_filter = make_filter(rows)
            left, right = map(
                np.concatenate,
                zip(*(pair_filter(*pairs) for pairs in _iter_tile_pairs(rows, bounds))),
            )
            positions = concat_ranges(
                np.zeros(len(bounds) - 1, np.int64), np.diff(bounds)
            ).astype(np.int32)
            partner_counts = np.bincount(left, minlength=len(rows))
            is_candidate = partner_counts > 0
            is_candidate[right] = True
            columns = [
                *rows.select(key_cols).columns,
                positions,
                to_list_array(positions[right], partner_counts),
            ]
            yield pa.record_batch(columns, schema.names).filter(is_candidate)

    return _repartition_by_tile(
        tiles.drop("other", "blocks"), "side", *id_cols
    ).mapInArrow(screen_partition, schema)


@dataclass(frozen=True)
class CandidateTiles:
    """A batch of complete tiles of screened members, where tile ``t`` is ``rows[bounds[t]:bounds[t + 1]]``."""

    rows: pa.RecordBatch
    bounds: np.ndarray

    def __iter__(self) -> Iterator[tuple[slice, list[tuple[int, np.ndarray]]]]:
        """Yield each tile's row slice and tile-relative ``(member, partners)`` indices for members with partners."""
        positions = self.rows["place"].to_numpy()
        partner_lists = self.rows["partners"]
        offsets = partner_lists.offsets.to_numpy()
        partners = partner_lists.values.to_numpy()
        for start, stop in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            tile_slice = slice(start, stop)
            yield tile_slice, [
                (
                    row - start,
                    positions[tile_slice].searchsorted(
                        partners[offsets[row] : offsets[row + 1]]
                    ),
                )
                for row in range(start, stop)
                if offsets[row] < offsets[row + 1]
            ]


def verify_pairs(
    candidates: DataFrame,
    verify: Callable[[CandidateTiles], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run ``verify`` on the output of :func:`screen_pairs`. The caller must first add each member's ``text``."""

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _iter_complete_tiles(batches):
            for chunk in chunk_by_size(
                np.add.reduceat(byte_lengths(rows["text"]), bounds[:-1]),
                MAX_CHUNK_BYTES,
            ):
                chunk_bounds = bounds[chunk.start : chunk.stop + 1]
                yield verify(
                    CandidateTiles(
                        rows[chunk_bounds[0] : chunk_bounds[-1]],
                        chunk_bounds - chunk_bounds[0],
                    )
                )

    return _repartition_by_tile(candidates, "place").mapInArrow(
        verify_partition, schema
    )


def merge_groups(groups: np.ndarray, member: int, others: np.ndarray | int) -> None:
    """Merge the groups of ``member`` and ``others`` within a tile, in place, keeping the smallest label."""
    labels = np.append(groups[others], groups[member])
    merge_mask = np.zeros(len(groups), bool)
    merge_mask[labels] = True
    groups[merge_mask[groups]] = labels.min()


def _repartition_by_tile(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Repartition and sort by tile. Tiles are small but CPU-heavy, so partitions must not be coalesced by size."""
    return df.repartition(
        get_shuffle_partitions(df), "bucket", "tile"
    ).sortWithinPartitions("bucket", "tile", *sort_cols)


def _iter_complete_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending = None
    for batch in iter_with_memory_release(filter(len, batches)):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = run_bounds(rows["bucket"].to_numpy(), rows["tile"].to_numpy())[:-1]
        pending = rows[bounds[-1] :]
        if len(bounds) > 1:
            yield rows[: bounds[-1]], bounds
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def _iter_tile_pairs(
    rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs within tiles: side 0 (a block self-join) with later rows, and side -1 with side 1."""
    side = rows["side"].to_numpy()
    indices = np.arange(len(rows))
    sizes = np.diff(bounds)
    tile_ends = np.repeat(bounds[1:], sizes)
    right_counts = np.repeat(count_per_segment(side > 0, bounds), sizes)
    counts = np.select([side == 0, side < 0], [tile_ends - indices - 1, right_counts])
    for chunk in chunk_by_size(counts, _PAIRS_PER_BATCH):
        yield np.repeat(indices[chunk], counts[chunk]), concat_ranges(
            tile_ends[chunk] - counts[chunk], counts[chunk]
        )
