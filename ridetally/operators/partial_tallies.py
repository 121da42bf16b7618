"""Two-phase station aggregation for trip ends whose ``position`` is a struct, as in streaming queries.

To compute ``min`` or ``max`` of a struct, Spark sorts all rows in a task. To avoid this, each task pre-aggregates rows in
bounded-size chunks, and only the partial aggregates are shuffled, sorted and merged. A hot key emits one row per chunk.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.operators.tallies import DEPARTURE, aggregate_by_station

_CHUNK_BYTES = 16 << 20
# Output column -> (source column, Arrow aggregate within a chunk, Spark aggregate across chunks).
_AGGREGATE_SPECS = {
    "departures": ("departure", "count", F.sum),
    "arrivals": ("arrival", "count", F.sum),
    "first_departure": ("departure", "min", F.min),
    "last_departure": ("departure", "max", F.max),
    "first_arrival": ("arrival", "min", F.min),
    "duration_total": ("duration", "sum", F.sum),
    "durations": ("duration", "count", F.sum),
}


def compute_partial_aggregates(
    trip_ends: DataFrame,
    keys: Sequence[str] = ("date",),
    portion_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Compute :func:`aggregate_by_station` per chunk. This is stateless, so a streaming query can aggregate the result."""
    group_cols = [*keys, "station"]
    schema = aggregate_by_station(trip_ends, keys).schema.toNullable()
    aggregates = [
        _AGGREGATE_SPECS[name][:2] for name in schema.names[len(group_cols) :]
    ]

    # Nested functions are pickled by value, so executors do not need this package installed.
    def aggregate_chunk(chunk: pa.RecordBatch) -> list[pa.RecordBatch]:
        positions = pa.RecordBatch.from_struct_array(chunk["position"])
        sort_keys = [(name, "ascending") for name in positions.schema.names]
        sort_indices = pc.sort_indices(positions, sort_keys, null_placement="at_start")
        ranks = np.empty(len(chunk), np.int64)
        is_departure = chunk["side"].to_numpy() == DEPARTURE
        ranks[sort_indices.to_numpy()] = np.arange(len(chunk))
        columns = {name: chunk[name] for name in group_cols}
        columns |= {
            "departure": pa.array(ranks, mask=~is_departure),
            "arrival": pa.array(ranks, mask=is_departure),
        }
        if "duration" in chunk.schema.names:
            columns["duration"] = pc.if_else(is_departure, chunk["duration"], None)
        totals = (
            pa.table(columns)
            .group_by(group_cols, use_threads=False)
            .aggregate(aggregates)
        )
        result = [totals[name] for name in group_cols]
        for column, function in aggregates:
            values = totals[f"{column}_{function}"]
            result.append(
                chunk["position"].take(sort_indices.take(values))
                if function in ("min", "max")
                else values
            )
        return pa.table(result, names=schema.names).to_batches()

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= portion_bytes:
                yield from aggregate_chunk(pa.concat_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from aggregate_chunk(pa.concat_batches(buffer))

    input_cols = [
        name
        for name in trip_ends.columns
        if name in (*group_cols, "side", "position", "duration")
    ]
    return trip_ends.select(input_cols).mapInArrow(aggregate_partition, schema)


def merge_partial_aggregates(
    partial_aggregates: DataFrame, keys: Sequence[str] = ("date",)
) -> DataFrame:
    """Merge partial aggregates by ``keys`` and station, repartitioning first to avoid a map-side sort."""
    merge_exprs = [
        merge_fn(name).alias(name)
        for name, (_, _, merge_fn) in _AGGREGATE_SPECS.items()
        if name in partial_aggregates.columns
    ]
    return (
        partial_aggregates.repartition(*keys, "station")
        .groupBy(*keys, "station")
        .agg(*merge_exprs)
    )
