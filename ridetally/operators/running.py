"""Running aggregates that scale to skewed keys.

A window partitioned by date would sort a hot date, such as one with a third of the log, in a single task.
Instead, rows are range-partitioned into slices of roughly equal size and aggregated by key and slice.
The total of all preceding slices is prepended to each slice as an extra row, and the window is partitioned
by key and slice. Slice assignment is a pure function of the row, so task retries are deterministic.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ridetally.sources.scratch import materialize

ROWS_PER_SLICE = 500_000
_MAX_SLICES = 2**15
_SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class Slices:
    """A range partitioning on the ``order`` columns; ``number`` evaluates to a row's slice index."""

    order: Sequence[str]
    number: Column
    count: int

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``slice`` column. With multiple slices the result is read twice, so it is materialized."""
        df = df.withColumn("slice", self.number)
        return materialize(df) if self.count > 1 else df


def compute_range_slices(
    df: DataFrame, order_cols: Sequence[str], rows_per_slice: int = ROWS_PER_SLICE
) -> Slices:
    """Split ``df`` into evenly sized ranges of ``order_cols``, which must be non-null numbers or timestamps.

    Bounds come from a sample of up to about 260,000 sort keys and include every sort column, so even
    a burst of rows with the same timestamp can be split. Bounds affect only load balancing, never results.
    """
    row_count = df.count()
    target_slices = min(math.ceil(row_count / rows_per_slice), _MAX_SLICES)
    if target_slices <= 1:
        return Slices(order_cols, F.lit(0), 1)

    def to_numeric(name: str) -> Column:
        return (
            F.unix_micros(name).alias(name)
            if df.schema[name].dataType == TimestampType()
            else F.col(name)
        )

    sort_key = F.struct(*map(to_numeric, order_cols))
    keys = df.select(sort_key.alias("key"))
    sample = keys.sample(
        min(1.0, target_slices * _SAMPLES_PER_SLICE / row_count), seed=0
    )
    json_keys = [
        json_key
        for _, json_key in sorted(sample.select("key", F.to_json("key")).collect())
    ]
    stride = max(1, round(len(json_keys) / target_slices))
    json_bounds = json_keys[stride::stride]
    bounds = F.from_json(
        F.lit(f"[{','.join(json_bounds)}]"),
        f"array<{keys.schema['key'].dataType.simpleString()}>",
    )

    binary_search_steps = F.lit(
        [2**power for power in range(len(json_bounds).bit_length(), -1, -1)]
    )
    slice_index = F.aggregate(
        binary_search_steps,
        F.lit(0),
        lambda index, step: F.when(
            F.try_element_at(bounds, index + step) <= sort_key, index + step
        ).otherwise(index),
    )
    return Slices(order_cols, slice_index, len(json_bounds) + 1)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    slices: Slices,
    agg_fn: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Replace each of ``columns`` with its running aggregate per key, up to and including the current sort key.

    ``agg_fn`` must be able to merge its own partial results, as sum and max can. The result is
    partitioned by ``keys`` and the added ``slice`` column.
    """
    df = slices.assign(df)
    if slices.count > 1:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_totals = (
            df.groupBy(*keys, "slice")
            .agg(*(agg_fn(name).alias(name) for name in columns))
            .withColumns(
                {name: agg_fn(name).over(preceding_window) for name in columns}
            )
        )
        df = df.unionByName(prefix_totals, allowMissingColumns=True)
    running_window = Window.partitionBy(*keys, "slice").orderBy(*slices.order)
    totals = df.withColumns(
        {name: agg_fn(name).over(running_window) for name in columns}
    )
    return totals.filter(F.col(slices.order[0]).isNotNull())
