"""Exact duration percentiles, and approximate statistics from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetally.functions.durations import finite_or_null
from ridetally.operators.evaluation import with_columns_evaluated_once
from ridetally.operators.running import (
    ROWS_PER_SLICE,
    compute_range_slices,
    running_totals,
)
from ridetally.sources.scratch import materialize

PERCENTILES = (50, 90, 99)
DISTINCT_COUNTS = ("trip_ids", "routes", "stations")

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_SKETCH_REGISTER_BITS = 14
# At most one in this many buckets can reach the threshold, so only about that fraction of infrequent routes is counted.
_BUCKETS_PER_HEAVY_HITTER = 64


def _with_finite_duration(trips: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        trips, seconds=finite_or_null(F.col("duration"))
    ).filter(F.col("seconds").isNotNull())


def compute_exact_percentiles(
    trips: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Compute nearest-rank percentiles of finite durations per date, and the mean of durations up to p99.

    Durations are counted by value and the counts are accumulated in slices, so no task or
    aggregation buffer holds all durations for a date.
    """
    counts = materialize(
        _with_finite_duration(trips)
        .groupBy("date", "seconds")
        .agg(F.count("*").alias("at_most"))
    )
    weighted = counts.withColumn("total", F.col("seconds") * F.col("at_most"))
    slices = compute_range_slices(counts, ["seconds"], rows_per_slice)
    date_counts = counts.groupBy("date", slices.number.alias("slice")).agg(
        F.sum("at_most").alias("durations")
    )
    date_counts = date_counts.withColumn(
        "durations", F.sum("durations").over(Window.partitionBy("date"))
    )
    percentile_candidates = {
        percentile: F.when(
            100 * F.col("at_most") >= percentile * F.col("durations"), F.col("seconds")
        )
        for percentile in PERCENTILES
    }
    return (
        running_totals(weighted, ["date"], ["at_most", "total"], slices)
        .join(date_counts, ["date", "slice"])
        .groupBy("date", "durations")
        .agg(
            *(
                F.min(seconds).alias(f"p{percentile}")
                for percentile, seconds in percentile_candidates.items()
            ),
            F.max("seconds").alias("longest"),
            F.min_by(
                F.col("total") / F.col("at_most"), percentile_candidates[99]
            ).alias("trimmed_average"),
        )
    )


def estimate_percentiles(trips: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles of finite durations per departure station, within a relative ``rank_error``."""
    estimates = F.percentile_approx(
        "seconds",
        [percentile / 100 for percentile in PERCENTILES],
        round(1 / rank_error),
    )
    return (
        _with_finite_duration(trips)
        .groupBy(F.col("from_station").alias("station"))
        .agg(
            F.count("*").alias("durations"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def build_daily_sketches(trips: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of trip ids, routes and stations per date, with an exact ``trips`` count.

    Station names are hashed first, because sketches ignore empty strings.
    """
    from_station_sketch, to_station_sketch, route_sketch, trip_id_sketch = (
        F.hll_sketch_agg(value, _SKETCH_REGISTER_BITS)
        for value in (
            F.xxhash64("from_station"),
            F.xxhash64("to_station"),
            F.xxhash64("from_station", "to_station"),
            F.col("trip_id"),
        )
    )
    return trips.groupBy("date").agg(
        F.count("*").alias("trips"),
        trip_id_sketch.alias("trip_ids"),
        route_sketch.alias("routes"),
        F.hll_union(from_station_sketch, to_station_sketch).alias("stations"),
    )


def combine_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge :func:`build_daily_sketches` rows by ``keys`` and estimate distinct counts across their dates."""
    return sketches.groupBy(*keys).agg(
        F.sum("trips").alias("trips"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in DISTINCT_COUNTS
        ),
    )


def find_heavy_hitter_routes(trips: DataFrame, k: int = 1_000) -> DataFrame:
    """Return routes that account for at least ``1 / k`` of all trips, with their counts and ``total_trips``.

    The first pass counts routes by hash bucket, like a single-row count-min sketch. A heavy hitter's bucket always
    reaches the threshold, and at most ``k`` buckets can, which bounds the broadcast size. The second pass counts
    only the routes in those buckets, so the reported counts are exact.
    """
    routes = materialize(trips.select("from_station", "to_station"))
    total_trips = routes.count()
    bucketed = routes.withColumn(
        "bucket",
        F.pmod(F.xxhash64(*routes.columns), F.lit(_BUCKETS_PER_HEAVY_HITTER * k)),
    )
    meets_threshold = F.col("count") * k >= total_trips
    return (
        bucketed.join(
            F.broadcast(bucketed.groupBy("bucket").count().filter(meets_threshold)),
            "bucket",
            "left_semi",
        )
        .groupBy(*routes.columns)
        .count()
        .filter(meets_threshold)
        .withColumnRenamed("count", "estimated_trips")
        .withColumn("total_trips", F.lit(total_trips).cast("bigint"))
    )
