"""Approximate queries over the full log using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.operators import distributions
from ridetally.plans.inputs import read_logged_trips
from ridetally.sources.scratch import get_work_folder
from ridetally.sources.stores import save_table


def approx_distinct_by_date(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct trips, routes and stations per date and overall (``all``) from stored daily sketches."""
    sketches = distributions.build_daily_sketches(read_logged_trips(spark, data_dir))
    stored = save_table(sketches, get_work_folder(spark, work_dir) / "date_sketches")
    return distributions.combine_sketches(
        stored.withColumn("date", F.explode(F.array("date", F.lit("all")))), ["date"]
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail duration percentiles per departure station."""
    return distributions.estimate_percentiles(read_logged_trips(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes with at least 0.1% of all trips, without counting every route."""
    return distributions.find_heavy_hitter_routes(read_logged_trips(spark, data_dir))
