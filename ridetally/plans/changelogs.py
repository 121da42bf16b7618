"""Changelog queries that list every per-trip update to each result in log order."""

from pyspark.sql import DataFrame, SparkSession

from ridetally.functions.log_order import LOG_ORDER
from ridetally.operators import changelogs
from ridetally.operators.running import ROWS_PER_SLICE, Slices, compute_range_slices
from ridetally.plans.inputs import read_logged_trips
from ridetally.sources.tables import read_table
from ridetally.sources.topics import FolderSource


def _compute_log_slices(
    spark: SparkSession, data_dir: str, rows_per_slice: int
) -> Slices:
    """Compute slice bounds from the raw log to avoid decoding it."""
    return compute_range_slices(
        read_table(spark, data_dir, "trip_messages"), LOG_ORDER, rows_per_slice
    )


def avg_duration_changelog(
    spark: SparkSession, data_dir: str, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return the running mean duration per date after each trip that has a duration."""
    return changelogs.running_average(
        read_logged_trips(spark, data_dir),
        _compute_log_slices(spark, data_dir, rows_per_slice),
    )


def trips_count_changelog(
    spark: SparkSession, data_dir: str, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return the running trip count per date after each trip."""
    return changelogs.running_trips_count(
        read_logged_trips(spark, data_dir),
        _compute_log_slices(spark, data_dir, rows_per_slice),
    )


def station_count_changelog(
    spark: SparkSession, data_dir: str, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return the running departure count per date and station after each trip."""
    return changelogs.running_station_count(
        read_logged_trips(spark, data_dir),
        _compute_log_slices(spark, data_dir, rows_per_slice),
    )


def popular_station_changelog(
    spark: SparkSession, data_dir: str, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return the station with the most departures per date after each trip, indicating when it changes."""
    trips = read_logged_trips(spark, data_dir)
    position = FolderSource.of_table(spark, data_dir).position()
    return changelogs.running_popular_station(
        trips, _compute_log_slices(spark, data_dir, rows_per_slice), position
    )


def top_three_stations_changelog(
    spark: SparkSession, data_dir: str, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return the three busiest stations per date after each departure and each arrival."""
    trips = read_logged_trips(spark, data_dir)
    position = FolderSource.of_table(spark, data_dir).position()
    return changelogs.running_top_stations(
        trips, _compute_log_slices(spark, data_dir, rows_per_slice), position
    )
