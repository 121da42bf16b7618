"""Batch queries that compute the daily results from the stored input topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.batch.backfill import compute_results_from_log, backfill
from ridetally.functions.stations import station_key
from ridetally.operators.answers import join_results_by_date
from ridetally.operators.decoding import drop_raw_columns
from ridetally.operators.messages import AVG_DURATION, describe_messages, encode_answers
from ridetally.operators.ranking import (
    TOP_STATIONS,
    by_traffic,
    find_popular_stations,
    rank_stations,
    find_top_stations,
)
from ridetally.operators.tallies import (
    explode_trip_ends,
    departures,
    split_date_station_key,
    aggregate_by_station,
)
from ridetally.plans.inputs import read_logged_trips
from ridetally.sources.scratch import get_work_folder
from ridetally.sources.stores import save_table
from ridetally.sources.topics import FolderSource


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip message as a typed record."""
    return drop_raw_columns(read_logged_trips(spark, data_dir))


def avg_duration_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean duration per date, omitting dates with no usable duration."""
    averages = (
        read_logged_trips(spark, data_dir)
        .groupBy("date")
        .agg(F.avg("duration").alias("averageDuration"))
    )
    return averages.filter(F.col("averageDuration").isNotNull())


def trips_count_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per date."""
    return (
        read_logged_trips(spark, data_dir)
        .groupBy("date")
        .agg(F.count("*").alias("tripsCount"))
    )


def station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures by the published ``date|station`` key."""
    return (
        read_logged_trips(spark, data_dir)
        .groupBy(station_key("date", "from_station").alias("key"))
        .count()
    )


def popular_station_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station with the most departures per date; ties go to the first to reach that count."""
    trips = read_logged_trips(spark, data_dir, with_position=True)
    return find_popular_stations(
        split_date_station_key(aggregate_by_station(departures(trips)))
    )


def endpoint_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures, arrivals and their total by date and station."""
    station_counts = split_date_station_key(
        aggregate_by_station(explode_trip_ends(read_logged_trips(spark, data_dir)))
    )
    return station_counts.select(
        "date",
        "station",
        "departures",
        "arrivals",
        F.expr("departures + arrivals AS count"),
    )


def top3_stations_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three stations per date by departures plus arrivals; ties go to the station seen first."""
    trips = read_logged_trips(spark, data_dir, with_position=True)
    return find_top_stations(
        split_date_station_key(aggregate_by_station(explode_trip_ends(trips)))
    )


def top_three_stations_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest stations per date as ranked rows, with the counts that the published list omits."""
    trips = read_logged_trips(spark, data_dir, with_position=True)
    station_scores = by_traffic(
        split_date_station_key(aggregate_by_station(explode_trip_ends(trips)))
    )
    return rank_stations(station_scores, ["date"], TOP_STATIONS).select(
        "date", "rank", "station", "trips"
    )


def trip_analytics_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the five result tables from the full log and return the stored results joined by date."""
    output_dir = get_work_folder(spark, work_dir)
    return join_results_by_date(
        backfill(FolderSource.of_table(spark, data_dir), output_dir.path, "backfill")
    )


def result_messages_encode(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the final results as the keyed messages that consumers expect and return their payloads.

    A double has many valid string representations, so averages are returned as parsed values with a null payload.
    """
    messages = encode_answers(
        compute_results_from_log(FolderSource.of_table(spark, data_dir))
    )
    stored_messages = save_table(
        messages, get_work_folder(spark, work_dir) / "final_messages"
    )
    payload = F.when(F.col("topic") != AVG_DURATION.name, F.col("payload")).alias(
        "payload"
    )
    return describe_messages(stored_messages).select(
        "topic", "msg_key", payload, "averageDuration"
    )
