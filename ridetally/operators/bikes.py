"""Track individual bikes using the ride records reported by their locks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetally.functions.clock import date_key
from ridetally.functions.stations import is_known_name
from ridetally.operators.compaction import get_latest_per_key
from ridetally.operators.decoding import filter_valid_start_times
from ridetally.sources.scratch import materialize


def filter_valid_rides(records: DataFrame) -> DataFrame:
    """Keep records with a bike number and a valid start time. ``origin`` and ``destination`` are null if unknown."""
    source_cols = {"origin": "from_station_name", "destination": "to_station_name"}
    station_cols = (
        F.when(is_known_name(source), F.col(source)).alias(alias)
        for alias, source in source_cols.items()
    )
    valid_records = filter_valid_start_times(
        records.filter(F.col("bike_no").isNotNull())
    )
    return valid_records.select(
        "bike_no",
        "started",
        "record_id",
        date_key("start_time").alias("date"),
        *station_cols
    )


def count_relocations(records: DataFrame) -> DataFrame:
    """Count relocations and distinct bikes, where a bike left at ``taken_from`` is next ridden from another station.

    Rides are deduplicated by keeping the highest record ID. Rides with an unknown station stay in the sequence, so
    no relocation is inferred across them. Consecutive rides are compared per bike and date, then across dates, which
    limits each window partition to one row per second of the day, or one row per day.
    """
    daily_window = Window.partitionBy("bike_no", "date").orderBy("started")
    rides = get_latest_per_key(
        filter_valid_rides(records), ["bike_no", "started"], ["record_id"]
    ).withColumns(
        {
            "left_at": F.lag("destination").over(daily_window),
            "opens": F.lag("started").over(daily_window).isNull(),
            "closes": F.lead("started").over(daily_window).isNull(),
        }
    )
    candidates = materialize(
        rides.filter("opens OR closes OR left_at != origin").drop(
            "started", "record_id"
        )
    )
    bike_days = candidates.groupBy("bike_no", "date").agg(
        F.max(F.when(F.col("opens"), F.col("origin"))).alias("origin"),
        F.max(F.when(F.col("closes"), F.col("destination"))).alias("destination"),
    )
    overnight = bike_days.withColumn(
        "left_at",
        F.lag("destination").over(Window.partitionBy("bike_no").orderBy("date")),
    )
    return (
        overnight.unionByName(candidates.drop("opens", "closes"))
        .filter("left_at != origin")
        .groupBy(
            "date",
            F.col("left_at").alias("taken_from"),
            F.col("origin").alias("brought_to"),
        )
        .agg(
            F.count("*").alias("relocations"),
            F.count_distinct("bike_no").alias("bikes"),
        )
    )
