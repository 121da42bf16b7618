"""Intraday demand metrics: hourly departures, net flow per station and peak concurrent trips.

Events are pre-aggregated per second, so a window partition never exceeds 86,400 rows (one day).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetally.functions.clock import (
    SECONDS_PER_DAY,
    parse_epoch_seconds,
    epoch_seconds_to_date,
    epoch_seconds_to_hour,
    date_to_epoch_seconds,
    format_time,
)
from ridetally.functions.durations import finite_or_null
from ridetally.operators.decoding import filter_valid_start_times
from ridetally.operators.evaluation import with_columns_evaluated_once
from ridetally.operators.tallies import departures, pooled_average, aggregate_by_station
from ridetally.sources.scratch import materialize


def _with_clock_times(lines: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        lines,
        started=parse_epoch_seconds("start_time"),
        ended=parse_epoch_seconds("end_time"),
    )


def compute_hourly_demand(trips: DataFrame) -> DataFrame:
    """Compute trips, average duration and busiest departure station by ``weekday`` (1 is Monday) and ``hour``."""
    started = F.col("started")
    departure_events = departures(filter_valid_start_times(trips)).withColumns(
        {
            "day": epoch_seconds_to_date(started),
            "hour": epoch_seconds_to_hour(started),
            "duration": finite_or_null(F.col("duration")),
        }
    )
    station_aggregates = materialize(
        aggregate_by_station(departure_events, ["day", "hour"])
    ).withColumn("weekday", F.weekday("day") + 1)
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("departures", "duration_total", "durations")
    )
    hourly_totals = (
        station_aggregates.groupBy("weekday", "hour", "station")
        .agg(*sum_exprs, F.max("last_departure").alias("last_departure"))
        .groupBy("weekday", "hour")
        .agg(
            F.sum("departures").alias("trips"),
            pooled_average().alias("averageDuration"),
            F.min_by("station", F.struct(-F.col("departures"), "last_departure")).alias(
                "station"
            ),
        )
    )
    day_counts = station_aggregates.groupBy("weekday").agg(
        F.count_distinct("day").alias("days")
    )
    return (
        hourly_totals.join(day_counts, "weekday")
        .withColumn("trips_per_day", F.col("trips") / F.col("days"))
        .select(
            "weekday", "hour", "trips", "trips_per_day", "averageDuration", "station"
        )
    )


def compute_net_flow(lines: DataFrame) -> DataFrame:
    """Compute daily departures and arrivals per station, and the ``bikes_needed`` at midnight to avoid running out."""

    def build_event(station_col: str, time_col: str, is_arrival: bool) -> Column:
        return F.struct(
            F.col(station_col).alias("station"),
            F.col(time_col).alias("second"),
            F.lit(is_arrival).alias("arrives"),
        )

    events = F.array(
        build_event("from_station_name", "started", False),
        build_event("to_station_name", "ended", True),
    )
    per_second_totals = (
        _with_clock_times(lines)
        .filter("ended >= started")
        .select(F.inline(events))
        .filter(F.col("station").isNotNull())
        .groupBy("station", "second")
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
        .withColumns(
            {
                "day": epoch_seconds_to_date(F.col("second")),
                "net": F.col("arrivals") - F.col("departures"),
            }
        )
    )
    return (
        per_second_totals.withColumn(
            "balance",
            F.sum("net").over(Window.partitionBy("station", "day").orderBy("second")),
        )
        .groupBy("station", "day")
        .agg(
            *(F.sum(name).alias(name) for name in ("departures", "arrivals", "net")),
            F.greatest(-F.min("balance"), F.lit(0)).alias("bikes_needed"),
        )
        .select(
            "station",
            F.col("day").cast("string").alias("date"),
            "departures",
            "arrivals",
            "net",
            "bikes_needed",
        )
    )


def compute_daily_peak_concurrency(lines: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per date and the first second it is reached.

    Only trips of up to 24 hours are included. Trips that span midnight are split there, so each
    date can be computed independently.
    """
    started, ended = F.col("started"), F.col("ended")
    last_midnight = date_to_epoch_seconds(epoch_seconds_to_date(ended))

    def build_event(event_time: Column, delta: int, start_count: int) -> Column:
        return F.struct(
            event_time.alias("second"),
            F.lit(delta).alias("change"),
            F.lit(start_count).alias("starts"),
        )

    events = F.array(
        build_event(started, delta=1, start_count=1),
        build_event(
            F.when(started < last_midnight, last_midnight), delta=1, start_count=0
        ),
        build_event(ended, delta=-1, start_count=0),
    )
    per_second_totals = (
        _with_clock_times(lines)
        .filter((ended - started).between(1, SECONDS_PER_DAY))
        .select(F.inline(events))
        .filter(F.col("second").isNotNull())
        .groupBy("second")
        .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
        .withColumn("day", epoch_seconds_to_date(F.col("second")))
    )
    return (
        per_second_totals.withColumn(
            "under_way",
            F.sum("change").over(Window.partitionBy("day").orderBy("second")),
        )
        .groupBy("day")
        .agg(
            F.sum("starts").alias("trips"),
            F.max("under_way").alias("peak"),
            format_time(
                F.max_by("second", F.struct("under_way", -F.col("second")))
            ).alias("peak_time"),
        )
        .filter("trips > 0")
        .select(F.col("day").cast("string").alias("date"), "trips", "peak", "peak_time")
    )
