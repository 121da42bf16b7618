"""Additional streaming views of trips: hourly aggregates, sliding-window rankings and deduplicated counts."""

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.functions.clock import SECONDS_PER_HOUR, format_datetime, floor_div
from ridetally.functions.durations import finite_or_null
from ridetally.functions.log_order import log_position
from ridetally.operators.decoding import filter_valid_start_times, decode_trips
from ridetally.operators.messages import JsonTopic
from ridetally.operators.partial_tallies import (
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from ridetally.operators.ranking import by_traffic, top_n_arrays
from ridetally.operators.tallies import explode_trip_ends
from ridetally.sources.folders import Folder
from ridetally.sources.stores import VersionedTable
from ridetally.sources.topics import Source
from ridetally.streaming.job import AggregationJob, PublishingJob
from ridetally.streaming.podiums import RankingJob

SPAN_HOURS = 3
SLIDING_TOP = JsonTopic(
    "sliding-top-stations-topic",
    "span_start string, stations array<string>, counts array<bigint>",
    ("span_start",),
)
DISTINCT_TRIPS = JsonTopic(
    "distinct-trips-topic", "date string, tripsCount bigint, repeats bigint"
)


def _decode_trips_with_hour(records: DataFrame) -> DataFrame:
    """Decode trips with a valid start time and add their start ``hour``, in hours since the Unix epoch."""
    return filter_valid_start_times(decode_trips(records)).withColumn(
        "hour", floor_div(F.col("started"), SECONDS_PER_HOUR)
    )


def _current_batch_id() -> Column:
    """Return the current micro-batch id as a column. Spark exposes it as a task property but not as an expression."""

    @F.pandas_udf("bigint")
    def get_batch_id(rows: pd.Series) -> pd.Series:
        return pd.Series(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), rows.index
        )

    return get_batch_id(F.lit(True))


class HourlyStationCounts(AggregationJob):
    """Upsert the departure count and mean finite duration per station and hour into ``table``."""

    def __init__(
        self, source: Source, folder: Folder, progress_dir: str, application_id: str
    ):
        super().__init__(source, progress_dir, application_id)
        schema = (
            "hour_start string, station string, trips bigint, averageDuration double"
        )
        self.table = VersionedTable(
            folder, schema, ["hour_start", "station"], cluster_by="left(hour_start, 10)"
        )

    def _aggregate(self, records: DataFrame) -> DataFrame:
        return (
            _decode_trips_with_hour(records)
            .groupBy("hour", F.col("from_station").alias("station"))
            .agg(
                F.count("*").alias("trips"),
                F.avg(finite_or_null(F.col("duration"))).alias("averageDuration"),
            )
            .select(
                format_datetime(F.col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
                "station",
                "trips",
                "averageDuration",
            )
        )

    def _hand_on(self, updated_rows: DataFrame, batch_id: int) -> None:
        self.table.upsert(updated_rows, batch_id)

    def _has_output(self) -> bool:
        return not self.table.is_empty()


class SlidingTopStations(RankingJob):
    """Publish the three busiest stations in each three-hour window, sliding every hour on the hour."""

    def _aggregate(self, records: DataFrame) -> DataFrame:
        window_start = F.explode(
            F.array(*(F.col("hour") - offset for offset in range(SPAN_HOURS)))
        ).alias("span")
        ends = explode_trip_ends(
            _decode_trips_with_hour(records).withColumn("position", log_position())
        ).drop("duration")
        partials = compute_partial_aggregates(ends, ["hour"]).select("*", window_start)
        return by_traffic(merge_partial_aggregates(partials, ["span"])).select(
            "span", "station", "trips", "precedence"
        )

    def _hand_on(self, updated_rows: DataFrame, batch_id: int) -> None:
        top_n = self._advance_podiums(updated_rows, ["span"], batch_id)
        updates = top_n.select(
            format_datetime(F.col("span") * SECONDS_PER_HOUR).alias("span_start"),
            *top_n_arrays(),
        )
        self.sink.publish(SLIDING_TOP.encode(updates), batch_id)


class DistinctTrips(PublishingJob, AggregationJob):
    """Publish each date's trip count deduplicated by trip id, with the number of duplicates as ``repeats``.

    Ids are tracked with an aggregation rather than ``dropDuplicates``, because partial aggregation combines
    duplicates before the shuffle: a message resent millions of times does not skew a single task. An id
    is new if it was first and last seen in the same batch. The null key holds the totals for the date.
    """

    def _aggregate(self, records: DataFrame) -> DataFrame:
        keys = F.array_distinct(F.array(F.lit(None).cast("bigint"), "trip_id"))
        return (
            decode_trips(records)
            .select("date", "trip_id", _current_batch_id().alias("batch"))
            .withColumn("key", F.explode(keys))
            .groupBy("date", "key")
            .agg(
                F.count("*").alias("trips"),
                F.count("trip_id").alias("with_id"),
                (F.min("batch") == F.max("batch")).alias("is_new"),
            )
        )

    def _hand_on(self, updated_rows: DataFrame, batch_id: int) -> None:
        counts_table = self._state_table(
            "counts", f"{DISTINCT_TRIPS.fields}, ids bigint", ["date"]
        )
        is_total = F.col("key").isNull()
        daily_counts = (
            updated_rows.groupBy("date")
            .agg(
                *(
                    F.max(F.when(is_total, F.col(name))).alias(name)
                    for name in ("trips", "with_id")
                ),
                F.count_if(~is_total & F.col("is_new")).alias("new_ids"),
            )
            .join(
                counts_table.read(before=batch_id).select("date", "ids"), "date", "left"
            )
            .withColumn("ids", F.coalesce("ids", F.lit(0)) + F.col("new_ids"))
            .withColumn("repeats", F.col("with_id") - F.col("ids"))
            .select(
                "date",
                (F.col("trips") - F.col("repeats")).alias("tripsCount"),
                "repeats",
                "ids",
            )
        )
        self.sink.publish(
            DISTINCT_TRIPS.encode(counts_table.upsert(daily_counts, batch_id)), batch_id
        )
