"""Downstream streaming jobs that consume the application's result topics from multiple sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ridetally.functions.log_order import LOG_ORDER, log_position
from ridetally.operators.compaction import filter_newer_updates
from ridetally.operators.messages import (
    RESULT_VALUES,
    JsonTopic,
    decode_results,
    decode_station_counts,
)
from ridetally.operators.ranking import ranking_entry, top_n_arrays, collect_top_n
from ridetally.sources.folders import Folder
from ridetally.sources.scratch import cached
from ridetally.sources.stores import BatchLog, VersionedTable
from ridetally.sources.tables import SCHEMAS
from ridetally.sources.topics import Source
from ridetally.streaming.job import AggregationJob, PublishingJob, StreamJob

_SITE_DATE = ("site_id", "date")
SITE_POPULAR_STATION = JsonTopic(
    "site-popular-station-topic",
    "site_id bigint, date string, station string, trips bigint",
    _SITE_DATE,
)
SITE_TOP_THREE = JsonTopic(
    "site-top3-stations-topic",
    "site_id bigint, date string, stations array<string>, counts array<bigint>",
    _SITE_DATE,
)


class ResultReader(StreamJob):
    """Upsert the latest valid value for each site, JSON result topic and date into ``table``.

    Each row stores its log position, so an older record never overwrites a newer one, regardless of
    batch order. Malformed records delete nothing and go to the ``unreadable`` dead-letter log.
    """

    def __init__(
        self, source: Source, folder: Folder, progress_dir: str, application_id: str
    ):
        super().__init__(source, progress_dir, application_id)
        schema = (
            "site_id bigint, topic string, date string, averageDuration double, trips bigint, station string, "
            "stations array<string>, msg_time timestamp, partition_id bigint, msg_offset bigint"
        )
        self.table = VersionedTable(
            folder / "current", schema, ["site_id", "topic", "date"], cluster_by="date"
        )
        self.unreadable = BatchLog(folder / "unreadable", SCHEMAS["result_messages"])

    def _writer(self) -> DataStreamWriter:
        return self.source.stream().writeStream.foreachBatch(self._on_batch)

    def _on_batch(self, records: DataFrame, batch_id: int) -> None:
        with cached(decode_results(records)) as decoded:
            self.unreadable.append(
                decoded.filter(~F.col("readable")).select(records.columns), batch_id
            )
            valid_records = decoded.filter("readable").withColumnRenamed(
                "msg_key", "date"
            )
            updates = valid_records.select(*self.table.keys, *RESULT_VALUES, *LOG_ORDER)
            existing_rows = self.table.read(before=batch_id, near=updates)
            self.table.upsert(
                filter_newer_updates(updates, existing_rows, self.table.keys), batch_id
            )

    def _has_output(self) -> bool:
        return not (self.table.is_empty() and self.unreadable.is_empty())


class PopularFromCounts(PublishingJob, AggregationJob):
    """Publish the station with the highest count ever published per site and date, breaking ties by log order."""

    def _aggregate(self, records: DataFrame) -> DataFrame:
        station_counts = decode_station_counts(records).withColumn(
            "precedence", log_position()
        )
        top_stations = station_counts.groupBy(*_SITE_DATE).agg(
            F.min(ranking_entry()).alias("best")
        )
        return top_stations.select(*_SITE_DATE, "best.station", "best.trips")

    def _hand_on(self, updated_rows: DataFrame, batch_id: int) -> None:
        self.sink.publish(SITE_POPULAR_STATION.encode(updated_rows), batch_id)


class TopThreeFromCounts(PublishingJob, AggregationJob):
    """Publish the top three stations per site and date, ranked by their latest published counts.

    A replay can lower a count, so any station may re-enter the top three. All latest counts are therefore
    stored in a table clustered by date, and the dates affected by a batch are read back and re-ranked.
    """

    def _aggregate(self, records: DataFrame) -> DataFrame:
        return (
            decode_station_counts(records)
            .withColumn("position", log_position())
            .groupBy(*_SITE_DATE, "station")
            .agg(
                F.max_by("trips", "position").alias("trips"),
                F.min("position").alias("precedence"),
            )
        )

    def _hand_on(self, updated_rows: DataFrame, batch_id: int) -> None:
        table = self._state_table(
            "last_counts",
            updated_rows.schema,
            [*_SITE_DATE, "station"],
            cluster_by="date",
        )
        table.upsert(updated_rows, batch_id)
        affected_keys = updated_rows.select(*_SITE_DATE).distinct()
        station_counts = table.read(near=affected_keys).join(
            affected_keys, list(_SITE_DATE), "left_semi"
        )
        rankings = collect_top_n(station_counts, _SITE_DATE).select(
            *_SITE_DATE, *top_n_arrays()
        )
        self.sink.publish(SITE_TOP_THREE.encode(rankings), batch_id)
