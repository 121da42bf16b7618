"""Incrementally maintained table of duration totals by date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.functions.clock import utc_date
from ridetally.operators.decoding import (
    decode_trips,
    inspect_messages,
    with_trip_columns,
)
from ridetally.sources.folders import Folder
from ridetally.sources.scratch import materialize
from ridetally.sources.stores import VersionedTable

_TOTALS_SCHEMA = "date string, totalDuration double, count bigint"
_ADDITIVE_COLUMNS = ("totalDuration", "count")
_PROGRESS_SCHEMA = (
    "partition_id bigint, last_offset bigint, last_time timestamp, records bigint"
)
_VERSIONS_PER_RUN = 10**8


def _duration_aggregates() -> list[Column]:
    return [
        F.sum("duration").alias("totalDuration"),
        F.count("duration").alias("count"),
    ]


def _progress_aggregates(
    offset_col: str, time_col: str, record_count: Column
) -> list[Column]:
    return [
        F.max(offset_col).alias("last_offset"),
        F.max(time_col).alias("last_time"),
        record_count.alias("records"),
    ]


class DurationTotals:
    """Stores duration sums and counts by date. Unlike averages, these can be updated without rereading earlier loads.

    Use either :meth:`merge` (numbered loads) or :meth:`merge_months` (a growing log) on a given table, not both.
    """

    def __init__(self, folder: Folder):
        self.table = VersionedTable(
            folder, f"{_TOTALS_SCHEMA}, loads array<bigint>", ["date"]
        )
        self._journal = VersionedTable(
            folder / "journal", f"load int, {_TOTALS_SCHEMA}, {_PROGRESS_SCHEMA}"
        )

    def merge(self, load_number: int, records: DataFrame) -> None:
        """Add a load of log records to the daily totals. Load numbers must increase; a repeated number is ignored."""
        self._add(
            decode_trips(records).groupBy("date").agg(*_duration_aggregates()),
            load_number,
            load_number,
        )

    def merge_months(self, log: DataFrame) -> None:
        """Merge unprocessed records as one load per UTC arrival month (yyyyMM), oldest first.

        The log may end mid-month: a later run adds the remaining records to that month's load. A record is new if its
        offset or timestamp exceeds its partition's high-water mark. Late records that exceed neither cannot be
        distinguished from merged records, so the run fails rather than silently dropping them.

        New totals and high-water marks are first journaled in one commit, so the next run can recover from a crash.
        """
        self._apply_journal()
        progress = self._journal.read().groupBy("partition_id")
        progress = materialize(
            progress.agg(
                *_progress_aggregates("last_offset", "last_time", F.sum("records"))
            )
        )
        arrival_date = utc_date("msg_time")
        trip_date = F.when(F.col("reason").isNull(), F.col("date")).alias("date")
        new_totals = (
            with_trip_columns(
                inspect_messages(
                    log if self._journal.is_empty() else self._beyond(log, progress)
                )
            )
            .groupBy(
                (100 * F.year(arrival_date) + F.month(arrival_date)).alias("load"),
                trip_date,
                "partition_id",
            )
            .agg(
                *_duration_aggregates(),
                *_progress_aggregates("msg_offset", "msg_time", F.count("*")),
            )
        )
        self._journal.replace(
            new_totals.unionByName(progress, allowMissingColumns=True)
        )
        self._apply_journal()

    def read(self) -> DataFrame:
        """Return the totals and ``averageDuration`` per date. The average is 0 for dates with no valid durations."""
        average = F.zeroifnull(F.try_divide("totalDuration", "count")).alias(
            "averageDuration"
        )
        load_count = F.size("loads").cast("bigint").alias("loads")
        return self.table.read().select(
            "date", "totalDuration", "count", average, load_count
        )

    @staticmethod
    def _beyond(log: DataFrame, progress: DataFrame) -> DataFrame:
        """Return unprocessed records. Scan only position columns to find the first, so older payloads are not read."""
        is_processed = F.expr(
            "coalesce(msg_offset <= last_offset AND msg_time <= last_time, false)"
        )
        log_with_progress = log.join(progress, "partition_id", "left")
        partition_stats = log_with_progress.groupBy("partition_id", "records").agg(
            F.count_if(is_processed).alias("old"),
            F.min(F.when(~is_processed, F.unix_micros("msg_time"))).alias("first_new"),
        )
        max_late_count, first_new_micros = partition_stats.agg(
            F.max(F.col("old") - F.col("records")), F.min("first_new")
        ).first()
        if max_late_count and max_late_count > 0:
            raise ValueError(
                "the log has gained records behind those already merged; build the totals anew"
            )
        start_time = F.timestamp_micros(F.lit(first_new_micros).cast("bigint"))
        return log_with_progress.filter(
            (F.col("msg_time") >= start_time) & ~is_processed
        ).select(log.columns)

    def _apply_journal(self) -> None:
        for journal_version in self._journal.versions()[-1:]:
            journal_totals = self._journal.read().filter(F.col("date").isNotNull())
            for (load_number,) in sorted(
                journal_totals.select("load").distinct().collect()
            ):
                load_totals = journal_totals.filter(
                    F.col("load") == load_number
                ).groupBy("date")
                load_totals = load_totals.agg(
                    *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
                )
                self._add(
                    load_totals,
                    load_number,
                    journal_version * _VERSIONS_PER_RUN + load_number,
                )

    def _add(self, load_totals: DataFrame, load_number: int, version: int) -> None:
        stored = self.table.read().select("date", F.struct("*").alias("stored"))
        sums = (
            (F.zeroifnull(name) + F.zeroifnull(f"stored.{name}")).alias(name)
            for name in _ADDITIVE_COLUMNS
        )
        loads = F.array_union(
            F.coalesce("stored.loads", F.array()),
            F.array(F.lit(load_number).cast("bigint")),
        )
        self.table.upsert(
            load_totals.join(stored, "date", "left").select(
                "date", *sums, loads.alias("loads")
            ),
            version,
        )
