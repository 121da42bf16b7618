"""Jobs that publish as a custom watermark on log time advances, rather than after every batch.

Time is divided into fixed intervals called ticks. The watermark is the earliest tick with unread records in the source,
or the latest tick read if there are none, and all earlier ticks are complete. Batches may therefore read the stored
records in any order, such as one partition or file at a time. Only a record appended behind the watermark is treated
as arriving at the watermark, so published results are never invalidated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ridetally.functions.clock import SECONDS_PER_DAY, floor_div, parse_date
from ridetally.operators.decoding import inspect_messages, with_trip_columns
from ridetally.operators.messages import JsonTopic
from ridetally.operators.tallies import duration_sums, row_average
from ridetally.sources.folders import Folder
from ridetally.sources.scratch import spooled
from ridetally.sources.stores import BatchLog
from ridetally.sources.topics import Sink, Source
from ridetally.streaming.job import PublishingJob

DATE_UPDATES = JsonTopic(
    "date-updates-topic",
    "date string, interval_end bigint, tripsCount bigint, averageDuration double",
)
CLOSED_DATES = JsonTopic(
    "closed-dates-topic", "date string, tripsCount bigint, averageDuration double"
)

_SUMS = ("tripsCount", "duration_total", "durations")
_SUM_FIELDS = "tripsCount bigint, duration_total double, durations bigint"
_DEAD_LETTER_COLUMNS = ("partition_id", "msg_offset", "reason", "msg_value")
_TICK_SCHEMA = "tick bigint, records bigint"


def _trip_sums() -> list[Column]:
    return [F.count("*").alias("tripsCount"), *duration_sums()]


def _pooled_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUMS]


def _get_min_tick(ticks: DataFrame) -> int | None:
    return ticks.agg(F.min("tick")).first()[0]


def _tick_literal(tick: int | None) -> Column:
    return F.lit(tick).cast("bigint")


class PacedJob(PublishingJob):
    """Base class that tracks a watermark by comparing consumed and source record counts for each open tick."""

    def __init__(
        self,
        source: Source,
        sink: Sink,
        progress_dir: str,
        application_id: str,
        tick_seconds: int,
    ):
        super().__init__(source, sink, progress_dir, application_id)
        self.tick_seconds = tick_seconds
        self._open_ticks = self._state_table("open_ticks", _TICK_SCHEMA)
        self._census = self._state_table("census", _TICK_SCHEMA)
        self._has_counted = False

    def _tick(self) -> Column:
        return floor_div(F.unix_seconds("msg_time"), self.tick_seconds).alias("tick")

    def _clock(self, version: int) -> int | None:
        """Return the watermark (earliest open tick) before ``version``, or None if no record had been read."""
        return _get_min_tick(self._open_ticks.read(before=version))

    def _advance_clock(
        self, batch_sums: DataFrame, version: int
    ) -> tuple[Column, Column]:
        """Record a batch's ``tripsCount`` per ``tick`` and return the previous and new watermarks.

        The new watermark is persisted first, so a replayed batch sees the same value even if the log has grown.
        """
        watermark = self._clock(version)
        if version not in self._open_ticks.versions():
            consumed = self._open_ticks.read().union(
                batch_sums.select("tick", "tripsCount")
            )
            is_open = F.coalesce(F.col("tick") >= _tick_literal(watermark), F.lit(True))
            consumed = (
                consumed.filter(is_open)
                .groupBy("tick")
                .agg(F.sum("records").alias("records"))
            )
            max_tick = consumed.agg(F.max("tick")).first()[0]
            new_watermark = F.least(
                _tick_literal(max_tick),
                _tick_literal(
                    self._first_unread(consumed, watermark, is_open, version)
                ),
            )
            watermark_row = self.source.spark.range(1).select(new_watermark, F.lit(0))
            self._open_ticks.replace(
                consumed.union(watermark_row).filter(F.col("tick") >= new_watermark),
                version,
            )
        return _tick_literal(watermark), _tick_literal(self._clock(version + 1))

    def _first_unread(
        self, consumed: DataFrame, watermark: int | None, is_open: Column, version: int
    ) -> int | None:
        """Return the earliest open tick with unread records, if any. A backlog is counted once, from timestamps only.
        Source counts are refreshed once it is drained, and after a restart because records may have expired.
        """

        def find_first_incomplete_tick() -> int | None:
            deltas = (
                self._census.read()
                .filter(is_open)
                .union(consumed.select("tick", -F.col("records")))
            )
            return _get_min_tick(
                deltas.groupBy("tick")
                .agg(F.sum("records").alias("unread"))
                .filter("unread > 0")
            )

        if (
            not self._has_counted
            or (unread_tick := find_first_incomplete_tick()) is None
        ):
            records = (
                self.source.read()
                if watermark is None
                else self.source.read_since(watermark * self.tick_seconds)
            )
            self._census.replace(
                records.groupBy(self._tick()).agg(F.count("*").alias("records")),
                version,
            )
            unread_tick, self._has_counted = find_first_incomplete_tick(), True
        return unread_tick


class ThrottledUpdates(PacedJob):
    """Publish a date's running count and average once for each interval in which a trip for that date arrived.

    The latest interval may be incomplete, so it is buffered until a later one begins or :meth:`flush` is called.
    Batches use even version numbers, reserving the following odd number for a flush.
    """

    def __init__(
        self,
        source: Source,
        sink: Sink,
        progress_dir: str,
        application_id: str,
        interval_seconds: int = 30,
    ):
        super().__init__(source, sink, progress_dir, application_id, interval_seconds)
        # Partial sums for open intervals. Rows with a null tick hold each date's last published totals.
        self._sums = self._state_table(
            "sums", f"date string, tick bigint, {_SUM_FIELDS}"
        )

    def flush(self) -> None:
        """Publish and close the buffered interval. Call this once the input has ended and the query has caught up.

        Late records for that interval are counted in the next one.
        """
        if versions := self._open_ticks.versions():
            version = versions[-1] | 1
            next_tick = self._open_ticks.read().agg(
                (F.max("tick") + 1).alias("tick"), _tick_literal(0).alias("records")
            )
            self._open_ticks.replace(next_tick, version)
            self._publish_complete(
                self._sums.read(before=version),
                _tick_literal(self._clock(version + 1)),
                version,
            )

    def published(self) -> DataFrame:
        """Return all published updates."""
        return DATE_UPDATES.decode(self.sink.read())

    def _settings(self) -> dict[str, object]:
        return {"interval_seconds": self.tick_seconds}

    def _writer(self) -> DataStreamWriter:
        return self.source.stream().writeStream.foreachBatch(self._on_batch)

    def _on_batch(self, records: DataFrame, batch_id: int) -> None:
        date = F.when(F.col("reason").isNull(), F.col("date")).alias("date")
        version = 2 * batch_id
        aggregated = (
            with_trip_columns(inspect_messages(records))
            .groupBy(date, self._tick())
            .agg(*_trip_sums())
        )
        with spooled(aggregated, self.source.spark) as batch_sums:
            previous_watermark, watermark = self._advance_clock(batch_sums, version)
            valid_sums = batch_sums.filter(F.col("date").isNotNull()).withColumn(
                "tick", F.greatest("tick", previous_watermark)
            )
            self._publish_complete(
                valid_sums.unionByName(self._sums.read(before=version)),
                watermark,
                version,
            )

    def _publish_complete(
        self, sums: DataFrame, watermark: Column, version: int
    ) -> None:
        """Publish running totals for the intervals before the watermark, then compact their state.

        Each date's window partition holds only its totals and one row per interval, regardless of trip volume.
        """
        tick = F.col("tick")
        date_window = Window.partitionBy("date").orderBy("tick")
        updates = (
            sums.groupBy("date", "tick")
            .agg(*_pooled_sums())
            .withColumns({name: F.sum(name).over(date_window) for name in _SUMS})
            .filter(tick < watermark)
            .withColumns(
                {
                    "interval_end": (tick + 1) * self.tick_seconds,
                    "averageDuration": row_average(),
                }
            )
        )
        self.sink.publish(DATE_UPDATES.encode(updates), version)
        open_tick = F.when(tick >= watermark, tick).alias("tick")
        self._sums.replace(
            sums.groupBy("date", open_tick).agg(*_pooled_sums()), version
        )


class ClosedDates(PacedJob):
    """Publish each date's final count and average once, when the watermark is ``grace_days`` past the date's end.

    Only ``open_dates`` stay in state. Rejected records go to the ``set_aside`` dead-letter log with a reason: ``late``,
    ``no_real_date`` or the decoding failure. Spark's built-in watermark is unsuitable because it only closes
    windows on the watermarked column, whereas here arrival time closes a date taken from the message payload.
    """

    def __init__(
        self,
        source: Source,
        sink: Sink,
        dlq_folder: Folder,
        progress_dir: str,
        application_id: str,
        grace_days: int = 3,
    ):
        super().__init__(source, sink, progress_dir, application_id, SECONDS_PER_DAY)
        self.grace_days = grace_days
        self.set_aside = BatchLog(
            dlq_folder,
            "partition_id bigint, msg_offset bigint, reason string, msg_value string",
        )
        self.open_dates = self._state_table("open_dates", f"day date, {_SUM_FIELDS}")

    def _settings(self) -> dict[str, object]:
        return {"grace_days": self.grace_days}

    def _writer(self) -> DataStreamWriter:
        return self.source.stream().writeStream.foreachBatch(self._on_batch)

    def _on_batch(self, records: DataFrame, batch_id: int) -> None:
        stored_sums = self.open_dates.read(before=batch_id)
        cutoff_tick = F.unix_date("day") + 1 + self.grace_days
        is_late = (
            F.greatest(self._tick(), _tick_literal(self._clock(batch_id)))
            >= cutoff_tick
        )
        with spooled(
            self._sum_or_set_aside(records, is_late), self.source.spark
        ) as batch_sums:
            _, watermark = self._advance_clock(batch_sums, batch_id)
            valid_sums = batch_sums.filter(F.col("day").isNotNull()).select(
                stored_sums.columns
            )
            totals = valid_sums.union(stored_sums).groupBy("day").agg(*_pooled_sums())
            final_totals = totals.filter(cutoff_tick <= watermark).withColumns(
                {"date": F.col("day").cast("string"), "averageDuration": row_average()}
            )
            self.set_aside.append(
                batch_sums.filter(F.col("day").isNull()).select(*_DEAD_LETTER_COLUMNS),
                batch_id,
            )
            self.sink.publish(CLOSED_DATES.encode(final_totals), batch_id)
            self.open_dates.replace(totals.filter(cutoff_tick > watermark), batch_id)

    def _sum_or_set_aside(self, records: DataFrame, is_late: Column) -> DataFrame:
        """Aggregate valid trips by ``day`` and tick, keeping a separate row for each rejected record."""
        is_valid = F.col("reason").isNull()
        reject_reason = F.when(F.col("day").isNull(), "no_real_date").when(
            is_late, "late"
        )
        return (
            with_trip_columns(inspect_messages(records))
            .withColumn("day", parse_date("start_time"))
            .withColumn("reason", F.coalesce("reason", reject_reason))
            .groupBy(
                self._tick(),
                F.when(is_valid, F.col("day")).alias("day"),
                *(
                    F.when(~is_valid, F.col(name)).alias(name)
                    for name in _DEAD_LETTER_COLUMNS
                ),
            )
            .agg(*_trip_sums())
        )
