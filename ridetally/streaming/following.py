"""Tail result topics record by record, without decoding them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ridetally.functions.log_order import LOG_ORDER, POSITION_TYPE, log_position
from ridetally.operators.running import compute_range_slices, running_totals
from ridetally.sources.folders import Folder
from ridetally.sources.scratch import spooled
from ridetally.sources.stores import BatchLog
from ridetally.sources.topics import Source
from ridetally.streaming.job import StreamJob

_PARTITION = ["site_id", "topic", "partition_id"]
_PARTITION_FIELDS = "site_id bigint, topic string, partition_id bigint"


class TopicFollower(StreamJob):
    """Append each record of ``topics`` to a transcript exactly once, numbered per site, topic and partition.

    Line numbers follow log order. An out-of-order record is dropped if it duplicates one already written, and
    otherwise gets the next line number. The job never writes to its source and uses its own application id.
    """

    def __init__(
        self,
        source: Source,
        topics: Sequence[str],
        folder: Folder,
        progress_dir: str,
        application_id: str,
    ):
        super().__init__(source, progress_dir, application_id)
        self.topics = list(topics)
        self._transcript = BatchLog(
            folder,
            f"{_PARTITION_FIELDS}, msg_offset bigint, line_no bigint, line string",
        )
        schema = f"{_PARTITION_FIELDS}, lines bigint, end_offset bigint, last {POSITION_TYPE}"
        self._partitions = self._state_table("partitions", schema, _PARTITION)

    def shown(self) -> DataFrame:
        """Return all records written so far, with ``line_no`` and ``line`` (the value, or the string ``null``)."""
        return self._transcript.read().drop("batch")

    def end_offsets(self) -> DataFrame:
        """Return each consumed partition's number of ``lines`` and ``end_offset`` (highest offset seen plus one)."""
        return self._partitions.read().drop("last")

    def _writer(self) -> DataStreamWriter:
        line = F.coalesce("msg_value", F.lit("null")).alias("line")
        records = self.source.stream().filter(F.col("topic").isin(self.topics))
        return records.select(
            *_PARTITION, "msg_offset", "msg_time", line
        ).writeStream.foreachBatch(self._on_batch)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with spooled(batch.distinct(), self.source.spark) as records:
            new_records = records.join(
                self._partitions.read(before=batch_id), _PARTITION, "left"
            ).fillna(0, ["lines"])
            if not new_records.filter(log_position() <= F.col("last")).isEmpty():
                existing_lines = self._transcript.read().filter(
                    F.col("batch") < batch_id
                )
                new_records = new_records.join(
                    existing_lines, [*_PARTITION, "msg_offset"], "left_anti"
                )
            slices = compute_range_slices(records, LOG_ORDER)
            numbered = running_totals(
                new_records.withColumn("place", F.lit(1)), _PARTITION, ["place"], slices
            )
            lines = numbered.selectExpr(
                *_PARTITION, "msg_offset", "lines + place AS line_no", "line"
            )
            self._transcript.append(lines, batch_id)
            partition_state = new_records.groupBy(*_PARTITION).agg(
                (F.max("lines") + F.count("*")).alias("lines"),
                F.max(F.greatest("end_offset", F.col("msg_offset") + 1)).alias(
                    "end_offset"
                ),
                F.max(F.greatest("last", log_position())).alias("last"),
            )
            self._partitions.upsert(partition_state, batch_id)

    def _has_output(self) -> bool:
        return not self._transcript.is_empty()
