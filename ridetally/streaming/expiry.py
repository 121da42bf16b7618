"""Trip analytics for a topic whose records may expire while the application is down."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridetally.functions.log_order import log_position
from ridetally.operators.messages import RESULT_TOPICS, Topic
from ridetally.operators.tallies import DEPARTURE
from ridetally.sources.topics import Sink, Source
from ridetally.streaming.application import TripAnalytics, build_state_update

EARLIEST, FAIL = "earliest", "fail"


class ExpiryAwareAnalytics(TripAnalytics):
    """:class:`TripAnalytics` that also saves its offset for each partition and validates it on every start.

    If a partition's earliest offset is past the saved one, ``rule`` sets the reset policy: ``earliest`` resumes there,
    keeps all aggregates and records the gap in :meth:`resets`; ``fail`` raises on start. The check reads offsets from
    the stored log. The Kafka connector requires ``failOnDataLoss=false`` to resume.
    """

    def __init__(
        self,
        source: Source,
        sink: Sink,
        progress_dir: str,
        application_id: str,
        topics: Sequence[Topic] = RESULT_TOPICS,
        rule: str = EARLIEST,
    ):
        if rule not in (EARLIEST, FAIL):
            raise ValueError(
                f"the rule for expired offsets is {EARLIEST} or {FAIL}, not {rule}"
            )
        super().__init__(source, sink, progress_dir, application_id, topics)
        self.rule = rule
        schema = "partition_id bigint, saved_offset bigint"
        self._offsets = self._state_table("offsets", schema, ["partition_id"])
        self._resets = self._state_table(
            "resets",
            f"{schema}, resumed_offset bigint",
            ["partition_id", "saved_offset"],
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Apply the reset policy to partitions whose saved offset has expired, then start the query."""
        if not self._offsets.is_empty():
            earliest = (
                self.source.read()
                .groupBy("partition_id")
                .agg(F.min("msg_offset").alias("resumed_offset"))
            )
            expired = (
                self._offsets.read()
                .join(earliest, "partition_id")
                .filter("saved_offset < resumed_offset")
            )
            if self.rule == EARLIEST:
                self._resets.upsert(expired)
            elif gap := expired.first():
                raise ValueError(
                    f"offset {gap.saved_offset} of partition {gap.partition_id} has expired unread"
                )
        return super().start(every)

    def resets(self) -> DataFrame:
        """Return the offset reset history as ``partition_id``, ``saved_offset`` and ``resumed_offset``."""
        return self._resets.read()

    def _needs_order(self) -> bool:
        return True

    def _bookings(self) -> list[Column]:
        """Add a state update for every record, valid or not, keyed by null date and partition and ordered by offset."""
        by_offset = log_position().withField("msg_time", F.timestamp_seconds(F.lit(0)))
        return [
            *super()._bookings(),
            build_state_update(
                F.lit(DEPARTURE), None, F.col("partition_id"), by_offset, None
            ),
        ]

    def _hand_on(self, updated_rows: DataFrame, batch_id: int) -> None:
        latest_offsets = updated_rows.filter(F.col("date").isNull()).select(
            "last_departure.*"
        )
        super()._hand_on(updated_rows.filter(F.col("date").isNotNull()), batch_id)
        self._offsets.upsert(
            latest_offsets.selectExpr("partition_id", "msg_offset + 1 AS saved_offset"),
            batch_id,
        )
