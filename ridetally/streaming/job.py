"""Base classes for streaming jobs: checkpointing per application id, triggers and state store configuration."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ridetally.session import is_local
from ridetally.sources.folders import Folder
from ridetally.sources.scratch import spooled
from ridetally.sources.stores import VersionedTable
from ridetally.sources.topics import Sink, Source

# Late data is always accepted, so state grows without bound and must be kept off the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset Spark configs, so that a query copies them when it starts."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition commits a state store every batch; 200 are far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def find_stale_state_folders(root: Folder) -> list[str]:
    """Return the state folders that are no longer needed, across all application ids under ``root``."""
    table_dirs = (
        root / app_id / name
        for app_id in root.names()
        for name in (root / app_id).names()
    )
    return sorted(
        path
        for table_dir in table_dirs
        for path in VersionedTable(table_dir, StructType()).superseded()
    )


class StreamJob(ABC):
    """Base class for a streaming query over a single source.

    Checkpoints and state are stored in ``progress_dir/application_id``. Reusing an id resumes from its
    checkpoint; a new id starts from the earliest record.
    """

    def __init__(self, source: Source, progress_dir: str, application_id: str):
        self.source = source
        self.progress = Folder(source.spark, progress_dir) / application_id
        self._state_tables: dict[str, VersionedTable] = {}

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``30 seconds``, or ``availableNow`` by default."""
        checkpoint = self.progress / "checkpoint"
        if not checkpoint.exists() and self._has_output():
            raise ValueError(
                f"the output holds batches of another run than the one in {self.progress.path}"
            )
        self._pin_settings()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._writer()
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
        )
        with _QUERY_START_LOCK, _apply_state_defaults(self.source.spark):
            return writer.start()

    def catch_up(self) -> Self:
        """Process every unread record, then stop."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def _state_table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        cluster_by: str | None = None,
    ) -> VersionedTable:
        """Get or create a state table that is kept outside Spark's state store and versioned by batch.

        A process only deletes stale versions that it wrote itself. The last few versions from each earlier process
        remain, and :func:`find_stale_state_folders` lists them.
        """
        table = VersionedTable(
            self.progress / name,
            schema,
            keys,
            self_cleaning=True,
            cluster_by=cluster_by,
        )
        return self._state_tables.setdefault(name, table)

    def _settings(self) -> dict[str, object]:
        """Return the settings that the saved state depends on, which must not change for an application id."""
        return {}

    def _pin_settings(self) -> None:
        """Persist the job type and settings on the first start, and raise if they differ on a restart."""
        current = ";".join(
            [
                type(self).__name__,
                *(f"{name}={value}" for name, value in self._settings().items()),
            ]
        )
        settings_dir = self.progress / "settings"
        for saved in settings_dir.names():
            if saved != current:
                raise ValueError(
                    f"{self.progress.path} was started as {saved}; {current} needs a new application id"
                )
        (settings_dir / current).create()

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer for the query and its sink."""

    @abstractmethod
    def _has_output(self) -> bool:
        """Return whether the output already contains batch ids, which a first run would mistake for its own."""


class AggregationJob(StreamJob):
    """Base class for a streaming aggregation that emits its updated rows after each micro-batch.

    After a crash, Spark replays the last batch with the same rows and id, so writes must be idempotent.
    """

    @abstractmethod
    def _aggregate(self, records: DataFrame) -> DataFrame:
        """Build the aggregation over the stream of log records."""

    @abstractmethod
    def _hand_on(self, updated_rows: DataFrame, batch_id: int) -> None:
        """Store or publish the rows updated by a batch."""

    def _writer(self) -> DataStreamWriter:
        return (
            self._aggregate(self.source.stream())
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, updated_rows: DataFrame, batch_id: int) -> None:
        """Materialize the updated rows so that state is updated exactly once, however many actions follow, if any.

        The rows are read back in the user's session, because a stateful query's session disables adaptive execution.
        """
        with spooled(updated_rows, self.source.spark) as materialized_rows:
            self._hand_on(materialized_rows, batch_id)


class PublishingJob(StreamJob):
    """Base class for a streaming job that publishes messages to a sink."""

    def __init__(
        self, source: Source, sink: Sink, progress_dir: str, application_id: str
    ):
        super().__init__(source, progress_dir, application_id)
        self.sink = sink

    def _has_output(self) -> bool:
        return self.sink.remembers_batches()
