"""Topic sources and sinks, backed by Kafka or by folders that emulate it.

A source yields log records (``partition_id, msg_offset, msg_time, msg_key, msg_value``). A sink accepts
messages (``topic, key, value``, with binary keys and values). Jobs can use either backend for each.
"""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ridetally.functions.log_order import (
    fits_packed_position,
    log_position,
    packed_position,
)
from ridetally.operators.compaction import get_latest_per_key
from ridetally.sources.folders import Folder
from ridetally.sources.stores import BatchLog, VersionedTable
from ridetally.sources.tables import SCHEMAS, table_path

_CONNECTOR = "kafka"
_MESSAGE_KEY = ("topic", "key")
# By default, the file source skips files a week older than the latest one, which would drop log records.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


class Source(Protocol):
    """A log that supports both batch and streaming reads."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all currently stored records."""

    def read_since(self, epoch_seconds: int) -> DataFrame:
        """Read the records appended at or after the given Unix timestamp."""

    def stream(self) -> DataFrame:
        """Stream the records, starting from the earliest."""

    def position(self) -> Column:
        """Return a sort key that puts the currently stored records in log order. Streams use ``log_position``."""


class Sink(Protocol):
    """A set of keyed topics with last-write-wins semantics."""

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish messages. Each key's messages come from one task, in order. Replaying a batch changes no values."""

    def read(self) -> DataFrame:
        """Read all published messages, with a ``sequence`` column that orders them within each key."""

    def read_compacted(self) -> DataFrame:
        """Like :meth:`read`, but may omit messages superseded by a later message with the same key."""

    def stream(self) -> DataFrame:
        """Like :meth:`read`, but as a stream starting from the earliest message."""

    def end_offsets(self) -> DataFrame:
        """Return the record count (``records``) and ``end_offset`` for each ``topic`` and ``partition_id``."""

    def remembers_batches(self) -> bool:
        """Return whether the sink has committed batches and would skip a new job's first batches as replays."""


def read_latest_values(sink: Sink) -> DataFrame:
    """Return the latest published ``value`` for each ``topic`` and ``key``."""
    return get_latest_per_key(sink.read_compacted(), _MESSAGE_KEY, ["sequence"]).drop(
        "sequence"
    )


@dataclass(frozen=True)
class FolderSource:
    """A log stored as a Parquet file, or as an append-only folder of Parquet files, optionally in subfolders.

    Either ``files_per_batch`` or ``bytes_per_batch`` limits the size of a micro-batch, which holds at least one whole
    file; by default one batch reads all new files. ``options`` are passed through to Spark's reader.
    """

    spark: SparkSession
    path: str
    schema: str = SCHEMAS["trip_messages"]
    files_per_batch: int | None = None
    options: dict[str, str] = field(default_factory=dict)
    bytes_per_batch: int | None = None

    @classmethod
    def of_table(
        cls, spark: SparkSession, data_dir: str, name: str = "trip_messages"
    ) -> "FolderSource":
        """Create a source for one of the log tables in ``data_dir``."""
        return cls(spark, table_path(data_dir, name), SCHEMAS[name])

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .options(**self._reader_options())
            .parquet(self.path)
        )

    def read_since(self, epoch_seconds: int) -> DataFrame:
        return self.read().filter(
            F.col("msg_time") >= F.timestamp_seconds(F.lit(epoch_seconds))
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).options(
            **self._reader_options()
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        # The file source rejects the path of a single file, but accepts a glob that matches only that file.
        parent, separator, name = self.path.rpartition("/")
        return reader.parquet(
            f"{parent}{separator}{{{name}}}"
            if Folder(self.spark, self.path).is_file()
            else self.path
        )

    def position(self) -> Column:
        """Return the packed position if all stored records fit. Parquet footers normally answer this without a scan."""
        return (
            packed_position()
            if self.read().filter(~fits_packed_position()).isEmpty()
            else log_position()
        )

    def verified(self) -> "FolderSource":
        """Validate that the declared columns exist and return ``self``. Spark silently reads missing ones as null."""
        df = self.read()
        if not df.isEmpty():
            missing_cols = set(df.columns) - set(
                self.spark.read.parquet(self.path, recursiveFileLookup=True).columns
            )
            if missing_cols:
                raise ValueError(
                    f"{self.path} is not a log: it lacks {', '.join(sorted(missing_cols))}"
                )
        return self

    def _reader_options(self) -> dict[str, str]:
        return {
            "recursiveFileLookup": "true",
            **_NO_FILE_AGE_LIMIT_OPTIONS,
            **self.options,
        }


@dataclass(frozen=True)
class FolderSink:
    """Topics stored as ``batch=<id>/topic=<name>`` folders. Each batch commits exactly once, atomically across topics.

    Every ``compact_every`` batch ids, the latest message per key is upserted into a compacted table next to the log, so
    that the cost of reading current values scales with the number of keys rather than the full history.
    """

    folder: Folder
    compact_every: int = 64

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        # Rebalancing writes one file per batch for a small topic and splits a large topic across tasks.
        indexed_df = messages.withColumn("place", F.monotonically_increasing_id())
        self._log().append(indexed_df.hint("rebalance", "topic"), batch_id)
        table, last_compacted_id = self._compacted()
        if batch_id - (last_compacted_id or 0) >= self.compact_every:
            recent_df = self._sequenced(self._log().read(after=last_compacted_id))
            table.upsert(
                get_latest_per_key(recent_df, _MESSAGE_KEY, ["sequence"]), batch_id
            )

    def read(self) -> DataFrame:
        return self._sequenced(self._log().read())

    def read_compacted(self) -> DataFrame:
        table, last_compacted_id = self._compacted()
        recent_df = self._sequenced(self._log().read(after=last_compacted_id))
        return (
            recent_df
            if last_compacted_id is None
            else table.read(before=last_compacted_id + 1).unionByName(recent_df)
        )

    def stream(self) -> DataFrame:
        reader = self.folder.spark.readStream.schema(
            "key binary, value binary, place bigint"
        ).options(**_NO_FILE_AGE_LIMIT_OPTIONS)
        messages = reader.parquet(self.folder.path, recursiveFileLookup=True)
        batch, topic = (
            F.regexp_extract("_metadata.file_path", r".*/batch=(\d+)/topic=([^/]+)/", n)
            for n in (1, 2)
        )
        return self._sequenced(
            messages.withColumns({"batch": batch.cast("bigint"), "topic": topic})
        )

    def end_offsets(self) -> DataFrame:
        """Treat each topic as a single partition whose end offset is its message count."""
        counts_df = self.read().groupBy("topic").count()
        return counts_df.selectExpr(
            "topic", "0L AS partition_id", "count AS records", "count AS end_offset"
        )

    def remembers_batches(self) -> bool:
        return not self._log().is_empty()

    def _log(self) -> BatchLog:
        return BatchLog(
            self.folder,
            "topic string, key binary, value binary, place bigint",
            ["topic"],
        )

    def _compacted(self) -> tuple[VersionedTable, int | None]:
        """Return the compacted table, partitioned by key prefix (usually a date), and the last batch id it covers."""
        schema = "topic string, key binary, value binary, sequence struct<batch: bigint, place: bigint>"
        table = VersionedTable(
            self.folder / "_compacted",
            schema,
            _MESSAGE_KEY,
            cluster_by="substring(key, 1, 10)",
        )
        return table, max(table.versions(), default=None)

    @staticmethod
    def _sequenced(messages: DataFrame) -> DataFrame:
        return messages.select(
            "topic", "key", "value", F.struct("batch", "place").alias("sequence")
        )


def from_kafka_layout(records: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert Kafka connector rows to log records with string keys and values, prepending any ``extra_cols``."""
    return records.select(
        *extra_cols,
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka topic source. Requires Spark's Kafka connector, to which ``options`` are passed through.

    To read a site's result topics, pass a comma-separated ``topic`` and a ``site_id``; records then have both columns.
    """

    spark: SparkSession
    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)
    site_id: int | None = None

    def connector_options(self) -> dict[str, str]:
        """Return options that by default start at the earliest offset and split large partitions across all cores."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def read_since(self, epoch_seconds: int) -> DataFrame:
        start_options = {
            "startingTimestamp": str(1000 * epoch_seconds),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return self._load(self.spark.read.options(**start_options)).filter(
            F.unix_seconds("msg_time") >= epoch_seconds
        )

    def stream(self) -> DataFrame:
        return self._load(self.spark.readStream)

    def position(self) -> Column:
        return log_position()

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        extra_cols = (
            []
            if self.site_id is None
            else [F.lit(self.site_id).cast("bigint").alias("site_id"), F.col("topic")]
        )
        return from_kafka_layout(
            reader.format(_CONNECTOR).options(**self.connector_options()).load(),
            *extra_cols,
        )


@dataclass(frozen=True)
class KafkaSink:
    """A Kafka sink with at-least-once delivery: a batch replayed after a crash is resent with the same values."""

    spark: SparkSession
    servers: str
    topics: tuple[str, ...]
    options: dict[str, str] = field(default_factory=dict)

    def connector_options(self) -> dict[str, str]:
        """Return the connector options shared by the writer and the reader."""
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        messages.write.format(_CONNECTOR).options(**self.connector_options()).mode(
            "append"
        ).save()

    def read(self) -> DataFrame:
        return self._load(self.spark.read).selectExpr(
            "topic", "key", "value", "offset AS sequence"
        )

    def read_compacted(self) -> DataFrame:
        """Same as :meth:`read`, because the broker handles log compaction."""
        return self.read()

    def stream(self) -> DataFrame:
        return self._load(self.spark.readStream).selectExpr(
            "topic", "key", "value", "offset AS sequence"
        )

    def end_offsets(self) -> DataFrame:
        partitions = self._load(self.spark.read).groupBy(
            "topic", F.expr("bigint(partition) AS partition_id")
        )
        return partitions.agg(
            F.count("*").alias("records"), (F.max("offset") + 1).alias("end_offset")
        )

    def remembers_batches(self) -> bool:
        return False

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = {
            "subscribe": ",".join(self.topics),
            "startingOffsets": "earliest",
            **self.connector_options(),
        }
        return reader.format(_CONNECTOR).options(**options).load()
