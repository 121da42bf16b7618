"""Ingest the raw stream into a table of decoded trips, so that downstream jobs need not parse the JSON again."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ridetally.functions.clock import parse_date
from ridetally.operators.decoding import decode_trips, drop_raw_columns
from ridetally.sources.folders import Folder
from ridetally.sources.topics import Source
from ridetally.streaming.job import StreamJob

_SCHEMA = (
    "partition_id bigint, msg_offset bigint, trip_id bigint, date string, start_time string, end_time string, "
    "duration double, from_station string, to_station string, day string"
)


def _day_partition(date: Column) -> Column:
    """Return the partition value for an unvalidated date key. All invalid dates share the ``other`` partition."""
    return F.when(parse_date(date).isNotNull(), date).otherwise("other")


class TripLanding(StreamJob):
    """Append each trip exactly once to a Parquet table partitioned by day.

    Spark's file sink logs the files of every committed batch, and readers see only those files.
    """

    def __init__(
        self, source: Source, folder: Folder, progress_dir: str, application_id: str
    ):
        super().__init__(source, progress_dir, application_id)
        self.folder = folder

    def read(self, date: str | None = None) -> DataFrame:
        """Read the stored trips, optionally filtering to one date key with partition pruning."""
        trips = self.source.spark.read.schema(_SCHEMA).parquet(self.folder.path)
        if date is not None:
            trips = trips.filter(
                (F.col("day") == _day_partition(F.lit(date))) & (F.col("date") == date)
            )
        return trips.drop("day")

    def _writer(self) -> DataStreamWriter:
        trips = drop_raw_columns(decode_trips(self.source.stream())).withColumn(
            "day", _day_partition(F.col("date"))
        )
        # Rebalance so that a small partition is written as one file and a skewed one is split across tasks.
        writer = trips.hint("rebalance", "day").writeStream
        return (
            writer.format("parquet").partitionBy("day").option("path", self.folder.path)
        )

    def _has_output(self) -> bool:
        return bool(self.folder.names())
