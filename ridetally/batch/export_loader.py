"""Load the trip export into an input topic folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.operators.messages import encode_trip_message
from ridetally.sources.folders import Folder
from ridetally.sources.topics import FolderSource


def load_export(lines: DataFrame, topic: Folder, load_id: str) -> DataFrame:
    """Append one JSON message per export line, without validation, and return the load's stored records.

    The load is staged, checked by row count, and then committed atomically. Each ``load_id`` is committed only once,
    so rerunning a crashed or completed load leaves each line in the topic exactly once.

    Each load gets its own partition and a single append time, and uses line numbers as offsets. Log order therefore
    matches export order even though tasks write in parallel.
    """

    def validate_row_count(staging_path: str) -> None:
        lines_read = lines.count()
        records_written = FolderSource(topic.spark, staging_path).read().count()
        if lines_read != records_written:
            raise RuntimeError(
                f"read {lines_read} lines but wrote {records_written} records; none was published"
            )

    load_name = f"load-{load_id}"
    if not (topic / load_name).exists():
        topic.create()
        existing_records = FolderSource(topic.spark, topic.path).read()
        next_partition_id = existing_records.agg(
            F.coalesce(F.max("partition_id") + 1, F.lit(0))
        ).first()[0]
        records = lines.select(
            F.lit(next_partition_id).cast("bigint").alias("partition_id"),
            F.col("line_id").alias("msg_offset"),
            F.current_timestamp().alias("msg_time"),
            F.lit(None).cast("string").alias("msg_key"),
            encode_trip_message().alias("msg_value"),
        )
        topic.commit(load_name, records, check=validate_row_count)
    return FolderSource(topic.spark, (topic / load_name).path).read()
