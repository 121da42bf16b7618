"""Log compaction: reduce a log of updates to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetally.functions.log_order import LOG_ORDER, log_position


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the latest row per key. Each task shuffles only one row per key, regardless of its input size."""
    latest_first_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_cols))
    return (
        df.withColumn("age", F.row_number().over(latest_first_window))
        .filter("age = 1")
        .drop("age")
    )


def compact_log(records: DataFrame, topic_cols: Sequence[str]) -> DataFrame:
    """Return the latest record per topic and ``msg_key``, with the number of records it ``superseded``.

    ``topic_cols`` lists the columns that identify a topic. Values are not validated, records with a
    null key are dropped, and duplicates of the same partition and offset count once.
    """
    return (
        records.filter(F.col("msg_key").isNotNull())
        .groupBy(*topic_cols, "msg_key")
        .agg(
            F.max(F.struct(*LOG_ORDER, "msg_value")).alias("last"),
            (F.count_distinct("partition_id", "msg_offset") - 1).alias("superseded"),
        )
        .select(*topic_cols, "msg_key", "last.*", "superseded")
    )


def filter_newer_updates(
    updates: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest update per key, skipping keys already stored at the same or a later log position."""
    stored_positions = stored.select(*keys, log_position().alias("stored_position"))
    is_newer = F.col("stored_position").isNull() | (
        log_position() > F.col("stored_position")
    )
    return (
        get_latest_per_key(updates, keys)
        .join(stored_positions, list(keys), "left")
        .filter(is_newer)
        .select(updates.columns)
    )
