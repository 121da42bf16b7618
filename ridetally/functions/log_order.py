"""Log ordering by append time, partition and offset, used for all tie-breaking and latest-record selection."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_ORDER = ("msg_time", "partition_id", "msg_offset")
POSITION_TYPE = "struct<msg_time: timestamp, partition_id: bigint, msg_offset: bigint>"

_MAX_PACKED_PARTITIONS = 10**5
_MAX_PACKED_OFFSETS = 10**13


def log_position() -> Column:
    """Return a record's log position as a sortable struct. Valid for any log."""
    return F.struct(*LOG_ORDER)


def fits_packed_position() -> Column:
    """Return whether a record's partition and offset are within the range :func:`packed_position` supports."""
    partition_in_range = F.col("partition_id").between(0, _MAX_PACKED_PARTITIONS - 1)
    return partition_in_range & F.col("msg_offset").between(0, _MAX_PACKED_OFFSETS - 1)


def packed_position() -> Column:
    """Pack a record's log position into one decimal. For batch jobs that have verified their records are in range.

    Spark uses sort-based aggregation for ``min`` or ``max`` of a struct, but hash aggregation for a
    decimal. This halves the runtime of count aggregations that also track the first and last trip.
    """
    range_error = F.raise_error(
        "the log gained a record that does not fit a packed position; run the job again"
    )
    packed_offset = F.col("partition_id") * _MAX_PACKED_OFFSETS + F.col("msg_offset")
    epoch_micros = F.unix_micros("msg_time").cast("decimal(19, 0)")
    return epoch_micros * (_MAX_PACKED_PARTITIONS * _MAX_PACKED_OFFSETS) + F.when(
        fits_packed_position(), packed_offset
    ).otherwise(range_error)
