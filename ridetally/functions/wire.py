"""Wire formats for serializing published values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT_BYTES = 8


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns, in order, as a compact JSON object. Nulls are included; NaN and infinities are quoted."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def count_to_bytes(count: Column | str) -> Column:
    """Encode a count as a signed 8-byte big-endian integer."""
    return F.unhex(F.lpad(F.hex(count), 2 * _COUNT_BYTES, "0"))


def bytes_to_count(value: Column | str) -> Column:
    """Decode a count encoded by :func:`count_to_bytes`, returning null unless the value is exactly 8 bytes."""
    return F.conv(
        F.when(F.octet_length(value) == _COUNT_BYTES, F.hex(value)), 16, -10
    ).cast("bigint")
