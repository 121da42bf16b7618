"""Parse trip duration strings with thousands separators into seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# After commas are removed, a valid duration must be a Java floating-point literal.
_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_HEXADECIMAL_PATTERN = (
    r"0[xX](?:[0-9a-fA-F]++\.?+[0-9a-fA-F]*+|\.[0-9a-fA-F]++)[pP][+-]?[0-9]++"
)
_VALID_DURATION_PATTERN = rf"\A[\x00-\x20]*+[+-]?(?:(?:{_DECIMAL_PATTERN}|{_HEXADECIMAL_PATTERN})[dDfF]?|NaN|Infinity)[\x00-\x20]*+\z"


def parse_duration(text: Column | str) -> Column:
    """Parse a string such as ``1,234.5`` into seconds, returning null if it is invalid.

    Zero, negative, ``NaN`` and infinite values are accepted. The format is validated first because a
    plain cast would also accept ``nan``, ``inf`` and ``INFINITY``.
    """
    without_commas = F.replace(text, F.lit(","))
    return F.when(
        without_commas.rlike(_VALID_DURATION_PATTERN), without_commas.try_cast("double")
    )


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)
