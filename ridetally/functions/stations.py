"""Expressions for station names and the composite key ``date|station`` used to publish station counts."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Published key format: the separator and the placeholder for a missing name.
KEY_SEPARATOR = "|"
MISSING_NAME = "null"


def station_name(name: Column | str) -> Column:
    """Return the station name, or the placeholder string ``null`` if it is missing."""
    return F.coalesce(name, F.lit(MISSING_NAME))


def is_known_name(name: Column | str) -> Column:
    """Return whether a name identifies a station: not null, empty, all spaces or ``null`` (case-insensitive)."""
    return ~F.rlike(station_name(name), F.lit(rf"(?i)\A(?: *+|{MISSING_NAME})\z"))


def station_key(date: Column | str, station: Column | str) -> Column:
    """Build the composite key from a date and a station name."""
    return F.concat(date, F.lit(KEY_SEPARATOR), station)


def date_from_key(key: Column | str) -> Column:
    """Extract the date: everything before the key's first separator."""
    return F.substring_index(key, KEY_SEPARATOR, 1)


def station_from_key(key: Column | str) -> Column:
    """Extract the station name: everything after the key's first separator, including any further separators."""
    return F.substr(key, F.instr(key, KEY_SEPARATOR) + 1)


def normalise_name(name: Column | str) -> Column:
    """Convert a name to Unicode NFC, lowercase it, collapse whitespace to single spaces, and trim it."""

    # Spark has no NFC function. A nested UDF is pickled by value, so executors don't need this package installed.
    @F.pandas_udf("string")
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text).lower(), na_action="ignore"
        )

    return F.trim(F.regexp_replace(to_nfc_lowercase(name), r"\p{IsWhite_Space}++", " "))
