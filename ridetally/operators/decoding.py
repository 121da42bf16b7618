"""Decode raw JSON messages and export lines into trips. All jobs share these validation rules."""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.functions import json_tokens as tokens
from ridetally.functions.clock import (
    parse_epoch_seconds,
    date_key,
    has_date,
    parse_date,
)
from ridetally.functions.durations import parse_duration
from ridetally.functions.stations import station_name
from ridetally.operators.evaluation import with_columns_evaluated_once

# The fields of a trip message, in the order in which producers write them.
TEXT_FIELDS = (
    "start_time",
    "end_time",
    "tripduration",
    "from_station_name",
    "to_station_name",
)
TRIP_FIELDS = ("trip_id", *TEXT_FIELDS)

_PLAIN_ID = r"\A[0-9]{1,18}\z"
_INTEGER_ID = r"\A[\x00-\x20]*+[+-]?[0-9]++[\x00-\x20]*+\z"
_ABSENT_ID = r"\A[\x00-\x20]*+(?:null[\x00-\x20]*+)?\z"
_NUMBER = r"\A(-?)([0-9]++)\.?([0-9]*+)[eE]?(.*)"
_OVERFLOW_DIGITS = 20


def _parse_integer_part(number: Column) -> Column:
    """Truncate a JSON number literal to an integer using string operations. Return null on 64-bit overflow."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number, _NUMBER, group) for group in (1, 2, 3, 4)
    )
    digits = F.regexp_replace(F.concat(integer_part, fraction), r"\A0++", "")
    integer_length = (
        F.length(digits)
        - F.length(fraction)
        + F.zeroifnull(exponent.try_cast("double"))
    )
    truncated = F.concat(
        sign,
        F.rpad(
            digits,
            F.least(integer_length, F.lit(_OVERFLOW_DIGITS)).try_cast("int"),
            "0",
        ),
    )
    return F.when((digits == "") | (integer_length <= 0), 0).otherwise(
        truncated.try_cast("bigint")
    )


def _parse_trip_id(token: Column, written: Column) -> Column:
    integer_id = F.when(token.rlike(_INTEGER_ID), token.try_cast("bigint"))
    return integer_id.when(tokens.is_number(token), _parse_integer_part(written))


def _parse_with_type_checks(value: Column) -> Column:
    """Parse a strict JSON object into the trip fields and a validation error, ``flaw``.

    Parses once for types and once for raw text. All values of a duplicate key are validated, and the last is used.
    """

    def validate(typed: Column, written: Column) -> Column:
        raw_ids = tokens.get_member_tokens(typed, ["trip_id"])
        parsed_ids = F.zip_with(
            raw_ids, tokens.get_member_strings(written, ["trip_id"]), _parse_trip_id
        )
        invalid_id_flags = F.zip_with(
            raw_ids,
            parsed_ids,
            lambda raw_id, parsed_id: parsed_id.isNull() & ~raw_id.rlike(_ABSENT_ID),
        )
        has_nested_field = F.exists(
            tokens.get_member_tokens(typed, TEXT_FIELDS), tokens.is_nested
        )
        error = F.when(F.array_contains(invalid_id_flags, True), "bad_trip_id").when(
            has_nested_field, "nested_field"
        )
        text_values = {
            field: F.try_element_at(
                tokens.get_member_strings(written, [field]), F.lit(-1)
            )
            for field in TEXT_FIELDS
        }
        return _build_parsed_struct(
            F.try_element_at(parsed_ids, F.lit(-1)), text_values, error
        )

    # Bind both parses as lambda arguments so each is evaluated once, however often it is referenced.
    return F.zip_with(
        F.array(tokens.parse_members(value)),
        F.array(tokens.parse_raw_members(value)),
        validate,
    )[0]


def _build_parsed_struct(
    trip_id: Column, text_values: Column | dict[str, Column], error: Column
) -> Column:
    return F.struct(
        trip_id.alias("trip_id"),
        *(text_values[field].alias(field) for field in TEXT_FIELDS),
        error.alias("flaw")
    )


@cache
def _get_parse_columns() -> tuple[Column, Column]:
    """Return the fast-path and final parse expressions. Cached, as building them can take longer than a small job."""
    value = F.col("msg_value")
    fast_parse = F.col("plain")
    ambiguity_checks = (
        tokens.is_ambiguous_field(value, fast_parse, field) for field in TEXT_FIELDS
    )
    may_be_overwritten = tokens.may_have_duplicate_key(
        value, "trip_id"
    ) | tokens.may_have_nested_value(value, TEXT_FIELDS)
    needs_type_checks = reduce(
        or_,
        ambiguity_checks,
        ~fast_parse["trip_id"].rlike(_PLAIN_ID) | may_be_overwritten,
    )
    error = F.when(value.isNull(), "no_value").when(
        ~tokens.is_object(fast_parse), "not_object"
    )
    parsed = F.when(
        tokens.is_object(fast_parse) & needs_type_checks, _parse_with_type_checks(value)
    )
    parsed = parsed.otherwise(
        _build_parsed_struct(
            fast_parse["trip_id"].try_cast("bigint"), fast_parse, error
        )
    )
    return tokens.parse_string_fields(value, TRIP_FIELDS), parsed


def inspect_messages(log: DataFrame) -> DataFrame:
    """Parse ``msg_value`` into the six trip fields and add a rejection ``reason`` for invalid records.

    The trip fields of a rejected record are undefined. The first matching reason is reported:

    - ``no_value``: the value is null.
    - ``not_object``: the value does not start with a complete, strict JSON object.
    - ``bad_trip_id``: the id is not one of: null, a number that fits in 64 bits, or a string that is
      blank or contains a 64-bit integer or ``null``.
    - ``nested_field``: another trip field is an object or an array.
    - ``no_date``: the start time has fewer than ten characters.

    For duplicate keys the last value is used, but an earlier invalid id or nested value still rejects the message.
    A message with an integer id and strings in the other fields is parsed once. Only the rest take the slow path.
    """
    fast_parse, parsed = _get_parse_columns()
    return (
        with_columns_evaluated_once(log.withColumn("plain", fast_parse), reading=parsed)
        .select(*log.columns, "reading.*")
        .withColumn(
            "reason", F.coalesce("flaw", F.when(~has_date("start_time"), "no_date"))
        )
        .drop("flaw")
    )


@cache
def _trip_columns() -> dict[str, Column]:
    return {
        "date": date_key("start_time"),
        "duration": parse_duration("tripduration"),
        "from_station": station_name("from_station_name"),
        "to_station": station_name("to_station_name"),
    }


def with_trip_columns(df: DataFrame) -> DataFrame:
    """Add the columns used by the aggregations: ``date``, ``duration``, ``from_station`` and ``to_station``."""
    return df.withColumns(_trip_columns())


def decode_trips(log: DataFrame) -> DataFrame:
    """Decode the valid trip records, keeping duplicates and trips without a valid duration."""
    return with_trip_columns(
        inspect_messages(log).filter(F.col("reason").isNull()).drop("reason")
    )


def drop_raw_columns(trips: DataFrame) -> DataFrame:
    """Drop the raw source columns from decoded trips."""
    return trips.select(
        "partition_id",
        "msg_offset",
        "trip_id",
        "date",
        "start_time",
        "end_time",
        "duration",
        "from_station",
        "to_station",
    )


def find_rejects(log: DataFrame) -> DataFrame:
    """Return rejected messages with the ``reason`` and the results they are ``dropped_from``.

    A trip with a ``bad_duration`` is excluded only from the ``average``. Other rejects are excluded from ``all``.
    """
    return (
        with_trip_columns(inspect_messages(log))
        .filter(F.col("reason").isNotNull() | F.col("duration").isNull())
        .select(
            "partition_id",
            "msg_offset",
            F.coalesce("reason", F.lit("bad_duration")).alias("reason"),
            F.when(F.col("reason").isNull(), "average")
            .otherwise("all")
            .alias("dropped_from"),
            "msg_value",
        )
    )


def decode_export_trips(lines: DataFrame) -> DataFrame:
    """Convert export lines that have a date key to decoded trips, using the line number as ``position``."""
    return with_trip_columns(lines.filter(has_date("start_time"))).withColumn(
        "position", F.col("line_id")
    )


def filter_valid_dates(trips: DataFrame) -> DataFrame:
    """Keep trips whose date key is a valid calendar date, and add that date as ``day``."""
    return with_columns_evaluated_once(trips, day=parse_date("start_time")).filter(
        F.col("day").isNotNull()
    )


def filter_valid_start_times(trips: DataFrame) -> DataFrame:
    """Keep trips with a valid start time, and add it as ``started`` in epoch seconds."""
    return with_columns_evaluated_once(
        trips, started=parse_epoch_seconds("start_time")
    ).filter(F.col("started").isNotNull())
