"""Topic definitions and the wire formats of their messages."""

from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.functions import json_tokens as tokens
from ridetally.functions.stations import (
    KEY_SEPARATOR,
    date_from_key,
    station_from_key,
    station_key,
)
from ridetally.functions.wire import bytes_to_count, count_to_bytes, to_json_object
from ridetally.operators.decoding import TRIP_FIELDS
from ridetally.operators.evaluation import with_columns_evaluated_once


def _build_messages(df: DataFrame, topic: str, key: Column, value: Column) -> DataFrame:
    return df.select(
        F.lit(topic).alias("topic"),
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


@dataclass(frozen=True)
class JsonTopic:
    """A topic of JSON objects with the flat schema ``fields``, keyed by the pipe-delimited ``key`` fields."""

    name: str
    fields: str
    key: tuple[str, ...] = ("date",)

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode rows as messages for this topic."""
        field_names = [declaration.split()[0] for declaration in self.fields.split(",")]
        return _build_messages(
            df,
            self.name,
            F.concat_ws(KEY_SEPARATOR, *self.key),
            to_json_object(*field_names),
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode this topic's messages, ignoring other topics. This is the inverse of :meth:`encode`."""
        parsed = F.from_json(F.col("value").cast("string"), self.fields)
        return messages.filter(F.col("topic") == self.name).select(
            F.inline(F.array(parsed))
        )


@dataclass(frozen=True)
class CountTopic:
    """A topic of 8-byte counts of ``trips``, keyed by ``date|station``."""

    name: str

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode rows as messages for this topic. :func:`decode_station_counts` is the inverse."""
        return _build_messages(
            df, self.name, station_key("date", "station"), count_to_bytes("trips")
        )


Topic = JsonTopic | CountTopic

# These topic names and message fields must match existing producers and consumers.
INPUT_TOPIC = "topic1"
AVG_DURATION = JsonTopic(
    "avg-duration-topic-test3", "date string, averageDuration double"
)
TRIPS_COUNT = JsonTopic("trips-count-topic", "date string, tripsCount bigint")
STATION_COUNT = CountTopic("station-count-topic")
POPULAR_STATION = JsonTopic(
    "popular-station-topic", "date string, station string, trips bigint"
)
TOP_THREE = JsonTopic("top3-stations-topic", "date string, stations array<string>")
RESULT_TOPICS = (AVG_DURATION, TRIPS_COUNT, STATION_COUNT, POPULAR_STATION, TOP_THREE)

RESULT_VALUES = ("averageDuration", "trips", "station", "stations")


def encode_trip_message() -> Column:
    """Encode the six trip fields as a JSON input message, with values unchanged and explicit nulls."""
    return to_json_object(*TRIP_FIELDS)


def encode_answers(results_by_topic: dict[Topic, DataFrame]) -> DataFrame:
    """Encode each topic's results and union them into one DataFrame of messages."""
    return reduce(
        DataFrame.union, (topic.encode(df) for topic, df in results_by_topic.items())
    )


@cache
def _extract_result_values() -> dict[str, Column]:
    """Extract ``RESULT_VALUES`` from ``parsed``. Each is null unless it belongs to the topic and has the expected type."""
    parsed = F.col("parsed")

    def get_field(topic: JsonTopic, name: str) -> Column:
        return F.when(
            (F.col("topic") == topic.name) & tokens.is_object(parsed),
            tokens.get_token(parsed, name),
        )

    return {
        "averageDuration": tokens.as_double(get_field(AVG_DURATION, "averageDuration")),
        "trips": tokens.as_integer(
            F.coalesce(
                get_field(TRIPS_COUNT, "tripsCount"),
                get_field(POPULAR_STATION, "trips"),
            )
        ),
        "station": tokens.as_string(get_field(POPULAR_STATION, "station")),
        "stations": tokens.as_strings(get_field(TOP_THREE, "stations")),
    }


def decode_results(records: DataFrame) -> DataFrame:
    """Decode records from the four JSON result topics, using the schema of each record's ``topic``.

    Adds the ``RESULT_VALUES`` columns (null where not applicable) and a ``readable`` flag. A record is readable if
    it has a key and is a strict JSON object whose topic-specific fields are non-null and correctly typed.
    """
    parsed = tokens.parse_tokens(F.col("msg_value"), [*RESULT_VALUES, "tripsCount"])
    decoded = with_columns_evaluated_once(
        records.withColumn("parsed", parsed), **_extract_result_values()
    )
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in RESULT_VALUES)
    expected_count = F.when(F.col("topic") == POPULAR_STATION.name, 2).otherwise(1)
    return decoded.withColumn(
        "readable", F.col("msg_key").isNotNull() & (non_null_count == expected_count)
    ).drop("parsed")


def decode_station_counts(records: DataFrame) -> DataFrame:
    """Decode ``date``, ``station`` and ``trips``, keeping only records with a pipe-delimited key and an 8-byte value."""
    return records.withColumns(
        {
            "date": date_from_key("msg_key"),
            "station": station_from_key("msg_key"),
            "trips": bytes_to_count("msg_value"),
        }
    ).filter(F.col("msg_key").contains(KEY_SEPARATOR) & F.col("trips").isNotNull())


def describe_messages(messages: DataFrame) -> DataFrame:
    """Add a human-readable ``msg_key``, decoded values and ``payload`` to messages from the five result topics.

    The payload is the JSON text, or the hex-encoded bytes for a station count.
    """
    count_bytes = F.when(F.col("topic") == STATION_COUNT.name, F.col("value"))
    records = messages.withColumns(
        {
            "msg_key": F.col("key").cast("string"),
            "msg_value": F.when(count_bytes.isNull(), F.col("value").cast("string")),
        }
    )
    return decode_results(records).withColumns(
        {
            "trips": F.coalesce("trips", bytes_to_count(count_bytes)),
            "payload": F.coalesce("msg_value", F.hex(count_bytes)),
        }
    )
