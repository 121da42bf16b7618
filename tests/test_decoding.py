"""Which messages are trips, and what is read from them. The broken messages are made up for the tests."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridetally.functions.durations import parse_duration
from ridetally.operators.decoding import TRIP_FIELDS, inspect_messages
from ridetally.operators.quality import profile_fields
from ridetally.plans.quality import repaired_messages
from tests.support import made_up, replay
from tests.support.compare import assert_same_rows

START = '"start_time":"2025-03-01 08:00:00"'


def with_start(members: str) -> str:
    return f"{{{START},{members}}}"


REJECT_REASON_CASES = {
    None: "no_value",
    "": "not_object",
    "null": "not_object",
    '"text"': "not_object",
    f"[{{{START}}}]": "not_object",
    f"{{{START}": "not_object",
    f"{{{START},}}": "not_object",
    f"\N{ZERO WIDTH NO-BREAK SPACE}{{{START}}}": "not_object",
    "{'start_time':'2025-03-01 08:00:00'}": "not_object",
    with_start('"unknown":NaN'): "not_object",
    with_start('"unknown":01'): "not_object",
    with_start('"unknown":"raw\ttab"'): "not_object",
    with_start(r'"unknown":"\q"'): "not_object",
    with_start('"trip_id":"abc"'): "bad_trip_id",
    with_start('"trip_id":"7.9"'): "bad_trip_id",
    with_start('"trip_id":true'): "bad_trip_id",
    with_start('"trip_id":9223372036854775808'): "bad_trip_id",
    with_start('"trip_id":1e999'): "bad_trip_id",
    '{"trip_id":{},"end_time":[]}': "bad_trip_id",
    with_start('"trip_id":"abc","trip_id":7'): "bad_trip_id",
    with_start(r'"trip\u005fid":true,"trip_id":7'): "bad_trip_id",
    with_start('"end_time":{},"end_time":"later"'): "nested_field",
    '{"end_time":[]}': "nested_field",
    with_start('"to_station_name":{"name":"A"}'): "nested_field",
    "{}": "no_date",
    '{"Start_Time":"2025-03-01 08:00:00"}': "no_date",
    '{"start_time":"2025-03-0"}': "no_date",
    '{"start_time":"🚲🚲🚲🚲🚲"}': "no_date",
    with_start('"start_time":null'): "no_date",
}

FIELD_VALUE_CASES = {
    f" \n{{{START}}} and more": ("start_time", "2025-03-01 08:00:00"),
    with_start('"start_time":"not-a-date"'): ("start_time", "not-a-date"),
    '{"start_time":1751328000000}': ("start_time", "1751328000000"),
    with_start('"trip_id":" 7 "'): ("trip_id", 7),
    with_start('"trip_id":-7.9'): ("trip_id", -7),
    with_start('"trip_id":1.25e2'): ("trip_id", 125),
    with_start('"trip_id":1e-999999999'): ("trip_id", 0),
    with_start('"trip_id":9007199254740993.9'): ("trip_id", 9007199254740993),
    with_start('"trip_id":-9223372036854775808'): ("trip_id", -(2**63)),
    with_start('"trip_id":"null"'): ("trip_id", None),
    with_start('"trip_id":""'): ("trip_id", None),
    with_start('"trip_id":"5","trip_id":7'): ("trip_id", 7),
    with_start('"trip_id":7,"trip_id":null'): ("trip_id", None),
    with_start('"trip_id":7.99999999999999999999e0'): ("trip_id", 7),
    with_start('"trip_id":-0.09223372036854775808999E+20'): ("trip_id", -(2**63)),
    with_start('"trip_id":0e999'): ("trip_id", 0),
    with_start('"gps":{"trip_id":"abc"}'): ("trip_id", None),
    with_start('"tripduration":1.50'): ("tripduration", "1.50"),
    with_start('"tripduration":1E+999'): ("tripduration", "1E+999"),
    with_start(rf'"tripduratio\u{ord("n"):04x}" : 1.50'): ("tripduration", "1.50"),
    with_start('"from_station_name":false'): ("from_station_name", "false"),
    with_start('"from_station_name":"{not nested}"'): (
        "from_station_name",
        "{not nested}",
    ),
    with_start(r'"from_station_name":" \"a\" \\","end_time":-0'): (
        "from_station_name",
        ' "a" \\',
    ),
}


def make_log_df(spark, messages):
    return spark.createDataFrame([(text,) for text in messages], "msg_value string")


@pytest.fixture(scope="module")
def inspected(spark):
    return {
        row.msg_value: row
        for row in inspect_messages(
            make_log_df(spark, [*REJECT_REASON_CASES, *FIELD_VALUE_CASES])
        ).collect()
    }


@pytest.mark.parametrize("text", REJECT_REASON_CASES)
def test_rejects_invalid_message_with_first_matching_reason(inspected, text):
    assert inspected[text].reason == REJECT_REASON_CASES[text]


@pytest.mark.parametrize("text", FIELD_VALUE_CASES)
def test_decodes_field_from_valid_message(inspected, text):
    field, value = FIELD_VALUE_CASES[text]
    assert (inspected[text].reason, inspected[text][field]) == (None, value)


@pytest.fixture(scope="module")
def mutated_messages():
    """Return fuzzed messages with up to three random character substitutions, deletions or insertions."""
    rng = random.Random(7)
    messages = set()
    while len(messages) < 20_000:
        text = (
            made_up.generate_fuzzed_message(
                made_up.make_trip(origin='say "hi" \\', destination="Elm"), rng
            )
            or ""
        )
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(['"', "\\", "", *'{}[]:, \t0-1.eu"'])
                + text[pos + rng.randrange(2) :]
            )
        messages.add(text)
    return sorted(messages)


def test_decoding_matches_reference_parser_on_mutated_messages(spark, mutated_messages):
    rows = inspect_messages(make_log_df(spark, mutated_messages)).collect()
    for row in rows:
        assert (
            row.reason or {field: row[field] for field in TRIP_FIELDS}
        ) == replay.decode(row.msg_value), row
    assert {row.reason for row in rows} == {
        None,
        "not_object",
        "bad_trip_id",
        "nested_field",
        "no_date",
    }


def test_field_profile_matches_reference_parser_on_mutated_messages(
    spark, mutated_messages
):
    json_types = {
        replay.JsonNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        type(None): "null",
    }
    json_types[replay.JsonObject] = "object"
    objects = filter(None, map(replay.opening_object, mutated_messages))
    expected = Counter(
        (name, json_types[type(value)])
        for members in objects
        for name, value in members.items()
    )
    profile_df = profile_fields(
        make_log_df(spark, mutated_messages).withColumn(
            "msg_time", F.current_timestamp()
        )
    )
    assert {
        (row.field, row.json_type): row.messages for row in profile_df.collect()
    } == expected


def test_decodes_long_string_without_truncation(spark):
    name = '\\"x' * 200_000
    text = json.dumps({**made_up.make_trip(origin=name), "tripduration": 1.5})
    row = inspect_messages(make_log_df(spark, [text])).first()
    assert (row.reason, row.tripduration) == (
        None,
        "1.5",
    ) and row.from_station_name == name


def test_repairs_recover_only_intact_unambiguous_trips(spark, tmp_path):
    trip = made_up.make_trip(origin="Elm, }")
    text = json.dumps(trip)
    repairable = {
        "unwrap_array": f" [{text}]",
        "unwrap_string": json.dumps(text),
        "drop_trailing_comma": text[:-1] + " , }",
        "relax_syntax": text.replace('"', "'")[:-1] + ',"speed":NaN}',
    }
    bad_id = json.dumps({**trip, "trip_id": "abc"})
    nested = "{'start_time':['2025-03-01']}"
    skipped = [
        text,
        text[:-9],
        f"[{text},{text}]",
        bad_id,
        f"[{bad_id}]",
        nested,
        '"ping"',
        None,
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        trip_messages=made_up.make_log_records([*repairable.values(), *skipped]),
    )
    repaired = repaired_messages(spark, data_dir).orderBy("msg_offset").collect()
    assert [(row.repair, replay.decode(row.msg_value)) for row in repaired] == [
        (name, trip) for name in repairable
    ]


def test_repairs_preserve_numeric_literals_and_skip_non_finite_durations(
    spark, tmp_path
):
    repairable = "{'start_time':'2025-03-01','from_station_name':1.50,'tripduration':1e2,'note':\"it's: NaN\",'x':NaN}"
    non_finite = [
        with_start(f'"tripduration":{value}')
        for value in ("NaN", "-Infinity", '"NaN",', '"1e999",')
    ]
    records = made_up.make_log_records(
        [repairable, *non_finite, with_start('"to_station_name":NaN')]
    )
    (repaired,) = repaired_messages(
        spark, made_up.write_tables(tmp_path, trip_messages=records)
    ).collect()
    assert repaired.msg_value == (
        '{"start_time":"2025-03-01","from_station_name":1.50,"tripduration":1e2,"note":"it\'s: NaN","x":null}'
    )


def parse_durations(spark, texts):
    return make_log_df(spark, texts).select("msg_value", parse_duration("msg_value"))


def test_parse_duration_formats(spark):
    valid = {
        "1,234.5": 1234.5,
        "612,0": 6120.0,
        "\t12 ": 12.0,
        "1.": 1.0,
        "-.5": -0.5,
        "1E3f": 1e3,
        "0X1.8P3d": 12.0,
    }
    non_finite = {
        "NaN": float("nan"),
        "-NaN": float("nan"),
        "+Infinity": float("inf"),
        "-1e999": float("-inf"),
    }
    invalid = (
        None,
        "",
        ",",
        ".",
        "n/a",
        "nan",
        "inf",
        "INFINITY",
        "NaNd",
        "00:12:30",
        "0x10",
        "1 2",
        "١٢",
    )
    expected = valid | non_finite | dict.fromkeys(invalid)
    assert_same_rows(parse_durations(spark, expected), expected.items())


def test_parse_duration_matches_reference_parser_on_random_text(spark):
    rng = random.Random(3)
    tokens = [*"0012789..,+-eEpPdfa \x01\xa0", "0x", "NaN", "Infinity"]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(1, 7))) for _ in range(30_000)}
    assert_same_rows(
        parse_durations(spark, texts),
        [(text, replay.parse_duration_text(text)) for text in texts],
    )
