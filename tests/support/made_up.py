"""Small tables full of ties, repeats and damage. Every row, the corrupted ones too, is made up for the tests."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ridetally.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# The dates span a DST transition in the test session's time zone (02:00 to 03:00 on 2025-03-09).
FIRST_DAY = datetime(2025, 2, 27, tzinfo=UTC)
DAY_OFFSETS = (0, 1, 2, 4, 5, 10, 10, 10, 11)

TYPICAL_NAMES = ("Hub", "Hub", "Hub", "Elm", "Oak", "Ash", "A|B")
EDGE_CASE_NAMES = (
    None,
    "",
    " ",
    "null",
    "NULL",
    "hub",
    " Hub",
    "H\xa0ub",
    "H  ub",
    'say "hi" \\',
    "tab\there\x1f",
    "Caf\xe9",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "🚲",
    "\N{FULLWIDTH TILDE}",
    "{x}",
    "[1]",
    "4021",
)
EDGE_CASE_TIMES = (
    None,
    "",
    "2025",
    "2025-03-0",
    "not-a-date",
    "2025|03|01 10:00:00",
    "2025|03|02",
    "|025-03-01",
    "03/01/2025 10:00",
    " 2025-03-01 10:00:00",
    "2025-02-30 10:00:00",
    "2025-03-01T10:00:00Z",
    "2025-03-01 24:00:00",
    "2025-03-01 10:00:60",
    "2025-03-01 10:00:00\n",
    "1969-12-31 23:59:59",
    "2099-12-31 23:00:00",
    "0000-00-00 00:00:00",
    "🚲🚲🚲🚲🚲🚲",
)
EDGE_CASE_DURATIONS = (
    None,
    "",
    "n/a",
    "nan",
    "inf",
    "INFINITY",
    "00:12:30",
    " 12 ",
    "1e3",
    "12d",
    "0x1p3",
    ".5",
    "7.",
    "-5",
    "0",
    "612,0",
)
EDGE_CASE_IDS = (
    "null",
    '""',
    '"null"',
    '" 7 "',
    '"+7"',
    "7.9",
    "-0.5",
    "7e0",
    '"7.9"',
    '"abc"',
    "true",
    "{}",
    "[7]",
    "9223372036854775807",
    "9223372036854775808",
    "1e30",
)
EDGE_CASE_UNQUOTED_VALUES = (
    "1.50",
    "1E2",
    "-0",
    "1751328000000",
    "false",
    '{"a":1,"a":[2]}',
    '["x"]',
)
NON_OBJECTS = (None, "", "  ", "null", '"ping"', "7", "[]", "{}", "a,b")


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file with the schema of the input table ``name``."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_trip(
    origin="A",
    destination="B",
    start="2025-03-01 08:00:00",
    duration="60.0",
    trip_id=1,
    end=None,
) -> dict:
    """Build a dict of the six trip fields."""
    return {
        "trip_id": trip_id,
        "start_time": start,
        "end_time": end or start,
        "tripduration": duration,
        "from_station_name": origin,
        "to_station_name": destination,
    }


def make_log_records(values, first_offset: int = 0) -> list[dict]:
    """Build log records for a single partition, one second apart. Dict values are serialized as JSON."""
    return [
        {
            "partition_id": 0,
            "msg_offset": offset,
            "msg_time": FIRST_DAY + timedelta(seconds=offset),
            "msg_value": json.dumps(value) if isinstance(value, dict) else value,
        }
        for offset, value in enumerate(values, first_offset)
    ]


def make_export_rows(trips) -> list[dict]:
    return [{"line_id": 3 * index, **fields} for index, fields in enumerate(trips)]


def split_into_batches(
    records: list[dict], num_batches: int, in_time_order: bool = False
) -> list[list[dict]]:
    """Shuffle the records, optionally sort them by time, and split them into evenly sized batches."""
    records = random.Random(5).sample(records, len(records))
    if in_time_order:
        records.sort(key=lambda record: record["msg_time"])
    return [
        records[len(records) * i // num_batches : len(records) * (i + 1) // num_batches]
        for i in range(num_batches)
    ]


def _generate_fuzzed_trip(rng: random.Random) -> tuple[dict, datetime]:
    def maybe_fuzz(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    start = FIRST_DAY + timedelta(
        days=rng.choice(DAY_OFFSETS), minutes=rng.choice((0, 150, 480, 510, 540, 1410))
    )
    seconds = rng.choice(
        (0, 1800, 1800, 3600, 86_400, 86_401, -60, rng.randrange(2000))
    )
    end = start + timedelta(seconds=seconds)
    duration = maybe_fuzz(
        f"{seconds + rng.choice((0, 0, 1, 1.25)):,.2f}", EDGE_CASE_DURATIONS
    )
    if start.day == 3 and rng.random() < 0.05:
        duration = rng.choice(("NaN", "Infinity", "-Infinity", "1e999"))
    fields = make_trip(
        origin=maybe_fuzz(rng.choice(TYPICAL_NAMES), EDGE_CASE_NAMES),
        destination=maybe_fuzz(rng.choice(TYPICAL_NAMES), EDGE_CASE_NAMES),
        start=maybe_fuzz(f"{start:%Y-%m-%d %H:%M:%S}", EDGE_CASE_TIMES),
        duration=duration,
        trip_id=maybe_fuzz(rng.randrange(500), (None, 7)),
    )
    return {
        **fields,
        "end_time": maybe_fuzz(f"{end:%Y-%m-%d %H:%M:%S}", EDGE_CASE_TIMES),
    }, end


def generate_fuzzed_message(fields: dict, rng: random.Random) -> str | None:
    """Serialize a trip as JSON, injecting edge cases or corruption about a third of the time."""
    members = [
        (name, json.dumps(value, ensure_ascii=rng.random() < 0.5))
        for name, value in fields.items()
    ]
    if rng.random() < 0.1:
        members.append(("trip_id", rng.choice(EDGE_CASE_IDS)))
    if rng.random() < 0.08:
        members.insert(
            rng.randrange(7),
            (rng.choice(list(fields)[1:]), rng.choice(EDGE_CASE_UNQUOTED_VALUES)),
        )
    if rng.random() < 0.1:
        members.append(
            (
                rng.choice(("gps", "Start_Time", "malformed", 'a\\"b')),
                '{"trip_id":"x","start_time":[1]}',
            )
        )
    if rng.random() < 0.05:
        del members[rng.randrange(len(members))]
    text = (
        "{"
        + rng.choice((",", ", ", ",\n ")).join(
            f'"{name}":{value}' for name, value in members
        )
        + "}"
    )
    corrupted_variants = (
        text[: rng.randrange(len(text))],
        text.replace('"', "'"),
        text[:-1] + ",}",
        text[:-1] + ',"x":NaN}',
        f"[{text}]",
        f' \n{text} more "text',
        text + '{"trip_id":"abc"}',
        rng.choice(NON_OBJECTS),
    )
    return rng.choice(corrupted_variants) if rng.random() < 0.1 else text


def _generate_fuzzed_result(topic: str, rng: random.Random) -> str | None:
    names = [
        rng.choice(TYPICAL_NAMES + EDGE_CASE_NAMES[1:]) for _ in range(rng.randrange(4))
    ]
    count = rng.choice((1, 2, 3, 4, 5, 5, -1, 7.0, "7", None, 2**63))
    fields_by_topic = {
        "avg-duration-topic-test3": {
            "averageDuration": rng.choice(
                (812.5, 7, "NaN", "-Infinity", "7", "nan", True)
            )
        },
        "trips-count-topic": {"tripsCount": count},
        "popular-station-topic": {
            "station": rng.choice((*names, "Hub", 5, None)),
            "trips": count,
        },
        "top3-stations-topic": {
            "stations": rng.choice((names, names, [*names, None], [*names, 1], '["A"]'))
        },
    }
    text = json.dumps(
        {
            "stations": 1,
            "tripsCount": 9,
            "station": "Elm",
            **fields_by_topic.get(topic, {}),
        }
    )
    return rng.choice((*[text] * 8, text[:-3], text + "x", rng.choice(NON_OBJECTS)))


def generate_fuzzed_tables(seed: int, size: int = 700) -> dict[str, list[dict]]:
    """Generate all six tables with offset gaps, out-of-order and tied timestamps, and shuffled rows."""
    rng = random.Random(seed)
    trips = [_generate_fuzzed_trip(rng) for _ in range(size)]

    def generate_log_positions() -> list[dict]:
        offsets = rng.sample(range(5, 200_000), size)
        return [
            {"partition_id": rng.choice((0, 0, 1, 4)), "msg_offset": offset}
            for offset in offsets
        ]

    def make_output_record(position: dict, key: str | None, value) -> dict:
        timestamp = FIRST_DAY + timedelta(seconds=rng.randrange(40))
        return {
            **position,
            "site_id": rng.choice((0, 1, 1, 2)),
            "msg_time": timestamp,
            "msg_key": key,
            "msg_value": value,
        }

    messages, results, counts = [], [], []
    for position in generate_log_positions():
        fields, end = rng.choice(trips)
        delay = timedelta(
            seconds=rng.choice((0, 0, 29.999, 30, 45, 86_400, 4 * 86_400, 25 * 86_400))
        )
        messages.append(
            {
                **position,
                "msg_time": end + delay,
                "msg_value": generate_fuzzed_message(fields, rng),
            }
        )
    dates = (
        "2024-10-07",
        "2024-10-07",
        "2024-10-08",
        "not-a-date",
        "",
        *(f"d{i}" for i in range(8)),
    )
    topics = (
        "avg-duration-topic-test3",
        "trips-count-topic",
        "popular-station-topic",
        "top3-stations-topic",
        "topic1",
    )
    for position in generate_log_positions():
        topic = rng.choice(topics)
        results.append(
            {
                **make_output_record(
                    position,
                    rng.choice((*dates, None)),
                    _generate_fuzzed_result(topic, rng),
                ),
                "topic": topic,
            }
        )
    for position in generate_log_positions():
        key = f"{rng.choice(dates)}|{rng.choice(TYPICAL_NAMES + ('', 'null'))}"
        value = rng.choice((1, 2, 3, 4, 5, 5, -1, 2**40)).to_bytes(
            8, "big", signed=True
        )
        counts.append(
            make_output_record(
                position,
                rng.choice((*[key] * 9, None, "x")),
                rng.choice((*[value] * 9, None, b"7")),
            )
        )
    commits = [
        {
            "group_name": rng.choice(("stats", "Stats", "archiver")),
            "partition_id": rng.choice((0, 1, 9)),
            "next_offset": rng.choice(
                (0, 10**6, rng.randrange(200_000), rng.choice(messages)["msg_offset"])
            ),
            "commit_time": FIRST_DAY + timedelta(seconds=rng.randrange(4)),
        }
        for _ in range(25)
    ]
    export_rows = make_export_rows(rng.choice(trips)[0] for _ in range(size))
    rides = [
        {
            **rng.choice(trips)[0],
            "record_id": n,
            "msg_time": FIRST_DAY,
            "bike_no": rng.choice((None, *range(12))),
        }
        for n in rng.sample(range(2 * size), size)
    ]
    return {
        "trip_messages": messages,
        "trips": rng.sample(export_rows, size),
        "offset_commits": commits + commits[:5],
        "result_messages": results + results[:60],
        "station_count_messages": counts + counts[:60],
        "bike_rides": rides,
    }
