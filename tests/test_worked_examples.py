"""Check reports, audits and views against hand-calculated results on small synthetic datasets."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from ridetally.plans.catalog import all_queries
from tests.support.compare import assert_same_rows
from tests.support.made_up import make_export_rows, make_trip, write_tables

FRI = "2025-02-28"
SAT = "2025-03-01"
SUN = "2025-03-02"
MON = "2025-03-03"
NEXT_FRI = "2025-03-07"
NAN = float("nan")


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_record(
    partition: int,
    offset: int,
    timestamp: str,
    value,
    key: str | None = None,
    **extra_fields,
) -> dict:
    payload = json.dumps(value) if isinstance(value, dict) else value
    return dict(
        partition_id=partition,
        msg_offset=offset,
        msg_time=parse_utc(timestamp),
        msg_key=key,
        msg_value=payload,
        **extra_fields,
    )


def count(
    site_id: int, offset: int, key: str | None, value: int, size: int = 8
) -> dict:
    return make_record(
        0, offset, SAT, value.to_bytes(size, "big"), key, site_id=site_id
    )


def commit(group: str, partition: int, offset: int, timestamp: str) -> dict:
    return {
        "group_name": group,
        "partition_id": partition,
        "next_offset": offset,
        "commit_time": parse_utc(timestamp),
    }


# On Friday the departures are X, Y, Y, X: Y reaches two first, but X is seen first. Line ids are 0, 3, 6 and so on.
TRIP_EXPORT_ROWS = [
    make_trip("X", "Y", f"{FRI} 08:00:00", "600", 1, f"{FRI} 08:10:00"),
    make_trip("Y", "X", f"{FRI} 08:10:00", "1,201", 2, f"{FRI} 08:30:00"),
    make_trip("Y", "Y", f"{FRI} 08:20:00", "n/a", 2, f"{FRI} 08:25:00"),
    make_trip("X", "X", f"{FRI} 23:50:00", "1,202", None, f"{SAT} 00:10:00"),
    make_trip("Y", None, f"{SAT} 00:00:00", "NaN", 5, f"{SAT} 00:05:00"),
    make_trip("Y", " y", f"{MON} 09:00:00", "60", 6, f"{MON} 08:59:00"),
    make_trip("Y", "X", f"{NEXT_FRI} 08:59:59", "0", 7, "soon"),
    make_trip(None, "x", "not-a-date", "5", 8),
]
# The first two share a timestamp; trip 5 is resent; trip 1 is corrected to Saturday; the trip without an id is late.
TRIP_MESSAGES = [
    make_record(
        0, 10, f"{FRI} 23:59:59", make_trip("X", "Y", f"{FRI} 08:00:00", "10", 1)
    ),
    make_record(
        1, 0, f"{FRI} 23:59:59", make_trip("Y", "Y", f"{FRI} 08:59:59", "20", 9)
    ),
    make_record(
        0, 12, f"{SAT} 00:00:00", make_trip("Y", None, f"{FRI} 09:00:00", "60", None)
    ),
    make_record(0, 13, f"{SAT} 10:00:00", make_trip("Z", "X", f"{SAT}T", "n/a", 5)),
    make_record(1, 1, f"{SAT} 10:00:01.9", make_trip("Z", "X", f"{SAT}T", "n/a", "5")),
    make_record(0, 70_000, f"{SAT} 11:00:00", "cut off {"),
    make_record(
        0, 70_001, f"{SUN} 00:00:00", make_trip("X", "Y", f"{SAT}T", "40", 1.9)
    ),
]
OFFSET_COMMITS = [
    commit("a", 0, 70_002, f"{SAT} 00:00:00"),
    commit("a", 0, 11, f"{SAT} 10:00:00"),
    commit("a", 0, 11, f"{SAT} 10:00:00"),
    commit("a", 1, 2, f"{SUN} 00:00:00"),
    commit("a", 1, 1, f"{SUN} 00:00:00"),
    commit("b", 0, 70_003, f"{SUN} 00:00:00"),
]
# At site 1, A reaches a count of 3 first and then drops to 2, tying with station "B|C", which was seen earlier.
COUNTS = [
    count(1, 0, "d|B|C", 2),
    count(1, 1, "d|A", 3),
    count(1, 2, "d|", 3),
    count(1, 3, "d|A", 2),
    count(1, 3, "d|A", 2),
    count(1, 4, "d|A", 9, size=4),
    count(1, 5, "no bar", 9),
    count(1, 6, None, 9),
    count(2, 0, "d|A", 1),
]
RESULT_MESSAGES = [
    make_record(
        0, 0, SAT, {"tripsCount": 7}, "d", site_id=1, topic="trips-count-topic"
    ),
    make_record(
        0, 1, SAT, {"tripsCount": "8"}, "d", site_id=1, topic="trips-count-topic"
    ),
    make_record(
        0,
        0,
        SAT,
        {"station": "", "trips": 3},
        "d",
        site_id=1,
        topic="popular-station-topic",
    ),
    make_record(
        0, 0, SAT, {"tripsCount": 1}, "d", site_id=2, topic="trips-count-topic"
    ),
]

# Bike 1 is relocated overnight and again during the day; no relocation is inferred across its unknown station.
# The second report of bike 2's first ride supersedes the original.
SITE_TRIPS = [
    (1, make_trip("A", "B", f"{FRI} 23:00:00")),
    (1, make_trip("C", "B", f"{SAT} 08:00:00")),
    (1, make_trip("C", "NULL", f"{SAT} 09:00:00")),
    (1, make_trip("E", "D", f"{SAT} 10:00:00")),
    (1, make_trip("d", "A", f"{NEXT_FRI} 10:00:00")),
    (1, make_trip("Q", "Q", f"{SAT} 24:00:00")),
    (2, make_trip("A", "C", f"{SAT} 08:00:00")),
    (2, make_trip("C", "A", f"{SAT} 09:00:00")),
    (2, make_trip("A", "B", f"{SAT} 08:00:00")),
    (None, make_trip("A", "B", f"{SAT} 08:00:00")),
    (None, make_trip("C", "B", f"{SAT} 09:00:00")),
]


def test_unusual_dates_flags_outages_and_volume_anomalies_but_not_gaps_around_outlier_dates(
    spark, tmp_path
):
    def format_date(day_offset: int) -> str:
        return str(date(2025, 1, 1) + timedelta(days=day_offset))

    outage_days = [*range(30, 38), *range(80, 100), *range(150, 230)]
    volumes = (
        dict.fromkeys(range(300), 10)
        | dict.fromkeys(outage_days, 0)
        | {60: 21, 61: 20, 62: 5, 63: 4, -900: 1, 1_200: 1}
    )
    trips = [
        make_trip(start=format_date(day_offset))
        for day_offset, volume in volumes.items()
        for _ in range(volume)
    ]
    result_df = all_queries()["unusual_dates"](
        spark, write_tables(tmp_path, trips=make_export_rows(trips))
    )
    assert_same_rows(
        result_df,
        [
            (format_date(day_offset), volumes[day_offset], 10.0)
            for day_offset in (*outage_days, 60, 63)
        ],
    )
