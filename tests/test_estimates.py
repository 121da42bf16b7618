"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import math
import random
from collections import Counter, defaultdict

import pytest

from ridetally.operators.distributions import combine_sketches, build_daily_sketches
from ridetally.plans import estimates
from ridetally.plans.inputs import read_logged_trips
from tests.support.compare import assert_same_rows
from tests.support.made_up import make_log_records, make_trip, write_tables
from tests.support.replay import decode_trips_in_log_order


@pytest.fixture(scope="module")
def records(awkward_tables):
    """Return the fuzzed messages plus enough random trips to force every sketch to approximate."""
    rng = random.Random(11)

    def random_station() -> str:
        return "Hub" if rng.random() < 1 / 3 else f"S{int(rng.paretovariate(0.25))}"

    def random_trip() -> dict:
        start = f"2025-04-0{rng.randint(1, 3)}"
        duration = str(rng.lognormvariate(6, 1))
        return make_trip(
            random_station(), random_station(), start, duration, rng.randrange(10**5)
        )

    trips = [random_trip() for _ in range(40_000)]
    return awkward_tables["trip_messages"] + make_log_records(trips, first_offset=10**6)


@pytest.fixture(scope="module")
def data_dir(records, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("estimates"), trip_messages=records)


@pytest.fixture(scope="module")
def trips(records):
    return decode_trips_in_log_order(records)


def test_distinct_counts_are_within_five_percent(spark, data_dir, trips):
    trips_by_date = defaultdict(list, all=trips)
    for trip in trips:
        trips_by_date[trip["date"]].append(trip)
    rows = estimates.approx_distinct_by_date(spark, data_dir).collect()
    assert {row.date: row.trips for row in rows} == {
        date: len(group) for date, group in trips_by_date.items()
    }
    for row in rows:
        trip_ids = {trip["trip_id"] for trip in trips_by_date[row.date]} - {None}
        routes = {trip["ends"] for trip in trips_by_date[row.date]}
        stations = {name for route in routes for name in route}
        exact = (len(trip_ids), len(routes), len(stations))
        assert (row.trip_ids, row.routes, row.stations) == pytest.approx(
            exact, rel=0.05
        )


def test_sketches_have_bounded_size_and_merge_across_dates(spark, data_dir, trips):
    dates = ["2025-04-01", "2025-04-03"]
    sketches_df = build_daily_sketches(read_logged_trips(spark, data_dir))
    assert max(len(row.trip_ids) for row in sketches_df.collect()) < 17_000
    combined = combine_sketches(
        sketches_df.filter(sketches_df.date.isin(dates)), []
    ).first()
    exact = len({trip["trip_id"] for trip in trips if trip["date"] in dates})
    assert combined.trip_ids == pytest.approx(exact, rel=0.05)


def test_distinct_counts_include_empty_station_names_and_exclude_null_ids(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        trip_messages=make_log_records(
            [make_trip("", "A", trip_id=None), make_trip("A", "", trip_id=None)]
        ),
    )
    expected = [("2025-03-01", 2, 0, 2, 2), ("all", 2, 0, 2, 2)]
    assert_same_rows(estimates.approx_distinct_by_date(spark, data_dir), expected)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, trips):
    durations = defaultdict(list)
    for trip in trips:
        if trip["duration"] is not None and math.isfinite(trip["duration"]):
            durations[trip["ends"][0]].append(trip["duration"])
    rows = estimates.approx_duration_quantiles(spark, data_dir).collect()
    assert {row.station: row.durations for row in rows} == {
        name: len(values) for name, values in durations.items()
    }
    for row in rows:
        values = durations[row.station]
        assert min(values) <= row.p50 <= row.p90 <= row.p99 <= max(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert sum(duration < estimate for duration in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(duration <= estimate for duration in values) >= math.floor(
                (quantile - 0.005) * len(values)
            )


def test_finds_all_heavy_hitter_routes_in_long_tailed_data(spark, data_dir, trips):
    counts = Counter(trip["ends"] for trip in trips)
    heavy_hitters = [
        (*route, count, len(trips))
        for route, count in counts.items()
        if 1_000 * count >= len(trips)
    ]
    assert len(counts) > 10_000 and len(heavy_hitters) > 20
    assert_same_rows(estimates.approx_heavy_routes(spark, data_dir), heavy_hitters)


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_distinct_by_date,
        estimates.approx_duration_quantiles,
        estimates.approx_heavy_routes,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
