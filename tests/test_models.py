"""Tests for model accuracy on the holdout set and for data leakage from it."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pytest

from ridetally.models.duration import DurationModel, prepare_model_input
from ridetally.plans import models
from ridetally.plans.inputs import read_exported_trips
from tests.support.compare import assert_same_rows
from tests.support.made_up import make_export_rows, make_trip, write_tables

EARLY = "2025-05-14 23:59:59"
LATE = "2025-05-15 00:00:00"


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_duration_model_beats_station_median_baseline(spark, data_root, sample):
    data_dir = str(data_root / sample)
    trips_df = prepare_model_input(read_exported_trips(spark, data_dir)).select(
        "line_id", "start_time", "from_station", "duration"
    )
    train_durations = defaultdict(list)
    holdout_origins = {}
    for trip in trips_df.collect():
        if trip.start_time >= LATE:
            holdout_origins[trip.line_id] = trip.from_station
        elif trip.duration:
            train_durations[trip.from_station].append(trip.duration)
    global_median = median(
        duration for durations in train_durations.values() for duration in durations
    )
    medians = defaultdict(
        lambda: global_median,
        {station: median(durations) for station, durations in train_durations.items()},
    )

    rows = models.trip_duration_model(spark, data_dir).collect()
    assert sorted(row.line_id for row in rows) == sorted(holdout_origins)
    assert all(0 < row.predicted < math.inf for row in rows)
    model_error = mean(
        abs(math.log(row.predicted / row.duration)) for row in rows if row.duration
    )
    baseline_error = mean(
        abs(math.log(medians[holdout_origins[row.line_id]] / row.duration))
        for row in rows
        if row.duration
    )
    assert model_error < 0.7 * baseline_error


def test_duration_model_is_no_worse_than_baseline_with_long_trips_and_uninformative_routes(
    spark, tmp_path
):
    rng = random.Random(8)
    typical_durations = [40_000, 41_000, *range(300, 1_100, 100)]
    samples = [
        (i % 10, typical_durations[i % 10] * rng.lognormvariate(0, 0.2))
        for i in range(10_000)
    ]
    trips = [
        make_trip(
            f"S{origin}",
            f"D{rng.randrange(200)}",
            EARLY if i < 8_800 else LATE,
            repr(seconds),
        )
        for i, (origin, seconds) in enumerate(samples)
    ]
    medians = [
        median(seconds for station, seconds in samples[:8_800] if station == origin)
        for origin in range(10)
    ]
    baseline_error = mean(
        abs(math.log(medians[origin] / seconds)) for origin, seconds in samples[8_800:]
    )
    rows = models.trip_duration_model(
        spark, write_tables(tmp_path, trips=make_export_rows(trips))
    ).collect()
    assert (
        mean(abs(math.log(row.predicted / row.duration)) for row in rows)
        <= baseline_error + 1e-6
    )


def test_predictions_use_only_training_data_and_match_after_model_reload(
    spark, tmp_path, folder
):
    train_trips = [
        make_trip("A", "B", EARLY, "100"),
        make_trip("A", "C", EARLY, "1,000"),
    ] * 30
    invalid_trips = [
        make_trip("A", "B", EARLY, text)
        for text in ("NaN", "Infinity", "0", "-5", None)
    ]
    invalid_trips += [
        make_trip(None, "B", LATE),
        make_trip("A", "B", "2025-06-31 08:00:00"),
    ]
    holdout_trips = [
        make_trip("A", "B", LATE, "9999"),
        make_trip("A", "B", LATE, "-1"),
        make_trip("C", "A", LATE),
        make_trip("New", "", LATE),
    ]
    data_dir = write_tables(
        tmp_path, trips=make_export_rows(holdout_trips + train_trips + invalid_trips)
    )

    rows = (
        models.trip_duration_model(spark, data_dir, folder.path)
        .orderBy("line_id")
        .collect()
    )
    assert [row.duration for row in rows] == [9999, None, 60, 60]
    assert [row.predicted for row in rows[:2]] == pytest.approx([100, 100], rel=0.05)
    assert (
        rows[2].predicted
        > rows[3].predicted
        == pytest.approx(math.sqrt(100 * 1_000), rel=0.05)
    )

    new_trips_df = prepare_model_input(
        read_exported_trips(
            spark, write_tables(tmp_path / "new", trips=make_export_rows(holdout_trips))
        )
    )
    predictions_df = DurationModel.load(folder / "duration_model").predict(new_trips_df)
    assert_same_rows(predictions_df.select("line_id", "duration", "predicted"), rows)


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_last_week_baseline(spark, data_root, sample):
    rows = models.station_demand_forecast(spark, str(data_root / sample)).collect()
    assert rows and all(0 <= row.forecast < math.inf for row in rows)
    assert sum((r.forecast - r.actual) ** 2 for r in rows) < 0.8 * sum(
        (r.last_week - r.actual) ** 2 for r in rows
    )


def test_forecast_tracks_weekends_openings_and_closures_without_leakage(
    spark, tmp_path
):
    def make_daily_trips(station, day_offsets, count):
        return [
            make_trip(station, start=str(date(2025, 5, 24) + timedelta(days=day)))
            for day in day_offsets
        ] * count

    weekends = [day for day in range(-40, 1) if day % 7 < 2]
    trips = [
        *make_daily_trips("Steady", range(-40, 1), 10),
        *make_daily_trips("Steady", [2], 500),
        *make_daily_trips("Fair", range(-40, 1), 10),
        *make_daily_trips("Fair", [-12], 1_000),
        *make_daily_trips("Beach", weekends, 60),
        *make_daily_trips("Opened", range(-2, 1), 10),
        *make_daily_trips("Closed", range(-40, -10), 10),
        *make_daily_trips("Just in", [-27], 1),
        *make_daily_trips("Just out", [-28, 1], 1),
        *make_daily_trips(None, [0], 1),
        make_trip("Undated", start="2025-05-00"),
    ]
    rows = models.station_demand_forecast(
        spark, write_tables(tmp_path, trips=make_export_rows(trips))
    ).collect()
    expected_stations = ["Steady", "Fair", "Beach", "Opened", "Closed", "Just in"]
    assert Counter(row.station for row in rows) == dict.fromkeys(expected_stations, 7)
    sunday, monday = (
        {row.station: row for row in rows if row.date == day}
        for day in ("2025-05-25", "2025-05-26")
    )
    assert monday["Steady"][2:] == (500, 10, pytest.approx(10))
    assert (
        monday["Opened"].forecast == pytest.approx(10)
        and monday["Closed"].forecast < 0.01
    )
    assert sunday["Beach"].forecast > 50 and monday["Beach"].forecast < 2
    assert monday["Fair"].forecast < 12


def test_forecast_distinguishes_saturday_from_sunday_at_busy_stations(spark, tmp_path):
    rng = np.random.default_rng(9)
    days = [date(2025, 5, 31) - timedelta(days=days_ago) for days_ago in range(56)]
    trips = [
        trip
        for station in range(10)
        for day in days
        for trip in [make_trip(f"S{station}", start=str(day))]
        * rng.poisson({5: 150, 6: 50}.get(day.weekday(), 100))
    ]
    rows = models.station_demand_forecast(
        spark, write_tables(tmp_path, trips=make_export_rows(trips))
    ).collect()
    assert sum((r.forecast - r.actual) ** 2 for r in rows) < 0.8 * sum(
        (r.last_week - r.actual) ** 2 for r in rows
    )


def assert_valid_clusters(rows, num_clusters: int) -> None:
    profiles = np.array([row.profile for row in rows])
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == set(range(num_clusters)) and profiles.shape[1] == 24
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids[None], axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert profiles.sum(axis=1) == pytest.approx(1)
    assert assigned_distances == pytest.approx([row.distance for row in rows], abs=1e-9)
    assert assigned_distances == pytest.approx(distances.min(axis=1), abs=1e-9)


def test_sample_stations_are_assigned_to_nearest_centroid(spark, sample_dir):
    assert_valid_clusters(models.station_usage_clusters(spark, sample_dir).collect(), 4)


def test_clustering_recovers_four_synthetic_usage_patterns(spark, tmp_path):
    rng = random.Random(4)
    trips = [
        make_trip(
            f"{peak_hour}/{i}",
            start=f"2025-03-09 {peak_hour + rng.choice((-1, 0, 0, 1)):02}:30:00",
        )
        for peak_hour in (2, 8, 13, 18)
        for i in range(6)
        for _ in range(20)
    ]
    excluded_trips = (
        [make_trip("Quiet")] * 19
        + [make_trip("Quiet", start="2025-03-09")]
        + [make_trip(None)] * 30
    )
    rows = models.station_usage_clusters(
        spark, write_tables(tmp_path, trips=make_export_rows(trips + excluded_trips))
    ).collect()
    assert_valid_clusters(rows, 4)
    assert (
        len(rows) == 24
        and len({(row.station.split("/")[0], row.cluster) for row in rows}) == 4
    )
    for row in rows:
        hourly_counts = Counter(
            int(trip["start_time"][11:13])
            for trip in trips
            if trip["from_station_name"] == row.station
        )
        assert row.profile == pytest.approx(
            [hourly_counts[hour] / 20 for hour in range(24)]
        )


def test_fewer_profiles_than_clusters(spark, tmp_path):
    trips = [
        make_trip("A"),
        make_trip("B"),
        make_trip("C", start="2025-03-01 17:00:00"),
    ] * 20
    rows = models.station_usage_clusters(
        spark, write_tables(tmp_path, trips=make_export_rows(trips))
    ).collect()
    assert_valid_clusters(rows, 2)


@pytest.mark.parametrize(
    "query",
    [
        models.trip_duration_model,
        models.station_demand_forecast,
        models.station_usage_clusters,
    ],
)
def test_empty_training_set_returns_no_rows(spark, tmp_path, query):
    assert query(
        spark,
        write_tables(
            tmp_path, trips=make_export_rows([make_trip(start="2025-05-30 08:00:00")])
        ),
    ).isEmpty()
