"""Tests for the graph jobs against exact linear algebra solutions and graphs with known structure."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from ridetally.network.communities import find_service_areas
from ridetally.plans import network
from ridetally.sources.tables import table_path
from tests.support.compare import assert_same_rows
from tests.support.made_up import make_export_rows, make_trip, write_tables

UNKNOWN_STATION_ROUTES = [("Hub", None), ("", "Hub"), ("  ", "Elm"), ("Elm", "NuLl")]


def write_routes(data_dir, routes) -> str:
    return write_tables(
        data_dir,
        trips=make_export_rows(
            make_trip(*route, start=None)
            for route in [*routes, *UNKNOWN_STATION_ROUTES]
        ),
    )


def read_known_routes(data_dir: str) -> list[tuple[str, str]]:
    trips = pq.read_table(table_path(data_dir, "trips")).to_pylist()
    routes = ((trip["from_station_name"], trip["to_station_name"]) for trip in trips)
    return [
        route
        for route in routes
        if all(name and name.strip(" ") and name.lower() != "null" for name in route)
    ]


def assert_scores_match_exact_solution(spark, data_dir: str) -> None:
    routes = read_known_routes(data_dir)
    station_index = {
        name: i for i, name in enumerate({name for route in routes for name in route})
    }
    num_stations = len(station_index)
    trip_counts = np.zeros((num_stations, num_stations))
    for origin, destination in routes:
        trip_counts[station_index[origin], station_index[destination]] += 1
    departures = trip_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        departures > 0, trip_counts / np.maximum(departures, 1), 1 / num_stations
    )
    exact = np.linalg.solve(
        np.eye(num_stations) - 0.85 * transition_matrix.T,
        np.full(num_stations, 0.15 / num_stations),
    )

    rows = network.station_flow_rank(spark, data_dir).collect()
    assert len(rows) == num_stations and sum(
        row.score for row in rows
    ) == pytest.approx(1, abs=1e-12)
    for row in rows:
        assert row.departures == departures[station_index[row.station], 0]
        assert row.score == pytest.approx(exact[station_index[row.station]], rel=0.001)


def test_pagerank_on_sample_data(spark, sample_dir):
    assert_scores_match_exact_solution(spark, sample_dir)


def test_pagerank_with_dangling_nodes_cycles_and_long_directed_chain(spark, tmp_path):
    chain = [(f"S{i}", f"S{i + 1}") for i in range(40)]
    routes = [
        *chain,
        ("S3", "Dead end"),
        ("S9", "P"),
        ("P", "Q"),
        ("Q", "P"),
        ("Loop", "Loop"),
    ]
    assert_scores_match_exact_solution(spark, write_routes(tmp_path, routes))


def test_pagerank_with_single_station(spark, tmp_path):
    assert_scores_match_exact_solution(
        spark, write_routes(tmp_path, [("Loop", "Loop")])
    )


def test_long_chain_is_one_connected_component(spark, tmp_path):
    names = [f"S{i:04}" for i in range(1_500)]
    chain = [
        edge if i % 2 else edge[::-1] for i, edge in enumerate(zip(names, names[1:]))
    ]
    routes = [*chain, ("Loop", "Loop"), ("Loop", "Loop"), ("🚲", "\N{FULLWIDTH TILDE}")]
    assert_same_rows(
        network.station_networks(spark, write_routes(tmp_path, routes)),
        [
            *((name, "S0000", 1_500, 1_499) for name in names),
            ("Loop", "Loop", 1, 2),
            *((name, "\N{FULLWIDTH TILDE}", 2, 1) for name in routes[-1]),
        ],
    )


def test_community_detection_recovers_districts_despite_shared_hub(spark, tmp_path):
    rng = random.Random(2)
    districts = [[f"{letter}{i}" for i in range(12)] for letter in "ABCDE"]
    all_stations = [name for district in districts for name in district]
    routes = [tuple(rng.choices(rng.choice(districts), k=2)) for _ in range(3_000)]
    routes += [("Hub", rng.choice(all_stations)) for _ in range(1_500)]
    routes += [tuple(rng.choices(all_stations, k=2)) for _ in range(300)] + [
        ("Loop", "Loop")
    ]

    stations_by_area = defaultdict(set)
    for row in (
        network.station_communities(spark, write_routes(tmp_path, routes))
        .filter("station != 'Hub'")
        .collect()
    ):
        stations_by_area[row.area].add(row.station)
    assert sorted(map(sorted, stations_by_area.values())) == [
        *map(sorted, districts),
        ["Loop"],
    ]


def test_community_detection_raises_when_not_converged(spark):
    routes_df = spark.createDataFrame(
        [("A", "B", 5), ("B", "C", 5)],
        "origin string, destination string, trips bigint",
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        find_service_areas(routes_df, max_sweeps=1)


def test_sample_communities_have_high_coverage_and_modularity(spark, sample_dir):
    rows = network.station_communities(spark, sample_dir).collect()
    routes = read_known_routes(sample_dir)
    area_by_station = {row.station: row.area for row in rows}
    assert len(rows) == len(area_by_station) and set(area_by_station) == {
        name for route in routes for name in route
    }

    departures = Counter(area_by_station[origin] for origin, _ in routes)
    internal_trips = Counter(
        area_by_station[origin]
        for origin, destination in routes
        if area_by_station[origin] == area_by_station[destination]
    )
    for row in rows:
        assert (row.area_stations, row.area_trips) == (
            list(area_by_station.values()).count(row.area),
            departures[row.area],
        )
        assert row.inside_share == pytest.approx(
            internal_trips[row.area] / departures[row.area]
        )
    area_degrees = Counter(area_by_station[name] for route in routes for name in route)
    null_model_share = sum(
        (degree / area_degrees.total()) ** 2 for degree in area_degrees.values()
    )
    assert internal_trips.total() / len(routes) > max(0.6, null_model_share + 0.45)


@pytest.mark.parametrize(
    "query", [network.station_flow_rank, network.station_communities]
)
def test_empty_graph_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_routes(tmp_path, [])).isEmpty()
