"""Tests for the query plan properties that let the jobs scale to a large, skewed log."""

import random

import pytest
from pyspark.sql import functions as F

from ridetally.operators.decoding import decode_trips
from ridetally.plans import answers, changelogs, reports, streams
from ridetally.sources.tables import read_table
from tests.support.made_up import make_log_records, make_trip, write_table
from tests.support.settings import session_settings

TRIPS = 12_000


@pytest.fixture(scope="module")
def one_date_dir(tmp_path_factory) -> str:
    """Write a skewed eight-file log in which all trips share one date and about half start at one station."""
    rng = random.Random(6)
    data_dir = tmp_path_factory.mktemp("one_date")
    records = make_log_records(
        make_trip(rng.choice(("Hub", f"S{rng.randrange(50)}"))) for _ in range(TRIPS)
    )
    for i in range(8):
        write_table(
            data_dir / "trip_messages.parquet" / f"{i}.parquet",
            "trip_messages",
            records[i::8],
        )
    return str(data_dir)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_top_stations_plan_uses_hash_aggregation_and_window_group_limit(
    spark, one_date_dir, capsys
):
    plan = get_query_plan(
        answers.top_three_stations_ranked(spark, one_date_dir), capsys
    )
    assert "partial_count" in plan and "WindowGroupLimit" in plan
    assert not any(
        operator in plan
        for operator in ("SortAggregate", "Python", "Join", "SinglePartition")
    )


def test_scans_prune_unused_columns(spark, sample_dir, capsys):
    assert "ReadSchema: struct<msg_value:string>" in get_query_plan(
        decode_trips(read_table(spark, sample_dir, "trip_messages"))
        .groupBy("date")
        .count(),
        capsys,
    )
    assert "ReadSchema: struct<start_time:string,end_time:string>" in get_query_plan(
        reports.peak_trips_under_way(spark, sample_dir), capsys
    )


@pytest.mark.parametrize(
    "query",
    [
        changelogs.trips_count_changelog,
        changelogs.station_count_changelog,
        changelogs.top_three_stations_changelog,
    ],
)
def test_changelog_spreads_skewed_date_across_partitions(spark, one_date_dir, query):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        result_df = query(spark, one_date_dir, rows_per_slice=100)
        counts_df = (
            result_df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .agg(F.count(result_df.columns[-1]))
        )
        partition_sizes = [size for _, size in counts_df.collect()]
    assert (
        sum(partition_sizes) >= TRIPS
        and max(partition_sizes) < sum(partition_sizes) / 8
    )


def test_skewed_day_partition_is_written_by_multiple_tasks(
    spark, one_date_dir, tmp_path
):
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    ):
        assert (
            streams.trip_landing_stream(spark, one_date_dir, str(tmp_path))
            .first()
            .trips
            == TRIPS
        )
    assert (
        len(list((tmp_path / "trip-landing" / "day=2025-03-01").glob("*.parquet"))) >= 4
    )


@pytest.mark.parametrize(
    "query", [reports.top_routes_by_month, reports.hourly_demand_profile]
)
def test_totals_reuse_materialized_aggregate_without_rescanning_source(
    spark, sample_dir, query
):
    assert not any(
        "trips.parquet" in path for path in query(spark, sample_dir).inputFiles()
    )
