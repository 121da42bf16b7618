"""Tests that aggregating trip endpoints in bounded chunks and micro-batches matches a single full aggregation."""

import random

import pytest
from pyspark.sql import functions as F

from ridetally.functions.log_order import log_position
from ridetally.operators.partial_tallies import (
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from ridetally.operators.tallies import aggregate_by_station
from ridetally.plans import streams
from ridetally.plans.definitions import load_sql_definitions
from ridetally.sources.topics import FolderSink, FolderSource
from ridetally.streaming.application import TripAnalytics
from ridetally.streaming.expiry import ExpiryAwareAnalytics
from ridetally.streaming.live_views import SlidingTopStations
from tests.support.compare import assert_matches_sql
from tests.support.made_up import split_into_batches, write_table
from tests.support.settings import session_settings


def test_merged_partial_aggregates_match_full_aggregation(spark):
    rng = random.Random(12)
    values_by_column = {
        "date string": ("2025-03-01", "2025-03-02", None),
        "station string": (
            *["Hub"] * 100,
            *(f"S{i}" for i in range(100)),
            "",
            "Площа",
            None,
        ),
        "side int": (0, 1),
        "micros bigint": (-(2**62), -1, 0, 2**62, None),
        "partition_id bigint": (-(2**63), 0, 2**63 - 1),
        "msg_offset bigint": (-(2**63), -1, 7, 2**63 - 2, 2**63 - 1, None),
        "duration double": (*[0.5, 60.0, None] * 20, float("inf")),
    }
    rows = [
        [rng.choice(values) for values in values_by_column.values()]
        for _ in range(3000)
    ]
    endpoints_df = spark.createDataFrame(rows, ", ".join(values_by_column)).coalesce(1)
    endpoints_df = endpoints_df.withColumn(
        "msg_time", F.timestamp_micros("micros")
    ).withColumn("position", log_position())
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    ):
        partials_df = compute_partial_aggregates(endpoints_df, portion_bytes=1)
        assert partials_df.filter("station = 'Hub' AND date IS NULL").count() == 10
        merged_df = merge_partial_aggregates(partials_df)
        expected_df = aggregate_by_station(endpoints_df)
        assert merged_df.dtypes == expected_df.dtypes
        assert (
            merged_df.exceptAll(expected_df)
            .union(expected_df.exceptAll(merged_df))
            .isEmpty()
        )


@pytest.mark.parametrize(
    "job", [SlidingTopStations, TripAnalytics, ExpiryAwareAnalytics]
)
def test_streaming_scan_stage_has_no_sort(spark, awkward_dir, folder, capsys, job):
    source = FolderSource.of_table(spark, awkward_dir)
    sink = FolderSink(folder / "results")
    query = job(source, sink, (folder / "progress").path, "job").start()
    query.awaitTermination()
    query.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "FileScan" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_sliding_window_stream_processes_backlog_in_bounded_batches(
    spark, awkward_tables, awkward_dir, tmp_path, monkeypatch
):
    for i, batch in enumerate(split_into_batches(awkward_tables["trip_messages"], 3)):
        write_table(
            tmp_path / "trip_messages.parquet" / f"{i}.parquet", "trip_messages", batch
        )
    monkeypatch.setattr(streams, "_SLIDING_BATCH_BYTES_PER_CORE", 1)
    result_df = streams.sliding_top_stations_stream(
        spark, str(tmp_path), str(tmp_path / "work")
    )
    assert_matches_sql(
        result_df, load_sql_definitions()["sliding_top_stations_stream"], awkward_dir
    )
    assert (
        len(
            list(
                (tmp_path / "work" / "sliding-top-stations" / "topics").glob("batch=*")
            )
        )
        == 3
    )
