"""Test that batch jobs are idempotent and modify only their own tables."""

import json
from pathlib import Path

import pytest

from ridetally.batch.archive import TripArchive
from ridetally.batch.backfill import compute_results_from_log, backfill
from ridetally.batch.duration_totals import DurationTotals
from ridetally.batch.export_loader import load_export
from ridetally.operators.compaction import compact_log
from ridetally.operators.decoding import TRIP_FIELDS
from ridetally.operators.messages import POPULAR_STATION, RESULT_TOPICS, TRIPS_COUNT
from ridetally.plans.definitions import load_sql_definitions
from ridetally.sources.tables import SCHEMAS, read_table
from ridetally.sources.topics import FolderSource
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.made_up import (
    FIRST_DAY,
    make_export_rows,
    make_log_records,
    make_trip,
    write_table,
)


def read_file_contents(path: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in path.rglob("*") if file.is_file()}


def messages(spark, trips, first_offset=0):
    return spark.createDataFrame(
        make_log_records(trips, first_offset), SCHEMAS["trip_messages"]
    )


def test_backfill_rerun_overwrites_only_its_own_tables(spark, tmp_path):
    source = FolderSource(spark, str(tmp_path / "input"))
    output = tmp_path / "output"
    write_table(
        tmp_path / "input" / "0.parquet",
        "trip_messages",
        make_log_records([make_trip()]),
    )
    backfill(source, str(output), "old")
    backfill(source, str(output), "new")
    old_files = read_file_contents(output / "old")

    write_table(
        tmp_path / "input" / "1.parquet",
        "trip_messages",
        make_log_records([make_trip()], first_offset=1),
    )
    tables = backfill(source, str(output), "new")
    assert_same_rows(tables[TRIPS_COUNT], [("2025-03-01", 2)])
    assert [tables[topic].count() for topic in RESULT_TOPICS] == [1] * 5
    assert read_file_contents(output / "old") == old_files


def test_log_compaction_is_idempotent(spark, awkward_dir):
    compacted_df = compact_log(
        read_table(spark, awkward_dir, "result_messages"), ["site_id", "topic"]
    )
    assert_same_rows(
        compact_log(compacted_df, ["site_id", "topic"]),
        [(*row[:-1], 0) for row in compacted_df.collect()],
    )


def test_loaded_messages_decode_to_export_rows(
    spark, awkward_tables, awkward_dir, folder
):
    loaded_df = load_export(read_table(spark, awkward_dir, "trips"), folder, "first")
    expected = {
        line["line_id"]: [(field, line[field]) for field in TRIP_FIELDS]
        for line in awkward_tables["trips"]
    }
    assert {
        row.msg_offset: list(json.loads(row.msg_value).items())
        for row in loaded_df.collect()
    } == expected


def test_loads_are_processed_in_line_order(spark, folder):
    export_df = spark.createDataFrame(
        make_export_rows(make_trip(origin) for origin in "XYYX"), SCHEMAS["trips"]
    )
    assert [
        load_export(export_df, folder, load_id).first().partition_id
        for load_id in "abab"
    ] == [0, 1, 0, 1]
    assert_same_rows(
        compute_results_from_log(FolderSource(spark, folder.path))[POPULAR_STATION],
        [("2025-03-01", "Y", 4)],
    )


def test_load_with_row_count_mismatch_publishes_nothing_and_can_be_retried(
    spark, folder, monkeypatch
):
    export_df = spark.createDataFrame(
        make_export_rows([make_trip(), make_trip()]), SCHEMAS["trips"]
    )
    topic = FolderSource(spark, folder.path)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="none was published"
    ):
        patch.setattr(export_df, "count", lambda: 3)
        load_export(export_df, folder, "a")
    assert topic.read().isEmpty()
    assert load_export(export_df, folder, "a").count() == topic.read().count() == 2


def test_duration_totals_accumulate_and_skip_duplicate_loads(spark, folder):
    totals = DurationTotals(folder)
    first_df = messages(
        spark,
        [
            make_trip(duration="10"),
            make_trip(duration="20"),
            make_trip(start="2025-03-02", duration="n/a"),
        ],
    )
    second_df = messages(spark, [make_trip(duration="60")])
    for load_id, load_df in (
        (1, first_df),
        (2, second_df),
        (2, second_df),
        (1, first_df),
    ):
        totals.merge(load_id, load_df)
    assert_same_rows(
        totals.read(),
        [("2025-03-01", 90.0, 3, 30.0, 2), ("2025-03-02", 0.0, 0, 0.0, 1)],
    )


def test_only_new_months_are_merged(spark, awkward_dir, folder):
    totals = DurationTotals(folder)
    log_df = read_table(spark, awkward_dir, "trip_messages")
    totals.merge_months(log_df.filter("msg_time < timestamp '2025-03-01 00:00:00Z'"))
    totals.merge_months(log_df)
    totals.merge_months(log_df)
    assert [version % 10**8 for version in totals.table.versions()] == [
        202502,
        202503,
        202504,
    ]
    assert_matches_sql(
        totals.read(), load_sql_definitions()["duration_stats_merge"], awkward_dir
    )


def test_month_resumed_after_crash_counts_as_single_load(
    spark, awkward_dir, folder, monkeypatch
):
    def simulate_crash(*args):
        raise OSError("crash made up for the test")

    log_df = read_table(spark, awkward_dir, "trip_messages")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(DurationTotals, "_add", simulate_crash)
        DurationTotals(folder).merge_months(
            log_df.filter("msg_time < timestamp '2025-03-04 14:00:00Z'")
        )
    DurationTotals(folder).merge_months(log_df)
    assert_matches_sql(
        DurationTotals(folder).read(),
        load_sql_definitions()["duration_stats_merge"],
        awkward_dir,
    )

    late_df = spark.createDataFrame(
        [(0, 1, FIRST_DAY, None, json.dumps(make_trip()))], SCHEMAS["trip_messages"]
    )
    with pytest.raises(ValueError, match="behind those already merged"):
        DurationTotals(folder).merge_months(log_df.union(late_df))


def test_incremental_loads_produce_same_merge_actions_as_single_load(spark, folder):
    archive = TripArchive(folder)
    archive.start_from_export(
        spark.createDataFrame(
            make_export_rows(make_trip(trip_id=n) for n in (1, 2, 3)), SCHEMAS["trips"]
        )
    )
    changed_trips = [make_trip("New", trip_id=n) for n in (1, 2, 2**40)]
    for load_index, trips in enumerate(
        [changed_trips, changed_trips, [make_trip(trip_id=1)]]
    ):
        archive.merge(messages(spark, trips, 10 * load_index))
    expected = [(1, "unchanged"), (2, "updated"), (3, "kept"), (2**40, "inserted")]
    assert_same_rows(archive.read().select("trip_id", "action"), expected)


def test_archive_upsert_is_idempotent_and_ignores_stale_updates(spark, folder):
    archive = TripArchive(folder)
    exported_trips = [
        make_trip(None, trip_id=1),
        make_trip(trip_id=2),
        make_trip("Old", trip_id=3),
        make_trip(trip_id=3),
        make_trip(trip_id=None),
    ]
    archive.start_from_export(
        spark.createDataFrame(make_export_rows(exported_trips), SCHEMAS["trips"])
    )
    streamed_trips = [
        make_trip(None, trip_id=1),
        make_trip(None, trip_id=2),
        make_trip(trip_id=4),
        make_trip(trip_id=None),
    ]
    expected = [
        (1, None, "unchanged"),
        (2, None, "updated"),
        (3, "A", "kept"),
        (4, "A", "inserted"),
    ]

    for load_df in (
        messages(spark, streamed_trips, 10),
        messages(spark, streamed_trips, 10),
        messages(spark, [make_trip(trip_id=2)]),
    ):
        archive.merge(load_df)
        assert_same_rows(
            archive.read().select("trip_id", "from_station_name", "action"), expected
        )
        assert_same_rows(
            archive.without_id.read().select("origin"),
            [("line 12",), ("partition 0 offset 13",)],
        )
