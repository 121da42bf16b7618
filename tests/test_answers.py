"""Test the five aggregates and their changelogs against hand-computed cases and a record-by-record replay."""

from datetime import timedelta

import pytest

from ridetally.batch.backfill import compute_results_from_log
from ridetally.functions.log_order import LOG_ORDER
from ridetally.operators.messages import (
    RESULT_VALUES,
    describe_messages,
    encode_answers,
)
from ridetally.operators.running import compute_range_slices
from ridetally.plans import answers, changelogs
from ridetally.plans.catalog import all_queries
from ridetally.sources.tables import read_table
from ridetally.sources.topics import FolderSource
from tests.support.compare import assert_same_rows
from tests.support.made_up import FIRST_DAY, make_log_records, make_trip, write_tables
from tests.support.replay import Replay

CHANGELOGS = [name for name in all_queries() if name.endswith("_changelog")]


def final_values(spark, data_dir):
    messages_df = encode_answers(
        compute_results_from_log(FolderSource.of_table(spark, data_dir))
    )
    return describe_messages(messages_df).select("topic", "msg_key", *RESULT_VALUES)


def test_popular_station_and_top3_break_ties_differently(spark, tmp_path):
    trips = [
        make_trip("X", "d"),
        make_trip("Y", "c"),
        make_trip("Y", "b"),
        make_trip("X", "a"),
    ]
    data_dir = write_tables(tmp_path, trip_messages=make_log_records(trips))
    assert_same_rows(
        answers.popular_station_by_date(spark, data_dir), [("2025-03-01", "Y", 2)]
    )
    assert_same_rows(
        answers.top3_stations_by_date(spark, data_dir),
        [("2025-03-01", ["X", "Y", "d"])],
    )


def test_edge_case_trip_encodes_to_exact_messages(spark, tmp_path):
    edge_case_trip = make_trip(
        origin=None, destination='é"\x1f', start="ab|cdefghi", duration="n/a"
    )
    messages_df = answers.result_messages_encode(
        spark, write_tables(tmp_path, trip_messages=make_log_records([edge_case_trip]))
    )
    assert_same_rows(
        messages_df.drop("averageDuration"),
        [
            ("trips-count-topic", "ab|cdefghi", '{"date":"ab|cdefghi","tripsCount":1}'),
            ("station-count-topic", "ab|cdefghi|null", "0000000000000001"),
            (
                "popular-station-topic",
                "ab",
                '{"date":"ab","station":"cdefghi|null","trips":1}',
            ),
            (
                "top3-stations-topic",
                "ab",
                '{"date":"ab","stations":["cdefghi|null","cdefghi|é\\"\\u001F"]}',
            ),
        ],
    )


def test_final_values_match_replay(spark, awkward_tables, awkward_dir):
    assert_same_rows(
        final_values(spark, awkward_dir), Replay(awkward_tables["trip_messages"]).final
    )


def test_extreme_offsets_and_partition_ids_preserve_order(
    spark, awkward_tables, tmp_path
):
    records = [
        {
            **record,
            "partition_id": (record["partition_id"] - 1) * 2**40,
            "msg_offset": record["msg_offset"] * 2**45,
        }
        for record in awkward_tables["trip_messages"]
    ]
    data_dir = write_tables(tmp_path, trip_messages=records)
    replay = Replay(records)
    assert_same_rows(final_values(spark, data_dir), replay.final)
    updates_df = changelogs.top_three_stations_changelog(
        spark, data_dir, rows_per_slice=100
    )
    assert_same_rows(updates_df, replay.updates["top_three_stations_changelog"])


@pytest.mark.parametrize("rows_per_slice", [3, 60, 10**6])
@pytest.mark.parametrize("name", CHANGELOGS)
def test_changelog_matches_replay_for_any_slice_size(
    spark, awkward_tables, awkward_dir, name, rows_per_slice
):
    updates_df = all_queries()[name](spark, awkward_dir, rows_per_slice)
    assert_same_rows(updates_df, Replay(awkward_tables["trip_messages"]).updates[name])


def test_range_slices_preserve_order_and_split_skewed_timestamp(spark, tmp_path):
    records = make_log_records([None] * 6_000)
    for record in records[1_000:5_000]:
        record["msg_time"] = FIRST_DAY + timedelta(seconds=1_000)
    log_df = read_table(
        spark, write_tables(tmp_path, trip_messages=records), "trip_messages"
    )
    slices = compute_range_slices(log_df, LOG_ORDER, rows_per_slice=200)
    slice_ids = [
        slice_id
        for (slice_id,) in log_df.orderBy(*LOG_ORDER).select(slices.number).collect()
    ]
    assert slice_ids == sorted(slice_ids) and len(set(slice_ids)) == slices.count
    assert max(map(slice_ids.count, set(slice_ids))) < 600
