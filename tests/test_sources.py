"""Tests for table stores, topic sources and sinks, and temporary storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ridetally.functions.wire import bytes_to_count, count_to_bytes
from ridetally.sources.scratch import Workspace, materialize, get_work_folder
from ridetally.sources.stores import BatchLog, VersionedTable
from ridetally.sources.topics import FolderSink, read_latest_values, from_kafka_layout
from tests.support.compare import assert_same_rows
from tests.support.made_up import FIRST_DAY

SCHEMA = "key string, value bigint"


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(list(values.items()), SCHEMA)


@pytest.mark.parametrize(
    ("max_change_sets", "needed"),
    [(0, {"snapshot=3", "changes=4", "snapshot=4"}), (2, {"snapshot=3", "changes=4"})],
)
def test_upserts_keep_one_row_per_key_across_compactions(
    folder, rows, max_change_sets, needed
):
    table = VersionedTable(folder, SCHEMA, ["key"], max_change_sets)
    expected = {}
    for changes in (
        {"a": 1, "b": 1},
        {"b": 2},
        {"b": 3, "c": None},
        {"a": None},
        {"c": 5},
    ):
        table.upsert(rows(**changes))
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    assert_same_rows(table.read(before=2), [("a", 1), ("b", 2)])
    assert (
        set(folder.names()) - {Path(path).name for path in table.superseded()} == needed
    )


def test_auto_cleanup_removes_only_own_superseded_versions(folder, rows):
    VersionedTable(folder, SCHEMA).replace(rows(a=0))
    table = VersionedTable(
        folder, SCHEMA, ["key"], max_change_sets=1, self_cleaning=True
    )
    for version in range(1, 6):
        table.upsert(rows(b=version), version)
    assert sorted(folder.names()) == ["changes=5", "snapshot=0", "snapshot=4"]
    assert_same_rows(table.read(), [("a", 0), ("b", 5)])
    assert_same_rows(table.read(before=5), [("a", 0), ("b", 4)])


def test_small_upserts_do_not_read_or_rewrite_unaffected_partitions(spark, folder):
    def make_batch(num_keys: int, value: int):
        return spark.range(num_keys, numPartitions=1).selectExpr(
            "string(id) AS key", f"{value}L AS value"
        )

    table = VersionedTable(
        folder, SCHEMA, ["key"], self_cleaning=True, cluster_by="key"
    )
    table.upsert(make_batch(20, 0))
    unaffected_files = set(table.read().inputFiles()) - set(
        table.read(near=make_batch(1, 0)).inputFiles()
    )
    for value in range(1, 41):
        table.upsert(make_batch(1, value))
    affected_files = set(table.read(near=make_batch(1, 0)).inputFiles())
    assert (
        len(unaffected_files)
        == len(list(Path(folder.path).glob("snapshot=0/part=*")))
        > 15
    )
    assert (
        set(table.read().inputFiles()) - affected_files == unaffected_files
        and len(affected_files) <= 17
    )
    assert len(list(Path(folder.path).rglob("*.parquet"))) == len(
        unaffected_files | affected_files
    )
    assert_same_rows(table.read(), [(str(key), 0 if key else 40) for key in range(20)])


def test_empty_upsert_writes_no_rows(folder, rows):
    table = VersionedTable(folder, SCHEMA, ["key"], max_change_sets=0)
    table.upsert(rows(a=1))
    files_before = set(Path(folder.path).rglob("*.parquet"))
    assert (
        table.upsert(rows()).isEmpty()
        and set(Path(folder.path).rglob("*.parquet")) == files_before
    )
    assert_same_rows(table.read(), [("a", 1)])


def test_upsert_ignores_duplicate_version_and_rejects_out_of_order_version(
    folder, rows
):
    table = VersionedTable(folder, SCHEMA, ["key"])
    table.upsert(rows(a=1), version=5)
    table.upsert(rows(a=2), version=5)
    assert_same_rows(table.read(), [("a", 1)])
    with pytest.raises(ValueError, match="too late"):
        table.upsert(rows(a=3), version=4)


def test_failed_write_is_not_visible_and_can_be_retried(folder, rows):
    table = VersionedTable(folder / "table", SCHEMA)
    log = BatchLog(folder / "log", SCHEMA)
    failing_df = rows(b=2).withColumn(
        "value", F.raise_error("made up for the test").cast("bigint")
    )
    for store, write in ((table, table.replace), (log, log.append)):
        write(rows(a=1), 0)
        with pytest.raises(Exception, match="made up for the test"):
            write(failing_df, 1)
        assert_same_rows(store.read().select("key"), [("a",)])
        write(rows(b=2), 1)
    assert_same_rows(table.read(), [("b", 2)])
    assert_same_rows(log.read(), [("a", 1, 0), ("b", 2, 1)])


def test_reads_before_and_after_append_are_isolated_in_one_query(folder, rows):
    log = BatchLog(folder, SCHEMA)
    log.append(rows(a=1), 0)
    before_df = log.read().groupBy("key").count()
    log.append(rows(a=2), 1)
    assert_same_rows(
        before_df.union(log.read().groupBy("key").count()), [("a", 1), ("a", 2)]
    )


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_rejects_unsafe_subfolder_names(folder, name):
    with pytest.raises(ValueError, match="cannot name a folder"):
        (folder / name).create()


def test_reads_latest_value_per_key_within_and_across_batches(spark, folder):
    sink = FolderSink(folder)
    schema = "topic string, key binary, value binary"
    sink.publish(
        spark.createDataFrame(
            [("t", b"a", b"9"), ("t", b"a", b"1"), ("u", b"a", b"5")], schema
        ),
        9,
    )
    sink.publish(spark.createDataFrame([("u", b"a", b"2")], schema), 10)
    assert_same_rows(read_latest_values(sink), [("t", b"a", b"1"), ("u", b"a", b"2")])


def test_latest_values_skip_compacted_batches_and_history_is_preserved(spark, folder):
    sink = FolderSink(folder / "topics", compact_every=2)
    schema = "topic string, key binary, value binary"
    batches = [
        [
            ("t", b"every", b"%d" % batch_id),
            ("t", b"third %d" % (batch_id % 3), b"%d" % batch_id),
        ]
        for batch_id in range(6)
    ]
    batches[0].append(("u", b"every", b"once"))
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        sink.publish(spark.createDataFrame(batches[batch_id], schema), batch_id)

    latest_df = read_latest_values(sink)
    history = [message for batch in batches for message in batch]
    assert_same_rows(
        latest_df, list({message[:2]: message for message in history}.values())
    )
    assert {
        path.split("/batch=")[1][0]
        for path in latest_df.inputFiles()
        if "/batch=" in path
    } == {"5"}
    assert_same_rows(sink.read().drop("sequence"), history)
    stream_writer = (
        sink.stream().writeStream.format("memory").queryName("followed_past_compaction")
    )
    stream_writer.trigger(availableNow=True).start().awaitTermination()
    assert_same_rows(spark.table("followed_past_compaction").drop("sequence"), history)


def test_counts_round_trip_as_eight_big_endian_bytes(spark):
    counts = [0, 1, 258, -1, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(count,) for count in counts], "n bigint")
    expected = [(count.to_bytes(8, "big", signed=True), count) for count in counts]
    assert_same_rows(
        df.select(count_to_bytes("n"), bytes_to_count(count_to_bytes("n"))), expected
    )


def test_converts_kafka_rows_to_log_records(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = from_kafka_layout(
        spark.createDataFrame(
            [(None, "é".encode(), "t", 3, 7, FIRST_DAY)], kafka_schema
        )
    )
    assert records_df.dtypes[0] == ("partition_id", "bigint")
    expected = [(3, 7, int(FIRST_DAY.timestamp()), None, "é")]
    assert_same_rows(
        records_df.withColumn("msg_time", F.unix_seconds("msg_time")), expected
    )


def test_intermediate_tables_persist_in_shared_folder_until_released(spark, rows):
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    materialized_df = materialize(rows(a=1))
    with Workspace() as workspace:
        temp_df, total = workspace.store_and_measure(rows(b=2), F.sum("value"))
        folders = [
            Path(urlparse(df.inputFiles()[0]).path).parent
            for df in (materialized_df, temp_df)
        ]
    assert {folder.parent for folder in folders} == {
        Path(urlparse(get_work_folder(spark).path).path).parent
    }
    assert [folder.exists() for folder in folders] == [True, False] and total == 2
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir
    assert_same_rows(materialized_df, [("a", 1)])
