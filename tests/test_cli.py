"""Test the CLI end to end, from running the application to inspecting its topics."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from ridetally.cli import main, open_sink, open_source
from tests.support.made_up import (
    make_export_rows,
    make_log_records,
    make_trip,
    write_table,
    write_tables,
)


def test_stream_status_show_and_backfill(spark, tmp_path, capsys):
    write_tables(
        tmp_path,
        trip_messages=make_log_records(
            [make_trip("A", "B"), make_trip("C", "B"), None]
        ),
    )
    source = f"--source={tmp_path}/trip_messages.parquet"
    results = f"--results={tmp_path}/results"
    main(
        [
            "stream",
            source,
            results,
            f"--progress={tmp_path}/progress",
            "--application-id=app",
        ]
    )
    main(["status", source, results])
    main(["show", results, "--topics", "top3-stations-topic"])
    main(["backfill", source, f"--output={tmp_path}/tables", "--application-id=app"])

    stdout = capsys.readouterr().out.replace(" ", "")
    assert "batch0:3messages" in stdout
    assert "|input|0|3|0|3|3|" in stdout and "|station-count-topic|2|" in stdout
    assert "|station-count-topic|0|2|2|" in stdout
    assert '{"date":"2025-03-01","stations":["B","A","C"]}' in stdout
    assert "station-count-topic:2rows" in stdout


def test_show_follows_topic_across_restarts_and_status_lists_superseded_snapshots(
    spark, tmp_path, capsys
):
    source, results, progress = (
        f"--{name}={tmp_path / name}" for name in ("source", "results", "progress")
    )
    stdout, deadline = "", time.monotonic() + 120

    def ingest_trip(offset: int) -> None:
        write_table(
            tmp_path / "source" / f"{offset}.parquet",
            "trip_messages",
            make_log_records([make_trip()], offset),
        )
        main(["stream", source, results, progress, "--application-id=app"])

    ingest_trip(0)
    with ThreadPoolExecutor(1) as executor:
        follow_future = executor.submit(
            main, ["show", results, "--topics", "trips-count-topic", "--follow"]
        )
        ingest_trip(1)
        while (
            '"tripsCount":2' not in stdout
            and not follow_future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
            stdout += capsys.readouterr().out
        for query in spark.streams.active:
            query.stop()
    assert [
        line for line in stdout.splitlines() if line.startswith("trips-count-topic")
    ] == [
        f'trips-count-topic\t2025-03-01\t{{"date":"2025-03-01","tripsCount":{count}}}'
        for count in (1, 2)
    ]

    for version in range(3):
        write_table(
            tmp_path / "progress/app/sums" / f"snapshot={version}" / "0.parquet",
            "trips",
            [],
        )
    main(["status", source, results, progress])
    superseded_lines = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("superseded")
    ]
    assert superseded_lines == [f"superseded: {tmp_path}/progress/app/sums/snapshot=0"]


def test_check_reconciles_result_topics_against_source_log(spark, tmp_path, capsys):
    write_tables(
        tmp_path, trip_messages=make_log_records([make_trip("A"), make_trip("C")])
    )
    write_tables(
        tmp_path / "other",
        trip_messages=make_log_records([make_trip("A"), make_trip("D", duration="61")]),
    )
    source = f"--source={tmp_path}/trip_messages.parquet"
    results = f"--results={tmp_path}/results"
    main(
        [
            "stream",
            source,
            results,
            f"--progress={tmp_path}/progress",
            "--application-id=app",
        ]
    )
    main(["check", source, results])
    with pytest.raises(SystemExit, match="1"):
        main(["check", f"--source={tmp_path}/other/trip_messages.parquet", results])
    stdout = capsys.readouterr().out
    assert (
        "topic=avg-duration-topic-test3 equal=0 different=1 missing=0 unexpected=0"
        in stdout
    )
    assert (
        "topic=station-count-topic equal=1 different=0 missing=1 unexpected=1" in stdout
    )


def test_query_writes_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, trip_messages=make_log_records([make_trip(), "cut {"])
    )
    path_args = [
        f"--data={data_dir}",
        f"--work-dir={tmp_path}/work",
        f"--output={tmp_path}/out",
    ]
    main(["query", "rejected_messages", *path_args])
    assert spark.read.parquet(f"{tmp_path}/out").first().reason == "not_object"
    assert (tmp_path / "work" / "quarantine").is_dir()


def test_wrong_table_or_missing_directory_exits_with_error(spark, tmp_path, capsys):
    write_tables(tmp_path, trips=make_export_rows([make_trip()]))
    wrong_table_args = [
        "backfill",
        f"--source={tmp_path}/trips.parquet",
        f"--output={tmp_path}/out",
        "--application-id=app",
    ]
    missing_dir_args = ["show", f"--results={tmp_path}/typo"]
    for args, expected_error in (
        (wrong_table_args, "is not a log"),
        (missing_dir_args, "nothing has been published"),
    ):
        with pytest.raises(SystemExit, match="1"):
            main(args)
        assert expected_error in capsys.readouterr().err


def test_kafka_urls_map_to_connector_options(spark):
    options = open_source(
        spark, "kafka://a:9092,b:9092", batch_size=500
    ).connector_options()
    assert (
        options["kafka.bootstrap.servers"] == "a:9092,b:9092"
        and options["maxOffsetsPerTrigger"] == "500"
    )
    assert (options["subscribe"], options["startingOffsets"]) == ("topic1", "earliest")
    assert (
        open_source(spark, "kafka://a:9092/rides").connector_options()["subscribe"]
        == "rides"
    )
    assert open_sink(spark, "kafka://a:9092").connector_options() == {
        "kafka.bootstrap.servers": "a:9092"
    }
