"""Tests for streaming job output, state and validation across micro-batches."""

from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ridetally.operators.messages import RESULT_VALUES, TRIPS_COUNT, describe_messages
from ridetally.plans import answers
from ridetally.plans.definitions import load_sql_definitions
from ridetally.sources.folders import Folder
from ridetally.sources.tables import SCHEMAS
from ridetally.sources.topics import FolderSink, FolderSource, read_latest_values
from ridetally.streaming.application import TripAnalytics
from ridetally.streaming.consumers import ResultReader
from ridetally.streaming.expiry import ExpiryAwareAnalytics
from ridetally.streaming.following import TopicFollower
from ridetally.streaming.landing import TripLanding
from ridetally.streaming.paced import (
    CLOSED_DATES,
    DATE_UPDATES,
    ClosedDates,
    ThrottledUpdates,
)
from ridetally.streaming.stock import STATION_STOCK, StationStock
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.made_up import (
    FIRST_DAY,
    split_into_batches,
    make_log_records,
    make_trip,
    write_table,
)
from tests.support.replay import Replay


@dataclass
class StreamHarness:
    """A file-backed input topic, output sink and checkpoint location for testing a streaming job."""

    folder: Folder
    log: str = "trip_messages"

    def __post_init__(self):
        topic_dir = self.folder / "input"
        self.source = FolderSource(
            topic_dir.spark, topic_dir.path, SCHEMAS[self.log], files_per_batch=1
        )
        self.sink = FolderSink(self.folder / "results")
        self.progress = (self.folder / "progress").path

    def deliver(self, records: list[dict]) -> None:
        topic_dir = Path(self.source.path)
        write_table(topic_dir / "_unfinished", self.log, records)
        (topic_dir / "_unfinished").rename(
            topic_dir / f"{len(list(topic_dir.iterdir()))}.parquet"
        )

    def application(self, application_id: str = "app") -> TripAnalytics:
        return TripAnalytics(self.source, self.sink, self.progress, application_id)

    def published(self):
        return describe_messages(read_latest_values(self.sink)).select(
            "topic", "msg_key", *RESULT_VALUES
        )


@pytest.fixture
def site(folder) -> StreamHarness:
    return StreamHarness(folder)


def test_incremental_runs_read_only_new_messages_and_match_replay(site, awkward_tables):
    delivered = []
    for batch in split_into_batches(
        awkward_tables["trip_messages"], 3, in_time_order=True
    ):
        site.deliver(batch)
        delivered += batch
        query = site.application().start()
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            batch
        )
        assert_same_rows(site.published(), Replay(delivered).final)

    published_count = site.sink.read().count()
    site.application().catch_up()
    assert site.sink.read().count() == published_count


def test_multi_batch_run_matches_replay_and_cleans_up_old_state(site, awkward_tables):
    for batch in split_into_batches(awkward_tables["trip_messages"], 20):
        site.deliver(batch)
    application = site.application().catch_up()
    assert_same_rows(site.published(), Replay(awkward_tables["trip_messages"]).final)
    assert (
        len(site.sink.folder.names()) == 20
        and len((application.progress / "podiums").names()) < 5
    )


def test_running_application_publishes_only_changed_keys(site):
    site.deliver(
        make_log_records([make_trip(start="2025-03-01"), make_trip(start="2025-03-02")])
    )
    query = site.application().start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        site.deliver(
            make_log_records(
                [make_trip(start="2025-03-01"), "not a trip"], first_offset=2
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        TRIPS_COUNT.decode(site.sink.read()),
        [("2025-03-01", 1), ("2025-03-02", 1), ("2025-03-01", 2)],
    )


def test_rejects_output_folder_owned_by_another_application_id(site):
    site.deliver(make_log_records([make_trip()]))
    site.application("first").catch_up()
    with pytest.raises(ValueError, match="another run"):
        site.application("second").start()


def test_changing_topics_requires_new_application_id(site):
    site.deliver(make_log_records([make_trip()]))
    TripAnalytics(
        site.source, site.sink, site.progress, "app", [TRIPS_COUNT]
    ).catch_up()
    with pytest.raises(ValueError, match="needs a new application id"):
        site.application("app").start()


def test_application_resumes_with_extreme_offsets_and_partition_ids(site):
    records = make_log_records([make_trip("X"), make_trip("Y"), make_trip("Z")])
    site.deliver(records[:1])
    site.application().catch_up()
    records[1] |= {"msg_offset": 2**62, "partition_id": -(2**40), "msg_time": FIRST_DAY}
    records[2] |= {"msg_offset": -1, "msg_time": FIRST_DAY}
    site.deliver(records[1:])
    site.application().catch_up()
    assert_same_rows(site.published(), Replay(records).final)


def test_offset_expiry_preserves_totals_and_reports_gap(site):
    def make_application(reset_policy: str) -> ExpiryAwareAnalytics:
        return ExpiryAwareAnalytics(
            site.source, site.sink, site.progress, "app", rule=reset_policy
        )

    records = make_log_records(
        [
            make_trip("X"),
            make_trip("Y"),
            "not a trip",
            make_trip("Lost"),
            make_trip("Lost"),
            make_trip("Y"),
            make_trip("X"),
        ]
    )
    contiguous_records = [
        {**record, "partition_id": 1}
        for record in make_log_records([make_trip("Z"), make_trip("W")])
    ]
    consumed = [*records[:3], contiguous_records[0]]
    remaining = [*records[5:], contiguous_records[1]]
    site.deliver(consumed)
    assert make_application("fail").catch_up().resets().isEmpty()
    site.deliver(remaining)
    (Path(site.source.path) / "1.parquet").unlink()

    with pytest.raises(ValueError, match="offset 3 of partition 0 has expired"):
        make_application("fail").start()
    assert_same_rows(make_application("earliest").catch_up().resets(), [(0, 3, 5)])
    assert_same_rows(site.published(), Replay(consumed + remaining).final)


def test_starting_job_preserves_session_config(spark, site):
    site.deliver(make_log_records([make_trip()]))
    original_conf = spark.conf.getAll
    site.application().catch_up()
    assert spark.conf.getAll == original_conf


def make_timed_records(
    *arrivals: tuple[timedelta, dict | str], first_offset: int = 0
) -> list[dict]:
    records = make_log_records([value for _, value in arrivals], first_offset)
    return [
        {**record, "msg_time": FIRST_DAY + elapsed}
        for record, (elapsed, _) in zip(records, arrivals)
    ]


def test_interval_spanning_batches_is_published_once(site):
    job = ThrottledUpdates(site.source, site.sink, site.progress, "throttled")
    for offset, (arrival_seconds, duration) in enumerate(
        [(1, None), (29, None), (30, "10"), (59, "20")]
    ):
        site.deliver(
            make_timed_records(
                (timedelta(seconds=arrival_seconds), make_trip(duration=duration)),
                first_offset=offset,
            )
        )
        job.catch_up()
    base_timestamp = int(FIRST_DAY.timestamp())
    first_update = ("2025-03-01", base_timestamp + 30, 2, None)
    second_update = ("2025-03-01", base_timestamp + 60, 4, 15.0)
    assert_same_rows(DATE_UPDATES.decode(site.sink.read()), [first_update])
    job.flush()
    assert_same_rows(
        DATE_UPDATES.decode(site.sink.read()), [first_update, second_update]
    )

    site.deliver(
        make_timed_records(
            (timedelta(seconds=59), make_trip(duration="30")), first_offset=4
        )
    )
    job.catch_up().flush()
    assert_same_rows(
        DATE_UPDATES.decode(site.sink.read()),
        [first_update, second_update, ("2025-03-01", base_timestamp + 90, 5, 20.0)],
    )


@pytest.mark.parametrize("name", ["throttled_date_updates", "closed_dates_stream"])
def test_partitioned_log_matches_batch_result_after_restart(
    site, awkward_tables, awkward_dir, monkeypatch, name
):
    def make_job():
        if name == "closed_dates_stream":
            return ClosedDates(
                site.source, site.sink, site.folder / "aside", site.progress, "job"
            )
        return ThrottledUpdates(site.source, site.sink, site.progress, "job")

    def fail_after_first_batch(
        sink, messages, batch_id, original_publish=FolderSink.publish
    ):
        if batch_id:
            raise OSError("crash made up for the test")
        original_publish(sink, messages, batch_id)

    for partition in (0, 1, 4):
        site.deliver(
            [
                record
                for record in awkward_tables["trip_messages"]
                if record["partition_id"] == partition
            ]
        )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made up for the test"
    ):
        patch.setattr(FolderSink, "publish", fail_after_first_batch)
        make_job().catch_up()
    resumed_job = make_job().catch_up()
    topic = CLOSED_DATES
    if name == "throttled_date_updates":
        resumed_job.flush()
        topic = DATE_UPDATES
    assert_matches_sql(
        topic.decode(site.sink.read()), load_sql_definitions()[name], awkward_dir
    )


def test_station_stock_publishes_zero_after_departure_and_late_report_does_not_move_bike(
    folder,
):
    harness = StreamHarness(folder, "bike_rides")
    reports = [
        make_trip("A", "B", "2025-09-01 08:00:00"),
        make_trip("B", "C", "2025-09-01 10:00:00"),
        make_trip(" ", "A"),
    ]
    for record_id, report in enumerate(reports):
        harness.deliver([{**report, "record_id": record_id, "bike_no": 7}])
        StationStock(harness.source, harness.sink, harness.progress, "stock").catch_up()
    assert_same_rows(
        STATION_STOCK.decode(harness.sink.read()),
        [("A", 0), ("B", 1), ("B", 0), ("C", 1)],
    )


def test_running_topic_follower_deduplicates_records(folder):
    harness = StreamHarness(folder, "result_messages")
    records = [
        {**record, "site_id": 1, "topic": "t"}
        for record in make_log_records(["a", None, "straggler", "a", "{"], 10)
    ]
    follower = TopicFollower(
        harness.source, ["t"], folder / "transcript", harness.progress, "follower"
    )
    harness.deliver(
        [records[3], records[0], records[1], records[0], {**records[0], "topic": "T"}]
    )
    query = follower.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        harness.deliver(records[1:])
        while follower.end_offsets().first().lines < 5:
            query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        (10, 1, "a"),
        (11, 2, "null"),
        (13, 3, "a"),
        (12, 4, "straggler"),
        (14, 5, "{"),
    ]
    assert_same_rows(follower.shown().select("msg_offset", "line_no", "line"), expected)
    assert_same_rows(follower.end_offsets(), [(1, "t", 0, 5, 15)])


def test_closed_date_is_published_once_and_evicted_from_state(site):
    job = ClosedDates(
        site.source, site.sink, site.folder / "aside", site.progress, "closing"
    )
    close_after = timedelta(days=4)
    microsecond = timedelta(microseconds=1)
    first_day_trip = make_trip(start="2025-02-27")
    next_day_trip = make_trip(start="2025-02-28")

    site.deliver(
        make_timed_records(
            (close_after - microsecond, first_day_trip),
            (close_after - microsecond, next_day_trip),
            (microsecond, make_trip(start="2025-02-30")),
        )
    )
    assert job.catch_up().sink.read().isEmpty()
    site.deliver(
        make_timed_records((close_after, "any message moves the clock"), first_offset=3)
    )
    job.catch_up()
    site.deliver(
        make_timed_records(
            (close_after, first_day_trip), (microsecond, first_day_trip), first_offset=4
        )
    )
    job.catch_up()

    assert_same_rows(CLOSED_DATES.decode(site.sink.read()), [("2025-02-27", 1, 60.0)])
    assert_same_rows(
        job.open_dates.read().select(F.col("day").cast("string")).dropna(),
        [("2025-02-28",)],
    )
    quarantined_df = job.set_aside.read().select("msg_offset", "reason")
    assert_same_rows(
        quarantined_df,
        [(2, "no_real_date"), (3, "not_object"), (4, "late"), (5, "late")],
    )


def test_landed_trips_round_trip_and_can_be_filtered_by_date(spark, awkward_dir, site):
    job = TripLanding(
        FolderSource.of_table(spark, awkward_dir),
        site.folder / "landed",
        site.progress,
        "landing",
    )
    records = answers.trip_records(spark, awkward_dir).collect()
    assert_same_rows(job.catch_up().read(), records)
    for date in ("2025-03-09", "03/01/2025", " 2025-03-0", "2025|03|01"):
        expected = [record for record in records if record.date == date]
        assert expected
        assert_same_rows(job.read(date), expected)


def test_unparseable_results_are_quarantined_without_deleting_rows(
    spark, tmp_path, site
):
    values = ['{"tripsCount":5}', '{"tripsCount":3}', '{"tripsCount":"4"}', None]
    records = [
        {**record, "site_id": 1, "topic": TRIPS_COUNT.name, "msg_key": "d"}
        for record in make_log_records(values)
    ]
    write_table(tmp_path / "result_messages.parquet", "result_messages", records)
    source = FolderSource.of_table(spark, str(tmp_path), "result_messages")
    reader = ResultReader(
        source, site.folder / "tables", site.progress, "reader"
    ).catch_up()
    assert_same_rows(reader.table.read().select("date", "trips"), [("d", 3)])
    assert_same_rows(reader.unreadable.read().select("msg_offset"), [(2,), (3,)])
