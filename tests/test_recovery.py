"""Verify that streaming results are unaffected by incremental input, restarts and crashes.

The landing job commits through Spark's file sink, so it is restarted but no crash is injected.
"""

import pytest
from pyspark.errors import StreamingQueryException

from ridetally.plans.catalog import all_queries
from ridetally.plans.definitions import load_sql_definitions
from ridetally.sources.folders import Folder
from tests.support.compare import assert_matches_sql
from tests.support.made_up import split_into_batches, write_table
from tests.support.parallel import started_cases

CRASH_MESSAGE = "crash made up for the test"
ORDER_INDEPENDENT_QUERIES = {
    "trip_analytics_stream": "trip_messages",
    "distinct_trips_stream": "trip_messages",
    "sliding_top_stations_stream": "trip_messages",
    "hourly_station_counts_stream": "trip_messages",
    "trip_landing_stream": "trip_messages",
    "result_topics_readback": "result_messages",
    "popular_station_from_updates": "station_count_messages",
    "top_three_stations_from_updates": "station_count_messages",
    "station_stock_stream": "bike_rides",
}
TIME_ORDERED_QUERIES = {
    "throttled_date_updates": "trip_messages",
    "closed_dates_stream": "trip_messages",
}
SOURCE_TABLES = ORDER_INDEPENDENT_QUERIES | TIME_ORDERED_QUERIES


@pytest.fixture(scope="module")
def crash_after_every_write():
    """Inject a crash after each successful commit to test recovery between every pair of consecutive writes."""
    original_commit = Folder.commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise OSError(CRASH_MESSAGE)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "commit", commit_and_crash)
        yield


def run_with_crash_recovery(query, *args, **options):
    for _ in range(9):
        try:
            return query(*args, **options)
        except (StreamingQueryException, OSError) as error:
            if CRASH_MESSAGE not in str(error):
                raise
    raise AssertionError("the job makes no progress")


@pytest.fixture(scope="module")
def recoveries(
    request,
    spark,
    awkward_tables,
    awkward_dir,
    tmp_path_factory,
    crash_after_every_write,
):
    root = tmp_path_factory.mktemp("recovery")

    def run_recovery_case(name: str) -> None:
        source_table = SOURCE_TABLES[name]
        data_dir = root / name
        for batch_index, batch in enumerate(
            split_into_batches(
                awkward_tables[source_table], 3, name in TIME_ORDERED_QUERIES
            )
        ):
            write_table(
                data_dir / f"{source_table}.parquet" / f"{batch_index}.parquet",
                source_table,
                batch,
            )
            options = (
                {"log_has_ended": batch_index == 2}
                if name == "throttled_date_updates"
                else {}
            )
            result = run_with_crash_recovery(
                all_queries()[name],
                spark,
                str(data_dir),
                str(data_dir / "work"),
                **options,
            )
        assert_matches_sql(result, load_sql_definitions()[name], awkward_dir)

    with started_cases(request, run_recovery_case) as cases:
        yield cases


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_results_unaffected_by_batching_restarts_and_crashes(request, recoveries, name):
    recoveries[request.node.name].result()
