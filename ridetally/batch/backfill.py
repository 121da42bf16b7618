"""Reprocess the whole stored log in one batch run."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from ridetally.operators.answers import compute_final_results
from ridetally.operators.decoding import decode_trips
from ridetally.operators.messages import Topic, encode_answers
from ridetally.operators.tallies import explode_trip_ends, aggregate_by_station
from ridetally.operators.topic_audits import compare_messages
from ridetally.sources.folders import Folder
from ridetally.sources.scratch import materialize
from ridetally.sources.stores import save_table
from ridetally.sources.topics import Sink, Source, read_latest_values


def compute_results_from_log(source: Source) -> dict[Topic, DataFrame]:
    """Compute the streaming application's final results in a single pass over the log."""
    trips = decode_trips(source.read()).withColumn("position", source.position())
    return compute_final_results(
        materialize(aggregate_by_station(explode_trip_ends(trips)))
    )


def backfill(
    source: Source, output_dir: str, application_id: str
) -> dict[Topic, DataFrame]:
    """Overwrite the five result tables at ``output_dir/application_id/<topic>`` and return the stored tables.

    Nothing is written outside that folder, so the results and checkpoints of other application ids are unaffected.
    The tables are small relative to the log and are written concurrently.
    """
    folder = Folder(source.spark, output_dir) / application_id
    results = compute_results_from_log(source)

    @inheritable_thread_target(source.spark)
    def save_result(topic: Topic) -> DataFrame:
        return save_table(results[topic], folder / topic.name)

    with ThreadPoolExecutor(len(results)) as pool:
        return dict(zip(results, pool.map(save_result, results)))


def check_topics(source: Source, sink: Sink) -> DataFrame:
    """Compare the latest values in the result topics with results recomputed from the whole log."""
    return compare_messages(
        read_latest_values(sink), encode_answers(compute_results_from_log(source))
    )
