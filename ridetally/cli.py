"""Run the trip analytics application, look at what it publishes, and run batch queries."""

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.batch.backfill import backfill, check_topics
from ridetally.operators.messages import INPUT_TOPIC, RESULT_TOPICS, describe_messages
from ridetally.operators.topic_audits import count_records
from ridetally.plans.catalog import all_queries
from ridetally.session import build_session
from ridetally.sources.folders import Folder
from ridetally.sources.scratch import get_work_folder
from ridetally.sources.topics import (
    FolderSink,
    FolderSource,
    KafkaSink,
    KafkaSource,
    Sink,
    Source,
    read_latest_values,
)
from ridetally.streaming.application import TripAnalytics
from ridetally.streaming.expiry import EARLIEST, FAIL, ExpiryAwareAnalytics
from ridetally.streaming.job import find_stale_state_folders

_KAFKA_PREFIX = "kafka://"
_REPORT_INTERVAL_SECONDS = 5
_TOPICS_BY_NAME = {topic.name: topic for topic in RESULT_TOPICS}


def open_source(
    spark: SparkSession,
    location: str,
    batch_size: int | None = None,
    options: dict[str, str] | None = None,
) -> Source:
    """The log at ``kafka://servers[/topic]`` or at a path. A batch takes ``batch_size`` records or files at most."""
    if not location.startswith(_KAFKA_PREFIX):
        return FolderSource(
            spark, location, files_per_batch=batch_size, options=options or {}
        ).verified()
    servers, _, topic = location.removeprefix(_KAFKA_PREFIX).partition("/")
    limit = {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
    return KafkaSource(spark, servers, topic or INPUT_TOPIC, limit | (options or {}))


def open_sink(
    spark: SparkSession,
    location: str,
    must_exist: bool = False,
    options: dict[str, str] | None = None,
) -> Sink:
    """The result topics at ``kafka://servers`` or in a folder."""
    if location.startswith(_KAFKA_PREFIX):
        return KafkaSink(
            spark,
            location.removeprefix(_KAFKA_PREFIX).rstrip("/"),
            tuple(_TOPICS_BY_NAME),
            options or {},
        )
    folder = Folder(spark, location)
    if must_exist and not folder.exists():
        raise ValueError(f"nothing has been published to {location}")
    return FolderSink(folder)


def _load_client_options(args: argparse.Namespace) -> dict[str, str]:
    """The ``key=value`` lines of the configuration file, and over them those of the command line."""
    lines = Path(args.config).read_text("utf-8").splitlines() if args.config else []
    settings = [
        line.partition("=")
        for line in (*lines, *args.option)
        if line.strip()[:1] not in ("", "#")
    ]
    if not all(equals for _, equals, _ in settings):
        raise ValueError("every client setting must be written as key=value")
    return {key.strip(): value.strip() for key, _, value in settings}


def _open_source_from_args(spark: SparkSession, args: argparse.Namespace) -> Source:
    return open_source(spark, args.source, options=_load_client_options(args))


def _open_results_from_args(spark: SparkSession, args: argparse.Namespace) -> Sink:
    return open_sink(
        spark, args.results, must_exist=True, options=_load_client_options(args)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the result topics up to date from the input topic."""
    options = _load_client_options(args)
    rule = args.expired_offsets
    go_on = {"failOnDataLoss": "false"} if rule == EARLIEST else {}
    source = open_source(spark, args.source, args.batch_size, go_on | options)
    sink = open_sink(spark, args.results, options=options)
    topics = [_TOPICS_BY_NAME[name] for name in args.topics]
    setup = source, sink, args.progress, args.application_id, topics
    application = ExpiryAwareAnalytics(*setup, rule) if rule else TripAnalytics(*setup)
    query = application.start(args.every)
    reported = -1
    ended = False
    for partition, saved, resumed in (
        application.resets().toLocalIterator() if rule else ()
    ):
        print(
            f"partition {partition}: offset {saved} had expired; went on from {resumed}",
            flush=True,
        )
    while not ended:
        ended = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
        for batch in query.recentProgress:
            if batch.batchId > reported and batch.numInputRows:
                print(
                    f"batch {batch.batchId}: {batch.numInputRows} messages in {batch.batchDuration} ms",
                    flush=True,
                )
                reported = batch.batchId


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the five result tables from the whole log in one batch run."""
    for topic, table in backfill(
        _open_source_from_args(spark, args), args.output, args.application_id
    ).items():
        print(f"{topic.name}: {table.count()} rows")


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the records of the input topic and of each result topic, and tell where each partition ends."""
    partitions = count_records(
        _open_source_from_args(spark, args).read().withColumn("topic", F.lit("input")),
        ["topic"],
    )
    partitions.orderBy("partition_id").show(args.rows, truncate=False)
    published = _open_results_from_args(spark, args).end_offsets()
    published.orderBy("topic", "partition_id").show(args.rows, truncate=False)
    published.groupBy("topic").agg(F.sum("records").alias("records")).orderBy(
        "topic"
    ).show(args.rows, truncate=False)
    for path in (
        find_stale_state_folders(Folder(spark, args.progress)) if args.progress else ()
    ):
        print(f"superseded: {path}")


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the answers from the input topic, and fail unless the result topics hold exactly those."""
    compared = check_topics(
        _open_source_from_args(spark, args), _open_results_from_args(spark, args)
    )
    topics = compared.filter(F.col("topic").isin(args.topics)).collect()
    for row in sorted(topics):
        print(*(f"{name}={value}" for name, value in row.asDict().items()))
    if any(row.different or row.missing or row.unexpected for row in topics):
        raise ValueError("the result topics are behind the input topic, or wrong")


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the current messages of result topics, or all their updates, or follow them live."""
    sink = _open_results_from_args(spark, args)

    def legible(messages: DataFrame, *order: str) -> DataFrame:
        described = describe_messages(messages.filter(F.col("topic").isin(args.topics)))
        return described.orderBy(*order).select("topic", "msg_key", "payload")

    def print_batch(messages: DataFrame, batch_id: int) -> None:
        for message in legible(messages, "topic", "sequence").toLocalIterator():
            print(*message, sep="\t", flush=True)

    if args.follow:
        writer = sink.stream().writeStream.option(
            "checkpointLocation", get_work_folder(spark).path
        )
        writer.foreachBatch(print_batch).trigger(
            processingTime="1 second"
        ).start().awaitTermination()
    elif args.all_updates:
        legible(sink.read(), "topic", "msg_key", "sequence").show(
            args.rows, truncate=False
        )
    else:
        legible(read_latest_values(sink), "topic", "msg_key").show(
            args.rows, truncate=False
        )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    query = all_queries()[args.name]
    result = query(
        spark, args.data, **({"work_dir": args.work_dir} if "work_dir" in args else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--source": {
            "required": True,
            "help": "the input topic: kafka://servers[/topic], or a Parquet file or folder",
        },
        "--results": {
            "required": True,
            "help": "the result topics: kafka://servers, or a folder",
        },
        "--application-id": {
            "required": True,
            "help": "an id resumes its own progress; a new one starts afresh",
        },
        "--topics": {
            "nargs": "+",
            "choices": list(_TOPICS_BY_NAME),
            "default": list(_TOPICS_BY_NAME),
            "help": "default: all five",
        },
        "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
    }
    parser = argparse.ArgumentParser(prog="ridetally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *shared: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for name in shared:
            subparser.add_argument(name, **options[name])
        if shared:
            subparser.add_argument(
                "--config",
                help="a file of key=value settings for the connector, such as kafka.*",
            )
            subparser.add_argument(
                "--option",
                action="append",
                default=[],
                help="one more key=value setting",
            )
        return subparser

    stream = command(_stream, "--source", "--results", "--application-id", "--topics")
    stream.add_argument(
        "--progress", required=True, help="a shared folder for offsets and state"
    )
    stream.add_argument(
        "--every",
        help="run on, with a batch every so often ('30 seconds'); default: stop at the end",
    )
    stream.add_argument(
        "--batch-size",
        type=int,
        help="the most records (Kafka) or files (folder) in a batch",
    )
    stream.add_argument(
        "--expired-offsets",
        choices=[EARLIEST, FAIL],
        help="check at start for records lost unread",
    )
    command(_backfill, "--source", "--application-id").add_argument(
        "--output", required=True, help="a folder"
    )
    status = command(_status, "--source", "--results", "--rows")
    status.add_argument(
        "--progress", help="also list the state in this folder that can be removed"
    )
    command(_check, "--source", "--results", "--topics")
    show = command(_show, "--results", "--topics", "--rows")
    show.add_argument(
        "--all-updates", action="store_true", help="superseded messages too"
    )
    show.add_argument(
        "--follow",
        action="store_true",
        help="print every message from the earliest on, until stopped",
    )

    queries = command(_query).add_subparsers(required=True, dest="name", metavar="name")
    for name, query in all_queries().items():
        subparser = queries.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        subparser.add_argument("--rows", **options["--rows"])
        if "work_dir" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--work-dir",
                help="keep tables, topics and progress here for the next run",
            )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    try:
        args.run(build_session("ridetally"), args)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
