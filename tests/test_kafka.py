"""Tests for the application's Kafka source and sink, using a fake Spark Kafka connector.

The fake mirrors the real connector's options and schema. It checks how the connector is used, not broker behaviour.
"""

import json
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from ridetally.batch.backfill import check_topics
from ridetally.cli import main, open_sink, open_source
from ridetally.streaming.application import TripAnalytics
from tests.support.made_up import make_trip


def make_fake_connector(
    values: list[bytes | None], output_dir: Path, **required: str
) -> type[DataSource]:
    """Build a data source that serves ``values`` as the input topic and writes messages to files in ``output_dir``.

    It rejects any reader or writer that lacks the ``required`` options.
    """
    append_time = datetime(2025, 3, 1, tzinfo=UTC)
    input_records = [
        (None, value, "topic1", 0, offset, append_time)
        for offset, value in enumerate(values)
    ]

    class StreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            end = {"offset": len(input_records)}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            return iter(input_records[start["offset"] : end["offset"]])

    class Reader(DataSourceReader):
        def __init__(self, topics: list[str]):
            self.topics = topics

        def read(self, partition):
            records = list(input_records)
            for file in output_dir.iterdir():
                topic, key = file.name.split()
                records.append(
                    (key.encode(), file.read_bytes(), topic, 0, 0, append_time)
                )
            return (record for record in records if record[2] in self.topics)

    class Writer(DataSourceWriter):
        def write(self, messages):
            for message in messages:
                (output_dir / f"{message.topic} {message.key.decode()}").write_bytes(
                    message.value
                )
            return WriterCommitMessage()

    class Connector(DataSource):
        def __init__(self, options):
            super().__init__(options)
            if any(options.get(key) != value for key, value in required.items()):
                raise ValueError(options)

        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

        def simpleStreamReader(self, schema):
            if (self.options["subscribe"], self.options["startingOffsets"]) != (
                "topic1",
                "earliest",
            ):
                raise ValueError(self.options)
            return StreamReader()

        def reader(self, schema):
            return Reader(self.options["subscribe"].split(","))

        def writer(self, schema, overwrite):
            if self.options["kafka.bootstrap.servers"] != "broker:9092":
                raise ValueError(self.options)
            return Writer()

    return Connector


def test_writes_binary_keys_and_values_to_all_five_topics(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ridetally.sources.topics._CONNECTOR", "stand_in")
    output_dir = tmp_path / "sent"
    output_dir.mkdir()
    spark.dataSource.register(
        make_fake_connector(
            [json.dumps(make_trip(duration="1,234.5")).encode(), None], output_dir
        )
    )
    source = open_source(spark, "kafka://broker:9092")
    sink = open_sink(spark, "kafka://broker:9092")
    TripAnalytics(source, sink, str(tmp_path / "progress"), "app").catch_up()

    assert {file.name: file.read_bytes() for file in output_dir.iterdir()} == {
        "avg-duration-topic-test3 2025-03-01": b'{"date":"2025-03-01","averageDuration":1234.5}',
        "trips-count-topic 2025-03-01": b'{"date":"2025-03-01","tripsCount":1}',
        "station-count-topic 2025-03-01|A": (1).to_bytes(8, "big"),
        "popular-station-topic 2025-03-01": b'{"date":"2025-03-01","station":"A","trips":1}',
        "top3-stations-topic 2025-03-01": b'{"date":"2025-03-01","stations":["A","B"]}',
    }
    assert [row[1:] for row in check_topics(source, sink).collect()] == [
        (1, 0, 0, 0)
    ] * 5


def test_client_options_are_passed_to_every_reader_and_writer(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("ridetally.sources.topics._CONNECTOR", "stand_in")
    output_dir = tmp_path / "sent"
    config = tmp_path / "client.properties"
    output_dir.mkdir()
    config.write_text(
        "# Made up for the test.\nkafka.security.protocol = SSL\n\nkafka.client.id=from-file\n"
    )
    required = {"kafka.security.protocol": "SSL", "kafka.client.id": "a=b"}
    spark.dataSource.register(
        make_fake_connector([json.dumps(make_trip()).encode()], output_dir, **required)
    )

    broker = "kafka://broker:9092"
    common_args = [
        f"--source={broker}",
        f"--results={broker}",
        f"--config={config}",
        "--option=kafka.client.id=a=b",
    ]
    main(
        [
            "stream",
            *common_args,
            f"--progress={tmp_path}/progress",
            "--application-id=app",
            "--expired-offsets=earliest",
        ]
    )
    main(["status", *common_args])
    assert "|top3-stations-topic|0|1|1|" in capsys.readouterr().out.replace(" ", "")
