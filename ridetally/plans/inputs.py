"""Readers for the two trip sources in a data directory: the input topic and the export."""

from pyspark.sql import DataFrame, SparkSession

from ridetally.operators.decoding import decode_trips, decode_export_trips
from ridetally.sources.tables import read_table
from ridetally.sources.topics import FolderSource


def read_logged_trips(
    spark: SparkSession, data_dir: str, with_position: bool = False
) -> DataFrame:
    """Read and decode trips from the input topic, optionally adding their log ``position`` for tie-breaking."""
    source = FolderSource.of_table(spark, data_dir)
    trips = decode_trips(source.read())
    return trips.withColumn("position", source.position()) if with_position else trips


def read_exported_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode trips from the export."""
    return decode_export_trips(read_table(spark, data_dir, "trips"))
