"""Stored tables that are maintained incrementally by merging in new trips."""

from pyspark.sql import DataFrame, SparkSession

from ridetally.batch.archive import TripArchive
from ridetally.batch.duration_totals import DurationTotals
from ridetally.sources.scratch import get_work_folder
from ridetally.sources.tables import read_table
from ridetally.sources.topics import FolderSource


def duration_stats_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute duration totals by date, merging the log incrementally by ingestion month."""
    totals = DurationTotals(get_work_folder(spark, work_dir) / "duration_totals")
    totals.merge_months(FolderSource.of_table(spark, data_dir).read())
    return totals.read()


def trip_archive_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert streamed trips and corrections into the exported archive and return the current row for each trip."""
    archive = TripArchive(get_work_folder(spark, work_dir) / "archive")
    if archive.table.is_empty():
        archive.start_from_export(read_table(spark, data_dir, "trips"))
    archive.merge(FolderSource.of_table(spark, data_dir).read())
    return archive.read()
