"""Data quality queries for dropped, duplicate, late, inconsistent and misspelt records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.durations import parse_duration
from ridetally.operators import quality
from ridetally.operators.decoding import find_rejects
from ridetally.operators.repairs import repair_messages
from ridetally.plans.inputs import read_exported_trips, read_logged_trips
from ridetally.sources.scratch import get_work_folder
from ridetally.sources.stores import save_table
from ridetally.sources.tables import read_table
from ridetally.sources.topics import FolderSource


def rejected_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save and return a quarantine table of the raw messages dropped from any result, with the rejection reason."""
    rejects = find_rejects(FolderSource.of_table(spark, data_dir).read())
    return save_table(rejects, get_work_folder(spark, work_dir) / "quarantine")


def repaired_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected messages that contain an intact trip in malformed JSON so they can be replayed."""
    return repair_messages(find_rejects(FolderSource.of_table(spark, data_dir).read()))


def accepted_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and dropped messages, updates and distinct keys for each result topic."""
    return quality.compute_topic_stats(FolderSource.of_table(spark, data_dir).read())


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types that producers send, with first-seen and last-seen dates."""
    return quality.profile_fields(FolderSource.of_table(spark, data_dir).read())


def repeated_trips_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips counted more than once, distinguishing resends from corrections."""
    return quality.find_duplicate_trips(read_logged_trips(spark, data_dir))


def corrected_daily_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each date's published count and mean with the values after deduplication and corrections."""
    return quality.restate_for_corrections(
        read_logged_trips(spark, data_dir, with_position=True)
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of message delays in days, which shows how long a date must accept late data."""
    return quality.compute_arrival_delays(read_logged_trips(spark, data_dir))


def late_trips_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving trips changed each date's count, mean and most popular station after the day ended."""
    return quality.restate_for_late_trips(
        read_logged_trips(spark, data_dir, with_position=True)
    )


def export_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the export with the input topic, counting matched and unmatched trips per date."""
    return quality.reconcile(
        read_exported_trips(spark, data_dir), read_logged_trips(spark, data_dir)
    )


def parsed_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct duration string in the export with its parsed value in seconds and its line count."""
    by_duration = (
        read_table(spark, data_dir, "trips")
        .filter(F.col("tripduration").isNotNull())
        .groupBy("tripduration")
    )
    return by_duration.agg(
        parse_duration("tripduration").alias("duration"), F.count("*").alias("lines")
    )


def duration_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export lines whose reported duration is inconsistent with their start and end times."""
    return quality.check_durations(read_table(spark, data_dir, "trips"))


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that split a station's counts and map each to its canonical name."""
    return quality.find_name_variants(read_table(spark, data_dir, "trips"))
