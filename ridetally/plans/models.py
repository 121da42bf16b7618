"""Models trained on the earlier part of the export and evaluated on the later part."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.models.demand import forecast_departures
from ridetally.models.duration import DurationModel, prepare_model_input
from ridetally.models.usage import cluster_profiles, build_hourly_profiles
from ridetally.plans.inputs import read_exported_trips
from ridetally.sources.scratch import get_work_folder
from ridetally.sources.stores import save_table


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_scored: date = date(2025, 5, 15),
) -> DataFrame:
    """Train on the trips before ``first_scored``, save the model, then reload it to score the remaining trips."""
    trips = prepare_model_input(read_exported_trips(spark, data_dir))
    is_holdout = F.col("start_time") >= first_scored.isoformat()
    model_dir = get_work_folder(spark, work_dir) / "duration_model"
    DurationModel.fit(trips.filter(~is_holdout)).save(model_dir)
    return (
        DurationModel.load(model_dir)
        .predict(trips.filter(is_holdout))
        .select("line_id", "duration", "predicted")
    )


def station_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    last_known: date = date(2025, 5, 24),
) -> DataFrame:
    """Save and return forecast and actual departures per station for the week after ``last_known``."""
    forecasts = forecast_departures(read_exported_trips(spark, data_dir), last_known)
    return save_table(forecasts, get_work_folder(spark, work_dir) / "demand_forecast")


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by hourly departure profile."""
    return cluster_profiles(build_hourly_profiles(read_exported_trips(spark, data_dir)))
