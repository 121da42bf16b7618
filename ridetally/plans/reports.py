"""Reports on the exported trip history."""

from pyspark.sql import DataFrame, SparkSession

from ridetally.operators import bikes, fleet, history
from ridetally.operators.answers import compute_final_results, join_results_by_date
from ridetally.operators.distributions import compute_exact_percentiles
from ridetally.operators.running import ROWS_PER_SLICE
from ridetally.operators.tallies import explode_trip_ends, aggregate_by_station
from ridetally.plans.inputs import read_exported_trips
from ridetally.sources.scratch import materialize, get_work_folder
from ridetally.sources.stores import save_table
from ridetally.sources.tables import read_table


def export_daily_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save and return the four daily results for the export as one report. Ties are broken by line order."""
    station_counts = materialize(
        aggregate_by_station(explode_trip_ends(read_exported_trips(spark, data_dir)))
    )
    report = join_results_by_date(
        compute_final_results(station_counts, split_keys=False)
    ).select("date", "tripsCount", "averageDuration", "station", "trips", "stations")
    return save_table(report, get_work_folder(spark, work_dir) / "daily_summary")


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily results to weekly, monthly and all-time levels."""
    return history.roll_up_periods(read_exported_trips(spark, data_dir))


def rolling_week_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's departures and mean duration over the trailing seven days with the previous seven."""
    return history.compute_rolling_week_stats(read_exported_trips(spark, data_dir))


def station_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations over the full history, with the number of days each ranked first or in the top three."""
    return history.build_leaderboard(read_exported_trips(spark, data_dir))


def popular_station_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which the same station was the most popular."""
    return history.find_popular_station_streaks(read_exported_trips(spark, data_dir))


def unusual_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with over twice or under half their weekday's usual trips, such as events, outages or data loss."""
    return history.find_anomalous_dates(read_exported_trips(spark, data_dir))


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes per month by trip count, with their share of trips and mean duration."""
    return history.find_top_routes(read_exported_trips(spark, data_dir))


def duration_percentiles_by_date(
    spark: SparkSession, data_dir: str, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Compute exact daily duration percentiles and a trimmed mean that is robust to outliers."""
    return compute_exact_percentiles(
        read_exported_trips(spark, data_dir), rows_per_slice
    )


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count, mean duration and busiest station by weekday and hour."""
    return fleet.compute_hourly_demand(read_exported_trips(spark, data_dir))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily net flow and the number of bikes it needs at midnight."""
    return fleet.compute_net_flow(read_table(spark, data_dir, "trips"))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per date, for fleet sizing."""
    return fleet.compute_daily_peak_concurrency(read_table(spark, data_dir, "trips"))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count relocations by date and station pair: bikes whose next ride did not start where the previous one ended."""
    return bikes.count_relocations(read_table(spark, data_dir, "bike_rides"))
