"""Compute the five result sets from per-station aggregates."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.operators.messages import (
    AVG_DURATION,
    POPULAR_STATION,
    STATION_COUNT,
    TOP_THREE,
    TRIPS_COUNT,
    Topic,
)
from ridetally.operators.ranking import find_popular_stations, find_top_stations
from ridetally.operators.tallies import split_date_station_key, aggregate_totals


def compute_aggregate_results(
    totals: DataFrame, station_stats: DataFrame
) -> dict[Topic, DataFrame]:
    """Return the three results that need no ranking. Dates without a valid duration are omitted from the averages."""
    return {
        AVG_DURATION: totals.select("date", "averageDuration").filter(
            F.col("averageDuration").isNotNull()
        ),
        TRIPS_COUNT: totals.select("date", "tripsCount"),
        STATION_COUNT: station_stats.filter("departures > 0").select(
            "date", "station", F.col("departures").alias("trips")
        ),
    }


def compute_final_results(
    station_stats: DataFrame, split_keys: bool = True
) -> dict[Topic, DataFrame]:
    """Compute the final rows for each result topic from daily departure and arrival aggregates.

    With ``split_keys``, rankings group by the date parsed from the published ``date|station`` key.
    """
    ranking_input = (
        split_date_station_key(station_stats) if split_keys else station_stats
    )
    return {
        **compute_aggregate_results(aggregate_totals(station_stats), station_stats),
        POPULAR_STATION: find_popular_stations(ranking_input),
        TOP_THREE: find_top_stations(ranking_input),
    }


def join_results_by_date(results: dict[Topic, DataFrame]) -> DataFrame:
    """Combine the four daily results into one row per date, with nulls for missing results."""
    daily_results = (
        results[topic]
        for topic in (AVG_DURATION, TRIPS_COUNT, POPULAR_STATION, TOP_THREE)
    )
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        daily_results,
    )
    return unioned.groupBy("date").agg(
        *(F.max(name).alias(name) for name in unioned.columns if name != "date")
    )
