"""Rank stations by trip count.

Stations are ordered by ``trips`` descending, then by the tie-breaker ``precedence`` ascending.
Station names never break ties. The ``podium`` column holds a group's top N entries as an array
in rank order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetally.operators.tallies import ARRIVAL, DEPARTURE

TOP_STATIONS = 3


def trip_end_order(position: Column, side: Column) -> Column:
    """Build the sort key for a trip end: trip position first, then departure before arrival."""
    return F.struct(position.alias("position"), side.alias("side"))


def by_departures(tallies: DataFrame) -> DataFrame:
    """Score stations by departures. Ties go to the first station to reach the count: X, Y, Y, X gives Y."""
    last_departure = trip_end_order(F.col("last_departure"), F.lit(DEPARTURE))
    return tallies.filter("departures > 0").withColumns(
        {"trips": F.col("departures"), "precedence": last_departure}
    )


def by_traffic(tallies: DataFrame) -> DataFrame:
    """Score stations by departures plus arrivals. Ties go to the station seen first: X, Y, Y, X gives X."""
    first_pos = F.least("first_departure", "first_arrival")
    first_seen = trip_end_order(
        first_pos,
        F.when(first_pos == F.col("first_departure"), DEPARTURE).otherwise(ARRIVAL),
    )
    return tallies.withColumns(
        {"trips": F.col("departures") + F.col("arrivals"), "precedence": first_seen}
    )


def ranking_entry() -> Column:
    """Build a struct for a scored station whose ascending sort order matches rank order."""
    return F.struct(
        F.bitwise_not("trips").alias("fewer"), "precedence", "station", "trips"
    )


def rank_stations(station_scores: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` stations per group with their ``rank``. Each task shuffles at most ``n`` rows per group."""
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("trips"), "precedence")
    return station_scores.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= n
    )


def collect_top_n(
    station_scores: DataFrame, keys: Sequence[str], n: int = TOP_STATIONS
) -> DataFrame:
    """Return one row per group, with its top ``n`` entries in the ``podium`` array."""
    top_entries = F.sort_array(F.collect_list(ranking_entry()))
    return (
        rank_stations(station_scores, keys, n)
        .groupBy(*keys)
        .agg(top_entries.alias("podium"))
    )


def merge_top_n(updates: Column, previous: Column, n: int) -> Column:
    """Merge the top ``n`` of a group's updated stations with its ``previous`` top ``n``, which may be null.

    The result is exact as long as counts only increase: an unchanged station outside the previous
    top ``n`` still ranks below every station that was in it.
    """
    unchanged = F.filter(
        previous, lambda entry: ~F.array_contains(updates["station"], entry["station"])
    )
    return F.slice(
        F.sort_array(F.coalesce(F.concat(updates, unchanged), updates)), 1, n
    )


def top_n_arrays() -> list[Column]:
    """Split the ``podium`` column into the parallel arrays ``stations`` and ``counts``."""
    return [
        F.col("podium.station").alias("stations"),
        F.col("podium.trips").alias("counts"),
    ]


def find_popular_stations(
    tallies: DataFrame, keys: Sequence[str] = ("date",)
) -> DataFrame:
    """Return the ``station`` with the most departures per group, with its departure count as ``trips``."""
    return rank_stations(by_departures(tallies), keys, 1).select(
        *keys, "station", "trips"
    )


def find_top_stations(tallies: DataFrame, keys: Sequence[str] = ("date",)) -> DataFrame:
    """Return up to three of the busiest ``stations`` per group, in rank order."""
    return collect_top_n(by_traffic(tallies), keys).select(
        *keys, F.col("podium.station").alias("stations")
    )
