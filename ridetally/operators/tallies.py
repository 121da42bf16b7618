"""Counts by date and station: the one aggregation over trips from which all daily answers follow.

Every aggregate here has a fixed-width buffer, so tasks combine their rows in a hash table and a
date or station with a third of all trips still sends one row from each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.functions.stations import date_from_key, station_from_key, station_key

DEPARTURE, ARRIVAL = 0, 1


def departures(trips: DataFrame) -> DataFrame:
    """One row for each trip, with its departure ``station`` and that ``side``."""
    return trips.withColumns(
        {"side": F.lit(DEPARTURE), "station": F.col("from_station")}
    )


def explode_trip_ends(trips: DataFrame) -> DataFrame:
    """Two rows for each trip, one for each ``side`` with its ``station``; a round trip counts twice."""
    return trips.select(
        "*",
        F.posexplode(F.array("from_station", "to_station")).alias("side", "station"),
    )


def split_date_station_key(rows: DataFrame) -> DataFrame:
    """Take ``date`` and ``station`` as a reader of the key ``date|station`` would, split at its first bar.

    This changes only dates that hold a bar. It keeps the station rankings in step with the published
    station counts, and it merges no keys, so it may come before or after counting.
    """
    key = station_key("date", "station")
    return rows.withColumns(
        {"date": date_from_key("date"), "station": station_from_key(key)}
    )


def aggregate_by_station(ends: DataFrame, keys: Sequence[str] = ("date",)) -> DataFrame:
    """Count ``departures`` and ``arrivals`` by ``keys`` and station.

    If the rows have a ``position``, the positions that settle ties are kept. If they have a ``duration``, it is
    summed over the departures. The optimiser drops the aggregates that a job does not use.
    """
    departs = F.col("side") == DEPARTURE
    aggregates = [
        F.count_if(departs).alias("departures"),
        F.count_if(~departs).alias("arrivals"),
    ]
    if "position" in ends.columns:
        departure = F.when(departs, F.col("position"))
        arrival = F.when(~departs, F.col("position"))
        aggregates += [
            F.min(departure).alias("first_departure"),
            F.max(departure).alias("last_departure"),
            F.min(arrival).alias("first_arrival"),
        ]
    if "duration" in ends.columns:
        aggregates += duration_sums(F.when(departs, F.col("duration")))
    return ends.groupBy(*keys, "station").agg(*aggregates)


def duration_sums(duration: Column | str = "duration") -> list[Column]:
    """The aggregates ``duration_total`` and ``durations``, which unlike a mean can be added up later."""
    return [
        F.sum(duration).alias("duration_total"),
        F.count(duration).alias("durations"),
    ]


def row_average() -> Column:
    """The mean behind one row of :func:`duration_sums`; null without durations."""
    return F.try_divide("duration_total", "durations")


def pooled_average() -> Column:
    """The mean behind a group of rows of :func:`duration_sums`; null without durations."""
    return F.try_divide(F.sum("duration_total"), F.sum("durations"))


def aggregate_totals(tallies: DataFrame, keys: Sequence[str] = ("date",)) -> DataFrame:
    """``tripsCount`` and ``averageDuration`` over all stations."""
    return tallies.groupBy(*keys).agg(
        F.sum("departures").alias("tripsCount"),
        pooled_average().alias("averageDuration"),
    )
