"""Changelogs of each aggregate, computed by replaying the log one trip at a time.

The streaming application publishes one update per key per micro-batch. These operators compute
every intermediate update exactly, without processing an entire date in a single task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridetally.functions.stations import station_key
from ridetally.operators.ranking import (
    TOP_STATIONS,
    by_departures,
    by_traffic,
    ranking_entry,
    trip_end_order,
    rank_stations,
)
from ridetally.operators.running import Slices, running_totals
from ridetally.operators.tallies import (
    explode_trip_ends,
    departures,
    row_average,
    split_date_station_key,
    aggregate_by_station,
)
from ridetally.sources.scratch import materialize

_RECORD_KEY = ("partition_id", "msg_offset")


@dataclass(frozen=True)
class _RankingRule:
    """The ``size`` of a ranking and its tie-breakers for both station aggregates and individual trip ends."""

    size: int
    standings: Callable[[DataFrame], DataFrame]
    deciding_moment: Callable[[str], Column]


_MOST_POPULAR = _RankingRule(size=1, standings=by_departures, deciding_moment=F.max)
_BUSIEST = _RankingRule(size=TOP_STATIONS, standings=by_traffic, deciding_moment=F.min)


def running_average(trips: DataFrame, slices: Slices) -> DataFrame:
    """Return the running ``averageDuration`` per date after each trip with a non-null duration."""
    durations = trips.filter(F.col("duration").isNotNull()).select(
        *slices.order,
        "date",
        F.col("duration").alias("duration_total"),
        F.lit(1).alias("durations"),
    )
    totals = running_totals(
        durations, ["date"], ["duration_total", "durations"], slices
    )
    return totals.select(*_RECORD_KEY, "date", row_average().alias("averageDuration"))


def running_trips_count(trips: DataFrame, slices: Slices) -> DataFrame:
    """Return the running ``tripsCount`` per date after each trip."""
    increments = trips.select(*slices.order, "date", F.lit(1).alias("tripsCount"))
    return running_totals(increments, ["date"], ["tripsCount"], slices).select(
        *_RECORD_KEY, "date", "tripsCount"
    )


def running_station_count(trips: DataFrame, slices: Slices) -> DataFrame:
    """Return the running ``count`` per ``date|station`` key after each trip."""
    increments = trips.select(
        *slices.order,
        station_key("date", "from_station").alias("msg_key"),
        F.lit(1).alias("count"),
    )
    return running_totals(increments, ["msg_key"], ["count"], slices).select(
        *_RECORD_KEY, "msg_key", "count"
    )


def running_popular_station(
    trips: DataFrame, slices: Slices, position: Column
) -> DataFrame:
    """Return the date's most popular ``station``, its ``trips`` and a ``new_leader`` flag after each trip."""
    trips = slices.assign(
        trips.select(*slices.order, "date", "from_station")
    ).withColumn("position", position)
    rankings = _running_top_n(departures(trips), _MOST_POPULAR, slices)
    leader = F.col("podium")[0]
    return rankings.select(
        *_RECORD_KEY,
        "date",
        leader["station"].alias("station"),
        leader["trips"].alias("trips"),
        (~leader["station"].eqNullSafe(F.col("holder_0.station"))).alias("new_leader"),
    )


def running_top_stations(
    trips: DataFrame, slices: Slices, position: Column
) -> DataFrame:
    """Return the date's three busiest ``stations`` after each departure and each arrival."""
    trips = slices.assign(
        trips.select(*slices.order, "date", "from_station", "to_station")
    )
    trip_ends = explode_trip_ends(trips.withColumn("position", position))
    rankings = _running_top_n(trip_ends, _BUSIEST, slices)
    return rankings.select(
        *_RECORD_KEY, "side", "date", F.col("podium.station").alias("stations")
    )


def _running_top_n(
    trip_ends: DataFrame, rule: _RankingRule, slices: Slices
) -> DataFrame:
    """Return the date's top N stations as ``podium`` after each trip end."""
    precedence = trip_end_order(F.col("position"), F.col("side")).alias("precedence")
    order_cols = (*slices.order, "side")
    increments = split_date_station_key(
        trip_ends.select(
            *order_cols, "date", "slice", "station", F.lit(1).alias("trips"), precedence
        )
    )
    if slices.count > 1:
        slice_standings = rule.standings(
            split_date_station_key(aggregate_by_station(trip_ends, ["date", "slice"]))
        )
        initial_standings = _initial_slice_standings(slice_standings, rule)
        increments = increments.unionByName(
            initial_standings, allowMissingColumns=True
        ).repartition("date", "slice")
    else:
        increments = increments.repartition("date")

    # Initial standings have a null log position, so they sort first. Both windows reuse the same shuffle.
    station_window = Window.partitionBy("date", "slice", "station").orderBy(*order_cols)
    standings = _cumulative_standing(increments, rule, station_window, until=0)
    ranked = _with_top_n(
        standings,
        Window.partitionBy("date", "slice").orderBy(*order_cols, "station"),
        rule.size,
    )
    return ranked.filter(F.col("side").isNotNull())


def _cumulative_standing(
    increments: DataFrame, rule: _RankingRule, window: WindowSpec, until: int
) -> DataFrame:
    """Accumulate a station's trips and tie-breaker through the current (``until=0``) or previous (``until=-1``) row."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, until)
    return increments.withColumns(
        {
            "trips": F.sum("trips").over(cumulative_window),
            "precedence": rule.deciding_moment("precedence").over(cumulative_window),
        }
    )


def _initial_slice_standings(
    slice_standings: DataFrame, rule: _RankingRule
) -> DataFrame:
    """Return the standings carried into each slice of a date, for its own stations and the previous top N."""
    columns = ("date", "slice", "station", "trips", "precedence")
    slice_standings = materialize(slice_standings.select(*columns))
    station_window = Window.partitionBy("date", "station").orderBy("slice")
    prior_standings = _cumulative_standing(
        slice_standings, rule, station_window, until=-1
    ).filter(F.col("trips").isNotNull())

    candidates = rank_stations(
        _cumulative_standing(slice_standings, rule, station_window, until=0),
        ["date", "slice"],
        rule.size,
    )
    date_window = Window.partitionBy("date").orderBy("slice", "rank")
    prior_top_n = (
        _with_top_n(candidates, date_window, rule.size)
        .withColumn("next_slice", F.lead("slice").over(date_window))
        .filter("next_slice > slice")
        .select("date", F.col("next_slice").alias("slice"), F.inline("podium"))
    )
    return prior_standings.union(prior_top_n.select(*columns)).distinct()


def _with_top_n(standings: DataFrame, window: WindowSpec, top_n: int) -> DataFrame:
    """Add the running top N as ``podium``. Each input row is an update that improves one station's standing.

    The first rank is the best entry so far. Each row's entry is compared with the previous best, ``holder_0``,
    and the worse of the two becomes a candidate for the second rank, which is the best such candidate so far.
    This cascades down the ranks and stops at the station's own previous rank, so no station appears twice.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    candidate = F.col("challenger")
    standings = standings.withColumn("challenger", ranking_entry())
    for rank in range(top_n):
        previous_best = F.col(f"holder_{rank}")
        should_cascade = candidate.isNotNull() & (
            previous_best["station"] != F.col("station")
        )
        standings = standings.withColumn(
            f"holder_{rank}", F.min(candidate).over(preceding_window)
        ).withColumns(
            {
                f"place_{rank}": F.least(previous_best, candidate),
                "challenger": F.when(
                    should_cascade, F.greatest(previous_best, candidate)
                ),
            }
        )
    return standings.withColumn(
        "podium", F.array_compact(F.array(*(f"place_{rank}" for rank in range(top_n))))
    )
