"""Aggregate daily results over longer periods: weeks, months, streaks and the full history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetally.functions.durations import finite_or_null
from ridetally.operators.decoding import filter_valid_dates
from ridetally.operators.ranking import (
    TOP_STATIONS,
    by_traffic,
    find_popular_stations,
    rank_stations,
)
from ridetally.operators.tallies import (
    explode_trip_ends,
    departures,
    duration_sums,
    row_average,
    pooled_average,
    aggregate_by_station,
)
from ridetally.sources.scratch import materialize

WEEK_DAYS = 7


def aggregate_daily_departures(trips: DataFrame) -> DataFrame:
    """Aggregate departures by calendar ``day`` and station. Only finite durations are summed."""
    return aggregate_by_station(
        departures(filter_valid_dates(trips)).withColumn(
            "duration", finite_or_null(F.col("duration"))
        ),
        ["day"],
    )


def roll_up_periods(trips: DataFrame) -> DataFrame:
    """Compute trip and day counts, average duration and most popular station per week, per month and overall."""
    day = F.col("day")
    periods = F.create_map(
        F.lit("week"),
        F.date_sub(day, F.weekday(day)).cast("string"),
        F.lit("month"),
        F.substring(day.cast("string"), 1, 7),
        F.lit("all"),
        F.lit("all"),
    )
    keys = ["level", "period"]
    daily = materialize(aggregate_daily_departures(trips)).select(
        "*", F.explode(periods).alias(*keys)
    )
    period_totals = daily.groupBy(*keys).agg(
        F.sum("departures").alias("tripsCount"),
        F.count_distinct(day).alias("days"),
        pooled_average().alias("averageDuration"),
    )
    station_totals = daily.groupBy(*keys, "station").agg(
        F.sum("departures").alias("departures"),
        F.max("last_departure").alias("last_departure"),
    )
    return period_totals.join(find_popular_stations(station_totals, keys), keys)


def compute_rolling_week_stats(trips: DataFrame) -> DataFrame:
    """Compute trailing seven-day departures and average duration for each station and date with departures.

    ``previous_week`` counts departures in the seven days before that. Each station's partition has one row per day.
    """
    station_window = Window.partitionBy("station").orderBy("day_number")
    week_window = station_window.rangeBetween(1 - WEEK_DAYS, 0)
    previous_week_window = station_window.rangeBetween(1 - 2 * WEEK_DAYS, -WEEK_DAYS)
    return (
        aggregate_daily_departures(trips)
        .withColumn("day_number", F.unix_date("day"))
        .select(
            "station",
            F.col("day").cast("string").alias("date"),
            "departures",
            F.sum("departures").over(week_window).alias("week_departures"),
            F.coalesce(F.sum("departures").over(previous_week_window), F.lit(0)).alias(
                "previous_week"
            ),
            F.try_divide(
                F.sum("duration_total").over(week_window),
                F.sum("durations").over(week_window),
            ).alias("week_average"),
        )
    )


def find_popular_station_streaks(trips: DataFrame) -> DataFrame:
    """Find runs of consecutive calendar days on which the same station had the most departures."""
    row_number = F.row_number().over(Window.partitionBy("station").orderBy("day"))
    return (
        find_popular_stations(aggregate_daily_departures(trips), ["day"])
        .withColumn("streak", F.unix_date("day") - row_number)
        .groupBy("station", "streak")
        .agg(
            F.min("day").cast("string").alias("first_date"),
            F.max("day").cast("string").alias("last_date"),
            F.count("*").alias("days"),
            F.sum("trips").alias("trips"),
        )
        .select("first_date", "last_date", "station", "days", "trips")
    )


def find_anomalous_dates(
    trips: DataFrame, factor: float = 2.0, weeks: int = 4
) -> DataFrame:
    """Find dates with over ``factor`` times more or fewer trips than their weekday's median within +/- ``weeks``.

    Every date from the first to the last is checked, including those without trips. If a long outage makes that median
    zero, the baseline is the lower of the volumes before and after the gap. An isolated outlier date has zero volume,
    so the empty years around it are not reported. The windows hold one row per calendar day.
    """
    daily_counts = (
        filter_valid_dates(trips)
        .groupBy(F.unix_date("day").alias("day"))
        .agg(F.count("*").alias("trips"))
    )
    day = F.col("day")
    day_window = Window.orderBy("day")

    def median_daily_volume(start_offset: int, end_offset: int) -> Column:
        """Return the median daily trip count for a week if most of its days have trips, otherwise 0."""
        week_window = day_window.rangeBetween(start_offset, end_offset)
        return F.when(
            2 * F.count("*").over(week_window) > WEEK_DAYS,
            F.percentile("trips", 0.5).over(week_window),
        ).otherwise(0)

    gap_filled = (
        daily_counts.withColumns(
            {
                "before": median_daily_volume(1 - WEEK_DAYS, 0),
                "after": median_daily_volume(0, WEEK_DAYS - 1),
            }
        )
        .withColumn("around_gap", F.least("before", F.lead("after").over(day_window)))
        .withColumn("gap_end", F.coalesce(F.lead("day").over(day_window) - 1, day))
        .select(
            "trips",
            "around_gap",
            F.posexplode(F.sequence(day, "gap_end")).alias("into_gap", "day"),
        )
        .withColumn(
            "trips", F.when(F.col("into_gap") == 0, F.col("trips")).otherwise(0)
        )
    )
    weekday_window = (
        Window.partitionBy(F.pmod(day, WEEK_DAYS))
        .orderBy(day)
        .rangeBetween(-weeks * WEEK_DAYS, weeks * WEEK_DAYS)
    )
    baseline = F.when(
        F.col("trips") > 0,
        F.percentile(F.nullifzero("trips"), 0.5).over(weekday_window),
    )
    baseline = baseline.otherwise(
        F.coalesce(
            F.nullifzero(F.percentile("trips", 0.5).over(weekday_window)), "around_gap"
        )
    )
    return gap_filled.select(
        F.date_from_unix_date(day).cast("string").alias("date"),
        "trips",
        baseline.alias("usual_trips"),
    ).filter(
        (F.col("trips") > factor * F.col("usual_trips"))
        | (factor * F.col("trips") < F.col("usual_trips"))
    )


def build_leaderboard(trips: DataFrame) -> DataFrame:
    """Rank stations by traffic and count the dates on which each was active, most popular and in the top three.

    Ranks use a cumulative sum over distinct traffic totals instead of stations. n trips give at most 2 * sqrt(n) totals.
    """
    daily_aggregates = materialize(
        aggregate_by_station(explode_trip_ends(trips)).drop(
            "duration_total", "durations"
        )
    )
    popular_stations = find_popular_stations(daily_aggregates).select(
        "station", F.lit(True).alias("won")
    )
    top_stations = rank_stations(
        by_traffic(daily_aggregates), ["date"], TOP_STATIONS
    ).select("station", F.lit(True).alias("placed"))
    traffic = F.sum(F.col("departures") + F.col("arrivals")).alias("traffic")
    station_totals = (
        daily_aggregates.unionByName(popular_stations, allowMissingColumns=True)
        .unionByName(top_stations, allowMissingColumns=True)
        .groupBy("station")
        .agg(
            traffic,
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
            F.count("date").alias("dates_active"),
            F.count("won").alias("dates_popular"),
            F.count("placed").alias("dates_in_top3"),
        )
    )
    busier_station_count = F.sum("count").over(
        Window.orderBy(F.desc("traffic"))
    ) - F.col("count")
    ranks = (
        daily_aggregates.groupBy("station")
        .agg(traffic)
        .groupBy("traffic")
        .count()
        .withColumn("rank", busier_station_count + 1)
    )
    return station_totals.join(ranks, "traffic").select(
        "station",
        "departures",
        "arrivals",
        "rank",
        "dates_active",
        "dates_popular",
        "dates_in_top3",
    )


def find_top_routes(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` busiest routes between named stations, with their ``share`` of such trips."""
    valid_trips = (
        filter_valid_dates(
            trips.dropna(subset=["from_station_name", "to_station_name"])
        )
        .withColumn("month", F.substring("date", 1, 7))
        .withColumn("duration", finite_or_null(F.col("duration")))
    )
    routes = materialize(
        valid_trips.groupBy("month", "from_station", "to_station").agg(
            F.count("*").alias("trips"), *duration_sums()
        )
    )
    rank_window = Window.partitionBy("month").orderBy(
        F.desc("trips"), "from_station", "to_station"
    )
    return (
        routes.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .join(routes.groupBy("month").agg(F.sum("trips").alias("count")), "month")
        .withColumns(
            {"share": F.col("trips") / F.col("count"), "averageDuration": row_average()}
        )
        .select(
            "month",
            "rank",
            "from_station",
            "to_station",
            "trips",
            "share",
            "averageDuration",
        )
    )
