"""Forecast each station's daily departures for the coming week.

Days are offsets from the last known date (day 0). Trips are aggregated first, so each window partition holds only
one station's daily counts or its seven weekdays, regardless of trip volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetally.operators.decoding import filter_valid_dates

ACTIVE_DAYS = 28
WEEK_DAYS = 7

# Prior strengths: the number of trips a rate needs to outweigh its prior. Day type (weekday or weekend) shrinks
# towards the overall rate, day of week towards its day type, and the last week towards the long-term level.
_KIND_PRIOR = 10.0
_WEEKDAY_PRIOR = 40.0
_LAST_WEEK_PRIOR = 400.0
_WEEKLY_SEASONALITY_HALF_LIFE_DAYS = 56.0
# A day is an outlier (event) if its count exceeds twice the maximum of the other days within two weeks plus this margin.
_EVENT_MARGIN = 10
# Daily probability that a station closes permanently.
_CLOSURE_PROBABILITY = 0.002


def forecast_departures(
    trips: DataFrame, last_known: date, half_life_days: float = 14.0
) -> DataFrame:
    """Return the ``forecast``, ``actual`` and ``last_week`` departures for the seven days after ``last_known``.

    Covers named stations with a departure in the four weeks up to ``last_known`` and trains on their full history
    up to that date. Departures are modelled as Poisson counts: an exponentially weighted level with half-life
    ``half_life_days``, times seven day-of-week factors that are shrunk towards each other when data is sparse.
    Outlier days are downweighted in both. If a station has been inactive for longer than its level would suggest,
    its forecast is discounted by the probability that it has closed.
    """
    station_window = Window.partitionBy("station")
    horizon = F.col("ahead")
    day_type_window = Window.partitionBy(
        "station", F.weekday(F.date_add(F.lit(last_known), horizon)) >= 5
    )

    def station_sum(value: Column | str) -> Column:
        return F.sum(value).over(station_window)

    def shrink_rate(
        departures: Column, days: Column, prior_rate: Column, prior_trips: float
    ) -> Column:
        return (departures + prior_trips) / (days + prior_trips / prior_rate)

    overall_rate = station_sum("rhythm_trips") / station_sum("rhythm_days")
    day_type_rate = shrink_rate(
        F.sum("rhythm_trips").over(day_type_window),
        F.sum("rhythm_days").over(day_type_window),
        overall_rate,
        _KIND_PRIOR,
    )
    factor = (
        shrink_rate(
            F.col("rhythm_trips"), F.col("rhythm_days"), day_type_rate, _WEEKDAY_PRIOR
        )
        / overall_rate
    )
    level = shrink_rate(
        station_sum(F.col("last_week") * F.col("last_week_weight")),
        station_sum(F.col("factor") * F.col("last_week_weight")),
        station_sum("level_trips") / station_sum(F.col("factor") * F.col("level_days")),
        _LAST_WEEK_PRIOR,
    )
    prob_no_trips = F.exp(
        -level
        * station_sum(F.col("factor") * _count_weekdays_since(F.col("last_active") + 1))
    )
    prob_open = prob_no_trips / (
        prob_no_trips - _CLOSURE_PROBABILITY * F.col("last_active")
    )
    return (
        _aggregate_by_weekday(
            _build_daily_station_counts(trips, last_known), half_life_days
        )
        .withColumn("factor", factor)
        .select(
            "station",
            F.date_add(F.lit(last_known), horizon).cast("string").alias("date"),
            "actual",
            "last_week",
            (level * F.col("factor") * prob_open).alias("forecast"),
        )
    )


def _build_daily_station_counts(trips: DataFrame, last_known: date) -> DataFrame:
    """Return the daily departure ``count`` and training ``weight`` for each recently active station."""
    day = F.col("day")
    count = F.col("count")
    station_window = Window.partitionBy("station")
    known_count = F.when(day <= 0, count)
    known_day = F.when(day <= 0, day)
    frames = (
        station_window.orderBy(day).rangeBetween(*span)
        for span in ((-2 * WEEK_DAYS, -1), (1, 2 * WEEK_DAYS))
    )
    outlier_threshold = (
        2 * F.greatest(*(F.max(known_count).over(frame) for frame in frames))
        + _EVENT_MARGIN
    )
    return (
        filter_valid_dates(trips.filter(F.col("from_station_name").isNotNull()))
        .withColumn("day", F.datediff(day, F.lit(last_known)))
        .filter(day <= WEEK_DAYS)
        .groupBy(F.col("from_station").alias("station"), day)
        .count()
        .withColumns(
            {
                "weight": F.when(
                    day <= 0, F.least(F.lit(1.0), (outlier_threshold / count) ** 2)
                ),
                "opened": F.min(known_day).over(station_window),
                "last_active": F.max(known_day).over(station_window),
            }
        )
        .filter(F.col("last_active") > -ACTIVE_DAYS)
    )


def _count_weekdays_since(first_day: Column) -> Column:
    """Count the days from ``first_day`` to day 0 that fall on the same day of the week as day ``ahead``."""
    return F.floor((F.col("ahead") - first_day) / WEEK_DAYS)


def _aggregate_by_weekday(daily_counts: DataFrame, half_life_days: float) -> DataFrame:
    """For each station and horizon (``ahead``), sum the weighted trips and days on that weekday since it opened.

    Days without trips have no row, so the total day weight is a geometric series minus the weight removed from outliers.
    """
    day = F.col("day")
    horizon = F.col("ahead")
    count = F.col("count")
    weight = F.col("weight")

    def weekday_sum(value: Column) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.pmod(day - horizon, F.lit(WEEK_DAYS)) == 0, value))
        )

    agg_exprs = []
    for name, half_life in (
        ("level", half_life_days),
        ("rhythm", _WEEKLY_SEASONALITY_HALF_LIFE_DAYS),
    ):
        decay = F.pow(2.0, day / half_life)
        weekly_decay = 2.0 ** (-WEEK_DAYS / half_life)
        series = F.pow(weekly_decay, 1 - horizon / WEEK_DAYS) * (
            1 - F.pow(weekly_decay, _count_weekdays_since(F.col("opened")))
        )
        agg_exprs.append(weekday_sum(decay * weight * count).alias(f"{name}_trips"))
        agg_exprs.append(
            (series / (1 - weekly_decay) - weekday_sum(decay * (1 - weight))).alias(
                f"{name}_days"
            )
        )
    week_before = horizon - WEEK_DAYS
    was_open = (week_before >= F.col("opened")).cast("double")
    return (
        daily_counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(1), F.lit(WEEK_DAYS)))
        )
        .groupBy("station", "ahead", "opened", "last_active")
        .agg(
            *agg_exprs,
            weekday_sum(F.when(day == horizon, count)).alias("actual"),
            weekday_sum(F.when(day == week_before, count)).alias("last_week"),
            F.coalesce(F.max(F.when(day == week_before, weight)), was_open).alias(
                "last_week_weight"
            ),
        )
    )
