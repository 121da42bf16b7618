"""Predict a trip's duration from its stations and start time."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.functions.clock import epoch_seconds_to_date, epoch_seconds_to_hour
from ridetally.functions.durations import finite_or_null
from ridetally.operators.decoding import filter_valid_start_times
from ridetally.operators.evaluation import with_columns_evaluated_once
from ridetally.sources.folders import Folder
from ridetally.sources.scratch import Workspace, materialize
from ridetally.sources.stores import VersionedTable

_SCHEMA = "factor string, first string, second string, effect double"
_OVERALL = "overall"
_KEY = ["first", "second"]
_ROUTE = ["from_station", "to_station"]
_FOLDS = 5
_CANDIDATE_PRIORS = (0.25, 1.0, 4.0, 16.0, 64.0)


@dataclass(frozen=True)
class _Factor:
    """A categorical feature keyed by two SQL expressions, with one effect on duration per key.

    Each effect is the median residual, shrunk towards zero by a prior expressed as a number of trips. The prior
    strength is tuned on a holdout set: ``prior_trips`` is used unless another candidate is significantly better.
    This keeps uninformative factors out of the model.
    """

    name: str
    first: str
    second: str = "''"
    prior_trips: float = math.inf

    def fit(
        self, workspace: Workspace, trips: DataFrame
    ) -> tuple[DataFrame, DataFrame, Column]:
        """Return the effects, the materialized trips joined to their per-key statistics, and the effect expression."""
        residual = F.col("unexplained")
        is_holdout = F.col("held_out")
        keyed = trips.withColumns(self._key())
        medians = workspace.store(
            keyed.groupBy(*_KEY).agg(
                _median_and_count(residual).alias("all"),
                _median_and_count(F.when(~is_holdout, residual)).alias("trial"),
            )
        )

        def holdout_error(prior: float) -> Column:
            return F.when(is_holdout, F.abs(residual - _shrink_median("trial", prior)))

        gains = [
            holdout_error(self.prior_trips) - holdout_error(prior)
            for prior in _CANDIDATE_PRIORS
        ]
        lower_bounds = (
            F.avg(gain) - 2 * F.try_divide(F.stddev(gain), F.sqrt(F.count(gain)))
            for gain in gains
        )
        joined, *scores = workspace.store_and_measure(
            keyed.join(medians, _KEY).drop(*_KEY), *map(F.zeroifnull, lower_bounds)
        )
        effect = _shrink_median(
            "all",
            (
                max(zip(scores, _CANDIDATE_PRIORS))[1]
                if max(scores) > 0
                else self.prior_trips
            ),
        )
        effects = medians.select(
            F.lit(self.name).alias("factor"), *_KEY, effect.alias("effect")
        ).filter("effect != 0")
        return effects, joined, effect

    def look_up(self, df: DataFrame, effects: DataFrame) -> DataFrame:
        """Add each row's ``effect``, defaulting to 0 for keys not seen in training."""
        factor_effects = effects.filter(F.col("factor") == self.name).drop("factor")
        return (
            df.withColumns(self._key())
            .join(factor_effects, _KEY, "left")
            .fillna({"effect": 0.0})
            .drop(*_KEY)
        )

    def _key(self) -> dict[str, Column]:
        return {
            "first": F.expr(self.first).cast("string"),
            "second": F.expr(self.second).cast("string"),
        }


def _approx_median(values: Column) -> Column:
    """Estimate the median with a bounded, mergeable sketch: exact to a few thousand values, rank error <= 1/10,000."""
    middle = F.percentile_approx(values, [0.5, 0.5 + 1e-9])
    return (middle[0] + middle[1]) / 2


def _median_and_count(values: Column) -> Column:
    return F.struct(
        _approx_median(values).alias("median"), F.count(values).alias("trips")
    )


def _shrink_median(stats_col: str, prior_trips: float) -> Column:
    median = F.col(stats_col)["median"]
    trip_count = F.col(stats_col)["trips"]
    return F.zeroifnull(median * F.try_divide(trip_count, trip_count + prior_trips))


_TIME_FACTOR = _Factor("occasion", "weekend", "hour")
_ROUTE_FACTORS = (
    _Factor("origin", "from_station", prior_trips=0),
    _Factor("shape", "from_station = to_station"),
    _Factor("destination", "to_station"),
    # Key on the unordered station pair, since the distance is the same in both directions.
    _Factor(
        "pair", "least(from_station, to_station)", "greatest(from_station, to_station)"
    ),
)


def prepare_model_input(trips: DataFrame) -> DataFrame:
    """Return trips with both station names and a valid start time. ``duration`` is null unless finite and positive."""
    started = F.col("started")
    return filter_valid_start_times(
        trips.dropna(subset=["from_station_name", "to_station_name"])
    ).withColumns(
        {
            "duration": F.when(
                F.col("duration") > 0, finite_or_null(F.col("duration"))
            ),
            "weekend": F.weekday(epoch_seconds_to_date(started)) >= 5,
            "hour": epoch_seconds_to_hour(started),
        }
    )


@dataclass(frozen=True)
class DurationModel:
    """An additive model of log duration, with effects for round trips, hour and day type, and stations.

    The model is a table with one row per effect, so it scales with the network and is applied using joins.
    """

    effects: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel":
        """Train on all rows from :func:`prepare_model_input` with a non-null duration, regardless of its magnitude.

        Starts from the departure station's median log duration, then fits each subsequent factor to the residuals
        of the previous ones. Medians make the effects robust to outliers, such as a bike left out for days.
        """
        is_holdout = F.pmod(F.xxhash64(*trips.columns), F.lit(_FOLDS)) == 0
        labelled = with_columns_evaluated_once(
            trips, unexplained=F.log("duration"), held_out=is_holdout
        ).dropna(subset=["unexplained"])
        spark = trips.sparkSession
        columns = [*_ROUTE, "weekend", "hour", "held_out"]
        with Workspace() as workspace:
            current = workspace.store(labelled.select(*columns, "unexplained"))
            if (
                intercept := current.agg(_approx_median(F.col("unexplained"))).first()[
                    0
                ]
            ) is None:
                return cls(spark.createDataFrame([], _SCHEMA))
            model = spark.sql(
                "VALUES (?, '', '', ?) AS t(factor, first, second, effect)",
                [_OVERALL, intercept],
            )
            effect = F.lit(intercept)
            for factor in (*_ROUTE_FACTORS[:-1], _TIME_FACTOR, _ROUTE_FACTORS[-1]):
                residuals, previous = (
                    current.select(
                        *columns, (F.col("unexplained") - effect).alias("unexplained")
                    ),
                    current,
                )
                effects, current, effect = factor.fit(workspace, residuals)
                model = model.union(effects)
                workspace.release(previous)
            return cls(materialize(model))

    @classmethod
    def load(cls, folder: Folder) -> "DurationModel":
        """Load the latest model saved in ``folder``."""
        return cls(VersionedTable(folder, _SCHEMA).read())

    def save(self, folder: Folder) -> None:
        """Save the model to ``folder``, replacing any existing model."""
        VersionedTable(folder, _SCHEMA).replace(self.effects)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted`` seconds to rows from :func:`prepare_model_input`. An empty model returns no rows.

        Station effects are summed per distinct route, so the trips need only one large join and
        one broadcast join with the 48 combinations of hour and day type.
        """
        intercept_row = self.effects.filter(F.col("factor") == _OVERALL).first()
        if intercept_row is None:
            return trips.filter(F.lit(False)).withColumn(
                "predicted", F.lit(None).cast("double")
            )
        routes = (
            trips.select(*_ROUTE)
            .distinct()
            .withColumn("route_effect", F.lit(intercept_row.effect))
        )
        for factor in _ROUTE_FACTORS:
            routes = factor.look_up(routes, self.effects)
            routes = routes.withColumn(
                "route_effect", F.expr("route_effect + effect")
            ).drop("effect")
        time_effects = F.broadcast(
            self.effects.filter(F.col("factor") == _TIME_FACTOR.name)
        )
        scored = _TIME_FACTOR.look_up(trips, time_effects).join(
            materialize(routes), _ROUTE
        )
        return scored.select(
            *trips.columns, F.exp(F.expr("route_effect + effect")).alias("predicted")
        )
