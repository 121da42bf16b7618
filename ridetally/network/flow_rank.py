"""Estimate the long-run distribution of bikes across stations using PageRank weighted by trip count."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.sources.scratch import Workspace, materialize

_ITERATIONS_PER_PASS = 8
_MAX_PASSES = 200


def compute_flow_rank(
    routes: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each station's ``departures`` and ``score``. Scores sum to 1 and are accurate to within ``tolerance``.

    A bike follows a trip with probability ``damping``. Otherwise, or at a station with no departures,
    it teleports to a random station. Scores are proportional to the solution of
    ``weight = 1 + damping * inflow(weight)``, which needs no global aggregation between iterations. If an
    iteration changes no weight by more than e, every weight has a relative error of at most e;
    normalising by the total at most doubles this.
    """
    endpoints = routes.select(F.col("origin").alias("station"), "trips").union(
        routes.select("destination", F.lit(0))
    )
    stations = endpoints.groupBy("station").agg(F.sum("trips").alias("departures"))
    transitions = routes.join(stations, F.col("origin") == F.col("station")).select(
        "station",
        "destination",
        (damping * F.col("trips") / F.col("departures")).alias("share"),
    )
    weights = stations.withColumn("weight", F.lit(1 / (1 - damping)))
    to_release = []
    with Workspace() as workspace:
        # Add a self-loop with a null share to each station to carry its previous weights forward.
        edges = workspace.store(
            transitions.union(stations.select("station", "station", F.lit(None)))
        )
        for _ in range(_MAX_PASSES):
            iterates = workspace.store(_run_power_iterations(edges, weights))
            workspace.release(*to_release)
            to_release = [iterates]
            weight, max_delta = _extrapolate_weights(iterates)
            weights = iterates.select("station", "departures", weight.alias("weight"))
            if max_delta <= tolerance / 3:
                total = weights.agg(F.sum("weight")).scalar()
                return materialize(
                    weights.select(
                        "station",
                        "departures",
                        (F.col("weight") / total).alias("score"),
                    )
                )
    raise RuntimeError(
        f"the scores did not come within {tolerance} in {_MAX_PASSES} passes"
    )


def _run_power_iterations(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Run one pass of power iterations, returning each station's weights as ``step_0``, ``step_1`` and so on."""
    iterates = weights.withColumnRenamed("weight", "step_0")
    for step in range(_ITERATIONS_PER_PASS):
        passthrough = (
            F.expr(f"max({name}) FILTER (WHERE share IS NULL) AS {name}")
            for name in iterates.columns[1:]
        )
        inflow = F.zeroifnull(F.sum(F.col("share") * F.col(f"step_{step}")))
        by_destination = edges.join(iterates, "station").groupBy(
            F.col("destination").alias("station")
        )
        iterates = by_destination.agg(
            *passthrough, (1 + inflow).alias(f"step_{step + 1}")
        )
    return iterates


def _extrapolate_weights(iterates: DataFrame) -> tuple[Column, float]:
    """Return the best weight estimate from a pass and its maximum absolute change over one iteration.

    Reduced rank extrapolation finds the linear combination of iterates with the smallest residual, saving more than
    half of the iterations. Falls back to the last iterate if its residual is smaller, which guarantees convergence.
    """
    deltas = [
        f"(step_{step + 1} - step_{step})" for step in range(_ITERATIONS_PER_PASS)
    ]
    dot_products = iterates.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0)" for a in deltas for b in deltas)
    ).first()
    gram = np.array(dot_products, dtype=float).reshape(len(deltas), len(deltas))
    coeffs = np.linalg.solve(
        gram / (np.trace(gram) or 1) + 1e-14 * np.eye(len(deltas)), np.ones(len(deltas))
    )

    def weighted_sum_sql(terms: list[str]) -> str:
        return " + ".join(
            f"{coeff:.17e} * {term}"
            for coeff, term in zip(coeffs / coeffs.sum(), terms)
        )

    step_cols = [f"step_{step + 1}" for step in range(_ITERATIONS_PER_PASS)]
    candidates = {
        weighted_sum_sql(step_cols): weighted_sum_sql(deltas),
        step_cols[-1]: deltas[-1],
    }
    norms = iterates.selectExpr(
        *(
            f"struct(coalesce(sum(abs({delta})), 0), coalesce(max(abs({delta})), 0))"
            for delta in candidates.values()
        )
    ).first()
    (_, max_delta), weight_sql = min(zip(norms, candidates))
    return F.expr(weight_sql), max_delta
