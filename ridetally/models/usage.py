"""Cluster stations by their hourly departure profiles."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.functions.clock import epoch_seconds_to_hour
from ridetally.operators.decoding import filter_valid_start_times
from ridetally.sources.scratch import materialize

HOURS = 24


def build_hourly_profiles(trips: DataFrame, min_departures: int = 20) -> DataFrame:
    """Return ``departures`` and their hourly distribution (``profile``) for named stations with enough departures."""
    return (
        filter_valid_start_times(trips.filter(F.col("from_station_name").isNotNull()))
        .select(
            F.col("from_station").alias("station"),
            epoch_seconds_to_hour(F.col("started")).alias("hour"),
        )
        .groupBy("station")
        .agg(
            F.count("*").alias("departures"),
            F.array(
                *(
                    F.expr(f"count_if(hour = {hour}) / count(*)")
                    for hour in range(HOURS)
                )
            ).alias("profile"),
        )
        .filter(F.col("departures") >= min_departures)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0, max_iter: int = 300
) -> DataFrame:
    """Add each station's k-means ``cluster`` and its ``distance`` from the cluster centroid.

    All clusters are used if there are enough distinct profiles. If k-means leaves a cluster empty, it is reseeded
    with the profile farthest from its centroid. Raises ``RuntimeError`` if not converged after ``max_iter`` iterations.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return _assign_clusters(profiles, [np.zeros(HOURS)])
    # The default block solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(k=num_clusters, seed=seed, maxIter=max_iter, tol=1e-6, solver="row")
    centroids = kmeans.fit(
        profiles.select(array_to_vector(F.col("profile")).alias("features"))
    ).clusterCenters()

    mean_expr = F.array(
        *(F.expr(f"avg(profile[{hour}])") for hour in range(HOURS))
    ).alias("mean")
    farthest_expr = F.max(F.struct("distance", "profile")).alias("worst")
    for _ in range(max_iter):
        assigned = _assign_clusters(profiles, centroids)
        summaries = sorted(
            assigned.groupBy("cluster").agg(mean_expr, farthest_expr).collect()
        )
        means = [np.array(summary.mean) for summary in summaries]
        farthest = max(summary.worst for summary in summaries)
        if len(means) < num_clusters and farthest.distance > 1e-12:
            means.append(np.array(farthest.profile))
        elif len(means) == len(centroids) and np.allclose(
            means, centroids, rtol=0, atol=1e-12
        ):
            break
        centroids = means
    else:
        raise RuntimeError(f"the clusters did not settle in {max_iter} steps")
    centroid_map = F.create_map(
        *(
            F.lit(item)
            for summary in summaries
            for item in (summary.cluster, summary.mean)
        )
    )
    return assigned.withColumn("distance", _distance_to(centroid_map[F.col("cluster")]))


def _distance_to(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _assign_clusters(profiles: DataFrame, centroids: list[np.ndarray]) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster``, and the Euclidean ``distance`` to it."""
    candidates = F.transform(
        F.array(*(F.lit(centroid) for centroid in centroids)),
        lambda centroid, index: F.struct(
            _distance_to(centroid).alias("distance"), index.alias("cluster")
        ),
    )
    return profiles.withColumn("nearest", F.array_min(candidates)).select(
        *profiles.columns, "nearest.cluster", "nearest.distance"
    )
