"""Detect service areas: communities of stations within which most trips stay.

Uses the Louvain method (Blondel et al., 2008) to maximise modularity, the fraction of trips within areas
minus the fraction expected by chance. As a result, hubs connected to every district do not merge
the whole city into one area, and the number of areas does not need to be specified.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.network.routes import add_reverse_routes, relabel, init_station_labels
from ridetally.sources.scratch import Workspace, materialize


def find_service_areas(
    routes: DataFrame,
    resolution: float = 1.0,
    min_gain: float = 0.01,
    max_sweeps: int = 200,
) -> DataFrame:
    """Return each station's ``area``, named after its busiest station, with the area's trip statistics.

    ``area_trips`` counts the trips that start in the area and ``inside_share`` is the fraction of them that
    end there. A higher ``resolution`` gives smaller areas. Stations move between areas until the potential
    modularity gain falls below ``min_gain``; areas are then contracted into nodes and the process repeats.
    Raises ``RuntimeError`` if a level does not converge within ``max_sweeps``.
    """
    members = init_station_labels(routes)
    edges = add_reverse_routes(routes)
    total_weight = edges.agg(F.sum("trips")).first()[0] or 1
    with Workspace() as workspace:
        while True:
            edges = workspace.store(
                edges.groupBy("origin", "destination").agg(
                    F.sum("trips").alias("trips")
                )
            )
            labels, sweeps = _run_local_moves(
                workspace,
                edges,
                resolution / total_weight,
                min_gain * total_weight / 2,
                max_sweeps,
            )
            members = relabel(members, labels, "label")
            if (
                sweeps == 1
                or labels.agg(F.count_distinct("label") == F.count("*")).first()[0]
            ):
                return _add_area_stats(routes, materialize(members))
            edges = relabel(edges, labels, "origin", "destination")


def _run_local_moves(
    workspace: Workspace,
    edges: DataFrame,
    null_model_scale: float,
    gain_threshold: float,
    max_sweeps: int,
) -> tuple[DataFrame, int]:
    """Sweep from singleton areas until the gain is below ``gain_threshold``. Return the labels and sweep count."""
    volumes = edges.groupBy(F.col("origin").alias("node")).agg(
        F.sum("trips").alias("volume")
    )
    labels = volumes.withColumn("label", F.col("node"))
    to_release = []
    for sweep in range(max_sweeps):
        labels, gain = workspace.store_and_measure(
            _reassign_nodes(edges, labels, null_model_scale, sweep), F.sum("on_offer")
        )
        workspace.release(*to_release)
        to_release = [labels]
        if (gain or 0) < gain_threshold:
            return labels, sweep + 1
    raise RuntimeError(f"the service areas did not settle in {max_sweeps} sweeps")


def _reassign_nodes(
    edges: DataFrame, labels: DataFrame, null_model_scale: float, sweep: int
) -> DataFrame:
    """Synchronously move each node to the neighbouring area with the highest modularity gain.

    With synchronous updates, two nodes could swap areas indefinitely. To prevent this, moves to a larger area are
    always allowed, but moves to a smaller one only for half of the nodes, resampled each sweep after the first.
    """
    areas = labels.groupBy("label").agg(F.sum("volume").alias("area_volume"))
    is_current_area = F.col("label") == F.col("home")
    other_nodes_volume = F.col("area_volume") - F.when(
        is_current_area, F.col("volume")
    ).otherwise(0)
    candidate = F.struct(
        (
            F.col("trips") - null_model_scale * F.col("volume") * other_nodes_volume
        ).alias("fit"),
        is_current_area.alias("at_home"),
        F.struct("area_volume", F.xxhash64("label").alias("lot")).alias("size"),
        "label",
    )
    can_move_to_smaller = F.lit(sweep > 0) & (F.xxhash64(F.lit(sweep), "node") > 0)
    should_move = (F.col("best.size") > F.col("current.size")) | can_move_to_smaller
    return (
        relabel(edges.filter("origin != destination"), labels, "destination")
        .select(
            F.col("origin").alias("node"), F.col("destination").alias("label"), "trips"
        )
        .union(labels.select("node", "label", F.lit(0)))
        .groupBy("node", "label")
        .agg(F.sum("trips").alias("trips"))
        .join(areas, "label")
        .join(labels.select("node", "volume", F.col("label").alias("home")), "node")
        .groupBy("node", "volume")
        .agg(
            F.max(candidate).alias("best"),
            F.max(F.when(is_current_area, candidate)).alias("current"),
        )
        .select(
            "node",
            "volume",
            F.when(should_move, F.col("best.label"))
            .otherwise(F.col("current.label"))
            .alias("label"),
            (F.col("best.fit") - F.col("current.fit")).alias("on_offer"),
        )
    )


def _add_area_stats(routes: DataFrame, members: DataFrame) -> DataFrame:
    area_routes = relabel(
        routes, members.withColumnRenamed("station", "node"), "origin", "destination"
    )
    internal_trips = F.when(
        F.col("origin") == F.col("destination"), F.col("trips")
    ).otherwise(0)
    flows = area_routes.groupBy(F.col("origin").alias("label")).agg(
        F.sum("trips").alias("area_trips"),
        (F.sum(internal_trips) / F.sum("trips")).alias("inside_share"),
    )
    traffic = (
        add_reverse_routes(routes)
        .groupBy(F.col("origin").alias("station"))
        .agg(F.sum("trips").alias("traffic"))
    )
    area_names = (
        members.join(traffic, "station")
        .groupBy("label")
        .agg(
            F.min_by("station", F.struct(-F.col("traffic"), "station")).alias("area"),
            F.count("*").alias("area_stations"),
        )
    )
    areas = area_names.join(flows, "label", "left").fillna({"area_trips": 0})
    return members.join(areas, "label").drop("label")
