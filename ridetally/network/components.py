"""Find the graph's connected components: networks of stations with no trips between them."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.network.routes import add_reverse_routes, relabel, init_station_labels
from ridetally.sources.scratch import materialize, materialize_and_measure


def find_connected_components(routes: DataFrame) -> DataFrame:
    """Return each station's ``network``, named after the station that sorts first, with its station and trip counts.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass labels every node with the
    minimum-hash node among itself and its neighbours. The graph shrinks by a constant factor on average
    regardless of topology, so even a long chain needs only O(log n) passes.
    """
    members = init_station_labels(routes)
    edges = routes.select("origin", "destination")
    for seed in count():
        labels = materialize(_label_by_min_hash(edges, seed))
        members = relabel(members, labels, "label")
        contracted = (
            relabel(edges, labels, "origin", "destination")
            .filter("origin != destination")
            .distinct()
        )
        edges, edge_count = materialize_and_measure(contracted, F.count("*"))
        if not edge_count:
            break

    departures = routes.groupBy(F.col("origin").alias("station")).agg(
        F.sum("trips").alias("trips")
    )
    members = materialize(members.join(departures, "station", "left"))
    components = members.groupBy("label").agg(
        F.min("station").alias("network"),
        F.count("*").alias("network_stations"),
        F.sum("trips").alias("network_trips"),
    )
    return members.join(components, "label").select(
        "station", "network", "network_stations", "network_trips"
    )


def _label_by_min_hash(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the minimum-hash node among itself and its neighbours."""
    candidates = add_reverse_routes(edges).select(
        F.col("origin").alias("node"),
        F.explode(F.array("origin", "destination")).alias("label"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label")
    )
