"""Connected components of a graph of any size and shape."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.llm.hot_keys import KeySummary, store_summary
from ridetally.sources.scratch import Workspace

_RANDOM_PASS_INTERVAL = 3


def connected_components(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Label every ``node`` connected to another by the edges ``(a, b)`` with the minimum node of its ``component``.

    Each pass labels a node with the minimum of itself and its neighbours, then drops edges within a label. Two passes
    in three compare node ids, which contracts a star of duplicates at once. The third compares hashes, which shrinks
    any graph by a constant factor on average, so even a long chain takes a logarithmic number of passes.
    """
    label_maps: list[KeySummary] = []
    edges, num_edges = workspace.store_and_measure(
        _deduplicate_edges(edges), F.count("*")
    )
    if not num_edges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    while num_edges:
        label_maps.append(
            store_summary(
                workspace,
                _find_min_neighbour_labels(edges, len(label_maps) + 1),
                "node",
            )
        )
        contracted = _relabel_endpoint(
            _relabel_endpoint(edges, "a", label_maps[-1]), "b", label_maps[-1]
        )
        prev_edges = edges
        edges, num_edges = workspace.store_and_measure(
            _deduplicate_edges(contracted), F.count("*")
        )
        workspace.release(prev_edges)

    # Later passes are smaller, so compose them first and join the full node table only once.
    labels = label_maps[-1].table.select("node", "name")
    for label_map in reversed(label_maps[:-1]):
        final_labels = labels.toDF("name", "last_name")
        labels = label_map.table.join(final_labels, "name", "left").select(
            "node", F.coalesce("last_name", "name").alias("name")
        )
    if len(label_maps) < _RANDOM_PASS_INTERVAL:
        return labels.toDF("node", "component")
    labels = workspace.store(labels)
    min_nodes = labels.groupBy("name").agg(
        F.min("node").alias("component"), F.count("*").alias("rows")
    )
    return (
        store_summary(workspace, min_nodes, "name")
        .join(labels)
        .select("node", "component")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _find_min_neighbour_labels(edges: DataFrame, pass_number: int) -> DataFrame:
    def sort_key(column: str):
        return (
            F.col(column)
            if pass_number % _RANDOM_PASS_INTERVAL
            else F.xxhash64(F.lit(pass_number), column)
        )

    min_endpoint = F.when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("name")
    )
    return candidates.groupBy("node").agg(
        F.min_by("name", sort_key("name")).alias("name"), F.count("*").alias("rows")
    )


def _relabel_endpoint(edges: DataFrame, endpoint: str, labels: KeySummary) -> DataFrame:
    return (
        labels.join(edges.withColumnRenamed(endpoint, "node"))
        .withColumnRenamed("name", endpoint)
        .select("a", "b")
    )
