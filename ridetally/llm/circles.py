"""Avoid all-pairs comparison in hot buckets by clustering their members around hubs.

Every member is first compared only with its bucket's hub. Members similar to the same hub form a cluster (the
``circle`` column), whose internal pairs need no comparison. Only members outside a bucket's largest cluster are still
compared with all the others, so a group of near-duplicates of one text takes linear work.

Input rows have an ``id``, ``words`` and ``bucket``, plus that bucket's ``rows`` and ``blocks``. Output rows have the
tile layout for :func:`ridetally.llm.tiles.screen_pairs`, including the ``settled`` flag.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetally.llm.hot_keys import store_summary
from ridetally.llm.tiles import block_count, member_weight
from ridetally.sources.scratch import Workspace


def assign_hub_tiles(workspace: Workspace, members: DataFrame) -> DataFrame:
    """Tile the members of hot buckets so that each is compared only with its bucket's hub, which comes first in a pair.

    The hub is the member with the highest ``company``, the total row count of all its hot buckets. Among edited copies
    of one text, that tends to be the least edited.
    """
    hot_members = members.filter("blocks > 1").withColumn(
        "company", F.sum("rows").over(Window.partitionBy("id"))
    )
    hot_members = workspace.store(hot_members.drop("rows"))
    hub = F.max_by("id", F.struct("company", "id")).alias("hub")
    hubs = store_summary(
        workspace,
        hot_members.groupBy("bucket").agg(hub, F.count("*").alias("rows")),
        "bucket",
    )
    layout = {
        "settled": F.col("id") != F.col("hub"),
        "open_blocks": F.lit(1),
        "blocks": F.col("blocks") + 1,
    }
    return (
        hubs.join(hot_members)
        .withColumns(layout)
        .withColumn("circle", F.col("id"))
        .drop("hub", "rows")
    )


def build_hub_clusters(workspace: Workspace, hub_matches: DataFrame) -> DataFrame:
    """Assign each ``id`` to one ``hub``, with the cluster's total ``copies`` in the ``together`` column.

    ``hub_matches`` has one row per member and similar hub, with the hub's ``company``. Each member picks the hub with
    the highest value, so that a group of near-duplicates forms one cluster instead of one per bucket.
    """
    assignments = workspace.store(
        hub_matches.groupBy("id", "copies").agg(
            F.max_by("hub", F.struct("company", "hub")).alias("hub")
        )
    )
    cluster_sizes = assignments.groupBy("hub").agg(
        F.sum("copies").alias("together"), F.count("*").alias("rows")
    )
    return workspace.store(
        store_summary(workspace, cluster_sizes, "hub")
        .join(assignments)
        .select("id", "hub", "together")
    )


def assign_all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Tile the members as singleton clusters so that all pairs within a bucket are compared."""
    return members.withColumns(
        {"circle": F.col("id"), "settled": F.lit(False), "open_blocks": F.col("blocks")}
    )


def assign_cross_cluster_tiles(
    workspace: Workspace, members: DataFrame, clusters: DataFrame, block_rows: int
) -> DataFrame:
    """Add each member's cluster as ``circle`` and tile the members to skip pairs within a hot bucket's largest cluster."""
    members = assign_all_pairs_tiles(members).join(
        clusters.select("id", "hub").hint("merge"), "id", "left"
    )
    members = workspace.store(
        members.withColumn("circle", F.coalesce("hub", "id")).drop("hub", "rows")
    )
    hot_members = members.filter("blocks > 1").drop("settled", "open_blocks", "blocks")
    hot_members = store_summary(
        workspace, _plan_cross_cluster_blocks(hot_members, block_rows), "bucket"
    ).join(hot_members)
    hot_members = hot_members.withColumn("settled", F.col("circle") == F.col("largest"))
    return members.filter("blocks = 1").unionByName(hot_members.select(members.columns))


def _plan_cross_cluster_blocks(hot_members: DataFrame, block_rows: int) -> DataFrame:
    """Return each bucket's largest cluster and block counts. Single-cluster buckets need no comparison and are dropped."""
    cluster_sizes = hot_members.groupBy("bucket", "circle").agg(
        F.count("*").alias("rows"), F.sum(member_weight()).alias("room")
    )
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("room", "rows", "circle")).alias("top"),
        F.sum("rows").alias("rows"),
        F.sum("room").alias("room"),
    )
    open_blocks = block_count(
        F.expr("rows - top.rows"), F.expr("room - top.room"), block_rows
    )
    total_blocks = open_blocks + block_count(
        F.col("top.rows"), F.col("top.room"), block_rows
    )
    return bucket_stats.filter("rows > top.rows").select(
        "bucket",
        "rows",
        F.col("top.circle").alias("largest"),
        open_blocks.alias("open_blocks"),
        total_blocks.alias("blocks"),
    )
