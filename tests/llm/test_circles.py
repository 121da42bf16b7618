"""Tests for candidate pair generation in oversized buckets, before and after clustering around hubs."""

from itertools import combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.llm.circles import assign_hub_tiles, assign_cross_cluster_tiles
from ridetally.llm.stages import StagedWorkspace
from ridetally.llm.tiles import count_bucket_blocks, screen_pairs
from tests.llm.made_up import table

BLOCK_ROWS = 4
BUCKETS = {1: range(40), 2: [7, *range(100, 120)], 3: range(200, 203)}


@pytest.fixture
def members(spark) -> DataFrame:
    rows = [(member, 10, bucket) for bucket, ids in BUCKETS.items() for member in ids]
    members_df = table(spark, rows, "id long, words long, bucket long")
    return members_df.join(count_bucket_blocks(members_df, BLOCK_ROWS), "bucket")


def collect_candidate_pairs(tiled_df: DataFrame) -> list[tuple]:
    """Return (bucket, left id, right id) for every pair passed to the screening function."""
    tiles = screen_pairs(
        tiled_df, lambda rows: lambda left, right: (left, right), ["id"], "settled"
    ).collect()
    ids = {(row.bucket, row.tile, row.place): row.id for row in tiles}
    return sorted(
        (row.bucket, row.id, ids[row.bucket, row.tile, position])
        for row in tiles
        for position in row.partners
    )


def test_hub_tiles_pair_oversized_bucket_members_only_with_the_hub(members):
    with StagedWorkspace() as workspace:
        candidates = collect_candidate_pairs(assign_hub_tiles(workspace, members))
    assert candidates == [
        (bucket, 7, member)
        for bucket in (1, 2)
        for member in BUCKETS[bucket]
        if member != 7
    ]


def test_cross_cluster_tiles_skip_pairs_within_largest_cluster(members):
    unclustered_ids = {0, 1, 2, 3, 4, 39, *BUCKETS[3]}
    clusters_df = (
        members.filter(~F.col("id").isin(unclustered_ids))
        .select("id", F.lit(7).cast("long").alias("hub"))
        .distinct()
    )
    with StagedWorkspace() as workspace:
        candidates = collect_candidate_pairs(
            assign_cross_cluster_tiles(workspace, members, clusters_df, BLOCK_ROWS)
        )
    expected = [
        (bucket, *pair)
        for bucket, ids in BUCKETS.items()
        for pair in combinations(ids, 2)
        if unclustered_ids & set(pair)
    ]
    assert sorted((bucket, *sorted(pair)) for bucket, *pair in candidates) == expected
