"""Tests for source mixing, checked against an iterative budget allocation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridetally.llm.mixing import fixed_weights, plan_mix
from ridetally.llm.queries import sizes, source_mix, standard_mix
from tests.llm import brute_force
from tests.llm.made_up import preserves_other_columns


def test_sample_source_sizes_are_within_half_a_document_of_target(
    spark, sample_dir, sample_rows
):
    docs = {
        row["doc_id"]: (row["source"], len(brute_force.words(row["text"])))
        for row in sample_rows("documents")
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for source, size in docs.values():
        source_sizes[source] += size
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(source_sizes))}
    targets = brute_force.mix_targets(source_sizes, weights, source_sizes.total())

    rows = source_mix(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        source, size = docs[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            size,
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, size, 2 * size, 3 * size)
        sampled_sizes[source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(size for doc_source, size in docs.values() if doc_source == source)
            / 2
            + 1
        )


def test_mix_nests_across_budgets_redistributes_capped_excess_and_samples_in_hash_order(
    spark,
):
    source_col = (
        F.when(F.col("id") < 60, "tiny")
        .when(F.col("id") < 3_000, None)
        .otherwise("hot")
    )
    sizes_df = spark.range(40_000).select(
        F.expr("id AS doc_id"), source_col.alias("source"), F.expr("id % 7 AS size")
    )
    weights = {"tiny": 5, None: 1, "hot": 3}
    source_sizes = dict(sizes_df.groupBy("source").sum("size").collect())
    plan, previous_copies = (
        plan_mix(sizes_df, fixed_weights(weights), budgets=[0.1, 1.0, 9.0]),
        Counter(),
    )
    sampling_hash = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)

    for budget in (0.1, 1.0, 9.0):
        rows = (
            plan.decide(sizes_df.repartition(5), budget)
            .orderBy(sampling_hash)
            .collect()
        )
        for source, target in brute_force.mix_targets(
            source_sizes, weights, budget * sum(source_sizes.values())
        ).items():
            source_rows = [row for row in rows if row.source == source]
            copies = [row.copies for row in source_rows]
            assert source_rows[0].target == pytest.approx(target)
            assert (
                abs(sum(row.copies * row.size for row in source_rows) - target) <= 3.5
            )
            assert copies == sorted(copies, reverse=True) and copies[0] <= min(
                3, copies[-1] + 1
            )
        assert all(row.copies >= previous_copies[row.doc_id] for row in rows)
        previous_copies = {row.doc_id: row.copies for row in rows}


def test_handles_edge_case_rows(odd_docs):
    plan = standard_mix(sizes(odd_docs))
    rows = plan.decide(odd_docs).collect()
    mixed_rows = plan.take(odd_docs).collect()
    expected = {"": (1, 3), "news": (200_052, 199_750), "web": (150, 450), None: (0, 0)}
    assert {row.source: (row.source_size, row.target) for row in rows} == expected
    assert [row.copies for row in rows if row.source == "web"] == [3] * 4
    assert len(mixed_rows) == sum(row.copies for row in rows)
    assert preserves_other_columns(rows, "copies") and preserves_other_columns(
        mixed_rows
    )


def test_handles_empty_input(no_docs):
    assert standard_mix(sizes(no_docs)).take(no_docs).isEmpty()
