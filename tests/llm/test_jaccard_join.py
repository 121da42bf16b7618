"""Tests for the Jaccard similarity join, checked against all-pairs comparison."""

import random

import numpy as np
import pytest

from ridetally.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_join,
    similarity_classes,
)
from ridetally.llm.queries import near_duplicate_classes
from tests.llm import brute_force
from tests.llm.made_up import (
    make_documents,
    apply_word_edits,
    preserves_other_columns,
    generate_text,
)
from tests.support.compare import assert_same_rows


def test_sample_classes_and_link_counts_match_brute_force(
    spark, sample_dir, sample_texts
):
    assert_same_rows(
        near_duplicate_classes(spark, sample_dir),
        brute_force.similarity_classes(sample_texts),
    )


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(block_rows=16), JoinSettings(0.5, shingle_words=3, block_rows=16)],
)
def test_tiled_near_duplicate_cluster_yields_each_pair_exactly_once(spark, settings):
    rng = random.Random(3)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    boundary_words = [f"w{i}" for i in range(14)]
    texts = [apply_word_edits(rng, base_text, rng.randrange(5)) for _ in range(150)]
    texts += [f"{passage} {generate_text(rng, rng.randrange(30))}" for _ in range(60)]
    texts += [
        " ".join(boundary_words[:size]) for size in (14, 12, 11)
    ]  # 8 of 10 five-word shingles just meets the threshold.
    texts_by_id = dict(enumerate(texts, -20))

    result = jaccard_join(make_documents(spark, texts_by_id), settings)
    classes = result.classes.collect()
    similarity_params = (settings.threshold, settings.shingle_words)
    assert_same_rows(
        [row[:3] for row in classes],
        brute_force.similarity_classes(texts_by_id, *similarity_params),
    )
    representatives = {
        row.representative_id: texts_by_id[row.representative_id] for row in classes
    }
    assert len(representatives) < len(texts)
    expected = brute_force.find_similar_pairs(representatives, *similarity_params)
    assert_same_rows(
        result.pairs, [(*pair, similarity) for pair, similarity in expected.items()]
    )


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(block_rows=16), JoinSettings(0.6, shingle_words=3, block_rows=4)],
)
def test_hub_clustering_preserves_classes_and_counts(spark, settings):
    rng = random.Random(8)
    base_text = generate_text(rng, 200)
    other_text = generate_text(rng, 150)
    variant_text = apply_word_edits(rng, base_text, 4)
    texts = [
        apply_word_edits(
            rng,
            rng.choice([base_text, base_text, variant_text, other_text]),
            rng.randrange(7),
        )
        for _ in range(260)
    ]
    for _ in range(
        25
    ):  # Add a chain of near-duplicates that gradually diverges from the cluster.
        texts.append(apply_word_edits(rng, texts[-1], 2))
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs_df = make_documents(spark, texts_by_id)

    expected = brute_force.similarity_classes(
        texts_by_id, settings.threshold, settings.shingle_words
    )
    assert_same_rows(
        similarity_classes(docs_df, settings).drop("representative_id"), expected
    )
    retained_ids = [
        row.doc_id for row in drop_near_duplicates(docs_df, settings).collect()
    ]
    assert sorted(retained_ids) == sorted({class_id for _, class_id, _ in expected})


def test_pruning_begins_where_the_posterior_falls_below_the_tolerance():
    settings = JoinSettings(tolerance=1e-3)
    similarity = np.linspace(0, 1, 200_001)
    for num_compared in (32, 96):
        min_matches = settings.fewest_matches(num_compared)
        posteriors = []
        for num_matches in (min_matches - 1, min_matches):
            density = similarity**num_matches * (1 - similarity) ** (
                num_compared - num_matches
            )
            posteriors.append(density[similarity >= 0.8].sum() / density.sum())
        assert posteriors[0] < 1e-3 <= posteriors[1]
    num_bands, band_width = settings.banding()
    assert (1 - 0.8**band_width) ** num_bands <= 1e-3
    with pytest.raises(ValueError, match="threshold"):
        JoinSettings(threshold=0)


def test_handles_edge_case_rows(odd_docs):
    retained_rows = drop_near_duplicates(odd_docs).collect()
    assert sorted(row.doc_id for row in retained_rows) == [
        -(2**63),
        1,
        4,
        5,
        2**63 - 1,
    ] and preserves_other_columns(retained_rows)
    assert [row.text for row in retained_rows if row.doc_id == 5] == ["two"]


def test_handles_empty_input(no_docs):
    result = jaccard_join(no_docs)
    assert result.classes.isEmpty() and result.pairs.isEmpty()
