"""Tests for the held-out accuracy of the toxicity and quality models, and for their components."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridetally.llm import toxicity
from ridetally.llm.boosting import fit_isotonic, fit_trees, sigmoid
from ridetally.llm.quality import fit_quality, minimise_non_negative_risk
from ridetally.llm.queries import quality_scores, toxicity_scores
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_other_columns,
    generate_text,
    table,
)

QUERIES = {
    "toxic": (toxicity_scores, 3, 1, 0.7),
    "quality": (quality_scores, 5, 0, 0.3),
}


@pytest.mark.parametrize(("label", "accuracy"), [("toxic", 0.9), ("quality", 0.97)])
def test_held_out_accuracy_exceeds_minimum_for_both_classes(
    spark, data_root, label, accuracy
):
    query, num_folds, held_out_fold, threshold = QUERIES[label]
    true_labels = {
        row["doc_id"]: row[label]
        for row in pq.read_table(data_root / "sf0.1/labels.parquet").to_pylist()
    }
    rows = query(spark, str(data_root / "sf0.1")).collect()
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % num_folds == held_out_fold
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    for class_label in (0, 1):
        is_correct = [
            row.predicted == class_label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == class_label
        ]
        assert np.mean(is_correct) > accuracy


@pytest.mark.parametrize("label", QUERIES)
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, sample_dir, sample_rows, tmp_path, label
):
    query, num_folds, held_out_fold, _ = QUERIES[label]
    flipped_labels = [
        {
            **row,
            label: row[label]
            ^ (zlib.crc32(str(row["doc_id"]).encode()) % num_folds == held_out_fold),
        }
        for row in sample_rows("labels")
    ]
    texts_only = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in reversed(sample_rows("documents"))
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(texts_only), tmp_path / "documents.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == sorted(
        query(spark, sample_dir).collect()
    )


def test_toxicity_features_detect_targeted_abuse_capitals_and_obfuscation():
    lexicon = toxicity.Lexicon(
        toxicity.ABUSIVE_WORDS, np.empty(0, np.uint64), np.zeros((2, 0)), 0.1
    )
    # Synthetic abusive text.
    texts = [
        "thank you",
        "idiot is a word of one two three four you",
        "YOU ID10T!!!",
        "f*ck, sooo bad",
    ]
    polite, untargeted, all_caps, obfuscated = (
        dict(zip(toxicity.FEATURES, row)) for row in lexicon.features(pa.array(texts))
    )
    assert polite["abuse_density"] == 0 < polite["second_person_density"]
    assert untargeted["addressed_density"] == 0 < untargeted["abuse_density"]
    assert (
        min(
            all_caps[name]
            for name in ("addressed_density", "capital_rate", "exclamation_rate")
        )
        > 0
    )
    assert (
        min(obfuscated["masked_letter_rate"], obfuscated["stretched_letter_rate"]) > 0
    )


def test_calibrated_trees_recover_feature_interaction_probabilities():
    rng = np.random.default_rng(11)
    features = rng.random((12_000, 4))
    probabilities = np.where((features[:, 0] > 0.5) & (features[:, 1] > 0.5), 0.8, 0.1)
    labels = (rng.random(len(features)) < probabilities).astype(float)
    trees = fit_trees(features[:6_000], labels[:6_000])
    calibrator = fit_isotonic(trees.margins(features[6_000:]), labels[6_000:])
    assert np.abs(calibrator(trees.margins(features)) - probabilities).mean() < 0.04


def test_isotonic_regression_pools_violators_and_ties():
    calibrator = fit_isotonic(np.array([1.0, 2, 3, 3, 5]), np.array([0.0, 1, 0, 1, 1]))
    assert calibrator(np.array([0, 1, 2, 3, 4, 9])) == pytest.approx(
        [0, 0, 2 / 3, 2 / 3, 5 / 6, 1]
    )


def test_quality_model_learns_without_negative_labels_on_mostly_low_quality_corpus(
    spark,
):
    rng = random.Random(12)
    # Synthetic low-quality text: all caps, symbol noise and repetition.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ## "),
        lambda text: f"{text[:20]} " * 30,
    ]
    texts = [
        (
            generate_text(rng, 80)
            if doc_id < 300
            else rng.choice(corruptions)(generate_text(rng, 80))
        )
        for doc_id in range(1_000)
    ]
    docs_df = make_documents(spark, texts)
    model = fit_quality(docs_df, docs_df.filter("doc_id < 100"))
    assert model.prior == pytest.approx(0.3, abs=0.03)
    assert (
        np.mean(
            [
                (row.score >= 0.3) == (row.doc_id < 300)
                for row in model.score(docs_df).collect()
            ]
        )
        > 0.98
    )


def test_negative_class_risk_is_clamped_at_zero_when_prior_is_too_high():
    design_matrix = np.eye(2)
    positive_weights = np.array([1.0, 0.0])
    unlabelled_weights = np.array([0.7, 0.3])
    coefficients, bias = minimise_non_negative_risk(
        design_matrix, positive_weights, unlabelled_weights, prior=0.9
    )
    assert (unlabelled_weights - 0.9 * positive_weights) @ sigmoid(
        design_matrix @ coefficients + bias
    ) > -0.02


def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd_docs):
    labels_df = table(
        spark,
        [(None, 1), (1, None), (4, 0), (4, 0), (5, 0), (5, 1), (99, 1)],
        "doc_id long, toxic int",
    )
    for model in (
        toxicity.fit_toxicity(odd_docs, labels_df),
        fit_quality(odd_docs, labels_df),
    ):
        rows = model.score(odd_docs).collect()
        scores = {row.doc_id: row.score for row in rows}
        assert len(rows) == len(EDGE_CASE_ROWS) and preserves_other_columns(
            rows, "score"
        )
        assert (
            all(0 <= score <= 1 for score in scores.values()) and scores[1] == scores[2]
        )


def test_models_trained_on_empty_data_reject_no_documents(spark, odd_docs, no_docs):
    labels_df = table(spark, [], "doc_id long, toxic int")
    toxicity_model = toxicity.fit_toxicity(no_docs, labels_df)
    quality_model = fit_quality(no_docs, labels_df)
    retained_rows = toxicity_model.drop_toxic(odd_docs, 0.01).collect()
    assert len(retained_rows) == len(EDGE_CASE_ROWS) and preserves_other_columns(
        retained_rows
    )
    assert {row.score for row in quality_model.score(odd_docs).collect()} == {0.5}
    assert (
        toxicity_model.score(no_docs).isEmpty()
        and quality_model.score(no_docs).isEmpty()
    )
