"""Tests for bottom-k sketches, checked against exact shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from ridetally.llm import fingerprints
from ridetally.llm.fingerprints import (
    estimate_containment,
    estimate_distinct_shingles,
    fingerprint_documents,
    estimate_jaccard,
    sketch,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    apply_word_edits,
    preserves_other_columns,
    generate_text,
    table,
)


@pytest.mark.parametrize(("words", "error"), [(60, 1e-12), (5_000, 0.15)])
def test_estimates_are_exact_for_short_texts_and_close_for_long_ones(
    spark, words, error
):
    rng = random.Random(5)
    text = generate_text(rng, words)
    other_texts = [
        text,
        apply_word_edits(rng, text, words // 20),
        f"{text} {generate_text(rng, 2 * words)}",
        generate_text(rng, words),
    ]
    pairs_df = table(
        spark, [(text, other_text) for other_text in other_texts], "a string, b string"
    )
    left, right = F.col("left"), F.col("right")
    sketches_df = pairs_df.select(
        "b", sketch(F.col("a")).alias("left"), sketch(F.col("b")).alias("right")
    )
    for other_text, *similarities, distinct_count in sketches_df.select(
        "b",
        estimate_jaccard(left, right),
        estimate_containment(left, right),
        estimate_containment(right, left),
        estimate_distinct_shingles(right),
    ).collect():
        left_set, right_set = brute_force.shingles(text), brute_force.shingles(
            other_text
        )
        assert similarities == pytest.approx(
            [
                len(left_set & right_set) / len(base_set)
                for base_set in (left_set | right_set, left_set, right_set)
            ],
            abs=error,
        )
        assert distinct_count == pytest.approx(len(right_set), rel=error)


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    words = generate_text(random.Random(6), 3_000).split()
    chunks = [
        (None, " ".join(words[start : start + 1_004])) for start in (0, 1_000, 2_000)
    ]
    sketches_df = fingerprint_documents(
        table(
            spark, [*chunks, (1, " ".join(words)), (2, None)], "book int, text string"
        )
    )
    merged = dict(fingerprints.merge_sketches(sketches_df, ["book"]).collect())
    assert merged[None] == merged[1] and len(merged[1]) == 256 and merged[2] == []
    half_sketches = (
        sketch(F.lit(" ".join(half))) for half in (words[:1_504], words[1_500:])
    )
    assert (
        spark.range(1).select(fingerprints.merge(*half_sketches)).first()[0]
        == merged[1]
    )


def test_handles_edge_case_rows_and_empty_input_without_python_udfs(
    odd_docs, no_docs, capsys
):
    sketches_df = fingerprint_documents(odd_docs)
    rows = sketches_df.withColumn(
        "same", estimate_jaccard(F.col("sketch"), F.col("sketch"))
    ).collect()
    counts = {row.doc_id: row.n_shingles for row in rows}
    assert counts == {
        None: 46,
        1: 0,
        2: 0,
        3: 0,
        4: 46,
        5: 1,
        -(2**63): 1,
        2**63 - 1: pytest.approx(2e5, rel=0.2),
    }
    assert [row.same for row in rows] == [1.0] * len(
        EDGE_CASE_ROWS
    ) and preserves_other_columns(rows, "sketch")
    assert fingerprint_documents(no_docs).isEmpty()
    sketches_df.explain()
    assert "Python" not in capsys.readouterr().out
