"""Tests for repeated span removal, checked against a brute-force count of every window."""

import hashlib
import random

import pytest

from ridetally.llm.queries import repeated_span_removal
from ridetally.llm.substring_dedup import remove_repeated_spans
from tests.llm import brute_force
from tests.llm.made_up import (
    LONG,
    make_documents,
    apply_word_edits,
    preserves_other_columns,
    generate_text,
)
from tests.support.compare import assert_same_rows


def test_removes_exactly_the_repeated_windows_from_sample(
    spark, sample_dir, sample_texts
):
    expected = []
    for doc_id, retained_words in brute_force.words_outside_repeats(
        sample_texts, 35
    ).items():
        num_words = len(brute_force.words(sample_texts[doc_id]))
        expected.append(
            (
                doc_id,
                num_words,
                num_words - len(retained_words),
                hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
            )
        )
    assert_same_rows(repeated_span_removal(spark, sample_dir), expected)


@pytest.mark.parametrize("window", [2, 14, 35])
def test_matches_brute_force_on_branching_cyclic_and_boundary_length_repeats(
    spark, window
):
    rng = random.Random(window)
    base_text = generate_text(rng, 300)
    short_span = generate_text(rng, window - 1)
    full_span = generate_text(rng, window)
    left, middle, right = (generate_text(rng, window - 1) for _ in range(3))
    texts = [apply_word_edits(rng, base_text, rng.randrange(25)) for _ in range(12)]
    texts += [
        f"{generate_text(rng, padding)} {shared_span} {generate_text(rng, padding)}"
        for shared_span in (short_span, full_span)
        for padding in (0, 20)
    ]
    texts += [f"{left} {middle}", f"{middle} {right}", f"{left} {middle} {right}"]
    texts += ["ha " * window, "ho " * (window + 1), "a b c " * 2_000]
    texts += [" ".join(rng.choices("xy", k=90)) for _ in range(10)]

    expected = brute_force.words_outside_repeats(dict(enumerate(texts)), window)
    rows = remove_repeated_spans(make_documents(spark, texts), window).collect()
    assert {row.doc_id: row.text.split() for row in rows} == expected
    for row in rows:
        removed_positions = {
            span.start + offset
            for span in row.removed_spans
            for offset in range(span.words)
        }
        assert [
            word
            for position, word in enumerate(texts[row.doc_id].split())
            if position not in removed_positions
        ] == row.text.split()
        assert (
            row.n_removed
            == len(removed_positions)
            == row.n_words - len(expected[row.doc_id])
        )


def test_preserves_whitespace_and_columns_of_edge_case_rows(odd_docs):
    rows = remove_repeated_spans(odd_docs).collect()
    assert len(rows) == 7 and preserves_other_columns(rows, "n_words")
    assert {
        row.doc_id: (row.text, row.n_words, row.n_removed)
        for row in rows
        if row.doc_id > 0
    } == {
        1: (None, 0, 0),
        2: ("", 0, 0),
        3: (" \t\n", 0, 0),
        4: ("", 50, 50),
        5: ("two", 1, 0),
        2**63 - 1: (f"{LONG}\n", 200_050, 50),
    }


def test_handles_empty_input(no_docs):
    assert remove_repeated_spans(no_docs).isEmpty()
