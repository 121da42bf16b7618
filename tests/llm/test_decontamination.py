"""Tests for benchmark decontamination, checked against the full edit distance matrix."""

import random

import pytest

from ridetally.llm.decontamination import drop_contaminated, mark_leaks
from ridetally.llm.queries import benchmark_leaks
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    PLAIN,
    make_documents,
    apply_word_edits,
    preserves_other_columns,
    generate_text,
    table,
)


def make_benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_finds_exactly_the_matches_within_max_edit_distance(spark, block_bytes):
    rng = random.Random(4)
    items = list(
        enumerate(generate_text(rng, num_words) for num_words in (3, 5, 9, 10, 24, 70))
    )
    texts = [
        f"{generate_text(rng, rng.randrange(9))} “{apply_word_edits(rng, item, num_edits).upper()}”, {generate_text(rng, rng.randrange(9))}"
        for _, item in items
        for num_edits in range(len(item.split()) // 3 + 2)
    ]
    texts += [
        items[4][1][:80],
        items[4][1][80:],
        f"{items[1][1]} {items[0][1]} {items[1][1]}",
    ]

    expected = {doc_id: [] for doc_id in range(len(texts))}
    for doc_id, text in enumerate(texts):
        for item_id, item in items:
            pattern = brute_force.tokenize_words(item)
            distances = brute_force.edit_distances(
                pattern, brute_force.tokenize_words(text), skip_cost=0
            )
            if min(distances) <= len(pattern) // 5:
                expected[doc_id].append(
                    (
                        item_id,
                        min(distances),
                        len(pattern),
                        distances.index(min(distances)),
                    )
                )
    marked_rows = mark_leaks(
        make_documents(spark, texts),
        make_benchmark(spark, items),
        block_bytes=block_bytes,
    ).collect()
    assert {row.doc_id: list(map(tuple, row.leaks)) for row in marked_rows} == expected
    assert 20 < sum(map(bool, expected.values())) < len(texts) - 10


def test_detects_leaked_items_in_sample_without_false_positives(
    spark, sample_dir, sample_rows, sample_texts
):
    items = {row["item_id"]: row["text"] for row in sample_rows("benchmark")}
    for row in benchmark_leaks(spark, sample_dir).collect():
        text = sample_texts[row.doc_id]
        assert row.contaminated >= any(item in text for item in items.values())
        if row.contaminated:
            pattern = brute_force.tokenize_words(items[row.closest_item])
            distances = brute_force.edit_distances(
                pattern, brute_force.tokenize_words(text), skip_cost=0
            )
            assert row.edits == min(distances) <= len(pattern) / 5


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    benchmark_df = make_benchmark(
        spark, [(None, PLAIN), (None, PLAIN), (1, None), (2, ""), (3, "?!")]
    )
    retained_rows = drop_contaminated(odd_docs, benchmark_df).collect()
    assert len(retained_rows) == len(EDGE_CASE_ROWS) - 3 and preserves_other_columns(
        retained_rows
    )
    leaks = (
        mark_leaks(odd_docs, benchmark_df).filter(f"doc_id = {2**63 - 1}").first().leaks
    )
    assert leaks == [(None, 0, 50, 200_050)]


def test_handles_empty_corpus_or_benchmark(spark, odd_docs, no_docs):
    assert drop_contaminated(no_docs, make_benchmark(spark, [(1, PLAIN)])).isEmpty()
    assert drop_contaminated(odd_docs, make_benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
