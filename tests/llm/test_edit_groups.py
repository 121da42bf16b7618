"""Tests for edit distance bounds, checked against all-pairs comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from ridetally.llm.edit_distance import edit_distance, within_edits
from ridetally.llm.edit_groups import candidate_pairs, edit_groups, share_subsequence
from tests.llm import brute_force

LETTERS = "abcdefghijklmnopé語"


def corrupt_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Return a corrupted copy that is no longer than the input. Clustered edits maximise the alignment shift."""
    num_insertions = rng.choice([0, num_edits // 2, rng.randint(0, num_edits // 2)])
    num_deletions = rng.choice([num_insertions, num_edits - num_insertions])
    for delete_length, replacement, count in [
        (1, "", num_deletions),
        (0, "z", num_insertions),
        (1, "z", num_edits - num_deletions - num_insertions),
    ]:
        stride = rng.choice([0, 0, 2, 3, 4, 5])
        from_end = rng.random() < 0.5
        for i in range(count):
            position = (
                i * stride % len(text) if stride < 5 else rng.randrange(len(text))
            )
            position = len(text) - 1 - position if from_end else position
            text = text[:position] + replacement + text[position + delete_length :]
    return text


@pytest.mark.parametrize("percent", [50, 80, 95])
@pytest.mark.parametrize("length", [5, 20, 43, 120, 400])
def test_candidates_include_all_pairs_at_threshold(percent, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(LETTERS, k=length + rng.randint(0, length // 16)))
        for _ in range(300)
    ]
    pairs = [
        (text, corrupt_text(rng, text, len(text) * (100 - percent) // 100))
        for text in texts
    ]
    texts = sorted(
        {text for pair in pairs for text in pair}, key=lambda text: (len(text), text)
    )
    candidates = {
        frozenset([texts[index], texts[candidate_index]])
        for index, _, candidate_indices in candidate_pairs(texts, percent / 100)
        for candidate_index in candidate_indices
    }
    assert all(
        text == corrupted or {text, corrupted} in candidates
        for text, corrupted in pairs
    )


@pytest.mark.parametrize("percent", [30, 80, 90])
@pytest.mark.parametrize("split", [0, 70])
def test_groups_match_brute_force(percent, split):
    rng = random.Random(percent)
    texts = [
        "".join(rng.choices(LETTERS, k=length))
        for length in (1, 6, 40, 100)
        for _ in range(12)
    ]
    texts += [
        corrupt_text(rng, text, len(text) // chars_per_edit)
        for text in texts
        for chars_per_edit in (4, 5, 10)
    ]
    texts.sort(key=len)
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (not split or a < split <= b)
        and 100 * edit_distance(texts[a], texts[b]) <= (100 - percent) * len(texts[b])
    ]
    expected = brute_force.components(range(len(texts)), edges)
    assert (
        dict(enumerate(edit_groups(texts, percent / 100, split).tolist())) == expected
    )


def generate_repetitive_text(rng: random.Random, length: int) -> str:
    """Text that is made up for the test from few syllables, so that any two such texts share many short pieces."""
    syllables = "th he in er an re on at en nd ti es or te of ed is it al ar st ing tion ment".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length // 2)
    )[:length]


def test_prunes_most_pairs_of_unrelated_long_texts_in_same_language():
    rng = random.Random(1)
    texts = [generate_repetitive_text(rng, 1600) for _ in range(200)]
    num_candidates = sum(
        len(candidate_indices)
        for _, _, candidate_indices in candidate_pairs(texts, 0.8)
    )
    assert num_candidates < 0.02 * len(list(combinations(texts, 2)))


@pytest.mark.parametrize(
    ("length", "count"), [(48, 2500), (260, 600), (700, 100), (5000, 12)]
)
def test_groups_all_pairs_at_threshold_for_many_or_long_texts(length, count):
    rng = random.Random(length)
    texts = [
        generate_repetitive_text(rng, length + rng.randint(0, length // 16))
        for _ in range(count)
    ]
    pairs = [(text, corrupt_text(rng, text, len(text) // 5)) for text in texts]
    texts = sorted(
        {text for pair in pairs for text in pair}, key=lambda text: (len(text), text)
    )
    groups = dict(zip(texts, edit_groups(texts, 0.8)))
    assert all(groups[text] == groups[corrupted] for text, corrupted in pairs)


@pytest.mark.parametrize("length", [1, 7, 62, 63, 64, 127, 400, 1500])
def test_subsequence_bound_accepts_pairs_at_exact_edit_distance(length):
    rng = random.Random(length)
    texts = ["".join(rng.choices(LETTERS, k=length)) for _ in range(40)]
    texts += [
        corrupt_text(rng, text, length // rng.choice([2, 3, 5, 50, 2000]))
        for text in texts
    ]
    longer, shorter = np.arange(80).reshape(2, -1)
    max_edits = np.array(
        [edit_distance(texts[a], texts[b]) for a, b in zip(longer, shorter)]
    )
    for batch in [longer, *longer[:, None]]:
        assert share_subsequence(
            texts, longer[batch], shorter[batch], max_edits[batch]
        ).all()


def test_skips_exact_check_when_passage_is_moved_too_far():
    # Moving 480 characters to the end takes about 960 edits, although the other 3,520 stay in order.
    rng = random.Random(2)
    texts = ["".join(rng.choices(LETTERS, k=4000)) for _ in range(40)]
    texts += [text[480:] + text[:480] for text in texts]
    with patch(
        "ridetally.llm.edit_groups.within_edits", wraps=within_edits
    ) as within_edits_spy:
        assert edit_groups(texts, 0.8).tolist() == list(range(80))
    assert within_edits_spy.call_count == 0


def test_groups_large_near_duplicate_cluster_with_few_comparisons():
    rng = random.Random(3)
    original = generate_repetitive_text(rng, 300)
    texts = sorted((corrupt_text(rng, original, 6) for _ in range(2000)), key=len)
    with patch(
        "ridetally.llm.edit_groups.share_subsequence", wraps=share_subsequence
    ) as subsequence_spy:
        assert not edit_groups(texts, 0.8).any()
    assert sum(len(call.args[1]) for call in subsequence_spy.call_args_list) < 40 * len(
        texts
    )


def test_prunes_most_pairs_of_long_texts_with_coincidental_substring_matches():
    rng = random.Random(4)
    texts = [generate_repetitive_text(rng, 6000) for _ in range(60)]
    num_candidates = sum(
        len(candidate_indices)
        for _, _, candidate_indices in candidate_pairs(texts, 0.8)
    )
    assert num_candidates < 0.02 * len(list(combinations(texts, 2)))


def test_skips_exact_check_when_only_prefix_or_suffix_matches():
    rng = random.Random(5)
    texts = ["".join(rng.choices(LETTERS, k=400)) for _ in range(120)]
    texts[40:80] = [
        text[:200] + other[200:] for text, other in zip(texts, texts[40:80])
    ]
    texts[80:] = [other[:200] + text[200:] for text, other in zip(texts, texts[80:])]
    with patch(
        "ridetally.llm.edit_groups.within_edits", wraps=within_edits
    ) as within_edits_spy:
        assert edit_groups(texts, 0.8).tolist() == list(range(120))
    assert within_edits_spy.call_count == 0


def test_candidates_include_all_pairs_at_threshold_for_large_clusters_and_periodic_texts():
    rng = random.Random(6)
    original = generate_repetitive_text(rng, 200)
    texts = [corrupt_text(rng, original, 4) for _ in range(600)] + [
        generate_repetitive_text(rng, 3) * repeats for repeats in range(500, 520)
    ]
    pairs = [(text, corrupt_text(rng, text, len(text) // 5)) for text in texts]
    texts = sorted(
        {text for pair in pairs for text in pair}, key=lambda text: (len(text), text)
    )
    candidates = {
        index: candidate_indices
        for index, _, candidate_indices in candidate_pairs(texts, 0.8)
    }
    index_pairs = [sorted(map(texts.index, pair)) for pair in pairs]
    assert all(
        shorter == longer or shorter in candidates[longer]
        for shorter, longer in index_pairs
    )
