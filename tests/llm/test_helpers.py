"""Tests for word hashing, edit distances, checksums, salted joins and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridetally.llm.checksums import Crc32c
from ridetally.llm.components import connected_components
from ridetally.llm.edit_distance import find_best_match, edit_distance, within_edits
from ridetally.llm.hot_keys import store_summary
from ridetally.llm.stages import StagedWorkspace
from ridetally.llm.words import SpanHashes, normalised_words, split_words
from tests.llm import brute_force
from tests.llm.made_up import apply_word_edits, generate_text, table
from tests.support.settings import session_settings

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(
    st.lists(st.none() | st.text("ab \t\n\r\x0b\x00\xa0é🚲", max_size=40), max_size=6)
)
def test_words_split_on_ascii_whitespace_and_hashes_match_only_for_equal_words(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = list(map(brute_force.words, texts))
    assert [words.joined(i) for i in range(len(texts))] == list(map(" ".join, expected))
    all_words = sum(expected, [])
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_normalisation_ignores_case_and_unicode_punctuation_and_symbols():
    words = normalised_words(pa.array(["“Ça-VA”\xa0bien…, №5", "数据ok"]))
    assert [words.joined(0), words.joined(1)] == ["ça va bien 5", "数 据 ok"]


def test_span_hashes_are_position_independent():
    span_hashes = SpanHashes(split_words(pa.array(["a b c", "b a b c a"])))
    bigram_hashes = span_hashes.of_all(2)
    assert (
        bigram_hashes[0] == bigram_hashes[4] != bigram_hashes[3]
        and bigram_hashes.tolist() == span_hashes.of(np.arange(7), 2).tolist()
    )


@no_deadline
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=80))
def test_bit_parallel_distances_match_dynamic_programming(pattern, text):
    distances = brute_force.edit_distances(pattern, text, skip_cost=0)
    assert find_best_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )
    assert (
        edit_distance(pattern, text)
        == edit_distance(text, pattern)
        == brute_force.edit_distances(pattern, text, 1)[-1]
    )


def test_near_duplicate_fast_path_is_exact():
    rng = random.Random(1)
    for num_edits in range(30):
        left = generate_text(rng, 60)
        right = apply_word_edits(rng, left, num_edits)
        distance = edit_distance(left, right)
        assert within_edits(left, right, distance) and not within_edits(
            left, right, distance - 1
        )


def test_very_long_lines_are_compared_without_truncation():
    rng = random.Random(1)
    long_text = generate_text(rng, 200_000)
    unrelated_text = generate_text(rng, 8_000)
    assert within_edits(
        long_text, apply_word_edits(rng, long_text, 50), len(long_text) // 1_000
    )
    assert not within_edits(
        long_text[: len(unrelated_text)], unrelated_text, len(unrelated_text) // 5
    )


def test_crc32c_matches_bitwise_reference():
    messages = [
        b"123456789",
        *(
            random.Random(size).randbytes(size)
            for size in (0, 1, 59, 60, 61, 124, 9000)
        ),
    ]
    assert Crc32c().of(messages).tolist() == [
        0xE3069283,
        *map(brute_force.crc32c, messages[1:]),
    ]


def test_salted_join_spreads_hot_key_across_partitions_without_aqe(spark):
    skewed_df = spark.range(30_000).select(
        "id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    sql_conf = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "16",
    }
    with session_settings(
        spark, {f"spark.sql.{name}": value for name, value in sql_conf.items()}
    ), StagedWorkspace() as workspace:
        summary = store_summary(
            workspace, skewed_df.groupBy("key").agg(F.count("*").alias("rows")), "key"
        )
        joined_rows = (
            summary.join(skewed_df).select("rows", F.spark_partition_id()).collect()
        )
    assert Counter(row_count for row_count, _ in joined_rows) == {
        1: 20_000,
        10_000: 10_000,
    }
    assert (
        max(Counter(partition_id for _, partition_id in joined_rows).values()) < 5_000
    )


def test_connected_components_match_brute_force_on_chain_star_and_random_graph(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(40)] + [
        (2_000, leaf) for leaf in range(1_000, 3_000)
    ]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(200)]
    connected_nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    with StagedWorkspace() as workspace:
        actual = dict(
            connected_components(
                workspace, table(spark, edges, "a long, b long")
            ).collect()
        )
    assert actual == brute_force.components(
        connected_nodes, [edge for edge in edges if edge[0] in connected_nodes]
    )
