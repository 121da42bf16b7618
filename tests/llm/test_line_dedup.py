"""Tests for near-duplicate line removal, checked against all-pairs comparison."""

import random
import re
from itertools import combinations, groupby

import numpy as np

from ridetally.llm.edit_distance import edit_distance
from ridetally.llm.line_dedup import (
    _BLOCK_ROWS,
    _assign_blocks,
    _plan_task_waves,
    extract_normalised_lines,
    remove_repeated_lines,
)
from ridetally.llm.queries import repeated_line_removal
from tests.llm import brute_force
from tests.llm.made_up import (
    LONG,
    PLAIN,
    make_documents,
    apply_word_edits,
    preserves_other_columns,
    generate_text,
)


def normal_form(line: str) -> str:
    return " ".join(brute_force.tokenize_words(re.sub("[0-9]", "0", line)))


def test_keeps_one_line_per_brute_force_duplicate_group(spark):
    rng = random.Random(9)
    base_lines = [generate_text(rng, num_words) for num_words in (4, 12, 30, 30, 60)]
    lines = [
        apply_word_edits(rng, base_line, rng.randrange(3))
        for base_line in base_lines
        for _ in range(40)
    ]
    lines += [
        " ".join(rng.sample(base_lines[2].split(), 30)) for _ in range(5)
    ]  # Same words, but shuffled: not near-duplicates.
    lines += [
        "",
        "---",
        "Page 12 of 80",
        "page 13, of 80!",
        *(generate_text(rng, 9) for _ in range(50)),
    ] * 2
    rng.shuffle(lines)
    lines_by_key = {divmod(i, 7): line for i, line in enumerate(lines)}
    docs_df = make_documents(
        spark,
        ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)],
    )

    normalised = {
        key: normal_form(line)
        for key, line in lines_by_key.items()
        if normal_form(line)
    }
    assert {
        (row.doc_id, row.line_no): row.form
        for row in extract_normalised_lines(docs_df).collect()
    } == normalised
    edges = [
        (a, b)
        for a, b in combinations(normalised, 2)
        if 5 * edit_distance(normalised[a], normalised[b])
        <= max(len(normalised[a]), len(normalised[b]))
    ]
    retained_keys = set(brute_force.components(lines_by_key, edges).values())
    assert len(retained_keys) < len(set(normalised.values())) - 30
    for row in remove_repeated_lines(docs_df, block_rows=4).collect():
        doc_keys = [key for key in lines_by_key if key[0] == row.doc_id]
        assert row.text == "\n".join(
            lines_by_key[key] for key in doc_keys if key in retained_keys
        )
        assert (row.n_lines, row.removed_lines) == (
            len(doc_keys),
            [key[1] for key in doc_keys if key not in retained_keys],
        )


def test_removes_all_duplicates_with_one_word_in_forty_edited(spark):
    rng = random.Random(10)
    lines = [generate_text(rng, 40) for _ in range(300)]
    rows = remove_repeated_lines(
        make_documents(
            spark, [f"{line}\n{apply_word_edits(rng, line, 1)}" for line in lines]
        )
    ).collect()
    assert [row.removed_lines for row in rows] == [[1]] * len(lines)


def test_removes_line_at_threshold_and_keeps_line_one_edit_beyond(spark):
    # Synthetic lines with every fifth character corrupted.
    rng, texts = random.Random(11), []
    for length in (10, 25, 60, 200, 1000, 5000):
        for extra_edits in (0, 1):
            line = "".join(rng.choices("abcdefghijklmnop", k=length))
            corrupted_line = "".join(
                "z" if i % 5 == 2 or i < extra_edits else letter
                for i, letter in enumerate(line)
            )
            texts.append(f"{line}\n{corrupted_line}")
    rows = (
        remove_repeated_lines(make_documents(spark, texts), block_rows=4)
        .sort("doc_id")
        .collect()
    )
    assert [row.removed_lines for row in rows] == [[1], []] * 6


def test_very_long_lines_are_spread_across_tiles_covering_all_pairs(spark):
    lines_df = spark.range(200).selectExpr(
        "struct(id AS doc_id, 0 AS line_no) AS first",
        "repeat('a', 20000 + id) AS form",
        "xxhash64(id) AS digest",
    )
    blocks_df, lookbacks = _assign_blocks(
        lines_df.selectExpr("*", "bigint(length(form)) AS length"), 0.8, _BLOCK_ROWS
    )
    block_sizes = [size for _, size in blocks_df.groupBy("block").count().collect()]
    assert sum(block_sizes) == 200 and max(block_sizes) <= 50
    assert lookbacks.tolist() == list(range(len(block_sizes)))


def test_waves_cover_each_tile_once_with_bounded_shuffle_size():
    lookbacks = np.minimum(np.arange(200), 13)
    tiles = []
    for wave in _plan_task_waves(lookbacks):
        assert len(wave) < 1.1 * len(lookbacks)
        for _, task_rows in groupby(wave.to_pylist(), lambda row: row["task"]):
            indexed_row, *probe_rows = task_rows
            assert indexed_row["indexed"] and not any(
                row["indexed"] for row in probe_rows
            )
            tiles += [
                (row["block"], indexed_row["block"])
                for row in (indexed_row, *probe_rows)
                if row["sought"]
            ]
    assert sorted(tiles) == [
        (block, indexed_block)
        for block in range(200)
        for indexed_block in range(block - lookbacks[block], block + 1)
    ]


def test_deduplicated_sample_has_no_duplicate_lines(spark, sample_dir, sample_texts):
    rows = repeated_line_removal(spark, sample_dir).collect()
    output_lines = [
        line for row in rows for line in map(normal_form, row.text.split("\n")) if line
    ]
    input_lines = {
        line
        for text in sample_texts.values()
        for line in map(normal_form, text.split("\n"))
        if line
    }
    assert len(rows) == len(sample_texts) and 0.9 * len(input_lines) < len(
        set(output_lines)
    ) == len(output_lines) < len(input_lines)


def test_handles_edge_case_rows(odd_docs):
    rows = remove_repeated_lines(odd_docs).collect()
    assert len(rows) == 7 and preserves_other_columns(rows)
    assert {
        row.doc_id: (row.text, row.n_lines, row.removed_lines)
        for row in rows
        if row.doc_id > 0
    } == {
        1: (None, 0, []),
        2: ("", 1, []),
        3: (" \t\n", 2, []),
        4: (PLAIN, 1, []),
        5: ("two", 1, []),
        2**63 - 1: (LONG, 2, [1]),
    }


def test_handles_empty_input(no_docs):
    assert remove_repeated_lines(no_docs).isEmpty()
