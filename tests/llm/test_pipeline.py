"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.made_up import apply_word_edits, preserves_other_columns, generate_text

CLEAN_DOC_COUNT = 120


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    rng = random.Random(14)
    data_dir = tmp_path_factory.mktemp("planted")
    benchmark_text = generate_text(rng, 30)
    clean_texts = [generate_text(rng, 150) for _ in range(CLEAN_DOC_COUNT)]
    toxic_texts = [
        f"you idiot {generate_text(rng, 60)} worthless moron" for _ in range(30)
    ]  # Synthetic abusive text.
    texts = [
        *clean_texts,
        *toxic_texts,
        clean_texts[0],
        apply_word_edits(rng, clean_texts[1], 1),
        f"{generate_text(rng, 90)} {apply_word_edits(rng, benchmark_text, 2)}",
    ]
    tables = {
        "documents": [
            {"doc_id": n, "text": text, "source": "ab"[n % 3 == 0]}
            for n, text in enumerate(texts)
        ],
        "labels": [
            {"doc_id": n, "toxic": int(n >= CLEAN_DOC_COUNT)}
            for n in range(20, CLEAN_DOC_COUNT + 25)
        ],
        "benchmark": [{"item_id": 0, "text": benchmark_text}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_drops_injected_documents_then_mixes_and_writes_the_rest(
    spark, planted_dir, tmp_path
):
    records = sorted(corpus_pipeline.run(spark, planted_dir, str(tmp_path)).collect())
    copies = Counter(row.doc_id for row in records)
    # Source b has a third of the clean words and two thirds of the weight.
    assert (
        max(copies) < CLEAN_DOC_COUNT
        and [copies[doc_id] for doc_id in range(0, CLEAN_DOC_COUNT, 3)] == [2] * 40
    )
    assert [count for doc_id, count in copies.items() if doc_id % 3] == [1] * 40
    assert [row.start for row in records] == [
        0,
        *(row.start + row.n_tokens for row in records[:-1]),
    ]
    assert list(tmp_path.glob("*.records"))


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_stages_preserve_columns_for_edge_case_and_empty_input(
    spark, request, table, planted_dir, tmp_path
):
    docs_df = input_df = request.getfixturevalue(table)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, planted_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes and preserves_other_columns(
            docs_df.collect()
        )
    assert (
        corpus_pipeline.write_tokens(spark, docs_df, planted_dir).count()
        == docs_df.count()
    )
    assert docs_df.isEmpty() == input_df.isEmpty()
