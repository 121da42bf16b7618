import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import make_edge_case_documents


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "odd")
    make_edge_case_documents(spark).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, odd_docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "empty")
    odd_docs.limit(0).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda table_name: pq.read_table(
        f"{sample_dir}/{table_name}.parquet"
    ).to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_rows) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample_rows("documents")}


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
