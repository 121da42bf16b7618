"""Check that each query with a SQL definition returns the same results as that SQL."""

import pytest

from ridetally.plans.catalog import all_queries
from ridetally.plans.definitions import load_sql_definitions
from tests.support.compare import assert_matches_sql
from tests.support.parallel import started_cases

QUERIES = all_queries()
STATEMENTS = load_sql_definitions()


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, sample_dir, empty_dir):
    data_dirs = {"awkward": awkward_dir, "sample": sample_dir, "empty": empty_dir}

    def compare(data: str, name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[data]), STATEMENTS[name], data_dirs[data]
        )

    with started_cases(request, compare) as cases:
        yield cases


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["awkward", "sample", "empty"])
def test_query_matches_sql_definition(request, comparisons, data, name):
    comparisons[request.node.name].result()
