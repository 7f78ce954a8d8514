"""Test the corpus jobs that have an equivalent SQL query against DuckDB."""

import pytest

from stopwise.llm import queries
from stopwise.statements import statement
from tests.llm.corpus import query_duckdb
from tests.support import assert_same_rows

JOBS_WITH_SQL = [
    "benchmark_overlap",
    "url_verdicts",
    "archived_pages",
    "closest_embeddings",
    "benchmark_resemblance",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(name, spark, data_dir):
    expected = query_duckdb(data_dir, statement(name))
    assert expected
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)
