"""Test that corpus queries expressible in SQL return the same rows as their SQL definitions."""

import pytest

from tests.support import assert_same_rows, run_sql
from wardgrid.definitions import load_sql_definition
from wardgrid.llm import queries

QUERIES_WITH_SQL = [
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_words,
    queries.repeated_bytes,
    queries.nearest_vectors,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(spark, data_dir, query):
    sf_dir = data_dir / "sf0.01"
    assert_same_rows(
        query(spark, sf_dir), run_sql(sf_dir, load_sql_definition(query.__name__))
    )
