"""Check that corpus queries with a SQL equivalent return exactly the same rows and column types."""

import pytest

from tests.support import assert_matches_sql
from titlebook.llm import queries
from titlebook.sql import sql_for

QUERIES_WITH_SQL = [
    queries.near_duplicate_groups,
    queries.texts_without_boilerplate,
    queries.benchmark_contamination,
    queries.archived_pages,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_standard_dataset(spark, medium, query):
    assert_matches_sql(query(spark, medium.folder), sql_for(query), medium.folder)
