"""Check that each query with a SQL equivalent returns exactly the same rows and types."""

import pytest

from tests.support import assert_matches_sql
from titlebook.catalog import all_queries
from titlebook.sql import sql_for

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if sql_for(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_data(spark, small, query):
    assert_matches_sql(query(spark, small.folder), sql_for(query), small.folder)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcast(
    spark, awkward, no_broadcast, query
):
    assert_matches_sql(query(spark, awkward.folder), sql_for(query), awkward.folder)
