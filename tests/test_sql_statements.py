"""Test that each query with an equivalent SQL statement returns exactly the same rows."""

import pytest

from claimtrail.cli import get_named_queries
from claimtrail.queries import sql
from claimtrail.session import run_concurrently
from tests.support.frames import assert_matches_sql

QUERIES = get_named_queries()
QUERY_NAMES_WITH_SQL = sorted(QUERIES.keys() & sql.names())


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_query_matches_sql_statement(spark, sample_dir, odd_dir, empty_dir, name):
    def assert_query_matches(data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, sql.load_statement(name)
        )

    run_concurrently(spark, assert_query_matches, [sample_dir, odd_dir, empty_dir])


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERY_NAMES_WITH_SQL))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()
