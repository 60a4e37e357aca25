"""Tests that each query with a SQL definition returns the same results as that SQL."""

from datetime import UTC, date, datetime

import pytest

from shelfsignal.cli import available_queries
from shelfsignal.sql_definitions import get_sql_definition
from tests.comparison import assert_matches_sql

SQL_DEFINED_QUERIES = {
    name: query
    for name, query in available_queries().items()
    if get_sql_definition(query)
}

# Pin queries that default to the current time to the values their SQL definitions assume.
NOW = {"now": datetime(2025, 11, 4, 12, tzinfo=UTC)}
SQL_DEFINITION_PARAMS = {
    "add_periods_since": NOW,
    "check_recency": NOW,
    "check_source_freshness": NOW,
    "check_relationships_where": {"since": datetime(2025, 1, 1, tzinfo=UTC)},
    "daily_load_spine": {"start": date(2023, 1, 1), "end": date(2025, 11, 5)},
    "relative_period_sales": {"now": datetime(2025, 10, 16, 3, tzinfo=UTC)},
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(spark, request, name, tables):
    query = SQL_DEFINED_QUERIES[name]
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir, **SQL_DEFINITION_PARAMS.get(name, {}))
    row_count = assert_matches_sql(result, get_sql_definition(query), data_dir)
    assert row_count > 0 or tables == "sample_dir"
