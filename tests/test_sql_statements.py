"""Each query against its restatement in DuckDB SQL, on the sf0.01 data folder."""

from __future__ import annotations

import pytest

from buslane.plans import queries
from buslane.sql import sql_statements
from tests.compare import diff, duckdb_rows

STATEMENTS = sql_statements()
# This statement counts exactly, its query estimates.
EXACT_TRIPS = STATEMENTS.pop("stop_distinct_trips")


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    cols, expected = duckdb_rows(sf001, STATEMENTS[name])
    assert df.columns == cols, f"columns {df.columns} vs {cols}"
    problem = diff(df.collect(), expected)
    assert not problem, problem


def test_distinct_trips_are_close_to_the_exact_count(spark, sf001):
    got = {r["stop_id"]: r for r in queries.stop_distinct_trips(spark, sf001).collect()}
    _, expected = duckdb_rows(sf001, EXACT_TRIPS)
    assert len(got) == len(expected)
    for stop_id, load_rows, trips in expected:
        assert got[stop_id]["load_rows"] == load_rows
        assert abs(got[stop_id]["distinct_trips"] - trips) <= 0.05 * trips
