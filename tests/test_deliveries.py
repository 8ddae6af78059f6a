"""Deliveries: CSV folders through the whole refresh, and later rows appended to typed tables."""

from __future__ import annotations

import tempfile

import pytest

from buslane.plans import jobs, queries
from buslane.plans.inputs import published_tables
from buslane.sources.versioned import TableSet
from buslane.tables import TABLES, table_path
from tests.compare import normalize


def _deliver(df, path, mode="errorifexists"):
    jobs.csv_ready(df).select(*reversed(df.columns)).repartition(2).write.mode(mode).options(**jobs.CSV_OPTIONS).csv(path)


def test_csv_deliveries_publish_the_same_tables(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in TABLES:
        _deliver(spark.read.parquet(table_path(sf0001, t)), table_path(folder, t, "csv"))
    counts = normalize(queries.end_to_end_refresh(spark, folder).collect())
    assert counts == normalize(queries.end_to_end_refresh(spark, sf0001).collect())
    from_csv, direct = published_tables(spark, folder), published_tables(spark, sf0001)
    for t in TABLES:
        assert from_csv[t].schema == direct[t].schema
        assert normalize(from_csv[t].collect()) == normalize(direct[t].collect()), t
    _deliver(spark.read.parquet(table_path(sf0001, "routes")).where("route_id <= 10"), table_path(folder, "routes", "csv"), "overwrite")
    assert {r[0] for r in published_tables(spark, folder)["routes"].select("route_id").collect()} <= set(range(11))


@pytest.fixture
def table(spark):
    ts = TableSet(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/set")
    jobs.append_rows(ts, "buses", _buses(spark, [(1, "Express", 40, 7)]))
    return ts


def _buses(spark, rows, schema="bus_id bigint, bus_type string, capacity int, route_id bigint"):
    return spark.createDataFrame(rows, schema)


def _held(ts):
    return sorted(map(tuple, jobs.read_appended(ts, "buses").collect()))


def test_columns_are_matched_by_name(spark, table):
    delivery = _buses(spark, [(9, 50, "x", "Deluxe", 2)], "route_id bigint, capacity int, depot string, bus_type string, bus_id bigint")
    counts = jobs.append_deliveries(table, {"buses": delivery}).collect()
    assert [tuple(r) for r in counts] == [("buses", 1, 1, 2)]
    assert _held(table) == [(1, "Express", 40, 7), (2, "Deluxe", 50, 9)]


@pytest.mark.parametrize("rows", [
    [(1, "Deluxe", 50, 9), (2, "Deluxe", 50, 9)],
    [(3, "Deluxe", 50, 9), (3, "Deluxe", 50, 9)],
    [(4, "Deluxe", 50, 9), (5, None, 50, 9)],
])
def test_a_faulty_delivery_changes_nothing(spark, table, rows):
    with pytest.raises(ValueError):
        jobs.append_rows(table, "buses", _buses(spark, rows))
    assert _held(table) == [(1, "Express", 40, 7)]


def test_a_missing_column_is_refused(spark, table):
    with pytest.raises(ValueError, match="capacity"):
        jobs.append_rows(table, "buses", _buses(spark, [(2, "Mini Bus", 3)], "bus_id bigint, bus_type string, route_id bigint"))
    assert _held(table) == [(1, "Express", 40, 7)]
