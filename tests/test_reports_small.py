"""The reports on a four-route network worked out by hand, row order included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from buslane.operators import charts, reports
from buslane.operators import operations

T = dt.datetime


@pytest.fixture(scope="module")
def net(spark):
    routes = spark.createDataFrame(
        [(1, "A-B", "A", "B", 100), (2, "A-C", "A", "C", 45), (3, "D-E", "D", "E", 130), (4, "D-F", "D", "F", 60)],
        "route_id bigint, route_name string, start_stop string, end_stop string, distance_km int",
    )
    buses = spark.createDataFrame(
        [(1, "Express", 40, 1), (2, "Deluxe", 40, 1), (3, "Ordinary", 50, 1), (4, "Mini Bus", 80, 2)],
        "bus_id bigint, bus_type string, capacity int, route_id bigint",
    )
    trips = spark.createDataFrame(
        [
            (1, 1, T(2026, 1, 5, 8, 0), T(2026, 1, 5, 8, 4), 4, T(2026, 1, 5, 9)),
            (2, 1, T(2026, 1, 5, 18, 0), T(2026, 1, 5, 18, 10), 10, T(2026, 1, 5, 19)),
            (3, 1, T(2026, 1, 5, 23, 0), T(2026, 1, 5, 23, 40), 40, T(2026, 1, 6, 0)),
            (4, 2, T(2026, 1, 10, 8, 30), T(2026, 1, 10, 8, 40), 10, T(2026, 1, 10, 9)),
            (5, 3, T(2026, 1, 11, 12, 0), T(2026, 1, 11, 12, 21), 21, T(2026, 1, 11, 13)),
        ],
        "trip_id bigint, route_id bigint, scheduled_time timestamp_ntz, actual_time timestamp_ntz, "
        "delay_minutes int, logged_at timestamp_ntz",
    )
    loads = spark.createDataFrame(
        [(1, 1, 1, 30), (2, 1, 2, 40), (3, 2, 1, 20), (4, 4, 1, 23), (5, 5, 2, 50)],
        "load_id bigint, trip_id bigint, stop_id bigint, passenger_count int",
    )
    fuel = spark.createDataFrame(
        [(1, 1, Decimal("100.00"), dt.date(2026, 1, 5)), (2, 1, Decimal("200.50"), dt.date(2026, 1, 5)),
         (3, 2, Decimal("400.00"), dt.date(2026, 1, 10))],
        "expense_id bigint, route_id bigint, fuel_cost decimal(10,2), date date",
    )
    return {"routes": routes, "buses": buses, "trips": trips, "loads": loads, "fuel": fuel}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_delayed_routes_drops_routes_without_trips(net):
    got = rows(reports.delayed_routes(net["trips"], net["routes"]))
    assert got == [("D-E", 21.0, 21, 1), ("A-B", 18.0, 40, 3), ("A-C", 10.0, 10, 1)]


def test_underutilized_rounds_exact_ties_up_and_merges_equal_capacities(net):
    got = rows(reports.underutilized_routes(net["loads"], net["trips"], net["routes"], net["buses"]))
    # 23 / 80 * 100 = 28.75 exactly, which rounds to 28.8.
    assert got == [("A-C", 23.0, 80, 28.8), ("A-B", 30.0, 50, 60.0), ("A-B", 30.0, 40, 75.0)]


def test_peak_hours_count_load_rows(net):
    got = rows(reports.peak_hours(net["trips"], net["loads"]))
    assert got == [(12, 50.0, 1), (8, 31.0, 3), (18, 20.0, 1)]


def test_route_profit_pairs_bills_with_head_counts(net):
    got = rows(reports.route_profit(net["fuel"], net["routes"], net["trips"], net["loads"]))
    assert got == [
        ("A-B", Decimal("901.50"), 180, 2700, Decimal("1798.50")),
        ("A-C", Decimal("400.00"), 23, 345, Decimal("-55.00")),
    ]


def test_route_profit_corrected_counts_each_row_once(net):
    got = rows(reports.route_profit_corrected(net["fuel"], net["routes"], net["trips"], net["loads"]))
    assert got == [
        ("A-B", Decimal("300.50"), 90, 1350, Decimal("1049.50")),
        ("A-C", Decimal("400.00"), 23, 345, Decimal("-55.00")),
    ]


def test_route_performance_weights_trips_by_load_rows(net):
    got = rows(reports.route_performance(net["trips"], net["routes"], net["loads"]))
    assert got == [
        ("A-C", 10.0, 23.0, 45, "Average"),
        ("A-B", 6.0, 30.0, 100, "Good"),
        ("D-E", 21.0, 50.0, 130, "Poor"),
    ]


def test_hub_coverage_ties_by_hub(net):
    assert rows(reports.hub_coverage(net["routes"])) == [("A", 2, 72.5, 145), ("D", 2, 95.0, 190)]


def test_hourly_load_leaves_missing_hours_out(net):
    assert rows(charts.hourly_load(net["trips"], net["loads"])) == [(8, 31.0), (12, 50.0), (18, 20.0)]


def test_status_distribution_shares_need_not_add_to_100(net):
    status = charts.route_status(net["trips"], net["routes"], net["loads"])
    got = rows(charts.status_distribution(status))
    assert got == [("Average", 1, 33.3), ("Good", 1, 33.3), ("Poor", 1, 33.3)]


def test_occupancy_flags_average_repeated_names(net):
    ranking = charts.occupancy_ranking(net["loads"], net["trips"], net["routes"], net["buses"])
    got = sorted(rows(charts.occupancy_flags(ranking)))
    assert got == [("A-B", 67.5, False), ("A-C", 28.8, True)]


def test_shared_name_merges_in_delay_report_but_not_in_performance(spark, net):
    renamed = net["routes"].replace("A-C", "A-B", subset=["route_name"])
    delay = rows(reports.delayed_routes(net["trips"], renamed))
    assert ("A-B", 16.0, 40, 4) in delay
    perf = rows(reports.route_performance(net["trips"], renamed, net["loads"]))
    assert len([r for r in perf if r[0] == "A-B"]) == 2


def test_grade_thresholds_are_strict(spark):
    # Means exactly on the thresholds: delay 10 is not Good, 20 is not Poor.
    routes = spark.createDataFrame([(1, "X", "X", "Y", 10), (2, "Z", "Z", "Y", 10)],
                                   "route_id bigint, route_name string, start_stop string, end_stop string, distance_km int")
    trips = spark.createDataFrame(
        [(1, 1, T(2026, 1, 1, 9), T(2026, 1, 1, 9, 10), 10, T(2026, 1, 1, 10)),
         (2, 2, T(2026, 1, 1, 9), T(2026, 1, 1, 9, 20), 20, T(2026, 1, 1, 10))],
        "trip_id bigint, route_id bigint, scheduled_time timestamp_ntz, actual_time timestamp_ntz, "
        "delay_minutes int, logged_at timestamp_ntz",
    )
    loads = spark.createDataFrame([(1, 1, 1, 26), (2, 2, 1, 20)],
                                  "load_id bigint, trip_id bigint, stop_id bigint, passenger_count int")
    got = {r[0]: r[-1] for r in rows(reports.route_performance(trips, routes, loads))}
    assert got == {"X": "Average", "Z": "Average"}


def test_empty_tables_give_empty_reports(spark, net):
    empty_trips = net["trips"].limit(0)
    assert rows(reports.delayed_routes(empty_trips, net["routes"])) == []
    assert rows(reports.peak_hours(empty_trips, net["loads"])) == []


def test_eager_aggregation_equals_pairwise_join(spark, net):
    """The per-route summaries give the same occupancy as joining every load to every bus."""
    from pyspark.sql import functions as F

    pairs = (
        net["loads"].join(net["trips"], "trip_id").join(net["routes"], "route_id")
        .join(net["buses"].select("route_id", "capacity"), "route_id")
        .groupBy("route_name", "capacity")
        .agg(F.sum("passenger_count").alias("s"), F.count(F.lit(1)).alias("n"))
        .select("route_name", "capacity", (F.col("s") / F.col("n")).alias("mean"))
    )
    eager = reports.occupancy_by_capacity(net["loads"], net["trips"], net["routes"], net["buses"])
    want = {(r[0], r[1]): round(r[2], 1) for r in pairs.collect()}
    got = {(r[0], r[2]): r[1] for r in eager.collect()}
    assert got == want


def test_fleet_by_route_lists_routes_without_buses(net):
    got = {r[0]: tuple(r)[2:] for r in operations.fleet_by_route(net["buses"], net["routes"]).collect()}
    assert got[1] == (3, 130, 40, 50, ["Deluxe", "Express", "Ordinary"])
    assert got[3] == (0, 0, None, None, [])
