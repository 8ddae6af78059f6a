"""Fleet, delay spells and forecasts on small made-up networks worked out by hand."""

from __future__ import annotations

import datetime as dt

from buslane.operators import demand, fleet, operations
from tests.test_reports_small import net, rows

D = dt.date
T = dt.datetime


def test_a_trip_counts_for_its_last_bus(spark, net):
    first, later = T(2026, 1, 5, 6), T(2026, 1, 5, 7)
    duties = spark.createDataFrame(
        [(1, 1, 1, first), (1, 1, 1, first), (2, 1, 4, later), (3, 2, 1, first), (3, 2, 2, first), (4, 4, 99, later),
         (5, 5, None, later), (6, 3, 3, first), (7, 77, 1, first), (8, None, 1, first)],
        "duty_id bigint, trip_id bigint, bus_id bigint, logged_at timestamp_ntz",
    )
    got = sorted(rows(fleet.vehicle_occupancy(net["loads"], net["trips"], net["buses"], duties)))
    assert got == [
        (1, "Express", 40, 0, 0, None, None),
        (2, "Deluxe", 40, 1, 1, 20.0, 50.0),
        (3, "Ordinary", 50, 1, 0, None, None),
        (4, "Mini Bus", 80, 1, 2, 35.0, 43.8),
    ]


def test_fleet_follows_the_passengers(net):
    # Four buses, 163 passengers: exact shares 2.21, 0.56, 1.23 and 0.
    got = sorted(rows(fleet.fleet_rebalance(net["routes"], net["buses"], net["trips"], net["loads"])))
    assert got == [(1, "A-B", 90, 3, 2, -1), (2, "A-C", 23, 1, 1, 0), (3, "D-E", 50, 0, 1, 1), (4, "D-F", 0, 0, 0, 0)]


def test_fleet_stays_without_passengers(net):
    got = rows(fleet.fleet_rebalance(net["routes"], net["buses"], net["trips"], net["loads"].limit(0)))
    assert sorted((r[0], r[3], r[4], r[5]) for r in got) == [(1, 3, 3, 0), (2, 1, 1, 0), (3, 0, 0, 0), (4, 0, 0, 0)]


def test_stop_load_per_band_keeps_equal_names_apart(spark, net):
    stops = spark.createDataFrame([(1, "Market"), (2, "Market"), (3, "Quay")], "stop_id bigint, stop_name string")
    got = sorted(rows(demand.stop_dwell_load(net["loads"], net["trips"], stops)))
    assert got == [(1, "Market", "peak", 3, 73 / 3), (2, "Market", "midday", 1, 50.0), (2, "Market", "peak", 1, 40.0)]


def test_delay_spells_span_dates_without_trips(spark):
    delays = [(1, 1, 30), (1, 1, 20), (1, 4, 21), (1, 5, 20), (1, 6, 60), (2, 5, 5)]
    trips = spark.createDataFrame([(r, T(2026, 3, d, 9), m) for r, d, m in delays],
                                  "route_id bigint, scheduled_time timestamp_ntz, delay_minutes int")
    got = sorted(rows(demand.delay_spells(trips).select("route_id", "first_day", "last_day", "service_days", "trips", "avg_delay")))
    assert got == [(1, D(2026, 3, 1), D(2026, 3, 4), 2, 3, 71 / 3), (1, D(2026, 3, 6), D(2026, 3, 6), 1, 1, 60.0)]


def test_forecast_repeats_a_steady_week_and_ignores_later_days(spark):
    start, cutoff = D(2026, 1, 5), D(2026, 3, 1)
    days = [(r, start + dt.timedelta(days=i), r * 10 * (i % 7)) for r in (1, 2) for i in range(84)]
    schema = "route_id bigint, service_date date, passengers bigint"
    got = rows(demand.passenger_forecast(spark.createDataFrame(days, schema)))
    assert len(got) == 56 and all(abs(f - p) < 1e-9 for _, _, f, p in got)
    changed = [(r, d, p if d <= cutoff else 999) for r, d, p in days] + [(3, D(2026, 3, 9), 5)]
    again = rows(demand.passenger_forecast(spark.createDataFrame(changed, schema), cutoff))
    assert {r[:3] for r in again} == {r[:3] for r in got}


def test_forecast_of_no_trips_is_empty(spark):
    days = spark.createDataFrame([], "route_id bigint, service_date date, passengers bigint")
    assert rows(demand.passenger_forecast(days)) == []


def test_passenger_figures(spark, net):
    loads, trips, routes = net["loads"], net["trips"], net["routes"]
    assert sorted(rows(operations.passenger_km(loads, trips, routes))) == [("A-B", 3, 9000), ("A-C", 1, 1035), ("D-E", 1, 6500)]
    assert sorted(rows(operations.weekend_effect(loads, trips, routes))) == [
        ("A-B", 30.0, None, None), ("A-C", None, 23.0, None), ("D-E", None, 50.0, None)]
    # The mean at peak is 28.25 exactly, which rounds up.
    assert sorted(rows(operations.time_band_load(loads, trips))) == [("midday", 1, 50.0), ("peak", 4, 28.3)]
    small = spark.createDataFrame([(9, "Mini Bus", 30, 1)], "bus_id bigint, bus_type string, capacity int, route_id bigint")
    assert rows(operations.capacity_shortfall(loads, trips, small)) == [(2, 1, 1, 40, 30)]


def test_load_by_position_leaves_out_stops_off_the_route(spark, net):
    positions = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (3, 2, 1)], "route_id bigint, stop_id bigint, stop_order int")
    got = sorted(rows(operations.stop_position_load(net["loads"], net["trips"], positions)))
    assert got == [(1, 3, 100 / 3), (2, 1, 40.0)]


def test_delay_and_fleet_figures(net):
    assert sorted(rows(operations.distance_band_delay(net["trips"], net["routes"]))) == [
        ("long", "midday", 1, 21.0), ("medium", "off_peak", 1, 40.0), ("medium", "peak", 2, 7.0), ("short", "peak", 1, 10.0)]
    assert sorted(rows(operations.bus_type_mix(net["buses"]))) == [
        ("Deluxe", 1, 25.0), ("Express", 1, 25.0), ("Mini Bus", 1, 25.0), ("Ordinary", 1, 25.0)]


def test_one_late_trip_among_punctual_ones_stands_out(spark):
    trips = spark.createDataFrame([(i, 1, 100 if i == 0 else 0) for i in range(21)],
                                  "trip_id bigint, route_id bigint, delay_minutes int")
    (trip_id, _, delay, mean, z), = rows(operations.delay_outlier_trips(trips))
    assert (trip_id, delay) == (0, 100) and abs(mean - 100 / 21) < 1e-9 and abs(z - 20**0.5) < 1e-9
