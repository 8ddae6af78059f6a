"""Cleaning rules, one changed field at a time, on rows built here."""

from __future__ import annotations

import datetime as dt

from buslane.operators import cleaning, quality
from buslane.sources.raw import with_null_tokens

ROUTES = "route_id bigint, route_name string, start_stop string, end_stop string, distance_km string"
STOPS = "stop_id bigint, stop_name string, latitude string, longitude string"
ROUTE_STOPS = "id bigint, route_id bigint, stop_id bigint, stop_order string"
BUSES = "bus_id bigint, bus_type string, capacity string, route_id bigint"
TRIPS = ("trip_id bigint, route_id bigint, scheduled_time string, actual_time string, "
         "delay_minutes string, logged_at timestamp_ntz")
LOADS = "load_id bigint, trip_id bigint, stop_id bigint, passenger_count string, logged_at timestamp_ntz"
FUEL = "expense_id bigint, route_id bigint, fuel_cost string, date string"
LOGGED = dt.datetime(2026, 1, 2, 3, 4, 5)


def raw(spark, rows, schema):
    return with_null_tokens(spark.createDataFrame(rows, schema))


def test_routes_copies_padding_tokens_and_distances(spark):
    df = raw(spark, [
        (1, "A - B", "A", "B", "10"), (1, "A - B", "A", "B", "10"), (1, "A - B", "A", "B", "10"),
        (2, "\tC - D ", " C", "D ", "0"),
        (3, "E - F", "E", "F", "-5"),
        (4, "G - H", "G", "H", "12.5"),
        (5, "   ", "I", "J", "7"),
        (6, "K - L", "K", "L", "abc"),
        (7, "M - N", "M", "N", ""),
        (8, "NA", "O", "P", "9"),
        (9, "Q - R", "Q", "R", "inf"),
        (10, "S - T", "S", "T", "1,250.00"),
        (11, " U - V ", "U", "V", " 12 "),
        (11, "U - V", "U", "V", "12"),
    ], ROUTES)
    got = sorted(tuple(r) for r in cleaning.clean_routes(df).collect())
    assert got == [
        (1, "A - B", "A", "B", 10.0),
        (2, "C - D", "C", "D", 0.0),
        (3, "E - F", "E", "F", -5.0),
        (4, "G - H", "G", "H", 12.5),
        (5, "", "I", "J", 7.0),
        (11, "U - V", "U", "V", 12.0),
        (11, "U - V", "U", "V", 12.0),
    ]
    profile = quality.table_profile(df, "routes").collect()[0]
    assert profile["duplicate_rows"] == 2


def test_stops_box_is_inclusive_and_null_names_survive(spark):
    df = raw(spark, [
        (1, "a", "8.0", "76.0"), (2, "b", "14.0", "80.5"), (3, None, "10", "78"),
        (4, "d", "7.999", "78"), (5, "e", "", "78"), (6, "f", "10", "80.501"), (7, "g", "x", "78"),
        (8, "h", "1e1", "78"),
    ], STOPS)
    got = sorted(r["stop_id"] for r in cleaning.clean_stops(df).collect())
    assert got == [1, 2, 3, 8]


def test_route_stops_order_must_be_positive_number(spark):
    df = raw(spark, [(1, 1, 1, "1"), (2, 1, 2, "0"), (3, 1, 3, "-1"), (4, 1, 4, "x"), (5, 1, None, "2"),
                     (6, 1, 6, "2.0")], ROUTE_STOPS)
    got = sorted((r["id"], r["stop_order"]) for r in cleaning.clean_route_stops(df).collect())
    assert got == [(1, 1.0), (6, 2.0)]


def test_buses_capacity_range_and_exact_types(spark):
    df = raw(spark, [
        (1, "Express", "10", None), (2, "Deluxe", "100", 1), (3, "Express", "9", 1), (4, "Express", "101", 1),
        (5, "Express", "", 1), (6, "express", "40", 1), (7, "Tram", "40", 1), (8, "", "40", 1),
        (9, " Express ", "40", 1), (10, "AC  Sleeper", "40", 1), (11, "Mini Bus", "45.0", 1),
    ], BUSES)
    got = {r["bus_id"]: (r["bus_type"], r["capacity"]) for r in cleaning.clean_buses(df).collect()}
    assert got == {
        1: ("Express", 10.0), 2: ("Deluxe", 100.0), 6: ("Ordinary", 40.0), 7: ("Ordinary", 40.0),
        8: ("Ordinary", 40.0), 9: ("Express", 40.0), 10: ("Ordinary", 40.0), 11: ("Mini Bus", 45.0),
    }


def test_trips_times_delay_test_and_half_even_rounding(spark):
    s = "2026-01-05 08:00:00"
    df = raw(spark, [
        (1, 1, s, "2026-01-05 08:01:50", "5", LOGGED),      # 110 s -> 2
        (2, 1, s, "2026-01-05 08:02:30", "5", LOGGED),      # 150 s -> 2 (half to even)
        (3, 1, s, "2026-01-05 08:03:30", "5", LOGGED),      # 210 s -> 4 (half to even)
        (4, 1, s, "2026-01-05 07:57:00", "5", LOGGED),      # -3 kept
        (5, 1, s, "2026-01-05 11:20:00", "5", LOGGED),      # 200 kept
        (6, 1, s, "never", "5", LOGGED),
        (7, 1, "2026-02-30 08:00:00", "2026-02-30 08:05:00", "5", LOGGED),
        (8, 1, s, "2026-01-05 08:05:00", "-1", LOGGED),
        (9, 1, s, "2026-01-05 08:05:00", "121", LOGGED),
        (10, 1, s, "2026-01-05 08:05:00", "x", LOGGED),
        (11, 1, s, "2026-01-05 08:05:00", "", LOGGED),
        (12, None, "2026-01-05T08:00:00", "2026-01-05 08:00:30.5", " 7 ", LOGGED),  # 30.5 s -> 1
        (13, 1, s, "2026-01-05 08:00:30", "0", LOGGED),     # 30 s -> 0 (half to even)
    ], TRIPS)
    got = {r["trip_id"]: (r["delay_minutes"], r["actual_time"]) for r in cleaning.clean_trips(df).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: 2, 2: 2, 3: 4, 4: -3, 5: 200, 12: 1, 13: 0}
    assert got[12][1] == dt.datetime(2026, 1, 5, 8, 0, 30)


def test_trip_reject_counts_and_recheck(spark):
    s = "2026-01-05 08:00:00"
    df = raw(spark, [
        (1, 1, s, "2026-01-05 08:05:00", "5", LOGGED),
        (1, 1, s, "2026-01-05 08:05:00", "5", LOGGED),
        (2, 1, s, "TBD", "5", LOGGED),
        (3, 1, s, "2026-01-05 08:07:00", "5", LOGGED),
    ], TRIPS)
    counts = {(r[0], r[1]): r[2] for r in cleaning.reject_counts({
        "stops": raw(spark, [], STOPS), "buses": raw(spark, [], BUSES), "trips": df,
        "passenger_load": raw(spark, [], LOADS), "fuel_expenses": raw(spark, [], FUEL)}).collect()}
    assert counts[("trips", "time_format")] == 1
    assert counts[("stops", "coordinates")] == 0
    audit = [tuple(r) for r in cleaning.delay_disagreements(df).collect()]
    assert audit == [(3, LOGGED, 5.0, 7, 2.0)]


def test_loads_count_range_and_missing_fields(spark):
    df = raw(spark, [
        (1, 1, 1, "1", LOGGED), (2, 1, 1, "100", LOGGED), (3, 1, 1, "0", LOGGED), (4, 1, 1, "101", LOGGED),
        (5, 1, 1, "x", LOGGED), (6, None, 1, "5", LOGGED), (7, 1, 1, "12.5", LOGGED), (8, 1, 1, "1e1", LOGGED),
        (9, 1, 1, " 30", LOGGED),
    ], LOADS)
    got = {r["load_id"]: r["passenger_count"] for r in cleaning.clean_passenger_load(df).collect()}
    assert got == {1: 1.0, 2: 100.0, 7: 12.5, 8: 10.0, 9: 30.0}


def test_fuel_positive_cost_and_real_dates(spark):
    df = raw(spark, [
        (1, 1, "0.01", "2026-01-05"), (2, 1, "0", "2026-01-05"), (3, 1, "-1", "2026-01-05"),
        (4, 1, "NaN", "2026-01-05"), (5, 1, "12d", "2026-01-05"), (6, 1, "10.00", "2026-13-01"),
        (7, 1, "10.00", "2026-02-30"), (8, 1, "10.00", "2026-03-01 10:00:00"), (9, 1, "10.00", "never"),
        (10, 1, "10.00", "2026-03-01 25:00:00"), (11, None, "10.00", "2026-03-01"), (12, 1, " 412.50 ", "2026-03-02"),
        (13, 1, "5.00", "2026-03-03"), (14, 1, "5.00", "2026-03-03"),
    ], FUEL)
    got = {r["expense_id"]: (r["fuel_cost"], r["date"]) for r in cleaning.clean_fuel_expenses(df).collect()}
    assert got == {
        1: (0.01, dt.date(2026, 1, 5)), 8: (10.0, dt.date(2026, 3, 1)), 12: (412.5, dt.date(2026, 3, 2)),
        13: (5.0, dt.date(2026, 3, 3)), 14: (5.0, dt.date(2026, 3, 3)),
    }


def test_null_tokens_are_exact(spark):
    df = raw(spark, [(1, "NA", " NA ", "n/a", "")], ROUTES)
    r = df.collect()[0]
    assert (r["route_name"], r["start_stop"], r["end_stop"], r["distance_km"]) == (None, " NA ", None, None)
