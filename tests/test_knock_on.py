"""Delay carried from trip to trip and revised month figures, on small cases worked by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from buslane.operators.knock_on import _carried, knock_on_delay, month_close_revisions

TRIPS = "trip_id bigint, route_id bigint, scheduled_time timestamp_ntz, actual_time timestamp_ntz, delay_minutes int, logged_at timestamp_ntz"


def _at(day, hour, minute=0, second=0, month=5):
    return dt.datetime(2026, month, day, hour, minute, second)


def test_delay_is_followed_back_to_where_it_began(spark):
    # Made-up runs of two buses; bus 1 is late into the next day.
    runs = [
        (10, 1, _at(1, 20), _at(1, 20, 5), 5),              # nothing before it
        (11, 1, _at(1, 23, 50), _at(2, 0, 20, 30), 30),     # late by itself
        (12, 1, _at(2, 0, 10), _at(2, 0, 18), 8),           # 10.5 minutes of overlap, but only 8 late
        (13, 1, _at(2, 0, 17), _at(2, 0, 40), 23),          # 1 minute taken over
        (14, 1, _at(5, 8), _at(5, 8), 0),                   # days later
        (20, 2, _at(1, 9), _at(1, 9, 4), 4),
    ]
    trips = spark.createDataFrame([(i, 7, s, a, d, a) for i, _, s, a, d in runs], TRIPS)
    buses = spark.createDataFrame([(1,), (2,)], "bus_id bigint")
    duties = spark.createDataFrame([(i, i, b, s) for i, b, s, _, _ in runs] * 2, "duty_id bigint, trip_id bigint, bus_id bigint, logged_at timestamp_ntz")
    assert sorted(map(tuple, knock_on_delay(trips, buses, duties).collect())) == [
        (10, 1, None, 5, 0.0, 10), (11, 1, 10, 30, 0.0, 11), (12, 1, 11, 8, 8.0, 11), (13, 1, 12, 23, 1.0, 11),
        (14, 1, 13, 0, 0.0, 14), (20, 2, None, 4, 0.0, 20)]


def test_one_row_per_bus_and_year_is_carried_over(spark):
    # Made-up runs of one bus, late from the last evening of a year into the next, after a year without any.
    at = dt.datetime
    runs = [(1, at(2023, 3, 1, 8), at(2023, 3, 1, 8)), (2, at(2025, 12, 30, 8), at(2025, 12, 30, 8)),
            (3, at(2025, 12, 31, 23, 50), at(2026, 1, 1, 0, 20)), (4, at(2026, 1, 1, 0, 10), at(2026, 1, 1, 0, 30)),
            (5, at(2026, 1, 1, 0, 25), at(2026, 1, 1, 0, 40))]
    trips = spark.createDataFrame([(i, 7, s, a, int((a - s).total_seconds() // 60), a) for i, s, a in runs], TRIPS)
    duties = spark.createDataFrame([(i, i, 1, s) for i, s, _ in runs], "duty_id bigint, trip_id bigint, bus_id bigint, logged_at timestamp_ntz")
    found = knock_on_delay(trips, spark.createDataFrame([(1,)], "bus_id bigint"), duties)
    assert sorted((r.trip_id, r.previous_trip_id, r.inherited_minutes, r.source_trip_id) for r in found.collect()) == [
        (1, None, 0.0, 1), (2, 1, 0.0, 2), (3, 2, 0.0, 3), (4, 3, 10.0, 3), (5, 4, 5.0, 3)]
    driven = trips.select(F.lit(1).alias("bus_id"), F.year("scheduled_time").alias("year"), "trip_id")
    assert sorted(map(tuple, _carried(driven, F.col("trip_id"), "before").collect())) == [(1, 2023, None), (1, 2025, 1), (1, 2026, 3)]


def test_reports_after_the_close_revise_a_month(spark):
    # Trip 1 is corrected in the next month, trip 2 is moved to June and another route, trip 3 comes late.
    trips = spark.createDataFrame([
        (1, 7, _at(30, 9), _at(30, 9, 10), 10, _at(30, 10)),
        (1, 7, _at(30, 9), _at(30, 9, 40), 40, _at(2, 0, month=6)),
        (2, 7, _at(31, 9), _at(31, 9, 20), 20, _at(31, 23, 59, 59)),
        (2, 8, _at(1, 9, month=6), _at(1, 9, 6, month=6), 6, _at(1, 0, month=6)),
        (3, 7, _at(31, 12), _at(31, 12), 0, _at(9, 0, month=6)),
    ], TRIPS)
    assert sorted(map(tuple, month_close_revisions(trips).collect())) == [
        (7, dt.date(2026, 5, 1), 2, 15.0, 2, 20.0), (8, dt.date(2026, 6, 1), 1, 6.0, 1, 6.0)]
