"""Laws the queries promise: collation-insensitive groups, stable reruns, order-free merges."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from buslane.operators import cleaning, operations, reports
from buslane.plans import jobs, queries
from buslane.sources.raw import read_raw
from buslane.sources.versioned import TableSet
from buslane.tables import TABLES

T = dt.datetime
ROUTES = "route_id bigint, route_name string, start_stop string, end_stop string, distance_km int"
TRIPS = ("trip_id bigint, route_id bigint, scheduled_time timestamp_ntz, actual_time timestamp_ntz, "
         "delay_minutes int, logged_at timestamp_ntz")


def test_case_and_accents_do_not_split_groups(spark):
    routes = spark.createDataFrame(
        [(1, "Tapuur - Vepur", "Tapuur", "Vepur", 10), (2, "TAPUUR - VEPUR", "TAPUUR", "Vepur", 20),
         (3, "Tāpūur - Vepur", "Tāpūur", "Vepur", 30), (4, "Dipur - Vepur", "Dipur", "Vepur", 40)], ROUTES)
    trips = spark.createDataFrame(
        [(i, 1 + i % 4, T(2026, 1, 1, 8), T(2026, 1, 1, 8, i), i, T(2026, 1, 1, 9)) for i in range(1, 13)], TRIPS)
    got = {r[0]: tuple(r)[1:] for r in reports.delayed_routes_ci(trips, routes).collect()}
    assert set(got) == {"TAPUUR - VEPUR", "Dipur - Vepur"}
    # Trips on routes 1, 2, 3 (i % 4 in 0, 1, 2): delays 1,2,4,5,6,8,9,10,12 minus route-4 trips.
    delays = [i for i in range(1, 13) if (1 + i % 4) in (1, 2, 3)]
    assert got["TAPUUR - VEPUR"][1:] == (max(delays), len(delays))
    upper = routes.withColumn("route_name", F.upper("route_name")).withColumn("start_stop", F.upper("start_stop"))
    again = {r[0].upper(): tuple(r)[1:] for r in reports.delayed_routes_ci(trips, upper).collect()}
    assert again == {k.upper(): v for k, v in got.items()}
    hubs = {r[0]: tuple(r)[1:] for r in reports.hub_coverage_ci(routes).collect()}
    hubs_upper = {r[0]: tuple(r)[1:] for r in reports.hub_coverage_ci(upper).collect()}
    assert sorted(hubs.values()) == sorted(hubs_upper.values())
    assert hubs["TAPUUR"] == (3, 20.0, 60)


def test_end_to_end_twice_gives_the_same_tables(spark, sf0001):
    first = queries.end_to_end_refresh(spark, sf0001).collect()
    ts = jobs.table_set(spark, sf0001, "published")
    m1 = ts.manifest()
    tables1 = {t: Counter(map(tuple, jobs.read_published(ts, t, m1).collect())) for t in TABLES}
    second = queries.end_to_end_refresh(spark, sf0001).collect()
    m2 = ts.manifest()
    assert m2["run_id"] != m1["run_id"]
    assert sorted(first) == sorted(second)
    for t in TABLES:
        assert Counter(map(tuple, jobs.read_published(ts, t, m2).collect())) == tables1[t]
    counts = {r[0]: tuple(r)[1:] for r in second}
    assert all(pub <= clean <= raw for raw, clean, pub in counts.values())


def test_head_count_merge_is_split_independent(spark, sf0001):
    clean = cleaning.clean_passenger_load(read_raw(spark, sf0001, "passenger_load"))
    parts = clean.randomSplit([0.5, 0.5], seed=11)
    one, two = (TableSet(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")) for _ in range(2))
    jobs.merge_latest(one, "loads", clean, operations.load_upsert_winner)
    for part in (parts[1], parts[0], parts[1]):
        jobs.merge_latest(two, "loads", part, operations.load_upsert_winner)
    a = Counter(map(tuple, one.read("loads").collect()))
    b = Counter(map(tuple, two.read("loads").collect()))
    assert a == b == Counter(map(tuple, operations.load_upsert_winner(clean).select(*clean.columns).collect()))
