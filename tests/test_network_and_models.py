"""Graph, pair, sketch and model queries against brute-force answers computed in the test."""

from __future__ import annotations

import math
from collections import defaultdict, deque

import numpy as np
import pytest

from buslane.functions.bands import LONG_KM, MEDIUM_KM
from buslane.operators import models, network, operations
from buslane.plans.inputs import published_tables

RS = "id bigint, route_id bigint, stop_id bigint, stop_order int"


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def _hops(route_stops, origin=1):
    by_route, by_stop = defaultdict(set), defaultdict(set)
    for _, r, s, _ in route_stops:
        by_route[r].add(s)
        by_stop[s].add(r)
    if origin not in by_stop:
        return {}
    best, queue, boarded = {origin: 0}, deque([origin]), set()
    while queue:
        s = queue.popleft()
        for r in by_stop[s] - boarded:
            boarded.add(r)
            for t in by_route[r]:
                if t not in best:
                    best[t] = best[s] + 1
                    queue.append(t)
    return best


def _adjacent_edges(route_stops):
    per_route = defaultdict(list)
    for i, r, s, o in route_stops:
        per_route[r].append((o, i, s))
    edges = set()
    for stops in per_route.values():
        stops.sort()
        for (_, _, a), (_, _, b) in zip(stops, stops[1:]):
            if a != b:
                edges.add((min(a, b), max(a, b)))
    return edges


SMALL = [
    (1, 10, 1, 1), (2, 10, 2, 2), (3, 10, 3, 3),
    (4, 20, 3, 1), (5, 20, 4, 2),
    (6, 30, 5, 1), (7, 30, 6, 2), (8, 30, 7, 3), (9, 30, 5, 4),   # a loop back to stop 5
    (10, 40, 8, 1),                                                # a lone stop
    (11, 50, 9, 2), (12, 50, 4, 1),
]


def test_components_small(spark):
    rs = spark.createDataFrame(SMALL, RS)
    got = {r[0]: (r[1], r[2]) for r in network.network_components(rs).collect()}
    want = _components(_adjacent_edges(SMALL), {s for _, _, s, _ in SMALL})
    assert got == want


def test_components_and_hops_on_published_network(spark, sf0001):
    rs_df = published_tables(spark, sf0001)["route_stops"]
    rs = [tuple(r) for r in rs_df.select("id", "route_id", "stop_id", "stop_order").collect()]
    comp = {r[0]: (r[1], r[2]) for r in network.network_components(rs_df).collect()}
    assert comp == _components(_adjacent_edges(rs), {s for _, _, s, _ in rs})
    hops = {r[0]: r[1] for r in network.transfer_hops(rs_df).collect()}
    assert hops == _hops(rs)


def test_hops_small(spark):
    rs = spark.createDataFrame(SMALL, RS)
    got = {r[0]: r[1] for r in network.transfer_hops(rs).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 2, 9: 3}


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    x = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(x)))


def test_nearby_pairs_match_all_pairs(spark):
    # Made-up stops: clusters, a pair straddling grid cells, one just over 200 m apart.
    pts = [(1, "A", 10.0, 78.0), (2, "a", 10.001, 78.001), (3, "B", 10.0018, 78.0),
           (4, "C", 10.0, 78.00183), (5, "D", 12.5, 79.9), (6, "E", 12.5, 79.9),
           (7, "F", 9.0, 77.0), (8, "G", 9.0019, 77.0)]
    stops = spark.createDataFrame(pts, "stop_id bigint, stop_name string, latitude double, longitude double")
    got = {(r[0], r[1]): r[3] for r in network.nearby_stop_pairs(stops).collect()}
    want = {}
    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            if _haversine(a[2:], b[2:]) <= 0.2:
                want[(a[0], b[0])] = a[1].lower() == b[1].lower()
    assert got == want


def test_delay_quantile_ranks_within_tolerance(spark, sf001):
    trips = published_tables(spark, sf001)["trips"]
    delays = defaultdict(list)
    for r in trips.select("route_id", "delay_minutes").collect():
        delays[r[0]].append(r[1])
    for row in operations.delay_quantiles(trips).collect():
        values = sorted(delays[row["route_id"]])
        n = len(values)
        assert row["trips"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            tol = max(1.0, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(k - q * n) <= tol for k in ranks), (row, q)


def test_distinct_trips_estimate_within_five_percent(spark, sf001):
    loads = published_tables(spark, sf001)["passenger_load"]
    exact = defaultdict(set)
    for r in loads.select("stop_id", "trip_id").collect():
        exact[r[0]].add(r[1])
    for r in operations.stop_distinct_trips(loads).collect():
        assert abs(r["distinct_trips"] - len(exact[r["stop_id"]])) <= 0.05 * len(exact[r["stop_id"]])


def test_top_stop_shares(spark, sf001):
    loads = published_tables(spark, sf001)["passenger_load"]
    counts = defaultdict(int)
    for r in loads.select("stop_id").collect():
        counts[r[0]] += 1
    n = sum(counts.values())
    got = {r[0]: r[1] for r in operations.top_stops_share(loads).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.009 * n and abs(v - 100 * counts[s] / n) <= 0.1 for s, v in got.items())


def _design(band, tband, weekend):
    return [1.0, band == "long", band == "medium", tband == "peak", tband == "midday", float(weekend)]


def _band(km):
    return "long" if km > LONG_KM else "medium" if km > MEDIUM_KM else "short"


def _tband(h):
    return "peak" if 7 <= h <= 9 or 17 <= h <= 19 else "midday" if 10 <= h <= 16 else "off_peak"


def test_delay_model_equals_least_squares(spark, sf001):
    p = published_tables(spark, sf001)
    dist = {r[0]: r[1] for r in p["routes"].select("route_id", "distance_km").collect()}
    x, y = [], []
    for r in p["trips"].select("route_id", "scheduled_time", "delay_minutes").collect():
        t = r["scheduled_time"]
        x.append(_design(_band(dist[r["route_id"]]), _tband(t.hour), t.weekday() >= 5))
        y.append(r["delay_minutes"])
    beta = np.linalg.lstsq(np.array(x, dtype=float), np.array(y, dtype=float), rcond=None)[0]
    got = {r[0]: r[1] for r in models.delay_model(p["trips"], p["routes"]).collect()}
    names = ["intercept", "long", "medium", "peak", "midday", "weekend"]
    for name, b in zip(names, beta):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_demand_model_equals_least_squares(spark, sf001):
    p = published_tables(spark, sf001)
    dist = {r[0]: r[1] for r in p["routes"].select("route_id", "distance_km").collect()}
    trips = {r[0]: (r[1], r[2]) for r in p["trips"].select("trip_id", "route_id", "scheduled_time").collect()}
    x, y = [], []
    for r in p["passenger_load"].select("trip_id", "passenger_count").collect():
        route, t = trips[r[0]]
        x.append(_design(_band(dist[route]), _tband(t.hour), t.weekday() >= 5))
        y.append(r[1])
    beta = np.linalg.lstsq(np.array(x, dtype=float), np.array(y, dtype=float), rcond=None)[0]
    got = {r[0]: r[1] for r in models.demand_model(p["passenger_load"], p["trips"], p["routes"]).collect()}
    names = ["intercept", "long", "medium", "peak", "midday", "weekend"]
    for name, b in zip(names, beta):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_route_clusters_cover_every_route_with_trips(spark, sf0001):
    p = published_tables(spark, sf0001)
    clusters = models.route_clusters(p["trips"], p["routes"], p["passenger_load"])
    with_trips = {r[0] for r in p["trips"].select("route_id").distinct().collect()}
    got = clusters.collect()
    assert {r["route_id"] for r in got} == with_trips
    assert all(0 <= r["cluster"] < 4 for r in got)


def test_nearby_pairs_in_a_crowded_spot(spark):
    # Made-up stops: forty within a few metres of each other, plus a ring 150-250 m away.
    pts = [(i, f"S{i % 3}", 11.0 + (i % 7) * 1e-5, 78.0 + (i % 5) * 1e-5) for i in range(1, 41)]
    pts += [(100 + k, "R", 11.0 + 0.0018 * math.cos(k), 78.0 + 0.0018 * math.sin(k)) for k in range(12)]
    stops = spark.createDataFrame(pts, "stop_id bigint, stop_name string, latitude double, longitude double")
    got = {(r[0], r[1]) for r in network.nearby_stop_pairs(stops).collect()}
    want = {(a[0], b[0]) for i, a in enumerate(pts) for b in pts[i + 1:] if _haversine(a[2:], b[2:]) <= 0.2}
    assert got == want
    assert len(want) >= 40 * 39 // 2
