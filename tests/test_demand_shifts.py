"""Spells of steady demand, against every possible way of cutting the weeks."""

from __future__ import annotations

import datetime as dt
import math
import random
from fractions import Fraction

import pytest

from buslane.operators.shifts import demand_shifts, spell_starts
from tests.test_reports_small import rows

MONDAY = dt.date(2026, 1, 5)
LOADS = "load_id bigint, trip_id bigint, stop_id bigint, passenger_count int"
TRIPS = "trip_id bigint, route_id bigint, scheduled_time timestamp_ntz"


def _all_cuts(start: int, n: int):
    """Every list of cuts after `start` that leaves at least four weeks to each spell."""
    if n - start >= 4:
        yield []
    for cut in range(start + 4, n - 3):
        for rest in _all_cuts(cut, n):
            yield [cut, *rest]


def _best_starts(x: list[int]) -> list[int]:
    """The cheapest cuts, with exact squared differences."""
    n = len(x)
    v = Fraction(sum((b - a) ** 2 for a, b in zip(x, x[1:])), 2 * (n - 1))

    def cost(cuts):
        bounds = [0, *cuts, n]
        spells = [x[a:b] for a, b in zip(bounds, bounds[1:])]
        squares = sum(sum(p * p for p in s) - Fraction(sum(s) ** 2, len(s)) for s in spells)
        return squares + Fraction(2 * math.log(n)) * v * len(cuts), len(cuts), cuts

    return [0, *min(map(cost, _all_cuts(0, n)))[2]]


def test_cuts_are_the_best_of_all():
    rng = random.Random(3)
    for trial in range(150):
        n = rng.randint(4, 21)
        levels = [rng.choice([0, 5, 40, 1000]) for _ in range(4)]
        x = [levels[i * 4 // n] + rng.randint(0, rng.choice([0, 2, 30])) for i in range(n)]
        assert spell_starts(x) == _best_starts(x), x


def _network(spark, weekly: dict[int, list[int]], before: int = 0, after: int = 0):
    """One trip per route and week on its Wednesday, and trips of an uncounted route that stretch the dates."""
    trips, loads = [], []
    n = max(map(len, weekly.values()), default=0)
    for route, series in weekly.items():
        for w, passengers in enumerate(series):
            trips.append((len(trips), route, dt.datetime.combine(MONDAY + dt.timedelta(days=7 * w + 2), dt.time(8))))
            loads += [(2 * len(loads) + i, len(trips) - 1, 1, part) for i, part in enumerate((passengers // 2, passengers - passengers // 2)) if part]
    for day in (MONDAY - dt.timedelta(days=before), MONDAY + dt.timedelta(days=7 * n - 1 + after)):
        trips.append((len(trips), 99, dt.datetime.combine(day, dt.time(23))))
    return spark.createDataFrame(loads, LOADS), spark.createDataFrame(trips, TRIPS)


@pytest.mark.parametrize(("before", "after"), [(0, 0), (3, 5)])
def test_a_lasting_change_is_found_and_a_steady_route_left_alone(spark, before, after):
    weekly = {1: [50, 52, 49, 51, 50, 51, 90, 91, 89, 92, 90, 91], 2: [30, 33, 31] * 4, 3: [0] * 12, 4: [0] * 6 + [7] + [0] * 5}
    got = sorted(rows(demand_shifts(*_network(spark, weekly, before, after))))
    assert got == [
        (1, MONDAY, 6, 303 / 6, None),
        (1, MONDAY + dt.timedelta(weeks=6), 6, 543 / 6, 543 / 6 - 303 / 6),
        (2, MONDAY, 12, 376 / 12, None),
        (4, MONDAY, 12, 7 / 12, None),
    ]


def test_weeks_cut_off_at_either_end_do_not_count(spark):
    # Without the Sunday of its last week and the Monday of its first, 5 weeks are 3 whole ones.
    loads, trips = _network(spark, {1: [5, 5, 5, 5, 5]})
    assert [r[2] for r in rows(demand_shifts(loads, trips))] == [5]
    assert rows(demand_shifts(loads, trips.where("route_id = 1"))) == []


def test_no_trips_give_no_rows(spark):
    assert rows(demand_shifts(spark.createDataFrame([], LOADS), spark.createDataFrame([], TRIPS))) == []
