"""Stop closures against a search of the whole network for every single closure."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from buslane.operators.closures import stop_closures
from tests.test_reports_small import rows

SCHEMA = "id bigint, route_id bigint, stop_id bigint, stop_order int"


def _hops(routes: dict[int, set], closed: int | None = None) -> dict[int, int]:
    reached, hop = ({1: 0} if any(1 in stops for stops in routes.values()) else {}), 0
    while True:
        now = {s for stops in routes.values() if any(t in reached and t != closed for t in stops) for s in stops}
        now -= {*reached, closed}
        if not now:
            return reached
        hop += 1
        reached |= dict.fromkeys(now, hop)


def _one_by_one(pairs: list[tuple[int, int]]) -> list[tuple]:
    routes = defaultdict(set)
    for route, stop in pairs:
        routes[route].add(stop)
    today, found = _hops(routes), []
    for stop, hop in today.items():
        if stop != 1:
            then = _hops(routes, stop)
            others = [s for s in today if s != stop]
            found.append((stop, hop, sum(stop in stops for stops in routes.values()),
                          sum(s not in then for s in others), sum(then.get(s, 0) > today[s] for s in others)))
    return sorted(found)


def _spark_rows(spark, pairs):
    table = spark.createDataFrame([(i, r, s, i) for i, (r, s) in enumerate(pairs)], SCHEMA)
    return sorted(rows(stop_closures(table)))


def test_a_line_with_a_detour(spark):
    # 1-2, 2-3, 3-4 in a row, and 1-5, 5-6, 6-3 as the longer way to 3. Route 9 is out of reach.
    pairs = [(1, 1), (1, 2), (2, 2), (2, 3), (3, 3), (3, 4), (4, 1), (4, 5), (5, 5), (5, 6), (6, 6), (6, 3), (9, 70), (9, 71), (1, 2)]
    assert _spark_rows(spark, pairs) == [(2, 1, 2, 0, 2), (3, 2, 3, 1, 0), (4, 3, 1, 0, 0), (5, 1, 2, 0, 1), (6, 2, 2, 0, 0)]


@pytest.mark.parametrize("seed", [0, 7, 22])
def test_random_networks(spark, seed):
    rng = random.Random(seed)
    # Each route calls at stops near each other, so that ways are long and few.
    pairs = [(r, max(1, c + rng.randint(-4, 4))) for r in range(45) for c in [rng.randint(1, 90)] for _ in range(rng.randint(1, 5))]
    pairs += [(100, 1), (100, 6), (101, 6), (101, 11)]
    want = _one_by_one(pairs)
    assert any(r[3] for r in want) and any(r[4] for r in want)
    assert _spark_rows(spark, pairs) == want


def test_without_the_terminus_there_are_no_rows(spark):
    assert _spark_rows(spark, [(1, 2), (1, 3), (None, 1), (2, None)]) == []
