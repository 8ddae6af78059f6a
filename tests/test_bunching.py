"""Bunching alerts: a small case worked by hand, split into batches in every way, with a replay."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from buslane.streaming.bunching import BunchingAlerts
from buslane.streaming.ingest import IngestStream

TRIPS = "trip_id bigint, route_id bigint, scheduled_time timestamp_ntz, actual_time timestamp_ntz, delay_minutes int, logged_at timestamp_ntz"


def _reports():
    # Made-up reports, in the order they were logged: (trip, route, actual time, minutes until logged).
    def at(minute, second=0):
        return dt.datetime(2026, 5, 1, 23, 50) + dt.timedelta(minutes=minute, seconds=second)

    rows = [
        (5, 1, at(0), at(10)),
        (9, 1, at(1, 30), at(11)),                         # 90 seconds after trip 5
        (3, 1, at(3), at(11)),                             # as near to 9, which counts as later: same instant, greater id
        (9, 1, at(3), at(12)),                             # a correction does not count
        (7, 2, at(0), at(12)),                             # another route
        (8, 1, at(11), at(13)), (4, 1, at(13), at(13)),    # 8 counts as later and is exactly two minutes away
        (2, None, at(13), at(14)),
        (1, 1, at(13), at(15)),                            # the same time as trip 4
    ]
    return [(trip, route, actual, actual, 0, logged) for trip, route, actual, logged in rows], at


@pytest.mark.parametrize("cuts", [(), (2,), (5, 6), tuple(range(1, 9))])
def test_alerts_do_not_depend_on_the_batches(spark, cuts):
    rows, at = _reports()
    # Logged more than a day after the bus arrived.
    late = (6, 1, at(13), at(13), 0, at(13 + 24 * 60, 1))
    stream = IngestStream(spark, "trips", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    alerts = BunchingAlerts(stream)
    bounds = [0, *cuts, len(rows)]
    for batch_id, (i, j) in enumerate(zip(bounds, bounds[1:])):
        batch = spark.createDataFrame(rows[i:j], TRIPS)
        alerts(batch, batch_id)
        if batch_id % 2:
            alerts(batch, batch_id)
    alerts(spark.createDataFrame([late], TRIPS), len(bounds) - 1)
    assert sorted(map(tuple, alerts.result().collect())) == [
        (1, 1, at(13), 4, 0), (8, 1, at(11), 4, 120), (9, 1, at(1, 30), 3, 90)]
