"""The command-line entry point runs any query by name."""

from __future__ import annotations

import tempfile

from buslane.__main__ import available, main


def test_every_query_is_runnable_by_name():
    names = available()
    assert {"delayed_routes", "end_to_end_refresh", "stream_trip_ingest", "nearby_stop_pairs"} <= set(names)


def test_writes_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/hubs"
    main(["hub_coverage", sf0001, "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["district_hub", "routes_originating", "avg_route_distance", "total_km_covered"]
    assert written.count() > 0
