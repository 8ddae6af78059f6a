"""Properties: row accounting across cleaning, and independence from partitioning."""

from __future__ import annotations

from buslane.operators import reports
from buslane.plans import queries
from buslane.plans.inputs import published_tables_lazy


def test_raw_rows_are_copies_plus_rejects_plus_clean(spark, sf001):
    stats = {r["table_name"]: r for r in queries.clean_all_tables(spark, sf001).collect()}
    rejects = {r["table_name"]: r["rows_removed"] for r in queries.reject_counts(spark, sf001).collect()}
    # These tables lose rows only to copy removal and their one reported rule.
    for t in ("stops", "buses", "passenger_load"):
        s = stats[t]
        assert s["raw_rows"] == s["duplicate_rows"] + rejects[t] + s["clean_rows"], t
    for s in stats.values():
        assert s["clean_rows"] <= s["raw_rows"] - s["duplicate_rows"]


def test_reports_do_not_depend_on_partitioning(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            p = published_tables_lazy(spark, sf0001)
            got = [
                reports.delayed_routes(p["trips"], p["routes"]).collect(),
                reports.underutilized_routes(p["passenger_load"], p["trips"], p["routes"], p["buses"]).collect(),
                sorted(reports.route_profit(p["fuel_expenses"], p["routes"], p["trips"], p["passenger_load"]).collect()),
                reports.route_performance(p["trips"], p["routes"], p["passenger_load"]).collect(),
            ]
            results.append([[tuple(r) for r in part] for part in got])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
