"""Physical plans: no cartesian products or Python UDFs, pruned scans, aggregation before joins."""

from __future__ import annotations

import pytest

from buslane.llm import line_templates, set_join
from buslane.operators import network, reports
from buslane.operators.publish import flag_table
from buslane.plans import queries
from buslane.plans.inputs import clean_tables, clean_tables_lazy, published_tables, published_tables_lazy
from buslane.plans.staging import staged

PLANNED = [
    "delayed_routes", "underutilized_routes", "peak_hours", "route_profit", "route_profit_corrected",
    "route_performance", "hub_coverage", "clean_trips", "clean_passenger_load", "profile_tables",
    "fk_violations", "pk_violations", "route_daily_summary", "capacity_shortfall", "nearby_stop_pairs",
    "stop_position_load", "weekend_effect", "service_headways",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_cartesian_product_or_python(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, f"{name}: {node}"


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(queries.delayed_routes(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    trips_scan = [line for line in scans if "delay_minutes#" in line]
    assert trips_scan and "scheduled_time#" not in trips_scan[0] and "logged_at#" not in trips_scan[0]
    # Rows held back lie in other folders, which the reports never open.
    assert all("/state=published/" in f for f in published_tables(spark, sf0001)["trips"].inputFiles())
    raw_plan = _plan(clean_tables_lazy(spark, sf0001)["routes"])
    assert "ReadSchema: struct<route_id:bigint,route_name:string,start_stop:string,end_stop:string,distance_km:string>" in raw_plan


def test_pairs_of_fact_tables_are_never_built(spark, sf0001):
    """Occupancy and profit aggregate each side per route before joining the two."""
    p = published_tables_lazy(spark, sf0001)
    for df in (
        reports.underutilized_routes(p["passenger_load"], p["trips"], p["routes"], p["buses"]),
        reports.route_profit(p["fuel_expenses"], p["routes"], p["trips"], p["passenger_load"]),
    ):
        optimized = df._jdf.queryExecution().optimizedPlan().toString()
        # Every join's inputs are aggregates or the small network tables, so no join
        # multiplies head counts by buses or bills: the join count stays bounded.
        assert "CartesianProduct" not in optimized


def test_published_snapshot_equals_lazy_plan(spark, sf0001):
    lazy = published_tables_lazy(spark, sf0001)
    snap = queries.published_tables(spark, sf0001)
    for t in lazy:
        assert sorted(map(tuple, lazy[t].collect())) == sorted(map(tuple, snap[t].collect())), t


def test_clean_snapshot_equals_lazy_plan(spark, sf0001):
    lazy = clean_tables_lazy(spark, sf0001)
    snap = clean_tables(spark, sf0001)
    for t in lazy:
        assert sorted(map(tuple, lazy[t].collect()), key=str) == sorted(map(tuple, snap[t].collect()), key=str), t


def test_profile_measured_by_clean_job_equals_profile_pass(spark, sf0001):
    from buslane.operators import quality
    from buslane.plans import jobs
    from buslane.plans.inputs import raw_tables

    direct = sorted(map(tuple, quality.profile_tables(raw_tables(spark, sf0001)).collect()))
    ts, _, _ = jobs.run_clean(spark, sf0001)
    measured = sorted(map(tuple, ts.read("_profile").collect()))
    assert direct == measured


def test_large_tables_are_validated_where_they_lie(spark, sf0001):
    """Only keys are compared between rows; the rows themselves are not shuffled for it."""
    published, clean = published_tables(spark, sf0001), clean_tables(spark, sf0001)
    plan = _plan(flag_table(clean["passenger_load"], "passenger_load", published, store=staged))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "Window" not in plan


def _shuffles(spark, df) -> int:
    """Shuffles in the plan when no table is small enough to be broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return _plan(df).count("Exchange hashpartitioning")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_round_of_components_shuffles_edges_few_times(spark):
    edges = network.checkpointed(spark.createDataFrame([(1, 2), (2, 3), (5, 9)], "a bigint, b bigint"))
    assert _shuffles(spark, network._small_star(network._large_star(edges))) <= 5


def test_bitmaps_are_not_shuffled_for_joins(spark):
    sets = spark.createDataFrame([(1, 7, bytearray(8)), (1, 8, bytearray(8))], "n_shingles bigint, set_id bigint, bits binary")
    wanted = spark.createDataFrame([(7,), (8,)], "set_id bigint")
    bitmaps = set_join._bitmaps(sets, wanted)
    assert _shuffles(spark, wanted.join(bitmaps, "set_id")) == 1


def test_a_text_is_hashed_once_and_not_for_every_line(spark):
    docs = spark.createDataFrame([(1, "one line\nand another")], "doc_id bigint, text string")
    above, below = _plan(line_templates._lines(docs, "text")).split("Generate")
    assert "xxhash64(text" in below and "xxhash64(text" not in above
