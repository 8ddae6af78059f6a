"""Versioned table sets: nothing is current before a commit, uncommitted runs stay invisible."""

from __future__ import annotations

import tempfile

from buslane.sources.versioned import TableSet, new_run_id, path_exists


def test_commit_makes_a_run_current_and_later_runs_win(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/set"
    ts = TableSet(spark, root)
    assert ts.manifest() is None
    assert path_exists(spark, root) is False

    first = new_run_id()
    ts.commit(first, {"a": ts.write(first, "a", spark.range(3))})
    assert ts.manifest()["run_id"] == first
    assert ts.read("a").count() == 3

    # A run that wrote its table but never committed stays invisible.
    stopped = new_run_id()
    ts.write(stopped, "a", spark.range(10))
    assert ts.manifest()["run_id"] == first
    assert ts.read("a").count() == 3

    second = new_run_id()
    ts.commit(second, {"a": ts.write(second, "a", spark.range(5))}, {"note": "rerun"})
    assert ts.manifest()["run_id"] == second and ts.manifest()["info"] == {"note": "rerun"}
    assert ts.read("a").count() == 5
    assert path_exists(spark, ts.table_path(stopped, "a")) is True


def test_run_ids_sort_in_start_order():
    ids = [new_run_id() for _ in range(1000)]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


def test_tables_take_less_room_than_by_default(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.range(100_000).selectExpr("id", "id * 7919 % 1000 AS passengers")
    rows.write.parquet(f"{root}/default")
    packed = TableSet(spark, f"{root}/set").write(new_run_id(), "a", rows)
    size = {p: spark.read.format("binaryFile").load(p).selectExpr("sum(length)").first()[0] for p in (packed, f"{root}/default")}
    assert size[packed] < 0.9 * size[f"{root}/default"]
    assert spark.read.parquet(packed).exceptAll(rows).isEmpty()
