"""Tables kept by merging deliveries: only new files are read and only touched key ranges rewritten."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from buslane.operators import operations
from buslane.operators.cleaning import clean_trips
from buslane.plans import jobs
from buslane.sources.raw import read_raw

BITS = 8


def _merge(spark, folder):
    return jobs.merge_delivered(spark, folder, "trips", operations.trip_upsert_winner, BITS)


def _state(spark, folder):
    root = jobs.table_set(spark, folder, f"keyed/{jobs.RULES_VERSION}/trips").manifest()["info"]["root"]
    return set(jobs.TableSet(spark, root).current()["trips"])


def _same_as_all_at_once(spark, folder, table):
    whole = operations.trip_upsert_winner(clean_trips(read_raw(spark, folder, "trips"))).select(*table.columns)
    assert table.count() == whole.count()
    assert table.exceptAll(whole).isEmpty()


def test_only_touched_ranges_are_rewritten(spark, sf0001):
    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def deliver(rows, name):
        rows.coalesce(1).write.parquet(f"{folder}/{name}")
        part = next(f for f in os.listdir(f"{folder}/{name}") if f.endswith(".parquet"))
        os.makedirs(f"{folder}/trips.parquet", exist_ok=True)
        os.replace(f"{folder}/{name}/{part}", f"{folder}/trips.parquet/{name}.parquet")

    deliver(trips.where("trip_id < 600"), "first")
    _same_as_all_at_once(spark, folder, _merge(spark, folder))
    before = _state(spark, folder)
    assert len(before) == 3

    # Later reports of trips in one range.
    later = trips.where("trip_id BETWEEN 300 AND 320").withColumn("logged_at", F.col("logged_at") + F.expr("INTERVAL 90 DAYS"))
    deliver(later, "later")
    _same_as_all_at_once(spark, folder, _merge(spark, folder))
    after = _state(spark, folder)
    assert {f.rpartition("=")[2] for f in before - after} == {"1"} and len(after) == 3

    # Nothing new: nothing is written. A file that was replaced: the table is begun anew.
    _merge(spark, folder)
    assert _state(spark, folder) == after
    deliver(trips.where("trip_id < 100"), "other")
    os.replace(f"{folder}/trips.parquet/other.parquet", f"{folder}/trips.parquet/first.parquet")
    _same_as_all_at_once(spark, folder, _merge(spark, folder))
    assert not _state(spark, folder) & after
