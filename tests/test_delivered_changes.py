"""Deliveries added, replaced and withdrawn, against a full rebuild from the deliveries then valid."""

from __future__ import annotations

import tempfile
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.operators.cleaning import clean_all
from buslane.operators.publish import flag_all, published_rows, quarantined_rows
from buslane.plans import deliveries, jobs
from buslane.sources.raw import read_raw_tables
from buslane.sources.versioned import TableSet
from buslane.tables import TABLES


def _rows(df):
    return Counter(map(str, df.collect()))


def _check(ts, raw, valid):
    """valid: delivery name -> its raw trips and head counts."""
    merged = dict(raw)
    for t in deliveries.DELIVERED:
        merged[t] = reduce(DataFrame.unionByName, [d[t] for d in valid.values()], raw[t].limit(0))
    flagged = flag_all(clean_all(merged))
    whole = {t: published_rows(df).cache() for t, df in flagged.items()}
    for t in TABLES:
        assert _rows(deliveries.published(ts, t)) == _rows(whole[t]), t
    held = reduce(DataFrame.unionByName, [quarantined_rows(df, t) for t, df in flagged.items()])
    assert _rows(deliveries.quarantine(ts)) == _rows(held)
    for name, df in jobs.build_reports(whole).items():
        assert _rows(deliveries.report(ts, name)) == _rows(df), name


def test_every_change_equals_a_full_rebuild(spark, sf0001):
    raw = read_raw_tables(spark, sf0001)
    # Quarters of a year, and a late correction that repeats keys of one of them and takes a trip id from another.
    quarter = F.quarter("logged_at")
    parts = {f"q{q}": {t: raw[t].where(quarter == q) for t in deliveries.DELIVERED} for q in (1, 2, 3, 4)}
    again = {t: raw[t].where((quarter == 2) & (F.col(raw[t].columns[0]) % 50 == 0)).withColumn(
        "logged_at", F.col("logged_at") + F.expr("INTERVAL 300 DAYS")) for t in deliveries.DELIVERED}
    ts = TableSet(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    deliveries.begin(ts, raw)
    valid = {}
    for change in ({"q1": parts["q1"], "q2": parts["q2"], "q4": parts["q4"]}, {"again": again}, {"q1": parts["q3"], "q4": None},
                   {"again": None, "q5": None}):
        deliveries.change_deliveries(ts, change)
        valid = {name: raw for name, raw in {**valid, **change}.items() if raw}
        _check(ts, raw, valid)
    folders = ts.current()["trips"]
    deliveries.change_deliveries(ts, {"q1": parts["q3"]})
    _check(ts, raw, valid)
    assert ts.current()["trips"].keys() == folders.keys()


def test_a_correction_leaves_other_deliveries_as_they_are(spark, sf0001):
    raw = read_raw_tables(spark, sf0001)
    ts = TableSet(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    deliveries.begin(ts, raw)
    low, high = ({t: raw[t].where(f"trip_id {side} 400") for t in deliveries.DELIVERED} for side in ("<", ">="))
    deliveries.change_deliveries(ts, {"low": low})
    before = ts.current()
    deliveries.change_deliveries(ts, {"high": high})
    after = ts.current()
    assert after["trips"]["low"] == before["trips"]["low"]
    with pytest.raises(ValueError):
        deliveries.change_deliveries(ts, {"a/b": None})
