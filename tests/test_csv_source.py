"""Delivered CSV files read by header name, with quoting and missing-value tokens."""

from __future__ import annotations

import tempfile

import pytest

from buslane.operators import cleaning
from buslane.plans.jobs import csv_ready
from buslane.sources.raw import read_delivered_csv, read_raw


def _write(spark, lines):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/routes"
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(folder)
    return folder


def test_columns_by_name_quotes_and_tokens(spark):
    # Made-up delivery: columns out of order, a quoted name with a comma and a doubled quote.
    path = _write(spark, [
        "distance_km,route_id,route_name,start_stop,end_stop",
        '40,1,"Alpha, ""Old"" Road",Alpha,Beta',
        "NA,2,Gamma - Delta,Gamma,Delta",
        "12.5,x,Eps - Zeta,Eps,Zeta",
    ])
    rows = sorted(read_delivered_csv(spark, path, "routes").collect(), key=lambda r: str(r["route_name"]))
    assert [tuple(r) for r in rows] == [
        (1, 'Alpha, "Old" Road', "Alpha", "Beta", "40"),
        (None, "Eps - Zeta", "Eps", "Zeta", "12.5"),
        (2, "Gamma - Delta", "Gamma", "Delta", None),
    ]


def test_files_may_differ_in_column_order(spark):
    # Made-up delivery of three files.
    headers = ["route_id,route_name,start_stop,end_stop,distance_km", "distance_km,end_stop,start_stop,route_name,route_id,depot",
               "route_id,route_name,start_stop,end_stop,distance_km"]
    lines = ["1,A - B,A,B,10", "20,D,C,C - D,2,north", "3,E - F,E,F,30"]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, (header, line) in enumerate(zip(headers, lines)):
        with open(f"{folder}/part {i}.csv", "w") as file:
            file.write(f"{header}\n{line}\n")
    assert sorted(map(tuple, read_delivered_csv(spark, folder, "routes").collect())) == [
        (1, "A - B", "A", "B", "10"), (2, "C - D", "C", "D", "20"), (3, "E - F", "E", "F", "30")]


def test_too_many_fields_fail(spark):
    path = _write(spark, ["route_id,route_name,start_stop,end_stop,distance_km", "1,A,B,C,10,extra"])
    with pytest.raises(Exception):
        read_delivered_csv(spark, path, "routes").collect()


def test_csv_delivery_cleans_like_parquet(spark, sf0001):
    parquet = read_raw(spark, sf0001, "trips")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/trips"
    delivered = csv_ready(spark.read.parquet(f"{sf0001}/trips.parquet"))
    delivered.write.option("header", "true").option("escape", '"').csv(folder)
    from_csv = read_delivered_csv(spark, folder, "trips")
    a = sorted(map(tuple, cleaning.clean_trips(from_csv).collect()), key=str)
    b = sorted(map(tuple, cleaning.clean_trips(parquet).collect()), key=str)
    assert a == b
