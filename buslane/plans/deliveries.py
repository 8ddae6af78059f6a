"""Published tables and reports kept up to date as deliveries come, are replaced or are taken back.

Trip reports and head counts arrive in named deliveries; the other tables
are there from the start. A change is handed only the deliveries it names.
Everything else it needs was kept:

* every delivery's clean rows, each with the reason that keeps it from being
  published, if any. A change can alter that verdict in other deliveries: a key may
  now occur twice or once, or a head count may gain or lose its trip. These
  deliveries are found by joins on keys and judged again; the rest stay as they are;
* sums per delivery, route and hour, from which the reports are built, so a report
  reads no trips or head counts.

All of a change is committed by one manifest. A change that stops part way
can be made again, and one that is made twice changes nothing.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.operators import reports
from buslane.operators.cleaning import CLEANERS
from buslane.operators.publish import conform, flag_table, published_rows, quarantined_rows
from buslane.plans.jobs import published_schema
from buslane.plans.staging import staged
from buslane.sources.versioned import TableSet, new_run_id
from buslane.tables import SPECS, TABLES

STANDING = ("routes", "stops", "route_stops", "buses", "fuel_expenses")
DELIVERED = ("trips", "passenger_load")
# What head counts and reports take from a trip.
TRIP_FACTS = ("trip_id", "route_id", "scheduled_time", "delay_minutes")


def _judged(ts: TableSet, tables: dict, table: str) -> DataFrame:
    """A table's clean rows with reason, and with delivery where they came in deliveries."""
    schema = f"{published_schema(table)}, reason string"
    if table in STANDING:
        return ts.spark.read.schema(schema).parquet(tables[table])
    return _deliveries(ts, table, tables[table])


def _deliveries(ts: TableSet, table: str, folders: dict[str, str]) -> DataFrame:
    schema = f"{published_schema(table)}, reason string"
    if not folders:
        return ts.spark.createDataFrame([], f"{schema}, delivery string")
    name = F.regexp_extract("_metadata.file_path", "/delivery=([^/]*)/", 1)
    return ts.spark.read.schema(schema).parquet(*folders.values()).select("*", name.alias("delivery"))


def published(ts: TableSet, table: str) -> DataFrame:
    """The rows of a table that are published now."""
    return published_rows(_judged(ts, ts.current(), table)).select(*SPECS[table].columns)


def quarantine(ts: TableSet) -> DataFrame:
    """The rows held back now: table, reason, key and the row as JSON text."""
    return reduce(DataFrame.unionByName, [quarantined_rows(_judged(ts, ts.current(), t), t) for t in TABLES])


def report(ts: TableSet, name: str) -> DataFrame:
    """One of the six reports as it is now."""
    return ts.spark.read.parquet(ts.current()["reports"][name])


def begin(ts: TableSet, raw: dict[str, DataFrame]) -> None:
    """Publish the standing tables, without any delivery yet."""
    run, tables = new_run_id(), {t: {} for t in DELIVERED}
    for t in STANDING:
        parents = {fk.parent: published_rows(_judged(ts, tables, fk.parent)) for fk in SPECS[t].foreign_keys}
        tables[t] = ts.write(run, t, flag_table(CLEANERS[t](raw[t]), t, parents))
    ts.commit(run, tables)


def change_deliveries(ts: TableSet, deliveries: dict[str, dict[str, DataFrame] | None]) -> None:
    """Add or replace deliveries, given as raw trips and passenger_load, or take them back (None).

    A name has letters, digits, dots, dashes and underscores. Copies of a row
    must come in the same delivery; in another one they repeat its key.
    """
    if wrong := [name for name in deliveries if not re.fullmatch(r"[\w.-]+", name, re.ASCII)]:
        raise ValueError(f"not a name for a delivery: {wrong[0]}")
    run, tables = new_run_id(), ts.current()
    parents = {t: published_rows(_judged(ts, tables, t)) for t in ("routes", "stops")}
    folders = _judge_again(ts, run, "trips", tables["trips"], deliveries, parents)
    rewritten = _rewritten(tables["trips"], folders)
    before, after = (published_rows(_deliveries(ts, "trips", {d: f for d, f in x.items() if d in rewritten})) for x in (tables["trips"], folders))
    moved = staged(before.select(*TRIP_FACTS).unionByName(after.select(*TRIP_FACTS)).groupBy(*TRIP_FACTS).count().where(
        "count = 1").select("trip_id").distinct(), "moved_trips")
    now = {**tables, "trips": folders}
    trips = published_rows(_judged(ts, now, "trips"))
    delays = reports.route_delays(after, "delivery")
    now["trip_sums"] = _replace_sums(ts, run, tables, "trip_sums", delays, rewritten)

    now["passenger_load"] = _judge_again(ts, run, "passenger_load", tables["passenger_load"], deliveries, {**parents, "trips": trips}, moved)
    rewritten = _rewritten(tables["passenger_load"], now["passenger_load"])
    loads = published_rows(_deliveries(ts, "passenger_load", {d: f for d, f in now["passenger_load"].items() if d in rewritten}))
    per_trip = loads.groupBy("delivery", "trip_id").agg(
        F.count(F.lit(1)).alias("load_rows"), F.sum("passenger_count").cast("bigint").alias("passengers"))
    sums = per_trip.join(trips.select(*TRIP_FACTS), "trip_id").groupBy(
        "delivery", "route_id", F.hour("scheduled_time").alias("hour_of_day")).agg(
        F.sum("load_rows").alias("load_rows"), F.sum("passengers").alias("passengers"),
        F.sum(F.col("delay_minutes").cast("bigint") * F.col("load_rows")).alias("weighted_delay"))
    now["load_sums"] = _replace_sums(ts, run, tables, "load_sums", sums, rewritten)
    now["reports"] = {name: ts.write(run, f"report_{name}", df) for name, df in _reports(ts, now).items()}
    ts.commit(run, now)


def _rewritten(before: dict[str, str], after: dict[str, str]) -> list[str]:
    return sorted(d for d in before.keys() | after.keys() if before.get(d) != after.get(d))


def _judge_again(ts: TableSet, run: str, table: str, folders: dict[str, str], deliveries: dict, parents: dict[str, DataFrame],
                 moved: DataFrame | None = None) -> dict[str, str]:
    """The folders of a table's deliveries after the change; those whose verdicts may differ are written anew.

    `moved` has the ids of trips that were published, withdrawn or altered.
    """
    key = SPECS[table].key
    kept = _deliveries(ts, table, {d: f for d, f in folders.items() if d not in deliveries})
    given = [conform(CLEANERS[table](raw[table]), table).withColumn("delivery", F.lit(name)) for name, raw in deliveries.items() if raw]
    empty = ts.spark.createDataFrame([], f"{published_schema(table)}, delivery string")
    new = staged(reduce(DataFrame.unionByName, given, empty), f"delivered_{table}")
    gone = _deliveries(ts, table, {d: f for d, f in folders.items() if d in deliveries})
    keys = staged(gone.select(key).union(new.select(key)).distinct(), "changed_keys")
    near = kept.join(keys, key, "left_semi").select("delivery")
    if moved is not None:
        near = near.union(kept.join(moved, "trip_id", "left_semi").select("delivery"))
    near = [r[0] for r in near.distinct().collect()]
    part = _deliveries(ts, table, {d: folders[d] for d in near}).drop("reason").unionByName(new)
    far = _deliveries(ts, table, {d: f for d, f in folders.items() if d not in deliveries and d not in near})
    taken = far.select(key).join(part.select(key), key, "left_semi")
    path = ts.table_path(run, table)
    flag_table(part, table, parents, ("delivery",), taken, staged).write.mode("errorifexists").partitionBy("delivery").parquet(path)
    written = [*near, *[r[0] for r in new.select("delivery").distinct().collect()]]
    return {d: f for d, f in folders.items() if d not in deliveries and d not in near} | {d: f"{path}/delivery={d}" for d in written}


def _replace_sums(ts: TableSet, run: str, tables: dict, name: str, sums: DataFrame, rewritten: list[str]) -> str:
    """The sums of all deliveries: some per route, hour and delivery, so they are few."""
    if name in tables:
        sums = ts.spark.read.schema(sums.schema).parquet(tables[name]).where(~F.col("delivery").isin(rewritten)).unionByName(sums)
    return ts.write(run, name, sums.coalesce(1))


def _reports(ts: TableSet, tables: dict) -> dict[str, DataFrame]:
    p = {t: published_rows(_judged(ts, tables, t)) for t in ("routes", "buses", "fuel_expenses")}
    trip_sums, load_sums = (ts.spark.read.parquet(tables[name]) for name in ("trip_sums", "load_sums"))
    delays = trip_sums.groupBy("route_id").agg(
        F.sum("delay_sum").alias("delay_sum"), F.max("max_delay").alias("max_delay"), F.sum("trips").alias("trips"))
    loads = load_sums.groupBy("route_id").agg(*[F.sum(c).alias(c) for c in ("load_rows", "passengers", "weighted_delay")])
    return {
        "delayed_routes": reports.rank_delays(delays, p["routes"]),
        "underutilized_routes": reports.lowest_occupancy(loads, p["routes"], p["buses"]),
        "peak_hours": reports.busiest_hours(reports.hour_means(load_sums)),
        "route_profit": reports.profit(p["fuel_expenses"], p["routes"], loads),
        "route_performance": reports.order_grades(reports.grades(loads, p["routes"])),
        "hub_coverage": reports.hub_coverage(p["routes"]),
    }
