"""Alerts for two buses of one route that run right behind each other, from the trip stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.streaming.ingest import IngestStream, _overwrite_partitions, _read_or_empty

WITHIN_SECONDS = 120
# Reports logged later than this after the bus arrived no longer help the control room.
LATEST_HOURS = 24

REPORT = "trip_id bigint, route_id bigint, actual_time timestamp_ntz, logged_at timestamp_ntz"
ALERT = "trip_id bigint, route_id bigint, actual_time timestamp_ntz, other_trip_id bigint, gap_seconds bigint"


class BunchingAlerts:
    """A step of the trip stream that writes an alert when a trip ran close to one reported before it.

    A trip counts once, by its first report. Trips reported at the same
    instant are ordered by trip_id, so a batch's last instant is held back until
    the next batch shows that it is complete, and an alert never
    changes once written. result() also judges what is held back at that time.

    First reports and alerts are written by batch and day. A replayed batch
    writes the same partitions again, so a restart neither loses nor repeats an alert.
    Trips are compared within cells of a route and a few minutes only.
    """

    def __init__(self, stream: IngestStream, within_seconds: int = WITHIN_SECONDS):
        self.stream = stream
        self.within = within_seconds

    def _table(self, name: str, schema: str) -> DataFrame:
        return _read_or_empty(self.stream.spark, self.stream.path(name), schema)

    def _held(self) -> DataFrame:
        # Two slots used in turn: a replayed batch still finds what the one before it left.
        return self._table("bunching_held", f"{REPORT}, batch_id bigint, slot int")

    def _first_reports(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The first report of every trip that no batch before has counted."""
        counted = self._table("first_reports", f"{REPORT}, batch_id bigint, day date").where(F.col("batch_id") < batch_id)
        first = rows.groupBy("trip_id").agg(F.min(F.struct("logged_at", "actual_time", "route_id")).alias("r"))
        return first.select("trip_id", "r.route_id", "r.actual_time", "r.logged_at").join(
            counted.select("trip_id"), "trip_id", "left_anti")

    def _alerts(self, new: DataFrame, batch_id: int) -> DataFrame:
        """The nearest trip of the same route, if near enough, among those reported before each new one."""
        days = [r[0] for r in new.select(F.explode(F.array(*[
            F.date_add(F.to_date("actual_time"), n) for n in (-1, 0, 1)]))).distinct().collect()]
        before = self._table("first_reports", f"{REPORT}, batch_id bigint, day date").where(
            (F.col("batch_id") < batch_id) & F.col("day").isin(days))
        second = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("actual_time"))
        others = before.select(*new.columns).unionByName(new).select(
            F.col("route_id"), F.floor(second / self.within).alias("cell"), second.alias("other_second"),
            F.col("trip_id").alias("other_trip_id"), F.col("logged_at").alias("other_logged"))
        cells = new.withColumn("second", second).withColumn("cell", F.explode(F.array(*[
            F.floor(F.col("second") / self.within) + n for n in (-1, 0, 1)])))
        gap = F.abs(F.col("second") - F.col("other_second"))
        earlier = F.struct(F.col("other_logged").alias("l"), F.col("other_trip_id").alias("t")) < F.struct(
            F.col("logged_at").alias("l"), F.col("trip_id").alias("t"))
        near = cells.join(others, ["route_id", "cell"]).where((gap <= self.within) & earlier)
        nearest = near.groupBy("trip_id", "route_id", "actual_time").agg(
            F.min(F.struct(gap.alias("gap"), "other_trip_id")).alias("n"))
        return nearest.select("trip_id", "route_id", "actual_time", "n.other_trip_id", F.col("n.gap").alias("gap_seconds"))

    def __call__(self, clean: DataFrame, batch_id: int) -> None:
        this_batch = F.lit(batch_id).cast("bigint").alias("batch_id")
        in_time = F.col("logged_at") <= F.col("actual_time") + F.expr(f"INTERVAL {LATEST_HOURS} HOURS")
        columns = ["trip_id", "route_id", "actual_time", "logged_at"]
        held = self._held().where(F.col("batch_id") == batch_id - 1)
        rows = clean.where(F.col("route_id").isNotNull() & in_time).select(*columns).unionByName(held.select(*columns))
        newest = F.lit(rows.agg(F.max("logged_at")).collect()[0][0]).cast("timestamp_ntz")
        first = self._first_reports(rows.where(F.col("logged_at") < newest), batch_id)
        _overwrite_partitions(first.select("*", this_batch, F.to_date("actual_time").alias("day")),
                              self.stream.path("first_reports"), "batch_id", "day")
        new = self._table("first_reports", f"{REPORT}, batch_id bigint, day date").where(F.col("batch_id") == batch_id)
        _overwrite_partitions(self._alerts(new.select(*columns), batch_id).select("*", this_batch), self.stream.path("alerts"), "batch_id")
        last = rows.where(F.col("logged_at") == newest).select("*", this_batch, F.lit(batch_id % 2).alias("slot"))
        _overwrite_partitions(last, self.stream.path("bunching_held"), "slot")

    def result(self) -> DataFrame:
        """All alerts so far."""
        written = self._table("alerts", f"{ALERT}, batch_id bigint").drop("batch_id")
        held = self._held()
        last = held.agg(F.max("batch_id")).collect()[0][0]
        if last is None:
            return written
        rows = held.where(F.col("batch_id") == last).drop("batch_id", "slot")
        return written.unionByName(self._alerts(self._first_reports(rows, last + 1), last + 1))
