"""Delay that buses carry from trip to trip, and delay figures revised after their month closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslane.operators.fleet import current_duties


def _carried(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """bus_id, year and the last `value` (null ones left out) of the bus before that year."""
    per_year = rows.groupBy("bus_id", "year").agg(F.max(value).alias("_last"))
    before = Window.partitionBy("bus_id").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return per_year.select("bus_id", "year", F.last("_last", ignorenulls=True).over(before).alias(name))


def knock_on_delay(trips: DataFrame, buses: DataFrame, duties: DataFrame) -> DataFrame:
    """Per trip with a bus: how much delay it took over from the bus's previous trip, and where that delay began.

    A trip inherits the minutes by which the previous one ran past its own
    scheduled start, up to its own delay. source_trip_id follows the
    inheritance back to a trip that inherited nothing, over any number of
    trips. A bus's year is ordered in one task, and what the years before
    left is carried over as one row per year.
    """
    runs = trips.join(current_duties(duties, trips, buses), "trip_id").select(
        "trip_id", "bus_id", "delay_minutes", "scheduled_time", "actual_time", F.year("scheduled_time").alias("year"))
    so_far = Window.partitionBy("bus_id", "year").orderBy("scheduled_time", "trip_id")
    run = F.struct("scheduled_time", "trip_id", "actual_time")
    linked = runs.withColumn("_here", F.lag(run).over(so_far)).join(_carried(runs, run, "_earlier"), ["bus_id", "year"])
    previous = F.coalesce("_here", "_earlier")
    overlap = F.timestamp_diff("SECOND", "scheduled_time", previous["actual_time"]) / 60
    inherited = F.greatest(F.least(overlap, F.col("delay_minutes").cast("double")), F.lit(0.0))
    judged = linked.select("trip_id", "bus_id", "year", "scheduled_time", "delay_minutes", previous["trip_id"].alias("previous_trip_id"),
                           F.when(previous.isNull(), 0.0).otherwise(inherited).alias("inherited_minutes"))
    source = F.when(F.col("inherited_minutes") == 0, F.struct("scheduled_time", "trip_id"))
    traced = judged.withColumn("_source", F.last(source, ignorenulls=True).over(so_far)).join(
        _carried(judged, source, "_earlier"), ["bus_id", "year"])
    return traced.select("trip_id", "bus_id", "previous_trip_id", "delay_minutes", "inherited_minutes",
                         F.coalesce("_source", "_earlier")["trip_id"].alias("source_trip_id"))


def month_close_revisions(clean_trips: DataFrame) -> DataFrame:
    """Per route and month: trips and mean delay as known when the month closed, and as known now.

    Of the reports of a trip, the latest before a moment is its state then, as in
    the current trips table. A trip counts for the route and month that its state names.
    Months close between logging months, so of each trip only the last
    report logged in each month matters.
    """
    order = F.struct("logged_at", "actual_time", "scheduled_time", "delay_minutes", "route_id")
    logged = F.trunc("logged_at", "month").alias("logged_month")
    states = clean_trips.groupBy("trip_id", logged).agg(F.max(order).alias("s"))
    until = F.lead("logged_month").over(Window.partitionBy("trip_id").orderBy("logged_month"))
    states = states.select("s.route_id", F.trunc("s.scheduled_time", "month").alias("month"), "s.delay_minutes",
                           "logged_month", until.alias("until"))
    final = F.col("until").isNull()
    at_close = (F.col("logged_month") <= F.col("month")) & (final | (F.col("month") < F.col("until")))
    return states.where(final | at_close).groupBy("route_id", "month").agg(
        F.count_if(at_close).alias("trips_at_close"),
        F.avg(F.when(at_close, F.col("delay_minutes"))).alias("avg_delay_at_close"),
        F.count_if(final).alias("trips_final"),
        F.avg(F.when(final, F.col("delay_minutes"))).alias("avg_delay_final"),
    )
