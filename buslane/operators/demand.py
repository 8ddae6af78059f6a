"""Passengers and delay over the service days: crowded stops, spells of delay, forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslane.functions.bands import time_band
from buslane.operators.reports import POOR_MIN_DELAY, loads_per_trip

FORECAST_DAYS = 28
# Weeks of history that a forecast looks back on.
HISTORY_WEEKS = 8
# Weight, in weeks, of the network's weekly pattern against the route's own.
PATTERN_WEEKS = 4


def stop_dwell_load(loads: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Per stop and time band of the trip: head-count rows and their mean, for bands with head counts."""
    bands = trips.select("trip_id", time_band("scheduled_time").alias("time_band"))
    per_band = loads.select("trip_id", "stop_id", "passenger_count").join(bands, "trip_id").groupBy("stop_id", "time_band").agg(
        F.count(F.lit(1)).alias("load_rows"), F.sum("passenger_count").alias("_s")
    )
    return per_band.join(stops.select("stop_id", "stop_name"), "stop_id").select(
        "stop_id", "stop_name", "time_band", "load_rows", (F.col("_s") / F.col("load_rows")).alias("avg_passengers")
    )


def delay_spells(trips: DataFrame, limit: int = POOR_MIN_DELAY) -> DataFrame:
    """Runs of service days on which a route's mean delay was above the limit.

    Dates without trips neither break nor lengthen a run. The window goes
    over a route's service days, not its trips, so a busy route costs no
    more than a quiet one.
    """
    days = trips.groupBy("route_id", F.col("scheduled_time").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("delay_minutes").alias("delay")
    )
    poor = F.col("delay") > F.col("trips") * limit
    good_before = F.count_if(~poor).over(Window.partitionBy("route_id").orderBy("day"))
    return (
        days.withColumn("_run", good_before)
        .where(poor)
        .groupBy("route_id", "_run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("service_days"),
            F.sum("trips").alias("trips"),
            (F.sum("delay") / F.sum("trips")).alias("avg_delay"),
        )
        .drop("_run")
    )


def route_days(trips: DataFrame, loads: DataFrame) -> DataFrame:
    """route_id, service_date, passengers: what each route carried on each of its service days, 0 without head counts."""
    per_trip = trips.select("trip_id", "route_id", F.col("scheduled_time").cast("date").alias("service_date")).join(
        loads_per_trip(loads), "trip_id", "left"
    )
    return per_trip.groupBy("route_id", "service_date").agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers")
    )


def passenger_forecast(days: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Forecast and carried passengers per route for each of the four weeks after the cutoff.

    days is the result of route_days. The default cutoff leaves the last 28
    service dates to compare with. A route's forecast for a weekday is its
    mean on that weekday over the last eight weeks, drawn towards the
    route's weekly mean spread by the weekly pattern of the whole network:
    single days of a quiet route are too few to show a pattern of their own.
    Only dates up to the cutoff enter the forecast.
    """
    if cutoff is None:
        last = days.agg(F.max("service_date")).collect()[0][0]
        cutoff = (last or dt.date(1970, 1, 1)) - dt.timedelta(days=FORECAST_DAYS)
    past = days.where(F.col("service_date") <= F.lit(cutoff))
    first = past.agg(F.min("service_date")).collect()[0][0] or cutoff
    weeks = min(HISTORY_WEEKS, max(1, ((cutoff - first).days + 1) // 7))
    weekday = F.weekday("service_date").alias("weekday")
    recent = past.where(F.date_diff(F.lit(cutoff), "service_date") < 7 * weeks).select("route_id", weekday, "passengers")
    own = recent.groupBy("route_id", "weekday").agg((F.sum("passengers") / weeks).alias("own"))
    weekly = recent.groupBy("route_id").agg((F.sum("passengers") / weeks).alias("weekly"))
    # Seven rows: each weekday's share of the network's passengers.
    pattern = recent.groupBy("weekday").agg(F.sum("passengers").alias("_s")).select(
        "weekday", F.try_divide("_s", F.sum("_s").over(Window.partitionBy())).alias("share")
    )
    ahead = F.explode(F.transform(F.sequence(F.lit(1), F.lit(FORECAST_DAYS)), lambda n: F.date_add(F.lit(cutoff), n)))
    grid = past.select("route_id").distinct().select("route_id", ahead.alias("service_date")).withColumn("weekday", weekday)
    spread = F.coalesce(F.col("weekly") * F.col("share"), F.lit(0.0))
    forecast = (F.coalesce("own", F.lit(0.0)) * weeks + spread * PATTERN_WEEKS) / (weeks + PATTERN_WEEKS)
    return (
        grid.join(own, ["route_id", "weekday"], "left")
        .join(weekly, "route_id", "left")
        .join(pattern, "weekday", "left")
        .join(days, ["route_id", "service_date"], "left")
        .select("route_id", "service_date", forecast.alias("forecast"),
                F.coalesce("passengers", F.lit(0)).cast("bigint").alias("passengers"))
    )
