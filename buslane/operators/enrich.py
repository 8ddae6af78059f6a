"""Labels added to trips and bills: time band, weekend, distance band and fuel rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.functions.bands import FUEL_RATE_BAND, distance_band, is_weekend, time_band


def with_time_band(trips: DataFrame) -> DataFrame:
    """trip_id, scheduled_time, time_band (peak 7-9 and 17-19, midday 10-16, else off_peak)."""
    return trips.select("trip_id", "scheduled_time", time_band("scheduled_time").alias("time_band"))


def with_weekend(trips: DataFrame) -> DataFrame:
    """trip_id, is_weekend: scheduled on a Saturday or Sunday."""
    return trips.select("trip_id", is_weekend("scheduled_time").alias("is_weekend"))


def with_distance_band(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """trip_id, distance_km of its route, distance_band (long > 120, medium > 60, else short).

    The route table is the network's, a few hundred rows that do not grow
    with traffic; adaptive execution broadcasts it from its measured size.
    """
    return trips.select("trip_id", "route_id").join(
        routes.select("route_id", "distance_km"), "route_id"
    ).select("trip_id", "distance_km", distance_band("distance_km").alias("distance_band"))


def with_fuel_rate(fuel: DataFrame, routes: DataFrame, band=FUEL_RATE_BAND) -> DataFrame:
    """Each bill's cost per route kilometre, flagged outside the expected band (bounds in band).

    The rate is null for a zero distance; negative distances give negative rates.
    """
    lo, hi = band
    joined = fuel.select("expense_id", "route_id", "fuel_cost").join(
        routes.select("route_id", "distance_km"), "route_id"
    )
    rate = F.when(
        F.col("distance_km") != 0,
        F.col("fuel_cost").cast("double") / F.col("distance_km").cast("double"),
    )
    return joined.select(
        "expense_id",
        "route_id",
        rate.alias("cost_per_km"),
        ((rate < lo) | (rate > hi)).alias("out_of_band"),
    )


def trip_features(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Every trip with its distance, time and weekend labels (for the models and band reports)."""
    return trips.join(routes.select("route_id", "distance_km"), "route_id").select(
        "trip_id",
        "route_id",
        "delay_minutes",
        "scheduled_time",
        distance_band("distance_km").alias("distance_band"),
        time_band("scheduled_time").alias("time_band"),
        is_weekend("scheduled_time").alias("is_weekend"),
    )
