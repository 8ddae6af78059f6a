"""Use of the fleet: how full each bus runs, and how many buses each route should have."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslane.functions.rounding import round_ratio
from buslane.operators.reports import loads_per_trip, route_loads


def current_duties(duties: DataFrame, trips: DataFrame, buses: DataFrame) -> DataFrame:
    """trip_id, bus_id: the bus that each trip got last.

    Duties without a published trip or bus don't count. Of the others the
    latest wins, then the greater duty_id, then the greater bus_id. The
    winner is a maximum, so repeated duties are combined before the shuffle.
    """
    known = duties.join(buses.select("bus_id"), "bus_id", "left_semi").join(trips.select("trip_id"), "trip_id", "left_semi")
    last = known.groupBy("trip_id").agg(F.max(F.struct("logged_at", "duty_id", "bus_id")).alias("_last"))
    return last.select("trip_id", F.col("_last.bus_id").alias("bus_id"))


def vehicle_occupancy(loads: DataFrame, trips: DataFrame, buses: DataFrame, duties: DataFrame) -> DataFrame:
    """Per bus: trips it ran, their head-count rows, mean head count and share of the seats taken (1 dp).

    The means are null for a bus without head counts. Duties and head counts
    meet on trip_id as one row per trip each; buses come in last.
    """
    driven = current_duties(duties, trips, buses).join(loads_per_trip(loads), "trip_id", "left")
    per_bus = driven.groupBy("bus_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("load_rows").alias("load_rows"), F.sum("passengers").alias("passengers")
    )
    return buses.select("bus_id", "bus_type", "capacity").join(per_bus, "bus_id", "left").select(
        "bus_id",
        "bus_type",
        "capacity",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("load_rows", F.lit(0)).cast("bigint").alias("load_rows"),
        round_ratio("passengers", "load_rows", 1).alias("avg_passengers"),
        round_ratio(F.col("passengers") * 100, F.col("load_rows") * F.col("capacity"), 1).alias("occupancy_pct"),
    )


def fleet_rebalance(routes: DataFrame, buses: DataFrame, trips: DataFrame, loads: DataFrame) -> DataFrame:
    """The present fleet shared among the routes in proportion to their passengers.

    Every route gets the whole part of its exact share; the buses left over
    go one each to the largest remainders, ties to the smaller route_id.
    Without any passenger each route keeps its buses. The windows over all
    routes hold one row per route of the network.
    """
    fleet = buses.groupBy("route_id").agg(F.count(F.lit(1)).alias("buses_now"))
    carried = route_loads(trips, loads).select("route_id", "passengers")
    everywhere = Window.partitionBy()
    shares = (
        routes.select("route_id", "route_name")
        .join(carried, "route_id", "left")
        .join(fleet, "route_id", "left")
        .na.fill(0, ["passengers", "buses_now"])
        .withColumns({"_all_buses": F.sum("buses_now").over(everywhere), "_all": F.sum("passengers").over(everywhere)})
        # Whole numbers throughout: remainders over the same total compare exactly.
        .withColumn("_due", F.col("passengers").cast("decimal(19,0)") * F.col("_all_buses").cast("decimal(19,0)"))
        .withColumn("_rest", F.when(F.col("_all") > 0, F.col("_due") % F.col("_all")))
        .withColumn("_whole", F.expr("CASE WHEN _all > 0 THEN _due div _all END"))
    )
    largest_first = Window.partitionBy().orderBy(F.desc("_rest"), "route_id")
    left_over = F.col("_all_buses") - F.sum("_whole").over(everywhere)
    extra = F.when(F.row_number().over(largest_first) <= left_over, 1).otherwise(0)
    proposed = F.when(F.col("_all") > 0, F.col("_whole") + extra).otherwise(F.col("buses_now"))
    return shares.withColumn("buses_proposed", proposed.cast("bigint")).select(
        "route_id", "route_name", "passengers", "buses_now", "buses_proposed",
        (F.col("buses_proposed") - F.col("buses_now")).alias("change"),
    )
