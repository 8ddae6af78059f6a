"""The tables behind the dashboard charts (the drawing itself is left to the BI tool).

Each is a report narrowed to the columns its chart shows, or a small
aggregate over a report's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslane.functions.rounding import round_ratio
from buslane.operators import reports

OCCUPANCY_LINE_PCT = 50


def delay_ranking(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """The delay chart: the ten most delayed route names and their mean delay."""
    return reports.delayed_routes(trips, routes).select("route_name", "avg_delay")


def hourly_load(trips: DataFrame, loads: DataFrame) -> DataFrame:
    """The hourly chart: mean head count for every hour that has head counts, in hour order."""
    return (
        reports.hourly_passengers(trips, loads)
        .select("hour_of_day", "avg_passengers")
        .orderBy("hour_of_day")
    )


def route_status(trips: DataFrame, routes: DataFrame, loads: DataFrame) -> DataFrame:
    """The status chart: each route name graded, grouped by name only."""
    return reports.graded_routes(trips, routes, loads, by_distance=False)


def status_distribution(status: DataFrame) -> DataFrame:
    """Route names per grade and each grade's share of all names (1 dp).

    Grades that no name has get no row; shares need not add up to 100.
    """
    counts = status.groupBy("performance_status").agg(F.count(F.lit(1)).alias("route_count"))
    # At most three rows: one per grade, so this window runs over a tiny input.
    total = F.sum("route_count").over(Window.partitionBy())
    return counts.select(
        "performance_status",
        "route_count",
        round_ratio(F.col("route_count") * 100, total, 1).alias("share_pct"),
    ).orderBy("performance_status")


def occupancy_ranking(loads, trips, routes, buses) -> DataFrame:
    """The occupancy chart: the ten lowest occupancies, a name once per capacity it held."""
    return reports.underutilized_routes(loads, trips, routes, buses).select(
        "route_name", "occupancy_pct"
    )


def occupancy_flags(ranking: DataFrame, threshold: float = OCCUPANCY_LINE_PCT) -> DataFrame:
    """One bar per name at the mean of its ranked occupancies, flagged below the line."""
    bars = ranking.groupBy("route_name").agg(F.avg("occupancy_pct").alias("occupancy_pct"))
    return bars.select(
        "route_name", "occupancy_pct", (F.col("occupancy_pct") < threshold).alias("below_threshold")
    ).orderBy("occupancy_pct", "route_name")


def hub_totals(routes: DataFrame) -> DataFrame:
    """The hub chart: routes and kilometres per origin town."""
    return reports.hub_coverage(routes).select(
        "district_hub", "routes_originating", "total_km_covered"
    )
