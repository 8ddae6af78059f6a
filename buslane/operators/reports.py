"""The six operations reports, over the published tables.

The reports group by route *name*, and names are not unique: routes that
share a name are merged. Every report aggregates by ``route_id`` (or trip)
first and only then joins the small route table, so the large tables are
never joined to anything wider than a per-route summary.

Two reports pair rows of two fact tables through the route: the occupancy
report pairs each head count with every bus of its route, and the profit
report pairs each head count with every fuel bill of its route. Those
pairs grow with the product of the tables; here they are never built.
Per route we keep counts and sums of each side and combine them
(eager aggregation): the mean over load x bus pairs is
sum(Ls * Bn) / sum(Ln * Bn), the paired fuel total is sum(Fs * Ln) and the
paired passenger total sum(Ls * Fn).

Means are rounded half away from zero on the exact fraction
(buslane.functions.round_ratio). Ties in the ranked reports are broken by
the name (then capacity) ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.functions.rounding import round_ratio

FARE_RUPEES = 15
TOP_K = 10
# Grade thresholds of the performance report (minutes of delay, passengers per count).
GOOD_MAX_DELAY = 10
GOOD_MIN_PASSENGERS = 25
POOR_MIN_DELAY = 20
POOR_MAX_PASSENGERS = 20


def loads_per_trip(loads: DataFrame) -> DataFrame:
    """trip_id, load_rows, passengers: head counts summed per trip (map-side combined)."""
    return loads.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("load_rows"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
    )


def trip_loads(trips: DataFrame, loads: DataFrame, *trip_columns) -> DataFrame:
    """Each trip having head counts, with the chosen trip columns, load_rows and passengers.

    The inner join keeps only trips with at least one head count, as a
    row-level join of head counts to trips would.
    """
    return trips.select("trip_id", *trip_columns).join(loads_per_trip(loads), "trip_id")


def route_loads(trips: DataFrame, loads: DataFrame) -> DataFrame:
    """route_id, load_rows, passengers, weighted_delay (delay summed over load rows)."""
    per_trip = trip_loads(trips, loads, "route_id", "delay_minutes")
    return per_trip.groupBy("route_id").agg(
        F.sum("load_rows").alias("load_rows"),
        F.sum("passengers").alias("passengers"),
        F.sum(F.col("delay_minutes").cast("bigint") * F.col("load_rows")).alias("weighted_delay"),
    )


def _wide(col: str):
    """A count or sum widened before multiplying, so products of large totals cannot overflow."""
    return F.col(col).cast("decimal(38,0)")


def _names(routes: DataFrame, *extra) -> DataFrame:
    return routes.select("route_id", "route_name", *extra)


def route_delays(trips: DataFrame, *keys: str) -> DataFrame:
    """route_id, delay_sum, max_delay, trips; further keys split the sums."""
    return trips.groupBy("route_id", *keys).agg(
        F.sum("delay_minutes").cast("bigint").alias("delay_sum"),
        F.max("delay_minutes").alias("max_delay"),
        F.count(F.lit(1)).alias("trips"),
    )


def delayed_routes(trips: DataFrame, routes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Route names with the highest mean trip delay (2 dp), their worst delay and trip count."""
    return rank_delays(route_delays(trips), routes, k)


def rank_delays(per_route: DataFrame, routes: DataFrame, k: int = TOP_K) -> DataFrame:
    """delayed_routes from the sums of route_delays()."""
    per_name = (
        per_route.join(_names(routes), "route_id")
        .groupBy("route_name")
        .agg(
            F.sum("delay_sum").alias("delay_sum"),
            F.max("max_delay").alias("max_delay"),
            F.sum("trips").alias("total_trips"),
        )
    )
    out = per_name.select(
        "route_name",
        round_ratio("delay_sum", "total_trips", 2).alias("avg_delay"),
        "max_delay",
        "total_trips",
    )
    return out.orderBy(F.desc("avg_delay"), F.asc("route_name")).limit(k)


def occupancy_by_capacity(loads, trips, routes, buses) -> DataFrame:
    """Mean head count and occupancy per route name and bus capacity, over load x bus pairs."""
    return occupancy(route_loads(trips, loads), routes, buses)


def occupancy(per_route: DataFrame, routes: DataFrame, buses: DataFrame) -> DataFrame:
    """occupancy_by_capacity from the sums of route_loads()."""
    fleet = buses.groupBy("route_id", "capacity").agg(F.count(F.lit(1)).alias("buses"))
    pairs = per_route.select("route_id", "load_rows", "passengers").join(fleet, "route_id").join(_names(routes), "route_id")
    grouped = pairs.groupBy("route_name", "capacity").agg(
        F.sum(_wide("passengers") * F.col("buses")).alias("pair_passengers"),
        F.sum(_wide("load_rows") * F.col("buses")).alias("pair_rows"),
    )
    return grouped.select(
        "route_name",
        round_ratio("pair_passengers", "pair_rows", 1).alias("avg_passengers"),
        "capacity",
        round_ratio(
            F.col("pair_passengers") * 100, F.col("pair_rows") * F.col("capacity"), 1
        ).alias("occupancy_pct"),
    )


def underutilized_routes(loads, trips, routes, buses, k: int = TOP_K) -> DataFrame:
    """The k route-name and capacity pairs with the lowest occupancy (not capped at 100)."""
    return lowest_occupancy(route_loads(trips, loads), routes, buses, k)


def lowest_occupancy(per_route: DataFrame, routes: DataFrame, buses: DataFrame, k: int = TOP_K) -> DataFrame:
    """underutilized_routes from the sums of route_loads()."""
    pairs = occupancy(per_route, routes, buses)
    return pairs.orderBy(F.asc("occupancy_pct"), F.asc("route_name"), F.asc("capacity")).limit(k)


def hourly_passengers(trips: DataFrame, loads: DataFrame) -> DataFrame:
    """hour_of_day of scheduled_time, avg_passengers (1 dp), total_trips = load rows."""
    return hour_means(trip_loads(trips, loads, F.hour("scheduled_time").alias("hour_of_day")))


def hour_means(sums: DataFrame) -> DataFrame:
    """hourly_passengers from sums of load_rows and passengers with their hour_of_day."""
    per_hour = sums.groupBy("hour_of_day").agg(
        F.sum("passengers").alias("passengers"), F.sum("load_rows").alias("total_trips")
    )
    return per_hour.select(
        "hour_of_day",
        round_ratio("passengers", "total_trips", 1).alias("avg_passengers"),
        "total_trips",
    )


def peak_hours(trips: DataFrame, loads: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k hours of the day with the highest mean head count; all dates pooled."""
    return busiest_hours(hourly_passengers(trips, loads), k)


def busiest_hours(means: DataFrame, k: int = TOP_K) -> DataFrame:
    """peak_hours from the means of every hour."""
    return means.orderBy(F.desc("avg_passengers"), F.asc("hour_of_day")).limit(k)


def route_profit(fuel, routes, trips, loads, fare: int = FARE_RUPEES, fan_out: bool = True):
    """Fuel cost against flat-fare revenue per route name.

    fan_out=True reproduces the operations report as it has always been
    computed: every fuel bill is paired with every head count of its route,
    so a route's fuel total is multiplied by its number of head counts and
    its passenger total by its number of bills. Names without such a pair
    have no row.

    fan_out=False counts each bill and each head count once; a name needs
    at least one bill and one head count over its route ids.
    """
    return profit(fuel, routes, route_loads(trips, loads), fare, fan_out)


def profit(fuel: DataFrame, routes: DataFrame, per_route: DataFrame, fare: int = FARE_RUPEES, fan_out: bool = True) -> DataFrame:
    """route_profit from the sums of route_loads()."""
    bills = fuel.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum(F.col("fuel_cost").cast("decimal(38,2)")).alias("fuel_sum"),
    )
    per_route = per_route.select("route_id", "load_rows", "passengers")
    if fan_out:
        pairs = bills.join(per_route, "route_id")
        fuel_total = F.sum(F.col("fuel_sum") * F.col("load_rows").cast("decimal(20,0)"))
        passenger_total = F.sum(_wide("passengers") * F.col("bills"))
        having = F.lit(True)
    else:
        pairs = bills.join(per_route, "route_id", "full")
        fuel_total = F.coalesce(F.sum("fuel_sum"), F.lit(0))
        passenger_total = F.coalesce(F.sum("passengers"), F.lit(0))
        having = (F.col("_bills") > 0) & (F.col("_load_rows") > 0)
    grouped = (
        pairs.join(_names(routes), "route_id")
        .groupBy("route_name")
        .agg(
            fuel_total.cast("decimal(38,2)").alias("total_fuel_cost"),
            passenger_total.cast("bigint").alias("total_passengers"),
            F.coalesce(F.sum("bills"), F.lit(0)).alias("_bills"),
            F.coalesce(F.sum("load_rows"), F.lit(0)).alias("_load_rows"),
        )
        .where(having)
    )
    revenue = F.col("total_passengers") * F.lit(fare)
    out = grouped.select(
        "route_name",
        "total_fuel_cost",
        "total_passengers",
        revenue.cast("bigint").alias("estimated_revenue"),
        (revenue.cast("decimal(38,2)") - F.col("total_fuel_cost"))
        .cast("decimal(38,2)")
        .alias("net_profit"),
    )
    return out.orderBy(F.desc("net_profit"), F.asc("route_name"))


def route_profit_corrected(fuel, routes, trips, loads, fare: int = FARE_RUPEES):
    """route_profit with each bill and each head count counted once."""
    return route_profit(fuel, routes, trips, loads, fare=fare, fan_out=False)


def _grade(delay_sum, rows, passengers):
    """Good / Poor / Average from unrounded means, compared exactly as integers."""
    d, n, p = F.col(delay_sum), F.col(rows), F.col(passengers)
    good = (d < n * GOOD_MAX_DELAY) & (p > n * GOOD_MIN_PASSENGERS)
    poor = (d > n * POOR_MIN_DELAY) | (p < n * POOR_MAX_PASSENGERS)
    return F.when(good, "Good").when(poor, "Poor").otherwise("Average")


def graded_routes(trips, routes, loads, by_distance: bool = True) -> DataFrame:
    """Mean delay and head count over a name's load rows, graded Good, Average or Poor.

    A trip weighs once per head count, so the mean delay differs from the
    delay report's. by_distance=True groups by name and distance, False by name only.
    """
    return grades(route_loads(trips, loads), routes, by_distance)


def grades(per_route: DataFrame, routes: DataFrame, by_distance: bool = True) -> DataFrame:
    """graded_routes from the sums of route_loads()."""
    keys = ["route_name", "distance_km"] if by_distance else ["route_name"]
    per_route = per_route.join(_names(routes, "distance_km"), "route_id")
    grouped = per_route.groupBy(*keys).agg(
        F.sum("weighted_delay").alias("d"),
        F.sum("load_rows").alias("n"),
        F.sum("passengers").alias("p"),
    )
    cols = [
        "route_name",
        round_ratio("d", "n", 1).alias("avg_delay"),
        round_ratio("p", "n", 1).alias("avg_passengers"),
    ]
    if by_distance:
        cols.append("distance_km")
    cols.append(_grade("d", "n", "p").alias("performance_status"))
    return grouped.select(*cols)


def route_performance(trips, routes, loads) -> DataFrame:
    """Grades per route name and distance, ordered by grade then mean delay."""
    return order_grades(graded_routes(trips, routes, loads, by_distance=True))


def order_grades(graded: DataFrame) -> DataFrame:
    return graded.orderBy("performance_status", "avg_delay", "route_name", "distance_km")


def hub_coverage(routes: DataFrame) -> DataFrame:
    """Routes, mean distance (1 dp) and total kilometres per origin town."""
    grouped = routes.groupBy(F.col("start_stop").alias("district_hub")).agg(
        F.count(F.lit(1)).alias("routes_originating"),
        F.sum("distance_km").cast("bigint").alias("total_km_covered"),
    )
    return grouped.select(
        "district_hub",
        "routes_originating",
        round_ratio("total_km_covered", "routes_originating", 1).alias("avg_route_distance"),
        "total_km_covered",
    ).orderBy(F.desc("routes_originating"), F.asc("district_hub"))


# Names compared ignoring case and accents, like a database's default collation.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def delayed_routes_ci(trips, routes, k: int = TOP_K) -> DataFrame:
    """delayed_routes with names equal ignoring case and accents merged.

    The group shows its smallest spelling in code-point order.
    """
    per_name = (
        route_delays(trips).join(_names(routes), "route_id")
        .groupBy(F.collate("route_name", CASE_ACCENT_INSENSITIVE).alias("_group"))
        .agg(
            F.min("route_name").alias("route_name"),
            F.sum("delay_sum").alias("delay_sum"),
            F.max("max_delay").alias("max_delay"),
            F.sum("trips").alias("total_trips"),
        )
    )
    out = per_name.select(
        "route_name",
        round_ratio("delay_sum", "total_trips", 2).alias("avg_delay"),
        "max_delay",
        "total_trips",
    )
    return out.orderBy(F.desc("avg_delay"), F.asc("route_name")).limit(k)


def hub_coverage_ci(routes: DataFrame) -> DataFrame:
    """hub_coverage with hub names equal ignoring case and accents merged."""
    grouped = routes.groupBy(
        F.collate("start_stop", CASE_ACCENT_INSENSITIVE).alias("_group")
    ).agg(
        F.min("start_stop").alias("district_hub"),
        F.count(F.lit(1)).alias("routes_originating"),
        F.sum("distance_km").cast("bigint").alias("total_km_covered"),
    )
    return grouped.select(
        "district_hub",
        "routes_originating",
        round_ratio("total_km_covered", "routes_originating", 1).alias("avg_route_distance"),
        "total_km_covered",
    ).orderBy(F.desc("routes_originating"), F.asc("district_hub"))
