"""Operational analyses over the published (or clean) tables.

Like the reports, every analysis aggregates the large tables by trip or
route before it touches the route or stop tables, so joins see per-route
summaries instead of rows; hot routes and the central terminus are
combined map-side by the partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslane.functions.bands import distance_band, is_weekend, time_band
from buslane.functions.rounding import round_ratio
from buslane.operators.reports import loads_per_trip, route_loads, route_profit_corrected, trip_loads
from buslane.plans.staging import staged

ON_TIME_MAX_DELAY = 5
LATE_REPORT_HOURS = 24
OUTLIER_SIGMAS = 3
HEAVY_STOP_SHARE = 0.01


def _month(col: str) -> F.Column:
    return F.trunc(F.col(col).cast("date"), "month")


def on_time_performance(trips: DataFrame, routes: DataFrame, max_delay: int = ON_TIME_MAX_DELAY):
    """Per route name: trips, on_time (delay <= 5 minutes, early counts), on_time_pct (1 dp)."""
    per_route = trips.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("delay_minutes") <= max_delay).alias("on_time"),
    )
    per_name = (
        per_route.join(routes.select("route_id", "route_name"), "route_id")
        .groupBy("route_name")
        .agg(F.sum("trips").alias("trips"), F.sum("on_time").alias("on_time"))
    )
    return per_name.select(
        "route_name",
        "trips",
        "on_time",
        round_ratio(F.col("on_time") * 100, "trips", 1).alias("on_time_pct"),
    )


def late_reports(clean_trips: DataFrame, hours: int = LATE_REPORT_HOURS) -> DataFrame:
    """Per route_id (null is a group): reports, those logged more than a day after arrival, share."""
    late = F.timestamp_diff("MICROSECOND", F.col("actual_time"), F.col("logged_at")) > (
        hours * 3600 * 1_000_000
    )
    grouped = clean_trips.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(late).alias("late_reports")
    )
    return grouped.select(
        "route_id",
        "reports",
        "late_reports",
        round_ratio(F.col("late_reports") * 100, "reports", 1).alias("late_pct"),
    )


def _since_midnight(date_col: str, time_col: str) -> F.Column:
    """Microseconds from the start of the day to a timestamp_ntz."""
    return F.timestamp_diff("MICROSECOND", F.col(date_col).cast("timestamp_ntz"), F.col(time_col))


def service_headways(trips: DataFrame) -> DataFrame:
    """Per route and service day with two or more departures: gaps between neighbours, minutes.

    The mean gap telescopes to (last - first) / (departures - 1). For the
    longest gap each route-day is split by minute of departure, so a very
    busy route never lands in one task: gaps between neighbours inside a
    minute come from a window over that minute's departures, and gaps
    across minutes from each minute's first and last departure, ordered
    over at most 1,440 minute rows per day. Neighbours in departure order
    are either in the same minute or in adjacent non-empty minutes, so
    both kinds together are exactly the gaps of the day.
    """
    day = trips.select(
        "route_id",
        F.col("scheduled_time").cast("date").alias("service_date"),
        "scheduled_time",
        "trip_id",
    ).withColumn("_t", _since_midnight("service_date", "scheduled_time")).withColumn(
        "_minute", F.floor(F.col("_t") / 60_000_000)
    )
    inside = Window.partitionBy("route_id", "service_date", "_minute").orderBy("scheduled_time", "trip_id")
    within = day.withColumn("_gap", F.col("_t") - F.lag("_t").over(inside))
    minutes = within.groupBy("route_id", "service_date", "_minute").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.max("_gap").alias("_inner"),
    )
    across = Window.partitionBy("route_id", "service_date").orderBy("_minute")
    linked = minutes.withColumn("_cross", F.col("_first") - F.lag("_last").over(across))
    grouped = linked.groupBy("route_id", "service_date").agg(
        F.sum("_n").alias("departures"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.greatest(F.max("_inner"), F.max("_cross")).alias("_max_gap"),
    )
    return grouped.where(F.col("departures") >= 2).select(
        "route_id",
        "service_date",
        "departures",
        ((F.col("_last") - F.col("_first")) / F.lit(60_000_000.0) / (F.col("departures") - 1)).alias(
            "avg_headway"
        ),
        (F.col("_max_gap") / F.lit(60_000_000.0)).alias("max_headway"),
    )


def delay_outlier_trips(trips: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Trips more than three population standard deviations above their route's mean delay.

    The per-route statistics are written first: Spark then knows that they are
    small and need not shuffle the trips to join them.
    """
    stats = trips.groupBy("route_id").agg(
        F.avg("delay_minutes").alias("route_mean"),
        F.stddev_pop("delay_minutes").alias("_sd"),
    )
    joined = trips.select("trip_id", "route_id", "delay_minutes").join(staged(stats, "route_delays"), "route_id")
    return joined.where(
        (F.col("_sd") > 0) & (F.col("delay_minutes") > F.col("route_mean") + sigmas * F.col("_sd"))
    ).select(
        "trip_id",
        "route_id",
        "delay_minutes",
        "route_mean",
        ((F.col("delay_minutes") - F.col("route_mean")) / F.col("_sd")).alias("z"),
    )


def fuel_bill_outliers(fuel: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Fuel bills more than three population standard deviations above their route's mean cost.

    Bills several times the usual cost are typing or billing errors as
    often as real spend; this lists them for review. The per-route statistics
    are written first, so that the bills need no shuffle to meet them.
    """
    stats = fuel.groupBy("route_id").agg(
        F.avg(F.col("fuel_cost").cast("double")).alias("route_mean"),
        F.stddev_pop(F.col("fuel_cost").cast("double")).alias("_sd"),
    )
    cost = F.col("fuel_cost").cast("double")
    joined = fuel.select("expense_id", "route_id", "fuel_cost").join(staged(stats, "route_bills"), "route_id")
    return joined.where((F.col("_sd") > 0) & (cost > F.col("route_mean") + sigmas * F.col("_sd"))).select(
        "expense_id",
        "route_id",
        "fuel_cost",
        "route_mean",
        ((cost - F.col("route_mean")) / F.col("_sd")).alias("z"),
    )


def delay_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per route: exact trip count and approximate 50th, 90th and 99th percentile delays.

    percentile_approx keeps a mergeable quantile summary per route, so a
    route with a third of all trips is summarised map-side; with the
    default accuracy a returned value's rank is within 1/10000 of the trips.
    """
    q = F.percentile_approx("delay_minutes", [0.5, 0.9, 0.99], accuracy)
    grouped = trips.groupBy("route_id").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return grouped.select(
        "route_id",
        "trips",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def stop_distinct_trips(loads: DataFrame) -> DataFrame:
    """Per stop: head-count rows and about how many distinct trips were counted there.

    A sketch per stop keeps the (stop, trip) pairs out of the shuffle. With
    16,384 registers its error stays near one percent, and small counts are
    nearly exact.
    """
    trips = F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", F.lit(14)))
    return loads.groupBy("stop_id").agg(F.count(F.lit(1)).alias("load_rows"), trips.cast("double").alias("distinct_trips"))


def top_stops_share(loads: DataFrame, share: float = HEAVY_STOP_SHARE) -> DataFrame:
    """Stops holding at least 1% of all head counts, with their share in percent.

    Counts per stop are exact (partial aggregates; one row per stop of the
    network), so the share is exact too; the total comes from a window over
    those per-stop rows.
    """
    per_stop = loads.groupBy("stop_id").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    with_total = per_stop.withColumn("_total", total)
    return with_total.where(F.col("n") >= F.col("_total") * share).select(
        "stop_id", (F.col("n") * 100.0 / F.col("_total")).alias("share_pct")
    )


def route_daily_summary(trips: DataFrame, loads: DataFrame, fuel: DataFrame) -> DataFrame:
    """Per route and service date with a trip or a bill: trips, delay, head counts and fuel."""
    day_trips = trips.select(
        "trip_id", "route_id", F.col("scheduled_time").cast("date").alias("service_date"), "delay_minutes"
    )
    trip_side = day_trips.groupBy("route_id", "service_date").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("delay_minutes").alias("avg_delay")
    )
    load_side = (
        day_trips.select("trip_id", "route_id", "service_date")
        .join(loads_per_trip(loads), "trip_id")
        .groupBy("route_id", "service_date")
        .agg(F.sum("load_rows").alias("load_rows"), F.sum("passengers").alias("passengers"))
    )
    fuel_side = fuel.groupBy("route_id", F.col("date").alias("service_date")).agg(
        F.count(F.lit(1)).alias("fuel_bills"), F.sum("fuel_cost").alias("fuel_cost")
    )
    keys = ["route_id", "service_date"]
    joined = trip_side.join(load_side, keys, "left").join(fuel_side, keys, "full")
    return joined.select(
        "route_id",
        "service_date",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        "avg_delay",
        F.coalesce("load_rows", F.lit(0)).cast("bigint").alias("load_rows"),
        F.coalesce("passengers", F.lit(0)).cast("bigint").alias("passengers"),
        F.coalesce("fuel_bills", F.lit(0)).cast("bigint").alias("fuel_bills"),
        F.coalesce("fuel_cost", F.lit(0)).cast("decimal(20,2)").alias("fuel_cost"),
    )


def route_monthly_rollup(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Trips and mean delay (2 dp) per route name and month, per name, and in total."""
    per_route = trips.groupBy("route_id", _month("scheduled_time").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("delay_minutes").cast("bigint").alias("s")
    )
    named = per_route.join(routes.select("route_id", "route_name"), "route_id")
    rolled = named.rollup("route_name", "month").agg(F.sum("n").alias("trips"), F.sum("s").alias("s"))
    return rolled.select("route_name", "month", "trips", round_ratio("s", "trips", 2).alias("avg_delay"))


def stop_boardings(loads: DataFrame, stops: DataFrame) -> DataFrame:
    """Per stop with head counts: rows, passengers and the exact mean, busiest first."""
    per_stop = loads.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("load_rows"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
    )
    return (
        per_stop.join(stops.select("stop_id", "stop_name"), "stop_id")
        .select(
            "stop_id",
            "stop_name",
            "load_rows",
            "passengers",
            (F.col("passengers") / F.col("load_rows")).alias("avg_passengers"),
        )
        .orderBy(F.desc("load_rows"), "stop_id")
    )


def fleet_by_route(buses: DataFrame, routes: DataFrame) -> DataFrame:
    """Per published route: buses, seats, capacity range and the sorted distinct bus types."""
    fleet = buses.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("buses"),
        F.sum("capacity").cast("bigint").alias("total_seats"),
        F.min("capacity").alias("min_capacity"),
        F.max("capacity").alias("max_capacity"),
        F.array_sort(F.collect_set("bus_type")).alias("bus_types"),
    )
    joined = routes.select("route_id", "route_name").join(fleet, "route_id", "left")
    return joined.select(
        "route_id",
        "route_name",
        F.coalesce("buses", F.lit(0)).cast("bigint").alias("buses"),
        F.coalesce("total_seats", F.lit(0)).cast("bigint").alias("total_seats"),
        "min_capacity",
        "max_capacity",
        F.coalesce("bus_types", F.array().cast("array<string>")).alias("bus_types"),
    )


def _round_money_mean(total: F.Column, count: F.Column) -> F.Column:
    """total / count rounded half away from zero to 2 dp, as decimal(20,2)."""
    cents = (total * 100).cast("decimal(38,0)")
    return (round_ratio(cents, count, 0).cast("decimal(38,0)") / 100).cast("decimal(20,2)")


def fuel_cost_monthly(fuel: DataFrame) -> DataFrame:
    """Per route and month: bills, exact total and mean cost per bill (2 dp)."""
    grouped = fuel.groupBy("route_id", _month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("fuel_cost").cast("decimal(20,2)").alias("total_cost"),
    )
    return grouped.select(
        "route_id",
        "month",
        "bills",
        "total_cost",
        _round_money_mean(F.col("total_cost"), F.col("bills")).alias("avg_cost"),
    )


def fuel_per_passenger(fuel, routes, trips, loads) -> DataFrame:
    """Fuel spend per passenger per route name, each bill and head count counted once."""
    totals = route_profit_corrected(fuel, routes, trips, loads)
    return totals.select(
        "route_name",
        "total_fuel_cost",
        "total_passengers",
        F.when(
            F.col("total_passengers") != 0,
            F.col("total_fuel_cost").cast("double") / F.col("total_passengers"),
        ).alias("fuel_per_passenger"),
    )


def passenger_km(loads, trips, routes) -> DataFrame:
    """Per route name: head-count rows and passenger kilometres over the full route length."""
    per_route = route_loads(trips, loads).join(routes.select("route_id", "route_name", "distance_km"), "route_id")
    return per_route.groupBy("route_name").agg(
        F.sum("load_rows").cast("bigint").alias("load_rows"),
        F.sum(F.col("passengers") * F.col("distance_km")).cast("bigint").alias("passenger_km"),
    )


def capacity_shortfall(loads, trips, buses) -> DataFrame:
    """Head counts above the largest bus assigned to the trip's route.

    The largest capacity per route is written first, so that the trips need
    no shuffle on route_id to get it; then the head counts meet the trips on
    trip_id, and only counts above that capacity are kept.
    """
    biggest = staged(buses.groupBy("route_id").agg(F.max("capacity").alias("max_capacity")), "route_capacities")
    trip_cap = trips.select("trip_id", "route_id").join(biggest, "route_id")
    return (
        loads.select("load_id", "trip_id", "passenger_count")
        .join(trip_cap, "trip_id")
        .where(F.col("passenger_count") > F.col("max_capacity"))
        .select("load_id", "trip_id", "route_id", "passenger_count", "max_capacity")
    )


def weekend_effect(loads, trips, routes) -> DataFrame:
    """Per route name: mean head count on weekday trips, on weekend trips, and the difference."""
    per_trip = trip_loads(trips, loads, "route_id", is_weekend("scheduled_time").alias("weekend"))
    per_route = per_trip.groupBy("route_id").agg(
        F.sum(F.when(~F.col("weekend"), F.col("load_rows"))).alias("wd_n"),
        F.sum(F.when(~F.col("weekend"), F.col("passengers"))).alias("wd_s"),
        F.sum(F.when(F.col("weekend"), F.col("load_rows"))).alias("we_n"),
        F.sum(F.when(F.col("weekend"), F.col("passengers"))).alias("we_s"),
    )
    per_name = (
        per_route.join(routes.select("route_id", "route_name"), "route_id")
        .groupBy("route_name")
        .agg(*[F.sum(c).alias(c) for c in ("wd_n", "wd_s", "we_n", "we_s")])
    )
    weekday = F.when(F.col("wd_n") > 0, F.col("wd_s") / F.col("wd_n"))
    weekend = F.when(F.col("we_n") > 0, F.col("we_s") / F.col("we_n"))
    return per_name.select(
        "route_name",
        weekday.alias("weekday_avg"),
        weekend.alias("weekend_avg"),
        (weekend - weekday).alias("uplift"),
    )


def time_band_load(loads, trips) -> DataFrame:
    """Per time band of the trip: head-count rows and the mean head count (1 dp)."""
    per_trip = trip_loads(trips, loads, time_band("scheduled_time").alias("time_band"))
    grouped = per_trip.groupBy("time_band").agg(
        F.sum("load_rows").alias("load_rows"), F.sum("passengers").alias("_s")
    )
    return grouped.select("time_band", "load_rows", round_ratio("_s", "load_rows", 1).alias("avg_passengers"))


def distance_band_delay(trips, routes) -> DataFrame:
    """Per distance band and time band: trips and the mean delay (2 dp)."""
    labelled = trips.join(routes.select("route_id", "distance_km"), "route_id").select(
        distance_band("distance_km").alias("distance_band"),
        time_band("scheduled_time").alias("time_band"),
        "delay_minutes",
    )
    grouped = labelled.groupBy("distance_band", "time_band").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("delay_minutes").cast("bigint").alias("_s")
    )
    return grouped.select("distance_band", "time_band", "trips", round_ratio("_s", "trips", 2).alias("avg_delay"))


def bus_type_mix(buses: DataFrame) -> DataFrame:
    """Buses per type and each type's share of the fleet (1 dp)."""
    counts = buses.groupBy("bus_type").agg(F.count(F.lit(1)).alias("buses"))
    # One row per bus type (five known types), so this window is tiny.
    total = F.sum("buses").over(Window.partitionBy())
    return counts.select(
        "bus_type", "buses", round_ratio(F.col("buses") * 100, total, 1).alias("share_pct")
    )


def stop_position_load(loads, trips, route_stops) -> DataFrame:
    """Mean head count by the stop's position on the trip's route (loads off the route left out)."""
    per_route_stop = (
        loads.select("trip_id", "stop_id", "passenger_count")
        .join(trips.select("trip_id", "route_id"), "trip_id")
        .groupBy("route_id", "stop_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("passenger_count").cast("bigint").alias("s"))
    )
    positions = route_stops.select("route_id", "stop_id", "stop_order")
    grouped = per_route_stop.join(positions, ["route_id", "stop_id"]).groupBy("stop_order").agg(
        F.sum("n").alias("load_rows"), F.sum("s").alias("_s")
    )
    return grouped.select("stop_order", "load_rows", (F.col("_s") / F.col("load_rows")).alias("avg_passengers"))


def route_name_conflicts(routes: DataFrame) -> DataFrame:
    """Route names carried by two or more route ids, with the ids and distinct distances."""
    grouped = routes.groupBy("route_name").agg(
        F.array_sort(F.collect_set("route_id")).alias("route_ids"),
        F.array_sort(F.collect_set("distance_km")).alias("distances"),
    )
    return grouped.where(F.size("route_ids") >= 2)


def trip_upsert_winner(trips: DataFrame) -> DataFrame:
    """One row per trip_id: the latest report (ties: later actual, scheduled, delay, route).

    max over a struct compares field by field with null lowest; being an
    aggregate, it is combined map-side, so a trip re-sent many times costs
    one row per partition before the shuffle.
    """
    order = F.struct("logged_at", "actual_time", "scheduled_time", "delay_minutes", "route_id")
    best = trips.groupBy("trip_id").agg(F.max(order).alias("_w"))
    return best.select(
        "trip_id",
        F.col("_w.route_id").alias("route_id"),
        F.col("_w.scheduled_time").alias("scheduled_time"),
        F.col("_w.actual_time").alias("actual_time"),
        F.col("_w.delay_minutes").alias("delay_minutes"),
        F.col("_w.logged_at").alias("logged_at"),
    )


def load_upsert_winner(loads: DataFrame) -> DataFrame:
    """One row per load_id: the latest recount (ties: greater count, trip_id, stop_id)."""
    order = F.struct("logged_at", "passenger_count", "trip_id", "stop_id")
    best = loads.groupBy("load_id").agg(F.max(order).alias("_w"))
    return best.select(
        "load_id",
        F.col("_w.trip_id").alias("trip_id"),
        F.col("_w.stop_id").alias("stop_id"),
        F.col("_w.passenger_count").alias("passenger_count"),
        F.col("_w.logged_at").alias("logged_at"),
    )


def trip_resend_audit(clean_trips: DataFrame) -> DataFrame:
    """Trips reported more than once with different content, and how the delay moved.

    delay_change = delay of the report the upsert keeps minus delay of the
    earliest report (same ordering, least first). Exact copies are one version.
    """
    order = F.struct("logged_at", "actual_time", "scheduled_time", "delay_minutes", "route_id")
    versions = clean_trips.distinct()
    grouped = versions.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        F.max(order).alias("_last"),
        F.min(order).alias("_first"),
    )
    return grouped.where(F.col("versions") >= 2).select(
        "trip_id",
        "versions",
        "first_logged_at",
        "last_logged_at",
        (F.col("_last.delay_minutes") - F.col("_first.delay_minutes")).alias("delay_change"),
    )


def dashboard_measures(p: dict[str, DataFrame], fare: int = 15) -> DataFrame:
    """page, measure, value: the headline figures of the four dashboard pages.

    route_overview, delay_analysis, passenger_load and financial_summary;
    every figure is one aggregate over a published table (fuel and
    passengers each counted once), so the whole sheet is a handful of
    single-pass jobs unioned into about twenty rows.
    """
    routes, buses, trips, loads, fuel = (
        p["routes"], p["buses"], p["trips"], p["passenger_load"], p["fuel_expenses"]
    )

    def sheet(page: str, df: DataFrame, measures: dict) -> DataFrame:
        wide = df.agg(*[F.coalesce(expr.cast("double"), F.lit(0.0)).alias(name) for name, expr in measures.items()])
        long = wide.unpivot([], list(measures), "measure", "value")
        return long.select(F.lit(page).alias("page"), "measure", "value")

    overview = sheet("route_overview", routes, {
        "routes": F.count(F.lit(1)),
        "route_names": F.count_distinct("route_name"),
        "origin_hubs": F.count_distinct("start_stop"),
        "total_route_km": F.sum("distance_km"),
        "avg_route_km": F.avg("distance_km"),
    })
    fleet = sheet("route_overview", buses, {
        "buses": F.count(F.lit(1)),
        "total_seats": F.sum("capacity"),
        "avg_capacity": F.avg("capacity"),
    })
    delays = sheet("delay_analysis", trips, {
        "trips": F.count(F.lit(1)),
        "avg_delay": F.avg("delay_minutes"),
        "max_delay": F.max("delay_minutes"),
        "on_time_pct": F.avg((F.col("delay_minutes") <= ON_TIME_MAX_DELAY).cast("double")) * 100,
        "over_20_min_pct": F.avg((F.col("delay_minutes") > 20).cast("double")) * 100,
    })
    load = sheet("passenger_load", loads, {
        "load_rows": F.count(F.lit(1)),
        "passengers": F.sum("passenger_count"),
        "avg_passengers": F.avg("passenger_count"),
        "max_passengers": F.max("passenger_count"),
        "stops_served": F.count_distinct("stop_id"),
    })
    money = sheet("financial_summary", fuel, {
        "fuel_bills": F.count(F.lit(1)),
        "total_fuel_cost": F.sum("fuel_cost"),
        "avg_bill": F.avg("fuel_cost"),
    })
    revenue = sheet("financial_summary", loads, {
        "estimated_revenue": F.sum("passenger_count") * fare,
    })
    return overview.unionByName(fleet).unionByName(delays).unionByName(load).unionByName(money).unionByName(revenue)
