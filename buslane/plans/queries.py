"""Every report and check as a function of (spark, data_dir) returning a DataFrame.

data_dir is a folder holding one Parquet file per delivered table. Each
function builds its inputs lazily (raw, clean or published, see
buslane.plans.inputs) and returns an unevaluated DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane.operators import (
    charts,
    cleaning,
    closures,
    demand,
    enrich,
    fleet,
    knock_on,
    models,
    network,
    operations,
    publish,
    quality,
    reports,
    shifts,
)
from buslane.plans import jobs
from buslane.plans.inputs import clean_tables, published_tables, raw_tables
from buslane.plans.staging import staged
from buslane.sources.raw import read_raw
from buslane.streaming.bunching import BunchingAlerts
from buslane.streaming.ingest import HourlyDelay, IngestStream, RouteDayLoad
from buslane.tables import table_path


# ---- the six reports -------------------------------------------------------


def delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten route names with the highest mean trip delay (published trips and routes)."""
    p = published_tables(spark, data_dir)
    return reports.delayed_routes(p["trips"], p["routes"])


def underutilized_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten route-name and bus-capacity pairs with the lowest occupancy."""
    p = published_tables(spark, data_dir)
    return reports.underutilized_routes(p["passenger_load"], p["trips"], p["routes"], p["buses"])


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten hours of the day with the highest mean head count."""
    p = published_tables(spark, data_dir)
    return reports.peak_hours(p["trips"], p["passenger_load"])


def route_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel cost against flat-fare revenue per route name, bills paired with head counts."""
    p = published_tables(spark, data_dir)
    return reports.route_profit(p["fuel_expenses"], p["routes"], p["trips"], p["passenger_load"])


def route_profit_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel cost against flat-fare revenue per route name, each row counted once."""
    p = published_tables(spark, data_dir)
    return reports.route_profit_corrected(
        p["fuel_expenses"], p["routes"], p["trips"], p["passenger_load"]
    )


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good / Average / Poor per route name and distance."""
    p = published_tables(spark, data_dir)
    return reports.route_performance(p["trips"], p["routes"], p["passenger_load"])


def hub_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes and kilometres per origin town."""
    return reports.hub_coverage(published_tables(spark, data_dir)["routes"])


def delayed_routes_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay report with names compared ignoring case and accents."""
    p = published_tables(spark, data_dir)
    return reports.delayed_routes_ci(p["trips"], p["routes"])


def hub_coverage_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub coverage with town names compared ignoring case and accents."""
    return reports.hub_coverage_ci(published_tables(spark, data_dir)["routes"])


# ---- chart data ------------------------------------------------------------


def delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay chart's rows: name and mean delay of the ten most delayed names."""
    p = published_tables(spark, data_dir)
    return charts.delay_ranking(p["trips"], p["routes"])


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly chart's rows: mean head count for every hour with head counts."""
    p = published_tables(spark, data_dir)
    return charts.hourly_load(p["trips"], p["passenger_load"])


def route_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status chart's rows: the performance grade per route name only."""
    p = published_tables(spark, data_dir)
    return charts.route_status(p["trips"], p["routes"], p["passenger_load"])


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route names per grade and each grade's share."""
    return charts.status_distribution(route_status(spark, data_dir))


def occupancy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The occupancy chart's rows: the ten lowest occupancies without capacity."""
    p = published_tables(spark, data_dir)
    return charts.occupancy_ranking(p["passenger_load"], p["trips"], p["routes"], p["buses"])


def occupancy_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per name at the mean of its ranked occupancies, flagged below 50%."""
    return charts.occupancy_flags(occupancy_ranking(spark, data_dir))


def hub_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hub chart's rows: routes and kilometres per origin town."""
    return charts.hub_totals(published_tables(spark, data_dir)["routes"])


# ---- labels ----------------------------------------------------------------


def trips_time_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published trip's time band (peak, midday, off_peak)."""
    return enrich.with_time_band(published_tables(spark, data_dir)["trips"])


def trips_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published trip flagged when scheduled on a weekend."""
    return enrich.with_weekend(published_tables(spark, data_dir)["trips"])


def trips_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published trip with its route distance and distance band."""
    p = published_tables(spark, data_dir)
    return enrich.with_distance_band(p["trips"], p["routes"])


def fuel_rate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bill's fuel cost per route kilometre, flagged outside 2.5-4.0."""
    p = published_tables(spark, data_dir)
    return enrich.with_fuel_rate(p["fuel_expenses"], p["routes"])


# ---- cleaning --------------------------------------------------------------


def clean_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean routes table: the delivered one through the route cleaning rules."""
    return jobs.write_clean_table(spark, data_dir, "routes")


def clean_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean stops table: the delivered one through the stop cleaning rules."""
    return jobs.write_clean_table(spark, data_dir, "stops")


def clean_route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean route stops table: the delivered one through their cleaning rules."""
    return jobs.write_clean_table(spark, data_dir, "route_stops")


def clean_buses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean buses table: the delivered one through the bus cleaning rules."""
    return jobs.write_clean_table(spark, data_dir, "buses")


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trip reports table: the delivered one through the trip cleaning rules."""
    return jobs.write_clean_table(spark, data_dir, "trips")


def clean_passenger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean head counts table: the delivered one through their cleaning rules."""
    return jobs.write_clean_table(spark, data_dir, "passenger_load")


def clean_fuel_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean fuel bills table: the delivered one through their cleaning rules."""
    return jobs.write_clean_table(spark, data_dir, "fuel_expenses")


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each reported cleaning rule."""
    return cleaning.reject_counts(raw_tables(spark, data_dir))


def delay_recheck_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip reports whose stated delay disagrees with the gap between their times."""
    return cleaning.delay_disagreements(read_raw(spark, data_dir, "trips"))


# ---- quality ---------------------------------------------------------------


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, null cells and surplus copies per delivered table."""
    return quality.profile_tables(raw_tables(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of each delivered table."""
    return quality.null_counts(raw_tables(spark, data_dir))


def pk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values found in more than one clean row."""
    return quality.pk_violations(clean_tables(spark, data_dir))


def fk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose route, stop or trip has no parent row, per reference."""
    return quality.fk_violations(clean_tables(spark, data_dir))


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean values that break the typed schema, by table, column and rule."""
    return quality.column_violations(clean_tables(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per clean table and their total."""
    return quality.row_counts(clean_tables(spark, data_dir))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-back rows of the publish job per table and reason, from its quarantine table."""
    ts, manifest = jobs.published_snapshot(spark, data_dir)
    return publish.quarantine_summary(jobs.read_quarantine(ts, manifest))


# ---- operations ------------------------------------------------------------


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each route name's trips at most five minutes late."""
    p = published_tables(spark, data_dir)
    return operations.on_time_performance(p["trips"], p["routes"])


def late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, clean trip reports logged more than a day after arrival."""
    return operations.late_reports(clean_tables(spark, data_dir)["trips"])


def trip_resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips reported more than once with different content."""
    return operations.trip_resend_audit(clean_tables(spark, data_dir)["trips"])


def service_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive departures per route and service day."""
    return operations.service_headways(published_tables(spark, data_dir)["trips"])


def delay_outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips far above their route's usual delay."""
    return operations.delay_outlier_trips(published_tables(spark, data_dir)["trips"])


def fuel_bill_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel bills far above their route's usual cost."""
    return operations.fuel_bill_outliers(published_tables(spark, data_dir)["fuel_expenses"])


def delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile trip delay per route."""
    return operations.delay_quantiles(published_tables(spark, data_dir)["trips"])


def stop_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-count rows and distinct trips per stop."""
    return operations.stop_distinct_trips(published_tables(spark, data_dir)["passenger_load"])


def top_stops_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops holding at least one percent of all head counts."""
    return operations.top_stops_share(published_tables(spark, data_dir)["passenger_load"])


def route_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, delay, head counts and fuel per route and service day."""
    p = published_tables(spark, data_dir)
    return operations.route_daily_summary(p["trips"], p["passenger_load"], p["fuel_expenses"])


def route_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean delay per route name and month, with subtotals."""
    p = published_tables(spark, data_dir)
    return operations.route_monthly_rollup(p["trips"], p["routes"])


def stop_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head counts and passengers per stop, busiest first."""
    p = published_tables(spark, data_dir)
    return operations.stop_boardings(p["passenger_load"], p["stops"])


def fleet_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buses, seats, capacity range and bus types per published route."""
    p = published_tables(spark, data_dir)
    return operations.fleet_by_route(p["buses"], p["routes"])


def fuel_cost_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel bills and spend per route and month."""
    return operations.fuel_cost_monthly(published_tables(spark, data_dir)["fuel_expenses"])


def fuel_per_passenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel spend per passenger carried, per route name."""
    p = published_tables(spark, data_dir)
    return operations.fuel_per_passenger(p["fuel_expenses"], p["routes"], p["trips"], p["passenger_load"])


def passenger_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger kilometres per route name."""
    p = published_tables(spark, data_dir)
    return operations.passenger_km(p["passenger_load"], p["trips"], p["routes"])


def capacity_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head counts larger than the biggest bus of the trip's route."""
    p = published_tables(spark, data_dir)
    return operations.capacity_shortfall(p["passenger_load"], p["trips"], p["buses"])


def weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean head count per route name on weekday against weekend trips."""
    p = published_tables(spark, data_dir)
    return operations.weekend_effect(p["passenger_load"], p["trips"], p["routes"])


def time_band_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean head count per time band of the day."""
    p = published_tables(spark, data_dir)
    return operations.time_band_load(p["passenger_load"], p["trips"])


def distance_band_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per distance band and time band."""
    p = published_tables(spark, data_dir)
    return operations.distance_band_delay(p["trips"], p["routes"])


def bus_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buses per type and each type's share of the fleet."""
    return operations.bus_type_mix(published_tables(spark, data_dir)["buses"])


def stop_position_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean head count by the stop's position along its route."""
    p = published_tables(spark, data_dir)
    return operations.stop_position_load(p["passenger_load"], p["trips"], p["route_stops"])


def route_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route names carried by more than one route id."""
    return operations.route_name_conflicts(published_tables(spark, data_dir)["routes"])


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the four dashboard pages."""
    return operations.dashboard_measures(published_tables(spark, data_dir))


def stop_dwell_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean head count per stop and time band, to find crowded stops and when they are crowded."""
    p = published_tables(spark, data_dir)
    return demand.stop_dwell_load(p["passenger_load"], p["trips"], p["stops"])


def delay_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of service days on which a route's mean delay was poor."""
    return demand.delay_spells(published_tables(spark, data_dir)["trips"])


def passenger_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's daily passengers over the last four weeks, forecast from the time before, beside those carried."""
    p = published_tables(spark, data_dir)
    return demand.passenger_forecast(staged(demand.route_days(p["trips"], p["passenger_load"]), "route_days"))


def demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of steady weekly demand per route, and how far each lies from the one before."""
    p = published_tables(spark, data_dir)
    return shifts.demand_shifts(p["passenger_load"], p["trips"])


def vehicle_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy of each bus over the trips it really ran."""
    p = published_tables(spark, data_dir)
    duties = spark.read.parquet(table_path(data_dir, "duties"))
    return fleet.vehicle_occupancy(p["passenger_load"], p["trips"], p["buses"], duties)


def fleet_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet shared among the routes in proportion to their passengers, and what changes."""
    p = published_tables(spark, data_dir)
    return fleet.fleet_rebalance(p["routes"], p["buses"], p["trips"], p["passenger_load"])


def knock_on_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay that each trip took over from its bus's previous trip, and the trip where it began."""
    p = published_tables(spark, data_dir)
    return knock_on.knock_on_delay(p["trips"], p["buses"], spark.read.parquet(table_path(data_dir, "duties")))


def month_close_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's trips and mean delay per route as known at its close and as known now."""
    return knock_on.month_close_revisions(clean_tables(spark, data_dir)["trips"])


# ---- network ---------------------------------------------------------------


def route_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each route's stops are numbered 1..n without gaps or repeats."""
    return network.route_sequence_check(published_tables(spark, data_dir)["route_stops"])


def route_path_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle length of each route through its stops against its stated distance."""
    p = published_tables(spark, data_dir)
    return network.route_path_length(p["route_stops"], p["stops"], p["routes"])


def nearby_stop_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different stops within 200 metres of each other."""
    return network.nearby_stop_pairs(published_tables(spark, data_dir)["stops"])


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of the stop network."""
    return network.network_components(published_tables(spark, data_dir)["route_stops"])


def transfer_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest buses needed from the central terminus to each stop."""
    return network.transfer_hops(published_tables(spark, data_dir)["route_stops"])


def stop_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops cut off from the central terminus, or farther from it, while each stop is closed."""
    return closures.stop_closures(published_tables(spark, data_dir)["route_stops"])


# ---- models ----------------------------------------------------------------


def delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model of trip delay on distance band, time band and weekend."""
    p = published_tables(spark, data_dir)
    return models.delay_model(p["trips"], p["routes"])


def demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model of head counts on time band, weekend and distance band."""
    p = published_tables(spark, data_dir)
    return models.demand_model(p["passenger_load"], p["trips"], p["routes"])


def route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes grouped by k-means on delay, load and distance."""
    p = published_tables(spark, data_dir)
    return models.route_clusters(p["trips"], p["routes"], p["passenger_load"])


# ---- write jobs ------------------------------------------------------------


def clean_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, clean and write the seven tables; raw, duplicate and clean rows per table."""
    _, _, stats = jobs.run_clean(spark, data_dir)
    return stats


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the clean tables; published and quarantined rows per table.

    The clean tables are the committed clean version for these files and
    this code, made first when there is none.
    """
    ts, _, manifest = jobs.run_publish(spark, data_dir, jobs.clean_from_snapshot(spark, data_dir))
    return jobs.publish_counts(ts, manifest)


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the six reports from the published tables as stored report tables."""
    return jobs.run_reports(spark, data_dir, published_tables(spark, data_dir))


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables to reports in one run: clean, validate, publish, rebuild the reports."""
    clean_ts, _, stats = jobs.run_clean(spark, data_dir)
    clean = {t: spark.read.parquet(p) for t, p in clean_ts.current().items() if not t.startswith("_")}
    ts, _, manifest = jobs.run_publish(spark, data_dir, clean)
    published = {t: jobs.read_published(ts, t, manifest) for t in clean if not t.startswith("_")}
    jobs.run_reports(spark, data_dir, published).collect()
    counts = jobs.publish_counts(ts, manifest)
    return stats.join(counts, "table_name").select("table_name", "raw_rows", "clean_rows", "published_rows")


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published tables as CSV folders; data lines read back per table."""
    _, paths = jobs.run_csv_export(spark, data_dir, published_tables(spark, data_dir))
    return reduce(
        DataFrame.unionByName,
        [
            jobs.read_csv_typed(spark, p, t).agg(
                F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("csv_rows")
            )
            for t, p in paths.items()
        ],
    )


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported CSV folders back into typed tables by column position."""
    _, paths = jobs.run_csv_export(spark, data_dir, published_tables(spark, data_dir))
    return jobs.run_csv_typed_load(spark, data_dir, paths)


def trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips: newly delivered reports merged into the data folder's table, the latest report of a trip wins."""
    return jobs.merge_delivered(spark, data_dir, "trips", operations.trip_upsert_winner)


def load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current head counts: newly delivered counts merged into the data folder's table, the latest recount wins."""
    return jobs.merge_delivered(spark, data_dir, "passenger_load", operations.load_upsert_winner)


# ---- streams -----------------------------------------------------------------


def _stream(spark: SparkSession, data_dir: str, table: str, name: str) -> IngestStream:
    """The named stream of a data folder's table; a later call goes on where the last one ended."""
    return IngestStream(spark, table, jobs.standing_folder(spark, data_dir, table, f"streams/{name}"))


def _arriving(data_dir: str, table: str) -> str:
    """A pattern that matches a table stored as one file as well as a folder of files."""
    return f"{table_path(data_dir, table)[:-1]}[{table_path(data_dir, table)[-1]}]"


def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip reports cleaned as a stream of arriving files; the clean rows appended so far."""
    stream = _stream(spark, data_dir, "trips", "trip_ingest")
    stream.run(_arriving(data_dir, "trips"))
    return stream.clean_rows()


def stream_load_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head counts cleaned as a stream of arriving files; the clean rows appended so far."""
    stream = _stream(spark, data_dir, "passenger_load", "load_ingest")
    stream.run(_arriving(data_dir, "passenger_load"))
    return stream.clean_rows()


def stream_hourly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay per route and clock hour, kept up to date from the trip stream."""
    stream = _stream(spark, data_dir, "trips", "hourly_delay")
    hourly = HourlyDelay(stream)
    stream.extra.append(hourly)
    stream.run(_arriving(data_dir, "trips"))
    return hourly.result()


def stream_route_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per route and service day, kept up to date from the head-count stream."""
    stream = _stream(spark, data_dir, "passenger_load", "route_day_load")
    route_day = RouteDayLoad(stream)
    stream.extra.append(route_day)
    stream.run(_arriving(data_dir, "passenger_load"))
    return route_day.result(published_tables(spark, data_dir)["trips"])


def bunching_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that ran within two minutes of another of their route, alerted from the trip stream."""
    stream = _stream(spark, data_dir, "trips", "bunching")
    alerts = BunchingAlerts(stream)
    stream.extra.append(alerts)
    stream.run(_arriving(data_dir, "trips"))
    return alerts.result()
