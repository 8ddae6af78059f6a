"""Cleaning jobs: one function per table, raw DataFrame in, clean DataFrame out.

Each takes the raw table with missing-value tokens already read as null
(buslane.sources.read_raw) and applies its steps in a fixed order; the order
is part of the result. Exact copies are removed first, on the text as
delivered, so rows that differ only in padding both survive and may share a
key afterwards; the publish job's key checks catch them. Tables are cleaned
independently: dropping a trip leaves its head counts in place.

Every step is a projection or filter of built-in expressions, so the whole
job is one scan, one de-duplicating shuffle and a fused filter/project stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.functions.parse import (
    minutes_between,
    parse_date,
    parse_number,
    parse_timestamp,
    parse_timestamp_seconds,
)
from buslane.functions.text import strip

# Latitude and longitude box of the service area, inclusive, in degrees.
SERVICE_AREA = ((8.0, 14.0), (76.0, 80.5))
# Plausible seats on one bus, inclusive.
CAPACITY_RANGE = (10, 100)
# The five bus types the fleet register knows; anything else becomes the default.
BUS_TYPES = ("Ordinary", "Express", "Deluxe", "AC Sleeper", "Mini Bus")
DEFAULT_BUS_TYPE = "Ordinary"
# Stated delay a report may carry, minutes, inclusive.
STATED_DELAY_RANGE = (0, 120)
# Head count a stop report may carry, inclusive.
PASSENGER_RANGE = (1, 100)


def _strip_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.withColumns({c: strip(c) for c in columns})


def _distinct(raw: DataFrame, deduplicated: bool) -> DataFrame:
    return raw if deduplicated else raw.dropDuplicates()


def clean_routes(raw: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Copies removed, names stripped, distance parsed, rows with any null dropped.

    Zero, negative and fractional distances are kept, as is a name of only
    white space (it becomes empty text). deduplicated=True skips the copy
    removal for input that is already free of exact copies.
    """
    df = _distinct(raw, deduplicated)
    df = _strip_columns(df, ("route_name", "start_stop", "end_stop"))
    df = df.withColumn("distance_km", parse_number("distance_km"))
    return df.na.drop("any").select(
        "route_id", "route_name", "start_stop", "end_stop", "distance_km"
    )


def stop_in_area(lat: str = "latitude", lon: str = "longitude", area=SERVICE_AREA):
    (lat_lo, lat_hi), (lon_lo, lon_hi) = area
    return F.col(lat).between(lat_lo, lat_hi) & F.col(lon).between(lon_lo, lon_hi)


def _stops_parsed(raw: DataFrame, deduplicated: bool = False) -> DataFrame:
    df = _distinct(raw, deduplicated)
    df = _strip_columns(df, ("stop_name",))
    return df.withColumns(
        {"latitude": parse_number("latitude"), "longitude": parse_number("longitude")}
    )


def clean_stops(raw: DataFrame, area=SERVICE_AREA, deduplicated: bool = False) -> DataFrame:
    """Copies removed, name stripped, only stops inside the service area's box.

    There is no drop of other nulls: a stop with a null name survives.
    """
    return _stops_parsed(raw, deduplicated).where(stop_in_area(area=area)).select(
        "stop_id", "stop_name", "latitude", "longitude"
    )


def clean_route_stops(raw: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Copies removed, stop_order parsed, rows with any null dropped, order > 0 kept."""
    df = _distinct(raw, deduplicated).withColumn("stop_order", parse_number("stop_order"))
    return df.na.drop("any").where(F.col("stop_order") > 0).select(
        "id", "route_id", "stop_id", "stop_order"
    )


def _buses_parsed(raw: DataFrame, deduplicated: bool = False) -> DataFrame:
    df = _distinct(raw, deduplicated)
    df = _strip_columns(df, ("bus_type",))
    return df.withColumn("capacity", parse_number("capacity"))


def capacity_ok(col: str = "capacity", capacity=CAPACITY_RANGE):
    return F.col(col).between(*capacity)


def clean_buses(raw: DataFrame, capacity=CAPACITY_RANGE, types=BUS_TYPES,
                default=DEFAULT_BUS_TYPE, deduplicated: bool = False) -> DataFrame:
    """Copies removed, type stripped, capacity in range, unknown types set to the default.

    The type test is exact: `express` or `AC  Sleeper` become the default.
    A null route_id survives.
    """
    df = _buses_parsed(raw, deduplicated).where(capacity_ok(capacity=capacity))
    bus_type = F.when(F.col("bus_type").isin(*types), F.col("bus_type")).otherwise(F.lit(default))
    return df.select("bus_id", bus_type.alias("bus_type"), "capacity", "route_id")


def _trips_parsed(raw: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Copies removed and both times parsed (full precision and cut to seconds)."""
    return _parse_trip_times(_distinct(raw, deduplicated))


def _parse_trip_times(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_sched": parse_timestamp("scheduled_time"),
            "_actual": parse_timestamp("actual_time"),
            "_sched_s": parse_timestamp_seconds("scheduled_time"),
            "_actual_s": parse_timestamp_seconds("actual_time"),
        }
    )


def times_ok():
    return F.col("_sched").isNotNull() & F.col("_actual").isNotNull()


def _trips_checked(raw: DataFrame, delay=STATED_DELAY_RANGE, deduplicated: bool = False) -> DataFrame:
    """Rows with both times and a stated delay in range, before the delay is recomputed."""
    df = _trips_parsed(raw, deduplicated).where(times_ok())
    df = df.withColumn("_stated", parse_number("delay_minutes"))
    return df.where(F.col("_stated").between(*delay)).withColumn(
        "_recomputed", F.bround(minutes_between("_sched", "_actual"), 0).cast("int")
    )


def clean_trips(raw: DataFrame, delay=STATED_DELAY_RANGE, deduplicated: bool = False) -> DataFrame:
    """Copies removed, times parsed, stated delay checked, delay recomputed from the times.

    The recomputed delay (actual - scheduled, in minutes, rounded half to
    even) is not checked again, so it may be negative or above 120. Times
    are cut to whole seconds. Re-sent reports of one trip all survive.
    """
    return _trips_checked(raw, delay, deduplicated).select(
        "trip_id",
        "route_id",
        F.col("_sched_s").alias("scheduled_time"),
        F.col("_actual_s").alias("actual_time"),
        F.col("_recomputed").alias("delay_minutes"),
        "logged_at",
    )


def delay_disagreements(raw: DataFrame, delay=STATED_DELAY_RANGE) -> DataFrame:
    """Trip reports whose stated delay differs from the gap between their own times.

    Rows are those clean_trips keeps; difference = recomputed - stated.
    """
    df = _trips_checked(raw, delay).where(F.col("_stated") != F.col("_recomputed"))
    return df.select(
        "trip_id",
        "logged_at",
        F.col("_stated").alias("stated_delay"),
        F.col("_recomputed").alias("delay_minutes"),
        (F.col("_recomputed") - F.col("_stated")).alias("difference"),
    )


def _loads_parsed(raw: DataFrame, deduplicated: bool = False) -> DataFrame:
    return _distinct(raw, deduplicated).withColumn("passenger_count", parse_number("passenger_count"))


def clean_passenger_load(raw: DataFrame, count=PASSENGER_RANGE, deduplicated: bool = False) -> DataFrame:
    """Copies removed, count parsed and kept in 1..100, rows with any null dropped.

    Fractional counts are kept as parsed; recounts sharing a load_id all survive.
    """
    df = _loads_parsed(raw, deduplicated).where(F.col("passenger_count").between(*count))
    return df.na.drop("any").select(
        "load_id", "trip_id", "stop_id", "passenger_count", "logged_at"
    )


def _fuel_parsed(raw: DataFrame, deduplicated: bool = False) -> DataFrame:
    return _distinct(raw, deduplicated).withColumn("fuel_cost", parse_number("fuel_cost"))


def clean_fuel_expenses(raw: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Copies removed, cost parsed and positive, rows with any null dropped, date normalised.

    Several bills for one route and date are all kept.
    """
    df = _fuel_parsed(raw, deduplicated).where(F.col("fuel_cost") > 0).na.drop("any")
    df = df.withColumn("date", parse_date("date")).na.drop(subset=["date"])
    return df.select("expense_id", "route_id", "fuel_cost", "date")


CLEANERS = {
    "routes": clean_routes,
    "stops": clean_stops,
    "route_stops": clean_route_stops,
    "buses": clean_buses,
    "trips": clean_trips,
    "passenger_load": clean_passenger_load,
    "fuel_expenses": clean_fuel_expenses,
}


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each raw table through its own cleaner, independently."""
    return {name: CLEANERS[name](df) for name, df in raw.items()}


def _removed(df: DataFrame, table: str, rule: str, keep) -> DataFrame:
    """One row: how many of df's rows the predicate `keep` removes (null removes)."""
    return df.agg(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        (F.count(F.lit(1)) - F.count_if(F.coalesce(keep, F.lit(False)))).alias("rows_removed"),
    )


def reject_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows each reported cleaning rule removes, measured on the rows reaching that rule.

    Five rules: the stops' bounding box, the buses' capacity range, the
    trips' time format, the head-count range with the following null drop,
    and the positive fuel cost with the following null drop. A rule that
    removes nothing reports 0. Each count is one aggregate over the de-duplicated rows.
    """
    loads = _loads_parsed(raw["passenger_load"])
    fuel = _fuel_parsed(raw["fuel_expenses"])
    load_cols = [F.col(c).isNotNull() for c in loads.columns]
    fuel_cols = [F.col(c).isNotNull() for c in fuel.columns]
    parts = [
        _removed(_stops_parsed(raw["stops"]), "stops", "coordinates", stop_in_area()),
        _removed(_buses_parsed(raw["buses"]), "buses", "capacity", capacity_ok()),
        _removed(_trips_parsed(raw["trips"]), "trips", "time_format", times_ok()),
        _removed(
            loads,
            "passenger_load",
            "passenger_count",
            _all(load_cols + [F.col("passenger_count").between(*PASSENGER_RANGE)]),
        ),
        _removed(fuel, "fuel_expenses", "fuel_cost", _all(fuel_cols + [F.col("fuel_cost") > 0])),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _all(preds):
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def trip_verdicts(rows: DataFrame, delay=STATED_DELAY_RANGE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Row by row, the clean_trips rules without removing copies.

    For rows already free of exact copies (a streaming batch checked
    against earlier batches): the clean columns plus reject_reason, null
    when the row is kept, else time_format or stated_delay.
    """
    df = _parse_trip_times(rows).withColumn("_stated", parse_number("delay_minutes"))
    reason = F.when(~times_ok(), F.lit("time_format")).when(
        ~F.coalesce(F.col("_stated").between(*delay), F.lit(False)), F.lit("stated_delay")
    )
    return df.select(
        "trip_id",
        "route_id",
        F.col("_sched_s").alias("scheduled_time"),
        F.col("_actual_s").alias("actual_time"),
        F.bround(minutes_between("_sched", "_actual"), 0).cast("int").alias("delay_minutes"),
        "logged_at",
        reason.alias("reject_reason"),
        *keep,
    )


def load_verdicts(rows: DataFrame, count=PASSENGER_RANGE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Row by row, the clean_passenger_load rules without removing copies.

    reject_reason is null when kept, else passenger_count (outside 1..100
    or not a number) or missing_field (another field is null).
    """
    df = rows.withColumn("passenger_count", parse_number("passenger_count"))
    others = _all([F.col(c).isNotNull() for c in ("load_id", "trip_id", "stop_id", "logged_at")])
    reason = F.when(
        ~F.coalesce(F.col("passenger_count").between(*count), F.lit(False)), F.lit("passenger_count")
    ).when(~others, F.lit("missing_field"))
    return df.select(
        "load_id", "trip_id", "stop_id", "passenger_count", "logged_at", reason.alias("reject_reason"), *keep
    )
