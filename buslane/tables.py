"""Table catalogue of the bus-operations data set.

One place that knows, for each of the seven tables, its columns as
delivered, the columns the cleaning jobs parse, the typed schema the
published table carries, the primary key and the foreign keys. Every job
reads these specs instead of repeating column lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Load order: parents before children.
TABLES = (
    "routes",
    "stops",
    "route_stops",
    "buses",
    "trips",
    "passenger_load",
    "fuel_expenses",
)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    # Columns as delivered, in order; ids are BIGINT, everything checked is text.
    columns: tuple[str, ...]
    # Spark SQL types of the published (typed) table, by column.
    published_types: dict[str, str]
    key: str
    foreign_keys: tuple[ForeignKey, ...] = ()
    # Maximum length of text columns in the typed schema.
    max_lengths: dict[str, int] = field(default_factory=dict)


SPECS: dict[str, TableSpec] = {
    "routes": TableSpec(
        "routes",
        ("route_id", "route_name", "start_stop", "end_stop", "distance_km"),
        {
            "route_id": "bigint",
            "route_name": "string",
            "start_stop": "string",
            "end_stop": "string",
            "distance_km": "int",
        },
        key="route_id",
        max_lengths={"route_name": 100, "start_stop": 100, "end_stop": 100},
    ),
    "stops": TableSpec(
        "stops",
        ("stop_id", "stop_name", "latitude", "longitude"),
        {
            "stop_id": "bigint",
            "stop_name": "string",
            "latitude": "decimal(9,6)",
            "longitude": "decimal(9,6)",
        },
        key="stop_id",
        max_lengths={"stop_name": 100},
    ),
    "route_stops": TableSpec(
        "route_stops",
        ("id", "route_id", "stop_id", "stop_order"),
        {"id": "bigint", "route_id": "bigint", "stop_id": "bigint", "stop_order": "int"},
        key="id",
        foreign_keys=(
            ForeignKey("route_id", "routes", "route_id"),
            ForeignKey("stop_id", "stops", "stop_id"),
        ),
    ),
    "buses": TableSpec(
        "buses",
        ("bus_id", "bus_type", "capacity", "route_id"),
        {"bus_id": "bigint", "bus_type": "string", "capacity": "int", "route_id": "bigint"},
        key="bus_id",
        foreign_keys=(ForeignKey("route_id", "routes", "route_id"),),
        max_lengths={"bus_type": 50},
    ),
    "trips": TableSpec(
        "trips",
        ("trip_id", "route_id", "scheduled_time", "actual_time", "delay_minutes", "logged_at"),
        {
            "trip_id": "bigint",
            "route_id": "bigint",
            "scheduled_time": "timestamp_ntz",
            "actual_time": "timestamp_ntz",
            "delay_minutes": "int",
            "logged_at": "timestamp_ntz",
        },
        key="trip_id",
        foreign_keys=(ForeignKey("route_id", "routes", "route_id"),),
    ),
    "passenger_load": TableSpec(
        "passenger_load",
        ("load_id", "trip_id", "stop_id", "passenger_count", "logged_at"),
        {
            "load_id": "bigint",
            "trip_id": "bigint",
            "stop_id": "bigint",
            "passenger_count": "int",
            "logged_at": "timestamp_ntz",
        },
        key="load_id",
        foreign_keys=(
            ForeignKey("trip_id", "trips", "trip_id"),
            ForeignKey("stop_id", "stops", "stop_id"),
        ),
    ),
    "fuel_expenses": TableSpec(
        "fuel_expenses",
        ("expense_id", "route_id", "fuel_cost", "date"),
        {
            "expense_id": "bigint",
            "route_id": "bigint",
            "fuel_cost": "decimal(10,2)",
            "date": "date",
        },
        key="expense_id",
        foreign_keys=(ForeignKey("route_id", "routes", "route_id"),),
    ),
}

# Every reference between tables, in the order the integrity report lists them.
FOREIGN_KEYS = (
    ("route_stops", "route_id", "routes"),
    ("buses", "route_id", "routes"),
    ("trips", "route_id", "routes"),
    ("fuel_expenses", "route_id", "routes"),
    ("route_stops", "stop_id", "stops"),
    ("passenger_load", "stop_id", "stops"),
    ("passenger_load", "trip_id", "trips"),
)


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of one delivered table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.{fmt}"
