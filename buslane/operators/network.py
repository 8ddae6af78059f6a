"""Analyses of the stop network: numbering, path lengths, nearby stops and connectivity.

The network tables (routes, stops, route_stops) stay small as traffic
grows, but these jobs are still written as distributed DataFrame jobs:
pair finding uses a spatial grid join instead of comparing all pairs, and
the graph searches iterate joins, cutting the plan's lineage with
checkpoints so that a long iteration neither grows the plan nor has to be
recomputed from the start when an executor is lost.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buslane.functions.geo import EARTH_RADIUS_KM, haversine_km
from buslane.session import ensure_checkpoint_dir

NEARBY_KM = 0.2
CENTRAL_TERMINUS = 1


def route_sequence_check(route_stops: DataFrame) -> DataFrame:
    """Per route: stop rows, highest order, whether orders are exactly 1..n, repeated stops.

    The orders are exactly 1..n when there are n distinct orders, the
    smallest is 1 and the largest n.
    """
    per_route = route_stops.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.max("stop_order").alias("max_order"),
        F.min("stop_order").alias("_min"),
        F.count_distinct("stop_order").alias("_distinct"),
    )
    repeats = (
        route_stops.groupBy("route_id", "stop_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("route_id")
        .agg(F.count_if(F.col("n") > 1).alias("repeated_stops"))
    )
    joined = per_route.join(repeats, "route_id")
    contiguous = (
        (F.col("_distinct") == F.col("stops"))
        & (F.col("_min") == 1)
        & (F.col("max_order") == F.col("stops"))
    )
    return joined.select("route_id", "stops", "max_order", contiguous.alias("contiguous"), "repeated_stops")


def route_path_length(route_stops: DataFrame, stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route with two or more stops: great-circle length through its stops in order.

    ratio = stated distance / path length (null when the path is 0 km).
    """
    located = route_stops.select("route_id", "stop_id", "stop_order", "id").join(
        stops.select("stop_id", "latitude", "longitude"), "stop_id"
    )
    w = Window.partitionBy("route_id").orderBy("stop_order", "id")
    legs = located.select(
        "route_id",
        haversine_km(
            F.lag("latitude").over(w), F.lag("longitude").over(w), F.col("latitude"), F.col("longitude")
        ).alias("leg_km"),
    )
    per_route = legs.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("stops"), F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("path_km")
    )
    joined = per_route.where(F.col("stops") >= 2).join(routes.select("route_id", "distance_km"), "route_id")
    return joined.select(
        "route_id",
        "stops",
        "path_km",
        "distance_km",
        F.when(F.col("path_km") != 0, F.col("distance_km") / F.col("path_km")).alias("ratio"),
    )


def _unit_cells(stops: DataFrame, cell_km: float) -> DataFrame:
    """Stops with their position on the sphere (km) and the 3-D grid cell holding it."""
    lat = F.radians(F.col("latitude").cast("double"))
    lon = F.radians(F.col("longitude").cast("double"))
    x = F.lit(EARTH_RADIUS_KM) * F.cos(lat) * F.cos(lon)
    y = F.lit(EARTH_RADIUS_KM) * F.cos(lat) * F.sin(lon)
    z = F.lit(EARTH_RADIUS_KM) * F.sin(lat)
    return stops.select(
        "stop_id",
        "stop_name",
        "latitude",
        "longitude",
        F.floor(x / cell_km).alias("cx"),
        F.floor(y / cell_km).alias("cy"),
        F.floor(z / cell_km).alias("cz"),
    )


def nearby_stop_pairs(stops: DataFrame, within_km: float = NEARBY_KM) -> DataFrame:
    """Unordered pairs of different stops within 200 m (haversine, radius 6371.0 km).

    Each stop is placed in a 3-D grid over its position on the sphere, with
    cells of side radius / sqrt(3): any two stops in one cell are within
    the radius (the cell's diagonal), so a crowded cell only produces
    pairs that belong in the answer. A chord is never longer than its arc,
    so two stops within the radius lie at most two cells apart on each
    axis: each stop is matched against the 5 x 5 x 5 cells around it by an
    equi-join on the cell, and the exact great-circle distance decides.
    """
    cell_km = within_km / math.sqrt(3)
    cells = _unit_cells(stops, cell_km)
    offsets = F.array(*[F.lit(d) for d in (-2, -1, 0, 1, 2)])
    probe = (
        cells.select(
            F.col("stop_id").alias("stop_id_a"),
            F.col("stop_name").alias("name_a"),
            F.col("latitude").alias("lat_a"),
            F.col("longitude").alias("lon_a"),
            "cx",
            "cy",
            "cz",
        )
        .withColumn("dx", F.explode(offsets))
        .withColumn("dy", F.explode(offsets))
        .withColumn("dz", F.explode(offsets))
        .select(
            "stop_id_a",
            "name_a",
            "lat_a",
            "lon_a",
            (F.col("cx") + F.col("dx")).alias("cx"),
            (F.col("cy") + F.col("dy")).alias("cy"),
            (F.col("cz") + F.col("dz")).alias("cz"),
        )
    )
    build = cells.select(
        F.col("stop_id").alias("stop_id_b"),
        F.col("stop_name").alias("name_b"),
        F.col("latitude").alias("lat_b"),
        F.col("longitude").alias("lon_b"),
        "cx",
        "cy",
        "cz",
    )
    candidates = probe.join(build, ["cx", "cy", "cz"]).where(F.col("stop_id_a") < F.col("stop_id_b"))
    dist = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return (
        candidates.withColumn("distance_km", dist)
        .where(F.col("distance_km") <= within_km)
        .select(
            "stop_id_a",
            "stop_id_b",
            "distance_km",
            (F.lower("name_a") == F.lower("name_b")).alias("same_name"),
        )
    )


def stop_edges(route_stops: DataFrame) -> DataFrame:
    """Undirected edges (a < b) between stops adjacent on a route (by stop_order, then id)."""
    w = Window.partitionBy("route_id").orderBy("stop_order", "id")
    pairs = route_stops.select("stop_id", F.lag("stop_id").over(w).alias("prev")).where(
        F.col("prev").isNotNull() & (F.col("prev") != F.col("stop_id"))
    )
    return pairs.select(
        F.least("stop_id", "prev").alias("a"), F.greatest("stop_id", "prev").alias("b")
    ).distinct()


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise an iteration's result in the checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _large_star(edges: DataFrame) -> DataFrame:
    """Every edge (a, b) with a replaced by the smallest of a and all its neighbours; edges can repeat."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(smallest, edges["a"] == smallest["u"]).select(F.col("m").alias("a"), "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Every b linked to the smallest of its lower neighbours, and so are the other lower neighbours."""
    linked = edges.withColumn("m", F.min("a").over(Window.partitionBy("b")))
    return linked.select(F.col("m").alias("a"), F.when(F.col("a") == F.col("m"), F.col("b")).otherwise(F.col("a")).alias("b")).distinct()


def _edge_signature(edges: DataFrame) -> tuple:
    """Number of edges and the sum of their hashes: equal for equal edge sets."""
    mixed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).collect()[0])


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node, component (smallest node id connected to it) by alternating large and small stars.

    The large-star / small-star alternation (Kiveris et al., 2014) turns
    every component into a star around its smallest node in a logarithmic
    number of rounds; each round is a few shuffles over the edge list and
    ends with a checkpoint. It stops when a round changes no edge.
    """
    current = checkpointed(
        edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
    )
    before, now = None, _edge_signature(current)
    while now != before and now[0]:
        current = checkpointed(_small_star(_large_star(current)))
        before, now = now, _edge_signature(current)
    # In a star every leaf b points at its component's smallest node a.
    leaves = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.select("node").distinct().join(leaves, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def network_components(route_stops: DataFrame) -> DataFrame:
    """Per stop on a route: its connected part of the network (smallest stop id) and its size."""
    nodes = route_stops.select(F.col("stop_id").alias("node"))
    comp = connected_components(nodes, stop_edges(route_stops))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("stop_id"), "component", "component_size"
    )


def transfer_hops(route_stops: DataFrame, origin: int = CENTRAL_TERMINUS) -> DataFrame:
    """Fewest routes ridden from the central terminus to each reachable stop (the origin has 0).

    Breadth-first over the stop-route graph: at hop h every route serving
    a stop first reached at hop h-1 is boarded, and its stops not reached
    yet get h. Each level is a pair of joins against the route/stop pairs,
    checkpointed; the search ends when a level reaches no new stop.
    """
    served = route_stops.select("route_id", "stop_id").distinct()
    served = checkpointed(served)
    spark: SparkSession = served.sparkSession
    reached = checkpointed(
        served.select("stop_id").where(F.col("stop_id") == origin).distinct()
        .select("stop_id", F.lit(0).alias("hops"))
    )
    frontier = reached.select("stop_id")
    boarded = spark.createDataFrame([], "route_id bigint")
    hop = 0
    while frontier.limit(1).count() > 0:
        hop += 1
        routes_now = frontier.join(served, "stop_id").select("route_id").distinct().join(
            boarded, "route_id", "left_anti"
        )
        routes_now = checkpointed(routes_now)
        boarded = checkpointed(boarded.unionByName(routes_now))
        new_stops = (
            routes_now.join(served, "route_id")
            .select("stop_id")
            .distinct()
            .join(reached.select("stop_id"), "stop_id", "left_anti")
        )
        new_stops = checkpointed(new_stops)
        reached = checkpointed(reached.unionByName(new_stops.select("stop_id", F.lit(hop).alias("hops"))))
        frontier = new_stops
    return reached.select("stop_id", F.col("hops").cast("int").alias("hops"))

