"""What closing a single stop does to the connections of all others.

Passengers ride from the central terminus and change where routes meet. A
closure lengthens the way to a stop exactly if every shortest way to it
changes at the closed stop. These stops of change lie on each shortest way,
one per bus ridden, so there are fewer of them than buses on the way: the
pairs (closed, affected) grow with the network, not with its square. They
are found level by level, with one row per pair and plain counts.

Whether an affected stop is still reachable by some longer way is then a
search among the affected stops of each closure alone, as all others keep
their connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.operators.network import CENTRAL_TERMINUS, checkpointed, transfer_hops


def _on_every_way(before: DataFrame, ways: DataFrame, to: str) -> DataFrame:
    """(to, closed) for the closed stops that all of a node's ways share.

    ways has a row (to, via) for each way into a node, before the closed
    stops (via, closed) of each of them.
    """
    number = ways.groupBy(to).agg(F.count(F.lit(1)).alias("_ways"))
    shared = ways.join(before, "via").groupBy(to, "closed").agg(F.count(F.lit(1)).alias("_with"))
    return shared.join(number, to).where("_with = _ways").select(to, "closed")


def unavoidable_changes(served: DataFrame, hops: DataFrame) -> DataFrame:
    """(stop_id, closed): stops at which every shortest way from the origin to stop_id changes buses.

    served holds distinct (route_id, stop_id), hops what transfer_hops gives.
    """
    levels = served.join(hops, "stop_id")
    boarded = levels.groupBy("route_id").agg(F.min("hops").alias("_from"))
    levels = checkpointed(levels.join(boarded, "route_id"))
    last = levels.agg(F.max("hops")).collect()[0][0] or 0
    pairs = served.sparkSession.createDataFrame([], "stop_id bigint, closed bigint")
    for hop in range(1, last):
        # Stops reached with `hop` buses, where passengers change to a route not reachable earlier.
        changes = levels.where((F.col("_from") == hop) & (F.col("hops") == hop)).select("route_id", F.col("stop_id").alias("via"))
        at_stop = pairs.select(F.col("stop_id").alias("via"), "closed").unionByName(
            changes.select("via", F.col("via").alias("closed")).distinct()
        )
        on_route = _on_every_way(at_stop, changes, "route_id").withColumnRenamed("route_id", "via")
        # A stop one bus further can be reached by any route boarded at this level.
        rides = levels.where((F.col("_from") == hop) & (F.col("hops") == hop + 1)).select("stop_id", F.col("route_id").alias("via"))
        pairs = checkpointed(pairs.unionByName(_on_every_way(on_route, rides, "stop_id")))
    return pairs


def _still_reached(affected: DataFrame, served: DataFrame) -> DataFrame:
    """The rows (stop_id, closed) of affected whose stop has another, longer way from the origin.

    served holds the routes of reachable stops only. A route is open during
    a closure if it calls at any stop that is reached; its stops are then
    reached as well.
    """
    calls = checkpointed(affected.join(served, "stop_id"))
    stops = served.groupBy("route_id").agg(F.count(F.lit(1)).alias("_stops"))
    lost = calls.groupBy("closed", "route_id").agg(F.count(F.lit(1)).alias("_lost")).join(stops, "route_id")
    at_closed = served.select(F.col("stop_id").alias("closed"), "route_id", F.lit(1).alias("_closed"))
    open_now = lost.join(at_closed, ["closed", "route_id"], "left").where(
        F.col("_stops") > F.col("_lost") + F.coalesce("_closed", F.lit(0))
    ).select("closed", "route_id")
    reached = affected.limit(0)
    while True:
        new = calls.join(open_now, ["closed", "route_id"]).select("stop_id", "closed").distinct()
        new = checkpointed(new.join(reached, ["stop_id", "closed"], "left_anti"))
        if new.isEmpty():
            return reached
        reached = checkpointed(reached.unionByName(new))
        open_now = calls.join(new, ["stop_id", "closed"]).select("closed", "route_id").distinct()


def stop_closures(route_stops: DataFrame, origin: int = CENTRAL_TERMINUS) -> DataFrame:
    """Per reachable stop: hops, routes calling there, and how many other stops its closure cuts off or makes farther.

    While a stop is closed nobody boards, leaves or changes there, but its
    routes still link their other stops. Rows without a route or stop are
    ignored, and a route calling twice at a stop counts once. The origin has
    no row; without it in the network there are none.
    """
    served = checkpointed(route_stops.select("route_id", "stop_id").dropna().distinct())
    hops = checkpointed(transfer_hops(served, origin))
    affected = unavoidable_changes(served, hops)
    reachable = served.join(hops.select("stop_id"), "stop_id")
    farther = _still_reached(affected, checkpointed(reachable)).groupBy("closed").agg(F.count(F.lit(1)).alias("_farther"))
    changed = affected.groupBy("closed").agg(F.count(F.lit(1)).alias("_changed")).join(farther, "closed", "left")
    routes = served.groupBy("stop_id").agg(F.count(F.lit(1)).alias("routes"))
    none = F.lit(0).cast("bigint")
    return (
        hops.where(F.col("stop_id") != origin)
        .join(routes, "stop_id")
        .join(changed.withColumnRenamed("closed", "stop_id"), "stop_id", "left")
        .select(
            "stop_id", "hops", "routes",
            (F.coalesce("_changed", none) - F.coalesce("_farther", none)).alias("stops_cut_off"),
            F.coalesce("_farther", none).alias("stops_farther"),
        )
    )
