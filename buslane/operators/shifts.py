"""Weeks in which a route's demand changed lastingly.

Head counts are summed per route and week on Spark's side, so what is left
of a route is one number per week. A dynamic program then cuts each route's
weeks into spells of steady demand.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType

from buslane.operators.reports import loads_per_trip

# A spell of steady demand lasts at least so many weeks.
LEAST_WEEKS = 4


def spell_starts(passengers: np.ndarray, least: int = LEAST_WEEKS) -> list[int]:
    """Where the spells of a weekly series start; the first is 0.

    The spells have the least sum of squared differences from their means,
    plus 2 ln(n) v for each cut, where v is half the mean squared difference
    between neighbouring weeks. Of equally good ways the one with the fewest
    cuts is taken, then the one that cuts earliest.
    """
    n = len(passengers)
    centred = np.asarray(passengers, float) - np.mean(passengers)
    penalty = 2 * math.log(n) * np.mean(np.diff(centred) ** 2) / 2
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    # Costs closer than this differ by rounding only.
    same = 1e-9 * squares[-1]
    # best[i]: cost, cuts and first cut of the weeks from i on.
    best: dict[int, tuple[float, int, int]] = {n: (-penalty, -1, n)}
    for i in range(n - least, -1, -1):
        ends = [j for j in range(i + least, n + 1) if j in best]
        costs = [
            squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i) + penalty + best[j][0] for j in ends
        ]
        lowest = min(costs)
        cuts, end, cost = min((best[j][1] + 1, j, c) for j, c in zip(ends, costs) if c <= lowest + same)
        best[i] = (cost, cuts, end)
    starts = [0]
    while best[starts[-1]][2] < n:
        starts.append(best[starts[-1]][2])
    return starts


@pandas_udf(ArrayType(IntegerType()))
def _spell_starts(series: pd.Series) -> pd.Series:
    return series.map(spell_starts)


def demand_shifts(loads: DataFrame, trips: DataFrame) -> DataFrame:
    """Per route and spell of steady demand: first Monday, weeks, mean weekly passengers and the change in that mean.

    Only whole weeks between the first and the last scheduled date of all
    trips count; a route's weeks without head counts have 0 passengers.
    Routes without any head count in these weeks have no row, and with fewer
    than four such weeks the result is empty.
    """
    day = F.col("scheduled_time").cast("date")
    first, last = trips.agg(F.min(day), F.max(day)).collect()[0]
    first, last = first or dt.date(1970, 1, 5), last or dt.date(1970, 1, 5)
    monday = first + dt.timedelta(days=-first.weekday() % 7)
    n = max(0, (last - monday).days + 1) // 7
    week = F.floor(F.date_diff(day, F.lit(monday)) / 7).cast("int")
    # One row per trip meets the trips, one row per route and week remains.
    weekly = (
        trips.select("trip_id", "route_id", week.alias("week"))
        .where(F.col("week").between(0, n - 1) & F.lit(n >= LEAST_WEEKS))
        .join(loads_per_trip(loads), "trip_id")
        .groupBy("route_id", "week")
        .agg(F.sum("passengers").alias("passengers"))
    )
    known = F.map_from_entries(F.collect_list(F.struct("week", "passengers")))
    all_weeks = F.sequence(F.lit(0), F.lit(max(n, 1) - 1))
    series = weekly.groupBy("route_id").agg(known.alias("_known")).select(
        "route_id",
        F.transform(all_weeks, lambda w: F.coalesce(F.element_at("_known", w), F.lit(0)).cast("bigint")).alias("_series"),
    )
    ends = F.concat(F.slice("_starts", 2, F.lit(max(n, 1))), F.array(F.lit(n)))
    spells = series.withColumn("_starts", _spell_starts("_series")).select(
        "route_id",
        F.transform(
            F.arrays_zip(F.col("_starts").alias("start"), ends.alias("end")),
            lambda s: F.struct(
                s["start"].alias("start"),
                (s["end"] - s["start"]).cast("bigint").alias("weeks"),
                (F.aggregate(F.slice("_series", s["start"] + 1, s["end"] - s["start"]), F.lit(0).cast("bigint"),
                             lambda total, p: total + p) / (s["end"] - s["start"])).alias("mean"),
            ),
        ).alias("_spells"),
    )
    return spells.select("route_id", "_spells", F.posexplode("_spells").alias("_i", "_s")).select(
        "route_id",
        F.date_add(F.lit(monday), F.col("_s.start") * 7).alias("first_week"),
        F.col("_s.weeks").alias("weeks"),
        F.col("_s.mean").alias("avg_passengers"),
        (F.col("_s.mean") - F.get("_spells", F.col("_i") - 1)["mean"]).alias("change"),
    )
