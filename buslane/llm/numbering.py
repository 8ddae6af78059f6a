"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash ranges per group. A range is numbered in one task, the group's ranges in many.
RANGES = 4096


def numbered(rows: DataFrame, group: str, name: str) -> DataFrame:
    """The rows with a column `name` numbering each group's rows from 0.

    Rows are numbered within hash ranges of their group; the ranges' starts
    come from a count per range, at most RANGES rows per group. Rows are
    spread by all their columns, so only exact copies share a range.
    """
    columns = rows.columns
    ranged = rows.withColumn("_range", F.pmod(F.xxhash64(*columns), F.lit(RANGES)).cast("int"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_range").orderBy(*columns)
    return (
        ranged.withColumn("_place", F.row_number().over(within)).join(starts, [group, "_range"])
        .select(*columns, (F.col("_start") + F.col("_place") - 1).alias(name))
    )
