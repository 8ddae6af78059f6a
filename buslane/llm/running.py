"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(rows: DataFrame, group: list[str], block: Column, order: list[str], totals: dict[str, Column],
            exclusive_or: bool = False) -> DataFrame:
    """The rows with, for every name in `totals`, the sum of its column over the group's rows up to each row.

    `block` never decreases in the order given. A block of a group is summed
    in one task and what lies before it is carried over, one row per block, so a group may
    be of any size. With `exclusive_or`, bits are combined instead of
    numbers added.
    """
    combine = F.bit_xor if exclusive_or else F.sum
    values = rows.withColumns({f"_{name}": value for name, value in totals.items()}).withColumn("_block", block)
    within = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = values.groupBy(*group, "_block").agg(*[combine(f"_{n}").alias(f"_{n}") for n in totals]).select(
        *group, "_block", *[F.coalesce(combine(f"_{n}").over(before), F.lit(0)).alias(f"_before_{n}") for n in totals])
    here = values.select(*rows.columns, "_block", *[combine(f"_{n}").over(within).alias(f"_{n}") for n in totals])
    joined = here.join(carried, [*group, "_block"])
    return joined.select(*rows.columns, *[
        (F.col(f"_{n}").bitwiseXOR(F.col(f"_before_{n}")) if exclusive_or else F.col(f"_{n}") + F.col(f"_before_{n}")).alias(n)
        for n in totals])
