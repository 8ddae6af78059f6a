"""Ranking linked lists that no single task could hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.plans.staging import staged

# One item in so many is a ruler, on average.
RULER_SHARE = 16
# Lists with fewer items in all are ranked in one task.
FEW_ITEMS = 10_000


def list_ranks(links: DataFrame, few: int = FEW_ITEMS) -> DataFrame:
    """(item, rank): how many items of its list are left from each item on, itself included.

    links has item (bigint) and next, null at a list's end; lists have no cycle. Some
    items, chosen by hash, are rulers. All others double their step until it ends at
    a ruler. The rulers form a list some RULER_SHARE times shorter, which is ranked in
    the same way, and then give every item its rank.
    """
    return _ranks(staged(links.select("item", "next", F.lit(1).cast("bigint").alias("step")), "list_steps"), few, 0)


def _ranks(steps: DataFrame, few: int, level: int) -> DataFrame:
    if steps.count() <= few:
        return steps.repartition(1).mapInArrow(_rank_few, "item bigint, rank bigint")

    def ruler(item: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(level), item), F.lit(RULER_SHARE)) == 0

    going = F.col("next").isNotNull() & ~ruler("next")
    while not steps.where(going).isEmpty():
        onward = steps.where(~ruler("item")).select(
            F.col("item").alias("next"), F.col("next").alias("_next"), F.col("step").alias("_step"))
        moved = steps.where(going).join(onward, "next").select(
            "item", F.col("_next").alias("next"), (F.col("step") + F.col("_step")).alias("step"))
        steps = staged(steps.where(~going).unionByName(moved), "list_steps")
    rulers = staged(_ranks(staged(steps.where(ruler("item")), "list_steps"), few, level + 1), "ruler_ranks")
    ranks = rulers.select(F.col("item").alias("next"), "rank")
    return steps.join(ranks, "next", "left").select("item", (F.col("step") + F.coalesce("rank", F.lit(0))).alias("rank"))


def _rank_few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ranks of at most FEW_ITEMS items, by doubling every step until all have reached the end."""
    parts = [[c.to_numpy(zero_copy_only=False) for c in (b["item"], b["next"].fill_null(-1), b["step"])] for b in batches]
    if not parts:
        return
    items, following, step = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(items)
    items, following, step = items[order], following[order], np.append(step[order], 0)
    to = np.searchsorted(items, following)
    to[to < len(items)] = np.where(items[to[to < len(items)]] == following[to < len(items)], to[to < len(items)], len(items))
    to = np.append(to, len(items))
    for _ in range(len(items).bit_length()):
        step, to = step + step[to], to[to]
    yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(step[:-1])], names=["item", "rank"])
