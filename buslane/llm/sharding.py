"""Placing rows on storage shards by descending a weighted tree of regions, racks and shards.

At each level every child draws a number from the row's key, scaled by the
child's weight, and the smallest draw wins. A draw depends on the key, the
child's name and its weight alone: when a weight changes, rows only move
into or out of that child, and rows under other children stay where they
are. A new shard comes in as a region of its own, so it takes rows from
everywhere and nothing moves between the old shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.llm.numbering import numbered

# region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> Tree:
    """Shards 0.. of weight 1, filling one rack and one region after another."""
    tree: Tree = {}
    for s in range(shards):
        rack = s // shards_per_rack
        region = f"region{rack // racks_per_region}"
        tree.setdefault(region, {}).setdefault(f"rack{rack}", {})[s] = 1.0
    return tree


def with_new_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region and rack of its own."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _winner(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The result of the child with the smallest draw: -ln(uniform) / weight."""
    draws = []
    for i, (name, weight, result) in enumerate(children):
        unit = (F.pmod(F.xxhash64(F.lit(name), key), F.lit(2**52)) + 0.5) / float(2**52)
        draws.append(F.struct((-F.log(unit) / weight).alias("draw"), F.lit(i).alias("i"), result.alias("to")))
    if len(draws) == 1:
        return children[0][2]
    return F.least(*draws)["to"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard a key belongs to."""
    regions = []
    for region, racks in tree.items():
        inner = []
        for rack, shards in racks.items():
            leaves = [(f"{region}/{rack}/{s}", w, F.lit(s)) for s, w in shards.items() if w > 0]
            if leaves:
                inner.append((f"{region}/{rack}", sum(w for _, w, _ in leaves), _winner(key, leaves)))
        if inner:
            regions.append((region, sum(w for _, w, _ in inner), _winner(key, inner)))
    if not regions:
        raise ValueError("the tree has no shard with a weight above 0")
    return _winner(key, regions)


def place(rows: DataFrame, tree: Tree, grown: Tree | None = None, key: str = "doc_id") -> DataFrame:
    """The rows with shard, slot and grown_shard (the shard under the grown tree, or null).

    Slots number each shard's rows from 0 without a gap.
    Rows with the same key, null included, go to the same shard; repeated
    rows each have a slot. Columns named like a result are replaced by it.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot", "grown_shard")]
    to_grown = shard_of(F.col(key), grown) if grown else F.lit(None).cast("int")
    placed = rows.select(*kept, shard_of(F.col(key), tree).alias("shard"), to_grown.alias("grown_shard"))
    return numbered(placed, "shard", "slot").select(*kept, "shard", "slot", "grown_shard")
