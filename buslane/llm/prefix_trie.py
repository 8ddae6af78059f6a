"""The tree of shared conversation beginnings, and what storing or computing them once would save.

Each different sequence of first turns is a node. Figures over whole
subtrees come from a tour around the tree (Euler tour): every node has an
arc that enters it and one that leaves it, and each arc knows the one that
follows. Ranking that list gives every arc a position; a
subtree's total is the difference of two running totals, at the positions
where the tour enters and leaves it. So neither the tree's depth nor its
widest node matters.

Sequences are told apart by 128 bits of hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslane.llm.list_ranking import list_ranks
from buslane.llm.running import running
from buslane.plans.staging import staged

# Turns of a conversation, and arcs of the tour, that are summed in one task, as powers of two.
TURN_BITS = 10
TOUR_BITS = 16
# Parts into which the children of one node are dealt.
PARTS = 1024
# Range of conversation ids that are joined to one string before a node's ids are hashed, as a power of two.
ID_BITS = 10


def in_order(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 1), role and text of every turn.

    Turns are ordered by turn (null first), then role and text. A null role or text is empty.
    """
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    block = F.coalesce(F.shiftright("turn", TURN_BITS), F.lit(-(1 << 63)))
    return running(rows, ["conv_id"], block, ["turn", "role", "text"], {"place": F.lit(1)}).drop("turn")


def _nodes(turns: DataFrame, conversations: DataFrame, size: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame]:
    """The different beginnings, and for each conversation the one that is all of it."""
    marks = {f"mark{k}": F.xxhash64("place", F.xxhash64(F.lit(k), "role", "text")) for k in (0, 1)}
    turns = in_order(turns).select("conv_id", F.col("place").alias("depth"), size(F.col("text")).cast("bigint").alias("size"),
                                   *[m.alias(name) for name, m in marks.items()])
    begun = staged(running(turns, ["conv_id"], F.shiftright("depth", TURN_BITS), ["depth"],
                           {"key0": F.col("mark0"), "key1": F.col("mark1")}, exclusive_or=True), "conversation_prefixes")
    last = begun.groupBy("conv_id").agg(F.max(F.struct("depth", "key0", "key1")).alias("last")).select("conv_id", "last.*")
    nothing = F.lit(0).cast("bigint")
    ends = conversations.select("conv_id").distinct().join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, nothing).alias(c) for c in ("depth", "key0", "key1")])
    # A key without the turn's own mark is the key of the beginning before it.
    beginnings = begun.select("conv_id", "depth", "key0", "key1", "size", *[
        F.col(f"key{k}").bitwiseXOR(F.col(f"mark{k}")).alias(f"up{k}") for k in (0, 1)])
    root = ends.select("conv_id", *[nothing.alias(c) for c in ("depth", "key0", "key1", "size", "up0", "up1")])
    nodes = beginnings.unionByName(root).groupBy("depth", "key0", "key1").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("size").alias("size"),
        F.first("up0").alias("up0"), F.first("up1").alias("up1"))
    return staged(nodes.withColumn("node", F.monotonically_increasing_id()), "prefix_nodes"), staged(ends, "conversation_ends")


def _tree(nodes: DataFrame) -> DataFrame:
    """The nodes with parent, parent_conv_id, next_sibling, first_child and n_children."""
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key0").alias("up0"), F.col("key1").alias("up1"),
                         F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = staged(nodes.join(above, ["depth", "up0", "up1"], "left").select(
        "node", "depth", "conv_id", "n_convs", "size", "parent", "parent_conv_id",
        F.pmod(F.xxhash64("node"), F.lit(PARTS)).alias("part")), "prefix_parents")
    children = linked.where("parent IS NOT NULL")
    parts = staged(children.groupBy("parent", "part").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")), "sibling_parts")
    following = parts.select("parent", "part", F.lead("first").over(Window.partitionBy("parent").orderBy("part")).alias("next_part"))
    siblings = children.select("node", "parent", "part", F.lead("node").over(
        Window.partitionBy("parent", "part").orderBy("node")).alias("next_here")).join(following, ["parent", "part"]).select(
        "node", F.coalesce("next_here", "next_part").alias("next_sibling"))
    families = parts.groupBy(F.col("parent").alias("node")).agg(
        F.min_by("first", "part").alias("first_child"), F.sum("n").alias("n_children"))
    return staged(linked.join(siblings, "node", "left").join(families, "node", "left"), "prefix_tree")


def _subtree_totals(tree: DataFrame, few: int | None) -> DataFrame:
    """node, n_leaves and saved, each summed over the node's subtree."""
    def entered(node: str) -> Column:
        return F.col(node) * 2

    def left(node: str) -> Column:
        return F.col(node) * 2 + 1

    none = F.lit(0).cast("bigint")
    arcs = staged(tree.select("node", F.inline(F.array(
        F.struct(entered("node").alias("item"), F.coalesce(entered("first_child"), left("node")).alias("next"),
                 F.col("first_child").isNull().cast("bigint").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("own")),
        F.struct(left("node").alias("item"), F.coalesce(entered("next_sibling"), left("parent")).alias("next"),
                 none.alias("leaf"), none.alias("own"))))), "tour_arcs")
    ranks = list_ranks(arcs) if few is None else list_ranks(arcs, few)
    placed = staged(arcs.join(ranks, "item").select("node", "item", "rank", "leaf", "own"), "tour_positions")
    # Ranks count from the end, so what lies behind a node's exit is taken from what lies behind its entry.
    sums = running(placed, [], F.shiftright("rank", TOUR_BITS), ["rank"], {"leaves": F.col("leaf"), "savings": F.col("own")})
    sign = F.when(F.col("item") % 2 == 0, 1).otherwise(-1)
    return sums.groupBy("node").agg(F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("savings")).alias("saved"))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and ends_sha256, from strings of ids that come sorted by node; only one hash state is held."""
    node = state = None
    for batch in batches:
        found = []
        for here, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if here == node:
                state.update(b"," + ids.encode())
                continue
            if state is not None:
                found.append((node, state.hexdigest()))
            node, state = here, hashlib.sha256(ids.encode())
        yield _hashes(found)
    if state is not None:
        yield _hashes([(node, state.hexdigest())])


def _hashes(found: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())], names=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, size: Callable[[Column], Column] = F.octet_length,
                few: int | None = None) -> DataFrame:
    """One row per different beginning of the conversations (conv_id, turn, role, text), the empty one included.

    conv_id is the smallest of the n_convs conversations that begin so and,
    with depth (the number of turns), names the node; parent_conv_id names its
    parent. n_leaves and saved count over the whole subtree: nodes without children, and the `size` of the
    texts that need not be kept or computed again when beginnings are shared.
    ends_sha256 is the hash of the comma-joined ids, in ascending order, of the conversations that end here.

    Turns are ordered as in_order() does; repeated rows are turns of their
    own. `conversations` may name some without turns; they end at the root. Rows without conv_id
    are left out. Without any conversation there is no row. Other columns don't matter. `few` is
    passed to list_ranks().
    """
    turns = turns.where("conv_id IS NOT NULL")
    named = turns.select("conv_id") if conversations is None else conversations.select("conv_id").where(
        "conv_id IS NOT NULL").union(turns.select("conv_id"))
    nodes, ends = _nodes(turns, named, size)
    tree = _tree(nodes)
    spans = ends.join(nodes.select("depth", "key0", "key1", "node"), ["depth", "key0", "key1"]).groupBy(
        "node", F.shiftright("conv_id", ID_BITS).alias("span")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    hashes = spans.repartition("node").sortWithinPartitions("node", "span").select("node", "ids").mapInArrow(
        _hash_ids, "node bigint, ends_sha256 string")
    return tree.join(_subtree_totals(tree, few), "node").join(hashes, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        "n_leaves", "saved", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
