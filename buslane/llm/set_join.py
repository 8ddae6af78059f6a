"""Linking all texts whose word-shingle sets overlap enough, exactly, with signature trees.

Two sets with a Jaccard similarity of at least t share a shingle among the
first (1 - t) |set| + 1 of each, in any common order of all shingles (prefix
filtering). Shingles found in many texts come last in that order, so a
passage that many documents quote does not bring them all together. The
others are in the order of their hashes, so the first few dozen suffice: the
chance that similar sets share none of them is below that of two shingles
having the same 64-bit hash.

Texts that share such a key are joined by a signature tree. Every text has
a bitmap of its shingles; a node holds the OR of its texts' bitmaps and the
range of their sizes. Two trees, or a tree and itself, are descended
together, and a pair of nodes is left as soon as its largest possible
overlap is too small. Only texts with a possible partner are then fetched
and compared exactly.

Texts with a common key form a cell. The join runs twice: first every text
goes to its largest cell, which joins most copies, in groups of any size, at
the cost of one comparison each. Then only cells whose texts still lie in
different groups are joined, again the largest first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from buslane.llm.grouping import Groups
from buslane.llm.id_filter import mark_wanted
from buslane.llm.words import mix, shingle_sets
from buslane.operators.network import connected_components
from buslane.plans.staging import staged, staged_by

SHINGLE_WORDS = 5
# Similarity as a fraction, so that comparisons stay in whole numbers.
NUMERATOR, DENOMINATOR = 3, 4
# Texts joined in one task; larger cells are joined part by part.
TASK_TEXTS = 512
# Keys with more than a millionth of all keys, so at most a million, come last in the order.
COMMON_SHARE = 1_000_000
LEAST_COMMON = 8
# Shingles counted of each text, or a quarter of them if that is more.
LEAST_COUNTED = 256
_FANOUT = 8
_BITS_PER_SHINGLE = 4
_MOST_BITS = 1 << 17
_PLACE = ["cell", "first", "second"]


# ---- sets, keys and trees, inside a task ------------------------------------------


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def set_id(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(_signed(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))))[0])


def first_quarter(shingles: np.ndarray) -> np.ndarray:
    """The shingles of which similar sets, in the same order, share at least one."""
    return shingles[:len(shingles) + 1 + -len(shingles) * NUMERATOR // DENOMINATOR]


def prefix_keys(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """As many shingles as it takes for similar sets to share one; those in `common` (sorted) come last."""
    rare = len(shingles)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        last = common[at] == shingles
        shingles = np.concatenate([shingles[~last], shingles[last]])
        rare -= int(last.sum())
    # Of two similar sets' shingles, at most so many are in one of them only. If all of the first n
    # that are not common are among these, the sets share no key: a chance of (alone / rare) ** n.
    alone = len(shingles) * (DENOMINATOR - NUMERATOR) / NUMERATOR
    keys = first_quarter(shingles)
    return keys[:math.ceil(64 * math.log(2) / math.log(rare / alone))] if rare > alone else keys


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """The set's shingles as bits of 64-bit words; larger sets have longer bitmaps."""
    bits = 64
    while bits < min(_BITS_PER_SHINGLE * len(shingles), _MOST_BITS):
        bits *= 2
    present = np.zeros(bits, bool)
    present[shingles & np.uint64(bits - 1)] = True
    return np.packbits(present).view(np.uint64)


class SignatureTree:
    """Sets in the order of their sizes, under nodes of up to _FANOUT children."""

    def __init__(self, bitmaps: list[np.ndarray], sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        least = most = sizes[self.order]
        words = np.array([len(bitmaps[item]) for item in self.order])
        self.words = words.max()
        # Shorter bitmaps are repeated to the length of the longest.
        level = np.stack([np.tile(bitmaps[item], self.words // len(bitmaps[item])) for item in self.order])
        # Shingles that share a bit with another one of their set: the overlap can exceed the common bits by these.
        hidden = least - np.bitwise_count(level).sum(axis=1, dtype=np.int64) * words // self.words
        self.levels = [(level, least, most, hidden, words)]
        while len(least) > 1:
            cuts = np.arange(0, len(least), _FANOUT)
            level = np.bitwise_or.reduceat(level, cuts, axis=0)
            least, most = np.minimum.reduceat(least, cuts), np.maximum.reduceat(most, cuts)
            hidden, words = np.maximum.reduceat(hidden, cuts), np.maximum.reduceat(words, cuts)
            self.levels.append((level, least, most, hidden, words))

    def close_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of items that may be similar, the smaller sets first, by descending the tree against itself."""
        left = right = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            keep = self._possible(level, left, right)
            left, right = left[keep], right[keep]
            if level == 0:
                break
            below = len(self.levels[level - 1][1])
            step = np.arange(_FANOUT)
            left = np.repeat((left[:, None] * _FANOUT + step), _FANOUT, axis=1).ravel()
            right = np.tile((right[:, None] * _FANOUT + step), (1, _FANOUT)).ravel()
            inside = (left <= right) & (left < below) & (right < below)
            left, right = left[inside], right[inside]
        apart = left < right
        left, right = left[apart], right[apart]
        order = np.argsort(left, kind="stable")
        return self.order[left[order]], self.order[right[order]]

    def _possible(self, level: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether node pairs can hold a similar pair, by their sizes and common bits."""
        bitmaps, least, most, hidden, words = self.levels[level]
        keep = (most[left] * DENOMINATOR >= least[right] * NUMERATOR) & (most[right] * DENOMINATOR >= least[left] * NUMERATOR)
        tested = np.flatnonzero(keep)
        for lo in range(0, len(tested), 4096):
            part = tested[lo:lo + 4096]
            a, b = left[part], right[part]
            overlap = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(axis=1, dtype=np.int64)
            # Bits that both have only because their bitmaps are repeated count once.
            overlap = overlap * np.maximum(words[a], words[b]) // self.words + np.minimum(hidden[a], hidden[b])
            # overlap / (size a + size b - overlap) >= NUMERATOR / DENOMINATOR
            keep[part] = overlap * (NUMERATOR + DENOMINATOR) >= (least[a] + least[b]) * NUMERATOR
        return keep


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity."""
    both = len(a) + len(b) - len(np.union1d(a, b))
    return both * (NUMERATOR + DENOMINATOR) >= (len(a) + len(b)) * NUMERATOR


def join_sets(sets: list[np.ndarray], groups: np.ndarray) -> np.ndarray:
    """The items' groups after joining all similar sets; items with equal `groups` are together already."""
    joined = Groups(groups)
    left, right = SignatureTree([bitmap(s) for s in sets], np.array([len(s) for s in sets])).close_pairs()
    starts = np.flatnonzero(left[1:] != left[:-1]) + 1
    for item, others in zip(left[np.r_[0, starts]] if len(left) else [], np.split(right, starts)):
        others = others[joined.of[others] != joined.of[item]]
        while len(others):
            if similar(sets[item], sets[others[0]]):
                joined.join(np.array([item, others[0]]))
            others = others[1:]
            others = others[joined.of[others] != joined.of[item]]
    return joined.of


# ---- tables -----------------------------------------------------------------------


def _common_keys(docs: DataFrame) -> np.ndarray:
    """Shingles with more than a COMMON_SHARE-th of all counts, sorted; they only set the order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, keys = set(), [np.zeros(0, np.uint64)]
        for batch in batches:
            for shingles in shingle_sets(batch["text"], SHINGLE_WORDS):
                name = set_id(shingles)
                if len(shingles) and name not in seen:
                    seen.add(name)
                    # Common shingles are replaced by later ones, which must have been counted as well.
                    keys.append(shingles[:max(len(first_quarter(shingles)), LEAST_COUNTED)])
        found, n = np.unique(np.concatenate(keys), return_counts=True)
        often = (n > 1) & (n >= n.sum() // COMMON_SHARE)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *_signed(found[often]).tolist()], pa.int64()), pa.array([n.sum(), *n[often]], pa.int64())],
            names=["key", "n"])

    counts = staged(docs.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(
        F.sum("n").alias("n")), "shingle_counts")
    total = counts.where("key IS NULL").agg(F.max("n")).collect()[0][0] or 0
    common = counts.where(F.col("key").isNotNull() & (F.col("n") > max(LEAST_COMMON, total // COMMON_SHARE)))
    return np.sort(common.select("key").toArrow()["key"].to_numpy().view(np.uint64))


def _document_sets(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, set_id, prefix keys and bitmap (both null for a task's further copies of a set)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for batch in batches:
            sizes, names, keys, bits = [], [], [], []
            for shingles in shingle_sets(batch["text"], SHINGLE_WORDS):
                name = set_id(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                names.append(name)
                known = name is None or name in seen
                keys.append(None if known else _signed(prefix_keys(shingles, common)))
                bits.append(None if known else bitmap(shingles).tobytes())
                seen.add(name)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                names=["doc_id", "n_shingles", "set_id", "keys", "bits"])

    return docs.select("doc_id", "text").mapInArrow(
        read, "doc_id bigint, n_shingles bigint, set_id bigint, keys array<bigint>, bits binary")


def _bitmaps(sets: DataFrame, shared: DataFrame) -> DataFrame:
    """set_id, size and bits of the shared sets, kept in buckets so that joins by set_id do not shuffle them again."""
    # Few bitmaps of other sets get through, and they do no harm.
    drawn = mark_wanted(sets.where("bits IS NOT NULL"), "set_id", shared.select("set_id")).where("_wanted")
    return staged_by(drawn.groupBy("set_id").agg(F.first("n_shingles").alias("size"), F.first("bits").alias("bits")), "bitmaps", "set_id")


def _sorted_cells(table: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
    """The rows sorted by cell, and the row numbers of each."""
    order = table.sort_by([(c, "ascending") for c in [*_PLACE, "rep"]])
    cells = np.stack([order[c].to_numpy().astype(np.int64) for c in _PLACE])
    return order, np.split(np.arange(len(order)), np.flatnonzero((cells[:, 1:] != cells[:, :-1]).any(axis=0)) + 1)


def _possible_members(table: pa.Table) -> pa.Table:
    """The members that may be similar to one of another group in their cell, by the cell's signature tree."""
    order, cells = _sorted_cells(table)
    groups, sizes, bits = order["grp"].to_numpy(), order["size"].to_numpy(), order["bits"]
    keep = np.zeros(len(order), bool)
    for rows in cells:
        if len(rows) > 1:
            tree = SignatureTree([np.frombuffer(bits[int(r)].as_buffer(), np.uint64) for r in rows], sizes[rows])
            left, right = (rows[side] for side in tree.close_pairs())
            apart = groups[left] != groups[right]
            keep[left[apart]] = keep[right[apart]] = True
    return order.filter(pa.array(keep)).select([*_PLACE, "rep", "set_id", "grp"])


def _join_cells(table: pa.Table) -> pa.Table:
    """Links found in one task: every text whose group grew, with a text of its new group."""
    order, cells = _sorted_cells(table)
    sets = list(shingle_sets(order["text"], SHINGLE_WORDS))
    reps, groups, names = (order[c].to_numpy() for c in ("rep", "grp", "set_id"))
    left, right = [], []
    for rows in cells:
        # A doc_id that comes with several texts brings them all; only the one asked for belongs here.
        rows = np.array([r for r in rows if len(sets[r]) and set_id(sets[r]) == names[r]], np.int64)
        if len(rows) > 1:
            joined = join_sets([sets[r] for r in rows], groups[rows])
            left.append(reps[rows])
            right.append(reps[rows][joined])
    if not left:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    a, b = np.concatenate(left), np.concatenate(right)
    return pa.table({"a": a[a != b], "b": b[a != b]})


def _links(docs: DataFrame, bitmaps: DataFrame, members: DataFrame, every_pair: bool) -> DataFrame:
    """Edges (a, b) between the members (cell, rep, set_id, grp, met) of each cell.

    A cell of more than TASK_TEXTS texts is cut into parts. Without
    every_pair each part is joined by itself. With it, all texts meet but
    those with the same grp, which are linked, and those with the same met,
    which were compared before: if few texts are outside the largest of
    these, they go to every part; else every two parts meet in a task.
    """
    cells = _largest(members, "grp").join(_largest(members, "met").drop("n"), "cell")
    parts = F.ceil(F.col("n") / TASK_TEXTS).cast("int")
    placed = members.join(cells, "cell").withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64("rep", "cell"), F.col("parts")).cast("int"))
    own = F.array(F.struct(F.col("part").alias("first"), F.col("part").alias("second")))
    if every_pair:
        others = F.sequence(F.lit(0), F.col("parts") - 1)
        star = F.transform(others, lambda q: F.struct(q.alias("first"), q.alias("second")))
        grid = F.transform(others, lambda q: F.struct(F.least("part", q).alias("first"), F.greatest("part", q).alias("second")))
        linked = F.col("grp_most.n") >= F.col("met_most.n")
        inside = F.when(linked, F.col("grp") == F.col("grp_most.label")).otherwise(F.col("met") == F.col("met_most.label"))
        few = F.col("n") - F.greatest("grp_most.n", "met_most.n") <= TASK_TEXTS
        places = F.when((F.col("parts") == 1) | (few & inside), own).when(few, star).otherwise(grid)
    else:
        places = own
    placed = staged(placed.select("cell", "rep", "set_id", "grp", F.explode(places).alias("at")).select("*", "at.*").drop("at"), "text_cells")
    possible = staged(_by_task(placed.join(bitmaps, "set_id"), placed.count()).applyInArrow(
        _possible_members, "cell bigint, first int, second int, rep bigint, set_id bigint, grp bigint"), "possible_members")
    texts = mark_wanted(docs, "doc_id", possible.select("rep")).where("_wanted").select(F.col("doc_id").alias("rep"), "text")
    return staged(
        _by_task(texts.join(possible, "rep"), possible.count()).applyInArrow(_join_cells, "a bigint, b bigint"), "text_links")


def _largest(members: DataFrame, label: str) -> DataFrame:
    """cell, its number n of texts, and <label>_most: the label that most of them have, with their number."""
    return members.groupBy("cell", F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n")).groupBy("cell").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias(f"{label}_most"))


def _by_task(members: DataFrame, n: int) -> GroupedData:
    """The n members grouped into tasks, each with all rows of its cells."""
    return members.withColumn("task", F.pmod(F.xxhash64(*_PLACE), F.lit(n // (TASK_TEXTS // 2) + 1))).groupBy("task")


def link_texts(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    A document's set holds its distinct runs of five words, or all its words
    if it has fewer. Two documents link when their sets' Jaccard similarity
    is at least 3/4. Texts without words, or null, link with nothing. Rows
    that share a doc_id are one document with several texts; a row without
    a doc_id has no component and links with nothing.
    """
    docs = docs.select("doc_id", "text")
    sets = staged(_document_sets(docs, _common_keys(docs)), "shingle_sets")
    named = sets.where(F.col("set_id").isNotNull() & F.col("doc_id").isNotNull())
    reps = named.groupBy("set_id").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("size"))
    shared = staged(_cells(named).join(reps, "set_id"), "shared_cells")
    bitmaps = _bitmaps(named, shared)

    # One cell per text, the largest; cells in parts meet again, one text per group, as long as that makes them smaller.
    first = shared.groupBy("rep", "set_id").agg(F.max(F.struct("n", "cell")).alias("most")).select(
        "rep", "set_id", F.col("most.cell").alias("cell"), F.col("most.n").alias("n"), F.col("rep").alias("grp"))
    members = staged(first, "first_cells")
    done = members.groupBy("cell").agg((F.count(F.lit(1)) == F.max("n")).alias("whole"), F.max("n").alias("n")).where(
        F.col("whole") & (F.col("n") <= TASK_TEXTS)).select("cell")
    members, links, groups = members.drop("n"), None, None
    waiting = members.count()
    while waiting:
        found = _links(docs, bitmaps, members.withColumn("met", F.col("rep")), every_pair=False)
        links = found if links is None else links.unionByName(found)
        groups = _groups(links)
        large = members.groupBy("cell").count().where(F.col("count") > TASK_TEXTS).select("cell")
        members = staged(_grouped(members.join(large, "cell"), groups).groupBy("cell", "grp").agg(
            F.min(F.struct("rep", "set_id")).alias("one")).select("cell", "grp", "one.*"), "next_cells")
        before, waiting = waiting, members.count()
        if waiting > before // 2:
            break
    if links is not None:
        # Cells that did not come together as a whole and whose texts are still in different groups.
        still = _grouped(shared.drop("n").join(done, "cell", "left_anti"), groups)
        last = staged(_with_partners(_apart(still, "grp")), "last_cells")
        # The large cells overlap, so each text first meets all others in its largest one.
        sizes = last.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
        largest = last.join(sizes, "cell").groupBy("set_id").agg(F.max(F.struct("n", "cell"))["cell"].alias("met"))
        last = staged(last.join(largest, "set_id"), "met_cells")
        links = links.unionByName(
            _links(docs, bitmaps, last.where("cell = met").withColumn("met", F.col("rep")), every_pair=True))
        rest = staged(_apart(_apart(_grouped(last, _groups(links)), "grp"), "met"), "rest_cells")
        groups = _groups(links.unionByName(_links(docs, bitmaps, rest, every_pair=True)))
        reps = _grouped(reps, groups)
    else:
        reps = reps.withColumn("grp", F.col("rep"))
    # Texts under one doc_id belong together.
    result = sets.select("doc_id", "n_shingles", "set_id").join(reps.select("set_id", "grp"), "set_id", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("grp", "doc_id").alias("component_id"))


def _apart(members: DataFrame, label: str) -> DataFrame:
    """The members of cells whose texts do not all have the same label."""
    cells = members.groupBy("cell").agg(F.min(label).alias("lo"), F.max(label).alias("hi")).where("lo <> hi").select("cell")
    return members.join(cells, "cell")


def _with_partners(members: DataFrame) -> DataFrame:
    """The members without those whose size rules out every other text of their cell."""
    by_size = Window.partitionBy("cell").orderBy("size", "set_id")
    near = (F.lag("size").over(by_size) * DENOMINATOR >= F.col("size") * NUMERATOR) | (
        F.col("size") * DENOMINATOR >= F.lead("size").over(by_size) * NUMERATOR)
    return members.withColumn("near", F.coalesce(near, F.lit(False))).where("near").drop("near", "size")


def _cells(sets: DataFrame) -> DataFrame:
    """(cell, set_id, n): the groups of n > 1 different sets that share a prefix key.

    Keys shared by the same sets make one cell, named by a hash of its
    sets. Most cells that lie within another one are left out.
    """
    over = Window.partitionBy("key")
    name = F.xxhash64("set_id")
    keys = sets.where("keys IS NOT NULL").select(F.explode("keys").alias("key"), "set_id").select(
        "set_id", F.min("set_id").over(over).alias("lo"), F.max("set_id").over(over).alias("hi"),
        # Two sums of half a hash each: they cannot overflow, and do not depend on the order.
        F.sum(F.shiftright(name, 32)).over(over).alias("upper"),
        F.sum(name.bitwiseAND(F.lit(2**32 - 1))).over(over).alias("lower"))
    cells = keys.where("lo <> hi").select(F.xxhash64("upper", "lower").alias("cell"), "set_id").distinct()
    cells = staged(cells, "cells")
    sizes = staged(cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")), "cell_sizes")
    cells = cells.join(sizes, "cell")
    # The likeliest cell around another one: the smallest of its sets' largest cells.
    largest = cells.groupBy("set_id").agg(F.max(F.struct("n", "cell")).alias("most"))
    around = cells.join(largest, "set_id").groupBy("cell", "n").agg(F.min("most")["cell"].alias("outer")).where("cell <> outer")
    outer = cells.select(F.col("cell").alias("outer"), "set_id")
    within = cells.drop("n").join(around, "cell").join(outer, ["outer", "set_id"]).groupBy("cell", "n").agg(
        F.count(F.lit(1)).alias("common")).where("common = n").select("cell")
    return cells.join(staged(within, "inner_cells"), "cell", "left_anti")


def _groups(links: DataFrame) -> DataFrame:
    """rep, name: the smallest document of its group, for every linked document."""
    nodes = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node")))
    return staged(connected_components(nodes, links).select(F.col("node").alias("rep"), F.col("component").alias("name")), "text_groups")


def _grouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows with grp set from their rep."""
    return rows.drop("grp").join(groups, "rep", "left").withColumn("grp", F.coalesce("name", "rep")).drop("name")
