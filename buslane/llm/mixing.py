"""Mixing sources to target weights, with documents that belong to several sources.

Documents are added up by membership pattern, the set of sources they
belong to. A min-cost flow routes each pattern's words to the sources'
quotas; taking a document a second time costs more than taking another one
a first time, so repeats only fill what first copies cannot. The flow fixes
how many words of each pattern the mix takes; a seeded order of the
documents then says which.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslane.plans.staging import staged

# A pattern's documents are added up by hash range before one range is ordered.
RANGES = 4096
_EPSILON = 1e-6


def capped_targets(sizes: dict, weights: dict, total: float, most_repeats: float) -> dict:
    """total shared by weight, none above most_repeats times its source's size; the excess is reshared."""
    targets: dict = {}
    free = {s: w for s, w in weights.items() if sizes[s] > 0}
    while free:
        left = total - sum(targets.values())
        share = left / sum(free.values())
        full = [s for s, w in free.items() if share * w > most_repeats * sizes[s]]
        if not full:
            targets.update({s: share * w for s, w in free.items()})
            break
        for s in full:
            targets[s] = most_repeats * sizes[s]
            del free[s]
    return {s: targets.get(s, 0.0) for s in sizes}


def route_words(patterns: dict[tuple, float], quotas: dict, copies: int) -> dict[tuple, float]:
    """Words to take per pattern: a min-cost flow from patterns to quotas.

    Arcs: start -> pattern, one per copy, holding the pattern's words at a
    cost of the copy's number; pattern -> each of its sources, free;
    source -> end, holding its quota. Shortest augmenting paths fill it.
    """
    arcs: list[list] = []  # [to, capacity left, cost]; arc i ^ 1 is its reverse
    out: dict = {}

    def add(a, b, capacity: float, cost: int) -> None:
        for here, to, room, price in ((a, b, capacity, cost), (b, a, 0.0, -cost)):
            out.setdefault(here, []).append(len(arcs))
            arcs.append([to, room, price])

    first_arcs = {}
    for p, words in patterns.items():
        first_arcs[p] = len(arcs)
        for copy in range(copies):
            add("start", ("pattern", p), float(words), copy)
        for s in p:
            add(("pattern", p), ("source", s), float("inf"), 0)
    for s, quota in quotas.items():
        add(("source", s), "end", float(quota), 0)
    while True:
        cost, via, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            here = queue.popleft()
            for i in out.get(here, []):
                to, room, price = arcs[i]
                if room > _EPSILON and cost[here] + price < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[here] + price, i
                    queue.append(to)
        if "end" not in cost:
            break
        path, node = [], "end"
        while node != "start":
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        moved = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= moved
            arcs[i ^ 1][1] += moved
    return {p: sum(arcs[first_arcs[p] + 2 * c + 1][1] for c in range(copies)) for p in patterns}


def _nearest_choices(rows: list) -> list:
    """Per stratum the cut `below` or `above`, so that their gaps together come nearest to 0."""
    unit = max(1.0, sum(abs(o["gap"]) for r in rows for o in (r["below"], r["above"])) / 20_000)
    sums: dict[int, list] = {0: []}
    for row in rows:
        longer: dict[int, list] = {}
        for total, chosen in sums.items():
            for option in (row["below"], row["above"]):
                longer.setdefault(total + round(option["gap"] / unit), [*chosen, option])
        sums = longer
    return sums[min(sums, key=abs)]


def word_count(text: str = "text") -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def mix_sources(docs: DataFrame, sources: Column, weights, share: float = 1.5, most_repeats: int = 2,
                seed: int = 0) -> DataFrame:
    """The documents with size, source_size, target and copies (0 up to most_repeats).

    `sources` is the array of a document's sources, null among them; a
    document without any source is never taken. weights(sources) maps the
    sources in use, sorted by code point with null last, to their weights.
    source_size and target are sums over the document's sources. Together
    the targets are `share` times the words of all documents.

    What each source gets is near its target, up to about half a small
    document. Documents are ordered by a hash of seed and doc_id, so reruns
    agree and rows with the same doc_id and size are taken alike. Per
    pattern and power of two of the size one row reaches the driver: their
    number depends on the source sets, not on the documents. Columns named
    like a result are replaced by it.
    """
    results = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c not in results]
    sized = docs.select(
        *kept, word_count().alias("size"), F.array_sort(F.array_distinct(sources)).alias("_sources"),
        F.xxhash64(F.lit(seed), "doc_id").alias("_order"),
    ).withColumns({"_range": F.pmod("_order", F.lit(RANGES)).cast("int"),
                   "_pattern": F.to_json(F.struct("_sources")), "_stratum": F.floor(F.log2(F.col("size") + 1))})
    small = staged(sized.select("size", "_sources", "_pattern", "_stratum", "_order", "_range"), "mix_sizes")
    per_pattern = small.groupBy("_pattern").agg(F.first("_sources"), F.sum("size")).collect()
    keys = {tuple(sources): key for key, sources, _ in per_pattern if sources}
    totals = {tuple(sources): words for _, sources, words in per_pattern if sources}
    source_sizes: dict = {}
    for pattern, words in totals.items():
        for s in pattern:
            source_sizes[s] = source_sizes.get(s, 0) + words
    names = sorted(source_sizes, key=lambda s: (s is None, s or ""))
    source_sizes = {s: source_sizes[s] for s in names}
    targets = capped_targets(source_sizes, weights(names), share * sum(totals.values()), most_repeats)
    taken = route_words(totals, targets, most_repeats)

    plan = []
    for pattern, words in totals.items():
        whole = min(int(taken[pattern] // words), most_repeats) if words else 0
        plan.append((keys[pattern], int(sum(source_sizes[s] for s in pattern)),
                     float(sum(targets[s] for s in pattern)), whole, taken[pattern] / words - whole if words else 0.0))
    plan_df = docs.sparkSession.createDataFrame(
        plan, "_pattern string, source_size bigint, target double, _whole int, _share double")

    # Every size stratum of a pattern gives the same share of its words. The share runs out
    # in one hash range, and in it between two documents: the cuts before and after the second.
    stratum = ["_pattern", "_stratum"]
    per_range = small.groupBy(*stratum, "_range").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy(*stratum).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shares = F.broadcast(plan_df.select("_pattern", "_share"))
    last = per_range.withColumns({
        "_before": F.coalesce(F.sum("_words").over(before), F.lit(0)),
        "_all": F.sum("_words").over(Window.partitionBy(*stratum)),
    }).join(shares, "_pattern").withColumn("_left", F.col("_all") * F.col("_share") - F.col("_before")).where(
        (F.col("_left") >= 0) & (F.col("_left") < F.col("_words"))
    ).select(*stratum, "_range", "_left")
    so_far = Window.partitionBy(*stratum).orderBy("_order").rangeBetween(Window.unboundedPreceding, 0)
    summed = small.join(last, [*stratum, "_range"]).withColumn("_gap", F.sum("size").over(so_far) - F.col("_left"))
    under = F.col("_gap") <= 0
    options = summed.groupBy(*stratum, "_range").agg(
        F.struct(F.coalesce(F.max(F.when(under, F.col("_gap"))), -F.min("_left")).alias("gap"),
                 F.max_by("_order", F.when(under, F.struct("_gap", "_order"))).alias("cut")).alias("below"),
        F.struct(F.min(F.when(~under, F.col("_gap"))).alias("gap"),
                 F.min_by("_order", F.when(~under, F.col("_gap"))).alias("cut")).alias("above"),
    ).collect()
    by_pattern: dict[str, list] = {}
    for row in options:
        by_pattern.setdefault(row["_pattern"], []).append(row)
    cuts = [
        (row["_pattern"], row["_stratum"], row["_range"], choice["cut"])
        for rows in by_pattern.values() for row, choice in zip(rows, _nearest_choices(rows))
    ]
    cuts_df = docs.sparkSession.createDataFrame(cuts, "_pattern string, _stratum bigint, _last int, _cut bigint")

    joined = sized.join(F.broadcast(plan_df), "_pattern", "left").join(F.broadcast(cuts_df), stratum, "left")
    extra = (F.col("_range") < F.col("_last")) | ((F.col("_range") == F.col("_last")) & (F.col("_order") <= F.col("_cut")))
    return joined.select(
        *kept, "size", "source_size", "target",
        (F.coalesce("_whole", F.lit(0)) + F.coalesce(extra, F.lit(False)).cast("int")).alias("copies"),
    )
