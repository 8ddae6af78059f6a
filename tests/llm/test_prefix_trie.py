"""The prefix trie against one built turn by turn in plain Python, and list ranking on its own."""

import hashlib
import random

from pyspark.sql import functions as F

from buslane.llm.list_ranking import list_ranks
from buslane.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def _trie(rows, more=()):
    convs = {c: [] for c in more}
    for conv_id, turn, role, text in rows:
        convs.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((r, t) for _, _, r, t in sorted(turns)) for c, turns in convs.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        ends = ",".join(str(c) for c in sorted(convs) if paths[c] == node)
        found.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
            sum(not any(m[:len(n)] == n and len(m) > len(n) for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found)


def test_equals_a_trie_built_turn_by_turn(spark):
    # Turns made up for the test: few different ones, so that beginnings are shared.
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["é", "yes", "", None]))
            for c in range(-20, 60) for t in range(rng.randrange(6))]
    rows += [(c, t, "user", "the same") for c in range(1000, 1400) for t in (None, 2, 2)]
    rows += [(5000, t, "user", f"turn {t % 7}") for t in range(3000)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    more = spark.createDataFrame([(c,) for c in (-20, 7, 9999)], "conv_id bigint")
    found = prefix_trie(turns.withColumn("node", F.lit("other")), more, few=50)
    short = [r for r in rows if r[0] != 5000]
    assert sorted(map(tuple, found.where("conv_id <> 5000 AND depth > 0").collect())) == [
        r for r in _trie(short, (-20, 7, 9999)) if r[1] > 0]
    long = found.where("conv_id = 5000 AND depth > 0").agg(F.max("depth"), F.sum("n_convs"), F.sum("n_leaves"), F.sum("saved")).collect()[0]
    assert tuple(long) == (3000, 3000, 3000, 0)
    root = found.where("depth = 0").collect()
    expected = next(r for r in _trie(short, (-20, 7, 9999)) if r[1] == 0)
    # The long conversation is one more child and leaf, and shares nothing.
    assert [tuple(r) for r in root] == [(*expected[:3], expected[3] + 1, expected[4] + 1, expected[5] + 1, *expected[6:])]


def test_missing_ids_and_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).isEmpty()
    assert prefix_trie(spark.createDataFrame([(None, 1, "user", "a")], SCHEMA)).isEmpty()
    alone = prefix_trie(empty, spark.createDataFrame([(3,), (None,)], "conv_id bigint")).collect()
    assert [tuple(r)[:7] for r in alone] == [(3, 0, None, 1, 0, 1, 0)]


def test_ranks_of_long_lists(spark):
    rng = random.Random(1)
    items = rng.sample(range(1 << 40), 5000)
    links = [(a, b) for a, b in zip(items, [*items[1:3000], None, *items[3001:], None])]
    found = dict(map(tuple, list_ranks(spark.createDataFrame(links, "item bigint, next bigint"), few=20).collect()))
    expected = {item: 3000 - i if i < 3000 else 5000 - i for i, item in enumerate(items)}
    assert found == expected
