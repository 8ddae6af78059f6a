"""The corpus operators against plain restatements of what they compute, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from buslane.llm import (fingerprints, id_filter, line_templates, mixing, packing, perplexity, secrets, set_join, sharding,
                         url_rules, vector_join)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
EDGE = [(900, None, None, None, None), (901, "", "en", "a", 0), (902, " \n\t ", "en", None, 4)]


def _prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ba", "to", "ri", "ne", "su", "lo"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def _docs(spark, texts: list, sources: str = "ab"):
    rows = [(i, t, "en", sources[i % len(sources)], len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + EDGE, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_secrets_match_a_plain_scan(spark, nothing):
    # Made-up credentials.
    live = "Zk8" + "qW3rT9" * 4
    texts = [
        'é password = "abcdefghijkl1" and token=secret: abcdefghijklmn', "AKIA" + "Q7" * 8 + " 0123456789abcdef00",
        f"key {live} end", "API_KEY:short", "x" * 5000 + " deadbeefdeadbeef", "é password = 'abcdefghijkl1'",
    ]
    found = {r["doc_id"]: r for r in secrets.scan_secrets(_docs(spark, texts)).collect()}
    names = "|".join(["[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]", "[Pp][Aa][Ss][Ss][Ww][Dd]", "[Ss][Ee][Cc][Rr][Ee][Tt]",
                      "[Tt][Oo][Kk][Ee][Nn]", "[Aa][Pp][Ii]_?[Kk][Ee][Yy]"])
    assign = "(" + names + ")[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"
    patterns = {"assign": (assign, 2, 12), "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    for i, text in enumerate(texts):
        want = []
        for order, (kind, (pattern, group, least)) in enumerate(patterns.items()):
            want += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m.group(group)) >= least]
        got = [(s["start"], s["order"], s["kind"], s["end"]) for s in found[i]["secrets"] if s["kind"] != secrets.RANDOM]
        assert got == sorted(want)
    assert [s["kind"] for s in found[2]["secrets"]] == [secrets.RANDOM]
    assert found[0]["n_copied"] == 1  # held by two owners
    assert found[900]["secrets"] == found[901]["secrets"] == []
    assert secrets.scan_secrets(nothing).count() == 0


def test_a_live_token_is_reported_however_often_its_owner_holds_it(spark):
    # Made-up credentials: one in 25 copies of a text, one in 12 different texts, one with two owners.
    copied, varied, shared = ("Zk8" + part * 5 for part in ("qW3rT9", "Lm4nB7", "Xc5vD2"))
    texts = [f"key {copied} end"] * 25 + [f"{i} uses {varied}" for i in range(12)]
    rows = [(i, t, "en", "a", 0) for i, t in enumerate(texts)] + [(90, f"see {shared}", "en", "a", 0), (91, f"see {shared}", "en", "b", 0)]
    found = {r["doc_id"]: r["secrets"] for r in secrets.scan_secrets(spark.createDataFrame(rows, DOCS)).collect()}
    assert all([(s["live"], s["widespread"]) for s in found[i]] == [(True, i >= 25)] for i in range(37))
    assert found[90] == found[91] == []


def test_mix_reaches_targets_and_repeats_only_what_it_must(spark, nothing):
    docs = _docs(spark, [" ".join(_prose(i, 5 + i % 40)) for i in range(400)], "aabcd").withColumn("size", F.lit("old"))
    weights = lambda names: {n: 1.0 + i for i, n in enumerate(names)}
    rows = mixing.mix_sources(docs, F.array("source"), weights).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert all(abs(taken[s] - target[s]) <= 10 for s in "abcd")
    assert rows == mixing.mix_sources(docs, F.array("source"), weights).collect()
    assert mixing.mix_sources(nothing, F.array("source"), weights).count() == 0


def test_flow_prefers_first_copies():
    # b can be served by documents that only b has; those shared with a go to a first.
    taken = mixing.route_words({("a", "b"): 100, ("b",): 100}, {"a": 100, "b": 100}, 2)
    assert taken == {("a", "b"): 100, ("b",): 100}
    assert mixing.capped_targets({"a": 10, "b": 100}, {"a": 1, "b": 1}, 100, 2) == {"a": 20, "b": 80}


def test_new_shard_takes_rows_only_into_itself(spark, nothing):
    tree = sharding.even_tree(8)
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("slot"))
    placed = sharding.place(rows.unionByName(rows.limit(5)), tree, sharding.with_new_shard(tree, 8)).collect()
    assert all(r["grown_shard"] in (r["shard"], 8) for r in placed)
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) and 400 < len(s) < 600 for s in slots.values())
    assert sharding.place(nothing, tree).count() == 0


def test_recurring_lines_stay_once(spark, nothing):
    line = " ".join(_prose(1, 12))
    varied = "Printed on page {} of the yearly report of the northern depot office"
    texts = [f"own {i} start\n{line}\n{varied.format(i)}\nshort line" for i in range(4)] + [" ".join(_prose(9, 30))]
    rows = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(_docs(spark, texts)).collect()}
    assert rows[0]["text"] == texts[0] and rows[4]["text"] == texts[4]
    assert all(rows[i]["text"] == f"own {i} start\nshort line" and rows[i]["n_dropped"] == 2 for i in (1, 2, 3))
    assert rows[900]["text"] is None and rows[901]["text"] == ""
    assert line_templates.drop_recurring_lines(nothing).count() == 0


def test_recurring_passages_are_dropped_inside_lines(spark):
    passage = " ".join(" ".join(_prose(20 + k, 12)).capitalize() + "." for k in range(5))
    own = [" ".join(_prose(30 + k, 10)).capitalize() + "." for k in range(4)]
    texts = [f"{own[0]} {passage} {own[1]}\nend", f"{own[2]} {passage} {own[3]}\nend"]
    rows = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(_docs(spark, texts)).collect()}
    assert rows[0]["text"] == texts[0] and rows[0]["n_dropped"] == 0
    assert rows[1]["text"] == f"{own[2]} {own[3]}\nend" and rows[1]["n_dropped"] == 1


def test_short_lines_are_dropped_by_the_share_of_texts_that_have_them(spark):
    texts = [f"own {i}\nAll rights reserved." + "\n\nSee above." * (i < 4) for i in range(12)]
    rows = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(_docs(spark, texts)).collect()}
    assert rows[0] == texts[0]
    assert [rows[i] for i in range(1, 12)] == [f"own {i}" + "\n\nSee above." * (i < 4) for i in range(1, 12)]


def test_a_leaf_holds_several_templates(spark):
    lines = ["Posted by the office on page {} of the weekly bulletin for drivers",
             "Posted by the office after call {} from a passenger about lost luggage",
             "Posted by the office because bus {} was late at every single stop"]
    texts = ["\n".join([f"own {i}", *(line.format(10 * i + k) for k, line in enumerate(lines))]) for i in range(3)]
    rows = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(_docs(spark, texts)).collect()}
    assert [rows[i] for i in range(3)] == [texts[0], "own 1", "own 2"]


def test_perplexity_rejects_what_reads_unlike_trusted_text(spark, nothing):
    good = [" ".join(_prose(i, 120)) for i in range(300)]
    # Made-up junk: symbols strewn over words.
    bad = ["&&& ".join(w.upper() + "***" for w in _prose(i, 60)) for i in range(20)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(200)], "doc_id bigint, quality int, toxic int")
    rows = {r["doc_id"]: r for r in perplexity.score_quality(_docs(spark, good + bad), labels).collect()}
    assert np.mean([rows[i]["keep"] for i in range(200, 300)]) > 0.95
    assert not any(rows[i]["keep"] for i in range(300, 320))
    assert rows[900]["keep"] and rows[901]["perplexity"] == 1
    assert perplexity.score_quality(nothing, labels).count() == 0


def test_every_trusted_text_teaches_the_model_and_is_judged_by_the_others(spark):
    # Made-up texts, each with a word of its own.
    texts = [" ".join(_prose(i, 60)) + f" {i * 7919 + 10**9:x}" * 20 for i in range(40)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id bigint, quality int, toxic int")
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts + texts)], "doc_id bigint, text string, lang string")
    rows = {r["doc_id"]: r for r in perplexity.score_quality(docs, labels).collect()}
    # The copies have no label, so the model that judges them knows their text.
    assert all(rows[i + 40]["perplexity"] < 0.9 * rows[i]["perplexity"] for i in range(40))
    limit = np.quantile([math.ceil(rows[i]["score"] * 1000) / 1000 for i in range(40)], perplexity.QUANTILE)
    assert all(math.isclose(r["quality_limit"], limit) for r in rows.values())


def test_near_copies_match_a_comparison_of_all_pairs(spark, nothing, monkeypatch):
    monkeypatch.setattr(set_join, "TASK_TEXTS", 4)
    rng, texts = random.Random(5), []
    for base in range(12):
        words = _prose(base, 80)
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else "\n".join(copy))
    texts += ["one two", "One  two", "one two three"]
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = {r["doc_id"]: r for r in set_join.link_texts(_docs(spark, texts)).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == group
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert rows[900]["n_shingles"] == 0 and rows[902]["component_id"] == 902
    assert set_join.link_texts(nothing).count() == 0


def test_id_filter_keeps_every_wanted_row(spark):
    ids = spark.createDataFrame([(i * 7 - 700,) for i in range(200)] + [(None,), (0,)], "id bigint")
    rows = spark.range(-1000, 1000).selectExpr("id AS doc_id").unionByName(spark.createDataFrame([(None,)], "doc_id bigint"))
    marked = {r["doc_id"]: r["_wanted"] for r in id_filter.mark_wanted(rows, "doc_id", ids).collect()}
    assert len(marked) == 2001
    assert all(marked[i * 7 - 700] for i in range(200))
    assert sum(marked.values()) <= 210


def test_packing_holds_every_piece_once(spark, nothing):
    from tokenizers import Tokenizer

    docs = _docs(spark, [" ".join(_prose(i, 3 + i * 7)) for i in range(60)] + ["a  b\n\n c <|endoftext|> it's é"])
    rows = packing.pack_documents(docs, 64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lengths, filled = Counter(), defaultdict(list)
    for r in rows:
        lengths[r["doc_id"]] += r["length"]
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    pieces = {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows}
    assert len(pieces) == len(rows)
    for r in docs.collect():
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        assert lengths[r["doc_id"]] == len(ids)
        # Only the first piece may be short.
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            crc = zlib.crc32(struct.pack(f"<{stop - start}I", *ids[start:stop]))
            assert pieces.pop((r["doc_id"], piece)) == (start, stop - start, crc)
    assert not pieces
    for places in filled.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(filled) <= sum(lengths.values()) / 64 * 1.05 + 1
    assert packing.pack_documents(nothing, 64).count() == 0


def test_linear_program_places_nearly_all_pieces(monkeypatch):
    rng = random.Random(5)
    histogram = Counter(min(256, int(rng.lognormvariate(4.3, 0.8)) + 1) for _ in range(20_000))
    filled = []
    fill = packing._fill
    monkeypatch.setattr(packing, "_fill", lambda *args: filled.append(fill(*args)) or filled[-1])
    plan = packing.plan_packing(histogram, 256)
    held = Counter()
    for config, times in plan:
        assert sum(config) <= 256 and times > 0
        for length in config:
            held[length] += times
    assert held == histogram
    # A sequence holds whole pieces, so the longest ones may need more than the sum of lengths does.
    fewest = max(-(-sum(n * length for length, n in histogram.items()) // 256), sum(n for length, n in histogram.items() if length > 128))
    assert sum(times for _, times in plan) <= 1.01 * fewest
    assert sum(1 + len(f) for f in filled) <= 0.1 * sum(histogram.values())


@pytest.mark.parametrize("cell, task", [(8192, 32768), (20, 32768), (8192, 30)])
def test_vector_links_match_all_pairs(spark, monkeypatch, cell, task):
    monkeypatch.setattr(vector_join, "CELL_VECTORS", cell)
    monkeypatch.setattr(vector_join, "TASK_VECTORS", task)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(15, 8))
    vectors = [(centres[i % 15] + rng.normal(size=8) * 0.12).tolist() for i in range(150)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors + vectors[:10])]
    odd = [(500, None, 1), (501, [0.0] * 8, 1), (502, [float("nan")] * 8, 1), (503, vectors[0], None), (504, [None] * 8, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    units = np.array([v for _, v, _ in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = (units @ units.T >= 0.98) & np.equal.outer(np.arange(160) % 2, np.arange(160) % 2) & ~np.eye(160, dtype=bool)
    group = np.arange(160)
    while True:
        least = np.array([min([group[i], *group[close[i]]]) for i in range(160)])
        if (least == group).all():
            break
        group = least
    got = {r["vec_id"]: r for r in vector_join.link_vectors(table).collect()}
    assert [got[i]["n_links"] for i in range(160)] == close.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(160)] == group.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(500, 505))


def test_url_rules_longest_wins(spark):
    rules = [url_rules.UrlRule("allow", "com"), url_rules.UrlRule("block", "example.com", "/en/")]
    cases = {
        "http://a.EXAMPLE.com/en/1?x=/": ("example.com/en/", "block"), "https://example.com/fr/": ("com/", "allow"),
        "http://notexample.com/en/1": ("com/", "allow"), "http://x.org/a.com/b": (None, "allow"), "http://x.com": (None, "allow"),
        "http://spam.net/é": (None, "block"), "no scheme": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(cases)], "page_id int, url string, host string")
    rows = url_rules.judge_urls(pages, rules, [url_rules.GlobRule("block", "*spam*/**")]).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in rows] == list(cases.values())


def test_automaton_equals_regular_expressions():
    rng = random.Random(1)
    globs = ["".join(rng.choice(["a", "b", "/", "*", "**"]) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    texts = ["".join(rng.choice("ab/") for _ in range(rng.randint(0, 12))) for _ in range(300)]
    hits = url_rules.GlobAutomaton(globs).matches([t.encode() for t in texts])
    for g, glob in enumerate(globs):
        pattern = re.sub(r"\*+", lambda m: ".*" if len(m.group()) > 1 else "[^/]*", glob)
        assert [bool(re.fullmatch(pattern, t)) for t in texts] == hits[:, g].tolist(), glob


def test_fingerprints_estimate_the_weighted_overlap(spark, nothing):
    a, b = _prose(1, 400), _prose(1, 300) + _prose(2, 100)
    x, y = fingerprints.fingerprints(pa.array([" ".join(a), " ".join(b)]), 2000)
    ca, cb = Counter(a), Counter(b)
    assert abs(fingerprints.likeness(x, y) - (ca & cb).total() / (ca | cb).total()) < 0.05
    texts = [" ".join(_prose(i, i)) for i in range(40)]
    docs = _docs(spark, texts)
    rows = {r["doc_id"]: r for r in fingerprints.edit_response(docs).collect()}
    order = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), reverse=True)
    for (key, text), (_, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edit = text[:len(text) - half] + following[:half]
        assert rows[key]["edited_sha256"] == hashlib.sha256(edit.encode()).hexdigest()
    assert fingerprints.edit_response(nothing).count() == 0
