"""Token alignment against a comparison of all pairs of tokens of whole texts."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from buslane.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _spans(tokens):
    at, found = 0, []
    for token_id, data in tokens:
        found.append((at, at + len(data), token_id))
        at += len(data)
    return found


def _tokens(aligner, text):
    """Both tokenizers' (start, end, id) over the whole text in one call."""
    if not text:
        return [], []
    a = [(i, aligner.tokens_a.tokens[i]) for i in aligner.a.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, b"" if i < 3 else aligner.tokens_b.tokens[i]) for i in aligner.b.encode(text)]
    if not all(b"".join(t for _, t in tokens) == (" " + text).encode() for tokens in (a, b)):
        return [], []
    return _spans(a), _spans(b)


def _expected(aligner, rows):
    linked = {}
    for n, (_, text) in enumerate(rows):
        a, b = _tokens(aligner, text)
        linked[n] = a, b, [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
    count = Counter(pair for _, _, links in linked.values() for pair in links)
    best = {}
    for (_, y), times in count.items():
        best[y] = max(best.get(y, 0), times)
    found = []
    for n, (doc_id, _) in enumerate(rows):
        a, b, links = linked[n]
        ends = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = ["|".join(",".join(str(t[2]) for t in side if start < t[1] <= end) for side in (a, b))
                  for start, end in zip([0, *ends], ends)]
        found.append((doc_id, len(a), len(b), len(groups), len(links),
                      hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "",
                      sum(count[pair] == best[pair[1]] for pair in links), sum(count[pair] for pair in links)))
    return sorted(found, key=str)


ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n", "\t x", "<|endoftext|> and </s>", "naïve café 日本語 text",
       "👩‍👩‍👧 family", "a▁b and more", "nul \x00 here", " no break  ", "x\u0085 y", "it's  John's", "ſ ﬁ ①", "é e",
       "﻿mark", "　wide　 space", "12 345,678.90", "𝔘𝔫𝔦 \U000e0041", "a" * 3000, "͸ unassigned", "one two one two"]


@pytest.mark.parametrize("call_characters", [token_alignment.CALL_CHARACTERS, 5])
def test_equals_comparing_all_tokens(spark, files, call_characters, monkeypatch, sf0001):
    aligner = token_alignment.Aligner(*files)
    monkeypatch.setattr(token_alignment, "CALL_CHARACTERS", call_characters)
    stretches = [s for text in ODD if text for s in token_alignment.SPACE.split(text)]
    counts, groups, pairs = aligner.align(stretches)
    assert len(counts) == len(groups) == len(stretches) and counts[:, 3].sum() == len(pairs)
    for text in filter(None, ODD):
        counts, groups, _ = aligner.align(token_alignment.SPACE.split(text))
        a, b = _tokens(aligner, text)
        assert (None in groups) == (not a), text
        assert None in groups or list(counts.sum(axis=0)[:2]) == [len(a), len(b)], text


def test_whole_corpus(spark, files, sf0001):
    aligner = token_alignment.Aligner(*files)
    texts = [r.text[:1500] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").where("text IS NOT NULL").limit(60).collect()]
    rows = [*enumerate([*ODD, *texts]), (3, "a"), (None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).withColumn("pairs", F.lit(1))
    found = token_alignment.align_tokenizers(docs, *files).collect()
    assert sorted(map(tuple, found), key=str) == _expected(aligner, rows)


def test_empty_tables_and_texts(spark, files):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")
    assert sorted(map(tuple, token_alignment.align_tokenizers(docs, *files).collect())) == [
        (i, 0, 0, 0, 0, "", 0, 0) for i in (1, 2)]
    assert token_alignment.align_tokenizers(docs.limit(0), *files).isEmpty()
