"""Exact copies: against grouping in plain Python, also when digests collide."""

import hashlib

import pytest
from pyspark.sql import functions as F

from buslane.llm.exact_copies import link_copies, sha256


def _expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return sorted((i, max(g), len(g), i == max(g)) for text, g in groups.items() for i in g)


@pytest.fixture(scope="module")
def rows():
    texts = ["", None, "a", "a ", "A", "a", "ab", "ba", "é", "é", "long " * 20000, "long " * 20000]
    return [*enumerate(texts), *[(i, "shared by many") for i in range(100, 400)], (400, "a"), (401, None)]


@pytest.mark.parametrize("digest", [sha256, lambda text: F.unhex(F.lpad(F.hex(F.length(text) % 3), 2, "0"))])
def test_groups_are_those_of_equal_texts(spark, rows, digest):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7).withColumn("keep_id", F.lit("other"))
    found = link_copies(docs, digest=digest).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, found)) == _expected(rows)


def test_digest_and_normalised_texts(spark):
    docs = spark.createDataFrame([(1, "Ab"), (2, "aB"), (3, "c")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in link_copies(docs, normalise=F.lower).collect()}
    assert bytes(found[1].digest) == hashlib.sha256(b"ab").digest()
    assert [found[i].keep_id for i in (1, 2, 3)] == [2, 2, 3]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (None, "y")], "doc_id bigint, text string")
    found = sorted(map(tuple, link_copies(docs).drop("digest").collect()), key=str)
    assert found == [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)]
    assert link_copies(docs.limit(0)).isEmpty()
