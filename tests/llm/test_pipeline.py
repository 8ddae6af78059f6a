"""The corpus pipeline on a small made-up corpus with odd rows, and on an empty one."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _write(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], 1, 0) for r in rows[:150]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_what_they_should(spark):
    rng = random.Random(3)
    words = ["river", "stone", "the", "a", "morning", "walks", "quietly", "under", "old", "bridges", "and", "sings"]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(200)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    noise = "".join(chr(rng.randrange(0x21, 0x7F)) for _ in range(600))
    rows += [(900, None, None, None, None), (901, "", "en", "s1", 0), (902, texts[5], "en", "s2", 1), (903, noise, "en", "s1", 600)]
    folder = _write(spark, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.reject_poor_texts(spark, docs, folder)
    assert kept.columns == corpus_pipeline.COLUMNS
    ids = {r[0] for r in kept.select("doc_id").collect()}
    assert 903 not in ids and {900, 901, 902} <= ids and len(ids) >= 195
    ids = {r[0] for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, folder).select("doc_id").collect()}
    assert ids == set(range(200)) | {900, 901, 903}


def test_no_documents_give_no_sequences(spark):
    assert corpus_pipeline.run(spark, _write(spark, [])).isEmpty()
