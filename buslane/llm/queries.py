"""The corpus operators applied to the tables of a data folder, each with its production parameters.

Every function takes (spark, data_dir), reads `<data_dir>/<table>.parquet`
as a whole and returns one row per document, page, vector or piece.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane.llm import (
    exact_copies, fingerprints, line_templates, mixing, packing, perplexity, secrets, set_join, sharding, token_alignment, url_rules,
    vector_join,
)
from buslane.tables import table_path

SEQUENCE_TOKENS = 1024
SHARDS = 8

URL_RULES = [
    url_rules.UrlRule("allow", "com"),
    url_rules.UrlRule("block", "example.com", "/en/"),
    url_rules.UrlRule("allow", "www.example.com", "/en/"),
    url_rules.UrlRule("block", "net", "/es/"),
    url_rules.UrlRule("block", "net", "/fr/"),
]
# Hosts of link farms and adult or gambling sites, for URLs that no rule names.
URL_GLOBS = [
    url_rules.GlobRule("block", f"*{word}*/**") for word in ("cheap-pills", "casino", "porn", "xxx", "viagra")
]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(table_path(data_dir, table))


def source_weights(sources: list) -> dict:
    """Weights 5, 2, 1 and again, in the order of the sources."""
    return dict(zip(sources, cycle((5.0, 2.0, 1.0))))


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take of every document so that the sources reach their target weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, F.array("source"), source_weights)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def place_on_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = sharding.even_tree(SHARDS)
    return sharding.place(rows, tree, sharding.with_new_shard(tree, SHARDS))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS)


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES, URL_GLOBS)


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how close it stays to an edited text's and to the next document's."""
    return fingerprints.edit_response(read_table(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: those that patterns name, and live ones found by who holds them."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"))
    named = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(secrets.spans_text(named), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secrets")).alias("spans"),
        "n_random", "n_live", "n_copied",
    )


def drop_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur in other documents."""
    return line_templates.drop_recurring_lines(read_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it is kept."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return perplexity.score_quality(docs, labels, carry=["doc_id", "lang"])


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-equal embeddings of the same label: links, group and whether the vector is kept."""
    return vector_join.link_vectors(read_table(spark, data_dir, "embeddings"))


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to three quarters or more."""
    return set_join.link_texts(read_table(spark, data_dir, "documents"))


def link_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that is kept of all with the same text."""
    found = exact_copies.link_copies(read_table(spark, data_dir, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document. Their files are in the folder TOKENIZER_DIR names."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.align_tokenizers(read_table(spark, data_dir, "documents"), *files)
