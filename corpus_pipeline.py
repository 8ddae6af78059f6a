"""From raw documents to packed training sequences, one stage after another.

Each stage is a function of (spark, docs, data_dir), where docs is what the
stage before kept, with the columns of the documents table. run() writes
every stage's result as Parquet and hands it on read back, so a stage can
be rerun alone and a lost executor never repeats more than one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane.llm import line_templates, mixing, packing, perplexity, set_join
from buslane.llm.id_filter import mark_wanted
from buslane.llm.queries import SEQUENCE_TOKENS, read_table, source_weights
from buslane.plans.staging import staged

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without(docs: DataFrame, unwanted: DataFrame, name: str) -> DataFrame:
    """The documents but for those with an unwanted doc_id; only texts that may be among these are shuffled."""
    unwanted = staged(unwanted.select("doc_id").distinct(), f"corpus/{name}")
    marked = mark_wanted(docs, "doc_id", unwanted)
    kept = marked.where("_wanted").join(unwanted, "doc_id", "left_anti")
    return marked.where("NOT _wanted").select(*COLUMNS).unionByName(kept.select(*COLUMNS))


def reject_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like trusted text in their language. Rows without doc_id stay."""
    scored = perplexity.score_quality(docs, read_table(spark, data_dir, "labels"), carry=["doc_id"])
    return without(docs, scored.where("NOT keep"), "poor_texts")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without lines that others have too."""
    cleaned = line_templates.drop_recurring_lines(docs.select(*COLUMNS))
    return cleaned.select("doc_id", "text", "lang", "source",
                          F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("bigint").alias("n_chars"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near copies."""
    return without(docs, set_join.link_texts(docs).where(F.col("component_id") != F.col("doc_id")), "further_copies")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix takes them: never, once or twice."""
    mixed = mixing.mix_sources(docs, F.array("source"), source_weights)
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in the training sequences."""
    return packing.pack_documents(docs, SEQUENCE_TOKENS)


STAGES = [
    ("quality", reject_poor_texts),
    ("recurring_lines", drop_recurring_lines),
    ("near_copies", keep_one_of_near_copies),
    ("mix", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus/{name}")
    return docs
