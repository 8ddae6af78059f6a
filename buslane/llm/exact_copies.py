"""Documents whose texts are exactly equal, found without bringing many copies together.

Equal texts are combined three times: within each task that reads them,
then within salted groups, and at last across the salts. So a text that a
third of all documents share reaches the last step as a few rows. Every
step compares the texts themselves; their digests only say where to look.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.llm.id_filter import mark_wanted
from buslane.plans.staging import staged

# Groups into which the copies of one text are dealt before they are combined for good.
SALTS = 64


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def link_copies(docs: DataFrame, normalise: Callable[[Column], Column] = lambda text: text,
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """doc_id, keep_id, group_size, kept and digest (binary) of every row.

    Texts are equal if they are identical after `normalise`; a null text is
    empty. Of equal texts the one with the largest doc_id is kept: keep_id
    names it and kept is true there. Rows that repeat a doc_id with
    the same text are kept or dropped together; a row without doc_id is
    kept only if all rows of its text lack one. An empty table gives no
    rows, and other columns don't matter. Different texts with the same
    digest stay apart.
    """
    rows = docs.select(F.col("doc_id"), F.coalesce(normalise(F.col("text")), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    digests = staged(rows.select("doc_id", "digest"), "text_digests")
    repeated = staged(digests.groupBy("digest").count().where("count > 1").select(F.xxhash64("digest").alias("key")),
                      "repeated_digests")
    # Only texts whose digest occurs twice can have a copy; the others are never shuffled.
    found = mark_wanted(rows.withColumn("_key", F.xxhash64("digest")), "_key", repeated).where("_wanted")
    salted = found.withColumn("salt", F.spark_partition_id() % SALTS).groupBy("salt", "digest", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = staged(salted.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")), "equal_texts")
    if groups.groupBy("digest").count().where("count > 1").isEmpty():
        linked = digests.join(groups.drop("text"), "digest", "left")
    else:
        linked = rows.join(groups, ["digest", "text"], "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return linked.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "digest")
