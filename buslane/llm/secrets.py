"""Finding credentials in texts, and telling live ones from examples by who holds them.

Three patterns find assigned secrets, access keys and hexadecimal keys.
Every value they find, and every other token that looks random, is a
candidate. A candidate's hash is counted over the corpus by distinct
repositories (different texts) and owners: a value that several owners hold
is a copied example, one that a single owner holds looks live, however often
it occurs. Live-looking tokens are reported even where no pattern names them.

All of it is built from SQL functions on columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslane.plans.staging import staged

ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# kind -> (pattern, group that holds the value, its least length)
PATTERNS = {
    "assign": (ASSIGN, 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# A token that no pattern names: 20 characters or more, with a capital, a small letter and a digit.
RANDOM = "random"
RANDOM_TOKEN = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{20,}"
KINDS = (*PATTERNS, RANDOM)
# A live value in more different texts than this is also marked as widespread.
FEW_REPOSITORIES = 10
# Candidates are joined with their counts in so many parts per hash.
SALTS = 32
SECRETS = "array<struct<start:bigint,order:int,kind:string,end:bigint,live:boolean,widespread:boolean>>"


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """An array of (kind, i, gap before the match, match, value), one for each match in a text.

    Splitting at the pattern gives the gaps, from whose lengths the
    positions follow.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    rows = F.transform(found, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.get(gaps, i).alias("gap"), m.alias("match"),
        (F.regexp_extract(m, pattern, group) if group else m).alias("value")))
    # Most texts have no match; they are spared the second pass.
    return F.when(text.rlike(pattern), rows)


def _candidates(docs: DataFrame, owner: str) -> DataFrame:
    """One row per match: row_key, text_key, owner, kind, start, end (code points) and the hash of its value."""
    text = F.coalesce("text", F.lit(""))
    specs = [(k, *PATTERNS[k][:2]) for k in PATTERNS] + [(RANDOM, RANDOM_TOKEN, 0)]
    none = F.array().cast("array<struct<kind:string,i:int,gap:int,match:string,value:string>>")
    arrays = [F.coalesce(_matches(text, *s), none) for s in specs]
    rows = docs.select(_row_key(owner).alias("row_key"), F.xxhash64("text").alias("text_key"), F.col(owner).alias("owner"),
                       F.explode(F.concat(*arrays)).alias("m"))
    # A row's matches come together once; repeated rows are then one.
    rows = rows.select("row_key", "text_key", "owner", "m.*").repartition("row_key").dropDuplicates(["row_key", "kind", "i"])
    so_far = Window.partitionBy("row_key", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    ends = rows.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far))
    least = reduce(lambda c, k: c.when(F.col("kind") == k, PATTERNS[k][2]), PATTERNS, F.when(F.lit(False), 0)).otherwise(0)
    return ends.where(F.length("value") >= least).select(
        "row_key", "text_key", "owner", "kind", (F.col("end") - F.length("match")).alias("start"), "end",
        F.xxhash64("value").alias("value_hash"))


def _row_key(owner: str) -> Column:
    """Tells a document's row from all others; equal for repeated rows."""
    return F.xxhash64("doc_id", "text", owner)


def ownership(candidates: DataFrame) -> DataFrame:
    """Per value_hash, the distinct owners that hold it and the different texts per owner, summed."""
    per_owner = (
        candidates.select("value_hash", "owner", "text_key").distinct()
        .groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_owner.groupBy("value_hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))


def scan_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """doc_id, per pattern the number of secrets, and all spans, for every row of docs.

    `secrets` lists (start, order, kind, end, live, widespread) by start: every
    value that a pattern finds, and live random tokens outside of those. live
    means held by one owner (null counts as one), widespread that it also lies
    in more than FEW_REPOSITORIES different texts. n_live and n_copied count
    the secrets that are live and that several owners hold. Null and empty
    texts have no secrets; copies of a text are one repository, repeated rows
    are each returned, and an empty table gives no rows.
    """
    found = staged(_candidates(docs, owner), "secret_candidates")
    counts = ownership(found).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = found.withColumn("salt", F.pmod("row_key", F.lit(SALTS)).cast("int"))
    judged = salted.join(counts, ["value_hash", "salt"]).withColumns({
        "live": F.col("owners") == 1,
        "widespread": (F.col("owners") == 1) & (F.col("repositories") > FEW_REPOSITORIES),
        "order": reduce(lambda c, k: c.when(F.col("kind") == k[1], k[0]), enumerate(KINDS), F.when(F.lit(False), 0)),
    })
    earlier = Window.partitionBy("row_key").orderBy("start", "order").rowsBetween(Window.unboundedPreceding, -1)
    named = F.col("kind") != RANDOM
    covered = F.coalesce(F.max(F.when(named, F.col("end"))).over(earlier), F.lit(0)) > F.col("start")
    kept = judged.withColumn("covered", covered).where(named | (F.col("live") & ~F.col("covered")))
    per_row = kept.groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "order", "kind", "end", "live", "widespread"))).alias("secrets"),
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS],
        F.count_if("live").alias("n_live"), F.count_if(F.col("owners") > 1).alias("n_copied"),
    )
    numbers = [*[f"n_{k}" for k in KINDS], "n_live", "n_copied"]
    return docs.select("doc_id", _row_key(owner).alias("row_key")).join(per_row, "row_key", "left").select(
        "doc_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in numbers],
        F.coalesce("secrets", F.array().cast(SECRETS)).alias("secrets"))


def spans_text(secrets: Column) -> Column:
    """kind:start:end of every secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
