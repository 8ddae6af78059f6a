"""Dropping lines and passages that recur across documents, found as log templates.

A parse tree of fixed depth sorts lines by their number of words and their
first words. In a leaf, the commonest line is a template; a line of the
leaf that has the same word in most places belongs to it, so numbers, names
and other fields that vary do not hide a recurring line. The commonest of
the other lines is the next template, until every line has one. A template found
in several documents stays in the first of them and is dropped elsewhere.

Long lines go into the tree as a whole and also sentence by sentence, so a
passage is found wherever in a line it begins or ends. Up to a sentence or
two at its ends can stay, and a passage inside a line that holds no end of a
sentence is not found.

All of it is built from SQL functions on columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.llm.id_filter import mark_wanted
from buslane.plans.staging import staged

# Shorter lines recur by chance; they are dropped only if this share of all texts has them, and so many texts at least.
LEAST_WORDS = 8
SHARE = 0.001
LEAST_TEXTS = 5
# Leading words that choose the leaf.
DEPTH = 4
# Share of places in which a line must agree with its template.
SIMILARITY = 0.8
# A piece of a line: at least LEAST_WORDS words, up to the end of a sentence; the last may be shorter.
# Every piece begins where the one before ended, so long texts are read once.
PIECE = (rf"\G(?!\z)(?:\n|(?<=[.!?]) )?((?:[^ \n]*+ ){{{LEAST_WORDS - 1}}}"
         r"[^\n.!?]*+(?:[.!?](?! )[^\n.!?]*+)*+[.!?](?= )|[^\n]*+)")


def _pieces(text: Column) -> Column:
    """The pieces of all lines of a text; those of one line are joined by single spaces."""
    return F.regexp_extract_all(text, F.lit(PIECE), F.lit(1))


def _words(line: Column) -> Column:
    return F.split(line, " ")


def _spaces(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))


def _leaf(line: Column, spaces: Column) -> Column:
    """Hash of the path to a line's leaf: its number of words and its first words, <*> for those with a digit."""
    return F.xxhash64(spaces, F.regexp_replace(F.substring_index(line, " ", DEPTH), "[^ ]*[0-9][^ ]*", "<*>"))


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """doc_id, text_hash, line, short and leaf of every distinct line with a letter and every piece that is not short."""
    pieces = F.filter(_pieces(F.col(text)), lambda p: ~_short(p))
    # Beside explode() the text would be hashed once for every line.
    hashed = docs.select("doc_id", text, F.xxhash64(text).alias("text_hash"))
    lines = hashed.select("doc_id", "text_hash", F.explode(F.array_union(F.split(text, "\n"), pieces)).alias("line"))
    return lines.where(F.col("line").rlike(r"\p{L}")).withColumn("spaces", _spaces(F.col("line"))).select(
        "doc_id", "text_hash", "line", (F.col("spaces") < LEAST_WORDS - 1).alias("short"), _leaf(F.col("line"), F.col("spaces")).alias("leaf"))


def _short(line: Column) -> Column:
    return _spaces(line) < LEAST_WORDS - 1


def _alike(words: Column, template: Column) -> Column:
    same = F.filter(F.zip_with(words, template, lambda a, b: a == b), lambda x: x)
    return (F.size(words) == F.size(template)) & (F.size(same) >= SIMILARITY * F.size(words))


def _templates(lines: Column) -> Column:
    """The words of a leaf's templates, from its different lines (rank, line): each line that is like none before it."""
    return F.aggregate(
        F.transform(F.sort_array(lines), lambda x: _words(x["line"])), F.array().cast("array<array<string>>"),
        lambda found, words: F.when(F.exists(found, lambda t: _alike(words, t)), found).otherwise(F.array_append(found, words)))


def _shared_leaves(docs: DataFrame, text: str, least: int) -> DataFrame:
    """The lines, as _lines() has them, whose leaf is found in two different texts, and few others; only these can recur."""
    lines = _lines(docs, text)
    # A leaf with fewer short lines than have to be in different texts has no common one.
    several = (F.min("text_hash") != F.max("text_hash")) & (~F.first("short") | (F.count(F.lit(1)) >= least))
    shared = staged(lines.groupBy("leaf").agg(several.alias("several")).where("several").select("leaf"), "shared_leaves")
    return mark_wanted(lines, "leaf", shared).where("_wanted").drop("_wanted")


def recurring_lines(lines: DataFrame) -> DataFrame:
    """(line_hash, keeper, short_cluster): every line found in several texts, and the hash of the one text in which it stays.

    short_cluster names a short line's template, and is null for others.
    Copies of a whole text count as one text.
    """
    per_line = staged(lines.groupBy("leaf", "line", "short").agg(
        F.count(F.lit(1)).alias("n"), F.min("text_hash").alias("lo"), F.max("text_hash").alias("hi"),
        F.min(F.struct("doc_id", "text_hash")).alias("first")), "different_lines")
    templates = per_line.groupBy("leaf").agg(_templates(F.collect_list(F.struct((-F.col("n")).alias("rank"), "line"))).alias("templates"))
    words = _words(F.col("line"))
    template = F.filter("templates", lambda t: _alike(words, t))[0]
    clustered = per_line.join(templates, "leaf").select(
        F.xxhash64("line").alias("line_hash"), "lo", "hi", "first", "short", F.xxhash64("leaf", template).alias("cluster"))
    clusters = clustered.groupBy("cluster").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.min("first")["text_hash"].alias("keeper")
    ).where("lo <> hi").select("cluster", "keeper")
    return clustered.join(clusters, "cluster").select(
        "line_hash", "keeper", F.when(F.col("short"), F.col("cluster")).alias("short_cluster"))


def drop_recurring_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents without their recurring lines and passages, and with n_dropped, the number of lines dropped or shortened.

    What recurs stays in the document with the smallest doc_id (null
    first) and in exact copies of that document's text. Lines of fewer than
    LEAST_WORDS words are dropped only if a SHARE of all different texts,
    and at least LEAST_TEXTS, have them. Every document stays: one that
    loses all its lines has an empty text. Null and empty texts are
    unchanged. Repeated rows are treated alike. A column named n_dropped is
    replaced.
    """
    kept = [c for c in docs.columns if c != "n_dropped"]
    least = max(LEAST_TEXTS, math.ceil(SHARE * docs.select(F.xxhash64(text)).distinct().count()))
    lines = staged(_shared_leaves(docs, text, least), "lines_of_shared_leaves")
    found = staged(recurring_lines(lines), "recurring_lines")
    places = staged(lines.select("text_hash", F.xxhash64("line").alias("line_hash")).join(found, "line_hash"), "recurring_places")
    rare = staged(places.where("short_cluster IS NOT NULL").select("short_cluster", "text_hash").distinct().groupBy(
        "short_cluster").count().where(F.col("count") < least).select("short_cluster"), "rare_short_lines")
    here = F.col("text_hash") == F.col("keeper")
    dropped = staged(
        places.join(rare, "short_cluster", "left_anti").groupBy("text_hash").agg(
            F.collect_set(F.when(~here, F.col("line_hash"))).alias("_dropped"),
            F.collect_set(F.when(here, F.col("line_hash"))).alias("_kept")).where(F.size("_dropped") > 0), "dropped_lines")
    marked = mark_wanted(docs.select(*kept, F.xxhash64(text).alias("text_hash")), "text_hash", dropped.select("text_hash"))
    joined = marked.where("_wanted").join(dropped, "text_hash", "left")
    touched = F.col("_dropped").isNotNull()
    # A column of its own, so that it is worked out once; array_join leaves out the lines that are null.
    joined = joined.withColumn("_left", F.when(touched, F.transform(F.split(text, "\n"), _what_stays)))
    changed = F.filter(F.zip_with(F.split(text, "\n"), "_left", lambda a, b: ~a.eqNullSafe(b)), lambda x: x)
    return marked.where("NOT _wanted").select(*kept, F.lit(0).alias("n_dropped")).unionByName(joined.select(
        *[F.when(touched, F.array_join("_left", "\n")).otherwise(F.col(c)).alias(c) if c == text else c for c in kept],
        F.when(touched, F.size(changed)).otherwise(0).alias("n_dropped"),
    ))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _what_stays(line: Column) -> Column:
    """The line without its dropped pieces, or null if none is left.

    Of a dropped line, the pieces stay that other documents lost because this one has them.
    """
    def stays(whole: Column) -> Callable[[Column], Column]:
        return lambda p: F.when(whole, F.array_contains("_kept", F.xxhash64(p))).otherwise(
            _short(p) | ~F.array_contains("_dropped", F.xxhash64(p)))

    def left(pieces: Column) -> Column:
        whole = F.array_contains("_dropped", F.xxhash64(line))
        return _once(F.filter(pieces, stays(whole)), lambda stay: F.when(F.size(stay) == F.size(pieces), line).when(
            F.size(stay) > 0, F.array_join(stay, " ")))

    return _once(_pieces(line), left)
