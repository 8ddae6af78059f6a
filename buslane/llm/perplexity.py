"""Text quality as perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model (Chen and Goodman,
1999) over byte 5-grams, so it needs no vocabulary and serves every
language. It is a table with one row per 5-gram of the corpus, computed
with joins and aggregations:

* all documents add their 5-grams, trusted ones with their counts, others
  with 0, so the table holds exactly the probabilities that scoring needs;
* the documents are stored in blocks, and every block is joined with the
  rows of the table that it needs and scored in one task.

No document is judged by a model that has seen it. The trusted documents
are dealt into folds, and the table has one more probability for every
fold, learned from the trusted documents outside it. All trusted documents
so teach the model that judges the others, and all of them set the limits:
a language's limit is a quantile of their scores. Documents above the limit
of their language read unlike trusted text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.llm.id_filter import mark_wanted
from buslane.llm.words import text_slices
from buslane.plans.staging import staged, staged_by

ORDER = 5
BLOCK_BYTES = 64_000_000
# Text taken apart at a time, and grams counted before equal ones are put together.
SLICE_BYTES = 500_000
MOST_GRAMS = 500_000
# Parts of the trusted documents, each judged by what the others teach.
FOLDS = 5
# Model 0 knows all trusted documents, model k those outside fold k.
MODELS = [f"model{k}" for k in range(FOLDS + 1)]
QUANTILE = 0.995
# Trusted documents a language needs for a limit of its own; with fewer, that of all languages holds.
LEAST_TRUSTED = 30


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ORDER-grams of a run of texts, packed into integers, and each text's first one.

    Every text is read as if line feeds came before it, so each of its bytes ends one gram.
    """
    pad = ORDER - 1
    sizes = np.diff(offsets) + pad
    starts = np.cumsum(sizes) - sizes
    padded = np.full(int(sizes.sum()), ord("\n"), np.int64)
    inside = np.ones(len(padded), bool)
    for k in range(pad):
        inside[starts + k] = False
    padded[inside] = data
    codes = np.zeros(max(len(padded) - pad, 0), np.int64)
    for k in range(ORDER):
        codes = (codes << 8) | padded[k:k + len(codes)]
    # Codes that reach over the end of a text start in the next one's padding.
    return codes[inside[pad:]], offsets


def _keys(codes: np.ndarray, first: np.ndarray, models: np.ndarray) -> np.ndarray:
    """The grams of a run of texts, each with the number of its text's model above its bytes."""
    return codes | np.repeat(models.astype(np.int64) << 8 * ORDER, np.diff(first))


def _blocks(docs: DataFrame) -> DataFrame:
    """(block, payload): the rows in compressed runs of up to BLOCK_BYTES of text, each with a name of its own.

    They are stored in buckets by block, so that the scores' tables come to
    the texts and the texts stay where they are.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
        sink = writer = None
        size = 0
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"]):
                part = batch.slice(row, len(offsets) - 1)
                if writer is None:
                    sink, size = pa.BufferOutputStream(), 0
                    writer = pa.ipc.new_stream(sink, part.schema, options=options)
                writer.write_batch(part)
                size += len(data)
                if size >= BLOCK_BYTES:
                    writer.close()
                    yield named(sink)
                    writer = None
        if writer is not None:
            writer.close()
            yield named(sink)

    def named(sink: pa.BufferOutputStream) -> pa.RecordBatch:
        name = uuid.uuid4().int >> 65
        return pa.RecordBatch.from_arrays(
            [pa.array([name], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "payload"])

    return staged_by(docs.mapInArrow(pack, "block bigint, payload binary"), "text_blocks", "block")


def _gram_counts(blocks: DataFrame) -> DataFrame:
    """block, gram, model, n: per block the distinct grams that each model is asked for, and how often trusted texts have them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, payload in zip(batch["block"], batch["payload"]):
                keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for part in pa.ipc.open_stream(payload.as_buffer()):
                    models = part["_model"].to_numpy(zero_copy_only=False)
                    for row, data, offsets in text_slices(part["text"], SLICE_BYTES):
                        codes, first = _grams(data, offsets)
                        found, n = np.unique(_keys(codes, first, models[row:row + len(offsets) - 1]), return_counts=True)
                        keys.append(found)
                        counts.append(np.where(found >> 8 * ORDER > 0, n, 0))
                        if sum(map(len, keys[1:])) > MOST_GRAMS:
                            keys, counts = _merged(keys, counts)
                keys, counts = _merged(keys, counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys[0]), block.as_py()), pa.int64()), pa.array(keys[0] & (1 << 8 * ORDER) - 1, pa.int64()),
                     pa.array(keys[0] >> 8 * ORDER, pa.int32()), pa.array(counts[0], pa.int64())],
                    names=["block", "gram", "model", "n"])

    return blocks.mapInArrow(count, "block bigint, gram bigint, model int, n bigint")


def _merged(keys: list, counts: list) -> tuple[list, list]:
    found, where = np.unique(np.concatenate(keys), return_inverse=True)
    return [found], [np.bincount(where, np.concatenate(counts), len(found)).astype(np.int64)]


# ---- the model ------------------------------------------------------------------


def _discounts(grams: DataFrame, models: list[str]) -> dict[str, Column]:
    """Per model the modified Kneser-Ney discount of a count, from how many grams occur 1, 2, 3 and 4 times."""
    row = grams.agg(*[F.count_if(F.col(m) == i) for m in models for i in range(1, 5)]).collect()[0]
    discounts = {}
    for k, m in enumerate(models):
        ones, twos, threes, fours = [max(c, 1) for c in row[4 * k:4 * k + 4]]
        y = ones / (ones + 2 * twos)
        steps = [1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes]
        # In small corpora the estimates can leave the range that keeps probabilities positive.
        steps = [min(max(d, 0.05), i + 0.95) for i, d in enumerate(steps)]
        discounts[m] = F.when(F.col(m) == 0, 0.0).when(F.col(m) == 1, steps[0]).when(F.col(m) == 2, steps[1]).otherwise(steps[2])
    return discounts


def gram_bits(counts: DataFrame) -> DataFrame:
    """-log2 of the last byte's probability after the others, for every gram in counts and every model.

    counts has gram and a column of counts per model; the result has the same
    columns. Grams with count 0 get the probability of their shorter endings.
    Lower orders count the different bytes seen before an ending instead of
    its occurrences.
    """
    models = [c for c in counts.columns if c != "gram"]
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        ending = F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))
        levels.append(staged(levels[-1].groupBy(ending.alias("gram")).agg(
            *[F.count_if(F.col(m) > 0).alias(m) for m in models]), "gram_counts"))
    lower = None
    for order, grams in enumerate(reversed(levels), start=1):
        off = _discounts(grams, models)
        counted = grams.withColumn("context", F.shiftright("gram", 8))
        contexts = counted.groupBy("context").agg(
            *[F.sum(m).alias(f"all_{m}") for m in models], *[F.sum(off[m]).alias(f"freed_{m}") for m in models])
        joined = counted.join(contexts, "context")
        if lower is None:
            joined = joined.withColumns({f"lower_{m}": F.lit(1 / 256) for m in models})
        else:
            joined = joined.withColumn("ending", F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))).join(
                lower.select(F.col("gram").alias("ending"), *[F.col(m).alias(f"lower_{m}") for m in models]), "ending")
        lower = joined.select("gram", *[
            F.when(F.col(f"all_{m}") > 0, (F.col(m) - off[m] + F.col(f"freed_{m}") * F.col(f"lower_{m}")) / F.col(f"all_{m}"))
            .otherwise(F.col(f"lower_{m}")).alias(m) for m in models])
    return lower.select("gram", *[(-F.log2(m)).cast("float").alias(m) for m in models])


# ---- scoring ----------------------------------------------------------------------


def _scorer(columns: list[str]):
    """The function that scores one block's rows with the probabilities it needs."""
    names = [*columns, "_bits", "_error"]

    def score(table: pa.Table, payloads: pa.Table) -> pa.Table:
        keys = table["gram"].to_numpy() | table["model"].to_numpy().astype(np.int64) << 8 * ORDER
        bits = table["bits"].to_numpy()
        order = np.argsort(keys)
        keys, bits = keys[order], bits[order]
        parts = []
        for payload in payloads["payload"]:
            for batch in pa.ipc.open_stream(payload.as_buffer()):
                means, errors = [], []
                models = batch["_model"].to_numpy(zero_copy_only=False)
                for row, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                    codes, first = _grams(data, offsets)
                    asked = _keys(codes, first, models[row:row + len(offsets) - 1])
                    value = bits[np.searchsorted(keys, asked)].astype(float) if len(asked) else np.zeros(0)
                    sums = np.concatenate([[0.0], np.cumsum(value)])
                    squares = np.concatenate([[0.0], np.cumsum(value * value)])
                    n = np.maximum(np.diff(first), 1)
                    mean = np.diff(sums[first]) / n
                    means.append(mean)
                    errors.append(np.sqrt(np.maximum(np.diff(squares[first]) / n - mean * mean, 0) / n))
                values = [pa.array(np.concatenate(v), pa.float64()) for v in (means, errors)]
                own = batch.select(columns)
                parts.append(pa.RecordBatch.from_arrays([*own.columns, *values], names=names))
        # Idle workers stay, and would keep what this block took.
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(parts)

    return score


def _with_model(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents with `_model`, the number of the model that judges them.

    Only texts that may be trusted ones take part in the join, so the others are never shuffled.
    The trusted texts of a fold are brought together: a block then needs the grams of few models.
    """
    marked = mark_wanted(docs, "doc_id", trusted)
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int") + 1
    near = marked.where("_wanted").join(trusted.withColumn("_trusted", F.lit(True)), "doc_id", "left").withColumn(
        "_model", F.when(F.col("_trusted"), fold).otherwise(0))
    far = marked.where("NOT _wanted").withColumn("_model", F.lit(0))
    return far.select(*docs.columns, "_model").unionByName(near.select(*docs.columns, "_model").hint("rebalance", "_model"))


def score_quality(docs: DataFrame, labels: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Columns `carry` of every document (all by default), then perplexity, score, quality_limit and keep.

    `labels` (doc_id, quality, toxic) names the trusted documents: quality
    1 and not toxic. perplexity is per byte; score is the log2 of it less
    two standard errors, so that a short text is only rejected when its
    length allows a judgement. keep is false for a score above the
    language's limit. A null language is one of its own. A null or empty
    text has perplexity 1 and is kept; without trusted documents all are.
    Repeated rows are scored alike. Columns named like a result are
    replaced.
    """
    results = ("perplexity", "score", "quality_limit", "keep")
    carry = [c for c in carry or docs.columns if c not in results]
    columns = list(dict.fromkeys([*carry, "doc_id", "lang", "text"]))
    trusted = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id").distinct()
    blocks = _blocks(_with_model(docs.select(*columns), staged(trusted, "trusted_documents")))
    # Kept in buckets by gram, they are shuffled once for both the counts and the probabilities.
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needs = staged_by(_gram_counts(blocks).repartition(buckets, "gram"), "block_grams", "gram")
    # What all trusted documents count, less the fold's own.
    seen = [F.sum(F.when(F.col("model") != k, F.col("n")).otherwise(0)).alias(m) for k, m in enumerate(MODELS)]
    counts = staged(needs.groupBy("gram").agg(*seen), "gram_counts")
    tables = needs.join(staged(gram_bits(counts), "gram_bits"), "gram").select(
        "block", "gram", "model", F.get(F.array(*MODELS), F.col("model")).alias("bits"))
    out = list(dict.fromkeys([*carry, "lang"]))
    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in out]
    scored = staged(
        tables.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(
            _scorer([*out, "_model"]), ", ".join([*fields, "_model int", "_bits double", "_error double"])
        ).withColumn("score", F.col("_bits") - 2 * F.col("_error")), "quality_scores")
    # In thousandths of a bit the scores have few different values, however many documents there are.
    limit = F.percentile(F.ceil(F.col("score") * 1000) / 1000, F.lit(QUANTILE))
    judges = scored.where("_model > 0")
    own = judges.groupBy(F.coalesce("lang", F.lit("")).alias("_lang")).agg(limit.alias("_own"), F.count("*").alias("_n"))
    overall = judges.agg(limit).collect()[0][0]
    own = own.where(F.col("_n") >= LEAST_TRUSTED).select("_lang", "_own")
    judged = scored.withColumn("_lang", F.coalesce("lang", F.lit(""))).join(own, "_lang", "left")
    border = F.coalesce("_own", F.lit(overall).cast("double"))
    return judged.select(
        *carry, F.pow(F.lit(2.0), "_bits").alias("perplexity"), "score", border.alias("quality_limit"),
        F.coalesce(F.col("score") <= border, F.lit(True)).alias("keep"))
