"""Document fingerprints by consistent weighted sampling.

A text's terms are its words, weighted by how often they occur. Each
sample draws, from hashes of the term alone, two Gamma(2, 1) variables and
a uniform one, quantises the term's log weight with them and keeps the term
with the smallest score (Ioffe, 2010). Two texts keep the same term and
quantum with a probability equal to their generalised Jaccard similarity:
the sum of the smaller weights over the sum of the larger ones. The share
of equal samples between two fingerprints therefore estimates it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.llm.words import mix, text_slices, word_hashes
from buslane.plans.staging import staged

SAMPLES = 64


def _uniforms(terms: np.ndarray, samples: int, draw: int) -> tuple[np.ndarray, np.ndarray]:
    """Two (term, sample) matrices of numbers in (0, 1) that depend on term, sample and draw only."""
    steps = (np.arange(samples, dtype=np.uint64) * np.uint64(8) + np.uint64(draw)) * np.uint64(0x9E3779B97F4A7C15)
    bits = mix(terms[:, None] + steps[None, :])
    halves = bits >> np.uint64(40), bits & np.uint64(2**24 - 1)
    return tuple((h.astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-24) for h in halves)


def _gammas(terms: np.ndarray, samples: int, draw: int) -> np.ndarray:
    """A (term, sample) matrix of Gamma(2, 1) draws: -ln of a product of two uniform numbers."""
    a, b = _uniforms(terms, samples, draw)
    return -np.log(a * b)


def fingerprints(texts: pa.Array, samples: int = SAMPLES) -> Iterator[np.ndarray]:
    """Per text, its samples as 16-bit numbers; all 0 for a text without words or null."""
    for _, data, offsets in text_slices(texts):
        words, _, first = word_hashes(data, offsets)
        terms, ids = np.unique(words, return_inverse=True)
        rate = _gammas(terms, samples, 0)
        shift, _ = _uniforms(terms, samples, 1)
        level = np.log(_gammas(terms, samples, 2))
        # The score of a term that occurs once: its log weight is 0, its quantum 0.
        single = level + rate * (shift - 1)
        columns = np.arange(samples)
        for lo, hi in zip(first[:-1], first[1:]):
            if lo == hi:
                yield np.zeros(samples, np.uint16)
                continue
            own, counts = np.unique(ids[lo:hi], return_counts=True)
            score = single[own]
            quantum = np.zeros(score.shape, np.int32)
            more = np.flatnonzero(counts > 1)
            if len(more):
                t = own[more]
                steps = np.floor(np.log(counts[more]).astype(np.float32)[:, None] / rate[t] + shift[t])
                score[more] = level[t] - rate[t] * (steps - shift[t]) - rate[t]
                quantum[more] = steps
            best = score.argmin(axis=0)
            chosen = mix(terms[own[best]] + quantum[best, columns].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
            yield (chosen % np.uint64(65535) + np.uint64(1)).astype(np.uint16)


def as_text(fingerprint: np.ndarray) -> str:
    """Four hexadecimal digits per sample."""
    return fingerprint.astype(">u2").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal samples, from 0 to 1."""
    return float((a == b).mean())


def fingerprint_documents(docs: DataFrame, text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """The documents with a column `fingerprint` (replaced if they have one).

    Repeated rows and equal texts have equal fingerprints; texts without
    words share one that equals no other text's in any sample.
    """
    kept = docs.select(*[c for c in docs.columns if c != "fingerprint"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([as_text(f) for f in fingerprints(batch[text], samples)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], names=[*batch.schema.names, "fingerprint"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(add, f"{fields}, fingerprint string")


# ---- how a fingerprint answers to edits --------------------------------------

EDIT_RESULT = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the following text's beginning."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(ids: list, texts: list[str]) -> list[tuple]:
    """One result per text but the last, which only follows its predecessor."""
    edits = [_edited(a, b) for a, b in zip(texts, texts[1:])]
    # A text and its edited form side by side share most words, and so the draws for them.
    both = [t for pair in zip(texts, [*edits, ""]) for t in pair]
    prints = list(fingerprints(pa.array(both, pa.large_string())))
    rows = []
    for i, edit in enumerate(edits):
        own, changed, following = prints[2 * i], prints[2 * i + 1], prints[2 * i + 2]
        rows.append((ids[i], len(texts[i]), hashlib.sha256(edit.encode()).hexdigest(), as_text(own),
                     as_text(changed), likeness(own, changed), likeness(own, following)))
    return rows


def edit_response(docs: DataFrame) -> DataFrame:
    """Per document, the likeness of its fingerprint to an edited text's and to the next document's.

    The next document is the one with the next smaller doc_id (null last,
    repeated ids in the order of a hash of their text), after the last the
    first. The edit replaces the last half of the text's characters by the
    beginning of the next document. A null text is empty.

    The texts are range-partitioned once. Every partition leaves its first
    and last text open; these few rows, two per partition, are completed
    in a second step.
    """
    tie = F.xxhash64("text")
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(F.desc_nulls_last("doc_id"), tie)
        .sortWithinPartitions(F.desc_nulls_last("doc_id"), tie)
    )
    names = [f.strip().split()[0] for f in EDIT_RESULT.split(",")]
    schema = f"{EDIT_RESULT}, place bigint, open_text string"

    def emit(rows: list[tuple], place: int = 0, texts: list | None = None) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [()] * len(names)
        types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        arrays.append(pa.array([place + i for i in range(len(rows))] if texts else [None] * len(rows), pa.int64()))
        arrays.append(pa.array(texts or [None] * len(rows), pa.string()))
        return pa.RecordBatch.from_arrays(arrays, names=[*names, "place", "open_text"])

    def within_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        here = TaskContext.get().partitionId() * 2
        held: tuple | None = None
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                ids, texts = part["doc_id"].to_pylist(), part["text"].to_pylist()
                if held is None:
                    yield emit([(ids[0], *[None] * 6)], here, texts[:1])
                else:
                    ids, texts = [held[0], *ids], [held[1], *texts]
                yield emit(_compare(ids, texts))
                held = ids[-1], texts[-1]
        if held is not None:
            yield emit([(held[0], *[None] * 6)], here + 1, [held[1]])

    rows = staged(ordered.mapInArrow(within_partition, schema), "edit_response")

    def across_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each partition's last text followed by the next partition's first."""
        ends = [r for b in batches for r in zip(b["doc_id"].to_pylist(), b["open_text"].to_pylist())]
        for i in range(1, len(ends), 2):
            pair = [ends[i], ends[(i + 1) % len(ends)]]
            yield emit(_compare([k for k, _ in pair], [t for _, t in pair]))

    border = (
        rows.where(F.col("place").isNotNull()).select("doc_id", "open_text", "place")
        .repartition(1).sortWithinPartitions("place").mapInArrow(across_partitions, schema)
    )
    return rows.where(F.col("place").isNull()).unionByName(border).select(*names)
