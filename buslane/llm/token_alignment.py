"""Which tokens of two tokenizers stand for the same text, counted over a whole corpus.

One tokenizer is a byte-level BPE, the other a sentencepiece model with
byte fallback. Each tells where in the text its tokens lie; those spans
are exact except where several tokens share a character, and there the
tokens' own bytes say where one ends. Where tokens of both end together, the text
is cut into groups; two tokens are linked where they overlap.

Neither tokenizer joins text across a single space between other
characters. So every task aligns each different stretch between such
spaces once for a whole block of documents, and a document is a list of
stretches. A block then gets the corpus-wide counts of its own
pairs, which are far fewer than its links.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.plans.staging import staged, staged_by

# Text aligned together in one task. The arrays for it take several times as much memory.
BLOCK_BYTES = 32_000_000
# Text encoded in one call.
CALL_CHARACTERS = 100_000
SPACE = re.compile(r"(?<=\S) (?=\S)")

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _byte_of_letter() -> dict[str, int]:
    """The letters with which byte-level vocabularies write the 256 bytes: printable ones as themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _is_partial(token: bytes) -> bool:
    """Whether the token holds part of a character."""
    try:
        token.decode()
    except UnicodeDecodeError:
        return True
    return False


class _Vocabulary:
    """Bytes, width and decimal id of every token, and whether it holds only part of a character."""

    def __init__(self, tokens: list[bytes], partial: list[bool]):
        self.tokens, self.partial = tokens, np.array(partial)
        self.widths = np.array([len(t) for t in tokens])
        self.names = [str(i) for i in range(len(tokens))]

    def ends(self, ids: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """The byte after each token; spans says the same, but not within a character."""
        return np.cumsum(np.where(self.partial[ids], self.widths[ids], np.diff(spans, prepend=0)))


class Aligner:
    """Both tokenizers and what they make of a text."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_tokenizer)
        letters = _byte_of_letter()
        tokens = []
        for i in range(self.a.get_vocab_size()):
            token = self.a.id_to_token(i)
            tokens.append(bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode())
        self.tokens_a = _Vocabulary(tokens, [_is_partial(t) for t in tokens])
        ids = range(self.b.get_piece_size())
        tokens = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                  else self.b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.tokens_b = _Vocabulary(tokens, [self.b.is_byte(i) for i in ids])

    def align(self, stretches: list[str]) -> tuple[np.ndarray, list[str | None], np.ndarray]:
        """COUNTS of each stretch, its groups as text (None if it isn't read back as it was), and all linked pairs in order."""
        parts = [(np.zeros((0, len(COUNTS)), np.int64), [], np.zeros(0, np.int64))]
        call, size = [], 0
        for stretch in stretches:
            # Next to other white space, a space may be joined with it.
            alone = stretch[:1].isspace() or stretch[-1:].isspace()
            if call and (alone or size >= CALL_CHARACTERS):
                parts += self._aligned(call)
                call, size = [], 0
            call.append(stretch)
            size += CALL_CHARACTERS if alone else len(stretch) + 1
        if call:
            parts += self._aligned(call)
        counts, groups, pairs = zip(*parts)
        return np.concatenate(counts), [g for part in groups for g in part], np.concatenate(pairs)

    def _aligned(self, stretches: list[str]) -> list[tuple]:
        text = " ".join(stretches)
        data = b" " + text.encode()
        encoding = self.a.encode(" " + text, add_special_tokens=False)
        pieces = self.b.encode(text, return_type="proto").pieces
        ids_a, ids_b = encoding.ids, [p.id for p in pieces]
        same = all(b"".join([v.tokens[i] for i in ids]) == data
                   for v, ids in ((self.tokens_a, ids_a), (self.tokens_b, ids_b)))
        if same:
            spans = np.array([end for _, end in encoding.offsets])
            if len(data) > len(text) + 1:
                codes = np.frombuffer((" " + text).encode("utf-32-le"), np.uint32)
                spans = np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))[spans - 1]
            a, b = np.array(ids_a), np.array(ids_b)
            ends_a = self.tokens_a.ends(a, spans)
            ends_b = self.tokens_b.ends(b, np.array([p.end for p in pieces]) + 1)
            stops = np.cumsum([len(s.encode()) + 1 for s in stretches])
            ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
            first = np.append(True, ends[1:] > ends[:-1])
            both, ends = ends[~first], ends[first]
            same = np.array_equal(both[np.searchsorted(both, stops)], stops)
        if not same:
            # Some stretch is not read back as it was, or not apart from its neighbours.
            if len(stretches) == 1:
                return [(np.zeros((1, len(COUNTS)), np.int64), [None], np.zeros(0, np.int64))]
            half = len(stretches) // 2
            return self._aligned(stretches[:half]) + self._aligned(stretches[half:])
        names_a, names_b = ([v.names[i] for i in ids] for v, ids in ((self.tokens_a, ids_a), (self.tokens_b, ids_b)))
        groups, i, k = [], 0, 0
        for j, m in zip((np.searchsorted(ends_a, both) + 1).tolist(), (np.searchsorted(ends_b, both) + 1).tolist()):
            groups.append(",".join(names_a[i:j]) + "|" + ",".join(names_b[k:m]))
            i, k = j, m
        # Between two neighbouring ends of any kind lies exactly one overlap.
        pairs = (a[np.searchsorted(ends_a, ends)] << 32) | b[np.searchsorted(ends_b, ends)]
        last = np.stack([np.searchsorted(e, stops, "right") for e in (ends_a, ends_b, both, ends)], axis=1)
        first = np.concatenate([np.zeros((1, len(COUNTS)), np.int64), last[:-1]])
        texts = [";".join(groups[i:j]) for i, j in zip(first[:, 2].tolist(), last[:, 2].tolist())]
        return [(last - first, texts, pairs)]


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, piece_tokenizer: str) -> Aligner:
    return Aligner(byte_tokenizer, piece_tokenizer)


# ---- blocks of documents -----------------------------------------------------------


def _packed(**columns: pa.Array) -> bytes:
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(data.as_buffer()).read_all()


def _sums(values: np.ndarray, places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values at each run of places; run i lies between offsets i and i + 1."""
    return np.array([values[places[i:j]].sum(axis=0) for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist())])


def _offsets(sizes: list[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class _Block:
    """Documents read so far, as numbers of their stretches."""

    def __init__(self):
        self.doc_ids: list[int | None] = []
        self.numbers: dict[str, int] = {}
        self.documents: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int | None, text: str) -> None:
        numbers = self.numbers
        found = [numbers.setdefault(s, len(numbers)) for s in SPACE.split(text)] if text else []
        self.doc_ids.append(doc_id)
        self.documents.append(np.array(found, np.int32))
        self.size += len(text) + 1

    def aligned(self, aligner: Aligner) -> pa.RecordBatch:
        """One row: the block's name, its different pairs and their counts, its documents and its stretches' links."""
        counts, groups, linked = aligner.align(list(self.numbers))
        unread = np.array([g is None for g in groups], bool)
        documents = [d[:0] if unread[d].any() else d for d in self.documents]
        hashes = [hashlib.sha256(";".join([groups[s] for s in d.tolist()]).encode()).hexdigest() if len(d) else "" for d in documents]
        starts = _offsets([len(d) for d in documents])
        stretches = np.concatenate([np.zeros(0, np.int32), *documents])
        totals = {name: pa.array(c) for name, c in zip(COUNTS, _sums(counts, stretches, starts).T)}
        pairs, places = np.unique(linked, return_inverse=True)
        sizes = counts[:, COUNTS.index("n_links")]
        often = np.bincount(places, np.repeat(np.bincount(stretches, minlength=len(sizes)), sizes), len(pairs)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((
            uuid.uuid4().int >> 65, pairs, often,
            _packed(doc_id=pa.array(self.doc_ids, pa.int64()), **totals, groups_sha256=pa.array(hashes, pa.string()),
                    stretches=pa.LargeListArray.from_arrays(starts, stretches)),
            _packed(places=pa.LargeListArray.from_arrays(_offsets(sizes), places.astype(np.int32)))), BLOCK)], schema=BLOCK)


BLOCK = pa.schema([("block", pa.int64()), ("pairs", pa.list_(pa.int64())), ("often", pa.list_(pa.int64())),
                   ("documents", pa.binary()), ("links", pa.binary())])


def _blocks(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """The documents in aligned blocks, as BLOCK has them, in buckets by block."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(byte_tokenizer, piece_tokenizer), _Block()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                block.add(doc_id.as_py(), text.as_py() or "")
                if block.size >= BLOCK_BYTES:
                    yield block.aligned(aligner)
                    block = _Block()
        if block.size:
            yield block.aligned(aligner)

    return staged_by(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        read, "block bigint, pairs array<bigint>, often array<bigint>, documents binary, links binary"), "aligned_blocks", "block")


def _score(counts: pa.Table, blocks: pa.Table) -> pa.Table:
    """A block's documents with the sums of their links' corpus-wide counts, and how many of them are the best."""
    order = np.argsort(counts["pair"].to_numpy())
    values = np.stack([counts[name].to_numpy()[order] for name in ("best", "count")], axis=1)
    documents = _unpacked(blocks["documents"][0]).combine_chunks()
    links = _unpacked(blocks["links"][0]).combine_chunks()["places"]
    stretches = documents["stretches"].chunk(0)
    # The links name the block's pairs by their place in ascending order.
    totals = np.zeros((1, 2), np.int64)
    if len(links):
        places, offsets = links.chunk(0).values.to_numpy(), links.chunk(0).offsets.to_numpy()
        totals = np.stack([np.diff(np.append(0, np.cumsum(v[places]))[offsets]) for v in values.T], axis=1)
    n_best, count_sum = _sums(totals, stretches.values.to_numpy(), stretches.offsets.to_numpy()).T
    return documents.drop_columns("stretches").append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best and count_sum of every document.

    The arguments after docs are the files of a byte-level BPE (a) and of a sentencepiece
    model (b) that puts a space before a text; the former reads the text with that space.
    n_links counts the pairs of tokens that overlap. Over these links,
    count_sum adds up how often the whole corpus links the same two ids, and n_best
    counts those whose ids are linked as often as the b id is with any a id.
    groups_sha256 is the hash of the groups, `a1,a2|b1;a3|b2`.

    A text that is null or empty, or that a tokenizer doesn't give back byte for
    byte, has no tokens: its figures are 0 and its hash is empty. Special tokens'
    names are plain text. Repeated rows count each. An empty table gives no
    rows, and other columns don't matter. One text is held in memory as a whole, with about ten times its size.
    """
    blocks = _blocks(docs, byte_tokenizer, piece_tokenizer)
    needs = blocks.select(F.col("block").alias("in_block"), F.inline(F.arrays_zip("pairs", "often"))).withColumnRenamed("pairs", "pair")
    counts = staged(needs.groupBy("pair").agg(F.sum("often").alias("count")), "pair_counts")
    b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    # One row for each id of the second vocabulary at most.
    highest = F.broadcast(counts.groupBy(b.alias("b")).agg(F.max("count").alias("highest")))
    judged = counts.withColumn("b", b).join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).cast("bigint").alias("best"))
    sums = ", ".join(f"{name} bigint" for name in COUNTS)
    return needs.select("in_block", "pair").join(judged, "pair").groupBy("in_block").cogroup(blocks.groupBy("block")).applyInArrow(
        _score, f"doc_id bigint, {sums}, groups_sha256 string, n_best bigint, count_sum bigint")
