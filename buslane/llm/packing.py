"""Packing tokenised documents into as few sequences of a fixed length as possible.

Documents longer than a sequence are cut so that only the first piece may
be short. All pieces are then counted by length, and the packing is
planned on that histogram, whose size is the sequence length and not the
number of documents:

* a configuration is a set of lengths that fits one sequence. The linear
  program "fewest configurations that cover the histogram" is solved by
  multiplicative weights: each round, a knapsack dynamic program finds the
  configuration worth most, and the lengths it covers lose value;
* whole sequences are rounded from it at its final prices: the longest piece
  left gets the company worth most, as many times over as pieces allow. Only
  where that company needs more pieces of a length than are left, the
  sequence is filled as far as possible instead.

Pieces are numbered within their length, and a piece's number says which
sequence it belongs to and where.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.llm.numbering import numbered
from buslane.plans.staging import staged

ROUNDS = 150
LEARNING_RATE = 0.1


# ---- planning on the histogram ---------------------------------------------


def _fullest(values: np.ndarray, capacity: int) -> np.ndarray:
    """For each room up to capacity, a length in the multiset worth most that fits there (unbounded knapsack).

    0 stands for a room that is worth no more than the next smaller one.
    """
    lengths = np.flatnonzero(values)
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    for room in range(int(lengths[0]), capacity + 1):
        fitting = lengths[:np.searchsorted(lengths, room, "right")]
        worth = best[room - fitting] + values[fitting]
        i = int(worth.argmax())
        if worth[i] > best[room - 1]:
            best[room], choice[room] = worth[i], fitting[i]
        else:
            best[room] = best[room - 1]
    return choice


def _lengths_in(choice: np.ndarray, room: int) -> list[int]:
    """The multiset that `choice` stands for in a room."""
    found = []
    while room > 0:
        if choice[room]:
            found.append(int(choice[room]))
        room -= int(choice[room]) or 1
    return found


def configuration_prices(demand: np.ndarray, capacity: int, rounds: int = ROUNDS) -> np.ndarray:
    """What a piece of each length is worth in the linear program "fewest configurations that cover the demand".

    A length's price starts at its share of a sequence. Each round uses the
    configuration worth most until it has covered one of its lengths, and
    lowers the prices of what it covers.
    """
    present = demand > 0
    share = np.arange(capacity + 1) / capacity
    covered = np.zeros(capacity + 1)
    price = np.where(present, share, 0.0)
    for _ in range(rounds):
        config = Counter(_lengths_in(_fullest(price, capacity), capacity))
        step = min(demand[length] / n for length, n in config.items())
        for length, n in config.items():
            covered[length] += n * step / demand[length]
        price = np.where(present, share * np.exp(-LEARNING_RATE * (covered - covered[present].min())), 0.0)
    return price


def plan_packing(histogram: dict[int, int], capacity: int, rounds: int = ROUNDS) -> list[tuple[tuple, int]]:
    """(lengths in one sequence, number of such sequences), covering the histogram exactly."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan: list[tuple[tuple, int]] = []

    def use(config: list[int]) -> bool:
        """Take a configuration as often as the pieces left allow."""
        counts = Counter(config)
        times = min(int(left[length]) // n for length, n in counts.items())
        if times:
            plan.append((tuple(config), times))
            for length, n in counts.items():
                left[length] -= times * n
        return times > 0

    if left[capacity]:
        use([capacity])
    if not left.any():
        return plan
    price = configuration_prices(left.astype(float), capacity, rounds)
    while left.any():
        # The best configuration with each length, longest first, until one needs more pieces than there are.
        choice = _fullest(np.where(left > 0, price, 0.0), capacity)
        longest = int(np.flatnonzero(left)[-1])
        if not use([longest, *_lengths_in(choice, capacity - longest)]):
            use([longest, *_fill(left, longest, capacity - longest)])
            continue
        for length in map(int, np.flatnonzero(left)[::-1]):
            if left[length] and not use([length, *_lengths_in(choice, capacity - length)]):
                break
    return plan


def _fill(left: np.ndarray, longest: int, room: int) -> list[int]:
    """Lengths still there that fill `room` as far as possible, the longest of them first."""
    taken: Counter = Counter({longest: 1})
    reach = np.zeros(room + 1, np.int64)  # the last length added to reach each sum; -1 for the empty sum
    reach[0] = -1
    for length in np.flatnonzero(left[:room + 1])[::-1]:
        copies = min(int(left[length]) - taken[int(length)], room // int(length))
        for _ in range(copies):
            new = np.flatnonzero((reach[:-length] != 0) & (reach[length:] == 0)) + length
            if not len(new):
                break
            reach[new] = length
        if reach[room]:
            break
    total = int(np.flatnonzero(reach)[-1])
    found = []
    while total > 0:
        found.append(int(reach[total]))
        total -= found[-1]
    have = Counter(found)
    if any(n > left[length] - taken[length] for length, n in have.items()):
        return _fill_greedily(left, longest, room)
    return found


def _fill_greedily(left: np.ndarray, longest: int, room: int) -> list[int]:
    found = []
    for length in np.flatnonzero(left[:room + 1])[::-1]:
        n = min(int(left[length]) - (length == longest), room // int(length))
        found += [int(length)] * n
        room -= int(length) * n
    return found


# ---- tokens and pieces --------------------------------------------------------

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(folder: str):
    import base64

    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


def cut_documents(docs: DataFrame, capacity: int, end_id: int = 2, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of every document.

    A document is its text's byte-level BPE ids and the end id; a null text
    is empty. Repeated rows are cut like any other.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(folder)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encoding.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
                start, stop = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    rows.append((doc_id.as_py(), piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
                    start, stop, piece = stop, stop + capacity, piece + 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece with its sequence_id and its offset in that sequence.

    Sequences hold their pieces without a gap from offset 0. The histogram
    (at most `capacity` rows) and the plan (at most a few rows per
    configuration) pass through the driver; documents do not.
    """
    pieces = staged(cut_documents(docs, capacity, end_id, tokenizer_dir), "pieces")
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    slots, used, sequences = [], Counter(), 0
    for config, times in plan_packing(histogram, capacity):
        offset = 0
        for length in config:
            slots.append((length, used[length], used[length] + times, sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    plan = docs.sparkSession.createDataFrame(
        slots, "length bigint, _from bigint, _to bigint, _sequence bigint, offset bigint")
    counted = numbered(pieces, "length", "_n")
    here = (counted["length"] == plan["length"]) & (F.col("_n") >= F.col("_from")) & (F.col("_n") < F.col("_to"))
    return counted.join(F.broadcast(plan), here).select(
        "doc_id", "piece", "start", counted["length"], "ids_crc32",
        (F.col("_sequence") + F.col("_n") - F.col("_from")).alias("sequence_id"), "offset",
    )
