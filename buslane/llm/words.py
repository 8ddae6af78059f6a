"""Words and word shingles of whole batches of texts, as 64-bit hashes.

Everything here works on the UTF-8 bytes of an Arrow string column at
once, inside a task. A word is a run of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at a time: the arrays below take about 60 times as much memory.
SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[ord("A"):ord("Z") + 1] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        steps = np.full(max(n + 1, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of rows of about `size` bytes; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash per word, start byte per word, first word of each row and the end of the last)."""
    letters = ~_SPACE[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens = letters.copy()
    opens[1:] &= ~letters[:-1]
    opens[edges] = letters[edges]
    closes = letters.copy()
    closes[:-1] &= ~letters[1:]
    closes[edges - 1] = letters[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts])
    return hashes, starts, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of `size` words.

    A text with fewer words has its whole word sequence as its one
    shingle; a text without words, or null, has none.
    """
    for _, data, offsets in text_slices(texts):
        words, _, first = word_hashes(data, offsets)
        runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for k in range(size):
            runs += words[k:k + len(runs)] * np.uint64(2 * k + 3)
        runs = mix(runs)
        for lo, hi in zip(first[:-1], first[1:]):
            n = hi - lo
            if n >= size:
                yield np.unique(runs[lo:hi - size + 1])
            elif n:
                odd = np.arange(3, 2 * n + 3, 2, dtype=np.uint64)
                yield mix((words[lo:hi] * odd).sum(dtype=np.uint64, keepdims=True) + np.uint64(n))
            else:
                yield np.zeros(0, np.uint64)
