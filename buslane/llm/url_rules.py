"""Allow and block rules for URLs, all matched at once by a bit-parallel automaton.

A rule is a glob over the canonical URL, host followed by path: `*` stands
for any run of characters except `/`, `**` for any run. Each pattern
character is one bit; a Shift-And step per URL character moves the bits of
every pattern of every URL in the batch together, over as many 64-bit words
as the rules need.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# URLs stepped together; longer ones only cost more steps for their own group.
URLS_AT_A_TIME = 4096


@dataclass(frozen=True)
class UrlRule:
    """verdict for URLs on a host and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        return f"{self.name}**", f"*.{self.name}**"


@dataclass(frozen=True)
class GlobRule:
    """verdict for canonical URLs that a glob matches as a whole."""

    verdict: str
    glob: str


def canonical_url(url: str = "url") -> tuple[F.Column, F.Column]:
    """(host, path) columns: the host in lower case, the path up to ? or #; both empty without ://."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


class GlobAutomaton:
    """Shift-And masks of a list of globs; `matches` runs all of them over a batch."""

    def __init__(self, globs: Iterable[str]):
        step: list[int] = []  # the byte that moves into each bit; -1 for a pattern's first bit
        stay: list[str] = []  # the wildcard that keeps each bit set
        self.starts, self.accepts = [], []
        for glob in globs:
            self.starts.append(len(step))
            step.append(-1)
            stay.append("")
            raw, i = glob.encode(), 0
            while i < len(raw):
                if raw[i] == ord("*"):
                    stars = 2 if raw[i:i + 2] == b"**" else 1
                    stay[-1] = max(stay[-1], "*" * stars)
                    i += stars
                else:
                    step.append(raw[i])
                    stay.append("")
                    i += 1
            self.accepts.append(len(step) - 1)
        self.words = len(step) // 64 + 1
        self.move = np.zeros((256, self.words), np.uint64)
        self.keep = np.zeros((256, self.words), np.uint64)
        for bit, (byte, wild) in enumerate(zip(step, stay)):
            word, mask = bit // 64, np.uint64(1 << (bit % 64))
            if byte >= 0:
                self.move[byte, word] |= mask
            if wild:
                self.keep[:, word] |= mask
            if wild == "*":
                self.keep[ord("/"), word] &= ~mask

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """Boolean (text, glob): whether the glob matches the whole text."""
        out = np.zeros((len(texts), len(self.accepts)), bool)
        start = np.zeros(self.words, np.uint64)
        for bit in self.starts:
            start[bit // 64] |= np.uint64(1 << (bit % 64))
        # Longest first, so that at each position the texts still running are the first ones.
        order = np.argsort([-len(t) for t in texts], kind="stable")
        for lo in range(0, len(texts), URLS_AT_A_TIME):
            rows = order[lo:lo + URLS_AT_A_TIME]
            lengths = np.array([len(texts[r]) for r in rows])
            state = np.tile(start, (len(rows), 1))
            joined = np.frombuffer(b"".join(texts[r] for r in rows), np.uint8)
            begins = np.cumsum(lengths) - lengths
            for pos in range(int(lengths[0]) if len(rows) else 0):
                live = int(np.searchsorted(-lengths, -pos, "left"))
                chars = joined[begins[:live] + pos]
                now = state[:live]
                moved = now << np.uint64(1)
                moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
                state[:live] = (moved & self.move[chars]) | (now & self.keep[chars])
            for g, bit in enumerate(self.accepts):
                out[rows, g] = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)
        return out


def judge_urls(pages: DataFrame, rules: list[UrlRule], globs: list[GlobRule],
               url: str = "url", default: str = "allow") -> DataFrame:
    """The table's columns but for `url`, then host, path, rule and verdict.

    The longest fitting rule decides (host and path together; among equally
    long ones the first given) and is named in `rule`. Where none fits,
    `rule` is null and the verdict is that of the first matching glob, else
    `default`. A null URL or one without :// has an empty host and path,
    which only a glob of stars matches. Repeated rows are judged each for
    itself; columns named like a result are replaced by it.
    """
    results = ("host", "path", "rule", "verdict")
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton([g for r in ranked for g in r.globs] + [g.glob for g in globs])
    names = np.array([r.name for r in ranked] + [None] * (len(globs) + 1), object)
    verdicts = np.array([r.verdict for r in ranked] + [g.verdict for g in globs] + [default], object)
    host, path = canonical_url(url)
    kept = [c for c in pages.columns if c != url and c not in results]
    source = pages.select(*kept, host.alias("host"), path.alias("path"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = [(h + p).encode() for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            hit = automaton.matches(urls)
            pairs = hit[:, :2 * len(ranked)].reshape(len(urls), len(ranked), 2).any(axis=2)
            every = np.column_stack([pairs, hit[:, 2 * len(ranked):], np.ones(len(urls), bool)])
            first = every.argmax(axis=1)
            columns = [*batch.columns, pa.array(names[first], pa.string()), pa.array(verdicts[first], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "rule", "verdict"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    return source.mapInArrow(judge, f"{fields}, rule string, verdict string")
