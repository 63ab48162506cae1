"""URL filtering by glob rules that run as one bit-parallel automaton.

All patterns are laid out in one row of bits, 64 to a word.  A step shifts the
whole row and masks it with the bits whose character was read (Shift-And), so
that one pass over a URL tries every rule at once; a batch of URLs takes its
steps together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import map_arrow, slices
from .exact_dedup import LOWER, UPPER

ALLOW, BLOCK = "allow", "block"
# (verdict, host, path): a rule holds for its host, all subdomains, and paths that start with its own.
SITE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# What to block where no site rule holds: * stands for any run of characters but "/", ** for any run.
BLOCKED = ("*ads-track.**", "*casino-*", "*casino-*/**", "*free-bets.**", "*spam-farm.**", "*cheap-pills.**", "*adult-*",
           "*adult-*/**", "*.*/**/ads/**")


class GlobAutomaton:
    """Tells which of several anchored glob patterns match; letters match in the given case only."""

    def __init__(self, patterns: Sequence[str]):
        letters, loops, starts, ends = [], [], [], []
        for pattern in patterns:
            starts.append(len(letters))
            letters.append(None)  # nothing read yet
            loops.append("")
            for part in re.findall(r"\*\*|\*|[^*]", pattern):
                if part[0] == "*":
                    loops[-1] = max(loops[-1], part, key=len)
                else:
                    for byte in part.encode():
                        letters.append(byte)
                        loops.append("")
            ends.append(len(letters) - 1)
        size = -(-max(1, len(letters)) // 64) * 64
        step, stay, start = (np.zeros((n, size), dtype=bool) for n in (256, 256, 1))
        for at, (letter, loop) in enumerate(zip(letters, loops)):
            if letter is not None:
                step[letter, at] = True
            if loop:
                stay[:, at] = True
                stay[ord("/"), at] = loop == "**"
        start[0, starts] = True
        self.step, self.stay, self.start = (np.packbits(x, axis=1, bitorder="little").view("<u8") for x in (step, stay, start))
        self.ends = np.array(ends, dtype=np.int64)

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """For each text (row) and pattern (column): whether the pattern matches the whole text."""
        data = [t.encode() for t in texts]
        lengths = np.array([len(d) for d in data], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        offsets = (np.cumsum(lengths) - lengths)[order]
        read = np.frombuffer(b"".join(data), dtype=np.uint8)
        state = np.repeat(self.start, len(data), axis=0)
        running = len(data)
        for t in range(lengths.max(initial=0)):
            while running and lengths[order[running - 1]] <= t:
                running -= 1
            char = read[offsets[:running] + t]
            now = state[:running]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:running] = (moved & self.step[char]) | (now & self.stay[char])
        found = np.zeros((len(data), len(self.ends)), dtype=bool)
        found[order] = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1) == 1
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = SITE_RULES, blocked: Sequence[str] = BLOCKED,
               url: str = "url", id_column: str = "page_id") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    Of the site rules that hold the longest decides and is named; where none
    does, ``rule`` is null and a URL is blocked if a glob of ``blocked`` matches its host
    and path.  A null URL, or one without ``://``, has neither and is allowed.
    """
    # The dot before the host lets one pattern hold for the host itself and for its subdomains.
    automaton = GlobAutomaton([f"*.{host}{path}**" for _, host, path in rules] + [f".{b}" for b in blocked])
    names = np.array([None, *(host + path for _, host, path in rules)], dtype=object)
    by_length = np.argsort([-len(host + path) for _, host, path in rules], kind="stable")
    verdicts = np.array([v for v, _, _ in rules], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            found = automaton.matches([f".{h}{p}" for h, p in zip(*(batch.column(i).to_pylist() for i in (1, 2)))])
            ruled = found[:, by_length]
            first = np.where(ruled.any(axis=1), by_length[ruled.argmax(axis=1)], -1) if len(rules) else np.full(len(batch), -1)
            verdict = np.where(found[:, len(rules):].any(axis=1), BLOCK, ALLOW).astype(object)
            verdict[first >= 0] = verdicts[first[first >= 0]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[first + 1], pa.string()), pa.array(verdict, pa.string())],
                ["id", "host", "path", "rule", "verdict"])

    host, path = url_parts(F.col(url))
    kind = pages.schema[id_column].dataType.simpleString()
    parts = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    return map_arrow(parts, run, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed(
        "id", id_column)
