"""Secrets in texts: known forms, and values that would take many guesses.

Three patterns find keys of a known form.  Where a text speaks of a credential
without such a form, the value after it is judged by the guesses an attacker
needs: the cheapest way to put it together from common words, dates, repeats,
keyboard walks and single characters, found by dynamic programming.  Words
are ranked by their counts over the corpus, which makes prose cheap.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from math import inf, log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_arrow, slices, staged

ASSIGN, ACCESS, HEX, GUESSED = "assign", "access", "hex", "guessed"
KINDS = (ASSIGN, ACCESS, HEX, GUESSED)
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

# A credential word that a value follows, with a few words or marks between at most.  Only the word itself is
# used up: what follows may be another credential word, as in "login password is".  The word may be the last part of a
# name, as in DB_PASSWORD, and stand in the plural.
CONTEXT = re.compile(
    r"""(?<![A-Za-z0-9])(?:password|passwd|passphrase|passcode|pwd|credential|secret|token|api[ _-]?key|private[ _-]?key|login|bearer)s?\b"""
    r"""(?=["']?\s{0,3}(?:(?:is|was|are|to)\b|:=|=>|[:=])?\s{0,3}["'(<]?([^\s"'<>()]))""", re.ASCII | re.IGNORECASE)
VALUE = re.compile(r"""[^\s"'<>()]+""", re.ASCII)
CONTEXT_HINTS = (*HINTS, "passphrase", "passcode", "pwd", "credential", "api", "private", "login", "bearer")
MIN_GUESSES = 10.0  # power of ten from which a value counts as secret

WORD = re.compile(r"[^\W\d_]{3,40}")
LONGEST = 40
RANKED = 100_000  # most frequent words of the corpus, which every task holds
COUNTED = 600_000  # distinct words a task counts before it passes them on

# Words that open guessing lists, the most frequent first.
COMMON = ("password qwerty dragon monkey letmein football iloveyou admin welcome login master hello shadow sunshine princess "
          "secret superman batman trustno test user guest root love pass ninja summer winter spring autumn changeme default "
          "access freedom whatever computer internet server example token key value passphrase passcode credential credentials "
          "bearer private").split()
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
YEAR, MONTH, DAY, MARK = r"(?:19|20)\d\d", r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|[12]\d|3[01])", "[-/._]?"
DATES = [re.compile(MARK.join(parts)) for parts in ([YEAR], [YEAR, MONTH, DAY], [DAY, MONTH, YEAR], [DAY, MONTH, r"\d\d"])]


def _single(char: str) -> float:
    """Guesses for one character, as a power of ten."""
    return log10(10 if char.isdigit() else 26 if char.isalpha() and char.isascii() else 33 if char.isascii() else 1000)


def guess_cost(text: str, common: dict[str, int], enough: float = inf, begin: int = 0, stop: int | None = None) -> float:
    """Power of ten of the guesses for ``text[begin:stop]``: the cheapest cut into words, dates, repeats, walks and characters.

    Costs from ``enough`` on are given as infinite, and the search ends when all are.
    """
    stop = len(text) if stop is None else stop
    reach_back = max(LONGEST, *map(len, KEY_ROWS))  # how far a cut from before a run of one character leads into it
    cost = {begin: 0.0}  # of the places reached and not yet left
    run, run_end = begin, begin
    for start in range(begin, stop):
        if start == run_end:
            run, run_end = start, start + 1
            while run_end < stop and text[run_end] == text[start]:
                run_end += 1
        if not cost:
            return inf
        so_far = cost.pop(start, inf)
        if so_far == inf:
            continue

        def reach(end: int, price: float) -> None:
            if so_far + price < min(enough, cost.get(end, inf)):
                cost[end] = so_far + price

        single = _single(text[start])
        reach(start + 1, single)
        near = text[start:min(stop, start + reach_back)]
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in near)
        for size in range(3, min(len(near), LONGEST) + 1):
            if rank := common.get(lower[:size]):
                word = near[:size]
                reach(start + size, log10(rank + 1) + (0 if word == lower[:size] else log10(2 if word.istitle() or word.isupper() else 2 ** size)))
        for form in DATES if text[start].isdigit() else ():
            if date := form.match(text, start, stop):
                reach(date.end(), log10(365 * 120) if date.end() - start > 4 else log10(120))
        if start <= run + reach_back:  # later ones cost no less than the run from its start
            for end in range(start + 2, run_end + 1):
                reach(end, single + log10(end - start))
        for row in KEY_ROWS:
            at = row.find(lower[0])
            for step in (1, -1) if at >= 0 else ():
                size, place = 1, at + step
                while size < len(near) and 0 <= place < len(row) and row[place] == lower[size]:
                    size, place = size + 1, place + step
                    if size >= 3:
                        reach(start + size, log10(len(row) * 2 * len(KEY_ROWS) * size))
    return cost.get(stop, inf) if stop > begin else 0.0


def named_values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the value after each credential word, without the marks that end a sentence."""
    whole = end = 0
    for m in CONTEXT.finditer(text):
        start = m.start(1)
        if start >= whole:  # else it ends where the one before does
            whole = end = VALUE.match(text, start).end()
            while end > start and text[end - 1] in ".,;:!?":
                end -= 1
        yield start, end


class SecretScanner:
    """Finds the spans (kind, start, end) of secrets; starts and ends count code points."""

    def __init__(self, ranks: dict[str, int] | None = None, min_guesses: float = MIN_GUESSES):
        self.min_guesses = min_guesses
        self.common = (ranks or {}) | {w: i for i, w in enumerate(COMMON, 1)}

    def known_forms(self, text: str, lower: str) -> list[tuple[str, int, int]]:
        found = []
        if any(h in lower for h in HINTS):
            found += [(ASSIGN, *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
        if "AKIA" in text:
            found += [(ACCESS, *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
        return found + [(HEX, *m.span()) for m in HEX_RUN.finditer(text)]

    def scan(self, text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
        """Spans of known form, and those that the guesses add."""
        if not text:
            return [], []
        lower = text.lower()
        base = self.known_forms(text, lower)
        added = {}  # start by end: of values that end together the innermost stays
        if any(h in lower for h in CONTEXT_HINTS):
            starts = sorted(s for _, s, _ in base)
            furthest = [0, *accumulate((e for _, _, e in sorted(base, key=lambda x: x[1])), max)]  # end of the first n spans
            for start, end in named_values(text):
                if end > furthest[bisect_right(starts, start)] and self.is_secret(text, start, end):
                    added[end] = start
        return base, [(GUESSED, start, end) for end, start in added.items()]

    def is_secret(self, text: str, start: int, end: int) -> bool:
        """Whether ``text[start:end]`` takes many guesses."""
        return guess_cost(text, self.common, self.min_guesses, start, end) >= self.min_guesses


def word_ranks(docs: DataFrame, text: str) -> dict[str, int]:
    """Ranks of the most frequent words of ``docs``, lower-cased, from those that occur twice at least.

    What follows a credential word isn't counted, so that a password doesn't become a word by its copies.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "c"])

        for batch in batches:
            for t in batch.column(0):
                value, at = t.as_py() or "", 0
                lower = value.lower()
                if any(h in lower for h in CONTEXT_HINTS):
                    for start, end in named_values(value):
                        if start >= at:
                            counts.update(WORD.findall(value[at:start].lower()))
                            at = end
                    lower = value[at:].lower()
                counts.update(WORD.findall(lower))
            if len(counts) > COUNTED:
                yield counted()
                counts.clear()
        yield counted()

    counts = staged(map_arrow(docs.select(text), run, "word string, c long").groupBy("word").agg(F.sum("c").alias("c")).filter("c > 1"))
    least, words = 1, 0  # words with the same count are taken all or none, so that no more than these are collected
    for c, n in sorted(map(tuple, counts.groupBy("c").count().collect()), reverse=True):
        words += n
        if words > RANKED:
            least = c
            break
    most = sorted(counts.filter(F.col("c") > least).collect(), key=lambda r: (-r["c"], r["word"]))
    return {r["word"]: i for i, r in enumerate(most, 1)}


def listed(spans: list[tuple[str, int, int]]) -> str:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]))))


def find_secrets(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``n_guessed``, ``base_sha256`` and ``spans`` of every row.

    ``spans`` lists all spans and ``base_sha256`` is the digest of the same list of
    those of known form.  Null and empty texts have none; equal rows get equal results.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(ranks.value)
        for batch in slices(batches, 1):
            rows = []
            for t in batch.column(1):
                base, added = scanner.scan(t.as_py())
                rows.append([*(sum(s[0] == k for s in base) for k in (ASSIGN, ACCESS, HEX)), len(added),
                             hashlib.sha256(listed(base).encode()).hexdigest(), listed(base + added)])
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], names)

    names = ["id", "n_assign", "n_access", "n_hex", "n_guessed", "base_sha256", "spans"]
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return map_arrow(rows, run, f"id {kind}, n_assign long, n_access long, n_hex long, n_guessed long, "
                                "base_sha256 string, spans string").withColumnRenamed("id", id_column)
