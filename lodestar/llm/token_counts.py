"""Token counts of whole texts for a SentencePiece BPE vocabulary.

The pre-tokens of a batch are held as one ragged array of symbols.  Every step
merges, in all of them at once, the adjacent pair of lowest rank; the symbols
that survive are the tokens.  Texts repeat their words, so a task remembers
the counts of the pre-tokens it has met.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_arrow, slices

SPACE = "▁"  # how the vocabulary writes a space
NONE = np.iinfo(np.int32).max  # rank of a pair that never merges
LONG = 64  # symbols from which a pre-token merges in many neighbourhoods per step
REMEMBERED = 500_000  # pre-tokens whose counts a task keeps

# Runs of letters, of other characters and of line ends, with the spaces before them: no piece joins two of these.
_split = re.compile(f"{SPACE}*(?:[^\\W\\d_²³¹]+|(?:[^\\w\n{SPACE}]|[\\d_²³¹])+)|{SPACE}+|\n+").findall


@dataclass
class MergeTable:
    """A BPE vocabulary as arrays: symbols, their cost in tokens, and the ranked pairs that merge."""

    chars: np.ndarray  # sorted code points that occur in pieces; position = symbol
    cost: np.ndarray  # tokens a surviving symbol stands for
    pairs: np.ndarray  # sorted left * len(cost) + right
    merged: np.ndarray  # symbol each pair becomes
    rank: np.ndarray  # its rank: the lower merges first
    settled: np.ndarray  # by symbol: no pair with it ranks before or with the symbol itself
    reach: int  # characters of the longest piece

    @classmethod
    def from_model(cls, model: bytes) -> MergeTable:
        """Read the pieces and scores of a SentencePiece BPE model with byte fallback."""
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        scores = {
            sp.id_to_piece(i): sp.get_score(i)
            for i in range(sp.get_piece_size())
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))
        }
        chars = sorted({c for piece in scores for c in piece})
        longer = [p for p in scores if len(p) > 1]
        if any(_split(p) != [p] for p in longer):
            raise ValueError("pieces that join letters with other characters, or words, are not supported")
        symbol = {s: i for i, s in enumerate([*chars, *longer])}
        order = {s: r for r, s in enumerate(sorted({scores[p] for p in longer}, reverse=True))}
        found = sorted(
            (symbol[p[:k]] * len(symbol) + symbol[p[k:]], symbol[p], order[scores[p]])
            for p in longer for k in range(1, len(p)) if p[:k] in symbol and p[k:] in symbol
        )
        pairs, merged, rank = (np.array(x, dtype=t) for x, t in zip(zip(*found), (np.int64, np.int32, np.int32)))
        own = np.full(len(symbol), -1, dtype=np.int32)
        own[merged] = rank
        first_use = np.full(len(symbol), NONE, dtype=np.int32)
        np.minimum.at(first_use, pairs // len(symbol), rank)
        np.minimum.at(first_use, pairs % len(symbol), rank)
        cost = np.array([1 if s in scores else len(s.encode()) for s in symbol], dtype=np.int64)
        return cls(np.array([ord(c) for c in chars], dtype=np.uint32), cost, pairs, merged, rank,
                   first_use > own, max(map(len, scores)))

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair of symbols (negative symbols never merge)."""
        key = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * len(self.cost) + right)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        hit = self.pairs[at] == key
        return np.where(hit, self.rank[at], NONE), np.where(hit, self.merged[at], -1)


def _nearby_minimum(rank: np.ndarray, reach: int) -> np.ndarray:
    """Smallest of the ``reach`` values before each position."""
    padded = np.concatenate([np.full(reach, NONE, dtype=rank.dtype), rank])
    return np.lib.stride_tricks.sliding_window_view(padded, reach)[:-1].min(axis=1)


def _chosen(rank: np.ndarray, merged: np.ndarray, starts: np.ndarray, owner: np.ndarray, table: MergeTable,
            wide: bool) -> np.ndarray:
    """Positions of the pairs to merge in this step.

    A short pre-token merges its lowest pair.  A long one merges every pair
    that is lowest within the length of the longest piece: nothing farther away
    can change what stands there.  Of equal pairs the leftmost goes first; its
    repeats follow in the same step if no later merge can come between.
    """
    if wide:
        before = _nearby_minimum(rank, table.reach)
        after = _nearby_minimum(rank[::-1], table.reach)[::-1]
        low = (rank < NONE) & (rank <= before) & (rank <= after)
        first = low & (rank < before)
    else:
        low = (rank < NONE) & (rank == np.minimum.reduceat(rank, starts)[owner])
        at = np.flatnonzero(low)
        first = np.zeros(len(rank), dtype=bool)
        first[at[np.r_[True, owner[at[1:]] != owner[at[:-1]]]] if len(at) else at] = True
    # In a run of equal pairs, which overlap, every second one merges, counted from the run's start.
    run_start = np.r_[True, rank[1:] != rank[:-1]]
    head = np.maximum.accumulate(np.where(run_start, np.arange(len(rank)), 0))
    repeats = low & low[head] & ((np.arange(len(rank)) - head) % 2 == 0) & table.settled[merged]
    return np.flatnonzero(first | repeats)


def _merge(symbols: np.ndarray, extra: np.ndarray, owner: np.ndarray, count: int, table: MergeTable,
           wide: bool) -> np.ndarray:
    """Tokens of each of ``count`` pre-tokens; ``extra`` holds the cost of symbols outside the vocabulary."""
    totals = np.zeros(count, dtype=np.int64)
    last = np.r_[owner[1:] != owner[:-1], True]
    rank, merged = table.look_up(symbols, np.r_[symbols[1:], -1])
    rank[last] = NONE
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, last[:-1]])
        sizes = np.diff(np.r_[starts, len(symbols)])
        open_ = np.minimum.reduceat(rank, starts) < NONE
        if not open_.all():  # what can't merge any more is counted and leaves
            keep = np.repeat(open_, sizes)
            ended, tokens = symbols[~keep], extra[~keep]
            known = ended >= 0
            tokens[known] = table.cost[ended[known]]
            totals += np.bincount(owner[~keep], tokens, count).astype(np.int64)
            symbols, extra, owner, rank, merged, last = (x[keep] for x in (symbols, extra, owner, rank, merged, last))
            sizes = sizes[open_]
            starts = np.cumsum(sizes) - sizes
            if not len(symbols):
                break
        at = _chosen(rank, merged, starts, np.repeat(np.arange(len(starts)), sizes), table, wide)
        symbols[at] = merged[at]
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, extra, owner, rank, merged, last = (x[keep] for x in (symbols, extra, owner, rank, merged, last))
        at -= np.arange(len(at))  # where the merged symbols stand now
        touched = np.zeros(len(symbols), dtype=bool)
        touched[at] = touched[at[at > 0] - 1] = True
        changed = np.flatnonzero(touched)
        rank[changed], merged[changed] = table.look_up(symbols[changed], np.r_[symbols, -1][changed + 1])
        rank[changed[last[changed]]] = NONE
    return totals


def count_pretokens(pretokens: list[str], table: MergeTable) -> np.ndarray:
    """Number of tokens of each pre-token."""
    lengths = np.array([len(p) for p in pretokens], dtype=np.int64)
    points = np.frombuffer("".join(pretokens).encode("utf-32-le"), dtype=np.uint32)
    at = np.minimum(np.searchsorted(table.chars, points), len(table.chars) - 1)
    symbols = np.where(table.chars[at] == points, at, -1).astype(np.int32)
    extra = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    owner = np.repeat(np.arange(len(pretokens)), lengths)
    long_ = (lengths > LONG)[owner]
    totals = np.zeros(len(pretokens), dtype=np.int64)
    for part, wide in ((~long_, False), (long_, True)):
        if part.any():
            totals += _merge(symbols[part], extra[part], owner[part], len(pretokens), table, wide)
    return totals


class TokenCounter:
    """Counts tokens of texts, remembering the pre-tokens it has met."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.known: dict[str, int] = {}

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text as the library's encoder gives them, without begin and end; null counts as empty."""
        words = [_split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list(set().union(*words) - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set().union(*words))
        if new:
            self.known.update(zip(new, count_pretokens(new, self.table).tolist()))
        return [sum(map(self.known.__getitem__, w)) for w in words]


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", id_column: str = "doc_id",
                 limit: int = 4096) -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model`` is the content of a SentencePiece BPE model file.  Null and empty
    texts have no tokens; repeated rows are counted each; an empty table gives
    an empty result.
    """
    table = docs.sparkSession.sparkContext.broadcast(MergeTable.from_model(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(table.value)
        for batch in slices(batches, 1):
            tokens = pa.array(counter.count(batch.column(1).to_pylist()), pa.int64())
            size = pc.fill_null(pc.binary_length(batch.column(1).cast(pa.large_binary())), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, tokens, pc.greater(tokens, limit)],
                                             ["id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    counted = map_arrow(rows, run, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumnRenamed("id", id_column)
