"""Near duplicates by SimHash fingerprints, linked through a binary trie joined with itself.

Each distinct fingerprint is filed under the blocks of bits that two near ones
must share.  Within such a group the fingerprints form a trie; pairs of its
nodes are followed down together, and a pair is given up as soon as its
prefixes differ in more bits than allowed.  Links of a group are reduced to one
per fingerprint before they leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .common import map_arrow, row_number_of, staged
from .components import connected_components

BITS = 64
SEED = 42
PAIRS = 1_000_000  # node pairs that are followed at once


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the word shingles of ``text`` (A-Z lower-cased): the bits that over half their hashes have."""
    parts = (text or "").encode().lower().split()  # bytes: only ASCII letters and white space count
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(parts) - words + 1)
    last = ends[words - 1:] if len(parts) >= words else ends[-1:]
    hashes = np.array([xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts[:n].tolist(), last.tolist())],
                      dtype=np.uint64)
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 4096):
        counts += np.unpackbits(hashes[at:at + 4096, None].view(np.uint8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n).view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3, text: str = "text", id_column: str = "doc_id",
                 row_column: str | None = None) -> DataFrame:
    """``doc_id``, ``row`` and signed 64-bit ``fingerprint`` of every row; texts without words have 0.

    ``row`` is ``row_column``, or a row's place in ``docs``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found.view(np.int64))],
                                             ["doc_id", "row", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("doc_id"), row_number_of(row_column).alias("row"), F.col(text).alias("text"))
    kinds = [f.dataType.simpleString() for f in rows.schema]
    return map_arrow(rows, run, f"doc_id {kinds[0]}, row {kinds[1]}, fingerprint long")


def shared_blocks(distance: int) -> list[int]:
    """Masks of the bit blocks of which two fingerprints within ``distance`` agree in at least one mask whole."""
    edges = np.linspace(0, BITS, 2 * distance + 1, dtype=int) if distance else np.array([0, BITS])
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(blocks, max(1, len(blocks) - distance))]


def _first_of(parent: np.ndarray) -> np.ndarray:
    """Follow ``parent`` links until every node points at its root."""
    while True:
        above = parent[parent]
        if np.array_equal(above, parent):
            return parent
        parent = above


def _join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the sets of each pair ``a``, ``b``; roots are the smallest members."""
    while len(a):
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        parent = _first_of(parent)
    return parent


def trie_links(keys: np.ndarray, groups: np.ndarray, distance: int) -> np.ndarray:
    """For sorted distinct ``keys`` in ascending ``groups``: the smallest position each is linked with, over chains.

    Keys of one group are linked if they differ in at most ``distance`` bits.
    The budget is raised bit by bit: what a smaller one has joined needs no
    second visit, so that a dense cluster costs little more than its size.
    """
    parent = np.arange(len(keys))
    bounds = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    ends = np.r_[bounds[1:], len(keys)]
    crowd = ends - bounds > 1
    for budget in range(1, distance + 1):
        roots = np.stack([bounds[crowd], ends[crowd], bounds[crowd], ends[crowd], np.zeros(crowd.sum(), int)])
        todo = [(BITS, roots[:, i:i + PAIRS]) for i in range(0, roots.shape[1], PAIRS)]
        while todo:
            depth, pairs = todo.pop()
            if depth == 0:
                parent = _join_roots(parent, pairs[0], pairs[2])
                continue
            lows, low_ends, highs, high_ends, errors = pairs
            bit = np.uint64(depth - 1)
            ones = np.r_[0, np.cumsum((keys >> bit) & np.uint64(1), dtype=np.int64)]
            # Within a node all keys agree above this bit, so its ones follow its zeros.
            low_cut = low_ends - (ones[low_ends] - ones[lows])
            high_cut = high_ends - (ones[high_ends] - ones[highs])
            same = lows == highs
            parts = [
                (lows, low_cut, highs, high_cut, errors, None),
                (low_cut, low_ends, high_cut, high_ends, errors, None),
                (lows, low_cut, high_cut, high_ends, errors + 1, None),
                (low_cut, low_ends, highs, high_cut, errors + 1, ~same),  # for a node with itself the same as before
            ]
            found = []
            for a, b, c, d, e, only in parts:
                keep = (a < b) & (c < d) & (e <= budget)
                keep &= ~((a == c) & (b - a == 1))
                if only is not None:
                    keep &= only
                found.append(np.stack([a[keep], b[keep], c[keep], d[keep], e[keep]]))
            pairs = np.concatenate(found, axis=1)
            if pairs.shape[1]:
                pairs = pairs[:, ~_united(parent, pairs)]
            todo += [(depth - 1, pairs[:, i:i + PAIRS]) for i in range(0, pairs.shape[1], PAIRS)]
    return parent


def _united(parent: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Whether all keys below both nodes of each pair are in one set already."""
    changes = np.r_[0, np.cumsum(parent[1:] != parent[:-1])]
    one = (changes[pairs[1] - 1] == changes[pairs[0]]) & (changes[pairs[3] - 1] == changes[pairs[2]])
    return one & (parent[pairs[0]] == parent[pairs[2]])


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values of column ``fingerprint`` that connect all near ones.

    Chains of these links join exactly the fingerprints that chains of
    ``distance`` or fewer differing bits join.
    """
    masks = [int(np.array(m, dtype=np.uint64).view(np.int64)) for m in shared_blocks(distance)]
    filed = prints.select("fingerprint", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("mask", "bits"))
    filed = filed.select("mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("shared"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            now = np.stack([batch.column(i).to_numpy() for i in range(3)])
            now = now if rest is None else np.concatenate([rest, now], axis=1)
            whole = np.flatnonzero((now[:2] != now[:2, -1:]).any(axis=0))  # the last group may go on
            cut = whole[-1] + 1 if len(whole) else 0
            rest = now[:, cut:]
            yield from link(now[:, :cut])
        if rest is not None:
            yield from link(rest)

    def link(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not rows.shape[1]:
            return
        new = np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]
        group = np.cumsum(new)
        keys = rows[2].view(np.uint64)
        order = np.lexsort((keys, group))
        keys = keys[order]
        first = trie_links(keys, group[order], distance)
        linked = np.flatnonzero(first != np.arange(len(keys)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[linked].view(np.int64)), pa.array(keys[first[linked]].view(np.int64))], ["a", "b"])

    dealt = filed.repartition("mask", "shared").sortWithinPartitions("mask", "shared")
    return map_arrow(dealt, run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, text: str = "text",
                    id_column: str = "doc_id", row_column: str | None = None) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, ``kept`` and ``row`` of every row.

    Fingerprints that differ in at most ``distance`` bits are linked; the
    component is named by the smallest id reachable, whose row is ``kept``; ``row``
    is ``row_column``, or a row's place in ``docs``.  Null, empty and blank texts share fingerprint
    zero, which is linked like any other.  Of rows that repeat an id one is kept;
    a null id names a component only if it has no other.
    """
    rows = staged(fingerprints(docs, words, text, id_column, row_column))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    prints = staged(rows.groupBy("fingerprint").agg(F.min(first).alias("first")))
    components = connected_components(near_links(prints, distance))
    named = prints.join(components, prints.fingerprint == components.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("keep"))
    names = staged(named.join(smallest, "component").select("fingerprint", "keep"))
    return rows.join(names, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("keep.doc_id").alias("component_id"), (F.col("keep.row") == F.col("row")).alias("kept"), "row")
