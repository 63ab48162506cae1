"""Nearest vectors by a forest of sorted hash strings.

Every tree hashes the vectors to long bit strings, one random plane to a bit,
and keeps them sorted: vectors with a common prefix lie side by side.  A query
starts at the longest prefixes it shares in any tree and goes up in all trees
together, to shorter prefixes and more candidates, until it has enough.
Candidates are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .common import staged

TREES = 48
STRING_BITS = 32
# Candidates of a query in each shard: a share of its rows, and some at least.  The share is what random directions
# in 64 dimensions need for a recall of 0.9; vectors with more structure find the same neighbours earlier.
SHARE, LEAST = 0.5, 1_500
SHARD_ROWS = 8_192
QUERY_ROWS = 16_384


class HashForest:
    """Sorted hash strings of some vectors in ``TREES`` trees."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], TREES * STRING_BITS), dtype=np.float32)
        strings = self.strings(vectors)
        self.orders = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.orders, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of each vector (column) in each tree (row), as an integer."""
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        bits = (vectors / length).astype(np.float32) @ self.planes > 0
        packed = np.packbits(bits.reshape(len(vectors), TREES, STRING_BITS), axis=2)
        return packed.view(">u4")[:, :, 0].astype(np.int64).T

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query the rows that share the longest prefixes with it in any tree, ``wanted`` or more."""
        strings = self.strings(queries)
        n = len(self.vectors)
        levels = range(min(STRING_BITS, int(np.log2(max(2, n))) + 2), -1, -1)
        lows, highs = (np.empty((len(levels), TREES, len(queries)), dtype=np.int64) for _ in range(2))
        for i, bits in enumerate(levels):
            rest = (1 << (STRING_BITS - bits)) - 1
            for t in range(TREES):
                lows[i, t] = np.searchsorted(self.sorted[t], strings[t] & ~rest)
                highs[i, t] = np.searchsorted(self.sorted[t], strings[t] | rest, side="right")
        reached = (highs - lows).sum(axis=1)
        for q in range(len(queries)):
            found = np.zeros(n, dtype=bool)
            # Fewer strings than wanted can't be enough, however little the trees overlap.
            for i in range(int(np.argmax(reached[:, q] >= min(wanted, n))), len(levels)):
                for t in range(TREES):
                    found[self.orders[t, lows[i, t, q]:highs[i, t, q]]] = True
                if np.count_nonzero(found) >= min(wanted, n):
                    break
            yield np.flatnonzero(found)


def _search(rows: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` rows of one shard for each query."""
    found = []
    if len(rows) and len(asked):
        ids = rows["vec_id"].to_numpy()
        vectors, queries = (np.stack(x["vector"].to_numpy()).astype(float) for x in (rows, asked))
        forest = HashForest(vectors)
        wanted = max(LEAST, int(SHARE * len(rows)))
        for at, near in enumerate(forest.candidates(queries, wanted)):
            near = near[rows["row"].to_numpy()[near] != asked["row"].iat[at]]
            scores = (vectors[near] * queries[at]).sum(axis=1)
            if len(near) > k:
                keep = scores >= np.partition(scores, -k)[-k]
                near, scores = near[keep], scores[keep]
            best = np.lexsort((ids[near], -scores))[:k]
            found.append(pd.DataFrame({"query_row": asked["row"].iat[at], "query_id": asked["vec_id"].iat[at],
                                       "vec_id": ids[near][best], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_row": [], "query_id": [], "vec_id": [], "score": []})


def nearest_vectors(rows: DataFrame, is_query, k: int = 20, vector: str = "embedding", id_column: str = "vec_id") -> DataFrame:
    """The ``k`` rows of largest inner product for each row that condition ``is_query`` selects, itself left out.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (inner product
    in double precision).  Ties go to the smaller id.  Vectors that are null,
    zero, or hold null or non-finite components take no part; vectors are only
    compared with those of their own length.  Of rows that repeat an id each is a row of its own.
    """
    value = F.col("vector")
    usable = rows.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
        is_query.alias("asks"), F.monotonically_increasing_id().alias("row"),
    ).filter(
        F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    ).withColumn("width", F.size("vector"))
    usable = staged(usable)
    counts = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = max(1, -(-counts[0] // SHARD_ROWS)), max(1, -(-counts[1] // QUERY_ROWS))
    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    shard = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)).cast("int")
    # Each shard meets each block of queries in a task of its own.
    searched = usable.select("vec_id", "vector", "row", "width", shard.alias("shard"), every(blocks).alias("block"))
    asked = usable.filter("asks").select("vec_id", "vector", "row", "width", every(shards).alias("shard"), block.alias("block"))
    ship_package(rows.sparkSession)
    key = ["width", "shard", "block"]
    found = searched.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(
        lambda a, b: _search(a, b, k), "query_row long, query_id long, vec_id long, score double")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
