"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for each node of ``links`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node it knows, then its smaller ones.  The number
    of rounds grows with the logarithm of the longest chain, the links never
    grow in number, and each round is written to shared storage.
    """
    current, before = staged(links.filter("a <> b")), None
    while True:
        current = staged(_star(_star(current, larger=True), larger=False).distinct())
        now = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == before:
            break
        before = now
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links (larger node, smaller node) from the neighbours of each node to the smallest of them and itself."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    around = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else down
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = around.join(smallest, "a")
    if larger:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    # The node itself joins its smallest neighbour as well.
    return joined.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                         F.col("least").alias("b"))
