"""Tables kept in buckets of their key, of which a merge rewrites only those that the new rows touch.

A merge writes the whole new content of the touched buckets as a further load::

    root/load=<n>/bucket=<b>of<buckets>/part-*.parquet

A bucket's content is what the last complete load that holds it wrote.  Loads
are never changed, so a merge that broke off is passed over and may be
repeated, and readers go on with the loads they started with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import file_system

BUCKETS = 32


def _folders(fs, folder) -> list[str]:
    return [f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()]


def _state(spark: SparkSession, root: str) -> tuple[dict[str, int], int]:
    """The load that holds each bucket's content, and the number of the next load."""
    fs, folder = file_system(spark, root)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    loads = sorted(int(n[5:]) for n in _folders(fs, folder) if n.startswith("load=")) if fs.exists(folder) else []
    current = {}
    for load in loads:
        inside = path(folder, f"load={load}")
        if fs.exists(path(inside, "_SUCCESS")):
            current |= {n[7:]: load for n in _folders(fs, inside) if n.startswith("bucket=")}
    return current, max(loads, default=-1) + 1


def _read(spark: SparkSession, root: str, held: dict[str, int]) -> DataFrame | None:
    paths = [f"{root}/load={load}/bucket={bucket}" for bucket, load in held.items()]
    return spark.read.option("basePath", root).parquet(*paths).drop("load", "bucket") if paths else None


def read_buckets(spark: SparkSession, root: str) -> DataFrame | None:
    """The whole table; None before its first merge."""
    return _read(spark, root.rstrip("/"), _state(spark, root.rstrip("/"))[0])


def merge_buckets(spark: SparkSession, root: str, batch: DataFrame, key: str,
                  combine: Callable[[DataFrame | None, DataFrame], DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Merge ``batch`` into the table under ``root``; returns the new content of the buckets it touches.

    ``combine`` gets the present rows of those buckets (None if there are none)
    and the batch, and returns the rows to hold; it may not move a row to
    another ``key``.  A table keeps the number of ``buckets`` it began with.
    An empty batch changes nothing.
    """
    root = root.rstrip("/")
    current, load = _state(spark, root)
    if any(not b.endswith(f"of{buckets}") for b in current):
        raise ValueError(f"the table under {root} has another number of buckets than {buckets}")
    bucket = F.concat(F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"), F.lit(f"of{buckets}"))
    touched = [r[0] for r in batch.select(bucket).distinct().collect()]
    if not touched:
        return combine(None, batch)
    merged = combine(_read(spark, root, {b: current[b] for b in touched if b in current}), batch)
    merged.withColumn("bucket", bucket).hint("rebalance", "bucket") \
        .write.mode("errorifexists").partitionBy("bucket").parquet(f"{root}/load={load}")
    return _read(spark, root, dict.fromkeys(touched, load))
