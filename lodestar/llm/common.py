"""Helpers shared by the operators of this subpackage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, stage

# Tables with at most this many rows are joined by broadcast; larger ones by a shuffle.
BROADCAST_ROWS = 50_000


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's shared checkpoint folder."""
    return stage(df, reliable=True)


def map_arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def small_or_shuffled(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (staged, of narrow rows) marked for broadcast when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def slices(batches: Iterator[pa.RecordBatch], text: int, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the strings of column ``text`` stay near ``max_bytes`` (one row at least)."""
    for batch in batches:
        sizes = batch.column(text).cast(pa.large_binary())
        offsets = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
        start = 0
        while start < len(batch):
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), len(batch))
            yield batch.slice(start, end - start)
            start = end


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_number_of(column: str | None) -> Column:
    """``column``, or a number for each row that holds for one read of its table only."""
    return F.col(column) if column else F.monotonically_increasing_id()


def table_dir(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_dir(base_dir, name))
