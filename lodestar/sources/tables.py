"""Named input tables: one parquet file (or folder) per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VECTORS = "vectors"
POINT_LINES = "point_lines"
SEED_FILES = "seed_files"
RUN_FILES = "run_files"
RUN_REQUESTS = "run_requests"
VOCAB = "vocab"
EMBEDDINGS = "embeddings"
LINEITEM = "lineitem"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
