"""A centroid set: the small model that k-means passes from one step to the next.

A model holds k centroids of width d with their cluster ids (ascending; ids
survive when other clusters drop out).  It lives on the driver between
steps and is shipped to the tasks with each step, so its size is bounded
and checked: k * d * 8 bytes per model, at most ``max_model_bytes`` for
everything shipped at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

EUCLIDEAN = "euclidean"
MANHATTAN = "manhattan"
METRICS = (EUCLIDEAN, MANHATTAN)

# Upper bound on the bytes of centroids shipped to every task in one step.
DEFAULT_MAX_MODEL_BYTES = 256 * 1024 * 1024
MAX_MODEL_BYTES_CONF = "lodestar.model.maxBytes"

CENTROID_SCHEMA = StructType([
    StructField("cluster_id", IntegerType(), False),
    StructField("centroid", ArrayType(DoubleType(), False), False),
])


def normalize_metric(metric: str | None) -> str:
    """'euclidean' or 'manhattan' from any case and surrounding blanks; else ValueError."""
    m = (metric or "").strip().lower()
    if m not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return m


def max_model_bytes(spark: SparkSession) -> int:
    value = spark.conf.get(MAX_MODEL_BYTES_CONF, None)
    return int(value) if value else DEFAULT_MAX_MODEL_BYTES


@dataclass(frozen=True)
class Centroids:
    """k centroids (rows of ``centers``) with their ascending cluster ids."""

    ids: tuple
    centers: np.ndarray

    def __post_init__(self):
        centers = np.asarray(self.centers, dtype=np.float64)
        if centers.ndim != 2 or centers.shape[0] != len(self.ids):
            raise ValueError("centers must be a k x d matrix matching the ids")
        if list(self.ids) != sorted(self.ids) or len(set(self.ids)) != len(self.ids):
            raise ValueError("cluster ids must be unique and ascending")
        object.__setattr__(self, "centers", centers)

    @property
    def k(self) -> int:
        return len(self.ids)

    @property
    def d(self) -> int:
        return int(self.centers.shape[1]) if self.k else 0

    @property
    def nbytes(self) -> int:
        return int(self.centers.nbytes) + 8 * self.k

    @classmethod
    def from_rows(cls, rows) -> "Centroids":
        """From (cluster_id, vector) pairs; every vector must have the first one's width."""
        pairs = sorted((int(cid), list(vec)) for cid, vec in rows)
        if not pairs:
            return cls((), np.zeros((0, 0)))
        width = len(pairs[0][1])
        for cid, vec in pairs:
            if len(vec) != width:
                raise ValueError(f"centroid {cid} has width {len(vec)}, expected {width}")
            if any(v is None for v in vec):
                raise ValueError(f"centroid {cid} has a null element")
        return cls(tuple(c for c, _ in pairs), np.array([v for _, v in pairs], dtype=np.float64))

    @classmethod
    def from_vectors(cls, vectors) -> "Centroids":
        """Number the vectors 0, 1, ... in order."""
        return cls.from_rows(list(enumerate(vectors)))

    @classmethod
    def from_df(cls, df: DataFrame, id_col: str = "cluster_id", vec_col: str = "centroid") -> "Centroids":
        """Collect a small centroid DataFrame; refuses more rows than models may have bytes for."""
        limit = max_model_bytes(df.sparkSession) // 16  # an id and one number
        rows = df.select(id_col, vec_col).limit(limit + 1).collect()
        if len(rows) > limit:
            raise ValueError(f"more than {limit} centroids; not a model")
        return cls.from_rows((r[0], r[1]) for r in rows)

    def rows(self) -> list:
        return [(int(c), [float(x) for x in v]) for c, v in zip(self.ids, self.centers)]

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), CENTROID_SCHEMA)

    def subset(self, keep_ids) -> "Centroids":
        keep = set(int(i) for i in keep_ids)
        idx = [n for n, c in enumerate(self.ids) if c in keep]
        return Centroids(tuple(self.ids[n] for n in idx), self.centers[idx].reshape(len(idx), self.d))

    def equals(self, other: "Centroids") -> bool:
        return self.ids == other.ids and self.centers.shape == other.centers.shape and bool(
            np.array_equal(self.centers, other.centers, equal_nan=True))


def check_model_size(spark: SparkSession, models) -> int:
    """Total bytes of the models about to be shipped; raises above the bound."""
    total = sum(m.nbytes for m in models)
    bound = max_model_bytes(spark)
    if total > bound:
        raise ValueError(
            f"centroid models take {total} bytes, above {MAX_MODEL_BYTES_CONF}={bound}; "
            "cluster fewer groups per job")
    return total


def as_model(centroids) -> Centroids:
    """A :class:`Centroids` from itself or from a small (cluster_id, centroid) DataFrame."""
    if isinstance(centroids, Centroids):
        return centroids
    if isinstance(centroids, DataFrame):
        return Centroids.from_df(centroids)
    return Centroids.from_rows(centroids)
