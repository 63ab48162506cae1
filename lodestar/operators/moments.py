"""Per-position moments of vectors in one pass: mean, spread and cost of every position.

Each task adds its batches into one small record, and records merge, so the
result doesn't depend on how the points are split.  Values are held divided by
a power of two near the largest one of their position, so that squares of huge
finite values don't overflow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ..session import ship_package
from . import kernel
from .assign import FEATURES, as_double_vectors
from .model import Centroids, as_model, check_model_size, normalize_metric

MERGERS = 64  # tasks that add up the records of all others

SCHEMA = ("part int, n long, exponent array<int>, mean array<double>, m2 array<double>, low array<double>, "
          "high array<double>, cost array<double>")


@dataclass
class Moments:
    """Moments of n vectors; ``mean`` and ``m2`` hold for values divided by 2 ** ``exponent``."""

    n: int
    exponent: np.ndarray
    mean: np.ndarray
    m2: np.ndarray  # summed squared deviations from the mean
    low: np.ndarray
    high: np.ndarray
    cost: np.ndarray  # summed squared differences from the points' centroids; zero without a model

    @classmethod
    def of(cls, X: np.ndarray, cost: np.ndarray | None = None) -> Moments | None:
        """Moments of the rows of ``X``; None if there are none."""
        if not len(X):
            return None
        low, high = X.min(axis=0), X.max(axis=0)
        exponent = np.frexp(np.maximum(np.abs(low), np.abs(high)))[1]
        U = np.ldexp(X, -exponent)
        first = U[0]  # equal values then have a spread of exactly zero
        shift = (U - first).mean(axis=0)
        return cls(len(X), exponent, first + shift, ((U - first - shift) ** 2).sum(axis=0), low, high,
                   np.zeros(X.shape[1]) if cost is None else cost)

    def scaled(self, exponent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``mean`` and ``m2`` for values divided by 2 ** ``exponent``."""
        by = self.exponent - exponent
        return np.ldexp(self.mean, by), np.ldexp(self.m2, 2 * by)

    def merged(self, other: Moments | None) -> Moments:
        """Moments of the vectors of both."""
        if other is None:
            return self
        exponent = np.maximum(self.exponent, other.exponent)
        (mean_a, m2_a), (mean_b, m2_b) = self.scaled(exponent), other.scaled(exponent)
        n, gap = self.n + other.n, mean_b - mean_a
        return Moments(n, exponent, mean_a + gap * (other.n / n), m2_a + m2_b + gap * gap * (self.n * (other.n / n)),
                       np.minimum(self.low, other.low), np.maximum(self.high, other.high), self.cost + other.cost)

    def means(self) -> np.ndarray:
        return np.ldexp(self.mean, self.exponent)

    def deviations(self) -> np.ndarray:
        """Population standard deviations; exactly zero where all values are equal."""
        return np.where(self.low == self.high, 0.0, np.ldexp(np.sqrt(self.m2 / self.n), self.exponent))

    def squared_deviations(self) -> np.ndarray:
        """Summed squared deviations from the mean; exactly zero where all values are equal."""
        return np.where(self.low == self.high, 0.0, np.ldexp(self.m2, 2 * self.exponent))

    def to_batch(self, part: int) -> pa.RecordBatch:
        """The record as one row, for task ``part`` of those that merge."""
        arrays = [pa.array([x.tolist()]) for x in (self.mean, self.m2, self.low, self.high, self.cost)]
        exponent = pa.array([self.exponent.tolist()], pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([self.n]), exponent, *arrays],
                                          names=["part", "n", "exponent", "mean", "m2", "low", "high", "cost"])

    @classmethod
    def from_row(cls, row: dict) -> Moments:
        return cls(row["n"], *(np.array(row[c]) for c in ("exponent", "mean", "m2", "low", "high", "cost")))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, part = None, 0
    for batch in batches:
        for row in batch.to_pylist():
            total, part = Moments.from_row(row).merged(total), row["part"]
    if total:
        yield total.to_batch(part)


def _added(points: DataFrame, of_batch) -> Moments | None:
    """The merged records that ``of_batch`` makes of the vectors of every batch."""
    ship_package(points.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            found = of_batch(batch.column(0))
            total = found.merged(total) if found else total
        if total:
            yield total.to_batch(TaskContext.get().partitionId() % MERGERS)

    by_task = points.select(FEATURES).mapInArrow(run, SCHEMA)
    total = None
    for row in by_task.repartition(MERGERS, "part").mapInArrow(_merged, SCHEMA).orderBy("part", "n").collect():
        total = Moments.from_row(row).merged(total)
    return total


def vector_moments(points: DataFrame, d: int) -> Moments | None:
    """Moments of all non-null vectors of ``points``, which must be finite and of width ``d``; None without any."""
    return _added(as_double_vectors(points), lambda col: Moments.of(kernel.batch_matrix(col, d)[1]))


def assigned_moments(points: DataFrame, model: Centroids, metric: str) -> Moments:
    """Moments of the points that join a cluster of ``model``, with their squared differences from its centroid."""
    model, metric = as_model(model), normalize_metric(metric)
    check_model_size(points.sparkSession, [model])

    def of_batch(col) -> Moments | None:
        _, X = kernel.batch_matrix(col, model.d)
        idx, _ = kernel.nearest(kernel.distance_matrix(X, model.centers, metric))
        joined = idx >= 0
        X = X[joined]
        return Moments.of(X, ((X - model.centers[idx[joined]]) ** 2).sum(axis=0))

    zero = np.zeros(model.d)
    return _added(as_double_vectors(points), of_batch) or Moments(0, zero.astype(np.int32), *[zero] * 5)
