"""Costs of many models estimated from points drawn by their distance from a common centre.

A few far points can make up most of a cost, and an even sample misses them.
So a point is drawn with a probability that grows with its squared distance
from the centre, up to certainty, and its cost counts the more the less
likely it was drawn.  The estimate is right on average whatever the centre.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from . import kernel
from .aggregate import step
from .assign import FEATURES, as_double_vectors
from .model import Centroids, as_model, check_model_size


@dataclass
class CostEstimate:
    """An estimated Euclidean cost, its standard error and the points that were scored for it."""

    cost: float
    error: float
    scored: int


def estimate_costs(points: DataFrame, models: list, wanted: int, seed: int = 7, features: str = FEATURES) -> list[CostEstimate]:
    """Estimate the Euclidean cost of each model from about ``wanted`` points, the same for all models.

    One pass measures how far the points lie from the models' common centre;
    a second one draws points and scores them.  Points that can't join a
    cluster cost nothing.
    """
    models = [as_model(m) for m in models]
    if not models:
        return []
    check_model_size(points.sparkSession, models)
    ship_package(points.sparkSession)
    # The median, since one outlier among the centroids would draw a mean away from nearly all points.
    centre = Centroids.from_vectors([np.median(np.concatenate([m.centers for m in models]), axis=0).tolist()])
    around = step(points, centre, "euclidean", features)
    n, total = max(1, around.assigned), around.cost

    def run(batches):
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        sums, scored = np.zeros((2, len(models))), 0
        for batch in batches:
            _, X = kernel.batch_matrix(batch.column(0), centre.d)
            far = kernel.point_cost(kernel.distance_matrix(X, centre.centers, "euclidean")[:, 0], "euclidean")
            share = far / total if total > 0 else np.zeros(len(X))
            chance = np.where(np.isfinite(share), np.minimum(1.0, wanted * (0.5 / n + 0.5 * share)), 1.0)
            drawn = random.random(len(X)) < chance
            X, chance = X[drawn], chance[drawn]
            scored += len(X)
            for j, model in enumerate(models):
                idx, best = kernel.nearest(kernel.distance_matrix(X, model.centers, "euclidean"))
                cost = np.where(idx >= 0, kernel.point_cost(best, "euclidean"), 0.0) / chance
                sums[:, j] += cost.sum(), (cost * cost * (1 - chance)).sum()
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(models)), pa.int32()), pa.array(sums[0]), pa.array(sums[1]), pa.array([scored] * len(models))],
            ["model", "cost", "variance", "scored"])

    parts = as_double_vectors(points, features).select(features).mapInArrow(
        run, "model int, cost double, variance double, scored long")
    found = {r["model"]: r for r in parts.groupBy("model").agg(*[F.sum(c).alias(c) for c in ("cost", "variance", "scored")]).collect()}
    return [CostEstimate(r["cost"], r["variance"] ** 0.5, r["scored"]) if (r := found.get(j)) else CostEstimate(0.0, 0.0, 0)
            for j in range(len(models))]
