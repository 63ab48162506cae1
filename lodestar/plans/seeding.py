"""Random well-spread seeds in a few passes over the points, however many are wanted.

A first point is drawn at random.  Each round then draws ``2 k`` more at once,
a point's chance growing with its squared distance to the nearest one drawn so
far.  The points nearest each drawn one are counted, and k seeds are chosen
among the drawn ones by careful seeding with those counts as weights.

The draw keeps, out of keys ``log(u) / weight`` with u random, the largest.
Each task thins its own points to that many, so a task and the driver hold
``2 k`` vectors whatever the number of points.  Equal vectors count as one with
their weights added, hence a round takes every point that is left if there are
fewer than it may draw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import kernel
from ..operators.aggregate import step
from ..operators.assign import FEATURES
from ..operators.model import EUCLIDEAN, Centroids, check_model_size
from ..session import ship_package

ROUNDS = 5
TRIALS = 16  # careful seedings among the drawn points, of which the cheapest is taken

DRAWN_SCHEMA = "features array<double>, key double"


def _thinned(X: np.ndarray, key: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` different rows of ``X`` with the largest keys, largest first."""
    order = np.argsort(-key, kind="stable")
    seen, rows = set(), []
    for i in order:
        vector = X[i].tobytes()
        if vector not in seen:
            seen.add(vector)
            rows.append(i)
            if len(rows) == count:
                break
    return X[rows], key[rows]


def _as_batch(X: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(np.arange(0, X.size + 1, X.shape[1], dtype=np.int32))
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(X.reshape(-1))), pa.array(key)],
                                      names=["features", "key"])


def draw(points: DataFrame, drawn: Centroids | None, count: int, d: int, seed: int) -> np.ndarray:
    """``count`` different points (all, if fewer) that aren't in ``drawn``, by squared distance to its nearest one."""
    ship_package(points.sparkSession)
    if drawn is not None:
        check_model_size(points.sparkSession, [drawn])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        X, key = np.zeros((0, d)), np.zeros(0)
        for batch in batches:
            _, more = kernel.batch_matrix(batch.column(0), d)
            more = more + 0.0  # a negative zero equals zero
            weight = np.ones(len(more))
            if drawn is not None:
                far = kernel.distance_matrix(more, drawn.centers, EUCLIDEAN).min(axis=1)
                weight = np.minimum(far, 1e150) ** 2
            with np.errstate(divide="ignore"):
                new = np.log(rng.random(len(more))) / weight
            left = weight > 0
            X, key = _thinned(np.concatenate([X, more[left]]), np.concatenate([key, new[left]]), count)
        if len(X):
            yield _as_batch(X, key)

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        X, key = np.zeros((0, d)), np.zeros(0)
        for batch in batches:
            _, more = kernel.batch_matrix(batch.column(0), d)
            X, key = _thinned(np.concatenate([X, more]), np.concatenate([key, batch.column(1).to_numpy()]), count)
        if len(X):
            yield _as_batch(X, key)

    by_task = points.select(FEATURES).mapInArrow(keys, DRAWN_SCHEMA)
    by_vector = by_task.repartition(F.xxhash64("features")).mapInArrow(thin, DRAWN_SCHEMA)
    rows = by_vector.orderBy(F.desc("key")).limit(count).collect()
    return np.array([r["features"] for r in rows]).reshape(len(rows), d)


def careful_seeds(X: np.ndarray, weight: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Positions of k rows of ``X``: each drawn by its weight times its squared distance to those before it."""
    chosen = [int(rng.choice(len(X), p=weight / weight.sum()))]
    near = ((X - X[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < k:
        chance = near * weight
        if not chance.any():  # what is left has no weight, or lies too near to tell
            chance = np.ones(len(X))
            chance[chosen] = 0
        chosen.append(int(rng.choice(len(X), p=chance / chance.sum())))
        near = np.minimum(near, ((X - X[chosen[-1]]) ** 2).sum(axis=1))
    return np.array(chosen)


def parallel_seeds(points: DataFrame, k: int, d: int, seed: int = 42, rounds: int = ROUNDS) -> Centroids:
    """k different points of finite vectors as seeds (all of them, if fewer), in ``rounds + 2`` passes.

    Reruns over the same rows in the same partitions give the same seeds.  An
    empty input gives none.
    """
    drawn = draw(points, None, 1, d, seed)
    if not len(drawn):
        return Centroids((), np.zeros((0, 0)))
    for r in range(rounds):
        more = draw(points, Centroids.from_vectors(drawn), 2 * k, d, seed + r + 1)
        drawn = np.concatenate([drawn, more])
        if len(more) < 2 * k:  # every different point is drawn
            break
    if len(drawn) <= k:
        return Centroids.from_vectors(drawn)
    model = Centroids.from_vectors(drawn)
    sizes = step(points, model, EUCLIDEAN).sizes
    weight = np.array([sizes.get(i, 0) for i in model.ids], dtype=np.float64)
    # Lengths are scaled so that the squares of huge ones don't overflow.
    scaled = drawn / max(np.abs(drawn).max(), 1.0)
    rng = np.random.default_rng(seed)

    def cost(chosen: np.ndarray) -> float:
        return float((kernel.distance_matrix(scaled, scaled[chosen], EUCLIDEAN).min(axis=1) ** 2 * weight).sum())

    best = min((careful_seeds(scaled, weight, k, rng) for _ in range(TRIALS)), key=cost)
    return Centroids.from_vectors(drawn[best])
