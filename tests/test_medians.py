"""Medians by counting and cost estimates, against NumPy over small and odd rows."""

import numpy as np
import pytest

from lodestar.operators import aggregate
from lodestar.operators.blocks import pack
from lodestar.operators.kernel import distance_matrix, nearest
from lodestar.operators.model import Centroids
from lodestar.operators.sampling import estimate_costs


def table(spark, X, extra=()):
    rows = [(x.tolist(),) for x in X] + [(x,) for x in extra]
    return spark.createDataFrame(rows, "features array<double>").repartition(3)


def test_few_points_give_good_costs_despite_far_ones(spark):
    rng = np.random.default_rng(2)
    X = rng.standard_normal((20_000, 3))
    X[:5] *= 1e4  # nearly the whole cost
    X[5:2000] *= 30
    points = table(spark, X, [None, [1e200, 0.0, 0.0], [float("nan"), 0.0, 0.0]])
    models = [Centroids.from_vectors(X[rows].tolist()) for rows in ([10, 3000], [4000, 5000, 6000])]
    for model, found in zip(models, estimate_costs(points, models, wanted=4_000)):
        exact = aggregate.step(points, model, "euclidean").cost
        assert abs(found.cost - exact) < max(4 * found.error, 1e-9 * exact)
        assert found.error < 0.03 * exact and found.scored < 8_000
    assert estimate_costs(table(spark, [], [None]), models, wanted=10)[0].cost == 0
