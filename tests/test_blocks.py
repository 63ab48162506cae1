import numpy as np
import pytest
from lodestar import Centroids, fit
from lodestar.operators import kernel
from lodestar.operators.aggregate import step_groups, step_many
from lodestar.operators.blocks import BOUNDS, COUNTS, BlockStep, add_blocks, pack, unpack

POINTS = [[0.0, 1.0], [5.0, 5.5], None, [float("nan"), 2.0], [1e200, 0.0], [0.5, -0.0], [4.0, 6.0]] * 3


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_runs_over_blocks_equal_runs_over_points(spark, metric):
    points = spark.createDataFrame([(p,) for p in POINTS], "features array<double>").repartition(2)
    seeds = Centroids.from_vectors([[0.0, 0.0], [5.0, 5.0]])
    plain, packed = fit(points, seeds, metric, 4), fit(pack(points), seeds, metric, 4)
    for a, b in zip(plain.steps, packed.steps, strict=True):
        assert (a.sizes, a.unassigned) == (b.sizes, b.unassigned)
        assert a.cost == pytest.approx(b.cost) and np.allclose(a.updated.centers, b.updated.centers)


def test_blocks_hold_every_vector_and_stay_apart_by_key(spark):
    rows = [(i % 3 or None, [float(i), float(-i)] if i % 5 else None) for i in range(5000)]
    packed = pack(spark.createDataFrame(rows, "day int, features array<double>").coalesce(1), by="day")
    assert packed.count() < 20  # a pass reads a few large values, not every point
    for day in (None, 1, 2):
        found = packed.where("day is null" if day is None else f"day = {day}").select("features", *COUNTS).toArrow()
        parts = [part for batch in found.to_batches() for part in unpack(batch, 2)]
        want = [v for d, v in rows if d == day]
        assert sum(missing for _, missing in parts) == want.count(None)
        assert sorted(v for X, _ in parts for v in X.tolist()) == sorted(v for v in want if v is not None)


def test_a_block_of_another_width_fails(spark):
    batch = pack(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "features array<double>").coalesce(1)).toArrow().to_batches()[0]
    with pytest.raises(kernel.WidthError):
        list(unpack(batch, 2))


def test_job_runs_read_blocks(spark, sf0001):
    from lodestar.jobs.common import workspace
    from lodestar.operators.blocks import is_packed
    assert is_packed(workspace(spark, sf0001).blocks())


@pytest.fixture(scope="module")
def spread_points(spark):
    rng = np.random.default_rng(4)
    X = rng.exponential(1, (12_000, 4)) * [1, 1, 1, 300]
    X[::70] = np.round(X[::70])
    X[1::4000, 1], X[2::4000, 2], X[3::4000, 3] = np.nan, 1e200, np.inf
    rows = [(None if i % 900 == 5 else x, "abc"[i % 3] if i % 7 else None) for i, x in enumerate(X.tolist())]
    return spark.createDataFrame(rows, "features array<double>, feed string").coalesce(2)


def test_steps_over_blocks_equal_those_over_points(spread_points):
    usual = [[1.0, 1.0, 1.0, c] for c in (10.0, 200.0, 200.0, 500.0, 1500.0)]
    models = [Centroids.from_vectors(v) for v in (usual, usual[1:3], usual + [[1e200, 0.0, 0.0, 0.0]], [[0.0, float("inf"), 0.0, 0.0]],
                                                  [[float(i), 0.0, 1.0, 40.0 * i] for i in range(40)])] * 2
    metrics = ["euclidean"] * 5 + ["manhattan"] * 5
    both = [step_many(p, models, metrics) for p in (spread_points, pack(spread_points))]
    feeds = dict.fromkeys([None, "a", "c"], models[0])
    both[0] += step_groups(spread_points, "feed", feeds, "manhattan").values()
    both[1] += step_groups(pack(spread_points, by="feed"), "feed", feeds, "manhattan").values()
    for a, b in zip(*both, strict=True):
        assert (a.sizes, a.unassigned) == (b.sizes, b.unassigned)
        assert a.cost == pytest.approx(b.cost) and np.allclose(a.updated.centers, b.updated.centers)


def test_blocks_between_the_same_centroids_join_as_a_whole(spread_points, monkeypatch):
    looked_at = []
    monkeypatch.setattr(BlockStep, "add_points", lambda self, X, places: looked_at.append(len(X)))
    model = Centroids.from_vectors([[1.0, 1.0, 1.0, 10.0], [1.0, 1.0, 1.0, 900.0]])
    step = BlockStep(model, "euclidean", kernel.StepTotals(model))
    for batch in pack(spread_points).select("features", *COUNTS, BOUNDS).toArrow().to_batches():
        add_blocks(batch, [step], 4)
    assert 0 < sum(looked_at) < 12_000 / 4
