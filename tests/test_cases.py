"""Small hand-checkable clustering cases under both metrics."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar import Centroids, assign, fit, step
from lodestar.operators.assign import distances, split_assignable
from lodestar.plans.fit import NoAssignablePoints


def points(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "pid int, features array<double>")


def test_two_groups_costs_and_centroids(spark):
    pts = points(spark, [[0.0, 0.0], [0.0, 2.0], [10.0, 0.0], [10.0, 2.0]])
    seeds = Centroids.from_vectors([[0.0, 0.0], [10.0, 0.0]])
    for metric, costs in (("euclidean", [8.0, 4.0]), ("manhattan", [4.0, 4.0])):
        run = fit(pts, seeds, metric, iterations=2)
        assert [c for _, c, _ in run.cost_rows()] == pytest.approx(costs)
        assert run.final.rows() == [(0, [0.0, 1.0]), (1, [10.0, 1.0])]


def test_tie_goes_to_highest_id(spark):
    pts = points(spark, [[0.0], [1.0]])
    seeds = Centroids.from_vectors([[0.0], [2.0]])
    for metric in ("euclidean", "manhattan"):
        got = {r.pid: r.cluster_id for r in assign(pts, seeds, metric, keep=["pid"]).collect()}
        assert got == {0: 0, 1: 1}
        res = step(pts, seeds, metric)
        assert res.updated.rows() == [(0, [0.0]), (1, [1.0])]
        assert res.cost == pytest.approx(1.0)


def test_metrics_disagree(spark):
    pts = points(spark, [[0.0, 0.0]])
    seeds = Centroids.from_vectors([[3.0, 3.0], [5.0, 0.0]])
    l2 = assign(pts, seeds, "euclidean").collect()[0]
    l1 = assign(pts, seeds, "manhattan").collect()[0]
    assert l2.cluster_id == 0 and l1.cluster_id == 1
    assert step(pts, seeds, "euclidean").cost == 17.999999999999996
    assert step(pts, seeds, "manhattan").cost == 5.0


def test_tie_made_by_the_square_root(spark):
    pts = points(spark, [[0.0, 0.0]])
    seeds = Centroids.from_vectors([[1.0, 0.0], [1.0, 2.0 ** -26]])
    assert assign(pts, seeds, "euclidean").collect()[0].cluster_id == 1
    assert assign(pts, seeds, "manhattan").collect()[0].cluster_id == 0


def test_manhattan_mean_update_cost_can_rise(spark):
    pts = points(spark, [[0.0], [0.0], [9.0]])
    seeds = Centroids.from_vectors([[0.0]])
    l1 = fit(pts, seeds, "manhattan", iterations=2)
    assert [c for _, c, _ in l1.cost_rows()] == pytest.approx([9.0, 12.0])
    assert l1.steps[0].updated.rows() == [(0, [3.0])]
    l2 = fit(pts, seeds, "euclidean", iterations=2)
    assert [c for _, c, _ in l2.cost_rows()] == pytest.approx([81.0, 54.0])


def test_duplicate_seed_leaves_first_copy_empty(spark):
    pts = points(spark, [[0.0], [2.0], [10.0]])
    seeds = Centroids.from_vectors([[1.0], [1.0], [10.0]])
    res = step(pts, seeds, "euclidean")
    assert res.sizes == {1: 2, 2: 1}
    assert res.updated.rows() == [(1, [1.0]), (2, [10.0])]
    assert res.cost == pytest.approx(2.0)
    run = fit(pts, seeds, "euclidean", iterations=3)
    assert run.final.ids == (1, 2)


def test_non_finite_points(spark):
    pts = points(spark, [[1.0], [math.nan], [math.inf], [1e200], None])
    seeds = Centroids.from_vectors([[0.0]])
    l2 = {r.pid for r in assign(pts, seeds, "euclidean", keep=["pid"]).collect()}
    l1 = {r.pid for r in assign(pts, seeds, "manhattan", keep=["pid"]).collect()}
    assert l2 == {0} and l1 == {0, 3}
    _, rejected = split_assignable(pts, seeds, "euclidean", keep=["pid"])
    reasons = {r.pid: r.reason for r in rejected.collect()}
    assert reasons == {1: "no_finite_distance", 2: "no_finite_distance", 3: "no_finite_distance",
                       4: "null_features"}


def test_distances_keep_ieee_values(spark):
    pts = points(spark, [[1e200], [math.nan]])
    seeds = Centroids.from_vectors([[0.0]])
    got = {r.pid: r.distance for r in distances(pts, seeds, "euclidean", keep=["pid"]).collect()}
    assert got[0] == math.inf and math.isnan(got[1])


def test_width_mismatch_fails(spark):
    seeds = Centroids.from_vectors([[0.0, 0.0]])
    for vec in ([1.0], [1.0, 2.0, 3.0]):
        with pytest.raises(Exception, match="width"):
            assign(points(spark, [vec]), seeds, "euclidean").collect()


def test_null_element_fails(spark):
    pts = spark.createDataFrame([([1.0, None],)], "features array<double>")
    with pytest.raises(Exception, match="null element"):
        step(pts, Centroids.from_vectors([[0.0, 0.0]]), "euclidean")


def test_no_points_gives_no_step_rows_and_fit_raises(spark):
    pts = points(spark, [[math.nan]])
    seeds = Centroids.from_vectors([[0.0]])
    res = step(pts, seeds, "euclidean")
    assert res.sizes == {} and res.unassigned == 1
    with pytest.raises(NoAssignablePoints):
        fit(pts, seeds, "euclidean", iterations=2)


def test_repartitioning_changes_nothing_beyond_rounding(spark):
    vecs = [[float((i * 7) % 13), float((i * 3) % 5)] for i in range(200)]
    seeds = Centroids.from_vectors([[0.0, 0.0], [6.0, 2.0], [12.0, 4.0]])
    a = fit(points(spark, vecs).repartition(1), seeds, "euclidean", iterations=5)
    b = fit(points(spark, vecs).repartition(7), seeds, "euclidean", iterations=5)
    assert [c for _, c, _ in a.cost_rows()] == pytest.approx([c for _, c, _ in b.cost_rows()], rel=1e-12)
    assert a.final.ids == b.final.ids


def test_euclidean_cost_never_rises(spark):
    vecs = [[float((i * 37) % 101), float((i * 11) % 23), float(i % 7)] for i in range(500)]
    seeds = Centroids.from_vectors(vecs[:6])
    costs = [c for _, c, _ in fit(points(spark, vecs), seeds, "euclidean", iterations=8).cost_rows()]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))


def test_sizes_add_up_to_assigned_rows(spark):
    vecs = [[float(i % 17), float(i % 5)] for i in range(300)] + [[math.nan, 0.0]]
    seeds = Centroids.from_vectors([[0.0, 0.0], [8.0, 2.0], [16.0, 4.0]])
    res = step(points(spark, vecs), seeds, "manhattan")
    assert res.assigned == 300 and res.unassigned == 1
    assert sum(res.sizes.values()) == 300


def test_fixed_point_fills_history(spark):
    pts = points(spark, [[0.0], [10.0]])
    run = fit(pts, Centroids.from_vectors([[0.0], [10.0]]), "euclidean", iterations=20)
    assert len(run.steps) == 20 and run.last_iteration == 19
    assert all(c == 0.0 for _, c, _ in run.cost_rows())


def test_metric_names_are_normalised(spark):
    pts = points(spark, [[0.0]])
    assert assign(pts, Centroids.from_vectors([[1.0]]), " MANHATTAN ").collect()[0].distance == 1.0
    with pytest.raises(ValueError):
        assign(pts, Centroids.from_vectors([[1.0]]), "cosine")


def test_assign_plan_has_no_shuffle(spark):
    pts = points(spark, [[0.0], [1.0]])
    plan = assign(pts, Centroids.from_vectors([[0.0]]), "euclidean")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_step_shuffles_only_partial_rows(spark, tmp_path):
    path = str(tmp_path / "pts")
    points(spark, [[float(i)] for i in range(50)]).write.parquet(path)
    from lodestar.operators.aggregate import lloyd_step
    df = lloyd_step(spark.read.parquet(path).select("features"), Centroids.from_vectors([[0.0]]), "euclidean")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<features:array<double>>" in plan
    assert F is not None


@pytest.mark.parametrize("d", [2, 120])
def test_totals_of_many_tasks_are_added(spark, d):
    vecs = [[float((i * 7 + j) % 13) for j in range(d)] for i in range(300)]
    seeds = Centroids.from_vectors([vecs[0], vecs[5], vecs[7]])
    got = step(points(spark, vecs).repartition(5), seeds, "manhattan")
    x = np.array(vecs)
    distances = np.abs(x[:, None] - seeds.centers).sum(axis=2)
    nearest = 2 - np.argmin(distances[:, ::-1], axis=1)  # ties go to the last
    assert got.cost == pytest.approx(distances.min(axis=1).sum())
    ids = [cid for cid, _ in seeds.rows()]
    assert got.sizes == {ids[c]: int((nearest == c).sum()) for c in set(nearest.tolist())}
    for cid, mean in got.updated.rows():
        assert mean == pytest.approx(x[nearest == ids.index(cid)].mean(axis=0))


def test_model_size_is_checked(spark):
    spark.conf.set("lodestar.model.maxBytes", "100")
    try:
        with pytest.raises(ValueError, match="maxBytes"):
            step(points(spark, [[0.0] * 8]), Centroids.from_vectors([[0.0] * 8] * 4), "euclidean")
    finally:
        spark.conf.unset("lodestar.model.maxBytes")


@pytest.mark.parametrize("level", ["none", "disk_only"])
def test_staging_levels_give_the_same_run(spark, level):
    from lodestar.session import stage
    vecs = [[float(i % 11), float(i % 4)] for i in range(120)]
    seeds = Centroids.from_vectors([[0.0, 0.0], [10.0, 3.0]])
    want = fit(points(spark, vecs), seeds, "euclidean", iterations=3)
    spark.conf.set("lodestar.stage.storageLevel", level)
    try:
        staged = stage(points(spark, vecs))
        got = fit(staged, seeds, "euclidean", iterations=3)
    finally:
        spark.conf.unset("lodestar.stage.storageLevel")
    assert [c for _, c, _ in got.cost_rows()] == pytest.approx([c for _, c, _ in want.cost_rows()], rel=1e-12)


def test_update_and_cost_from_assigned_points(spark):
    vecs = [[float(i % 7), float(i % 3)] for i in range(90)] + [[math.nan, 1.0]]
    seeds = Centroids.from_vectors([[0.0, 0.0], [6.0, 2.0]])
    from lodestar import centroids_of, cost_of
    for metric in ("euclidean", "manhattan"):
        assigned = assign(points(spark, vecs), seeds.to_df(spark), metric, keep=["features"])
        res = step(points(spark, vecs), seeds, metric)
        got = {r.cluster_id: (r.centroid, r.size) for r in centroids_of(assigned).collect()}
        assert {c: s for c, (_, s) in got.items()} == res.sizes
        for cid, vec in res.updated.rows():
            assert got[cid][0] == pytest.approx(vec, rel=1e-12)
        assert cost_of(assigned, metric).collect()[0].cost == pytest.approx(res.cost, rel=1e-12)


def test_resume_from_saved_root_and_compare_runs(spark, tmp_path):
    from lodestar import compare_runs, read_centroids, resume
    vecs = [[float((i * 5) % 17), float((i * 3) % 7)] for i in range(200)]
    pts = points(spark, vecs)
    seeds = Centroids.from_vectors([[0.0, 0.0], [8.0, 3.0], [16.0, 6.0]])
    root = str(tmp_path / "run")
    whole = fit(pts, seeds, "manhattan", iterations=5)
    fit(pts, seeds, "manhattan", iterations=2, output=root)
    assert [r.centroid for r in read_centroids(spark, f"{root}/1/cent").orderBy("cluster_id").collect()] == \
        [v for _, v in whole.step_at(1).updated.rows()]
    rest = resume(pts, root, after=1, metric="manhattan", iterations=5)
    assert list(rest.iterations()) == [2, 3, 4]
    assert [c for _, c, _ in rest.cost_rows()] == pytest.approx([c for _, c, _ in whole.cost_rows()][2:], rel=1e-12)
    grid = compare_runs(pts, {"a": seeds, "b": seeds.to_df(spark)}, iterations=3).collect()
    assert len(grid) == 12
    a = sorted((r.iteration, r.cost) for r in grid if r.metric == "manhattan" and r.seed_set == "a")
    assert [c for _, c in a] == pytest.approx([c for _, c, _ in whole.cost_rows()][:3], rel=1e-12)
