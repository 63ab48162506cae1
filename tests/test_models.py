"""Seeding, label history, agreement, refits and model reports against brute-force versions on small rows."""

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from helpers import assert_same_rows
from lodestar import Centroids, fit
from lodestar.jobs import agreement, clustering, labels, refit, reports
from lodestar.operators.aggregate import step
from lodestar.operators.moments import assigned_moments, vector_moments
from lodestar.plans.seeding import parallel_seeds
from lodestar.sinks.buckets import merge_buckets, read_buckets

START = dt.datetime(2026, 1, 1)


def points_of(spark, vectors, parts=3):
    return spark.createDataFrame([(v,) for v in vectors], "features array<double>").repartition(parts)


# ---------------------------------------------------------------- seeding

def test_parallel_seeds_find_far_groups_whatever_their_size(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 3)) * 1000
    sizes = [600] + [5] * 11
    X = np.concatenate([c + rng.normal(size=(n, 3)) for c, n in zip(centres, sizes)])
    points = points_of(spark, X.tolist()).cache()
    for seed in range(3):
        found = parallel_seeds(points, 12, 3, seed)
        owner = np.argmin(((found.centers[:, None] - centres[None]) ** 2).sum(axis=2), axis=1)
        assert sorted(owner) == list(range(12))
        assert {tuple(v) for v in found.centers} <= {tuple(v) for v in X}


def test_with_few_different_points_each_is_a_seed_once(spark):
    vectors = [[0.0, 1.0]] * 400 + [[-0.0, 1.0]] * 3 + [[1e150, 1.0], [0.0, 1.0 + 1e-9], [5.0, 5.0]]
    seeds = parallel_seeds(points_of(spark, vectors), 10, 2)
    assert sorted(map(tuple, seeds.centers)) == [(0.0, 1.0), (0.0, 1.0 + 1e-9), (5.0, 5.0), (1e150, 1.0)]
    assert parallel_seeds(points_of(spark, vectors[:1]).limit(0), 3, 2).k == 0


# ---------------------------------------------------------------- tables in buckets, label history

def test_merge_writes_only_touched_buckets(spark, scratch):
    def newest(held, batch):
        return batch if held is None else batch.unionByName(held.join(batch.select("id"), "id", "left_anti"))

    merge_buckets(spark, scratch, spark.range(200).selectExpr("id", "'old' as v"), "id", newest, 16)
    merge_buckets(spark, scratch, spark.createDataFrame([(7, "new"), (999, "new")], "id long, v string"), "id", newest, 16)
    assert len(os.listdir(f"{scratch}/load=0")) > 10 and len([x for x in os.listdir(f"{scratch}/load=1") if "bucket" in x]) <= 2
    assert Counter(r.v for r in read_buckets(spark, scratch).collect()) == {"old": 199, "new": 2}
    merge_buckets(spark, scratch, spark.range(0).selectExpr("id", "'x' as v"), "id", newest, 16)
    assert read_buckets(spark, scratch).count() == 201
    with pytest.raises(ValueError, match="buckets"):
        merge_buckets(spark, scratch, spark.range(1).selectExpr("id", "'x' as v"), "id", newest, 8)


MODEL = Centroids.from_vectors([[0.0], [10.0], [20.0]])


def history_of(rows):
    """Periods by definition: each point's distinct deliveries in order, neighbours of one label joined."""
    out = []
    for point, group in itertools.groupby(sorted({(p, t, None if f is None or math.isnan(f[0]) else round(f[0] / 10))
                                                  for p, t, f in rows}, key=lambda r: r[:2]), key=lambda r: r[0]):
        periods = [[point, run[0][1], None, label, len(run)]
                   for label, run in ((k, list(g)) for k, g in itertools.groupby(group, key=lambda r: r[2]))]
        for a, b in itertools.pairwise(periods):
            a[2] = b[1]
        out.extend(map(tuple, periods))
    return out


def test_label_history_is_the_same_for_any_batches_in_any_order(spark, scratch):
    rng = random.Random(5)
    values = [[0.0], [10.0], [20.0], [math.nan], None]
    # Point 0 gets most deliveries; labels come back, and gaps of days lie between some.
    rows = [(rng.choice([0, 0, 0, 1, 2, 3]), START + dt.timedelta(hours=7 * i), rng.choice(values[:rng.choice([2, 5])]))
            for i in range(150)]
    schema = "point_id long, ingested_at timestamp, features array<double>"
    want = history_of(rows)
    shuffled = rows + rows[:20]
    rng.shuffle(shuffled)
    for name, batches in {"whole": [rows], "parts": [shuffled[:60], shuffled[60:90], shuffled[90:], rows[:5]]}.items():
        for batch in batches:
            labels.load_labels(spark, f"{scratch}/{name}", spark.createDataFrame(batch, schema), MODEL)
        assert_same_rows([tuple(r) for r in read_buckets(spark, f"{scratch}/{name}/periods").collect()], want)


def test_label_history_job_on_vectors(spark, sf0001, scratch):
    got = labels.point_label_history(spark, sf0001, history_root=scratch).collect()
    again = labels.point_label_history(spark, sf0001, history_root=scratch).collect()
    rows = clustering.workspace(spark, sf0001).table("vectors").select("point_id", "ingested_at").distinct().collect()
    assert Counter(r.point_id for r in got if r.valid_to is None) == Counter({r.point_id for r in rows})
    assert sum(r.deliveries for r in got) == len(rows) and sorted(got, key=str) == sorted(again, key=str)


# ---------------------------------------------------------------- agreement

def test_adjusted_rand_equals_counting_all_pairs(spark):
    rng = random.Random(3)
    rows = [([rng.choice([0, 0, 0, 1, None]), rng.choice([4, 5]), 1],) for _ in range(60)]
    got = {(r.a, r.b): r for r in agreement.pair_counts(spark.createDataFrame(rows, "clusters array<int>"), 3).collect()}
    assert set(got) == {(0, 1), (0, 2), (1, 2)}
    for (a, b), r in got.items():
        pairs = list(itertools.combinations([x[0] for x in rows], 2))
        same = [(x[a] == y[a], x[b] == y[b]) for x, y in pairs]
        s, first, second = (sum(map(f, same)) for f in (all, lambda t: t[0], lambda t: t[1]))
        assert (r.joint, r.first, r.second, r.points) == (2 * s, 2 * first, 2 * second, 60)
        e, m = first * second / len(pairs), (first + second) / 2
        assert agreement.adjusted_rand(2 * s, 2 * first, 2 * second, 60) == pytest.approx((s - e) / (m - e))
    assert agreement.adjusted_rand(0, 0, 0, 1) is None and agreement.adjusted_rand(6, 6, 6, 3) is None


# ---------------------------------------------------------------- refits

def test_monthly_refit_chains_runs_over_growing_data(spark, sf0001, scratch):
    got = refit.monthly_refit(spark, sf0001, iterations=2, output_root=scratch).collect()
    ws = clustering.workspace(spark, sf0001)
    rows = ws.table("vectors").select("ingested_at", "features").collect()
    model, want = ws.seeds("close"), []
    for month in sorted({r.ingested_at.date().replace(day=1) for r in rows}):
        upto = [r.features for r in rows if r.ingested_at.date().replace(day=1) <= month]
        own = points_of(spark, [r.features for r in rows if r.ingested_at.date().replace(day=1) == month])
        run = fit(points_of(spark, upto), model, "euclidean", 2)
        old, new = (step(own, m, "euclidean") for m in (model, run.final))
        want += [(month, c, v, run.steps[-1].sizes[c], old.cost / old.assigned, new.cost / new.assigned)
                 for c, v in run.final.rows()]
        model = run.final
    assert_same_rows([tuple(r) for r in got], want)
    last = spark.read.parquet(f"{scratch}/month={want[-1][0]}")
    assert_same_rows([tuple(r) for r in last.collect()], [r[1:4] for r in want if r[0] == want[-1][0]])


# ---------------------------------------------------------------- moments and exemplars

def test_moments_hold_for_huge_equal_and_split_values(spark):
    rng = np.random.default_rng(2)
    X = np.column_stack([rng.normal(size=90), np.full(90, 0.1), rng.normal(size=90) * 1e200, 1e6 + rng.random(90), np.zeros(90)])
    scale = np.array([1, 1, 1e200, 1, 1])
    for parts in (1, 7):
        found = vector_moments(points_of(spark, X.tolist(), parts), 5)
        assert found.n == 90 and found.means() == pytest.approx(X.mean(axis=0))
        assert found.deviations()[[0, 2, 3]] == pytest.approx(((X / scale).std(axis=0) * scale)[[0, 2, 3]], rel=1e-9)
        assert found.deviations()[1] == found.deviations()[4] == 0
    assert vector_moments(points_of(spark, X[:1].tolist()).limit(0), 5) is None


def test_position_costs_add_up_to_the_points_cost(spark):
    rng = np.random.default_rng(4)
    X, model = rng.normal(size=(200, 3)) * [1, 5, 0], Centroids.from_vectors([[0.0, -4.0, 1.0], [0.0, 4.0, 1.0]])
    points = points_of(spark, [*X.tolist(), [math.nan, 0.0, 0.0], None])
    found = assigned_moments(points, model, "euclidean")
    own = model.centers[np.argmin(((X[:, None] - model.centers[None]) ** 2).sum(axis=2), axis=1)]
    assert found.cost == pytest.approx(((X - own) ** 2).sum(axis=0))
    assert found.cost.sum() == pytest.approx(step(points, model, "euclidean").cost)
    assert found.squared_deviations() == pytest.approx(((X - X.mean(axis=0)) ** 2).sum(axis=0))


def test_position_influence_names_positions(spark, sf0001):
    rows = sorted(reports.position_influence(spark, sf0001).collect())
    assert [r.dim for r in rows] == list(range(58)) and all(r.term for r in rows)
    assert sum(r.cost_share for r in rows) == pytest.approx(1)
    assert sum(r.cost for r in rows) == pytest.approx(
        next(r.final_cost for r in clustering.score_final_centroids(spark, sf0001).collect() if r.metric == "euclidean"))


def test_exemplars_are_the_nearest_distinct_rows_of_each_cluster(spark, sf0001):
    got = reports.cluster_exemplars(spark, sf0001, n=4).collect()
    ws = clustering.workspace(spark, sf0001)
    model = ws.run("euclidean").final
    near = reports.assign.assign(ws.table("vectors"), model, "euclidean", keep=["point_id", "ingested_at", "features"])
    best = {}
    for r in sorted({(r.cluster_id, r.distance, r.point_id, r.ingested_at, tuple(r.features)) for r in near.collect()}):
        best.setdefault(r[0], []).append(r)
    want = [(c, i + 1, p, t, list(f), d) for c, rows in best.items() for i, (_, d, p, t, f) in enumerate(rows[:4])]
    assert_same_rows([tuple(r) for r in got], want)


def test_top_rows_of_a_group_with_ties_and_many_copies(spark):
    rows = [(g, i, float(i % 3)) for g in (1, 2) for i in range(9)] + [(2, 100, -1.0)] * 500
    df = spark.createDataFrame(rows, "g int, i long, v double").repartition(5)
    top = reports.top_distinct(df, ["g", "i"], [("v", "ascending"), ("i", "ascending")], 4, group="g").collect()
    assert sorted((r.g, r.rank_no, r.i) for r in top) == [(1, 1, 0), (1, 2, 3), (1, 3, 6), (1, 4, 1),
                                                          (2, 1, 100), (2, 2, 0), (2, 3, 3), (2, 4, 6)]
