"""Whole runs: against an independent NumPy model, the resume law, grids and streaming."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from lodestar import Centroids, fit, fit_many
from lodestar.jobs import clustering, text_jobs
from lodestar.plans.fit import RunSpec
from lodestar.sources.seeds import read_seed_file
from lodestar.streaming import jobs as streaming


def brute_force_run(X, C, metric, iterations):
    """Plain NumPy Lloyd iterations: costs and final centroids, written independently of the library."""
    ids = list(range(len(C)))
    costs = []
    for _ in range(iterations):
        dist = np.zeros((len(X), len(C)))
        for j, c in enumerate(C):
            for i in range(X.shape[1]):
                with np.errstate(all="ignore"):
                    diff = X[:, i] - c[i]
                    dist[:, j] += diff * diff if metric == "euclidean" else np.abs(diff)
        if metric == "euclidean":
            dist = np.sqrt(dist)
        best = np.full(len(X), -1)
        best_d = np.full(len(X), np.inf)
        for j in range(len(C)):
            ok = np.isfinite(dist[:, j]) & (dist[:, j] <= best_d)
            best[ok], best_d[ok] = j, dist[ok, j]
        member = best >= 0
        costs.append(float(np.sum(best_d[member] ** 2 if metric == "euclidean" else best_d[member])))
        keep = [j for j in range(len(C)) if np.any(best == j)]
        C = np.array([X[best == j].mean(axis=0) for j in keep])
        ids = [ids[j] for j in keep]
    return costs, ids, C


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_run_matches_numpy_model(spark, sf001, metric):
    feats = [v for v in pq.read_table(os.path.join(sf001, "vectors.parquet"), columns=["features"])
             .column(0).to_pylist() if v is not None]
    X = np.array(feats)
    seeds = clustering.workspace(spark, sf001).seeds("close")
    costs, ids, C = brute_force_run(X, seeds.centers, metric, 20)
    run = clustering.workspace(spark, sf001).run(metric, "close")
    assert [c for _, c, _ in run.cost_rows()] == pytest.approx(costs, rel=1e-9)
    assert list(run.final.ids) == ids
    np.testing.assert_allclose(run.final.centers, C, rtol=1e-9, atol=1e-12)


def test_embeddings_cost_curve_matches_known_values(spark, sf001):
    rows = {(r.metric, r.iteration): r.cost for r in clustering.embeddings_cost_curve(spark, sf001).collect()}
    assert rows[("euclidean", 0)] == pytest.approx(791.491094, abs=1e-6)
    assert rows[("euclidean", 19)] == pytest.approx(456.284788, abs=1e-6)
    assert rows[("manhattan", 0)] == pytest.approx(3932.169449, abs=1e-6)
    assert rows[("manhattan", 19)] == pytest.approx(3027.801634, abs=1e-6)


def test_resumed_run_equals_unbroken_run(spark, sf001, scratch):
    points = clustering.workspace(spark, sf001).points()
    seeds = clustering.workspace(spark, sf001).seeds("spread")
    whole = fit(points, seeds, "manhattan", iterations=5)
    first = fit(points, seeds, "manhattan", iterations=3, output=f"{scratch}/run")
    saved = read_seed_file(spark, f"{scratch}/run/2/cent")
    rest = fit(points, saved, "manhattan", iterations=2, first_iteration=3)
    assert saved.equals(first.final)
    assert [r[:2] + (r[3],) for r in whole.history_rows() if r[0] >= 3] == \
        [r[:2] + (r[3],) for r in rest.history_rows()]
    assert [c for _, c, _ in rest.cost_rows()] == pytest.approx([c for _, c, _ in whole.cost_rows()][3:], rel=1e-12)


def test_grid_in_one_pass_equals_separate_runs(spark, sf001):
    ws = clustering.workspace(spark, sf001)
    points = ws.points()
    specs = [RunSpec(ws.seeds("close"), "euclidean", 4), RunSpec(ws.seeds("spread"), "manhattan", 3)]
    together = fit_many(points, specs)
    alone = [fit(points, s.seeds, s.metric, s.iterations) for s in specs]
    for a, b in zip(together, alone):
        assert [c for _, c, _ in a.cost_rows()] == pytest.approx([c for _, c, _ in b.cost_rows()], rel=1e-12)
        assert a.final.ids == b.final.ids


def test_ingest_twice_adds_nothing(spark, sf001, scratch):
    lines = clustering.workspace(spark, sf001).table("point_lines")
    first = text_jobs.ingest_lines(lines, scratch).count()
    again = text_jobs.ingest_lines(lines, scratch).count()
    assert first == again > 0


def test_stream_assignment_equals_batch_assignment(spark, sf001, scratch):
    streamed = streaming.stream_assign_points(spark, sf001, output_root=scratch)
    batch = clustering.assign_euclidean(spark, sf001)
    cols = ["point_id", "ingested_at", "cluster_id", "distance"]
    assert_same_rows([tuple(r) for r in streamed.select(*cols).collect()],
                     [tuple(r) for r in batch.select(*cols).collect()])
    again = streaming.stream_assign_points(spark, sf001, output_root=scratch)
    assert again.count() == batch.count()


def test_stream_counts_equal_batch_counts(spark, sf001, scratch):
    got = streaming.stream_cluster_counts_hourly(spark, sf001, output_root=scratch)
    labelled = clustering.assign_euclidean(spark, sf001).join(
        clustering.workspace(spark, sf001).table("vectors").select("point_id", "ingested_at", "event_time")
        .dropDuplicates(["point_id", "ingested_at"]), ["point_id", "ingested_at"])
    want = (labelled.where(F.col("event_time").isNotNull())
            .groupBy(F.window(F.col("event_time").cast("timestamp"), "1 hour").start.alias("window_start"),
                     "cluster_id").count())
    assert_same_rows([tuple(r) for r in got.select("window_start", "cluster_id", "points").collect()],
                     [tuple(r) for r in want.collect()])


def test_stream_restart_is_exactly_once(spark, sf001, scratch):
    # Landing files made up for the test: the sample vectors split into three files by point_id range.
    vec = clustering.workspace(spark, sf001).table("vectors")
    bounds = vec.approxQuantile("point_id", [0.33, 0.66], 0.0)
    parts = [vec.where(F.col("point_id") <= bounds[0]),
             vec.where((F.col("point_id") > bounds[0]) & (F.col("point_id") <= bounds[1])),
             vec.where(F.col("point_id") > bounds[1])]
    landing = f"{scratch}/landing"
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{landing}/batch{i}")
    schema = vec.schema
    seeds = clustering.workspace(spark, sf001).seeds("close")

    def run_once():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(landing)
        streaming.assign_stream(stream, seeds, "euclidean", f"{scratch}/sink", f"{scratch}/rejects",
                                f"{scratch}/ckpt")

    run_once()
    first = spark.read.parquet(f"{scratch}/sink").count()
    parts[2].coalesce(1).write.parquet(f"{landing}/batch2")
    run_once()
    run_once()
    got = spark.read.parquet(f"{scratch}/sink").select("point_id", "ingested_at", "cluster_id", "distance")
    want = clustering.assign_euclidean(spark, sf001)
    assert 0 < first < want.count()
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_streams_keep_no_vectors_between_their_outputs(spark, sf0001, scratch, monkeypatch):
    frame = type(spark.range(1))
    kept, persist = [], frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *a: kept.extend(df.columns) or persist(df, *a))
    assert streaming.stream_assign_points(spark, sf0001, output_root=f"{scratch}/assigned").count()
    assert streaming.stream_ingest_point_lines(spark, sf0001, output_root=f"{scratch}/lines").count()
    assert not {"features", "line"} & set(kept)
