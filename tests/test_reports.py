"""Jobs without reference SQL, checked against brute-force NumPy versions or their laws."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows
from lodestar.jobs import clustering, reports, text_jobs
from lodestar.streaming import jobs as streaming


@pytest.fixture(scope="module")
def vectors(sf001):
    return pq.read_table(os.path.join(sf001, "vectors.parquet")).to_pylist()


def nearest_two(X, C):
    d = np.zeros((len(X), len(C)))
    for j, c in enumerate(C):
        for i in range(X.shape[1]):
            with np.errstate(all="ignore"):
                d[:, j] += (X[:, i] - c[i]) ** 2
    return np.sqrt(d)


def test_stream_ingest_equals_batch_ingest(spark, sf001, scratch):
    streamed = streaming.stream_ingest_point_lines(spark, sf001, output_root=f"{scratch}/s")
    batch = text_jobs.ingest_point_lines(spark, sf001, output_root=f"{scratch}/b")
    cols = ["file_name", "line_no", "features"]
    assert_same_rows([tuple(r) for r in streamed.select(*cols).collect()],
                     [tuple(r) for r in batch.select(*cols).collect()])


def test_two_nearest_reports_match_brute_force(spark, sf001, vectors):
    model = clustering.workspace(spark, sf001).run("euclidean", "close").final
    rows = [v for v in vectors if v["features"] is not None]
    X = np.array([v["features"] for v in rows])
    d = nearest_two(X, model.centers)
    fin = np.isfinite(d)
    k = len(model.ids)
    masked = np.where(fin, d, np.inf)
    first = k - 1 - np.argmin(masked[:, ::-1], axis=1)
    other = masked.copy()
    other[np.arange(len(X)), first] = np.inf
    second = k - 1 - np.argmin(other[:, ::-1], axis=1)
    keep = fin.sum(axis=1) >= 2
    ids = np.array(model.ids)
    want = [(rows[i]["point_id"], rows[i]["ingested_at"], int(ids[first[i]]), int(ids[second[i]]),
             float(other[i, second[i]] - masked[i, first[i]])) for i in np.nonzero(keep)[0]]
    got = reports.nearest_two_margin(spark, sf001).collect()
    assert_same_rows([tuple(r) for r in got], want)
    sil = {r.cluster_id: r for r in reports.simplified_silhouette(spark, sf001).collect()}
    a, b = masked[keep, first[keep]], other[keep, second[keep]]
    s = np.where((a == 0) & (b == 0), 0.0, (b - a) / np.maximum(a, b))
    assert sil[None].members == int(keep.sum())
    assert sil[None].silhouette == pytest.approx(float(s.mean()), rel=1e-9)


def test_outliers_match_brute_force(spark, sf001, vectors):
    model = clustering.workspace(spark, sf001).run("euclidean", "close").final
    seen, rows = set(), []
    for v in vectors:
        key = (v["point_id"], v["ingested_at"])
        if v["features"] is None or key in seen:
            continue
        seen.add(key)
        rows.append(v)
    d = nearest_two(np.array([v["features"] for v in rows]), model.centers)
    masked = np.where(np.isfinite(d), d, np.inf)
    best = masked.min(axis=1)
    order = sorted((i for i in range(len(rows)) if np.isfinite(best[i])),
                   key=lambda i: (-best[i], rows[i]["point_id"], rows[i]["ingested_at"]))[:1000]
    got = sorted(reports.outlier_points(spark, sf001).collect(), key=lambda r: r.rank_no)
    assert [r.point_id for r in got] == [rows[i]["point_id"] for i in order]
    assert [r.distance for r in got] == pytest.approx([float(best[i]) for i in order], rel=1e-12)


def test_cost_by_source_adds_up_to_final_cost(spark, sf001):
    totals = {r.metric: r.final_cost for r in clustering.score_final_centroids(spark, sf001).collect()}
    rows = reports.final_cost_by_source(spark, sf001).collect()
    for metric, total in totals.items():
        assert sum(r.cost for r in rows if r.metric == metric) == pytest.approx(total, rel=1e-9)
    assert sum(r.points for r in rows if r.metric == "euclidean") == \
        clustering.workspace(spark, sf001).table("vectors").count()


def test_cost_change_report_follows_the_cost_curve(spark, sf001):
    costs = {}
    for r in clustering.cost_history(spark, sf001).collect():
        costs.setdefault(r.metric, {})[r.iteration] = r.cost
    got = {(r.metric, r.iteration): r for r in clustering.cost_change_report(spark, sf001).collect()}
    for metric, curve in costs.items():
        low = min(curve.values())
        for i in range(1, len(curve)):
            r = got[(metric, i)]
            change = curve[i] - curve[i - 1]
            assert r.change == change and r.relative == change / curve[i - 1]
            assert r.rose == (change > 1e-9 * abs(curve[i - 1]))
            assert r.lowest == (abs(curve[i] - low) <= 1e-12 * abs(low))


def test_top_distinct_takes_one_row_of_many_repeats(spark):
    far, others = [(1, 9.0)] * 3000, [(i, float(i % 8)) for i in range(2, 400)]
    df = spark.createDataFrame(far + others, "id long, distance double").repartition(7)
    order = [("distance", "descending"), ("id", "ascending")]
    found = [(r.id, r.distance) for r in reports.top_distinct(df, ["id"], order, 60).collect()]
    assert found == sorted({*far, *others}, key=lambda r: (-r[1], r[0]))[:60]
    assert reports.top_distinct(df.limit(0), ["id"], order, 60).count() == 0
