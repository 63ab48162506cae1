import numpy as np
from lodestar.llm import vector_search
from pyspark.sql import functions as F


def brute(ids, vectors, k):
    found = {}
    for i, v in zip(ids, vectors):
        if i % 20 == 0:
            order = sorted((-(float((v * w).sum())), j) for j, w in zip(ids, vectors) if j != i)
            found[i] = [j for _, j in order[:k]]
    return found


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 1_000)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 60)
    monkeypatch.setattr(vector_search, "LEAST", 300)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2500, 24))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest_vectors(rows, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9
    expected = brute(range(2500), vectors, 10)
    assert found.keys() == expected.keys() and all(len(f) == 10 for f in found.values())
    assert np.mean([len({*found[q]} & {*expected[q]}) / 10 for q in expected]) >= 0.9


def test_odd_rows(spark):
    good = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [2.0, 1.0]), (3, [-1.0, 0.0])]
    odd = [(20, None), (40, [0.0, 0.0]), (60, [1.0, None]), (80, [float("nan"), 1.0]), (100, [float("inf"), 1.0]), (120, []),
           (None, [1.0, 1.0]), (140, [1.0, 2.0, 3.0])]
    rows = spark.createDataFrame([(i, v, 0) for i, v in good + odd], "vec_id long, embedding array<double>, row int")
    found = vector_search.nearest_vectors(rows, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]
    assert vector_search.nearest_vectors(rows.limit(0), F.col("vec_id") % 20 == 0).count() == 0
