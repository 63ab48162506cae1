"""Nearest centroids found by rough distances are those of the full distance matrix."""

import numpy as np
import pytest
from lodestar.operators import kernel

METRICS = ("euclidean", "manhattan")


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(3)
    X = rng.exponential(1, (5000, 7)) * rng.choice([0, 1, 900], (5000, 7))
    X[::50, 2], X[1::50, 3], X[2::50, 4], X[3::50, 5] = np.nan, np.inf, 1e200, -1e17
    X[4::50] = np.round(X[4::50])
    return X


def same(found, X, C, metric):
    idx, best = kernel.nearest(kernel.distance_matrix(X, C, metric))
    return np.array_equal(found[0], idx) and np.array_equal(found[1], best, equal_nan=True)


def test_equals_the_full_matrix(points):
    usual = points[4:400:50]
    models = [usual[:1], usual, np.vstack([usual, usual]), usual + 1e-12, np.vstack([usual, np.full((1, 7), 1e200)]),
              np.full((2, 7), 1e200), np.vstack([usual[:2], np.full((1, 7), np.inf)]), points[3:104:50], np.zeros((0, 7))]
    centers, metrics = [C for C in models for _ in METRICS], [m for _ in models for m in METRICS]
    search = kernel.NearestSearch(centers, metrics)
    for X in (points, points[:1], points[:0], points[10:13]):
        for found, C, metric in zip(search.find_all(X), centers, metrics):
            assert same(found, X, C, metric)


def test_clear_points_take_no_full_matrix(points, monkeypatch):
    measured, full = [], kernel.few_distances
    monkeypatch.setattr(kernel, "few_distances", lambda X, C, metric: measured.append(len(X)) or full(X, C, metric))
    usual = points[(np.abs(points) < 1e5).all(axis=1)]
    kernel.NearestSearch([usual[:10]] * 2, METRICS).find_all(usual)
    assert sum(measured) < len(usual) / 10


def test_members_are_added_up_for_few_and_many_clusters(points):
    X = np.nan_to_num(points, posinf=0)
    for k in (5, kernel.ONE_PRODUCT + 5):
        idx = np.arange(len(X)) % (k - 1)
        sums = kernel.member_sums(X, idx, k)
        assert np.allclose(sums, [X[idx == c].sum(axis=0) for c in range(k)], rtol=1e-12)
