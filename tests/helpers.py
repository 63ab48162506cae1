"""Comparison helpers: multiset equality of result rows with a tolerance on doubles."""

from __future__ import annotations

import math


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return (3, tuple(_key(x) for x in v))
    return (4, str(v))


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(result, columns):
    return [tuple(r[c] for c in columns) for r in result]


def assert_same_rows(got, want, rel=1e-9):
    """``got`` and ``want`` hold the same rows (as multisets), doubles within ``rel``."""
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted(got, key=lambda r: tuple(_key(x) for x in r))
    w = sorted(want, key=lambda r: tuple(_key(x) for x in r))
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
