"""Vectorised nearest-centroid arithmetic applied to Arrow batches inside tasks.

Spark hands each task its rows as Arrow record batches (``mapInArrow``); a
batch's ``features`` list column becomes an (m, d) NumPy matrix without a
copy.  Distances to all k centroids are computed for the whole batch at
once, adding one dimension at a time so every distance is summed in
position order, which keeps near ties stable.

Rules shared by every operator:

* Euclidean distance is the square root of the summed squared differences,
  and a point's Euclidean cost is that root squared again; Manhattan
  distance and cost are the summed absolute differences.
* NaN or infinite distances never win.  A point without any finite distance
  (or with null features) joins no cluster.
* Ties go to the highest cluster id.
* A point whose width differs from the centroids', or that holds a null
  element, fails the job.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .model import EUCLIDEAN, Centroids


DISTANCE_BLOCK = 1 << 17  # distances worked on at a time
ONE_PRODUCT = 64  # clusters up to which members are added up by one matrix product
POINTS = 2048  # in a block of them at most
MODERATE = 1e15  # norm up to which rough distances are used; they can't overflow


class WidthError(ValueError):
    """A point does not have the centroids' width."""


def batch_matrix(col, d: int):
    """(valid_mask, X) for a list<double> Arrow column; X holds the valid rows.

    Raises WidthError when a non-null vector has another width than ``d`` or
    holds a null element.
    """
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    n = len(col)
    if col.null_count == n:
        return np.zeros(n, dtype=bool), np.zeros((0, d))
    valid = np.ones(n, dtype=bool) if col.null_count == 0 else col.is_valid().to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(col).to_numpy(zero_copy_only=False)
    widths = lengths[valid]
    if widths.size and (widths.min() != d or widths.max() != d):
        bad = int(widths[widths != d][0])
        raise WidthError(f"point of width {bad} does not match the centroid width {d}")
    values = col.flatten()
    if values.null_count:
        raise WidthError("point holds a null element")
    X = values.to_numpy(zero_copy_only=False).reshape(-1, d) if d else np.zeros((int(valid.sum()), 0))
    return valid, X


def distance_matrix(X: np.ndarray, C: np.ndarray, metric: str) -> np.ndarray:
    """(m, k) distances between the rows of X and the rows of C, summed in position order.

    Held centroid by centroid, so that each addition runs along many points.
    """
    m, d = X.shape
    k = C.shape[0]
    acc = np.zeros((k, m))
    if m == 0 or k == 0:
        return acc.T
    l2 = metric == EUCLIDEAN
    block = max(256, DISTANCE_BLOCK // k)
    with np.errstate(all="ignore"):
        for start in range(0, m, block):
            columns = np.ascontiguousarray(X[start:start + block].T)
            part = acc[:, start:start + block]
            t = np.empty(part.shape)
            for i in range(d):
                np.subtract(columns[i], C[:, i, None], out=t)
                if l2:
                    np.multiply(t, t, out=t)
                else:
                    np.abs(t, out=t)
                part += t
        if l2:
            np.sqrt(acc, out=acc)
    return acc.T


def few_distances(X: np.ndarray, C: np.ndarray, metric: str) -> np.ndarray:
    """The same matrix for few points, all positions at once."""
    if X.size * len(C) > DISTANCE_BLOCK or len(X) * len(C) == 1:  # NumPy adds a single column in another order
        return distance_matrix(X, C, metric)
    with np.errstate(all="ignore"):
        apart = np.subtract(X.T[:, None], C.T[:, :, None], order="C")
        if metric == EUCLIDEAN:
            return np.sqrt(np.add.reduce(apart * apart, axis=0)).T
        return np.add.reduce(np.abs(apart), axis=0).T


def nearest(dist: np.ndarray):
    """(index, distance) of the nearest finite centroid per row; index -1 when none.

    Among equal distances the highest column wins.
    """
    m, k = dist.shape
    if k == 0:
        return np.full(m, -1, dtype=np.int64), np.full(m, np.nan)
    finite = np.isfinite(dist)
    masked = np.where(finite, dist, np.inf)
    idx = (k - 1) - np.argmin(masked[:, ::-1], axis=1)
    ok = finite.any(axis=1)
    best = masked[np.arange(m), idx]
    return np.where(ok, idx, -1).astype(np.int64), np.where(ok, best, np.nan)


def second_nearest(dist: np.ndarray, first: np.ndarray):
    """(index, distance) of the nearest finite centroid other than ``first``; -1 when none."""
    m, k = dist.shape
    if k < 2:
        return np.full(m, -1, dtype=np.int64), np.full(m, np.nan)
    other = dist.copy()
    rows = np.arange(m)
    has_first = first >= 0
    other[rows[has_first], first[has_first]] = np.nan
    return nearest(other)


def point_cost(best: np.ndarray, metric: str) -> np.ndarray:
    """A point's cost from its nearest distance: the root squared for Euclidean."""
    with np.errstate(all="ignore"):
        return best * best if metric == EUCLIDEAN else best


class NearestSearch:
    """Nearest centroids of points under several models, as :func:`nearest` finds them in a distance matrix.

    Rough distances to the centroids of all models come first: from a matrix
    product for Euclidean distance, in single precision for Manhattan.  Their
    error is bounded, so they decide for nearly all points; where rounding
    could hide the nearest centroid, the point's distances are worked out in full.
    Distances given back are always the exact sums.
    """

    def __init__(self, centers, metrics):
        self.centers, self.metrics = list(centers), list(metrics)
        self.apart = np.empty(0)  # room for a block's differences, used again for each model
        self.rough = []  # per metric: its models' places in the stack, and what rough distances need
        self.reach = np.zeros(len(self.centers))  # norm up to which a point's rough distances hold
        self.columns = [None] * len(self.centers)  # of each model, with zeros for what is too far for rough distances
        for metric in dict.fromkeys(self.metrics):
            numbers = [no for no, m in enumerate(self.metrics) if m == metric]
            with np.errstate(all="ignore"):
                norms = [vector_norms(self.centers[no].T, metric) for no in numbers]
                for no, norm in zip(numbers, norms):
                    self.columns[no] = np.where(norm <= MODERATE, self.centers[no].T, 0.0)
                    near, far = norm[norm <= MODERATE], norm[~(norm <= MODERATE)]
                    if len(near):  # points within reach are nearer to one of these than to any far centroid
                        beyond = np.where(np.isnan(far), np.inf, far).min(initial=np.inf)
                        self.reach[no] = min(MODERATE, (beyond - near.min()) / 4)
            ends = np.cumsum([len(n) for n in norms])
            stack, norm = np.concatenate([self.centers[no] for no in numbers]), np.concatenate(norms)
            far = ~(norm <= MODERATE)
            stack, norm = np.where(far[:, None], 0.0, stack), np.where(far, 0.0, norm)
            d = stack.shape[1]
            if metric == EUCLIDEAN:
                slack = 8 * (d + 8) * np.finfo(np.float64).eps
                size = norm * norm
                scaled, low = -2 * stack, size * (1 - slack)
            else:
                slack = 4 * (d + 8) * float(np.finfo(np.float32).eps)
                size = norm
                scaled, low = stack.astype(np.float32), -size * slack
            low[far] = np.inf
            places = [(no, slice(end - len(n), end)) for no, n, end in zip(numbers, norms, ends)]
            self.rough.append((metric, places, scaled, low.astype(scaled.dtype)[:, None],
                               (2 * slack * size).astype(scaled.dtype)[:, None], 2 * slack))

    def blocks(self, X: np.ndarray):
        """Cut ``X`` so that a block's rough distances stay in the processor's cache."""
        most = max((len(low) for _, _, _, low, _, _ in self.rough), default=1)
        size = int(np.clip(DISTANCE_BLOCK // max(1, most), 256, POINTS))
        for start in range(0, len(X), size):
            yield X[start:start + size]

    def find_all(self, X: np.ndarray) -> list:
        """As :meth:`find`, block by block."""
        found = [self.find(block) for block in self.blocks(X)] or [self.find(X)]
        return [tuple(map(np.concatenate, zip(*of_model))) for of_model in zip(*found)]

    def find(self, X: np.ndarray) -> list:
        """(index, distance) of the nearest finite centroid per row for each model; index -1 when none."""
        found = [None] * len(self.centers)
        columns = np.ascontiguousarray(X.T)
        if self.apart.size < columns.size:
            self.apart = np.empty(columns.size)
        with np.errstate(all="ignore"):
            for metric, places, scaled, low, width, slack in self.rough:
                norm = vector_norms(columns, metric)
                if metric == EUCLIDEAN:
                    rough = scaled @ columns
                    rough += low
                    margin = slack * norm * norm
                else:
                    rough = summed_differences(columns.astype(np.float32), scaled)
                    rough += low
                    margin = slack * norm
                upper = rough + width
                for no, place in places:
                    found[no] = self._decide(no, X, columns, norm, rough[place], upper[place], margin)
        return found

    def _decide(self, no, X, columns, norm, rough, upper, margin):
        C, metric = self.centers[no], self.metrics[no]
        if not len(C):
            return np.full(len(X), -1, dtype=np.int64), np.full(len(X), np.nan)
        one = (rough <= upper.min(axis=0) + margin).astype(np.float64)
        count, place = np.stack([np.ones(len(C)), np.arange(len(C))]) @ one
        unclear = np.flatnonzero(~((count == 1) & (norm <= self.reach[no]) & (len(X) > 1)))
        idx = place.astype(np.int64)
        apart = self.apart[:len(columns) * len(X)].reshape(columns.shape)
        np.matmul(self.columns[no], one, out=apart)  # the one possible centroid of each point
        np.subtract(columns, apart, out=apart)
        if metric == EUCLIDEAN:
            np.multiply(apart, apart, out=apart)
        else:
            np.abs(apart, out=apart)
        best = apart.sum(axis=0)  # adds position by position
        if metric == EUCLIDEAN:
            np.sqrt(best, out=best)
        if len(unclear):
            idx[unclear], best[unclear] = nearest(few_distances(X[unclear], C, metric))
        return idx, best


def vector_norms(columns: np.ndarray, metric: str) -> np.ndarray:
    """Norm under ``metric`` of each column's vector."""
    if metric == EUCLIDEAN:
        return np.sqrt(np.einsum("ij,ij->j", columns, columns))
    return np.abs(columns).sum(axis=0)


def summed_differences(columns: np.ndarray, C: np.ndarray) -> np.ndarray:
    """(k, m) summed absolute differences between the rows of C and the points in ``columns``."""
    total = np.empty((len(C), columns.shape[1]), dtype=columns.dtype)
    apart, ones = np.empty_like(columns), np.ones(len(columns), dtype=columns.dtype)
    for centre, sums in zip(C, total):
        np.subtract(columns, centre[:, None], out=apart)
        np.abs(apart, out=apart)
        np.dot(ones, apart, out=sums)
    return total


def member_sums(X: np.ndarray, idx: np.ndarray, k: int) -> np.ndarray:
    """(k, d) element sums of the rows of X by their index."""
    if k > ONE_PRODUCT:
        present, starts = np.unique(np.sort(idx), return_index=True)
        sums = np.zeros((k, X.shape[1]))
        sums[present] = np.add.reduceat(X[np.argsort(idx, kind="stable")], starts, axis=0)
        return sums
    return (np.arange(k)[:, None] == idx).astype(np.float64) @ X


class StepTotals:
    """Per-cluster running totals for one model over the batches of a task."""

    def __init__(self, model: Centroids):
        self.model = model
        self.count = np.zeros(model.k, dtype=np.int64)
        self.cost = np.zeros(model.k)
        self.sums = np.zeros((model.k, model.d))
        self.unassigned = 0

    def add(self, X: np.ndarray, idx: np.ndarray, cost: np.ndarray, missing: int = 0):
        ok = idx >= 0
        self.unassigned += int(missing + (~ok).sum())
        if not ok.any():
            return
        j = idx[ok]
        k = self.model.k
        self.count += np.bincount(j, minlength=k)
        self.cost += np.bincount(j, weights=cost[ok], minlength=k)
        self.sums += member_sums(X if ok.all() else X[ok], j, k)

    def rows(self, model_no: int):
        """Partial rows: one per cluster with members, plus one (cluster null) for the unassigned."""
        out = []
        for pos in np.nonzero(self.count)[0]:
            out.append((model_no, int(self.model.ids[pos]), int(self.count[pos]), float(self.cost[pos]),
                        self.sums[pos].tolist()))
        if self.unassigned:
            out.append((model_no, None, self.unassigned, None, None))
        return out


STEP_SCHEMA = "model int, cluster_id int, n long, cost double, sums array<double>"


def step_rows_to_batch(rows) -> pa.RecordBatch:
    cols = list(zip(*rows)) if rows else [[], [], [], [], []]
    return pa.RecordBatch.from_arrays([
        pa.array(cols[0], type=pa.int32()),
        pa.array(cols[1], type=pa.int32()),
        pa.array(cols[2], type=pa.int64()),
        pa.array(cols[3], type=pa.float64()),
        pa.array(cols[4], type=pa.list_(pa.float64())),
    ], names=["model", "cluster_id", "n", "cost", "sums"])


class PartialTotals:
    """Adds up partial rows by model and cluster."""

    def __init__(self, d: int):
        self.d = d
        self.slots: dict = {}  # (model, cluster id or None for the unassigned) -> row of the arrays below
        self.count = np.zeros(0, dtype=np.int64)
        self.cost = np.zeros(0)
        self.sums = np.zeros((0, d))

    def add(self, batch: pa.RecordBatch) -> None:
        model, cluster, n, cost, sums = batch.columns
        keys = zip(model.to_pylist(), cluster.to_pylist())
        slot = np.array([self.slots.setdefault(key, len(self.slots)) for key in keys], dtype=np.int64)
        new = len(self.slots) - len(self.count)
        self.count = np.concatenate([self.count, np.zeros(new, dtype=np.int64)])
        self.cost = np.concatenate([self.cost, np.zeros(new)])
        self.sums = np.concatenate([self.sums, np.zeros((new, self.d))])
        np.add.at(self.count, slot, n.to_numpy())
        np.add.at(self.cost, slot, cost.fill_null(0.0).to_numpy())
        members = sums.is_valid().to_numpy(zero_copy_only=False)
        np.add.at(self.sums, slot[members], sums.flatten().to_numpy().reshape(-1, self.d))

    def to_batch(self) -> pa.RecordBatch:
        """One row per model and cluster; the unassigned have null cost and sums."""
        return step_rows_to_batch([
            (model, cluster, int(self.count[i]), None, None) if cluster is None else
            (model, cluster, int(self.count[i]), float(self.cost[i]), self.sums[i].tolist())
            for (model, cluster), i in self.slots.items()])


def group_codes(col, keys: list) -> np.ndarray:
    """Index into ``keys`` for every value of a column (null matches a None key); -1 if absent."""
    present = [k for k in keys if k is not None]
    idx = pc.index_in(col, value_set=pa.array(present, type=col.type)) if present else None
    codes = np.full(len(col), -1, dtype=np.int64)
    if idx is not None:
        pos = idx.to_numpy(zero_copy_only=False)
        found = ~np.isnan(pos.astype(np.float64)) if idx.null_count else np.ones(len(col), bool)
        where = [keys.index(k) for k in present]
        mapping = np.asarray(where, dtype=np.int64)
        codes[found] = mapping[pos[found].astype(np.int64)]
    if None in keys and col.null_count:
        codes[~col.is_valid().to_numpy(zero_copy_only=False)] = keys.index(None)
    return codes


class GroupedModels:
    """Several models, one per group, padded to a common k so one batch is scored at once.

    Padded centroid slots are NaN, so their distances are NaN and never win.
    """

    def __init__(self, models):
        self.models = list(models)
        self.kmax = max((m.k for m in self.models), default=0)
        d = self.models[0].d if self.models else 0
        self.centers = np.full((len(self.models), self.kmax, d), np.nan)
        self.ids = np.full((len(self.models), self.kmax), -1, dtype=np.int64)
        for g, m in enumerate(self.models):
            self.centers[g, :m.k] = m.centers
            self.ids[g, :m.k] = np.asarray(m.ids, dtype=np.int64)

    def nearest(self, X: np.ndarray, codes: np.ndarray, metric: str):
        """(slot, distance) of each row's nearest centroid within its own group's model."""
        m, d = X.shape
        acc = np.zeros((m, self.kmax))
        if m == 0 or self.kmax == 0:
            return np.full(m, -1, dtype=np.int64), np.full(m, np.nan)
        l2 = metric == EUCLIDEAN
        with np.errstate(all="ignore"):
            for i in range(d):
                t = X[:, i, None] - self.centers[codes, :, i]
                if l2:
                    np.multiply(t, t, out=t)
                else:
                    np.abs(t, out=t)
                acc += t
            if l2:
                np.sqrt(acc, out=acc)
        return nearest(acc)


def grouped_totals(X: np.ndarray, codes: np.ndarray, slot: np.ndarray, cost: np.ndarray, groups: int, kmax: int):
    """(count, cost, sums) per (group, slot) as arrays of shape (groups*kmax,) and (groups*kmax, d)."""
    ok = slot >= 0
    key = codes[ok] * kmax + slot[ok]
    size = groups * kmax
    count = np.bincount(key, minlength=size)
    costs = np.bincount(key, weights=cost[ok], minlength=size)
    Xo = X[ok]
    sums = np.zeros((size, X.shape[1]))
    for i in range(X.shape[1]):
        sums[:, i] = np.bincount(key, weights=Xo[:, i], minlength=size)
    return count, costs, sums
