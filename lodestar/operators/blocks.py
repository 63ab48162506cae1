"""Points packed into blocks of similar ones, for passes that read them many times.

Handing points to Python row by row costs more than one assignment, and plain
vectors outgrow the executors' memory, so that every pass reads them from disk.
A block holds up to ``POINTS`` vectors of one width, position by position and
compressed, in one value.  Nothing is left out: rows without a vector are counted.

Each task cuts the points it holds at medians, so those of a block lie close
together.  Beside a block stand its bounds: the range and the sum of each
position.  They tell which centroids can be the nearest to any point between
them.  Where that is a single one, the block joins it as a whole; else only the
centroids in question are compared.  The outcome is that of looking at every point.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, StructField, StructType

from . import kernel
from ..session import ship_package
from .assign import FEATURES, as_double_vectors
from .model import EUCLIDEAN, Centroids

CODEC = "zstd"
POINTS = 512  # in a block at most
GATHERED = 1 << 23  # numbers a task holds while it cuts their points into blocks
COUNTS = ["width", "size", "missing"]  # of a block: numbers in a vector, vectors, rows without one
BOUNDS = "bounds"  # least, largest and summed values by position, squared deviations, largest norm
FEW_CENTROIDS = 5  # up to which a block's points are compared with each one in question


def is_packed(points: DataFrame, features: str = FEATURES) -> bool:
    """Whether ``points`` come from :func:`pack`."""
    return isinstance(points.schema[features].dataType, BinaryType)


def similar(X: np.ndarray) -> list:
    """Row numbers of ``X`` in groups of up to ``POINTS``, halved at the median of the position that varies most."""
    groups, todo = [], [np.arange(len(X))]
    while todo:
        rows = todo.pop()
        if len(rows) <= POINTS:
            groups.append(rows)
            continue
        widest = X[rows[::len(rows) // POINTS]].var(axis=0).argmax()
        half = len(rows) // 2
        order = np.argpartition(X[rows, widest], half)
        todo += [rows[order[:half]], rows[order[half:]]]
    return groups


def bounds_of(X: np.ndarray) -> np.ndarray:
    """What ``BOUNDS`` holds for the points of a block."""
    total = X.sum(axis=0)
    return np.concatenate([X.min(axis=0), X.max(axis=0), total, [((X - total / len(X)) ** 2).sum(), np.abs(X).sum(axis=1).max()]])


def pack(points: DataFrame, by: str | None = None, features: str = FEATURES) -> DataFrame:
    """The vectors of ``points`` in blocks, which steps and runs take like points.

    Blocks keep column ``by``: one block's points are equal in it, so it can still be filtered.
    """
    ship_package(points.sparkSession)
    points = as_double_vectors(points, features)
    kept = [points.schema[by]] if by else []
    schema = StructType([*kept, StructField(features, BinaryType()), *(StructField(c, IntegerType()) for c in COUNTS),
                         StructField(BOUNDS, ArrayType(DoubleType()))])
    types = [pa.binary(), *[pa.int32()] * len(COUNTS), pa.list_(pa.float64())]

    def blocks(col):
        """(block, width, size, missing, bounds) for the vectors of an Arrow column."""
        if col.null_count:
            yield None, 0, 0, col.null_count, None
            col = col.drop_null()
        widths = pc.list_value_length(col)
        for d in pc.unique(widths).to_pylist():
            _, X = kernel.batch_matrix(col.filter(pc.equal(widths, d)), d)
            with np.errstate(all="ignore"):
                usual = (np.abs(X).sum(axis=1) <= kernel.MODERATE) & (d > 0)
            odd = np.flatnonzero(~usual)  # always looked at one by one
            groups = [(odd[start:start + POINTS], False) for start in range(0, len(odd), POINTS)]
            if usual.any():
                places = np.flatnonzero(usual)
                groups += [(places[rows], True) for rows in similar(X[places])]
            for rows, bounded in groups:
                part = X[rows]
                yield (pa.compress(np.ascontiguousarray(part.T).tobytes(), codec=CODEC, asbytes=True), d, len(part), 0,
                       bounds_of(part) if bounded else None)

    def gathered(batches):
        """The batches' columns, several batches at a time."""
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(len(kept)).flatten())
            if size >= GATHERED:
                yield [pa.concat_arrays(c) for c in zip(*(b.columns for b in held))]
                held, size = [], 0
        if held:
            yield [pa.concat_arrays(c) for c in zip(*(b.columns for b in held))]

    def run(batches):
        for *keys, col in gathered(batches):
            groups = [(None, col)]
            if by:
                key = keys[0].dictionary_encode(null_encoding="encode")
                groups = [(key.dictionary.slice(i, 1), col.filter(pc.equal(key.indices, i))) for i in range(len(key.dictionary))]
            for value, part in groups:
                rows = list(blocks(part))
                if rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                    if by:
                        columns.insert(0, value.take(pa.array([0] * len(rows))))
                    yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return points.select(*([by] if by else []), features).mapInArrow(run, schema)


def check_width(batch: pa.RecordBatch, d: int) -> None:
    """Raise WidthError when a block's vectors have another width than ``d``."""
    for width, size in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
        if size and width != d:
            raise kernel.WidthError(f"point of width {width} does not match the centroid width {d}")


def unpack(batch: pa.RecordBatch, d: int):
    """(matrix, rows without a vector) for each block of a batch with columns of features and ``COUNTS``.

    Raises WidthError when a block's vectors have another width than ``d``.
    """
    check_width(batch, d)
    for block, width, size, missing in zip(batch.column(0), *(c.to_pylist() for c in batch.columns[1:])):
        raw = pa.decompress(block.as_buffer(), 8 * width * size, codec=CODEC) if size and width else b""
        yield np.frombuffer(raw).reshape(d, size).T, missing


class BlockStep:
    """Running totals of one model, to which blocks are added as a whole or point by point."""

    def __init__(self, model: Centroids, metric: str, totals: kernel.StepTotals):
        self.centers, self.metric, self.totals = model.centers, metric, totals
        self.search = kernel.NearestSearch([model.centers], [metric])
        with np.errstate(all="ignore"):
            norms = np.abs(self.centers).sum(axis=1)
        self.usual = np.flatnonzero(norms <= kernel.MODERATE)
        self.norms = norms[self.usual]

    def _apart(self, difference: np.ndarray) -> np.ndarray:
        """What each position adds to a distance, in place."""
        return np.multiply(difference, difference, out=difference) if self.metric == EUCLIDEAN else np.abs(difference, out=difference)

    def possible(self, low: np.ndarray, high: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """(blocks, k): whether the centroid can be the nearest to a point between ``low`` and ``high``.

        None can where the bounds tell nothing, as points or centroids are too far away.

        How much farther one centroid is than another changes in one direction
        along each position, so it is least at one end of the position's range.
        """
        found = np.zeros((len(low), len(self.centers)), dtype=bool)
        if not len(self.usual):
            return found
        C = self.centers[self.usual]
        slack = 16 * (C.shape[1] + 8) * np.finfo(np.float64).eps  # of rounding, here and in the points' distances
        step = max(1, kernel.DISTANCE_BLOCK // C.size)
        for start in range(0, len(low), step):
            part = slice(start, start + step)
            a, z = low[part, None], high[part, None]
            first = self._apart((a + z) / 2 - C).sum(axis=2).argmin(axis=1)
            every = np.arange(len(first))
            a, z = self._apart(a - C), self._apart(z - C)
            a -= a[every, first][:, None]
            z -= z[every, first][:, None]
            size = norm[part, None] + self.norms + self.norms[first][:, None]
            close = np.minimum(a, z, out=a).sum(axis=2) <= slack * (size * size if self.metric == EUCLIDEAN else size)
            found[part, self.usual] = close & (norm[part, None] <= self.search.reach[0])
        return found

    def add_whole(self, place: np.ndarray, size: np.ndarray, total: np.ndarray, squares: np.ndarray) -> None:
        """Add blocks to the clusters at ``place``; under L1 their cost is left to :meth:`add_cost`."""
        if not len(place):
            return
        k, totals = len(self.centers), self.totals
        totals.count += np.bincount(place, weights=size, minlength=k).astype(np.int64)
        totals.sums += kernel.member_sums(total, place, k)
        if self.metric == EUCLIDEAN:
            off = total / size[:, None] - self.centers[place]
            totals.cost += np.bincount(place, weights=squares + size * (off * off).sum(axis=1), minlength=k)

    def add_cost(self, columns: np.ndarray, place: int) -> None:
        """Add the points' cost to the cluster that they all join."""
        self.totals.cost[place] += self._apart(columns - self.centers[place][:, None]).sum()

    def add_points(self, X: np.ndarray, places: np.ndarray) -> None:
        """Add each point to the nearest of the centroids at ``places``, or of all if there are none."""
        if 0 < len(places) <= FEW_CENTROIDS and len(X) > 1 and self._add_nearest(X, places):
            return
        [(idx, best)] = self.search.find(X)
        self.totals.add(X, idx, kernel.point_cost(best, self.metric))

    def _add_nearest(self, X: np.ndarray, places: np.ndarray) -> bool:
        """Compare the points with each centroid at ``places``; False, with nothing added, if a distance isn't finite."""
        columns, apart = X.T, np.empty(X.T.shape)
        dist = np.empty((len(places), len(X)))
        with np.errstate(all="ignore"):
            for place, of_centre in zip(places, dist):
                np.subtract(columns, self.centers[place][:, None], out=apart)
                np.add.reduce(self._apart(apart), axis=0, out=of_centre)  # position by position
            if self.metric == EUCLIDEAN:
                np.sqrt(dist, out=dist)
        best, last = dist.min(axis=0), np.zeros(len(X), dtype=bool)
        if not np.isfinite(dist).all():
            return False
        members = dist == best
        for at in range(len(places) - 1, -1, -1):  # of equal distances the highest cluster's counts
            members[at] &= ~last
            last |= members[at]
        members = members.astype(np.float64)
        totals = self.totals
        totals.count[places] += members.sum(axis=1).astype(np.int64)
        totals.cost[places] += members @ kernel.point_cost(best, self.metric)
        totals.sums[places] += members @ X
        return True


def add_blocks(batch: pa.RecordBatch, steps: list, d: int) -> None:
    """Add the blocks of a batch with columns of features, ``COUNTS`` and ``BOUNDS`` to each step's totals."""
    size, bounds = batch.column(2).to_numpy(), batch.column(4)
    bounded = bounds.is_valid().to_numpy(zero_copy_only=False)
    check_width(batch, d)
    low, high, total, rest = np.split(bounds.flatten().to_numpy().reshape(-1, 3 * d + 2), [d, 2 * d, 3 * d], axis=1)
    to_read = ~bounded
    decided = []  # for each step: the centroids in question by block, and whether it is a single one
    for step in steps:
        possible = np.zeros((len(size), len(step.centers)), dtype=bool)
        possible[bounded] = step.possible(low, high, rest[:, 1])
        single = possible.sum(axis=1) == 1
        known = single[bounded]
        step.add_whole(possible[single].argmax(axis=1) if single.any() else np.zeros(0, dtype=np.int64),
                       size[single], total[known], rest[known, 0])
        decided.append((possible, single))
        to_read |= ~single | (step.metric != EUCLIDEAN)
    places = np.flatnonzero(to_read)
    for at, (X, missing) in zip(places, unpack(batch.select(range(4)).take(pa.array(places)), d)):
        for step, (possible, single) in zip(steps, decided):
            step.totals.unassigned += missing
            if not single[at]:
                if len(X):
                    step.add_points(X, np.flatnonzero(possible[at]))
            elif step.metric != EUCLIDEAN:
                step.add_cost(X.T, possible[at].argmax())
