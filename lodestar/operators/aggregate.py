"""The Lloyd step: assignment, centroid update and cost in one pass over the points.

Each task assigns its points and keeps running per-cluster totals (member
count, cost, element sums), emitting one row per cluster at the end.  Only
those partial rows are shuffled (k per task and model, independent of the
number of points), dealt by (model, cluster_id), and a second Arrow pass adds
them up.
Nothing is grouped per point, so a cluster or a feed holding a third of all
points costs no more than any other.

Several models can be stepped in the same pass, either all over every
point (a grid of runs) or one per group of points (a run per feed).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import kernel
from .assign import FEATURES, as_double_vectors
from .blocks import BOUNDS, COUNTS, BlockStep, add_blocks, is_packed
from ..session import ship_package
from .model import Centroids, as_model, check_model_size, normalize_metric


def _partials(points: DataFrame, models, metric, features: str, group_col: str | None,
              group_keys) -> DataFrame:
    models = [as_model(m) for m in models]
    metrics = [normalize_metric(m) for m in (metric if isinstance(metric, (list, tuple)) else [metric] * len(models))]
    check_model_size(points.sparkSession, models)
    ship_package(points.sparkSession)
    packed = is_packed(points, features)
    points = points if packed else as_double_vectors(points, features)
    d = models[0].d if models else 0
    keys = list(group_keys) if group_col else None
    grouped = kernel.GroupedModels(models) if group_col and not packed else None
    if group_col and len(set(metrics)) != 1:
        raise ValueError("per-group steps use one metric for every group")
    group_metric = metrics[0] if metrics else None

    def run_blocks(batches):
        totals = [kernel.StepTotals(m) for m in models]
        steps = [BlockStep(*of) for of in zip(models, metrics, totals)]
        for batch in batches:
            if group_col is None:
                add_blocks(batch, steps, d)
                continue
            codes = kernel.group_codes(batch.column(5), keys)
            for code in np.unique(codes[codes >= 0]):
                add_blocks(batch.filter(pa.array(codes == code)), [steps[code]], d)
        yield kernel.step_rows_to_batch([row for no, tot in enumerate(totals) for row in tot.rows(no)])

    def run(batches):
        totals = [kernel.StepTotals(m) for m in models]
        search = kernel.NearestSearch([m.centers for m in models], metrics) if group_col is None else None

        def add(X, missing):
            for tot in totals:
                tot.unassigned += missing
            for block in search.blocks(X):
                for met, tot, (idx, best) in zip(metrics, totals, search.find(block)):
                    tot.add(block, idx, kernel.point_cost(best, met))

        for batch in batches:
            col = batch.column(batch.schema.get_field_index(features))
            valid, X = kernel.batch_matrix(col, d)
            if group_col is None:
                add(X, int((~valid).sum()))
            else:
                codes = kernel.group_codes(batch.column(batch.schema.get_field_index(group_col)), keys)
                known = codes >= 0
                missing_rows = known & ~valid
                if missing_rows.any():
                    for code, n_missing in zip(*np.unique(codes[missing_rows], return_counts=True)):
                        totals[code].unassigned += int(n_missing)
                sel = known[valid]
                Xg, cg = X[sel], codes[valid][sel]
                slot, best = grouped.nearest(Xg, cg, group_metric)
                cost = kernel.point_cost(best, group_metric)
                unassigned = np.bincount(cg[slot < 0], minlength=len(models))
                count, costs, sums = kernel.grouped_totals(Xg, cg, slot, cost, len(models), grouped.kmax)
                for g, tot in enumerate(totals):
                    k = models[g].k
                    block = slice(g * grouped.kmax, g * grouped.kmax + k)
                    tot.count += count[block]
                    tot.cost += costs[block]
                    tot.sums += sums[block]
                    tot.unassigned += int(unassigned[g])
        out = []
        for no, tot in enumerate(totals):
            out.extend(tot.rows(no))
        yield kernel.step_rows_to_batch(out)

    group = [] if group_col is None else [group_col]
    if packed:
        return points.select(features, *COUNTS, BOUNDS, *group).mapInArrow(run_blocks, kernel.STEP_SCHEMA)
    return points.select(*group, features).mapInArrow(run, kernel.STEP_SCHEMA)


def combine_totals(partials: DataFrame, d: int) -> DataFrame:
    """(model, cluster_id, n, cost, sums) totals from the partial rows of each task.

    The rows of a cluster meet in one partition and are added as they arrive,
    so a task holds one total for each of its clusters.
    """

    def run(batches):
        totals = kernel.PartialTotals(d)
        for batch in batches:
            totals.add(batch)
        yield totals.to_batch()

    return partials.repartition("model", "cluster_id").mapInArrow(run, kernel.STEP_SCHEMA)


def _collect_totals(points: DataFrame, models, metric, features, group_col=None, group_keys=None) -> list:
    """The totals of one pass: k + 1 rows a model at most."""
    return combine_totals(_partials(points, models, metric, features, group_col, group_keys), models[0].d).collect()


@dataclass
class StepResult:
    """Outcome of one step of one model: sizes, costs and the updated centroids."""

    model: Centroids
    sizes: dict = field(default_factory=dict)
    costs: dict = field(default_factory=dict)
    updated: Centroids | None = None
    unassigned: int = 0

    @property
    def cost(self) -> float:
        """Total cost of the points against ``model`` (sum of the cluster costs)."""
        total = 0.0
        for cid in sorted(self.costs):
            total += self.costs[cid]
        return total

    @property
    def assigned(self) -> int:
        return int(sum(self.sizes.values()))


def _results(rows, models) -> list:
    out = [StepResult(m) for m in models]
    sums = [dict() for _ in models]
    for r in rows:
        res = out[r["model"]]
        if r["cluster_id"] is None:
            res.unassigned += int(r["n"])
            continue
        cid = int(r["cluster_id"])
        res.sizes[cid] = int(r["n"])
        res.costs[cid] = float(r["cost"])
        sums[r["model"]][cid] = r["sums"]
    for res, s in zip(out, sums):
        pairs = [(cid, [v / res.sizes[cid] for v in s[cid]]) for cid in sorted(s)]
        res.updated = Centroids.from_rows(pairs) if pairs else Centroids((), np.zeros((0, res.model.d)))
    return out


def step_many(points: DataFrame, models, metric, features: str = FEATURES) -> list:
    """One Lloyd step for each model over all points, in a single pass.

    ``metric`` is one metric for all models or a list with one per model.
    """
    models = [as_model(m) for m in models]
    if not models:
        return []
    return _results(_collect_totals(points, models, metric, features), models)


def step(points: DataFrame, model: Centroids, metric: str, features: str = FEATURES) -> StepResult:
    """One Lloyd step: sizes, costs and updated centroids of ``model``."""
    return step_many(points, [model], metric, features)[0]


def step_groups(points: DataFrame, group_col: str, models: dict, metric: str,
                features: str = FEATURES) -> dict:
    """One Lloyd step per group: each point is stepped with its group's model only.

    ``models`` maps a group value (None for the null group) to its centroids.
    Returns group value -> StepResult.  Points of groups without a model are ignored.
    """
    keys = list(models)
    if not keys:
        return {}
    ms = [models[k] for k in keys]
    rows = _collect_totals(points, ms, metric, features, group_col, keys)
    return dict(zip(keys, _results(rows, ms)))


def lloyd_step(points: DataFrame, model: Centroids, metric: str, features: str = FEATURES) -> DataFrame:
    """One step as a DataFrame: (cluster_id, centroid, size, cost) per cluster with members.

    ``cost`` is the members' cost against the centroid they joined, so the
    column sums to the model's total cost.  Lazy: nothing runs until used.
    """
    model = as_model(model)
    combined = combine_totals(_partials(points, [model], metric, features, None, None), model.d)
    return (combined.where(F.col("cluster_id").isNotNull())
            .select("cluster_id",
                    F.transform("sums", lambda s: s / F.col("n")).alias("centroid"),
                    F.col("n").alias("size"), "cost"))


def update_centroids(points: DataFrame, model: Centroids, metric: str, features: str = FEATURES) -> DataFrame:
    """(cluster_id, centroid, size): element-wise member means per cluster with members."""
    return lloyd_step(points, model, metric, features).select("cluster_id", "centroid", "size")


def cost(points: DataFrame, model: Centroids, metric: str, features: str = FEATURES) -> DataFrame:
    """One row: cost (sum of point costs), assigned and left_out point counts."""
    model = as_model(model)
    combined = combine_totals(_partials(points, [model], metric, features, None, None), model.d)
    return combined.agg(
        F.coalesce(F.sum(F.when(F.col("cluster_id").isNotNull(), F.col("cost"))), F.lit(0.0)).alias("cost"),
        F.coalesce(F.sum(F.when(F.col("cluster_id").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("assigned"),
        F.coalesce(F.sum(F.when(F.col("cluster_id").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("left_out"))
