"""Point-to-centroid operators: distances, nearest-centroid assignment, rejects.

Each operator is one narrow ``mapInArrow`` stage over the points: no
shuffle, the centroids travel with the task (their size is checked), and
every other column of the points can be passed through unchanged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from . import kernel
from ..session import ship_package
from .model import Centroids, as_model, check_model_size, normalize_metric

FEATURES = "features"


def as_double_vectors(df: DataFrame, features: str = FEATURES) -> DataFrame:
    """Cast the vector column to array<double> when it is another numeric array."""
    dtype = df.schema[features].dataType
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, DoubleType):
        return df
    return df.withColumn(features, F.col(features).cast("array<double>"))


def _out_schema(df: DataFrame, keep, extra):
    return StructType([df.schema[c] for c in keep] + extra)


def _inputs(keep, features):
    return list(dict.fromkeys(list(keep) + [features]))


def _passthrough(batch: pa.RecordBatch, keep, rows=None):
    cols = [batch.column(batch.schema.get_field_index(c)) for c in keep]
    if rows is not None:
        idx = pa.array(rows, type=pa.int64())
        cols = [c.take(idx) for c in cols]
    return cols


def _int_array(values: np.ndarray, mask: np.ndarray):
    return pa.array(values.astype(np.int32), type=pa.int32(), mask=mask)


def _float_array(values: np.ndarray, mask: np.ndarray):
    return pa.array(values.astype(np.float64), type=pa.float64(), mask=mask)


def _ids_of(model: Centroids, idx: np.ndarray) -> np.ndarray:
    ids = np.asarray(model.ids, dtype=np.int64)
    return np.where(idx >= 0, ids[np.maximum(idx, 0)] if len(ids) else 0, -1)


def assign(points: DataFrame, model: Centroids, metric: str, keep=None, features: str = FEATURES,
           include_unassigned: bool = False) -> DataFrame:
    """Label each point with its nearest centroid and that (plain) distance.

    Output: the ``keep`` columns, ``cluster_id int``, ``distance double``.
    Points that join no cluster are dropped, or kept with null cluster and
    distance when ``include_unassigned`` is set.
    """
    model = as_model(model)
    metric = normalize_metric(metric)
    check_model_size(points.sparkSession, [model])
    ship_package(points.sparkSession)
    points = as_double_vectors(points, features)
    keep = list(keep or [])
    schema = _out_schema(points, keep, [StructField("cluster_id", IntegerType()),
                                        StructField("distance", DoubleType())])
    d, C = model.d, model.centers

    def run(batches):
        search = kernel.NearestSearch([C], [metric])
        for batch in batches:
            valid, X = kernel.batch_matrix(batch.column(batch.schema.get_field_index(features)), d)
            [(idx, best)] = search.find_all(X)
            n = batch.num_rows
            cid = np.full(n, -1, dtype=np.int64)
            dist = np.full(n, np.nan)
            cid[valid] = _ids_of(model, idx)
            dist[valid] = best
            none = cid < 0
            if include_unassigned:
                cols = _passthrough(batch, keep)
                yield pa.RecordBatch.from_arrays(
                    cols + [_int_array(cid, none), _float_array(dist, none)], names=schema.fieldNames())
            else:
                rows = np.nonzero(~none)[0]
                cols = _passthrough(batch, keep, rows)
                yield pa.RecordBatch.from_arrays(
                    cols + [_int_array(cid[rows], np.zeros(len(rows), bool)),
                            _float_array(dist[rows], np.zeros(len(rows), bool))], names=schema.fieldNames())

    return points.select(*_inputs(keep, features)).mapInArrow(run, schema)


def distances(points: DataFrame, model: Centroids, metric: str, keep=None,
              features: str = FEATURES) -> DataFrame:
    """Distance from every point with non-null features to every centroid.

    One row per point and centroid: the ``keep`` columns, ``cluster_id``,
    ``distance``.  Non-finite distances are kept as IEEE arithmetic gives them.
    """
    model = as_model(model)
    metric = normalize_metric(metric)
    check_model_size(points.sparkSession, [model])
    ship_package(points.sparkSession)
    points = as_double_vectors(points, features)
    keep = list(keep or [])
    schema = _out_schema(points, keep, [StructField("cluster_id", IntegerType()),
                                        StructField("distance", DoubleType())])
    d, C, k = model.d, model.centers, model.k
    ids = np.asarray(model.ids, dtype=np.int64)

    def run(batches):
        for batch in batches:
            valid, X = kernel.batch_matrix(batch.column(batch.schema.get_field_index(features)), d)
            dist = kernel.distance_matrix(X, C, metric)
            rows = np.repeat(np.nonzero(valid)[0], k)
            cols = _passthrough(batch, keep, rows)
            m = len(rows)
            yield pa.RecordBatch.from_arrays(
                cols + [_int_array(np.tile(ids, int(valid.sum())), np.zeros(m, bool)),
                        _float_array(dist.reshape(-1), np.zeros(m, bool))], names=schema.fieldNames())

    return points.select(*_inputs(keep, features)).mapInArrow(run, schema)


def assign_many(points: DataFrame, models, metric, keep=None, features: str = FEATURES) -> DataFrame:
    """Nearest centroid of each point under several models in one pass.

    ``metric`` is one metric for all models or a list with one per model.
    Output: the ``keep`` columns, ``clusters array<int>`` and
    ``distances array<double>`` with one element per model (null where the
    point joins no cluster of that model).
    """
    models = [as_model(m) for m in models]
    metrics = [normalize_metric(m) for m in (metric if isinstance(metric, (list, tuple)) else [metric] * len(models))]
    check_model_size(points.sparkSession, models)
    ship_package(points.sparkSession)
    points = as_double_vectors(points, features)
    keep = list(keep or [])
    schema = _out_schema(points, keep, [StructField("clusters", ArrayType(IntegerType())),
                                        StructField("distances", ArrayType(DoubleType()))])
    d = models[0].d if models else 0
    r = len(models)

    def run(batches):
        search = kernel.NearestSearch([m.centers for m in models], metrics)
        for batch in batches:
            valid, X = kernel.batch_matrix(batch.column(batch.schema.get_field_index(features)), d)
            n = batch.num_rows
            cid = np.full((n, r), -1, dtype=np.int64)
            dist = np.full((n, r), np.nan)
            for j, (model, (idx, best)) in enumerate(zip(models, search.find_all(X))):
                cid[valid, j] = _ids_of(model, idx)
                dist[valid, j] = best
            none = (cid < 0).reshape(-1)
            offsets = pa.array(np.arange(0, n * r + 1, r, dtype=np.int32) if n else np.zeros(1, np.int32))
            clusters = pa.ListArray.from_arrays(offsets, _int_array(cid.reshape(-1), none))
            dists = pa.ListArray.from_arrays(offsets, _float_array(dist.reshape(-1), none))
            yield pa.RecordBatch.from_arrays(_passthrough(batch, keep) + [clusters, dists], names=schema.fieldNames())

    return points.select(*_inputs(keep, features)).mapInArrow(run, schema)


def two_nearest(points: DataFrame, model: Centroids, metric: str, keep=None,
                features: str = FEATURES) -> DataFrame:
    """Nearest and second-nearest finite centroid of each point that joins a cluster.

    Output: the ``keep`` columns, ``first_cluster``, ``first_distance``,
    ``second_cluster``, ``second_distance`` (second ones null when the point
    has only one finite distance).
    """
    model = as_model(model)
    metric = normalize_metric(metric)
    check_model_size(points.sparkSession, [model])
    ship_package(points.sparkSession)
    points = as_double_vectors(points, features)
    keep = list(keep or [])
    schema = _out_schema(points, keep, [StructField("first_cluster", IntegerType()),
                                        StructField("first_distance", DoubleType()),
                                        StructField("second_cluster", IntegerType()),
                                        StructField("second_distance", DoubleType())])
    d, C = model.d, model.centers

    def run(batches):
        for batch in batches:
            valid, X = kernel.batch_matrix(batch.column(batch.schema.get_field_index(features)), d)
            dist = kernel.distance_matrix(X, C, metric)
            i1, d1 = kernel.nearest(dist)
            i2, d2 = kernel.second_nearest(dist, i1)
            keep_rows = i1 >= 0
            rows = np.nonzero(valid)[0][keep_rows]
            c1, c2 = _ids_of(model, i1[keep_rows]), _ids_of(model, i2[keep_rows])
            d1, d2 = d1[keep_rows], d2[keep_rows]
            none2 = c2 < 0
            yield pa.RecordBatch.from_arrays(
                _passthrough(batch, keep, rows) + [
                    _int_array(c1, np.zeros(len(rows), bool)), _float_array(d1, np.zeros(len(rows), bool)),
                    _int_array(c2, none2), _float_array(d2, none2)], names=schema.fieldNames())

    return points.select(*_inputs(keep, features)).mapInArrow(run, schema)


def split_assignable(points: DataFrame, model, metric: str, keep=None, features: str = FEATURES):
    """(kept, rejected): assigned points, and points that join no cluster with a reason.

    ``rejected`` has the ``keep`` columns and ``reason``: 'null_features' or
    'no_finite_distance'.
    """
    labelled = assign(points, model, metric, keep=_inputs(keep or [], features), features=features,
                      include_unassigned=True)
    kept = labelled.where(F.col("cluster_id").isNotNull()).drop(features)
    rejected = (labelled.where(F.col("cluster_id").isNull())
                .select(*(keep or []), F.when(F.col(features).isNull(), F.lit("null_features"))
                        .otherwise(F.lit("no_finite_distance")).alias("reason")))
    return kept, rejected


def centroids_of(assigned: DataFrame, features: str = FEATURES) -> DataFrame:
    """(cluster_id, centroid, size) from assigned points: the element-wise member means.

    Element sums and one count per cluster (not d averages) keep the
    aggregate within whole-stage code generation.
    """
    width = assigned.where(F.col(features).isNotNull()).select(F.size(features)).limit(1).collect()
    d = width[0][0] if width else 0
    sums = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), *[F.sum(F.col(features)[i]).alias(f"s{i}") for i in range(d)])
    return sums.select("cluster_id", F.array(*[F.col(f"s{i}") / F.col("size") for i in range(d)]).alias("centroid"),
                       "size")


def cost_of(assigned: DataFrame, metric: str) -> DataFrame:
    """One row, ``cost``: summed point costs of assigned points (squared distances for Euclidean)."""
    metric = normalize_metric(metric)
    point_cost = F.col("distance") * F.col("distance") if metric == "euclidean" else F.col("distance")
    return assigned.agg(F.coalesce(F.sum(point_cost), F.lit(0.0)).alias("cost"))
