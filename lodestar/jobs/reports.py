"""Reports on a finished model: who is where, how tight the clusters are, how well it fits.

The model is the set of centroids after iteration 19 of the run from seed
set ``close`` (k = 10).  Every report assigns the vectors in one narrow pass
and then aggregates with partial (map-side) aggregation, so no group of
points is ever gathered in one place.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import assign
from ..operators.moments import assigned_moments
from ..session import path_exists, work_dir
from ..sources.tables import RUN_FILES, VECTORS, VOCAB
from .common import DEFAULT_SET, METRIC_ORDER, workspace
from .text_jobs import saved_model

FLAG_DIM = 57


def _final(spark, base_dir, metric, set_name=DEFAULT_SET):
    return workspace(spark, base_dir).run(metric, set_name).final


def _vectors(spark, base_dir):
    return workspace(spark, base_dir).table(VECTORS)


def _flag_counts(spark, base_dir, metric, set_name=DEFAULT_SET) -> DataFrame:
    vec = _vectors(spark, base_dir).select("features", F.col("features")[FLAG_DIM].alias("flag"))
    labelled = assign.assign(vec, _final(spark, base_dir, metric, set_name), metric, keep=["flag"])
    return labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum((F.col("flag") == 1.0).cast("long")).alias("flagged"),
        F.sum((F.col("flag") == 0.0).cast("long")).alias("unflagged"))


def flag_rate_by_cluster(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Share of flagged points (last position = 1) in each final cluster, per metric."""
    parts = [_flag_counts(spark, base_dir, m, set_name).select(
        F.lit(m).alias("metric"), "cluster_id", "size", "flagged",
        (F.col("flagged") / F.col("size")).alias("rate")) for m in METRIC_ORDER]
    return parts[0].unionByName(parts[1])


def cluster_flag_classifier(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Final Euclidean clusters as a classifier of the flag: majority vote per cluster, plus a total row."""
    counts = _flag_counts(spark, base_dir, "euclidean", set_name)
    predicted = F.when(F.col("flagged") * 2 > F.col("size"), F.lit(1)).otherwise(F.lit(0))
    per = counts.select("cluster_id", "size", predicted.alias("predicted"),
                        F.when(predicted == 1, F.col("flagged")).otherwise(F.col("unflagged")).alias("correct"))
    total = per.agg(F.lit(None).cast("int").alias("cluster_id"), F.sum("size").alias("size"),
                    F.lit(None).cast("int").alias("predicted"), F.sum("correct").alias("correct"))
    return per.unionByName(total)


def cluster_profile_terms(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET,
                          top: int = 5, dims: int = 54) -> DataFrame:
    """Each final Euclidean cluster described by the named positions where its centroid is largest."""
    model = _final(spark, base_dir, "euclidean", set_name)
    rows = []
    for cid, vec in model.rows():
        order = sorted(range(min(dims, len(vec))), key=lambda i: (-vec[i], i))[:top]
        rows.extend((cid, rank + 1, i, vec[i]) for rank, i in enumerate(order))
    tops = spark.createDataFrame(rows, "cluster_id int, rank_no int, dim int, value double")
    vocab = workspace(spark, base_dir).table(VOCAB)
    return tops.join(vocab, "dim", "left").select("cluster_id", "rank_no", "dim", "term", "value")


def cluster_radius_stats(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Member count, mean, largest and root-mean-square distance to the centroid, per metric and cluster."""
    parts = []
    for m in METRIC_ORDER:
        labelled = assign.assign(_vectors(spark, base_dir).select("features"), _final(spark, base_dir, m, set_name), m)
        parts.append(labelled.groupBy("cluster_id").agg(
            F.count(F.lit(1)).alias("size"), F.avg("distance").alias("mean_distance"),
            F.max("distance").alias("max_distance"),
            F.sqrt(F.avg(F.col("distance") * F.col("distance"))).alias("rms_distance"))
            .select(F.lit(m).alias("metric"), "*"))
    return parts[0].unionByName(parts[1])


def cluster_centroid_distances(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Distance between every pair of final centroids, per metric (k is small: done on the model)."""
    runs = workspace(spark, base_dir).both_runs(set_name)
    rows = []
    for m in METRIC_ORDER:
        pts = runs[m].final.rows()
        for i, (a, va) in enumerate(pts):
            for b, vb in pts[i + 1:]:
                acc = 0.0
                for x, y in zip(va, vb):
                    acc += (x - y) * (x - y) if m == "euclidean" else abs(x - y)
                rows.append((m, a, b, math.sqrt(acc) if m == "euclidean" else acc))
    return spark.createDataFrame(rows, "metric string, cluster_a int, cluster_b int, distance double")


def nearest_two_margin(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Gap between nearest and second-nearest final Euclidean centroid, per assigned row."""
    model = _final(spark, base_dir, "euclidean", set_name)
    two = assign.two_nearest(_vectors(spark, base_dir), model, "euclidean", keep=["point_id", "ingested_at"])
    return (two.where(F.col("second_cluster").isNotNull())
            .select("point_id", "ingested_at", "first_cluster", "second_cluster",
                    (F.col("second_distance") - F.col("first_distance")).alias("margin")))


def simplified_silhouette(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Mean simplified silhouette per final Euclidean cluster, plus a row (cluster null) for all rows."""
    model = _final(spark, base_dir, "euclidean", set_name)
    two = assign.two_nearest(_vectors(spark, base_dir).select("features"), model, "euclidean")
    a, b = F.col("first_distance"), F.col("second_distance")
    s = F.when((a == 0) & (b == 0), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    scored = two.where(b.isNotNull()).select(F.col("first_cluster").alias("cluster_id"), s.alias("s"))
    return (scored.rollup("cluster_id").agg(F.count(F.lit(1)).alias("members"), F.avg("s").alias("silhouette")))


def top_distinct(df: DataFrame, keys: list[str], order: list[tuple[str, str]], n: int,
                 group: str | None = None) -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order``, with repeats of ``keys`` collapsed to the first of them.

    ``order`` holds (column, "ascending" or "descending").  With ``group``, a
    whole-number column, the first ``n`` of each group in a column ``rank_no``
    that counts from 1.  Each task keeps its first ``n`` distinct rows; only
    those are dealt by key and thinned once more, so repeats of one row or a
    large group cost no further pass.
    """

    def thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            narrow = rows.select(list(dict.fromkeys([*keys, *([group] if group else []), *(c for c, _ in order)])))
            narrow = narrow.append_column(place, pa.array(np.arange(len(rows))))
            if best:
                known = best.select(narrow.column_names[:-1])
                known = known.append_column(place, pa.array(np.arange(len(rows), len(rows) + len(best))))
                narrow, rows = pa.concat_tables([narrow, known]), pa.concat_tables([rows, best])
            narrow = narrow.sort_by([*([(group, "ascending")] if group else []), *order])
            firsts = narrow.group_by(keys, use_threads=False).aggregate([(place, "first")])
            kept = np.isin(narrow[place].to_numpy(), firsts[f"{place}_first"].to_numpy())
            narrow = narrow.filter(pa.array(kept))
            if group:  # sorted by group: a row's rank is its distance from the group's start
                of = narrow[group].to_numpy()
                narrow = narrow.filter(pa.array(np.arange(len(of)) - np.searchsorted(of, of) < n))
            else:
                narrow = narrow.slice(0, n)
            best = rows.take(narrow[place]).combine_chunks()
        if best:
            yield from best.to_batches()

    place = "_place"
    by_task = df.mapInArrow(thinned, df.schema)
    by_key = by_task.repartition(*keys).mapInArrow(thinned, df.schema)
    columns = [F.desc(c) if way == "descending" else F.asc(c) for c, way in order]
    if group is None:
        return by_key.orderBy(*columns).limit(n)
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*columns))
    return by_key.withColumn("rank_no", rank).where(F.col("rank_no") <= n)


def outlier_points(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET, top: int = 1000) -> DataFrame:
    """The ``top`` distinct rows farthest from their final Euclidean centroid."""
    model = _final(spark, base_dir, "euclidean", set_name)
    labelled = assign.assign(_vectors(spark, base_dir), model, "euclidean", keep=["point_id", "ingested_at"])
    order = [("distance", "descending"), ("point_id", "ascending"), ("ingested_at", "ascending")]
    rows = top_distinct(labelled, ["point_id", "ingested_at"], order, top).collect()  # ``top`` rows at most
    out = [(i + 1, r["point_id"], r["ingested_at"], r["cluster_id"], r["distance"]) for i, r in enumerate(rows)]
    schema = labelled.schema
    return spark.createDataFrame(out, f"rank_no int, point_id bigint, ingested_at "
                                      f"{schema['ingested_at'].dataType.simpleString()}, cluster_id int, "
                                      f"distance double")


def cluster_exemplars(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET, n: int = 10) -> DataFrame:
    """The ``n`` distinct rows nearest each final Euclidean centroid, nearest first."""
    labelled = assign.assign(_vectors(spark, base_dir), _final(spark, base_dir, "euclidean", set_name), "euclidean",
                             keep=["point_id", "ingested_at", "features"])
    order = [("distance", "ascending"), ("point_id", "ascending"), ("ingested_at", "ascending")]
    top = top_distinct(labelled, ["point_id", "ingested_at"], order, n, group="cluster_id")
    return top.select("cluster_id", "rank_no", "point_id", "ingested_at", "features", "distance")


def position_influence(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """How much of the final Euclidean cost each named position makes up, and how far the clusters explain it."""
    ws = workspace(spark, base_dir)
    found = assigned_moments(ws.scan(), _final(spark, base_dir, "euclidean", set_name), "euclidean")
    total = float(found.cost.sum())
    spread = found.squared_deviations()
    rows = [(i, float(c), float(c / total) if total else None, float(c / s) if s else None)
            for i, (c, s) in enumerate(zip(found.cost, spread))]
    shares = spark.createDataFrame(rows, "dim int, cost double, cost_share double, unexplained double")
    return shares.join(ws.table(VOCAB), "dim", "left").select("dim", "term", "cost", "cost_share", "unexplained")


def _labels(spark, base_dir, set_name=DEFAULT_SET, keep=("point_id",)):
    model = _final(spark, base_dir, "euclidean", set_name)
    return assign.assign(_vectors(spark, base_dir), model, "euclidean", keep=list(keep), include_unassigned=True)


def source_cluster_mix(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """How each feed's rows spread over the final Euclidean clusters (null cluster: joined none)."""
    counts = _labels(spark, base_dir, set_name, keep=["source"]).groupBy("source", "cluster_id") \
        .agg(F.count(F.lit(1)).alias("points"))
    total = F.sum("points").over(Window.partitionBy("source"))
    return counts.select("source", "cluster_id", "points", (F.col("points") / total).alias("share"))


def daily_model_cost(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Per event day: rows, rows joining a cluster, and mean squared L2 distance to the final model."""
    labelled = _labels(spark, base_dir, set_name, keep=["event_time"]).where(F.col("event_time").isNotNull())
    return labelled.groupBy(F.to_date("event_time").alias("event_day")).agg(
        F.count(F.lit(1)).alias("points"), F.count("cluster_id").alias("assigned"),
        F.avg(F.col("distance") * F.col("distance")).alias("mean_cost"))


def label_points_with_model(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET,
                            output_root: str | None = None) -> DataFrame:
    """Label every row with its final Euclidean cluster; write labels by cluster and the model beside them."""
    root = (output_root or work_dir(spark)).rstrip("/")
    model = _final(spark, base_dir, "euclidean", set_name)
    labels = assign.assign(_vectors(spark, base_dir), model, "euclidean", keep=["point_id"],
                           include_unassigned=True)
    labels.write.mode("errorifexists").partitionBy("cluster_id").parquet(f"{root}/labels")
    model.to_df(spark).write.mode("errorifexists").parquet(f"{root}/model")
    return spark.read.parquet(f"{root}/labels").select("point_id", F.col("cluster_id").cast("int"), "distance")


def incremental_label_new_points(spark: SparkSession, base_dir: str,
                                 cutoff: dt.datetime = dt.datetime(2026, 6, 1),
                                 saved_run: str = "adhoc-l2-spread", labels_path: str | None = None) -> DataFrame:
    """Label rows landed at or after ``cutoff`` with a saved model and append them to a labels table.

    The model is the saved run's highest iteration that has a cost line.
    Rows whose (point_id, ingested_at) are already in the table are not
    appended again, so rerunning for the same cut-off adds nothing.
    """
    ws = workspace(spark, base_dir)
    model = saved_model(ws.table(RUN_FILES), saved_run)
    new = ws.table(VECTORS).where(F.col("ingested_at") >= F.lit(cutoff))
    labels = assign.assign(new, model, "euclidean", keep=["point_id", "ingested_at"], include_unassigned=True)
    path = labels_path or f"{work_dir(spark)}/labels"
    if path_exists(spark, path):
        done = (spark.read.parquet(path).where(F.col("ingested_at") >= F.lit(cutoff))
                .select("point_id", "ingested_at").distinct())
        labels = labels.join(done, ["point_id", "ingested_at"], "left_anti")
    labels.write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("ingested_at") >= F.lit(cutoff))


def final_cost_by_source(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Per metric and feed: rows, rows joining a cluster, and their cost against the final model.

    Shows which feed drives a run's cost; the costs of one metric add up to
    the final model's total cost.
    """
    parts = []
    for m in METRIC_ORDER:
        labelled = assign.assign(_vectors(spark, base_dir).select("source", "features"),
                                 _final(spark, base_dir, m, set_name), m, keep=["source"], include_unassigned=True)
        point_cost = F.col("distance") * F.col("distance") if m == "euclidean" else F.col("distance")
        parts.append(labelled.groupBy("source").agg(
            F.count(F.lit(1)).alias("points"), F.count("cluster_id").alias("assigned"),
            F.coalesce(F.sum(point_cost), F.lit(0.0)).alias("cost"))
            .select(F.lit(m).alias("metric"), "source", "points", "assigned", "cost",
                    F.try_divide(F.col("cost"), F.col("assigned")).alias("mean_cost")))
    return parts[0].unionByName(parts[1])
