"""Clustering jobs over the landed vectors: distances, assignment, steps and runs.

Every job takes the Spark session and the folder holding the input tables,
plus keyword parameters with the project's defaults (seed set ``close``,
k = 10, 20 iterations).  Seeds come from the ``seed_files`` table: the first
k non-blank lines of a set, numbered 0..k-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregate, assign
from ..operators.blocks import pack
from ..operators.model import Centroids
from ..plans.fit import DEFAULT_ITERATIONS, fit
from ..session import work_dir
from ..sources.seeds import DEFAULT_K
from ..sources.tables import EMBEDDINGS, LINEITEM, VECTORS
from .common import DEFAULT_SET, METRIC_ORDER, WIDTH, workspace

ROW_KEYS = ["point_id", "ingested_at"]


def _vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return workspace(spark, base_dir).table(VECTORS)


# ---------------------------------------------------------------- distances / assignment

def distances_job(spark: SparkSession, base_dir: str, metric: str, set_name: str = DEFAULT_SET,
                  k: int = DEFAULT_K) -> DataFrame:
    """Distance from every vectors row with features to every seed of ``set_name``."""
    seeds = workspace(spark, base_dir).seeds(set_name, k)
    return assign.distances(_vectors(spark, base_dir), seeds, metric, keep=ROW_KEYS)


def distances_euclidean(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Euclidean distance from every point to every seed centroid."""
    return distances_job(spark, base_dir, "euclidean", set_name)


def distances_manhattan(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Manhattan distance from every point to every seed centroid."""
    return distances_job(spark, base_dir, "manhattan", set_name)


def assign_job(spark: SparkSession, base_dir: str, metric: str, set_name: str = DEFAULT_SET,
               k: int = DEFAULT_K) -> DataFrame:
    """Nearest seed and its distance for every vectors row that joins a cluster."""
    seeds = workspace(spark, base_dir).seeds(set_name, k)
    return assign.assign(_vectors(spark, base_dir), seeds, metric, keep=ROW_KEYS)


def assign_euclidean(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Label each point with its nearest seed under Euclidean distance."""
    return assign_job(spark, base_dir, "euclidean", set_name)


def assign_manhattan(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Label each point with its nearest seed under Manhattan distance."""
    return assign_job(spark, base_dir, "manhattan", set_name)


def unassignable_points(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET,
                        k: int = DEFAULT_K) -> DataFrame:
    """Points that join no cluster under each metric, with the reason."""
    seeds = workspace(spark, base_dir).seeds(set_name, k)
    both = assign.assign_many(_vectors(spark, base_dir), [seeds, seeds], list(METRIC_ORDER),
                              keep=ROW_KEYS + ["features"])
    per_metric = both.select(*ROW_KEYS, F.col("features").isNull().alias("no_features"),
                             F.posexplode("clusters").alias("pos", "cluster_id"))
    metric = F.element_at(F.array(*[F.lit(m) for m in METRIC_ORDER]), F.col("pos") + 1)
    return (per_metric.where(F.col("cluster_id").isNull())
            .select(metric.alias("metric"), *ROW_KEYS,
                    F.when(F.col("no_features"), F.lit("null_features"))
                    .otherwise(F.lit("no_finite_distance")).alias("reason")))


def metric_disagreement(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET,
                        k: int = DEFAULT_K) -> DataFrame:
    """Points whose nearest seed differs between the metrics, counted per (L2, L1) pair."""
    seeds = workspace(spark, base_dir).seeds(set_name, k)
    vec = _vectors(spark, base_dir).select("features")
    l2 = assign.assign(vec, seeds, "euclidean", keep=["features"], include_unassigned=True)
    both = assign.assign(l2.withColumnRenamed("cluster_id", "l2_cluster").drop("distance"), seeds, "manhattan",
                         keep=["l2_cluster"], include_unassigned=True)
    return (both.where(F.col("l2_cluster").isNotNull() & F.col("cluster_id").isNotNull()
                       & (F.col("l2_cluster") != F.col("cluster_id")))
            .groupBy("l2_cluster", F.col("cluster_id").alias("l1_cluster"))
            .agg(F.count(F.lit(1)).alias("points")))


# ---------------------------------------------------------------- single steps

def update_centroids(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET,
                     k: int = DEFAULT_K) -> DataFrame:
    """One centroid update from the seeds under each metric (mean update for both)."""
    ws = workspace(spark, base_dir)
    seeds = ws.seeds(set_name, k)
    results = aggregate.step_many(ws.scan(), [seeds, seeds], list(METRIC_ORDER))
    rows = [(metric, cid, vec, res.sizes[cid])
            for metric, res in zip(METRIC_ORDER, results) for cid, vec in res.updated.rows()]
    return spark.createDataFrame(rows, "metric string, cluster_id int, centroid array<double>, size long")


def cost_job(spark: SparkSession, base_dir: str, metric: str, k: int = DEFAULT_K) -> DataFrame:
    """Cost, assigned and left-out counts of every usable seed set, all sets in one pass."""
    ws = workspace(spark, base_dir)
    sets = ws.usable_sets(k)
    names = sorted(sets)
    results = aggregate.step_many(ws.scan(), [sets[n] for n in names], metric)
    rows = [(n, res.cost, res.assigned, res.unassigned) for n, res in zip(names, results)]
    return spark.createDataFrame(rows, "set_name string, cost double, assigned long, left_out long")


def cost_euclidean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of nearest squared L2 distances from all points to each usable seed set."""
    return cost_job(spark, base_dir, "euclidean")


def cost_manhattan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of nearest L1 distances from all points to each usable seed set."""
    return cost_job(spark, base_dir, "manhattan")


def lloyd_step_job(spark: SparkSession, base_dir: str, metric: str, set_name: str = DEFAULT_SET,
                   k: int = DEFAULT_K) -> DataFrame:
    """New centroids plus the seeds' cost per cluster, from one pass over the points."""
    ws = workspace(spark, base_dir)
    return aggregate.lloyd_step(ws.table(VECTORS).select("features"), ws.seeds(set_name, k), metric)


def lloyd_step_euclidean(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """One Euclidean k-means step in a single pass."""
    return lloyd_step_job(spark, base_dir, "euclidean", set_name)


def lloyd_step_manhattan(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """One Manhattan k-means step in a single pass."""
    return lloyd_step_job(spark, base_dir, "manhattan", set_name)


# ---------------------------------------------------------------- runs

def final_model_job(spark: SparkSession, base_dir: str, metric: str, set_name: str = DEFAULT_SET,
                    k: int = DEFAULT_K, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Centroids after the last iteration with their member counts at that iteration."""
    run = workspace(spark, base_dir).run(metric, set_name, k, iterations)
    last = run.steps[-1]
    rows = [(cid, vec, last.sizes[cid]) for cid, vec in last.updated.rows()]
    return spark.createDataFrame(rows, "cluster_id int, centroid array<double>, size long")


def kmeans_euclidean(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Fixed-length Euclidean k-means from the seeds: centroids after 20 iterations."""
    return final_model_job(spark, base_dir, "euclidean", set_name)


def kmeans_manhattan(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Fixed-length Manhattan k-means from the seeds: centroids after 20 iterations."""
    return final_model_job(spark, base_dir, "manhattan", set_name)


def kmeans_run_job(spark: SparkSession, base_dir: str, metric: str, set_name: str = DEFAULT_SET,
                   k: int = DEFAULT_K, iterations: int = DEFAULT_ITERATIONS,
                   output_root: str | None = None) -> DataFrame:
    """The whole run on the vectors table, writing ``<root>/<i>/cent`` and ``cost`` as it goes.

    Points that join no cluster of the final model are written to
    ``<root>/unassigned`` (parquet).  The run is kept for later reports.
    """
    ws = workspace(spark, base_dir)
    root = output_root or work_dir(spark)
    seeds = ws.seeds(set_name, k)
    run = fit(ws.blocks(), seeds, metric, iterations, output=root, width=WIDTH)
    ws.remember(ws.run_key(metric, set_name, k, iterations), run)
    _, rejected = assign.split_assignable(ws.table(VECTORS), run.final, metric, keep=ROW_KEYS + ["source"])
    rejected.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/unassigned")
    return run.history(spark)


def kmeans_run_euclidean(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET,
                         output_root: str | None = None) -> DataFrame:
    """Euclidean job on the vectors table: full history, written per iteration."""
    return kmeans_run_job(spark, base_dir, "euclidean", set_name, output_root=output_root)


def kmeans_run_manhattan(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET,
                         output_root: str | None = None) -> DataFrame:
    """Manhattan job on the vectors table: full history, written per iteration."""
    return kmeans_run_job(spark, base_dir, "manhattan", set_name, output_root=output_root)


def cost_history(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Cost before each iteration's update, per metric."""
    runs = workspace(spark, base_dir).both_runs(set_name)
    rows = [(m, it, cost) for m in METRIC_ORDER for it, cost, _ in runs[m].cost_rows()]
    return spark.createDataFrame(rows, "metric string, iteration int, cost double")


def centroid_history(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Every intermediate model in long form: (metric, iteration, cluster_id, dim, value)."""
    runs = workspace(spark, base_dir).both_runs(set_name)
    rows = [(m, it, cid, vec, size, cost) for m in METRIC_ORDER for it, cid, vec, size, cost in
            runs[m].history_rows()]
    df = spark.createDataFrame(rows, "metric string, iteration int, cluster_id int, centroid array<double>, "
                                     "size long, cost double")
    return df.select("metric", "iteration", "cluster_id", F.posexplode("centroid").alias("dim", "value"))


def cluster_sizes_history(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Member count of each cluster at every iteration, per metric."""
    runs = workspace(spark, base_dir).both_runs(set_name)
    rows = [(m, it, cid, n) for m in METRIC_ORDER for it in runs[m].iterations()
            for cid, n in sorted(runs[m].step_at(it).sizes.items())]
    return spark.createDataFrame(rows, "metric string, iteration int, cluster_id int, size long")


def compare_runs(spark: SparkSession, base_dir: str, sets=("close", "spread")) -> DataFrame:
    """Cost curves of both metrics from both seed sets, computed in one set of passes."""
    ws = workspace(spark, base_dir)
    reqs = [(m, (s, DEFAULT_K), ws.seeds(s), DEFAULT_ITERATIONS) for m in METRIC_ORDER for s in sets]
    runs = ws.runs(reqs)
    rows = []
    for (m, (s, _), _, _), run in zip(reqs, runs):
        c0 = run.steps[0].cost
        for it, cost, _ in run.cost_rows():
            rows.append((m, s, it, cost, 1.0 - cost / c0 if c0 else None))
    return spark.createDataFrame(rows, "metric string, seed_set string, iteration int, cost double, "
                                       "cost_drop double")


def score_final_centroids(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Score the final centroids of each metric's run, as a 21st iteration would."""
    ws = workspace(spark, base_dir)
    runs = ws.both_runs(set_name)
    results = aggregate.step_many(ws.blocks(), [runs[m].final for m in METRIC_ORDER], list(METRIC_ORDER))
    rows = [(m, res.cost, runs[m].steps[-1].cost, res.assigned) for m, res in zip(METRIC_ORDER, results)]
    return spark.createDataFrame(rows, "metric string, final_cost double, last_cost double, assigned long")


def cost_change_report(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Where each run's cost rises, falls, or first reaches its lowest value."""
    runs = workspace(spark, base_dir).both_runs(set_name)
    rows = []
    for m in METRIC_ORDER:
        costs = [c for _, c, _ in runs[m].cost_rows()]
        low = min(costs)
        for i in range(1, len(costs)):
            change = costs[i] - costs[i - 1]
            rel = change / costs[i - 1] if costs[i - 1] else None
            rose = change > 1e-9 * abs(costs[i - 1])
            lowest = abs(costs[i] - low) <= 1e-12 * abs(low)
            rows.append((m, i, change, rel, bool(rose), bool(lowest)))
    return spark.createDataFrame(rows, "metric string, iteration int, change double, relative double, "
                                       "rose boolean, lowest boolean")


def centroid_drift(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """How far each centroid moves at every iteration (L2 shift and largest element change)."""
    import numpy as np
    runs = workspace(spark, base_dir).both_runs(set_name)
    rows = []
    for m in METRIC_ORDER:
        for it in runs[m].iterations():
            res = runs[m].step_at(it)
            before = dict(zip(res.model.ids, res.model.centers))
            for cid, vec in zip(res.updated.ids, res.updated.centers):
                diff = vec - before[cid]
                acc = 0.0
                for x in diff:
                    acc += x * x
                rows.append((m, it, int(cid), float(np.sqrt(acc)), float(np.max(np.abs(diff)))))
    return spark.createDataFrame(rows, "metric string, iteration int, cluster_id int, shift double, "
                                       "max_element_shift double")


def membership_changes(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Rows whose cluster differs between consecutive iterations, per metric.

    Every row is assigned to all 20 starting models of a run in one pass; the
    changes are then counted with a partial aggregate.
    """
    ws = workspace(spark, base_dir)
    runs = ws.both_runs(set_name)
    models, metrics, offsets = [], [], {}
    for m in METRIC_ORDER:
        offsets[m] = len(models)
        for it in runs[m].iterations():
            models.append(runs[m].step_at(it).model)
            metrics.append(m)
    labelled = assign.assign_many(ws.scan(), models, metrics)
    def change_flag(metric, first):
        def flag(i):
            return F.struct(F.lit(metric).alias("metric"), (i - first).cast("int").alias("iteration"),
                            (~F.col("clusters")[i].eqNullSafe(F.col("clusters")[i - 1])).cast("long").alias("moved"))
        return flag

    per_metric = [F.transform(F.sequence(F.lit(offsets[m] + 1), F.lit(offsets[m] + len(runs[m].steps) - 1)),
                              change_flag(m, offsets[m])) for m in METRIC_ORDER]
    flags = labelled.select(F.inline(F.concat(*per_metric)))
    return flags.groupBy("metric", "iteration").agg(F.sum("moved").alias("moved"))


# ---------------------------------------------------------------- other tables

def embeddings_cost_curve(spark: SparkSession, base_dir: str, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Cost curves of both metrics on the embeddings table, seeded with vec_id 0..9."""
    ws = workspace(spark, base_dir)
    emb = ws.table(EMBEDDINGS)
    seed_rows = (emb.where(F.col("vec_id").between(0, 9) & F.col("embedding").isNotNull())
                 .select("vec_id", F.col("embedding").cast("array<double>").alias("v")).collect())
    seeds = Centroids.from_rows((r["vec_id"], r["v"]) for r in seed_rows)
    key = (EMBEDDINGS, "embedding")
    ws.stage_custom(key, pack(emb.select(F.col("embedding").cast("array<double>").alias("features"))))
    runs = ws.runs([(m, ("embeddings", 10), seeds, iterations) for m in METRIC_ORDER], points_key=key)
    rows = [(m, it, cost, clusters) for m, run in zip(METRIC_ORDER, runs) for it, cost, clusters in run.cost_rows()]
    return spark.createDataFrame(rows, "metric string, iteration int, cost double, clusters int")


def lineitem_seeds() -> Centroids:
    """Fixed seeds of the lineitem scale run: cluster j = [5j + 1, 10000(j + 1), 0.05, 0.04]."""
    return Centroids.from_vectors([[5.0 * j + 1, 10000.0 * (j + 1), 0.05, 0.04] for j in range(10)])


def lineitem_kmeans(spark: SparkSession, base_dir: str, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """20 Euclidean iterations over (quantity, extended price, discount, tax) of lineitem."""
    ws = workspace(spark, base_dir)
    cols = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    li = ws.table(LINEITEM)
    vec = F.when(F.greatest(*[F.col(c).isNull() for c in cols]), F.lit(None)).otherwise(
        F.array(*[F.col(c).cast("double") for c in cols]))
    key = (LINEITEM, "quad")
    ws.stage_custom(key, pack(li.select(vec.alias("features"))))
    run = ws.runs([("euclidean", ("lineitem", 10), lineitem_seeds(), iterations)], points_key=key)[0]
    return run.history(spark)
