"""Jobs over the project's text layouts: landed point lines, seed files, saved runs.

Text layouts (see :mod:`lodestar.sinks.text`):

* point and seed lines: numbers separated by runs of spaces and/or tabs;
* centroid files: a leading tab, then space-joined Java-style doubles;
* cost files: one double, then a tab.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.javafmt import centroid_line, cost_line
from ..functions.numbers import STATUS_BLANK, STATUS_OK, with_parsed
from ..operators import aggregate
from ..operators.assign import split_assignable
from ..operators.model import Centroids
from ..plans.fit import DEFAULT_ITERATIONS, fit
from ..session import path_exists, release, stage, work_dir
from ..sinks.text import read_run_text, write_lines, write_run
from ..sources.seeds import DEFAULT_K, require_width, seed_set_rows, seed_set_summary
from ..sources.tables import POINT_LINES, RUN_FILES, RUN_REQUESTS, SEED_FILES
from ..sources.text import STATUS_BAD_WIDTH, classify_lines, parse_lines
from .common import DEFAULT_SET, METRIC_ORDER, WIDTH, workspace

LINE_KEYS = ["file_name", "line_no"]


# ---------------------------------------------------------------- landed point lines

def parse_point_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed line as a vector or a parse status (no width enforced)."""
    return parse_lines(workspace(spark, base_dir).table(POINT_LINES), keep=LINE_KEYS)


def point_lines_file_report(spark: SparkSession, base_dir: str, width: int = WIDTH) -> DataFrame:
    """Per landed file: line counts by status, CRLF lines and lines holding non-finite numbers."""
    lines = classify_lines(workspace(spark, base_dir).table(POINT_LINES), width, keep=LINE_KEYS)
    non_finite = (F.col("status") == STATUS_OK) & F.exists(
        "features", lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))

    def count_if(cond):
        return F.sum(cond.cast("long")).alias

    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(F.col("status") == "ok")("ok"),
        count_if(F.col("status") == "blank")("blank"),
        count_if(F.col("status") == "bad_token")("bad_token"),
        count_if(F.col("status") == STATUS_BAD_WIDTH)("bad_width"),
        count_if(F.col("crlf"))("crlf"),
        count_if(non_finite)("non_finite"))


def ingest_lines(lines: DataFrame, root: str, width: int = WIDTH) -> DataFrame:
    """Load landed lines into ``root/points`` and ``root/quarantine`` (parquet), idempotently.

    Lines already loaded (same file_name, line_no) are skipped, so loading the
    same files again adds nothing.  Returns the typed points table.
    """
    spark = lines.sparkSession
    classified = classify_lines(lines, width, keep=LINE_KEYS)
    points_path, quarantine_path = f"{root.rstrip('/')}/points", f"{root.rstrip('/')}/quarantine"
    for path in (points_path, quarantine_path):  # a load that broke off may have left one of them, or an empty folder
        if path_exists(spark, path):
            seen = spark.read.schema(lines.select(*LINE_KEYS).schema).parquet(path)
            classified = classified.join(seen, LINE_KEYS, "left_anti")
    classified = classified.where(F.col("status") != "blank")
    classified.where(F.col("status") == STATUS_OK).select(*LINE_KEYS, "features") \
        .write.mode("append").parquet(points_path)
    classified.where(F.col("status") != STATUS_OK).select(*LINE_KEYS, "line", F.col("status").alias("reason")) \
        .write.mode("append").parquet(quarantine_path)
    return spark.read.parquet(points_path)


def ingest_point_lines(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Landed text lines into a typed points table, with a quarantine for lines that do not parse."""
    root = output_root or work_dir(spark)
    return ingest_lines(workspace(spark, base_dir).table(POINT_LINES), root)


# ---------------------------------------------------------------- seed files

def read_seed_sets_job(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Every seed file as the seed scan reads it: (set_name, cluster_id, centroid)."""
    return seed_set_rows(workspace(spark, base_dir).seed_sets(k), spark)


def _gap(a, b) -> float:
    acc = 0.0
    for x, y in zip(a, b):
        acc += (x - y) * (x - y)
    return math.sqrt(acc)


def seed_set_diagnostics(spark: SparkSession, base_dir: str, k: int = DEFAULT_K,
                         width: int = WIDTH) -> DataFrame:
    """Per seed file: usable seeds, width problems, duplicate and nearest seeds."""
    ws = workspace(spark, base_dir)
    summary = seed_set_summary(ws.table(SEED_FILES), k, width).collect()
    sets = ws.seed_sets(k)
    rows = []
    for r in summary:
        name = r["set_name"]
        dups = gap = None
        if r["parse_ok"] and r["widths_ok"] and name in sets.sets:
            vecs = [v for _, v in sets.sets[name].rows()]
            dups = sum(1 for i in range(len(vecs)) if any(vecs[i] == vecs[j] for j in range(i)))
            gaps = [_gap(vecs[i], vecs[j]) for i in range(len(vecs)) for j in range(i)]
            gap = min(gaps) if gaps else None
        rows.append((name, r["nonblank"], r["used"], r["ignored"], r["parse_ok"], r["widths_ok"], dups, gap))
    return spark.createDataFrame(rows, "set_name string, nonblank int, used int, ignored int, parse_ok boolean, "
                                       "widths_ok boolean, duplicates int, min_gap double")


def format_centroid_lines(spark: SparkSession, base_dir: str, k: int = DEFAULT_K,
                          output_root: str | None = None) -> DataFrame:
    """Each seed set rendered as centroid-file lines; one file per set is written too."""
    sets = workspace(spark, base_dir).seed_sets(k)
    root = output_root or work_dir(spark)
    rows = []
    for name, vecs in sorted(sets.vectors.items()):
        lines = [centroid_line(vec) for vec in vecs]
        write_lines(spark, lines, f"{root.rstrip('/')}/{name}")
        rows.extend((name, cid, line) for cid, line in enumerate(lines))
    return spark.createDataFrame(rows, "set_name string, cluster_id int, line string")


def seed_cost_lines(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Cost of every usable seed set under both metrics, rendered as cost-file lines (one pass)."""
    ws = workspace(spark, base_dir)
    sets = ws.usable_sets(k)
    names = sorted(sets)
    models = [sets[n] for n in names for _ in METRIC_ORDER]
    metrics = [m for _ in names for m in METRIC_ORDER]
    results = aggregate.step_many(ws.scan(), models, metrics)
    rows = []
    for i, res in enumerate(results):
        name, metric = names[i // len(METRIC_ORDER)], metrics[i]
        rows.append((name, metric, res.cost, cost_line(res.cost)))
    return spark.createDataFrame(rows, "set_name string, metric string, cost double, line string")


# ---------------------------------------------------------------- saved runs

def _run_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return workspace(spark, base_dir).table(RUN_FILES)


def saved_costs(run_files: DataFrame) -> DataFrame:
    """(run_name, iteration, cost) of every cost line."""
    parsed = with_parsed(run_files.where(F.col("kind") == "cost").select("run_name", "iteration", "line"))
    return parsed.select("run_name", "iteration", F.col("parsed.features")[0].alias("cost"))


def saved_centroids(run_files: DataFrame) -> DataFrame:
    """(run_name, iteration, cluster_id, centroid, complete) of every centroid line."""
    cents = with_parsed(run_files.where(F.col("kind") == "cent").select("run_name", "iteration", "line_no", "line"))
    has_cost = (run_files.where(F.col("kind") == "cost").select("run_name", "iteration").distinct()
                .withColumn("has_cost", F.lit(True)))
    return (cents.join(has_cost, ["run_name", "iteration"], "left")
            .select("run_name", "iteration", (F.col("line_no") - 1).cast("int").alias("cluster_id"),
                    F.col("parsed.features").alias("centroid"),
                    F.coalesce(F.col("has_cost"), F.lit(False)).alias("complete")))


def saved_model(run_files: DataFrame, run_name: str) -> Centroids:
    """The centroids that ``run_name`` saved at its highest iteration with a cost line."""
    cents = saved_centroids(run_files).where(F.col("run_name") == run_name)
    last = cents.where("complete").agg(F.max("iteration")).collect()[0][0]
    if last is None:
        raise ValueError(f"saved run {run_name!r} has no iteration with a cost line")
    return Centroids.from_df(cents.where(F.col("iteration") == last))


def read_saved_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """All saved centroid files of earlier runs as typed centroid history."""
    return saved_centroids(_run_files(spark, base_dir))


def read_saved_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved cost files as each run's cost curve, with the change from the previous iteration."""
    costs = saved_costs(_run_files(spark, base_dir))
    prev = costs.select("run_name", (F.col("iteration") + 1).alias("iteration"), F.col("cost").alias("prev"))
    change = F.col("cost") - F.col("prev")
    return (costs.join(prev, ["run_name", "iteration"], "left")
            .select("run_name", "iteration", "cost", change.alias("change"),
                    F.when(change.isNotNull(), change > 0).alias("rose")))


def run_status(run_files: DataFrame, requests: DataFrame) -> DataFrame:
    """(run_name, last_complete, partial, saved_iterations) of every saved run.

    Iteration i is complete with a cost line and exactly k centroid lines,
    k being the k of the request that names the run (10 when absent).
    """
    ks = (requests.where(F.col("resume_run").isNotNull())
          .groupBy(F.col("resume_run").alias("run_name")).agg(F.max("k").alias("k")))
    per_it = (run_files.groupBy("run_name", "iteration")
              .agg(F.sum((F.col("kind") == "cent").cast("int")).alias("cents"),
                   F.max((F.col("kind") == "cost").cast("int")).alias("costs"))
              .join(ks, "run_name", "left")
              .withColumn("k", F.coalesce(F.col("k"), F.lit(DEFAULT_K)))
              .withColumn("complete", (F.col("costs") == 1) & (F.col("cents") == F.col("k"))))
    w = Window.partitionBy("run_name").orderBy("iteration")
    prefix = (per_it.where("complete").withColumn("rn", F.row_number().over(w) - 1)
              .where(F.col("rn") == F.col("iteration"))
              .groupBy("run_name").agg(F.max("iteration").alias("last_complete")))
    return (per_it.join(prefix, "run_name", "left")
            .groupBy("run_name")
            .agg(F.first("last_complete").alias("last_complete"),
                 F.max(F.when(F.col("last_complete").isNull() | (F.col("iteration") > F.col("last_complete")), 1)
                       .otherwise(0)).alias("p"),
                 F.countDistinct("iteration").cast("int").alias("saved_iterations"))
            .select("run_name", F.col("last_complete").cast("int").alias("last_complete"),
                    (F.col("p") == 1).alias("partial"), "saved_iterations"))


def saved_run_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each saved run: last complete iteration and whether a partial iteration follows."""
    ws = workspace(spark, base_dir)
    return run_status(ws.table(RUN_FILES), ws.table(RUN_REQUESTS))


# ---------------------------------------------------------------- whole text runs

def text_run(spark: SparkSession, lines: DataFrame, seeds, metric: str, iterations: int, root: str,
             width: int = WIDTH) -> DataFrame:
    """The whole text job: parse points, run, write files per iteration.

    Lines are judged as :func:`ingest_lines` does and parsed once.  Rejected ones go to
    ``<root>/quarantine`` with their reason, points that join no final cluster to
    ``<root>/unassigned``.  Seeds of another width fail the job before it writes anything.
    """
    require_width(seeds, width)
    if path_exists(spark, root):
        raise FileExistsError(f"output root {root} already exists")
    classified = classify_lines(lines, width, keep=LINE_KEYS).where(F.col("status") != STATUS_BLANK)
    rejected = F.col("status") != STATUS_OK
    parsed = stage(classified.select(*LINE_KEYS, "status", "features", F.when(rejected, F.col("line")).alias("line")))
    try:
        parsed.where(rejected).select(*LINE_KEYS, "line", F.col("status").alias("reason")) \
            .write.mode("errorifexists").parquet(f"{root.rstrip('/')}/quarantine")
        points = parsed.where(~rejected).select(*LINE_KEYS, "features")
        run = fit(points, seeds, metric, iterations, output=root, width=width, resume_existing=True)
        _, alone = split_assignable(points, run.final, metric, keep=[*LINE_KEYS, "features"])
        alone.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/unassigned")
        return run.history(spark)
    finally:
        release(parsed)


def kmeans_text_run_job(spark: SparkSession, base_dir: str, metric: str, set_name: str = DEFAULT_SET,
                        k: int = DEFAULT_K, iterations: int = DEFAULT_ITERATIONS,
                        output_root: str | None = None) -> DataFrame:
    ws = workspace(spark, base_dir)
    seeds = ws.seeds(set_name, k)
    return text_run(spark, ws.table(POINT_LINES), seeds, metric, iterations, output_root or work_dir(spark))


def kmeans_text_run_euclidean(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET,
                              output_root: str | None = None) -> DataFrame:
    """Text points and a seed file in, 20 Euclidean iterations, centroid and cost files out."""
    return kmeans_text_run_job(spark, base_dir, "euclidean", set_name, output_root=output_root)


def kmeans_text_run_manhattan(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET,
                              output_root: str | None = None) -> DataFrame:
    """Text points and a seed file in, 20 Manhattan iterations, centroid and cost files out."""
    return kmeans_text_run_job(spark, base_dir, "manhattan", set_name, output_root=output_root)


def write_run_text(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET,
                   output_root: str | None = None) -> DataFrame:
    """Write the Euclidean run's history as text and read every line back as numbers."""
    run = workspace(spark, base_dir).run("euclidean", set_name)
    root = output_root or work_dir(spark)
    write_run(spark, run, root)
    back = with_parsed(read_run_text(spark, root))
    return back.select("iteration", "kind", "line_no", F.col("parsed.features").alias("numbers"))
