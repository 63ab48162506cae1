"""Monthly retraining: each month's model starts from the one before and sees all points so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregate import StepResult, step_many
from ..operators.blocks import pack
from ..operators.model import EUCLIDEAN
from ..plans.fit import DEFAULT_ITERATIONS, RunSpec, fit_many
from ..session import work_dir
from ..sources.tables import VECTORS
from .common import DEFAULT_SET, WIDTH, workspace


def _mean_cost(scored: StepResult) -> float | None:
    return scored.cost / scored.assigned if scored.assigned else None


def monthly_refit(spark: SparkSession, base_dir: str, set_name: str = DEFAULT_SET,
                  iterations: int = DEFAULT_ITERATIONS, output_root: str | None = None) -> DataFrame:
    """One Euclidean run per calendar month over all rows ingested up to its end.

    The first month starts from the seeds, each later one from the centroids
    the month before ended with.  ``old_cost`` and ``new_cost`` compare the
    start and final centroids on the month's own rows, so they show what
    refitting gained.  Each month's model is saved as
    ``<root>/month=<first day>`` (cluster_id, centroid, size).
    """
    ws = workspace(spark, base_dir)
    root = (output_root or work_dir(spark)).rstrip("/")
    month = F.trunc("ingested_at", "month").alias("month")
    points = ws.stage_custom(("by_month", "features"), pack(ws.table(VECTORS).select(month, "features"), by="month"))
    months = [r["month"] for r in points.select("month").distinct().orderBy("month").collect()]
    model, rows = ws.seeds(set_name), []
    for month in months:
        run = fit_many(points.where(F.col("month") <= F.lit(month)), [RunSpec(model, EUCLIDEAN, iterations)],
                       width=WIDTH, strict=False)[0]
        if not run.steps:  # no point joins a cluster: the model passes on
            continue
        own = points.where(F.col("month") == F.lit(month))
        old, new = (_mean_cost(r) for r in step_many(own, [model, run.final], EUCLIDEAN))
        model, sizes = run.final, run.steps[-1].sizes
        saved = [(cid, vec, sizes[cid]) for cid, vec in model.rows()]
        spark.createDataFrame(saved, "cluster_id int, centroid array<double>, size long").coalesce(1) \
            .write.mode("errorifexists").parquet(f"{root}/month={month}")
        rows.extend((month, *row, old, new) for row in saved)
    return spark.createDataFrame(rows, "month date, cluster_id int, centroid array<double>, size long, "
                                       "old_cost double, new_cost double")
