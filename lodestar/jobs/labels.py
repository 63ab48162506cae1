"""The history of each point's cluster label, kept in a table that late and corrected deliveries mend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.assign import assign
from ..operators.model import EUCLIDEAN, Centroids
from ..session import release, stage, work_dir
from ..sinks.buckets import merge_buckets, read_buckets
from ..sources.tables import RUN_FILES, VECTORS
from .common import workspace
from .text_jobs import saved_model

KEYS = ["point_id", "ingested_at"]


def _joined(rows: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` with neighbours of the same label made one, in order of ``valid_from`` within ``by``."""
    order = Window.partitionBy(*by).orderBy("valid_from")
    first = (F.row_number().over(order) == 1) | ~F.col("cluster_id").eqNullSafe(F.lag("cluster_id").over(order))
    runs = rows.withColumn("first", first.cast("int")).withColumn("run", F.sum("first").over(order))
    return runs.groupBy(*by, "run").agg(F.min("valid_from").alias("valid_from"),
                                        F.max("cluster_id").alias("cluster_id"),
                                        F.sum("deliveries").alias("deliveries"))


def label_periods(deliveries: DataFrame) -> DataFrame:
    """Periods of equal label (null included) from distinct deliveries (point_id, ingested_at, cluster_id).

    Neighbours are joined within each day first.  So of a point delivered very
    often, one task sees a row per day and change of label, not every delivery.
    """
    rows = deliveries.select("point_id", F.col("ingested_at").alias("valid_from"), "cluster_id",
                             F.lit(1).cast("long").alias("deliveries"))
    by_day = _joined(rows.withColumn("day", F.to_date("valid_from")), ["point_id", "day"])
    periods = _joined(by_day.drop("run"), ["point_id"])
    ends = F.lead("valid_from").over(Window.partitionBy("point_id").orderBy("valid_from"))
    return periods.select("point_id", "valid_from", ends.alias("valid_to"), "cluster_id", "deliveries")


def load_labels(spark: SparkSession, root: str, rows: DataFrame, model: Centroids) -> None:
    """Label ``rows`` and bring the history under ``root`` up to date.

    ``<root>/deliveries`` holds every labelled delivery once, ``<root>/periods``
    the history.  Both are kept in buckets of point_id, and only buckets with
    new rows are written again.  Rows may come in any batches, in any order and
    more than once; a load that broke off is mended by repeating it.
    """
    labelled = assign(rows.select(*KEYS, "features"), model, EUCLIDEAN, keep=KEYS, include_unassigned=True)
    new = stage(labelled.groupBy(*KEYS).agg(F.max("cluster_id").alias("cluster_id")))

    def distinct(old: DataFrame | None, batch: DataFrame) -> DataFrame:
        both = batch if old is None else old.unionByName(batch)
        return both.groupBy(*KEYS).agg(F.max("cluster_id").alias("cluster_id"))

    try:
        deliveries = merge_buckets(spark, f"{root}/deliveries", new, "point_id", distinct)
        merge_buckets(spark, f"{root}/periods", deliveries, "point_id", lambda _, held: label_periods(held))
    finally:
        release(new)


def point_label_history(spark: SparkSession, base_dir: str, saved_run: str = "adhoc-l2-spread",
                        history_root: str | None = None) -> DataFrame:
    """Periods of each point's label under a saved run's last complete model.

    The period that still holds has a null ``valid_to``.  With
    ``history_root`` the vectors are merged into the history kept there.
    """
    ws = workspace(spark, base_dir)
    root = (history_root or work_dir(spark)).rstrip("/")
    vectors = ws.table(VECTORS)
    load_labels(spark, root, vectors, saved_model(ws.table(RUN_FILES), saved_run))
    history = read_buckets(spark, f"{root}/periods")
    return label_periods(vectors.select(*KEYS, F.lit(None).cast("int").alias("cluster_id"))) if history is None else history
