"""Structured Streaming jobs: assignment, hourly counts, ingest and mini-batch k-means.

Every query reads its table as a file stream and writes through
``foreachBatch`` into folders keyed by the micro-batch id, written in
overwrite mode.  A batch replayed after a restart (Spark re-runs the last
uncommitted batch with the same id) therefore replaces its own output
instead of duplicating it, which with the checkpointed source offsets gives
exactly-once results.  ``availableNow`` triggers process what has landed and
stop, so the same code serves a backfill and a scheduled incremental run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from ..operators import aggregate, assign
from ..operators.model import Centroids
from ..session import file_system, path_exists, work_dir
from ..sources.tables import POINT_LINES, VECTORS, table_path
from ..sources.text import STATUS_OK, classify_lines

ROW_KEYS = ["point_id", "ingested_at"]


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table ``name`` under ``base_dir`` as a file stream (schema taken from the files)."""
    path = table_path(base_dir, name)
    folder, _, file_name = path.rpartition("/")
    fs, found = file_system(spark, path)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.getFileStatus(found).isFile():
        # A table held in one file: watch its folder, admitting only that file.
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _run_to_end(stream: DataFrame, handler, checkpoint: str):
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def assign_stream(stream: DataFrame, model: Centroids, metric: str, sink: str, rejects: str,
                  checkpoint: str) -> None:
    """Assign streaming vectors to a fixed model; assigned rows to ``sink``, the rest to ``rejects``."""

    def handle(batch: DataFrame, batch_id: int):
        # Kept are the labels and why a row has none; the vectors would take many times as much.
        marked = batch.withColumn("no_features", F.col("features").isNull())
        labelled = assign.assign(marked, model, metric, keep=ROW_KEYS + ["event_time", "no_features"],
                                 include_unassigned=True)
        labelled.persist()
        try:
            labelled.where(F.col("cluster_id").isNotNull()).select(*ROW_KEYS, "event_time", "cluster_id", "distance") \
                .write.mode("overwrite").parquet(_batch_path(sink, batch_id))
            labelled.where(F.col("cluster_id").isNull()).select(
                *ROW_KEYS, F.when(F.col("no_features"), F.lit("null_features"))
                .otherwise(F.lit("no_finite_distance")).alias("reason")) \
                .write.mode("overwrite").parquet(_batch_path(rejects, batch_id))
        finally:
            labelled.unpersist()

    _run_to_end(stream, handle, checkpoint)


def _root(spark, output_root):
    return (output_root or work_dir(spark)).rstrip("/")


def _close_seeds(spark, base_dir):
    from ..jobs.common import workspace
    return workspace(spark, base_dir).seeds("close", 10)


def stream_assign_points(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Assign vectors to the fixed ``close`` seeds as they land; exactly-once table output."""
    root = _root(spark, output_root)
    assign_stream(read_stream(spark, base_dir, VECTORS), _close_seeds(spark, base_dir), "euclidean",
                  f"{root}/assigned", f"{root}/rejected", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/assigned").select(*ROW_KEYS, "cluster_id", "distance")


def hourly_counts(stream: DataFrame, model: Centroids, metric: str, sink: str, checkpoint: str,
                  watermark: str | None, output_mode: str) -> None:
    """Count assigned rows per event-time hour and cluster; each batch's changed rows go to ``sink``."""
    labelled = assign.assign(stream, model, metric, keep=["event_time"]).where(F.col("event_time").isNotNull())
    # Zone-free times fall in windows as they stand; only a watermark needs instants.
    zone_free = bool(watermark) and isinstance(labelled.schema["event_time"].dataType, TimestampNTZType)
    tz = stream.sparkSession.conf.get("spark.sql.session.timeZone")
    if zone_free:
        # Watermarks need an instant: read the stored wall clock as UTC, so hours
        # align to the stored hours whatever the session's time zone.
        labelled = labelled.withColumn("event_time", F.from_utc_timestamp(F.col("event_time").cast("timestamp"), tz))
    if watermark:
        labelled = labelled.withWatermark("event_time", watermark)
    start = F.col("w.start")
    if zone_free:
        start = F.to_utc_timestamp(start, tz).cast("timestamp_ntz")
    counts = (labelled.groupBy(F.window("event_time", "1 hour").alias("w"), "cluster_id")
              .agg(F.count(F.lit(1)).alias("points"))
              .select(start.alias("window_start"), "cluster_id", "points"))

    def handle(batch: DataFrame, batch_id: int):
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    query = (counts.writeStream.outputMode(output_mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The current count per (window_start, cluster_id): its value in the latest batch that changed it."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], "window_start timestamp_ntz, cluster_id int, points bigint")
    rows = spark.read.parquet(sink)
    return (rows.groupBy("window_start", "cluster_id")
            .agg(F.max_by("points", "batch_id").alias("points")))


def stream_cluster_counts_hourly(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Running count per event-time hour and nearest seed cluster, counting late rows too.

    There is no watermark: every row updates its window however late it
    lands, and the state holds one count per hour and cluster.
    """
    root = _root(spark, output_root)
    hourly_counts(read_stream(spark, base_dir, VECTORS), _close_seeds(spark, base_dir), "euclidean",
                  f"{root}/counts", f"{root}/_checkpoint", None, "update")
    return latest_counts(spark, f"{root}/counts")


def stream_watermark_counts(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Hourly counts per cluster, each window closed and emitted once the watermark passes it (one hour)."""
    root = _root(spark, output_root)
    hourly_counts(read_stream(spark, base_dir, VECTORS), _close_seeds(spark, base_dir), "euclidean",
                  f"{root}/counts", f"{root}/_checkpoint", "1 hour", "append")
    return latest_counts(spark, f"{root}/counts")


def ingest_stream(stream: DataFrame, width: int, points: str, quarantine: str, checkpoint: str) -> None:
    """Parse streaming lines: typed points to ``points``, bad lines with a reason to ``quarantine``."""

    def handle(batch: DataFrame, batch_id: int):
        classified = classify_lines(batch, width, keep=["file_name", "line_no"]).where(F.col("status") != "blank")
        # The lines are parsed for each output: parsed vectors take far more room than their text.
        classified.where(F.col("status") == STATUS_OK).select("file_name", "line_no", "features") \
            .write.mode("overwrite").parquet(_batch_path(points, batch_id))
        classified.where(F.col("status") != STATUS_OK) \
            .select("file_name", "line_no", "line", F.col("status").alias("reason")) \
            .write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))

    _run_to_end(stream, handle, checkpoint)


def stream_ingest_point_lines(spark: SparkSession, base_dir: str, output_root: str | None = None,
                              width: int = 58) -> DataFrame:
    """Landed text lines parsed as a stream into typed points plus a quarantine, exactly once."""
    root = _root(spark, output_root)
    ingest_stream(read_stream(spark, base_dir, POINT_LINES), width, f"{root}/points", f"{root}/quarantine",
                  f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/points").select("file_name", "line_no", "features")


def minibatch_stream(stream: DataFrame, seeds: Centroids, metric: str, model_root: str, checkpoint: str) -> None:
    """Move centroids toward each batch's members with per-cluster learning rates 1 / (points seen).

    The model after every batch is written under ``model_root/batch_id=<id>``
    together with the running counts; a restarted query continues from the
    latest saved model.
    """
    spark = stream.sparkSession

    def latest(before: int):
        if not path_exists(spark, model_root):
            return seeds, {}
        saved = spark.read.parquet(model_root).where(F.col("batch_id") < before)
        last = saved.agg(F.max("batch_id")).collect()[0][0]
        if last is None:
            return seeds, {}
        rows = saved.where(F.col("batch_id") == last).collect()
        return (Centroids.from_rows((r["cluster_id"], r["centroid"]) for r in rows),
                {r["cluster_id"]: r["seen"] for r in rows})

    def handle(batch: DataFrame, batch_id: int):
        model, seen = latest(batch_id)
        res = aggregate.step(batch.select("features"), model, metric)
        rows = []
        for cid, vec in model.rows():
            n = res.sizes.get(cid, 0)
            total = seen.get(cid, 0) + n
            if n:
                mean = [s for s in res.updated.rows() if s[0] == cid][0][1]
                rate = n / total
                vec = [c + rate * (m - c) for c, m in zip(vec, mean)]
            rows.append((cid, vec, total, res.cost, batch_id))
        spark.createDataFrame(rows, "cluster_id int, centroid array<double>, seen long, batch_cost double, "
                                    "batch_id long").drop("batch_id") \
            .write.mode("overwrite").parquet(_batch_path(model_root, batch_id))

    _run_to_end(stream, handle, checkpoint)


def stream_minibatch_kmeans(spark: SparkSession, base_dir: str, output_root: str | None = None,
                            max_files: int | None = 1) -> DataFrame:
    """Update centroids continuously as vectors land; returns the model after every batch."""
    root = _root(spark, output_root)
    minibatch_stream(read_stream(spark, base_dir, VECTORS, max_files), _close_seeds(spark, base_dir),
                     "euclidean", f"{root}/model", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/model").select("batch_id", "cluster_id", "centroid", "seen", "batch_cost")
