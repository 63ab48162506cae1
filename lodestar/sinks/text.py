"""Text sinks for runs: per-iteration centroid and cost files.

Layout of a run written under ``root``::

    root/<i>/cent/   one line per surviving cluster, in cluster_id order:
                     a tab, then the centroid's doubles joined by spaces
    root/<i>/cost/   one line: the iteration's cost, then a tab

Numbers use Java's double rendering (see :mod:`lodestar.functions.javafmt`)
so saved centroid files are valid seed files and read back bit for bit.
Files are written through the session's file system; an existing output is
refused, but for the unfinished iterations of a run that is being continued.
The content is k lines, built on the driver from the small model.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..functions.javafmt import centroid_line, cost_line
from ..operators.model import Centroids
from ..session import file_system, path_exists

CENT_DIR = "cent"
COST_DIR = "cost"


def write_lines(spark: SparkSession, lines, path: str, replace: bool = False) -> None:
    """Write a few lines as the folder ``path`` holding one part file, refusing an existing path unless ``replace``.

    The content is a small driver-side model, so it is written straight
    through the Hadoop file system of the session (any storage Spark can
    write to) instead of launching a distributed job for ten lines.  The
    folder layout is the one Spark's text writer produces.
    """
    text = "".join(line + "\n" for line in lines)
    fs, folder = file_system(spark, path)
    if not replace and fs.exists(folder):
        raise FileExistsError(f"path {path} already exists")
    inside = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    out = fs.create(inside(folder, "part-00000.txt"), replace)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    fs.create(inside(folder, "_SUCCESS"), replace).close()


def write_centroids(spark: SparkSession, model: Centroids, path: str, replace: bool = False) -> None:
    """Write one centroid file (a folder with one part file) in cluster_id order."""
    write_lines(spark, [centroid_line(vec) for _, vec in model.rows()], path, replace)


def write_cost(spark: SparkSession, cost: float, path: str, replace: bool = False) -> None:
    """Write one cost file: the cost and a tab."""
    write_lines(spark, [cost_line(cost)], path, replace)


def iteration_paths(root: str, iteration: int, cent_dir: str = CENT_DIR, cost_dir: str = COST_DIR):
    base = f"{root.rstrip('/')}/{iteration}"
    return f"{base}/{cent_dir}", f"{base}/{cost_dir}"


def is_complete(spark: SparkSession, root: str, iteration: int, cent_dir: str = CENT_DIR, cost_dir: str = COST_DIR) -> bool:
    """Whether both files of ``iteration`` were written to their end."""
    return all(path_exists(spark, f"{p}/_SUCCESS") for p in iteration_paths(root, iteration, cent_dir, cost_dir))


def last_complete(spark: SparkSession, root: str, cent_dir: str = CENT_DIR, cost_dir: str = COST_DIR) -> int:
    """The last iteration under ``root`` up to which all are complete; -1 if there is none."""
    iteration = 0
    while is_complete(spark, root, iteration, cent_dir, cost_dir):
        iteration += 1
    return iteration - 1


def write_iteration(spark: SparkSession, root: str, iteration: int, updated: Centroids, cost: float,
                    cent_dir: str = CENT_DIR, cost_dir: str = COST_DIR, resumed: bool = False) -> None:
    """Write the centroids after iteration ``iteration`` and the cost it started from.

    In a ``resumed`` run a complete iteration stays as it is and an unfinished one is written anew.
    """
    if resumed and is_complete(spark, root, iteration, cent_dir, cost_dir):
        return
    cent_path, cost_path = iteration_paths(root, iteration, cent_dir, cost_dir)
    write_centroids(spark, updated, cent_path, resumed)
    write_cost(spark, cost, cost_path, resumed)


def write_run(spark: SparkSession, run, root: str, cent_dir: str = CENT_DIR, cost_dir: str = COST_DIR,
              threads: int = 8) -> None:
    """Write a finished run's history under ``root`` (refused when it exists), files in parallel."""
    from concurrent.futures import ThreadPoolExecutor

    if path_exists(spark, root):
        raise FileExistsError(f"output root {root} already exists")
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = [pool.submit(write_iteration, spark, root, it, run.step_at(it).updated, run.step_at(it).cost,
                               cent_dir, cost_dir) for it in run.iterations()]
        for f in futures:
            f.result()


def read_run_text(spark: SparkSession, root: str):
    """Read a written run back as (iteration, kind, line_no, line) rows.

    Each file is a handful of lines; it is read whole so line order is exact.
    """
    from pyspark.sql import functions as F
    files = spark.read.text(f"{root.rstrip('/')}/*/*/", wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), "value")
    parts = F.split(F.col("file"), "/")
    return (files.select(
        F.element_at(parts, -3).cast("int").alias("iteration"),
        F.element_at(parts, -2).alias("kind"),
        F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("pos", "line"))
        .select("iteration", "kind", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))
