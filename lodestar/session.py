"""Session helpers: building a session, finding shared storage, staging inputs.

Iterative clustering reads the same points many times, so the points are
staged once.  Two kinds of staging exist:

* ``persist`` keeps the rows in executor memory (spilling to disk).  If an
  executor is lost Spark recomputes the lost blocks from the lineage, which
  is cheap when the lineage is a narrow scan + parse of the source files.
* ``checkpoint`` writes the rows to the reliable checkpoint directory named by
  ``spark.checkpoint.dir`` and cuts the lineage.  Used when the rows come out
  of a shuffle (deduplication, sampling) so a lost executor does not force
  the shuffle to be redone.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "lodestar.work.dir"
# How staged points are held between passes: memory_and_disk (default),
# disk_only, or none (every pass reads the source again, column-pruned).
STAGE_LEVEL_CONF = "lodestar.stage.storageLevel"
_LEVELS = {"memory_and_disk": StorageLevel.MEMORY_AND_DISK, "disk_only": StorageLevel.DISK_ONLY}


def build_session(master: str = "local[*]", app_name: str = "lodestar", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings this library is tuned for (AQE on, UI off, UTC)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint directory of the session.

    Taken from the SparkContext or ``spark.checkpoint.dir``.  Only a local
    session without one gets a fresh private folder; a cluster session must
    name shared storage itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lodestar-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """A fresh folder for outputs of jobs that were not given an output path.

    Uses ``lodestar.work.dir`` when set, else a new subfolder of the
    checkpoint directory (shared storage on a cluster).
    """
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/lodestar-work"
    return f"{base.rstrip('/')}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system; one without a scheme is in the session's default one."""
    fs, found = file_system(spark, path)
    return bool(fs.exists(found))


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as an object of it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def stage(df: DataFrame, reliable: bool = False) -> DataFrame:
    """Materialise ``df`` once for repeated use.

    ``reliable=False`` persists in memory and disk; ``reliable=True`` writes a
    checkpoint to shared storage so the lineage (and its shuffles) is cut.
    """
    if reliable:
        checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    level = (df.sparkSession.conf.get(STAGE_LEVEL_CONF, None) or "memory_and_disk").lower()
    if level == "none":
        return df
    if level not in _LEVELS:
        raise ValueError(f"{STAGE_LEVEL_CONF} must be one of {sorted(_LEVELS) + ['none']}, not {level!r}")
    staged = df.persist(_LEVELS[level])
    staged.count()
    return staged


def release(df: DataFrame | None) -> None:
    """Drop a persisted DataFrame, ignoring ones that were never cached."""
    if df is not None:
        try:
            df.unpersist(blocking=False)
        except Exception:
            pass


_shipped: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session (once per application).

    Zips the installed package and adds it with ``addPyFile``, which Spark
    distributes to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    import zipfile
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    name = os.path.basename(pkg_dir)
    fd, archive = tempfile.mkstemp(prefix=f"{name}-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _shipped.add(app)
