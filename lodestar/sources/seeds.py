"""Seed scan: the first k non-blank lines of a seed file become centroids 0..k-1.

Seed files hold one centroid per line, numbers separated by spaces and/or
tabs (a leading tab, as in saved centroid files, is fine).  Blank lines are
skipped; lines after the first k non-blank ones are ignored with a warning.
A bad token among the used lines makes that seed file unusable.

The numbering uses ``row_number() <= k`` per file, which Spark evaluates as a
per-group limit before the shuffle, so a huge seed file costs no more than
k rows per task.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import STATUS_BLANK, STATUS_OK, with_parsed
from ..operators.model import Centroids

log = logging.getLogger(__name__)

DEFAULT_K = 10


def numbered_seed_lines(lines: DataFrame, k: int = DEFAULT_K, set_col: str = "set_name") -> DataFrame:
    """(set, cluster_id, line_no, status, width, features) of the first k non-blank lines per set."""
    parsed = with_parsed(lines.select(set_col, "line_no", "line"))
    nonblank = parsed.where(F.col("parsed.status") != STATUS_BLANK)
    w = Window.partitionBy(set_col).orderBy("line_no")
    return (nonblank.withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") <= k)
            .select(set_col, (F.col("rn") - 1).cast("int").alias("cluster_id"), "line_no",
                    F.col("parsed.status").alias("status"), F.col("parsed.width").alias("width"),
                    F.col("parsed.features").alias("features")))


def seed_set_summary(lines: DataFrame, k: int = DEFAULT_K, width: int | None = None,
                     set_col: str = "set_name") -> DataFrame:
    """Per set: nonblank, used, ignored, parse_ok and (when ``width`` is given) widths_ok."""
    parsed = with_parsed(lines.select(set_col, "line_no", "line"))
    counts = (parsed.groupBy(set_col)
              .agg(F.sum((F.col("parsed.status") != STATUS_BLANK).cast("int")).cast("int").alias("nonblank")))
    used = (numbered_seed_lines(lines, k, set_col).groupBy(set_col)
            .agg(F.min((F.col("status") == STATUS_OK).cast("int")).alias("all_ok"),
                 F.min(F.col("width")).alias("min_w"), F.max(F.col("width")).alias("max_w")))
    out = counts.join(used, set_col, "left").select(
        set_col, "nonblank",
        F.least(F.col("nonblank"), F.lit(k)).cast("int").alias("used"),
        (F.col("nonblank") - F.least(F.col("nonblank"), F.lit(k))).cast("int").alias("ignored"),
        F.coalesce(F.col("all_ok") == 1, F.lit(True)).alias("parse_ok"),
        "min_w", "max_w")
    if width is not None:
        out = out.withColumn("widths_ok", F.coalesce((F.col("min_w") == width) & (F.col("max_w") == width),
                                                     F.lit(False)))
    return out.drop("min_w", "max_w")


@dataclass
class SeedSets:
    """Seed sets read from a lines table, with the sets that failed and the warnings."""

    sets: dict = field(default_factory=dict)         # name -> Centroids (sets of one width)
    errors: dict = field(default_factory=dict)       # name -> reason the set cannot be read
    warnings: list = field(default_factory=list)
    widths: dict = field(default_factory=dict)       # name -> set of widths of the used lines
    vectors: dict = field(default_factory=dict)      # name -> parsed seed vectors, any widths

    def usable(self, width: int | None = None) -> dict:
        """Sets that parsed, all of whose used lines have ``width`` (or one common width)."""
        out = {}
        for name, model in self.sets.items():
            ws = self.widths.get(name, set())
            if len(ws) == 1 and (width is None or ws == {width}):
                out[name] = model
        return out


def read_seed_sets(lines: DataFrame, k: int = DEFAULT_K, set_col: str = "set_name",
                   names=None) -> SeedSets:
    """Read seed sets from a (set, line_no, line) table into driver-side models.

    Collects at most k rows per set.  Sets with a bad token among the used
    lines are reported in ``errors``; sets with more than k non-blank lines
    get a warning.  Widths are recorded, not enforced.
    """
    if names is not None:
        lines = lines.where(F.col(set_col).isin(list(names)))
    used = numbered_seed_lines(lines, k, set_col).collect()
    extra = (with_parsed(lines.select(set_col, "line_no", "line"))
             .where(F.col("parsed.status") != STATUS_BLANK)
             .groupBy(set_col).count().where(F.col("count") > k).collect())
    out = SeedSets()
    for r in extra:
        msg = f"seed set {r[set_col]!r} has {r['count']} non-blank lines; using the first {k}"
        log.warning(msg)
        out.warnings.append(msg)
    by_set: dict = {}
    for r in used:
        by_set.setdefault(r[set_col], []).append(r)
    for name, rows in by_set.items():
        rows.sort(key=lambda r: r["cluster_id"])
        bad = [r for r in rows if r["status"] != STATUS_OK]
        if bad:
            out.errors[name] = f"bad token in line {bad[0]['line_no']}"
            log.error("seed set %r: %s", name, out.errors[name])
            continue
        out.widths[name] = {int(r["width"]) for r in rows}
        vecs = [list(r["features"]) for r in rows]
        out.vectors[name] = vecs
        if len(out.widths[name]) == 1:
            out.sets[name] = Centroids.from_vectors(vecs)
    return out


def seed_set_rows(seed_sets: SeedSets, spark: SparkSession) -> DataFrame:
    """(set_name, cluster_id, centroid) rows of the parsed sets."""
    rows = [(name, cid, [float(x) for x in vec]) for name, vecs in sorted(seed_sets.vectors.items())
            for cid, vec in enumerate(vecs)]
    return spark.createDataFrame(rows, "set_name string, cluster_id int, centroid array<double>")


def read_seed_file(spark: SparkSession, path: str, k: int = DEFAULT_K) -> Centroids:
    """Read one seed (or saved centroid) text file: the first k non-blank lines.

    The file is a model of k lines, read whole so that line order is exact.
    """
    text = spark.read.text(path, wholetext=True)
    lines = (text.select(F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
             .select(F.lit(path).alias("set_name"), (F.col("pos") + 1).alias("line_no"), "line"))
    seeds = read_seed_sets(lines, k)
    if path in seeds.errors:
        raise ValueError(f"seed file {path}: {seeds.errors[path]}")
    if path in seeds.vectors and path not in seeds.sets:
        raise ValueError(f"seed file {path} holds seeds of different widths {sorted(seeds.widths[path])}")
    if path not in seeds.sets:
        raise ValueError(f"seed file {path} holds no seeds")
    return seeds.sets[path]


def read_centroids(spark: SparkSession, path: str, k: int = DEFAULT_K) -> DataFrame:
    """(cluster_id, centroid) of the first k non-blank lines of a seed or saved centroid file."""
    return read_seed_file(spark, path, k).to_df(spark)


def require_width(model: Centroids, width: int | None, name: str = "seeds") -> Centroids:
    if width is not None and model.d != width:
        raise ValueError(f"{name} have width {model.d}, expected {width}")
    return model
