"""Shared state of the jobs: staged points, parsed seed sets and finished runs.

Many reports look at the same run (for instance the 20-iteration run from
the ``close`` seeds), so a workspace per (session, input folder) keeps:

* the points staged once (features only, which is all a run reads), packed into blocks for runs;
* the parsed seed sets;
* finished runs, keyed by what defines them, so a report reuses a run
  instead of repeating its 20 passes.  Runs requested together are computed
  together, one pass per iteration for all of them.

Only small things live on the driver: models, costs and sizes.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.blocks import is_packed, pack
from ..operators.model import Centroids, normalize_metric
from ..plans.fit import DEFAULT_ITERATIONS, Run, RunSpec, fit_many
from ..session import release, stage
from ..sources.seeds import DEFAULT_K, SeedSets, read_seed_sets
from ..sources.tables import LINEITEM, POINT_LINES, SEED_FILES, VECTORS, read_table

WIDTH = 58
DEFAULT_SET = "close"
METRIC_ORDER = ("euclidean", "manhattan")

# Tables that grow with the data; small fixed tables are read as they are.
LARGE_TABLES = {VECTORS, POINT_LINES, LINEITEM}

_lock = threading.Lock()
_workspaces: dict = {}


def _parallel_points(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its files give fewer splits than that."""
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


class Workspace:
    """Staged inputs and cached runs for one input folder in one session."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._points: dict = {}
        self._seeds: dict = {}
        self._runs: dict = {}
        self._splits: dict = {}
        self.signature = None

    def table(self, name: str) -> DataFrame:
        """The input table ``name``; a large one whose files give fewer splits than cores is spread."""
        df = read_table(self.spark, self.base_dir, name)
        if name in LARGE_TABLES:
            if name not in self._splits:
                self._splits[name] = df.rdd.getNumPartitions()
            if self._splits[name] < self.spark.sparkContext.defaultParallelism:
                return df.repartition(self.spark.sparkContext.defaultParallelism)
        return df

    def points(self, table: str = VECTORS, features: str = "features") -> DataFrame:
        """The vectors of ``table`` staged for repeated passes: one ``features`` column."""
        key = (table, features)
        if key not in self._points:
            df = read_table(self.spark, self.base_dir, table).select(F.col(features).alias("features"))
            self._points[key] = stage(_parallel_points(df))
        return self._points[key]

    def blocks(self, table: str = VECTORS, features: str = "features") -> DataFrame:
        """The same vectors, or those staged under this key, packed and staged for the passes of runs."""
        points = self._points.get((table, features))
        if points is not None and is_packed(points):
            return points
        key = (table, features, "packed")
        if key not in self._points:
            if points is None:
                points = _parallel_points(read_table(self.spark, self.base_dir, table).select(F.col(features).alias("features")))
            self._points[key] = stage(pack(points))
        return self._points[key]

    def scan(self, table: str = VECTORS) -> DataFrame:
        """The ``features`` of ``table`` for a single pass: staged points if already staged, else a pruned scan."""
        staged = self._points.get((table, "features"))
        if staged is not None:
            return staged
        return self.table(table).select("features")

    def remember(self, key, run: Run) -> None:
        """Keep a run computed elsewhere (for instance one that also wrote files) for later reports."""
        self._runs[key] = run

    def run_key(self, metric: str, set_name: str = DEFAULT_SET, k: int = DEFAULT_K,
                iterations: int = DEFAULT_ITERATIONS, points_key=(VECTORS, "features")):
        return (points_key, normalize_metric(metric), (set_name, k), iterations)

    def stage_custom(self, key, df: DataFrame, reliable: bool = False) -> DataFrame:
        """Stage a derived point set (e.g. deduplicated points) under ``key``."""
        if key not in self._points:
            self._points[key] = stage(df if reliable else _parallel_points(df), reliable=reliable)
        return self._points[key]

    def seed_sets(self, k: int = DEFAULT_K) -> SeedSets:
        if k not in self._seeds:
            self._seeds[k] = read_seed_sets(self.table(SEED_FILES), k)
        return self._seeds[k]

    def seeds(self, set_name: str = DEFAULT_SET, k: int = DEFAULT_K, width: int | None = WIDTH) -> Centroids:
        """The seeds of one set; raises when it does not parse or has the wrong width."""
        sets = self.seed_sets(k)
        if set_name in sets.errors:
            raise ValueError(f"seed set {set_name!r}: {sets.errors[set_name]}")
        if set_name in sets.vectors and set_name not in sets.sets:
            raise ValueError(f"seed set {set_name!r} has seeds of different widths {sorted(sets.widths[set_name])}")
        if set_name not in sets.sets:
            raise ValueError(f"no seed set named {set_name!r}")
        model = sets.sets[set_name]
        if width is not None and model.d != width:
            raise ValueError(f"seed set {set_name!r} has width {model.d}, expected {width}")
        return model

    def usable_sets(self, k: int = DEFAULT_K, width: int = WIDTH) -> dict:
        return self.seed_sets(k).usable(width)

    def runs(self, requests, points_key=(VECTORS, "features")) -> list:
        """Runs for (metric, seeds_key, seeds, iterations) requests; cached, computed together."""
        todo, keys = [], []
        for metric, seeds_key, seeds, iterations in requests:
            key = (points_key, normalize_metric(metric), seeds_key, iterations)
            keys.append(key)
            if key not in self._runs and key not in [t[0] for t in todo]:
                todo.append((key, RunSpec(seeds, metric, iterations)))
        if todo:
            done = fit_many(self.blocks(*points_key), [spec for _, spec in todo], width=None)
            for (key, _), run in zip(todo, done):
                self._runs[key] = run
        return [self._runs[k] for k in keys]

    def run(self, metric: str, set_name: str = DEFAULT_SET, k: int = DEFAULT_K,
            iterations: int = DEFAULT_ITERATIONS) -> Run:
        """The run of ``metric`` from seed set ``set_name`` over the vectors table."""
        seeds = self.seeds(set_name, k)
        return self.runs([(metric, (set_name, k), seeds, iterations)])[0]

    def both_runs(self, set_name: str = DEFAULT_SET, k: int = DEFAULT_K,
                  iterations: int = DEFAULT_ITERATIONS) -> dict:
        """{metric: run} for both metrics, computed in one set of passes."""
        seeds = self.seeds(set_name, k)
        runs = self.runs([(m, (set_name, k), seeds, iterations) for m in METRIC_ORDER])
        return dict(zip(METRIC_ORDER, runs))

    def close(self):
        for df in self._points.values():
            release(df)
        self._points.clear()
        self._runs.clear()


def _signature(spark: SparkSession, base_dir: str):
    """Changes whenever a file under ``base_dir`` does, on any storage; reads no file's content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(base_dir)
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def workspace(spark: SparkSession, base_dir: str) -> Workspace:
    """The workspace of ``base_dir`` in this session (created on first use).

    A workspace is dropped when its input files change, so staged points and
    cached runs never outlive the data they came from.
    """
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"))
    sig = _signature(spark, base_dir)
    with _lock:
        ws = _workspaces.get(key)
        if ws is not None and ws.signature != sig:
            ws.close()
            ws = None
        if ws is None:
            stale = [k for k in _workspaces if k[0] != key[0]]
            for k in stale:
                _workspaces.pop(k, None)
            ws = _workspaces[key] = Workspace(spark, base_dir)
            ws.signature = sig
        return ws
