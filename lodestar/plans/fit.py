"""Fixed-length k-means from given seeds, with full per-iteration history.

Iteration i assigns every point to the centroids it starts from (the seeds
at i = 0), scores them (the cost before the update) and replaces them by
the element-wise mean of each cluster's members.  Clusters without members
drop out; the others keep their ids.  There is no convergence test and no
randomness: a run always does the requested number of iterations.

Execution: the points are staged once; each iteration is then one Spark
job over them (see :mod:`lodestar.operators.aggregate`) that returns k rows
to the driver.  The centroids re-enter the next job as a constant, so the
plan never grows and needs no lineage cutting.  Many runs (a grid of seed
sets, metrics or k values) are stepped together in the same pass, so a grid
of R runs costs 20 passes, not 20 * R.

When an update reproduces its input centroids exactly, every later
iteration would repeat it, so the remaining history is filled in without
more passes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StructField,
                               StructType)

from ..operators.aggregate import StepResult, step_groups, step_many
from ..operators.assign import FEATURES
from ..operators.model import Centroids, max_model_bytes, normalize_metric
from ..session import path_exists
from ..sinks.text import CENT_DIR, COST_DIR, last_complete, write_iteration

DEFAULT_ITERATIONS = 20

HISTORY_SCHEMA = StructType([
    StructField("iteration", IntegerType(), False),
    StructField("cluster_id", IntegerType(), False),
    StructField("centroid", ArrayType(DoubleType(), False), False),
    StructField("size", LongType(), False),
    StructField("cost", DoubleType(), False),
])


class NoAssignablePoints(RuntimeError):
    """No point joined any cluster, so the run cannot go on."""


@dataclass
class Run:
    """The history of one k-means run: one StepResult per iteration."""

    metric: str
    seeds: Centroids
    first_iteration: int = 0
    steps: list = field(default_factory=list)

    @property
    def last_iteration(self) -> int:
        return self.first_iteration + len(self.steps) - 1

    @property
    def final(self) -> Centroids:
        """Centroids after the last iteration (the seeds if none ran)."""
        return self.steps[-1].updated if self.steps else self.seeds

    def step_at(self, iteration: int) -> StepResult:
        return self.steps[iteration - self.first_iteration]

    def iterations(self):
        return range(self.first_iteration, self.first_iteration + len(self.steps))

    def history_rows(self) -> list:
        """(iteration, cluster_id, centroid, size, cost) per iteration and surviving cluster."""
        rows = []
        for it, res in zip(self.iterations(), self.steps):
            total = res.cost
            for cid, vec in res.updated.rows():
                rows.append((it, cid, vec, res.sizes[cid], total))
        return rows

    def history(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.history_rows(), HISTORY_SCHEMA)

    def cost_rows(self) -> list:
        """(iteration, cost, clusters scored) per iteration."""
        return [(it, res.cost, res.model.k) for it, res in zip(self.iterations(), self.steps)]

    def cost_history(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.cost_rows(), "iteration int, cost double, clusters int")

    def centroid_history(self, spark: SparkSession) -> DataFrame:
        """Long form: (iteration, cluster_id, dim, value) of every updated centroid."""
        return self.history(spark).select(
            "iteration", "cluster_id", F.posexplode("centroid").alias("dim", "value"))


@dataclass
class RunSpec:
    """What to run: seeds, metric, number of iterations, optional output root."""

    seeds: Centroids
    metric: str
    iterations: int = DEFAULT_ITERATIONS
    output: str | None = None
    first_iteration: int = 0
    key: object = None
    cent_dir: str = CENT_DIR
    cost_dir: str = COST_DIR


class _Writer:
    """Writes iteration files in the background while the next pass runs."""

    def __init__(self, spark: SparkSession, resumed: bool):
        self.spark, self.resumed = spark, resumed
        self.pool = None
        self.futures = []

    def submit(self, spec, iteration, updated, cost):
        if self.pool is None:
            self.pool = ThreadPoolExecutor(max_workers=1)
        self.futures.append(self.pool.submit(write_iteration, self.spark, spec.output, iteration, updated, cost,
                                             spec.cent_dir, spec.cost_dir, self.resumed))

    def finish(self):
        try:
            for fut in self.futures:
                fut.result()
        finally:
            if self.pool is not None:
                self.pool.shutdown(wait=True)


def _check_width(spec: RunSpec, width: int | None):
    if width is not None and spec.seeds.k and spec.seeds.d != width:
        raise ValueError(f"seeds have width {spec.seeds.d}, expected {width}")


def fit_many(points: DataFrame, specs, features: str = FEATURES, width: int | None = None,
             strict: bool = True, resume_existing: bool = False) -> list:
    """Run several k-means runs over the same (staged) points, one pass per iteration.

    Returns one :class:`Run` per spec.  With ``strict`` a run in which no
    point joins any cluster raises :class:`NoAssignablePoints`; otherwise
    that run simply stops.  An output root that already exists is refused
    unless ``resume_existing`` (continuing a saved run into its own root).
    """
    specs = list(specs)
    spark = points.sparkSession
    for spec in specs:
        spec.metric = normalize_metric(spec.metric)
        _check_width(spec, width)
        if spec.seeds.k == 0:
            raise ValueError("a run needs at least one seed")
        if spec.output and not resume_existing and path_exists(spark, spec.output):
            raise FileExistsError(f"output root {spec.output} already exists")
    runs = [Run(s.metric, s.seeds, s.first_iteration) for s in specs]
    current = [s.seeds for s in specs]
    done = [s.iterations <= 0 for s in specs]
    writer = _Writer(spark, resume_existing)
    try:
        step_no = 0
        while not all(done):
            active = [i for i, flag in enumerate(done) if not flag]
            results = step_many(points, [current[i] for i in active], [specs[i].metric for i in active], features)
            for i, res in zip(active, results):
                spec, run = specs[i], runs[i]
                if res.assigned == 0:
                    if strict:
                        raise NoAssignablePoints(f"no point joins any cluster at iteration "
                                                 f"{spec.first_iteration + step_no}")
                    done[i] = True
                    continue
                run.steps.append(res)
                if spec.output:
                    writer.submit(spec, run.last_iteration, res.updated, res.cost)
                fixed = res.updated.equals(res.model)
                while fixed and len(run.steps) < spec.iterations:
                    run.steps.append(res)
                    if spec.output:
                        writer.submit(spec, run.last_iteration, res.updated, res.cost)
                current[i] = res.updated
                if len(run.steps) >= spec.iterations:
                    done[i] = True
            step_no += 1
    finally:
        writer.finish()
    return runs


def fit(points: DataFrame, seeds: Centroids, metric: str, iterations: int = DEFAULT_ITERATIONS,
        output: str | None = None, first_iteration: int = 0, features: str = FEATURES,
        width: int | None = None, resume_existing: bool = False, cent_dir: str = CENT_DIR,
        cost_dir: str = COST_DIR) -> Run:
    """One fixed-length k-means run from ``seeds``.

    With ``output`` each iteration i writes ``<output>/<i>/<cent_dir>`` and
    ``<output>/<i>/<cost_dir>`` as it ends.
    """
    spec = RunSpec(seeds, metric, iterations, output, first_iteration, cent_dir=cent_dir, cost_dir=cost_dir)
    return fit_many(points, [spec], features, width, resume_existing=resume_existing)[0]


def fit_groups(points: DataFrame, group_col: str, seeds: Centroids, metric: str,
               iterations: int = DEFAULT_ITERATIONS, features: str = FEATURES) -> dict:
    """A separate run per value of ``group_col`` (null is its own group), all in one job per iteration.

    Every group starts from the same seeds.  Groups whose models don't fit into one
    job together are run one lot after the other.  Groups where no point joins a
    cluster are left out.  Returns group value -> Run.
    """
    metric = normalize_metric(metric)
    keys = [r[0] for r in points.select(group_col).distinct().collect()]
    lot = max(1, max_model_bytes(points.sparkSession) // max(1, seeds.nbytes))
    runs = {}
    for start in range(0, len(keys), lot):
        runs |= _fit_lot(points, group_col, keys[start:start + lot], seeds, metric, iterations, features)
    return runs


def _fit_lot(points: DataFrame, group_col: str, keys: list, seeds: Centroids, metric: str, iterations: int,
             features: str) -> dict:
    runs = {k: Run(metric, seeds) for k in keys}
    current = {k: seeds for k in keys}
    active = set(keys)
    for _ in range(iterations):
        if not active:
            break
        results = step_groups(points, group_col, {k: current[k] for k in active}, metric, features)
        for key, res in results.items():
            if res.assigned == 0:
                active.discard(key)
                runs.pop(key, None)
                continue
            runs[key].steps.append(res)
            current[key] = res.updated
    return runs


def resume(points: DataFrame, root: str, after: int | None, metric: str, iterations: int = DEFAULT_ITERATIONS,
           k: int = 10, features: str = FEATURES, cent_dir: str = CENT_DIR, cost_dir: str = COST_DIR) -> Run:
    """Continue a run saved under ``root`` from the centroids written by iteration ``after``.

    New iterations are numbered after + 1 .. iterations - 1 and written into
    the same root; iterations already saved are not redone.  With ``after``
    None the run goes on from its last complete iteration, and files of an
    unfinished one are written anew.
    """
    from ..sources.seeds import read_seed_file
    if after is None:
        after = last_complete(points.sparkSession, root, cent_dir, cost_dir)
        if after < 0:
            raise ValueError(f"no complete iteration under {root}")
    start = read_seed_file(points.sparkSession, f"{root.rstrip('/')}/{after}/{cent_dir}", k)
    spec = RunSpec(start, metric, iterations - after - 1, root, after + 1, cent_dir=cent_dir, cost_dir=cost_dir)
    return fit_many(points, [spec], features, resume_existing=True)[0]


def compare_runs(points: DataFrame, seed_sets: dict, metrics=("euclidean", "manhattan"),
                 iterations: int = DEFAULT_ITERATIONS, features: str = FEATURES) -> DataFrame:
    """Cost curves of every (metric, seed set) pair, all runs stepped together over the points.

    Returns (metric, seed_set, iteration, cost, cost_drop) with cost_drop = 1 - cost / cost at iteration 0.
    """
    from ..operators.model import as_model
    pairs = [(normalize_metric(m), name) for m in metrics for name in seed_sets]
    runs = fit_many(points, [RunSpec(as_model(seed_sets[name]), m, iterations) for m, name in pairs], features)
    rows = []
    for (m, name), run in zip(pairs, runs):
        first = run.steps[0].cost if run.steps else None
        for it, cost, _ in run.cost_rows():
            rows.append((m, name, it, cost, 1.0 - cost / first if first else None))
    return points.sparkSession.createDataFrame(
        rows, "metric string, seed_set string, iteration int, cost double, cost_drop double")
