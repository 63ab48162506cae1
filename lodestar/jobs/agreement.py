"""Whether runs from other seeds or under another metric find the same groups of points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import assign
from ..operators.blocks import pack
from ..plans.fit import DEFAULT_ITERATIONS
from ..sources.seeds import DEFAULT_K
from ..sources.tables import VECTORS
from .common import METRIC_ORDER, workspace
from .quality import valid_vectors


def _ordered_pairs(n: Column) -> Column:
    """Twice the pairs among ``n`` things, exact beyond 64 bits."""
    return n.cast("decimal(19,0)") * (n - 1).cast("decimal(19,0)")


def adjusted_rand(joint: int, first: int, second: int, points: int) -> float | None:
    """The adjusted Rand index from counts of pairs of points that share a cluster.

    ``joint`` counts those that do in both clusterings, ``first`` and ``second``
    those that do in one, each pair in both orders.  None where it is undefined.
    """
    pairs = points * (points - 1)
    if not pairs:
        return None
    # All terms times 2 * pairs, which keeps them whole.
    expected, most = 2 * first * second, (first + second) * pairs
    return (2 * joint * pairs - expected) / (most - expected) if most != expected else None


def pair_counts(labelled: DataFrame, runs: int) -> DataFrame:
    """(a, b, joint, first, second, points) for each two positions a < b of the column ``clusters``.

    Labels are counted per combination before they are taken apart, so what is
    shuffled grows with the combinations and not with the points.
    """
    combos = labelled.groupBy("clusters").agg(F.count(F.lit(1)).alias("n"))
    each = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col("clusters")[a].alias("x"),
                     F.col("clusters")[b].alias("y"), "n") for a in range(runs) for b in range(a + 1, runs)]
    cells = combos.select(F.inline(F.array(*each))).groupBy("a", "b", "x", "y").agg(F.sum("n").alias("n"))
    joint = cells.groupBy("a", "b").agg(F.sum(_ordered_pairs(F.col("n"))).alias("joint"), F.sum("n").alias("points"))
    sides = [cells.groupBy("a", "b", of).agg(F.sum("n").alias("n")).groupBy("a", "b")
             .agg(F.sum(_ordered_pairs(F.col("n"))).alias(name)) for of, name in (("x", "first"), ("y", "second"))]
    return joint.join(sides[0], ["a", "b"]).join(sides[1], ["a", "b"])


def run_agreement(spark: SparkSession, base_dir: str, sets=("close", "spread"),
                  iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Adjusted Rand index between the groups that each two runs end with.

    The runs (both metrics from every seed set) go over the vectors that can
    take part under either metric, stepped together.
    """
    ws = workspace(spark, base_dir)
    key = ("valid", "packed")
    points = valid_vectors(ws.table(VECTORS)).select("features")
    ws.stage_custom(key, pack(points))
    asked = [(m, s) for m in METRIC_ORDER for s in sorted(sets)]
    runs = ws.runs([(m, (s, DEFAULT_K), ws.seeds(s), iterations) for m, s in asked], points_key=key)
    labelled = assign.assign_many(points, [r.final for r in runs], [m for m, _ in asked])
    rows = []
    for r in pair_counts(labelled, len(asked)).collect():
        joint, first, second = (int(r[c]) for c in ("joint", "first", "second"))
        rows.append((*asked[r["a"]], *asked[r["b"]], r["points"], adjusted_rand(joint, first, second, r["points"])))
    return spark.createDataFrame(rows, "metric_a string, seed_set_a string, metric_b string, seed_set_b string, "
                                       "points long, agreement double")
