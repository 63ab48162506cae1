"""Mixing sources to target shares of the words, in DataFrame operations only.

Documents of a source are put in a random order given by a hash.  Prefix sums
of their sizes find the place where the source's budget is used up: first over
ranges of the hash, then inside the one range that holds the cut.  A budget
above the source's size repeats whole epochs before the last one is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import small_or_shuffled, staged, unused_name

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of ``text`` between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    The sources, by code point with null last, take ``weights`` in turn and
    share the total size by them.  No target exceeds ``max_epochs`` times its
    source's size; what is above is shared among the others by weight, again
    until none is above.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    # A source is full once the level (words per unit of weight) reaches its ceiling / weight; with the sources in
    # that order, the level is what the full ones leave over, divided by the weight of the rest.
    full = Window.orderBy("full_at", F.col("source").isNull(), "source")
    earlier, everything = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("ceiling", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full_at", F.col("ceiling") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(earlier), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("open"))
    )
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return ranked.withColumn("target", F.least("ceiling", F.coalesce(level * F.col("weight"), "ceiling"))).select(
        "source", "source_size", "target")


def _first_beyond(sums: DataFrame, key: str) -> DataFrame:
    """For each source the first ``key`` whose prefix sum of ``words`` exceeds ``rest``, and the ``rest`` left before it."""
    through = F.sum("words").over(Window.partitionBy("source").orderBy(key))
    return sums.withColumn("through", through).filter("through > rest").groupBy("source").agg(
        F.min(key).alias(key), F.min_by(F.expr("rest - through + words"), key).alias("rest"))


def _cuts(rows: DataFrame, sizes: DataFrame, range_bits: int) -> DataFrame:
    """For each source the whole ``epochs``, the hash ``cut`` at which the last one ends, and the ``room`` left there."""
    budgets = sizes.select(
        F.col("source").alias("budget_source"), "source_size", "target", F.round("target").cast("long").alias("budget"),
    ).withColumn("epochs", F.expr("if(source_size > 0, budget div source_size, 0)")).withColumn(
        "rest", F.expr("budget - epochs * source_size"))
    of_source = F.col("source").eqNullSafe(F.col("budget_source"))
    ranged = rows.withColumn("range", F.shiftright("key", 64 - range_bits) if range_bits else F.lit(0).cast("long"))
    by_range = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
    found = _first_beyond(by_range.join(small_or_shuffled(budgets), of_source), "range")
    cut_ranges = staged(found.select(F.col("source").alias("cut_source"), F.col("range").alias("cut_range"), "rest"))
    inside = ranged.join(small_or_shuffled(cut_ranges), F.expr("source <=> cut_source and range = cut_range"))
    by_key = inside.groupBy("source", "key", "rest").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("ties"))
    at_key = _first_beyond(by_key.withColumn("key", F.struct("key", "ties")), "key")
    cuts = at_key.select("source", F.col("key.key").alias("cut"), F.expr("rest div key.ties").alias("room"))
    return budgets.join(cuts, of_source, "left").select(
        F.col("budget_source").alias("source"), "source_size", "target", "epochs", "cut", "room")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                text: str = "text", source: str = "source", id_column: str = "doc_id", result: str = "mix") -> DataFrame:
    """``docs`` with what the mix takes of each row.

    Adds the struct ``result``, which must not be a column of ``docs``: ``size`` (words), ``source_size``, ``target`` (words
    its source gives), ``copies`` (times the whole row is taken), ``part`` (words
    taken once more from its start) and ``taken`` (all words taken).  Null texts
    have size 0 and a null source is a source of its own.  The choice depends on
    ids, sizes and sources only, so that a rerun repeats it; rows with equal id
    and size share one place in the order and are cut alike.
    """
    size = word_count(F.col(text))
    key = F.xxhash64(F.lit("mix"), F.col(id_column), size)
    rows = staged(docs.select(F.col(source).alias("source"), size.alias("size"), key.alias("key")))
    # As many ranges as documents in a range: both levels of the prefix sum stay far below the whole.
    range_bits = max(0, (rows.count().bit_length()) // 2)
    sizes = staged(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs))
    own, cut_name = unused_name(docs, "own"), unused_name(docs, "cut")
    cuts = staged(_cuts(rows, sizes, range_bits).select(F.struct("*").alias(cut_name)))
    sized = docs.withColumn(own, F.struct(size.alias("size"))).withColumn(
        own, F.struct(f"{own}.size", F.xxhash64(F.lit("mix"), F.col(id_column), F.col(own)["size"]).alias("key")))
    own_size, own_key, cut = F.col(own)["size"], F.col(own)["key"], F.col(cut_name)
    joined = sized.join(small_or_shuffled(cuts), F.col(source).eqNullSafe(cut["source"]))
    whole = F.when(own_key < cut["cut"], 1).otherwise(0)
    part = F.when(own_key == cut["cut"], F.least(own_size, cut["room"])).otherwise(F.lit(0))
    copies = (cut["epochs"] + whole).cast("long")
    mix = F.struct(
        own_size.alias("size"), cut["source_size"].alias("source_size"), cut["target"].alias("target"),
        copies.alias("copies"), part.cast("long").alias("part"), (copies * own_size + part).cast("long").alias("taken"))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], mix.alias(result))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                    text: str = "text") -> DataFrame:
    """The mixed corpus itself: the rows of ``docs``, repeated or left out.

    The document at which a source's budget ends goes in whole.
    """
    name = unused_name(docs, "mix")
    mixed = mix_sources(docs, weights, max_epochs, text, result=name)
    copies = F.col(name)["copies"] + F.when(F.col(name)["part"] > 0, 1).otherwise(0)
    return mixed.withColumn(name, F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select(
        [F.col(f"`{c}`") for c in docs.columns])
