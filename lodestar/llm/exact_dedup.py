"""Exact duplicates by deterministic block naming, in DataFrame operations only.

Texts are cut into blocks of fixed size.  Blocks that occur more than once are
sorted and numbered: equal blocks share a number, different ones never do.
Adjacent numbers are then paired and the pairs numbered in the same way until
one number, the identity, is left of each document.  A document with a block
that occurs only once has no copy and needs no number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import row_number_of, small_or_shuffled, staged

BLOCK_BYTES = 4096
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """``text`` with A-Z lower-cased and nothing else changed; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _numbered(parts: DataFrame, keys: list[str]) -> DataFrame:
    """A number for each combination of ``keys`` that occurs more than once in ``parts``.

    Equal keys meet in one partition, where they are sorted; the number is the
    partition and the place in it.
    """
    repeated = parts.groupBy(*keys).count().filter("count > 1").drop("count")
    return staged(repeated.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id()))


def _complete(parts: DataFrame) -> DataFrame:
    """The parts of those documents that have a name for every part."""
    named = F.count("name").over(Window.partitionBy("row"))
    return staged(parts.withColumn("named", named).filter("named = parts").drop("named"))


def name_documents(docs: DataFrame, text: str = "text", id_column: str = "doc_id", row_column: str | None = None,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``row``, ``doc_id``, ``text_sha256`` and the identity (``level``, ``name``).

    Documents share an identity exactly if their normalised texts are equal;
    it is null where no other text is the same.
    """
    rows = docs.select(
        row_number_of(row_column).alias("row"),
        F.col(id_column).alias("doc_id"),
        normalised(F.col(text)).cast("binary").alias("bytes"),
    ).withColumn("parts", F.greatest(F.lit(1), F.ceil(F.length("bytes") / block_bytes)).cast("int"))
    blocks = rows.select(
        "row", "doc_id", "parts", F.sha2("bytes", 256).alias("text_sha256"), "bytes",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("place"),
    ).withColumn("block", F.substring("bytes", F.col("place") * block_bytes + 1, F.lit(block_bytes))).drop("bytes")
    named = staged(
        blocks.join(_numbered(blocks.select("block"), ["block"]), "block", "left")
        .select("row", "doc_id", "parts", "place", "name", F.when(F.col("place") == 0, F.col("text_sha256")).alias("text_sha256"))
    )
    documents = named.filter("place = 0").select("row", "doc_id", "text_sha256", "parts", "name")

    # Documents of one part are done; of the others, those whose every part has a copy go on.
    identities = documents.filter("parts = 1 and name is not null").select("row", F.lit(0).alias("level"), "name")
    level, current = 0, _complete(named.select("row", "parts", "place", "name").filter("parts > 1"))
    while not current.isEmpty():
        level += 1
        pairs = current.groupBy("row", "parts", F.expr("place div 2").alias("place")).agg(
            F.max(F.expr("if(place % 2 = 0, name, null)")).alias("left"),
            F.coalesce(F.max(F.expr("if(place % 2 = 1, name, null)")), F.lit(-1)).alias("right"),
        ).withColumn("parts", F.expr("cast((parts + 1) div 2 as int)"))
        numbers = _numbered(pairs.select("left", "right"), ["left", "right"])
        current = _complete(pairs.join(numbers, ["left", "right"]).select("row", "parts", "place", "name"))
        identities = identities.unionByName(
            current.filter("parts = 1").select("row", F.lit(level).alias("level"), "name"))
        current = current.filter("parts > 1")
    return documents.drop("parts", "name").join(identities, "row", "left")


def exact_duplicates(docs: DataFrame, text: str = "text", id_column: str = "doc_id",
                     row_column: str | None = None) -> DataFrame:
    """Find documents whose texts are equal but for the case of A-Z.

    One row per input row: ``doc_id``, ``keep_id`` (id of the row that stays,
    the largest of its group), ``group_size``, ``kept``, ``text_sha256`` (of the
    normalised text) and ``row`` (``row_column``, or its place in ``docs``).  Null texts count as
    empty and are equal to each other; of rows that repeat an id and a text one
    stays; null ids stay only if all ids of the group are null.
    """
    named = staged(name_documents(docs, text, id_column, row_column))
    copied = named.filter("name is not null")
    groups = staged(copied.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "row"]
    alone = named.filter("name is null").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    return copied.join(small_or_shuffled(groups), ["level", "name"]).withColumns(
        {"keep_id": F.col("keep.doc_id"), "kept": F.col("keep.row") == F.col("row")}
    ).select(columns).unionByName(alone.select(columns))
