"""How text filters interact: what each would remove in every order they can run in.

The texts are read as a stream of files.  Which filters a text fails follows from
the text alone, but for the last: it fails every copy of a text with a smaller
id.  So a keyed state holds the smallest id of each text, and where a later file
brings a smaller one, the rows counted as first before are taken back and counted
as copies.  What leaves the stream are changes to counters per part of the table
and set of failed filters, and all orders follow from those.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..session import work_dir
from .common import map_arrow, slices

FILTERS = "ABCDE"  # short, repetitive, capitals, marks, copy; a failed filter sets the bit of its place
COPY = 1 << FILTERS.index("E")
LAST_ID = (1 << 63) - 1  # stands for a missing id, which is larger than all others
HELD = 500_000  # rows that a task thins at a time
GROUPS = 1 << 14  # groups of texts whose state is kept together; a fixed property of an audit's folder

JUDGED = "id long, part string, mask int, text_key binary"
CHANGES = "part string, mask int, good int, toxic int, n long"

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_marks = re.compile(r"[#$%&*|]").search


def failed_filters(text: str) -> int:
    """The filters that ``text`` fails by itself, as bits."""
    raw = text.encode()
    words = raw.split()  # at the white space of ASCII
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 2 * len(text)) << 2 | (_marks(text) is not None) << 3)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2):
        texts = batch.column(2).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(map(failed_filters, texts), pa.int32()),
             pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary())],
            names=["id", "part", "mask", "text_key"])


def _thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that can't be the first of their text, counted; of the others one per text, part and label.

    The counted ones go out in a group of the task's own and need no state, so
    however many copies a text has, few of its rows meet.
    """

    def out(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        df = pa.Table.from_batches(rows).to_pandas()
        first = df.groupby("text_key")["id"].transform("min") == df["id"]
        kinds = ["part", "mask", "good", "toxic"]
        firsts = df[first].groupby(["group", "text_key", "id", *kinds], as_index=False).agg(n=("n", "sum"))
        copies = df[~first].groupby(kinds, as_index=False).agg(n=("n", "sum"))
        own = -1 - TaskContext.get().partitionId()
        copies = copies.assign(group=own, text_key=b"", id=LAST_ID, mask=copies["mask"] | COPY)
        return pa.RecordBatch.from_pandas(pd.concat([firsts, copies])[names], schema, preserve_index=False)

    held, names, schema = [], [], None
    for batch in batches:
        names, schema = batch.schema.names, batch.schema
        held.append(batch)
        if sum(map(len, held)) >= HELD:
            yield out(held)
            held = []
    if sum(map(len, held)):
        yield out(held)


def _first_of_texts(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counters by new rows of a group of texts.

    The state holds for each text the smallest id so far, with the kinds of its
    rows: usually one, more only if an id repeats.
    """
    changes, first = Counter(), {}
    if state.exists:
        for text, row_id, *kind, n in zip(*state.get):
            first.setdefault(text, (row_id, []))[1].append((kind, n))
    for df in frames:
        for text, row_id, *kind, n in zip(*(df[c].tolist() for c in ("text_key", "id", "part", "mask", "good", "toxic", "n"))):
            part, mask, good, toxic = kind
            least, kinds = first.get(text, (None, []))
            if key[0] < 0:  # counted copies
                changes[part, mask, good, toxic] += n
            elif least is not None and row_id > least:
                changes[part, mask | COPY, good, toxic] += n
            else:
                if row_id != least:  # what was first is a copy after all
                    for (old_part, old_mask, *labels), old_n in kinds:
                        changes[old_part, old_mask, *labels] -= old_n
                        changes[old_part, old_mask | COPY, *labels] += old_n
                    first[text] = row_id, []
                first[text][1].append((kind, n))
                changes[part, mask, good, toxic] += n
    if first:
        rows = [(text, row_id, *kind, n) for text, (row_id, kinds) in first.items() for kind, n in kinds]
        state.update(tuple(map(list, zip(*rows))))
    yield pd.DataFrame([(*kind, n) for kind, n in changes.items() if n], columns=["part", "mask", "good", "toxic", "n"])


STATE = ("text_key array<binary>, id array<long>, part array<string>, mask array<int>, good array<int>, toxic array<int>, "
         "n array<long>")


def counter_changes(stream: DataFrame, labels: DataFrame, text: str = "text", part: str = "source",
                    id_column: str = "doc_id", groups: int = GROUPS) -> DataFrame:
    """The stream of changes (part, mask, good, toxic, n) that the rows of ``stream`` make to the counters.

    State is kept by the text's SHA-256, the texts of one of ``groups`` together: about 100 bytes a text.
    """
    rows = stream.select(F.coalesce(F.col(id_column), F.lit(LAST_ID)).alias("id"), F.coalesce(part, F.lit("")).alias("part"),
                         F.coalesce(text, F.lit("")).alias("text"))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                                            F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    none = F.lit(0)
    group = F.conv(F.substring(F.hex("text_key"), 1, 15), 16, 10).cast("long") % groups
    labelled = map_arrow(rows, _judged, JUDGED).join(known, "id", "left").select(
        group.alias("group"), "text_key", "id", "part", "mask", F.coalesce("good", none).alias("good"), F.coalesce("toxic", none).alias("toxic"),
        F.lit(1).cast("long").alias("n"))
    thinned = map_arrow(labelled, _thinned, labelled.schema)
    return thinned.groupBy("group").applyInPandasWithState(
        _first_of_texts, CHANGES, STATE, "append", GroupStateTimeout.NoTimeout)


def filter_orders(counters: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, from counts (part, mask, good, toxic, n).

    A row is removed by the first filter that it fails.  So a step depends on
    which filters ran before, not on their order: 80 cases cover all 600 steps.
    """
    bits = {f: 1 << i for i, f in enumerate(FILTERS)}
    steps = [("".join(order), i + 1, order[i], sum(bits[f] for f in order[:i])) for order in permutations(FILTERS) for i in range(5)]
    cases = sorted({(f, before) for _, _, f, before in steps})
    fails, earlier = F.expr("mask & bit != 0"), F.expr("mask & before != 0")

    def count(condition, of: str = "n"):
        return F.sum(F.when(condition, F.col(of)).otherwise(0)).cast("long")

    each = F.inline(F.array(*[F.struct(F.lit(f).alias("filter"), F.lit(bits[f]).alias("bit"), F.lit(b).alias("before")) for f, b in cases]))
    orders_with = F.expr(f"n * {len(steps) // 5} div bit_count(mask)")  # orders in which the filter comes first of those failed
    summed = counters.select("*", each).groupBy("part", "filter", "before").agg(
        count(~fails & ~earlier).alias("kept"), count(fails & ~earlier).alias("removed"), count(fails & earlier).alias("redundant"),
        count(F.expr("mask = bit")).alias("unique_fails"), count(fails & ~earlier & (F.col("good") == 1)).alias("good_lost"),
        count(fails & ~earlier & (F.col("toxic") == 1)).alias("toxic_lost"),
        F.sum(F.when(fails, orders_with).otherwise(0)).cast("long").alias("shapley"))
    named = counters.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, before int")
    return summed.join(F.broadcast(named), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(spark: SparkSession, stream: DataFrame, labels: DataFrame, root: str | None = None, **options) -> DataFrame:
    """Read what ``stream`` has to offer now and return the audit of all that was read so far.

    One row per part (value of ``source``; null counts as the empty string),
    order of the five filters and step, with zeros where nothing happens.
    ``root`` is a folder of the audit's own on shared storage: a later call with it reads only new files, and
    one that broke off goes on where it stopped.  ``options`` are those of ``counter_changes``.  Null texts count as empty.
    Rows that repeat an id are no copies of each other; a missing id is larger than all others.  An empty
    table gives an empty result.
    """
    root = root or work_dir(spark)
    query = counter_changes(stream, labels, **options).writeStream.format("parquet").outputMode("append").option(
        "path", f"{root}/changes").option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    changes = spark.read.schema(CHANGES).parquet(f"{root}/changes")
    return filter_orders(changes.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).filter("n != 0"))
