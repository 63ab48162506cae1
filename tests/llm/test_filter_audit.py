import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from lodestar.llm import filter_audit as module
from lodestar.llm.filter_audit import audit_filters, failed_filters

SCHEMA = "doc_id long, text string, source string, part string, mask string, n string, id string"
LABELS = "doc_id long, quality int, toxic int"


def by_definition(rows, labels):
    """Every order run as such over all rows."""
    good, toxic = ({i for i, *v in labels if v[k] == 1 and i is not None} for k in (0, 1))  # a missing id has no label
    failed = []
    for i, text, source, *_ in rows:
        text, words = text or "", re.findall("[^\x20\x09-\x0d]+", text or "")
        copy = any((t or "") == text and j is not None and (i is None or j < i) for j, t, *_ in rows)
        failed.append((i, source or "", {f for f, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search("[#$%&*|]", text), copy)) if bad}))
    out, removed_in_all = {}, Counter()
    for order in permutations("ABCDE"):
        left = failed
        for step, f in enumerate(order, 1):
            gone = [r for r in left if f in r[2]]
            left = [r for r in left if f not in r[2]]
            for part in {r[1] for r in failed}:
                here, fails = [r for r in gone if r[1] == part], [r for r in failed if r[1] == part and f in r[2]]
                removed_in_all[part, f] += len(here)
                out[part, "".join(order), step] = (
                    sum(r[1] == part for r in left), len(here), len(fails) - len(here), sum(r[2] == {f} for r in fails),
                    sum(r[0] in good for r in here), sum(r[0] in toxic for r in here))
    return sorted((*k, *v, removed_in_all[k[0], k[1][k[2] - 1]]) for k, v in out.items())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    long = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", "short", long, long + " A", "AB " * 300, "w " * 300, long + " #", long.replace("w", "W"), "a\x1cb " * 220]
    out = [(i, rng.choice([*texts, long, long]), rng.choice(["s", "s", "t", None]), "p", "m", "n", "i") for i in range(90)]
    return out + out[:3] + [(None, long, "t", "", "", "", ""), (None, long, "t", "", "", "", ""), (None, "only here", "u", "", "", "", "")]


@pytest.fixture(scope="module")
def labels():
    return [(i, i % 2, int(i % 3 == 0)) for i in range(0, 90, 2)] + [(0, None, None), (None, 1, 1)]


def stream_of(spark, folder, files=1):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files).parquet(folder)


def test_every_order_over_files_that_bring_smaller_ids_later(spark, scratch, rows, labels, monkeypatch):
    monkeypatch.setattr(module, "HELD", 10)
    ordered = sorted(rows, key=lambda r: -(r[0] or 0))
    for i, part in enumerate((ordered[:40], ordered[40:60], ordered[60:])):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        os.utime(next(f.path for f in os.scandir(f"{scratch}/in/{i}") if f.name.endswith(".parquet")), (1000 + i, 1000 + i))
    stream = stream_of(spark, f"{scratch}/in/*")
    known = spark.createDataFrame(labels, LABELS)
    got = audit_filters(spark, stream, known, f"{scratch}/audit", groups=5)
    want = by_definition(rows, labels)
    assert sorted(map(tuple, got.collect())) == want and len(want) == 4 * 600
    taken_back = spark.read.parquet(f"{scratch}/audit/changes").filter("n < 0").count()
    assert taken_back > 0

    more = [(-5, rows[3][1], "t", "", "", "", ""), (500, None, "new", "", "", "", "")]
    spark.createDataFrame(more, SCHEMA).write.parquet(f"{scratch}/in/9")
    again = audit_filters(spark, stream_of(spark, f"{scratch}/in/*"), known, f"{scratch}/audit", groups=5)
    assert sorted(map(tuple, again.collect())) == by_definition(rows + more, labels)


def test_empty_table(spark, scratch, labels):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/in")
    assert audit_filters(spark, stream_of(spark, f"{scratch}/in"), spark.createDataFrame(labels, LABELS)).count() == 0


def test_filters_at_their_limits():
    text = " ".join(f"a{i}" for i in range(200))
    assert failed_filters(text) == 0 and failed_filters(text.rsplit(" ", 1)[0]) == 1
    assert failed_filters("a b " * 100) == 2 and failed_filters(" ".join([*map(str, range(100)), *["0"] * 100])) == 0
    assert failed_filters("A" + text[1:50] + text[50:]) == 0 and failed_filters("ABCDEFGHIJKLMNOPQRSTUVWXYZ" + text) == 4
    assert failed_filters(text + "|") == 8
