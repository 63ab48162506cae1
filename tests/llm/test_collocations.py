import random
import re
from collections import Counter

import numpy as np
import pytest
from lodestar.llm import collocations as module
from lodestar.llm.collocations import collocations, cut_score, tile_counts
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("text", "lang", "phrase", "key", "n")])


def by_definition(rows, longest, least, top):
    """All phrases counted as such, one language after the other."""
    out = []
    for lang in {r[1] or "und" for r in rows}:
        f, n = Counter(), 0
        for text in (r[0] or "" for r in rows if (r[1] or "und") == lang):
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
                words = re.findall("[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows_of = []
        for p, a in chosen.items():
            if any(100 * b >= 50 * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in chosen.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows_of.append((-score, -a, " ".join(p).encode(), left, right))
        for i, (score, a, p, left, right) in enumerate(sorted(rows_of)[:top]):
            out.append((lang, i + 1, p.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up_rows(rng, count):
    words = ["the", "The", "of", "é", "É", "new", "york", "city", "a", "b", "x" * 300, " ", "z\x1cz", " "]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = []
    for i in range(count):
        text = ""
        for _ in range(rng.choice([0, 1, 5, 60])):
            text += rng.choice(["new york city", *rng.choices(words, weights, k=3)]) + rng.choice([" "] * 9 + ["  ", "\t", ", ", ".\n", "\x0b", "!?"])
        rows.append((rng.choice([text, text, text, None]) if i % 5 == 0 else text, rng.choice(["en", "en", "en", "fr", None, "und"]), "p", "k", "1"))
    return rows


@pytest.mark.parametrize("table", [module.TABLE, 6])
@pytest.mark.parametrize("longest", [3, 4])
def test_phrases_equal_counting_all(spark, monkeypatch, table, longest):
    monkeypatch.setattr(module, "SLICE_BYTES", 4000)
    rows = made_up_rows(random.Random(longest), 150)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = collocations(df, longest=longest, least=5, top=12, table=table)
    assert sorted(map(tuple, got.collect())) == by_definition(rows, longest, 5, 12)
    assert [t for _, t in got.dtypes] == ["string", "bigint", "string", *["bigint"] * 5]


def test_tiles_count_like_a_list(monkeypatch):
    monkeypatch.setattr(module, "TILE", 8)
    monkeypatch.setattr(module, "TABLE", 64)
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.geometric(0.1, 5000) - 1, 63) for _ in range(2))
    keys, counts = tile_counts(left, right)
    assert dict(zip(keys.tolist(), counts.tolist())) == Counter((left * 64 + right).tolist()) and len(keys) == len(set(keys.tolist()))


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 999_999_999_999, 1_000_000_000_001, 1_000_000_000_003
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(cut_score()).first()
    assert row[0] == 10**6 * a * a // (left * right)


def test_odd_and_empty_tables(spark):
    odd = spark.createDataFrame([(None, None, "", "", ""), ("", "en", "", "", ""), ("one", None, "", "", "")] * 20, SCHEMA)
    assert collocations(odd).count() == 0 and collocations(odd.limit(0)).count() == 0
