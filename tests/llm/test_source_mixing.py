import random
import re
from collections import defaultdict

import pytest
from lodestar.llm.source_mixing import mix_sources, mixed_documents


def brute_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, targets, free = sum(sizes.values()), {}, set(order)
    while free:
        left = total - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s]}
        if not above:
            return targets | share
        targets |= {s: 3.0 * sizes[s] for s in above}
        free -= above
    return targets


def check(docs):
    rows = mix_sources(docs).select("doc_id", "text", "source", "mix.*").collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in docs.select("source", "text").collect():
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    targets = brute_targets(sizes)
    for r in rows:
        taken[r.source] += r.taken
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r.size
    assert len(rows) == docs.count()
    for source, words in taken.items():
        assert words == pytest.approx(targets[source], abs=4)
    return rows


def test_sources_reach_their_targets(make_docs):
    rng = random.Random(8)
    sources = [rng.choice(["big"] * 30 + ["mid"] * 6 + ["z", None, "é", "tiny"]) for _ in range(600)]
    texts = ["w " * rng.randrange(0, 90) for _ in sources]
    docs = make_docs(texts, sources=sources)
    assert sorted(map(str, check(docs))) == sorted(map(str, check(docs.repartition(7))))


def test_odd_rows(odd_docs, make_docs):
    check(odd_docs)
    check(make_docs([None, "", " "]))
    assert mix_sources(odd_docs.limit(0)).count() == 0


def test_mixed_documents_repeat_whole_rows(odd_docs):
    mixed = mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    copies = sum(r.copies + (r.part > 0) for r in mix_sources(odd_docs).select("mix.*").collect())
    assert mixed.count() == copies
