import random
import re

import numpy as np
from lodestar.llm.components import connected_components
from lodestar.llm.simhash_dedup import fingerprint, near_duplicates, near_links, trie_links
from xxhash import xxh64_intdigest


def brute_fingerprint(text, n=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    hashes = [xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, distance):
    values = np.array(prints, dtype=np.uint64)
    linked = np.bitwise_count(values[:, None] ^ values) <= distance
    names = np.arange(len(values))
    while True:
        smaller = np.where(linked, names, len(values)).min(axis=1)
        if (smaller == names).all():
            return names
        names = smaller


def near_values(rng, n, centres):
    starts, found = [rng.getrandbits(64) for _ in range(centres)], set()
    while len(found) < n:
        value = rng.choice(starts)
        for _ in range(rng.randrange(0, 9)):
            value ^= 1 << rng.randrange(64)
        found.add(value)
    return sorted(found)


def test_trie_links_all_near_keys():
    rng = random.Random(1)
    for n, centres, distance in ((60, 12, 3), (500, 4, 2), (700, 1, 3), (300, 3, 1)):
        values = near_values(rng, n, centres)
        found = trie_links(np.array(values, dtype=np.uint64), np.zeros(n, dtype=int), distance)
        assert (found == brute_components(values, distance)).all()


def test_links_through_shared_blocks_lose_none(spark):
    values = near_values(random.Random(5), 400, 20)
    signed = [int(np.uint64(v).view(np.int64)) for v in values]
    links = near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3)
    found = {r.node: r.component for r in connected_components(links).collect()}
    names = brute_components(values, 3)
    groups = {}
    for value, name in zip(signed, names):
        groups.setdefault(name, set()).add(found.get(value, value))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_components_of_a_long_chain(spark):
    order = random.Random(3).sample(range(200), 200)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(i, 0) for i in range(200)}


def test_every_row_gets_its_component(odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    prints = [brute_fingerprint(r.text) for r in rows]
    assert [fingerprint(r.text) for r in rows] == prints
    names = brute_components(prints, 3)
    smallest = {}
    for r, name in zip(rows, names):
        smallest[name] = min((x for x in (smallest.get(name), r.doc_id) if x is not None), default=None)
    found = near_duplicates(odd_docs)
    expected = sorted((str(r.doc_id), f"{p:016x}", str(smallest[n])) for r, p, n in zip(rows, prints, names))
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in found.collect()) == expected
    assert found.filter("kept").count() == len(smallest)
    assert near_duplicates(odd_docs.limit(0)).count() == 0
