import hashlib
import random
from collections import defaultdict

from lodestar.llm.exact_dedup import exact_duplicates, name_documents

LOWER = {c: c + 32 for c in range(65, 91)}


def check(docs):
    rows = docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.text or "").translate(LOWER)].append(r.doc_id)
    found = exact_duplicates(docs).collect()
    by_hash = defaultdict(list)
    for r in found:
        by_hash[r.text_sha256].append(r)
    assert len(found) == len(rows)
    for text, ids in groups.items():
        mine = by_hash.pop(hashlib.sha256(text.encode()).hexdigest())
        keep = max((i for i in ids if i is not None), default=None)
        assert sorted(str(r.doc_id) for r in mine) == sorted(map(str, ids))
        assert {(r.keep_id, r.group_size) for r in mine} == {(keep, len(ids))}
        assert [r.doc_id for r in mine if r.kept] == [keep]
    assert not by_hash


def test_odd_rows(odd_docs):
    check(odd_docs)
    assert exact_duplicates(odd_docs.limit(0)).count() == 0


def test_identity_is_free_of_collisions_over_many_blocks(make_docs):
    rng = random.Random(2)
    texts = ["".join(rng.choice("aB") for _ in range(rng.randrange(0, 14))) for _ in range(300)]
    named = name_documents(make_docs(texts), block_bytes=2).collect()
    groups = defaultdict(set)
    for r in named:
        groups[(r.level, r.name) if r.name is not None else ("alone", r.doc_id)].add(texts[r.doc_id].lower())
    assert all(len(g) == 1 for g in groups.values())
    assert len(groups) == len({t.lower() for t in texts})


def test_hot_group(make_docs):
    check(make_docs(["Same text"] * 150 + [f"own {i}" for i in range(150)]))
