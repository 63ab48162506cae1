import random
import tracemalloc
from itertools import product

import numpy as np
from lodestar.llm import toxicity
from lodestar.llm.toxicity import Tagger, fit, score_toxicity

# Invented mild insults stand for toxic words.
BAD = ["numpty", "blockhead", "nincompoop"]


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    tagger, evidence = Tagger({}, rng.normal(size=(2, 2))), rng.normal(size=(4, 6)).astype(np.float32)
    for chain, found in zip(evidence, tagger.marginals(evidence)):
        weights = np.zeros((2, 6))
        for labels in product((0, 1), repeat=6):
            value = np.exp(sum(chain[i] for i in range(6) if labels[i]) + sum(tagger.steps[a, b] for a, b in zip(labels, labels[1:])))
            weights[labels, range(6)] += value
        np.testing.assert_allclose(found, weights[1] / weights.sum(axis=0), rtol=1e-4)


def test_long_texts_are_one_chain(monkeypatch):
    rng = np.random.default_rng(4)
    tagger = Tagger({f"w{i}$": float(rng.normal()) for i in range(50)}, np.array([[3.0, -3.0], [-3.0, 3.0]]))
    texts = [" ".join(f"w{i}" for i in rng.integers(50, size=n)) for n in (0, 1, 128, 129, 700, 3000, 256)]
    found = tagger.tag(texts)[1]
    monkeypatch.setattr(toxicity, "CHAIN", 4000)
    for short, whole in zip(found, tagger.tag(texts)[1]):
        np.testing.assert_allclose(short, whole, atol=1e-3)


def test_held_out_accuracy_and_spans(spark, make_docs):
    rng = random.Random(6)
    plain = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 8))) for _ in range(400)]
    texts, labels = [], []
    for i in range(500):
        words = rng.choices(plain, k=rng.randrange(20, 150))
        if i % 5 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(BAD)
        texts.append(" ".join(words))
        labels.append((i, int(i % 5 == 0)))
    docs = make_docs(texts)
    tagger = fit(docs, spark.createDataFrame(labels[:350], "doc_id long, toxic int"))
    for r in score_toxicity(docs, tagger).filter("doc_id >= 350").collect():
        assert r.toxicity.predicted == labels[r.doc_id][1]
        assert {r.text[s.start:s.end] for s in r.toxicity.spans} <= set(BAD)
        assert bool(r.toxicity.spans) == bool(labels[r.doc_id][1])


def test_odd_rows(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    some = spark.createDataFrame([(1, 1), (6, 0), (None, 1), (7, None), (6, 0)], "doc_id long, toxic int")
    for labels in (none, some):
        scored = score_toxicity(odd_docs, fit(odd_docs, labels))
        assert scored.columns == [*odd_docs.columns, "toxicity"]
        assert scored.filter("toxicity.score between 0 and 1").count() == odd_docs.count()
    assert score_toxicity(odd_docs.limit(0), fit(odd_docs, none)).count() == 0


def test_learning_tags_few_texts_at_a_time(monkeypatch):
    sizes, tag = [], toxicity.Tagger.tag
    monkeypatch.setattr(toxicity.Tagger, "tag", lambda self, texts: (sizes.append(len(texts)), tag(self, texts))[1])
    toxicity.train(["fine words here"] * 250 + ["vile words here"] * 50, [0] * 250 + [1] * 50, [1.0] * 300)
    assert sum(sizes) == 300 and max(sizes) <= 100


def test_learning_takes_little_memory_beside_the_sample():
    texts = ["fine words here " * 340] * 400 + ["vile words here " * 340] * 100
    tracemalloc.start()
    try:
        toxicity.train(texts, [0] * 400 + [1] * 100, [1.0] * 500, rounds=2)
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert most < 80_000_000
