import os
import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from lodestar.llm import lm_scoring
from lodestar.llm.attention import CONTEXT, SCORED, AttentionModel, Trainer, windows
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_windows_score_each_id_once():
    ids, lengths = np.arange(2, 202), np.array([1, SCORED, SCORED + 1, 200 - 2 * SCORED - 2])
    inputs, targets, places = windows(ids, lengths)
    assert (targets.ravel()[places] == ids).all() and len(set(places)) == len(ids)
    at = places[1 + SCORED + SCORED]  # last id of the third text: first of its second window
    before = inputs[at // SCORED, :CONTEXT + 1]
    assert (before == ids[SCORED + SCORED - CONTEXT:SCORED + SCORED + 1]).all()


def test_nothing_ahead_is_read():
    attention, rng = AttentionModel(), np.random.default_rng(2)
    inputs, targets, _ = windows(rng.integers(2, 1000, SCORED), np.array([SCORED]))
    changed = inputs.copy()
    changed[:, CONTEXT + 20:] = 5
    a, b = (attention.log_probabilities(x, targets)[0] for x in (inputs, changed))
    np.testing.assert_allclose(a[:20], b[:20], rtol=1e-5)
    assert not np.allclose(a[20:], b[20:])


def test_gradients_are_slopes_of_the_log_probability():
    attention, rng = AttentionModel(), np.random.default_rng(3)
    inputs, targets, _ = windows(rng.integers(2, 1000, 3 * SCORED), np.array([SCORED, 2 * SCORED]))
    attention.load(attention.flat() + rng.standard_normal(attention.flat().size).astype(np.float32) * 0.05)
    weights, gradients = attention.flat(), attention._gradients(inputs, targets)
    for name in attention.p:
        slope = np.concatenate([(gradients[k] * (k == name)).ravel() for k in attention.p])
        size, losses = np.linalg.norm(slope), []
        for step in (0.01, -0.01):
            attention.load(weights + (step * slope / size).astype(np.float32))
            losses.append(-attention.log_probabilities(inputs, targets).sum(dtype=float))
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(size, rel=0.05, abs=0.05), name


def test_learning_keeps_out_of_the_slow_range_of_numbers():
    inputs, targets, _ = windows(np.tile([2, 3, 700], 16), np.array([SCORED]))
    trainer = Trainer(AttentionModel())
    for _ in range(300):
        trainer.learn(inputs, targets, 1e-2)
    kept = np.concatenate([a.ravel() for a in [*trainer.mean.values(), *trainer.square.values()]])
    assert np.abs(kept[kept != 0]).min() >= np.finfo(np.float32).tiny


def test_scores_beat_word_counts_on_held_out_texts(make_docs, model, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT", 20)  # so that most words take the join
    rng = random.Random(7)
    vocabulary = [a + b for a in ("lo", "mi", "ta", "re", "sun", "ver") for b in ("", "na", "di", "kor", "bel", "fu")]
    follows = {w: rng.sample(vocabulary, 2) for w in vocabulary}  # so that a word tells what comes next

    def written(length: int) -> str:
        words = rng.sample(vocabulary, 1)
        while len(words) < length:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(words)

    texts = [written(rng.randrange(5, 120)) for _ in range(300)]
    docs = make_docs(texts)
    rows = lm_scoring.score_texts(docs, F.col("doc_id") % 10 == 0, model).collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 10 for w in [*t.split(), ""])
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        words = [*texts[r.doc_id].split(), ""]
        base = sum(log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_every_training_text_is_learned_once(make_docs, model, monkeypatch):
    texts = [f"text {i} " + "long " * (i % 2 * 20_000) for i in range(60)]
    learned = []
    monkeypatch.setattr(lm_scoring, "SAMPLE_DOCUMENTS", 5)
    monkeypatch.setattr(AttentionModel, "train", lambda *_: None)
    monkeypatch.setattr(lm_scoring, "learn_all", lambda docs, *_: learned.extend(r.text for r in docs.collect()))
    lm_scoring.score_texts(make_docs(texts), F.lit(False), model)
    assert len(learned) == len(set(learned)) and set(learned) <= set(texts)
    assert set(texts[1::2]) <= set(learned) and len(learned) > 40  # some short ones are left to weigh the model


def test_tasks_learn_from_their_texts(make_docs, model):
    words = ["lona", "midi", "takor", "rebel", "suna", "verdi"]
    docs = make_docs([" ".join(words * 400)] * 60).select("text").repartition(2)
    scorer = lm_scoring.start([], model, {}, 1, lm_scoring.count_subwords(lm_scoring.count_words(docs, "text"), model))

    def score() -> float:
        scorer.open()
        return scorer.word_scores([[w.encode() for w in words * 9]])[0].mean()

    before = score()
    scorer.close()
    lm_scoring.learn_all(docs, scorer, 4e-3)
    assert score() > before / 2


def test_odd_rows(odd_docs, model):
    for held_out in (F.lit(False), F.lit(True), F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))):
        rows = lm_scoring.score_texts(odd_docs, held_out, model).collect()
        assert len(rows) == odd_docs.count()
        assert all(np.isfinite([r.score, r.base_score]).all() and r.score < 0 for r in rows)
        assert sum(r.n_tokens == 1 for r in rows) == 8
    assert lm_scoring.score_texts(odd_docs.limit(0), F.lit(False), model).count() == 0
