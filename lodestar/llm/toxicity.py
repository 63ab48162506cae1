"""Toxic spans by a linear-chain conditional random field over words.

Only documents are labelled, so the labels of words are derived first: in a
toxic document a word is toxic if it, or one of its beginnings, is common there
and nearly absent from clean documents.  The field learns from these and tags
whole texts; its forward-backward marginals give the offending spans and,
added up, the score of the document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_arrow, slices

SAMPLE_PER_CLASS = 2_000  # labelled documents of each class that the field learns from, at most
SAMPLE_CHARS = 50_000  # longer documents aren't drawn for learning
THRESHOLD = 0.3
TRAINING_CHAINS = 4_000  # chains of the sample that set the weights, drawn evenly
COUNTED = 500  # chains whose steps between labels are counted at a time
CHAIN = 128  # words in a row; the messages of a long text are passed on from row to row
SETTLED = 1e-4  # change of a message, in log odds, that isn't passed on any more
BEGINNINGS = (1, 3, 4, 5, 6)
REMEMBERED = 500_000
TAGGED = 100  # texts of the sample tagged at a time
words_of = re.compile(r"\w+").findall


def parts_of(word: str) -> list[str]:
    """The word and its beginnings, as features."""
    word = word.lower()
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


@dataclass
class Tagger:
    """Weights of the field: one per known feature, four for steps between clean (0) and toxic (1) words."""

    weights: dict[str, float]
    steps: np.ndarray  # steps[i, j]: from label i to label j
    scale: np.ndarray = field(default_factory=lambda: np.zeros(3))  # document score: constant, toxic words, their share
    known: dict = field(default_factory=dict, repr=False)

    def emissions(self, words: list[str]) -> np.ndarray:
        """Evidence of each word for being toxic, as log odds."""
        new = list(set(words) - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set(words))
        for word in new:
            self.known[word] = sum(self.weights.get(p, 0.0) for p in parts_of(word))
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.float32, count=len(words))

    def marginals(self, evidence: np.ndarray, goes_on: np.ndarray | None = None) -> np.ndarray:
        """Probability that each word is toxic; ``evidence`` and ``goes_on`` as in ``passes``."""
        forward, backward = self.passes(evidence, goes_on)
        return 1 / (1 + np.exp(-(forward + backward)))

    def passes(self, evidence: np.ndarray, goes_on: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of toxic against clean at each word from what stands up to it, and from what follows.

        Each row of ``evidence`` is a chain, or where ``goes_on`` is set the
        continuation of the row before.  Rows are worked through side by side,
        and again for as long as a neighbour changes the message they start from.
        """
        by_time = np.ascontiguousarray(np.clip(evidence, -30, 30).T)
        after = None if goes_on is None else np.r_[goes_on[1:], False][::-1]
        forward = self._messages(by_time, np.exp(self.steps), goes_on)
        backward = self._messages(by_time[::-1, ::-1], np.exp(self.steps.T), after)[::-1, ::-1] - by_time
        return forward.T, backward.T

    @staticmethod
    def _messages(by_time: np.ndarray, s: np.ndarray, goes_on: np.ndarray | None) -> np.ndarray:
        """Log odds at each place from what stands up to it; rows are places, columns the chains and their parts."""

        def passed(odds: np.ndarray) -> np.ndarray:
            odds = np.exp(np.clip(odds, -30, 30))
            return np.log((odds * s[1, 1] + s[0, 1]) / (odds * s[1, 0] + s[0, 0]))

        found, start = np.empty_like(by_time), np.zeros(by_time.shape[1], dtype=by_time.dtype)
        todo = slice(None)
        while True:
            part, given = np.empty_like(by_time[:, todo]), by_time[:, todo]
            part[0] = given[0] + start[todo]
            for t in range(1, len(part)):
                part[t] = given[t] + passed(part[t - 1])
            found[:, todo] = part
            if goes_on is None:
                return found
            now = np.where(goes_on, np.r_[0, passed(found[-1, :-1])], 0).astype(start.dtype)
            todo = np.flatnonzero(np.abs(now - start) > SETTLED)
            if not len(todo):
                return found
            start[todo] = now[todo]

    def tag(self, texts: list[str | None]) -> tuple[list[list[str]], list[np.ndarray]]:
        """The words of each text and their probabilities of being toxic."""
        words = [words_of(t or "") for t in texts]
        counts = np.array([len(w) for w in words], dtype=np.int64)
        evidence, places = chained(self.emissions([w for ws in words for w in ws]), counts)
        rows = rows_of(counts)
        goes_on = np.ones(len(evidence), dtype=bool)
        goes_on[np.cumsum(rows) - rows] = False
        return words, np.split(self.marginals(evidence, goes_on).ravel()[places], np.cumsum(counts)[:-1])

    def document_features(self, marginals: np.ndarray) -> np.ndarray:
        """Constant, number of toxic words and their share, as logarithms."""
        total = marginals.sum()
        return np.array([1.0, np.log(total + 1e-3), np.log((total + 1e-3) / (len(marginals) + 10))])

    def score(self, marginals: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-self.document_features(marginals) @ self.scale)))


def rows_of(counts: np.ndarray) -> np.ndarray:
    """Rows that texts of so many words take, with a place left behind each."""
    return counts // CHAIN + 1


def chained(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts out in rows of ``CHAIN`` words, each text from a new row; also the place of every word.

    Padding is surely clean, so every text ends alike.
    """
    rows = rows_of(counts)
    shift = (np.cumsum(rows) - rows) * CHAIN - (np.cumsum(counts) - counts)
    places = np.arange(len(values)) + np.repeat(shift, counts)
    laid = np.full(max(1, rows.sum()) * CHAIN, -30, dtype=np.float32)
    laid[places] = values
    return laid.reshape(-1, CHAIN), places


def toxic_parts(toxic: list[list[str]], clean: list[list[str]]) -> set[str]:
    """Words and beginnings that stand in far more toxic documents than chance would put there."""
    bad, good = (Counter(p for ws in docs for p in {p for w in set(ws) for p in parts_of(w)}) for docs in (toxic, clean))
    usual = len(toxic) / max(1, len(toxic) + len(clean))
    surprise = np.log(max(1, len(bad.keys() | good.keys()))) + 2  # so that chance brings forth none among so many
    return {p for p, n in bad.items() if n > 9 * good[p] and n * np.log(n / (n + good[p]) / usual) > surprise}


def without_copies(documents: list[list[str]]) -> list[list[str]]:
    """Leave out documents that share most of their smallest shingle hashes with an earlier one.

    Words of a text that was copied many times would else look like words that many authors chose.
    """
    seen, kept = set(), []
    for words in documents:
        hashes = sorted({crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))})[:4]
        pairs = set(combinations(hashes, min(2, len(hashes))))
        if 2 * len(pairs & seen) < len(pairs):
            kept.append(words)
        seen |= pairs
    return kept


def train(texts: list[str], labels: list[int], weights: list[float], rounds: int = 40) -> Tagger:
    """Fit a tagger to labelled documents; ``weights`` say how many documents each stands for."""
    once: dict[str, str] = {}  # equal words are kept once, or the sample takes many times its size
    words = [[once.setdefault(w, w) for w in words_of(t)] for t in texts]
    telling = toxic_parts(*(without_copies([ws for ws, y in zip(words, labels) if y == k]) for k in (1, 0)))
    chains = [(ws[i:i + CHAIN], y) for ws, y in zip(words, labels) for i in range(0, len(ws), CHAIN)]
    every = max(1, len(chains) // TRAINING_CHAINS)
    chains = chains[::every]
    vocabulary = sorted({w for ws, _ in chains for w in ws})
    number = {w: i for i, w in enumerate(vocabulary)}
    parts = [parts_of(w) for w in vocabulary]
    names = sorted({p for ps in parts for p in ps})
    place = {p: i for i, p in enumerate(names)}
    owner = np.repeat(np.arange(len(vocabulary)), [len(ps) for ps in parts])
    features = np.array([place[p] for ps in parts for p in ps], dtype=np.int64)
    weights_now = np.zeros(len(names))
    marked = np.array([not telling.isdisjoint(parts_of(w)) for w in vocabulary], dtype=bool)

    counts = np.array([len(ws) for ws, _ in chains], dtype=np.int64)
    tokens = np.array([number[w] for ws, _ in chains for w in ws], dtype=np.int64)
    truth = marked[tokens] & np.repeat(np.array([y == 1 for _, y in chains], dtype=bool), counts)
    model = Tagger({}, np.zeros((2, 2)))
    _, places = chained(np.zeros(len(tokens)), counts)
    gold = chained(truth, counts)[0] == 1
    seen = chained(np.ones(len(tokens)), counts)[0] == 1
    both = seen[:, 1:] & seen[:, :-1]
    del words, chains, once, parts, place, number  # much larger than the numbers that learning goes on with
    observed = np.array([[(both & (gold[:, :-1] == i) & (gold[:, 1:] == j)).sum() for j in (0, 1)] for i in (0, 1)])
    moments = [np.zeros(len(names)), np.zeros(len(names)), np.zeros((2, 2)), np.zeros((2, 2))]
    for step in range(1, rounds + 1) if len(tokens) else ():
        of_word = np.bincount(owner, weights_now[features], len(vocabulary))
        evidence, _ = chained(of_word[tokens], counts)
        forward, backward = model.passes(evidence)
        wrong = 1 / (1 + np.exp(-(forward + backward))) - gold
        by_word = np.bincount(tokens, wrong.ravel()[places], len(vocabulary))
        slope = np.bincount(features, by_word[owner], len(names)) + 0.01 * weights_now
        expected = np.zeros((2, 2))
        for at in range(0, len(evidence), COUNTED):
            part = slice(at, at + COUNTED)
            after = np.clip(evidence[part] + backward[part], -30, 30)[:, 1:]
            before = np.clip(forward[part], -30, 30)[:, :-1]
            joint = np.exp(np.stack([model.steps[i, j] + i * before + j * after for i in (0, 1) for j in (0, 1)]))
            expected += ((joint / joint.sum(axis=0)) * both[part]).sum(axis=(1, 2)).reshape(2, 2)
        turn = expected - observed + 0.1 * model.steps
        for values, gradient, k in ((weights_now, slope, 0), (model.steps, turn, 2)):  # Adam
            moments[k] = 0.9 * moments[k] + 0.1 * gradient
            moments[k + 1] = 0.98 * moments[k + 1] + 0.02 * gradient**2
            values -= 0.3 * (moments[k] / (1 - 0.9**step)) / (np.sqrt(moments[k + 1] / (1 - 0.98**step)) + 1e-8)

    model.weights = {p: float(v) for p, v in zip(names, weights_now) if abs(v) > 0.05}
    tagged = (model.tag(texts[i:i + TAGGED])[1] for i in range(0, len(texts), TAGGED))
    x = np.array([model.document_features(m) for marginals in tagged for m in marginals]).reshape(-1, 3)
    y, w = np.array(labels, dtype=float), np.array(weights)
    for _ in range(30):  # Newton's method for a logistic score
        p = 1 / (1 + np.exp(-x @ model.scale))
        hessian = (x * (w * p * (1 - p))[:, None]).T @ x + np.diag([0.01, 0.1, 0.1]) * max(1.0, w.mean() if len(w) else 1.0)
        model.scale = model.scale - np.linalg.solve(hessian, x.T @ (w * (p - y)) + [0, *(0.1 * model.scale[1:])])
    model.known.clear()
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", id_column: str = "doc_id") -> Tagger:
    """Learn from documents that ``labels`` (one row per document) marks 0 or 1.

    Draws at most ``SAMPLE_PER_CLASS`` documents of each class, in an order
    given by a hash of their ids, of at most ``SAMPLE_CHARS`` characters.
    Without any labels the tagger finds nothing.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("y"))
    drawn, order = [], F.xxhash64("id", F.lit("toxicity"))
    totals = {r["y"]: r["n"] for r in known.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    for y in totals:
        drawn.append(known.filter(F.col("y") == y).orderBy(order, "id").limit(SAMPLE_PER_CLASS))
    if not drawn:
        return Tagger({}, np.zeros((2, 2)), np.array([-5.0, 0, 0]))
    sample = drawn[0] if len(drawn) == 1 else drawn[0].unionByName(drawn[1])
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).filter(F.length("text") <= SAMPLE_CHARS)
    rows = texts.join(F.broadcast(sample), "id").dropDuplicates(["id"]).orderBy("id").collect()
    drawn_of = Counter(r["y"] for r in rows)
    return train([r["text"] for r in rows], [r["y"] for r in rows], [totals[r["y"]] / drawn_of[r["y"]] for r in rows])


def score_toxicity(docs: DataFrame, tagger: Tagger, threshold: float = THRESHOLD, text: str = "text",
                   result: str = "toxicity") -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``spans`` added as struct ``result``.

    ``spans`` holds start and end (code points) of the words that are more likely
    toxic than not.  Texts without words, null ones among them, get a score like any other,
    and so does each of several equal rows.  ``result`` must not be a column of ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    at = len(docs.columns)
    kind = "struct<score:double,predicted:int,spans:array<struct<start:int,end:int>>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, at):
            texts = batch.column(at).to_pylist()
            _, marginals = model.tag(texts)
            found = []
            for t, m in zip(texts, marginals):
                bad = set(np.flatnonzero(m >= 0.5).tolist())
                spans = [{"start": w.start(), "end": w.end()} for i, w in enumerate(re.finditer(r"\w+", t)) if i in bad] if bad else []
                score = model.score(m)
                found.append({"score": score, "predicted": int(score >= threshold), "spans": spans})
            result = pa.array(found, pa.struct([("score", pa.float64()), ("predicted", pa.int32()), (
                "spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], result], names)

    names = [f"c{i}" for i in range(at)] + ["toxicity"]
    fields = [f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(docs.schema)]
    renamed = docs.toDF(*names[:at]).withColumn("text", F.col(f"c{docs.columns.index(text)}"))
    return map_arrow(renamed, run, ", ".join([*fields, f"toxicity {kind}"])).toDF(*docs.columns, result)
