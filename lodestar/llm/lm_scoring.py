"""Log probabilities of whole texts under a language model of the corpus.

Words are counted over all training documents.  A causal self-attention model
predicts the subwords of a text; its probability of a word is mixed with the
word's share in the corpus.  The model starts from a sample and then learns from
all training documents: tasks go on from the same weights, each over its own
documents, and the mean of what they reach is where the next round starts.  Frequent words are
looked up in a table of bounded size that every task holds; the many rare ones,
none of which is common enough to crowd a task, get their counts by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .attention import BATCH, CLASSES, AttentionModel, Trainer, windows
from .common import map_arrow, slices, staged

FREQUENT = 100_000  # words whose counts every task holds
SAMPLE_DOCUMENTS = 2_000  # training documents that the attention model starts from, about
SAMPLE_CHARS = 50_000  # of each of them at most
WEIGHED_DOCUMENTS = 200  # that the attention model never learns, about: they tell how far to trust it
ROUNDS = 4  # in which the training documents are learned, each document in one
RATE = 1e-3  # of learning in the first round
PARTS = 16  # into which the weights are cut to be added up
COUNTED = 600_000  # distinct words a task counts before it passes them on
REMEMBERED = 300_000  # words whose subwords a task keeps
END = b""  # stands for the end of a text in the counts
OTHER = 1  # subword id of all that aren't among the most frequent


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased, and the end."""
    return [*(text or "").encode().lower().split(), END]


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``word`` and its count ``c`` in all of ``docs``; the end of a text is the empty word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], ["word", "c"])

        for batch in batches:
            for t in batch.column(0):
                counts.update(words_of(t.as_py()))
            if len(counts) > COUNTED:
                yield counted()
                counts.clear()
        yield counted()

    return map_arrow(docs.select(text), run, "word string, c long").groupBy("word").agg(F.sum("c").alias("c"))


@dataclass
class TextModel:
    """All that a task needs to score texts."""

    model: bytes  # subword model
    small: np.ndarray  # subword id -> id in the attention model
    within: np.ndarray  # subword id -> log probability among those of its id there
    attention: AttentionModel
    counts: dict[bytes, int]  # of frequent words
    train_tokens: int
    share: float = 0.5  # of the attention model in the mixture

    def open(self) -> None:
        from sentencepiece import SentencePieceProcessor

        self.subwords = SentencePieceProcessor(model_proto=self.model)
        self.forget()

    def close(self) -> None:
        """Drop what tasks make for themselves."""
        self.forget()
        del self.subwords

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids, self.starts = np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)
        self.extra, self.seen = np.zeros(0), np.zeros(0)

    def _learn_words(self, words: set[bytes]) -> None:
        new = list(words - self.number.keys())
        if not new:
            return
        if len(self.number) + len(new) > REMEMBERED and self.number:
            self.forget()
            new = list(words)
        # The end of a text is the subword model's own end id.
        found = [np.array(i or [self.subwords.eos_id()]) for i in self.subwords.encode([w.decode() for w in new], num_threads=1)]
        flat, lengths = np.concatenate(found), np.array([len(i) for i in found])
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum(lengths)]
        self.ids = np.r_[self.ids, self.small[flat]]
        self.extra = np.r_[self.extra, np.add.reduceat(self.within[flat], np.cumsum(lengths) - lengths)]
        self.seen = np.r_[self.seen, [self.counts.get(w, 0) for w in new]]

    def laid_out(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of all words, their subword ids end to end, and how many ids each word has."""
        self._learn_words(set().union(*texts))
        words = np.fromiter(map(self.number.__getitem__, chain.from_iterable(texts)), dtype=np.int64)
        lengths = self.starts[words + 1] - self.starts[words]
        ends = np.cumsum(lengths)
        return words, self.ids[np.arange(ends[-1]) + np.repeat(self.starts[words] - ends + lengths, lengths)], lengths

    def windows(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Inputs and targets from which the attention model learns these texts."""
        _, ids, lengths = self.laid_out(texts)
        ends = np.cumsum([len(t) for t in texts])
        return windows(ids, np.add.reduceat(lengths, np.r_[0, ends[:-1]]))[:2]

    def word_scores(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each word by attention alone, and its frequent-word count (0 for others)."""
        words, ids, lengths = self.laid_out(texts)
        ends = np.cumsum([len(ws) for ws in texts])
        by_text = np.add.reduceat(lengths, np.r_[0, ends[:-1]])
        inputs, targets, places = windows(ids, by_text)
        found = self.attention.log_probabilities(inputs, targets).ravel()[places].astype(float)
        return np.add.reduceat(found, np.cumsum(lengths) - lengths) + self.extra[words], self.seen[words]

    def weigh(self, texts: list[str]) -> None:
        """Set the attention model's share in the mixture to what suits ``texts``, which it hasn't learned."""
        if not texts:
            return
        self.open()
        by_attention, seen = self.word_scores([words_of(t) for t in texts])
        for _ in range(20):  # expectation maximisation for the mixture's one weight
            by_model = self.share * np.exp(by_attention)
            by_count = (1 - self.share) * seen / max(1, self.train_tokens)
            self.share = float(np.clip((by_model / (by_model + by_count + 1e-300)).mean(), 0.01, 0.99))
        self.close()

    def mixed(self, by_attention: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of the mixture of both probabilities."""
        with np.errstate(divide="ignore"):
            by_count = np.log((1 - self.share) * counts / max(1, self.train_tokens))
        return np.logaddexp(np.log(self.share) + by_attention, by_count) / np.log(10)

    def mixed_column(self) -> Column:
        """The same from columns ``by_attention`` and ``c`` (null if the word is unknown)."""
        by_model = F.col("by_attention") + float(np.log(self.share))
        by_count = F.log(F.col("c") * ((1 - self.share) / max(1, self.train_tokens)))
        larger = F.greatest(by_model, by_count)  # of one null value the other
        return (larger + F.coalesce(F.log1p(F.exp(-F.abs(by_model - by_count))), F.lit(0.0))) / float(np.log(10))


def count_subwords(counts: DataFrame, model: bytes) -> np.ndarray:
    """How often each subword id occurs in the texts whose words ``counts`` holds."""
    from sentencepiece import SentencePieceProcessor

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = SentencePieceProcessor(model_proto=model)
        times = np.zeros(subwords.get_piece_size(), dtype=np.int64)
        for batch in batches:
            found = [i or [subwords.eos_id()] for i in subwords.encode(batch.column(0).to_pylist(), num_threads=1)]
            np.add.at(times, list(chain.from_iterable(found)), np.repeat(batch.column(1).to_numpy(), list(map(len, found))))
        used = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(times[used])], ["id", "n"])

    times = np.zeros(SentencePieceProcessor(model_proto=model).get_piece_size(), dtype=np.int64)
    for i, n in map_arrow(counts.select("word", "c"), run, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        times[i] = n
    return times


def start(sample: list[str], model: bytes, counts: dict[bytes, int], train_tokens: int, times: np.ndarray) -> TextModel:
    """A model that has learned from ``sample``; the subwords most frequent by ``times`` get ids of their own."""
    kept = np.argsort(-times, kind="stable")[:CLASSES * CLASSES - 2]
    small = np.full(len(times), OTHER)
    small[kept] = np.arange(len(kept)) + 2  # START and OTHER come first
    rest = small == OTHER
    within = np.where(rest, np.log((times + 0.1) / (times + 0.1)[rest].sum()), 0.0)
    result = TextModel(model, small, within, AttentionModel(), counts, train_tokens)
    if sample:
        result.open()
        result.attention.train(*result.windows([words_of(t) for t in sample]))
        result.close()
    return result


def learn_all(docs: DataFrame, scorer: TextModel, rate: float) -> None:
    """Go on learning from every text of ``docs`` (one column), in all tasks at once; the weights become the tasks' mean."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value
        scorer.open()
        attention, rng, seen = deepcopy(scorer.attention), np.random.default_rng(11), 0
        trainer = Trainer(attention)
        for batch in slices(batches, 0, 1_000_000):
            inputs, targets = scorer.windows([words_of(t.as_py()) for t in batch.column(0)])
            for at in np.array_split(rng.permutation(len(inputs)), max(1, len(inputs) // BATCH)):
                trainer.learn(inputs[at], targets[at], rate)
            seen += len(inputs)
        if seen:
            parts = [w.tobytes() for w in np.array_split(attention.flat(), PARTS)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(PARTS), pa.int32()), pa.array([seen] * PARTS, pa.int64()), pa.array(parts, pa.binary())], names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        seen: Counter = Counter()
        for batch in batches:
            for part, n, weights in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part] = sums.get(part, 0) + n * np.frombuffer(weights, dtype=np.float32).astype(float)
                seen[part] += n
        means = [(s / seen[part]).astype(np.float32).tobytes() for part, s in sums.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()), pa.array([seen[p] for p in sums], pa.int64()), pa.array(means, pa.binary())], names)

    names, schema = ["part", "seen", "weights"], "part int, seen long, weights binary"
    learned = map_arrow(map_arrow(docs, run, schema).repartition(PARTS, "part"), add, schema).collect()
    if learned:
        scorer.attention.load(np.frombuffer(b"".join(r["weights"] for r in sorted(learned)), dtype=np.float32))
    shared.unpersist()


def start_and_learn(training: DataFrame, documents: int, model: bytes, counts: dict[bytes, int], train_tokens: int,
                    times: np.ndarray) -> TextModel:
    """The model of all texts in ``training`` (one column), of which there are ``documents``."""

    def dealt(use: str, ways: int) -> Column:
        return F.pmod(F.xxhash64("text", F.lit(use)), F.lit(ways))

    def drawn(rows: DataFrame, most: int) -> list[str]:
        return sorted(r[0] for r in rows.select(F.substring("text", 1, SAMPLE_CHARS)).limit(most).collect())

    texts = training.select(F.coalesce("text", F.lit("")).alias("text"))
    weighed = (dealt("weigh", max(10, documents // WEIGHED_DOCUMENTS)) == 0) & (F.length("text") <= SAMPLE_CHARS)
    learned = texts.filter(~weighed)
    sample = learned.filter(dealt("sample", max(1, documents // SAMPLE_DOCUMENTS)) == 0)
    scorer = start(drawn(sample, 2 * SAMPLE_DOCUMENTS), model, counts, train_tokens, times)
    for k in range(ROUNDS):
        learn_all(learned.filter(dealt("round", ROUNDS) == k), scorer, RATE * (1 - k / ROUNDS))
    scorer.weigh(drawn(texts.filter(weighed), 2 * WEIGHED_DOCUMENTS))
    return scorer


def score_texts(docs: DataFrame, held_out: Column, model: bytes, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Score every row of ``docs``; the model learns from those where ``held_out`` is false.

    ``model`` is the content of a SentencePiece model file.  Columns: ``doc_id``,
    ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (of them, those that
    occur in training), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    word counts alone) and ``score`` (log10 probability by the model).  Null texts
    count as empty, which is an end alone.  Repeated rows are scored each.  Without
    training documents nothing is known and all subwords are nearly alike.
    """
    session = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("doc_id"), held_out.alias("held_out"), F.col(text).alias("text"))
    training = rows.filter("not held_out")
    counts = staged(count_words(training, "text"))
    documents, train_tokens, distinct = counts.agg(
        F.max(F.when(F.col("word") == "", F.col("c"))), F.sum("c"), F.count(F.lit(1))).first()
    documents, train_tokens = documents or 0, train_tokens or 0
    words = counts.filter("word <> ''")
    frequent = {r["word"].encode(): r["c"] for r in words.orderBy(F.desc("c"), "word").limit(FREQUENT).collect()}
    least = min(frequent.values(), default=0)
    frequent[END] = documents
    scorer = start_and_learn(training.select("text"), documents, model, frequent, train_tokens, count_subwords(counts, model))
    shared = session.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value
        scorer.open()
        for batch in slices(batches, 2, 1_000_000):
            texts = [words_of(t.as_py()) for t in batch.column(2)]
            by_attention, seen = scorer.word_scores(texts)
            sizes = np.array([len(t) for t in texts])
            first = np.cumsum(sizes) - sizes
            known = seen > 0
            sums = [np.add.reduceat(np.where(known, x, 0), first) for x in (
                np.ones(len(seen), dtype=np.int64), np.log10(seen + 0.1), scorer.mixed(by_attention, seen))]
            every = [w for t in texts for w in t]
            rare = np.flatnonzero(~known)
            offsets = np.searchsorted(rare, np.r_[first, len(every)]).astype(np.int32)
            words = pa.array([every[i] for i in rare.tolist()], pa.binary()).cast(pa.string())
            others = pa.StructArray.from_arrays([words, pa.array(by_attention[rare])], ["word", "by_attention"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes), *map(pa.array, sums), pa.ListArray.from_arrays(offsets, others)],
                ["doc_id", "held_out", "n_tokens", "n_known", "known", "score", "rare"])

    kind = docs.schema[id_column].dataType.simpleString()
    scored = staged(map_arrow(
        rows, run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, known double, score double, "
                   "rare array<struct<word:string,by_attention:double>>"
    ).withColumn("row", F.monotonically_increasing_id()))
    others = words.filter(F.col("c") <= least)  # few enough of each for a join
    found = scored.select("row", F.inline("rare")).join(others, "word", "left")
    smoothed = F.log10(F.coalesce("c", F.lit(0)) + 0.1)
    looked_up = found.groupBy("row").agg(
        F.count("c").alias("n_rare"), F.sum(smoothed).alias("by_rare"), F.sum(scorer.mixed_column()).alias("rare_score"))
    total = np.log10(train_tokens + 0.1 * (distinct + 1))
    return scored.drop("rare").join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("known") + F.coalesce("by_rare", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(total))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
