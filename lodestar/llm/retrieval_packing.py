"""Packing documents into training sequences by lexical retrieval.

A sequence starts with a seed document and goes on with the unused documents
most like it, so that what stands in one window belongs together.  Likeness is
BM25 over token ids, with document frequencies counted over the whole corpus.
The inverted index is sharded: documents are sorted by their most telling tokens,
the first of them first, and each shard holds a stretch of that order.  So like
ones meet, and many with one token in common are parted by the next ones.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import filterfalse, pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_arrow, slices, staged

WINDOW = 4096
SHARD_TOKENS = 2_000_000  # tokens that one index holds
SHARD_DOCUMENTS = 2_000
SORTED_BY = 8  # telling tokens by which documents are sorted
QUERY_TERMS = 32  # telling tokens of a seed that are looked up
REMEMBERED = 600_000  # words whose ids a worker keeps
MARKS = frozenset(",.;:!?")  # always pre-tokens of their own when they follow letters and end a word
K1, B = 1.2, 0.75


def id_type(tokenizer: str, end_id: int) -> str:
    """NumPy type of the narrowest numbers that hold all ids: what waits on disk or is shuffled stays small."""
    from tokenizers import Tokenizer

    return "<u2" if max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values()) < 1 << 16 else "<u4"


def _letters(word: str) -> bool:
    """Whether ``word`` is of letters alone and stays so when the tokenizer normalises it."""
    return word.isalpha() if word.isascii() else word.lower().isalpha() and is_normalized("NFC", word)


class WordEncoder:
    """Token ids of texts, remembering those of the words it has met.

    Words are cut at spaces and line ends, where the tokenizer's own
    pre-tokens always end.
    """

    def __init__(self, tokenizer: str, end_id: int, ids: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores are Spark's
        from tokenizers import Tokenizer

        self.tokenizer, self.type = Tokenizer.from_str(tokenizer), ids
        self.end = np.array([end_id], dtype=ids).tobytes()
        self.known: dict[str, bytes] = {"": b""}
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # ids that end a word
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text and the end id, as little-endian numbers; null counts as empty."""
        words = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()).fill_null(""), "\n", " "), " ")
        numbered = words.flatten().dictionary_encode()  # so that each word is looked up once
        found = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = list(filterfalse(self.known.__contains__, found))
        if len(self.known) + len(new) > REMEMBERED:  # the words of these texts stay
            self.known = {w: self.known[w] for w in {"", *found}.difference(new)}
        self._learn(new)
        ids = pa.array(list(map(self.known.__getitem__, found)), pa.large_binary()).take(numbered.indices)
        _, places, raw = ids.buffers()
        ends = np.frombuffer(places, dtype=np.int64)[words.offsets.to_numpy()].tolist()
        raw = memoryview(raw or b"")
        return [raw[start:end].tobytes() + self.end for start, end in pairwise(ends)]

    def _learn(self, new: list[str]) -> None:
        letters, others, parted = set(), set(), []
        for word in new:
            stem = word[:-1] if word[-1] in MARKS else word
            if _letters(stem):
                letters.add(stem)
                if stem is not word:
                    parted.append(word)
            else:
                others.add(word)
        others.update({w[-1] for w in parted})
        letters = list(letters - self.known.keys())  # one pre-token each, so that they can be encoded end to end
        for at in range(0, len(letters), 10_000):
            part = letters[at:at + 10_000]
            ids = np.array(self._ids([" ".join(part)])[0].ids, dtype=self.type)
            raw, ends = ids.tobytes(), ((np.flatnonzero(self.last[ids]) + 1) * ids.itemsize).tolist()
            if len(ends) == len(part):
                self.known.update(zip(part, map(raw.__getitem__, map(slice, [0, *ends], ends))))
            else:  # the tokenizer doesn't mark the ends of words
                others.update(part)
        others = list(others - self.known.keys())
        for at in range(0, len(others), 10_000):
            part = others[at:at + 10_000]
            self.known.update((w, np.array(i.ids, dtype=self.type).tobytes()) for w, i in zip(part, self._ids(part)))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1]]) for w in parted)

    def _ids(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str, end_id: int, ids: str) -> WordEncoder:
    """The encoder of this worker: tasks that follow each other share what it has learned."""
    return WordEncoder(tokenizer, end_id, ids)


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, ids: str, text: str, id_column: str) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, numbers of NumPy type ``ids``) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value, end_id, ids)
        for batch in slices(batches, 1):
            found = encoder.encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return map_arrow(docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")), run,
                     f"doc_id {kind}, ids binary")


def _statistics(encoded: DataFrame, id_type: str) -> tuple[np.ndarray, int, float]:
    """Inverse document frequency of each token id, number of documents and their mean length, over the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents, tokens = np.zeros(1, dtype=np.int64), 0, 0
        for batch in batches:
            for ids in batch.column(0):
                found = np.unique(np.frombuffer(ids.as_py(), dtype=id_type))
                if found[-1] >= len(seen):
                    seen = np.pad(seen, (0, int(found[-1]) + 1 - len(seen)))
                seen[found] += 1
                documents, tokens = documents + 1, tokens + len(ids.as_py()) // np.dtype(id_type).itemsize
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[-2, -1, used]), pa.array(np.r_[documents, tokens, seen[used]])], ["token", "n"])

    counts = map_arrow(encoded.select("ids"), run, "token long, n long").groupBy("token").agg(F.sum("n"))
    found = {t: n for t, n in counts.collect()}  # one row for each token of the vocabulary at most
    documents, tokens = found.pop(-2, 0), found.pop(-1, 0)
    seen = np.zeros(max(found, default=0) + 1)
    seen[list(found)] = list(found.values())
    return np.log1p((documents - seen + 0.5) / (seen + 0.5)), documents, tokens / max(documents, 1)


class Shard:
    """A BM25 inverted index over some documents, which hands each out once."""

    def __init__(self, ids: list[np.ndarray], idf: np.ndarray, mean_length: float):
        parts = [np.unique(i, return_counts=True) for i in ids]
        lengths = np.array([len(i) for i in ids])
        owner = np.repeat(np.arange(len(ids)), [len(t) for t, _ in parts])
        terms = np.concatenate([t for t, _ in parts]).astype(np.int64)
        times = np.concatenate([n for _, n in parts]).astype(float)
        weight = idf[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[owner] / mean_length))
        self.queries = []
        for part in np.split(np.arange(len(terms)), np.cumsum([len(t) for t, _ in parts])[:-1]):
            best = part[np.argsort(-weight[part], kind="stable")[:QUERY_TERMS]]
            self.queries.append(terms[best])
        order = np.argsort(terms, kind="stable")
        self.terms, self.owner, self.weight = terms[order], owner[order], weight[order]
        self.unused = np.ones(len(ids), dtype=bool)

    def neighbours(self, seed: int) -> np.ndarray:
        """All unused documents, those most like ``seed`` first."""
        terms = self.queries[seed]
        lows, highs = np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, side="right")
        postings = np.concatenate([np.arange(a, b) for a, b in zip(lows, highs)])
        scores = np.bincount(self.owner[postings], self.weight[postings], len(self.unused))
        left = np.flatnonzero(self.unused)
        return left[np.argsort(-scores[left], kind="stable")]


class Packer:
    """Fills windows from shards; a document that doesn't fit goes on in the next window."""

    def __init__(self, idf: np.ndarray, mean_length: float, first_sequence: int, window: int = WINDOW):
        self.idf, self.mean_length, self.window = idf, mean_length, window
        self.sequence, self.filled = first_sequence, 0
        self.open: list[list] = []

    def _close(self) -> list[list]:
        done, self.open = self.open, []
        self.sequence, self.filled = self.sequence + 1, 0
        return done

    def _add(self, doc_id, ids: np.ndarray) -> Iterator[list]:
        start = 0
        while start < len(ids):
            length = min(len(ids) - start, self.window - self.filled)
            self.open.append([doc_id, start, length, ids[start:start + length], len(ids), self.sequence, self.filled])
            start, self.filled = start + length, self.filled + length
            if self.filled == self.window:
                yield from self._close()

    def pack(self, doc_ids: list, ids: list[np.ndarray]) -> Iterator[list]:
        """Pieces of these documents; the last window may stay open for the next shard."""
        shard = Shard(ids, self.idf, self.mean_length)
        seed = 0
        shard.unused[seed] = False
        yield from self._add(doc_ids[seed], ids[seed])
        while shard.unused.any():
            window = self.sequence
            for other in shard.neighbours(seed):
                shard.unused[other] = False
                yield from self._add(doc_ids[other], ids[other])
                if self.sequence != window:
                    seed = other  # what ran over the window's end seeds the next one
                    break

    def finish(self) -> Iterator[list]:
        """The open window, cut into sequences whose lengths are powers of two, which need no padding."""
        pieces, self.open = self.open, []
        left, room = self.filled, 0
        for doc_id, start, length, ids, doc_tokens, _, _ in pieces:
            at = 0
            while at < length:
                if not room:
                    room = size = 1 << (left.bit_length() - 1)
                    self.sequence += 1
                step = min(room, length - at)
                yield [doc_id, start + at, step, ids[at:at + step], doc_tokens, self.sequence, size - room]
                at, room, left = at + step, room - step, left - step


SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = WINDOW, text: str = "text",
                   id_column: str = "doc_id") -> DataFrame:
    """Pack all rows of ``docs`` into sequences of ``window`` tokens; one row per piece of a document.

    ``tokenizer`` is the content of a tokenizer's JSON file.  A document's ids
    end with ``end_id``; each stands in exactly one piece.  Columns: ``doc_id``,
    ``start`` (ids of the document before the piece), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence).  All
    sequences are full but for the last of each task, whose lengths are powers of two.
    Null and empty texts are one end id; repeated rows are packed each.
    """
    kept = id_type(tokenizer, end_id)
    encoded = staged(encode_documents(docs, tokenizer, end_id, kept, text, id_column))
    idf, _, mean_length = _statistics(encoded, kept)
    shared = encoded.sparkSession.sparkContext.broadcast(idf)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf = shared.value
        for batch in batches:
            telling = []
            for ids in batch.column(1):
                found, times = np.unique(np.frombuffer(ids.as_py(), dtype=kept), return_counts=True)
                best = np.argsort(-idf[found] * times / (times + K1), kind="stable")[:SORTED_BY]
                telling.append(found[best].astype(">u4").tobytes())  # bytes sort as the numbers do
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(telling, pa.binary())], ["doc_id", "ids", "telling"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(shared.value, mean_length, TaskContext.get().partitionId() << 40, window)
        doc_ids, ids, tokens = [], [], 0

        def rows(pieces: Iterable[list]) -> Iterator[pa.RecordBatch]:
            columns = list(zip(*([d, s, n, zlib.crc32(i.astype("<u4").tobytes()), t, q, o] for d, s, n, i, t, q, o in pieces)))
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:])], names)

        kind, names = pa.null(), ["doc_id", *(c.split()[0] for c in SCHEMA.split(", "))]
        for batch in batches:
            kind = batch.schema.field(0).type
            for doc_id, found in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                ids.append(np.frombuffer(found.as_py(), dtype=kept))
                tokens += len(ids[-1])
                if tokens >= SHARD_TOKENS or len(ids) >= SHARD_DOCUMENTS:
                    yield from rows(packer.pack(doc_ids, ids))
                    doc_ids, ids, tokens = [], [], 0
        if ids:
            yield from rows(packer.pack(doc_ids, ids))
        yield from rows(packer.finish())

    kind = encoded.schema["doc_id"].dataType.simpleString()
    routed = map_arrow(encoded, route, f"doc_id {kind}, ids binary, telling binary")
    # Ids part what is alike in all these tokens, so that no task gets a large group of copies alone.
    dealt = routed.repartitionByRange("telling", "doc_id")
    ordered = dealt.sortWithinPartitions("telling", "doc_id").select("doc_id", "ids")
    return map_arrow(ordered, run, f"doc_id {kind}, {SCHEMA}").withColumnRenamed("doc_id", id_column)
