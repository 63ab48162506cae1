"""Byte-level BPE as a streaming transducer: text goes in by pieces of any size, ids come out once they are final.

How far a later byte can change earlier tokens follows from the merge list.  A
token that ends farther back than this lookahead is emitted, so a run of
letters without end takes no more memory than a short one.  Decoding turns ids
back into text by a state machine that waits for the rest of a character.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import map_arrow, slices

SLICE = 1 << 20  # characters of a text that are encoded at a time
LONG = 4096  # characters without a sure boundary from which a pre-token is encoded as a stream
KEPT = 16  # characters that are held back from the end of an open pre-token; special tokens may not be longer
REMEMBERED = 1_000_000  # words whose ids a worker keeps
NONE = (1 << 40, -1)  # rank of a pair that doesn't merge
HEAP = 48  # symbols from which merges are ordered by a heap

# A space before a visible character always starts a pre-token, whatever stands before it.
_split_words = re.compile(r" (?=\S)").split
_blanks = re.compile(r" (?:\s|$)").search  # whether a text has other spaces
_latin = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch  # a word that is one pre-token for certain


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary, with that byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeList:
    """A BPE merge list over ids: what merges, in which order, and how far ahead it must see."""

    def __init__(self, size: dict[int, int], merges: list[tuple[int, int, int]]):
        """``size`` holds the bytes of every id, ``merges`` the (left, right, merged) ids, first to last."""
        self.size, self.longest = size, max(size.values())
        self.rank = {(left, right): (i, merged) for i, (left, right, merged) in enumerate(merges)}
        self.lookahead = self._lookahead(merges)

    def _lookahead(self, merges: list[tuple[int, int, int]]) -> int:
        """Bytes before the end of what is known within which its tokens may still change.

        Compare the merges of a text with those of a longer one.  They agree up
        to a frontier, at first the shorter one's end.  A merge moves it only by
        taking in the symbol left of it, with a right part that starts at the
        frontier; that part is, or began as, the left part of the merge that moved
        the frontier there, which came earlier in the list.  So the farthest the
        frontier gets is the longest chain of such merges.
        """
        left_of, farthest = {}, {}
        for left, right, merged in merges:
            if merged in left_of:
                raise ValueError("a merge list in which two merges make the same token is not supported")
            if any(self.size[x] > 1 and x not in left_of for x in (left, right)):
                raise ValueError("a merge list that uses a token before it makes it is not supported")
            left_of[merged] = left
            before, start = 0, right
            while start is not None:
                before = max(before, farthest.get(start, 0))
                start = left_of.get(start)
            farthest[left] = max(farthest.get(left, 0), self.size[left] + before)
        return max(farthest.values(), default=0)

    def merge(self, ids: list[int]) -> list[int]:
        """``ids`` with all merges applied, the first of the list first and from left to right."""
        if len(ids) > HEAP:
            return self._merge_long(ids)
        ids, rank = list(ids), self.rank.get
        found = [rank(pair, NONE) for pair in zip(ids, ids[1:])]
        while found and (best := min(found)) is not NONE:
            i = found.index(best)
            ids[i:i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = rank((ids[i - 1], ids[i]), NONE)
            if i < len(found):
                found[i] = rank((ids[i], ids[i + 1]), NONE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """As ``merge``, in time that grows little faster than the number of ids."""
        ids, rank = list(ids), self.rank
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(*rank[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in rank]
        heapq.heapify(heap)
        while heap:
            order, merged, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j == len(ids) or rank.get((ids[i], ids[j])) != (order, merged):
                continue  # one of the two has merged meanwhile
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids) and (ids[left], ids[right]) in rank:
                    heapq.heappush(heap, (*rank[ids[left], ids[right]], left))
        return [x for x in ids if x >= 0]


class MergeStream:
    """Merges the symbols of one pre-token as they come, keeping no more than about two lookaheads of them."""

    def __init__(self, merges: MergeList):
        self.merges, self.open = merges, []
        self.window = max(merges.lookahead, LONG, merges.longest)

    def feed(self, ids: list[int]) -> list[int]:
        """Take further symbols; returns the tokens that no later symbol can change."""
        self.open += ids
        out, start = [], 0
        while len(self.open) - start >= self.window + self.merges.lookahead:
            end = start + self.window
            for token in self.merges.merge(self.open[start:end + self.merges.lookahead]):
                if start + self.merges.size[token] > end:
                    break
                out.append(token)
                start += self.merges.size[token]
        del self.open[:start]
        return out

    def finish(self) -> list[int]:
        """The tokens of what is left."""
        rest, self.open = self.merges.merge(self.open), []
        return rest


class Vocabulary:
    """A byte-level BPE tokenizer file: merge list, special tokens and the bytes of every id."""

    def __init__(self, file: str):
        """``file`` is the content of a ``tokenizers`` JSON file."""
        spec = json.loads(file)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"] \
                or not split["use_regex"] or model.get("ignore_merges") or model.get("dropout"):
            raise ValueError("only byte-level BPE files without normalizer and prefix space are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in the text around them are not supported")
        self.byte_of, ids = byte_symbols(), model["vocab"]
        self.symbol = {c: ids[c] for c in self.byte_of}
        self.byte = [ids[c] for c in sorted(self.byte_of, key=self.byte_of.get)]
        self.pieces = {i: bytes(map(self.byte_of.__getitem__, token)) for token, i in ids.items()}
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.merges = MergeList({i: len(p) for i, p in self.pieces.items()}, [(ids[a], ids[b], ids[a + b]) for a, b in pairs])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(len(t) > KEPT or re.search(r"\s", t) for t in self.special):
            raise ValueError(f"added tokens with white space or over {KEPT} characters are not supported")
        self.pieces |= {i: text.encode() for text, i in self.special.items()}
        self.decoded = np.array([self.pieces.get(i, b"") for i in range(max(self.pieces) + 1)], dtype=object)
        self.find_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.split = Tokenizer.from_str(file).pre_tokenizer.pre_tokenize_str
        self.tokens: dict[str, bytes] = {}  # ids of the pre-tokens met, little-endian
        self.words = Words(self)

    def ids_of(self, token: str) -> bytes:
        """The ids of a short pre-token, which is given in the characters that stand for its bytes."""
        found = self.tokens.get(token)
        if found is None:
            found = packed(self.merges.merge([self.symbol[c] for c in token]))
            if len(self.tokens) >= REMEMBERED:
                self.tokens.clear()
            self.tokens[token] = found
        return found


class Words(dict):
    """The ids of the words met, each with the space before it."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.of = vocabulary

    def __missing__(self, word: str) -> bytes:
        if _latin(word) and len(word) < LONG:
            found = packed(self.of.merges.merge([self.of.byte[b] for b in b" " + word.encode()]))
        else:
            found = b"".join(self.of.ids_of(token) for token, _ in self.of.split(" " + word))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found


def packed(ids: list[int]) -> bytes:
    """``ids`` as little-endian unsigned 32-bit integers."""
    return np.array(ids, dtype="<u4").tobytes()


class Encoder:
    """Encodes one text that comes in pieces; ids are returned as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.of = vocabulary
        self.text = ""  # what isn't encoded yet
        self.run: MergeStream | None = None  # the pre-token that ``text`` goes on with, if its start went in before

    def feed(self, text: str) -> bytes:
        """Take the next piece of the text; returns the ids that are final."""
        self.text += text
        out, start = [], 0
        for special in self.of.find_special.finditer(self.text):
            self._encode(self.text[start:special.start()], True, out)
            out.append(packed([self.of.special[special[0]]]))
            start = special.end()
        self.text = self._encode(self.text[start:], False, out)
        return b"".join(out)

    def finish(self) -> bytes:
        """The ids of what is left."""
        out = []
        self.text = self._encode(self.text, True, out)
        return b"".join(out)

    def _encode(self, text: str, last: bool, out: list[bytes]) -> str:
        """Add the ids of ``text`` to ``out``; returns what may still change, which is nothing at the ``last`` piece."""
        if not self.run:
            words, rest = _split_words(text) if _blanks(text) else text.split(" "), ""
            if not last:  # more may follow on the last word
                rest = " " * (len(words) > 1) + words.pop()
            if max(map(len, words), default=0) <= LONG >= len(rest):
                if words:
                    out += [self.of.ids_of(token) for token, _ in self.of.split(words[0])]
                    out += map(self.of.words.__getitem__, words[1:])
                return rest
        return self._encode_long(text, last, out)

    def _encode_long(self, text: str, last: bool, out: list[bytes]) -> str:
        """As ``_encode``, pre-token by pre-token, where one is too long to be held.

        The start of an open one goes into a stream.  Its last characters are
        held back: alone they split from what follows just as the whole would.
        """
        start = 0
        for token, (start, end) in self.of.split(text):
            if not last and end > len(text) - KEPT:
                break
            self._close(token, out)
            start = end
        rest = text[start:]
        if len(rest) > LONG:
            self.run = self.run or MergeStream(self.of.merges)
            inner = "".join(token for token, _ in self.of.split(rest[:-KEPT]))
            out.append(packed(self.run.feed([self.of.symbol[c] for c in inner])))
            rest = rest[-KEPT:]
        return rest

    def _close(self, token: str, out: list[bytes]) -> None:
        """Add the ids of a pre-token, or of the rest of the one that is open."""
        if self.run or len(token) > LONG:
            run, self.run = self.run or MergeStream(self.of.merges), None
            out.append(packed(run.feed([self.of.symbol[c] for c in token]) + run.finish()))
        else:
            out.append(self.of.ids_of(token))


class Decoder:
    """Turns ids into text, keeping the bytes of a character that isn't complete."""

    def __init__(self, vocabulary: Vocabulary):
        self.pieces = vocabulary.decoded
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        """The text that ``ids`` complete; bytes that are no UTF-8 become U+FFFD."""
        return self.state.decode(b"".join(self.pieces[ids].tolist()))

    def finish(self) -> str:
        """U+FFFD if the last character is incomplete."""
        return self.state.decode(b"", True)


def encode(vocabulary: Vocabulary, text: str, size: int = SLICE) -> Iterator[bytes]:
    """The ids of ``text``, which goes in by pieces of ``size`` characters."""
    encoder = Encoder(vocabulary)
    for start in range(0, len(text), size):
        yield encoder.feed(text[start:start + size])
    yield encoder.finish()


def digests(vocabulary: Vocabulary, text: str) -> tuple[int, str, str]:
    """Number and SHA-256 of the ids of ``text``, and SHA-256 of the text that they decode to."""
    decoder, ids_hash, text_hash, count = Decoder(vocabulary), hashlib.sha256(), hashlib.sha256(), 0
    for ids in encode(vocabulary, text):
        count += len(ids) // 4
        ids_hash.update(ids)
        text_hash.update(decoder.feed(np.frombuffer(ids, dtype="<u4")).encode())
    text_hash.update(decoder.finish().encode())
    return count, ids_hash.hexdigest(), text_hash.hexdigest()


_vocabularies: dict[str, Vocabulary] = {}  # in a worker, with the words that its tasks met


def round_trips(docs: DataFrame, file: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Encode every text and decode it again.

    One row per input row: id, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded
    text in UTF-8).  ``file`` is the content of a byte-level BPE tokenizer file.
    Null texts count as empty and have no tokens; repeated rows are encoded
    each; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(file)
    name = hashlib.sha256(file.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _vocabularies:
            _vocabularies[name] = Vocabulary(shared.value)
        for batch in slices(batches, 1):
            found = [digests(_vocabularies[name], t or "") for t in batch.column(1).to_pylist()]
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.string())))],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    done = map_arrow(rows, run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return done.withColumnRenamed("id", id_column)
