import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from lodestar.llm import byte_bpe
from lodestar.llm.byte_bpe import Decoder, MergeList, MergeStream, Vocabulary, encode, round_trips
from tokenizers import Tokenizer

from .conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def file(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def vocabulary(file):
    return Vocabulary(file)


def ids_of(vocabulary, text, size=byte_bpe.SLICE):
    return np.frombuffer(b"".join(encode(vocabulary, text, size)), dtype="<u4").tolist()


def whole_text_merges(merges, ids):
    """The rule as such: each merge in turn, from left to right."""
    for left, right, merged in merges:
        out = []
        for x in ids:
            if out and (out[-1], x) == (left, right):
                out[-1] = merged
            else:
                out.append(x)
        ids = out
    return ids


@st.composite
def merge_lists(draw):
    """Random lists over two or three letters, each merge joining tokens that are there already."""
    letters = draw(st.integers(2, 3))
    texts, merges = [chr(97 + i) for i in range(letters)], []
    for _ in range(draw(st.integers(1, 12))):
        a, b = (draw(st.integers(0, len(texts) - 1)) for _ in range(2))
        if texts[a] + texts[b] not in texts:
            merges.append((a, b, len(texts)))
            texts.append(texts[a] + texts[b])
    return letters, merges, {i: len(t) for i, t in enumerate(texts)}


@settings(max_examples=400, deadline=None)
@given(merge_lists(), st.data())
def test_no_later_symbol_changes_tokens_before_the_lookahead(case, data):
    letters, merges, size = case
    table = MergeList(size, merges)
    ids = data.draw(st.lists(st.integers(0, letters - 1), max_size=90))
    want = whole_text_merges(merges, ids)
    assert table.merge(ids) == table._merge_long(ids) == want
    cut = data.draw(st.integers(0, len(ids)))
    at = 0
    for a, b in zip(whole_text_merges(merges, ids[:cut]), want):
        at += size[a]
        if at > cut - table.lookahead:
            break
        assert a == b
    stream = MergeStream(table)
    stream.window = max(size.values()) + data.draw(st.integers(0, 20))
    parts = [ids[i:i + 7] for i in range(0, len(ids), 7)]
    assert [t for part in parts for t in stream.feed(part)] + stream.finish() == want
    assert len(stream.open) <= stream.window + table.lookahead + 7


def test_ids_equal_the_library_whatever_the_pieces(vocabulary, file, monkeypatch):
    monkeypatch.setattr(byte_bpe, "LONG", 40)
    library = Tokenizer.from_str(file)
    rng = random.Random(7)
    alphabets = ["theinorads ", "ab'rsve ", " \n\t  ", "0123456789.,- ", "한é²ß x'", "aa ", "=-#* !'", "<|endoftext|> ", "՘\U0003fc3b\U00010940 a1"]
    texts = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(n)) for n in [1, 3, 20, 90, 400] * 30]
    texts += ["".join(rng.choice(a) for _ in range(600)) for a in alphabets]
    texts += [c * 500 + end for c in ["x", " ", "\n", "7", "!", "'", "é", "<|", "ab", "\r\n "] for end in ["", "x", " x", "'re", "\n", "<|endoftext|> <|endof"]]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        for size in (1 << 20, 100, 7, 1):
            assert ids_of(vocabulary, text, size) == want, (text, size)


def test_memory_of_an_endless_word_is_bounded(vocabulary, file):
    encoder = byte_bpe.Encoder(vocabulary)
    ids = []
    for _ in range(40):
        ids += np.frombuffer(encoder.feed("abcx" * 1500), dtype="<u4").tolist()
        assert len(encoder.text) <= byte_bpe.LONG
        assert not encoder.run or len(encoder.run.open) <= encoder.run.window + vocabulary.merges.lookahead
    ids += np.frombuffer(encoder.finish(), dtype="<u4").tolist()
    assert ids == Tokenizer.from_str(file).encode("abcx" * 60_000, add_special_tokens=False).ids


def test_decoding_waits_for_whole_characters(vocabulary, file):
    text = "añ 한국어 😀!"
    ids = ids_of(vocabulary, text)
    decoder = Decoder(vocabulary)
    parts = [decoder.feed([i]) for i in ids]
    assert "".join(parts) == text and "" in parts and decoder.finish() == ""
    broken = ids_of(vocabulary, "😀")[:-1]  # an incomplete character, made up for the test
    assert decoder.feed(broken) + decoder.finish() == Tokenizer.from_str(file).decode(broken, skip_special_tokens=False)


def test_every_row_is_encoded(file, odd_docs):
    library = Tokenizer.from_str(file)
    texts = [t or "" for t in ODD_TEXTS + ODD_TEXTS[:8]]
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    rows = round_trips(odd_docs, file).collect()
    assert [r.n_tokens for r in rows] == list(map(len, want))
    assert [r.ids_sha256 for r in rows] == [hashlib.sha256(np.array(x, dtype="<u4").tobytes()).hexdigest() for x in want]
    assert [r.decoded_sha256 for r in rows] == [
        hashlib.sha256(library.decode(x, skip_special_tokens=False).encode()).hexdigest() for x in want]
    assert round_trips(odd_docs.limit(0), file).count() == 0
