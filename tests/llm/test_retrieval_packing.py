import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from lodestar.llm.retrieval_packing import Shard, WordEncoder, pack_documents

from .conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def ids_of(tokenizer, text):
    from tokenizers import Tokenizer

    return np.array(Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")


def test_pieces_hold_every_id_once_and_fill_the_windows(odd_docs, tokenizer):
    pieces = pack_documents(odd_docs, tokenizer, window=256).collect()
    expected, found, windows = Counter(), Counter(), defaultdict(list)
    texts = dict(zip([*range(4), None, *range(5, len(ODD_TEXTS))], ODD_TEXTS))
    texts[4] = ODD_TEXTS[4]
    ids = {i: ids_of(tokenizer, t) for i, t in texts.items()}
    for r in odd_docs.select("doc_id").collect():
        expected[r.doc_id] += len(ids[r.doc_id])
    for p in pieces:
        part = ids[p.doc_id][p.start:p.start + p.length]
        assert zlib.crc32(part.tobytes()) == p.ids_crc32 and p.doc_tokens == len(ids[p.doc_id])
        found[p.doc_id] += p.length
        windows[p.sequence_id].append((p.offset, p.length))
    assert found == expected
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 256 or at & (at - 1) == 0 and at < 256
    assert pack_documents(odd_docs.limit(0), tokenizer).count() == 0


def test_remembered_words_give_the_ids_of_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr("lodestar.llm.retrieval_packing.REMEMBERED", 12)
    texts = ["Plain words, plain words. it's don't. 's. 12, a1.", "\u0130, \u0391\u03a3. e\u0301. \u0301. \ufb2a, x.\u0301", None,
             "a<|startoftext|>, <|endoftext|>. x.. .", "words,\nmore\twords! \u4e00. \u00aa, \u2177.", *ODD_TEXTS]
    encoder = WordEncoder(tokenizer, 2, "<u2")
    for batch in (texts[:2], texts[2:], texts):
        for text, found in zip(batch, encoder.encode(batch)):
            assert np.frombuffer(found, dtype="<u2").tolist() == ids_of(tokenizer, text).tolist()


def test_a_word_is_looked_up_once_however_often_it_stands_in_the_texts(tokenizer):
    looked_up = []

    class Known(dict):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    encoder = WordEncoder(tokenizer, 2, "<u2")
    encoder.known = Known(encoder.known)
    texts = ["plain words " * 500, "words"]
    assert [np.frombuffer(i, dtype="<u2").tolist() for i in encoder.encode(texts)] == [ids_of(tokenizer, t).tolist() for t in texts]
    assert len(looked_up) < 10


def test_neighbours_come_by_bm25():
    rng = np.random.default_rng(1)
    topics = [rng.integers(t * 50, t * 50 + 50, 80).astype("<u4") for t in (0, 1, 2) for _ in range(5)]
    shard = Shard(topics, np.ones(200), 80.0)
    shard.unused[[5, 7]] = False
    assert set(shard.neighbours(5)[:3].tolist()) == {6, 8, 9}
    assert len(shard.neighbours(5)) == 13


def test_like_documents_meet_however_many_share_a_token(make_docs, tokenizer, monkeypatch):
    monkeypatch.setattr("lodestar.llm.retrieval_packing.SHARD_DOCUMENTS", 8)
    words = "apple river stone cloud horse music paper glass metal bread chair light water tiger"
    pairs = [f"{a} {b} " * 5 for i, a in enumerate(words.split()) for b in words.split()[i + 1:]]
    texts = ["zebra " * 60 + pairs[i % len(pairs)] for i in range(4 * len(pairs))]  # four copies each
    pieces = pack_documents(make_docs(texts), tokenizer, window=256).orderBy("sequence_id", "offset").collect()
    order = list(dict.fromkeys(p.doc_id for p in pieces))
    beside = sum(texts[a] == texts[b] for a, b in zip(order, order[1:]))
    assert beside > len(texts) / 2  # of three quarters at most
