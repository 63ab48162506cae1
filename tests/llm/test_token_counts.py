import os
import random

import pytest
from lodestar.llm.token_counts import MergeTable, TokenCounter, count_tokens

from .conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded(model, texts):
    from sentencepiece import SentencePieceProcessor

    return [len(x) for x in SentencePieceProcessor(model_proto=model).encode([t or "" for t in texts])]


def test_counts_equal_the_library_on_random_strings(model):
    rng = random.Random(4)
    alphabets = ["theinorads ", "ab▁ \n\t", "0123456789.,- ", "한é²ß x'", "aa ", "=-#* "]
    texts = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(n)) for n in [1, 3, 20, 90, 400] * 40]
    texts += ["".join(rng.choice(a) for _ in range(1500)) for a in alphabets] + ["a" * 100_000]
    assert TokenCounter(MergeTable.from_model(model)).count(texts) == encoded(model, texts)


def test_every_row_is_counted(model, odd_docs):
    rows = count_tokens(odd_docs, model, limit=1000).collect()
    texts = ODD_TEXTS + ODD_TEXTS[:8]
    assert [r.n_tokens for r in rows] == encoded(model, texts)
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts]
    assert all(r.over_limit == (r.n_tokens > 1000) for r in rows)
    assert count_tokens(odd_docs.limit(0), model).count() == 0
