"""Tables that the tests of the training-data operators share."""

import os

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("source", T.StringType()),
    # Names that the operators use inside must not clash with a table's own columns.
    T.StructField("row", T.StringType()), T.StructField("size", T.IntegerType()), T.StructField("name", T.StringType()),
])

# Invented texts, among them odd ones: null, empty, blank, very long, repeated rows and ids.
ODD_TEXTS = [
    None, "", "   ", "\n\t", "A", "a", "one two", "One  Two", "É é", "x" * 9000, "X" * 9000, "x" * 8999 + "y", "word " * 5000,
    "the quick brown fox jumps over the lazy dog " * 30, "the quick brown fox jumps over the lazy dog " * 30 + "again",
    "<|endoftext|> <s> </s>", "null\x00byte", "한국어 テスト ñ",
]


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, ids=None, sources=None):
        ids = range(len(texts)) if ids is None else ids
        sources = ["s"] * len(texts) if sources is None else sources
        return spark.createDataFrame([(i, t, s, "r", 1, None) for i, t, s in zip(ids, texts, sources)], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    texts = ODD_TEXTS + ODD_TEXTS[:8]
    ids = [*range(len(ODD_TEXTS)), *range(8)]  # repeats the first rows whole
    ids[4] = None
    return make_docs(texts, ids, [None, "b", "a", "b", ""] * 5 + ["c"])


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
