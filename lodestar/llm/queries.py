"""The operators applied to the tables ``documents``, ``labels``, ``pages`` and ``embeddings`` of a folder.

Each function takes the session and the folder and returns one result row per
document, page, piece or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..streaming.jobs import read_stream
from .byte_bpe import round_trips
from .collocations import collocations
from .common import read
from .exact_dedup import exact_duplicates
from .filter_audit import audit_filters
from .lm_scoring import score_texts
from .retrieval_packing import pack_documents
from .secret_scan import find_secrets
from .simhash_dedup import near_duplicates
from .source_mixing import mix_sources
from .token_counts import count_tokens
from .toxicity import Tagger, fit, score_toxicity
from .url_rules import judge_urls
from .vector_search import nearest_vectors

SHINGLE_WORDS, MAX_BITS = 3, 3  # SimHash: words in a shingle, bits in which near fingerprints may differ
HELD_OUT = 2  # fold of documents whose toxicity labels aren't learned


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer's file, from ``folder`` or the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def remainder(id_column: str, of: int) -> F.Column:
    """crc32 of the id as text, modulo ``of``: splits documents into folds."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % of, F.lit(0))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return count_tokens(read(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens, like documents together."""
    return pack_documents(read(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode())


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of weighted sources takes of every document."""
    mix = mix_sources(read(spark, base_dir, "documents").select("doc_id", "text", "source"))
    return mix.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.copies")


def toxicity_tagger(spark: SparkSession, docs: DataFrame, base_dir: str) -> Tagger:
    """A tagger that learned from three quarters of the labelled documents; the rest is left to measure it."""
    return fit(docs, read(spark, base_dir, "labels").filter(remainder("doc_id", 4) != HELD_OUT))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, and whether the tagger was kept from its label."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_tagger(spark, docs, base_dir))
    return scored.select("doc_id", (remainder("doc_id", 4) == HELD_OUT).alias("held_out"), "toxicity.score", "toxicity.predicted", "toxicity.spans")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a language model trained on nine tenths of them."""
    docs = read(spark, base_dir, "documents")
    return score_texts(docs, remainder("doc_id", 10) == 0, tokenizer_file("piece_bpe_32k.model"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be used, by its address."""
    return judge_urls(read(spark, base_dir, "pages"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the one of its exact copies that stays."""
    return exact_duplicates(read(spark, base_dir, "documents")).drop("row")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document its SimHash fingerprint and the component of near ones."""
    return near_duplicates(read(spark, base_dir, "documents"), SHINGLE_WORDS, MAX_BITS).drop("row")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(read(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read(spark, base_dir, "documents"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    return round_trips(read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode())


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 most telling phrases of two and three words in each language."""
    return collocations(read(spark, base_dir, "documents"))


def filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five filters remove from each source in every order, read as a stream of files."""
    return audit_filters(spark, read_stream(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
