"""Phrases whose words occur together more often than their parts do alone.

Words are numbered by frequency, so pairs of them are cells of a large square
whose frequent corner is full and whose rest is nearly empty.  The square is
cut into tiles: full ones are counted by direct address, the others as a sorted
list of cells.  Pairs that are frequent get numbers in the same way and are
paired with the word that follows, and so on for longer phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import map_arrow, slices, staged

TABLE = 1 << 20  # words, and phrases of each length, that tasks know by number; others are counted by name
TILE = 1 << 10  # numbers along the side of a tile
FULL = 1 / 16  # pairs for each cell from which a tile counts as full
PARTS = 64  # parts of a language whose phrases are ranked apart
SLICE_BYTES = 4_000_000  # text that a task counts at a time

RARE, UNKNOWN = -1, -2  # in place of a number: can't be part of a frequent phrase; may be, but has no number

UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_plain = bytes.maketrans(UPPER + b"\t,;:!?\n\x0b\x0c\r", LOWER + b" " + b"." * 9)

COUNTS = "key long, lang string, phrase string, n long"


@dataclass
class Numbers:
    """The most frequent phrases of one length, numbered by frequency."""

    lang: np.ndarray  # by number
    phrase: pa.Array  # by number
    key: np.ndarray  # of longer phrases, sorted: number of all but the last word * TABLE + number of the last
    number: np.ndarray  # that belongs to each key
    complete: bool  # whether all frequent phrases of this length have numbers


def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """(language, different words, position of each word among them) of columns ``lang`` and ``text``, slice by slice.

    A full stop stands between pieces and texts; it is never a word itself.
    """
    for batch in slices(batches, 1, SLICE_BYTES):
        langs = batch.column(0).to_numpy(zero_copy_only=False)
        for lang in set(langs):
            texts = batch.column(1).filter(pa.array(langs == lang)).to_pylist()
            text = b".".join(t.encode().translate(_plain) for t in texts).replace(b".", b" . ")
            words = pc.ascii_split_whitespace(pa.array([text], pa.large_binary()).cast(pa.large_string())).values
            words = words.filter(pc.not_equal(words, "")).dictionary_encode()
            if isinstance(words, pa.ChunkedArray):
                words = words.combine_chunks()
            yield lang, words.dictionary, words.indices.to_numpy()


def tile_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs (left * TABLE + right) of two lists of numbers, and how often each occurs."""
    if not len(left):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    across = TABLE // TILE
    tile = (left // TILE * across + right // TILE).astype(np.int64)
    size = np.bincount(tile)
    keys, counts = [], []
    full = np.flatnonzero(size >= FULL * TILE * TILE)
    for t in full:
        inside = tile == t
        cells = np.bincount(left[inside] % TILE * TILE + right[inside] % TILE)
        found = np.flatnonzero(cells)
        keys.append((t // across * TILE + found // TILE) * TABLE + t % across * TILE + found % TILE)
        counts.append(cells[found])
    rest = ~np.isin(tile, full)
    found, n = np.unique(left[rest].astype(np.int64) * TABLE + right[rest], return_counts=True)
    return np.concatenate([*keys, found]), np.concatenate([*counts, n])


def _numbered(lang: str, words: pa.Array, codes: np.ndarray, levels: list[Numbers]) -> tuple[np.ndarray, np.ndarray]:
    """The number of the word at each place, and of the longest phrase that ``levels`` know there."""
    first = levels[0]
    own = np.flatnonzero(first.lang == lang)
    found = pc.index_in(words, value_set=first.phrase.take(pa.array(own)))
    at = found.fill_null(-1).to_numpy().astype(np.int64)
    numbers = np.where(at >= 0, own[at] if len(own) else -1, RARE if first.complete else UNKNOWN)
    numbers[pc.equal(words, ".").to_numpy(zero_copy_only=False)] = RARE
    single = unit = numbers[codes]
    for length, level in enumerate(levels[1:], 1):
        left, right = unit[:len(single) - length], single[length:]
        grown = np.where((left == RARE) | (right == RARE), RARE, UNKNOWN)
        known = np.flatnonzero((left >= 0) & (right >= 0))
        key = left[known] * TABLE + right[known]
        at = np.minimum(np.searchsorted(level.key, key), max(len(level.key) - 1, 0))
        hit = level.key[at] == key if len(level.key) else np.zeros(len(key), dtype=bool)
        grown[known] = np.where(hit, level.number[at] if len(level.key) else 0, RARE if level.complete else UNKNOWN)
        unit = grown
    return single, unit


def _by_name(words: pa.Array, codes: np.ndarray, starts: np.ndarray, length: int) -> tuple[list[str], np.ndarray]:
    """The different phrases of ``length`` words from ``starts``, and how often each occurs."""
    phrases, counts = np.unique(np.stack([codes[starts + i] for i in range(length)], axis=1), axis=0, return_counts=True)
    parts = [words.take(pa.array(column)) for column in phrases.T]
    return pc.binary_join_element_wise(*parts, pa.scalar(" ", parts[0].type)).to_pylist(), counts


def _count(texts: DataFrame, levels: list[Numbers]) -> DataFrame:
    """Counts of the phrases one word longer than ``levels`` know that may be frequent, from each slice of the texts."""
    shared, length = texts.sparkSession.sparkContext.broadcast(levels), len(levels) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in words_of(batches):
            if len(codes) < length:
                continue
            single, unit = _numbered(lang, words, codes, shared.value)
            left, right, after = unit[:len(codes) - length + 1], single[length - 1:], unit[1:]
            open_ = (left != RARE) & (right != RARE)
            open_[:len(after)] &= after[:len(open_)] != RARE  # its last words must be frequent too
            keyed = open_ & (left >= 0) & (right >= 0)
            keys, n = tile_counts(left[keyed], right[keyed])
            none = pa.nulls(len(keys), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(keys), none, none, pa.array(n)], names=["key", "lang", "phrase", "n"])
            starts = np.flatnonzero(open_ & ~keyed)
            if len(starts):
                phrases, n = _by_name(words, codes, starts, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(phrases), pa.int64()), pa.array([lang] * len(phrases)), pa.array(phrases, pa.string()), pa.array(n)],
                    names=["key", "lang", "phrase", "n"])

    return map_arrow(texts, run, COUNTS)


def _word_counts(texts: DataFrame) -> DataFrame:
    """Counts of the words of each slice; those with a null phrase count all words of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in words_of(batches):
            n = np.bincount(codes, minlength=len(words))
            n[pc.equal(words, ".").to_numpy(zero_copy_only=False)] = 0
            phrases = pa.concat_arrays([words.cast(pa.string()), pa.nulls(1, pa.string())])
            size = len(phrases)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(size, pa.int64()), pa.array([lang] * size), phrases, pa.array(np.append(n, n.sum()))],
                names=["key", "lang", "phrase", "n"])

    return map_arrow(texts, run, COUNTS)


def _named(counts: DataFrame, levels: list[Numbers]) -> DataFrame:
    """``counts`` with the language and phrase of every key."""
    shared = counts.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest, words = shared.value[-1], shared.value[0]
        for batch in batches:
            key, lang, phrase, n = batch.columns
            has = key.is_valid().to_numpy(zero_copy_only=False)
            keys = key.fill_null(0).to_numpy()
            left, right = (pa.array(np.where(has, x, 0)) for x in (keys // TABLE, keys % TABLE))
            if has.any():
                names = pc.binary_join_element_wise(longest.phrase.take(left), words.phrase.take(right), " ")
                langs = pa.array(longest.lang[left.to_numpy()], pa.string())
                phrase, lang = (pc.if_else(pa.array(has), a, b) for a, b in ((names, phrase), (langs, lang)))
            yield pa.RecordBatch.from_arrays([key, lang, phrase, n], names=["key", "lang", "phrase", "n"])

    return map_arrow(counts, run, COUNTS)


def _numbers(frequent: DataFrame, table: int) -> Numbers:
    """Numbers for the ``table`` most frequent phrases that can have one."""
    rows = frequent.orderBy(F.desc("n"), "lang", "phrase").limit(table).toArrow().combine_chunks()
    key = rows["key"].combine_chunks() if isinstance(rows["key"], pa.ChunkedArray) else rows["key"]
    phrase = rows["phrase"].combine_chunks() if isinstance(rows["phrase"], pa.ChunkedArray) else rows["phrase"]
    has = np.flatnonzero(key.is_valid().to_numpy(zero_copy_only=False))
    keys = key.take(pa.array(has)).to_numpy()
    order = np.argsort(keys)
    return Numbers(rows["lang"].to_numpy(), phrase, keys[order], has[order], frequent.count() == len(rows))


def frequent_phrases(texts: DataFrame, longest: int, least: int, table: int = TABLE) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, phrase, words, n) of up to ``longest`` words that occur ``least`` times, and all words (lang, n).

    ``texts`` has columns ``lang`` and ``text`` without nulls.  A phrase can't be more frequent than its
    parts, so each length counts only what is made of frequent shorter ones.
    """

    def added(counts: DataFrame) -> DataFrame:
        return counts.groupBy("key", "lang", "phrase").agg(F.sum("n").alias("n")).filter(f"n >= {least} or phrase is null and key is null")

    counts = staged(added(_word_counts(texts)))
    totals, found = counts.filter("phrase is null").select("lang", "n"), counts.filter("phrase is not null")
    levels, phrases = [], found.withColumn("words", F.lit(1))
    for words in range(2, longest + 1):
        levels.append(_numbers(found, table))
        found = staged(_named(added(_count(texts, levels)), levels))
        phrases = phrases.unionByName(found.withColumn("words", F.lit(words)))
    return phrases.drop("key"), totals


def cut_score() -> Column:
    """a * a / (l * r) in whole millionths, exact beyond 64 bits."""
    a, left, right = (f"cast({c} as decimal(19,0))" for c in "alr")
    return F.expr(f"cast(1000000 * ({a} * {a}) div ({left} * {right}) as long)")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10,
                 top: int = 2000, table: int = TABLE) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words occur together than apart.

    One row per phrase: ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its
    occurrences), ``l`` and ``r`` (those of the two parts that explain it best),
    ``n`` (all words of the language) and ``score``, a * a / (l * r) in
    millionths.  A phrase inside a longer one that makes up at least half of its
    occurrences is left out.  Null texts count as empty, a null language as
    ``und``; repeated rows count each; an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    phrases, totals = frequent_phrases(texts, longest, least, table)
    candidates = phrases.filter("words > 1").withColumnRenamed("n", "a")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumns({
        "first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)")})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(cut_score().alias("score"), "k", "l", "r")).alias("cut"))

    parts = candidates.filter("words > 2").select("lang", "a", F.split("phrase", " ").alias("w"), F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1), i -> struct(i, s))))")).alias("at"))
    inside = parts.select("lang", "a", F.array_join(F.slice("w", F.col("at.i"), F.col("at.s")), " ").alias("phrase"))
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(longer, ["lang", "phrase"], "left").filter("longer is null or 100 * longer < 50 * a")

    # The best of each of many parts of a language come first, so that no task ranks a whole language.
    ranked = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for by in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
        ranked = ranked.withColumn("rank", rank).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals) if totals.count() <= 10_000 else totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
