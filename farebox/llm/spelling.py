"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character turns one into the
other. To find near words without comparing all pairs, every word's edits are generated
and tried on Bloom filters of the vocabulary, one filter per word length. Nearly all
edits are no words and stop there; only those that pass are shuffled to the vocabulary,
where an exact join removes the filter's mistakes. Insertions needn't be tried: they are
the deletions of the longer word.

A word that a near word outnumbers ``RATIO`` times is a variant of it. Following
variants to their ends gives each group its root.

The filters of all lengths together take at most ``FILTER_BYTES``, however large the
vocabulary; beyond that they only let more edits pass to the exact join.

Defined results: a null text has no words; a word without near words has itself as its
root; an empty table gives no words. Only ``text`` is read.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.workers import ship_package
from farebox.llm.bloom import blocks_for, may_hold, places
from farebox.llm.common import STEP, STEP_BACK, materialise, mixed, powers, shuffle_partitions

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
RATIO = 5  # how much more frequent a word is than its variants
FILTER_BYTES = 1 << 26
WORK = 1 << 21  # edits tried at once


def lower_case(text: Column) -> Column:
    """ASCII letters in lower case; all others as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n of all words of ``text`` that are long and frequent enough."""
    words = docs.select(F.explode(F.regexp_extract_all(lower_case(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of the words of each length (words x places), and which words these are."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for k in range(0, len(rows), max(1, WORK // int(length))):
            part = rows[k : k + max(1, WORK // int(length))]
            yield np.frombuffer("".join(words[r] for r in part).encode("utf-32-le"), np.uint32).reshape(len(part), -1).astype(np.uint64), part


def _terms(points: np.ndarray) -> np.ndarray:
    """What each character adds to its word's hash, as if it came first."""
    return mixed(points + np.uint64(1))


def word_hash(points: np.ndarray) -> np.ndarray:
    return mixed((_terms(points) * powers(STEP, points.shape[1])).sum(1, dtype=np.uint64))


def edits(points: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray | None, np.ndarray]]:
    """Hashes of the words' deletions and replacements: place, the new characters (None: deletion), words x edits.

    A word's hash is a polynomial in its characters, so an edit changes one term and, after a deletion,
    moves the later ones by a place.
    """
    width = points.shape[1]
    factor = powers(STEP, width)
    added = _terms(points) * factor
    total = added.sum(1, dtype=np.uint64)
    before = np.zeros(len(points), np.uint64)
    new = _terms(alphabet)
    for k in range(width):
        rest = total - before - added[:, k]
        yield k, None, mixed(before + rest * np.uint64(STEP_BACK))[:, None]
        yield k, alphabet, mixed((before + rest)[:, None] + new * factor[k])
        before = before + added[:, k]


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Every pair of near words, both ways round: word, near and n_near (the near word's count)."""
    ship_package()
    spark = vocabulary.sparkSession
    sizes = {r.length: r["count"] for r in vocabulary.groupBy(F.char_length("word").alias("length")).count().collect()}
    alphabet = vocabulary.select(F.explode(F.split("word", "")).alias("c")).where("c <> ''").distinct().toArrow()["c"].to_pylist()
    alphabet = np.sort(np.array([ord(c) for c in alphabet], np.uint64))
    share = filter_bytes / max(1, sum(sizes.values()))
    blocks = {length: blocks_for(n, int(share * n)) for length, n in sizes.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for points, _ in _by_length(b.column("word").to_pylist()):
                block, bits = places(word_hash(points), blocks[points.shape[1]])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(bits), points.shape[1])), pa.array(block.astype(np.int64)), pa.array(bits.view(np.int64))],
                                                 ["length", "block", "bits"])

    # At most FILTER_BYTES of filled blocks reach the driver.
    filled = vocabulary.select("word").mapInArrow(place, "length long, block long, bits long").groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (filled[c].to_numpy() for c in ("length", "block", "bits"))
    filters = {k: np.zeros(n, np.uint64) for k, n in blocks.items()}
    for k, table in filters.items():
        table[block[length == k]] = bits[length == k].view(np.uint64)
    shared = spark.sparkContext.broadcast(filters)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = b.column("word").to_pylist()
            for points, rows in _by_length(words):
                most = max(1, WORK // len(alphabet))
                for s in range(0, len(rows), most):
                    found = list(passing(points[s : s + most], rows[s : s + most]))
                    yield pa.RecordBatch.from_arrays([pa.array([words[r] for r, _ in found], pa.string()), pa.array([e for _, e in found], pa.string())],
                                                     ["word", "near"])

    def passing(points: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, str]]:
        """Edits that may be words; of the two ways to see a replacement only the one to the higher character."""
        filters, width = shared.value, points.shape[1]
        for k, new, hashed in edits(points, alphabet):
            table = filters.get(width - (new is None))
            if table is None:
                continue
            passes = may_hold(table, hashed.ravel()).reshape(hashed.shape)
            if new is None:  # deleting any of several equal neighbours is the same
                passes &= (points[:, k] != points[:, k - 1])[:, None] if k else True
            else:
                passes &= new > points[:, k][:, None]
            for i, j in zip(*passes.nonzero(), strict=True):
                word = points[i].astype(np.uint32).tobytes().decode("utf-32-le")
                yield int(rows[i]), word[:k] + (chr(int(new[j])) if new is not None else "") + word[k + 1 :]

    tried = vocabulary.select("word").repartition(shuffle_partitions(spark)).mapInArrow(probe, "word string, near string")
    other = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("n_other"))
    pairs = tried.join(other, "near").join(vocabulary, "word").select("word", "n", "near", "n_other")
    return pairs.select(F.inline(F.array(F.struct("word", "near", F.col("n_other").alias("n_near")),
                                         F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("n_near")))))


def with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``: where following ``form`` from word to word ends.

    Every step leads to a word several times as frequent, so ways are short and never go in circles.
    Each round doubles how far they are followed.
    """
    links = materialise(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(ahead, "root", "left_semi").isEmpty():
            return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
        links = materialise(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """word, form (what it is a variant of, or null), root, n, n_near (near words) and form_n of every word.

    A word's form is its most frequent near word, the first in code point order among equals, if
    that is at least ``ratio`` times as frequent.
    """
    vocabulary = materialise(count_words(docs, least_length, least_count))
    best = F.min(F.struct((-F.col("n_near")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    outnumbered = -F.col("best.less") >= ratio * F.col("n")
    words = materialise(vocabulary.join(near, "word", "left").select(
        "word", F.when(outnumbered, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(outnumbered, -F.col("best.less")).alias("form_n")))
    return with_roots(words).select("word", "form", "root", "n", "n_near", "form_n")
