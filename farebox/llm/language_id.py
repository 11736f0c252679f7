"""Language identification with multinomial naive Bayes over hashed character n-grams.

Each text is lower-cased, everything but letters becomes a space, and its runs of
one to four characters are hashed into a fixed number of buckets. Training adds
up bucket counts per language; the resulting table of log probabilities (languages
x buckets) is broadcast, and a batch of texts is scored by looking up each n-gram
and summing per text.

The table is fitted on at most ``sample`` labelled texts per language, chosen by a
hash of the id; prediction covers every text, whole.

Defined results: a text that is null or has no letter is ``und`` with score 0, as
is every text when there is nothing to learn from. Ties go to the language that
comes first in order. Input columns named like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.workers import ship_package
from farebox.llm.common import read_documents, slices

BUCKETS = 1 << 16
LENGTHS = (1, 2, 3, 4)


def letter_table() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def hashed_ngrams(texts: list[str | None], letters: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the n-grams that start at each character, one array per length, where each text starts, and whether it has a letter.

    Every text follows and precedes as many spaces as an n-gram can reach over, so none sees its neighbours.
    """
    margin = " " * (max(LENGTHS) - 1)
    padded = [f"{margin}{t.lower() if t else ''} " for t in texts]
    starts = np.cumsum([0, *map(len, padded)])
    points = letters[np.frombuffer("".join([*padded, margin]).encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.uint64)
    lettered = np.add.reduceat(points != 32, starts[:-1]) > 0
    found, mixed = [], np.zeros(len(points), np.uint64)
    for n in LENGTHS:
        mixed = mixed[: len(points) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1 :] + np.uint64(n)
        found.append(((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48))[: starts[-1]].astype(np.int64))
    return found, starts, lettered


def learn(labelled: DataFrame, sample: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities (languages x buckets + prior) from ``text`` and ``lang``."""
    ship_package()
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = dict(labelled.groupBy("lang").count().collect())
    langs = sorted(sizes)
    if not langs:
        return [], np.zeros((0, BUCKETS + 1), np.float32)
    share = F.create_map(*[F.lit(x) for lang in langs for x in (lang, min(1.0, sample / sizes[lang]))])[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, totals = letter_table(), np.zeros((len(langs), BUCKETS), np.int64)
        for b in slices(batches, "text", 1_000_000):
            found, starts, _ = hashed_ngrams(b.column("text").to_pylist(), letters)
            lang = np.repeat([langs.index(x) for x in b.column("lang").to_pylist()], np.diff(starts))
            for buckets in found:
                totals += np.bincount(lang * BUCKETS + buckets, minlength=totals.size).reshape(totals.shape)
        row, bucket = totals.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(bucket), pa.array(totals[row, bucket])], ["row", "bucket", "n"])

    counted = labelled.where(draw < share).select("text", "lang").mapInArrow(count, "row long, bucket long, n long")
    table = counted.groupBy("row", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(langs), BUCKETS), 0.5)
    counts[table["row"].to_numpy(), table["bucket"].to_numpy()] += table["n"].to_numpy()
    prior = np.log([sizes[x] / sum(sizes.values()) for x in langs])
    return langs, np.column_stack([np.log(counts / counts.sum(1, keepdims=True)), prior]).astype(np.float32)


def identify(docs: DataFrame, langs: list[str], logs: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its posterior probability) to documents, reading only ``text``."""
    ship_package()
    model = docs.sparkSession.sparkContext.broadcast((langs, logs))
    kept = docs.drop("lang_pred", "score")
    rest = [c for c in kept.columns if c != "text"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, logs = model.value
        letters = letter_table()
        for b in slices(batches, "text", 1_000_000):
            found, starts, lettered = hashed_ngrams(b.column("text").to_pylist(), letters)
            total = np.stack([row[-1] + sum(np.add.reduceat(row[g], starts[:-1], dtype=np.float64) for g in found)
                              for row in logs]) if langs else np.zeros((1, b.num_rows))
            best = total.argmax(0)
            known = lettered & bool(langs)
            score = np.where(known, 1 / np.exp(total - total.max(0)).sum(0), 0.0)
            named = [langs[k] if ok else "und" for k, ok in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays([*map(b.column, rest), pa.array(named, pa.string()), pa.array(score)],
                                             [*rest, "lang_pred", "score"])

    schema = kept.drop("text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return kept.mapInArrow(predict, schema)


def fold(doc_id: Column, folds: int) -> Column:
    """A repeatable fold number of a document, from the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_documents(spark, data_dir).withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    langs, logs = learn(docs.where(~F.col("held_out")).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", "text", "held_out"), langs, logs)
