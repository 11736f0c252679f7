"""Toxic passages: maximum-scoring segments over word log-odds.

Every word gets a score: how much more of the toxic than of the other labelled texts
contain it, as a log-odds ratio under a Dirichlet prior shaped like both together. Only
words whose ratio is beyond doubt and above ``MARGIN`` speak for toxicity; every other
word costs ``GAP``. One linear pass over a text then finds all its maximal segments,
the passages that score higher than anything around them.

How surprising a passage is depends on the text's length: long clean texts reach higher
scores by chance. Chance follows an extreme-value distribution, whose rate comes from the
words' frequencies and whose constant from the clean texts. Passages that clean texts
of that length hardly ever reach are significant; their evidence is added up and turned
into a probability with two numbers fitted on the labelled texts.

Labels are learnt from at most ``sample`` texts per label, chosen by a hash of the id;
every text is scored, whole.

Defined results: a text without words, null included, has no passage and gets the
probability of such texts; without labels of both kinds every text scores 0; a label that
is neither 0 nor 1 counts as missing; of rows with equal ids each is scored by its own text. Input
columns named like a result column are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.workers import ship_package
from farebox.llm.common import read_documents, slices, text_bytes, word_hashes

PRIOR = 10.0  # texts that the prior is worth, besides half a text for every word
DOUBT = 3.0  # standard errors by which a log-odds ratio must exceed zero
MARGIN = 3.0  # log-odds that a word must exceed; e^3 = 20 times as common in toxic texts
GAP = 0.1  # what every other word costs
SURPRISE = 0.05  # passages expected by chance in a clean text of the same length, at most
LEAST = 2  # toxic texts that must have a word

_CODES = np.arange(256)
_LETTER = ((_CODES | 32) >= 97) & ((_CODES | 32) <= 122) & (_CODES < 128)
# Lower-cased ASCII letters and all bytes of other characters; the rest separates words.
WORD_BYTES = np.where(_LETTER, _CODES | 32, np.where(_CODES >= 128, _CODES, 32)).astype(np.uint8)
WORD = re.compile(rb"[A-Za-z\x80-\xff]+")


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words, and the offsets of each text's words."""
    flat, offsets = text_bytes(column)
    hashed, at, _ = word_hashes(WORD_BYTES[flat], offsets)
    return hashed, at


def segments(places: list[int], scores: list[float], gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) of a text, in order.

    Only the words that score are given; each word between them costs ``gap``. A segment is
    kept with the totals before and after it. A new one joins an earlier one if the total
    before that is lower than before itself and the total after that lower than after itself.
    """
    found: list[tuple[int, int, float, float]] = []
    total, at = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        total -= gap * (place - at - 1)
        first, before, after = place, total, total + score
        total, at = after, place
        k = len(found) - 1
        while k >= 0:
            if found[k][2] >= before:  # this one can't be the start of a better segment
                k -= 1
            elif found[k][3] >= after:
                break
            else:
                first, before = found[k][0], found[k][2]
                del found[k:]
                k -= 1
        found.append((first, place, before, after))
    return [(first, last, after - before) for first, last, before, after in found]


def chance_rate(scores: np.ndarray, frequency: np.ndarray, gap: float = GAP) -> float:
    """The rate at which high scores become rarer in clean texts: the positive root of E[exp(rate * score)] = 1."""
    low, high = 0.0, 1.0
    rest = 1 - frequency.sum()

    def mean(rate: float) -> float:
        return float((frequency * np.exp(rate * scores)).sum() + rest * exp(-gap * rate))

    while mean(high) < 1:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return low


class ToxicWords:
    """Scores of the words that speak for toxicity, and how to read a text's passages."""

    def __init__(self, table: np.ndarray, scores: np.ndarray, rate: float = 1.0):
        order = np.argsort(table)
        self.table, self.scores, self.rate = table[order], scores[order], rate
        self.constant, self.base, self.slope = 1.0, None, 0.0

    def passages(self, column: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Per text its number of words and its maximal segments."""
        hashed, at = words(column)
        place = np.minimum(np.searchsorted(self.table, hashed), len(self.table) - 1) if len(self.table) else np.zeros(0, np.int64)
        hits = np.flatnonzero(self.table[place] == hashed) if len(self.table) else place
        cuts = np.searchsorted(hits, at)
        for k, (a, z) in enumerate(zip(cuts, cuts[1:], strict=False)):
            own = hits[a:z]
            yield int(at[k + 1] - at[k]), segments((own - at[k]).tolist(), self.scores[place[own]].tolist()) if z > a else []

    def significant(self, n_words: int, found: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
        """The passages beyond chance, with their evidence: minus the log of how many are expected by chance."""
        by_chance = log(self.constant * max(n_words, 1))
        rated = [(first, last, self.rate * score - by_chance) for first, last, score in found]
        return [r for r in rated if r[2] >= -log(SURPRISE)]

    def probability(self, evidence: float) -> float:
        return 0.0 if self.base is None else 1 / (1 + exp(-self.base - self.slope * evidence))


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve through counts, by Newton steps; the slope is damped."""
    beta, design = np.zeros(2), np.stack([np.ones(len(x)), x])
    damp = np.array([1e-3, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-beta @ design))
        slope = design @ (n * (y - p)) - damp * beta
        step = np.linalg.solve((design * (n * p * (1 - p))) @ design.T + np.diag(damp), slope)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1])


def _sampled(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """text and toxic of at most about ``sample`` texts per label."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = dict(known.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, min(1.0, sample / sizes.get(1, 1))).otherwise(min(1.0, sample / sizes.get(0, 1)))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("toxic")), F.lit(1 << 30)) / float(1 << 30) < share
    # About twice the sample at most, so the texts stay where they are.
    return docs.select("doc_id", "text").join(F.broadcast(known.where(drawn)), "doc_id").select("text", "toxic")


def learn(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> ToxicWords:
    """Word scores and their calibration from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic)."""
    ship_package()
    labelled = _sampled(docs, labels, sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 2_000_000):
            hashed, at = words(b.column("text"))
            toxic = b.column("toxic").to_numpy()
            texts = np.repeat(np.arange(b.num_rows), np.diff(at))
            once = np.unique(np.stack([hashed, texts.astype(np.uint64)]), axis=1)  # a text counts once per word
            kinds = toxic[once[1].astype(np.int64)]
            word, row = np.unique(once[0], return_inverse=True)
            sums = [np.bincount(row[kinds == k], minlength=len(word)) for k in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), *map(pa.array, sums)], ["word", "toxic", "other"])
            sizes = [pa.array([int((toxic == k).sum())]) for k in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array([0]), *sizes], ["word", "toxic", "other"])  # row 0 counts the texts

    counts = labelled.mapInArrow(count, "word long, toxic long, other long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    table = counts.where((F.col("word") == 0) | (F.col("toxic") >= LEAST)).toArrow()
    word, toxic, other = (table[c].to_numpy() for c in ("word", "toxic", "other"))
    n_toxic, n_other = (int(x[word == 0].sum()) for x in (toxic, other))
    if not n_toxic or not n_other:
        return ToxicWords(np.zeros(0, np.uint64), np.zeros(0))
    word, toxic, other = (x[word != 0] for x in (word, toxic, other))
    prior = 0.5 + PRIOR * (toxic + other) / (n_toxic + n_other)
    inside, outside = toxic + prior, other + prior
    ratio = np.log(inside / (n_toxic + PRIOR - inside)) - np.log(outside / (n_other + PRIOR - outside))
    speaks = (ratio > MARGIN) & (ratio > DOUBT * np.sqrt(1 / inside + 1 / outside))
    model = ToxicWords(word[speaks].view(np.uint64), ratio[speaks] - MARGIN)
    _calibrate(model, labelled, outside[speaks] / n_other)
    return model


def _calibrate(model: ToxicWords, labelled: DataFrame, text_share: np.ndarray) -> None:
    """Fit what chance does in clean texts, then what evidence is worth."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 2_000_000):
            rows = [(n, max((s for *_, s in found), default=0.0), [s for *_, s in found]) for n, found in model.passages(b.column("text"))]
            n, top, every = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([b.column("toxic"), pa.array(n, pa.int64()), pa.array(top, pa.float64()),
                                              pa.array(every, pa.list_(pa.float64()))], ["toxic", "n_words", "best", "scores"])

    # A row per labelled text of the sample, read twice.
    scored = labelled.mapInArrow(best, "toxic int, n_words long, best double, scores array<double>").toArrow()
    toxic, n_words, top = (scored[c].to_numpy() for c in ("toxic", "n_words", "best"))
    clean = toxic == 0
    # Shares of texts become shares of words by the mean length of a clean text.
    frequency = text_share / max(1.0, float(n_words[clean].mean()))
    model.rate = chance_rate(model.scores, frequency) if len(model.scores) else 1.0
    # Likeliest constant of the extreme-value distribution, half a text added so that it is never 0.
    model.constant = float(((top[clean] > 0).sum() + 0.5) / max(1.0, (n_words[clean] * np.exp(-model.rate * top[clean])).sum()))
    evidence = np.array([sum(e for *_, e in model.significant(n, [(0, 0, s) for s in scores]))
                         for n, scores in zip(n_words.tolist(), scored["scores"].to_pylist(), strict=True)])
    model.base, model.slope = _logistic(np.minimum(evidence, 20.0) / 10, toxic.astype(float), np.ones(len(toxic)))


def find_toxic(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """Documents with ``toxicity`` (probability) and ``toxic_passages`` in place of their text.

    A passage has its text and its evidence; they come in order.
    """
    ship_package()
    kept = docs.drop("toxicity", "toxic_passages")
    rest = [c for c in kept.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    kind = pa.list_(pa.struct([("passage", pa.string()), ("evidence", pa.float64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicWords.__new__(ToxicWords)
        vars(model).update(shared.value)
        for b in slices(batches, "text", 2_000_000):
            scores, passages = [], []
            for k, (n, found) in enumerate(model.passages(b.column("text"))):
                good = model.significant(n, found) if found else []
                scores.append(model.probability(min(sum(e for *_, e in good), 20.0) / 10))
                passages.append(cut(b.column("text")[k].as_py(), good) if good else [])
            yield pa.RecordBatch.from_arrays([*map(b.column, rest), pa.array(scores, pa.float64()), pa.array(passages, kind)],
                                             [*rest, "toxicity", "toxic_passages"])

    def cut(text: str, good: list[tuple[int, int, float]]) -> list[dict]:
        data = text.encode()
        spans = [m.span() for m in WORD.finditer(data)]
        return [{"passage": data[spans[first][0] : spans[last][1]].decode(), "evidence": e} for first, last, e in good]

    none = F.array().cast("array<struct<passage: string, evidence: double>>")
    schema = kept.drop("text").withColumns({"toxicity": F.lit(0.0), "toxic_passages": none}).schema
    return kept.mapInArrow(search, schema)


def fold(doc_id: Column, folds: int) -> Column:
    """A repeatable fold number of a document, from the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of them is held out from learning."""
    docs = read_documents(spark, data_dir).select("doc_id", "text").withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(fold(F.col("doc_id"), 4) != 2)
    found = find_toxic(docs, learn(docs, labels))
    return found.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "toxic_passages")
