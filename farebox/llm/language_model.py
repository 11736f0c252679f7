"""Scoring texts with a hashed maximum-entropy language model.

A text is a sequence of lower-cased words and an end mark. The probability of a
token is factored through word classes:

    P(word | history) = P(class | history) * P(word | class)

The most frequent words have a class each, all others share classes by their last
two bytes. ``P(word | class)`` comes from word counts over the whole training part.
``P(class | history)`` is a softmax over hashed features of the preceding tokens:
the previous word, runs of one to three previous classes, and runs that skip the
nearest one. Its weights are trained on every training text: the texts are dealt
into shards, each shard takes gradient steps from the same start, and the weight
changes are averaged by feature row, counting each shard by how often it met the row.
What only a few texts contain is so learnt in full from the shards that hold them.
Weight rows and shards grow with the number of tokens. Texts are scored in batches,
by adding up the weight rows of the features that are present.

Word counts never pass through the driver. Words that make up at least 1 in
``FREQUENT`` of all tokens, so at most ``FREQUENT`` words, are broadcast. The other
tokens travel to their counts, packed per batch.

Defined results: a null text is just an end mark; a row without id takes no part;
rows with equal ids are scored together as one document; without training texts
every token is unknown.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.workers import ship_package
from farebox.llm.common import (
    dealt,
    materialise,
    mixed,
    pack,
    read_documents,
    shuffle_partitions,
    slices,
    text_bytes,
    unpack,
    word_hashes,
)

FREQUENT = 200_000
OWN_CLASS = 32  # most frequent tokens with a class of their own
ENDINGS = 32  # classes for all other words
CLASSES = OWN_CLASS + ENDINGS
LEAST_ROWS = 1 << 14  # weight rows that features are hashed to, at least
ROWS_PER_ROOT = 8  # weight rows per square root of the training tokens; vocabularies grow about like that
TOKENS_PER_ROW = 64  # tokens of a shard per weight row, so that changes take less room than texts
BATCH = 4096  # tokens of a gradient step
RATE = 0.3
END = np.uint64(1)  # the end mark's hash
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
PACKED = "bucket int, payload binary, kind int"
COUNTS, TOKENS, SCORES = range(3)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of each token, end marks included, and the offsets of the texts' tokens."""
    flat, offsets = text_bytes(column)
    words, at, tails = word_hashes(LOWER[flat], offsets)
    ending = (mixed(tails.astype(np.uint64)) % np.uint64(ENDINGS)).astype(np.int64)
    return np.insert(words, at[1:], END), np.insert(ending, at[1:], 0), at + np.arange(len(at))


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def _run_sums(values: np.ndarray, order: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of ``values[order]`` over runs, which come longest first.

    Adds the runs' first rows, then their second rows and so on; what is left of long runs is added run by run.
    """
    together = 16
    out = values.take(order[starts], 0, mode="clip")
    for k in range(1, together):
        n = np.searchsorted(-lengths, -k)
        out[:n] += values.take(order[starts[:n] + k], 0, mode="clip")
    for k in range(np.searchsorted(-lengths, -together)):
        out[k] += values.take(order[starts[k] + together : starts[k] + lengths[k]], 0, mode="clip").sum(0)
    return out


def _message(parts: list[tuple[int, bytes]], kind: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts], pa.int32()), pa.array([p for _, p in parts], pa.binary()),
                                       pa.array([kind] * len(parts), pa.int32())], ["bucket", "payload", "kind"])


def count_words(docs: DataFrame, buckets: int) -> DataFrame:
    """Counts of all tokens, packed by hash: one row per bucket, with its totals per ending class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def send() -> pa.RecordBatch:
            hashed, first, n = np.unique(np.concatenate([h for h, _ in held]), return_index=True, return_counts=True)
            ending = np.concatenate([e for _, e in held])[first].astype(np.uint8)
            return _message([(k, pack(hashed[r], n[r], ending[r])) for k, r in dealt(hashed, buckets)], COUNTS)

        for b in slices(batches, "text"):
            hashed, ending, _ = tokens(b.column("text"))
            held.append((hashed, ending.astype(np.uint8)))
            size += len(hashed)
            if size > 4_000_000:
                yield send()
                held, size = [], 0
        if held:
            yield send()

    def add(group: pa.Table) -> pa.Table:
        hashed, n, ending = unpack(group["payload"].to_pylist(), (np.uint64, 1), (np.int64, 1), (np.uint8, 1))
        hashed, first, place = np.unique(hashed, return_index=True, return_inverse=True)
        n, ending = np.bincount(place, n).astype(np.int64), ending[first]
        return pa.table({"bucket": group["bucket"][:1], "payload": pa.array([pack(hashed, n, ending)], pa.binary()),
                         "words": [np.bincount(ending, n, ENDINGS)], "types": [np.bincount(ending, minlength=ENDINGS).astype(float)]})

    return docs.select("text").mapInArrow(count, PACKED).groupBy("bucket").applyInArrow(
        add, "bucket int, payload binary, words array<double>, types array<double>")


class ClassModel:
    """What scoring needs besides the counts of rare words."""

    def __init__(self, counts: DataFrame):
        total = counts.agg(*[F.sum(F.col(c)[k]).alias(f"{c}{k}") for c in ("words", "types") for k in range(ENDINGS)]).first()
        words, types = (np.array([total[f"{c}{k}"] or 0.0 for k in range(ENDINGS)]) for c in ("words", "types"))
        self.n, self.v = words.sum(), types.sum()
        least = self.n / FREQUENT

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                hashed, n, ending = unpack(b.column("payload").to_pylist(), (np.uint64, 1), (np.int64, 1), (np.uint8, 1))
                yield pa.RecordBatch.from_arrays([pa.array(x[n >= least].astype(np.int64)) for x in (hashed.view(np.int64), n, ending)],
                                                 ["word", "n", "ending"])

        table = counts.select("payload").mapInArrow(pick, "word long, n long, ending long").toArrow()
        word, n, ending = (table[c].to_numpy() for c in ("word", "n", "ending"))
        order = np.argsort(word.view(np.uint64))
        self.frequent, self.counts, ending = word.view(np.uint64)[order], n[order], ending[order]
        top = np.lexsort((self.frequent, -self.counts))[:OWN_CLASS]
        self.own = np.full(len(order), -1)
        self.own[top] = np.arange(len(top))
        np.subtract.at(words, ending[top], self.counts[top])
        np.subtract.at(types, ending[top], 1)
        # Unknown words fall to the ending classes like known types do.
        self.unknown = (types + 1e-3) / (types + 1e-3).sum()
        mass = np.full(CLASSES, 0.1)
        mass[: len(top)] = self.counts[top] + 0.1
        mass[OWN_CLASS:] = words + 0.1 * types + 0.1 * self.unknown
        self.mass = np.log10(mass)
        self.log_total = np.log10(self.n + 0.1 * (self.v + 1))
        self.weights = np.zeros((max(LEAST_ROWS, int(ROWS_PER_ROOT * sqrt(self.n))), CLASSES), np.float32)
        self.weights[0] = np.log(mass / mass.sum())

    @classmethod
    def restored(cls, state: dict) -> ClassModel:
        """A model from its ``vars``, which travel to tasks without the class."""
        model = cls.__new__(cls)
        vars(model).update(state)
        return model

    def classes(self, hashed: np.ndarray, ending: np.ndarray) -> np.ndarray:
        place, known = _find(self.frequent, hashed)
        own = self.own[place] if len(self.own) else np.full(len(hashed), -1)
        return np.where(known & (own >= 0), own, OWN_CLASS + ending)

    def features(self, hashed: np.ndarray, kind: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Weight rows of each token's history (features x tokens); row 0 is always on."""
        place = np.arange(len(hashed)) - np.repeat(at[:-1], np.diff(at))

        def back(x: np.ndarray, k: int) -> np.ndarray:
            return np.where(place >= k, np.append(np.zeros(k, x.dtype), x)[: len(x)], CLASSES + 1).astype(np.uint64)

        one, two, three = (back(kind, k) for k in (1, 2, 3))
        runs = [back(hashed, 1), one, one * 97 + two, (one * 97 + two) * 97 + three, two, two * 97 + three]
        others = np.uint64(len(self.weights) - 1)
        rows = [mixed(r * np.uint64(8) + np.uint64(k)) % others + np.uint64(1) for k, r in enumerate(runs)]
        return np.stack([np.zeros(len(hashed), np.int64), *[r.astype(np.int64) for r in rows]])

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log probability of each class (tokens x classes)."""
        total = self.weights.take(rows[0], 0, mode="clip")
        for row in rows[1:]:
            total += self.weights.take(row, 0, mode="clip")
        total -= total.max(1, keepdims=True)
        total -= np.log(np.exp(total).sum(1, keepdims=True))
        return total

    def step(self, rows: np.ndarray, kind: np.ndarray, squares: np.ndarray, met: np.ndarray) -> None:
        """One gradient step on a batch; ``squares`` damps the rows that have moved most, ``met`` counts their tokens."""
        error = self.log_odds(rows)
        np.negative(np.exp(error, out=error), out=error)
        error[np.arange(len(kind)), kind] += 1
        # Row and token in one number: sorting these is much faster than an argsort.
        token = np.arange(len(kind))
        keys = np.sort((rows << 32 | token).ravel())
        row, token = keys >> 32, keys & 0xFFFFFFFF
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        lengths = np.diff(starts, append=len(row))
        longest = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[longest], lengths[longest]
        slope, touched = _run_sums(error, token, starts, lengths), row[starts]
        met[touched] += lengths
        squares[touched] += np.einsum("ij,ij->i", slope, slope) / 8
        slope *= (RATE / np.sqrt(squares[touched]))[:, None]
        self.weights[touched] += slope

    def train(self, docs: DataFrame) -> None:
        """Fit the class weights on all documents."""
        shards = max(1, ceil(self.n / (TOKENS_PER_ROW * len(self.weights))))
        buckets = shuffle_partitions(docs.sparkSession)

        def average(group: pa.Table) -> pa.Table:
            row, met, change = unpack(group["payload"].to_pylist(), (np.uint32, 1), (np.float32, 1), (np.float16, CLASSES))
            order = np.argsort(row, kind="stable")
            row, met, change = row[order], met[order].astype(float), change[order]
            starts = np.flatnonzero(np.diff(row.astype(np.int64), prepend=-1))
            mean = np.add.reduceat(change * met[:, None], starts) / np.add.reduceat(met, starts)[:, None]
            return pa.table({"payload": pa.array([pack(row[starts], mean.astype(np.float32))], pa.binary())})

        # One partition is one shard; sorted, so that the result doesn't depend on the order of arrival.
        dealt_texts = docs.select("doc_id", "text").repartition(shards, "doc_id").sortWithinPartitions("doc_id", "text")
        changes = dealt_texts.mapInArrow(self._fitting(docs.sparkSession, buckets), "bucket int, payload binary")
        for payload in changes.groupBy("bucket").applyInArrow(average, "payload binary").toArrow()["payload"].to_pylist():
            row, change = unpack([payload], (np.uint32, 1), (np.float32, CLASSES))
            self.weights[row] += change

    def _fitting(self, spark: SparkSession, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """One pass of gradient steps over a shard; gives the changed weight rows and how many tokens met them."""
        state = spark.sparkContext.broadcast(vars(self))

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = ClassModel.restored(state.value)
            before, model.weights = model.weights, model.weights.copy()
            squares, met = np.ones(len(before), np.float32), np.zeros(len(before), np.float32)
            for b in slices(batches, "text", 1_000_000):
                hashed, ending, at = tokens(b.column("text"))
                kind = model.classes(hashed, ending)
                rows = model.features(hashed, kind, at)
                for k in range(0, len(kind), BATCH):
                    model.step(rows[:, k : k + BATCH], kind[k : k + BATCH], squares, met)
            touched = np.flatnonzero(met)
            parts = [(k, touched[r]) for k, r in dealt(touched.astype(np.uint64), buckets)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in parts], pa.int32()),
                 pa.array([pack(r.astype(np.uint32), met[r], (model.weights[r] - before[r]).astype(np.float16)) for _, r in parts], pa.binary())],
                ["bucket", "payload"])

        return fit


def score(docs: DataFrame, in_training) -> DataFrame:
    """n_tokens, n_known, train_tokens, base_score and score (log10 probabilities) of each document.

    ``in_training`` is a condition on ``docs`` for the texts to learn from.
    """
    ship_package()
    buckets = 2 * shuffle_partitions(docs.sparkSession)
    docs = docs.where(F.col("doc_id").isNotNull())
    counts = materialise(count_words(docs.where(in_training), buckets))
    model = ClassModel(counts)
    model.train(docs.where(in_training))
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score what needs no rare counts, and send the rare tokens to theirs."""
        model = ClassModel.restored(shared.value)
        for b in slices(batches, "text", 1_000_000):
            hashed, ending, at = tokens(b.column("text"))
            doc = b.column("doc_id").to_numpy()
            kind = model.classes(hashed, ending)
            rows = model.features(hashed, kind, at)
            gain = np.empty(len(kind))
            for k in range(0, len(kind), 8192):
                part = kind[k : k + 8192]
                gain[k : k + 8192] = model.log_odds(rows[:, k : k + 8192])[np.arange(len(part)), part]
            gain = gain / np.log(10) - model.mass[kind] + model.log_total
            place, known = _find(model.frequent, hashed)
            base = np.zeros(len(kind))
            base[known] = np.log10(model.counts[place[known]] + 0.1)
            sums = [np.add.reduceat(x, at[:-1]) for x in (base, gain, known.astype(float))]
            scores = [(k, pack(doc[r], *[s[r] for s in sums], np.diff(at)[r].astype(float))) for k, r in dealt(mixed(doc.view(np.uint64)), buckets)]
            yield _message(scores, SCORES)
            rare = np.flatnonzero(~known)
            owner = np.repeat(doc, np.diff(at))
            yield _message([(k, pack(hashed[r], owner[r], ending[r].astype(np.uint8))) for k, r in
                            ((k, rare[r]) for k, r in dealt(hashed[rare], buckets))], TOKENS)

    def look_up(group: pa.Table) -> pa.Table:
        """Give rare tokens their counts, and add up per document."""
        model = ClassModel.restored(shared.value)
        kinds = {k: group.filter(pc.equal(group["kind"], k)) for k in (COUNTS, TOKENS, SCORES)}
        word, n, _ = unpack(kinds[COUNTS]["payload"].to_pylist(), (np.uint64, 1), (np.int64, 1), (np.uint8, 1))
        hashed, doc, ending = unpack(kinds[TOKENS]["payload"].to_pylist(), (np.uint64, 1), (np.int64, 1), (np.uint8, 1))
        place, known = _find(word, hashed)
        base = np.full(len(hashed), -1.0)  # log10(0.1)
        base[known] = np.log10(n[place[known]] + 0.1)
        gain = np.where(known, 0.0, np.log10(model.unknown)[ending])
        owner, row = np.unique(doc, return_inverse=True)
        sums = [np.bincount(row, x, len(owner)) for x in (base, gain, known.astype(float))]
        parts = [(k, pack(owner[r], *[s[r] for s in sums], np.zeros(len(r)))) for k, r in dealt(mixed(owner.view(np.uint64)), buckets)]
        return pa.concat_tables([kinds[SCORES], pa.Table.from_batches([_message(parts, SCORES)])])

    def finish(group: pa.Table) -> pa.Table:
        doc, *values = unpack(group["payload"].to_pylist(), (np.int64, 1), *[(np.float64, 1)] * 4)
        doc, row = np.unique(doc, return_inverse=True)
        base, gain, known, n = (np.bincount(row, v, len(doc)) for v in values)
        base = base - n * model_total
        return pa.table({"doc_id": doc, "n_tokens": n.astype(np.int64), "n_known": known.astype(np.int64),
                         "base_score": base, "score": base + gain})

    model_total = float(model.log_total)
    sent = docs.select("doc_id", "text").mapInArrow(start, PACKED).unionByName(counts.select("bucket", "payload", F.lit(COUNTS).alias("kind")))
    scored = sent.groupBy("bucket").applyInArrow(look_up, PACKED).groupBy("bucket").applyInArrow(
        finish, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(int(model.n)).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score(read_documents(spark, data_dir).select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
