"""Table access, word rules and small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.workspace import shared_dir

# A word: a run of characters other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table (doc_id, text, lang, source, n_chars) of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``embeddings`` table (vec_id, embedding, label) of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")


def word_count(text: Column) -> Column:
    """Words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def few(df: DataFrame, most: int = 200_000) -> DataFrame:
    """``df``, marked for broadcasting if it has at most ``most`` rows; give it computed and with short rows."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` and all others in one struct, so that no name can clash with an operator's own."""
    return docs.select(*used, F.struct(F.lit(0).alias("_none"), *[F.col(f"`{c}`") for c in docs.columns if c not in used]).alias("_rest"))


def restored(docs: DataFrame, columns: list[str], **new: Column) -> list[Column]:
    """Undo :func:`set_aside`: the named columns in order, with those in ``new`` replaced."""
    return [new[c].alias(c) if c in new else F.col(c) if c in docs.columns else F.col(f"_rest.`{c}`").alias(c) for c in columns]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as one flat UTF-8 byte array and the offsets of its rows (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with at most ``most`` bytes of text each (a longer text stays alone).

    Bounds the memory of array work by the longest text instead of the batch.
    """
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


_RANDOM = np.random.default_rng(20240607)
BYTE_CODES = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64)  # a random number per byte, for hashing
STEP, STEP_BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers, so that each bit depends on all of the input's."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, in order, the offsets of each text's words, and each word's last two bytes.

    A word's hash is a polynomial in its bytes, taken as the difference of two
    prefix sums and shifted back to the word's start.
    """
    inside = ~WHITE[flat]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(flat)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.append(np.uint64(0), np.cumsum(BYTE_CODES[flat] * powers(STEP, len(flat)), dtype=np.uint64))
    tails = flat[ends - 1] + np.where(ends - starts > 1, flat[ends - 2].astype(np.int64) << 8, 0)
    return mixed((sums[ends] - sums[starts]) * powers(STEP_BACK, len(flat) + 1)[starts]), np.searchsorted(starts, offsets), tails


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length as one compressed value, which shuffles better than single rows."""
    return zstandard.ZstdCompressor(level=1).compress(b"".join(np.ascontiguousarray(c).tobytes() for c in columns))


def unpack(payloads: list[bytes], *kinds: tuple[type, int]) -> list[np.ndarray]:
    """Undo :func:`pack` for many payloads at once; ``kinds`` gives type and width of each column."""
    row = sum(np.dtype(t).itemsize * w for t, w in kinds)
    parts = [[np.zeros(0, t)] for t, _ in kinds]
    for payload in payloads:
        data = zstandard.ZstdDecompressor().decompress(payload)
        rows, at = len(data) // row, 0
        for part, (kind, width) in zip(parts, kinds, strict=True):
            part.append(np.frombuffer(data, kind, rows * width, at))
            at += rows * width * np.dtype(kind).itemsize
    return [np.concatenate(p) if w == 1 else np.concatenate(p).reshape(-1, w) for p, (_, w) in zip(parts, kinds, strict=True)]


def dealt(hashed: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each bucket."""
    bucket = (hashed % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    for a, z in zip(cuts, cuts[1:], strict=False):
        yield int(bucket[order[a]]), order[a:z]
