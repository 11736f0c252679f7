"""Sharding along a Hilbert curve, so that files can be skipped on several columns.

Language, source and text length are each quantised to a grid, every document
gets the index of its grid cell on a Hilbert curve, and the documents, sorted by
that index, are cut into runs of equal row counts. Neighbours on the curve are
neighbours in every dimension, so each shard covers a narrow range of all three
columns and a reader that filters on any of them can skip most files.

The order is made by one range sort; rows get their global position from the row
counts of the sorted partitions, so nothing is numbered in a single task.

Defined results: null language, source or text form the first cell of their
dimension; rows with equal index follow each other by id and checksum; an empty
table gives no rows. Shard sizes differ by one row at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.workers import ship_package
from farebox.llm.common import materialise, read_documents, shuffle_partitions

BITS = 8  # grid cells per dimension: 2^BITS


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Curve index of each row of grid coordinates (rows x dimensions, each below 2^bits).

    Works from the top bit down: at each level the quadrant's bit pattern is
    recorded, and the lower bits are reflected or swapped into the orientation
    that the curve has in that quadrant. The recorded bits are a Gray code of
    the index.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        top, below = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            inside = (x[axis] & top) != 0
            swap = np.where(inside, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(inside, below, swap)
            x[axis] ^= swap
    gray = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            gray = gray << 1 | (x[axis] >> level & 1)
    step = 1
    while step < bits * len(x):  # Gray code to number
        gray ^= gray >> step
        step *= 2
    return gray


def _label_cells(docs: DataFrame, column: str, bits: int) -> DataFrame:
    """Distinct values of a text column in order, spread evenly over the grid (null: cell 0)."""
    values = docs.select(column).distinct()
    place = F.row_number().over(Window.orderBy(F.col(column).asc_nulls_first())) - 1
    return values.select(column, place.alias("place"), F.count("*").over(Window.partitionBy()).alias("n")).select(
        F.col(column).alias(f"{column}_value"), F.floor(F.col("place") * (1 << bits) / F.col("n")).alias(f"{column}_cell"))


def curve_order(docs: DataFrame, bits: int = BITS) -> DataFrame:
    """doc_id, size, text_crc32 and ``position`` (from 0) of every document along the curve."""
    ship_package()
    text = F.coalesce("text", F.lit(""))
    small = materialise(docs.select("doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                                    F.crc32(text).alias("text_crc32")))
    for column in ("lang", "source"):
        cell = _label_cells(small, column, bits)
        small = small.join(cell, F.col(column).eqNullSafe(F.col(f"{column}_value")))
    top = F.lit((1 << bits) - 1)
    length = F.least(top, F.floor(F.log2("size") * (1 << bits) / 40))  # up to 2^40 bytes

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cells = np.stack([b.column(c).to_numpy() for c in ("lang_cell", "source_cell", "size_cell")], axis=1)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), b.column(2), pa.array(hilbert_index(cells, bits))],
                                             ["doc_id", "size", "text_crc32", "curve"])

    key = ["curve", "doc_id", "text_crc32"]
    cells = small.select("doc_id", "size", "text_crc32", "lang_cell", "source_cell", length.alias("size_cell"))
    indexed = cells.mapInArrow(index, "doc_id long, size long, text_crc32 long, curve long")
    ordered = materialise(indexed.repartitionByRange(shuffle_partitions(docs.sparkSession), *key).sortWithinPartitions(*key))

    # One count per partition gives each partition the position of its first row.
    counts = dict(ordered.groupBy(F.spark_partition_id()).count().collect())
    starts, total = {}, 0
    for part in sorted(counts):
        starts[part], total = total, total + counts[part]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = starts.get(TaskContext.get().partitionId(), 0)
        for b in batches:
            places = pa.array(np.arange(at, at + b.num_rows, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([*b.columns[:3], places, pa.array(np.full(b.num_rows, total))],
                                             ["doc_id", "size", "text_crc32", "position", "total"])
            at += b.num_rows

    return ordered.mapInArrow(number, "doc_id long, size long, text_crc32 long, position long, total long")


def shard(docs: DataFrame, shards: int = 8, bits: int = BITS) -> DataFrame:
    """Every document's shard and its slot there; the order within a shard follows the curve."""
    return curve_order(docs, bits).withColumn("shard", F.expr(f"(position * {shards}) div total").cast("int")).withColumn(
        "slot", F.expr(f"position - (shard * total + {shards - 1}) div {shards}"))


def write_shards(docs: DataFrame, path: str, shards: int = 8, bits: int = BITS) -> None:
    """Write the documents as one Parquet file per shard, in folders ``shard=0`` and so on, rows in slot order.

    Rows are told apart by a number of their own, so those without id or with equal ids are written once
    each. An input column ``shard`` is replaced.
    """
    rows = materialise(docs.drop("shard").select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    placed = shard(rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.lang", "doc.source"), shards, bits)
    ordered = rows.join(placed.select(F.col("doc_id").alias("row"), "shard", "slot"), "row").repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.select("doc.*", "shard").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of eight shards of equal row counts."""
    docs = read_documents(spark, data_dir)
    return shard(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                              F.lit(None).cast("int").alias("grown_shard"))
