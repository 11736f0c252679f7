"""Blocked Bloom filters: which of many 64-bit hashes can't be in a set.

A hash has one block, a 64-bit number, and sets four bits in it, so a look-up reads
memory once. A filter never misses a member; it lets some others pass, about 2% at 16
bits a member and more when it has to be smaller.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.workers import ship_package
from farebox.llm.common import mixed

BITS = 16  # per member


def blocks_for(members: int, most_bytes: int) -> int:
    """Blocks of a filter for so many members that takes at most ``most_bytes``."""
    return max(1, min(members * BITS // 64 + 1, most_bytes // 8))


def places(hashed: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of each hash. The hashes must be well mixed."""
    one = np.uint64(1)
    bits = np.zeros(len(hashed), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= one << (hashed >> np.uint64(shift) & np.uint64(63))
    return (hashed >> np.uint64(24)) % np.uint64(blocks), bits


def may_hold(table: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Whether each hash may be a member."""
    block, bits = places(hashed, len(table))
    return table[block.astype(np.int64)] & bits == bits


class IdFilter:
    """Tells in place which rows may have one of the given ids, so that the others needn't be shuffled to find out.

    Takes at most ``most_bytes``. With more ids than that has room for, more rows pass; none is missed.
    """

    def __init__(self, ids: DataFrame, most_bytes: int = 1 << 26):
        ship_package()
        (name,) = ids.columns
        blocks = blocks_for(ids.count(), most_bytes)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                block, bits = places(mixed(b.column(0).to_numpy().view(np.uint64)), blocks)
                yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int64)), pa.array(bits.view(np.int64))], ["block", "bits"])

        filled = ids.where(F.col(name).isNotNull()).mapInArrow(place, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        table = np.zeros(blocks, np.uint64)
        table[filled["block"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
        self.table = ids.sparkSession.sparkContext.broadcast(table)

    def may_hold(self, column: str) -> Column:
        """Whether a row's id may be among the given ones; anything for null."""
        table = self.table

        @F.pandas_udf("boolean")
        def look_up(ids: pd.Series) -> pd.Series:
            return pd.Series(may_hold(table.value, mixed(ids.to_numpy().view(np.uint64))))

        return look_up(F.coalesce(F.col(column), F.lit(0)).cast("long"))
