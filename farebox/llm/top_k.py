"""Exact nearest vectors by columnar branch and bound.

Vectors lie in memory dimension by dimension. For one query, inner products with
all candidates grow by a block of dimensions at a time. What the remaining
dimensions can still add is at most the product of the two remaining norms, so
after each block the candidates whose best case misses the current k-th best worst
case are dropped and the columns of the survivors are packed together. The
survivors of the last block have their exact score.

Queries and candidates are dealt into blocks of bounded size; each pair of a query
block and a candidate block is one group, and the best of each group are merged.

Components count as floor(scale * x). Scores are exact below 2^53. Defined results:
vectors that are null, empty or hold a null or non-finite component take no part;
shorter vectors count as ending in zeros; of rows with the same id one is used (the
smallest vector); ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.workers import ship_package
from farebox.llm.common import materialise, read_embeddings

DIMENSIONS = 8  # added per step
CANDIDATES = 1 << 15  # most vectors of a candidate block, about
QUERIES = 1 << 13


def _matrix(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """Scaled whole-number components, one row per dimension."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = values
    return np.ascontiguousarray(out.T)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, columns: np.ndarray, ids: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query (id, row of ``queries``) the ids and scores of its best ``k`` of the candidate columns."""
    heavy = np.argsort(-(columns**2).sum(1), kind="stable")  # dimensions that settle most come first
    columns, queries = columns[heavy], queries[:, heavy]
    steps = range(0, len(columns), DIMENSIONS)
    rest = np.sqrt(np.array([(columns[s:] ** 2).sum(0) for s in [*steps, len(columns)]]))
    for query, own in zip(queries, query_ids, strict=True):
        alive = None
        score = np.zeros(len(ids))
        for step, s in enumerate(steps):
            block = columns[s : s + DIMENSIONS]
            score = score + query[s : s + DIMENSIONS] @ (block if alive is None else block[:, alive])
            left = rest[step + 1] if alive is None else rest[step + 1][alive]
            slack = left * np.sqrt((query[s + DIMENSIONS :] ** 2).sum())
            if len(score) > k + 1:
                # One more than k, as the query itself may be among the candidates.
                sure = np.partition(score - slack, len(score) - k - 1)[len(score) - k - 1]
                keep = np.flatnonzero(score + slack >= sure - 0.5 - 1e-9 * abs(sure))
                alive, score = (keep if alive is None else alive[keep]), score[keep]
        found = ids if alive is None else ids[alive]
        other = found != own
        found, score = found[other], score[other]
        order = np.lexsort((found, -score))[:k]
        yield own, found[order], score[order]


def exact_top_k(vectors: DataFrame, is_query, k: int = 20, scale: float = 64.0) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best inner products of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on it.
    """
    ship_package()
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = materialise(
        vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("asks", is_query)
    )
    size = usable.agg(F.count("*").alias("n"), F.count_if("asks").alias("queries"), F.max(F.size("embedding")).alias("width")).first()
    width = size.width or 1
    rows, columns = -(-size.queries // QUERIES) or 1, -(-size.n // CANDIDATES) or 1
    place = F.xxhash64("vec_id")

    def across(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = usable.where("asks").select("*", F.pmod(place, F.lit(rows)).alias("row"), across(columns).alias("column"))
    offered = usable.withColumn("asks", F.lit(False)).select("*", across(rows).alias("row"), F.pmod(place, F.lit(columns)).alias("column"))

    def search(group: pa.Table) -> pa.Table:
        asks = group["asks"].combine_chunks()
        q, c = group.filter(asks).combine_chunks(), group.filter(pc.invert(asks)).combine_chunks()
        out = []
        if q.num_rows and c.num_rows:
            ask, offer = (_matrix(t["embedding"].chunk(0), width, scale) for t in (q, c))
            for own, ids, scores in best_of_block(np.ascontiguousarray(ask.T), q["vec_id"].to_numpy(), offer, c["vec_id"].to_numpy(), k):
                out.append((np.full(len(ids), own), ids, scores.astype(np.int64)))
        parts = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), parts, strict=True)))

    found = asked.unionByName(offered).groupBy("row", "column").applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all the others."""
    return exact_top_k(read_embeddings(spark, data_dir), F.col("vec_id") % 20 == 0)
