"""A Merkle manifest of a dataset: one hash that vouches for every document.

A document's leaf is the SHA-256 of its fields. The leaves of a source, in id order,
form a tree in which every ``FANOUT`` consecutive nodes are hashed into one; the
sources' roots form the top tree in the same way, and its root stands for the whole
dataset. A document's proof is the siblings on its way up: with them anyone can
recompute the root from the document alone and see whether it was altered.

Only every ``STRIDE``-th level is kept. Between two kept levels lie small aligned
subtrees. To extract proofs, each subtree is built again from its kept nodes, gives its
siblings, and is forgotten. The work goes from the root down, so a subtree receives the
rest of its way to the root once, not once per document.

No source is gathered anywhere: places in a tree come from one range sort and from the
row counts of its partitions, and a task holds ``FANOUT ** STRIDE`` nodes of a tree.

Defined results: null fields hash as ``-``; a null source is a source of its own and
comes first; rows without id come first in their source, and rows with equal ids follow
each other by leaf; a source with one document has that leaf as its root; an empty
table has no tree. Columns that aren't named as fields are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.workers import ship_package
from farebox.llm.common import few, materialise, shuffle_partitions

FANOUT = 16
STRIDE = 2  # levels from one kept level to the next
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, place long, n long, hash string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*fields: Column) -> Column:
    """Hash of a row's fields, each with its length in front, so that no two rows read the same."""
    def read(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(read, fields)), 256)


def in_place(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's ``place`` in its ``tree`` (from 0, in the given order) and the tree's size ``n``."""
    keys = ["tree", *order]
    ordered = materialise(rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *keys).sortWithinPartitions(*keys))
    ordered = ordered.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows")).select(
        "tree", "part", (F.sum("rows").over(before) - F.col("rows") - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return ordered.join(few(materialise(starts)), ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def subtree(nodes: list[str], n: int) -> list[list[str]]:
    """Levels of one aligned subtree, from its kept nodes up to the next kept one; ``n`` counts the tree's nodes."""
    levels = [nodes]
    for _ in range(STRIDE):
        if n == 1:
            break
        nodes, n = [digest("".join(nodes[k : k + FANOUT])) for k in range(0, len(nodes), FANOUT)], -(-n // FANOUT)
        levels.append(nodes)
    return levels


def siblings(levels: list[list[str]], k: int) -> Iterator[tuple[str, str]]:
    """What stands before and after a node's ancestors in their runs, from kept node ``k`` upwards."""
    for nodes in levels[:-1]:
        run = k - k % FANOUT
        yield "".join(nodes[run:k]), "".join(nodes[k + 1 : run + FANOUT])
        k //= FANOUT


def _above(place: str = "place") -> Column:
    return F.floor(F.col(place) / FANOUT**STRIDE).cast("long").alias("above")


def kept_levels(leaves: DataFrame) -> list[DataFrame]:
    """The kept levels (tree, place, n, hash) of all trees at once, from the leaves to the roots."""

    def climb(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        n = group["n"][0].as_py()
        levels = subtree(group["hash"].to_pylist(), n)
        for _ in levels[1:]:
            n = -(-n // FANOUT)
        return pa.table({"tree": group["tree"][:1], "place": [group["place"][0].as_py() // FANOUT**STRIDE], "n": [n], "hash": levels[-1]})

    levels = [leaves.select("tree", "place", "n", "hash")]
    while (levels[-1].agg(F.max("n")).first()[0] or 1) > 1:
        levels.append(materialise(levels[-1].groupBy("tree", _above()).applyInArrow(climb, NODE)))
    return levels


PATH = "tree string, place long, before array<string>, after array<string>, roots array<string>"


def _paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Ways to the root of the nodes of a kept level, from those of the next kept level."""

    def descend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        levels = subtree(nodes["hash"].to_pylist(), nodes["n"][0].as_py())
        (way,) = above.select(["before", "after", "roots"]).to_pylist()
        own = [list(siblings(levels, k)) for k in range(len(nodes))]
        return pa.table({"tree": nodes["tree"], "place": nodes["place"],
                         "before": [[b for b, _ in s] + way["before"] for s in own], "after": [[a for _, a in s] + way["after"] for s in own],
                         "roots": [way["roots"]] * len(own)}, schema=_PATH_TYPES)

    return nodes.groupBy("tree", _above()).cogroup(above.groupBy("tree", "place")).applyInArrow(descend, PATH)


_PATH_TYPES = pa.schema([("tree", pa.string()), ("place", pa.int64()), *[(c, pa.list_(pa.string())) for c in ("before", "after", "roots")]])


class Manifest:
    """The kept levels of a dataset's trees.

    ``docs`` has the fields; ``received``, if given, holds for some fields the columns
    with the values that arrived, to be verified by :meth:`verify`.
    """

    def __init__(self, docs: DataFrame, fields: tuple[str, ...] = FIELDS, key: str = "doc_id", by: str = "source",
                 received: dict[str, str] | None = None):
        ship_package()
        arrived = [F.col((received or {}).get(f, f)) for f in fields]
        tree = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))  # null first, then by value
        leaves = docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf(*map(F.col, fields)).alias("hash"), leaf(*arrived).alias("received"))
        self.key = key
        self.leaves = materialise(in_place(leaves, "key", "hash"))
        self.levels = kept_levels(self.leaves)
        roots = self.levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "hash")
        self.sources = materialise(in_place(roots, "source_tree"))
        self.top = kept_levels(self.sources)

    def root(self) -> str | None:
        """The hash of the whole dataset; None if it is empty."""
        first = self.top[-1].first()
        return first and first.hash

    def stored(self) -> DataFrame:
        """The manifest as one table to publish: part (sources or top), level, tree, place, n and hash."""
        parts = [(part, k * STRIDE, level) for part, levels in (("sources", self.levels), ("top", self.top)) for k, level in enumerate(levels)]
        tables = [level.select(F.lit(part).alias("part"), F.lit(k).alias("level"), "tree", "place", "n", "hash") for part, k, level in parts]
        out = tables[0]
        for table in tables[1:]:
            out = out.unionByName(table)
        return out

    def verify(self) -> DataFrame:
        """Per document: its id, leaf, subroot (its source's root), root, proof_sha256, folded_root and verified.

        ``folded_root`` is recomputed from what was received and the siblings of the original.
        """
        none = F.array().cast("array<string>")
        paths = self.top[-1].select("tree", "place", none.alias("before"), none.alias("after"), F.array("hash").alias("roots"))
        for nodes in self.top[-2::-1]:
            paths = materialise(_paths(nodes, paths))
        # Each source's root goes on as the top of the source's tree.
        paths = materialise(self.sources.join(paths.drop("tree"), "place").select(
            F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after", F.array(F.col("hash"), F.col("roots")[0]).alias("roots")))
        for nodes in self.levels[:0:-1][1:]:
            paths = materialise(_paths(nodes, paths))

        def finish(leaves: pa.Table, above: pa.Table) -> pa.Table:
            leaves = leaves.sort_by("place")
            hashes = leaves["hash"].to_pylist()
            levels = subtree(hashes, leaves["n"][0].as_py())
            (way,) = above.to_pylist()
            rest = list(zip(way["before"], way["after"], strict=True))
            upper, (subroot, root) = "".join(b + a for b, a in rest), way["roots"]
            proofs, folded = [], []
            for k, node in enumerate(leaves["received"].to_pylist()):
                own = list(siblings(levels, k))
                proofs.append(digest("".join(b + a for b, a in own) + upper))
                for before, after in (*own, *rest):
                    node = digest(before + node + after)
                folded.append(node)
            n = len(hashes)
            return pa.table({"key": leaves["key"], "leaf": hashes, "subroot": [subroot] * n, "root": [root] * n,
                             "proof_sha256": proofs, "folded_root": folded})

        kind = self.leaves.schema["key"].dataType.simpleString()
        out = self.leaves.groupBy("tree", _above()).cogroup(paths.groupBy("tree", "place")).applyInArrow(
            finish, f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
        return out.withColumnRenamed("key", self.key).withColumn("verified", F.col("folded_root") == F.col("root"))
