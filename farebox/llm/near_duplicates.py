"""Near-duplicate texts: an n-gram Jaccard join over a MinHash forest.

A text is the set of its runs of five words (a shorter text is one run). In each tree
of the forest a text is filed under a sequence of MinHash values, so texts that agree
in a prefix of it share a node of a prefix tree. Texts that share a node are candidates.

Long prefixes bring few false candidates, short ones miss few links. Matching starts
from the longest prefixes and shortens them until the target recall is reached, both
by calculation and as measured on the corpus itself: every text has a made-up partner
right at the threshold, the same text without a fifth of its runs, and the longest
prefix at which the two meet in some tree is noted while the text is signed. (The
measurement alone could err on a corpus that is mostly copies of one text.)

Candidates are verified exactly, node by node. Large nodes are cut into blocks, and
each pair of blocks is compared as a matrix product of word-run occurrences, so any
number of copies is handled in bounded memory. Pairs are counted, never written out:
a comparison returns one row per text, with its number of links and the group it
falls into. Groups are then joined up across nodes.

Equal texts are compared once, through the document with the smallest id. Defined
results: a text without words is linked to nothing but equal texts; a null text
stays alone, and so does a row without id; rows with equal ids are one document and
stay or go together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.workers import ship_package
from farebox.llm.bloom import IdFilter
from farebox.llm.common import (
    materialise,
    mixed,
    powers,
    read_documents,
    shuffle_partitions,
    slices,
    text_bytes,
    word_hashes,
)

RUN = 5  # words
THRESHOLD = 0.8
TREES = 8
DEPTH = 4  # MinHash values per tree, the longest prefix
RECALL = 0.999
BLOCK = 1024  # texts of a node compared at once with as many others
COLUMNS = 4096  # word runs per step of a comparison


def prefix_length(met: dict[int, int], threshold: float, trees: int, depth: int, recall: float) -> int:
    """The longest prefix that finds enough of the pairs at the threshold.

    ``met`` counts texts by the longest prefix that they share with their partners.
    """
    total = sum(met.values())
    for length in range(depth, 1, -1):
        measured = sum(n for longest, n in met.items() if longest >= length)
        if 1 - (1 - threshold**length) ** trees >= recall and measured >= recall * total:
            return length
    return 1


def word_runs(flat: np.ndarray, offsets: np.ndarray, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' runs of ``run`` words, and the offsets of each text's runs."""
    words, at, _ = word_hashes(flat, offsets)
    counts = np.diff(at)
    runs = np.where(counts > 0, np.maximum(counts - run + 1, 1), 0)
    out_at = np.append(0, np.cumsum(runs))
    start = np.arange(out_at[-1]) + np.repeat(at[:-1] - out_at[:-1], runs)
    end = np.repeat(at[1:], runs)
    words = np.append(words, np.zeros(run, np.uint64))
    hashed = np.zeros(len(start), np.uint64)
    for k, factor in enumerate(powers(0xA24BAED4963EE407, run)):
        hashed += np.where(start + k < end, words[start + k], np.uint64(0)) * factor
    return mixed(hashed), out_at


def signatures(runs: np.ndarray, at: np.ndarray, values: int) -> np.ndarray:
    """MinHash values of the texts (texts x values); zeros for texts without words."""
    out = np.zeros((len(at) - 1, values), np.uint32)
    filled = np.flatnonzero(np.diff(at))
    if len(filled):
        for k, factor in enumerate(mixed(np.arange(1, values + 1, dtype=np.uint64)) | np.uint64(1)):
            out[filled, k] = mixed(np.minimum.reduceat(runs * factor, at[filled])).astype(np.uint32)
    return out


def partners(runs: np.ndarray, at: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Runs of a made-up partner for each text: a part of its own, as few as the threshold allows."""
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((runs, row))
    runs, row = runs[order], row[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (row[1:] != row[:-1]))[: len(runs)]
    runs, row = runs[new], row[new]
    n = np.bincount(row, minlength=len(at) - 1)
    start = np.append(0, np.cumsum(n))
    # Where the gap begins depends on all runs, so that similar texts lose different ones.
    sums = np.append(np.uint64(0), np.cumsum(runs, dtype=np.uint64))
    gap = (mixed(sums[start[1:]] - sums[start[:-1]]) % np.maximum(n, 1).astype(np.uint64)).astype(np.int64)
    kept = (np.arange(len(runs)) - start[row] - gap[row]) % n[row] < np.ceil(threshold * n - 1e-9)[row]
    return runs[kept], np.append(0, np.cumsum(np.bincount(row[kept], minlength=len(at) - 1)))


def shared_prefix(one: np.ndarray, other: np.ndarray, depth: int) -> np.ndarray:
    """The longest prefix that the texts' signatures share with the others' in any tree."""
    same = (one == other).reshape(len(one), -1, depth)
    return np.logical_and.accumulate(same, axis=2).sum(2).max(1)


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of hash sets have at least the threshold's Jaccard similarity."""
    sizes = np.array([len(s) for s in sets], np.float32)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    shared = count > 1  # only these add to what two sets have in common
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for c in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [c, c + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - c)), np.float32)
        has[row[a:b], column[a:b] - c] = 1
        common += has @ has.T
    return common >= np.float32(threshold) * (sizes[:, None] + sizes - common) - 1e-3


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is connected with."""
    label = np.arange(len(linked))
    one, other = np.nonzero(linked)
    while len(one):
        least = label.copy()
        np.minimum.at(least, one, label[other])
        least = least[least]
        if (least == label).all():
            break
        label = least
    return label


def join_up(edges: DataFrame) -> DataFrame:
    """Smallest connected ``text_id`` (as ``group_id``) of every text in ``edges`` (text_id, group_id).

    Each round every text takes the smallest group among its neighbours, and then
    that group's own; long chains halve each round.
    """
    both = materialise(edges.unionByName(edges.select(F.col("group_id").alias("text_id"), F.col("text_id").alias("group_id"))).distinct())
    groups = materialise(both.groupBy("text_id").agg(F.least("text_id", F.min("group_id")).alias("group_id")))
    while True:
        near = both.select("text_id", F.col("group_id").alias("other")).join(
            groups.select(F.col("text_id").alias("other"), "group_id"), "other").select("text_id", "group_id")
        least = near.unionByName(groups).groupBy("text_id").agg(F.min("group_id").alias("group_id"))
        own = groups.select(F.col("text_id").alias("g"), F.col("group_id").alias("next"))
        after = materialise(least.join(own, least["group_id"] == own["g"]).select("text_id", F.least("group_id", "next").alias("group_id")))
        changed = after.join(groups.withColumnRenamed("group_id", "before"), "text_id").where("group_id <> before")
        settled, groups = changed.isEmpty(), after
        if settled:
            return groups


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> DataFrame:
    """Per document: text_id (first document with the same text), class_id (first of its group) and n_links.

    ``n_links`` counts the other texts that are similar to the document's own.
    """
    ship_package()
    docs = docs.select("doc_id", "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 1_000_000):
            runs, at = word_runs(*text_bytes(b.column("text")))
            signed = signatures(runs, at, trees * depth)
            met = shared_prefix(signed, signatures(*partners(runs, at, threshold), trees * depth), depth)
            wordless = np.diff(at) == 0
            ends = pa.array(np.arange(b.num_rows + 1) * trees * depth, pa.int32(), mask=np.append(wordless, False))
            lists = pa.ListArray.from_arrays(ends, pa.array(signed.view(np.int32).ravel()))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("same"), lists, pa.array(met, pa.int32(), mask=wordless)],
                                             ["doc_id", "same", "signature", "met"])

    given = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).withColumn("same", F.md5("text"))
    signed = materialise(given.mapInArrow(sign, "doc_id long, same string, signature array<int>, met int"))
    texts = materialise(signed.groupBy("same").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("n"), F.min("met").alias("met")))
    met = {r["met"]: r["n"] for r in texts.where("met IS NOT NULL").groupBy("met").agg(F.count("*").alias("n")).collect()}
    length = prefix_length(met, threshold, trees, depth, recall)
    prefixes = F.array(*[F.xxhash64(F.slice("signature", tree * depth + 1, length)) for tree in range(trees)])
    # Only a text's first document takes part in comparisons.
    nodes = F.when((F.col("doc_id") == F.col("text_id")) & F.col("signature").isNotNull(), prefixes).alias("nodes")
    # A text with more than its thousandth of all documents is frequent. There are fewer than a thousand of these,
    # so they are looked up where the documents are instead of gathering all copies of one text in a task.
    frequent = texts.where(F.col("n") > signed.count() / 1000).select("same", "text_id")
    looked_up = signed.join(F.broadcast(frequent), "same", "left")
    members = materialise(
        looked_up.where("text_id IS NOT NULL").select("doc_id", "text_id", nodes, F.lit(True).alias("frequent")).unionByName(
            looked_up.where("text_id IS NULL").drop("text_id").join(texts.drop("met"), "same").select("doc_id", "text_id", nodes, F.lit(False).alias("frequent")))
    )

    # Nodes with at least two different texts, cut into blocks; each text goes to all pairs that its block is in.
    placed = members.where("nodes IS NOT NULL").dropDuplicates(["text_id"]).select("text_id", "nodes", F.posexplode("nodes").alias("tree", "node"))
    busy = placed.groupBy("tree", "node").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    work = materialise(
        placed.join(busy, ["tree", "node"]).withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("text_id"), blocks).cast("int")})
        .select("text_id", "nodes", "tree", "node", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("text_id", "nodes", "tree", F.xxhash64("tree", "node", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
                (F.col("block") > F.col("other")).cast("int").alias("side"), (F.col("block") == F.col("other")).alias("alone"))
    )

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 1_000_000):
            hashed, at = word_runs(*text_bytes(b.column("text")))
            sets = [np.unique(hashed[a:z] >> np.uint64(16)) for a, z in zip(at, at[1:], strict=False)]
            packed = pa.array([np.ascontiguousarray(s.view(np.uint8).reshape(-1, 8)[:, :6]).tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), packed], ["text_id", "runs"])

    # Most texts are in no work at all. They are sorted out where they are; the join below drops what passes by mistake.
    needed = IdFilter(work.select("text_id").distinct())
    sets = given.select("doc_id", "text").where(needed.may_hold("doc_id")).mapInArrow(runs, "text_id long, runs binary").dropDuplicates(["text_id"])
    tasks = 8 * shuffle_partitions(docs.sparkSession)

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("task")
        task = group["task"].to_numpy()
        cuts = np.flatnonzero(np.diff(task, prepend=task[0] - 1, append=task[-1] + 1))
        out = []
        for a, z in zip(cuts, cuts[1:], strict=False):
            part = group.slice(a, z - a)
            ids, side, alone, tree = (part[c].to_numpy() for c in ("text_id", "side", "alone", "tree"))
            nodes = np.array(part["nodes"].to_pylist())
            sets = []
            for packed in part["runs"].to_pylist():
                wide = np.zeros((len(packed) // 6, 8), np.uint8)
                wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
                sets.append(wide.view(np.uint64).ravel())
            linked = _similar(sets, threshold)
            np.fill_diagonal(linked, False)
            for t in range(tree[0]):  # pairs that already met in an earlier tree are counted there
                linked &= nodes[:, t][:, None] != nodes[:, t]
            if not alone[0]:
                linked &= side[:, None] != side
            found = linked.any(1)
            out.append((ids[found], ids[_groups(linked)][found], linked.sum(1)[found]))
        parts = [np.concatenate(x).astype(np.int64) for x in zip(*out, strict=True)]
        return pa.table(dict(zip(("text_id", "group_id", "links"), parts, strict=True)))

    found = materialise(
        work.join(sets, "text_id").groupBy(F.pmod("task", F.lit(tasks)).alias("bucket"))
        .applyInArrow(compare, "text_id long, group_id long, links long")
    )
    groups = join_up(found.select("text_id", "group_id"))
    links = found.groupBy("text_id").agg(F.sum("links").alias("n_links"))
    verdicts = groups.join(links, "text_id")
    of_frequent = F.broadcast(verdicts.join(F.broadcast(frequent.select("text_id")), "text_id", "left_semi"))
    members = members.drop("nodes")
    linked = members.where("frequent").join(of_frequent, "text_id", "left").unionByName(
        members.where("NOT frequent").join(verdicts, "text_id", "left")).select(
        "doc_id", "text_id", F.coalesce("group_id", "text_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    alone = docs.where(F.col("doc_id").isNull() | F.col("text").isNull()).select(
        "doc_id", F.col("doc_id").alias("text_id"), F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return linked.unionByName(alone)


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays."""
    surplus = materialise(near_duplicates(docs, **options).where("doc_id <> class_id").select("doc_id").distinct())
    # Only documents that may be surplus are shuffled to be looked up; the others stay where they are.
    doubtful = IdFilter(surplus).may_hold("doc_id")
    return docs.where(~doubtful).unionByName(docs.where(doubtful).join(surplus, "doc_id", "left_anti"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group and number of similar texts of every document."""
    return near_duplicates(read_documents(spark, data_dir))
