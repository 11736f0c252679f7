"""Removing repeated passages: common-prefix intervals over a distributed suffix array.

A byte goes if it is covered by a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Strings are judged on the texts as given.

A suffix array of the whole corpus would hold one entry per byte. Here only suffixes
that start at *anchors* are sorted. An anchor is a position whose next ``SEED`` bytes
hash lowest within some string of ``LENGTH`` bytes. The choice depends on the string
alone, so wherever a string occurs, it has its anchor at the same place in it.

1. Anchors are dealt by seed hash; those seen in one document only are dropped.
2. For the others, the bytes around the anchor (everything a string with that anchor
   can span) are dealt by the same hash and sorted by what follows the anchor.
   Surroundings without any shared string of ``LENGTH`` bytes are sorted out.
3. A scan with a stack finds the intervals of suffixes with a common prefix, nested by
   its length. Within each, the same scan over what precedes the anchors tells which
   members also agree to the left, and how far. Where members differ on both sides,
   they are a maximal repeat; those of all but its earliest document are cut.

:func:`repeat_groups` lists the maximal repeats with all their occurrences, the first
ones included.

Equal surroundings are compared once per task before they travel, so a passage that
very many documents share costs one entry per task, not per document.

Defined results: a null text counts as empty; texts shorter than ``LENGTH`` bytes
stay whole; a row without id is neither cut nor a reason to cut others; rows with
equal ids count as one document. Cutting may split a character: ``kept_text`` of
:func:`without_repeats` drops what is left of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from farebox.functions.workers import ship_package
from farebox.llm.common import (
    BYTE_CODES,
    STEP,
    STEP_BACK,
    dealt,
    materialise,
    mixed,
    pack,
    powers,
    read_documents,
    restored,
    set_aside,
    shuffle_partitions,
    slices,
    text_bytes,
    unpack,
)

LENGTH = 50  # bytes of a repeat
SEED = 16  # bytes that pick an anchor
BEFORE = LENGTH - SEED  # most bytes of a string before its anchor
NOTHING = 255  # fills up surroundings beyond a text's ends; never part of UTF-8


def _over_runs(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        x = pick(x[:-reach], x[reach:])
        reach *= 2
    return pick(x[: len(x) - (width - reach)], x[width - reach :]) if width > reach else x


def anchors(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors of all strings of ``LENGTH`` bytes within the texts, and their seeds' hashes."""
    n = len(flat)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(BYTE_CODES[flat] * powers(STEP, n), dtype=np.uint64))
    hashed = mixed((sums[SEED:] - sums[:-SEED]) * powers(STEP_BACK, n - SEED + 1))
    least = _over_runs(hashed, BEFORE + 1, np.minimum)
    across = (offsets[1:-1, None] - np.arange(1, LENGTH)).ravel()  # strings that would cross from text to text
    least[across[(across >= 0) & (across < len(least))]] = 0
    edge = np.zeros(BEFORE, np.uint64)
    found = np.flatnonzero(hashed == _over_runs(np.concatenate([edge, least, edge]), BEFORE + 1, np.maximum))
    return found, hashed[found]


def _to_documents(doc: np.ndarray, *columns: np.ndarray, buckets: int) -> pa.Table:
    """Values on their way to their documents, packed by the documents' bucket."""
    columns = [c.astype(np.uint32) for c in columns]
    parts = [(k, pack(doc[r], *[c[r] for c in columns])) for k, r in dealt(mixed(doc.view(np.uint64)), buckets)]
    return pa.table({"bucket": pa.array([k for k, _ in parts], pa.int32()), "payload": pa.array([p for _, p in parts], pa.binary())})


def _per_document(sent: DataFrame, width: int) -> DataFrame:
    """doc_id and ``places`` (packed values, ``width`` columns) from what :func:`_to_documents` made."""

    def gather(group: pa.Table) -> pa.Table:
        doc, *columns = unpack(group["payload"].to_pylist(), (np.int64, 1), *[(np.uint32, 1)] * width)
        order = np.argsort(doc, kind="stable")
        doc, values = doc[order], np.stack([c[order] for c in columns], axis=1)
        cuts = np.append(np.flatnonzero(np.append(True, doc[1:] != doc[:-1])[: len(doc)]), len(doc))
        ends = pa.py_buffer((cuts * values.itemsize * width).astype(np.int32))
        return pa.table({"doc_id": doc[cuts[:-1]],
                         "places": pa.BinaryArray.from_buffers(pa.binary(), len(cuts) - 1, [None, ends, pa.py_buffer(values)])})

    return sent.groupBy("bucket").applyInArrow(gather, "doc_id long, places binary")


def surroundings(flat: np.ndarray, offsets: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """What follows each anchor, then what precedes it read backwards: one row of bytes per anchor."""
    steps = np.concatenate([np.arange(LENGTH), -np.arange(1, BEFORE + 1)])
    place = at[:, None] + steps
    outside = (place < offsets[row][:, None]) | (place >= offsets[row + 1][:, None])
    out = flat[np.clip(place, 0, len(flat) - 1)]
    out[outside] = NOTHING
    return out


def _in_order(around: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Order of the surroundings by content, equal ones by document."""
    wide = np.zeros((len(around), -(-around.shape[1] // 8) * 8), np.uint8)
    wide[:, : around.shape[1]] = around
    return np.lexsort([doc, *wide.view(">u8").astype(np.uint64).T[::-1]])


def _whole(around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of text before and after each anchor."""
    return (around[:, LENGTH:] != NOTHING).sum(1), (around[:, :LENGTH] != NOTHING).sum(1)


def intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Runs (start, end, depth) of sorted strings whose common prefix is ``depth``, at least ``least``, and longer for no wider run.

    ``common`` holds the length of the prefix that each string shares with the one before it.
    """
    stack: list[tuple[int, int]] = []
    for end, depth in enumerate([*common[1:], -1], 1):
        start = end - 1
        while stack and stack[-1][1] > depth:
            start, inner = stack.pop()
            if inner >= least:
                yield start, end, inner
        if not stack or stack[-1][1] < depth:
            stack.append((start, depth))


def _common(strings: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How long a prefix each of the sorted strings shares with the one before it."""
    same = strings[1:] == strings[:-1]
    shared = np.where(same.all(1), strings.shape[1], same.argmin(1))
    return np.append(0, np.minimum(shared, np.minimum(length[1:], length[:-1])))


def maximal_repeats(around: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    """Rows that share a string of at least ``LENGTH`` bytes, and how far it reaches before and after their anchors.

    ``around`` holds different surroundings in order. The string is the longest for these
    rows: they differ, or the surroundings end, on either side of it.
    """
    before, after = _whole(around)
    common = _common(around[:, :LENGTH], after)
    backwards = around[:, LENGTH:]
    rank = np.empty(len(around), np.int64)
    rank[_in_order(backwards, np.zeros(len(around), np.int64))] = np.arange(len(around))
    for start, end, follows in intervals(common.tolist(), SEED):
        rows = start + np.argsort(rank[start:end])
        for a, z, precedes in intervals(_common(backwards[rows], before[rows]).tolist(), LENGTH - follows):
            group = rows[a:z]
            if common[group.min() + 1 : group.max() + 1].min() == follows:  # otherwise a longer string has the same rows
                yield group, precedes, follows


def _with_shared_strings(around: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which of the ordered surroundings have a string of ``LENGTH`` bytes in common with another document's."""
    before, after = _whole(around)
    common = _common(around[:, :LENGTH], after)
    left, found = np.zeros(len(doc), np.uint64), np.zeros(len(doc), bool)
    for back in range(BEFORE + 1):  # strings that start ``back`` bytes before the anchor
        if back:
            left = mixed(left * np.uint64(STEP) + BYTE_CODES[around[:, LENGTH + back - 1]])
        inside = np.flatnonzero((before >= back) & (after >= LENGTH - back))
        if len(inside) < 2:
            continue
        key = mixed(left[inside] ^ mixed(np.cumsum(common < LENGTH - back).astype(np.uint64)[inside]))
        by_key = np.lexsort((doc[inside], key))
        rows, key = inside[by_key], key[by_key]
        cuts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        ends = np.append(cuts[1:], len(rows))
        found[rows[np.repeat(doc[rows[cuts]] != doc[rows[ends - 1]], ends - cuts)]] = True
    return found


def repeats(around: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows with repeated bytes, and how far these reach before and after the row's anchor."""
    order = _in_order(around, doc)
    around, doc = around[order], doc[order]
    differs = np.append(True, (around[1:] != around[:-1]).any(1))
    first = np.flatnonzero(differs)
    before, after = _whole(around)

    # Equal surroundings: all but the earliest document's are repeats as a whole.
    content = np.cumsum(differs) - 1
    later = doc > doc[first][content]
    again = later & (before + after >= LENGTH)

    # Each content's earliest document is left. It may hold the content more than once; one of these places is compared for all.
    furthest, reach = np.full(len(first), -1), np.zeros(len(first), np.int64)
    around, earliest, left = around[first], doc[first], np.arange(len(first))
    near = np.append(False, (around[1:, :SEED] == around[:-1, :SEED]).all(1))
    near[:-1] |= near[1:]
    around, earliest, left = around[near], earliest[near], left[near]
    shared = _with_shared_strings(around, earliest)
    around, earliest, left = around[shared], earliest[shared], left[shared]
    if len(left):
        # All ranges of a row hold its anchor, so together they are one range.
        for group, precedes, follows in maximal_repeats(around):
            cut = left[group[earliest[group] > earliest[group].min()]]
            furthest[cut] = np.maximum(furthest[cut], precedes)
            reach[cut] = np.maximum(reach[cut], follows)
    hit = ~later & (furthest[content] >= 0)
    return (np.concatenate([order[again], order[hit]]), np.concatenate([before[again], furthest[content[hit]]]),
            np.concatenate([after[again], reach[content[hit]]]))


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """doc_id and ``places``: packed positions of anchors whose seeds several documents have."""
    ship_package()
    buckets = 2 * shuffle_partitions(docs.sparkSession)

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 1_000_000):
            flat, offsets = text_bytes(b.column("text"))
            at, hashed = anchors(flat, offsets)
            row = np.searchsorted(offsets, at, "right") - 1
            doc, place = b.column("doc_id").to_numpy()[row], (at - offsets[row]).astype(np.uint32)
            parts = [(k, pack((hashed[r] >> np.uint64(32)).astype(np.uint32), doc[r], place[r])) for k, r in dealt(hashed, buckets)]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts], pa.int32()), pa.array([p for _, p in parts], pa.binary())],
                                             ["bucket", "payload"])

    def shared_anchors(group: pa.Table) -> pa.Table:
        hashed, doc, place = unpack(group["payload"].to_pylist(), (np.uint32, 1), (np.int64, 1), (np.uint32, 1))
        order = np.lexsort((doc, hashed))
        hashed, doc, place = hashed[order], doc[order], place[order]
        cuts = np.flatnonzero(np.append(True, hashed[1:] != hashed[:-1]))
        several = doc[cuts] != doc[np.append(cuts[1:], len(doc)) - 1]
        kept = np.repeat(several, np.diff(np.append(cuts, len(doc))))
        return _to_documents(doc[kept], place[kept], buckets=buckets)

    packed = "bucket int, payload binary"
    return _per_document(docs.mapInArrow(find_anchors, packed).groupBy("bucket").applyInArrow(shared_anchors, packed), 1)


def _anchors_around(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Surroundings, document and place of every listed anchor of the texts, and its seed's hash."""
    flat, offsets = text_bytes(batch.column("text"))
    places = [np.frombuffer(p, np.uint32) for p in batch.column("places").to_pylist()]
    row = np.repeat(np.arange(batch.num_rows), [len(p) for p in places])
    at = np.concatenate(places).astype(np.int64) + offsets[row]
    around = surroundings(flat, offsets, row, at)
    seeds = np.ascontiguousarray(around[:, :SEED]).view(np.uint64)
    return around, batch.column("doc_id").to_numpy()[row], at - offsets[row], mixed(seeds[:, 0] ^ mixed(seeds[:, 1]))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """doc_id and ``places``: packed (start, end) byte ranges that repeat an earlier document."""
    ship_package()
    buckets = 2 * shuffle_partitions(docs.sparkSession)

    def find_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 3_000_000):  # more at once packs better and meets more equals
            around, doc, place, hashed = _anchors_around(b)
            # Of equal surroundings in this task only the earliest document's travel; the others are repeats already.
            order = _in_order(around, doc)
            new = np.append(True, (around[order][1:] != around[order][:-1]).any(1))
            own = doc[order] > doc[order][new][np.cumsum(new) - 1]
            again, sent = order[own], order[~own]
            before, after = _whole(around[again])
            again, before, after = (x[before + after >= LENGTH] for x in (again, before, after))
            known = _to_documents(doc[again], place[again] - before, place[again] + after, buckets=buckets)
            parts = [(k, pack(around[r], doc[r], place[r].astype(np.uint32)))
                     for k, r in ((k, sent[r]) for k, r in dealt(hashed[sent], buckets))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in parts], pa.int32()), pa.array([p for _, p in parts], pa.binary()),
                 pa.array([False] * len(parts), pa.bool_())], ["bucket", "payload", "known"])
            yield from known.append_column("known", pa.array([True] * len(known), pa.bool_())).to_batches()

    def compare(group: pa.Table) -> pa.Table:
        known = group.filter(group["known"]).select(["bucket", "payload"])
        around, doc, place = unpack(group.filter(pc.invert(group["known"]))["payload"].to_pylist(),
                                     (np.uint8, LENGTH + BEFORE), (np.int64, 1), (np.uint32, 1))
        if not len(doc):
            return known
        row, before, after = repeats(around, doc)
        return pa.concat_tables([known, _to_documents(doc[row], place[row] - before, place[row] + after, buckets=buckets)])

    packed = "bucket int, payload binary"
    around = docs.join(_shared_anchors(docs), "doc_id").mapInArrow(find_surroundings, f"{packed}, known boolean")
    return _per_document(around.groupBy("bucket").applyInArrow(compare, packed), 2)


def repeat_groups(docs: DataFrame) -> DataFrame:
    """Passages that several documents have: one row per occurrence (group_id, doc_id, start_byte, end_byte), first ones included.

    A passage is as long as all its occurrences agree, up to the surroundings of an
    anchor (84 bytes). A longer one is listed as several passages that overlap.
    """
    ship_package()
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    buckets = 2 * shuffle_partitions(docs.sparkSession)

    def list_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 1_000_000):
            around, doc, place, hashed = _anchors_around(b)
            yield pa.RecordBatch.from_arrays(
                [pa.array((hashed % np.uint64(buckets)).astype(np.int32)), pa.array([r.tobytes() for r in around], pa.binary()), pa.array(doc), pa.array(place)],
                ["bucket", "around", "doc_id", "place"])

    def name_groups(group: pa.Table) -> pa.Table:
        contents = sorted(group["around"].to_pylist())
        around = np.frombuffer(b"".join(contents), np.uint8).reshape(len(contents), -1)
        before, after = _whole(around)
        alone = ((np.array([k]), int(before[k]), int(after[k])) for k in np.flatnonzero(before + after >= LENGTH))
        out = []
        for rows, precedes, follows in (*alone, *maximal_repeats(around)):
            row = around[rows[0]]
            passage = np.concatenate([row[LENGTH : LENGTH + precedes][::-1], row[:follows]])
            # Only if the passage itself picks the anchor, all its occurrences have it.
            if precedes in anchors(passage, np.array([0, len(passage)]))[0]:
                name = int.from_bytes(hashlib.sha256(passage.tobytes()).digest()[:8], "big", signed=True)
                out += [(name, contents[k], precedes, follows) for k in rows]
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.binary(), pa.int64(), pa.int64()], strict=True)],
                        ["group_id", "around", "precedes", "follows"])

    found = materialise(docs.join(_shared_anchors(docs), "doc_id").mapInArrow(list_occurrences, "bucket int, around binary, doc_id long, place long"))
    groups = found.select("bucket", "around").distinct().groupBy("bucket").applyInArrow(
        name_groups, "group_id long, around binary, precedes long, follows long")
    occurrences = materialise(groups.join(found, "around").select(
        "group_id", "doc_id", (F.col("place") - F.col("precedes")).alias("start_byte"), (F.col("place") + F.col("follows")).alias("end_byte")).distinct())
    several = occurrences.groupBy("group_id").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z").select("group_id")
    return occurrences.join(several, "group_id")


def joined(places: bytes | None) -> np.ndarray:
    """Packed ranges as sorted rows (start, end) that neither overlap nor touch."""
    ranges = np.frombuffer(places or b"", np.uint32).reshape(-1, 2).astype(np.int64)
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    reach = np.maximum.accumulate(ranges[:, 1])
    new = np.append(True, ranges[1:, 0] > reach[:-1])[: len(ranges)]
    return np.stack([ranges[new, 0], reach[np.append(new[1:], True)[: len(ranges)]]], axis=1)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents with n_bytes, n_removed, n_spans, kept_sha256 and kept_text in place of their text.

    Columns of the input that have one of these names are replaced.
    """
    ship_package()
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text", "places")
    rest = [c for c in docs.columns if c != "text"]
    given = docs.where(F.col("doc_id").isNotNull())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            out = []
            for text, places in zip(b.column("text").to_pylist(), b.column("places").to_pylist(), strict=True):
                data, ranges, kept, at = (text or "").encode(), joined(places), [], 0
                for start, end in ranges:
                    kept.append(data[at:start])
                    at = end
                left = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(left), len(ranges), hashlib.sha256(left).hexdigest(),
                            None if text is None else left.decode("utf-8", "ignore")))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [*[pa.int64()] * 3, pa.string(), pa.string()], strict=True)]
            yield pa.RecordBatch.from_arrays([*map(b.column, rest), *columns],
                                             [*rest, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    # Both joins with the texts read the same columns, so that Spark shuffles the texts once.
    unnamed = docs.where(F.col("doc_id").isNull()).withColumn("places", F.lit(None).cast("binary"))
    ranged = given.join(repeated_ranges(given), "doc_id", "left").select(*docs.columns, "places").unionByName(unnamed)
    number, text = F.lit(0).cast("long"), F.lit("").cast("string")
    schema = docs.drop("text").withColumns({"n_bytes": number, "n_removed": number, "n_spans": number, "kept_sha256": text, "kept_text": text})
    return ranged.mapInArrow(cut, StructType([StructField(f.name, f.dataType) for f in schema.schema]))


def cut_documents(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from ``text``; ``n_chars``, if there, follows."""
    left = without_repeats(set_aside(docs, "doc_id", "text"))
    return left.select(restored(left.select("doc_id"), docs.columns, text=F.col("kept_text"), n_chars=F.char_length("kept_text").cast("long")))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are cut."""
    return without_repeats(read_documents(spark, data_dir).select("doc_id", "text")).drop("kept_text")
