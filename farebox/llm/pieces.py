"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie.

A text gets a leading space, is split before each run of spaces, and every
distinct chunk is segmented into vocabulary pieces with the highest sum of log
scores. No piece holds a space after another character, so the chunks' best
segmentations join up to the text's. All chunks of a batch are worked on
together: the trie is walked from every byte at once, then the best score is
carried forward one byte position at a time.

A character without a piece of its own falls back to pieces for its bytes, so
every text can be encoded, and decoding gives the text back exactly. That
includes the whitespace marker itself (U+2581), which is encoded by its bytes.

Vocabularies built by merging store merge ranks instead of log probabilities; for
these the score of rank r is log(1 / r), the usual shape of word frequencies.

Defined results: a null text has null pieces and decodes to null; an empty text
has none. Input columns named like a result column are replaced.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from farebox.functions.workers import ship_package
from farebox.llm.common import read_documents, slices

MARKER = "▁"
CHUNK = re.compile(" +[^ ]*|[^ ]+")
END = 255  # ends a chunk; never part of UTF-8
WORK_BYTES = 50_000  # distinct chunk bytes segmented at once


class Vocabulary:
    """Pieces as bytes with log scores, and a double-array trie over them."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray, byte_ids: np.ndarray, usable: np.ndarray):
        self.pieces, self.byte_ids = pieces, byte_ids
        self.widths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.begins = np.cumsum(self.widths) - self.widths
        self.spelling = np.frombuffer(b"".join(pieces), np.uint8)
        self.longest = max((len(p) for p, ok in zip(pieces, usable, strict=True) if ok), default=1)
        self.longest = max(self.longest, 4)
        # Last two entries: a character spelled in bytes, and no piece at all.
        self.scores = np.append(scores, [scores[usable].min(initial=0.0) - 10.0, -np.inf])
        self.spelled, self.none = len(pieces), len(pieces) + 1
        self._build_trie([(p, i) for i, p in enumerate(pieces) if usable[i] and p])

    def _build_trie(self, entries: list[tuple[bytes, int]]) -> None:
        root: dict = {}
        for piece, i in entries:
            node = root
            for byte in piece:
                node = node.setdefault(byte, {})
            node[-1] = i
        size = 1024
        base, check, piece_at = [0] * size, [-1] * size, [self.none] * size
        check[0] = 0
        free, todo = 256, [(root, 0)]  # holes from 256 on can be filled by any byte
        while todo:
            node, state = todo.pop()
            piece_at[state] = node.get(-1, self.none)
            edges = [b for b in node if b >= 0]
            if not edges:
                continue
            low = min(edges)
            while check[free] >= 0:
                free += 1
            at = free - low
            while any(check[at + b] >= 0 for b in edges):
                at += 1
            if at + 512 > len(check):
                more = len(check)
                base, check, piece_at = base + [0] * more, check + [-1] * more, piece_at + [self.none] * more
            base[state] = at
            for b in edges:
                check[at + b] = state
                todo.append((node[b], at + b))
        self.base, self.check, self.piece_at = (np.array(x, np.int32) for x in (base, check, piece_at))

    @classmethod
    def restored(cls, state: dict) -> Vocabulary:
        """A vocabulary from its ``vars``, which travel to tasks without the class."""
        vocabulary = cls.__new__(cls)
        vars(vocabulary).update(state)
        return vocabulary

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read the pieces of a SentencePiece ``.model`` file."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        names = [model.id_to_piece(i) for i in ids]
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        usable = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids])
        pieces = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace(MARKER, " ").encode() if usable[i] else b""
                  for i, n in zip(ids, names, strict=True)]
        return cls(pieces, log_scores(np.array([model.get_score(i) for i in ids]), usable), byte_ids, usable)

    def segment(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all chunks in a row, and the offsets of each chunk's ids."""
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        starts = np.cumsum(np.append(0, sizes[:-1] + 1))
        flat = np.frombuffer(bytes([END]).join(chunks) + bytes([END] * (self.longest + 1)), np.uint8)
        n = int(starts[-1] + sizes[-1] + 1)
        # ending[e, d - 1]: the piece that covers the d bytes before e.
        ending = np.full((n + self.longest, self.longest), self.none, np.int32)
        at, state = np.arange(n), np.zeros(n, np.int32)
        for d in range(1, self.longest + 1):
            after = self.base[state] + flat[at + d - 1]
            alive = (self.check[after] == state) & (self.base[state] > 0) & (flat[at + d - 1] != END)
            at, state = at[alive], after[alive]
            if not len(at):
                break
            ending[at + d, d - 1] = self.piece_at[state]
        first = np.flatnonzero((flat[:n] & 0xC0 != 0x80) & (flat[:n] != END))
        lead = flat[first]
        width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        bare = ending[first + width, width - 1] == self.none
        ending[(first + width)[bare], (width - 1)[bare]] = self.spelled

        best, chosen = np.full(n + self.longest, -np.inf), np.zeros(n, np.int64)
        best[starts] = 0.0
        longest_first = np.argsort(-sizes, kind="stable")
        back = np.arange(1, self.longest + 1)
        left = len(chunks)
        for p in range(1, int(sizes.max(initial=0)) + 1):
            while sizes[longest_first[left - 1]] < p:
                left -= 1 if left < 64 else int(np.sum(sizes[longest_first[:left]] < p))
            end = starts[longest_first[:left]] + p
            reach = best[np.maximum(end[:, None] - back, 0)] + self.scores[ending[end]]
            pick = reach.argmax(1)
            best[end], chosen[end] = reach[np.arange(left), pick], pick + 1

        # Walk back from each chunk's end; a spelled character gives one piece per byte.
        chunk, end = np.arange(len(chunks)), starts + sizes
        owner, place, ids = [], [], []
        while True:
            open_ = end > starts[chunk]
            chunk, end = chunk[open_], end[open_]
            if not len(end):
                break
            width = chosen[end]
            piece = ending[end, width - 1]
            whole = piece != self.spelled
            spelled = np.flatnonzero(~whole)
            where = np.repeat(end[spelled] - width[spelled], width[spelled]) + _count_up(width[spelled])
            owner += [chunk[whole], np.repeat(chunk[spelled], width[spelled])]
            place += [(end - width)[whole], where]
            ids += [piece[whole], self.byte_ids[flat[where]]]
            end = end - width
        if not ids:
            return np.zeros(0, np.int32), np.zeros(len(chunks) + 1, np.int64)
        owner, ids = np.concatenate(owner), np.concatenate(ids)
        order = np.argsort(np.concatenate(place), kind="stable")
        return ids[order].astype(np.int32), np.append(0, np.cumsum(np.bincount(owner, minlength=len(chunks))))

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Piece ids of each text."""
        index: dict[str, int] = {}
        used = [[index.setdefault(c, len(index)) for c in CHUNK.findall(" " + t)] if t else [] for t in texts]
        chunks = [c.encode() for c in index]
        groups, size = [0], 0
        for k, c in enumerate(chunks):
            size += len(c)
            if size > WORK_BYTES:
                groups.append(k + 1)
                size = 0
        if groups[-1] < len(chunks):
            groups.append(len(chunks))
        parts = [self.segment(chunks[a:b]) for a, b in zip(groups, groups[1:], strict=False)]
        ids = np.concatenate([np.zeros(0, np.int32), *[p for p, _ in parts]])
        counts = np.concatenate([np.zeros(0, np.int64), *[np.diff(o) for _, o in parts]])
        starts = np.cumsum(counts) - counts
        words = np.fromiter((w for u in used for w in u), np.int64)
        lengths = counts[words]
        per_text = np.add.reduceat(np.append(lengths, 0), np.cumsum([0, *map(len, used)])[:-1]) if texts else np.zeros(0, np.int64)
        per_text[[not u for u in used]] = 0
        values = ids[np.repeat(starts[words], lengths) + _count_up(lengths)]
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_text)), pa.int32()), pa.array(values),
                                        mask=pa.array([t is None for t in texts], pa.bool_()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of piece ids; undoes :meth:`encode` exactly."""
        ids = ids.cast(pa.large_list(pa.int32()))
        offsets = ids.offsets.to_numpy()
        pieces = ids.values.to_numpy()[offsets[0] : offsets[-1]]
        widths = self.widths[pieces]
        flat = self.spelling[np.repeat(self.begins[pieces], widths) + _count_up(widths)]
        ends = np.append(0, np.cumsum(widths))[offsets - offsets[0]]
        filled = ends[1:] > ends[:-1]
        shown = np.ones(len(flat), bool)
        shown[ends[:-1][filled]] = False  # the space put before every text
        ends = ends - np.append(0, np.cumsum(filled))
        texts = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(flat[shown]))
        return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.large_string())).cast(pa.string())


def _count_up(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... for each length, in a row."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def log_scores(stored: np.ndarray, usable: np.ndarray) -> np.ndarray:
    """The stored scores if they are log probabilities; merge ranks become log(1 / rank)."""
    own = stored[usable]
    if not len(own) or (own != np.round(own)).any():
        return stored
    scores = np.zeros(len(stored))
    scores[np.flatnonzero(usable)[np.argsort(-own, kind="stable")]] = -np.log(np.arange(1, len(own) + 1))
    return scores


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``piece_ids`` and ``decoded``, the text that these give back, to documents."""
    ship_package()
    shared = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    kept = docs.drop("piece_ids", "decoded")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.restored(shared.value)
        for b in slices(batches, "text", 1_000_000):
            ids = vocabulary.encode(b.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*b.columns, ids, vocabulary.decode(ids)], [*b.schema.names, "piece_ids", "decoded"])

    added = {"piece_ids": F.array().cast("array<int>"), "decoded": F.lit("").cast("string")}
    return kept.mapInArrow(encode, StructType([StructField(f.name, f.dataType) for f in kept.withColumns(added).schema]))


def default_vocabulary() -> Vocabulary:
    """The 32k vocabulary in ``TOKENIZER_DIR``."""
    return Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every document, and the text they decode to."""
    encoded = encode_texts(read_documents(spark, data_dir).select("doc_id", "text"), default_vocabulary())
    return encoded.select("doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"), "piece_ids", "decoded")
