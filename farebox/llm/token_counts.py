"""Counting the tokens of a byte-level BPE tokenizer without encoding most of the text.

Such a tokenizer first splits a text into pre-tokens (words with their leading
space, digit runs, punctuation) and then merges each one's bytes into tokens.
Most pre-tokens are a single token in the end. Which ones is proved once, before
the job starts, by encoding every string of the vocabulary: those that come out
as one token are counted by looking them up, and only the rest is merged.

Defined results: a null text counts as empty and has no tokens; strings of
special tokens inside a text count as the tokenizer counts them by default, as
one token. Columns of the input named like a result column are replaced.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.workers import ship_package
from farebox.llm.common import read_documents, slices

# How byte-level BPE splits text: contractions, words, digits, other signs, white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 500_000  # merged pre-tokens that a task keeps at most


def whole_tokens(tokenizer) -> frozenset[str]:
    """The vocabulary's strings that are encoded alone as exactly one token."""
    from tokenizers import decoders

    readable = decoders.ByteLevel()
    encode = tokenizer.model.tokenize
    return frozenset(readable.decode([t]) for t in tokenizer.get_vocab(with_added_tokens=False) if len(encode(t)) == 1
                     and "�" not in readable.decode([t]))


class TokenCounter:
    """Counts one text at a time; ``definition`` is the tokenizer's JSON text."""

    def __init__(self, definition: str, whole: frozenset[str]):
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_str(definition)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.split = regex.compile(PRE_TOKEN).findall
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        self.whole, self.merged = whole, {}

    def merged_count(self, pre_token: str) -> int:
        n = self.merged.get(pre_token)
        if n is None:
            if len(self.merged) >= REMEMBERED:
                self.merged.clear()
            n = self.merged[pre_token] = len(self.merge(self.as_bytes(pre_token)[0][0]))
        return n

    def __call__(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        n = len(parts) - 1
        for part in parts:
            found = self.split(part)
            rest = [p for p in found if p not in self.whole]
            n += len(found) - len(rest) + sum(map(self.merged_count, rest))
        return n


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to documents."""
    from tokenizers import Tokenizer

    ship_package()
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    known = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))
    kept = docs.drop("n_bytes", "n_tokens", "over_limit")
    rest = [c for c in kept.columns if c != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*known.value)
        for b in slices(batches, "text"):
            n = pa.array([counter(t) if t else 0 for t in b.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*map(b.column, rest), b.column("n_bytes"), n], [*rest, "n_bytes", "n_tokens"])

    sized = kept.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    schema = sized.drop("text").withColumn("n_tokens", F.lit(0).cast("long")).schema
    return sized.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
