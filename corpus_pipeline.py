"""From raw documents to training tokens.

Keeps documents of good quality, one of each group of near duplicates, cuts passages
that repeat earlier documents, mixes the sources to their target weights and encodes
the result. Every stage is a function ``(spark, docs, data_dir) -> DataFrame`` whose
result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import read_documents
from farebox.llm.mixing import mixed_documents
from farebox.llm.near_duplicates import one_of_each
from farebox.llm.pieces import default_vocabulary, encode_texts
from farebox.llm.quality import good_documents
from farebox.llm.repeated_text import cut_documents
from farebox.sources.workspace import output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return good_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return cut_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the mix takes twice are there twice; those that it doesn't take are gone."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with ``piece_ids``, and whether these decode to the text exactly."""
    return encode_texts(docs, default_vocabulary()).withColumn("decodes", F.col("decoded").eqNullSafe(F.col("text"))).drop("decoded")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs, folder = read_documents(spark, data_dir), output_folder(spark, "corpus-pipeline")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
