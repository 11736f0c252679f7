"""Trips in catalog tables that reports read by name, and summaries that follow new loads.

Tables are stored by load, so a load can be recognised, repeated without effect, and read
without touching the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.parse import parse_stamp
from farebox.operators.cleaning import STANDARD, conform_extract
from farebox.sources.tables import read_table

LOAD = "load_id"


def content_id(df: DataFrame) -> str:
    """The same text for the same rows, in whatever order or files they come."""
    # Each cell goes in with its length or a mark for null, so that moving a value to another cell changes the row.
    texts = [F.col(f"`{c}`").cast("string") for c in df.columns]
    row = F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])
    hashed = F.xxhash64(row).cast("decimal(20,0)")
    n, total = df.agg(F.count("*"), F.coalesce(F.sum(hashed), F.lit(0))).first()
    return f"{n}-{total}"


def _add(rows: DataFrame, table: str, load: str, folder: str, *by: str) -> DataFrame:
    """The load's rows as read from ``table``, which gets them now unless it has some of them; a new table is kept at ``folder``."""
    spark = rows.sparkSession
    known = spark.catalog.tableExists(table)
    if not known or read_table(spark, table).where(F.col(LOAD) == load).isEmpty():
        writer = rows.withColumn(LOAD, F.lit(load)).write.mode("append").format("parquet").partitionBy(LOAD, *by)
        (writer if known else writer.option("path", folder)).saveAsTable(table)
    return read_table(spark, table).where(F.col(LOAD) == load).select(rows.columns)


def load_trips(extract: DataFrame, table: str, quarantine: str, folder: str) -> DataFrame:
    """Add an extract's typed trips to ``table`` by pickup date; return them as read from there.

    Rows without a pickup time go to ``quarantine`` with their text unchanged. Each
    table takes an extract in one commit and only once, so a load can be repeated,
    also after one that broke off.
    """
    load, stamped = content_id(extract), parse_stamp("tpeppickupdatetime").isNotNull()
    _add(extract.where(~stamped), quarantine, load, f"{folder}/quarantine")
    trips = conform_extract(extract.where(stamped)).select(*STANDARD, F.to_date("pickup_ts").alias("pickup_date"))
    # One file per date, or several for a busy one.
    return _add(trips.hint("rebalance", "pickup_date"), table, load, f"{folder}/trips", "pickup_date")


def add_trips(trips: DataFrame, table: str, folder: str) -> DataFrame:
    """Add typed trips to ``table`` as one load, unless it has them already; return them as read from there."""
    return _add(trips, table, content_id(trips), folder)


def loads(spark: SparkSession, table: str) -> set[str]:
    """The loads that ``table`` holds, from its list of partitions."""
    if not spark.catalog.tableExists(table):
        return set()
    listed = spark.sql("SHOW PARTITIONS IDENTIFIER(:table)", args={"table": table}).collect()
    return {r.partition.split("/")[0].split("=", 1)[1] for r in listed}


def follow(spark: SparkSession, table: str, summary: str, summarise: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Summarise the loads of ``table`` that ``summary`` lacks, and return all parts of the summary.

    ``summarise`` gets the rows of new loads only and must keep loads apart, by ``load_id``. A load is
    added in one commit, so an update that broke off can be repeated.
    """
    new = sorted(loads(spark, table) - loads(spark, summary))
    if new:
        parts = summarise(read_table(spark, table).where(F.col(LOAD).isin(new)))
        writer = parts.write.mode("append").format("parquet").partitionBy(LOAD)
        (writer if spark.catalog.tableExists(summary) else writer.option("path", folder)).saveAsTable(summary)
    return read_table(spark, summary)
