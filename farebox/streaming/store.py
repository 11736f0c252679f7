"""Keyed result tables fed by streaming aggregations.

A streaming aggregation in ``update`` mode emits, every micro-batch, the
full current value of each key that changed. :func:`run_keyed` appends those
rows with their batch id to a change log, and :func:`current` reads the
table back as the latest row per key -- a table updated in place per key.

Progress and aggregation state live in the query's checkpoint, so a stopped
query resumes where it left off without losing or double-counting rows. If a
batch is replayed after a failure, its rows are the same full values again,
so taking the latest row per key stays exact. No watermark is set: a late
row still updates its key.

The change log is partitioned by batch id. :func:`snapshot` folds it into a
full table as of the latest batch; readers then take that snapshot plus only
the later batches (partition pruning skips the rest), so reading stays
proportional to the number of keys, not to the number of batches.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from farebox.sources.sinks import new_version

BATCH_COL = "_batch_id"


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet",
                files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Rows of files arriving in ``folder`` with a declared schema.

    ``pattern`` picks files, or tables stored as folders of part files, by name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.format(fmt).load(f"{folder.rstrip('/')}/{pattern}")


def start_keyed(aggregated: DataFrame, folder: str, name: str | None = None, available_now: bool = True,
                keys: Sequence[str] = (), snapshot_every: int = 50) -> StreamingQuery:
    """Start writing an aggregation's updates to the change log under ``folder``.

    ``folder/checkpoint`` holds progress and state; ``folder/changes`` the
    change log. With ``available_now`` the query processes what has arrived,
    in as many micro-batches as the source allows, then stops. Given the
    result's ``keys``, every ``snapshot_every``-th batch also takes a snapshot.
    """
    changes, schema = f"{folder}/changes", aggregated.schema

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(
            BATCH_COL
        ).parquet(changes)
        if keys and (batch_id + 1) % snapshot_every == 0:
            snapshot(batch.sparkSession, folder, keys, schema)

    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.foreachBatch(append)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _latest_snapshot(spark: SparkSession, folder: str) -> tuple[str | None, int]:
    """Path and batch id of the newest complete snapshot, or (None, -1).

    ``complete`` lists the snapshots whose files were all written; a
    half-written one isn't in it.
    """
    try:
        newest = spark.read.schema("upto long, name string").parquet(f"{folder}/complete").orderBy(F.desc("upto")).first()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        newest = None
    return (f"{folder}/snapshots/{newest.name}", newest.upto) if newest else (None, -1)


def current(spark: SparkSession, folder: str, keys: Sequence[str], schema: StructType,
            upto: int | None = None) -> DataFrame:
    """The result table: for each key, its row from the latest batch that touched it.

    ``schema`` is the aggregation's output schema (keys and values); later
    batches than ``upto``, if given, are left out.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    full = StructType(schema.fields + [StructField(BATCH_COL, LongType())])
    snap_path, snap_id = _latest_snapshot(spark, folder)
    parts = []
    if snap_path is not None:
        parts.append(spark.read.schema(full).parquet(snap_path))
    try:
        changes = spark.read.schema(full).parquet(f"{folder}/changes")
        changes = changes.filter(F.col(BATCH_COL) > snap_id)
        parts.append(changes if upto is None else changes.filter(F.col(BATCH_COL) <= upto))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    if not parts:
        return spark.createDataFrame([], schema)
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def snapshot(spark: SparkSession, folder: str, keys: Sequence[str], schema: StructType) -> int:
    """Fold the change log into a snapshot as of its latest batch; returns that batch id.

    The snapshot is written to a new folder under ``snapshots`` and used by
    readers once it is listed as complete; nothing is deleted.
    """
    full = StructType(schema.fields + [StructField(BATCH_COL, LongType())])
    try:
        last = spark.read.schema(full).parquet(f"{folder}/changes").agg(F.max(BATCH_COL)).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return -1
    _, snap_id = _latest_snapshot(spark, folder)
    if last is None or last <= snap_id:
        return snap_id
    table = current(spark, folder, keys, schema, upto=last)  # batches that arrive from now on are for the next one
    name = new_version()
    table.withColumn(BATCH_COL, F.lit(last).cast("bigint")).write.parquet(f"{folder}/snapshots/{name}")
    done = spark.range(1).select(F.lit(last).cast("bigint").alias("upto"), F.lit(name).alias("name"))
    done.coalesce(1).write.mode("append").parquet(f"{folder}/complete")
    return last


def batches_since_snapshot(spark: SparkSession, folder: str) -> int:
    """Number of change-log batches newer than the latest snapshot (from the file listing)."""
    _, snap_id = _latest_snapshot(spark, folder)
    try:
        files = spark.read.parquet(f"{folder}/changes").inputFiles()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return 0
        raise
    ids = {int(m.group(1)) for f in files if (m := re.search(rf"/{BATCH_COL}=(\d+)/", f))}
    return sum(1 for i in ids if i > snap_id)


def run_keyed(aggregated: DataFrame, folder: str, keys: Sequence[str], snapshot_every: int = 50) -> DataFrame:
    """Process everything that has arrived, then return the current result table.

    Once ``snapshot_every`` batches have accumulated since the latest
    snapshot, a new snapshot is written, so reading the table stays cheap
    however long the stream runs.
    """
    spark = aggregated.sparkSession
    query = start_keyed(aggregated, folder)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if snapshot_every and batches_since_snapshot(spark, folder) >= snapshot_every:
        snapshot(spark, folder, keys, aggregated.schema)
    return current(spark, folder, keys, aggregated.schema)
