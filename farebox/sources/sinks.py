"""Report and part-file writers.

Reports are small aggregates, so a single sorted file is affordable: the sort
itself is distributed (range partitioning), and only the final write of the
already ordered partitions runs in one task.

Nothing here deletes data. A report "replaces" an earlier one by being
written as a newer version folder under the same path; readers take the
newest version (:func:`latest_version`).
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _sort_keys(order_by) -> list[Column]:
    keys = []
    for key in order_by:
        keys.append(F.col(key).asc_nulls_last() if isinstance(key, str) else key)
    return keys


def write_parts(df: DataFrame, path: str, order_by=None) -> None:
    """Write headerless CSV part files to a new folder; fail if it exists.

    With ``order_by`` the parts are globally ordered: part 0 holds the first
    rows, and so on.
    """
    if order_by:
        df = df.orderBy(*_sort_keys(order_by))
    df.write.mode("errorifexists").csv(path, header=False)


def new_version() -> str:
    """A version folder name that sorts after every earlier one (UTC time, then a random tag)."""
    return "v" + _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def latest_version(spark: SparkSession, path: str, marker: str = "*") -> str | None:
    """The newest version folder under ``path`` holding files matching ``marker``, or None."""
    try:
        files = spark.read.text(f"{path.rstrip('/')}/v*/{marker}").inputFiles()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    versions = {m.group(1) for f in files if (m := re.search(r"/(v\d{8}T\d{12}-[0-9a-f]{8})/", f))}
    return f"{path.rstrip('/')}/{max(versions)}" if versions else None


def write_report(df: DataFrame, path: str, order_by=None) -> str:
    """Write exactly one CSV file with a header as a new version of the report at ``path``.

    The new version supersedes earlier ones; returns its folder.
    """
    df = df.repartition(1)  # one writer behind a parallel scan
    if order_by:
        df = df.sortWithinPartitions(*_sort_keys(order_by))
    folder = f"{path.rstrip('/')}/{new_version()}"
    df.write.mode("errorifexists").csv(folder, header=True)
    return folder


def write_by_hour(flow: DataFrame, path: str, rank_by: str, hour: str = "hour") -> None:
    """One CSV file per hour under ``path/hour=H``, busiest zone first.

    Rows are hashed on the hour so that each hour lands in exactly one task,
    then sorted within it; the number of files is the number of hours, not
    the number of partitions.
    """
    (
        flow.repartition(hour)
        .sortWithinPartitions(hour, F.col(rank_by).desc(), F.col(flow.columns[1]).asc_nulls_last())
        .write.mode("errorifexists")
        .partitionBy(hour)
        .csv(path, header=True)
    )


def compact_parts(spark: SparkSession, src: str, dst: str, schema: StructType, order_by) -> DataFrame:
    """Merge headerless part files into one sorted CSV with a header.

    The parts are read with a declared schema, so nothing is inferred and no
    header line is mistaken for data; the merged report is a new version at
    ``dst`` that supersedes earlier ones. Returns the merged rows as written.
    """
    parts = spark.read.schema(schema).csv(src, header=False)
    folder = write_report(parts, dst, order_by)
    return spark.read.schema(schema).csv(folder, header=True)
