"""Hourly counts that are published once, as soon as an hour is complete.

Rows arrive late and out of order, so an hour stays open until a row arrives that was
picked up ``delay`` hours or more after the hour's end. Then its counts are published and never
change. Rows that come even later are kept in a table of their own.

Every micro-batch writes new folders: the counts of the hours that are still open, those of
the hours it closed, and its late rows. It counts once its line in the log is written, last of all. A
batch that is delivered again after a stop finds its line and does nothing; one that broke off
before has none and is done anew. Only open hours are carried from batch to batch, so what a
batch reads doesn't grow with the stream.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.sources.sinks import new_version

COUNTS = "zone_id int, hour_start timestamp_ntz, n_trips long"
LATE = "zone_id int, pickup_ts timestamp_ntz, hour_start timestamp_ntz"
LOG = "batch long, newest timestamp_ntz, name string"


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows under ``folder``, none if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def _finished(spark: SparkSession, folder: str, part: str, schema: str) -> DataFrame:
    """What all finished batches wrote to ``part``."""
    rows = _read(spark, f"{folder}/{part}", f"{schema}, name string")
    return rows.join(_read(spark, f"{folder}/log", LOG), "name", "left_semi").drop("name")


def _closed(hour: Column, newest: datetime | None, delay: int) -> Column:
    """Whether an hour is complete once a pickup at ``newest`` (wall clock) has arrived."""
    end = hour + F.expr(f"INTERVAL '{delay + 1}' HOUR")
    return F.coalesce(end <= F.lit(newest and str(newest)).cast("timestamp_ntz"), F.lit(False))


def take_batch(rows: DataFrame, batch: int, folder: str, delay: int) -> None:
    """Count a batch of trips (``pu_zone``, ``pickup_ts``); does nothing if it was counted before."""
    spark = rows.sparkSession
    last = _read(spark, f"{folder}/log", LOG).orderBy(F.desc("batch")).first()
    if last and last.batch >= batch:
        return
    hour = F.to_date("pickup_ts").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("pickup_ts"))
    rows = rows.select(F.col("pu_zone").alias("zone_id"), "pickup_ts", hour.alias("hour_start")).persist()
    before = last and last.newest
    newest = max(filter(None, (before, rows.agg(F.max("pickup_ts")).first()[0])), default=None)
    late, name = _closed(F.col("hour_start"), before, delay), new_version()
    rows.where(late).write.parquet(f"{folder}/late/name={name}")
    counted = rows.where(~late).groupBy("zone_id", "hour_start").agg(F.count("*").alias("n_trips"))
    if last:
        counted = counted.unionByName(_read(spark, f"{folder}/open/name={last.name}", COUNTS)).groupBy("zone_id", "hour_start").agg(F.sum("n_trips").alias("n_trips"))
    counted = counted.persist()
    closed = _closed(F.col("hour_start"), newest, delay)
    counted.where(closed).write.parquet(f"{folder}/published/name={name}")
    counted.where(~closed).write.parquet(f"{folder}/open/name={name}")
    spark.createDataFrame([(batch, newest, name)], LOG).coalesce(1).write.mode("append").parquet(f"{folder}/log")
    for kept in (rows, counted):
        kept.unpersist()


def start_publishing(trips: DataFrame, folder: str, delay: int = 48, available_now: bool = True) -> StreamingQuery:
    """Start counting a stream of trips per zone and hour under ``folder``; continues there after a stop."""
    writer = trips.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(
        lambda rows, batch: take_batch(rows, batch, folder, delay))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def published(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of all closed hours: ``zone_id, hour_start, n_trips``."""
    return _finished(spark, folder, "published", COUNTS)


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The pickups that arrived after their hour had closed."""
    return _finished(spark, folder, "late", LATE)


def open_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The counts so far of the hours that are still open."""
    last = _read(spark, f"{folder}/log", LOG).orderBy(F.desc("batch")).first()
    return _read(spark, f"{folder}/open/name={last.name}" if last else f"{folder}/open", COUNTS)


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    """All trips per zone and hour once nothing more will arrive: ``zone_id, hour_start, n_trips, n_late``."""
    on_time = published(spark, folder).unionByName(open_hours(spark, folder)).withColumn("n_late", F.lit(0))
    late = late_rows(spark, folder).select("zone_id", "hour_start", F.lit(1).alias("n_trips"), F.lit(1).alias("n_late"))
    return on_time.unionByName(late).groupBy("zone_id", "hour_start").agg(F.sum("n_trips").alias("n_trips"), F.sum("n_late").cast("long").alias("n_late"))
