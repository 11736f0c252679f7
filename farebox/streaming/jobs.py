"""Streaming forms of the zone flow, route, hotspot, payment and demand reports.

Each ``*_updates`` function turns a stream of raw rows into a stateful
aggregation; each job function of ``(spark, data_dir)`` consumes the table
files of ``data_dir`` as a stream, processes every row that has arrived and
returns the current result table. To keep a report running, call
:func:`farebox.streaming.store.start_keyed` with ``available_now=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.binning import RATIO_BINS
from farebox.operators import demand, payments
from farebox.operators.cleaning import conform_extract, conform_trips, drop_incomplete, valid_payments
from farebox.plans.flows import WINDOW_END, WINDOW_START
from farebox.sources.tables import TRIP_EXTRACT_SCHEMA, TRIP_TABLE_SCHEMA
from farebox.sources.workspace import output_folder
from farebox.streaming import closing
from farebox.streaming.store import file_stream, run_keyed


# Files taken per micro-batch: small enough to keep batches steady, large enough to work off a backlog.
FILES_PER_BATCH = 100


def trip_rows(spark: SparkSession, folder: str, pattern: str = "yellow_trips*.parquet",
              files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Typed trip rows arriving as files, under the standard names."""
    return conform_trips(file_stream(spark, folder, TRIP_TABLE_SCHEMA, pattern, files_per_batch))


def extract_rows(spark: SparkSession, folder: str, pattern: str = "trip_extract*.parquet",
                 files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Text extract rows arriving as files, parsed (zone ids as digit strings)."""
    return conform_extract(file_stream(spark, folder, TRIP_EXTRACT_SCHEMA, pattern, files_per_batch), signed_ids=False)


def zone_flow_by_hour_updates(t: DataFrame) -> DataFrame:
    return demand.zone_flow_by_hour(t)


def routes_by_pickup_hour_updates(t: DataFrame) -> DataFrame:
    return demand.routes_by(t, "hour", "pickup")


def dropoff_hotspots_by_month_updates(t: DataFrame) -> DataFrame:
    return demand.hotspots_by(demand.hotspot_input(t, "dropoff"), "month", "dropoff")


def distance_by_payment_updates(t: DataFrame) -> DataFrame:
    return payments.distance_by_payment(valid_payments(t))


def tip_ratio_histogram_updates(t: DataFrame) -> DataFrame:
    return payments.tip_ratio_histogram(valid_payments(t), RATIO_BINS)


def zone_flow_between_updates(t: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END,
                              prefilter: bool = False) -> DataFrame:
    return demand.zone_flow_between(t, start, end, prefilter)


def daily_pickup_counts_updates(t: DataFrame) -> DataFrame:
    """Pickups per (zone, day of year, hour) of complete trips; the state behind hourly demand."""
    ts = F.col("pickup_ts")
    return drop_incomplete(t).groupBy(
        F.col("pu_zone").alias("zone_id"), F.dayofyear(ts).alias("day"), F.hour(ts).alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))


def _run(spark, rows, updates, keys, job):
    return run_keyed(updates(rows), output_folder(spark, job), keys)


def streaming_zone_flow_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per zone and hour, kept current as trip records arrive."""
    return _run(spark, trip_rows(spark, data_dir), zone_flow_by_hour_updates, ["hour", "location_id"],
                "streaming_zone_flow_by_hour")


def streaming_routes_by_pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route counts per pickup hour, kept current as extract rows arrive."""
    return _run(spark, extract_rows(spark, data_dir), routes_by_pickup_hour_updates, ["hour", "pu_zone", "do_zone"],
                "streaming_routes_by_pickup_hour")


def streaming_dropoff_hotspots_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly drop-off hotspots, kept current; rows for earlier months still count."""
    return _run(spark, trip_rows(spark, data_dir), dropoff_hotspots_by_month_updates, ["month", "zone_id"],
                "streaming_dropoff_hotspots_by_month")


def streaming_distance_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip length statistics per payment method, kept current."""
    return _run(spark, trip_rows(spark, data_dir), distance_by_payment_updates, ["payment_type"],
                "streaming_distance_by_payment")


def streaming_tip_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1% tip-share histogram, kept current."""
    return _run(spark, trip_rows(spark, data_dir), tip_ratio_histogram_updates, ["bin"],
                "streaming_tip_ratio_histogram")


def streaming_zone_flow_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per zone in the morning-peak range, kept current as extract rows arrive."""
    return _run(spark, extract_rows(spark, data_dir), zone_flow_between_updates, ["location_id"],
                "streaming_zone_flow_between")


def hourly_demand_from_counts(counts: DataFrame) -> DataFrame:
    """Mean and spread per (zone, hour) of the current per-day counts."""
    return counts.groupBy("zone_id", "hour").agg(F.avg("n").alias("mean_trips"), F.stddev_samp("n").alias("sd_trips"))


def streaming_hourly_demand_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickup demand per zone over active days, kept current.

    The stream keeps per-day counts as state (a late row changes its day's
    count); the means and spreads are read off the current counts.
    """
    counts = _run(spark, trip_rows(spark, data_dir), daily_pickup_counts_updates, ["zone_id", "day", "hour"],
                  "streaming_hourly_demand_pickup")
    return hourly_demand_from_counts(counts)


def live_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone and hour of 2018, each hour published once it is complete; counts the trips that came too late."""
    rows = trip_rows(spark, data_dir).where((F.col("pu_zone") < 264) & (F.year("pickup_ts") == 2018))
    folder = output_folder(spark, "live_zone_demand")
    closing.start_publishing(rows, folder).awaitTermination()
    return closing.accounts(spark, folder)


# Pickups per zone and hour; none is late if all rows arrive at once.
LIVE_ZONE_DEMAND_SQL = """
SELECT pulocationid AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, CAST(count(*) AS BIGINT) AS n_trips, CAST(0 AS BIGINT) AS n_late
FROM yellow_trips WHERE pulocationid < 264 AND year(tpep_pickup_datetime) = 2018 GROUP BY 1, 2
"""
