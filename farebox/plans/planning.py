"""Fleet planning jobs: demand by date and ahead, its shifts, fares, cabs under way, waiting, sharing and neighbouring zones."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import fleet, planning, summaries, trends
from farebox.operators.cleaning import conform_trips
from farebox.operators.models import rmse
from farebox.operators.zones import zone_neighbours as neighbours
from farebox.plans.common import complete_trips, not_nan_sql, table_path, trips, zones
from farebox.sources.catalog import LOAD, follow
from farebox.sources.sinks import write_report
from farebox.sources.workspace import output_folder, shared_dir

HISTORY_FILE = "trip_history.parquet"
log = logging.getLogger(__name__)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups of several years: stamp and zone."""
    history = spark.read.schema("tpep_pickup_datetime timestamp_ntz, pulocationid int").parquet(table_path(data_dir, HISTORY_FILE))
    return history.withColumnsRenamed({"tpep_pickup_datetime": "pickup_ts", "pulocationid": "pu_zone"})


def demand_dataset_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups of several years per zone and real date; training and test rows are written as headed CSV."""
    demand = planning.demand_by_date(_history(spark, data_dir))
    folder = output_folder(spark, "demand_dataset_by_date")
    demand.write.partitionBy("split").csv(folder, header=True)
    return spark.read.schema(demand.schema).csv(folder, header=True).select(demand.columns)


def route_fare_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a ride between two zones usually costs and how long it takes."""
    return planning.fare_guide(trips(spark, data_dir))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cabs carry passengers at once in each hour, at the peak and on average."""
    return planning.trips_under_way(trips(spark, data_dir))


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of 2018 on which a zone's pickups left their usual range for the weekday."""
    return planning.unusual_days(complete_trips(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups of every zone expected for 4 to 31 December 2017, beside what came; logs the forecast's error."""
    shared_dir(spark)
    period = {"first": date(2014, 1, 1), "start": date(2017, 12, 4), "end": date(2017, 12, 31)}
    forecast = planning.demand_forecast(_history(spark, data_dir), **period).checkpoint()  # 672 rows per zone
    if not forecast.isEmpty():
        log.info("zone demand forecast RMSE %.4f", rmse(forecast, "n_trips"))
    return forecast


def zone_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after a drop-off the next pickup in that zone follows, per zone and hour."""
    return fleet.wait_times(trips(spark, data_dir))


def shared_ride_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rides on each route two parties leaving within five minutes could have shared."""
    return fleet.shared_rides(trips(spark, data_dir))


def cab_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where cabs end up after twenty rides if each takes its next fare where the last one ended."""
    return fleet.drift(trips(spark, data_dir))


def zone_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones whose outlines lie at most 500 metres apart."""
    return neighbours(zones(spark, data_dir))


def zone_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks of 2014 to 2017 in which a zone's demand moved lastingly to a new level."""
    return trends.demand_shifts(_history(spark, data_dir), date(2014, 1, 6), date(2017, 12, 31))


def zone_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pickups per zone four weeks ahead, forecast at four past dates; errors are written per zone and per date of forecast."""
    shared_dir(spark)
    cutoffs = [date(2017, month, 1) for month in (1, 4, 7, 10)]
    tested = trends.backtest(_history(spark, data_dir), date(2014, 1, 1), cutoffs).checkpoint()  # 112 rows per zone
    folder = output_folder(spark, "zone_forecast_backtest")
    for key in ("zone_id", "cutoff"):
        error = F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("n_trips"), F.lit(2)))).alias("rmse")
        write_report(tested.groupBy(key).agg(error), f"{folder}/by_{key}", [key])
    return tested


def travel_percentiles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual and extreme distances and speeds per pickup zone and month, quarter and year, answered from stored months."""
    folder = output_folder(spark, "travel_percentiles_by_period")
    summaries.travel_months(trips(spark, data_dir)).write.parquet(folder)
    return summaries.travel_percentiles(spark.read.parquet(folder))


def zone_day_summary(spark: SparkSession, table: str, summary: str, folder: str) -> DataFrame:
    """Trips, distances and takings per pickup zone and day of a catalog table of trips.

    The catalog table ``summary`` keeps what each load adds; only loads that it lacks are read. A new one is kept at ``folder``.
    """
    parts = follow(spark, table, summary, lambda rows: summaries.zone_days(conform_trips(rows), LOAD), folder)
    return summaries.merged_days(parts)


# --- the same results stated in SQL, for checking ------------------------------------------

# Waits by searching the next pickup of the zone for every drop-off.
ZONE_WAIT_TIMES_SQL = """
WITH kept AS (
  SELECT date_trunc('second', tpep_pickup_datetime) AS a, date_trunc('second', tpep_dropoff_datetime) AS z, pulocationid AS pu, dolocationid AS d
  FROM yellow_trips
  WHERE year(tpep_pickup_datetime) = 2018 AND year(tpep_dropoff_datetime) = 2018
), pickups AS (SELECT DISTINCT pu, a FROM kept WHERE z > a AND pu < 264),
waits AS (
  SELECT k.d AS zone_id, CAST(hour(k.z) AS INTEGER) AS hour, CAST(epoch(p.a) - epoch(k.z) AS BIGINT) AS wait
  FROM (SELECT * FROM kept WHERE z > a AND d < 264) k ASOF LEFT JOIN pickups p ON k.d = p.pu AND k.z <= p.a
)
SELECT zone_id, hour, CAST(count(*) AS BIGINT) AS n_dropoffs, CAST(count(wait) AS BIGINT) AS n_waits,
       quantile_disc(wait, 0.5) AS wait_p50, quantile_disc(wait, 0.9) AS wait_p90
FROM waits GROUP BY 1, 2
"""

# Chains of trips in order of their pickups; each gives half as many pairs.
SHARED_RIDE_POTENTIAL_SQL = """
WITH kept AS (
  SELECT pulocationid AS pu_zone, dolocationid AS do_zone, tpep_pickup_datetime AS ts
  FROM (SELECT DISTINCT * FROM yellow_trips) WHERE pulocationid < 264 AND dolocationid < 264
), gaps AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER route <= INTERVAL 300 SECOND THEN 0 ELSE 1 END AS starts FROM kept
  WINDOW route AS (PARTITION BY pu_zone, do_zone ORDER BY ts)
), chains AS (
  SELECT pu_zone, do_zone, sum(starts) OVER (PARTITION BY pu_zone, do_zone ORDER BY ts ROWS UNBOUNDED PRECEDING) AS chain FROM gaps
)
SELECT pu_zone, do_zone, CAST(sum(n) AS BIGINT) AS n_trips, CAST(sum(n // 2) AS BIGINT) AS n_pairs
FROM (SELECT pu_zone, do_zone, chain, count(*) AS n FROM chains GROUP BY 1, 2, 3) GROUP BY 1, 2
"""

# Trips, distances and takings per pickup zone and day, from all trips at once.
ZONE_DAY_SUMMARY_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, pulocationid AS zone_id, CAST(count(*) AS BIGINT) AS n_trips,
       avg(trip_distance) AS avg_dist, stddev_samp(trip_distance) AS sd_dist, sum(total_amount) AS takings
FROM yellow_trips
WHERE vendorid IS NOT NULL AND passenger_count > 0 AND trip_distance > 0 AND trip_distance < 40000 AND fare_amount > 0
  AND total_amount > 0 AND {not_nan_sql('trip_distance')} AND {not_nan_sql('fare_amount')} AND {not_nan_sql('total_amount')}
GROUP BY 1, 2
"""
