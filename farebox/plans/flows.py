"""Zone flow jobs: departures and arrivals per zone, by hour or in a time range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from farebox.operators import demand, ranking
from farebox.plans.common import PARSED_EXTRACT_SQL, extract, trips
from farebox.sources.sinks import write_by_hour
from farebox.sources.workspace import output_folder

# Time range of the morning-peak flow jobs: both bounds exclusive.
WINDOW_START = "2018-05-07 07:00:00"
WINDOW_END = "2018-05-07 10:00:00"

_HOURLY_FLOW_SCHEMA = StructType(
    [
        StructField("location_id", IntegerType()),
        StructField("pickup_count", LongType()),
        StructField("dropoff_count", LongType()),
        StructField("hour", IntegerType()),
    ]
)


def zone_flow_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per zone and hour of day over all typed trips, no cleaning."""
    return demand.zone_flow_by_hour(trips(spark, data_dir))


def hourly_zone_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly zone flow of the extract, written as 24 per-hour reports in each of two orders.

    ``by_pickup/hour=H`` lists the busiest pickup zone first and
    ``by_dropoff/hour=H`` the busiest drop-off zone first. The flow is
    computed once (one scan, one aggregation for all 24 hours) and cached for
    the two writes. Returns the rows as written.
    """
    flow = demand.zone_flow_by_hour(extract(spark, data_dir)).persist()
    try:
        root = output_folder(spark, "hourly_zone_flow_report")
        write_by_hour(flow, f"{root}/by_pickup", "pickup_count")
        write_by_hour(flow, f"{root}/by_dropoff", "dropoff_count")
    finally:
        flow.unpersist()
    written = spark.read.schema(_HOURLY_FLOW_SCHEMA).csv(f"{root}/by_pickup", header=True)
    return written.select("hour", "location_id", "pickup_count", "dropoff_count")


def zone_flow_between(spark: SparkSession, data_dir: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Departures and arrivals per zone of the extract strictly inside a time range."""
    return demand.zone_flow_between(extract(spark, data_dir), start, end, prefilter=False)


def top_zones_between(spark: SparkSession, data_dir: str, start: str = WINDOW_START, end: str = WINDOW_END,
                      n: int = 10) -> DataFrame:
    """The ``n`` busiest origins and destinations of the extract inside a time range."""
    flow = demand.zone_flow_between(extract(spark, data_dir), start, end, prefilter=False)
    return ranking.top_zones(flow, n).withColumn("rank", F.col("rank").cast("int"))


def _flow_sql(source: str) -> str:
    return f"""
SELECT CAST(hour AS INTEGER) AS hour, location_id,
       CAST(count(*) FILTER (WHERE side = 'pickup') AS BIGINT) AS pickup_count,
       CAST(count(*) FILTER (WHERE side = 'dropoff') AS BIGINT) AS dropoff_count
FROM (
  SELECT 'pickup' AS side, pu_zone AS location_id, hour(pickup_ts) AS hour FROM ({source}) WHERE pickup_ts IS NOT NULL
  UNION ALL
  SELECT 'dropoff', do_zone, hour(dropoff_ts) FROM ({source}) WHERE dropoff_ts IS NOT NULL
) GROUP BY 1, 2
"""


_TYPED_SIDES = ("SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts, "
                "pulocationid AS pu_zone, dolocationid AS do_zone FROM yellow_trips")

# Departures and arrivals per hour of day and zone of the typed trips.
ZONE_FLOW_BY_HOUR_SQL = _flow_sql(_TYPED_SIDES)
# The same over the parsed extract.
HOURLY_ZONE_FLOW_REPORT_SQL = _flow_sql(PARSED_EXTRACT_SQL)

# Departures and arrivals per zone inside the morning-peak range.
ZONE_FLOW_BETWEEN_SQL = f"""
SELECT location_id,
       CAST(count(*) FILTER (WHERE side = 'pickup') AS BIGINT) AS pickup_count,
       CAST(count(*) FILTER (WHERE side = 'dropoff') AS BIGINT) AS dropoff_count
FROM (
  SELECT 'pickup' AS side, pu_zone AS location_id FROM ({PARSED_EXTRACT_SQL})
  WHERE pickup_ts > TIMESTAMP '{WINDOW_START}' AND pickup_ts < TIMESTAMP '{WINDOW_END}'
  UNION ALL
  SELECT 'dropoff', do_zone FROM ({PARSED_EXTRACT_SQL})
  WHERE dropoff_ts > TIMESTAMP '{WINDOW_START}' AND dropoff_ts < TIMESTAMP '{WINDOW_END}'
) GROUP BY 1
"""

# Ten busiest origins and destinations inside the morning-peak range.
TOP_ZONES_BETWEEN_SQL = f"""
SELECT side, CAST(rank AS INTEGER) AS rank, location_id, n_trips FROM (
  SELECT side, location_id, n_trips,
         row_number() OVER (PARTITION BY side ORDER BY n_trips DESC, location_id ASC NULLS LAST) AS rank
  FROM (
    SELECT 'pickup' AS side, location_id, pickup_count AS n_trips FROM ({ZONE_FLOW_BETWEEN_SQL}) WHERE pickup_count > 0
    UNION ALL
    SELECT 'dropoff', location_id, dropoff_count FROM ({ZONE_FLOW_BETWEEN_SQL}) WHERE dropoff_count > 0
  )
) WHERE rank <= 10
"""
