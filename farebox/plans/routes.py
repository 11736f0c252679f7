"""Route and hotspot jobs: origin-destination and per-zone counts by hour or month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from farebox.operators import demand
from farebox.operators.cleaning import known_zones
from farebox.plans.common import PARSED_EXTRACT_SQL, extract, publish_parts, trips
from farebox.sources.sinks import compact_parts
from farebox.sources.workspace import shared_dir
from farebox.sources.workspace import output_folder

# Columns of the pickup-hour route part files, which carry no header.
ROUTE_PARTS_SCHEMA = StructType(
    [
        StructField("hour", IntegerType()),
        StructField("pu_zone", IntegerType()),
        StructField("do_zone", IntegerType()),
        StructField("n_trips", LongType()),
    ]
)
# Order of route reports: busiest hour block first, then busiest route.
def route_order() -> list:
    return [F.col("hour").desc_nulls_last(), F.col("n_trips").desc(), "pu_zone", "do_zone"]


def _routes_by_pickup_hour_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    routes = demand.routes_by(extract(spark, data_dir), "hour", "pickup")
    return publish_parts(spark, routes, "routes_by_pickup_hour", route_order())


def routes_by_pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination counts per pickup hour of the extract, written as ordered CSV parts.

    No cleaning: null hours and unparsable zones form their own groups.
    """
    return _routes_by_pickup_hour_parts(spark, data_dir)[0]


def routes_by_dropoff_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination counts per drop-off hour of the extract, for the inbound map."""
    return demand.routes_by(extract(spark, data_dir), "hour", "dropoff")


def routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination counts per pickup month between drawable zones.

    Both zones and the pickup stamp must be known, and both zones drawable.
    """
    t = trips(spark, data_dir).filter(F.col("pickup_ts").isNotNull())
    return demand.routes_by(known_zones(t, ("pickup", "dropoff")), "month", "pickup")


def _hotspots(spark: SparkSession, data_dir: str, period: str, side: str) -> DataFrame:
    return demand.hotspots_by(demand.hotspot_input(trips(spark, data_dir), side), period, side)


def pickup_hotspots_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone and hour of day: the heat-map input."""
    return _hotspots(spark, data_dir, "hour", "pickup")


def dropoff_hotspots_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per drop-off zone and hour of day: the heat-map input."""
    return _hotspots(spark, data_dir, "hour", "dropoff")


def _month_order() -> list:
    return [F.col("month").desc(), F.col("n_trips").desc(), "zone_id"]


def pickup_hotspots_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone and month, written as CSV parts, busiest first within each month."""
    return publish_parts(spark, _hotspots(spark, data_dir, "month", "pickup"), "pickup_hotspots_by_month", _month_order())[0]


def dropoff_hotspots_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per drop-off zone and month, written as CSV parts, busiest first within each month."""
    return publish_parts(spark, _hotspots(spark, data_dir, "month", "dropoff"), "dropoff_hotspots_by_month", _month_order())[0]


def hotspot_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Both sides' hotspots by hour and month and routes by month, from one scan.

    The grouping-sets counts (one shuffle) are checkpointed to the shared
    folder -- at most one row per zone pair and month or zone and hour --
    and split into the five results; the monthly hotspots are also written
    as ordered part files like their single-report jobs.
    """
    shared_dir(spark)
    aggregates = demand.hotspot_route_aggregates(trips(spark, data_dir)).checkpoint(eager=True)
    reports = demand.hotspot_route_reports_from(aggregates)
    for name in ("pickup_hotspots_by_month", "dropoff_hotspots_by_month"):
        reports[name] = publish_parts(spark, reports[name], name, _month_order())[0]
    return reports


def compact_route_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pickup-hour route part files into one sorted CSV report with a header.

    The parts are read back with their declared columns, so every row
    survives the merge exactly once.
    """
    _, parts = _routes_by_pickup_hour_parts(spark, data_dir)
    dst = output_folder(spark, "compact_route_parts")
    return compact_parts(spark, parts, dst, ROUTE_PARTS_SCHEMA, route_order())


def _routes_sql(side: str) -> str:
    ts = "pickup_ts" if side == "pickup" else "dropoff_ts"
    return f"""
SELECT CAST(hour({ts}) AS INTEGER) AS hour, pu_zone, do_zone, CAST(count(*) AS BIGINT) AS n_trips
FROM ({PARSED_EXTRACT_SQL}) GROUP BY 1, 2, 3
"""


# Route counts per pickup hour, and per drop-off hour, of the parsed extract.
ROUTES_BY_PICKUP_HOUR_SQL = _routes_sql("pickup")
ROUTES_BY_DROPOFF_HOUR_SQL = _routes_sql("dropoff")
COMPACT_ROUTE_PARTS_SQL = ROUTES_BY_PICKUP_HOUR_SQL

# Route counts per pickup month between drawable zones.
ROUTES_BY_MONTH_SQL = """
SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, pulocationid AS pu_zone, dolocationid AS do_zone,
       CAST(count(*) AS BIGINT) AS n_trips
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid < 264 AND dolocationid < 264
GROUP BY 1, 2, 3
"""


def _hotspot_sql(period: str, side: str) -> str:
    zone, ts = ("pulocationid", "tpep_pickup_datetime") if side == "pickup" else ("dolocationid", "tpep_dropoff_datetime")
    extra = " AND tpep_dropoff_datetime IS NOT NULL" if side == "dropoff" else ""
    return f"""
SELECT CAST({period}({ts}) AS INTEGER) AS {period}, {zone} AS zone_id, CAST(count(*) AS BIGINT) AS n_trips
FROM yellow_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL{extra}
  AND {zone} < 264
GROUP BY 1, 2
"""


# Trips per zone and hour or month, on each side.
PICKUP_HOTSPOTS_BY_HOUR_SQL = _hotspot_sql("hour", "pickup")
DROPOFF_HOTSPOTS_BY_HOUR_SQL = _hotspot_sql("hour", "dropoff")
PICKUP_HOTSPOTS_BY_MONTH_SQL = _hotspot_sql("month", "pickup")
DROPOFF_HOTSPOTS_BY_MONTH_SQL = _hotspot_sql("month", "dropoff")
