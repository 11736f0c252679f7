"""Demand profile jobs: typical trips per zone by hour of day or weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import demand, ranking
from farebox.operators.zones import zone_names
from farebox.sources.workspace import shared_dir
from farebox.plans.common import COMPLETE_TRIPS_SQL, ZONE_NAMES_SQL, complete_trips, publish_report, zones

# Zones compared side by side: airports, the centre and the outskirts.
HOURLY_COMPARISON = {"airport": [132, 1, 138], "centre": [87, 43, 237], "outskirts": [259, 84, 101]}
WEEKDAY_COMPARISON = {"airport": [132, 1, 138], "centre": [87, 43, 237, 230], "outskirts": [259, 84, 101]}


def _profile(spark: SparkSession, data_dir: str, side: str, cycle: str) -> DataFrame:
    return demand.periodic_demand(complete_trips(spark, data_dir), side, cycle)


def _report(spark, data_dir, side, cycle, job):
    return publish_report(spark, _profile(spark, data_dir, side, cycle), job, ["zone_id", cycle])


def hourly_demand_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of pickups per zone and hour of day over active days, as a report."""
    return _report(spark, data_dir, "pickup", "hour", "hourly_demand_pickup")


def hourly_demand_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of drop-offs per zone and hour of day over active days, as a report."""
    return _report(spark, data_dir, "dropoff", "hour", "hourly_demand_dropoff")


def weekday_demand_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of pickups per zone and weekday over active weeks, as a report."""
    return _report(spark, data_dir, "pickup", "weekday", "weekday_demand_pickup")


def weekday_demand_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of drop-offs per zone and weekday over active weeks, as a report."""
    return _report(spark, data_dir, "dropoff", "weekday", "weekday_demand_dropoff")


def demand_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All four demand profiles from one scan, each published as its report.

    The grouping-sets count (one shuffle) is checkpointed to the shared
    folder -- at most one row per zone and day-hour or week-weekday per side
    -- and each profile is derived from it. Returns the reports as written.
    """
    shared_dir(spark)
    counts = demand.demand_counts(complete_trips(spark, data_dir)).checkpoint(eager=True)
    reports = demand.demand_reports_from(counts)
    return {
        name: publish_report(spark, df, name, ["zone_id", "hour" if name.startswith("hourly") else "weekday"])
        for name, df in reports.items()
    }


def compare_zone_hourly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named hourly pickup demand of airport, central and outlying zones."""
    profile = _profile(spark, data_dir, "pickup", "hour")
    return ranking.compare_zones(profile, zone_names(zones(spark, data_dir)), HOURLY_COMPARISON, "hour")


def compare_zone_weekday_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named weekday pickup demand of airport, central and outlying zones."""
    profile = _profile(spark, data_dir, "pickup", "weekday")
    return ranking.compare_zones(profile, zone_names(zones(spark, data_dir)), WEEKDAY_COMPARISON, "weekday")


def _demand_sql(side: str, cycle: str) -> str:
    zone, ts = ("pulocationid", "tpep_pickup_datetime") if side == "pickup" else ("dolocationid", "tpep_dropoff_datetime")
    inner, outer = (f"dayofyear({ts})", f"hour({ts})") if cycle == "hour" else (f"weekofyear({ts})", f"dayofweek({ts}) + 1")
    return f"""
SELECT zone_id, CAST(k AS INTEGER) AS {cycle}, avg(n) AS mean_trips, stddev_samp(n) AS sd_trips FROM (
  SELECT {zone} AS zone_id, {inner} AS p, {outer} AS k, count(*) AS n FROM ({COMPLETE_TRIPS_SQL}) GROUP BY 1, 2, 3
) GROUP BY zone_id, k
"""


# Mean and sample deviation of per-period trip counts over active periods.
HOURLY_DEMAND_PICKUP_SQL = _demand_sql("pickup", "hour")
HOURLY_DEMAND_DROPOFF_SQL = _demand_sql("dropoff", "hour")
WEEKDAY_DEMAND_PICKUP_SQL = _demand_sql("pickup", "weekday")
WEEKDAY_DEMAND_DROPOFF_SQL = _demand_sql("dropoff", "weekday")


def _compare_sql(groups: dict[str, list[int]], cycle: str) -> str:
    cases = " ".join(f"WHEN p.zone_id IN ({', '.join(map(str, ids))}) THEN '{g}'" for g, ids in groups.items())
    ids = ", ".join(str(i) for v in groups.values() for i in v)
    return f"""
SELECT CASE {cases} END AS zone_group, p.zone_id, n.zone, n.borough, p.{cycle}, p.mean_trips, p.sd_trips
FROM ({_demand_sql('pickup', cycle)}) p JOIN ({ZONE_NAMES_SQL}) n ON p.zone_id = n.zone_id
WHERE p.zone_id IN ({ids})
"""


# Named demand series of the compared zones.
COMPARE_ZONE_HOURLY_PROFILES_SQL = _compare_sql(HOURLY_COMPARISON, "hour")
COMPARE_ZONE_WEEKDAY_PROFILES_SQL = _compare_sql(WEEKDAY_COMPARISON, "weekday")
