"""Distance and speed jobs: trip length per zone, speed profiles, leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import layers, ranking, travel
from farebox.operators.cleaning import plausible_trips
from farebox.operators.zones import known_zone_ids, with_zone_names, zone_names
from farebox.sources.workspace import shared_dir
from farebox.plans.common import (
    COMPLETE_TRIPS_SQL,
    PLAUSIBLE_SPEED_TRIPS_SQL,
    ZONE_NAMES_SQL,
    complete_trips,
    publish_report,
    zones,
)


def _distances(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    t = plausible_trips(complete_trips(spark, data_dir), speed=None)
    return travel.distance_by_zone(t, side)


def _longest_first(stats: DataFrame) -> list:
    return [F.col("avg_dist").desc(), "zone_id"]


def distance_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of trip length per pickup zone, as a report, longest first."""
    stats = _distances(spark, data_dir, "pickup")
    return publish_report(spark, stats, "distance_by_pickup_zone", _longest_first(stats))


def distance_by_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of trip length per drop-off zone, as a report, longest first."""
    stats = _distances(spark, data_dir, "dropoff")
    return publish_report(spark, stats, "distance_by_dropoff_zone", _longest_first(stats))


def distance_by_zone_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pickup-zone trip length with zone names; ids missing from the dimension drop out."""
    named = with_zone_names(_distances(spark, data_dir, "pickup"), zone_names(zones(spark, data_dir)))
    return named.select("zone_id", "zone", "borough", "avg_dist", "sd_dist")


def _baseline(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    stats = _distances(spark, data_dir, "pickup").join(known_zone_ids(zones(spark, data_dir)), "zone_id", "left_semi")
    return travel.zone_baseline(stats, "avg_dist", exact=exact)


def zone_distance_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of zones, mean and exact median of the per-zone average trip length."""
    return _baseline(spark, data_dir, exact=True)


def approx_zone_distance_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same city-wide line with a sketch-based median (rank error at most 0.01% of the zones)."""
    return _baseline(spark, data_dir, exact=False)


def extreme_distance_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six named pickup zones with the longest and the six with the shortest average trips."""
    named = distance_by_zone_named(spark, data_dir)
    return ranking.extreme_zones(named, "avg_dist", 6).select(
        "extreme", "rank", "zone_id", "zone", "borough", "avg_dist"
    )


def longest_trip_zones_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen pickup zones with the longest average trips, ranked before the name lookup."""
    stats = _distances(spark, data_dir, "pickup")
    return ranking.zone_leaderboard(stats, zone_names(zones(spark, data_dir)), "avg_dist", None, 15)


def _speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return plausible_trips(complete_trips(spark, data_dir))


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of daily average speeds per pickup hour, as a report by hour."""
    profile = travel.speed_profile(_speeds(spark, data_dir), "hour")
    return publish_report(spark, profile, "speed_by_hour", ["hour"])


def speed_by_hour_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of daily average speeds per hour, each trip placed at its midpoint."""
    return travel.speed_profile(_speeds(spark, data_dir), "hour", anchor="midpoint")


def speed_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of weekly average speeds per weekday, as a report by weekday."""
    profile = travel.speed_profile(_speeds(spark, data_dir), "weekday")
    return publish_report(spark, profile, "speed_by_weekday", ["weekday"])


def speed_band_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly speed profile with a 1.96-deviation band for charting."""
    return travel.speed_band(travel.speed_profile(_speeds(spark, data_dir), "hour"))


def speed_band_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday speed profile with a 1.96-deviation band for charting."""
    return travel.speed_band(travel.speed_profile(_speeds(spark, data_dir), "weekday"))


def _fastest_first() -> list:
    return ["hour", F.col("avg_speed").desc(), "zone_id"]


def speed_by_pickup_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of speed per pickup zone and hour, as a report, fastest first within each hour."""
    stats = travel.speed_by_zone_hour(_speeds(spark, data_dir), "pickup")
    return publish_report(spark, stats, "speed_by_pickup_zone_hour", _fastest_first())


def speed_by_dropoff_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of speed per drop-off zone and hour, as a report, fastest first within each hour."""
    stats = travel.speed_by_zone_hour(_speeds(spark, data_dir), "dropoff")
    return publish_report(spark, stats, "speed_by_dropoff_zone_hour", _fastest_first())


def speed_by_route_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of speed per directed zone pair and pickup hour, as a report."""
    stats = travel.speed_by_route(_speeds(spark, data_dir))
    return publish_report(spark, stats, "speed_by_route_hour", ["pu_zone", "do_zone", "hour"])


def speed_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All five speed reports from one scan of the trips.

    The grouping-set aggregate (one shuffle) is checkpointed to the shared
    folder -- it is small, at most one row per zone pair and hour plus the
    calendar keys -- and each report is derived from it and published as a
    CSV report like its single-report job. Returns the reports as written.
    """
    shared_dir(spark)
    aggregates = travel.speed_aggregates(_speeds(spark, data_dir)).checkpoint(eager=True)
    orders = {
        "speed_by_hour": ["hour"],
        "speed_by_weekday": ["weekday"],
        "speed_by_pickup_zone_hour": _fastest_first(),
        "speed_by_dropoff_zone_hour": _fastest_first(),
        "speed_by_route_hour": ["pu_zone", "do_zone", "hour"],
    }
    reports = travel.speed_reports_from(aggregates)
    return {name: publish_report(spark, df, name, orders[name]) for name, df in reports.items()}


def fastest_zones_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hour, the fifteen fastest pickup zones, ranked before the name lookup."""
    stats = travel.speed_by_zone_hour(_speeds(spark, data_dir), "pickup")
    return ranking.zone_leaderboard(stats, zone_names(zones(spark, data_dir)), "avg_speed", "hour", 15)


def speed_intensity_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour pickup zone speeds scaled to map intensities on a log(1 + x) scale."""
    stats = travel.speed_by_zone_hour(_speeds(spark, data_dir), "pickup")
    return layers.intensity(stats, "avg_speed", ["hour"], "log1p").select("hour", "zone_id", "avg_speed", "intensity")


# --- the same results stated in SQL, for checking ------------------------------------------

_PLAUSIBLE_DISTANCE_SQL = f"SELECT * FROM ({COMPLETE_TRIPS_SQL}) WHERE trip_distance > 0.5 AND trip_distance < 100"


def _distance_sql(zone: str) -> str:
    return f"""
SELECT {zone} AS zone_id, avg(trip_distance) AS avg_dist, stddev_samp(trip_distance) AS sd_dist
FROM ({_PLAUSIBLE_DISTANCE_SQL}) GROUP BY 1
"""


# Mean and sample deviation of trip length per zone.
DISTANCE_BY_PICKUP_ZONE_SQL = _distance_sql("pulocationid")
DISTANCE_BY_DROPOFF_ZONE_SQL = _distance_sql("dolocationid")

# The same per pickup zone, with names.
DISTANCE_BY_ZONE_NAMED_SQL = f"""
SELECT d.zone_id, n.zone, n.borough, d.avg_dist, d.sd_dist
FROM ({DISTANCE_BY_PICKUP_ZONE_SQL}) d JOIN ({ZONE_NAMES_SQL}) n ON d.zone_id = n.zone_id
"""

# Count, mean and exact median of per-zone average trip lengths of known zones.
ZONE_DISTANCE_BASELINE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_zones, avg(avg_dist) AS mean_avg_dist, median(avg_dist) AS median_avg_dist
FROM ({DISTANCE_BY_PICKUP_ZONE_SQL}) WHERE zone_id IN (SELECT location_id FROM taxi_zones)
"""

# Six longest and six shortest named zones by average trip length.
EXTREME_DISTANCE_ZONES_SQL = f"""
SELECT extreme, CAST(rank AS INTEGER) AS rank, zone_id, zone, borough, avg_dist FROM (
  SELECT 'longest' AS extreme, row_number() OVER (ORDER BY avg_dist DESC, zone_id) AS rank, *
  FROM ({DISTANCE_BY_ZONE_NAMED_SQL})
  UNION ALL
  SELECT 'shortest', row_number() OVER (ORDER BY avg_dist ASC, zone_id), *
  FROM ({DISTANCE_BY_ZONE_NAMED_SQL})
) WHERE rank <= 6
"""

# Fifteen longest-trip zones ranked before the name lookup, values floored to 3 decimals.
LONGEST_TRIP_ZONES_LEADERBOARD_SQL = f"""
SELECT CAST(r.rank AS INTEGER) AS rank, r.zone_id, n.zone, n.borough, floor(r.avg_dist * 1000) / 1000 AS value
FROM (SELECT zone_id, avg_dist, row_number() OVER (ORDER BY avg_dist DESC, zone_id) AS rank
      FROM ({DISTANCE_BY_PICKUP_ZONE_SQL})) r
JOIN ({ZONE_NAMES_SQL}) n ON r.zone_id = n.zone_id
WHERE r.rank <= 15
"""


def _speed_profile_sql(cycle: str, anchor: str = "pickup") -> str:
    ts = "tpep_pickup_datetime"
    if anchor == "midpoint":
        ts = ("(tpep_pickup_datetime + to_microseconds(CAST(trunc((epoch_us(tpep_dropoff_datetime) "
              "- epoch_us(tpep_pickup_datetime)) / 2.0) AS BIGINT)))")
    inner, outer = (f"dayofyear({ts})", f"hour({ts})") if cycle == "hour" else (f"weekofyear({ts})", f"dayofweek({ts}) + 1")
    return f"""
SELECT CAST(k AS INTEGER) AS {cycle}, avg(s) AS mean_speed, stddev_samp(s) AS sd_speed FROM (
  SELECT {inner} AS p, {outer} AS k, avg(speed) AS s FROM ({PLAUSIBLE_SPEED_TRIPS_SQL}) GROUP BY 1, 2
) GROUP BY k
"""


# Mean and sample deviation of per-period average speeds.
SPEED_BY_HOUR_SQL = _speed_profile_sql("hour")
SPEED_BY_HOUR_MIDPOINT_SQL = _speed_profile_sql("hour", "midpoint")
SPEED_BY_WEEKDAY_SQL = _speed_profile_sql("weekday")
SPEED_BAND_BY_HOUR_SQL = (
    f"SELECT *, mean_speed - 1.96 * sd_speed AS lower, mean_speed + 1.96 * sd_speed AS upper FROM ({SPEED_BY_HOUR_SQL})"
)
SPEED_BAND_BY_WEEKDAY_SQL = (
    f"SELECT *, mean_speed - 1.96 * sd_speed AS lower, mean_speed + 1.96 * sd_speed AS upper FROM ({SPEED_BY_WEEKDAY_SQL})"
)


def _zone_speed_sql(side: str) -> str:
    zone, ts = ("pulocationid", "tpep_pickup_datetime") if side == "pickup" else ("dolocationid", "tpep_dropoff_datetime")
    return f"""
SELECT CAST(hour({ts}) AS INTEGER) AS hour, {zone} AS zone_id, avg(speed) AS avg_speed, stddev_samp(speed) AS sd_speed
FROM ({PLAUSIBLE_SPEED_TRIPS_SQL}) GROUP BY 1, 2
"""


# Mean and sample deviation of trip speed per zone and hour.
SPEED_BY_PICKUP_ZONE_HOUR_SQL = _zone_speed_sql("pickup")
SPEED_BY_DROPOFF_ZONE_HOUR_SQL = _zone_speed_sql("dropoff")

# Mean and sample deviation of trip speed per route and pickup hour.
SPEED_BY_ROUTE_HOUR_SQL = f"""
SELECT pulocationid AS pu_zone, dolocationid AS do_zone, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       avg(speed) AS avg_speed, stddev_samp(speed) AS sd_speed
FROM ({PLAUSIBLE_SPEED_TRIPS_SQL}) GROUP BY 1, 2, 3
"""

# Fifteen fastest pickup zones per hour, ranked before the name lookup.
FASTEST_ZONES_LEADERBOARD_SQL = f"""
SELECT r.hour, CAST(r.rank AS INTEGER) AS rank, r.zone_id, n.zone, n.borough, floor(r.avg_speed * 1000) / 1000 AS value
FROM (SELECT hour, zone_id, avg_speed,
             row_number() OVER (PARTITION BY hour ORDER BY avg_speed DESC, zone_id) AS rank
      FROM ({SPEED_BY_PICKUP_ZONE_HOUR_SQL})) r
JOIN ({ZONE_NAMES_SQL}) n ON r.zone_id = n.zone_id
WHERE r.rank <= 15
"""

# Per-hour zone speeds min-max scaled on a log(1 + x) scale.
SPEED_INTENSITY_LAYER_SQL = f"""
SELECT hour, zone_id, avg_speed,
       CASE WHEN max(avg_speed) OVER w = min(avg_speed) OVER w THEN 0.43
            ELSE 0.01 + 0.84 * (ln(1 + avg_speed) - ln(1 + min(avg_speed) OVER w))
                 / (ln(1 + max(avg_speed) OVER w) - ln(1 + min(avg_speed) OVER w)) END AS intensity
FROM ({SPEED_BY_PICKUP_ZONE_HOUR_SQL}) WINDOW w AS (PARTITION BY hour)
"""
