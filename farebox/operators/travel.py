"""How far and how fast: trip length and speed reports.

Speed inputs are expected to come through
:func:`farebox.operators.cleaning.plausible_trips`, which adds ``speed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.timeparts import midpoint, week_start

_SIDE = {"pickup": ("pu_zone", "pickup_ts"), "dropoff": ("do_zone", "dropoff_ts")}


def distance_by_zone(t: DataFrame, side: str = "pickup") -> DataFrame:
    """Mean and sample deviation of trip length per zone of ``side``: ``zone_id, avg_dist, sd_dist``."""
    zone = _SIDE[side][0]
    return t.groupBy(F.col(zone).alias("zone_id")).agg(
        F.avg("trip_distance").alias("avg_dist"), F.stddev_samp("trip_distance").alias("sd_dist")
    )


def zone_baseline(stats: DataFrame, value: str = "avg_dist", exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """City-wide baseline: ``n_zones``, unweighted mean and median of ``value``.

    The exact median (mean of the two middle values for an even count) needs
    every value in one place, which is fine for per-zone statistics; the
    approximate form uses a mergeable quantile sketch whose rank error is at
    most ``n / accuracy``.
    """
    median = (
        F.median(value) if exact else F.percentile_approx(value, 0.5, accuracy).cast("double")
    )
    return stats.agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.avg(value).alias(f"mean_{value}"),
        median.alias(f"median_{value}"),
    )


def speed_profile(t: DataFrame, cycle: str = "hour", anchor: str = "pickup", by_date: bool = False) -> DataFrame:
    """Typical speed per hour of day (or weekday): mean and deviation of period averages.

    Average speed per (day of year, hour) -- or (ISO week, weekday) -- then
    the mean and sample deviation of those averages, so each day (week)
    weighs equally, not each trip. ``anchor`` places a trip at its pickup
    stamp or at the true ``midpoint`` of the ride.

    ``<hour|weekday>, mean_speed, sd_speed``.
    """
    ts = F.col("pickup_ts") if anchor == "pickup" else midpoint("pickup_ts", "dropoff_ts")
    if cycle == "hour":
        inner = F.to_date(ts) if by_date else F.dayofyear(ts)
        outer = F.hour(ts)
    else:
        inner = week_start(ts) if by_date else F.weekofyear(ts)
        outer = F.dayofweek(ts)
    per_period = t.groupBy(inner.alias("period"), outer.alias(cycle)).agg(F.avg("speed").alias("period_speed"))
    return per_period.groupBy(cycle).agg(
        F.avg("period_speed").alias("mean_speed"), F.stddev_samp("period_speed").alias("sd_speed")
    )


def speed_by_zone_hour(t: DataFrame, side: str = "pickup") -> DataFrame:
    """Mean and deviation of trip speed per hour of day and zone, on ``side``'s zone and clock.

    ``hour, zone_id, avg_speed, sd_speed``.
    """
    zone, ts = _SIDE[side]
    return t.groupBy(F.hour(ts).alias("hour"), F.col(zone).alias("zone_id")).agg(
        F.avg("speed").alias("avg_speed"), F.stddev_samp("speed").alias("sd_speed")
    )


def speed_by_route(t: DataFrame) -> DataFrame:
    """Mean and deviation of speed per directed zone pair and pickup hour.

    ``pu_zone, do_zone, hour, avg_speed, sd_speed``.
    """
    return t.groupBy("pu_zone", "do_zone", F.hour("pickup_ts").alias("hour")).agg(
        F.avg("speed").alias("avg_speed"), F.stddev_samp("speed").alias("sd_speed")
    )


def speed_band(profile: DataFrame, z: float = 1.96) -> DataFrame:
    """Add ``lower, upper = mean_speed -/+ z * sd_speed``: a spread band, not a standard error."""
    return profile.withColumn("lower", F.col("mean_speed") - z * F.col("sd_speed")).withColumn(
        "upper", F.col("mean_speed") + z * F.col("sd_speed")
    )


# Grouping sets of :func:`speed_aggregates`, by name.
SPEED_SETS = {
    "daily_hour": ["day", "hour"],
    "weekly_weekday": ["week", "weekday"],
    "pickup_zone_hour": ["hour", "pu_zone"],
    "dropoff_zone_hour": ["do_hour", "do_zone"],
    "route_hour": ["pu_zone", "do_zone", "hour"],
}


def speed_aggregates(t: DataFrame) -> DataFrame:
    """All first-level speed statistics in one pass, as grouping sets.

    One scan and one shuffle compute mean and sample deviation of speed per
    (day of year, hour), (ISO week, weekday), (pickup hour, pickup zone),
    (drop-off hour, drop-off zone) and (route, pickup hour); ``speed_set``
    names the set of each row. Deriving the five speed reports from this
    (small) result avoids five scans of the trips.
    """
    keyed = t.select(
        F.dayofyear("pickup_ts").alias("day"), F.hour("pickup_ts").alias("hour"),
        F.weekofyear("pickup_ts").alias("week"), F.dayofweek("pickup_ts").alias("weekday"),
        "pu_zone", "do_zone", F.hour("dropoff_ts").alias("do_hour"), "speed",
    )
    sets = [[F.col(c) for c in cols] for cols in SPEED_SETS.values()]
    keys = ["day", "hour", "week", "weekday", "pu_zone", "do_zone", "do_hour"]
    agg = keyed.groupingSets(sets, *keys).agg(
        F.avg("speed").alias("avg_speed"), F.stddev_samp("speed").alias("sd_speed"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id has one bit per key, 1 where the key is rolled up; name each set by its bits.
    def gid_of(cols):
        return sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in cols)

    name = F.lit(None).cast("string")
    for set_name, cols in SPEED_SETS.items():
        name = F.when(F.col("gid") == gid_of(cols), F.lit(set_name)).otherwise(name)
    return agg.withColumn("speed_set", name).drop("gid")


def speed_reports_from(aggregates: DataFrame) -> dict[str, DataFrame]:
    """The five speed reports derived from :func:`speed_aggregates`."""
    def part(set_name: str) -> DataFrame:
        return aggregates.filter(F.col("speed_set") == set_name)

    def profile(set_name: str, cycle: str) -> DataFrame:
        return part(set_name).groupBy(cycle).agg(
            F.avg("avg_speed").alias("mean_speed"), F.stddev_samp("avg_speed").alias("sd_speed")
        )

    return {
        "speed_by_hour": profile("daily_hour", "hour"),
        "speed_by_weekday": profile("weekly_weekday", "weekday"),
        "speed_by_pickup_zone_hour": part("pickup_zone_hour").select(
            "hour", F.col("pu_zone").alias("zone_id"), "avg_speed", "sd_speed"),
        "speed_by_dropoff_zone_hour": part("dropoff_zone_hour").select(
            F.col("do_hour").alias("hour"), F.col("do_zone").alias("zone_id"), "avg_speed", "sd_speed"),
        "speed_by_route_hour": part("route_hour").select("pu_zone", "do_zone", "hour", "avg_speed", "sd_speed"),
    }
