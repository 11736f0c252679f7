"""Where and when people ride: zone flows, routes, hotspots and demand profiles.

Every report here is a partial + final hash aggregate: each task combines its
own rows before the shuffle, so a hot zone holding a third of all trips costs
one partial row per task and key, not a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.timeparts import calendar_keys, week_start

_SIDE = {"pickup": ("pu_zone", "pickup_ts"), "dropoff": ("do_zone", "dropoff_ts")}


def trip_ends(t: DataFrame) -> DataFrame:
    """Each trip as its two ends: ``side, zone_id, ts``, nulls kept as stored.

    One scan feeds both ends (a generator over a two-element array) instead
    of a union of two scans.
    """
    ends = F.array(
        F.struct(F.lit("pickup").alias("side"), F.col("pu_zone").alias("zone_id"), F.col("pickup_ts").alias("ts")),
        F.struct(F.lit("dropoff").alias("side"), F.col("do_zone").alias("zone_id"), F.col("dropoff_ts").alias("ts")),
    )
    return t.select(F.inline(ends))


def _flow_counts(ends: DataFrame, keys: list) -> DataFrame:
    return ends.groupBy(*keys).agg(
        F.count_if(F.col("side") == "pickup").alias("pickup_count"),
        F.count_if(F.col("side") == "dropoff").alias("dropoff_count"),
    )


def zone_flow_by_hour(t: DataFrame) -> DataFrame:
    """Departures and arrivals per hour of day and zone, over all dates.

    ``hour, location_id, pickup_count, dropoff_count``. Each side is counted
    on its own stamp and zone; a null zone is its own group and a null stamp
    counts on no side. Zones without trips are absent.
    """
    ends = trip_ends(t).filter(F.col("ts").isNotNull())
    ends = ends.select("side", F.hour("ts").alias("hour"), F.col("zone_id").alias("location_id"))
    return _flow_counts(ends, ["hour", "location_id"])


def zone_flow_between(t: DataFrame, start: str, end: str, prefilter: bool = True) -> DataFrame:
    """Departures and arrivals per zone strictly inside ``(start, end)``.

    ``location_id, pickup_count, dropoff_count``. Both bounds are exclusive
    and each side is tested on its own stamp, so a trip may count on one side
    only. The bounds are wall-clock ``yyyy-MM-dd HH:mm:ss`` text.

    With ``prefilter`` trips with neither end in range are dropped before
    they are split, a test Parquet can use to skip row groups of stored
    stamps. Turn it off when the stamps are computed (parsed text): the test
    cannot reach the scan there and would repeat the parsing.
    """
    lo = F.to_timestamp_ntz(F.lit(start))
    hi = F.to_timestamp_ntz(F.lit(end))

    def inside(c: str):
        return (F.col(c) > lo) & (F.col(c) < hi)

    near = t.filter(inside("pickup_ts") | inside("dropoff_ts")) if prefilter else t
    ends = trip_ends(near).filter(inside("ts")).withColumnRenamed("zone_id", "location_id")
    return _flow_counts(ends, ["location_id"])


def routes_by(t: DataFrame, period: str = "hour", side: str = "pickup") -> DataFrame:
    """Origin-destination counts per ``period`` (hour or month) of ``side``'s stamp.

    ``<period>, pu_zone, do_zone, n_trips``; null keys form their own groups.
    """
    ts = F.col(_SIDE[side][1])
    key = F.hour(ts) if period == "hour" else F.month(ts)
    return t.groupBy(key.alias(period), "pu_zone", "do_zone").agg(F.count(F.lit(1)).alias("n_trips"))


def hotspots_by(t: DataFrame, period: str = "hour", side: str = "pickup") -> DataFrame:
    """Trips per ``period`` (hour or month) and zone of ``side``: ``<period>, zone_id, n_trips``."""
    zone, ts = _SIDE[side]
    key = F.hour(ts) if period == "hour" else F.month(ts)
    return t.groupBy(key.alias(period), F.col(zone).alias("zone_id")).agg(F.count(F.lit(1)).alias("n_trips"))


def hotspot_input(t: DataFrame, side: str) -> DataFrame:
    """Rows a hotspot map can place: both zones and the needed stamps known, zone drawable.

    Pickup maps need the pickup stamp; drop-off maps need both stamps.
    """
    zone, ts = _SIDE[side]
    cond = F.col("pu_zone").isNotNull() & F.col("do_zone").isNotNull() & F.col("pickup_ts").isNotNull()
    if side == "dropoff":
        cond = cond & F.col("dropoff_ts").isNotNull()
    return t.filter(cond & (F.col(zone) < 264))


def periodic_demand(t: DataFrame, side: str = "pickup", cycle: str = "hour", by_date: bool = False) -> DataFrame:
    """Typical trips per zone and hour of day (or weekday) over active periods.

    Counts trips per (zone, day, hour) -- or (zone, ISO week, weekday) --
    then takes the mean and sample deviation of those counts per (zone, hour)
    or (zone, weekday). Periods without trips have no count, so means are
    over active periods, and one active period gives a null deviation.
    Day and week keys carry no year unless ``by_date`` is set, which keys on
    the real date (or the Monday of the ISO week) for multi-year data.

    ``zone_id, <hour|weekday>, mean_trips, sd_trips``.
    """
    zone, ts = _SIDE[side]
    ts = F.col(ts)
    if cycle == "hour":
        inner = F.to_date(ts) if by_date else F.dayofyear(ts)
        outer = F.hour(ts).alias("hour")
    else:
        inner = week_start(ts) if by_date else F.weekofyear(ts)
        outer = F.dayofweek(ts).alias(cycle)
    counts = t.groupBy(F.col(zone).alias("zone_id"), inner.alias("period"), outer).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.groupBy("zone_id", cycle).agg(
        F.avg("n").alias("mean_trips"), F.stddev_samp("n").alias("sd_trips")
    )


def with_calendar(t: DataFrame, side: str = "pickup", prefix: str | None = None) -> DataFrame:
    """Add hour, weekday (1 = Sunday), day of year, ISO week and month of one side's stamp."""
    ts = _SIDE[side][1]
    prefix = ("pu_" if side == "pickup" else "do_") if prefix is None else prefix
    return t.select("*", *calendar_keys(ts, prefix))


# Grouping sets of :func:`demand_counts`, by name: (zone, period, cycle key) per side and cycle.
DEMAND_SETS = {
    "hourly_pickup": ["pu_zone", "pu_day", "pu_hour"],
    "hourly_dropoff": ["do_zone", "do_day", "do_hour"],
    "weekday_pickup": ["pu_zone", "pu_week", "pu_weekday"],
    "weekday_dropoff": ["do_zone", "do_week", "do_weekday"],
}


def demand_counts(t: DataFrame) -> DataFrame:
    """Trip counts of all four demand profiles in one pass, as grouping sets.

    One scan and one shuffle count trips per (zone, day of year, hour) and
    per (zone, ISO week, weekday), on the pickup and on the drop-off side;
    ``demand_set`` names the set of each row.
    """
    keyed = t.select(
        "pu_zone", F.dayofyear("pickup_ts").alias("pu_day"), F.hour("pickup_ts").alias("pu_hour"),
        F.weekofyear("pickup_ts").alias("pu_week"), F.dayofweek("pickup_ts").alias("pu_weekday"),
        "do_zone", F.dayofyear("dropoff_ts").alias("do_day"), F.hour("dropoff_ts").alias("do_hour"),
        F.weekofyear("dropoff_ts").alias("do_week"), F.dayofweek("dropoff_ts").alias("do_weekday"),
    )
    keys = keyed.columns
    sets = [[F.col(c) for c in cols] for cols in DEMAND_SETS.values()]
    agg = keyed.groupingSets(sets, *keys).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))

    def gid_of(cols):
        return sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in cols)

    name = F.lit(None).cast("string")
    for set_name, cols in DEMAND_SETS.items():
        name = F.when(F.col("gid") == gid_of(cols), F.lit(set_name)).otherwise(name)
    return agg.withColumn("demand_set", name).drop("gid")


def demand_reports_from(counts: DataFrame) -> dict[str, DataFrame]:
    """The four demand profiles (``zone_id, <hour|weekday>, mean_trips, sd_trips``) from :func:`demand_counts`."""
    out = {}
    for set_name, (zone, _, key) in DEMAND_SETS.items():
        cycle = "hour" if set_name.startswith("hourly") else "weekday"
        out[f"{set_name.split('_')[0]}_demand_{set_name.split('_')[1]}"] = (
            counts.filter(F.col("demand_set") == set_name)
            .groupBy(F.col(zone).alias("zone_id"), F.col(key).alias(cycle))
            .agg(F.avg("n").alias("mean_trips"), F.stddev_samp("n").alias("sd_trips"))
        )
    return out


# Reports of :func:`hotspot_route_aggregates`: grouping keys (renamed on output) and the key that
# is null exactly for rows the report's filter rejects.
HOTSPOT_ROUTE_SETS = {
    "pickup_hotspots_by_hour": ({"p_hour": "hour", "p_zone": "zone_id"}, "p_zone"),
    "pickup_hotspots_by_month": ({"p_month": "month", "p_zone": "zone_id"}, "p_zone"),
    "dropoff_hotspots_by_hour": ({"d_hour": "hour", "d_zone": "zone_id"}, "d_zone"),
    "dropoff_hotspots_by_month": ({"d_month": "month", "d_zone": "zone_id"}, "d_zone"),
    "routes_by_month": ({"r_month": "month", "r_pu": "pu_zone", "r_do": "do_zone"}, "r_pu"),
}


def hotspot_route_aggregates(t: DataFrame) -> DataFrame:
    """Counts for both sides' hotspots by hour and month and routes by month, in one pass.

    Each report has its own filter (known zones and stamps, drawable ids).
    The filter is folded into that report's grouping keys, which are null
    for rows it rejects, so one grouping-sets aggregate (one scan, one
    shuffle) serves all five; ``report`` names each row's report, and
    groups of rejected rows are dropped (kept rows never have a null key).
    """
    known = F.col("pu_zone").isNotNull() & F.col("do_zone").isNotNull() & F.col("pickup_ts").isNotNull()
    pick = known & (F.col("pu_zone") < 264)
    drop = known & F.col("dropoff_ts").isNotNull() & (F.col("do_zone") < 264)
    route = known & (F.col("pu_zone") < 264) & (F.col("do_zone") < 264)
    keyed = t.select(
        F.when(pick, F.col("pu_zone")).alias("p_zone"),
        F.when(pick, F.hour("pickup_ts")).alias("p_hour"),
        F.when(pick, F.month("pickup_ts")).alias("p_month"),
        F.when(drop, F.col("do_zone")).alias("d_zone"),
        F.when(drop, F.hour("dropoff_ts")).alias("d_hour"),
        F.when(drop, F.month("dropoff_ts")).alias("d_month"),
        F.when(route, F.month("pickup_ts")).alias("r_month"),
        F.when(route, F.col("pu_zone")).alias("r_pu"),
        F.when(route, F.col("do_zone")).alias("r_do"),
    )
    keys = keyed.columns
    sets = [[F.col(c) for c in cols] for cols, _ in HOTSPOT_ROUTE_SETS.values()]
    agg = keyed.groupingSets(sets, *keys).agg(F.count(F.lit(1)).alias("n_trips"), F.grouping_id().alias("gid"))

    def gid_of(cols):
        return sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in cols)

    name = F.lit(None).cast("string")
    kept = F.lit(False)
    for report, (cols, guard) in HOTSPOT_ROUTE_SETS.items():
        is_set = F.col("gid") == gid_of(cols)
        name = F.when(is_set, F.lit(report)).otherwise(name)
        kept = kept | (is_set & F.col(guard).isNotNull())
    return agg.filter(kept).withColumn("report", name).drop("gid")


def hotspot_route_reports_from(aggregates: DataFrame) -> dict[str, DataFrame]:
    """The five reports of :func:`hotspot_route_aggregates`, under their usual columns."""
    return {
        report: aggregates.filter(F.col("report") == report).select(
            *[F.col(src).alias(dst) for src, dst in cols.items()], "n_trips"
        )
        for report, (cols, _) in HOTSPOT_ROUTE_SETS.items()
    }
