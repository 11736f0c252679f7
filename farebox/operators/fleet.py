"""Where cabs wait, share and drift: figures that relate one trip to the next.

Each of them orders trips in time within a zone or route. To keep a busy zone from
landing in one task, trips are first added up per second or per five minutes; what has
to be put in order then is bounded by the calendar, not by the number of trips.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.timeparts import wall_micros, wall_seconds
from farebox.operators.cleaning import known_zones

HOUR = 3600
BELOW = 264  # ids from here on are no real zones


def wait_times(t: DataFrame, year: int = 2018) -> DataFrame:
    """Per zone and hour of drop-off: how long until the next pickup in that zone.

    ``zone_id, hour, n_dropoffs, n_waits, wait_p50, wait_p90`` in seconds. A drop-off's wait ends with
    the earliest pickup at or after it; several may wait for the same one, and those after
    the zone's last pickup have none. Percentiles are values that occur.

    The search looks within the drop-off's own hour of the calendar first; only if nothing
    follows there, the first pickup of the zone's later hours counts.
    """
    start, end = wall_seconds("pickup_ts"), wall_seconds("dropoff_ts")
    kept = t.where((F.year("pickup_ts") == year) & (F.year("dropoff_ts") == year) & (end > start))
    ends = kept.select(F.inline(F.array(
        F.struct(F.col("pu_zone").alias("zone_id"), start.alias("second"), F.lit(1).alias("pickups"), F.lit(0).alias("dropoffs")),
        F.struct(F.col("do_zone").alias("zone_id"), end.alias("second"), F.lit(0).alias("pickups"), F.lit(1).alias("dropoffs")),
    ))).where(F.col("zone_id") < BELOW)
    seconds = ends.groupBy("zone_id", "second").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")).withColumns(
        {"at": F.floor(F.col("second") / HOUR), "pickup": F.when(F.col("pickups") > 0, F.col("second"))})

    later_seconds = Window.partitionBy("zone_id", "at").orderBy(F.desc("second")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later_hours = Window.partitionBy("zone_id").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    hours = seconds.groupBy("zone_id", "at").agg(F.min("pickup").alias("first")).select(
        "zone_id", "at", F.min("first").over(later_hours).alias("afterwards"))
    waits = (
        seconds.withColumn("here", F.min("pickup").over(later_seconds)).where("dropoffs > 0").join(hours, ["zone_id", "at"])
        .groupBy("zone_id", F.pmod("at", F.lit(24)).cast("int").alias("hour"), (F.coalesce("here", "afterwards") - F.col("second")).alias("wait"))
        .agg(F.sum("dropoffs").alias("n"))
    )
    group = Window.partitionBy("zone_id", "hour")
    n = F.when(F.col("wait").isNotNull(), F.col("n"))
    ranked = waits.withColumns({"upto": F.sum(n).over(group.orderBy(F.col("wait").asc_nulls_last())), "all": F.sum(n).over(group)})
    return ranked.groupBy("zone_id", "hour").agg(
        F.sum("n").alias("n_dropoffs"), F.coalesce(F.sum(n), F.lit(0)).alias("n_waits"),
        *[F.min(F.when(100 * F.col("upto") >= p * F.col("all"), F.col("wait"))).alias(f"wait_p{p}") for p in (50, 90)])


def shared_rides(t: DataFrame, apart: int = 300) -> DataFrame:
    """Per route: its trips and how many pairs of them could have shared a cab.

    ``pu_zone, do_zone, n_trips, n_pairs``. Two trips can share if their pickups are at most ``apart``
    seconds apart, and each trip shares once. Rows identical in every column are one trip.

    Trips that follow each other that closely form a chain, and a chain of n trips gives n / 2 pairs,
    rounded down. All trips within the same ``apart`` seconds of the clock are in one chain, so chains
    are put together from one row per such slot.
    """
    width = F.lit(apart * 1_000_000)
    at = wall_micros("pickup_ts")
    slots = (
        known_zones(t.distinct()).groupBy("pu_zone", "do_zone", (at - F.pmod(at, width)).alias("slot"))
        .agg(F.count("*").alias("n"), F.min(at).alias("first"), F.max(at).alias("last"))
    )
    route = Window.partitionBy("pu_zone", "do_zone").orderBy("slot")
    starts = (F.col("first") - F.lag("last").over(route) > width).cast("int")
    chains = slots.withColumn("starts", starts).withColumn("chain", F.coalesce(F.sum("starts").over(route), F.lit(0)))
    return chains.groupBy("pu_zone", "do_zone", "chain").agg(F.sum("n").alias("n")).groupBy("pu_zone", "do_zone").agg(
        F.sum("n").alias("n_trips"), F.sum(F.floor(F.col("n") / 2)).cast("long").alias("n_pairs"))


def drift(t: DataFrame, rides: int = 20, tolerance: float = 0.0) -> DataFrame:
    """Where cabs are after ``rides`` rides if each takes its next fare where the last one ended.

    ``zone_id, pickup_share, drift_share``. Cabs start out like the pickups and move on in proportion to
    each zone's trips; from a zone without pickups they spread like the pickups again. Stops
    earlier once no share changes by more than ``tolerance``; at 0 every ride is made.

    Trips are counted per route on the cluster. There are fewer than 264 x 264 routes, so the
    rides themselves are small array steps on these counts.
    """
    routes = known_zones(t).groupBy("pu_zone", "do_zone").agg(F.count("*").alias("n")).toArrow()
    start, end, n = (routes[c].to_numpy() for c in ("pu_zone", "do_zone", "n"))
    zones = np.unique(np.concatenate([start, end]))
    start, end = np.searchsorted(zones, start), np.searchsorted(zones, end)
    pickups = np.bincount(start, n, len(zones))
    share = pickups / max(1, pickups.sum())
    part, idle, cabs = n / pickups[start], pickups == 0, share
    for _ in range(rides):
        before, cabs = cabs, np.bincount(end, part * cabs[start], len(zones)) + share * cabs[idle].sum()
        if tolerance and np.abs(cabs - before).max() <= tolerance:
            break
    rows = list(zip(zones.tolist(), share.tolist(), cabs.tolist(), strict=True))
    return t.sparkSession.createDataFrame(rows, "zone_id int, pickup_share double, drift_share double")
