"""Sorted reports, top-k lists and leaderboards.

Ties are broken by ascending zone id (nulls last), so every ranking is
deterministic. Global top-k uses ``orderBy().limit()``, which Spark runs as
a per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.zones import with_zone_names


def busiest_first(counts: DataFrame, period: str, count: str = "n_trips", limit: int | None = None) -> DataFrame:
    """Sort by period and count, both descending; optionally keep the first ``limit`` rows."""
    others = [F.col(c).asc_nulls_last() for c in counts.columns if c not in (period, count)]
    ordered = counts.orderBy(F.col(period).desc_nulls_last(), F.col(count).desc(), *others)
    return ordered.limit(limit) if limit else ordered


def top_zones(flow: DataFrame, n: int = 10, zone: str = "location_id") -> DataFrame:
    """Most popular origins and destinations: ``side, rank, location_id, n_trips``.

    ``flow`` has one row per zone with ``pickup_count`` and ``dropoff_count``.
    Zones without a trip on a side are not ranked on it, so a side may have
    fewer than ``n`` rows. The flow has one row per zone, so the per-side
    window sorts a bounded number of rows.
    """
    sides = flow.select(
        zone,
        F.inline(
            F.array(
                F.struct(F.lit("pickup").alias("side"), F.col("pickup_count").alias("n_trips")),
                F.struct(F.lit("dropoff").alias("side"), F.col("dropoff_count").alias("n_trips")),
            )
        ),
    ).filter(F.col("n_trips") > 0)
    order = Window.partitionBy("side").orderBy(F.col("n_trips").desc(), F.col(zone).asc_nulls_last())
    ranked = sides.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return ranked.select("side", "rank", F.col(zone).alias("location_id"), "n_trips")


def floor_to(value: str, digits: int = 3):
    """``value`` rounded down to ``digits`` decimals, as a double."""
    return F.floor(F.col(value), digits).cast("double")


def zone_leaderboard(stats: DataFrame, names: DataFrame, value: str, by: str | None = None, n: int = 15) -> DataFrame:
    """The ``n`` zones with the highest ``value`` (per ``by`` group), with names.

    Ranks are given before the name lookup, so zones missing from the
    dimension leave gaps; ``value`` is rounded down to 3 decimals.
    Columns: ``[by,] rank, zone_id, zone, borough, value``.
    """
    if by is None:
        top = stats.orderBy(F.col(value).desc(), F.col("zone_id").asc_nulls_last()).limit(n)
        ranked = top.withColumn(
            "rank", F.row_number().over(Window.orderBy(F.col(value).desc(), F.col("zone_id").asc_nulls_last()))
        )
        keys = []
    else:
        order = Window.partitionBy(by).orderBy(F.col(value).desc(), F.col("zone_id").asc_nulls_last())
        ranked = stats.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
        keys = [by]
    named = with_zone_names(ranked, names)
    return named.select(*keys, F.col("rank").cast("int"), "zone_id", "zone", "borough", floor_to(value).alias("value"))


def extreme_zones(stats: DataFrame, value: str = "avg_dist", n: int = 6) -> DataFrame:
    """The ``n`` highest and ``n`` lowest rows by ``value``: adds ``extreme`` and ``rank``; overlap kept."""
    def pick(label: str, key):
        order = [key, F.col("zone_id").asc_nulls_last()]
        top = stats.orderBy(*order).limit(n)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).withColumn("extreme", F.lit(label))

    both = pick("longest", F.col(value).desc()).unionByName(pick("shortest", F.col(value).asc()))
    return both.select("extreme", F.col("rank").cast("int"), *[c for c in stats.columns])


def compare_zones(profile: DataFrame, names: DataFrame, groups: dict[str, list[int]], period: str) -> DataFrame:
    """Named, time-ordered demand series for chosen zones, tagged with their group.

    ``zone_group, zone_id, zone, borough, <period>, mean_trips, sd_trips``.
    """
    pairs = [x for g, ids in groups.items() for i in ids for x in (F.lit(i), F.lit(g))]
    group_of = F.create_map(*pairs)
    wanted = [i for ids in groups.values() for i in ids]
    chosen = profile.filter(F.col("zone_id").isin(wanted))
    named = with_zone_names(chosen, names.filter(F.col("zone_id").isin(wanted)))
    return named.select(
        F.element_at(group_of, F.col("zone_id")).alias("zone_group"),
        "zone_id", "zone", "borough", period, "mean_trips", "sd_trips",
    ).orderBy("zone_group", "zone_id", period)
