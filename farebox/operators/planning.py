"""Figures for planning a fleet: demand by date, usual fares, cabs under way, unusual days, demand ahead."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.timeparts import duration_s, wall_seconds
from farebox.operators.cleaning import known_zones, plausible_trips

HOUR = 3600


def demand_by_date(t: DataFrame, modulus: int = 4, holdout: int = 2) -> DataFrame:
    """Pickups per zone, date and hour, with ``split`` by ISO week; years stay apart.

    Hours without pickups have no row; rows without a zone are left out.
    """
    ts = F.col("pickup_ts")
    counts = t.where(F.col("pu_zone").isNotNull()).groupBy(
        F.col("pu_zone").alias("zone_id"), F.to_date(ts).alias("date"), F.hour(ts).alias("hour")
    ).agg(F.count("*").alias("n_trips"))
    week = F.weekofyear("date")
    return counts.select(
        F.when(week % modulus == holdout, "test").otherwise("train").alias("split"), "zone_id", "date",
        F.month("date").alias("month"), week.alias("week"), F.dayofweek("date").alias("weekday"), "hour", "n_trips")


def fare_guide(t: DataFrame) -> DataFrame:
    """Usual fare and duration per directed zone pair, as values that occur in the pair.

    The percentiles are exact. They are merged from counts per distinct value, so a
    busy pair costs a task no more than its distinct fares.
    """
    t = known_zones(t).withColumn("duration_s", duration_s("pickup_ts", "dropoff_ts"))
    kept = t.where("duration_s > 0 AND trip_distance > 0 AND NOT isnan(trip_distance) AND fare_amount > 0 AND NOT isnan(fare_amount)")

    def at(share: float, value: str) -> Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {value})")

    return kept.groupBy("pu_zone", "do_zone").agg(
        F.count("*").alias("n_trips"),
        *[at(p / 100, "fare_amount").cast("double").alias(f"fare_p{p}") for p in (10, 50, 90)],
        *[at(p / 100, "duration_s").cast("long").alias(f"duration_p{p}") for p in (50, 90)])


def trips_under_way(t: DataFrame) -> DataFrame:
    """Most and average number of plausible trips under way at once, per date and hour.

    Each trip is cut at full hours. An hour's starts and ends are added up per second
    before they are put in order, so an hour never has more than 3,601 rows to sort.
    """
    cut = (
        plausible_trips(t).select(wall_seconds("pickup_ts").alias("start"), wall_seconds("dropoff_ts").alias("end"))
        .where("end > start")
        .withColumn("at", F.explode(F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR))))
        .select("at", F.greatest(F.col("start") - F.col("at") * HOUR, F.lit(0)).alias("start"),
                F.least(F.col("end") - F.col("at") * HOUR, F.lit(HOUR)).alias("end"))
    )
    changes = cut.select("at", F.inline(F.array(
        F.struct(F.col("start").alias("second"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("second"), F.lit(-1).alias("change")),
    ))).groupBy("at", "second").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("at").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        changes.withColumn("under_way", F.sum("change").over(so_far)).groupBy("at")
        # Ends less starts: the seconds that all trips spend in the hour.
        .agg(F.max("under_way").alias("peak_trips"), (-F.sum(F.col("second") * F.col("change")) / HOUR).alias("mean_trips"))
        .select(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("at") / 24).cast("int")).alias("date"),
                F.pmod("at", F.lit(24)).cast("int").alias("hour"), "peak_trips", "mean_trips")
    )


def unusual_days(t: DataFrame, year: int = 2018, width: float = 1.96) -> DataFrame:
    """Dates on which a zone's pickups lie outside mean +- ``width`` deviations of that weekday.

    Every zone has a count for every date of the year, zero included.
    """
    first, last = (F.lit(f"{year}-{d}").cast("date") for d in ("01-01", "12-31"))
    counts = t.where(F.year("pickup_ts") == year).groupBy(
        F.col("pu_zone").alias("zone_id"), F.to_date("pickup_ts").alias("date")).agg(F.count("*").alias("n"))
    # A zone has at most 366 counts, which are looked up for each date of the year.
    days = counts.groupBy("zone_id").agg(F.map_from_entries(F.collect_list(F.struct("date", "n"))).alias("n")).select(
        "zone_id", "n", F.explode(F.sequence(first, last)).alias("date"))
    same = Window.partitionBy("zone_id", "weekday")
    return days.select(
        "zone_id", "date", F.dayofweek("date").alias("weekday"), F.coalesce(F.try_element_at("n", F.col("date")), F.lit(0)).alias("n_trips")
    ).withColumns({"mean_trips": F.avg("n_trips").over(same), "sd_trips": F.stddev_samp("n_trips").over(same)}).where(
        F.abs(F.col("n_trips") - F.col("mean_trips")) > width * F.col("sd_trips"))


def demand_forecast(t: DataFrame, first: date, start: date, end: date, half_life: int = 182, prior_weeks: float = 8.0) -> DataFrame:
    """Pickups per zone for every hour of ``start`` to ``end``, with a ``prediction`` from ``first`` to the day before ``start``.

    A zone's usual pickups at an hour of the week are an average over the history in
    which a day counts half as much as one ``half_life`` days later. Quiet zones have
    few pickups to average, so ``prior_weeks`` weeks of what the zone would have if it
    followed the whole city's week are added. Hours without pickups count as 0.
    """
    counts = (
        t.where("pu_zone < 264 AND pickup_ts IS NOT NULL")
        .groupBy(F.col("pu_zone").alias("zone_id"), F.to_date("pickup_ts").alias("date"), F.hour("pickup_ts").alias("hour"))
        .agg(F.count("*").alias("n")).where(F.col("date").between(F.lit(first), F.lit(end)))
    )
    days = t.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.date_sub(F.lit(start), 1))).alias("date")).select(
        "date", F.dayofweek("date").alias("weekday"), F.pow(F.lit(0.5), F.datediff(F.lit(start), "date") / half_life).alias("weight"))
    # How much history each weekday has, days without any trip included.
    weeks = days.groupBy("weekday").agg(F.sum("weight").alias("weeks"))
    usual = (
        counts.join(days, "date")
        .groupBy("zone_id", "weekday", "hour").agg(F.sum(F.col("n") * F.col("weight")).alias("n"))
    )
    city = usual.groupBy("weekday", "hour").agg(F.sum("n").alias("city_n"))
    zones = usual.groupBy("zone_id").agg(F.sum("n").alias("zone_n"))
    share = F.col("zone_n") / F.sum("zone_n").over(Window.partitionBy())  # a row per zone
    # Every zone gets every hour of the period: a few hundred zones by the period's hours.
    grid = zones.select("zone_id", share.alias("share")).withColumn("date", F.explode(F.sequence(F.lit(start), F.lit(end)))).select(
        "*", F.dayofweek("date").alias("weekday"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    expected = F.col("share") * F.coalesce("city_n", F.lit(0.0)) / F.col("weeks")
    return (
        grid.join(weeks, "weekday").join(city, ["weekday", "hour"], "left").join(usual, ["zone_id", "weekday", "hour"], "left")
        .withColumn("prediction", (F.coalesce("n", F.lit(0.0)) + prior_weeks * expected) / (F.col("weeks") + prior_weeks)).drop("n")
        .join(counts, ["zone_id", "date", "hour"], "left")
        .select("zone_id", "date", "hour", F.coalesce("n", F.lit(0)).alias("n_trips"), "prediction")
    )
