"""Summaries that are stored once and answer later questions without the trips.

A summary holds one row per zone and day or month and can be merged: days over several
loads, months into quarters and years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.cleaning import drop_incomplete, plausible_trips, valid_payments

SKETCH = 1000  # size of a quantile sketch; ranks are then within about 0.3% of the number of values


def zone_days(t: DataFrame, *apart: str) -> DataFrame:
    """Parts of the zone-day summary of well-formed trips, one per zone, day and value of the columns ``apart``.

    ``n``, ``mean`` and ``squares`` (squared deviations from the mean) of trip distances and the
    takings can be merged without loss; see :func:`merged_days`.
    """
    distance = F.col("trip_distance")
    return valid_payments(t).groupBy(*apart, F.to_date("pickup_ts").alias("date"), F.col("pu_zone").alias("zone_id")).agg(
        F.count("*").alias("n"), F.avg(distance).alias("mean"), (F.var_pop(distance) * F.count("*")).alias("squares"), F.sum("total_amount").alias("takings"))


def merged_days(parts: DataFrame) -> DataFrame:
    """``date, zone_id, n_trips, avg_dist, sd_dist, takings`` from all parts of the zone-day summary."""
    day = Window.partitionBy("date", "zone_id")
    mean = F.sum(F.col("n") * F.col("mean")).over(day) / F.sum("n").over(day)
    # Deviations from the common mean: those within each part, and those of the parts' own means.
    squares = F.sum(F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("all"), F.lit(2)))
    return parts.withColumn("all", mean).groupBy("date", "zone_id").agg(
        F.sum("n").alias("n_trips"), F.first("all").alias("avg_dist"),
        F.sqrt(F.try_divide(squares, F.nullif(F.sum("n") - 1, F.lit(0)))).alias("sd_dist"), F.sum("takings").alias("takings"))


def travel_months(t: DataFrame, year: int = 2018) -> DataFrame:
    """Per pickup zone and month: number of trips, and sketches of their distances and speeds.

    Complete and plausible trips only. A sketch answers any percentile and has a bounded size.
    """
    trips = plausible_trips(drop_incomplete(t)).where(F.year("pickup_ts") == year)
    return trips.groupBy(F.col("pu_zone").alias("zone_id"), F.trunc(F.to_date("pickup_ts"), "month").alias("month")).agg(
        F.count("*").alias("n_trips"), *[F.kll_sketch_agg_double(c, F.lit(SKETCH)).alias(name) for c, name in (("trip_distance", "distance"), ("speed", "speed"))])


def travel_percentiles(months: DataFrame) -> DataFrame:
    """Usual and extreme distances and speeds per zone and month, quarter and year, from stored months.

    ``zone_id, period, period_start, n_trips, distance_p50, distance_p90, speed_p10, speed_p50, speed_p90``.
    Percentiles are values that occur.
    """
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start")) for p in ("month", "quarter", "year")]))

    def at(sketch: str, percent: int) -> Column:
        return F.kll_sketch_get_quantile_double(sketch, F.lit(percent / 100)).alias(f"{sketch}_p{percent}")

    merged = months.select("*", periods.alias("p")).groupBy("zone_id", "p.period", "p.period_start").agg(
        F.sum("n_trips").alias("n_trips"), *[F.kll_merge_agg_double(c).alias(c) for c in ("distance", "speed")])
    return merged.select("zone_id", "period", "period_start", "n_trips", at("distance", 50), at("distance", 90), at("speed", 10), at("speed", 50), at("speed", 90))
