"""Map layers: per-hour ranges, log-scaled intensities and JSON payloads.

What a map page would do one hour or one click at a time is done here for
every hour and zone at once, with window aggregates over small partitions
(one per hour, or per hour and zone).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SCALES = {"log": F.log, "log1p": F.log1p, "linear": lambda c: c}


def hour_layer(df: DataFrame, value: str, hour: int | None = 18) -> DataFrame:
    """One hour's rows (all hours if None) with ``min_value`` and ``max_value`` of that hour."""
    if hour is not None:
        if not isinstance(hour, int) or not 0 <= hour <= 23:
            raise ValueError("hour must be an integer from 0 to 23")
        df = df.filter(F.col("hour") == hour)
    w = Window.partitionBy("hour")
    return df.withColumn("min_value", F.min(value).over(w)).withColumn("max_value", F.max(value).over(w))


def intensity(df: DataFrame, value: str, by: list[str], scale: str = "log", out=(0.01, 0.85)) -> DataFrame:
    """Min-max scale ``value`` within ``by`` groups to ``out``, after a log, log1p or no transform.

    A group whose values are all equal gets the middle of ``out``.
    """
    lo, hi = out
    f = _SCALES[scale]
    w = Window.partitionBy(*by)
    v: Column = f(F.col(value))
    vmin = f(F.min(value).over(w))
    vmax = f(F.max(value).over(w))
    scaled = F.when(vmax == vmin, F.lit((lo + hi) / 2)).otherwise(
        F.lit(lo) + F.lit(hi - lo) * (v - vmin) / (vmax - vmin)
    )
    return df.withColumn("intensity", scaled)


def outbound(routes: DataFrame) -> DataFrame:
    """Destinations of each origin per pickup hour, log-scaled within that origin."""
    known = routes.filter(F.col("hour").isNotNull() & F.col("pu_zone").isNotNull())
    return intensity(known, "n_trips", ["hour", "pu_zone"]).select("hour", "pu_zone", "do_zone", "n_trips", "intensity")


def inbound(routes: DataFrame) -> DataFrame:
    """Origins of each destination per drop-off hour, log-scaled within that destination."""
    known = routes.filter(F.col("hour").isNotNull() & F.col("do_zone").isNotNull())
    return intensity(known, "n_trips", ["hour", "do_zone"]).select("hour", "pu_zone", "do_zone", "n_trips", "intensity")


def layer_json(routes: DataFrame) -> DataFrame:
    """Per hour, a JSON document of its route records and count range: ``hour, payload``.

    ``{"records": [{"puLocationId", "doLocationId", "count", "hour"}...],
    "min": n, "max": n}`` with every record field a decimal string, ``-1`` for
    a missing zone, records ordered by pickup then drop-off zone, nulls last.
    One hour holds at most one record per zone pair, so the document size is
    bounded by the zone count, not by the number of trips.
    """
    key = F.struct(
        F.col("pu_zone").isNull().alias("pu_missing"),
        F.col("pu_zone").alias("pu"),
        F.col("do_zone").isNull().alias("do_missing"),
        F.col("do_zone").alias("do"),
    )
    record = F.struct(
        F.coalesce(F.col("pu_zone").cast("string"), F.lit("-1")).alias("puLocationId"),
        F.coalesce(F.col("do_zone").cast("string"), F.lit("-1")).alias("doLocationId"),
        F.col("n_trips").cast("string").alias("count"),
        F.col("hour").cast("string").alias("hour"),
    )
    per_hour = routes.filter(F.col("hour").isNotNull()).groupBy("hour").agg(
        F.sort_array(F.collect_list(F.struct(key.alias("k"), record.alias("r")))).alias("items"),
        F.min("n_trips").alias("min"),
        F.max("n_trips").alias("max"),
    )
    doc = F.struct(F.transform("items", lambda x: x["r"]).alias("records"), F.col("min"), F.col("max"))
    return per_hour.select(F.col("hour").cast("int"), F.to_json(doc).alias("payload"))
