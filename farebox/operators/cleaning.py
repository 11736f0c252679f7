"""Conforming and cleaning trips.

Cleaning differs per report and changes its answers, so there is no single
"clean trips" table: each report picks the filters it needs from here.
All filters are native predicates, so Catalyst pushes what it can (null
tests, zone bounds) into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from farebox.functions.parse import parse_double, parse_int, parse_stamp
from farebox.functions.timeparts import duration_s, speed_mph

# Source column of the typed trip table -> standard trip column.
TABLE_RENAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_ts",
    "tpep_dropoff_datetime": "dropoff_ts",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "pulocationid": "pu_zone",
    "dolocationid": "do_zone",
    "payment_type": "payment_type",
    "fare_amount": "fare_amount",
    "tip_amount": "tip_amount",
    "total_amount": "total_amount",
}
STANDARD = list(TABLE_RENAMES.values())

# Extract column (text) -> standard trip column and its parser.
EXTRACT_COLUMNS = {
    "vendor_id": ("vendorid", "int"),
    "pickup_ts": ("tpeppickupdatetime", "stamp"),
    "dropoff_ts": ("tpepdropoffdatetime", "stamp"),
    "passenger_count": ("passengercount", "int"),
    "trip_distance": ("tripdistance", "double"),
    "pu_zone": ("pulocationid", "int"),
    "do_zone": ("dolocationid", "int"),
    "payment_type": ("paymenttype", "int"),
    "fare_amount": ("fareamount", "double"),
    "tip_amount": ("tipamount", "double"),
    "total_amount": ("totalamount", "double"),
}


def _resolve(df: DataFrame, name: str) -> str:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise KeyError(name)


def conform_trips(df: DataFrame) -> DataFrame:
    """Expose the typed trip table under the standard names; extras pass through.

    Values are not changed or repaired: nulls and NaN stay as stored.
    """
    renames = {_resolve(df, src): dst for src, dst in TABLE_RENAMES.items()}
    standard = [F.col(src).alias(dst) for src, dst in renames.items()]
    extras = [F.col(c) for c in df.columns if c not in renames]
    return df.select(*standard, *extras)


def to_source_names(df: DataFrame, like: list[str]) -> DataFrame:
    """Undo :func:`conform_trips`: select columns back in the order of ``like``."""
    back = {dst: src for src, dst in TABLE_RENAMES.items()}
    inverse = {back.get(c, c): c for c in df.columns}
    return df.select(*[F.col(inverse[c]).alias(c) for c in like])


def conform_extract(df: DataFrame, signed_ids: bool = True) -> DataFrame:
    """Parse the all-text extract into the standard typed trip columns.

    Each cell is trimmed, then parsed by pattern; anything malformed -- a
    repeated header line, ``x`` or ``N/A`` zones, odd stamp layouts -- becomes
    null without failing. With ``signed_ids=False`` integers must be plain
    digit strings.
    """
    parsers = {
        "int": lambda c: parse_int(c, signed=signed_ids),
        "double": parse_double,
        "stamp": parse_stamp,
    }
    cols = []
    for dst, (src, kind) in EXTRACT_COLUMNS.items():
        cols.append(parsers[kind](F.col(_resolve(df, src))).alias(dst))
    return df.select(*cols)


def _not_nan(c: Column, df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return ~F.isnan(c)
    return F.lit(True)


def drop_incomplete(t: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep rows with no null in any column (or in ``subset``) and no NaN in a floating column."""
    names = subset or t.columns
    checks = [F.col(n).isNotNull() & _not_nan(F.col(n), t, n) for n in names]
    return t.filter(reduce(lambda a, b: a & b, checks))


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def valid_payments(t: DataFrame, max_distance: float = 40000) -> DataFrame:
    """Trips fit for the payment reports.

    Vendor known; passengers, distance, fare and total all positive;
    distance below ``max_distance`` (one absurd meter reading otherwise
    dominates the variances). A null or NaN in a tested column fails.
    """
    return t.filter(
        F.col("vendor_id").isNotNull()
        & (F.col("passenger_count") > 0)
        & _finite("trip_distance")
        & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") < max_distance)
        & _finite("fare_amount")
        & (F.col("fare_amount") > 0)
        & _finite("total_amount")
        & (F.col("total_amount") > 0)
    )


def known_zones(t: DataFrame, sides=("pickup", "dropoff"), below: int = 264) -> DataFrame:
    """Keep trips whose zone ids on ``sides`` are drawable (``< below``); null fails."""
    column = {"pickup": "pu_zone", "dropoff": "do_zone"}
    return t.filter(reduce(lambda a, b: a & b, [F.col(column[s]) < below for s in sides]))


def with_speed(t: DataFrame) -> DataFrame:
    """Add ``duration_s`` and ``speed`` (mph) from the wall-clock stamps."""
    return t.withColumn("duration_s", duration_s("pickup_ts", "dropoff_ts")).withColumn(
        "speed", speed_mph("trip_distance", "duration_s")
    )


def plausible_trips(t: DataFrame, distance=(0.5, 100.0), speed=(1.0, 300.0)) -> DataFrame:
    """Drop outliers with open bounds: distance, and unless ``speed`` is None, speed.

    Exactly 0.5 or 100 miles, or 1 or 300 mph, is dropped; zero duration,
    null and NaN fail. The speed check adds ``duration_s`` and ``speed``.
    """
    lo, hi = distance
    # Null and NaN distances fail the upper bound (NaN sorts above every number).
    cond = (F.col("trip_distance") > lo) & (F.col("trip_distance") < hi)
    if speed is None:
        return t.filter(cond)
    slo, shi = speed
    t = with_speed(t)
    # A null speed fails both comparisons, and NaN fails the upper one.
    return t.filter(cond & (F.col("speed") > slo) & (F.col("speed") < shi))
