"""Loaders and publishing shared by the jobs, plus shared SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.cleaning import STANDARD, conform_extract, conform_trips, drop_incomplete
from farebox.sources.sinks import write_parts, write_report
from farebox.sources.tables import TRIP_TABLE_SCHEMA, read_table, read_trip_extract, read_trip_table, read_zones
from farebox.sources.workspace import output_folder

TRIPS_FILE = "yellow_trips.parquet"
EXTRACT_FILE = "trip_extract.parquet"
ZONES_FILE = "taxi_zones.parquet"

# Session settings that name catalog tables for reports to read instead of files.
TRIPS_TABLE_KEY = "farebox.trips.table"
EXTRACT_TABLE_KEY = "farebox.extract.table"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}"


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed trip table under its source names: the catalog table named by ``farebox.trips.table``, else the file in ``data_dir``."""
    table = spark.conf.get(TRIPS_TABLE_KEY, None)
    if table:
        return read_table(spark, table).select(TRIP_TABLE_SCHEMA.names)
    return read_trip_table(spark, table_path(data_dir, TRIPS_FILE))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed trip table under the standard names."""
    return conform_trips(raw_trips(spark, data_dir))


def complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard trips with every one of the 17 fields present and no NaN."""
    return drop_incomplete(trips(spark, data_dir))


def extract(spark: SparkSession, data_dir: str, signed_ids: bool = False) -> DataFrame:
    """The text extract parsed into standard typed columns (ids as digit strings by default).

    With ``farebox.extract.table`` set, the loaded extract is read from that catalog table instead.
    """
    table = spark.conf.get(EXTRACT_TABLE_KEY, None)
    if table:
        loaded = read_table(spark, table).select(STANDARD)
        signed = [c for c in STANDARD if signed_ids or loaded.schema[c].dataType.typeName() != "integer"]
        return loaded.select([F.col(c) if c in signed else F.when(F.col(c) >= 0, F.col(c)).alias(c) for c in STANDARD])
    return conform_extract(read_trip_extract(spark, table_path(data_dir, EXTRACT_FILE)), signed_ids=signed_ids)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, table_path(data_dir, ZONES_FILE))


def publish_report(spark: SparkSession, df: DataFrame, job: str, order_by=None) -> DataFrame:
    """Write ``df`` as one headed CSV report in a fresh folder and return the rows as written."""
    folder = write_report(df, output_folder(spark, job), order_by)
    return spark.read.schema(df.schema).csv(folder, header=True)


def publish_parts(spark: SparkSession, df: DataFrame, job: str, order_by=None) -> tuple[DataFrame, str]:
    """Write headerless CSV parts to a new folder; return the rows as written and the folder."""
    path = output_folder(spark, job)
    write_parts(df, path, order_by)
    return spark.read.schema(df.schema).csv(path, header=False), path


# --- SQL fragments for the checking statements ---------------------------------------------

def not_nan_sql(c: str) -> str:
    """SQL test that ``c`` is not NaN.

    The text form is used because stored NaN bit patterns compare
    inconsistently in the SQL engine used for checking.
    """
    return f"lower(CAST({c} AS VARCHAR)) NOT LIKE '%nan%'"


_DOUBLES = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
            "improvement_surcharge", "total_amount"]
_OTHERS = ["vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "ratecodeid",
           "store_and_fwd_flag", "pulocationid", "dolocationid", "payment_type"]

# Trips with every field present and no NaN.
COMPLETE_TRIPS_SQL = "SELECT * FROM yellow_trips WHERE " + " AND ".join(
    [f"{c} IS NOT NULL" for c in _OTHERS] + [f"{c} IS NOT NULL AND {not_nan_sql(c)}" for c in _DOUBLES]
)

# Trips fit for the payment reports.
VALID_PAYMENT_TRIPS_SQL = (
    "SELECT * FROM yellow_trips WHERE vendorid IS NOT NULL AND passenger_count > 0 "
    f"AND {not_nan_sql('trip_distance')} AND trip_distance > 0 AND trip_distance < 40000 "
    f"AND {not_nan_sql('fare_amount')} AND fare_amount > 0 AND {not_nan_sql('total_amount')} AND total_amount > 0"
)

# Whole seconds between the stamps, each truncated to its second.
DURATION_SQL = (
    "abs(CAST(epoch(date_trunc('second', tpep_dropoff_datetime)) AS BIGINT) "
    "- CAST(epoch(date_trunc('second', tpep_pickup_datetime)) AS BIGINT))"
)

# Complete trips inside the plausible distance and speed ranges, with their speed.
PLAUSIBLE_SPEED_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT *, 3600 * trip_distance / nullif({DURATION_SQL}, 0) AS speed FROM ({COMPLETE_TRIPS_SQL})
) WHERE trip_distance > 0.5 AND trip_distance < 100 AND speed IS NOT NULL AND {not_nan_sql('speed')}
  AND speed > 1 AND speed < 300
"""


def _trimmed(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def digits_sql(c: str) -> str:
    """Integer from a digit-string cell, else null."""
    return f"CASE WHEN regexp_full_match({_trimmed(c)}, '[0-9]+') THEN TRY_CAST({_trimmed(c)} AS INTEGER) END"


def signed_int_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({_trimmed(c)}, '-?[0-9]+') THEN TRY_CAST({_trimmed(c)} AS INTEGER) END"


def decimal_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({_trimmed(c)}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({_trimmed(c)} AS DOUBLE) END")


def stamp_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({_trimmed(c)}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}( UTC)?') "
            f"THEN try_strptime(substr({_trimmed(c)}, 1, 19), '%Y-%m-%d %H:%M:%S') END")


# The extract parsed cell by cell, zone ids as digit strings.
PARSED_EXTRACT_SQL = f"""
SELECT {stamp_sql('tpeppickupdatetime')} AS pickup_ts, {stamp_sql('tpepdropoffdatetime')} AS dropoff_ts,
       {digits_sql('pulocationid')} AS pu_zone, {digits_sql('dolocationid')} AS do_zone
FROM trip_extract
"""

# One name per zone id: the least zone name, with its borough.
ZONE_NAMES_SQL = """
SELECT location_id AS zone_id, arg_min(zone, zone) AS zone, arg_min(borough, (zone, borough)) AS borough
FROM taxi_zones WHERE location_id IS NOT NULL GROUP BY location_id
"""
