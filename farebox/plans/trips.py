"""Row-level jobs: conforming, cleaning filters and derived trip columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.labels import payment_name
from farebox.functions.parse import parse_double, parse_int, parse_stamp
from farebox.functions.timeparts import calendar_keys, duration_s, midpoint, speed_mph
from farebox.operators import demand
from farebox.operators.cleaning import (
    EXTRACT_COLUMNS,
    conform_extract,
    drop_incomplete,
    known_zones,
    plausible_trips as plausible,
    to_source_names,
    valid_payments,
)
from farebox.plans.common import (
    COMPLETE_TRIPS_SQL,
    DURATION_SQL,
    EXTRACT_FILE,
    VALID_PAYMENT_TRIPS_SQL,
    decimal_sql,
    raw_trips,
    signed_int_sql,
    stamp_sql,
    table_path,
    trips,
)
from farebox.sources.catalog import load_trips
from farebox.sources.tables import TRIP_TABLE_SCHEMA, query_trips, read_trip_extract
from farebox.sources.workspace import output_folder

SOURCE_COLUMNS = [f.name for f in TRIP_TABLE_SCHEMA.fields]


def conform_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed trip table under the standard names, extra columns passed through unchanged."""
    return trips(spark, data_dir)


def conform_trip_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-text extract parsed into typed trip columns; malformed cells become null."""
    return conform_extract(read_trip_extract(spark, table_path(data_dir, EXTRACT_FILE)), signed_ids=True)


def load_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract into the catalog table ``trip_records``; rows without a pickup time go to ``trip_records_rejected``."""
    extract = read_trip_extract(spark, table_path(data_dir, EXTRACT_FILE))
    return load_trips(extract, "trip_records", "trip_records_rejected", output_folder(spark, "load_trip_table"))


def complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with every field present and no NaN, under the source names."""
    return drop_incomplete(raw_trips(spark, data_dir))


def valid_payment_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips fit for the payment and tip reports, under the source names."""
    return to_source_names(valid_payments(trips(spark, data_dir)), SOURCE_COLUMNS)


def known_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose pickup and drop-off zones are both drawable, under the source names."""
    return to_source_names(known_zones(trips(spark, data_dir)), SOURCE_COLUMNS)


def plausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips inside the plausible distance and speed ranges, under the source names."""
    return to_source_names(plausible(trips(spark, data_dir)), SOURCE_COLUMNS)


def trip_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday, day of year, ISO week and month of both stamps of every trip."""
    t = trips(spark, data_dir)
    return t.select(
        "pickup_ts", "dropoff_ts", "pu_zone", "do_zone",
        *calendar_keys("pickup_ts", "pu_"), *calendar_keys("dropoff_ts", "do_"),
    )


def trip_duration_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's duration in whole seconds, its speed in mph and its time midpoint."""
    t = trips(spark, data_dir).select("pickup_ts", "dropoff_ts", "trip_distance")
    d = duration_s("pickup_ts", "dropoff_ts")
    return t.select(
        "pickup_ts", "dropoff_ts", "trip_distance", d.alias("duration_s"),
        speed_mph("trip_distance", d).alias("speed"), midpoint("pickup_ts", "dropoff_ts").alias("midpoint_ts"),
    )


def trips_with_payment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's payment code with its method name."""
    t = trips(spark, data_dir)
    return t.select("pickup_ts", "pu_zone", "payment_type", "total_amount", payment_name("payment_type").alias("payment_name"))


def trip_extract_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell quality of the text extract: per column, null, malformed and parsed cells.

    ``column, n_null, n_malformed, n_parsed`` with one row per extract column,
    from a single aggregation pass. A malformed cell is present but does not
    parse (a repeated header, ``x`` zones, odd stamp layouts); the three
    counts of a column add up to the number of rows.
    """
    raw = read_trip_extract(spark, table_path(data_dir, EXTRACT_FILE))
    parsers = {"int": parse_int, "double": parse_double, "stamp": parse_stamp}
    counts = []
    for src, kind in EXTRACT_COLUMNS.values():
        cell, value = F.col(src), parsers[kind](F.col(src))
        counts += [
            F.count_if(cell.isNull()).alias(f"{src}_null"),
            F.count_if(cell.isNotNull() & value.isNull()).alias(f"{src}_bad"),
            F.count_if(value.isNotNull()).alias(f"{src}_ok"),
        ]
    rows = F.array(*[
        F.struct(F.lit(src).alias("column"), F.col(f"{src}_null").alias("n_null"),
                 F.col(f"{src}_bad").alias("n_malformed"), F.col(f"{src}_ok").alias("n_parsed"))
        for src, _ in EXTRACT_COLUMNS.values()
    ])
    return raw.agg(*counts).select(F.inline(rows))


def trip_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip as its pickup end and its drop-off end."""
    return demand.trip_ends(trips(spark, data_dir))


# Caller SQL for :func:`parameterised_trip_query`: valid card trips above a distance, per pickup zone.
CARD_TRIPS_BY_ZONE_QUERY = """
SELECT pu_zone AS zone_id, count(*) AS n_trips, avg(tip_amount) AS avg_tip
FROM {trips}
WHERE payment_type = :payment_type AND trip_distance > :min_distance
GROUP BY pu_zone
"""


def parameterised_trip_query(spark: SparkSession, data_dir: str, sql: str = CARD_TRIPS_BY_ZONE_QUERY,
                             **params) -> DataFrame:
    """Run caller SQL over the trip table with parameter values bound, not formatted into the text.

    By default: card trips longer than two miles, counted per pickup zone.
    """
    params = params or {"payment_type": 1, "min_distance": 2.0}
    return query_trips(trips(spark, data_dir), sql, **params)


# --- the same results stated in SQL, for checking ------------------------------------------

_STANDARD_SQL = """vendorid AS vendor_id, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
passenger_count, trip_distance, pulocationid AS pu_zone, dolocationid AS do_zone, payment_type, fare_amount,
tip_amount, total_amount"""

# The typed table under the standard names, extras after.
CONFORM_TRIP_TABLE_SQL = f"""
SELECT {_STANDARD_SQL}, ratecodeid, store_and_fwd_flag, extra, mta_tax, tolls_amount, improvement_surcharge
FROM yellow_trips
"""

# The extract parsed cell by cell.
CONFORM_TRIP_EXTRACT_SQL = f"""
SELECT {signed_int_sql('vendorid')} AS vendor_id, {stamp_sql('tpeppickupdatetime')} AS pickup_ts,
       {stamp_sql('tpepdropoffdatetime')} AS dropoff_ts, {signed_int_sql('passengercount')} AS passenger_count,
       {decimal_sql('tripdistance')} AS trip_distance, {signed_int_sql('pulocationid')} AS pu_zone,
       {signed_int_sql('dolocationid')} AS do_zone, {signed_int_sql('paymenttype')} AS payment_type,
       {decimal_sql('fareamount')} AS fare_amount, {decimal_sql('tipamount')} AS tip_amount,
       {decimal_sql('totalamount')} AS total_amount
FROM trip_extract
"""

COMPLETE_TRIPS_ONLY_SQL = COMPLETE_TRIPS_SQL
VALID_PAYMENT_TRIPS_ONLY_SQL = VALID_PAYMENT_TRIPS_SQL
KNOWN_ZONE_TRIPS_SQL = "SELECT * FROM yellow_trips WHERE pulocationid < 264 AND dolocationid < 264"

# Trips in the plausible distance and speed ranges (all columns as stored).
PLAUSIBLE_TRIPS_SQL = f"""
SELECT * EXCLUDE (speed) FROM (
  SELECT *, 3600 * trip_distance / nullif({DURATION_SQL}, 0) AS speed FROM yellow_trips
) WHERE trip_distance > 0.5 AND trip_distance < 100 AND lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%'
  AND speed > 1 AND speed < 300 AND lower(CAST(speed AS VARCHAR)) NOT LIKE '%nan%'
"""


def _calendar_sql(ts: str, p: str) -> str:
    return (f"CAST(hour({ts}) AS INTEGER) AS {p}hour, CAST(dayofweek({ts}) + 1 AS INTEGER) AS {p}weekday, "
            f"CAST(dayofyear({ts}) AS INTEGER) AS {p}day, CAST(weekofyear({ts}) AS INTEGER) AS {p}week, "
            f"CAST(month({ts}) AS INTEGER) AS {p}month")


# Calendar keys of both stamps.
TRIP_CALENDAR_FEATURES_SQL = f"""
SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts, pulocationid AS pu_zone,
       dolocationid AS do_zone, {_calendar_sql('tpep_pickup_datetime', 'pu_')}, {_calendar_sql('tpep_dropoff_datetime', 'do_')}
FROM yellow_trips
"""

# Duration, speed and midpoint of every trip.
TRIP_DURATION_SPEED_SQL = f"""
SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts, trip_distance,
       {DURATION_SQL} AS duration_s, 3600 * trip_distance / nullif({DURATION_SQL}, 0) AS speed,
       tpep_pickup_datetime + to_microseconds(CAST(trunc((epoch_us(tpep_dropoff_datetime)
           - epoch_us(tpep_pickup_datetime)) / 2.0) AS BIGINT)) AS midpoint_ts
FROM yellow_trips
"""

# Payment codes with their method names.
TRIPS_WITH_PAYMENT_NAMES_SQL = """
SELECT tpep_pickup_datetime AS pickup_ts, pulocationid AS pu_zone, payment_type, total_amount,
       CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' END AS payment_name
FROM yellow_trips
"""

# Parsed extract rows that have a pickup time, with its date.
LOAD_TRIP_TABLE_SQL = f"""
SELECT *, CAST(pickup_ts AS DATE) AS pickup_date FROM ({CONFORM_TRIP_EXTRACT_SQL}) WHERE pickup_ts IS NOT NULL
"""

# Both ends of every trip.
TRIP_ENDS_SQL = """
SELECT 'pickup' AS side, pulocationid AS zone_id, tpep_pickup_datetime AS ts FROM yellow_trips
UNION ALL
SELECT 'dropoff', dolocationid, tpep_dropoff_datetime FROM yellow_trips
"""

# The default parameterised query with its parameters written in.
PARAMETERISED_TRIP_QUERY_SQL = """
SELECT pulocationid AS zone_id, count(*) AS n_trips, avg(tip_amount) AS avg_tip
FROM yellow_trips WHERE payment_type = 1 AND trip_distance > 2.0 GROUP BY pulocationid
"""

def _quality_sql() -> str:
    kinds = {"int": signed_int_sql, "double": decimal_sql, "stamp": stamp_sql}
    parts = []
    for src, kind in EXTRACT_COLUMNS.values():
        value = kinds[kind](src)
        parts.append(
            f"SELECT '{src}' AS column, CAST(count(*) FILTER (WHERE {src} IS NULL) AS BIGINT) AS n_null, "
            f"CAST(count(*) FILTER (WHERE {src} IS NOT NULL AND ({value}) IS NULL) AS BIGINT) AS n_malformed, "
            f"CAST(count(*) FILTER (WHERE ({value}) IS NOT NULL) AS BIGINT) AS n_parsed FROM trip_extract"
        )
    return "\nUNION ALL\n".join(parts)


# Null, malformed and parsed cells per extract column.
TRIP_EXTRACT_QUALITY_SQL = _quality_sql()
