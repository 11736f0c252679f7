"""Trip, extract and zone readers.

Every reader declares its schema, so no pass over the data is spent on
inference and a changed file layout fails loudly instead of silently shifting
types. Parquet columns are matched to the declared names without regard to
case (Spark's default ``spark.sql.caseSensitive=false``), so ``VendorID`` and
``vendorid`` both resolve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The typed trip table as the fleet delivers it (source spelling). Stamps are
# wall-clock values without a zone, so they are read as TIMESTAMP_NTZ and never
# shifted by the session time zone.
TRIP_TABLE_SCHEMA = StructType(
    [
        StructField("vendorid", IntegerType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecodeid", IntegerType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pulocationid", IntegerType()),
        StructField("dolocationid", IntegerType()),
        StructField("payment_type", IntegerType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
    ]
)

# The all-text CSV export, under the export's own column spelling.
TRIP_EXTRACT_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in (
            "vendorid",
            "tpeppickupdatetime",
            "tpepdropoffdatetime",
            "passengercount",
            "tripdistance",
            "pulocationid",
            "dolocationid",
            "paymenttype",
            "fareamount",
            "tipamount",
            "totalamount",
        )
    ]
)

# Zone dimension: id, name, borough and outline text.
TAXI_ZONES_SCHEMA = StructType(
    [
        StructField("location_id", IntegerType()),
        StructField("zone", StringType()),
        StructField("borough", StringType()),
        StructField("the_geom", StringType()),
    ]
)


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan the typed trip table (Parquet) with its declared schema."""
    return spark.read.schema(TRIP_TABLE_SCHEMA).parquet(path)


def read_trip_extract(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the trip extract with every column as text.

    ``fmt`` is ``parquet`` for a stored copy or ``csv`` for the headed export;
    either way nothing is inferred and every cell stays a string until
    :func:`farebox.operators.cleaning.conform_extract` parses it.
    """
    reader = spark.read.schema(TRIP_EXTRACT_SCHEMA)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Scan the zone dimension with its declared schema."""
    return spark.read.schema(TAXI_ZONES_SCHEMA).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, infer: bool = False) -> DataFrame:
    """Read a headed CSV: with ``schema`` if given, else inferred or all text.

    Inference costs an extra pass over the files; prefer a declared schema.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table; the catalog is whatever the session is configured with."""
    return spark.table(name)


def query_trips(trips: DataFrame, sql: str, **params) -> DataFrame:
    """Run caller SQL over ``trips`` with named parameters bound, not formatted in.

    The SQL refers to the trip table as ``{trips}`` and to parameters as
    ``:name``; values travel as typed literals, so no value can change the
    shape of the statement.
    """
    return trips.sparkSession.sql(sql, args=params, trips=trips)
