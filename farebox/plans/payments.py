"""Payment and tip jobs: statistics, histograms, cross tables and independence tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.binning import (
    DISTANCE_BINS,
    RATIO_BINS,
    RATIO_WIDE_BINS,
    TIP_BINS,
    TOTAL_BINS,
    TOTAL_TEST_BINS,
    BinSpec,
    bin_index,
)
from farebox.operators import payments
from farebox.operators.cleaning import valid_payments
from farebox.plans.common import VALID_PAYMENT_TRIPS_SQL, publish_report, trips
from farebox.sources.workspace import shared_dir


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_payments(trips(spark, data_dir))


def distance_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip length statistics per payment method on valid paid trips, as a report."""
    stats = payments.distance_by_payment(_valid(spark, data_dir))
    return publish_report(spark, stats, "distance_by_payment", ["payment_type"])


def tip_by_total_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip statistics per total-price bin, as a report ordered by bin."""
    stats = payments.tip_by_total(_valid(spark, data_dir))
    return publish_report(spark, stats, "tip_by_total_bin", ["bin"])


def total_tip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts of total-price bin against tip bin, long form, as a report."""
    table = payments.total_tip_table(_valid(spark, data_dir))
    return publish_report(spark, table, "total_tip_counts", ["total_bin", "tip_bin"])


def total_tip_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total-bin by tip-bin counts as a wide table: one column per tip label, 0 in empty cells.

    ``total_bin, total_label`` then the 62 tip labels in bin order, and
    ``none`` for trips without a tip amount.
    """
    long = payments.total_tip_table(_valid(spark, data_dir))
    wide = payments.widen(long, ["total_bin", "total_label"], "tip_label", list(TIP_BINS.labels))
    return wide.orderBy("total_bin")


def payment_distance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts of payment method against distance bin."""
    return payments.payment_distance_table(_valid(spark, data_dir))


def tip_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per 1% tip-share bin, as a report."""
    hist = payments.tip_ratio_histogram(_valid(spark, data_dir), RATIO_BINS)
    return publish_report(spark, hist, "tip_ratio_histogram", ["bin"])


def tip_ratio_histogram_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per 2% tip-share bin, up to 100%."""
    return payments.tip_ratio_histogram(_valid(spark, data_dir), RATIO_WIDE_BINS)


def coarse_tip_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1% tip-share histogram with the sparse 40-50% bins merged, plus a natural-log count."""
    hist = payments.tip_ratio_histogram(_valid(spark, data_dir), RATIO_BINS)
    return payments.coarsen_histogram(hist, 41, 50)


def payment_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Five payment reports from one scan of the valid paid trips.

    The grouping-sets aggregate (one shuffle) is checkpointed to the shared
    folder -- a few hundred rows -- and each report is derived from it.
    Reports with a written form are published like their single-report jobs.
    """
    shared_dir(spark)
    aggregates = payments.payment_aggregates(_valid(spark, data_dir)).checkpoint(eager=True)
    reports = payments.payment_reports_from(aggregates)
    orders = {"distance_by_payment": ["payment_type"], "tip_by_total_bin": ["bin"],
              "total_tip_counts": ["total_bin", "tip_bin"], "tip_ratio_histogram": ["bin"]}
    return {name: publish_report(spark, df, name, orders[name]) if name in orders else df
            for name, df in reports.items()}


def _binnable(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def _test(t: DataFrame, row, row_bins: BinSpec | None, col: str, col_bins: BinSpec) -> DataFrame:
    row_key = bin_index(row, row_bins) if row_bins else F.col(row)
    # Rows without a row or column category are left out; testing the raw values
    # keeps the bin expressions out of the scan filter.
    known = (_binnable(row) if row_bins else F.col(row).isNotNull()) & _binnable(col)
    cells = (
        t.filter(known)
        .select(row_key.alias("r"), bin_index(col, col_bins).alias("c"))
        .groupBy("r", "c")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return payments.independence_test(cells, "r", "c", "n")


def payment_distance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square test of independence of payment method and distance bin."""
    return _test(_valid(spark, data_dir), "payment_type", None, "trip_distance", DISTANCE_BINS)


def total_tip_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square test of independence of total-price bin and tip bin."""
    return _test(_valid(spark, data_dir), "total_amount", TOTAL_TEST_BINS, "tip_amount", TIP_BINS)


# --- the same results stated in SQL, for checking ------------------------------------------


def _bin_sql(value: str, spec: BinSpec) -> str:
    """Bin index in SQL: edges strictly below the value; null for null or NaN."""
    terms = " + ".join(f"CAST({value} > {e!r} AS INTEGER)" for e in spec.edges)
    return f"CASE WHEN {value} IS NULL OR lower(CAST({value} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {terms} END"


def _label_sql(index: str, spec: BinSpec) -> str:
    labels = ", ".join("'" + x + "'" for x in spec.labels)
    return f"([{labels}])[{index} + 1]"


_RATIO = "round(tip_amount / total_amount, 9)"

# Trip length per payment method on valid paid trips.
DISTANCE_BY_PAYMENT_SQL = f"""
SELECT payment_type, avg(trip_distance) AS avg_dist, var_samp(trip_distance) AS var_dist,
       CAST(count(*) AS BIGINT) AS n_trips
FROM ({VALID_PAYMENT_TRIPS_SQL}) GROUP BY 1
"""

# Tip statistics per total-price bin.
TIP_BY_TOTAL_BIN_SQL = f"""
SELECT bin, {_label_sql('bin', TOTAL_BINS)} AS label, avg(tip_amount) AS avg_tip, var_samp(tip_amount) AS var_tip,
       CAST(count(tip_amount) AS BIGINT) AS n_tips
FROM (SELECT {_bin_sql('total_amount', TOTAL_BINS)} AS bin, tip_amount FROM ({VALID_PAYMENT_TRIPS_SQL})) GROUP BY bin
"""

# Total-bin by tip-bin counts.
TOTAL_TIP_COUNTS_SQL = f"""
SELECT total_bin, {_label_sql('total_bin', TOTAL_BINS)} AS total_label, tip_bin, {_label_sql('tip_bin', TIP_BINS)} AS tip_label,
       CAST(count(*) AS BIGINT) AS n_trips
FROM (SELECT {_bin_sql('total_amount', TOTAL_BINS)} AS total_bin, {_bin_sql('tip_amount', TIP_BINS)} AS tip_bin
      FROM ({VALID_PAYMENT_TRIPS_SQL})) GROUP BY total_bin, tip_bin
"""

# Payment method by distance-bin counts.
PAYMENT_DISTANCE_COUNTS_SQL = f"""
SELECT payment_type, distance_bin, {_label_sql('distance_bin', DISTANCE_BINS)} AS distance_label,
       CAST(count(*) AS BIGINT) AS n_trips
FROM (SELECT payment_type, {_bin_sql('trip_distance', DISTANCE_BINS)} AS distance_bin FROM ({VALID_PAYMENT_TRIPS_SQL}))
GROUP BY payment_type, distance_bin
"""


def _ratio_sql(spec: BinSpec) -> str:
    return f"""
SELECT bin, {_label_sql('bin', spec)} AS label, CAST(count(*) AS BIGINT) AS n_trips
FROM (SELECT {_bin_sql(_RATIO, spec)} AS bin FROM ({VALID_PAYMENT_TRIPS_SQL})) GROUP BY bin
"""


# Trips per tip-share bin, in 1% and in 2% steps.
TIP_RATIO_HISTOGRAM_SQL = _ratio_sql(RATIO_BINS)
TIP_RATIO_HISTOGRAM_WIDE_SQL = _ratio_sql(RATIO_WIDE_BINS)

# The 1% histogram with bins 41-50 merged into 41 and the top bin renumbered 42.
COARSE_TIP_RATIO_HISTOGRAM_SQL = f"""
SELECT bin, label, CAST(sum(n_trips) AS BIGINT) AS n_trips, ln(sum(n_trips)) AS log_trips FROM (
  SELECT CASE WHEN bin < 41 THEN bin WHEN bin <= 50 THEN 41 ELSE bin - 9 END AS bin,
         CASE WHEN bin < 41 OR bin IS NULL THEN label WHEN bin <= 50 THEN '0.4~0.5' ELSE label END AS label, n_trips
  FROM ({TIP_RATIO_HISTOGRAM_SQL})
) GROUP BY bin, label
"""


def _chisq_sql(cells: str) -> str:
    """Statistic and degrees of freedom of a long count table ``(r, c, n)``; the tail is not in SQL."""
    return f"""
WITH cells AS ({cells}),
m AS (SELECT r, c, CAST(n AS DOUBLE) AS o, sum(n) OVER (PARTITION BY r) AS rs, sum(n) OVER (PARTITION BY c) AS cs,
             sum(n) OVER () AS tot FROM cells)
SELECT greatest(max(tot) * (sum(o * o / (rs * cs)) - 1), 0) AS statistic,
       CAST((count(DISTINCT r) - 1) * (count(DISTINCT c) - 1) AS BIGINT) AS dof
FROM m
"""


# Statistic and degrees of freedom of the two independence tests (more than one degree of freedom).
PAYMENT_DISTANCE_TEST_SQL = _chisq_sql(
    f"SELECT payment_type AS r, {_bin_sql('trip_distance', DISTANCE_BINS)} AS c, count(*) AS n "
    f"FROM ({VALID_PAYMENT_TRIPS_SQL}) WHERE payment_type IS NOT NULL GROUP BY 1, 2"
)
TOTAL_TIP_TEST_SQL = _chisq_sql(
    f"SELECT {_bin_sql('total_amount', TOTAL_TEST_BINS)} AS r, {_bin_sql('tip_amount', TIP_BINS)} AS c, count(*) AS n "
    f"FROM ({VALID_PAYMENT_TRIPS_SQL}) WHERE tip_amount IS NOT NULL GROUP BY 1, 2"
)
