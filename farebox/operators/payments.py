"""How people pay and tip: statistics, histograms, cross tables and tests.

Bins are computed natively before aggregating and labelled after, so the
hot path never leaves whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.binning import (
    DISTANCE_BINS,
    RATIO_BINS,
    TIP_BINS,
    TOTAL_BINS,
    BinSpec,
    bin_index,
    bin_label,
    tip_share,
)
from farebox.functions.chisq import chi2_tail


def distance_by_payment(t: DataFrame) -> DataFrame:
    """Trip length per payment method: ``payment_type, avg_dist, var_dist, n_trips``."""
    return t.groupBy("payment_type").agg(
        F.avg("trip_distance").alias("avg_dist"),
        F.var_samp("trip_distance").alias("var_dist"),
        F.count(F.lit(1)).alias("n_trips"),
    )


def tip_by_total(t: DataFrame, bins: BinSpec = TOTAL_BINS) -> DataFrame:
    """Tip statistics per total-price bin: ``bin, label, avg_tip, var_tip, n_tips`` (non-null tips)."""
    stats = t.groupBy(bin_index("total_amount", bins).alias("bin")).agg(
        F.avg("tip_amount").alias("avg_tip"),
        F.var_samp("tip_amount").alias("var_tip"),
        F.count("tip_amount").alias("n_tips"),
    )
    return stats.select("bin", bin_label("bin", bins).alias("label"), "avg_tip", "var_tip", "n_tips")


def total_tip_table(t: DataFrame, total_bins: BinSpec = TOTAL_BINS, tip_bins: BinSpec = TIP_BINS) -> DataFrame:
    """Total-bin by tip-bin counts, long form: ``total_bin, total_label, tip_bin, tip_label, n_trips``."""
    counts = t.groupBy(
        bin_index("total_amount", total_bins).alias("total_bin"), bin_index("tip_amount", tip_bins).alias("tip_bin")
    ).agg(F.count(F.lit(1)).alias("n_trips"))
    return counts.select(
        "total_bin",
        bin_label("total_bin", total_bins).alias("total_label"),
        "tip_bin",
        bin_label("tip_bin", tip_bins).alias("tip_label"),
        "n_trips",
    )


def widen(long: DataFrame, row: str, col: str, labels: list[str], value: str = "n_trips", missing: str = "none") -> DataFrame:
    """Pivot a long count table to one column per label, with 0 in empty cells.

    The column labels are given, so the pivot needs no extra pass to find
    them; rows whose label is null land in column ``missing``.
    """
    keyed = long.withColumn(col, F.coalesce(F.col(col), F.lit(missing)))
    return keyed.groupBy(row).pivot(col, list(labels) + [missing]).agg(F.sum(value)).na.fill(0)


def payment_distance_table(t: DataFrame, bins: BinSpec = DISTANCE_BINS) -> DataFrame:
    """Payment method by distance-bin counts: ``payment_type, distance_bin, distance_label, n_trips``."""
    counts = t.groupBy("payment_type", bin_index("trip_distance", bins).alias("distance_bin")).agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    return counts.select(
        "payment_type", "distance_bin", bin_label("distance_bin", bins).alias("distance_label"), "n_trips"
    )


def tip_ratio_histogram(t: DataFrame, bins: BinSpec = RATIO_BINS) -> DataFrame:
    """Trips per tip-share bin: ``bin, label, n_trips``; empty bins are absent, the null bin kept."""
    counts = t.groupBy(bin_index(tip_share("tip_amount", "total_amount"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    return counts.select("bin", bin_label("bin", bins).alias("label"), "n_trips")


def coarsen_histogram(hist: DataFrame, first: int = 41, last: int = 50, label: str | None = None,
                      bins: BinSpec = RATIO_BINS) -> DataFrame:
    """Merge bins ``first..last`` into bin ``first`` and renumber the ones above; add a natural-log count.

    ``bin, label, n_trips, log_trips``. Bins below ``first`` keep their
    labels; the merged bin is labelled from its outer edges.
    """
    if label is None:
        label = f"{bins.edges[first - 1]!r}~{bins.edges[last]!r}"
    shift = last - first
    merged_bin = (
        F.when(F.col("bin") < first, F.col("bin"))
        .when(F.col("bin") <= last, F.lit(first))
        .otherwise(F.col("bin") - shift)
    )
    merged_labels = list(bins.labels[:first]) + [label] + list(bins.labels[last + 1 :])
    coarse = hist.groupBy(merged_bin.alias("bin")).agg(F.sum("n_trips").alias("n_trips"))
    spec = BinSpec(tuple(range(len(merged_labels) - 1)), tuple(merged_labels))
    return coarse.select(
        "bin", bin_label("bin", spec).alias("label"), F.col("n_trips").cast("bigint").alias("n_trips"),
        F.log(F.col("n_trips")).alias("log_trips"),
    )


def independence_test(cells: DataFrame, row: str, col: str, count: str = "n") -> DataFrame:
    """Pearson chi-square test of independence on a long count table.

    ``cells`` holds one row per observed (row, col) pair with its count;
    absent pairs count 0. With row sums R, column sums C and total N, each
    cell's expectation is ``E = R * C / N``. The statistic is the sum of
    ``(O - E)^2 / E`` over all cells, empty ones included. For one degree of freedom (a 2 x 2 table) Yates' correction
    shrinks every ``|O - E|`` by 0.5, not below 0; the four expectations come
    from the marginals, so empty cells are included there too.

    Returns one row ``statistic, dof, p_value``; ``dof = 0`` gives 0 and 1.
    The table has one row per observed category pair, so every step after
    the first aggregation works on at most ``rows x cols`` cells.
    """
    by_row = Window.partitionBy(row)
    by_col = Window.partitionBy(col)
    everything = Window.partitionBy()
    o = F.col(count).cast("double")
    marg = cells.select(
        o.alias("o"),
        F.sum(o).over(by_row).alias("r"),
        F.sum(o).over(by_col).alias("c"),
        F.sum(o).over(everything).alias("n"),
        F.col(row).alias("row_key"),
        F.col(col).alias("col_key"),
    )
    summary = marg.agg(
        F.first("n").alias("n"),
        F.sum(F.pow(F.col("o") - F.col("r") * F.col("c") / F.col("n"), 2) / (F.col("r") * F.col("c") / F.col("n"))).alias("present"),
        F.sum(F.col("r") * F.col("c") / F.col("n")).alias("expected"),
        F.count_distinct("row_key").alias("n_rows"),
        F.count_distinct("col_key").alias("n_cols"),
        # Yates: contributions of observed cells, and their expectations' penalty terms.
        F.sum(F.pow(F.greatest(F.abs(F.col("o") - F.col("r") * F.col("c") / F.col("n")) - 0.5, F.lit(0.0)), 2)
              / (F.col("r") * F.col("c") / F.col("n"))).alias("yates_observed"),
        F.sum(F.pow(F.greatest(F.col("r") * F.col("c") / F.col("n") - 0.5, F.lit(0.0)), 2)
              / (F.col("r") * F.col("c") / F.col("n"))).alias("yates_if_empty"),
        F.collect_set(F.struct(F.col("row_key").alias("k"), F.col("r").alias("s"))).alias("row_sums"),
        F.collect_set(F.struct(F.col("col_key").alias("k"), F.col("c").alias("s"))).alias("col_sums"),
    )
    dof = (F.greatest(F.col("n_rows") - 1, F.lit(0)) * F.greatest(F.col("n_cols") - 1, F.lit(0))).cast("bigint")
    # Sum of the empty-cell term over all r x c cells of the 2 x 2 table, from the marginals.
    yates_all = F.aggregate(
        F.col("row_sums"),
        F.lit(0.0),
        lambda acc, r: acc
        + F.aggregate(
            F.col("col_sums"),
            F.lit(0.0),
            lambda acc2, c: acc2
            + F.pow(F.greatest(r["s"] * c["s"] / F.col("n") - 0.5, F.lit(0.0)), 2) / (r["s"] * c["s"] / F.col("n")),
        ),
    )
    # An empty cell adds its expectation; all expectations sum to n.
    plain = F.col("present") + F.greatest(F.col("n") - F.col("expected"), F.lit(0.0))
    yates = F.col("yates_observed") + yates_all - F.col("yates_if_empty")
    # The marginal arrays matter only for one degree of freedom (two rows, two columns).
    stat = F.when(dof <= 0, F.lit(0.0)).when(dof == 1, yates).otherwise(plain)
    result = summary.select(stat.alias("statistic"), dof.alias("dof"))
    return result.select(
        F.when(F.col("dof") <= 0, F.lit(0.0)).otherwise(F.col("statistic")).alias("statistic"),
        F.when(F.col("dof") <= 0, F.lit(0)).otherwise(F.col("dof")).cast("bigint").alias("dof"),
        F.when(F.col("dof") <= 0, F.lit(1.0)).otherwise(chi2_tail("statistic", "dof")).alias("p_value"),
    )


# Grouping sets of :func:`payment_aggregates`, by name.
PAYMENT_SETS = {
    "by_payment": ["payment_type"],
    "by_total": ["total_bin"],
    "total_tip": ["total_bin", "tip_bin"],
    "payment_distance": ["payment_type", "distance_bin"],
    "tip_ratio": ["ratio_bin"],
}


def payment_aggregates(t: DataFrame) -> DataFrame:
    """First-level statistics of five payment reports in one pass, as grouping sets.

    One scan and one shuffle give, per set of :data:`PAYMENT_SETS`, the trip
    count, mean and sample variance of distance, and mean, sample variance
    and count of the non-null tips; ``payment_set`` names each row's set.
    Bins are computed once per trip, before the expansion.
    """
    keyed = t.select(
        "payment_type",
        bin_index("total_amount", TOTAL_BINS).alias("total_bin"),
        bin_index("tip_amount", TIP_BINS).alias("tip_bin"),
        bin_index("trip_distance", DISTANCE_BINS).alias("distance_bin"),
        bin_index(tip_share("tip_amount", "total_amount"), RATIO_BINS).alias("ratio_bin"),
        "trip_distance", "tip_amount",
    )
    keys = ["payment_type", "total_bin", "tip_bin", "distance_bin", "ratio_bin"]
    sets = [[F.col(c) for c in cols] for cols in PAYMENT_SETS.values()]
    agg = keyed.groupingSets(sets, *keys).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("trip_distance").alias("avg_dist"), F.var_samp("trip_distance").alias("var_dist"),
        F.avg("tip_amount").alias("avg_tip"), F.var_samp("tip_amount").alias("var_tip"),
        F.count("tip_amount").alias("n_tips"), F.grouping_id().alias("gid"),
    )

    def gid_of(cols):
        return sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in cols)

    name = F.lit(None).cast("string")
    for set_name, cols in PAYMENT_SETS.items():
        name = F.when(F.col("gid") == gid_of(cols), F.lit(set_name)).otherwise(name)
    return agg.withColumn("payment_set", name).drop("gid")


def payment_reports_from(aggregates: DataFrame) -> dict[str, DataFrame]:
    """Distance by payment, tips by total bin, the two cross tables and the tip-share histogram."""
    def part(set_name: str) -> DataFrame:
        return aggregates.filter(F.col("payment_set") == set_name)

    return {
        "distance_by_payment": part("by_payment").select("payment_type", "avg_dist", "var_dist", "n_trips"),
        "tip_by_total_bin": part("by_total").select(
            F.col("total_bin").alias("bin"), bin_label("total_bin", TOTAL_BINS).alias("label"),
            "avg_tip", "var_tip", "n_tips"),
        "total_tip_counts": part("total_tip").select(
            "total_bin", bin_label("total_bin", TOTAL_BINS).alias("total_label"),
            "tip_bin", bin_label("tip_bin", TIP_BINS).alias("tip_label"), "n_trips"),
        "payment_distance_counts": part("payment_distance").select(
            "payment_type", "distance_bin", bin_label("distance_bin", DISTANCE_BINS).alias("distance_label"), "n_trips"),
        "tip_ratio_histogram": part("tip_ratio").select(
            F.col("ratio_bin").alias("bin"), bin_label("ratio_bin", RATIO_BINS).alias("label"), "n_trips"),
    }


def avg_total_by_zone(t: DataFrame) -> DataFrame:
    """Mean total price per pickup zone: ``zone_id, avg_total`` (refunds included)."""
    return t.groupBy(F.col("pu_zone").alias("zone_id")).agg(F.avg("total_amount").alias("avg_total"))


__all__ = [
    "avg_total_by_zone",
    "coarsen_histogram",
    "distance_by_payment",
    "independence_test",
    "payment_aggregates",
    "payment_reports_from",
    "payment_distance_table",
    "tip_by_total",
    "tip_ratio_histogram",
    "total_tip_table",
    "widen",
]
