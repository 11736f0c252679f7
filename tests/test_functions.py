"""Hand-built cases for parsing, wall-clock time, bins, labels and the chi-square tail."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from farebox.functions.binning import RATIO_BINS, RATIO_WIDE_BINS, TIP_BINS, TOTAL_BINS, bin_index, bin_label, tip_share
from farebox.functions.chisq import chi2_survival
from farebox.functions.labels import payment_name
from farebox.functions.parse import parse_double, parse_int, parse_stamp
from farebox.functions.timeparts import calendar_keys, duration_s, midpoint, speed_mph


def test_parse_cells_never_fail(spark):
    # Cells as an export might carry them: padding, a repeated header, junk and odd stamps.
    cells = [
        (" 161 ", " 2.50 ", "2018-05-03 07:05:00"),
        ("puLocationId", "tripDistance", "tpepPickupDateTime"),
        ("x", "1e3", "2018-05-3 7:05"),
        ("N/A", "NaN", "05/03/2018 07:05:00"),
        ("-7", "+3", "2018-05-03 07:05:00 UTC"),
        ("99999999999", "-0.5", "2018-02-30 01:00:00"),
        (None, None, "NULL"),
        ("\t12\t", ".5", "2018-05-03 24:00:00"),
    ]
    df = spark.createDataFrame(cells, "z string, d string, s string")
    rows = df.select(
        parse_int("z").alias("signed"), parse_int("z", signed=False).alias("digits"),
        parse_double("d").alias("d"), parse_stamp("s").alias("s"),
    ).collect()
    assert [r.signed for r in rows] == [161, None, None, None, -7, None, None, 12]
    assert [r.digits for r in rows] == [161, None, None, None, None, None, None, 12]
    assert [r.d for r in rows] == [2.5, None, None, None, 3.0, -0.5, None, None]
    assert [r.s for r in rows] == [
        dt.datetime(2018, 5, 3, 7, 5), None, None, None, dt.datetime(2018, 5, 3, 7, 5), None, None, None,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_duration_is_wall_clock(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame(
            [
                (dt.datetime(2018, 3, 11, 1, 50), dt.datetime(2018, 3, 11, 2, 10), 2.0),
                (dt.datetime(2018, 1, 1, 0, 0, 0, 900000), dt.datetime(2018, 1, 1, 0, 0, 1, 100000), 1.0),
                (dt.datetime(2018, 1, 1, 8, 10), dt.datetime(2018, 1, 1, 8, 0), 2.0),
                (dt.datetime(2018, 1, 1, 8, 0), dt.datetime(2018, 1, 1, 8, 0), 2.0),
                (dt.datetime(2018, 1, 1, 8, 0), dt.datetime(2018, 1, 1, 8, 10), float("nan")),
            ],
            "a timestamp_ntz, b timestamp_ntz, d double",
        ).select(duration_s("a", "b").alias("s"), speed_mph("d", duration_s("a", "b")).alias("v")).collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert [r.s for r in rows] == [1200, 1, 600, 0, 600]
    assert rows[2].v == 12.0 and rows[3].v is None and math.isnan(rows[4].v)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_midpoint_truncates_toward_pickup(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame(
            [
                (dt.datetime(2018, 1, 1, 8, 50), dt.datetime(2018, 1, 1, 9, 30)),
                (dt.datetime(2018, 1, 1, 0, 0, 0, 3), dt.datetime(2018, 1, 1, 0, 0, 0, 0)),
                (dt.datetime(2018, 1, 1, 0, 0, 0, 0), dt.datetime(2018, 1, 1, 0, 0, 0, 3)),
                (None, dt.datetime(2018, 1, 1)),
                (dt.datetime(2018, 3, 11, 1, 50), dt.datetime(2018, 3, 11, 2, 10)),
                (dt.datetime(1969, 12, 31, 23, 59, 59, 500000), dt.datetime(1970, 1, 1, 0, 0, 0, 500000)),
            ],
            "a timestamp_ntz, b timestamp_ntz",
        ).select(midpoint("a", "b").alias("m"), duration_s("a", "b").alias("s")).collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert rows[0].m == dt.datetime(2018, 1, 1, 9, 10)
    assert rows[4].m == dt.datetime(2018, 3, 11, 2, 0)
    assert rows[5].s == 1 and rows[5].m == dt.datetime(1970, 1, 1, 0, 0, 0)
    assert rows[1].m == dt.datetime(2018, 1, 1, 0, 0, 0, 2)
    assert rows[2].m == dt.datetime(2018, 1, 1, 0, 0, 0, 1)
    assert rows[3].m is None


def test_calendar_keys(spark):
    row = spark.createDataFrame([(dt.datetime(2018, 12, 31, 23, 50),)], "t timestamp_ntz").select(
        *calendar_keys("t")
    ).first()
    assert (row.hour, row.weekday, row.day, row.week, row.month) == (23, 2, 365, 1, 12)


def test_total_bins_are_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (5.01,), (70.0,), (70.01,), (None,), (float("nan"),), (-3.0,)], "v double")
    rows = df.select(bin_label(bin_index("v", TOTAL_BINS), TOTAL_BINS).alias("l")).collect()
    assert [r.l for r in rows] == ["=0", "0~5", "5~10", "60~70", ">70", None, None, "=0"]


def test_tip_share_bins(spark):
    df = spark.createDataFrame([(1.20, 12.00), (0.70, 10.00), (0.0, 10.0), (None, 10.0), (6.0, 10.0)], "t double, s double")
    rows = df.select(bin_label(bin_index(tip_share("t", "s"), RATIO_BINS), RATIO_BINS).alias("l")).collect()
    assert [r.l for r in rows] == ["0.09~0.1", "0.06~0.07", "=0.0", None, ">0.5"]


def test_bin_label_presets():
    assert TIP_BINS.labels[:3] == ("<-0.5", "=0.0", "0.0~0.5") and TIP_BINS.labels[-2:] == ("29.0~29.5", ">29.5")
    assert len(TIP_BINS.labels) == 62 and len(TOTAL_BINS.labels) == 14 and len(RATIO_BINS.labels) == 52
    assert RATIO_BINS.labels[1] == "0.0~0.01" and RATIO_BINS.labels[10] == "0.09~0.1"
    assert RATIO_WIDE_BINS.labels[1] == "0.0~0.02" and RATIO_WIDE_BINS.labels[-2:] == ("0.98~1.0", ">1.0")
    assert TOTAL_BINS.labels[11:13] == ("50~60", "60~70")


def test_payment_names(spark):
    rows = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (6,), (None,)], "c int").select(
        payment_name("c").alias("n")
    ).collect()
    assert [r.n for r in rows] == ["Credit Card", "Cash", "No Charge", "Dispute", "Unknown", None, None]


def test_chi2_tail_known_values():
    assert chi2_survival(30.0, 2) == pytest.approx(math.exp(-15), rel=1e-9)
    assert chi2_survival(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-6)
    assert chi2_survival(0.0, 3) == 1.0 and chi2_survival(5.0, 0) == 1.0
    assert chi2_survival(1e8, 720) == 0.0
    # Upper tail of chi-square with 10 degrees of freedom at its mean.
    assert chi2_survival(10.0, 10) == pytest.approx(0.44049328506521257, rel=1e-9)


def test_bin_index_uses_native_expressions(spark):
    df = spark.range(3).select(F.col("id").cast("double").alias("v"))
    plan = df.select(bin_index("v", TOTAL_BINS))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("spec", [TIP_BINS, RATIO_BINS, RATIO_WIDE_BINS, TOTAL_BINS], ids=["tip", "ratio", "wide", "total"])
def test_bin_index_equals_brute_force(spark, spec):
    import random

    rng = random.Random(11)
    values = []
    for e in spec.edges:
        values += [e, math.nextafter(e, math.inf), math.nextafter(e, -math.inf), round(e, 9)]
    lo, hi = spec.edges[0], spec.edges[-1]
    values += [rng.uniform(lo - 1, hi + 1) for _ in range(2000)]
    values += [round(rng.randint(0, 3000) / rng.randint(1, 3000), 9) for _ in range(2000)]
    values += [-1e300, 1e300, float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.b for r in df.select(bin_index("v", spec).alias("b")).collect()]
    assert got == [sum(1 for e in spec.edges if v > e) for v in values]


def test_midpoint_equals_integer_arithmetic(spark):
    import random

    rng = random.Random(5)
    base = dt.datetime(2018, 3, 10, 23, 0)
    pairs = []
    for _ in range(3000):
        a = base + dt.timedelta(microseconds=rng.randint(0, 10**11))
        b = a + dt.timedelta(microseconds=rng.randint(-10**10, 10**10) | rng.randint(0, 1))
        pairs.append((a, b))
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r.m for r in df.select(midpoint("a", "b").alias("m")).collect()]

    def expected(a, b):
        delta = (b - a) // dt.timedelta(microseconds=1)
        half = abs(delta) // 2 * (1 if delta >= 0 else -1)
        return a + dt.timedelta(microseconds=half)

    assert got == [expected(a, b) for a, b in pairs]


def test_week_start_is_monday(spark):
    from farebox.functions.timeparts import week_start

    days = [dt.datetime(2018, 12, 30, 23), dt.datetime(2018, 12, 31, 0), dt.datetime(2019, 1, 6, 12), dt.datetime(2018, 3, 11, 2, 30)]
    rows = spark.createDataFrame([(d,) for d in days], "t timestamp_ntz").select(week_start("t").alias("w")).collect()
    assert [r.w for r in rows] == [dt.date(2018, 12, 24), dt.date(2018, 12, 31), dt.date(2018, 12, 31), dt.date(2018, 3, 5)]
