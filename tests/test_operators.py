"""Hand-built cases for cleaning, demand, travel, payments, zones, ranking, layers and clustering."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pytest

from farebox.operators import clustering, demand, layers, payments, ranking, travel
from farebox.operators.cleaning import drop_incomplete, known_zones, plausible_trips, valid_payments
from farebox.plans.common import zones
from pyspark.sql import functions as F
from tests.conftest import canon

TRIP_DDL = (
    "vendor_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, passenger_count int, trip_distance double, "
    "pu_zone int, do_zone int, payment_type int, fare_amount double, tip_amount double, total_amount double"
)


def T(y, mo, d, h, mi=0, s=0):
    return dt.datetime(y, mo, d, h, mi, s)


def trips(spark, rows):
    """Trips from (pickup, dropoff, distance, pu_zone, do_zone) tuples, other fields filled."""
    full = [(1, p, d, 1, dist, pu, do, 1, 10.0, 1.0, 12.0) for p, d, dist, pu, do in rows]
    return spark.createDataFrame(full, TRIP_DDL)


def test_zone_flow_by_hour_splits_sides(spark):
    t = trips(spark, [(T(2018, 1, 1, 23, 50), T(2018, 1, 2, 0, 10), 1.0, 5, 5), (None, T(2018, 1, 2, 0, 20), 1.0, None, 7)])
    got = {(r.hour, r.location_id): (r.pickup_count, r.dropoff_count) for r in demand.zone_flow_by_hour(t).collect()}
    assert got == {(23, 5): (1, 0), (0, 5): (0, 1), (0, 7): (0, 1)}


def test_zone_flow_between_bounds_are_exclusive(spark):
    t = trips(spark, [(T(2018, 5, 7, 7), T(2018, 5, 7, 7, 30), 1.0, 1, 2), (T(2018, 5, 7, 9), T(2018, 5, 7, 10), 1.0, 3, 4)])
    got = {r.location_id: (r.pickup_count, r.dropoff_count)
           for r in demand.zone_flow_between(t, "2018-05-07 07:00:00", "2018-05-07 10:00:00").collect()}
    assert got == {2: (0, 1), 3: (1, 0)}


def test_hourly_demand_over_active_days(spark):
    rows = [(T(2018, 1, 1, 8), T(2018, 1, 1, 9), 1.0, 4, 4)] * 2 + [(T(2018, 1, 3, 8), T(2018, 1, 3, 9), 1.0, 4, 4)] * 4
    got = demand.periodic_demand(trips(spark, rows), "pickup", "hour").collect()
    assert len(got) == 1 and got[0].mean_trips == 3.0 and got[0].sd_trips == pytest.approx(math.sqrt(2))


def test_weekday_demand_folds_years_unless_by_date(spark):
    rows = [(T(2018, 1, 1, 8), T(2018, 1, 1, 9), 1.0, 4, 4), (T(2018, 12, 31, 8), T(2018, 12, 31, 9), 1.0, 4, 4)]
    folded = demand.periodic_demand(trips(spark, rows), "pickup", "weekday").first()
    assert (folded.weekday, folded.mean_trips, folded.sd_trips) == (2, 2.0, None)
    dated = demand.periodic_demand(trips(spark, rows), "pickup", "weekday", by_date=True).first()
    assert (dated.mean_trips, dated.sd_trips) == (1.0, 0.0)


def test_speed_profile_weighs_days_equally(spark):
    rows = [(T(2018, 1, 1, 8), T(2018, 1, 1, 8, 6), 1.0, 1, 1)] * 3 + [(T(2018, 1, 2, 8), T(2018, 1, 2, 8, 2), 1.0, 1, 1)]
    t = plausible_trips(trips(spark, rows))
    row = travel.speed_profile(t, "hour").first()
    assert (row.hour, row.mean_speed) == (8, pytest.approx(20.0))


def test_midpoint_anchor_moves_hour(spark):
    t = plausible_trips(trips(spark, [(T(2018, 1, 1, 8, 50), T(2018, 1, 1, 9, 30), 5.0, 1, 1)]))
    assert travel.speed_profile(t, "hour", "pickup").first().hour == 8
    assert travel.speed_profile(t, "hour", "midpoint").first().hour == 9


def test_cleaning_bounds(spark):
    rows = [
        (T(2018, 1, 1, 8), T(2018, 1, 1, 8, 10), 0.5, 263, 263),
        (T(2018, 1, 1, 8), T(2018, 1, 1, 8, 10), 100.0, 264, 1),
        (T(2018, 1, 1, 8), T(2018, 1, 1, 8, 10), 2.0, 265, 1),
        (T(2018, 1, 1, 8), T(2018, 1, 1, 8, 10), 2.0, None, 1),
        (T(2018, 1, 1, 8), T(2018, 1, 1, 8), 2.0, 1, 1),
        (T(2018, 1, 1, 8), T(2018, 1, 1, 8, 0, 12), 1.0, 1, 1),
    ]
    t = trips(spark, rows)
    assert [r.pu_zone for r in known_zones(t, ("pickup",)).collect()] == [263, 1, 1]
    kept = plausible_trips(t).collect()
    # 0.5 and 100 miles, zero duration and exactly 300 mph (1 mile in 12 s) are all dropped.
    assert [(r.trip_distance, r.speed, r.pu_zone) for r in kept] == [(2.0, 12.0, 265), (2.0, 12.0, None)]
    far = spark.createDataFrame([(1, None, None, 1, 39999.0, 1, 1, 1, 5.0, 0.0, 5.0),
                                 (1, None, None, 1, 40000.0, 1, 1, 1, 5.0, 0.0, 5.0),
                                 (None, None, None, 1, 2.0, 1, 1, 1, 5.0, 0.0, 5.0),
                                 (1, None, None, 1, float("nan"), 1, 1, 1, 5.0, 0.0, 5.0)], TRIP_DDL)
    assert [r.trip_distance for r in valid_payments(far).collect()] == [39999.0]
    assert drop_incomplete(far).count() == 0


def test_independence_test_cases(spark):
    def run(m):
        cells = spark.createDataFrame([(i, j, n) for i, r in enumerate(m) for j, n in enumerate(r) if n], "r int, c int, n long")
        return payments.independence_test(cells, "r", "c", "n").first()

    a = run([[10, 0, 0], [0, 10, 10]])
    assert (a.statistic, a.dof) == (pytest.approx(30.0), 2) and a.p_value == pytest.approx(math.exp(-15))
    assert run([[10, 0], [0, 10]]).statistic == pytest.approx(16.2)
    assert run([[3, 7], [6, 2]]).statistic == pytest.approx(2.025)
    single = run([[5, 6]])
    assert (single.statistic, single.dof, single.p_value) == (0.0, 0, 1.0)


def test_coarsened_histogram(spark):
    hist = spark.createDataFrame([(0, "=0.0", 5), (41, "0.4~0.41", 1), (50, "0.49~0.5", 2), (51, ">0.5", 3),
                                  (None, None, 4)], "bin int, label string, n_trips long")
    got = {r.bin: (r.label, r.n_trips) for r in payments.coarsen_histogram(hist).collect()}
    assert got == {0: ("=0.0", 5), 41: ("0.4~0.5", 3), 42: (">0.5", 3), None: (None, 4)}


def test_intensity_scaling(spark):
    df = spark.createDataFrame([(1, 1), (1, 10), (1, 100), (2, 7)], "hour int, n_trips long")
    got = sorted((r.hour, r.n_trips, round(r.intensity, 9)) for r in layers.intensity(df, "n_trips", ["hour"]).collect())
    assert got == [(1, 1, 0.01), (1, 10, 0.43), (1, 100, 0.85), (2, 7, 0.43)]


def test_leaderboard_ranks_before_names(spark):
    stats = spark.createDataFrame([(1, 50.0), (264, 40.0), (2, 30.0), (3, 30.0)], "zone_id int, avg_speed double")
    names = spark.createDataFrame([(1, "A", "X"), (2, "B", "X"), (3, "C", "Y")], "zone_id int, zone string, borough string")
    got = [(r.rank, r.zone_id) for r in ranking.zone_leaderboard(stats, names, "avg_speed", None, 15).orderBy("rank").collect()]
    assert got == [(1, 1), (3, 2), (4, 3)]


def test_clusters_are_contiguous_means(spark):
    totals = spark.createDataFrame([(1, 10.0), (2, 11.0), (3, 50.0), (4, 51.0)], "zone_id int, avg_total double")
    clustered = clustering.cluster_zones(totals, k=2)
    assert {r.zone_id: r.cluster for r in clustered.collect()} == {1: 0, 2: 0, 3: 1, 4: 1}
    centres = {r.cluster: r.center for r in clustering.cluster_centers(clustered).collect()}
    assert centres == {0: 10.5, 1: 50.5}


def _brute_rings(geom: str):
    g = geom.strip()
    if g.startswith("MULTIPOLYGON") or g.startswith("POLYGON"):
        return [[tuple(float(x) for x in p.split()) for p in ring.split(",")] for ring in re.findall(r"\(([^()]*)\)", g)]
    if g.startswith("["):
        rings = []
        for ring in re.findall(r"\[([^\[\]]*)\]", g):
            nums = [float(x) for x in ring.split(",")]
            rings.append(list(zip(nums[0::2], nums[1::2])))
        return rings
    return []


def test_top_zones_rank_with_null_last(spark):
    flow = spark.createDataFrame([(None, 5, 0), (1, 5, 2), (2, 7, 0)], "location_id int, pickup_count long, dropoff_count long")
    got = [(r.side, r.rank, r.location_id) for r in ranking.top_zones(flow, 10).orderBy("side", "rank").collect()]
    assert got == [("dropoff", 1, 1), ("pickup", 1, 2), ("pickup", 2, 1), ("pickup", 3, None)]


def test_hour_layer_rejects_bad_hour(spark):
    df = spark.createDataFrame([(1, 3)], "hour int, n_trips long")
    with pytest.raises(ValueError):
        layers.hour_layer(df, "n_trips", 24)
    assert layers.hour_layer(df, "n_trips", None).first().max_value == 3


def test_trip_ends_is_one_scan(spark, sf001):
    from farebox.plans.trips import trip_ends

    plan = trip_ends(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Generate" in plan


def test_zone_join_is_broadcast_when_small(spark, sf001):
    from farebox.plans.travel import distance_by_zone_named

    df = distance_by_zone_named(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    from farebox.plans.common import trips
    from farebox.plans.routes import routes_by_month

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = routes_by_month(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        stats = payments.distance_by_payment(valid_payments(trips(spark, sf001)))
        stats_plan = stats._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<tpep_pickup_datetime:timestamp_ntz,pulocationid:int,dolocationid:int>"
    assert "LessThan(pulocationid,264)" in plan and "LessThan(dolocationid,264)" in plan

    assert "GreaterThan(passenger_count,0)" in stats_plan and "LessThan(trip_distance,40000.0)" in stats_plan
    assert "partial_avg" in stats_plan and "BatchEvalPython" not in stats_plan


def test_query_parameters_are_bound_not_formatted(spark, sf001):
    from farebox.plans.common import trips
    from farebox.sources import query_trips

    t = trips(spark, sf001)
    sql = "SELECT count(*) AS n FROM {trips} WHERE store_and_fwd_flag = :flag"
    assert query_trips(t, sql, flag="N").first().n == t.filter("store_and_fwd_flag = 'N'").count()
    # A made-up value shaped like an injection attempt: bound as text, it matches nothing.
    assert query_trips(t, sql, flag="N' OR '1'='1").first().n == 0


def test_busiest_first_orders_period_then_count(spark):
    counts = spark.createDataFrame([(1, 5, 3), (2, 5, 9), (2, 6, 9), (1, 7, 8)], "month int, zone_id int, n_trips long")
    got = [(r.month, r.zone_id) for r in ranking.busiest_first(counts, "month").collect()]
    assert got == [(2, 5), (2, 6), (1, 7), (1, 5)]
    assert ranking.busiest_first(counts, "month", limit=2).count() == 2


def test_wide_table_keeps_every_count(spark, odd):
    from farebox.functions.binning import TIP_BINS
    from farebox.plans import payments as jobs

    wide = jobs.total_tip_counts_wide(spark, odd)
    long = jobs.payments.total_tip_table(jobs._valid(spark, odd))
    labels = list(TIP_BINS.labels) + ["none"]
    assert wide.columns == ["total_bin", "total_label", *labels]
    expected = {}
    for r in long.collect():
        cell = expected.setdefault(r.total_bin, {})
        key = r.tip_label if r.tip_label is not None else "none"
        cell[key] = cell.get(key, 0) + r.n_trips
    for r in wide.collect():
        assert {k: r[k] for k in labels if r[k]} == expected[r.total_bin]


def test_totals_and_partitioning_invariants(spark, odd):
    from farebox.plans.common import trips

    t = trips(spark, odd)
    flow = demand.zone_flow_by_hour(t).agg(F.sum("pickup_count").alias("p"), F.sum("dropoff_count").alias("d")).first()
    assert flow.p == t.filter(F.col("pickup_ts").isNotNull()).count()
    assert flow.d == t.filter(F.col("dropoff_ts").isNotNull()).count()

    valid = valid_payments(t)
    n = valid.count()
    assert payments.distance_by_payment(valid).agg(F.sum("n_trips")).first()[0] == n
    assert payments.tip_ratio_histogram(valid).agg(F.sum("n_trips")).first()[0] == n
    assert payments.total_tip_table(valid).agg(F.sum("n_trips")).first()[0] == n
    assert payments.payment_distance_table(valid).agg(F.sum("n_trips")).first()[0] == n
    assert payments.coarsen_histogram(payments.tip_ratio_histogram(valid)).agg(F.sum("n_trips")).first()[0] == n

    one = demand.routes_by(t.coalesce(1), "month").collect()
    many = demand.routes_by(t.repartition(7), "month").collect()
    assert canon(one) == canon(many)
    spread = travel.distance_by_zone(plausible_trips(drop_incomplete(t.repartition(5)), speed=None)).collect()
    single = travel.distance_by_zone(plausible_trips(drop_incomplete(t.coalesce(1)), speed=None)).collect()
    # Floating sums depend on the order rows are combined in, so compare to a relative tolerance.
    by_zone = {r.zone_id: r for r in single}
    assert set(by_zone) == {r.zone_id for r in spread}
    for r in spread:
        assert r.avg_dist == pytest.approx(by_zone[r.zone_id].avg_dist, rel=1e-9)
        assert (r.sd_dist is None) == (by_zone[r.zone_id].sd_dist is None)
        if r.sd_dist is not None:
            assert r.sd_dist == pytest.approx(by_zone[r.zone_id].sd_dist, rel=1e-9, abs=1e-12)


def test_speed_reports_from_one_pass_equal_single_reports(spark, sf001):
    from farebox.plans import travel as jobs

    bundle = jobs.speed_reports(spark, sf001)
    singles = {
        "speed_by_hour": jobs.speed_by_hour, "speed_by_weekday": jobs.speed_by_weekday,
        "speed_by_pickup_zone_hour": jobs.speed_by_pickup_zone_hour,
        "speed_by_dropoff_zone_hour": jobs.speed_by_dropoff_zone_hour, "speed_by_route_hour": jobs.speed_by_route_hour,
    }
    for name, job in singles.items():
        one, other = bundle[name], job(spark, sf001)
        assert one.columns == other.columns
        a, b = one.collect(), other.collect()
        assert len(a) == len(b)
        keys = [c for c in one.columns if not c.startswith(("avg_", "sd_", "mean_"))]
        index = {tuple(r[k] for k in keys): r for r in b}
        for r in a:
            mate = index[tuple(r[k] for k in keys)]
            for c in one.columns:
                if c not in keys:
                    assert (r[c] is None) == (mate[c] is None)
                    if r[c] is not None:
                        assert r[c] == pytest.approx(mate[c], rel=1e-9, abs=1e-12)


def test_demand_reports_from_one_pass_equal_single_reports(spark, odd):
    from farebox.plans import demand as jobs

    bundle = jobs.demand_reports(spark, odd)
    assert sorted(bundle) == ["hourly_demand_dropoff", "hourly_demand_pickup", "weekday_demand_dropoff", "weekday_demand_pickup"]
    for name, df in bundle.items():
        other = getattr(jobs, name)(spark, odd)
        assert df.columns == other.columns
        assert canon(df.collect()) == canon(other.collect())


def test_payment_reports_from_one_pass_equal_single_reports(spark, odd):
    from farebox.plans import payments as jobs

    bundle = jobs.payment_reports(spark, odd)
    assert len(bundle) == 5
    for name, df in bundle.items():
        other = getattr(jobs, name)(spark, odd)
        assert df.columns == other.columns
        assert canon(df.collect()) == canon(other.collect())


def test_hotspot_reports_from_one_pass_equal_single_reports(spark, odd):
    from farebox.plans import routes as jobs

    bundle = jobs.hotspot_reports(spark, odd)
    assert len(bundle) == 5
    for name, df in bundle.items():
        other = getattr(jobs, name)(spark, odd)
        assert df.columns == other.columns
        assert canon(df.collect()) == canon(other.collect())


def test_extreme_zones_keep_overlap(spark):
    stats = spark.createDataFrame([(1, 5.0, "A", "X"), (2, 3.0, "B", "X"), (3, 4.0, "C", "Y")],
                                  "zone_id int, avg_dist double, zone string, borough string")
    got = [(r.extreme, r.rank, r.zone_id) for r in ranking.extreme_zones(stats, "avg_dist", 6).orderBy("extreme", "rank").collect()]
    assert got == [("longest", 1, 1), ("longest", 2, 3), ("longest", 3, 2),
                   ("shortest", 1, 2), ("shortest", 2, 3), ("shortest", 3, 1)]
