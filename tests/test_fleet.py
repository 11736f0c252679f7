"""Waiting, sharing, drift, neighbours, shifts and stored summaries against plain versions.

Trips, outlines and series are made up for these tests.
"""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from datetime import date, timedelta

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.operators import clustering, fleet, summaries, trends
from farebox.operators.cleaning import conform_trips
from farebox.plans import planning
from farebox.plans.common import raw_trips, trips
from farebox.sources import catalog
from tests.conftest import canon


def _trips(spark, rows):
    """Trips from (pickup second of 2018, duration, from, to)."""
    table = spark.createDataFrame(rows, "s long, d long, pu_zone int, do_zone int")
    at = "TIMESTAMP_NTZ '2018-01-01 00:00:00' + make_dt_interval(0, 0, 0, {})"
    return table.select(F.expr(at.format("s")).alias("pickup_ts"), F.expr(at.format("s + d")).alias("dropoff_ts"), "pu_zone", "do_zone")


def test_waits_equal_a_search_of_all_pickups(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(0, 40 * 3600, 120), rnd.choice([0, 120, 600, -60, 7200]), rnd.choice([1, 2, 264, None]), rnd.choice([1, 2, 3, 264, None])) for _ in range(400)]
    rows += rows[:20]
    waits: dict[tuple, list] = {}
    for s, d, _, zone in rows:
        if d > 0 and s >= 0 and zone and zone < 264:
            later = [p - s - d for p, e, z, _ in rows if e > 0 and z == zone and p >= s + d]
            waits.setdefault((zone, (s + d) // 3600 % 24), []).append(min(later, default=None))
    want = {}
    for key, found in waits.items():
        known = sorted(w for w in found if w is not None)
        want[key] = (len(found), len(known), *[known[math.ceil(p * len(known) / 100) - 1] if known else None for p in (50, 90)])
    assert {(r[0], r[1]): tuple(r[2:]) for r in fleet.wait_times(_trips(spark, rows)).collect()} == want


def test_shared_rides_equal_greedy_pairing(spark):
    rnd = random.Random(4)
    rows = [(rnd.randrange(0, 90_000, 50), k, rnd.choice([1, 2]), rnd.choice([1, 300])) for k in range(700)]
    got = {(r[0], r[1]): (r[2], r[3]) for r in fleet.shared_rides(_trips(spark, rows + rows[:50])).collect()}
    for zone in (1, 2):
        stamps, pairs, k = sorted(s for s, _, a, b in rows if (a, b) == (zone, 1)), 0, 0
        while k < len(stamps) - 1:
            fits = stamps[k + 1] - stamps[k] <= 300
            pairs, k = pairs + fits, k + 1 + fits
        assert got.pop((zone, 1)) == (len(stamps), pairs)
    assert not got


def test_drift_equals_a_dense_solution(spark):
    rows = [(k, 60, *route) for k, route in enumerate([(1, 2)] * 3 + [(1, 1)] + [(2, 1)] * 2 + [(2, 3)] * 2 + [(2, 264)])]
    move, share = np.array([[0.25, 0.75, 0], [0.5, 0, 0.5], [0.5, 0.5, 0]]), np.array([0.5, 0.5, 0])
    for rides in (1, 20):
        got = sorted(fleet.drift(_trips(spark, rows), rides).collect())
        assert [r.zone_id for r in got] == [1, 2, 3]
        assert np.allclose([r.drift_share for r in got], share @ np.linalg.matrix_power(move, rides))
    settled = [r.drift_share for r in sorted(fleet.drift(_trips(spark, rows), 10_000, 1e-12).collect())]
    assert np.allclose(settled @ move, settled) and fleet.drift(_trips(spark, rows).limit(0)).count() == 0


def test_cuts_equal_a_search_of_all_divisions():
    rnd = random.Random(6)
    for _ in range(150):
        n, least, penalty = rnd.randint(3, 11), rnd.randint(1, 3), rnd.choice([0, 0.5, 2, 9])
        series = np.array([rnd.choice([0, 1, 1, 5]) for _ in range(n)], float) + rnd.choice([0, 1000])

        def cost(cuts, series=series, n=n, penalty=penalty):
            return round(sum(((p := series[a:z]) - p.mean()) @ (p - p.mean()) for a, z in itertools.pairwise([0, *cuts, n])) + penalty * len(cuts), 6)

        options = [c for k in range(n) for c in itertools.combinations(range(1, n), k) if all(z - a >= least for a, z in itertools.pairwise([0, *c, n]))]
        assert tuple(trends.best_cuts(series, least, penalty)) == min(options, key=lambda c: (cost(c), len(c), c))


def test_planted_shifts_are_found_and_shuffled_weeks_have_none(spark):
    rnd, first = np.random.default_rng(7), date(2014, 1, 6)
    series = np.concatenate([rnd.poisson(30, 60), rnd.poisson(60, 48)])
    rows = [(zone, first + timedelta(weeks=k, days=k % 7)) for zone, s in ((1, series), (2, rnd.permutation(series)), (3, series * 0 + 1)) for k, n in enumerate(s) for _ in range(n)]
    table = spark.createDataFrame([*rows, (4, first), (None, first)], "pu_zone int, day date").select("pu_zone", F.col("day").cast("timestamp_ntz").alias("pickup_ts"))
    (row,) = trends.demand_shifts(table, first, first + timedelta(weeks=108, days=-1)).collect()
    assert (row.zone_id, row.shift_date) == (1, first + timedelta(weeks=60))
    assert row.mean_before == pytest.approx(series[:60].mean()) and row.mean_after == pytest.approx(series[60:].mean())


def test_backtest_beats_plain_forecasts_and_ignores_what_follows(spark, sf01):
    tested = planning.zone_forecast_backtest(spark, sf01).cache()
    history = planning._history(spark, sf01).where("pu_zone < 264").groupBy(F.col("pu_zone").alias("zone_id"), F.to_date("pickup_ts").alias("date")).count()
    counts = {(r.zone_id, r.date): r["count"] for r in history.where("date >= '2014-01-01'").collect()}
    errors, totals = np.zeros(3), {}
    for (zone, day), n in counts.items():
        for month in (1, 4, 7, 10):
            if day < date(2017, month, 1):
                totals[zone, month] = totals.get((zone, month), 0) + n
    rows = tested.collect()
    for r in rows:
        mean = totals[r.zone_id, r.cutoff.month] / (r.cutoff - date(2014, 1, 1)).days
        assert r.n_trips == counts.get((r.zone_id, r.date), 0) and r.prediction >= 0
        errors += [(p - r.n_trips) ** 2 for p in (r.prediction, counts.get((r.zone_id, r.date - timedelta(days=28)), 0), mean)]
    assert errors[0] < min(errors[1:]) and len(rows) == 28 * len(totals)
    without = trends.backtest(planning._history(spark, sf01).where("pickup_ts < '2017-10-01'"), date(2014, 1, 1), [date(2017, 10, 1)])
    assert {(r.zone_id, r.date): r.prediction for r in without.collect()} == {(r.zone_id, r.date): r.prediction for r in rows if r.cutoff.month == 10}


def test_percentiles_of_stored_months_are_close_in_rank(spark, sf001):
    kept = summaries.plausible_trips(summaries.drop_incomplete(trips(spark, sf001))).where("year(pickup_ts) = 2018 AND pu_zone IN (161, 1)")
    got = summaries.travel_percentiles(summaries.travel_months(kept)).where("period = 'year'").collect()
    for r in got:
        rows = kept.where(F.col("pu_zone") == r.zone_id).select("trip_distance", "speed").collect()
        assert len(rows) == r.n_trips
        for c, name, p in ((0, "distance", 50), (0, "distance", 90), (1, "speed", 10), (1, "speed", 50), (1, "speed", 90)):
            values = np.sort([row[c] for row in rows])
            low, high = np.searchsorted(values, r[f"{name}_p{p}"], "left") + 1, np.searchsorted(values, r[f"{name}_p{p}"], "right")
            slack = max(1, 0.01 * r.n_trips)
            assert high >= low and low - slack <= p / 100 * r.n_trips <= high + slack


def test_day_summary_reads_new_loads_only(spark, sf001, tmp_path):
    rows, seen = raw_trips(spark, sf001).limit(5000).cache(), []

    def summarise(new):
        seen.append({r.load_id for r in new.select("load_id").distinct().collect()})
        return summaries.zone_days(conform_trips(new), "load_id")

    for part in (0, 1, 1, 2):
        catalog.add_trips(rows.where(F.pmod(F.xxhash64("tpep_dropoff_datetime"), F.lit(3)) == part), "followed", str(tmp_path / "trips"))
        parts = catalog.follow(spark, "followed", "followed_days", summarise, str(tmp_path / "days"))
    assert [len(s) for s in seen] == [1, 1, 1] and len(set.union(*seen)) == 3
    con = duckdb.connect()
    con.register("yellow_trips", rows.toArrow())
    assert canon(summaries.merged_days(parts).collect()) == canon(con.execute(planning.ZONE_DAY_SUMMARY_SQL).fetchall())


@pytest.mark.parametrize("prices", [[], [7.5], [7.5] * 4, [1.0, 2.0], [1.0, 1.0, 5.0, 6.0, 9.0, 9.5, 20.0, 21.0, 22.5]])
def test_price_clusters_are_the_best_division(spark, prices):
    table = spark.createDataFrame([*enumerate(prices), (99, None)], "zone_id int, avg_total double")
    values, weights = (np.array(x, float) for x in zip(*sorted(Counter(prices).items()), strict=True)) if prices else (np.zeros(0), np.zeros(0))

    def cost(starts):
        runs = [(values[a:z], weights[a:z]) for a, z in itertools.pairwise([*starts, len(values)])]
        return sum(w @ (v - v @ w / w.sum()) ** 2 for v, w in runs)

    for k, starts in enumerate(clustering.price_levels(values, weights, 6), 1):
        if prices:
            best = min(cost((0, *c)) for c in itertools.combinations(range(1, len(values)), min(k, len(values)) - 1))
            assert len(starts) == min(k, len(values)) and cost(starts) == pytest.approx(best)
    clustered = clustering.cluster_zones(table, 4)
    assert {r.cluster for r in clustered.collect()} == set(range(min(4, len(values)))) and clustered.count() == len(prices)
    assert clustering.cluster_centers(clustered).count() == min(4, len(values))
    assert all(r.silhouette is None if not prices else -1 <= r.silhouette <= 1 for r in clustering.silhouette_sweep(table).collect())


def test_silhouette_equals_that_of_all_pairs():
    values, weights, starts = np.array([1.0, 2.0, 4.0, 9.0, 10.0, 30.0]), np.array([1, 2, 1, 1, 1, 1.0]), np.array([0, 3, 5])
    points = [(v, int(np.searchsorted(starts, i, "right"))) for i, v in enumerate(values) for _ in range(int(weights[i]))]
    total = 0.0
    for i, (v, own) in enumerate(points):
        apart = {c: np.mean([(v - u) ** 2 for j, (u, d) in enumerate(points) if d == c and j != i] or [0]) for c in (1, 2, 3)}
        b = min(d for c, d in apart.items() if c != own)
        total += (b - apart[own]) / max(b, apart[own]) if sum(c == own for _, c in points) > 1 else 0
    assert clustering.silhouette(values, weights, starts) == pytest.approx(total / len(points))


@pytest.mark.parametrize("job", [planning.zone_wait_times, planning.route_fare_guide])
def test_reports_read_a_catalog_table_by_name(spark, data_root, tmp_path, job):
    folder, name = f"{data_root}/sf0.001", f"named_{job.__name__}"
    from_file = canon(job(spark, folder).collect())
    catalog.add_trips(raw_trips(spark, folder), name, str(tmp_path / "trips"))
    spark.conf.set("farebox.trips.table", name)
    try:
        assert canon(job(spark, "/no/such/folder").collect()) == from_file
    finally:
        spark.conf.unset("farebox.trips.table")
