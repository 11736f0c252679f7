"""Model laws: held-out accuracy against the mean, reproducibility, reloads, gradients, cluster laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from farebox.operators import models as mops
from farebox.operators.mlp import MLPRegressor, forward, init_weights, loss_and_gradient
from farebox.plans import models


def _rmse(rows, label):
    return float(np.sqrt(np.mean([(r[label] - r.prediction) ** 2 for r in rows])))


def test_fare_forest_beats_the_mean_and_is_reproducible(spark, sf01):
    train, test = models._fare_splits(spark, sf01)
    first = models.fare_forest_model(spark, sf01).collect()
    again = models.fare_forest_model(spark, sf01).collect()
    assert sorted(r.prediction for r in first) == sorted(r.prediction for r in again)
    assert _rmse(first, "fare") < mops.mean_baseline_rmse(train, test, "fare")


def test_demand_forest_beats_the_mean(spark, sf01):
    train, test = models._demand_splits(spark, sf01)
    scored = models.demand_forest_model(spark, sf01).collect()
    assert _rmse(scored, "n_trips") < mops.mean_baseline_rmse(train, test, "n_trips")


def test_demand_network_beats_the_mean_and_is_reproducible(spark, sf01):
    train, test = models._demand_splits(spark, sf01)
    first = {(r.month, r.week, r.weekday, r.hour): r.prediction for r in models.demand_mlp_model(spark, sf01).collect()}
    again = {(r.month, r.week, r.weekday, r.hour): r.prediction for r in models.demand_mlp_model(spark, sf01).collect()}
    assert first == again
    rows = test.collect()
    err = float(np.sqrt(np.mean([(r.n_trips - first[(r.month, r.week, r.weekday, r.hour)]) ** 2 for r in rows])))
    assert err < mops.mean_baseline_rmse(train, test, "n_trips")


def test_linear_summary_agrees_with_its_coefficients(spark, sf01):
    row = models.fare_linear_model(spark, sf01).first()
    train, test = models._fare_splits(spark, sf01)

    def predictions(df):
        return df.select(
            "fare",
            (F.lit(row.coef_duration) * F.col("duration_s") + F.lit(row.coef_distance) * F.col("distance")
             + F.lit(row.intercept)).alias("p"),
        ).collect()

    tr = predictions(train)
    y = np.array([r.fare for r in tr])
    sse = float(np.sum((y - np.array([r.p for r in tr])) ** 2))
    assert row.r2_train == pytest.approx(1 - sse / float(np.sum((y - y.mean()) ** 2)), rel=1e-9)
    assert row.r2_train <= 1
    te = predictions(test)
    assert row.rmse_test == pytest.approx(float(np.sqrt(np.mean([(r.fare - r.p) ** 2 for r in te]))), rel=1e-9)


def test_network_gradient_matches_finite_differences():
    sizes = [2, 3, 4, 1]
    rng = np.random.default_rng(0)
    w = init_weights(sizes, 3)
    x = rng.uniform(0, 5, size=(7, 2))
    y = rng.uniform(0, 5, size=7)
    _, grad = loss_and_gradient(w, sizes, x, y)
    eps = 1e-6
    for i in rng.choice(len(w), size=12, replace=False):
        up, down = w.copy(), w.copy()
        up[i] += eps
        down[i] -= eps
        numeric = (np.mean((forward(up, sizes, x) - y) ** 2) - np.mean((forward(down, sizes, x) - y) ** 2)) / (2 * eps)
        assert grad[i] == pytest.approx(numeric, rel=1e-4, abs=1e-7)


def test_network_saves_reloads_and_learns(spark, tmp_path):
    # A made-up smooth target on a grid, spread over several partitions.
    rows = [(float(a), float(b), float(2 * a + b)) for a in range(1, 8) for b in range(24)] * 3
    df = spark.createDataFrame(rows, "a double, b double, y double").repartition(4)
    net = MLPRegressor(inputCols=["a", "b"], labelCol="y", layers=[2, 16, 1], maxIter=600, stepsPerRound=20,
                       numPartitions=3, seed=5, learningRate=0.01)
    model = Pipeline(stages=[net]).fit(df)
    path = str(tmp_path / "net")
    first = mops.save_model(model, path)
    second = mops.save_model(model, path)
    assert first != second
    reloaded = mops.load_model(spark, path)
    a = sorted(r.prediction for r in model.transform(df).collect())
    b = sorted(r.prediction for r in reloaded.transform(df).collect())
    assert a == b
    scored = reloaded.transform(df).collect()
    mean = np.mean([r[2] for r in rows])
    assert _rmse(scored, "y") < 0.5 * float(np.sqrt(np.mean([(r[2] - mean) ** 2 for r in rows])))


def test_a_save_that_broke_off_leaves_the_earlier_model_in_use(spark, tmp_path):
    rows = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "x double, y double")
    good, later = (mops.fit_linear(rows.withColumn("y", F.col("y") * k), ["x"], "y", reg=0.0) for k in (1, 5))
    mops.save_model(good, str(tmp_path / "model"))
    # What is there when the last stage was never written.
    later.write().save(str(tmp_path / "model" / mops.new_version()))
    assert mops.load_model(spark, str(tmp_path / "model")).stages[-1].coefficients[0] == pytest.approx(2.0)


def test_zone_price_cluster_laws(spark, sf001):
    zones = models.zone_price_clusters(spark, sf001).collect()
    centres = {r.cluster: (r.center, r.n_zones) for r in models.cluster_centers(spark, sf001).collect()}
    assert sorted(centres) == list(range(6))
    assert [centres[k][0] for k in range(6)] == sorted(centres[k][0] for k in range(6))
    assert sum(n for _, n in centres.values()) == len(zones)
    for z in zones:
        nearest = min(range(6), key=lambda k: (abs(z.avg_total - centres[k][0]), k))
        assert nearest == z.cluster
    for k in range(6):
        members = [z.avg_total for z in zones if z.cluster == k]
        assert centres[k][0] == pytest.approx(sum(members) / len(members))
    by_value = sorted(zones, key=lambda z: z.avg_total)
    assert [z.cluster for z in by_value] == sorted(z.cluster for z in by_value)
    named = {r.zone_id: r.cluster for r in models.zones_with_price_cluster(spark, sf001).collect()}
    assert all(named[z.zone_id] == z.cluster for z in zones if z.zone_id in named)


def test_silhouette_sweep_range(spark, sf001):
    rows = models.silhouette_sweep(spark, sf001).collect()
    assert [r.k for r in rows] == list(range(2, 10))
    assert all(-1 <= r.silhouette <= 1 for r in rows)


def test_forecast_series_numbers_each_month(spark, sf01):
    rows = models.demand_forecast_series(spark, sf01).collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r.month, []).append(r.step)
    assert all(sorted(s) == list(range(1, len(s) + 1)) for s in by_month.values())


def test_fare_error_by_zone_agrees_with_the_forest(spark, sf01):
    from farebox.plans.common import trips

    per_zone = {r.zone_id: r for r in models.fare_error_by_zone(spark, sf01).collect()}
    assert sum(r.n_trips for r in per_zone.values()) == mops.fare_rows(trips(spark, sf01)).count()
    scored = models.fare_forest_model(spark, sf01).collect()
    assert per_zone[20].n_trips == len(scored)
    assert per_zone[20].rmse == pytest.approx(_rmse(scored, "fare"), rel=1e-9)
    assert per_zone[20].rmse < per_zone[20].baseline_rmse


def test_zones_without_trips_keep_a_null_cluster(spark, data_root):
    folder = f"{data_root}/sf0.001"
    clustered = {r.zone_id: r.cluster for r in models.zone_price_clusters(spark, folder).collect()}
    named = models.zones_with_price_cluster(spark, folder).collect()
    assert len(named) == len({r.zone_id for r in named})
    for r in named:
        assert r.cluster == clustered.get(r.zone_id)
    assert any(r.cluster is None for r in named)


def test_trip_times_beat_the_usual_pace_of_the_hour(spark, sf001):
    from farebox.operators.cleaning import known_zones, plausible_trips
    from farebox.plans.common import trips

    rows = models.trip_time_model(spark, sf001).collect()
    kept = plausible_trips(known_zones(trips(spark, sf001)))
    held_out = F.weekofyear("pickup_ts") % 4 == 2
    pace = {r.h: r.pace for r in kept.where(~held_out).groupBy(F.hour("pickup_ts").alias("h")).agg((F.sum("duration_s") / F.sum("trip_distance")).alias("pace")).collect()}
    assert len(rows) == kept.where(held_out).count() and all(r.prediction >= 0 for r in rows)
    plain = np.mean([abs(pace[r.pickup_ts.hour] * r.trip_distance - r.duration_s) for r in rows])
    assert np.mean([abs(r.prediction - r.duration_s) for r in rows]) < 0.9 * plain
    asked = {}
    assert all(asked.setdefault(r[:4], r.prediction) == r.prediction for r in rows)
