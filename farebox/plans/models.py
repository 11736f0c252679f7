"""Model jobs: fare and demand datasets, forests, elastic net, network, price clusters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import clustering, models
from farebox.operators.cleaning import known_zones, plausible_trips
from farebox.operators.mlp import MLPRegressor
from farebox.operators.payments import avg_total_by_zone
from farebox.operators.zones import zone_names, zones_with_cluster
from farebox.plans.common import (
    COMPLETE_TRIPS_SQL,
    DURATION_SQL,
    complete_trips,
    publish_report,
    trips,
    zones,
)
from farebox.sources.sinks import write_report
from farebox.sources.workspace import output_folder, shared_dir

log = logging.getLogger(__name__)

# Fixed seed of every model fit, so results are reproducible.
SEED = 42
# Network shape of the demand model: weekday and hour in, three ReLU layers, one output.
DEMAND_LAYERS = [2, 64, 128, 256, 1]


# --- fares -----------------------------------------------------------------------------------


def fare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, distance and fare of trips from the training zone 21 and the test zone 20."""
    return models.fare_dataset(trips(spark, data_dir), 21, 20)


def fare_training_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export fare model files: zone 132 trips to train, zone 20 to test, one headed CSV each.

    Every qualifying row is exported, the first included. Returns the rows as written.
    """
    shared_dir(spark)
    ds = models.fare_dataset(trips(spark, data_dir), 132, 20).checkpoint()  # two zones' rows, for two files
    root = output_folder(spark, "fare_training_export")
    cols = ["duration_s", "distance", "fare"]
    written = {s: write_report(ds.filter(F.col("split") == s).select(*cols), f"{root}/{s}") for s in ("train", "test")}
    schema = "duration_s bigint, distance double, fare double"
    return spark.read.schema(schema).csv(written["train"], header=True).select(F.lit("train").alias("split"), "*").unionByName(
        spark.read.schema(schema).csv(written["test"], header=True).select(F.lit("test").alias("split"), "*")
    )


def fare_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of duration and of distance with fare on the training rows."""
    ds = fare_dataset(spark, data_dir).filter(F.col("split") == "train")
    return models.feature_correlation(ds, models.FARE_FEATURES, "fare")


def _fare_splits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of the fare models. The two zones' rows are kept, so that no later step reads the trips."""
    shared_dir(spark)
    ds = fare_dataset(spark, data_dir).repartition(models.TRAINING_PARTITIONS).checkpoint()
    return tuple(ds.filter(F.col("split") == split).drop("split") for split in ("train", "test"))


def fare_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest fare model fitted on zone 21 and scored on zone 20; logs the test RMSE."""
    train, test = _fare_splits(spark, data_dir)
    model = models.fit_forest(train, models.FARE_FEATURES, "fare", SEED)
    scored = models.score(model, test).select("duration_s", "distance", "fare", "prediction")
    models.report_error("fare forest", scored, train, "fare")
    return scored


def fare_error_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare error per pickup zone of the forest fitted on the training zone (21).

    Every other zone is held out. Every trip with a positive duration,
    distance and fare is scored, and the
    error is aggregated per pickup zone next to that of always predicting the
    training mean: ``zone_id, n_trips, rmse, baseline_rmse``. It shows where
    one zone's fare model carries over and where it does not.
    """
    train, _ = _fare_splits(spark, data_dir)
    model = models.fit_forest(train, models.FARE_FEATURES, "fare", SEED)
    mean = train.agg(F.avg("fare")).first()[0]
    scored = models.score(model, models.fare_rows(trips(spark, data_dir)))
    return scored.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sqrt(F.avg(F.pow(F.col("fare") - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("fare") - F.lit(mean), 2))).alias("baseline_rmse"),
    )


def fare_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net fare model: coefficients, intercept, training R^2 and test RMSE."""
    train, test = _fare_splits(spark, data_dir)
    model = models.fit_linear(train, models.FARE_FEATURES, "fare")
    return models.linear_summary(model, train, test, "fare")


# --- trip times ---


def trip_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long rides of the held-out weeks take, predicted from start time, zones and distance.

    The fitted model is saved and the saved copy predicts; logs its mean absolute error.
    """
    shared_dir(spark)
    kept = plausible_trips(known_zones(trips(spark, data_dir))).select("pickup_ts", "pu_zone", "do_zone", "trip_distance", "duration_s")
    held_out = F.weekofyear("pickup_ts") % 4 == 2
    path = output_folder(spark, "trip_time_model") + "/model"
    train = kept.where(~held_out)
    test = kept.where(held_out)
    if train.isEmpty():
        return test.withColumn("prediction", F.lit(0.0)).limit(0)
    models.save_model(models.fit_trip_time(train), path)
    scored = models.trip_time(models.load_model(spark, path), test).checkpoint()
    error = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("duration_s")))).first()[0]
    log.info("trip time mean absolute error %s s", error)
    return scored


# --- hourly demand ---------------------------------------------------------------------------


def demand_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickup counts of zone 87, split by ISO week; train and test written as headed CSVs."""
    shared_dir(spark)
    ds = models.demand_dataset(trips(spark, data_dir), (87,)).checkpoint()  # a few thousand rows, for two files
    root = output_folder(spark, "demand_dataset")
    keys = ["month", "week", "weekday", "hour"]
    written = {s: write_report(ds.filter(F.col("split") == s), f"{root}/{s}", keys) for s in ("train", "test")}
    return spark.read.schema(ds.schema).csv(written["train"], header=True).unionByName(
        spark.read.schema(ds.schema).csv(written["test"], header=True)
    )


def _demand_splits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    shared_dir(spark)
    ds = models.demand_dataset(trips(spark, data_dir), (87,)).checkpoint()  # a few thousand rows, read by every step
    keep = ["month", "week", "weekday", "hour", "n_trips"]
    return ds.filter(F.col("split") == "train").select(*keep), ds.filter(F.col("split") == "test").select(*keep)


def demand_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of hourly pickups on weekday and hour, scored on the held-out weeks."""
    train, test = _demand_splits(spark, data_dir)
    model = models.fit_forest(train, models.DEMAND_FEATURES, "n_trips", SEED)
    scored = models.score(model, test).select("month", "week", "weekday", "hour", "n_trips", "prediction")
    models.report_error("demand forest", scored, train, "n_trips")
    return scored


def demand_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted pickups per month, numbered in time order."""
    return models.forecast_series(demand_forest_model(spark, data_dir))


def demand_mlp_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network of hourly pickups on weekday and hour, trained across the cluster.

    The fitted pipeline is saved (replacing an earlier copy), reloaded and
    the reloaded copy scores the held-out weeks; its predictions are checked
    against the in-memory model's.
    """
    from pyspark.ml import Pipeline

    train, test = _demand_splits(spark, data_dir)
    net = MLPRegressor(inputCols=models.DEMAND_FEATURES, labelCol="n_trips", layers=DEMAND_LAYERS, seed=SEED,
                       numPartitions=4)
    model = Pipeline(stages=[net]).fit(train)
    path = output_folder(spark, "demand_mlp_model") + "/model"
    models.save_model(model, path)
    reloaded = models.load_model(spark, path)
    cols = ["month", "week", "weekday", "hour", "n_trips", "prediction"]
    scored = reloaded.transform(test).select(*cols)
    drift = (
        scored.join(model.transform(test).select("month", "week", "weekday", "hour", F.col("prediction").alias("p0")),
                    ["month", "week", "weekday", "hour"])
        .agg(F.max(F.abs(F.col("prediction") - F.col("p0"))))
        .first()[0]
    )
    if drift not in (None, 0.0):
        raise RuntimeError(f"reloaded network predicts differently (max difference {drift})")
    models.report_error("demand network", scored, train, "n_trips")
    return scored


# --- zone price clusters ---------------------------------------------------------------------


def _avg_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_total_by_zone(known_zones(complete_trips(spark, data_dir), ("pickup",)))


def avg_total_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total price per drawable pickup zone of complete trips, as a report."""
    return publish_report(spark, _avg_totals(spark, data_dir), "avg_total_by_pickup_zone", ["zone_id"])


def _clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    totals = _avg_totals(spark, data_dir).checkpoint()  # one row per zone, so that fitting doesn't scan the trips again
    return clustering.cluster_zones(totals, k=6)


def zone_price_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six price levels of pickup zones, the best division of their mean prices, numbered by ascending centre, as a report."""
    return publish_report(spark, _clustered(spark, data_dir), "zone_price_clusters", ["zone_id"])


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level and size of each zone price cluster, highest first."""
    centres = clustering.cluster_centers(_clustered(spark, data_dir))
    return centres.select(F.col("cluster").cast("int"), "center", "n_zones").orderBy(F.col("center").desc())


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of zone price clustering for k from 2 to 9."""
    return clustering.silhouette_sweep(_avg_totals(spark, data_dir), range(2, 10))


def zones_with_price_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone of the dimension with its price cluster; zones without trips keep a null cluster."""
    names = zone_names(zones(spark, data_dir))
    return zones_with_cluster(names, _clustered(spark, data_dir)).select(
        "zone_id", "zone", "borough", F.col("cluster").cast("int")
    )


# --- the same results stated in SQL, for checking ------------------------------------------


def _fare_sql(train_zone: int, test_zone: int) -> str:
    return f"""
SELECT CASE WHEN pulocationid = {train_zone} THEN 'train' ELSE 'test' END AS split,
       {DURATION_SQL} AS duration_s, trip_distance AS distance, fare_amount AS fare
FROM yellow_trips
WHERE pulocationid IN ({train_zone}, {test_zone}) AND {DURATION_SQL} > 0
  AND trip_distance > 0 AND lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%'
  AND fare_amount > 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT LIKE '%nan%'
"""


# Fare model rows: zone 21 trains and 20 tests; the export trains on zone 132.
FARE_DATASET_SQL = _fare_sql(21, 20)
FARE_TRAINING_EXPORT_SQL = _fare_sql(132, 20)

# Correlation of each feature with the fare on the training rows.
FARE_FEATURE_CORRELATION_SQL = f"""
SELECT 'duration_s' AS feature, covar_samp(duration_s, fare) / nullif(stddev_samp(duration_s) * stddev_samp(fare), 0) AS corr
FROM ({FARE_DATASET_SQL}) WHERE split = 'train'
UNION ALL
SELECT 'distance', covar_samp(distance, fare) / nullif(stddev_samp(distance) * stddev_samp(fare), 0)
FROM ({FARE_DATASET_SQL}) WHERE split = 'train'
"""

# Hourly pickup counts of zone 87 with their split.
DEMAND_DATASET_SQL = """
SELECT CASE WHEN weekofyear(tpep_pickup_datetime) % 4 = 2 THEN 'test' ELSE 'train' END AS split,
       87 AS zone_id, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       CAST(weekofyear(tpep_pickup_datetime) AS INTEGER) AS week,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS weekday,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_trips
FROM yellow_trips WHERE pulocationid = 87 AND tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
"""

# Mean total price per drawable pickup zone of complete trips.
AVG_TOTAL_BY_PICKUP_ZONE_SQL = f"""
SELECT pulocationid AS zone_id, avg(total_amount) AS avg_total FROM ({COMPLETE_TRIPS_SQL})
WHERE pulocationid < 264 GROUP BY 1
"""

