"""Fare and demand models on MLlib: datasets, fits, scoring and persistence.

Datasets are plain aggregates and filters; fitting uses MLlib estimators in
a ``Pipeline`` (assembler + model), so a saved model carries its feature
preparation with it.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.timeparts import duration_s
from farebox.sources.sinks import latest_version, new_version

log = logging.getLogger(__name__)

FARE_FEATURES = ["duration_s", "distance"]
DEMAND_FEATURES = ["weekday", "hour"]


def _fare_conditions(d):
    return (
        (d > 0)
        & (F.col("trip_distance") > 0) & ~F.isnan("trip_distance")
        & (F.col("fare_amount") > 0) & ~F.isnan("fare_amount")
    )


def fare_rows(t: DataFrame) -> DataFrame:
    """``zone_id, duration_s, distance, fare`` of every trip with positive duration, distance and fare."""
    d = duration_s("pickup_ts", "dropoff_ts")
    return t.filter(_fare_conditions(d)).select(
        F.col("pu_zone").alias("zone_id"), d.alias("duration_s"),
        F.col("trip_distance").alias("distance"), F.col("fare_amount").alias("fare"),
    )


def fare_dataset(t: DataFrame, train_zone: int = 21, test_zone: int = 20) -> DataFrame:
    """``split, duration_s, distance, fare`` of trips picked up in the train or test zone.

    Duration, distance and fare must all be positive (a NaN distance fails);
    every qualifying row is kept, repeats included.
    """
    d = duration_s("pickup_ts", "dropoff_ts")
    kept = t.filter(F.col("pu_zone").isin(train_zone, test_zone) & _fare_conditions(d))
    return kept.select(
        F.when(F.col("pu_zone") == train_zone, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        d.alias("duration_s"),
        F.col("trip_distance").alias("distance"),
        F.col("fare_amount").alias("fare"),
    )


TRAINING_PARTITIONS = 8


def compact_for_training(ds: DataFrame) -> DataFrame:
    """Put a thin training set into a few partitions, in an order that depends on its values alone.

    A filter of a large scan (one or two zones of a year of trips) keeps the
    scan's partition count, mostly empty; every iteration of a forest or an
    elastic net would pay for each of them. Forests also draw their samples by
    partition and row, so rows are placed and sorted by value: the same data
    gives the same model on any number of cores.
    """
    return ds.repartition(TRAINING_PARTITIONS, *ds.columns).sortWithinPartitions(*ds.columns)


def feature_correlation(ds: DataFrame, features: list[str], label: str) -> DataFrame:
    """Sample Pearson correlation of each feature with ``label``: ``feature, corr``.

    Null when either column is constant or fewer than two rows remain. All
    features are computed in one aggregation pass.
    """
    aggs = []
    for f in features:
        aggs.append(
            F.try_divide(
                F.covar_samp(f, label), F.stddev_samp(f) * F.stddev_samp(label)
            ).alias(f)
        )
    wide = ds.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("corr")) for f in features])
    return wide.select(F.inline(pairs))


def demand_dataset(t: DataFrame, zones=(87,), modulus: int = 4, holdout: int = 2) -> DataFrame:
    """Hourly pickup counts of ``zones``: ``split, zone_id, month, week, weekday, hour, n_trips``.

    Keys are month, ISO week, weekday (1 = Sunday) and hour of the pickup
    stamp; years fold together. Weeks with ``week % modulus == holdout`` are
    the test set. Hours without trips have no row.
    """
    ts = F.col("pickup_ts")
    counts = t.filter(F.col("pu_zone").isin(list(zones)) & ts.isNotNull()).groupBy(
        F.col("pu_zone").alias("zone_id"),
        F.month(ts).alias("month"),
        F.weekofyear(ts).alias("week"),
        F.dayofweek(ts).alias("weekday"),
        F.hour(ts).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_trips"))
    split = F.when(F.pmod(F.col("week"), F.lit(modulus)) == holdout, F.lit("test")).otherwise(F.lit("train"))
    return counts.select(split.alias("split"), "zone_id", "month", "week", "weekday", "hour", "n_trips")


def assemble(features: list[str], output: str = "features") -> VectorAssembler:
    """Pipeline stage packing numeric columns into a feature vector."""
    return VectorAssembler(inputCols=features, outputCol=output, handleInvalid="error")


def fit_forest(train: DataFrame, features: list[str], label: str, seed: int = 42,
               num_trees: int = 20, max_depth: int = 5, max_bins: int = 32) -> PipelineModel:
    """Random forest regression with Spark's default shape (20 trees, depth 5, 32 bins) and a fixed seed."""
    forest = RandomForestRegressor(
        featuresCol="features", labelCol=label, numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, seed=seed
    )
    data = compact_for_training(train.withColumn(label, F.col(label).cast("double")))
    return Pipeline(stages=[assemble(features), forest]).fit(data)


def fit_linear(train: DataFrame, features: list[str], label: str, max_iter: int = 20, reg: float = 0.3,
               l1_ratio: float = 0.8) -> PipelineModel:
    """Elastic-net least squares."""
    lr = LinearRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg,
                          elasticNetParam=l1_ratio)
    return Pipeline(stages=[assemble(features), lr]).fit(train)


def trip_time_rows(t: DataFrame) -> DataFrame:
    """What is known of a ride before it starts, as model inputs, for trips with known zones and a distance."""
    distance = F.greatest(F.col("trip_distance"), F.lit(0.01))
    return t.withColumns({
        "hour": F.hour("pickup_ts").cast("double"), "weekday": F.dayofweek("pickup_ts").cast("double"),
        "from_zone": F.col("pu_zone").cast("double"), "to_zone": F.col("do_zone").cast("double"),
        "log_distance": F.log(distance), "log_distance_squared": F.pow(F.log(distance), F.lit(2)),
    })


TRIP_TIME_LABELS = ["hour", "weekday", "from_zone", "to_zone"]


def fit_trip_time(train: DataFrame, damping: float = 1e-4) -> PipelineModel:
    """Predict the log of ``duration_s`` from distance, hour, weekday and both zones.

    On the log scale each of these multiplies the time, and the fit follows the usual ride instead of the
    longest ones. One pass over the training rows.
    """
    labels = [f"{c}_is" for c in TRIP_TIME_LABELS]
    encoder = OneHotEncoder(inputCols=TRIP_TIME_LABELS, outputCols=labels, handleInvalid="keep")
    lr = LinearRegression(featuresCol="features", labelCol="log_s", predictionCol="log_prediction", regParam=damping, solver="normal")
    rows = trip_time_rows(train).withColumn("log_s", F.log(F.col("duration_s")))
    return Pipeline(stages=[encoder, assemble([*labels, "log_distance", "log_distance_squared"]), lr]).fit(rows)


def trip_time(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with a ``prediction`` of their duration, to a tenth of a second."""
    scored = model.transform(trip_time_rows(rows))
    return scored.select(*[F.col(f"`{c}`") for c in rows.columns], F.round(F.exp("log_prediction"), 1).alias("prediction"))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with a ``prediction`` column, without the assembled features."""
    return model.transform(rows).drop("features")


def rmse(scored: DataFrame, label: str, prediction: str = "prediction") -> float:
    """Root mean squared error of ``prediction`` against ``label``."""
    data = scored.withColumn(label, F.col(label).cast("double"))
    return RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="rmse").evaluate(data)


def mean_baseline_rmse(train: DataFrame, test: DataFrame, label: str) -> float:
    """RMSE on ``test`` of always predicting the mean ``label`` of ``train``."""
    mean = train.agg(F.avg(label)).first()[0]
    return test.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.lit(mean), 2)))).first()[0]


def report_error(name: str, scored: DataFrame, train: DataFrame, label: str) -> dict:
    """Log and return the held-out RMSE next to that of always predicting the training mean; nan without rows."""
    mean = train.agg(F.avg(label)).first()[0]
    errors = scored.agg(*[F.sqrt(F.avg(F.pow(F.col(label) - p, F.lit(2)))) for p in (F.col("prediction"), F.lit(mean))]).first()
    metrics = {k: float("nan") if e is None else e for k, e in zip(("rmse", "baseline_rmse"), errors, strict=True)}
    log.info("%s test RMSE %.4f (predicting the training mean: %.4f)", name, metrics["rmse"], metrics["baseline_rmse"])
    return metrics


def linear_summary(model: PipelineModel, train: DataFrame, test: DataFrame, label: str) -> DataFrame:
    """One row: coefficients, intercept, training R^2 and test RMSE of the model's own predictions.

    R^2 is ``1 - SSE/SST`` over the training rows (null when the label is
    constant there); both figures come from Spark aggregates over the scored
    rows.
    """
    lr = model.stages[-1]
    coefs = [float(c) for c in lr.coefficients]
    y, p = F.col(label).cast("double"), F.col("prediction")
    # One pass: SST = sum(y^2) - (sum y)^2 / n alongside the squared error.
    n, total, squares, sse = score(model, train).agg(
        F.count(F.lit(1)), F.sum(y), F.sum(y * y), F.sum(F.pow(y - p, 2))
    ).first()
    sst = None if not n else squares - total * total / n
    r2 = None if not sst else 1.0 - sse / sst
    rmse_test = score(model, test).agg(F.sqrt(F.avg(F.pow(y - p, 2)))).first()[0]
    return train.sparkSession.createDataFrame(
        [(coefs[0], coefs[1], float(lr.intercept), r2, rmse_test)],
        "coef_duration double, coef_distance double, intercept double, r2_train double, rmse_test double",
    )


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline as a new version at ``path``, superseding earlier copies.

    Nothing is deleted; returns the version folder. Its ``complete`` part is written last, so a save that
    broke off is never loaded.
    """
    folder = f"{path.rstrip('/')}/{new_version()}"
    model.write().save(folder)
    SparkSession.active().range(1).coalesce(1).write.csv(f"{folder}/complete")
    return folder


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the newest complete version saved at ``path`` (or ``path`` itself if it is a saved model)."""
    folder = latest_version(spark, path, "complete/*")
    return PipelineModel.load(folder or path)


def forecast_series(scored: DataFrame) -> DataFrame:
    """Number each month's rows 1, 2, ... in time order: ``month, step, actual, prediction``.

    One window partition per month, each at most one row per hour of the month.
    """
    order = Window.partitionBy("month").orderBy("week", "weekday", "hour")
    return scored.select(
        "month", F.row_number().over(order).alias("step"), F.col("n_trips").alias("actual"), "prediction"
    )
