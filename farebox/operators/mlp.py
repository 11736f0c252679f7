"""A small ReLU network regressor trained data-parallel on Spark.

MLlib has no neural regressor, so this is an ``Estimator``/``Model`` pair
that plugs into ``Pipeline`` and saves like any MLlib stage. Training is
synchronous model averaging: each round the driver broadcasts the weights
and Adam moments, every partition takes a few Adam mini-batch steps on its
own rows in ``mapInPandas`` (NumPy), and the results are averaged weighted by
row count (McMahan et al., AISTATS 2017). The same task also measures the
squared error of the incoming weights on its validation rows, so each round
is one Spark job. Training stops after ``patience`` rounds without a better
validation loss and keeps the best weights. Only weights (about 42k numbers
for 2-64-128-256-1) travel between driver and tasks, never rows.
"""

from __future__ import annotations

import io
import logging
import math

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from farebox.functions.workers import ship_package

ship_package()
log = logging.getLogger(__name__)


# --- NumPy network ---------------------------------------------------------------------------


def layer_shapes(sizes: list[int]) -> list[tuple[int, int]]:
    return list(zip(sizes[:-1], sizes[1:]))


def n_weights(sizes: list[int]) -> int:
    return sum(a * b + b for a, b in layer_shapes(sizes))


def init_weights(sizes: list[int], seed: int) -> np.ndarray:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases, flattened."""
    rng = np.random.default_rng(seed)
    parts = []
    for fan_in, fan_out in layer_shapes(sizes):
        bound = 1.0 / math.sqrt(fan_in)
        parts.append(rng.uniform(-bound, bound, size=fan_in * fan_out))
        parts.append(rng.uniform(-bound, bound, size=fan_out))
    return np.concatenate(parts)


def unpack(flat: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    layers, at = [], 0
    for fan_in, fan_out in layer_shapes(sizes):
        w = flat[at : at + fan_in * fan_out].reshape(fan_in, fan_out)
        at += fan_in * fan_out
        b = flat[at : at + fan_out]
        at += fan_out
        layers.append((w, b))
    return layers


def forward(flat: np.ndarray, sizes: list[int], x: np.ndarray) -> np.ndarray:
    h = x
    layers = unpack(flat, sizes)
    for i, (w, b) in enumerate(layers):
        h = h @ w + b
        if i < len(layers) - 1:
            h = np.maximum(h, 0.0)
    return h[:, 0]


def loss_and_gradient(flat: np.ndarray, sizes: list[int], x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean squared error and its gradient with respect to the flat weights."""
    layers = unpack(flat, sizes)
    acts = [x]
    h = x
    for i, (w, b) in enumerate(layers):
        h = h @ w + b
        if i < len(layers) - 1:
            h = np.maximum(h, 0.0)
        acts.append(h)
    err = acts[-1][:, 0] - y
    loss = float(np.mean(err * err))
    delta = (2.0 / len(y)) * err[:, None]
    grads = []
    for i in range(len(layers) - 1, -1, -1):
        w, _ = layers[i]
        grads.append((acts[i].T @ delta, delta.sum(axis=0)))
        if i > 0:
            delta = (delta @ w.T) * (acts[i] > 0)
    flat_grad = np.concatenate([g for pair in reversed(grads) for g in (pair[0].ravel(), pair[1])])
    return loss, flat_grad


def adam_steps(flat, m, v, step, sizes, x, y, steps, batch, lr, rng, b1=0.9, b2=0.999, eps=1e-8):
    """``steps`` Adam updates on mini-batches drawn from ``(x, y)``."""
    n = len(y)
    for _ in range(steps):
        idx = rng.choice(n, size=min(batch, n), replace=False) if n > batch else np.arange(n)
        _, g = loss_and_gradient(flat, sizes, x[idx], y[idx])
        step += 1
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g * g
        m_hat = m / (1 - b1**step)
        v_hat = v / (1 - b2**step)
        flat = flat - lr * m_hat / (np.sqrt(v_hat) + eps)
    return flat, m, v, step


def _pack(*arrays: np.ndarray) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, *arrays)
    return buf.getvalue()


def _unpack_arrays(blob: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(blob)) as z:
        return [z[f"arr_{i}"] for i in range(len(z.files))]


# --- Spark estimator and model ---------------------------------------------------------------


class _MLPParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    layers = Param(Params._dummy(), "layers", "layer sizes, input to output", TypeConverters.toListInt)
    inputCols = Param(Params._dummy(), "inputCols", "numeric input columns", TypeConverters.toListString)


class MLPRegressionModel(Model, _MLPParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted network; ``weights`` holds every weight and bias, flattened."""

    weights = Param(Params._dummy(), "weights", "flattened weights and biases", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, layers=None, weights=None, predictionCol="prediction", labelCol="label",
                 featuresCol="features", seed=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        flat = np.asarray(self.getOrDefault(self.weights), dtype=np.float64)
        sizes = list(self.getOrDefault(self.layers))
        cols = list(self.getOrDefault(self.inputCols))

        @pandas_udf(DoubleType())
        def predict(*features: pd.Series) -> pd.Series:
            x = np.column_stack([f.to_numpy(dtype=np.float64) for f in features])
            return pd.Series(forward(flat, sizes, x))

        return dataset.withColumn(self.getPredictionCol(), predict(*[F.col(c).cast("double") for c in cols]))


class MLPRegressor(Estimator, _MLPParams, DefaultParamsReadable, DefaultParamsWritable):
    """ReLU network regressor, squared-error loss, Adam, early stopping on a validation share."""

    maxIter = Param(Params._dummy(), "maxIter", "maximum Adam steps per worker", TypeConverters.toInt)
    stepsPerRound = Param(Params._dummy(), "stepsPerRound", "local Adam steps between averagings", TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "mini-batch size", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "Adam learning rate", TypeConverters.toFloat)
    validationFraction = Param(Params._dummy(), "validationFraction", "share of rows held out", TypeConverters.toFloat)
    patience = Param(Params._dummy(), "patience", "rounds without improvement before stopping", TypeConverters.toInt)
    numPartitions = Param(Params._dummy(), "numPartitions", "training partitions (workers)", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, labelCol="label", predictionCol="prediction", layers=None, maxIter=2000,
                 stepsPerRound=20, batchSize=256, learningRate=0.001, validationFraction=0.2, patience=40,
                 numPartitions=4, seed=42):
        super().__init__()
        self._setDefault(maxIter=2000, stepsPerRound=20, batchSize=256, learningRate=0.001,
                         validationFraction=0.2, patience=40, numPartitions=4, seed=42)
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> MLPRegressionModel:
        g = self.getOrDefault
        cols, label = list(g(self.inputCols)), self.getLabelCol()
        sizes = list(g(self.layers))
        seed, batch, lr = int(g(self.seed)), int(g(self.batchSize)), float(g(self.learningRate))
        steps, patience = int(g(self.stepsPerRound)), int(g(self.patience))
        rounds = max(1, math.ceil(int(g(self.maxIter)) / steps))
        buckets = max(1, round(1 / float(g(self.validationFraction)))) if g(self.validationFraction) > 0 else 0
        spark = dataset.sparkSession

        keyed = dataset.select(*[F.col(c).cast("double") for c in cols], F.col(label).cast("double").alias("_y"))
        fold = F.pmod(F.xxhash64(*cols, "_y", F.lit(seed)), F.lit(buckets)) == 0 if buckets else F.lit(False)
        # Deterministic placement and order, so a fixed seed reproduces the fit.
        data = (
            keyed.withColumn("_val", fold)
            .repartition(int(g(self.numPartitions)), *cols, "_y")
            .sortWithinPartitions(*cols, "_y")
        )
        data = data.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else data.cache()

        flat = init_weights(sizes, seed)
        m, v, t = np.zeros_like(flat), np.zeros_like(flat), 0
        best, best_loss, stale = flat, math.inf, 0
        for r in range(rounds):
            state = spark.sparkContext.broadcast(_pack(flat, m, v, np.array([t, r])))

            def train_partition(batches, state=state):
                from pyspark import TaskContext

                w0, m0, v0, meta = _unpack_arrays(state.value)
                frames = list(batches)
                pdf = pd.concat(frames) if frames else pd.DataFrame(columns=[*cols, "_y", "_val"])
                val = pdf[pdf["_val"]]
                tr = pdf[~pdf["_val"]]
                xv = val[cols].to_numpy(dtype=np.float64)
                sse = float(np.sum((forward(w0, sizes, xv) - val["_y"].to_numpy()) ** 2)) if len(val) else 0.0
                if len(tr):
                    rng = np.random.default_rng([seed, int(meta[1]), TaskContext.get().partitionId()])
                    w1, m1, v1, _ = adam_steps(w0, m0, v0, int(meta[0]), sizes, tr[cols].to_numpy(dtype=np.float64),
                                               tr["_y"].to_numpy(dtype=np.float64), steps, batch, lr, rng)
                else:
                    w1, m1, v1 = w0, m0, v0
                yield pd.DataFrame({"n": [len(tr)], "sse": [sse], "n_val": [len(val)], "blob": [_pack(w1, m1, v1)]})

            parts = data.mapInPandas(train_partition, "n long, sse double, n_val long, blob binary").collect()
            state.unpersist()
            n_val = sum(p["n_val"] for p in parts)
            val_loss = sum(p["sse"] for p in parts) / n_val if n_val else -float(r)
            if val_loss < best_loss - 1e-12:
                best, best_loss, stale = flat, val_loss, 0
            else:
                stale += 1
                if stale >= patience:
                    break
            total = sum(p["n"] for p in parts)
            if total == 0:
                break
            acc = [np.zeros_like(flat), np.zeros_like(flat), np.zeros_like(flat)]
            for p in parts:
                if p["n"]:
                    for a, arr in zip(acc, _unpack_arrays(p["blob"])):
                        a += arr * (p["n"] / total)
            flat, m, v = acc
            t += steps
        else:
            if not n_val:
                best = flat
        data.unpersist()
        log.info("network trained for %d rounds, best validation MSE %.4f", r + 1, best_loss)
        return MLPRegressionModel(inputCols=cols, layers=sizes, weights=[float(x) for x in best],
                                  predictionCol=self.getPredictionCol(), labelCol=label, seed=seed)
