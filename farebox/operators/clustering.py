"""Zone price clusters: the best possible division of one-dimensional values into k groups.

In one dimension, k-means clusters are runs of the sorted values, so the division with the
smallest squared distances can be computed outright instead of approached from
random starts: the best k clusters up to a value extend the best k - 1 clusters up to an earlier one.

The heavy part, one mean per zone over all trips, is an aggregate. What is divided has one
row per zone; it is read once, and work grows with the square of the number of different values.
Clusters are numbered by ascending centre, so they can be read as price levels.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _values(avg_totals: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and how many zones have each."""
    rows = avg_totals.where(F.col(value).isNotNull() & ~F.isnan(value)).groupBy(value).count().collect()
    ordered = np.array(sorted((float(v), n) for v, n in rows)).reshape(-1, 2)
    return ordered[:, 0], ordered[:, 1]


def price_levels(values: np.ndarray, weights: np.ndarray, most: int) -> list[np.ndarray]:
    """For 1, 2, ... ``most`` clusters, the index at which each cluster of the sorted different values starts.

    With fewer values than clusters each value is its own cluster.
    """
    n = len(values)
    if not n:
        return [np.zeros(0, int)] * most
    shifted = values - values.mean()
    w, s, q = (np.append(0.0, np.cumsum(x)) for x in (weights, weights * shifted, weights * shifted**2))
    a, z = np.arange(n)[:, None], np.arange(1, n + 1)[None, :]
    # within[a, z - 1]: squared distances of values a to z - 1 from their mean
    with np.errstate(divide="ignore", invalid="ignore"):
        within = np.where(z > a, q[z] - q[a] - (s[z] - s[a]) ** 2 / (w[z] - w[a]), np.inf)
    np.fill_diagonal(within, 0.0)
    best, begins, out = within[0], [], [np.zeros(1, int)]
    for _ in range(1, min(most, n)):
        options = np.append(np.inf, best[:-1])[:, None] + within  # the last cluster starts at a
        begins.append(options.argmin(0))
        best = options.min(0)
        starts, end = [], n - 1
        for begin in reversed(begins):
            starts.append(int(begin[end]))
            end = starts[-1] - 1
        out.append(np.array([0, *reversed(starts)]))
    return out + [out[-1]] * (most - len(out))


def cluster_zones(avg_totals: DataFrame, k: int = 6, value: str = "avg_total") -> DataFrame:
    """``zone_id, avg_total, cluster``: clusters numbered 0.. by ascending centre.

    Zones without a value are left out; with fewer different values than ``k``, each is a cluster.
    """
    values, weights = _values(avg_totals, value)
    cluster = F.lit(0)
    for start in price_levels(values, weights, k)[-1][1:]:
        cluster = cluster + (F.col(value) >= F.lit(float(values[start]))).cast("int")
    return avg_totals.where(F.col(value).isNotNull() & ~F.isnan(value)).select("zone_id", value, cluster.alias("cluster"))


def cluster_centers(clustered: DataFrame, value: str = "avg_total") -> DataFrame:
    """``cluster, center, n_zones``: each cluster's mean value and size."""
    return clustered.groupBy("cluster").agg(
        F.avg(value).alias("center"), F.count(F.lit(1)).alias("n_zones")
    )


def silhouette(values: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> float:
    """Mean over all zones of (b - a) / max(a, b), by squared distances.

    a is the mean distance to the other zones of the own cluster, b the least mean distance to another
    cluster. A zone alone in its cluster counts as 0, and so does every zone if there is one cluster only.
    """
    if len(starts) < 2:
        return 0.0
    n, mean, square = (np.add.reduceat(weights * x, starts) for x in (np.ones(len(values)), values, values**2))
    mean, square = mean / n, square / n
    spread = np.maximum(square - mean**2, 0.0)
    apart = (values[:, None] - mean) ** 2 + spread
    own = np.searchsorted(starts, np.arange(len(values)), "right") - 1
    rows = np.arange(len(values))
    a = apart[rows, own] * n[own] / np.maximum(n[own] - 1, 1)
    apart[rows, own] = np.inf
    b = apart.min(1)
    score = np.where(n[own] > 1, (b - a) / np.maximum(np.maximum(a, b), np.finfo(float).tiny), 0.0)
    return float((weights * score).sum() / weights.sum())


def silhouette_sweep(avg_totals: DataFrame, ks=range(2, 10), value: str = "avg_total") -> DataFrame:
    """Squared-Euclidean silhouette of the clustering for each ``k``: ``k, silhouette``; null without zones."""
    values, weights = _values(avg_totals, value)
    levels = price_levels(values, weights, max(ks))
    rows = [(int(k), silhouette(values, weights, levels[k - 1]) if len(values) else None) for k in ks]
    return avg_totals.sparkSession.createDataFrame(rows, "k int, silhouette double")


__all__ = ["cluster_centers", "cluster_zones", "price_levels", "silhouette", "silhouette_sweep"]
