"""Incremental learning over batches: replay of stored rows in time intervals, and model steps.

A model that learns batch by batch is driven one batch at a time: each step is a distributed Spark
job over that batch's rows (assignments, per-class sums), and only the model itself, a few numbers
per class or cluster, is brought back to update the state. The same step functions serve a stream
through ``foreachBatch``.

Stored tables are replayed in arrival order by cutting their time column into fixed intervals. The
rows are written once, partitioned by interval, below the shared root; each step then reads only
its own interval's folder, so replaying n intervals scans the data once, not n times.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators import tables


def interval_of(ts: str, interval_s: int) -> Column:
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(interval_s)).cast("long")


def stage_intervals(df: DataFrame, ts: str, interval_s: int, purpose: str) -> tuple[DataFrame, list[int]]:
    """Write ``df`` partitioned by ``interval`` of ``ts``; return the stored rows and the sorted intervals."""
    # Rows of one interval lie together, a large interval in several files, so that each step reads few.
    cut = df.withColumn("interval", interval_of(ts, interval_s)).hint("rebalance", "interval")
    staged = tables.write_version(df.sparkSession, cut, purpose, ["interval"])
    found = staged.select("interval").distinct().collect()
    return staged, sorted(r["interval"] for r in found if r["interval"] is not None)


def read_interval(staged: DataFrame, interval: int) -> DataFrame:
    """One interval's rows; the filter on the partition column prunes every other folder."""
    return staged.where(F.col("interval") == F.lit(interval)).drop("interval")


# --- streaming k-means -----------------------------------------------------------------------


def nearest_center(x: Sequence[Column], centers: list[list[float]]) -> Column:
    """Index of the nearest center (squared Euclidean distance; ties to the lower index)."""
    options = [
        F.struct(
            sum(((xi - F.lit(float(ci))) * (xi - F.lit(float(ci))) for xi, ci in zip(x, c)), F.lit(0.0)).alias("d"),
            F.lit(j).alias("j"),
        )
        for j, c in enumerate(centers)
    ]
    return F.array_min(F.array(*options))["j"]


def kmeans_batch_sums(points: DataFrame, features: Sequence[str], centers: list[list[float]]) -> dict:
    """Per nearest center: the batch's point count and coordinate sums (at most k rows return)."""
    x = [F.col(f) for f in features]
    assigned = points.select(nearest_center(x, centers).alias("cluster"), *x)
    rows = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f"s_{f}") for f in features]
    ).collect()
    return {r["cluster"]: (r["n"], [r[f"s_{f}"] for f in features]) for r in rows}


def kmeans_update(
    centers: list[list[float]], weights: list[float], sums: dict, decay: float
) -> tuple[list[list[float]], list[float]]:
    """Decayed update: old weight shrinks by ``decay``, then each center moves to the weighted
    mean of its old position and the batch points assigned to it."""
    new_c, new_w = [], []
    for j, (c, w) in enumerate(zip(centers, weights)):
        kept = w * decay
        n, s = sums.get(j, (0, [0.0] * len(c)))
        total = kept + n
        new_c.append([(ci * kept + si) / total if total > 0 else ci for ci, si in zip(c, s)])
        new_w.append(total)
    return new_c, new_w


def initial_centers(points: DataFrame, features: Sequence[str], k: int, seed: int = 1) -> list[list[float]]:
    """k-means|| on the first batch (Spark ML), so the start is spread over the data."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(features), outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=20).fit(vec)
    return [[float(v) for v in c] for c in model.clusterCenters()]


# --- Gaussian naive Bayes, updated from per-class sufficient statistics ---------------------


def gaussian_stats(df: DataFrame, label: str, features: Sequence[str]) -> dict:
    """Per class: count, sums and sums of squares of each feature (one row per class returns)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        aggs += [F.sum(f).alias(f"s_{f}"), F.sum(F.col(f) * F.col(f)).alias(f"q_{f}")]
    rows = df.groupBy(label).agg(*aggs).collect()
    return {r[label]: [r["n"], *[(r[f"s_{f}"], r[f"q_{f}"]) for f in features]] for r in rows}


def merge_gaussian_stats(a: dict, b: dict) -> dict:
    out = {k: list(v) for k, v in a.items()}
    for c, (n, *fs) in b.items():
        if c not in out:
            out[c] = [n, *fs]
            continue
        on, *ofs = out[c]
        out[c] = [on + n, *[(os + s, oq + q) for (os, oq), (s, q) in zip(ofs, fs)]]
    return out


def gaussian_predict(stats: dict, features: Sequence[str], smoothing: float = 1e-9) -> Column | None:
    """The class of highest Gaussian naive Bayes log-likelihood (ties to the lower class)."""
    if not stats:
        return None
    total = sum(v[0] for v in stats.values())
    params = {}
    max_var = 0.0
    for c, (n, *fs) in stats.items():
        ms = [(s / n, max(q / n - (s / n) ** 2, 0.0)) for s, q in fs]
        max_var = max(max_var, *[v for _, v in ms])
        params[c] = (math.log(n / total), ms)
    eps = max(smoothing * max_var, 1e-12)
    options = []
    for c in sorted(params):
        prior, ms = params[c]
        ll = F.lit(prior)
        for f, (m, v) in zip(features, ms):
            var = v + eps
            ll = ll - F.lit(0.5 * math.log(2 * math.pi * var)) - (F.col(f) - F.lit(m)) ** 2 / F.lit(2 * var)
        options.append(F.struct((-ll).alias("neg"), F.lit(c).alias("c")))
    return F.array_min(F.array(*options))["c"]
