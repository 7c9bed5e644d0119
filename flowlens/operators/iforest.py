"""Isolation-forest outlier flags for monthly residuals.

Each customer's residual series (bounded by its history length) is scored by
a small isolation forest inside ``applyInPandas``; customers with fewer than
``MIN_MONTHS`` months use the modified z-score instead.  The forest follows
the published algorithm (random axis splits, path length normalised by the
average unsuccessful-search length); scores are not value-equal to any other
implementation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.operators.forecast import series_by_customer
from flowlens.operators.outliers import mzscore
from flowlens.session import ship_package

N_TREES = 100
CONTAMINATION = 0.05
SEED = 42
MIN_MONTHS = 10


def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (np.log(n - 1.0) + np.euler_gamma) - 2.0 * (n - 1.0) / n


def _path_lengths(x: np.ndarray, sample: np.ndarray, rng: np.random.Generator, limit: int) -> np.ndarray:
    """Path length of every value of ``x`` in one random tree over ``sample``."""
    out = np.zeros(len(x))

    def grow(points: np.ndarray, idx: np.ndarray, depth: int) -> None:
        if len(idx) == 0:
            return
        lo, hi = points.min(), points.max()
        if depth >= limit or len(points) <= 1 or lo == hi:
            out[idx] = depth + _c(len(points))
            return
        cut = rng.uniform(lo, hi)
        left = x[idx] < cut
        grow(points[points < cut], idx[left], depth + 1)
        grow(points[points >= cut], idx[~left], depth + 1)

    grow(sample, np.arange(len(x)), 0)
    return out


def forest_scores(values: np.ndarray, seed: int = SEED) -> np.ndarray:
    """Anomaly score in (0, 1] of each value (higher = more isolated)."""
    rng = np.random.default_rng(seed)
    n = len(values)
    limit = int(np.ceil(np.log2(max(n, 2))))
    depth = np.zeros(n)
    for _ in range(N_TREES):
        depth += _path_lengths(values, values, rng, limit)
    mean_depth = depth / N_TREES
    return 2.0 ** (-mean_depth / _c(n))


_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("month_key", T.StringType()),
        T.StructField("if_outlier", T.BooleanType()),
        T.StructField("if_score", T.DoubleType()),
    ]
)


def _score_group(pdf: pd.DataFrame) -> pd.DataFrame:
    x = pdf["residual"].to_numpy(dtype=float)
    s = forest_scores(x)
    cut = np.quantile(s, 1.0 - CONTAMINATION)
    return pd.DataFrame(
        {"customer_id": pdf["customer_id"], "month_key": pdf["month_key"], "if_outlier": s > cut, "if_score": s - cut}
    )


def isolation_forest(decomposed: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Rows of ``decomposed`` with ``is_outlier``, ``outlier_score`` and the
    ``detector`` used ('isolation_forest' or 'mzscore')."""
    ship_package(decomposed.sparkSession)
    n = decomposed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    rows = decomposed.join(n, "customer_id")
    big = rows.filter(F.col("_n") >= MIN_MONTHS)
    small = rows.filter(F.col("_n") < MIN_MONTHS)
    scored = series_by_customer(big.select("customer_id", "month_key", "residual")).applyInPandas(_score_group, _SCHEMA)
    forest = big.join(scored, ["customer_id", "month_key"]).select(
        *decomposed.columns,
        F.col("if_outlier").alias("is_outlier"),
        F.col("if_score").alias("outlier_score"),
        F.lit("isolation_forest").alias("detector"),
    )
    fallback = mzscore(small.drop("_n"), "residual", threshold).withColumn("detector", F.lit("mzscore"))
    return forest.unionByName(fallback.select(*forest.columns))
