"""Outlier detection on monthly residuals and treatment with the original
value kept beside the cleaned one.

Detectors and treatments are unframed or trailing windows partitioned by
``customer_id`` over the customer's monthly rows; medians and percentiles
are exact (linear interpolation), never approximate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MZ_CONSTANT = 0.6745
IQR_K = 1.5
ROLLING_ROWS = 5
CAP_LOW, CAP_HIGH = 0.05, 0.95
WINSOR_SHARE = 0.05

TAG_OUTLIER = "ABNORMAL_EXTERNAL_FLOW"
TAG_NORMAL = "NORMAL"



def _customer():
    """Unframed window over the customer's rows."""
    return Window.partitionBy("customer_id")


def _flagged(df: DataFrame, score: Column, flag: Column) -> DataFrame:
    return df.withColumn("outlier_score", score).withColumn("is_outlier", flag)


def mzscore(df: DataFrame, value: str = "residual", threshold: float = 3.5) -> DataFrame:
    """Modified z-score: 0.6745 (x - median) / MAD; MAD 0 flags nothing."""
    med = F.percentile(value, 0.5).over(_customer())
    step = df.withColumn("_med", med)
    mad = F.percentile(F.abs(F.col(value) - F.col("_med")), 0.5).over(_customer())
    step = step.withColumn("_mad", mad)
    score = F.when((F.col("_mad") == 0) | F.col("_mad").isNull(), 0.0).otherwise(
        MZ_CONSTANT * (F.col(value) - F.col("_med")) / F.col("_mad")
    )
    return _flagged(step, score, F.abs(score) > threshold).drop("_med", "_mad")


def zscore(df: DataFrame, value: str = "residual", threshold: float = 3.5) -> DataFrame:
    """Ordinary z-score with the sample standard deviation."""
    mean = F.avg(value).over(_customer())
    sd = F.stddev_samp(value).over(_customer())
    score = F.when(sd.isNull() | (sd == 0), 0.0).otherwise((F.col(value) - mean) / sd)
    return _flagged(df, score, F.abs(score) > threshold)


def iqr(df: DataFrame, value: str = "residual") -> DataFrame:
    """Interquartile fences with k = 1.5; score = distance beyond the fence
    over the IQR.  The fence factor is fixed."""
    q = df.withColumn("_q", F.percentile(value, F.array(F.lit(0.25), F.lit(0.75))).over(_customer()))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    spread = q3 - q1
    lo, hi = q1 - IQR_K * spread, q3 + IQR_K * spread
    x = F.col(value)
    beyond = F.when(x < lo, lo - x).when(x > hi, x - hi).otherwise(0.0)
    usable = spread > 0
    score = F.when(usable, beyond / spread).otherwise(0.0)
    flag = usable & ((x < lo) | (x > hi))
    return _flagged(q, score, flag).drop("_q")


def detect(df: DataFrame, method: str = "mzscore", threshold: float = 3.5, value: str = "residual") -> DataFrame:
    """Add ``is_outlier`` and ``outlier_score`` by the named detector."""
    if method == "mzscore":
        return mzscore(df, value, threshold)
    if method == "zscore":
        return zscore(df, value, threshold)
    if method == "iqr":
        return iqr(df, value)
    raise ValueError(f"unknown outlier method {method!r}")


# --------------------------------------------------------------------------
# treatments: each returns residual_original / residual_clean / treatment_tag
# --------------------------------------------------------------------------
def _finish(df: DataFrame, replacement: Column, value: str) -> DataFrame:
    flag = F.col("is_outlier")
    return df.withColumn("residual_original", F.col(value)).withColumn(
        "residual_clean", F.when(flag, replacement).otherwise(F.col(value))
    ).withColumn("treatment_tag", F.when(flag, TAG_OUTLIER).otherwise(TAG_NORMAL))


def _unflagged(value: str) -> Column:
    return F.when(~F.col("is_outlier"), F.col(value))


def treat_median(df: DataFrame, value: str = "residual") -> DataFrame:
    """Flagged values become the median of the customer's unflagged values."""
    return _finish(df, F.percentile(_unflagged(value), 0.5).over(_customer()), value)


def treat_median_all(df: DataFrame, value: str = "residual") -> DataFrame:
    """Flagged values become the median of all the customer's values."""
    return _finish(df, F.percentile(value, 0.5).over(_customer()), value)


def treat_rolling_median(df: DataFrame, value: str = "residual", rows: int = ROLLING_ROWS) -> DataFrame:
    """Flagged values become the median of unflagged values among the
    current and ``rows - 1`` preceding rows, else of all unflagged values."""
    frame = Window.partitionBy("customer_id").orderBy("month_key").rowsBetween(-(rows - 1), 0)
    local = F.percentile(_unflagged(value), 0.5).over(frame)
    overall = F.percentile(_unflagged(value), 0.5).over(_customer())
    return _finish(df, F.coalesce(local, overall), value)


def treat_capped(df: DataFrame, value: str = "residual") -> DataFrame:
    """Flagged values are clipped to the 5th..95th percentile of unflagged values."""
    q = df.withColumn("_q", F.percentile(_unflagged(value), F.array(F.lit(CAP_LOW), F.lit(CAP_HIGH))).over(_customer()))
    clipped = F.least(F.greatest(F.col(value), F.col("_q")[0]), F.col("_q")[1])
    return _finish(q, clipped, value).drop("_q")


def treat_winsorize(df: DataFrame, value: str = "residual") -> DataFrame:
    """Flagged values take their winsorized value (5% per tail over all
    values: the k smallest become the (k+1)-th, the k largest the (n-k)-th)."""
    sorted_vals = F.array_sort(F.collect_list(value).over(_customer()))
    step = df.withColumn("_s", sorted_vals)
    n = F.size("_s")
    k = F.floor(n * WINSOR_SHARE).cast("int")
    step = step.withColumn("_k", k)
    lo = F.element_at("_s", F.col("_k") + 1)
    hi = F.element_at("_s", n - F.col("_k"))
    x = F.col(value)
    wins = F.when(F.col("_k") == 0, x).otherwise(F.least(F.greatest(x, lo), hi))
    return _finish(step, wins, value).drop("_s", "_k")


TREATMENTS = {
    "median": treat_median,
    "rolling_median": treat_rolling_median,
    "capped": treat_capped,
    "winsorize": treat_winsorize,
}


def treat_residual(
    decomposed: DataFrame, method: str = "mzscore", threshold: float = 3.5, treatment: str = "median"
) -> DataFrame:
    """The month table with outlier flags, scores and treated residuals."""
    if method == "iforest":
        from flowlens.operators.iforest import isolation_forest

        flagged = isolation_forest(decomposed, threshold).drop("detector")
    else:
        flagged = detect(decomposed, method, threshold)
    treated = TREATMENTS[treatment](flagged)
    return treated.select(
        "customer_id",
        "month_key",
        "necf",
        "deterministic_base",
        "residual_original",
        "residual_clean",
        "is_outlier",
        "outlier_score",
        "treatment_tag",
    )


def outlier_records(treated: DataFrame) -> DataFrame:
    """Audit records of treated months."""
    return treated.filter(F.col("is_outlier")).select(
        "customer_id",
        "month_key",
        F.col("residual_original").alias("original_value"),
        F.col("residual_clean").alias("treated_value"),
        F.col("outlier_score").alias("score"),
        "treatment_tag",
    )


def ledger_median_treatment(ledger: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Ledger months flagged by modified z-score of net flow and replaced by
    the median of all months."""
    flagged = mzscore(ledger, "necf", threshold)
    treated = treat_median_all(flagged, "necf")
    return treated.select(
        "customer_id",
        "month_key",
        "necf",
        F.col("outlier_score").alias("mz_score"),
        "is_outlier",
        F.col("residual_clean").alias("necf_clean"),
        "treatment_tag",
    )


# Reference SQL (DuckDB): ledger outliers replaced by the median of all months.
TREAT_MEDIAN_ALL_SQL = """
WITH months AS (
  SELECT DISTINCT ON (customer_id, month_key) customer_id, month_key, necf
  FROM monthly_ledger WHERE necf IS NOT NULL
), med AS (
  SELECT *, quantile_cont(necf, 0.5) OVER (PARTITION BY customer_id) AS m FROM months
), mad AS (
  SELECT *, quantile_cont(abs(necf - m), 0.5) OVER (PARTITION BY customer_id) AS d FROM med
), scored AS (
  SELECT *, CASE WHEN d = 0 OR d IS NULL THEN 0.0 ELSE 0.6745 * (necf - m) / d END AS mz_score FROM mad
)
SELECT customer_id, month_key, necf, mz_score, abs(mz_score) > 3.5 AS is_outlier,
  CASE WHEN abs(mz_score) > 3.5 THEN m ELSE necf END AS necf_clean,
  CASE WHEN abs(mz_score) > 3.5 THEN 'ABNORMAL_EXTERNAL_FLOW' ELSE 'NORMAL' END AS treatment_tag
FROM scored
"""
