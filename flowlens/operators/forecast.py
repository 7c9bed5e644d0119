"""Residual forecasting, evaluation, model selection and recomposition.

The naive model and its holdout metrics are pure window/aggregate
expressions.  The fitted models (Holt-Winters, ARIMA, SARIMA, SARIMAX) run
per customer through ``groupBy("customer_id").applyInPandas``: each group is
one customer's monthly series (bounded by its history length, never by its
transaction volume) and the numpy fit vectorises over the parameter grid.
"""

from __future__ import annotations

from functools import cache
from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.months import add_months_key, month_index
from flowlens.operators import models as M
from flowlens.session import ship_package

# Candidate models in evaluation order: name -> complexity (simpler wins ties).
CANDIDATES = {
    "naive": 0,
    "holt_winters": 1,
    "sarima": 2,
    "sarimax": 3,
}
SIMPLER_WITHIN = 0.5

# Training months a candidate needs before it is tried.
MIN_TRAIN = {"naive": 0, "holt_winters": 12, "sarima": 24, "sarimax": 24}


# --------------------------------------------------------------------------
# naive model and holdout metrics (pure Spark expressions)
# --------------------------------------------------------------------------
def _from_end(treated: DataFrame, value: str = "residual_clean") -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy(F.col("month_key").desc())
    w_all = Window.partitionBy("customer_id")
    return treated.select(
        "customer_id",
        "month_key",
        F.col(value).alias("y"),
        F.row_number().over(w).alias("pos"),
        F.count(F.lit(1)).over(w_all).alias("n"),
    )


def naive_forecast(treated: DataFrame, horizon: int = 12, z: float = 1.959963984540054) -> DataFrame:
    """Mean of the last three treated residuals, flat over the horizon,
    with a normal interval."""
    last3 = _from_end(treated).filter(F.col("pos") <= 3)
    agg = last3.groupBy("customer_id").agg(
        F.avg("y").alias("m"),
        F.count(F.lit(1)).alias("k"),
        F.stddev_pop("y").alias("sd"),
        F.max("month_key").alias("_last"),
    )
    sigma = F.when(F.col("k") > 1, F.col("sd")).otherwise(0.1 * F.abs(F.col("m")))
    rows = agg.select(
        "customer_id", "m", sigma.alias("sigma"), "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    )
    return rows.select(
        "customer_id",
        F.col("h").cast("int").alias("h"),
        add_months_key(F.col("_last"), F.col("h")).alias("month_key"),
        F.col("m").alias("forecast_mean"),
        (F.col("m") - z * F.col("sigma")).alias("lower"),
        (F.col("m") + z * F.col("sigma")).alias("upper"),
    )


def forecast_metrics(treated: DataFrame, test_size: int = 4, threshold: float = 20.0) -> DataFrame:
    """Naive-model holdout accuracy: WMAPE, MAPE, RMSE on the last
    ``test_size`` months, the forecast being the mean of the three months
    before them."""
    s = _from_end(treated).filter(F.col("n") > test_size)
    yhat = s.filter((F.col("pos") > test_size) & (F.col("pos") <= test_size + 3)).groupBy("customer_id").agg(
        F.avg("y").alias("yhat")
    )
    test = s.filter(F.col("pos") <= test_size).join(yhat, "customer_id")
    err = F.col("y") - F.col("yhat")
    agg = test.groupBy("customer_id").agg(
        F.sum(F.abs(err)).alias("abs_err"),
        F.sum(F.abs("y")).alias("abs_y"),
        F.avg(F.when(F.col("y") != 0, F.abs(err) / F.abs("y"))).alias("ape"),
        F.avg(err * err).alias("mse"),
    )
    wm = F.when(F.col("abs_y") == 0, 100.0).otherwise(100.0 * F.col("abs_err") / F.col("abs_y"))
    return agg.select(
        "customer_id",
        wm.alias("wmape"),
        F.coalesce(100.0 * F.col("ape"), F.lit(100.0)).alias("mape"),
        F.sqrt("mse").alias("rmse"),
        (wm <= threshold).alias("meets_threshold"),
    )


def model_fallback(treated: DataFrame, test_size: int = 4) -> DataFrame:
    """Per customer: training months and the candidates with enough of them."""
    n = treated.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    n_train = F.greatest(F.col("_n") - test_size, F.lit(0)).cast("int")
    eligible = F.filter(
        F.array(
            F.lit("naive"),
            F.when(n_train >= MIN_TRAIN["holt_winters"], F.lit("holt_winters")),
            F.when(n_train >= MIN_TRAIN["sarima"], F.lit("sarima")),
            F.when(n_train >= MIN_TRAIN["sarimax"], F.lit("sarimax")),
        ),
        lambda m: m.isNotNull(),
    )
    return n.select(
        "customer_id",
        n_train.alias("n_train"),
        eligible.alias("eligible"),
        F.when(F.size(eligible) == 1, "insufficient_data").alias("fallback_reason"),
    )


# --------------------------------------------------------------------------
# fitted models, per customer in Python workers
# --------------------------------------------------------------------------
def _add_months(key: str, n: int) -> str:
    y, m = int(key[:4]), int(key[5:7])
    idx = y * 12 + (m - 1) + n
    return f"{idx // 12:04d}-{idx % 12 + 1:02d}"


#: Months with a value that a model needs.
MONTHS_NEEDED = {"holt_winters": M.MIN_HOLT, "arima": M.MIN_ARIMA, "sarima": M.MIN_SARIMA, "sarimax": M.MIN_SARIMA}


def _fit(model: str, y: np.ndarray, x_hist, x_future, horizon: int, z: float, custom=None, seasonal: bool | None = None):
    """Forecast and interval from a series on calendar months, NaN where one is missing."""
    known = y[~np.isnan(y)]
    if model == "naive":
        return M.naive(known, horizon, z)
    if len(known) < MONTHS_NEEDED.get(model, 1):
        raise ValueError(f"{model} needs at least {MONTHS_NEEDED.get(model, 1)} months, got {len(known)}")
    y = M.without_gaps(y)
    if model == "holt_winters":
        return M.holt_winters(y, horizon, z, len(known) >= M.MIN_SEASONAL_HOLT if seasonal is None else seasonal)
    if model == "sarima":
        return M.arima_css(y, horizon, z, seasonal=True)
    if model == "arima":
        return M.arima_css(y, horizon, z, seasonal=False)
    if model == "sarimax":
        return M.sarimax_css(y, x_hist, x_future, horizon, z)
    if model == "custom":
        return custom(y, horizon, z)
    raise ValueError(f"unknown model {model!r}")


def _split_group(pdf: pd.DataFrame):
    """A customer's last month, the places of its months on the calendar (from
    0), the series and drivers on all calendar months up to it, and the drivers after it."""
    pdf = pdf.sort_values("month_key")
    future = pdf["is_future"].astype(bool)
    hist = pdf[~future]
    place = hist["month_key"].str[:4].astype(int).to_numpy() * 12 + hist["month_key"].str[5:7].astype(int).to_numpy()
    place = place - place[0]
    y = np.full(place[-1] + 1, np.nan)
    y[place] = hist["y"].to_numpy(dtype=float)
    names = sorted({name for month in hist["x"] if isinstance(month, dict) for name in month})
    if not names:
        return hist["month_key"].iloc[-1], place, y, None, None
    x_hist = np.full((len(y), len(names)), np.nan)
    x_hist[place] = _x_matrix(hist, names)
    return hist["month_key"].iloc[-1], place, y, x_hist, _x_matrix(pdf[future], names)


def _x_matrix(part: pd.DataFrame, names: list[str]) -> np.ndarray:
    """One row per month and one column per driver name, NaN where nothing is known."""
    known = [month if isinstance(month, dict) else {} for month in part["x"]]
    return np.array([[month.get(name) for name in names] for month in known], dtype=float).reshape(len(part), len(names))


SINGLE_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("h", T.IntegerType()),
        T.StructField("month_key", T.StringType()),
        T.StructField("forecast_mean", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)


def _single_model_fn(model: str, horizon: int, z: float, custom=None):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        cust = pdf["customer_id"].iloc[0]
        last, _place, y, xh, xf = _split_group(pdf)
        try:
            mean, lo, hi = _fit(model, y, xh, xf, horizon, z, custom)
        except Exception as exc:  # a user model may raise anything; its row says what
            if custom is None and not isinstance(exc, ValueError):
                raise
            kind = "insufficient_data" if isinstance(exc, ValueError) else type(exc).__name__
            return pd.DataFrame(
                [{"customer_id": cust, "model": model, "h": None, "month_key": None,
                  "forecast_mean": None, "lower": None, "upper": None, "status": f"{kind}: {exc}"}]
            )
        return pd.DataFrame(
            {
                "customer_id": cust,
                "model": model,
                "h": np.arange(1, horizon + 1, dtype="int32"),
                "month_key": [_add_months(last, h) for h in range(1, horizon + 1)],
                "forecast_mean": np.asarray(mean, dtype=float),
                "lower": np.asarray(lo, dtype=float),
                "upper": np.asarray(hi, dtype=float),
                "status": "ok",
            }
        )

    return run


def series_input(treated: DataFrame, horizon: int, exog: DataFrame | None = None, value: str = "residual_clean") -> DataFrame:
    """Model input rows per customer: history months with ``y`` and the
    ``horizon`` future months (``is_future``), each with the
    values ``x`` of its known drivers."""
    hist = treated.select("customer_id", "month_key", F.col(value).alias("y"), F.lit(False).alias("is_future"))
    last = treated.groupBy("customer_id").agg(F.max("month_key").alias("_last"))
    fut = last.select("customer_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"), "_last").select(
        "customer_id",
        add_months_key(F.col("_last"), F.col("_h")).alias("month_key"),
        F.lit(None).cast("double").alias("y"),
        F.lit(True).alias("is_future"),
    )
    rows = hist.unionByName(fut)
    if exog is None:
        return rows.withColumn("x", F.lit(None).cast("map<string,double>"))
    return rows.join(exog, ["customer_id", "month_key"], "left")


def known_drivers(exog_monthly: DataFrame) -> DataFrame:
    """The known monthly drivers of each (customer, month) as a map from name to
    value (``x``), so that a row holds only its customer's own drivers."""
    one_each = exog_monthly.groupBy("customer_id", "month_key", "driver").agg(F.max("value").cast("double").alias("value"))
    return one_each.groupBy("customer_id", "month_key").agg(
        F.map_from_entries(F.collect_list(F.struct("driver", "value"))).alias("x")
    )


def series_by_customer(months: DataFrame) -> GroupedData:
    """The months grouped by customer, spread over all shuffle partitions.

    Series are few bytes but much work to fit; left to its size, a table of many
    thousand customers would be joined into one task.
    """
    width = int(months.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return months.repartition(width, "customer_id").groupBy("customer_id")


def fit_model(
    treated: DataFrame,
    model: str,
    horizon: int = 12,
    z: float = 1.959963984540054,
    exog: DataFrame | None = None,
    custom: Callable | None = None,
) -> DataFrame:
    """Forecast rows of one model for every customer; too-short series give
    one status row with null ``h``."""
    ship_package(treated.sparkSession)
    inp = series_input(treated, horizon, exog)
    return series_by_customer(inp).applyInPandas(_single_model_fn(model, horizon, z, custom), SINGLE_MODEL_SCHEMA)


CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("complexity", T.IntegerType()),
        T.StructField("eval_order", T.IntegerType()),
        T.StructField("n_train", T.IntegerType()),
        T.StructField("wmape", T.DoubleType()),
        T.StructField("error", T.StringType()),
        T.StructField(
            "forecast",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("h", T.IntegerType()),
                        T.StructField("month_key", T.StringType()),
                        T.StructField("forecast_mean", T.DoubleType()),
                        T.StructField("lower", T.DoubleType()),
                        T.StructField("upper", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)


def _candidates_fn(horizon: int, test_size: int, z: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        cust = pdf["customer_id"].iloc[0]
        last, place, y, xh, xf = _split_group(pdf)
        n_train = max(len(place) - test_size, 0)
        train, test = place[:n_train], place[n_train:]

        @cache
        def evaluate(model: str) -> tuple[float | None, str | None, list | None]:
            """Score on the held-out months, error, and forecast from all months."""
            try:
                if n_train == 0:
                    raise ValueError(f"no training months ({len(place)} months, {test_size} held out)")
                cut = train[-1] + 1
                seasonal = n_train >= M.MIN_SEASONAL_HOLT  # one form for score and forecast
                drivers = (None, None) if xh is None else (xh[:cut], xh[cut:])
                tried = _fit(model, y[:cut], *drivers, len(y) - cut, z, seasonal=seasonal)[0]
                wmape = M.wmape(y[test], np.asarray(tried)[test - cut])
                mean, lo, hi = _fit(model, y, xh, xf, horizon, z, seasonal=seasonal)
            except (ValueError, np.linalg.LinAlgError, FloatingPointError) as exc:
                return None, str(exc), None
            if not np.isfinite(wmape):
                return None, "non-finite forecast", None
            return wmape, None, [
                {"h": h, "month_key": _add_months(last, h), "forecast_mean": float(mean[h - 1]),
                 "lower": float(lo[h - 1]), "upper": float(hi[h - 1])}
                for h in range(1, horizon + 1)
            ]

        out = []
        for order, (model, complexity) in enumerate(CANDIDATES.items()):
            # Without drivers the two seasonal models are one, fitted once.
            wmape, error, forecast = evaluate("sarima" if model == "sarimax" and xh is None else model)
            out.append({"customer_id": cust, "model": model, "complexity": complexity, "eval_order": order,
                        "n_train": n_train, "wmape": wmape, "error": error, "forecast": forecast})
        return pd.DataFrame(out)

    return run


def evaluate_models(
    treated: DataFrame,
    horizon: int = 12,
    test_size: int = 4,
    z: float = 1.959963984540054,
    exog: DataFrame | None = None,
) -> DataFrame:
    """Per customer and candidate: holdout WMAPE (fit on all but the last
    ``test_size`` months), then a refit on all months and its forecast;
    failures carry an error text and no score."""
    ship_package(treated.sparkSession)
    inp = series_input(treated, horizon, exog)
    return series_by_customer(inp).applyInPandas(_candidates_fn(horizon, test_size, z), CANDIDATE_SCHEMA)


# --------------------------------------------------------------------------
# selection (native fold over each customer's few candidates)
# --------------------------------------------------------------------------
def select_model(candidates: DataFrame, threshold: float = 20.0, within: float = SIMPLER_WITHIN) -> DataFrame:
    """Lowest WMAPE wins, but a simpler candidate ``within`` so many points of
    the current best replaces it, walking candidates in (wmape, eval_order)."""
    per = candidates.groupBy("customer_id").agg(
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("error").isNull() & F.col("wmape").isNotNull(),
                    F.struct("wmape", "eval_order", "model", "complexity"),
                )
            )
        ).alias("valid")
    )
    first = F.col("valid")[0]
    best = F.aggregate(
        F.slice("valid", F.lit(2), F.size("valid")),
        first,
        lambda b, r: F.when(
            (r["wmape"] - b["wmape"] <= within) & (r["complexity"] < b["complexity"]), r
        ).otherwise(b),
    )
    has = F.size("valid") > 0
    chosen = per.withColumn("_best", F.when(has, best))
    return chosen.select(
        "customer_id",
        F.coalesce(F.col("_best.model"), F.lit("naive")).alias("winner"),
        F.col("_best.wmape").alias("winner_wmape"),
        F.coalesce(F.col("_best.wmape") <= threshold, F.lit(False)).alias("meets_threshold"),
        F.when(~has, "all_models_failed").alias("fallback_reason"),
    )


def selection_summary(candidates: DataFrame, selected: DataFrame) -> DataFrame:
    """Per customer: candidates tried, failures, winner, fallback flags and
    every candidate's score in evaluation order."""
    per = candidates.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("int").alias("models_evaluated"),
        F.count(F.col("error")).cast("int").alias("models_failed"),
        F.array_sort(F.collect_list(F.struct("eval_order", "model", "wmape", "complexity", "error"))).alias("_r"),
    )
    return per.join(selected, "customer_id").select(
        "customer_id",
        "models_evaluated",
        "models_failed",
        "winner",
        "winner_wmape",
        F.col("fallback_reason").isNotNull().alias("fallback_used"),
        "fallback_reason",
        F.transform(
            "_r",
            lambda r: F.struct(
                r["model"].alias("model"),
                r["wmape"].alias("wmape"),
                r["complexity"].alias("complexity"),
                r["error"].alias("error"),
            ),
        ).alias("results"),
    )


def winner_forecast(candidates: DataFrame, selected: DataFrame, naive: DataFrame) -> DataFrame:
    """Forecast rows of each customer's selected model (the naive rows when
    the winner has none)."""
    won = candidates.join(selected.select("customer_id", F.col("winner").alias("model")), ["customer_id", "model"])
    rows = won.select("customer_id", "model", F.explode("forecast").alias("f")).select(
        "customer_id", "model", "f.h", "f.month_key", "f.forecast_mean", "f.lower", "f.upper"
    )
    covered = rows.select("customer_id").distinct()
    fallback = naive.join(covered, "customer_id", "left_anti").withColumn("model", F.lit("naive"))
    return rows.unionByName(fallback.select(*rows.columns))


# --------------------------------------------------------------------------
# future contract changes and recomposition
# --------------------------------------------------------------------------
def known_future_delta(monthly: DataFrame, contracts: DataFrame, horizon: int = 12) -> DataFrame:
    """Per customer and month of its forecast window: the change in flow
    from contracts ending that month (minus their contractual amounts)."""
    last = monthly.groupBy("customer_id").agg(F.max("month_key").alias("_last"))
    ending = contracts.filter(F.col("recurrence_end_date").isNotNull()).select(
        "customer_id",
        F.date_format("recurrence_end_date", "yyyy-MM").alias("month_key"),
        "contractual_amount",
        "display_name",
    )
    gap = month_index(F.col("month_key")) - month_index(F.col("_last"))
    inside = ending.join(last, "customer_id").filter((gap >= 1) & (gap <= horizon))
    agg = inside.groupBy("customer_id", "month_key").agg(
        F.sum(-F.col("contractual_amount")).alias("_d"),
        F.array_sort(F.collect_list("display_name")).alias("_names"),
    )
    return agg.select(
        "customer_id",
        "month_key",
        F.coalesce(F.col("_d"), F.lit(0.0)).alias("delta_value"),
        F.array_join("_names", ", ").alias("names"),
    )


def recompose(residual_fc: DataFrame, projection: DataFrame, delta: DataFrame) -> DataFrame:
    """Total forecast = residual forecast + projected base (+ trend per
    month ahead) + known contract changes; the interval shifts alike."""
    rows = residual_fc.join(projection.select("customer_id", "base_value", "monthly_trend"), "customer_id", "left").join(
        delta.select("customer_id", "month_key", "delta_value"), ["customer_id", "month_key"], "left"
    )
    base = F.coalesce(F.col("base_value"), F.lit(0.0)) + F.coalesce(F.col("monthly_trend"), F.lit(0.0)) * F.col("h")
    kfd = F.coalesce(F.col("delta_value"), F.lit(0.0))
    return rows.select(
        "customer_id",
        "month_key",
        "h",
        F.round(F.col("forecast_mean") + base + kfd, 2).alias("forecast_total"),
        F.round(F.col("forecast_mean"), 2).alias("forecast_residual"),
        F.round(base, 2).alias("deterministic_base"),
        F.round(kfd, 2).alias("known_future_delta"),
        F.round(F.col("lower") + base + kfd, 2).alias("lower_ci"),
        F.round(F.col("upper") + base + kfd, 2).alias("upper_ci"),
    )


def residual_features(treated: DataFrame) -> DataFrame:
    """Per customer-month: treated residual, its values 1, 2 and 12 calendar
    months earlier (null when that month has no row), month of year and
    months since the customer's first month.

    Lags are RANGE frames over a calendar-month index, so a missing month
    gives null instead of shifting rows, all in one window pass.
    """
    base = treated.select(
        "customer_id", "month_key", F.col("residual_clean").alias("y"), month_index(F.col("month_key")).alias("_mi")
    )
    by_month = Window.partitionBy("customer_id").orderBy("_mi")

    def lag(k: int):
        return F.max("y").over(by_month.rangeBetween(-k, -k)).alias(f"lag_{k}")

    first = F.min("_mi").over(Window.partitionBy("customer_id"))
    return base.select(
        "customer_id",
        "month_key",
        "y",
        lag(1),
        lag(2),
        lag(12),
        F.substring("month_key", 6, 2).cast("int").alias("month_of_year"),
        (F.col("_mi") - first).cast("int").alias("trend_index"),
    )


__all__ = [
    "naive_forecast",
    "forecast_metrics",
    "model_fallback",
    "fit_model",
    "evaluate_models",
    "select_model",
    "selection_summary",
    "winner_forecast",
    "known_future_delta",
    "recompose",
    "residual_features",
    "known_drivers",
]

