"""Model selection driven by a JSON settings file.

The settings list the models to compare, their orders and how much worse a
simpler model may score and still win.  User models compete like the built-in
ones.  Every model sees a series on calendar months, so a missing month never
shifts the season.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.config import ForecastConfig
from flowlens.functions.months import add_months_key
from flowlens.operators import models as M
from flowlens.operators.forecast import select_model, series_by_customer
from flowlens.session import ship_package
from flowlens.sources.tables import materialise

#: Built-in models: training months needed, and complexity (a simpler one wins near ties).
BUILT_IN = {"naive": (1, 0), "holt_winters": (12, 1), "arima": (6, 1), "sarima": (24, 2)}

#: A user model takes the series (NaN where a month is missing) and the number of months to forecast.
UserModel = Callable[[np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class SelectionSettings:
    models_to_evaluate: tuple[str, ...] = ("holt_winters", "sarima", "seasonal_naive")
    arima_order: tuple[int, ...] = (1, 1, 1)
    seasonal_order: tuple[int, ...] = (1, 1, 0, 12)
    test_size: int = 4
    forecast_horizon: int = 12
    model_tie_tolerance: float = 0.5

    def __post_init__(self) -> None:
        if self.test_size < 1 or self.forecast_horizon < 1:
            raise ValueError("test_size and forecast_horizon must be at least 1")
        if len(self.arima_order) != 3 or len(self.seasonal_order) != 4:
            raise ValueError("arima_order has three numbers, seasonal_order four")
        if len(set(self.models_to_evaluate)) < len(self.models_to_evaluate):
            raise ValueError("models_to_evaluate lists a model twice")

    @classmethod
    def from_json(cls, text: str) -> SelectionSettings:
        """Settings from JSON text; what it leaves out keeps its default."""
        given = json.loads(text)
        if unknown := set(given) - {f.name for f in fields(cls)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
        return cls(**{k: tuple(v) if isinstance(v, list) else v for k, v in given.items()})


def seasonal_naive(series: np.ndarray, horizon: int) -> np.ndarray:
    """Each month repeats the latest known value of the same calendar month."""
    forecast = np.full(horizon, np.nan)
    for h in range(min(horizon, M.SEASON)):
        same_month = series[(len(series) + h) % M.SEASON :: M.SEASON]
        known = same_month[~np.isnan(same_month)]
        if not len(known):
            raise ValueError("a calendar month has no known value")
        forecast[h :: M.SEASON] = known[-1]
    return forecast


def _evaluate(settings: SelectionSettings, user_models: dict[str, UserModel]):
    def forecast(model: str, series: np.ndarray, horizon: int, seasonal: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Forecast and its standard error per month (None: the model has none of its own)."""
        if model in user_models:
            return np.asarray(user_models[model](series, horizon), dtype=float), None
        if model == "naive":
            mean, _, upper = M.naive(series[~np.isnan(series)], horizon, 1.0)
            return mean, upper - mean
        filled = M.without_gaps(series)
        if model == "holt_winters":
            mean, _, upper = M.holt_winters(filled, horizon, 1.0, seasonal)
            return mean, upper - mean
        seasonal_order = settings.seasonal_order if model == "sarima" else (0, 0, 0, M.SEASON)
        return M.sarima_with_error(filled, horizon, settings.arima_order, seasonal_order)

    def run(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month_key")
        place = months["month_key"].str[:4].astype(int).to_numpy() * 12 + months["month_key"].str[5:7].astype(int).to_numpy()
        place -= place[0]
        series = np.full(place[-1] + 1, np.nan)
        series[place] = months["residual_clean"]
        n_train = max(len(place) - settings.test_size, 0)
        train, test = place[:n_train], place[n_train:]
        seasonal = n_train > 0 and train[-1] + 1 >= M.MIN_SEASONAL_HOLT  # one form for score and forecast
        rows = []

        def add(model: str, order: int) -> None:
            needed, complexity = BUILT_IN.get(model, (0, 0)) if model not in user_models else (0, 0)
            row = {"customer_id": months["customer_id"].iloc[0], "model": model, "n_train": n_train, "complexity": complexity,
                   "eval_order": order, "eligible": model in ("naive", *user_models) or n_train >= needed,
                   "wmape": None, "error": None, "forecast": None, "spread": None}
            rows.append(row)
            if not row["eligible"]:
                return
            try:
                if not n_train:
                    raise ValueError(f"no training months ({len(place)} months, {settings.test_size} held out)")
                tried = forecast(model, series[: train[-1] + 1], test[-1] - train[-1], seasonal)[0][test - train[-1] - 1]
                ahead, spread = forecast(model, series, settings.forecast_horizon, seasonal)
                if not (np.isfinite(tried).all() and np.isfinite(ahead).all()):
                    raise ValueError("forecast is not finite")
                if spread is None:
                    spread = np.full(len(ahead), np.sqrt(np.mean((series[test] - tried) ** 2)))
                row.update(wmape=M.wmape(series[test], tried), forecast=ahead.tolist(), spread=spread.tolist())
            except Exception as problem:  # a user model may raise anything; its row says what
                row["error"] = str(problem) or type(problem).__name__

        for order, model in enumerate(settings.models_to_evaluate):
            add(model, order)
        if all(r["wmape"] is None for r in rows):
            rows = [r for r in rows if r["model"] != "naive"]
            add("naive", len(rows))
            rows[-1].update(error=None, forecast=M.naive(series[place], settings.forecast_horizon, 0.0)[0].tolist())
        return pd.DataFrame(rows)

    return run


def compare_models(treated: DataFrame, settings: SelectionSettings, user_models: dict[str, UserModel]) -> DataFrame:
    """One row per customer and listed model: its score on the held-out months,
    its forecast with the standard error of each month (``spread``), and whether it won.

    Models without enough training months are not tried; failing ones carry an
    error.  A customer for whom no listed model works gets a row for the naive
    model, which then wins.  A user model's standard error is that of its held-out months.
    """
    if missing := set(settings.models_to_evaluate) - set(BUILT_IN) - set(user_models):
        raise ValueError(f"unknown models: {', '.join(sorted(missing))}")
    ship_package(treated.sparkSession)
    schema = (
        "customer_id string, model string, n_train int, complexity int, eval_order int, eligible boolean, "
        "wmape double, error string, forecast array<double>, spread array<double>"
    )
    months = treated.select("customer_id", "month_key", "residual_clean")
    tried = materialise(series_by_customer(months).applyInPandas(_evaluate(settings, user_models), schema), "selection")
    winners = select_model(tried, within=settings.model_tie_tolerance).select("customer_id", "winner")
    return tried.join(winners, "customer_id").withColumn("is_winner", F.col("model") == F.col("winner")).drop("winner")


def configured_selection(treated: DataFrame, settings: SelectionSettings, user_models: dict[str, UserModel]) -> DataFrame:
    """The result of :func:`compare_models` as a report."""
    return compare_models(treated, settings, user_models).select(
        "customer_id", "model", "n_train", "eligible", "wmape", "error", "is_winner", "forecast"
    )


@dataclass(frozen=True)
class RunSettings(SelectionSettings):
    """Settings of a whole run, all of them optional."""

    transfer_date_tolerance_days: int = 2
    outlier_method: str = "modified_zscore"
    outlier_threshold: float = 3.5
    outlier_treatment: str = "median"
    confidence_level: float = 0.95

    def __post_init__(self) -> None:
        super().__post_init__()
        for name, low, high in (("forecast_horizon", 1, 24), ("test_size", 1, 12), ("transfer_date_tolerance_days", 0, 7)):
            if not low <= getattr(self, name) <= high:
                raise ValueError(f"{name} must lie in {low} to {high}")
        self.config()  # checks the rest

    def config(self) -> ForecastConfig:
        return ForecastConfig(
            horizon=self.forecast_horizon,
            confidence_level=self.confidence_level,
            date_tolerance_days=self.transfer_date_tolerance_days,
            outlier_method={"modified_zscore": "mzscore", "isolation_forest": "iforest"}.get(self.outlier_method, self.outlier_method),
            outlier_threshold=self.outlier_threshold,
            treatment=self.outlier_treatment,
            test_size=self.test_size,
        )


def winning_forecast(compared: DataFrame, treated: DataFrame, naive: DataFrame, z: float) -> DataFrame:
    """Residual forecast rows of each customer's winner, with its interval;
    the naive model's rows and interval are those of ``naive``."""
    last = treated.groupBy("customer_id").agg(F.max("month_key").alias("last"))
    months = F.posexplode(F.arrays_zip("forecast", "spread")).alias("place", "m")
    own = (
        compared.where("is_winner and model <> 'naive'")
        .select("customer_id", "model", months)
        .join(last, "customer_id")
        .select(
            "customer_id",
            "model",
            (F.col("place") + 1).cast("int").alias("h"),
            add_months_key(F.col("last"), F.col("place") + 1).alias("month_key"),
            F.col("m.forecast").alias("forecast_mean"),
            (F.col("m.forecast") - z * F.col("m.spread")).alias("lower"),
            (F.col("m.forecast") + z * F.col("m.spread")).alias("upper"),
        )
    )
    rest = naive.join(own.select("customer_id").distinct(), "customer_id", "left_anti").withColumn("model", F.lit("naive"))
    return own.unionByName(rest.select(*own.columns))


def run_audit(forecasts: DataFrame, compared: DataFrame, enriched: DataFrame, outliers: DataFrame, netting: DataFrame) -> DataFrame:
    """One JSON record per customer: forecast, compared models, outliers,
    netted transfers, and what contracts say about its transactions."""

    def listed(rows: DataFrame, name: str) -> DataFrame:
        fields = F.struct(*(c for c in rows.columns if c != "customer_id"))
        return rows.groupBy("customer_id").agg(F.array_sort(F.collect_list(fields)).alias(name))

    contracts = enriched.where("crf_contract_type is not null").groupBy("customer_id").agg(
        F.struct(
            F.count("*").alias("transactions"),
            F.count_distinct("counterparty_key").alias("counterparties"),
            F.max("effective_end_date").alias("last_end_date"),
        ).alias("contracts")
    )
    record = listed(forecasts, "forecast")
    models = compared.select("customer_id", "model", "eligible", "wmape", "error", "is_winner")
    for part in (listed(models, "models"), listed(outliers, "outliers"), contracts, netting.drop("by_method")):
        record = record.join(part, "customer_id", "left")
    return record.select("customer_id", F.to_json(F.struct(*record.columns)).alias("payload_json"))
