"""One regularised linear model over all customers' residual features.

Training is a distributed ``pyspark.ml`` linear regression (ridge by
default) over every customer-month whose three lags exist.  Forecasting is
recursive: the fitted coefficients become a plain column expression, and one
fold per customer carries the latest twelve months on, appending each month's
prediction; the plan does not grow with the horizon.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.months import month_index

FEATURES = ("lag_1", "lag_2", "lag_12", "month_of_year", "trend_index")


def fit_panel_model(features: DataFrame, reg: float = 0.1, elastic_net: float = 0.0):
    """Fit the panel model; returns (intercept, coefficients by feature)."""
    train = features.dropna(subset=["y", "lag_1", "lag_2", "lag_12"])
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(train)
    model = LinearRegression(
        featuresCol="features", labelCol="y", regParam=reg, elasticNetParam=elastic_net, standardization=True
    ).fit(assembled)
    return float(model.intercept), dict(zip(FEATURES, (float(c) for c in model.coefficients)))


def _linear(intercept: float, coef: dict, cols: dict):
    expr = F.lit(intercept)
    for name in FEATURES:
        expr = expr + F.lit(coef[name]) * F.coalesce(cols[name], F.lit(0.0))
    return expr


def panel_ridge_forecast(features: DataFrame, horizon: int = 12, reg: float = 0.1) -> DataFrame:
    """Fitted values of every customer-month with full lags, then recursive
    forecasts for ``horizon`` months after each customer's last month."""
    intercept, coef = fit_panel_model(features, reg)
    cols = {name: F.col(name).cast("double") for name in FEATURES}
    fitted = features.dropna(subset=["lag_1", "lag_2", "lag_12"]).select(
        "customer_id",
        "month_key",
        F.lit(0).alias("h"),
        F.lit("fitted").alias("kind"),
        "y",
        _linear(intercept, coef, cols).alias("prediction"),
    )
    mi = month_index(F.col("month_key"))
    state = features.groupBy("customer_id").agg(
        F.max(mi).alias("_last"),
        F.max("trend_index").alias("_trend"),
        F.map_from_entries(F.collect_list(F.struct(mi.cast("int"), F.col("y")))).alias("_vals"),
    )
    last, trend = F.col("_last"), F.col("_trend")
    recent = F.transform(F.sequence(F.lit(11), F.lit(0), F.lit(-1)), lambda back: F.element_at("_vals", (last - back).cast("int")))

    def next_month(values: Column, h: Column) -> Column:
        """Append the prediction ``h`` months ahead to the values up to the month before."""
        step = {
            "lag_1": F.element_at(values, -1),
            "lag_2": F.element_at(values, -2),
            "lag_12": F.element_at(values, -12),
            "month_of_year": ((last + h) % 12 + 1).cast("double"),
            "trend_index": (trend + h).cast("double"),
        }
        return F.concat(values, F.array(_linear(intercept, coef, step)))

    ahead = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), recent, next_month)
    place = (last + F.col("place") + 1).cast("int")
    return fitted.unionByName(
        state.select("customer_id", "_last", F.posexplode(F.slice(ahead, 13, horizon)).alias("place", "prediction")).select(
            "customer_id",
            F.format_string("%04d-%02d", (place / 12).cast("int"), place % 12 + 1).alias("month_key"),
            (F.col("place") + 1).alias("h"),
            F.lit("forecast").alias("kind"),
            F.lit(None).cast("double").alias("y"),
            "prediction",
        )
    )
