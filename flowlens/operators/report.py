"""Reports over a forecast run: confidence, digest, chart-ready long table,
history-plus-forecast table, nested audit payload and fact sentences.

Each report joins one-row-per-customer tables on ``customer_id``; nested
values are built with ``struct`` / ``collect_list`` over bounded per-customer
sets (forecast months, treated months, a handful of candidates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF_WMAPE = 25.0
# High needs three full parts or the like; below half of all points confidence is low.
HIGH_SCORE, MEDIUM_SCORE = 75, 50


def confidence_level(monthly: DataFrame, quality: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per customer: points from quality, history length and holdout
    accuracy, and the label High / Medium / Low."""
    months = monthly.groupBy("customer_id").agg(F.count(F.lit(1)).alias("m"))
    rows = months.join(quality.select("customer_id", F.col("quality_score").alias("q")), "customer_id", "left").join(
        metrics.select("customer_id", F.col("wmape").alias("w")), "customer_id", "left"
    )
    q, m, w = F.col("q"), F.col("m"), F.col("w")
    points = (
        F.when(q >= 95, 2).when(q >= 80, 1).otherwise(0)
        + F.when(m >= 36, 2).when(m >= 24, 1).otherwise(0)
        + F.when(w.isNull(), 0).when(w < 10, 2).when(w < 20, 1).otherwise(0)
    )
    return rows.select(
        "customer_id",
        points.cast("int").alias("points"),
        F.when(points >= 5, "High").when(points >= 3, "Medium").otherwise("Low").alias("level"),
    )


def confidence_breakdown(monthly: DataFrame, quality: DataFrame, metrics: DataFrame, recomposed: DataFrame) -> DataFrame:
    """Per customer a confidence score of 0 to 100: four shares, 25 points each.

    - ``data_quality``: the quality score as it is.
    - ``history_length``: every year of history halves what is missing, since
      each further season teaches less than the one before.
    - ``model_accuracy``: half the points at ``HALF_WMAPE`` per cent holdout
      error, none without a holdout score.
    - ``forecast_stability``: monthly turnover relative to turnover plus
      interval width, so an interval as wide as the turnover halves it.  No
      turnover and no width is fully stable; no forecast gives none.
    """
    turnover = F.avg(F.col("credit_total") - F.col("debit_total"))
    history = monthly.groupBy("customer_id").agg(F.count("*").alias("months"), turnover.alias("turnover"))
    widths = recomposed.groupBy("customer_id").agg(F.avg(F.col("upper_ci") - F.col("lower_ci")).alias("width"))
    rows = (
        history.join(quality.select("customer_id", "quality_score"), "customer_id", "left")
        .join(metrics.select("customer_id", "wmape"), "customer_id", "left")
        .join(widths, "customer_id", "left")
    )
    spread = F.col("turnover") + F.col("width")
    shares = {
        "data_quality": F.col("quality_score") / 100,
        "history_length": 1 - F.pow(F.lit(0.5), F.col("months") / 12),
        "model_accuracy": HALF_WMAPE / (HALF_WMAPE + F.col("wmape")),
        "forecast_stability": F.when(spread == 0, 1.0).otherwise(F.try_divide(F.col("turnover"), spread)),
    }
    parts = rows.select("customer_id", *(F.coalesce(25 * s, F.lit(0.0)).alias(n) for n, s in shares.items()))
    total = sum(F.col(n) for n in shares)
    return parts.select(
        "customer_id",
        F.round(total, 1).alias("total_score"),
        F.when(total >= HIGH_SCORE, "High").when(total >= MEDIUM_SCORE, "Medium").otherwise("Low").alias("level"),
        *(F.round(n, 1).alias(n) for n in shares),
    )


def forecast_digest(
    recomposed: DataFrame, metrics: DataFrame, confidence: DataFrame, outliers: DataFrame, netting: DataFrame
) -> DataFrame:
    """Compact per customer review of a naive-model forecast."""
    fc = recomposed.groupBy("customer_id").agg(
        F.min("month_key").alias("forecast_start"),
        F.max("month_key").alias("forecast_end"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.min("forecast_total").alias("total_min"),
        F.max("forecast_total").alias("total_max"),
        F.avg("forecast_total").alias("total_mean"),
    )
    n_out = outliers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("outliers_count"))
    return (
        fc.join(metrics.select("customer_id", "wmape", "meets_threshold"), "customer_id", "left")
        .join(confidence.select("customer_id", "level"), "customer_id", "left")
        .join(n_out, "customer_id", "left")
        .join(netting.select("customer_id", "transfers_removed"), "customer_id", "left")
        .select(
            "customer_id",
            F.lit("naive").alias("model"),
            "forecast_start",
            "forecast_end",
            "months",
            "total_min",
            "total_max",
            "total_mean",
            F.col("wmape").alias("accuracy_wmape"),
            "meets_threshold",
            F.col("level").alias("confidence"),
            F.coalesce("outliers_count", F.lit(0)).cast("long").alias("outliers_count"),
            F.coalesce("transfers_removed", F.lit(0)).cast("long").alias("transfers_removed"),
        )
    )


def report_long(treated: DataFrame, recomposed: DataFrame) -> DataFrame:
    """One row per (customer, month, series, value) for charts."""
    hist = treated.select(
        "customer_id",
        "month_key",
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.lit("necf").alias("series"), F.col("necf").alias("value")),
                    F.struct(F.lit("deterministic_base").alias("series"), F.col("deterministic_base").alias("value")),
                    F.struct(F.lit("residual_clean").alias("series"), F.col("residual_clean").alias("value")),
                    F.when(
                        F.col("is_outlier"),
                        F.struct(F.lit("outlier").alias("series"), F.col("residual_original").alias("value")),
                    ),
                ),
                lambda e: e.isNotNull(),
            )
        ).alias("e"),
    )
    fc = recomposed.select(
        "customer_id",
        "month_key",
        F.explode(
            F.array(
                F.struct(F.lit("forecast_total").alias("series"), F.col("forecast_total").alias("value")),
                F.struct(F.lit("lower_ci").alias("series"), F.col("lower_ci").alias("value")),
                F.struct(F.lit("upper_ci").alias("series"), F.col("upper_ci").alias("value")),
            )
        ).alias("e"),
    )
    return hist.unionByName(fc).select("customer_id", "month_key", "e.series", "e.value")


def history_and_forecast(monthly: DataFrame, recomposed: DataFrame) -> DataFrame:
    """Actual monthly net flows followed by forecast totals with intervals."""
    hist = monthly.select(
        "customer_id",
        "month_key",
        F.col("necf").alias("actual"),
        F.lit(None).cast("double").alias("forecast"),
        F.lit(None).cast("double").alias("lower_ci"),
        F.lit(None).cast("double").alias("upper_ci"),
    )
    fc = recomposed.select(
        "customer_id",
        "month_key",
        F.lit(None).cast("double").alias("actual"),
        F.col("forecast_total").alias("forecast"),
        "lower_ci",
        "upper_ci",
    )
    return hist.unionByName(fc)


def forecast_payload(
    selection: DataFrame,
    decomposition_summary: DataFrame,
    netting: DataFrame,
    outliers: DataFrame,
    recurrence: DataFrame,
    forecast: DataFrame,
    confidence: DataFrame,
    quality: DataFrame,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Per customer nested audit record and its JSON text.

    Failed candidates are left out of the model scores; the forecast rows
    and outlier records are collected per customer (bounded by horizon and
    history length).
    """
    fc = forecast.groupBy("customer_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("h", "month_key", "forecast_total", "forecast_residual", "deterministic_base",
                         "known_future_delta", "lower_ci", "upper_ci")
            )
        ).alias("forecast")
    )
    outs = outliers.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("month_key", "original_value", "treated_value", "score", "treatment_tag"))).alias(
            "outliers"
        )
    )
    sel = selection.select(
        "customer_id",
        F.struct(
            "winner",
            "winner_wmape",
            "fallback_used",
            "fallback_reason",
            F.filter("results", lambda r: r["error"].isNull()).alias("scores"),
        ).alias("model_selection"),
    )
    dec = decomposition_summary.select(
        "customer_id", F.struct("months", "avg_necf", "avg_deterministic_base", "avg_residual").alias("decomposition")
    )
    net = netting.select("customer_id", F.struct("transfers_removed", "transfer_volume", "by_method").alias("transfers"))
    rec = recurrence.select(
        "customer_id",
        F.struct("upstream_count", "total_count", "newly_discovered", "by_source", "improvement_ratio").alias("recurrence"),
    )
    conf = confidence.select("customer_id", F.struct("total_score", "level").alias("confidence"))
    qual = quality.select("customer_id", F.col("quality_score").alias("data_quality_score"))
    out = (
        fc.join(sel, "customer_id", "left")
        .join(dec, "customer_id", "left")
        .join(net, "customer_id", "left")
        .join(outs, "customer_id", "left")
        .join(rec, "customer_id", "left")
        .join(conf, "customer_id", "left")
        .join(qual, "customer_id", "left")
    )
    if profiles is not None:
        out = out.join(profiles.select("customer_id", "account_type"), "customer_id", "left")
    else:
        out = out.withColumn("account_type", F.lit(None).cast("string"))
    out = out.withColumn("outliers", F.coalesce("outliers", F.array()))
    payload_cols = [c for c in out.columns if c != "customer_id"]
    return out.withColumn("payload_json", F.to_json(F.struct("customer_id", *payload_cols)))


def forecast_facts(
    selection: DataFrame, netting: DataFrame, outliers: DataFrame, delta: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Plain-language sentences per customer, one row each with its number."""
    n_out = outliers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_out"))
    changes = delta.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.sum("delta_value").alias("delta_sum"),
        F.min("month_key").alias("first_change"),
    )
    rows = (
        selection.select("customer_id", "winner", "winner_wmape", "fallback_reason")
        .join(metrics.select("customer_id", "wmape"), "customer_id", "left")
        .join(netting.select("customer_id", "transfers_removed", "transfer_volume"), "customer_id", "left")
        .join(n_out, "customer_id", "left")
        .join(changes, "customer_id", "left")
    )
    facts = F.array(
        F.when(
            F.col("fallback_reason").isNotNull(),
            F.format_string("No candidate model could be scored (%s); the naive forecast is used.", F.col("fallback_reason")),
        ).otherwise(
            F.format_string("The %s model was selected with a holdout WMAPE of %.2f%%.", F.col("winner"), F.col("winner_wmape"))
        ),
        F.when(
            F.col("wmape").isNotNull(),
            F.format_string("The naive baseline scores a holdout WMAPE of %.2f%%.", F.col("wmape")),
        ),
        F.format_string(
            "%d internal transfer transactions (volume %.2f) were removed before aggregation.",
            F.coalesce("transfers_removed", F.lit(0)),
            F.coalesce("transfer_volume", F.lit(0.0)),
        ),
        F.format_string(
            "%d abnormal months were treated, keeping the original values for audit.", F.coalesce("n_out", F.lit(0))
        ),
        F.when(
            F.col("n_changes") > 0,
            F.format_string(
                "%d known contract changes from %s alter the forecast by %.2f in total.",
                F.col("n_changes"),
                F.col("first_change"),
                F.col("delta_sum"),
            ),
        ),
    )
    return rows.select(
        "customer_id", F.posexplode(F.filter(facts, lambda f: f.isNotNull())).alias("fact_no", "fact")
    )
