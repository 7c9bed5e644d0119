"""Small per-customer reports, each worked out again with pandas from the tables it summarises."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from flowlens.operators.forecast import residual_features
from flowlens.operators.iforest import isolation_forest
from flowlens.operators.panel import FEATURES, fit_panel_model, panel_ridge_forecast
from flowlens.plans import queries as q

MONTH = ["customer_id", "month_key"]


@pytest.fixture(scope="module")
def table(spark, small_dir):
    """Results of named queries as pandas tables, each computed once."""
    known = {}

    def get(name):
        if name not in known:
            found = getattr(q, name)(spark, small_dir).toPandas()
            known[name] = found.sort_values([c for c in (*MONTH, "h") if c in found]).reset_index(drop=True)
        return known[name]

    return get


def month_after(key, n):
    return str(pd.Period(key, "M") + n)


def test_trailing_mean_of_present_months(table):
    found = table("necf_3m_avg")
    expected = found.groupby("customer_id").necf.transform(lambda s: s.rolling(3, min_periods=1).mean())
    assert np.allclose(found.necf_3m_avg, expected, atol=1e-6)


def test_last_months_are_held_out(table):
    for _, months in table("train_test_split").groupby("customer_id"):
        n = len(months)
        assert list(months.split) == (["insufficient"] * n if n <= 4 else ["train"] * (n - 4) + ["test"] * 4)


def test_months_of_the_horizon(table):
    last = table("monthly_necf").groupby("customer_id").month_key.max()
    found = table("future_months")
    assert len(found) == 12 * len(last)
    assert all(r.month_key == month_after(last[r.customer_id], r.h) for r in found.itertuples())


def test_recurrence_summary_counts_tagged_rows(table):
    rows = table("apply_recurrence")
    for r in table("recurrence_summary").itertuples():
        own = rows[rows.customer_id == r.customer_id]
        discovered = own[own.is_recurring_discovered]
        assert (r.upstream_count, r.total_count) == (own.is_recurring_flag.sum(), len(discovered))
        assert r.newly_discovered == r.total_count - r.upstream_count
        assert r.by_source == discovered.recurrence_detection_source.dropna().value_counts().to_dict()
        assert r.improvement_ratio == pytest.approx(r.total_count / max(r.upstream_count, 1))


def test_decomposition_summary_averages_months(table):
    means = table("decompose").groupby("customer_id")[["necf", "deterministic_base", "residual"]].mean()
    for r in table("decomposition_summary").itertuples():
        assert np.allclose([r.avg_necf, r.avg_deterministic_base, r.avg_residual], means.loc[r.customer_id], atol=0.00501)


def test_rolling_median_replaces_flagged_months(table):
    treated = table("treat_rolling_median")
    for _, months in treated.groupby("customer_id"):
        values, flags = months.residual_original.to_numpy(), months.is_outlier.to_numpy()
        for i, clean in enumerate(months.residual_clean):
            near = values[max(i - 4, 0) : i + 1][~flags[max(i - 4, 0) : i + 1]]
            expected = values[i] if not flags[i] else np.median(near if len(near) else values[~flags])
            assert clean == pytest.approx(expected, abs=1e-6)
    assert treated.is_outlier.any()


def test_outlier_records_are_the_flagged_months(table):
    flagged = table("treat_residual").query("is_outlier").reset_index(drop=True)
    found = table("outlier_records")
    assert len(found) == len(flagged) > 0
    for own, source in (("original_value", "residual_original"), ("treated_value", "residual_clean"), ("score", "outlier_score")):
        assert np.allclose(found[own], flagged[source], atol=1e-9)


def test_models_need_enough_months(table):
    present = table("treat_residual").groupby("customer_id").size()
    for r in table("model_fallback").itertuples():
        n = max(int(present[r.customer_id]) - 4, 0)
        expected = ["naive"] + ["holt_winters"] * (n >= 12) + ["sarima", "sarimax"] * (n >= 24)
        assert (r.n_train, list(r.eligible)) == (n, expected)
        assert r.fallback_reason == ("insufficient_data" if len(expected) == 1 else None)


def test_confidence_points_and_digest(table):
    quality = table("quality_score").set_index("customer_id").quality_score
    months = table("monthly_necf").groupby("customer_id").size()
    accuracy = table("forecast_metrics").set_index("customer_id").wmape
    levels = {}
    for r in table("confidence_level").itertuples():
        score, m, w = quality[r.customer_id], months[r.customer_id], accuracy.get(r.customer_id, np.inf)
        points = sum(map(int, (score >= 80, score >= 95, m >= 24, m >= 36, w < 20, w < 10)))
        levels[r.customer_id] = "High" if points >= 5 else "Medium" if points >= 3 else "Low"
        assert (r.points, r.level) == (points, levels[r.customer_id])
    forecasts = table("recompose_forecast").groupby("customer_id")
    outliers = table("outlier_records").groupby("customer_id").size()
    removed = table("netting_summary").set_index("customer_id").transfers_removed
    for r in table("forecast_digest").itertuples():
        own = forecasts.get_group(r.customer_id)
        assert (r.model, r.forecast_start, r.forecast_end, r.months) == ("naive", own.month_key.min(), own.month_key.max(), len(own))
        totals = own.forecast_total
        assert np.allclose([r.total_min, r.total_max, r.total_mean], [totals.min(), totals.max(), totals.mean()], atol=0.00501)
        assert (r.confidence, r.outliers_count, r.transfers_removed) == (levels[r.customer_id], outliers.get(r.customer_id, 0), removed[r.customer_id])


def test_panel_forecast_equals_a_plain_loop_whatever_the_horizon(spark):
    """Made-up customers, one with a missing month."""
    draw = random.Random(2)
    rows = [(c, month_after("2020-03", t), 50 * (t % 12) + draw.gauss(0, 5)) for c in "abc" for t in range(40) if (c, t) != ("b", 38)]
    features = residual_features(spark.createDataFrame(rows, "customer_id string, month_key string, residual_clean double"))
    intercept, weights = fit_panel_model(features)
    found = panel_ridge_forecast(features, horizon=20).where("kind = 'forecast'").toPandas().sort_values(["customer_id", "h"])
    expected = []
    for c in "abc":
        values = {t: v for t, (_, _, v) in zip((t for t in range(40) if (c, t) != ("b", 38)), (r for r in rows if r[0] == c))}
        for t in range(40, 60):
            step = values.get(t - 1), values.get(t - 2), values.get(t - 12), (t + 2) % 12 + 1, t
            values[t] = intercept + sum(weights[name] * (x or 0.0) for name, x in zip(FEATURES, step))
            expected.append((c, month_after("2020-03", t), t - 39, values[t]))
    assert [tuple(r) for r in found[["customer_id", "month_key", "h"]].values] == [e[:3] for e in expected]
    assert np.allclose(found.prediction, [e[3] for e in expected])


def test_isolation_forest_flags_planted_months(spark):
    """Made-up residuals: noise, and one month far off for each customer."""
    draw = random.Random(6)
    rows = [(f"c{c}", month_after("2020-01", t), 0.0, 0.0, 5_000.0 if t == 17 + c else draw.gauss(0, 20)) for c in range(3) for t in range(48)]
    schema = "customer_id string, month_key string, necf double, deterministic_base double, residual double"
    found = isolation_forest(spark.createDataFrame(rows, schema), 3.5).toPandas()
    flagged = found[found.is_outlier]
    assert {(f"c{c}", month_after("2020-01", 17 + c)) for c in range(3)} <= set(map(tuple, flagged[MONTH].values))
    assert len(flagged) < 0.2 * len(found)
