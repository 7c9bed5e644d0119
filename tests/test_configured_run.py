"""Models on calendar months, and whole runs under JSON settings."""

from __future__ import annotations

import json

import numpy as np
import pytest
from conftest import assert_same_rows

from flowlens.operators import models as M
from flowlens.operators.forecast import evaluate_models, fit_model, known_drivers
from flowlens.plans import queries as q

#: Made-up season: one high month a year.
PEAK = 7


def months_without(spark, left_out):
    rows = [
        ("c", f"{2020 + t // 12}-{t % 12 + 1:02d}", 1_000.0 if t % 12 + 1 == PEAK else 10.0 + t % 3)
        for t in range(48)
        if t not in left_out
    ]
    return spark.createDataFrame(rows, "customer_id string, month_key string, residual_clean double")


@pytest.mark.parametrize("model", ["holt_winters", "sarima", "sarimax"])
def test_a_missing_month_leaves_the_season_in_place(spark, model):
    found = fit_model(months_without(spark, {20, 33}), model).collect()
    highest = max(found, key=lambda r: r.forecast_mean)
    assert highest.month_key == f"2024-{PEAK:02d}" and highest.forecast_mean > 500


def test_missing_months_leave_the_season_in_place_when_models_compete(spark):
    found = {r.model: r for r in evaluate_models(months_without(spark, {20, 45}), test_size=6).collect()}
    assert found["holt_winters"].wmape < 30 < found["naive"].wmape
    assert found["sarimax"].wmape == found["sarima"].wmape and found["sarima"].error is None
    highest = max(found["sarima"].forecast, key=lambda f: f.forecast_mean)
    assert highest.month_key == f"2024-{PEAK:02d}"


def test_errors_of_a_random_walk_grow_with_the_root_of_time():
    draw = np.random.default_rng(1)
    mean, error = M.sarima_with_error(np.cumsum(draw.normal(size=300)), 9, (0, 1, 0), (0, 0, 0, 12))
    assert np.allclose(error, error[0] * np.sqrt(np.arange(1, 10))) and 0.9 < error[0] < 1.1
    assert np.allclose(mean, mean[0])


def test_run_carries_each_winner_into_the_total(spark, small_dir):
    rows = q.configured_run(spark, small_dir).collect()
    selected = q.configured_selection(spark, small_dir).where("is_winner").collect()
    winners = {r.customer_id: r for r in selected}
    assert {r.model for r in rows} & {"seasonal_naive", "holt_winters", "sarima"}
    assert {r.customer_id for r in rows} == {r.customer_id for r in q.monthly_necf(spark, small_dir).select("customer_id").collect()}
    assert len(rows) == 12 * len(winners)
    for row in rows:
        winner = winners[row.customer_id]
        assert row.model == winner.model
        assert row.forecast_residual == pytest.approx(winner.forecast[row.h - 1], abs=0.0051)
        total = row.forecast_residual + row.deterministic_base + row.known_future_delta
        assert row.forecast_total == pytest.approx(total, abs=0.021)
        assert row.lower_ci <= row.forecast_total <= row.upper_ci


def test_run_without_models_equals_the_naive_forecast(spark, small_dir):
    rows = q.configured_run(spark, small_dir, json.dumps({"models_to_evaluate": []}))
    assert {r.model for r in rows.select("model").distinct().collect()} == {"naive"}
    plain = q.recompose_forecast(spark, small_dir)
    assert_same_rows(rows.collect(), plain.collect(), plain.columns)


@pytest.mark.parametrize("wrong", [{"forecast_horizon": 25}, {"test_size": 0}, {"transfer_date_tolerance_days": 8}, {"typo": 1}])
def test_settings_out_of_range_end_the_run(spark, tmp_path, wrong):
    with pytest.raises(ValueError):
        q.configured_run(spark, str(tmp_path / "nothing"), json.dumps(wrong))


def test_known_drivers_explain_months_and_stay_with_their_customer(spark):
    """Made-up bonus months drive one customer; 500 other names belong to others."""
    bonus = {t for t in range(60) if t * 7 % 11 < 3}
    key = [f"{2020 + t // 12}-{t % 12 + 1:02d}" for t in range(60)]
    months = spark.createDataFrame(
        [("c", key[t], 100.0 + 900.0 * (t in bonus)) for t in range(48) if t != 30], "customer_id string, month_key string, residual_clean double"
    )
    values = [("c", key[t], "bonus", float(t in bonus)) for t in range(60)] + [(f"o{i}", key[0], f"driver {i}", 1.0) for i in range(500)]
    drivers = known_drivers(spark.createDataFrame(values, "customer_id string, month_key string, driver string, value double"))
    assert drivers.selectExpr("max(size(x))").first()[0] == 1
    found = {r.month_key: r.forecast_mean for r in fit_model(months, "sarimax", exog=drivers).collect()}
    assert all((found[key[t]] > 550) == (t in bonus) for t in range(48, 60))
