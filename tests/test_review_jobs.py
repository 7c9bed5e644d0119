"""Jobs that review, select and monitor; small frames are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from flowlens.operators import quality, segments, selection
from flowlens.operators.contested import candidate_counts, contested_legs
from flowlens.operators.matching import pair_rows
from flowlens.operators.monthly import restated_months
from flowlens.plans import queries as q


# ---------------------------------------------------------------- contested transfers
@pytest.mark.parametrize("days", [None, 0, 2])
def test_candidates_are_the_rows_that_would_pair_alone(days):
    draw = random.Random(5)
    for _ in range(300):
        rows = sorted(
            (draw.randrange(8), draw.choice([100.0, -100.0, 100.0005, -100.001, -100.0009, 0.0]), draw.choice("abc"))
            for _ in range(draw.randrange(12))
        )
        plain = [
            sum(bool(pair_rows([rows[min(i, j)], rows[max(i, j)]], days)) for j in range(len(rows)) if j != i)
            for i in range(len(rows))
        ]
        assert candidate_counts(rows, days) == plain


def test_contested_legs_name_their_partner(spark):
    day = dt.date(2024, 3, 1)
    rows = [
        ("A1", "T1", -75.5, None), ("A3", "T2", -75.5, None), ("A2", "T3", 75.5, None),  # two debits, one credit
        ("A1", "T4", -10.0, None), ("A2", "T5", 10.0, None),  # nobody competes
        ("A1", "L1", 5.0, "L"), ("A1", "L2", -5.0, "L"), ("A2", "L3", -5.0, "L"),
    ]
    clean = spark.createDataFrame(
        [("C", a, t, day, v, link, i) for i, (a, t, v, link) in enumerate(rows)],
        "customer_id string, account_id string, tx_id string, tx_date date, amount double, transfer_link_id string, ingest_seq bigint",
    )
    found = {(r.tx_id, r.method, r.candidates, r.partner_tx_id) for r in contested_legs(spark, clean).collect()}
    assert found == {("T3", "amount_date_match", 2, "T1"), ("L1", "transfer_link_id", 2, "L2")}


# ---------------------------------------------------------------- quality presets
def _delivery(spark, days: list[dt.date], **changes):
    row = {"customer_id": "C", "account_id": "A", "tx_id": None, "tx_date": None, "amount": "5", "currency": "EUR", "direction": "CREDIT",
           "description_raw": "x", "counterparty_key": "k", "category": "OTHER", "is_recurring_flag": "true"} | changes
    rows = [row | {"tx_id": f"T{i}", "tx_date": str(d)} for i, d in enumerate(days)]
    schema = ", ".join(f"{c} string" for c in row)
    return spark.createDataFrame([tuple(r[c] for c in row) for r in rows], schema)


def test_presets_grow_more_lenient(spark):
    months = [dt.date(2023 + m // 12, m % 12 + 1, 1 + i) for m in range(30) for i in range(4)]
    feed = _delivery(spark, [*months, dt.date(2026, 1, 5)])
    gate = {r.preset: r for r in quality.quality_gate(feed).collect()}
    assert gate["strict"].errors == ["future_dates", "min_transactions"] and "low_density" in gate["strict"].warnings
    assert not gate["default"].passed and gate["default"].errors == ["future_dates"]
    assert gate["lenient"].passed and gate["lenient"].errors == []
    listed = {r.rule for r in quality.dq_contract(feed).filter("severity = 'error'").collect()}
    assert sorted(listed) == gate["default"].errors


def test_missing_required_column_is_a_broken_rule(spark):
    months = [dt.date(2023 + m // 12, m % 12 + 1, 1 + i) for m in range(30) for i in range(8)]
    gate = quality.quality_gate(_delivery(spark, months).drop("currency", "tx_date")).collect()
    assert [r.errors for r in gate] == [["required_fields"]] * 3 and not any(r.passed for r in gate)


# ---------------------------------------------------------------- restated months
def test_restated_months_lists_only_changes(spark):
    schema = "customer_id string, month_key string, necf double, transaction_count bigint"
    then = spark.createDataFrame([("C", "2025-01", 1.0, 1), ("C", "2025-02", 2.0, 1), ("C", "2025-03", 3.0, 2), ("C", "2025-07", 0.0, 1)], schema)
    now = spark.createDataFrame([("C", "2025-01", 1.001, 1), ("C", "2025-02", 2.0, 2), ("C", "2025-04", 4.0, 1), ("C", "2025-07", 9.0, 1)], schema)
    found = {r.month_key: (r.count_then, r.count_now, r.change) for r in restated_months(then, now, "2025-07").collect()}
    assert found == {"2025-02": (1, 2, 0.0), "2025-03": (2, None, -3.0), "2025-04": (None, 1, 4.0)}


def test_nothing_is_restated_after_the_last_arrival(spark, small_dir):
    assert q.restated_months(spark, small_dir, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)).isEmpty()


# ---------------------------------------------------------------- chosen customers
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chosen_customers_get_their_rows_of_the_whole_run(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    whole = q.recompose_forecast(spark, tables)
    names = sorted(r[0] for r in whole.select("customer_id").distinct().collect())[::3]
    chosen = q.forecast_selected(spark, tables, [*names, names[0], "nobody"])
    assert_same_rows(chosen.collect(), whole.filter(F.col("customer_id").isin(names)).collect(), whole.columns)


# ---------------------------------------------------------------- segments
def test_segments_follow_behaviour(spark):
    draw = random.Random(1)
    rows = [
        (f"{name}{i}", accounts, volume * draw.uniform(0.9, 1.1), density, 0.5)
        for name, accounts, volume, density in (("r", 1, 2e3, 0.9), ("s", 3, 5e4, 0.5), ("c", 9, 4e6, 0.1))
        for i in range(20)
    ]
    schema = "customer_id string, account_count bigint, transaction_volume double, recurrence_density double, seasonality_strength double"
    found = segments.customer_segments(spark.createDataFrame(rows, schema)).collect()
    assert {(r.customer_id[0], r.segment) for r in found} == {("r", "retail"), ("s", "sme"), ("c", "corporate")}
    few = [("a", 1, 5.0, 0.5, 0.0)] * 8 + [("b", 1, 6.0, 0.5, 0.0), ("c", 1, 7.0, 0.5, 0.0)]
    assert {r.segment for r in segments.customer_segments(spark.createDataFrame(few, schema)).collect()} == set(segments.SEGMENTS)
    assert segments.customer_segments(spark.createDataFrame(few[:3], schema)).select("segment").distinct().count() == 1


# ---------------------------------------------------------------- configured model selection
def _months(customer: str, values) -> list[tuple]:
    return [(customer, f"{2020 + i // 12:04d}-{i % 12 + 1:02d}", float(v)) for i, v in enumerate(values) if v is not None]


def test_user_model_wins_on_a_season_with_missing_months(spark):
    season = [100 * (m == 11) - 40 * (m == 5) + 3 * m for m in range(12)]
    values = [*(season * 4)]
    values[14] = values[29] = None
    rows = [*_months("season", values), *_months("short", [5.0, 7.0, 9.0])]
    treated = spark.createDataFrame(rows, "customer_id string, month_key string, residual_clean double")
    settings = selection.SelectionSettings.from_json('{"models_to_evaluate": ["holt_winters", "sarima", "seasonal_naive"], "forecast_horizon": 14}')
    found = selection.configured_selection(treated, settings, {"seasonal_naive": selection.seasonal_naive}).collect()
    by = {(r.customer_id, r.model): r for r in found}
    winner = by["season", "seasonal_naive"]
    assert winner.is_winner and winner.wmape == 0 and winner.n_train == 42
    assert winner.forecast == [float(v) for v in season + season[:2]]
    assert by["season", "sarima"].wmape < 5
    assert not by["short", "sarima"].eligible and by["short", "sarima"].error is None
    assert by["short", "seasonal_naive"].eligible and by["short", "seasonal_naive"].error
    assert by["short", "naive"].is_winner and by["short", "naive"].forecast == [7.0] * 14
    assert sum(r.is_winner for r in found) == 2


def test_settings_are_checked():
    assert selection.SelectionSettings.from_json("{}") == selection.SelectionSettings()
    for text in ('{"horizon": 3}', '{"test_size": 0}', '{"arima_order": [1, 1]}'):
        with pytest.raises(ValueError):
            selection.SelectionSettings.from_json(text)


def test_sarima_orders():
    from flowlens.operators.models import sarima

    line = np.arange(40.0) * 3 + 7
    assert np.allclose(sarima(line, 5, (0, 2, 0), (0, 0, 0, 12)), 127 + 3 * np.arange(5))
    season = np.tile(np.arange(12.0), 4)
    assert np.allclose(sarima(season, 12, (1, 0, 1), (0, 1, 0, 12)), np.arange(12.0))
    draw = np.random.default_rng(2)
    walk = np.zeros(400)
    for t in range(1, 400):
        walk[t] = 0.7 * walk[t - 1] + draw.normal()
    assert abs(sarima(walk, 1, (1, 0, 0), (0, 0, 0, 12))[0] / walk[-1] - 0.7) < 0.12
    with pytest.raises(ValueError):
        sarima(line[:12], 3, (1, 1, 1), (1, 1, 0, 12))
