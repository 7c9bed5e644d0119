"""The Spark engine against the sequential plain-Python rules on whole small
tables (the smallest scale and the table set with nulls, repeated rows and
repeated keys)."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

import plain_engine as plain
from flowlens.plans import queries as q

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    run = q.shared_run(spark, tables)
    clean = run.clean.toPandas()
    clean["tx_date"] = pd.to_datetime(clean["tx_date"])
    marks = plain.detect_transfers(clean)
    ext = plain.external(clean, marks)
    pats = plain.patterns(ext)
    tagged = plain.apply_recurrence(ext, pats)
    choice = plain.mask_choice(tagged)
    dec = plain.decompose(tagged, choice)
    return dict(spark=spark, tables=tables, run=run, clean=clean, marks=marks, ext=ext, pats=pats, tagged=tagged,
                choice=choice, dec=dec)


def close(a, b, tol=1e-6):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=tol)


def test_transfer_marks_equal_sequential_matching(case):
    got = {
        (r.account_id, r.tx_id): (r.transfer_match_id, r.method)
        for r in q.transfer_by_link(case["spark"], case["tables"]).unionByName(
            q.transfer_by_amount_date(case["spark"], case["tables"])
        ).unionByName(q.transfer_by_category(case["spark"], case["tables"])).collect()
    }
    assert got == case["marks"]


def test_match_ids_pair_exactly_two_rows(case):
    df = q.detect_transfers(case["spark"], case["tables"]).toPandas()
    paired = df[df.transfer_detection_method.isin(["transfer_link_id", "amount_date_match"])]
    assert (paired.groupby("transfer_match_id").size() == 2).all()
    assert len(df) == len(case["clean"])


def test_monthly_necf(case):
    got = q.monthly_necf(case["spark"], case["tables"]).toPandas().set_index(["customer_id", "month_key"]).sort_index()
    exp = plain.monthly_necf(case["ext"]).set_index(["customer_id", "month_key"]).sort_index()
    assert list(got.index) == list(exp.index)
    for col in ("necf", "credit_total", "debit_total"):
        assert np.allclose(got[col], exp[col], rtol=0, atol=1e-6)
    assert (got.transaction_count.values == exp.transaction_count.values).all()
    assert np.allclose(got.necf, got.credit_total + got.debit_total, atol=1e-6)


def test_patterns(case):
    got = q.discover_patterns(case["spark"], case["tables"]).toPandas()
    exp = case["pats"]
    key = ["customer_id", "pattern_type", "pattern_key"]
    assert sorted(map(tuple, got[key].values.tolist())) == sorted(map(tuple, exp[key].values.tolist()))
    merged = got.merge(exp, on=key, suffixes=("", "_e"))
    for col in ("avg_amount", "cv", "confidence", "months_active", "transaction_count"):
        assert np.allclose(merged[col].astype(float), merged[f"{col}_e"].astype(float), rtol=1e-9, atol=1e-9)


def test_apply_recurrence(case):
    got = q.apply_recurrence(case["spark"], case["tables"]).toPandas().set_index(["account_id", "tx_id"]).sort_index()
    exp = case["tagged"].set_index(["account_id", "tx_id"]).sort_index()
    assert list(got.index) == list(exp.index)
    assert (got.is_recurring_discovered.values == exp.is_recurring_discovered.values).all()
    g = got.recurrence_detection_source.fillna("-").values
    e = exp.recurrence_detection_source.fillna("-").values
    assert (g == e).all()


def test_mask_choice_and_decompose(case):
    got = q.recurring_mask_choice(case["spark"], case["tables"]).toPandas()
    assert dict(zip(got.customer_id, got.chosen)) == case["choice"]
    d = q.decompose(case["spark"], case["tables"]).toPandas().set_index(["customer_id", "month_key"]).sort_index()
    e = case["dec"].set_index(["customer_id", "month_key"]).sort_index()
    for col in ("necf", "deterministic_base", "residual"):
        assert np.allclose(d[col], e[col], atol=1e-6)
    assert q.decomposition_violations(case["spark"], case["tables"]).count() == 0


def test_projection_and_level_shift(case):
    proj = q.deterministic_projection(case["spark"], case["tables"]).toPandas().set_index("customer_id")
    shifts = q.level_shift(case["spark"], case["tables"]).toPandas().set_index("customer_id")
    trends = q.trend_slope(case["spark"], case["tables"]).toPandas().set_index("customer_id")
    for c, g in case["dec"].sort_values("month_key").groupby("customer_id"):
        v = g.deterministic_base.to_numpy()
        base, tr, conf, method = plain.projection(v)
        assert proj.loc[c, "method"] == method
        assert close(proj.loc[c, "base_value"], base, 1e-6)
        assert close(proj.loc[c, "monthly_trend"], tr, 1e-6)
        assert close(proj.loc[c, "confidence"], conf, 1e-9)
        i = plain.level_shift(v)
        assert bool(shifts.loc[c, "shift_detected"]) == (i is not None)
        if i is not None:
            assert shifts.loc[c, "shift_month"] == g.month_key.iloc[i]
        assert close(trends.loc[c, "trend"], plain.trend(v[-6:]), 1e-6)


def test_treatment_and_naive_forecast(case):
    treated = q.treat_residual(case["spark"], case["tables"]).toPandas().set_index(["customer_id", "month_key"])
    fc = q.forecast_naive(case["spark"], case["tables"]).toPandas().set_index(["customer_id", "h"])
    for c, g in case["dec"].sort_values("month_key").groupby("customer_id"):
        score, flag, clean = plain.mz_treat(g.residual.to_numpy())
        t = treated.loc[c].loc[g.month_key.values]
        assert (t.is_outlier.values == flag).all()
        assert np.allclose(t.residual_clean.values, clean, atol=1e-6)
        m, lo, hi = plain.naive(clean)
        assert close(fc.loc[(c, 1), "forecast_mean"], m, 1e-6)
        assert close(fc.loc[(c, 12), "upper"], hi, 1e-6)
        assert fc.loc[(c, 1), "month_key"] == plain.add_months(g.month_key.iloc[-1], 1)


def test_recompose_laws(case):
    rc = q.recompose_forecast(case["spark"], case["tables"]).toPandas()
    assert (rc.lower_ci <= rc.forecast_total + 1e-9).all() and (rc.forecast_total <= rc.upper_ci + 1e-9).all()
    fc = q.forecast_naive(case["spark"], case["tables"]).toPandas()
    m = rc.merge(fc, on=["customer_id", "h"])
    assert np.allclose(m.upper_ci - m.lower_ci, m.upper - m.lower, atol=0.02)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matching_on_contested_random_tables(spark, seed):
    # Made-up tables where many legs compete for the same partners: few
    # amounts, several accounts, dates within a week, shared link ids.
    import datetime as dt
    import random

    from pyspark.sql import types as T

    from flowlens.operators.transfers import transfer_rules

    rng = random.Random(seed)
    rows = []
    for i in range(400):
        cust = f"C{rng.randint(0, 2)}"
        amount = rng.choice([100.0, 250.5, 1000.0, 0.0]) * rng.choice([1, -1])
        if rng.random() < 0.05:
            amount *= 1.000004
        rows.append(
            (
                cust,
                f"{cust}-A{rng.randint(0, 2)}",
                f"T{rng.randint(0, 60):03d}",
                dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 6)),
                amount,
                rng.choice(["OTHER", "TRANSFER_OUT", "savings_withdrawal", "RENT"]),
                rng.choice([None, None, None, f"L{rng.randint(0, 8)}"]),
                i,
            )
        )
    schema = T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("account_id", T.StringType()),
            T.StructField("tx_id", T.StringType()),
            T.StructField("tx_date", T.DateType()),
            T.StructField("amount", T.DoubleType()),
            T.StructField("category", T.StringType()),
            T.StructField("transfer_link_id", T.StringType()),
            T.StructField("ingest_seq", T.LongType()),
        ]
    )
    # One row per (account_id, tx_id), as in the clean feed.
    seen, unique = set(), []
    for r in rows:
        if (r[1], r[2]) not in seen:
            seen.add((r[1], r[2]))
            unique.append(r)
    df = spark.createDataFrame(unique, schema)
    got = {(r.account_id, r.tx_id): (r.transfer_match_id, r.method) for r in transfer_rules(spark, df).collect()}
    expected = plain.detect_transfers(pd.DataFrame(unique, columns=[f.name for f in schema.fields]))
    assert got == expected


def _plain_treated(case):
    out = {}
    for c, g in case["dec"].sort_values("month_key").groupby("customer_id"):
        _score, _flag, clean = plain.mz_treat(g.residual.to_numpy())
        out[c] = (list(g.month_key), clean)
    return out


def test_forecast_metrics(case):
    got = q.forecast_metrics(case["spark"], case["tables"]).toPandas().set_index("customer_id")
    expected = {}
    for c, (_months, y) in _plain_treated(case).items():
        if len(y) <= 4:
            continue
        train, test = y[:-4], y[-4:]
        yhat = np.mean(train[-3:])
        err = test - yhat
        denom = np.abs(test).sum()
        wm = 100.0 if denom == 0 else 100.0 * np.abs(err).sum() / denom
        nz = test != 0
        mape = 100.0 * np.mean(np.abs(err[nz]) / np.abs(test[nz])) if nz.any() else 100.0
        expected[c] = (wm, mape, float(np.sqrt(np.mean(err**2))))
    assert set(got.index) == set(expected)
    for c, (wm, mape, rmse) in expected.items():
        assert close(got.loc[c, "wmape"], wm, 1e-6) and close(got.loc[c, "mape"], mape, 1e-6)
        assert close(got.loc[c, "rmse"], rmse, 1e-6)
        assert bool(got.loc[c, "meets_threshold"]) == (wm <= 20)


def test_known_future_delta_and_recompose(case):
    spark, tables, run = case["spark"], case["tables"], case["run"]
    contracts = run.contracts.toPandas()
    monthly = plain.monthly_necf(case["ext"])
    last = monthly.groupby("customer_id").month_key.max().to_dict()
    expected = {}
    for c, lm in last.items():
        window = {plain.add_months(lm, h): h for h in range(1, 13)}
        rows = contracts[(contracts.customer_id == c) & contracts.recurrence_end_date.notna()]
        for r in rows.itertuples():
            mk = f"{r.recurrence_end_date.year:04d}-{r.recurrence_end_date.month:02d}"
            if mk in window:
                d, names = expected.get((c, mk), (0.0, []))
                amt = 0.0 if pd.isna(r.contractual_amount) else -r.contractual_amount
                expected[(c, mk)] = (d + amt, names + ([r.display_name] if r.display_name is not None else []))
    got = {(r.customer_id, r.month_key): (r.delta_value, r.names) for r in q.known_future_delta(spark, tables).collect()}
    assert set(got) == set(expected)
    for k, (d, names) in expected.items():
        assert close(got[k][0], d, 1e-6) and got[k][1] == ", ".join(sorted(names))

    rc = q.recompose_forecast(spark, tables).toPandas().set_index(["customer_id", "h"])
    treated = _plain_treated(case)
    for c, g in case["dec"].sort_values("month_key").groupby("customer_id"):
        base, trend, _conf, _method = plain.projection(g.deterministic_base.to_numpy())
        mean, lo, hi = plain.naive(treated[c][1])
        for h in (1, 6, 12):
            mk = plain.add_months(g.month_key.iloc[-1], h)
            delta = expected.get((c, mk), (0.0, []))[0]
            total = mean + base + trend * h + delta
            assert abs(rc.loc[(c, h), "forecast_total"] - round(total, 2)) <= 0.011
            assert abs(rc.loc[(c, h), "upper_ci"] - round(hi + base + trend * h + delta, 2)) <= 0.011


def test_netting_summary_and_report_laws(case):
    spark, tables = case["spark"], case["tables"]
    got = q.netting_summary(spark, tables).toPandas().set_index("customer_id")
    clean = case["clean"]
    marked = [(c, a, t, amt) for c, a, t, amt in zip(clean.customer_id, clean.account_id, clean.tx_id, clean.amount)
              if (a, t) in case["marks"]]
    assert set(got.index) == set(clean.customer_id)
    for c in got.index:
        mine = [amt for cc, _a, _t, amt in marked if cc == c]
        assert got.loc[c, "transfers_removed"] == len(mine)
        assert close(got.loc[c, "transfer_volume"], float(sum(abs(x) for x in mine)), 1e-6)
    actuals = q.monthly_actuals(spark, tables).toPandas()
    assert np.allclose(actuals.predictable + actuals.residual, actuals.net_cash_flow, atol=1e-6)
    hf = q.history_and_forecast(spark, tables).toPandas()
    assert not hf.duplicated(["customer_id", "month_key"]).any()
    long = q.report_long(spark, tables).toPandas()
    assert not long.duplicated(["customer_id", "month_key", "series"]).any()


def test_upload_forecast_and_selection_laws(case):
    spark, tables = case["spark"], case["tables"]
    upload_customers = {r[0] for r in spark.read.parquet(os.path.join(tables, "client_upload.parquet")).select("CustomerId").distinct().collect()}
    fc_rows = q.forecast_upload(spark, tables).toPandas()
    assert set(fc_rows.customer_id) <= upload_customers
    assert (fc_rows.groupby("customer_id").h.apply(lambda s: sorted(s) == list(range(1, 13)))).all()
    assert (fc_rows.lower_ci <= fc_rows.forecast_total + 1e-9).all() and (fc_rows.forecast_total <= fc_rows.upper_ci + 1e-9).all()
    summary = q.selection_summary(spark, tables).toPandas()
    assert (summary.models_evaluated == 4).all()
    cands = q.evaluate_models(spark, tables).toPandas()
    failed = cands.groupby("customer_id").error.apply(lambda s: int(s.notna().sum()))
    assert (summary.set_index("customer_id").models_failed == failed.reindex(summary.customer_id).values).all()
