"""Operator tests on small frames built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import types as T

from flowlens.functions.parsing import bool_text, plain_decimal, strict_date
from flowlens.functions.text import counterparty_token
from flowlens.operators import decompose as dec
from flowlens.operators import forecast as fc
from flowlens.operators import models as M
from flowlens.operators import monthly as mon
from flowlens.operators import outliers as out
from flowlens.operators import transfers as tr
from flowlens.plans import queries as q
from flowlens.sources.tables import materialise
from flowlens.sources.upload import snake_case, standard_names

# A recorded 24-month run: monthly net external flow in, three abnormal
# months flagged by the modified z-score and replaced by the median of all
# months (346.005), and the strict three-month trailing mean.
GOLDEN_NECF = [
    ("2024-01", 283.7600000000002), ("2024-02", 276.6399999999999), ("2024-03", 318.34000000000015),
    ("2024-04", 330.94000000000005), ("2024-05", 342.34000000000015), ("2024-06", 349.6700000000001),
    ("2024-07", -1414.2700000000004), ("2024-08", 5364.32), ("2024-09", 365.90999999999985),
    ("2024-10", 363.32000000000016), ("2024-11", 312.9699999999998), ("2024-12", 296.77),
    ("2025-01", 289.7399999999998), ("2025-02", 281.2600000000002), ("2025-03", 396.75999999999976),
    ("2025-04", 402.1999999999998), ("2025-05", 396.59000000000015), ("2025-06", 381.4499999999998),
    ("2025-07", -1435.58), ("2025-08", 409.0500000000002), ("2025-09", 380.0300000000002),
    ("2025-10", 387.19000000000005), ("2025-11", 337.3800000000001), ("2025-12", 357.9200000000001),
]
GOLDEN_OUTLIERS = {"2024-07": -26.26201034063259, "2024-08": 74.86957459632818, "2025-07": -26.579939891616878}
GOLDEN_3M = {"2024-03": 292.9133333333334, "2024-08": 1433.2399999999998, "2025-09": -215.49999999999986}


def test_golden_ledger_treatment(spark):
    df = spark.createDataFrame([("C1", m, v) for m, v in GOLDEN_NECF], "customer_id string, month_key string, necf double")
    rows = {r.month_key: r for r in out.ledger_median_treatment(df).collect()}
    assert {m for m, r in rows.items() if r.is_outlier} == set(GOLDEN_OUTLIERS)
    for m, score in GOLDEN_OUTLIERS.items():
        assert math.isclose(rows[m].mz_score, score, rel_tol=1e-9)
        assert math.isclose(rows[m].necf_clean, 346.005, rel_tol=1e-12)
        assert rows[m].treatment_tag == "ABNORMAL_EXTERNAL_FLOW"
    assert math.isclose(rows["2024-01"].mz_score, -0.9286496903339945, rel_tol=1e-9)
    avg = {r.month_key: r.necf_3m_avg for r in mon.trailing_mean(df, strict=True).collect()}
    assert avg["2024-01"] is None and avg["2024-02"] is None
    for m, v in GOLDEN_3M.items():
        assert math.isclose(avg[m], v, rel_tol=1e-9)


CLEAN_SCHEMA = T.StructType(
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


def _clean(spark, rows):
    data = [
        (c, a, t, dt.date.fromisoformat(d), amt, cat, link, i)
        for i, (c, a, t, d, amt, cat, link) in enumerate(rows)
    ]
    return spark.createDataFrame(data, CLEAN_SCHEMA)


def _marks(spark, rows):
    return {(r.account_id, r.tx_id): (r.transfer_match_id, r.method) for r in tr.transfer_rules(spark, _clean(spark, rows)).collect()}


def test_link_pair(spark):
    m = _marks(spark, [("C", "A1", "T1", "2024-01-15", -500.0, "OTHER", "L1"), ("C", "A2", "T2", "2024-01-15", 500.0, "OTHER", "L1")])
    assert m == {("A1", "T1"): ("L1", "transfer_link_id"), ("A2", "T2"): ("L1", "transfer_link_id")}


def test_amount_date_pair_and_too_far(spark):
    m = _marks(spark, [("C", "A1", "T1", "2024-01-15", -500.0, "OTHER", None), ("C", "A2", "T2", "2024-01-16", 500.0, "OTHER", None)])
    assert m == {("A1", "T1"): ("C_amt_0", "amount_date_match"), ("A2", "T2"): ("C_amt_0", "amount_date_match")}
    far = _marks(spark, [("C", "A1", "T1", "2024-01-15", -500.0, "OTHER", None), ("C", "A2", "T2", "2024-01-24", 500.0, "OTHER", None)])
    assert far == {}


def test_same_account_and_category_rule(spark):
    m = _marks(
        spark,
        [
            ("C", "A1", "T1", "2024-01-15", -500.0, "OTHER", None),
            ("C", "A1", "T2", "2024-01-15", 500.0, "OTHER", None),
            ("C", "A1", "T3", "2024-02-01", -100.0, "SAVINGS_CONTRIBUTION", None),
            ("C", "A1", "T4", "2024-02-01", -100.0, "transfer_in", None),
        ],
    )
    assert m == {("A1", "T3"): (None, "category_heuristic"), ("A1", "T4"): (None, "category_heuristic")}


def test_link_groups_of_three_and_four(spark):
    three = _marks(
        spark,
        [
            ("C", "A1", "T1", "2024-01-01", 500.0, "OTHER", "L"),
            ("C", "A2", "T2", "2024-01-02", -500.0, "OTHER", "L"),
            ("C", "A1", "T3", "2024-01-03", 100.0, "OTHER", "L"),
        ],
    )
    assert set(three) == {("A1", "T1"), ("A2", "T2")}
    four = _marks(
        spark,
        [
            ("C", "A1", "T1", "2024-01-01", 500.0, "OTHER", "L"),
            ("C", "A2", "T2", "2024-01-02", -500.0, "OTHER", "L"),
            ("C", "A1", "T3", "2024-01-03", 200.0, "OTHER", "L"),
            ("C", "A2", "T4", "2024-01-04", -200.0, "OTHER", "L"),
        ],
    )
    assert len(four) == 4


def test_contested_partner_follows_processing_order(spark):
    # Two debits compete for one credit: the earlier seeker wins; zero
    # amounts on two accounts pair with each other.
    m = _marks(
        spark,
        [
            ("C", "A1", "T1", "2024-03-01", -75.5, "OTHER", None),
            ("C", "A3", "T2", "2024-03-01", -75.5, "OTHER", None),
            ("C", "A2", "T3", "2024-03-02", 75.5, "OTHER", None),
            ("C", "A1", "T4", "2024-04-01", 0.0, "OTHER", None),
            ("C", "A2", "T5", "2024-04-01", 0.0, "OTHER", None),
        ],
    )
    assert m[("A1", "T1")] == ("C_amt_0", "amount_date_match")
    assert m[("A2", "T3")] == ("C_amt_0", "amount_date_match")
    assert ("A3", "T2") not in m
    assert m[("A1", "T4")] == ("C_amt_1", "amount_date_match")


def _series(spark, values, customer="C"):
    return spark.createDataFrame(
        [(customer, f"{2020 + i // 12:04d}-{i % 12 + 1:02d}", float(v)) for i, v in enumerate(values)],
        "customer_id string, month_key string, residual double",
    )


def test_outlier_detectors(spark):
    constant = out.mzscore(_series(spark, [5.0] * 12)).collect()
    assert not any(r.is_outlier for r in constant) and all(r.outlier_score == 0 for r in constant)
    values = [10, 12, 11, 9, 10, 1000, 11, 10, 12, 9, 10, 11]
    flagged = out.mzscore(_series(spark, values)).collect()
    assert [r.residual for r in flagged if r.is_outlier] == [1000.0]
    shifted = out.mzscore(_series(spark, [v + 12345.0 for v in values])).collect()
    assert [r.is_outlier for r in shifted] == [r.is_outlier for r in flagged]
    iqr = out.iqr(_series(spark, values)).collect()
    assert [r.residual for r in iqr if r.is_outlier] == [1000.0]
    z = out.zscore(_series(spark, values), threshold=3.0).collect()
    assert [r.residual for r in z if r.is_outlier] == [1000.0]


def test_treatments_keep_unflagged_rows(spark):
    values = [10, 12, 11, 9, 10, 1000, 11, 10, 12, 9, 10, 11, -900, 10, 11, 12, 10, 9, 11, 10]
    flagged = out.mzscore(_series(spark, values))
    rest = [v for v in values if v not in (1000, -900)]
    for name, treat in out.TREATMENTS.items():
        rows = treat(flagged).orderBy("month_key").collect()
        for r, v in zip(rows, values):
            assert r.residual_original == v
            if not r.is_outlier:
                assert r.residual_clean == v and r.treatment_tag == "NORMAL"
            else:
                assert r.treatment_tag == "ABNORMAL_EXTERNAL_FLOW"
        if name == "median":
            assert {r.residual_clean for r in rows if r.is_outlier} == {float(np.median(rest))}
        if name == "capped":
            lo, hi = np.percentile(rest, [5, 95])
            assert sorted(r.residual_clean for r in rows if r.is_outlier) == [lo, hi]
        if name == "winsorize":
            s = sorted(values)
            assert sorted(r.residual_clean for r in rows if r.is_outlier) == [s[1], s[-2]]


def test_wmape():
    y = np.array([100.0, 200.0, 300.0])
    assert M.wmape(y, y) == 0.0
    assert math.isclose(M.wmape(y, y * 1.05), 5.0)
    assert M.wmape(np.zeros(3), y) == 100.0


def _python_select(cands):
    valid = sorted((c for c in cands if c[3] is None), key=lambda c: (c[2], c[1]))
    if not valid:
        return "naive", None
    best = valid[0]
    for r in valid[1:]:
        if r[2] - best[2] <= 0.5 and r[4] < best[4]:
            best = r
    return best[0], best[2]


def test_select_model_matches_sequential_rule(spark):
    rng = random.Random(7)
    names = list(fc.CANDIDATES)
    rows = []
    expected = {}
    for cust in range(60):
        cands = []
        for order, name in enumerate(names):
            failed = rng.random() < 0.2
            w = None if failed else round(rng.uniform(0, 3), 1)
            cands.append((name, order, w, "boom" if failed else None, fc.CANDIDATES[name]))
        expected[f"C{cust}"] = _python_select(cands)
        rows += [(f"C{cust}", n, c, o, w, e) for n, o, w, e, c in cands]
    df = spark.createDataFrame(rows, "customer_id string, model string, complexity int, eval_order int, wmape double, error string")
    got = {r.customer_id: (r.winner, r.winner_wmape) for r in fc.select_model(df).collect()}
    assert got == expected


def test_holt_winters_interval_and_short_series():
    rng = np.random.default_rng(3)
    t = np.arange(36)
    y = 400 + 3 * t + 50 * np.sin(2 * np.pi * t / 12) + rng.normal(0, 5, 36)
    mean, lo, hi = M.holt_winters(y, 12, 1.96)
    width = hi - lo
    assert np.allclose(width / width[0], np.sqrt(np.arange(1, 13)))
    naive_err = np.abs(y[-12:] - y[-15:-12].mean()).sum()
    m_train, _, _ = M.holt_winters(y[:-12], 12, 1.96)
    assert np.abs(y[-12:] - m_train).sum() < naive_err
    short_mean, _, _ = M.holt_winters(y[:15], 6, 1.96)
    assert len(short_mean) == 6
    with pytest.raises(ValueError):
        M.arima_css(y[:20], 12, 1.96)


def test_projection_trend_and_level_shift(spark):
    rising = spark.createDataFrame(
        [("C", f"2024-{m:02d}", 0.0, 1000.0 + 20 * m, 0.0) for m in range(1, 13)],
        "customer_id string, month_key string, necf double, deterministic_base double, residual double",
    )
    p = dec.deterministic_projection(rising).first()
    assert p.method == "exponential_weighted_trend" and p.monthly_trend > 0
    step = spark.createDataFrame(
        [("C", f"2024-{m:02d}", 0.0, 1000.0 if m <= 6 else 1500.0, 0.0) for m in range(1, 13)],
        "customer_id string, month_key string, necf double, deterministic_base double, residual double",
    )
    p = dec.deterministic_projection(step).first()
    assert p.method == "level_shift_adjusted" and p.base_value == 1500.0
    ls = dec.level_shift(step).first()
    assert ls.shift_detected and ls.shift_month == "2024-07" and ls.post_shift_months == 6


def test_parsing_rules(spark):
    # Deliberately malformed text, made up for the test.
    rows = [("2024-02-30", "12,50", "1.0"), (" 2024-01-01", "1e3", "Y"), ("20240230", "", " yes "),
            ("2024-02-29", "-61.55", None), ("2029-01-05", "+2900", "t")]
    df = spark.createDataFrame(rows, "d string, a string, b string")
    got = df.select(strict_date("d").alias("d"), plain_decimal("a").alias("a"), bool_text("b").alias("b")).collect()
    assert [r.d for r in got] == [None, None, None, dt.date(2024, 2, 29), dt.date(2029, 1, 5)]
    assert [r.a for r in got] == [None, None, None, -61.55, 2900.0]
    assert [r.b for r in got] == [False, True, True, False, True]


def test_counterparty_tokens(spark):
    rows = [("salary acme",), ("  café du coin",), (None,), ("   ",), ("RENTAL CAR",), ("  bäckerei 12",)]
    df = spark.createDataFrame(rows, "d string")
    got = [r.t for r in df.select(counterparty_token("d").alias("t")).collect()]
    assert got == ["SALARY", "CAFÉ", "", "", "RENT", "BÄCKEREI"]


def test_column_names():
    assert snake_case("PostingDate") == "posting_date"
    assert snake_case("HTTPCode") == "http_code"
    assert standard_names(["TransactionID", "Amount", "FooBar"]) == {
        "TransactionID": "tx_id", "Amount": "amount", "FooBar": "foo_bar"}
    with pytest.raises(ValueError):
        standard_names(["TxID", "TransactionID"])


def test_residual_features_use_calendar_lags(spark):
    months = ["2024-01", "2024-02", "2024-04", "2025-01", "2025-02"]
    df = spark.createDataFrame([("C", m, float(i)) for i, m in enumerate(months)], "customer_id string, month_key string, residual_clean double")
    rows = {r.month_key: r for r in fc.residual_features(df).collect()}
    assert rows["2024-02"].lag_1 == 0.0 and rows["2024-04"].lag_1 is None and rows["2024-04"].lag_2 == 1.0
    assert rows["2025-01"].lag_12 == 0.0 and rows["2025-02"].lag_12 == 1.0
    assert rows["2025-02"].trend_index == 13 and rows["2025-02"].month_of_year == 2


def test_publish_replaces_only_run_customers(spark, tmp_path):
    import json
    import os

    from flowlens.sources.sinks import publish_forecasts

    cols = "customer_id string, month_key string, h int, forecast_total double"
    first = spark.createDataFrame([("A", "2026-01", 1, 1.0), ("B", "2026-01", 1, 2.0), ("B", "2026-02", 2, 3.0)], cols)
    outl = spark.createDataFrame([("B", "2025-05", 9.0)], "customer_id string, month_key string, score double")
    folder = str(tmp_path / "published")
    publish_forecasts(first, outl, folder)
    second = spark.createDataFrame([("B", "2026-03", 1, 5.0)], cols)
    for _ in range(2):
        publish_forecasts(second, outl.limit(0), folder)
        table = sorted(tuple(r) for r in spark.read.parquet(os.path.join(folder, "forecasts")).select(
            "customer_id", "month_key", "h", "forecast_total").collect())
        assert table == [("A", "2026-01", 1, 1.0), ("B", "2026-03", 1, 5.0)]
    audit_b = [json.loads(x) for x in spark.read.text(os.path.join(folder, "audit", "customer_id=B")).toPandas().value]
    assert len(audit_b) == 1 and audit_b[0]["outliers"] == [] and audit_b[0]["forecast"][0]["forecast_total"] == 5.0


def test_customers_files_are_written_by_many_tasks(spark, tmp_path):
    from flowlens.sources.sinks import publish_forecasts

    forecasts = spark.range(60).selectExpr("concat('c', id) as customer_id", "'2025-01' as month_key", "1.5D as forecast_total")
    publish_forecasts(forecasts, forecasts.limit(0), str(tmp_path))
    for table in ("forecasts", "audit"):
        files = [f.name for f in (tmp_path / table).glob("customer_id=*/part-*")]
        assert len(files) == 60 and len({name.split("-")[1] for name in files}) > 4


def test_csv_feed_round_trip(spark, tmp_path):
    import os

    from flowlens.sources.feed import CLEAN_COLUMNS, clean_feed
    from flowlens.sources.files import read_contracts, read_transactions

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    feed = spark.read.parquet(os.path.join(tables, "bank_tx.parquet"))
    path = str(tmp_path / "feed_csv")
    (
        feed.drop("ingest_ts")
        .write.option("header", "true")
        .option("nullValue", "\\N")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    again = read_transactions(spark, path, "csv", null_value="\\N")
    a = sorted((tuple(r) for r in clean_feed(again).select(*CLEAN_COLUMNS).collect()), key=repr)
    b = sorted((tuple(r) for r in clean_feed(feed).select(*CLEAN_COLUMNS).collect()), key=repr)
    assert a == b

    # A layout with other names, no customer or direction column (made up).
    other = spark.createDataFrame(
        [("T1", "ACC9", "2024-01-05", "-12.5", "eur", "RENT"), ("T2", "ACC9", "2024-01-06", "100", "EUR", "SALARY")],
        "TxID string, AccountId string, TxDate string, Amount string, Currency string, Category string",
    )
    other_path = str(tmp_path / "other_csv")
    other.write.option("header", "true").csv(other_path)
    rows = {r.tx_id: r for r in read_transactions(spark, other_path, "csv").collect()}
    assert rows["T1"].customer_id == "ACC9" and rows["T1"].direction == "DEBIT" and rows["T2"].direction == "CREDIT"
    assert rows["T1"].is_variable_amount == "false" and rows["T1"].transfer_link_id is None

    contracts = spark.createDataFrame(
        [("K1", "C1", "Landlord", "MANDATE", "-1200", "2026-06-01", "false", "2025-01-01 00:00:00")],
        "CounterpartyKey string, CustomerId string, DisplayName string, ContractType string, "
        "ContractualAmount string, RecurrenceEndDate string, IsVariableAmount string, UpdatedAt string",
    )
    cpath = str(tmp_path / "contracts_csv")
    contracts.write.option("header", "true").csv(cpath)
    c = read_contracts(spark, cpath, "csv").first()
    assert c.counterparty_key == "K1" and c.contractual_amount == -1200.0 and c.recurrence_end_date == dt.date(2026, 6, 1)


def test_lookback_limits_model_input(spark):
    import os

    from flowlens.config import ForecastConfig
    from flowlens.plans.engine import FlowRun

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    run = FlowRun(spark, tables, ForecastConfig(lookback_max_months=6))
    sizes = run.model_input.groupBy("customer_id").count().collect()
    assert sizes and max(r["count"] for r in sizes) <= 6
    full = FlowRun(spark, tables).naive.orderBy("customer_id", "h").collect()
    limited = run.naive.orderBy("customer_id", "h").collect()
    assert [r.forecast_mean for r in full] == [r.forecast_mean for r in limited]
    with pytest.raises(ValueError):
        ForecastConfig(lookback_max_months=0)


def test_treat_residual_with_each_detector(spark):
    import os

    from flowlens.plans.engine import FlowRun

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = FlowRun(spark, tables)
    months = base.decomposed.count()
    for method in ("zscore", "iqr", "iforest"):
        treated = out.treat_residual(base.decomposed, method, 3.5, "rolling_median")
        rows = treated.collect()
        assert len(rows) == months
        assert all(r.residual_clean == r.residual_original for r in rows if not r.is_outlier)


def test_fill_months(spark):
    months = ["2024-11", "2025-02", "2025-03"]
    df = spark.createDataFrame([("C", m, 5.0) for m in months], "customer_id string, month_key string, residual_clean double")
    rows = {r.month_key: r.residual_clean for r in mon.fill_months(df).collect()}
    assert rows == {"2024-11": 5.0, "2024-12": 0.0, "2025-01": 0.0, "2025-02": 5.0, "2025-03": 5.0}


def test_contract_upsert_is_stable_and_merges(spark, tmp_path):
    from flowlens.sources.contracts import ingest_contracts

    schema = (
        "counterparty_key string, customer_id string, display_name string, contract_type string, "
        "contractual_amount double, recurrence_end_date date, is_variable_amount boolean, "
        "category_override string, updated_at timestamp"
    )
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    # Made-up contract versions, including an invalid type and a blank key.
    feed = spark.createDataFrame(
        [
            ("K1", "C1", "Loan", "LOAN", -200.0, dt.date(2026, 6, 1), None, None, t0),
            ("K1", "C1", "Loan", "LOAN", -250.0, dt.date(2026, 9, 1), None, None, t1),
            ("K2", "C1", "Gym", " subscription ", -30.0, None, True, None, t0),
            (" ", "C1", "Blank", "GENERIC", 1.0, None, None, None, t0),
        ],
        schema,
    )
    table = str(tmp_path / "contracts")
    first = ingest_contracts(spark, feed, table, str(tmp_path / "q1"))
    rows = {r.counterparty_key: r for r in spark.read.parquet(table).collect()}
    assert first.rejected == 2 and set(rows) == {"K1"}
    assert rows["K1"].contractual_amount == -250.0 and rows["K1"].is_variable_amount is False
    again = ingest_contracts(spark, feed, str(tmp_path / "contracts2"), str(tmp_path / "q2"),
                             existing=spark.read.parquet(table))
    assert sorted(tuple(r) for r in spark.read.parquet(again.table_path).collect()) == sorted(
        tuple(r) for r in spark.read.parquet(table).collect())
    newer = spark.createDataFrame(
        [("K1", "C1", "Loan", "LOAN", -100.0, dt.date(2026, 12, 1), None, None, dt.datetime(2025, 9, 1)),
         ("K3", "C2", "Card", "CARD_INSTALLMENT", -40.0, None, None, None, t0)],
        schema,
    )
    merged = ingest_contracts(spark, newer, str(tmp_path / "contracts3"), str(tmp_path / "q3"),
                              existing=spark.read.parquet(table))
    rows = {r.counterparty_key: r for r in spark.read.parquet(merged.table_path).collect()}
    assert set(rows) == {"K1", "K3"} and rows["K1"].contractual_amount == -100.0


def test_all_patterns_and_tags_come_from_one_scan_each(spark, small_dir):
    """However many pattern types there are, the feed is read once to find them and once to tag it."""
    import contextlib
    import io

    from flowlens.operators.recurrence import apply_recurrence, discover_patterns

    external = materialise(q.net_transfers(spark, small_dir), "external")

    def scans(df):
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            df.explain("simple")
        return text.getvalue().count("FileScan parquet")

    patterns = discover_patterns(external)
    assert scans(patterns) == 1
    written = materialise(patterns, "patterns")
    assert scans(apply_recurrence(external, written)) == 4  # the feed, and patterns by category, by amount and by customer
