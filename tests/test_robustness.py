"""Odd customers, long transfer chains and repeated runs; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from flowlens.functions.parsing import exact_sum
from flowlens.operators.enrich import enrich_with_contracts
from flowlens.operators.matching import ATOL, RTOL, pair_rows
from flowlens.operators.report import confidence_breakdown
from flowlens.plans import queries as q


def plain_pairs(rows, days):
    """Each free row in turn takes the first free row that fits."""
    free, pairs = set(range(len(rows))), []
    for i, (day, amount, account) in enumerate(rows):
        if i not in free:
            continue
        for j in range(len(rows)) if days is not None else range(i + 1, len(rows)):
            other_day, other, other_account = rows[j]
            reference = other if days is None else amount
            near = days is None or (abs(day - other_day) <= days and account != other_account)
            if j != i and j in free and near and abs(amount + other) <= ATOL + RTOL * abs(reference):
                free -= {i, j}
                pairs.append((i, j))
                break
    return pairs


@pytest.mark.parametrize("days", [None, 0, 2])
def test_pairing_equals_the_plain_rule(days):
    draw = random.Random(8)
    for _ in range(400):
        rows = sorted(
            (draw.randrange(9), draw.choice([100.0, -100.0, 100.0005, -100.0009, 0.0]), draw.choice("abc"))
            for _ in range(draw.randrange(16))
        )
        assert pair_rows(rows, days) == plain_pairs(rows, days)


def test_long_chain_is_paired_in_one_pass():
    rows = [(2 * i, 50.0 if i % 2 else -50.0, "ab"[i % 2]) for i in range(5000)]
    assert pair_rows(rows, 2) == [(i, i + 1) for i in range(0, 5000, 2)]


def test_exact_sum_survives_amounts_beyond_decimals(spark):
    rows = [("a", 0.1), ("a", 0.2), ("b", 1e29), ("b", 1.0), ("c", None)]
    found = spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_sum("v").alias("s")).collect()
    assert {r.k: r.s for r in found} == {"a": 0.3, "b": 1e29, "c": None}


def test_confidence_of_flat_and_empty_customers(spark):
    months = [("zero", 5.0, -5.0), ("zero", 5.0, -5.0), ("still", 0.0, 0.0)] + [("year", 100.0, 0.0)] * 12
    monthly = spark.createDataFrame(months, "customer_id string, credit_total double, debit_total double")
    monthly = monthly.withColumn("necf", F.col("credit_total") + F.col("debit_total"))
    quality = spark.createDataFrame([("year", 80.0)], "customer_id string, quality_score double")
    metrics = spark.createDataFrame([("year", 25.0)], "customer_id string, wmape double")
    forecast = spark.createDataFrame(
        [("zero", 0.0, -5.0, 5.0), ("still", 0.0, 0.0, 0.0), ("year", 9.0, 0.0, 300.0)],
        "customer_id string, forecast_total double, lower_ci double, upper_ci double",
    )
    found = {r.customer_id: r for r in confidence_breakdown(monthly, quality, metrics, forecast).collect()}
    year = found["year"]
    parts = (year.data_quality, year.history_length, year.model_accuracy, year.forecast_stability)
    assert parts == (20.0, 12.5, 12.5, 6.3) and year.total_score == 51.3 and year.level == "Medium"
    assert found["zero"].forecast_stability == 12.5 and found["zero"].data_quality == 0
    assert found["still"].forecast_stability == 25.0


def test_enrichment_with_and_without_key(spark):
    clean = spark.createDataFrame(
        [("a", "1", "k", 5.0, True, None, None), ("a", "2", None, 6.0, True, False, None), ("a", "3", "none", 7.0, True, True, None)],
        "account_id string, tx_id string, counterparty_key string, amount double, is_recurring_flag boolean, "
        "is_variable_amount boolean, recurrence_end_date date",
    )
    end = dt.date(2026, 1, 31)
    contracts = spark.createDataFrame(
        [("k", "Bank", "LOAN", -9.0, end, False)],
        "counterparty_key string, display_name string, contract_type string, contractual_amount double, "
        "recurrence_end_date date, is_variable_amount boolean",
    )
    rows = {r.tx_id: r for r in enrich_with_contracts(clean, contracts).collect()}
    assert (rows["1"].effective_amount, rows["1"].effective_end_date, rows["1"].is_variable_amount) == (-9.0, end, False)
    assert (rows["2"].effective_amount, rows["2"].crf_display_name, rows["2"].is_variable_amount) == (6.0, None, False)
    assert (rows["3"].effective_amount, rows["3"].effective_end_date, rows["3"].is_variable_amount) == (7.0, None, True)


def test_contract_table_is_kept_and_merged(spark, small_dir, tmp_path):
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    feed = spark.read.parquet(os.path.join(small_dir, "contract_ref.parquet"))
    path = os.path.join(folder, "contract_ref.parquet")
    feed.write.parquet(path)
    first = {r.counterparty_key for r in q.ingest_contracts(spark, folder).collect()}
    gone = sorted(first)[0]
    feed.where(F.col("counterparty_key") != gone).write.parquet(path + "-next")
    shutil.copytree(path + "-next", path, dirs_exist_ok=True, ignore=shutil.ignore_patterns("_*", ".*"))
    assert {r.counterparty_key for r in q.ingest_contracts(spark, folder).collect()} == first
