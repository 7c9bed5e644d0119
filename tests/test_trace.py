"""Every delivered line is traced to one end, and the parts add up to the monthly figures."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flowlens.plans import queries as q
from flowlens.sources.files import read_transactions


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lines_reconcile_with_the_figures(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = spark.read.parquet(os.path.join(tables, "bank_tx.parquet"))
    lines = q.trace_transactions(spark, tables).collect()
    assert len({r.ingest_seq for r in lines}) == len(lines) == raw.select("ingest_seq").distinct().count()
    assert sum(r.copies for r in lines) == raw.count()
    by_seq = {r.ingest_seq: r for r in lines}
    ends = defaultdict(set)
    for r in lines:
        ends[r.outcome].add(r.ingest_seq)
        assert (r.reason is not None) == (r.outcome in ("rejected", "transfer"))
        assert (r.kept_seq is not None) == (r.outcome == "repeated")
        assert (r.month_key is None) == (r.outcome == "rejected")
        if r.kept_seq is not None:
            assert by_seq[r.kept_seq].outcome not in ("rejected", "repeated") and r.kept_seq < r.ingest_seq
    kept = {r.ingest_seq for r in q.ingest_transactions(spark, tables).select("ingest_seq").collect()}
    assert kept == ends["transfer"] | ends["deterministic"] | ends["residual"]
    transfers = q.detect_transfers(spark, tables).where("is_internal_transfer")
    assert transfers.count() == len(ends["transfer"])

    sums = defaultdict(float)
    for r in lines:
        sums[r.customer_id, r.month_key, r.outcome] += r.amount or 0.0
    for month in q.decompose(spark, tables).collect():
        key = month.customer_id, month.month_key
        assert sums[*key, "deterministic"] == pytest.approx(month.deterministic_base, abs=0.005)
        assert sums[*key, "residual"] == pytest.approx(month.residual, abs=0.005)
    outliers = {(r.customer_id, r.month_key) for r in q.treat_residual(spark, tables).where("is_outlier").collect()}
    assert all(r.outlier_month == (r.outcome == "residual" and (r.customer_id, r.month_key) in outliers) for r in lines)


def test_earliest_delivery_wins_over_several_files(spark, tmp_path):
    """Made-up files whose names run against their order of arrival."""
    header = "account_id,tx_id,tx_date,amount,category"
    for arrival, name in enumerate(["c.csv", "a.csv", "b.csv"]):
        lines = [f"acc,shared,2024-01-01,{arrival}.00,OTHER", *(f"acc,{name}-{i},2024-01-02,{i}.00,OTHER" for i in range(50))]
        (tmp_path / name).write_text("\n".join([header, *lines]))
        os.utime(tmp_path / name, (1_700_000_000 + arrival * 60,) * 2)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 400)  # several tasks a file
    try:
        rows = read_transactions(spark, str(tmp_path)).select("tx_id", "amount", "ingest_seq").orderBy("ingest_seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = [tx for name in ("c.csv", "a.csv", "b.csv") for tx in ("shared", *(f"{name}-{i}" for i in range(50)))]
    assert [r.tx_id for r in rows] == expected and len({r.ingest_seq for r in rows}) == len(rows)
    assert next(r.amount for r in rows if r.tx_id == "shared") == "0.00"
