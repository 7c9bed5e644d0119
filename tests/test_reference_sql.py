"""Queries whose result SQL can state exactly, compared with DuckDB running
the reference SQL kept beside each query over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from flowlens.operators import decompose, monthly, outliers, quality
from flowlens.plans import queries as q
from flowlens.sources import contracts, feed, upload
from flowlens.sources.tables import TABLE_NAMES

from conftest import assert_same_rows

CASES = [
    ("ingest_transactions", q.ingest_transactions, feed.CLEAN_FEED_SQL),
    ("validate_utf", q.validate_utf, feed.VALIDATE_UTF_SQL),
    ("validate_crf", q.validate_crf, contracts.VALIDATE_CRF_SQL),
    ("ingest_contracts", q.ingest_contracts, contracts.CURRENT_CONTRACTS_SQL),
    ("contracts_ending_soon", q.contracts_ending_soon, contracts.CONTRACTS_ENDING_SOON_SQL),
    ("normalize_upload", q.normalize_upload, upload.NORMALIZE_UPLOAD_SQL),
    ("signed_amount", q.signed_amount, q.SIGNED_AMOUNT_SQL),
    ("data_check", q.data_check, quality.DATA_CHECK_SQL),
    ("quality_score", q.quality_score, quality.QUALITY_SCORE_SQL),
    ("contract_stats", q.contract_stats, quality.CONTRACT_STATS_SQL),
    ("dq_contract", q.dq_contract, quality.DQ_CONTRACT_SQL),
    ("month_gaps", q.month_gaps, monthly.MONTH_GAPS_SQL),
    ("necf_3m_avg_strict", q.necf_3m_avg_strict, monthly.NECF_3M_AVG_STRICT_SQL),
    ("decompose_approx", q.decompose_approx, decompose.DECOMPOSE_APPROX_SQL),
    ("treat_median_all", q.treat_median_all, outliers.TREAT_MEDIAN_ALL_SQL),
]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()], cols


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, name, query, sql, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = query(spark, tables)
    expected, cols = duck(tables, sql)
    assert sorted(cols) == sorted(df.columns)
    actual = [r.asDict() for r in df.collect()]
    assert_same_rows(actual, expected, df.columns)
