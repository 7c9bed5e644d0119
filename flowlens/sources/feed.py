"""Transaction feed ingestion: row rules, normalisation and de-duplication.

The delivered feed arrives as text.  A line is kept when its ids are present,
its value date is a real ``YYYY-MM-DD`` day, its amount is a plain decimal and
its category is not blank; among kept lines one survives per
``(account_id, tx_id)``: the earliest delivery (smallest ``ingest_seq``).
The result, the *clean feed*, is the input of every later job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.parsing import (
    bool_text,
    currency_norm,
    is_blank,
    month_key,
    plain_decimal,
    strict_date,
)

CLEAN_COLUMNS = (
    "customer_id",
    "account_id",
    "tx_id",
    "tx_date",
    "posting_date",
    "amount",
    "currency",
    "direction",
    "category",
    "description_raw",
    "transfer_link_id",
    "is_recurring_flag",
    "is_variable_amount",
    "counterparty_key",
    "recurrence_start_date",
    "recurrence_end_date",
    "month_key",
    "ingest_seq",
)

# Columns of the delivered feed that the clean feed reports on (all but the
# derived month key and the delivery sequence).
FEED_FIELDS = CLEAN_COLUMNS[:16]

# Row rules of ingestion, in reporting order.
INGEST_RULES = (
    "missing_customer_id",
    "missing_account_id",
    "missing_tx_id",
    "bad_date",
    "bad_amount",
    "missing_category",
)


def _broken_rules(checks) -> Column:
    """Array of the names whose condition holds, in the given order (nulls
    removed with ``array_except``, which keeps order and code generation)."""
    return F.array_except(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        F.array(F.lit(None).cast("string")),
    )


def _ingest_rules():
    return [
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_account_id", F.col("account_id").isNull()),
        ("missing_tx_id", F.col("tx_id").isNull()),
        ("bad_date", strict_date("tx_date").isNull()),
        ("bad_amount", plain_decimal("amount").isNull()),
        ("missing_category", F.col("category").isNotNull() & (F.trim("category") == "")),
    ]


def ingest_valid() -> Column:
    """True when a delivered line passes every ingestion rule."""
    ok = F.lit(True)
    for _name, broken in _ingest_rules():
        ok = ok & ~broken
    return ok


def ingest_errors() -> Column:
    """Ingestion rules a delivered line breaks, in ``INGEST_RULES`` order."""
    return _broken_rules(_ingest_rules())


def parse_feed(raw: DataFrame, fill_missing_posting_date: bool = True) -> DataFrame:
    """Typed view of delivered lines (nothing dropped), with ``_errors``:
    the ingestion rules each line breaks.  A missing or unparsable posting
    date takes the value date unless ``fill_missing_posting_date`` is off."""
    tx_date = strict_date("tx_date")
    amount = plain_decimal("amount")
    errors = ingest_errors()
    posting = strict_date("posting_date")
    if fill_missing_posting_date:
        posting = F.coalesce(posting, tx_date)
    return raw.select(
        "customer_id",
        "account_id",
        "tx_id",
        tx_date.alias("tx_date"),
        posting.alias("posting_date"),
        amount.alias("amount"),
        currency_norm("currency").alias("currency"),
        "direction",
        F.coalesce(F.col("category"), F.lit("nan")).alias("category"),
        "description_raw",
        "transfer_link_id",
        bool_text("is_recurring_flag").alias("is_recurring_flag"),
        bool_text("is_variable_amount").alias("is_variable_amount"),
        "counterparty_key",
        strict_date("recurrence_start_date").alias("recurrence_start_date"),
        strict_date("recurrence_end_date").alias("recurrence_end_date"),
        month_key(tx_date).alias("month_key"),
        "ingest_seq",
        errors.alias("_errors"),
    )


def first_delivery(valid: DataFrame, columns: tuple[str, ...] = CLEAN_COLUMNS) -> DataFrame:
    """One row per ``(account_id, tx_id)``: the smallest ``ingest_seq``, with the given columns.

    Expressed as ``min(struct(ingest_seq, ...))`` grouped by the key, so
    repeated deliveries and whole re-loaded batches collapse in the map-side
    partial aggregate before the shuffle; a key delivered millions of times
    never lands in one task as millions of rows.  Lines with equal ``ingest_seq``
    are copies, so fewer ``columns`` do not change which line is kept.
    """
    rest = [c for c in columns if c not in ("account_id", "tx_id", "ingest_seq")]
    best = F.min(F.struct("ingest_seq", *rest)).alias("_best")
    grouped = valid.groupBy("account_id", "tx_id").agg(best)
    return grouped.select(
        *[
            F.col(f"_best.{c}").alias(c) if c not in ("account_id", "tx_id") else F.col(c)
            for c in columns
        ]
    )


def clean_feed(
    raw: DataFrame, fill_missing_posting_date: bool = True, columns: tuple[str, ...] = CLEAN_COLUMNS
) -> DataFrame:
    """The clean feed of a delivered transaction table, or some of its columns (lazy)."""
    valid = parse_feed(raw.filter(ingest_valid()), fill_missing_posting_date).drop("_errors")
    return first_delivery(valid, columns)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Delivered lines, as delivered, that break at least one row rule, with
    the broken rules (``errors``) and the first of them (``rule``)."""
    return (
        raw.withColumn("errors", ingest_errors())
        .filter(F.size("errors") > 0)
        .withColumn("rule", F.col("errors")[0])
    )


@dataclass(frozen=True)
class IngestReport:
    """Counts of one ingestion run."""

    read: int
    rejected: int
    duplicate: int
    kept: int
    clean_path: str
    quarantine_path: str


def ingest_transactions(
    spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str
) -> IngestReport:
    """Write the clean feed and the quarantine table; return the counts.

    The clean table is written once and read back for counting, so the feed
    is scanned twice in total (once per output) rather than once per count.
    """
    rejected_lines(raw).write.mode("overwrite").parquet(quarantine_path)
    clean_feed(raw).write.mode("overwrite").parquet(clean_path)
    counts = raw.agg(F.count(F.lit(1)).alias("n")).first()
    read = int(counts["n"])
    rejected = spark.read.parquet(quarantine_path).count()
    kept = spark.read.parquet(clean_path).count()
    return IngestReport(
        read=read,
        rejected=rejected,
        duplicate=read - rejected - kept,
        kept=kept,
        clean_path=clean_path,
        quarantine_path=quarantine_path,
    )


def validate_utf(raw: DataFrame) -> DataFrame:
    """Per delivered line: is it valid under the row contract, and which
    rules does it break (in rule order)."""
    currency = F.trim("currency")
    checks = [
        ("missing_customer_id", is_blank("customer_id")),
        ("missing_account_id", is_blank("account_id")),
        ("missing_tx_id", is_blank("tx_id")),
        ("bad_date", strict_date("tx_date").isNull()),
        ("bad_amount", plain_decimal("amount").isNull()),
        ("bad_currency", currency.isNull() | ~currency.rlike("^[A-Za-z]{3}$")),
        ("bad_direction", ~F.coalesce(F.col("direction").isin("CREDIT", "DEBIT"), F.lit(False))),
        ("missing_category", is_blank("category")),
    ]
    errors = _broken_rules(checks)
    return raw.select(
        "ingest_seq",
        "account_id",
        "tx_id",
        (F.size(errors) == 0).alias("is_valid"),
        errors.alias("errors"),
        currency_norm("currency", null_as=None).alias("currency_norm"),
    )


# Reference SQL (DuckDB) of the clean feed over the delivered table ``bank_tx``.
CLEAN_FEED_SQL = r"""
WITH parsed AS (
  SELECT customer_id, account_id, tx_id,
    CASE WHEN regexp_full_match(tx_date, '([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(tx_date, '%Y-%m-%d') AS DATE) END AS d_tx,
    CASE WHEN regexp_full_match(posting_date, '([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(posting_date, '%Y-%m-%d') AS DATE) END AS d_post,
    CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(amount AS DOUBLE) END AS amt,
    coalesce(upper(trim(currency)), 'NAN') AS currency,
    direction,
    category AS category_raw,
    description_raw, transfer_link_id,
    coalesce(lower(trim(is_recurring_flag)) IN ('true','1','yes','y','t'), false) AS is_recurring_flag,
    coalesce(lower(trim(is_variable_amount)) IN ('true','1','yes','y','t'), false) AS is_variable_amount,
    counterparty_key,
    CASE WHEN regexp_full_match(recurrence_start_date, '([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(recurrence_start_date, '%Y-%m-%d') AS DATE) END AS rs,
    CASE WHEN regexp_full_match(recurrence_end_date, '([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(recurrence_end_date, '%Y-%m-%d') AS DATE) END AS re,
    ingest_seq
  FROM bank_tx
), valid AS (
  SELECT * FROM parsed
  WHERE customer_id IS NOT NULL AND account_id IS NOT NULL AND tx_id IS NOT NULL
    AND d_tx IS NOT NULL AND amt IS NOT NULL
    AND (category_raw IS NULL OR trim(category_raw) <> '')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, tx_id ORDER BY ingest_seq) AS rn
  FROM valid
)
SELECT customer_id, account_id, tx_id, d_tx AS tx_date, coalesce(d_post, d_tx) AS posting_date,
  amt AS amount, currency, direction, coalesce(category_raw, 'nan') AS category,
  description_raw, transfer_link_id, is_recurring_flag, is_variable_amount, counterparty_key,
  rs AS recurrence_start_date, re AS recurrence_end_date, strftime(d_tx, '%Y-%m') AS month_key,
  ingest_seq
FROM ranked WHERE rn = 1
"""

VALIDATE_UTF_SQL = r"""
SELECT ingest_seq, account_id, tx_id, len(errors) = 0 AS is_valid, errors,
  upper(trim(currency)) AS currency_norm
FROM (
  SELECT *, list_filter([
    CASE WHEN customer_id IS NULL OR trim(customer_id) = '' THEN 'missing_customer_id' END,
    CASE WHEN account_id IS NULL OR trim(account_id) = '' THEN 'missing_account_id' END,
    CASE WHEN tx_id IS NULL OR trim(tx_id) = '' THEN 'missing_tx_id' END,
    CASE WHEN NOT coalesce(regexp_full_match(tx_date, '([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
              AND try_strptime(tx_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date' END,
    CASE WHEN NOT coalesce(regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
         THEN 'bad_amount' END,
    CASE WHEN NOT coalesce(regexp_full_match(trim(currency), '[A-Za-z]{3}'), false)
         THEN 'bad_currency' END,
    CASE WHEN NOT coalesce(direction IN ('CREDIT', 'DEBIT'), false) THEN 'bad_direction' END,
    CASE WHEN category IS NULL OR trim(category) = '' THEN 'missing_category' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM bank_tx
)
"""
