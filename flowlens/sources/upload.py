"""Client exports in their own column layout, mapped to the standard
transaction schema.

Renaming is decided on the driver from the column names alone (no data
pass): known aliases first, then a camel/Pascal-case to snake-case rule for
the rest.  Two source columns mapping to one target is an error.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.parsing import MONEY, strict_date

# Known column aliases of transaction exports -> standard names: the
# specification layout, then a client layout.
TRANSACTION_ALIASES = {
    "CustomerId": "customer_id",
    "AccountId": "account_id",
    "TxID": "tx_id",
    "TxDate": "tx_date",
    "Amount": "amount",
    "Currency": "currency",
    "Direction": "direction",
    "Category": "category",
    "DescriptionRaw": "description_raw",
    "TransferLinkID": "transfer_link_id",
    "IsRecurringFlag": "is_recurring_flag",
    "IsVariableAmount": "is_variable_amount",
    "CounterpartyKey": "counterparty_key",
    "RecurrenceStartDate": "recurrence_start_date",
    "RecurrenceEndDate": "recurrence_end_date",
    "TransactionID": "tx_id",
    "TransactionDate": "tx_date",
    "PostingDate": "posting_date",
    "AccountID": "account_id",
    "CurrencyCode": "currency",
    "CategoryCode": "category",
    "CounterpartyType": "counterparty_type",
}

# Known column aliases of contract exports -> standard names.
CONTRACT_ALIASES = {
    "CounterpartyKey": "counterparty_key",
    "CustomerId": "customer_id",
    "DisplayName": "display_name",
    "ContractType": "contract_type",
    "ContractualAmount": "contractual_amount",
    "RecurrenceEndDate": "recurrence_end_date",
    "IsVariableAmount": "is_variable_amount",
    "CategoryOverride": "category_override",
}


def snake_case(name: str) -> str:
    """``PostingDate`` -> ``posting_date``, ``HTTPCode`` -> ``http_code``."""
    words = re.findall(r"[A-Z]+(?=[A-Z][a-z])|[A-Z]?[a-z0-9]+|[A-Z]+", name)
    return "_".join(w.lower() for w in words) if words else name.lower()


def standard_names(columns, aliases=TRANSACTION_ALIASES) -> dict[str, str]:
    """Map each source column to its standard name; raise when two source
    columns would land on one name."""
    mapping = {c: aliases.get(c, snake_case(c)) for c in columns}
    seen: dict[str, str] = {}
    for src, dst in mapping.items():
        if dst in seen:
            raise ValueError(f"columns {seen[dst]!r} and {src!r} both map to {dst!r}")
        seen[dst] = src
    return mapping


def normalize_upload(upload: DataFrame) -> DataFrame:
    """A client export in the standard transaction layout.

    Every row is kept.  ``tx_date`` is the date part of the timestamp text,
    ``posting_date`` is parsed, and the standard columns the export lacks
    are added: ``is_variable_amount`` false, ``transfer_link_id`` and
    ``counterparty_key`` null.
    """
    mapping = standard_names(upload.columns)
    df = upload.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])
    df = df.withColumn("tx_date", strict_date(F.substring("tx_date", 1, 10)))
    if "posting_date" in df.columns:
        df = df.withColumn("posting_date", strict_date(F.substring("posting_date", 1, 10)))
    if "is_variable_amount" not in df.columns:
        df = df.withColumn("is_variable_amount", F.lit(False))
    for name in ("transfer_link_id", "counterparty_key"):
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    return df


def upload_as_feed(upload: DataFrame) -> DataFrame:
    """A normalised client export in the delivered-feed layout (text columns
    plus a delivery sequence), so the feed ingestion rules apply to it."""
    std = normalize_upload(upload)
    seq = F.xxhash64(*[F.col(c).cast("string") for c in std.columns])
    return std.select(
        "customer_id",
        "account_id",
        "tx_id",
        F.date_format("tx_date", "yyyy-MM-dd").alias("tx_date"),
        F.date_format("posting_date", "yyyy-MM-dd").alias("posting_date"),
        F.coalesce(F.col("amount").try_cast(MONEY).cast("string"), F.col("amount").cast("string")).alias("amount"),
        "currency",
        "direction",
        "category",
        "description_raw",
        "transfer_link_id",
        F.col("is_recurring_flag").cast("string").alias("is_recurring_flag"),
        F.col("is_variable_amount").cast("string").alias("is_variable_amount"),
        "counterparty_key",
        F.lit(None).cast("string").alias("recurrence_start_date"),
        F.lit(None).cast("string").alias("recurrence_end_date"),
        seq.alias("ingest_seq"),
        F.current_timestamp().alias("ingest_ts"),
    )


# Reference SQL (DuckDB) of the normalised client export.
NORMALIZE_UPLOAD_SQL = """
SELECT TransactionID AS tx_id, AccountID AS account_id, CustomerId AS customer_id,
  CASE WHEN regexp_full_match(substr(TransactionDate, 1, 10), '([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(substr(TransactionDate, 1, 10), '%Y-%m-%d') AS DATE) END AS tx_date,
  CASE WHEN regexp_full_match(substr(PostingDate, 1, 10), '([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(substr(PostingDate, 1, 10), '%Y-%m-%d') AS DATE) END AS posting_date,
  Amount AS amount, CurrencyCode AS currency, Direction AS direction, CategoryCode AS category,
  DescriptionRaw AS description_raw, CounterpartyType AS counterparty_type,
  IsRecurringFlag AS is_recurring_flag, false AS is_variable_amount,
  CAST(NULL AS VARCHAR) AS transfer_link_id, CAST(NULL AS VARCHAR) AS counterparty_key
FROM client_upload
"""
