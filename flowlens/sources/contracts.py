"""Counterparty contract feed: validation, current versions, upsert."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.parsing import is_blank
from flowlens.sources.tables import materialise

# Contract types accepted by the contract schema (exact, upper case).
CONTRACT_TYPES = ("LOAN", "CARD_INSTALLMENT", "MANDATE", "SUBSCRIPTION", "GENERIC")

CONTRACT_COLUMNS = (
    "counterparty_key",
    "customer_id",
    "display_name",
    "contract_type",
    "contractual_amount",
    "recurrence_end_date",
    "is_variable_amount",
    "category_override",
    "updated_at",
)


def contract_errors():
    """Rules a contract row breaks, in reporting order."""
    checks = [
        ("missing_counterparty_key", is_blank("counterparty_key")),
        ("missing_customer_id", is_blank("customer_id")),
        ("missing_display_name", F.col("display_name").isNull()),
        (
            "bad_contract_type",
            ~F.coalesce(F.trim("contract_type").isin(*CONTRACT_TYPES), F.lit(False)),
        ),
    ]
    return F.array_except(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), F.array(F.lit(None).cast("string"))
    )


def validate_crf(raw: DataFrame) -> DataFrame:
    """Per contract row: valid or not, and the rules it breaks."""
    errors = contract_errors()
    return raw.select(
        "counterparty_key",
        "customer_id",
        "contract_type",
        "updated_at",
        (F.size(errors) == 0).alias("is_valid"),
        errors.alias("errors"),
    )


def current_contracts(raw: DataFrame) -> DataFrame:
    """One row per counterparty_key among valid rows: the latest version.

    ``max(struct(updated_at, ...))`` per key keeps the latest version with a
    map-side partial aggregate, so many copies of one key never meet in a
    single task; among versions sharing the latest ``updated_at`` the
    struct order picks one deterministically.
    """
    valid = raw.filter(F.size(contract_errors()) == 0).select(
        "counterparty_key",
        "customer_id",
        "display_name",
        F.trim("contract_type").alias("contract_type"),
        F.col("contractual_amount").cast("double").alias("contractual_amount"),
        F.col("recurrence_end_date").cast("date").alias("recurrence_end_date"),
        F.coalesce(F.col("is_variable_amount").cast("boolean"), F.lit(False)).alias("is_variable_amount"),
        "category_override",
        "updated_at",
    )
    return latest_per_key(valid)


def latest_per_key(contracts: DataFrame) -> DataFrame:
    rest = [c for c in CONTRACT_COLUMNS if c not in ("counterparty_key", "updated_at")]
    best = contracts.groupBy("counterparty_key").agg(F.max(F.struct("updated_at", *rest)).alias("_v"))
    return best.select(
        *[F.col(c) if c == "counterparty_key" else F.col(f"_v.{c}").alias(c) for c in CONTRACT_COLUMNS]
    )


@dataclass(frozen=True)
class ContractIngestReport:
    read: int
    rejected: int
    current: int
    table_path: str
    quarantine_path: str


def ingest_contracts(
    spark: SparkSession,
    raw: DataFrame,
    table_path: str,
    quarantine_path: str,
    existing: DataFrame | None = None,
) -> ContractIngestReport:
    """Quarantine invalid contract rows and upsert the current version of
    each contract into the contract table at ``table_path``.

    ``existing`` is the table's previous content, if any.  The merged table
    is the latest version per key over old and new rows, so re-running on the
    same feed changes nothing.  The merge is written to the checkpoint folder
    before it replaces the table, so the write never reads the files it
    overwrites.
    """
    raw.withColumn("errors", contract_errors()).filter(F.size("errors") > 0).withColumn(
        "rule", F.col("errors")[0]
    ).write.mode("overwrite").parquet(quarantine_path)
    incoming = current_contracts(raw)
    merged = incoming if existing is None else latest_per_key(
        existing.select(*CONTRACT_COLUMNS).unionByName(incoming)
    )
    merged = materialise(merged, "contracts-merge")
    merged.write.mode("overwrite").parquet(table_path)
    return ContractIngestReport(
        read=raw.count(),
        rejected=spark.read.parquet(quarantine_path).count(),
        current=spark.read.parquet(table_path).count(),
        table_path=table_path,
        quarantine_path=quarantine_path,
    )


def contracts_ending_soon(contracts: DataFrame, as_of) -> DataFrame:
    """Contracts with an end date on or before ``as_of`` + 365 days (already
    ended ones included), with the days left (negative when past)."""
    as_of_col = F.lit(as_of).cast("date")
    return contracts.filter(
        F.col("recurrence_end_date").isNotNull()
        & (F.col("recurrence_end_date") <= F.date_add(as_of_col, 365))
    ).select(
        "counterparty_key",
        "customer_id",
        "contract_type",
        "contractual_amount",
        "recurrence_end_date",
        F.datediff("recurrence_end_date", as_of_col).alias("days_to_end"),
    )


# Reference SQL (DuckDB) of the current contract versions.
CURRENT_CONTRACTS_SQL = """
WITH valid AS (
  SELECT counterparty_key, customer_id, display_name, trim(contract_type) AS contract_type,
    CAST(contractual_amount AS DOUBLE) AS contractual_amount,
    CAST(recurrence_end_date AS DATE) AS recurrence_end_date,
    coalesce(CAST(is_variable_amount AS BOOLEAN), false) AS is_variable_amount,
    category_override, updated_at
  FROM contract_ref
  WHERE counterparty_key IS NOT NULL AND trim(counterparty_key) <> ''
    AND customer_id IS NOT NULL AND trim(customer_id) <> ''
    AND display_name IS NOT NULL
    AND trim(contract_type) IN ('LOAN', 'CARD_INSTALLMENT', 'MANDATE', 'SUBSCRIPTION', 'GENERIC')
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY counterparty_key ORDER BY updated_at DESC) AS rn
  FROM valid
) WHERE rn = 1
"""

VALIDATE_CRF_SQL = """
SELECT counterparty_key, customer_id, contract_type, updated_at, len(errors) = 0 AS is_valid, errors
FROM (
  SELECT *, list_filter([
    CASE WHEN counterparty_key IS NULL OR trim(counterparty_key) = '' THEN 'missing_counterparty_key' END,
    CASE WHEN customer_id IS NULL OR trim(customer_id) = '' THEN 'missing_customer_id' END,
    CASE WHEN display_name IS NULL THEN 'missing_display_name' END,
    CASE WHEN NOT coalesce(trim(contract_type) IN ('LOAN', 'CARD_INSTALLMENT', 'MANDATE',
      'SUBSCRIPTION', 'GENERIC'), false) THEN 'bad_contract_type' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM contract_ref
)
"""

CONTRACTS_ENDING_SOON_SQL = f"""
WITH current AS ({CURRENT_CONTRACTS_SQL})
SELECT counterparty_key, customer_id, contract_type, contractual_amount, recurrence_end_date,
  CAST(recurrence_end_date - DATE '2026-01-01' AS INTEGER) AS days_to_end
FROM current
WHERE recurrence_end_date IS NOT NULL AND recurrence_end_date <= DATE '2026-01-01' + 365
"""
