"""Contract enrichment of transactions and free-text counterparty tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import counterparty_token

# Contract types whose contractual amount replaces the booked amount of a
# recurring transaction.
CONTRACTUAL_AMOUNT_TYPES = ("LOAN", "CARD_INSTALLMENT", "MANDATE")


def enrich_with_contracts(clean: DataFrame, contracts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each clean row with its contract's facts (left match on
    ``counterparty_key`` only; null keys never match) and the derived
    effective end date, effective amount and variability, after the columns to ``keep``.

    Current contracts hold one row per key, so the join never fans rows
    out; the contract side is a per-key table whose broadcast Spark decides
    from its measured size at run time.
    """
    c = contracts.select(
        "counterparty_key",
        F.col("display_name").alias("crf_display_name"),
        F.col("contract_type").alias("crf_contract_type"),
        F.col("contractual_amount").alias("crf_contractual_amount"),
        F.col("recurrence_end_date").alias("crf_end_date"),
        F.col("is_variable_amount").alias("_crf_var"),
        F.lit(True).alias("_matched"),
    )
    # Most lines have no key; they stay out of the join, where they would all meet in one task.
    keyed = clean.filter(F.col("counterparty_key").isNotNull()).join(c, "counterparty_key", "left")
    rows = keyed.unionByName(clean.filter(F.col("counterparty_key").isNull()), allowMissingColumns=True)
    effective_amount = F.when(
        F.col("is_recurring_flag")
        & F.col("crf_contract_type").isin(*CONTRACTUAL_AMOUNT_TYPES)
        & F.col("crf_contractual_amount").isNotNull(),
        F.col("crf_contractual_amount"),
    ).otherwise(F.col("amount"))
    return rows.select(
        *keep,
        "account_id",
        "tx_id",
        "counterparty_key",
        "amount",
        "crf_display_name",
        "crf_contract_type",
        "crf_contractual_amount",
        "crf_end_date",
        F.when(F.col("_matched"), F.col("_crf_var")).otherwise(F.col("is_variable_amount")).alias("is_variable_amount"),
        F.coalesce("recurrence_end_date", "crf_end_date").alias("effective_end_date"),
        effective_amount.alias("effective_amount"),
    )


def counterparty_tokens(clean: DataFrame) -> DataFrame:
    """Counterparty token of every clean row's description."""
    return clean.select(
        "account_id", "tx_id", "description_raw", counterparty_token("description_raw").alias("counterparty_token")
    )
