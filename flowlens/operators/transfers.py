"""Internal-transfer detection and netting.

Three rules mark a clean transaction as one leg of a transfer between a
customer's own accounts, in precedence order:

1. *link*: legs sharing a ``transfer_link_id`` with opposite amounts;
2. *amount and date*: remaining legs of one customer with opposite amounts on
   different accounts within a few days;
3. *category*: leftover rows whose category names a transfer.

Rules 1 and 2 are order-dependent pairings; :mod:`flowlens.operators.matching`
splits the legs into independent groups and runs the rule once over each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.parsing import exact_sum
from flowlens.operators.matching import rank_within, sequential_pairs

# Category names that mark a leftover row as an internal transfer.
TRANSFER_CATEGORIES = (
    "TRANSFER_IN",
    "TRANSFER_OUT",
    "INTERNAL_TRANSFER",
    "SAVINGS_CONTRIBUTION",
    "SAVINGS_WITHDRAWAL",
)

METHOD_LINK = "transfer_link_id"
METHOD_AMOUNT_DATE = "amount_date_match"
METHOD_CATEGORY = "category_heuristic"


def link_legs(clean: DataFrame) -> DataFrame:
    """Rows the link rule looks at."""
    return clean.filter(F.col("transfer_link_id").isNotNull())


def amount_date_legs(clean: DataFrame, paired: DataFrame) -> DataFrame:
    """Rows the amount and date rule looks at: all but the ``paired`` ones."""
    return clean.join(paired.select("account_id", "tx_id"), ["account_id", "tx_id"], "left_anti")


def _pairs_to_rows(pairs: DataFrame, method: str) -> DataFrame:
    """One row per leg with match id and method."""
    return pairs.select(F.explode("legs").alias("leg"), "match_id").select(
        "leg.account_id",
        "leg.tx_id",
        "leg.customer_id",
        F.col("match_id").alias("transfer_match_id"),
        F.lit(method).alias("method"),
    )


def link_pairs(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """Pairs of legs sharing a link id (any customer or account).

    Within a link group, in processing order, each unpaired row is paired
    with the first later unpaired row of opposite amount (tolerance relative
    to the later row).
    """
    pairs = sequential_pairs(link_legs(clean), "transfer_link_id", None)
    return _pairs_to_rows(pairs.withColumn("match_id", F.col("owner")), METHOD_LINK)


def amount_date_pairs(
    spark: SparkSession, clean: DataFrame, paired: DataFrame, tolerance_days: int = 2
) -> DataFrame:
    """Pairs of one customer's legs with opposite amounts on different
    accounts within ``tolerance_days``, among rows not in ``paired``.

    Each unpaired row in processing order takes the first unpaired row
    (earlier or later) that passes the test, with the tolerance relative to
    the seeking row.  Pairs are numbered per customer in the order found.
    """
    pairs = sequential_pairs(amount_date_legs(clean, paired), "customer_id", tolerance_days)
    numbered = rank_within(spark, pairs, "owner", "s")
    match_id = F.concat("owner", F.lit("_amt_"), F.col("rank0").cast("string"))
    return _pairs_to_rows(numbered.withColumn("match_id", match_id), METHOD_AMOUNT_DATE)


def category_flags(clean: DataFrame, paired: DataFrame) -> DataFrame:
    """Rows not in ``paired`` whose upper-cased category names a transfer."""
    rest = clean.join(paired.select("account_id", "tx_id"), ["account_id", "tx_id"], "left_anti")
    return rest.filter(F.upper("category").isin(*TRANSFER_CATEGORIES)).select(
        "account_id",
        "tx_id",
        "customer_id",
        F.lit(None).cast("string").alias("transfer_match_id"),
        F.lit(METHOD_CATEGORY).alias("method"),
    )


def transfer_rules(spark: SparkSession, clean: DataFrame, tolerance_days: int = 2) -> DataFrame:
    """All rows any rule marks, with match id and method (one row each)."""
    by_link = link_pairs(spark, clean)
    by_amount = amount_date_pairs(spark, clean, by_link, tolerance_days)
    paired = by_link.unionByName(by_amount)
    return paired.unionByName(category_flags(clean, paired))


def detect_transfers(spark: SparkSession, clean: DataFrame, tolerance_days: int = 2) -> DataFrame:
    """The clean feed with ``is_internal_transfer``, ``transfer_match_id`` and
    ``transfer_detection_method``."""
    marks = transfer_rules(spark, clean, tolerance_days).select(
        "account_id",
        "tx_id",
        F.col("transfer_match_id"),
        F.col("method").alias("transfer_detection_method"),
    )
    return clean.join(marks, ["account_id", "tx_id"], "left").withColumn(
        "is_internal_transfer", F.col("transfer_detection_method").isNotNull()
    )


def net_transfers(marked: DataFrame) -> DataFrame:
    """External rows: those not marked as internal transfers."""
    return marked.filter(~F.col("is_internal_transfer")).drop(
        "is_internal_transfer", "transfer_match_id", "transfer_detection_method"
    )


def netting_summary(marked: DataFrame) -> DataFrame:
    """Per customer: rows removed as transfers, their absolute volume, and
    the count per detection method."""
    per_method = (
        marked.filter(F.col("is_internal_transfer"))
        .groupBy("customer_id", "transfer_detection_method")
        .agg(F.count(F.lit(1)).alias("n"), exact_sum(F.abs(F.col("amount"))).alias("v"))
    )
    per_customer = per_method.groupBy("customer_id").agg(
        F.sum("n").alias("transfers_removed"),
        exact_sum("v").alias("transfer_volume"),
        F.map_from_entries(F.collect_list(F.struct("transfer_detection_method", "n"))).alias("by_method"),
    )
    customers = marked.select("customer_id").distinct()
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("transfers_removed"), F.lit(0)).cast("long").alias("transfers_removed"),
        F.coalesce(F.col("transfer_volume").cast("double"), F.lit(0.0)).alias("transfer_volume"),
        F.coalesce(F.col("by_method"), F.create_map().cast("map<string,bigint>")).alias("by_method"),
    )
