"""Where every delivered transaction line ends up, so that the figures reconcile with the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.decompose import chosen_mask
from flowlens.sources.feed import INGEST_RULES, parse_feed

KEY = ["account_id", "tx_id"]
#: The column at fault for each row rule of ingestion.
COLUMN_AT_FAULT = dict(zip(INGEST_RULES, ("customer_id", "account_id", "tx_id", "tx_date", "amount", "category")))


def line_ends(marked: DataFrame, tagged: DataFrame, choice: DataFrame, treated: DataFrame) -> DataFrame:
    """One row per kept line: ``kept_seq``, and whether it left as a transfer or
    counts in its month's deterministic or residual part."""
    transfers = marked.where("is_internal_transfer").select(
        *KEY,
        F.col("ingest_seq").alias("kept_seq"),
        F.lit("transfer").alias("outcome"),
        F.col("transfer_detection_method").alias("reason"),
        F.lit(False).alias("outlier_month"),
    )
    flows = (
        tagged.join(choice.select("customer_id", "chosen"), "customer_id", "left")
        .join(treated.select("customer_id", "month_key", "is_outlier"), ["customer_id", "month_key"], "left")
        .withColumn("_base", F.coalesce(chosen_mask(), F.lit(False)))
    )
    return transfers.union(
        flows.select(
            *KEY,
            "ingest_seq",
            F.when(F.col("_base"), "deterministic").otherwise("residual"),
            F.lit(None).cast("string"),
            ~F.col("_base") & F.coalesce("is_outlier", F.lit(False)),
        )
    )


def trace_lines(raw: DataFrame, ends: DataFrame) -> DataFrame:
    """One row per delivered line (``ingest_seq``) with the number of its
    ``copies`` and its ``outcome``: rejected, repeated, transfer, deterministic or residual.

    Copies collapse before any join, and rejected lines, whose keys may be
    missing, take part in none.
    """
    facts = F.struct("customer_id", *KEY, "month_key", "amount", "_errors")
    lines = parse_feed(raw).groupBy("ingest_seq").agg(F.count("*").alias("copies"), F.first(facts).alias("line"))
    lines = lines.select("ingest_seq", "copies", "line.*")
    columns = F.create_map(*(F.lit(text) for pair in COLUMN_AT_FAULT.items() for text in pair))
    rejected = lines.where(F.size("_errors") > 0).select(
        "ingest_seq",
        "copies",
        "customer_id",
        F.lit(None).cast("string").alias("month_key"),
        F.lit(None).cast("double").alias("amount"),
        F.lit("rejected").alias("outcome"),
        columns[F.col("_errors")[0]].alias("reason"),
        F.lit(None).cast("bigint").alias("kept_seq"),
        F.lit(False).alias("outlier_month"),
    )
    kept = F.col("kept_seq") == F.col("ingest_seq")
    return rejected.union(
        lines.where(F.size("_errors") == 0)
        .join(ends, KEY)
        .select(
            "ingest_seq",
            "copies",
            "customer_id",
            "month_key",
            "amount",
            F.when(kept, F.col("outcome")).otherwise("repeated"),
            F.when(kept, F.col("reason")),
            F.when(~kept, F.col("kept_seq")),
            kept & F.col("outlier_month"),
        )
    )
