"""Discovery of recurring flows and tagging of recurring transactions.

Three kinds of pattern are found per customer on the external feed:
stable monthly category totals, stable monthly counterparty totals and
fixed amounts that recur about monthly.  Patterns with enough confidence
then tag transactions as recurring; the upstream flag counts too.
All work is grouped aggregation keyed by customer; tagging uses an equi-join
(category) and a bucketed range join (amount) instead of per-row loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.parsing import exact_sum

# Categories never treated as recurring by category stability: transfer
# categories, then variable spending categories.
NON_RECURRING_CATEGORIES = (
    "TRANSFER_IN",
    "TRANSFER_OUT",
    "INTERNAL_TRANSFER",
    "GROCERIES",
    "ENTERTAINMENT",
    "TRANSPORT",
    "DINING",
    "SHOPPING",
    "HEALTHCARE",
    "TRAVEL",
    "MARKETING",
    "SUPPLIES",
    "EQUIPMENT",
    "CAPITAL_EXPENSE",
    "PROFESSIONAL_SERVICES",
    "ONE_TIME_LARGE",
)

MAX_CV = 0.15
MIN_MONTHS = 3
COVERAGE_SHARE = 0.6
AMOUNT_TOLERANCE = 0.05

PATTERN_COLUMNS = (
    "customer_id",
    "pattern_type",
    "pattern_key",
    "avg_amount",
    "std_amount",
    "cv",
    "months_active",
    "transaction_count",
    "confidence",
)

DETECTION_METHODS = {
    "category": "category_stability",
    "counterparty": "counterparty_stability",
    "fixed_amount": "amount_cluster",
}


def amount_bucket(amount: Column) -> Column:
    """Amount rounded to tens, halves to even (``-1205`` -> ``-1200``)."""
    return (F.rint(amount / 10.0) * 10.0).cast("long")


def _pattern_keys() -> dict[str, Column]:
    """What a row may repeat, by pattern type (null: nothing)."""
    bucket = amount_bucket(F.col("amount"))
    return {
        "category": F.when(~F.upper("category").isin(*NON_RECURRING_CATEGORIES), F.col("category")),
        "counterparty": F.when(F.col("counterparty_key") != "", F.col("counterparty_key")),
        "fixed_amount": F.when(bucket != 0, F.concat(F.lit("amount_"), bucket.cast("string"))),
    }


def find_patterns(external: DataFrame, *types: str) -> DataFrame:
    """Recurring patterns of the given types, from one pass over the feed.

    Every row counts once for each thing it may repeat and once for its month
    alone.  Rows collapse to one per customer, key and month before the
    shuffle; the keys' statistics and the customer's months come from those.
    """
    every_month = F.struct(F.lit("").alias("pattern_type"), F.lit("").alias("pattern_key"))
    keys = [F.struct(F.lit(name).alias("pattern_type"), key.alias("pattern_key")) for name, key in _pattern_keys().items() if name in types]
    monthly = (
        external.select("customer_id", "month_key", "amount", F.explode(F.array(every_month, *keys)).alias("k"))
        .where("k.pattern_key is not null")
        .groupBy("customer_id", "k.pattern_type", "k.pattern_key", "month_key")
        .agg(exact_sum("amount").alias("s"), F.count("*").alias("n"), F.var_pop("amount").alias("v"))
    )
    of_amounts = F.col("pattern_type") == "fixed_amount"
    found = monthly.groupBy("customer_id", "pattern_type", "pattern_key").agg(
        F.count("*").alias("months_active"),
        F.sum("n").alias("transaction_count"),
        F.when(of_amounts, F.sum("s") / F.sum("n")).otherwise(F.avg("s")).alias("avg_amount"),
        F.stddev_samp("s").alias("std_amount"),
        F.collect_list(F.when(of_amounts, F.struct("s", "n", "v"))).alias("months"),
    )
    # Deviation of single amounts from their mean, put together from the months.
    squares = F.aggregate(
        "months", F.lit(0.0), lambda sum_, m: sum_ + m.n * (m.v + F.pow(m.s / m.n - F.col("avg_amount"), F.lit(2)))
    )
    single = F.sqrt(squares / F.nullif(F.col("transaction_count") - 1, F.lit(0)))
    found = found.withColumn("std_amount", F.when(of_amounts, single).otherwise(F.col("std_amount")))
    months = F.max(F.when(F.col("pattern_type") == "", F.col("months_active"))).over(Window.partitionBy("customer_id"))
    found = found.withColumn("coverage", F.floor(months * COVERAGE_SHARE))

    m, cv = F.col("months_active"), F.abs(F.col("std_amount") / F.nullif(F.col("avg_amount"), F.lit(0.0)))
    ratio = F.col("transaction_count") / m
    stable_total = (m >= MIN_MONTHS) & (cv <= MAX_CV)
    about_monthly = (F.col("transaction_count") >= 3) & ratio.between(0.5, 2.0)
    seen = F.when(F.col("coverage") == 0, 1.0).otherwise(F.least(F.lit(1.0), m / (1.5 * F.col("coverage"))))
    return found.where((F.col("pattern_type") != "") & (m >= F.col("coverage")) & F.when(of_amounts, about_monthly).otherwise(stable_total)).select(
        "customer_id",
        "pattern_type",
        "pattern_key",
        "avg_amount",
        "std_amount",
        F.when(of_amounts & (F.col("avg_amount") == 0), 0.0).otherwise(cv).alias("cv"),
        "months_active",
        "transaction_count",
        F.when(of_amounts, seen).otherwise(1.0 - cv).alias("confidence"),
    )


def recurring_by_category(external: DataFrame) -> DataFrame:
    """Categories (as written) with stable monthly totals."""
    return find_patterns(external, "category")


def recurring_by_counterparty(external: DataFrame) -> DataFrame:
    """Counterparty keys with stable monthly totals."""
    return find_patterns(external, "counterparty")


def recurring_by_amount(external: DataFrame) -> DataFrame:
    """Fixed amounts (to the nearest ten) seen about once a month."""
    return find_patterns(external, "fixed_amount")


def discover_patterns(external: DataFrame) -> DataFrame:
    """All category, counterparty and fixed-amount patterns."""
    method = F.create_map(*[F.lit(x) for kv in DETECTION_METHODS.items() for x in kv])
    return find_patterns(external, *DETECTION_METHODS).withColumn("detection_method", method[F.col("pattern_type")])


# Log-scale bucket width for the amount range join: |a - p| <= 5% |p| keeps
# ln|a| within about 0.0513 of ln|p|, less than one bucket.
_LOG_WIDTH = 0.06


def _log_bucket(v: Column) -> Column:
    return F.floor(F.log(F.abs(v)) / _LOG_WIDTH).cast("long")


def apply_recurrence(external: DataFrame, patterns: DataFrame, min_confidence: float = 0.7) -> DataFrame:
    """Tag external rows as recurring by category patterns, then fixed-amount
    patterns, then the upstream flag, recording the deciding source.

    Both are equi-joins: amounts by (customer, sign, log-amount bucket) to the
    list of that bucket's pattern amounts, which are then compared exactly;
    categories by customer to the list of the customer's.  No row fans out, and
    tagged rows come out by customer, as the monthly sums need them.
    """
    usable = patterns.filter(F.col("confidence") >= min_confidence)
    categories = usable.filter(F.col("pattern_type") == "category").groupBy("customer_id").agg(F.collect_list("pattern_key").alias("_categories"))
    bucket = _log_bucket(F.col("avg_amount"))
    amounts = (
        usable.filter((F.col("pattern_type") == "fixed_amount") & (F.col("avg_amount") != 0))
        .select("customer_id", F.signum("avg_amount").alias("_sign"), F.explode(F.sequence(bucket - 1, bucket + 1)).alias("_b"), "avg_amount")
        .groupBy("customer_id", "_sign", "_b")
        .agg(F.collect_list("avg_amount").alias("_near"))
    )
    has_any = patterns.select("customer_id").distinct().withColumn("_has_patterns", F.lit(True))
    near = F.exists("_near", lambda p: F.abs(F.col("amount") - p) <= AMOUNT_TOLERANCE * F.abs(p))
    tagged = (
        external.withColumn("_sign", F.signum("amount"))
        .withColumn("_b", F.when(F.col("amount") != 0, _log_bucket(F.col("amount"))))
        .join(amounts, ["customer_id", "_sign", "_b"], "left")
        .withColumn("_amt", F.coalesce(near, F.lit(False)))
        .drop("_sign", "_b", "_near")
        .join(has_any.join(categories, "customer_id", "left"), "customer_id", "left")
    )
    by_cat = F.coalesce(F.array_contains("_categories", F.col("category")), F.lit(False))
    by_amt = F.col("_amt")
    flag = F.col("is_recurring_flag")
    source = (
        F.when(F.col("_has_patterns").isNull(), F.lit(None))
        .when(by_cat, "category_discovery")
        .when(by_amt, "amount_discovery")
        .when(flag, "upstream_flag")
    )
    return tagged.withColumn("is_recurring_discovered", by_cat | by_amt | flag).withColumn(
        "recurrence_detection_source", source.cast("string")
    ).drop("_categories", "_amt", "_has_patterns")


def recurrence_summary(tagged: DataFrame) -> DataFrame:
    """Per customer: upstream vs discovered recurring counts, count per
    deciding source and the improvement ratio."""
    per_source = (
        tagged.filter(F.col("is_recurring_discovered") & F.col("recurrence_detection_source").isNotNull())
        .groupBy("customer_id", "recurrence_detection_source")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("customer_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("recurrence_detection_source", "n"))).alias("by_source"))
    )
    counts = tagged.groupBy("customer_id").agg(
        F.sum(F.col("is_recurring_flag").cast("long")).alias("upstream_count"),
        F.sum(F.col("is_recurring_discovered").cast("long")).alias("total_count"),
    )
    return counts.join(per_source, "customer_id", "left").select(
        "customer_id",
        "upstream_count",
        "total_count",
        (F.col("total_count") - F.col("upstream_count")).alias("newly_discovered"),
        F.coalesce("by_source", F.create_map().cast("map<string,bigint>")).alias("by_source"),
        (F.col("total_count") / F.greatest(F.col("upstream_count"), F.lit(1))).cast("double").alias(
            "improvement_ratio"
        ),
    )
