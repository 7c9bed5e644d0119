"""Monthly aggregation of external flows and month-grain helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.months import add_months_key, month_start
from flowlens.functions.parsing import exact_sum


def monthly_necf(external: DataFrame) -> DataFrame:
    """Net external cash flow per (customer, month) with credit and debit
    totals and row counts.  Amounts are summed exactly as decimals."""
    amt = F.col("amount")
    return (
        external.groupBy("customer_id", "month_key")
        .agg(
            exact_sum(amt).alias("necf"),
            exact_sum(F.when(F.col("amount") > 0, amt)).alias("credit_total"),
            exact_sum(F.when(F.col("amount") < 0, amt)).alias("debit_total"),
            F.count(F.lit(1)).alias("transaction_count"),
        )
        .select(
            "customer_id",
            "month_key",
            F.col("necf").cast("double").alias("necf"),
            F.coalesce(F.col("credit_total").cast("double"), F.lit(0.0)).alias("credit_total"),
            F.coalesce(F.col("debit_total").cast("double"), F.lit(0.0)).alias("debit_total"),
            "transaction_count",
        )
    )


def trailing_mean(monthly: DataFrame, value: str = "necf", rows: int = 3, strict: bool = False) -> DataFrame:
    """Add ``<value>_3m_avg``-style trailing mean over the current and
    ``rows - 1`` preceding rows of the customer (rows, not calendar months).
    With ``strict`` the mean is null until the frame is full."""
    w = Window.partitionBy("customer_id").orderBy("month_key").rowsBetween(-(rows - 1), 0)
    mean = F.avg(value).over(w)
    if strict:
        mean = F.when(F.count(value).over(w) == rows, mean)
    return monthly.withColumn("necf_3m_avg", mean)


def ledger_months(ledger: DataFrame) -> DataFrame:
    """Legacy ledger months: one row per (customer, month) — repeated rows are
    exact copies — leaving out months without a net flow."""
    return ledger.dropDuplicates(["customer_id", "month_key"]).filter(F.col("necf").isNotNull())


def month_gaps(clean: DataFrame) -> DataFrame:
    """Per customer: first and last month, months present, number of empty
    months in between and the first five of them.

    Only the first ``present + 5`` calendar months from the first month are
    expanded: they always contain the first five gaps, so the work is bounded
    by the data, not by the span of (possibly mistyped) dates.
    """
    per = clean.groupBy("customer_id").agg(
        F.min("month_key").alias("first_month"),
        F.max("month_key").alias("last_month"),
        F.collect_set("month_key").alias("_present"),
    )
    first = month_start(F.col("first_month"))
    last = month_start(F.col("last_month"))
    n_present = F.size("_present").cast("long")
    span = (F.months_between(last, first).cast("long") + 1)
    probe_end = F.least(last, F.add_months(first, (n_present + 4).cast("int")))
    probe = F.transform(F.sequence(first, probe_end, F.expr("interval 1 month")), lambda d: F.date_format(d, "yyyy-MM"))
    return per.select(
        "customer_id",
        "first_month",
        "last_month",
        n_present.alias("months_present"),
        (span - n_present).alias("gap_count"),
        F.slice(F.array_except(probe, F.col("_present")), 1, 5).alias("first_gaps"),
    )


def fill_months(treated: DataFrame, value: str = "residual_clean") -> DataFrame:
    """Every calendar month between each customer's first and last month;
    months without a row get ``value`` 0 (other columns null)."""
    bounds = treated.groupBy("customer_id").agg(F.min("month_key").alias("_first"), F.max("month_key").alias("_last"))
    calendar = bounds.select(
        "customer_id",
        F.explode(
            F.sequence(month_start(F.col("_first")), month_start(F.col("_last")), F.expr("interval 1 month"))
        ).alias("_m"),
    ).select("customer_id", F.date_format("_m", "yyyy-MM").alias("month_key"))
    return calendar.join(treated, ["customer_id", "month_key"], "left").withColumn(
        value, F.coalesce(F.col(value), F.lit(0.0))
    )


def train_test_split(monthly: DataFrame, test_size: int = 4) -> DataFrame:
    """Label each customer-month 'train' or 'test' (the last ``test_size``
    months present), or 'insufficient' for customers with too few months."""
    w_desc = Window.partitionBy("customer_id").orderBy(F.col("month_key").desc())
    w_all = Window.partitionBy("customer_id")
    n = F.count(F.lit(1)).over(w_all)
    pos = F.row_number().over(w_desc)
    split = F.when(n <= test_size, "insufficient").when(pos <= test_size, "test").otherwise("train")
    return monthly.select("customer_id", "month_key", "necf", split.alias("split"))


def future_months(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """The ``horizon`` calendar months after each customer's last month."""
    last = monthly.groupBy("customer_id").agg(F.max("month_key").alias("_last"))
    return last.select(
        "customer_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "_last"
    ).select("customer_id", F.col("h").cast("int").alias("h"), add_months_key(F.col("_last"), F.col("h")).alias("month_key"))


# Categories the accuracy suite leaves out of actual flows; an early variant
# of the monthly features left out only TRANSFER_OUT.
ACTUALS_EXCLUDED = ("TRANSFER_IN", "TRANSFER_OUT")


def actuals_rows(clean: DataFrame, excluded=ACTUALS_EXCLUDED) -> DataFrame:
    """Clean rows counted as actual flows: all but the named transfer
    categories (exact names), with no pairing of transfer legs."""
    return clean.filter(~F.col("category").isin(*excluded))


def monthly_actuals(tagged: DataFrame) -> DataFrame:
    """Monthly net flow of tagged rows split into the predictable
    (recurring) part and the residual."""
    amt = F.col("amount")
    rec = F.col("is_recurring_discovered")
    agg = tagged.groupBy("customer_id", "month_key").agg(
        exact_sum(amt).alias("net_cash_flow"),
        F.count(F.lit(1)).alias("transaction_count"),
        exact_sum(F.when(rec, amt)).alias("predictable"),
        exact_sum(F.when(~rec, amt)).alias("residual"),
    )
    return agg.select(
        "customer_id",
        "month_key",
        F.col("net_cash_flow").cast("double").alias("net_cash_flow"),
        "transaction_count",
        F.coalesce(F.col("predictable").cast("double"), F.lit(0.0)).alias("predictable"),
        F.coalesce(F.col("residual").cast("double"), F.lit(0.0)).alias("residual"),
    )


# Reference SQL (DuckDB): strict trailing mean over the de-duplicated ledger.
NECF_3M_AVG_STRICT_SQL = """
WITH months AS (
  SELECT DISTINCT ON (customer_id, month_key) customer_id, month_key, necf
  FROM monthly_ledger WHERE necf IS NOT NULL
)
SELECT customer_id, month_key, necf,
  CASE WHEN count(necf) OVER w = 3 THEN avg(necf) OVER w END AS necf_3m_avg
FROM months
WINDOW w AS (PARTITION BY customer_id ORDER BY month_key ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

# Reference SQL (DuckDB): month gaps of the clean feed.
def _month_gaps_sql() -> str:
    from flowlens.sources.feed import CLEAN_FEED_SQL

    return f"""
WITH clean AS ({CLEAN_FEED_SQL}),
present AS (SELECT DISTINCT customer_id, month_key FROM clean),
bounds AS (
  SELECT customer_id, min(month_key) AS first_month, max(month_key) AS last_month, count(*) AS months_present
  FROM present GROUP BY customer_id
),
calendar AS (
  SELECT b.customer_id, strftime(m, '%Y-%m') AS month_key
  FROM bounds b, LATERAL unnest(generate_series(CAST(b.first_month || '-01' AS DATE),
                                                CAST(b.last_month || '-01' AS DATE), INTERVAL 1 MONTH)) AS t(m)
),
gaps AS (
  SELECT c.customer_id, c.month_key FROM calendar c
  ANTI JOIN present p ON c.customer_id = p.customer_id AND c.month_key = p.month_key
)
SELECT b.customer_id, b.first_month, b.last_month, b.months_present,
  coalesce(g.gap_count, 0) AS gap_count, coalesce(g.first_gaps, []) AS first_gaps
FROM bounds b LEFT JOIN (
  SELECT customer_id, count(*) AS gap_count, list_slice(list(month_key ORDER BY month_key), 1, 5) AS first_gaps
  FROM gaps GROUP BY customer_id
) g USING (customer_id)
"""


MONTH_GAPS_SQL = _month_gaps_sql()


def restated_months(then: DataFrame, now: DataFrame, before: str) -> DataFrame:
    """Customer-months before month ``before`` whose flow or row count differs
    between two versions of the monthly table, or that only one of them has."""
    sides = [
        side.filter(F.col("month_key") < before).select(
            "customer_id", "month_key", F.col("necf").alias(f"necf_{name}"), F.col("transaction_count").alias(f"count_{name}")
        )
        for side, name in ((then, "then"), (now, "now"))
    ]
    change = F.coalesce("necf_now", F.lit(0.0)) - F.coalesce("necf_then", F.lit(0.0))
    differs = ~F.col("count_then").eqNullSafe(F.col("count_now")) | (F.abs("change") >= 0.005)
    return (
        sides[0]
        .join(sides[1], ["customer_id", "month_key"], "full")
        .select("customer_id", "month_key", "necf_then", "count_then", "necf_now", "count_now", change.alias("change"))
        .filter(differs)
    )
