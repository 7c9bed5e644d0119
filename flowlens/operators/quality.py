"""Data-quality reports: data check, quality score, the default data-quality
contract and its descriptive statistics.

Every report is a single grouped aggregation per customer (map-side partial
aggregates, one shuffle on ``customer_id``), unpivoted afterwards where a
long table is wanted.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.parsing import exact_sum, month_key, plain_decimal, strict_date
from flowlens.sources.feed import CLEAN_COLUMNS, FEED_FIELDS

# Fields every transaction must carry.
REQUIRED_FIELDS = ("tx_id", "customer_id", "account_id", "tx_date", "amount", "currency", "direction")
# Fields whose null share above OPTIONAL_NULL_LIMIT raises a warning.
OPTIONAL_FIELDS = ("description_raw", "counterparty_key", "category", "is_recurring_flag")
OPTIONAL_NULL_LIMIT = 0.30
MIN_ROWS = 100
MIN_MONTHS = 24
MIN_ROWS_PER_MONTH = 3
MAX_HISTORY_YEARS = 10
MAX_ABS_AMOUNT = 1_000_000
# The column that a rule is about, where it is about one.
RULE_COLUMNS = {
    "future_dates": "tx_date",
    "no_valid_dates": "tx_date",
    "min_months": "tx_date",
    "history_too_long": "tx_date",
    "low_density": "tx_date",
    "month_gaps": "tx_date",
    "duplicate_tx_id": "tx_id",
    "non_numeric_amount": "amount",
    "amount_out_of_range": "amount",
    "invalid_direction": "direction",
    "unexpected_currency": "currency",
}


@dataclass(frozen=True)
class QualityPreset:
    """Thresholds of the data-quality rules."""

    name: str = "default"
    min_rows: int = MIN_ROWS
    min_months: int = MIN_MONTHS
    min_rows_per_month: float = MIN_ROWS_PER_MONTH
    optional_null_limit: float = OPTIONAL_NULL_LIMIT
    unique_tx_id: bool = True
    future_days: int = 0  # days after the as-of date that still count as present
    future_severity: str = "error"


PRESETS = (
    QualityPreset(),
    QualityPreset("strict", min_rows=200, min_rows_per_month=5, optional_null_limit=0.10),
    QualityPreset(
        "lenient", min_rows=50, min_months=12, min_rows_per_month=2, optional_null_limit=0.50,
        unique_tx_id=False, future_days=7, future_severity="warning",
    ),
)


def _nulls(c: str) -> Column:
    return F.sum(F.col(c).isNull().cast("long"))


def _distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` counting null as one value."""
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("long"))


def data_check(clean: DataFrame) -> DataFrame:
    """Per customer: clean rows, date range, accounts and null counts of the
    16 feed columns (only those with nulls) with overall completeness."""
    agg = clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("tx_date").alias("first_date"),
        F.max("tx_date").alias("last_date"),
        F.count_distinct("account_id").alias("account_count"),
        *[_nulls(c).alias(f"_n_{c}") for c in FEED_FIELDS],
    )
    counts = F.map_from_arrays(
        F.array(*[F.lit(c) for c in FEED_FIELDS]), F.array(*[F.col(f"_n_{c}") for c in FEED_FIELDS])
    )
    total_nulls = sum((F.col(f"_n_{c}") for c in FEED_FIELDS), F.lit(0))
    return agg.select(
        "customer_id",
        "row_count",
        "first_date",
        "last_date",
        "account_count",
        F.map_filter(counts, lambda k, v: v > 0).alias("missing_values"),
        (100.0 * (1.0 - total_nulls / (F.col("row_count") * len(FEED_FIELDS)))).alias("completeness_pct"),
    )


def quality_score(clean: DataFrame) -> DataFrame:
    """Per customer score 0..100: required-field completeness (50), cell
    completeness over the 18 clean columns (30) and consistency (20)."""
    n = F.count(F.lit(1))
    agg = clean.groupBy("customer_id").agg(
        n.alias("_rows"),
        *[_nulls(c).alias(f"_n_{c}") for c in CLEAN_COLUMNS],
        _distinct_with_null("tx_id").alias("_distinct_ids"),
        F.sum((F.col("amount") == 0).cast("long")).alias("_zeros"),
    )
    rows = F.col("_rows")
    required = 50.0 * sum((1.0 - F.col(f"_n_{c}") / rows for c in REQUIRED_FIELDS), F.lit(0.0)) / len(
        REQUIRED_FIELDS
    )
    cells = sum((F.col(f"_n_{c}") for c in CLEAN_COLUMNS), F.lit(0))
    completeness = 30.0 * (1.0 - cells / (rows * len(CLEAN_COLUMNS)))
    dup_rate = (rows - F.col("_distinct_ids")) / rows
    penalty = (
        10.0 * dup_rate
        + 5.0 * F.col("_n_amount") / rows
        + F.when(F.col("_zeros") > rows / 2.0, 5.0).otherwise(0.0)
    )
    consistency = F.greatest(F.lit(0.0), 20.0 - penalty)
    return agg.select(
        "customer_id",
        required.alias("required_score"),
        completeness.alias("completeness_score"),
        consistency.alias("consistency_score"),
        (required + completeness + consistency).alias("quality_score"),
    )


def parsed_delivery(raw: DataFrame) -> DataFrame:
    """Delivered lines with a customer, dates and amounts parsed (bad text
    becomes null), nothing else dropped."""
    d = strict_date("tx_date")
    return raw.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "account_id",
        "tx_id",
        d.alias("tx_date"),
        month_key(d).alias("month_key"),
        plain_decimal("amount").alias("amount"),
        F.col("amount").alias("amount_text"),
        "currency",
        "direction",
        "description_raw",
        "counterparty_key",
        "category",
        "is_recurring_flag",
    )


def contract_stats(raw: DataFrame) -> DataFrame:
    """Per customer: rows, distinct tx ids, date range, months and amount
    moments over delivered lines."""
    p = parsed_delivery(raw)
    return p.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("tx_id").alias("distinct_tx_ids"),
        F.min("tx_date").alias("first_date"),
        F.max("tx_date").alias("last_date"),
        F.count_distinct("month_key").alias("months"),
        exact_sum("amount").alias("amount_sum"),
        F.avg("amount").alias("amount_mean"),
        F.stddev_samp("amount").alias("amount_std"),
    )


def _delivery_profile(raw: DataFrame, profiles: DataFrame | None, as_of: _dt.date, future_days: set[int]) -> DataFrame:
    """What the rules measure, one row per customer."""
    p = parsed_delivery(raw)
    if profiles is not None:
        p = p.join(profiles.select("customer_id", "allowed_currencies"), "customer_id", "left")
    else:
        p = p.withColumn("allowed_currencies", F.lit(None).cast("array<string>"))
    as_of_col = F.lit(as_of).cast("date")
    cur = F.upper(F.trim("currency"))
    return p.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("tx_date").alias("valid_dates"),
        F.min("tx_date").alias("first_date"),
        F.max("tx_date").alias("last_date"),
        F.count_distinct("month_key").alias("months"),
        *[F.sum((F.col("tx_date") > F.date_add(as_of_col, n)).cast("long")).alias(f"future_{n}") for n in future_days],
        *[_nulls(c).alias(f"_n_{c}") for c in REQUIRED_FIELDS + OPTIONAL_FIELDS],
        _distinct_with_null("tx_id").alias("distinct_ids"),
        F.sum((F.col("amount_text").isNotNull() & F.col("amount").isNull()).cast("long")).alias("non_numeric"),
        F.sum((~F.coalesce(F.col("direction").isin("CREDIT", "DEBIT"), F.lit(False))).cast("long")).alias(
            "bad_direction"
        ),
        F.sum((F.abs("amount") > MAX_ABS_AMOUNT).cast("long")).alias("out_of_range"),
        F.sum(
            (
                F.col("allowed_currencies").isNotNull()
                & cur.isNotNull()
                & ~F.coalesce(F.array_contains("allowed_currencies", cur), F.lit(False))
            ).cast("long")
        ).alias("unexpected_currency"),
    )


def _broken_rules(preset: QualityPreset, as_of: _dt.date, absent: frozenset[str] = frozenset()) -> Column:
    """Rules of a preset that a delivery profile breaks, as structs; rules about ``absent`` columns are left out."""
    as_of_col = F.lit(as_of).cast("date")
    future = F.col(f"future_{preset.future_days}")
    rows = F.col("rows").cast("double")
    months = F.col("months")
    span = F.months_between(F.trunc("last_date", "month"), F.trunc("first_date", "month")).cast("long") + 1
    years = F.datediff(as_of_col, "first_date") / 365.25
    E, W = "error", "warning"
    checks = [
        ("min_transactions", None, E, F.col("rows") < preset.min_rows, rows),
        ("future_dates", None, preset.future_severity, future > 0, future),
        ("no_valid_dates", None, E, F.col("valid_dates") == 0, rows - F.col("valid_dates")),
        ("min_months", None, E, months < preset.min_months, months),
    ]
    checks += [
        ("missing_required", c, E, F.col(f"_n_{c}") > 0, F.col(f"_n_{c}")) for c in REQUIRED_FIELDS
    ]
    checks += [
        ("duplicate_tx_id", None, E, F.lit(preset.unique_tx_id) & (F.col("rows") > F.col("distinct_ids")), F.col("rows") - F.col("distinct_ids")),
        ("non_numeric_amount", None, E, F.col("non_numeric") > 0, F.col("non_numeric")),
        ("invalid_direction", None, E, F.col("bad_direction") > 0, F.col("bad_direction")),
        ("history_too_long", None, W, (F.col("valid_dates") > 0) & (years > MAX_HISTORY_YEARS), years),
        (
            "low_density",
            None,
            W,
            (F.col("valid_dates") > 0) & (rows / F.greatest(months, F.lit(1)) < preset.min_rows_per_month),
            rows / F.greatest(months, F.lit(1)),
        ),
        ("month_gaps", None, W, (months > 1) & (span - months > 0), span - months),
    ]
    checks += [
        (
            "missing_optional",
            c,
            W,
            F.col(f"_n_{c}") / rows > preset.optional_null_limit,
            F.col(f"_n_{c}") / rows,
        )
        for c in OPTIONAL_FIELDS
    ]
    checks += [
        ("amount_out_of_range", None, W, F.col("out_of_range") > 0, F.col("out_of_range")),
        ("unexpected_currency", None, W, F.col("unexpected_currency") > 0, F.col("unexpected_currency")),
    ]
    checks += [("required_fields", None, E, F.lit(True), F.lit(len(absent)))] if absent else []
    rules = F.array(
        *[
            F.when(
                cond,
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.lit(field).cast("string").alias("field"),
                    F.lit(sev).alias("severity"),
                    measured.cast("double").alias("measured"),
                ),
            )
            for rule, field, sev, cond, measured in checks
            if (field or RULE_COLUMNS.get(rule)) not in absent
        ]
    )
    return F.filter(rules, lambda r: r.isNotNull())


def dq_contract(
    raw: DataFrame,
    profiles: DataFrame | None = None,
    as_of: _dt.date = _dt.date(2026, 1, 1),
    preset: QualityPreset = PRESETS[0],
) -> DataFrame:
    """Violated rules of a data-quality preset, one row per
    (customer, rule, field) with severity and measured value."""
    measured = _delivery_profile(raw, profiles, as_of, {preset.future_days})
    return measured.select("customer_id", F.explode(_broken_rules(preset, as_of)).alias("r")).select("customer_id", "r.*")


def quality_gate(
    raw: DataFrame,
    profiles: DataFrame | None = None,
    as_of: _dt.date = _dt.date(2026, 1, 1),
    presets: tuple[QualityPreset, ...] = PRESETS,
) -> DataFrame:
    """Per customer and preset: whether the delivery passes (no error), and the
    names of the broken rules.

    All presets are judged from one aggregation.  A table without a required
    column gives every customer the error ``required_fields``; rules about that
    column are skipped.
    """
    absent = frozenset(c for c in REQUIRED_FIELDS if c not in raw.columns)
    missing = [c for c in REQUIRED_FIELDS + OPTIONAL_FIELDS if c not in raw.columns]
    filled = raw.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else raw
    measured = _delivery_profile(filled, profiles, as_of, {p.future_days for p in presets})
    verdicts = F.array(*(F.struct(F.lit(p.name).alias("preset"), _broken_rules(p, as_of, absent).alias("broken")) for p in presets))

    def names(severity: str) -> Column:
        found = F.filter("v.broken", lambda r: r["severity"] == severity)
        return F.array_sort(F.array_distinct(F.transform(found, lambda r: r["rule"])))

    return measured.select("customer_id", F.explode(verdicts).alias("v")).select(
        "customer_id", "v.preset", (F.size(names("error")) == 0).alias("passed"), names("error").alias("errors"), names("warning").alias("warnings")
    )


# Reference SQL (DuckDB) of the reports above; ``clean`` is the clean feed.
def _with_clean(body: str) -> str:
    from flowlens.sources.feed import CLEAN_FEED_SQL

    return f"WITH clean AS ({CLEAN_FEED_SQL})\n{body}"


_NULLS16 = " + ".join(f"count(*) - count({c})" for c in FEED_FIELDS)
_MAP16 = ", ".join(f"'{c}': count(*) - count({c})" for c in FEED_FIELDS)
_NULLS18 = " + ".join(f"count(*) - count({c})" for c in CLEAN_COLUMNS)
_REQ = " + ".join(f"(1 - (count(*) - count({c})) / count(*))" for c in REQUIRED_FIELDS)

DATA_CHECK_SQL = _with_clean(f"""
SELECT customer_id, row_count, first_date, last_date, account_count,
  map_from_entries(list_filter(map_entries(nulls), lambda e: e.value > 0)) AS missing_values,
  100.0 * (1.0 - total_nulls / (row_count * 16)) AS completeness_pct
FROM (
  SELECT customer_id, count(*) AS row_count, min(tx_date) AS first_date, max(tx_date) AS last_date,
    count(DISTINCT account_id) AS account_count, MAP {{{_MAP16}}} AS nulls,
    ({_NULLS16}) AS total_nulls
  FROM clean GROUP BY customer_id
)
""")

QUALITY_SCORE_SQL = _with_clean(f"""
SELECT customer_id, req AS required_score, comp AS completeness_score, cons AS consistency_score,
  req + comp + cons AS quality_score
FROM (
  SELECT customer_id,
    50.0 * ({_REQ}) / {len(REQUIRED_FIELDS)} AS req,
    30.0 * (1.0 - ({_NULLS18}) / (count(*) * {len(CLEAN_COLUMNS)})) AS comp,
    greatest(0.0, 20.0
      - 10.0 * (count(*) - count(DISTINCT tx_id) - max(CASE WHEN tx_id IS NULL THEN 1 ELSE 0 END)) / count(*)
      - 5.0 * (count(*) - count(amount)) / count(*)
      - CASE WHEN sum(CASE WHEN amount = 0 THEN 1 ELSE 0 END) > count(*) / 2.0 THEN 5.0 ELSE 0.0 END) AS cons
  FROM clean GROUP BY customer_id
)
""")

_PARSED_SQL = r"""
SELECT customer_id, account_id, tx_id,
  CASE WHEN regexp_full_match(tx_date, '([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(tx_date, '%Y-%m-%d') AS DATE) END AS d,
  CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN CAST(amount AS DOUBLE) END AS amt
FROM bank_tx WHERE customer_id IS NOT NULL
"""

CONTRACT_STATS_SQL = f"""
WITH p AS ({_PARSED_SQL})
SELECT customer_id, count(*) AS rows, count(DISTINCT tx_id) AS distinct_tx_ids,
  min(d) AS first_date, max(d) AS last_date, count(DISTINCT strftime(d, '%Y-%m')) AS months,
  CAST(sum(CAST(amt AS DECIMAL(30,6))) AS DOUBLE) AS amount_sum, avg(amt) AS amount_mean,
  stddev_samp(amt) AS amount_std
FROM p GROUP BY customer_id
"""


def _dq_contract_sql() -> str:
    null_counts = ",\n    ".join(
        f"count(*) - count({'d' if c == 'tx_date' else 'amt' if c == 'amount' else c}) AS n_{c}"
        for c in REQUIRED_FIELDS + OPTIONAL_FIELDS
    )
    required = "\nUNION ALL ".join(
        f"SELECT customer_id, 'missing_required', '{c}', 'error', n_{c} FROM agg WHERE n_{c} > 0"
        for c in REQUIRED_FIELDS
    )
    optional = "\nUNION ALL ".join(
        f"SELECT customer_id, 'missing_optional', '{c}', 'warning', n_{c} / rows FROM agg "
        f"WHERE n_{c} / rows > {OPTIONAL_NULL_LIMIT}"
        for c in OPTIONAL_FIELDS
    )
    return rf"""
WITH p AS (
  SELECT b.customer_id, account_id, tx_id, currency, direction, description_raw, counterparty_key,
    category, is_recurring_flag, amount AS amount_text, cp.allowed_currencies,
    CASE WHEN regexp_full_match(tx_date, '([0-9]{{3}}[1-9]|[0-9]{{2}}[1-9][0-9]|[0-9][1-9][0-9]{{2}}|[1-9][0-9]{{3}})-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(tx_date, '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(amount AS DOUBLE) END AS amt
  FROM bank_tx b LEFT JOIN customer_profile cp ON b.customer_id = cp.customer_id
  WHERE b.customer_id IS NOT NULL
), agg AS (
  SELECT customer_id, CAST(count(*) AS DOUBLE) AS rows, count(d) AS valid_dates, min(d) AS first_date,
    min(date_trunc('month', d)) AS first_month, max(date_trunc('month', d)) AS last_month,
    count(DISTINCT strftime(d, '%Y-%m')) AS months,
    sum(CASE WHEN d > DATE '2026-01-01' THEN 1 ELSE 0 END) AS future,
    {null_counts},
    count(DISTINCT tx_id) + max(CASE WHEN tx_id IS NULL THEN 1 ELSE 0 END) AS distinct_ids,
    sum(CASE WHEN amount_text IS NOT NULL AND amt IS NULL THEN 1 ELSE 0 END) AS non_numeric,
    sum(CASE WHEN coalesce(direction IN ('CREDIT', 'DEBIT'), false) THEN 0 ELSE 1 END) AS bad_direction,
    sum(CASE WHEN abs(amt) > {MAX_ABS_AMOUNT} THEN 1 ELSE 0 END) AS out_of_range,
    sum(CASE WHEN allowed_currencies IS NOT NULL AND upper(trim(currency)) IS NOT NULL
              AND NOT coalesce(list_contains(allowed_currencies, upper(trim(currency))), false)
             THEN 1 ELSE 0 END) AS unexpected_currency
  FROM p GROUP BY customer_id
), r AS (
SELECT customer_id, 'min_transactions' AS rule, NULL AS field, 'error' AS severity, rows AS measured FROM agg WHERE rows < {MIN_ROWS}
UNION ALL SELECT customer_id, 'future_dates', NULL, 'error', future FROM agg WHERE future > 0
UNION ALL SELECT customer_id, 'no_valid_dates', NULL, 'error', rows - valid_dates FROM agg WHERE valid_dates = 0
UNION ALL SELECT customer_id, 'min_months', NULL, 'error', months FROM agg WHERE months < {MIN_MONTHS}
UNION ALL {required}
UNION ALL SELECT customer_id, 'duplicate_tx_id', NULL, 'error', rows - distinct_ids FROM agg WHERE rows > distinct_ids
UNION ALL SELECT customer_id, 'non_numeric_amount', NULL, 'error', non_numeric FROM agg WHERE non_numeric > 0
UNION ALL SELECT customer_id, 'invalid_direction', NULL, 'error', bad_direction FROM agg WHERE bad_direction > 0
UNION ALL SELECT customer_id, 'history_too_long', NULL, 'warning', (DATE '2026-01-01' - first_date) / 365.25
  FROM agg WHERE valid_dates > 0 AND (DATE '2026-01-01' - first_date) / 365.25 > {MAX_HISTORY_YEARS}
UNION ALL SELECT customer_id, 'low_density', NULL, 'warning', rows / greatest(months, 1)
  FROM agg WHERE valid_dates > 0 AND rows / greatest(months, 1) < {MIN_ROWS_PER_MONTH}
UNION ALL SELECT customer_id, 'month_gaps', NULL, 'warning', date_diff('month', first_month, last_month) + 1 - months
  FROM agg WHERE months > 1 AND date_diff('month', first_month, last_month) + 1 - months > 0
UNION ALL {optional}
UNION ALL SELECT customer_id, 'amount_out_of_range', NULL, 'warning', out_of_range FROM agg WHERE out_of_range > 0
UNION ALL SELECT customer_id, 'unexpected_currency', NULL, 'warning', unexpected_currency FROM agg WHERE unexpected_currency > 0
)
SELECT customer_id, rule, CAST(field AS VARCHAR) AS field, severity, CAST(measured AS DOUBLE) AS measured FROM r
"""


# Reference SQL (DuckDB) of the data-quality contract rows.
DQ_CONTRACT_SQL = _dq_contract_sql()
