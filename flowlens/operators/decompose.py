"""Split of monthly flows into a deterministic (recurring) base and a
residual, and projection of the base forward.

Everything here works on per-customer monthly series: windows and grouped
aggregates partitioned by ``customer_id``, whose partitions hold one row per
customer-month, so their size is bounded by the history length and not by
transaction volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.parsing import exact_sum

TREND_WINDOW = 6
MIN_TREND_POINTS = 4
MAX_TREND_CV = 0.5
MIN_RELATIVE_TREND = 0.01
SHIFT_Z = 2.0
MIN_SHIFT_SERIES = 6
MIN_POST_SHIFT = 3
DECAY = 0.7


# --------------------------------------------------------------------------
# mask choice and decomposition
# --------------------------------------------------------------------------
def _stability(rows: Column, months: Column, mean: Column, std: Column) -> Column:
    cv = F.abs(std / mean)
    return F.when((rows < 3) | (months < 3) | (mean == 0) | mean.isNull(), 1.0).otherwise(
        F.greatest(F.lit(0.0), 1.0 - cv / 2.0)
    )


def recurring_mask_choice(tagged: DataFrame) -> DataFrame:
    """Per customer: coverage and stability of the upstream and discovered
    recurring masks, and which one defines the deterministic base."""
    a = F.col("amount")
    up = F.col("is_recurring_flag")
    dis = F.col("is_recurring_discovered")
    monthly = tagged.groupBy("customer_id", "month_key").agg(
        exact_sum(F.abs(a)).alias("abs_all"),
        exact_sum(F.when(up, F.abs(a))).alias("abs_up"),
        exact_sum(F.when(dis, F.abs(a))).alias("abs_dis"),
        exact_sum(F.when(up, a)).cast("double").alias("s_up"),
        exact_sum(F.when(dis, a)).cast("double").alias("s_dis"),
        F.sum(up.cast("long")).alias("n_up"),
        F.sum(dis.cast("long")).alias("n_dis"),
    )
    per = monthly.groupBy("customer_id").agg(
        exact_sum("abs_all").cast("double").alias("T"),
        F.coalesce(exact_sum("abs_up"), F.lit(0)).cast("double").alias("A_up"),
        F.coalesce(exact_sum("abs_dis"), F.lit(0)).cast("double").alias("A_dis"),
        F.sum("n_up").alias("rows_up"),
        F.sum("n_dis").alias("rows_dis"),
        F.count(F.when(F.col("n_up") > 0, 1)).alias("months_up"),
        F.count(F.when(F.col("n_dis") > 0, 1)).alias("months_dis"),
        F.avg(F.when(F.col("n_up") > 0, F.col("s_up"))).alias("mean_up"),
        F.avg(F.when(F.col("n_dis") > 0, F.col("s_dis"))).alias("mean_dis"),
        F.stddev_samp(F.when(F.col("n_up") > 0, F.col("s_up"))).alias("std_up"),
        F.stddev_samp(F.when(F.col("n_dis") > 0, F.col("s_dis"))).alias("std_dis"),
    )
    has_total = F.col("T") > 0
    cov_up = F.when(has_total, F.col("A_up") / F.col("T"))
    cov_dis = F.when(has_total, F.col("A_dis") / F.col("T"))
    st_up = F.when(has_total, _stability(F.col("rows_up"), F.col("months_up"), F.col("mean_up"), F.col("std_up")))
    st_dis = F.when(
        has_total, _stability(F.col("rows_dis"), F.col("months_dis"), F.col("mean_dis"), F.col("std_dis"))
    )
    out = per.select(
        "customer_id",
        cov_up.alias("upstream_coverage"),
        cov_dis.alias("discovered_coverage"),
        st_up.alias("upstream_stability"),
        st_dis.alias("discovered_stability"),
    )
    cu, cd = F.col("upstream_coverage"), F.col("discovered_coverage")
    su, sd = F.col("upstream_stability"), F.col("discovered_stability")
    chosen = (
        F.when(cu.isNull(), "upstream")
        .when(
            cu >= 0.15,
            F.when((sd - su >= 0.1) & (sd >= 0.9), "discovered")
            .when(su >= 0.5, "upstream")
            .when(sd > su, "discovered")
            .otherwise("upstream"),
        )
        .when(cd > 1.5 * cu, "discovered")
        .otherwise("upstream")
    )
    return out.withColumn("chosen", chosen)


def chosen_mask() -> Column:
    """Whether a tagged row belongs to the deterministic base under its customer's ``chosen`` mask."""
    return F.when(F.col("chosen") == "discovered", F.col("is_recurring_discovered")).otherwise(F.col("is_recurring_flag"))


def decompose(tagged: DataFrame, choice: DataFrame) -> DataFrame:
    """Per customer-month: net flow, deterministic base (rows the chosen mask
    marks recurring) and residual (the other rows); sums are exact."""
    a = F.col("amount")
    rows = tagged.join(choice.select("customer_id", "chosen"), "customer_id", "left").withColumn("_m", chosen_mask())
    agg = rows.groupBy("customer_id", "month_key").agg(
        exact_sum(a).alias("necf"),
        exact_sum(F.when(F.col("_m"), a)).alias("base"),
        exact_sum(F.when(~F.col("_m"), a)).alias("res"),
    )
    return agg.select(
        "customer_id",
        "month_key",
        F.col("necf").cast("double").alias("necf"),
        F.coalesce(F.col("base").cast("double"), F.lit(0.0)).alias("deterministic_base"),
        F.coalesce(F.col("res").cast("double"), F.lit(0.0)).alias("residual"),
    )


def decomposition_violations(decomposed: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Customer-months whose base and residual do not add up to the net flow."""
    diff = F.col("necf") - (F.col("deterministic_base") + F.col("residual"))
    return decomposed.withColumn("difference", diff).filter(F.abs(diff) > tolerance)


def decomposition_summary(decomposed: DataFrame) -> DataFrame:
    """Per customer averages of net flow, base and residual (2 decimals)."""
    return decomposed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.round(F.avg("necf"), 2).alias("avg_necf"),
        F.round(F.avg("deterministic_base"), 2).alias("avg_deterministic_base"),
        F.round(F.avg("residual"), 2).alias("avg_residual"),
    )


def decompose_approx(ledger: DataFrame, window: int = 12, min_points: int = 3) -> DataFrame:
    """Decomposition from monthly totals alone: the base is the trailing
    ``window``-row median of net flow (overall median while the frame holds
    fewer than ``min_points`` rows), the residual the remainder."""
    w_frame = Window.partitionBy("customer_id").orderBy("month_key").rowsBetween(-(window - 1), 0)
    w_all = Window.partitionBy("customer_id")
    rolling = F.percentile("necf", 0.5).over(w_frame)
    overall = F.percentile("necf", 0.5).over(w_all)
    base = F.when(F.count("necf").over(w_frame) >= min_points, rolling).otherwise(overall)
    return ledger.select("customer_id", "month_key", "necf", base.alias("deterministic_base")).withColumn(
        "residual", F.col("necf") - F.col("deterministic_base")
    )


# --------------------------------------------------------------------------
# series statistics of the deterministic base
# --------------------------------------------------------------------------
def _numbered(decomposed: DataFrame, value: str = "deterministic_base") -> DataFrame:
    """Series rows with 0-based index ``i``, count ``n`` and value ``v``."""
    w = Window.partitionBy("customer_id").orderBy("month_key")
    w_all = Window.partitionBy("customer_id")
    return decomposed.select(
        "customer_id",
        "month_key",
        F.col(value).alias("v"),
        (F.row_number().over(w) - 1).alias("i"),
        F.count(F.lit(1)).over(w_all).alias("n"),
    )


def _level_shift_rows(numbered: DataFrame) -> DataFrame:
    """Per customer: index of the latest qualifying level shift (or null)."""
    w = Window.partitionBy("customer_id").orderBy("i")
    w_all = Window.partitionBy("customer_id")
    d = F.col("v") - F.lag("v").over(w)
    with_d = numbered.withColumn("d", d)
    with_s = with_d.withColumn("s", F.stddev_pop("d").over(w_all))
    cand = (
        (F.col("n") >= MIN_SHIFT_SERIES)
        & (F.col("s") != 0)
        & F.col("d").isNotNull()
        & (F.abs(F.col("d")) / F.col("s") > SHIFT_Z)
        & (F.col("n") - F.col("i") >= MIN_POST_SHIFT)
    )
    return with_s.groupBy("customer_id").agg(
        F.first("n").alias("n"),
        F.max(F.when(cand, F.col("i"))).alias("shift_i"),
        F.max(F.when(cand, F.struct("i", "month_key"))).alias("_shift"),
    )


def level_shift(decomposed: DataFrame) -> DataFrame:
    """Per customer: the latest step change in the base with at least three
    months after it."""
    s = _level_shift_rows(_numbered(decomposed))
    return s.select(
        "customer_id",
        F.col("n").cast("long").alias("n_months"),
        F.col("shift_i").isNotNull().alias("shift_detected"),
        F.col("_shift.month_key").alias("shift_month"),
        F.when(F.col("shift_i").isNotNull(), F.col("n") - F.col("shift_i")).cast("long").alias("post_shift_months"),
    )


def _guarded_slope(k: Column, slope: Column, mean: Column, std_pop: Column) -> Column:
    """Least-squares slope with the trend guards: 0 below MIN_TREND_POINTS
    points, when the series is too noisy or the slope negligible."""
    noisy = (mean != 0) & (F.abs(std_pop / mean) > MAX_TREND_CV)
    negligible = (mean != 0) & (F.abs(slope / mean) < MIN_RELATIVE_TREND)
    return F.when((k < MIN_TREND_POINTS) | noisy | negligible | slope.isNull(), 0.0).otherwise(slope)


def trend_slope(decomposed: DataFrame) -> DataFrame:
    """Per customer: guarded slope of the base over its last six months."""
    nb = _numbered(decomposed)
    last = nb.filter(F.col("i") >= F.col("n") - TREND_WINDOW).withColumn(
        "x", (F.col("i") - F.greatest(F.col("n") - TREND_WINDOW, F.lit(0))).cast("double")
    )
    agg = last.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.regr_slope("v", "x").alias("slope"),
        F.avg("v").alias("mean"),
        F.stddev_pop("v").alias("sd"),
    )
    return agg.select(
        "customer_id",
        F.col("k").cast("long").alias("n_points"),
        _guarded_slope(F.col("k"), F.col("slope"), F.col("mean"), F.col("sd")).alias("trend"),
    )


def deterministic_projection(decomposed: DataFrame) -> DataFrame:
    """Per customer: projected base, monthly trend, confidence and method.

    Fewer than three months: mean, no trend.  A level shift: mean and
    trend of the months since the shift.  Otherwise an exponentially
    weighted mean (weights 0.7 per month back) with the last value kept
    unless it is far from that mean, and the six-month trend.
    """
    nb = _numbered(decomposed)
    shift = _level_shift_rows(nb).select("customer_id", "shift_i")
    rows = nb.join(shift, "customer_id")
    post = F.col("shift_i").isNotNull() & (F.col("i") >= F.col("shift_i"))
    post_x = (F.col("i") - F.col("shift_i")).cast("double")
    last6 = F.col("i") >= F.col("n") - TREND_WINDOW
    last6_x = (F.col("i") - F.greatest(F.col("n") - TREND_WINDOW, F.lit(0))).cast("double")
    weight = F.pow(F.lit(DECAY), (F.col("n") - 1 - F.col("i")).cast("double"))
    agg = rows.groupBy("customer_id").agg(
        F.first("n").alias("n"),
        F.first("shift_i").alias("shift_i"),
        F.avg("v").alias("mean_all"),
        F.stddev_pop("v").alias("sd_all"),
        F.max(F.when(F.col("i") == F.col("n") - 1, F.col("v"))).alias("last_v"),
        (F.sum(F.col("v") * weight) / F.sum(weight)).alias("wmean"),
        F.count(F.when(post, 1)).alias("k_post"),
        F.avg(F.when(post, F.col("v"))).alias("mean_post"),
        F.stddev_pop(F.when(post, F.col("v"))).alias("sd_post"),
        F.regr_slope(F.when(post, F.col("v")), F.when(post, post_x)).alias("slope_post"),
        F.count(F.when(last6, 1)).alias("k6"),
        F.avg(F.when(last6, F.col("v"))).alias("mean6"),
        F.stddev_pop(F.when(last6, F.col("v"))).alias("sd6"),
        F.regr_slope(F.when(last6, F.col("v")), F.when(last6, last6_x)).alias("slope6"),
    )
    trend_post = _guarded_slope(F.col("k_post"), F.col("slope_post"), F.col("mean_post"), F.col("sd_post"))
    trend6 = _guarded_slope(F.col("k6"), F.col("slope6"), F.col("mean6"), F.col("sd6"))
    cv6 = F.when(F.col("mean6") == 0, 1.0).otherwise(F.abs(F.col("sd6") / F.col("mean6")))
    conf_ew = F.least(F.greatest(1.0 - cv6, F.lit(0.0)), F.lit(1.0))
    base_ew = F.when(F.abs(F.col("last_v") - F.col("wmean")) > 2.0 * F.col("sd_all"), F.col("wmean")).otherwise(
        F.col("last_v")
    )
    short = F.col("n") < 3
    shifted = F.col("shift_i").isNotNull()
    return agg.select(
        "customer_id",
        F.when(short, F.col("mean_all")).when(shifted, F.col("mean_post")).otherwise(base_ew).alias("base_value"),
        F.when(short, 0.0).when(shifted, trend_post).otherwise(trend6).alias("monthly_trend"),
        F.when(short, 0.5).when(shifted, 0.8).otherwise(conf_ew).alias("confidence"),
        F.when(short, "mean_fallback")
        .when(shifted, "level_shift_adjusted")
        .otherwise("exponential_weighted_trend")
        .alias("method"),
    )


# Reference SQL (DuckDB): approximate decomposition of the ledger.
DECOMPOSE_APPROX_SQL = """
WITH months AS (
  SELECT DISTINCT ON (customer_id, month_key) customer_id, month_key, necf
  FROM monthly_ledger WHERE necf IS NOT NULL
), based AS (
  SELECT customer_id, month_key, necf,
    CASE WHEN count(necf) OVER w >= 3 THEN quantile_cont(necf, 0.5) OVER w
         ELSE quantile_cont(necf, 0.5) OVER (PARTITION BY customer_id) END AS deterministic_base
  FROM months
  WINDOW w AS (PARTITION BY customer_id ORDER BY month_key ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT customer_id, month_key, necf, deterministic_base, necf - deterministic_base AS residual FROM based
"""
