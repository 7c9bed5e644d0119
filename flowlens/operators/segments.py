"""Customer segments from behaviour: retail, SME and corporate.

Three groups are found by k-means over four features per customer.  Each step
is one aggregation of the feature table; only the three group means reach the
driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.parsing import exact_sum
from flowlens.sources.tables import materialise

SEGMENTS = ("retail", "sme", "corporate")
FEATURES = ("account_count", "transaction_volume", "recurrence_density", "seasonality_strength")
MIN_SEASON_MONTHS = 24
AXES = tuple(f"_{f}" for f in FEATURES)  # scaled features
VOLUME = FEATURES.index("transaction_volume")


def customer_features(clean: DataFrame, tagged: DataFrame, monthly: DataFrame) -> DataFrame:
    """The four features of every customer with a monthly flow.

    Volume is the absolute amount per month; density the share of recurring
    rows; the season's strength is the share of the monthly variance that the
    calendar month explains (0 below 24 months).
    """
    accounts = clean.groupBy("customer_id").agg(F.count_distinct("account_id").alias("account_count"))
    flows = tagged.groupBy("customer_id").agg(
        exact_sum(F.abs("amount")).cast("double").alias("_volume"),
        F.avg(F.col("is_recurring_discovered").cast("double")).alias("recurrence_density"),
    )
    months = monthly.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_months"), (F.var_pop("necf") * F.count("necf")).alias("_total")
    )
    within = (
        monthly.groupBy("customer_id", F.substring("month_key", 6, 2).alias("_calendar"))
        .agg((F.var_pop("necf") * F.count("necf")).alias("_within"))
        .groupBy("customer_id")
        .agg(F.sum("_within").alias("_within"))
    )
    seasonal = (F.col("_months") >= MIN_SEASON_MONTHS) & (F.col("_total") > 0)
    return (
        months.join(within, "customer_id")
        .join(accounts, "customer_id")
        .join(flows, "customer_id")
        .select(
            "customer_id",
            "account_count",
            (F.col("_volume") / F.col("_months")).alias("transaction_volume"),
            "recurrence_density",
            F.when(seasonal, 1 - F.col("_within") / F.col("_total")).otherwise(0.0).alias("seasonality_strength"),
        )
    )


def _scaled(features: DataFrame) -> DataFrame:
    """Add each feature (volume as a logarithm) with mean 0 and standard deviation 1; constant ones are 0."""
    values = {f: F.log1p(f) if f == "transaction_volume" else F.col(f).cast("double") for f in FEATURES}
    moments = [m(v).alias(f"{n}_{f}") for f, v in values.items() for n, m in (("m", F.avg), ("s", F.stddev_pop), ("a", F.min), ("z", F.max))]
    found = features.agg(*moments).first()
    scaled = {
        axis: F.lit(0.0) if found[f"a_{f}"] == found[f"z_{f}"] else (values[f] - found[f"m_{f}"]) / found[f"s_{f}"]
        for axis, f in zip(AXES, FEATURES)
    }
    return features.withColumns(scaled)


def _nearest(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``_group``, the number of the nearest centre, and ``_distance`` (squared) to it."""
    distances = F.array(*(sum((F.col(a) - float(c)) ** 2 for a, c in zip(AXES, centre)) for centre in centres))
    return (
        points.withColumn("_distances", distances)
        .withColumn("_distance", F.array_min("_distances"))
        .withColumn("_group", F.array_position("_distances", F.col("_distance")))
        .drop("_distances")
    )


def _means(grouped: DataFrame) -> np.ndarray:
    rows = grouped.groupBy("_group").agg(*(F.avg(a).alias(a) for a in AXES)).orderBy("_group").collect()
    return np.array([[r[a] for a in AXES] for r in rows])


def customer_segments(features: DataFrame) -> DataFrame:
    """Add ``segment`` to a table of customer features.

    Starts from thirds by volume and moves every customer to the group with
    the nearest mean until the means stay.  A group that runs empty starts
    again at the customer farthest from its own mean, so three different
    feature sets always give three groups.
    """
    points = materialise(_scaled(features), "segment-features")
    if points.isEmpty():
        return features.withColumn("segment", F.lit(None).cast("string"))
    volume = AXES[VOLUME]
    low, high = points.agg(F.percentile_approx(volume, [1 / 3, 2 / 3])).first()[0]
    centres = _means(points.withColumn("_group", F.when(F.col(volume) <= low, 1).when(F.col(volume) <= high, 2).otherwise(3)))
    while True:
        grouped = _nearest(points, centres)
        means = _means(grouped)
        if len(means) < len(SEGMENTS):
            farthest = grouped.orderBy(F.desc("_distance"), "customer_id").first()
            if farthest["_distance"] > 1e-18:
                means = np.vstack((means, [farthest[a] for a in AXES]))
        if means.shape == centres.shape and np.allclose(means, centres, rtol=0, atol=1e-9):
            break
        centres = means
    centres = centres[np.argsort(centres[:, VOLUME], kind="stable")]
    names = F.array(*map(F.lit, SEGMENTS))
    named = _nearest(points, centres).withColumn("segment", F.element_at(names, F.col("_group").cast("int")))
    return named.select("customer_id", *FEATURES, "segment")
