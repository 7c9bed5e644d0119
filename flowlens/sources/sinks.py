"""Sinks: the forecast table and per-customer audit JSON records.

Both are partitioned by ``customer_id`` and written with dynamic partition
overwrite, so a run replaces exactly the partitions of its own customers and
leaves every other customer's rows untouched; re-running the same job
rewrites the same partitions with the same content.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


FORMATS = ("parquet", "csv", "json")


def _write_partitioned(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    # Few bytes, but a file for each customer: rows already grouped by customer would be
    # merged into one task.  A given number of tasks and a key of its own prevent that.
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        df.repartition(width, F.xxhash64("customer_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("customer_id")
        .format(fmt)
    )
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def publish_forecasts(forecasts: DataFrame, outliers: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Write forecast rows to ``<folder>/forecasts`` (Parquet or CSV with a
    header) and one audit JSON record per customer (its forecast rows and
    outlier records) to ``<folder>/audit``."""
    _write_partitioned(forecasts, os.path.join(folder, "forecasts"), fmt)
    fc = forecasts.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct(*[c for c in forecasts.columns if c != "customer_id"]))).alias("forecast")
    )
    outs = outliers.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct(*[c for c in outliers.columns if c != "customer_id"]))).alias("outliers")
    )
    audit = fc.join(outs, "customer_id", "left").withColumn("outliers", F.coalesce("outliers", F.array()))
    _write_partitioned(audit, os.path.join(folder, "audit"), "json")


def publish(forecasts: DataFrame, payload_json: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Write the forecast rows of a whole run and one audit payload JSON
    record per customer as plain table sets in ``folder`` (a run's own
    output folder: no per-customer directories, which would not scale to
    millions of customers)."""
    write_results(forecasts, os.path.join(folder, "forecasts"), fmt)
    payload_json.select("payload_json").write.mode("overwrite").text(os.path.join(folder, "audit"))


def write_results(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a small result table (suite results, summaries) as one file set
    in Parquet or CSV with a header."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
