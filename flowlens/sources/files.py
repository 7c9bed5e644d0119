"""Reading transaction and contract files in any column layout.

Files are read with every column as text (no schema inference, so amounts
like ``12,50`` or dates like ``31/02/2023`` reach the row rules instead of
failing the read).  Column names are mapped to the standard schema on the
driver from the header alone (known aliases, then snake case), and columns a
layout lacks are added with their defaults, so later jobs never branch on
column presence:

* ``customer_id`` absent: the given value, else the row's ``account_id``;
* ``direction`` absent: ``CREDIT`` for amounts >= 0, else ``DEBIT``;
* ``is_variable_amount`` absent: false; other optional columns: null.

The result has the delivered-feed layout that :func:`flowlens.sources.feed.clean_feed`
takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.parsing import plain_decimal
from flowlens.sources.feed import CLEAN_COLUMNS
from flowlens.sources.upload import CONTRACT_ALIASES, TRANSACTION_ALIASES, standard_names

FEED_TEXT_COLUMNS = CLEAN_COLUMNS[:16]


def _read_text(spark: SparkSession, path: str, fmt: str, null_value: str | None = None) -> DataFrame:
    if fmt == "csv":
        reader = spark.read.option("header", "true").option("inferSchema", "false")
        if null_value is not None:
            # CSV cannot tell an empty text from a missing one unless the
            # file marks nulls; with a marker, empty fields stay ''.
            reader = reader.option("nullValue", null_value).option("emptyValue", "")
        return reader.csv(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "json":
        return spark.read.option("primitivesAsString", "true").json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def delivery_order(raw: DataFrame, shift: int = 33) -> DataFrame:
    """``raw`` (read from files) with ``ingest_seq``: lines in order within a
    file, files by modification time, then by path.

    A large file is read in blocks by several tasks.  The blocks are ranked,
    one row each; a line's number is its block's rank followed by its place in the task.
    """
    block = ("file_modification_time", "file_path", "file_block_start")
    names = [f"_{name}" for name in block]
    lines = raw.select("*", *(F.col(f"_metadata.{name}").alias(alias) for name, alias in zip(block, names)))
    ranks = lines.select(*names).distinct().withColumn("_rank", F.row_number().over(Window.orderBy(*names)) - 1)
    place = F.monotonically_increasing_id().bitwiseAND((1 << shift) - 1)
    numbered = lines.withColumn("_place", place).join(ranks, names)
    return numbered.withColumn("ingest_seq", F.shiftleft(F.col("_rank").cast("bigint"), shift) + F.col("_place")).drop(*names, "_rank", "_place")


def read_transactions(
    spark: SparkSession,
    path: str,
    fmt: str = "csv",
    customer_id: str | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """A transaction file as a delivered feed (text columns, ``ingest_seq``
    and ``ingest_ts``).  ``null_value`` is the CSV text that marks a missing
    value, when the file uses one."""
    raw = _read_text(spark, path, fmt, null_value)
    if "ingest_seq" not in standard_names(raw.columns, TRANSACTION_ALIASES).values():
        raw = delivery_order(raw)
    mapping = standard_names(raw.columns, TRANSACTION_ALIASES)
    df = raw.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])
    present = set(df.columns)
    if "customer_id" not in present:
        df = df.withColumn("customer_id", F.lit(customer_id) if customer_id else F.col("account_id"))
    if "direction" not in present:
        df = df.withColumn(
            "direction", F.when(plain_decimal("amount") >= 0, "CREDIT").when(plain_decimal("amount") < 0, "DEBIT")
        )
    if "is_variable_amount" not in present:
        df = df.withColumn("is_variable_amount", F.lit("false"))
    for name in FEED_TEXT_COLUMNS:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    if "ingest_ts" not in df.columns:
        df = df.withColumn("ingest_ts", F.current_timestamp())
    return df.select(
        *[F.col(c).cast("string").alias(c) for c in FEED_TEXT_COLUMNS],
        F.col("ingest_seq").cast("long").alias("ingest_seq"),
        F.col("ingest_ts").cast("timestamp").alias("ingest_ts"),
    )


CONTRACT_FIELDS = (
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


def read_contracts(spark: SparkSession, path: str, fmt: str = "csv", null_value: str | None = None) -> DataFrame:
    """A contract file in the contract-feed layout with typed columns."""
    raw = _read_text(spark, path, fmt, null_value)
    mapping = standard_names(raw.columns, CONTRACT_ALIASES)
    df = raw.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])
    for name in CONTRACT_FIELDS:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    return df.select(
        F.col("counterparty_key").cast("string"),
        F.col("customer_id").cast("string"),
        F.col("display_name").cast("string"),
        F.col("contract_type").cast("string"),
        plain_decimal(F.col("contractual_amount").cast("string")).alias("contractual_amount"),
        F.col("recurrence_end_date").cast("string").try_cast("date").alias("recurrence_end_date"),
        F.lower(F.trim(F.col("is_variable_amount").cast("string"))).isin("true", "1", "yes", "y", "t").alias(
            "is_variable_amount"
        ),
        F.col("category_override").cast("string"),
        F.col("updated_at").cast("string").try_cast("timestamp").alias("updated_at"),
    )
