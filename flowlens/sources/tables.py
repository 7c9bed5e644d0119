"""Reading the input tables and locating shared storage."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "bank_tx",
    "contract_ref",
    "customer_profile",
    "client_upload",
    "monthly_ledger",
    "exog_monthly",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the
    SparkContext) and makes it the context's checkpoint folder.  Iterative
    jobs cut lineage there, so on a cluster it must be storage every
    executor sees: without one the call raises.  Only a local-mode session,
    whose executors share one machine, gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="flowlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for tables written by the registered jobs.

    ``spark.flowlens.output.dir`` when set, else a folder beside the shared
    checkpoint folder.
    """
    configured = spark.conf.get("spark.flowlens.output.dir", None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "flowlens-tables")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job."""
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def named_folder(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Folder of a table that outlasts a run, one for each input folder."""
    source = hashlib.sha256(str(tables_dir).rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), f"{name}-of-{source}")


def table_versions(spark: SparkSession, tables_dir: str) -> tuple:
    """Size and modification time of each input table, to notice new deliveries."""
    found = []
    for name in TABLE_NAMES:
        path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(tables_dir, f"{name}.parquet"))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            parts = files.listStatus(path)
            found.append((name, len(parts), sum(p.getLen() for p in parts), max((p.getModificationTime() for p in parts), default=0)))
    return tuple(found)


# Stage tables written while stages_removed() is active, innermost last.
_open_stages: list[list[str]] = []


@contextmanager
def stages_removed(spark: SparkSession) -> Iterator[None]:
    """Delete the stage tables that :func:`materialise` writes inside this block when it ends."""
    _open_stages.append([])
    try:
        yield
    finally:
        delete_written(spark, _open_stages.pop())


def materialise(df: DataFrame, name: str = "stage", outlast: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet into a new folder under the shared
    checkpoint folder and return the table read back.

    This cuts lineage like ``checkpoint()`` but computes the plan once (an
    eager checkpoint of an uncached plan computes it twice), and the files
    live where every executor can read them.  With ``outlast`` the table
    survives the innermost :func:`stages_removed` block and goes with the next.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "flowlens-stages", f"{name}-{uuid.uuid4().hex[:12]}")
    owners = _open_stages[:-1] if outlast else _open_stages
    if owners:
        owners[-1].append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it takes it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system it names."""
    files, jvm_path = file_system(spark, path)
    return files.exists(jvm_path)


def delete_written(spark: SparkSession, paths: Iterable[str]) -> None:
    """Delete folders that the caller wrote itself in this process."""
    for path in paths:
        files, jvm_path = file_system(spark, path)
        files.delete(jvm_path, True)
