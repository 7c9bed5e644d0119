"""Shared fixtures: one local Spark session and table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as _dt
import math
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="flowlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("flowlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.flowlens.output.dir", os.path.join(scratch, "tables"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def normalise(value):
    """Comparable form of a cell: maps as sorted items, arrays as tuples,
    floats rounded, NaN as None."""
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (list, tuple)):
        if value and isinstance(value[0], tuple) and len(value[0]) == 2 and not hasattr(value[0], "asDict"):
            return tuple(sorted((k, normalise(v)) for k, v in value))
        return tuple(normalise(v) for v in value)
    if hasattr(value, "tolist"):
        return normalise(value.tolist())
    if hasattr(value, "isoformat") and hasattr(value, "year") and not hasattr(value, "hour"):
        return value.isoformat()
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime().date().isoformat() if value.hour == 0 else value.isoformat()
    return value


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(normalise(r[c]) for c in columns) for r in records), key=repr)


def assert_same_rows(actual, expected, columns, rel: float = 1e-9):
    """Compare two row lists as multisets with a relative float tolerance."""
    a = rows_of(actual, columns)
    e = rows_of(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), f"{c}: {x} != {y} in {ra} vs {re_}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {ra} vs {re_}"
