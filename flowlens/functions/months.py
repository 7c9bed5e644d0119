"""Calendar-month arithmetic on ``YYYY-MM`` keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(key) -> Column:
    """First day of the month named by a ``YYYY-MM`` key."""
    return F.to_date(F.concat(_col(key), F.lit("-01")), "yyyy-MM-dd")


def month_index(key) -> Column:
    """Months since year 0 (``year*12 + month - 1``); differences of two
    indexes count calendar months."""
    k = _col(key)
    return F.substring(k, 1, 4).cast("int") * 12 + F.substring(k, 6, 2).cast("int") - 1


def add_months_key(key, n) -> Column:
    """``YYYY-MM`` key ``n`` calendar months after ``key``."""
    n_col = F.lit(n) if isinstance(n, int) else _col(n)
    return F.date_format(F.add_months(month_start(key), n_col), "yyyy-MM")
