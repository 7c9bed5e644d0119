"""Parsing rules for delivered text columns.

All helpers return Spark Columns built from built-in functions; invalid text
gives null instead of an error, so they are safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as boolean true (after trim and lower-casing).
TRUE_TEXTS = ("true", "1", "yes", "y", "t")

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Exact money type: the feed carries at most six decimals, so sums in this
# type are exact and independent of summation order.
MONEY = "decimal(30,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Shape of a date written YYYY-MM-DD with a year from 0001.
DATE_PATTERN = r"^([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}$"


def strict_date(c) -> Column:
    """Date from text written exactly ``YYYY-MM-DD`` and naming a real day
    (years 0001-9999); anything else gives null."""
    s = _col(c)
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def plain_decimal(c) -> Column:
    """Double from plain decimal text; anything else (``12,50``, ``N/A``,
    blank, exponent notation) gives null."""
    s = _col(c)
    return F.when(s.rlike(PLAIN_DECIMAL_PATTERN), s.cast("double"))


def bool_text(c) -> Column:
    """True exactly when the trimmed lower-cased text is a true-word; null and
    anything else (``1.0`` included) is false."""
    return F.coalesce(F.lower(F.trim(_col(c).cast("string"))).isin(*TRUE_TEXTS), F.lit(False))


def currency_norm(c, null_as: str | None = "NAN") -> Column:
    """Currency trimmed and upper-cased; null becomes ``null_as``."""
    norm = F.upper(F.trim(_col(c)))
    return norm if null_as is None else F.coalesce(norm, F.lit(null_as))


def is_blank(c) -> Column:
    """Null or empty after trimming."""
    s = _col(c)
    return s.isNull() | (F.trim(s) == "")


def month_key(c) -> Column:
    """``YYYY-MM`` of a date column."""
    return F.date_format(_col(c), "yyyy-MM")


def exact_sum(c) -> Column:
    """Sum of amounts as a double, independent of their order.

    Amounts are added as decimals; a group with an amount or a total beyond
    their range is added as doubles instead.
    """
    amount = _col(c)
    exact = amount.try_cast(MONEY)
    whole = F.count(exact) == F.count(amount)
    return F.coalesce(F.when(whole, F.try_sum(exact).cast("double")), F.sum(amount).cast("double"))
