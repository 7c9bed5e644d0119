"""Free-text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Description prefixes recognised as a counterparty, tested in this order.
COUNTERPARTY_PREFIXES = ("SALARY", "RENT", "UTILITIES", "GROCERIES", "TRANSPORT", "ENTERTAINMENT")


def counterparty_token(description) -> Column:
    """Counterparty token of a description: the first known prefix the
    upper-cased text starts with, else its first whitespace-separated word,
    else ''."""
    d = F.upper(F.col(description) if isinstance(description, str) else description)
    # Unicode white space, plus the four ASCII separators str.split() also skips.
    first_word = F.regexp_extract(d, r"(?U)^[\s\x1c-\x1f]*([^\s\x1c-\x1f]+)", 1)
    expr = F.coalesce(first_word, F.lit(""))
    for prefix in reversed(COUNTERPARTY_PREFIXES):
        expr = F.when(d.startswith(prefix), F.lit(prefix)).otherwise(expr)
    return F.when(d.isNull(), F.lit("")).otherwise(expr)
