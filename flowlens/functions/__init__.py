"""Column-expression helpers: built-in Spark expressions only, so they stay
inside whole-stage code generation."""

from flowlens.functions.parsing import (
    bool_text,
    currency_norm,
    is_blank,
    month_key,
    plain_decimal,
    strict_date,
)
from flowlens.functions.months import add_months_key, month_index, month_start
from flowlens.functions.text import counterparty_token

__all__ = [
    "bool_text",
    "currency_norm",
    "is_blank",
    "month_key",
    "plain_decimal",
    "strict_date",
    "add_months_key",
    "month_index",
    "month_start",
    "counterparty_token",
]
