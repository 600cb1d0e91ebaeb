"""Monetary totals and ratios. Amounts stay decimal so that totals do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

TOTAL_TYPE = "decimal(28,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_money(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, treating null as 0."""
    return zero_if_null(amount).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum an amount, returning 0 if there are no non-null values."""
    return to_money(F.sum(amount))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column and keep its name, for combining partial aggregates."""
    return [F.sum(name).alias(name) for name in names]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0 or null."""
    return try_divide(_to_double(numerator), _to_double(denominator))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0 or null."""
    return try_divide(_to_double(numerator) * 100, _to_double(denominator))


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
