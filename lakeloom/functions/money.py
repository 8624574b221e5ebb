"""Money arithmetic: exact decimal sums, cents and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts carry two decimals; sums are exact in this type.
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revenue(c="transaction_amount") -> Column:
    """Exact two-place decimal sum of an amount column; NULLs skipped."""
    return F.sum(_col(c).cast(MONEY)).cast(MONEY_TOTAL)


def cents(c="transaction_amount") -> Column:
    """Amount in integer cents, rounded to the nearest cent."""
    return F.round(_col(c).cast(MONEY) * 100, 0).cast("bigint")


def whole_units(c="transaction_amount") -> Column:
    """Amount rounded to whole currency units, halves away from zero."""
    return F.round(_col(c).cast(MONEY), 0).cast("bigint")


def exact_mean(c="transaction_amount") -> Column:
    """Mean of a two-decimal amount from its exact decimal sum: the same value under
    any partitioning or row order (a floating-point sum depends on the order)."""
    col = _col(c)
    return (F.sum(col.cast(MONEY)).cast("double") / F.count(col)).alias("mean")
