"""Exact money arithmetic and half-away-from-zero rounding of ratios.

Money is ``decimal(18,2)`` per item and ``decimal(38,2)`` in totals, so sums
do not depend on how rows are spread over partitions.  Ratios shown with two
decimals are computed on integers and rounded once, so no intermediate
floating-point or truncated decimal step can move a value across a rounding
boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schemas import MONEY_TOTAL

WHOLE = "decimal(38,0)"


def money_total(amount: Column) -> Column:
    """An amount as ``decimal(38,2)``."""
    return amount.cast(MONEY_TOTAL)


def cents(amount: Column) -> Column:
    """A two-decimal amount as a whole number of hundredths."""
    return (amount.cast(MONEY_TOTAL) * F.lit(100)).cast(WHOLE)


def ratio2(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to two decimals.

    Both arguments must be integral (counts, units, or money in cents).  The
    result is a double, NULL when the denominator is 0 or NULL.  It uses
    round(|n| / |d|, 2) = ((200 |n| + |d|) div (2 |d|)) / 100, where the
    integer quotient is taken exactly as (a - a mod b) / b.
    """
    n = numerator.cast(WHOLE)
    d = denominator.cast(WHOLE)
    a = F.abs(n) * F.lit(200) + F.abs(d)
    b = F.when(d == 0, F.lit(1).cast(WHOLE)).otherwise(F.abs(d) * F.lit(2))
    quotient = ((a - a % b) / b).cast(WHOLE)
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    # Dividing by 100 is exact in decimal; converting once to double then
    # gives the nearest double even beyond 2^53 hundredths.
    return F.when(d != 0, (signed / F.lit(100)).cast("double"))


def price_text(price: Column) -> Column:
    """A two-decimal price printed the way Python prints a float.

    That is the shortest decimal with at least one digit after the point:
    900.00 gives ``900.0``, 900.10 gives ``900.1`` and 1299.99 stays as is.
    NULL prints as ``None``.
    """
    text = price.cast(MONEY_TOTAL).cast("string")
    trimmed = F.regexp_replace(text, r"(\.[0-9])0$", "$1")
    return F.coalesce(trimmed, F.lit("None"))


def value_text(value: Column) -> Column:
    """An integer or text value as the shop's change log prints it (NULL is None)."""
    return F.coalesce(value.cast("string"), F.lit("None"))
