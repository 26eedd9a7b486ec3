"""Money arithmetic that stays exact to the cent.

Line revenue is rounded to cents at the line.  Sums are taken over whole
cents as 64-bit integers and divided by 100 once at the end, so a total does
not depend on partitioning or on the order rows are added in, and equals the
exact decimal sum rounded once to a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_revenue(quantity: Column, price: Column) -> Column:
    """quantity * price, computed in double, rounded to cents with ties to even.

    The product is scaled by 100, rounded to the nearest whole number (ties to
    even) and scaled back, so 0.125 gives 0.12.  Null when price is null.
    """
    return F.rint(quantity * price * 100) / 100


def cents(amount: Column) -> Column:
    """A cent-rounded amount as a whole number of cents (null for NaN or infinity)."""
    return F.rint(amount * 100).try_cast("long")


def revenue_sum(amount: Column) -> Column:
    """Exact sum of cent-rounded amounts; null when every value is null."""
    return F.sum(cents(amount)) / 100


def revenue_sum_or_zero(amount: Column) -> Column:
    """Exact sum of cent-rounded amounts; 0 when every value is null."""
    return F.coalesce(revenue_sum(amount), F.lit(0.0))


def round_half_even(value: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even, on the scaled value."""
    scale = 10 ** places
    return F.rint(value * scale) / scale
