"""Numeric aggregates and monetary arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, try_divide, when

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null when there are no values."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def is_finite(value: Column) -> Column:
    """Check whether a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def prorate_amount(
    amount: Column, numerator: Column | int, denominator: Column | int
) -> Column:
    """Compute ``amount * numerator / denominator``, rounded half-even to the nearest cent.

    The decimal quotient has a scale of 11, enough to distinguish an exact half cent from nearby values for any
    ``denominator`` below 10**8, so the result matches exact arithmetic. Returns null if ``denominator`` is 0.
    """
    quotient = try_divide(
        amount.cast(MONEY) * lit(numerator), lit(denominator).cast("decimal(10,0)")
    )
    return bround(quotient, 2).cast(MONEY)
