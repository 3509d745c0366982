"""Column expressions for monthly billing dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    dayofmonth,
    last_day,
    least,
    lit,
    month,
    pmod,
    trunc,
    when,
)

from tallyworks.functions.dates import calendar_months_between

MIN_DAYS_IN_MONTH = 28


def next_billing_date(start: Column, billing_day: Column) -> Column:
    """Return the first billing date after ``start``, or null if ``billing_day`` exceeds the length of its month."""
    same_month_date = date_add(trunc(start, "month"), billing_day - 1)
    next_date = when(same_month_date > start, same_month_date).otherwise(
        add_months(same_month_date, 1)
    )
    return when(same_month_date <= last_day(start), next_date)


def billing_date(anchor: Column, months: Column) -> Column:
    """Return the result of adding one month at a time to ``anchor``, ``months`` times.

    A short month permanently clamps the day of month: 31 January is followed by 28 February and 28 March.
    The final day is therefore the minimum over the term. Checking four offsets finds it without iterating:
    the next two months, one of which is short whenever the anchor is a 31st, and the next two Februaries,
    one of which has 28 days.
    """
    months_to_february = pmod(1 - month(anchor), lit(12)) + 1
    offsets = (lit(1), lit(2), months_to_february, months_to_february + 12)
    min_day = least(
        *[dayofmonth(add_months(anchor, least(offset, months))) for offset in offsets]
    )
    shifted_date = add_months(anchor, months)
    clamped_date = date_add(trunc(shifted_date, "month"), min_day - 1)
    return when(dayofmonth(anchor) <= MIN_DAYS_IN_MONTH, shifted_date).otherwise(
        clamped_date
    )


def count_billing_dates_before(anchor: Column, end: Column) -> Column:
    """Count the billing dates from ``anchor`` (inclusive) to ``end`` (exclusive)."""
    months = calendar_months_between(anchor, end)
    return when(anchor >= end, 0).otherwise(
        months + (billing_date(anchor, months) < end).cast("int")
    )
