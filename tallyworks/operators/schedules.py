"""Billing schedules: split a contract's term into monthly periods and amortize its total across them.

A contract's billing day is the day of the month of its end date. Period 0 runs from the start date to the day before
the first billing date, called the anchor. One-month periods follow as long as they start before the end date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_repeat,
    col,
    concat,
    count,
    date_sub,
    datediff,
    dayofmonth,
    explode_outer,
    least,
    lit,
    sequence,
    when,
)

from tallyworks.functions.billing_dates import (
    billing_date,
    count_billing_dates_before,
    next_billing_date,
)
from tallyworks.functions.dates import days_inclusive
from tallyworks.functions.numbers import MONEY, prorate_amount
from tallyworks.operators.joins import skew_join

STATUS_OK = "ok"


def with_contract_terms(contracts: DataFrame) -> DataFrame:
    """Validate ``(start_date, end_date, total_amount)`` and add ``status``, ``anchor`` and ``period_count``.

    A status other than ``ok`` explains why there is no schedule: ``invalid_input`` for a missing value,
    ``invalid_anchor`` if the start month lacks the billing day, ``no_full_period`` if the term is too short.
    """
    start = col("start_date")
    end = col("end_date")
    anchor = col("anchor")
    is_complete = start.isNotNull() & end.isNotNull() & col("total_amount").isNotNull()
    status = (
        when(~is_complete, "invalid_input")
        .when(anchor.isNull(), "invalid_anchor")
        .when(anchor >= end, "no_full_period")
        .otherwise(STATUS_OK)
    )
    anchored_df = contracts.withColumn(
        "anchor", when(is_complete, next_billing_date(start, dayofmonth(end)))
    )
    return anchored_df.withColumns(
        {"status": status, "period_count": count_billing_dates_before(anchor, end) + 1}
    )


def with_instalments(
    df: DataFrame, first_period_days: Column, second_period_days: Column
) -> DataFrame:
    """Split ``total_amount`` over ``period_count`` periods: ``first_amount``, ``regular_amount``, ``last_amount``.

    The first period gets an equal share, prorated by its length relative to the second. The remainder is split
    evenly, and the last period absorbs the rounding difference, so the amounts sum exactly to the total.
    """
    amount = col("total_amount")
    remaining_periods = col("period_count") - 1
    remaining_amount = amount - col("first_amount")
    prorated_amount = prorate_amount(
        prorate_amount(amount, 1, col("period_count")),
        first_period_days,
        second_period_days,
    )
    return (
        df.withColumn("first_amount", when(remaining_periods > 0, prorated_amount))
        .withColumn(
            "regular_amount", prorate_amount(remaining_amount, 1, remaining_periods)
        )
        .withColumn(
            "last_amount",
            (remaining_amount - col("regular_amount") * (remaining_periods - 1)).cast(
                MONEY
            ),
        )
    )


def instalment_amount(period_index: Column) -> Column:
    """Return the amount for ``period_index``, using the columns added by ``with_instalments``."""
    return (
        when(period_index == 0, col("first_amount"))
        .when(period_index == col("period_count") - 1, col("last_amount"))
        .otherwise(col("regular_amount"))
    )


def instalment_amounts() -> Column:
    """Return all period amounts as an array, using the columns added by ``with_instalments``."""
    regular_amounts = array_repeat("regular_amount", col("period_count") - 2)
    return concat(array("first_amount"), regular_amounts, array("last_amount"))


def with_priced_terms(contracts: DataFrame) -> DataFrame:
    """Return one row per contract with the columns added by ``with_contract_terms`` and ``with_instalments``."""
    first_period_days = datediff("anchor", "start_date")
    second_period_days = datediff(add_months("anchor", 1), "anchor")
    return with_instalments(
        with_contract_terms(contracts), first_period_days, second_period_days
    )


def explode_billing_periods(terms: DataFrame) -> DataFrame:
    """Explode the output of ``with_contract_terms`` into one row per billing period.

    Adds ``period_index``, ``period_start`` and ``period_end``, which are null for contracts without an anchor.
    """
    index = col("period_index")
    anchor = col("anchor")
    periods = terms.withColumn(
        "period_index", explode_outer(sequence(lit(0), col("period_count") - 1))
    )
    capped_end = least(date_sub(billing_date(anchor, index), 1), "end_date")
    return periods.withColumns(
        {
            "period_start": when(index == 0, col("start_date")).when(
                index > 0, billing_date(anchor, index - 1)
            ),
            "period_end": when(index == 0, date_sub(anchor, 1)).when(
                index > 0, capped_end
            ),
        }
    )


def build_amortization_schedule(contracts: DataFrame) -> DataFrame:
    """Return each contract's periods with their ``amount``. Amounts are computed per contract, without a shuffle."""
    periods = explode_billing_periods(with_priced_terms(contracts)).withColumn(
        "amount", instalment_amount(col("period_index"))
    )
    return periods.select(
        *contracts.columns,
        "period_index",
        "period_start",
        "period_end",
        "amount",
        "status"
    )


def allocate_prorated(periods: DataFrame, key: str) -> DataFrame:
    """Add ``amount`` to predefined periods, such as those of an irregular calendar.

    ``periods`` must have the key, ``total_amount``, a zero-based ``period_index``, ``period_start`` and ``period_end``.
    """
    index = col("period_index")
    days = days_inclusive("period_start", "period_end")
    period_stats = periods.groupBy(key, "total_amount").agg(
        count("*").cast("int").alias("period_count"),
        F.max(when(index == 0, days)).alias("first_days"),
        F.max(when(index == 1, days)).alias("second_days"),
    )
    amounts = with_instalments(
        period_stats, col("first_days"), col("second_days")
    ).drop("total_amount")
    # Force a sort-merge join: Spark estimates exploded periods at their source contracts' size and would broadcast them.
    return skew_join(periods, amounts.hint("merge"), key).select(
        *periods.columns, instalment_amount(index).alias("amount")
    )
