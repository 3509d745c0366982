"""Billing schedules, revenue, and how they relate to the hours worked."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from tallyworks import defaults
from tallyworks.functions.billing_dates import MIN_DAYS_IN_MONTH
from tallyworks.functions.dates import days_inclusive, truncate_to_month
from tallyworks.functions.numbers import MONEY_TOTAL, prorate_amount, total
from tallyworks.operators.joins import in_period, skew_join
from tallyworks.operators.schedules import STATUS_OK, build_amortization_schedule
from tallyworks.operators.spans import merge_overlapping_periods
from tallyworks.plans.identity import IdentityChain
from tallyworks.plans.subscriptions import get_active_periods
from tallyworks.plans.time_tracking import aggregate_project_hours
from tallyworks.sources.tables import Tables


def get_billed_periods(tables: Tables) -> DataFrame:
    """Return the billing periods of all contracts with a valid schedule."""
    return build_amortization_schedule(tables.read("contracts")).where(
        col("status") == STATUS_OK
    )


def compute_billed_to_date(tables: Tables, as_of: date) -> DataFrame:
    """Sum the amount ``billed`` per ``customer_id`` for periods starting on or before ``as_of``."""
    periods = get_billed_periods(tables).where(
        col("customer_id").isNotNull() & (col("period_start") <= as_of)
    )
    return periods.groupBy("customer_id").agg(F.sum("amount").alias("billed"))


def amortize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amortize each contract's total over monthly billing periods, prorating the first.

    A contract's amounts sum exactly to its total. A contract that cannot be scheduled does not fail the
    job: it produces a single row with the reason in ``status``.
    """
    schedule = build_amortization_schedule(Tables(spark, data_dir).read("contracts"))
    return schedule.select(
        "contract_id", "period_index", "period_start", "period_end", "amount", "status"
    )


def short_final_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose final period lasts a few days but is billed as a full month, for review before invoicing.

    This happens when a short month moves the billing day earlier for the rest of the term.
    """
    days = days_inclusive("period_start", "period_end")
    short_periods = get_billed_periods(Tables(spark, data_dir)).where(
        (col("period_index") > 0) & (days < MIN_DAYS_IN_MONTH)
    )
    return short_periods.select(
        "contract_id",
        "customer_id",
        "period_start",
        "period_end",
        days.alias("days"),
        "amount",
    )


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly billed contract count, billed and booked amounts, and running unbilled balance."""
    month = truncate_to_month("period_start")
    is_first_period = col("period_index") == 0
    # Only a contract's start month can contain two of its periods.
    is_first_in_month = is_first_period | (month != truncate_to_month("start_date"))
    monthly_totals = (
        get_billed_periods(Tables(spark, data_dir))
        .groupBy(month.alias("month"))
        .agg(
            count_if(is_first_in_month).alias("contracts"),
            F.sum("amount").alias("billed"),
            total("total_amount", is_first_period).alias("booked"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    unbilled = F.sum(col("booked") - col("billed")).over(Window.orderBy("month"))
    return monthly_totals.withColumn("unbilled", unbilled.cast(MONEY_TOTAL))


def deferred_revenue(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Split each customer's billings through ``as_of`` into earned and deferred revenue, prorated by day."""
    periods = get_billed_periods(Tables(spark, data_dir)).where(
        col("period_start") <= as_of
    )
    elapsed_days = days_inclusive("period_start", lit(as_of))
    period_days = days_inclusive("period_start", "period_end")
    earned = when(
        elapsed_days < period_days,
        prorate_amount(col("amount"), elapsed_days, period_days),
    ).otherwise(col("amount"))
    customer_totals = periods.groupBy("customer_id").agg(
        count_if(col("period_index") == 0).alias("contracts"),
        F.sum("amount").alias("billed"),
        F.sum(earned).alias("earned"),
    )
    return customer_totals.withColumn(
        "deferred", (col("billed") - col("earned")).cast(MONEY_TOTAL)
    )


def customer_hourly_rate(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Compute each customer's billings to date, hours worked on its projects, and effective hourly rate.

    Customers that share a project are each credited with all of its hours.
    """
    tables = Tables(spark, data_dir)
    billings = compute_billed_to_date(tables, as_of)
    project_hours = aggregate_project_hours(tables, where=col("spent_date") <= as_of)
    portfolios = IdentityChain.of(tables).portfolios()
    portfolio_projects = skew_join(portfolios.projects, project_hours, "project_id")
    portfolio_hours = portfolio_projects.groupBy("portfolio").agg(
        F.sum("hours").alias("hours")
    )
    customer_hours = skew_join(portfolios.members, portfolio_hours, "portfolio").drop(
        "portfolio"
    )
    customer_totals = billings.join(customer_hours, "customer_id", "left").withColumn(
        "hours", zeroifnull("hours")
    )
    return customer_totals.withColumn(
        "hourly_rate", when(col("hours") > 0, col("billed") / col("hours"))
    )


def uncovered_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours per project and month, and the portion worked on days not covered by any customer's subscription."""
    tables = Tables(spark, data_dir)
    daily_hours = aggregate_project_hours(
        tables, "spent_date", where=col("spent_date").isNotNull()
    )
    portfolios = IdentityChain.of(tables).portfolios()
    portfolio_coverage = merge_overlapping_periods(
        skew_join(get_active_periods(tables), portfolios.members, "customer_id"),
        "portfolio",
    )
    project_coverage = merge_overlapping_periods(
        skew_join(portfolio_coverage, portfolios.projects, "portfolio"), "project_id"
    )
    joined_df = skew_join(
        daily_hours,
        project_coverage,
        "project_id",
        "left",
        condition=in_period(col("spent_date")),
    )
    is_uncovered = col("period_start").isNull()
    return joined_df.groupBy(
        "project_id", truncate_to_month("spent_date").alias("month")
    ).agg(
        total("hours").alias("hours"),
        total("entries", is_uncovered).alias("uncovered_entries"),
        total("hours", is_uncovered).alias("uncovered_hours"),
    )
