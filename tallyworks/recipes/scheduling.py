"""Recipes for the individual steps of building a billing schedule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    array_join,
    col,
    date_sub,
    dayofmonth,
    least,
)

from tallyworks.functions.billing_dates import next_billing_date
from tallyworks.functions.dates import days_inclusive
from tallyworks.functions.numbers import prorate_amount
from tallyworks.operators.schedules import (
    STATUS_OK,
    allocate_prorated,
    explode_billing_periods,
    instalment_amounts,
    with_priced_terms,
    with_contract_terms,
)
from tallyworks.sources.tables import Tables


def _read_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("contracts")


def first_billing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first billing date after each contract's start, anchored to its end date's day of the month."""
    billing_date = next_billing_date(col("start_date"), dayofmonth("end_date"))
    return _read_contracts(spark, data_dir).select(
        "contract_id", billing_date.alias("first_billing_date")
    )


def first_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day and the day count of each contract's first month, capped at the contract's end date."""
    last_day = least(date_sub(add_months("start_date", 1), 1), "end_date")
    contracts = _read_contracts(spark, data_dir).dropna(
        subset=["start_date", "end_date"]
    )
    days = days_inclusive("start_date", last_day)
    return contracts.select(
        "contract_id", last_day.alias("last_day"), days.alias("days")
    )


def daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each contract's daily rate, rounded half-even to the nearest cent."""
    contracts = _read_contracts(spark, data_dir).where(
        col("start_date") <= col("end_date")
    )
    rate = prorate_amount(
        col("total_amount"), 1, days_inclusive("start_date", "end_date")
    )
    return contracts.select("contract_id", rate.alias("daily_rate"))


def payment_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each contract's instalment amounts as a space-separated string, as printed on a quote."""
    terms = with_priced_terms(_read_contracts(spark, data_dir)).where(
        col("status") == STATUS_OK
    )
    return terms.select(
        "contract_id",
        array_join(instalment_amounts().cast("array<string>"), " ").alias("amounts"),
    )


def contract_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid contract into monthly periods, with the contract total but no per-period amounts."""
    periods = explode_billing_periods(
        with_contract_terms(_read_contracts(spark, data_dir)).where(
            col("status") == STATUS_OK
        )
    )
    return periods.select(
        "contract_id", "total_amount", "period_index", "period_start", "period_end"
    )


def allocated_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each contract's total across its precomputed billing periods."""
    allocated = allocate_prorated(contract_periods(spark, data_dir), "contract_id")
    return allocated.select("contract_id", "period_index", "amount")
