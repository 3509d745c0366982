import calendar
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from tallyworks.functions.billing_dates import billing_date
from tallyworks.plans.billing import amortize
from tallyworks.plans.billing_sql import AMORTIZE
from tallyworks.recipes.scheduling import allocated_periods
from tallyworks.recipes.scheduling_sql import ALLOCATED_PERIODS
from tallyworks.session import scoped_settings
from tests.support import assert_matches_sql, get_physical_plan, collect_rows


def make_contract(start, end, amount, contract_id=1):
    dates = {
        "start_date": date.fromisoformat(start),
        "end_date": date.fromisoformat(end),
    }
    return {
        "contract_id": contract_id,
        **dates,
        "total_amount": amount and Decimal(amount),
    }


@pytest.mark.parametrize(
    ("terms", "start_days", "last_day", "amounts"),
    [
        (
            ("2025-05-29", "2026-03-27", "102.91"),
            [29] + [27] * 9,
            "2026-03-26",
            ["9.95", *["10.33"] * 8, "10.32"],
        ),
        (
            ("2025-01-15", "2025-04-30", "500.00"),
            [15, 30, 28, 28, 28],
            "2025-04-30",
            ["51.72", *["112.07"] * 4],
        ),
        (
            ("2025-01-10", "2025-04-10", "840.00"),
            [10, 10, 10],
            "2025-04-09",
            ["310.00", "265.00", "265.00"],
        ),
        (
            ("2025-01-10", "2025-04-10", "300.00"),
            [10, 10, 10],
            "2025-04-09",
            ["110.71", "94.64", "94.65"],
        ),
    ],
    ids=[
        "ordinary",
        "february pulls the day back",
        "first period is longer",
        "half a cent",
    ],
)
def test_amortize_returns_expected_schedule(
    spark, tables, terms, start_days, last_day, amounts
):
    periods = sorted(
        amortize(spark, tables(contracts=[make_contract(*terms)])).collect()
    )
    assert [period.period_start.day for period in periods] == start_days
    assert str(periods[-1].period_end) == last_day
    assert [str(period.amount) for period in periods] == amounts


def test_invalid_contracts_produce_status_rows(spark, tables):
    contracts = [
        make_contract("2025-03-05", "2025-03-20", "50.00", 1),
        make_contract("2025-03-05", "2024-01-02", "50.00", 2),
        make_contract("2025-02-10", "2025-05-31", "90.00", 3),
        make_contract("2025-02-10", "2025-05-31", None, 4),
    ]
    assert sorted(collect_rows(amortize(spark, tables(contracts=contracts)))) == [
        (1, 0, date(2025, 3, 5), date(2025, 3, 19), None, "no_full_period"),
        (2, 0, date(2025, 3, 5), date(2025, 4, 1), None, "no_full_period"),
        (3, None, None, None, None, "invalid_anchor"),
        (4, None, None, None, None, "invalid_input"),
    ]


def test_billing_date_matches_iterative_month_addition(spark):
    def add_one_month(day):
        year, month = divmod(day.year * 12 + day.month, 12)
        return date(
            year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1])
        )

    years = (2023, 2024, 2099, 2100)
    anchors = [
        date(year, 1, 1) + timedelta(days=offset)
        for year in years
        for offset in range(366)
    ]
    dates_col = transform(
        sequence(lit(0), lit(40)), lambda months: billing_date(col("anchor"), months)
    )
    df = spark.createDataFrame([(anchor,) for anchor in anchors], "anchor date").select(
        "anchor", dates_col
    )
    for anchor, billing_dates in df.collect():
        assert billing_dates == [anchor, *map(add_one_month, billing_dates[:-1])]


def test_month_end_terms_match_recursive_sql(spark, tables):
    days = [date(2023, 12, 1) + timedelta(days=offset) for offset in range(490)]
    boundary_dates = [str(day) for day in days if day.day >= 28 or day.day == 1]
    terms = [(start, end) for start in boundary_dates for end in boundary_dates]
    data_dir = tables(
        contracts=[
            make_contract(*term, f"{key}.{key % 97:02}", key)
            for key, term in enumerate(terms)
        ]
    )
    assert_matches_sql(amortize(spark, data_dir), data_dir, AMORTIZE)


def test_periods_are_contiguous_and_sum_to_contract_total(spark, messy_rows, messy_dir):
    schedules = defaultdict(list)
    for period in sorted(amortize(spark, messy_dir).where("status = 'ok'").collect()):
        schedules[period.contract_id].append(period)
    assert len(schedules) > 100
    for contract in messy_rows["contracts"]:
        if periods := schedules.get(contract["contract_id"]):
            assert sum(period.amount for period in periods) == contract["total_amount"]
            assert periods[0].period_start == contract["start_date"]
            assert all(
                prev.period_end + timedelta(days=1) == curr.period_start
                for prev, curr in pairwise(periods)
            )


def test_amortize_does_not_shuffle(spark, messy_dir):
    assert "Exchange" not in get_physical_plan(amortize(spark, messy_dir))


def test_periods_are_not_broadcast_even_when_contracts_file_is_small(spark, tables):
    data_dir = tables(
        contracts=[
            make_contract("2025-01-15", "2035-01-10", f"{key}.07", key)
            for key in range(50)
        ]
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        allocated_df = allocated_periods(spark, data_dir)
        assert_matches_sql(allocated_df, data_dir, ALLOCATED_PERIODS)
    assert "Broadcast" not in get_physical_plan(allocated_df)
