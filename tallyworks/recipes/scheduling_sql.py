"""DuckDB SQL equivalents of the billing schedule recipes."""

from tallyworks.plans.billing_sql import (
    ANCHORED_CONTRACTS,
    BILLED_PERIODS,
    divide_half_even,
    cents_to_decimal,
)

FIRST_BILLING_DATES = (
    f"SELECT contract_id, anchor AS first_billing_date FROM ({ANCHORED_CONTRACTS})"
)

FIRST_MONTHS = """
SELECT contract_id, least((start_date + INTERVAL 1 MONTH)::DATE - 1, end_date) AS last_day,
       (last_day - start_date + 1)::INT AS days
FROM contracts WHERE start_date IS NOT NULL AND end_date IS NOT NULL
"""

DAILY_RATES = f"""
SELECT contract_id, {cents_to_decimal(divide_half_even("cents", "end_date - start_date + 1"))} AS daily_rate
FROM (SELECT *, (total_amount::DECIMAL(30, 2) * 100)::HUGEINT AS cents FROM contracts) WHERE start_date <= end_date
"""

PAYMENT_PLANS = f"""
SELECT contract_id, string_agg(amount::VARCHAR, ' ' ORDER BY period_index) AS amounts
FROM ({BILLED_PERIODS}) GROUP BY contract_id
"""

CONTRACT_PERIODS = f"SELECT contract_id, total_amount, period_index, period_start, period_end FROM ({BILLED_PERIODS})"

ALLOCATED_PERIODS = f"SELECT contract_id, period_index, amount FROM ({BILLED_PERIODS})"
