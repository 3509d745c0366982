"""DuckDB reference SQL for the billing reports. Amounts are calculated in integer cents."""

from tallyworks.plans.common_sql import AS_OF
from tallyworks.plans.identity_sql import CUSTOMER_LINKS
from tallyworks.plans.subscriptions_sql import VERSIONS
from tallyworks.plans.time_tracking_sql import PROJECT_ENTRIES


def divide_half_even(cents: str, divisor: str) -> str:
    """Return SQL that divides an integer by a positive integer, rounding half to even."""
    abs_cents = f"abs({cents})"
    double_divisor = f"(2 * ({divisor}))"
    is_tie_above_even = f"(2 * {abs_cents}) % (2 * {double_divisor}) = ({divisor})"
    return f"(sign({cents}) * ((2 * {abs_cents} + ({divisor})) // {double_divisor} - ({is_tie_above_even})::INT))"


def cents_to_decimal(cents: str, precision: int = 18) -> str:
    return f"(({cents})::DECIMAL(30, 0) * 0.01)::DECIMAL({precision}, 2)"


ANCHORED_CONTRACTS = """
SELECT *, CASE WHEN month(same_month) <> month(start_date) THEN NULL WHEN same_month > start_date THEN same_month
               ELSE (same_month + INTERVAL 1 MONTH)::DATE END AS anchor
FROM (SELECT *, start_date + (day(end_date) - day(start_date))::INT AS same_month FROM contracts)
"""

BILLING_PERIODS = f"""
WITH RECURSIVE stepped AS (
    SELECT contract_id, end_date, 0 AS period_index, start_date AS period_start, anchor - 1 AS period_end
    FROM ({ANCHORED_CONTRACTS}) WHERE anchor IS NOT NULL AND total_amount IS NOT NULL
    UNION ALL
    SELECT contract_id, end_date, period_index + 1, period_end + 1,
           least((period_end + 1 + INTERVAL 1 MONTH)::DATE - 1, end_date)
    FROM stepped WHERE period_end + 1 < end_date
)
SELECT * EXCLUDE (end_date) FROM stepped
"""

AMORTIZE = f"""
WITH sized AS (
    SELECT *, (total_amount::DECIMAL(30, 2) * 100)::HUGEINT AS cents, count(*) OVER own AS n,
           max(period_end - period_start + 1) FILTER (period_index = 0) OVER own AS first_days,
           max(period_end - period_start + 1) FILTER (period_index = 1) OVER own AS second_days
    FROM contracts LEFT JOIN ({BILLING_PERIODS}) USING (contract_id) WINDOW own AS (PARTITION BY contract_id)
), based AS (SELECT *, {divide_half_even("cents", "n")} AS base FROM sized
), opened AS (SELECT *, {divide_half_even("base * first_days", "second_days")} AS opening FROM based
), priced AS (SELECT *, {divide_half_even("cents - opening", "nullif(n - 1, 0)")} AS regular FROM opened)
SELECT contract_id, period_index, period_start, period_end,
       {cents_to_decimal('''CASE period_index WHEN 0 THEN opening WHEN n - 1 THEN cents - opening - (n - 2) * regular
                 ELSE regular END''')} AS amount,
       CASE WHEN start_date IS NULL OR end_date IS NULL OR cents IS NULL THEN 'invalid_input'
            WHEN period_index IS NULL THEN 'invalid_anchor' WHEN n = 1 THEN 'no_full_period' ELSE 'ok' END AS status
FROM priced
"""

BILLED_PERIODS = (
    f"SELECT * FROM ({AMORTIZE}) JOIN contracts USING (contract_id) WHERE status = 'ok'"
)

SHORT_FINAL_PERIODS = f"""
SELECT contract_id, customer_id, period_start, period_end, (period_end - period_start + 1)::INT AS days, amount
FROM ({BILLED_PERIODS}) WHERE period_index > 0 AND period_end + 1 < period_start + INTERVAL 1 MONTH
"""

REVENUE_BY_MONTH = f"""
SELECT *, (sum(booked - billed) OVER (ORDER BY month))::DECIMAL(28, 2) AS unbilled
FROM (
    SELECT date_trunc('month', period_start)::DATE AS month, count(DISTINCT contract_id) AS contracts,
           sum(amount)::DECIMAL(28, 2) AS billed,
           coalesce(sum(total_amount) FILTER (period_start = start_date), 0)::DECIMAL(28, 2) AS booked
    FROM ({BILLED_PERIODS}) GROUP BY ALL
)
"""

DEFERRED_REVENUE = f"""
SELECT customer_id, count(DISTINCT contract_id) AS contracts, sum(amount)::DECIMAL(28, 2) AS billed,
       {cents_to_decimal(f"sum({divide_half_even('cents * served', 'days')})", 28)} AS earned, (billed - earned)::DECIMAL(28, 2) AS deferred
FROM (
    SELECT *, (amount::DECIMAL(30, 2) * 100)::HUGEINT AS cents, period_end - period_start + 1 AS days,
           least(period_end, {AS_OF}) - period_start + 1 AS served
    FROM ({BILLED_PERIODS}) WHERE period_start <= {AS_OF}
)
GROUP BY customer_id
"""

CUSTOMER_HOURLY_RATE = f"""
WITH billings AS (
    SELECT customer_id, sum(amount)::DECIMAL(28, 2) AS billed
    FROM ({BILLED_PERIODS}) WHERE period_start <= {AS_OF} AND customer_id IS NOT NULL GROUP BY ALL
), worked AS (
    SELECT customer_id, rounded_hours
    FROM ({PROJECT_ENTRIES}) JOIN ({CUSTOMER_LINKS}) USING (project_id) WHERE spent_date <= {AS_OF}
)
SELECT customer_id, billed, coalesce(sum(rounded_hours), 0) AS hours,
       CASE WHEN hours > 0 THEN billed / hours END AS hourly_rate
FROM billings LEFT JOIN worked USING (customer_id) GROUP BY customer_id, billed
"""

UNCOVERED_HOURS = f"""
WITH cover AS (SELECT * FROM ({VERSIONS}) JOIN ({CUSTOMER_LINKS}) USING (customer_id) WHERE status = 'active')
SELECT project_id, date_trunc('month', spent_date)::DATE AS month, coalesce(sum(rounded_hours), 0) AS hours,
       count(*) FILTER (NOT covered) AS uncovered_entries,
       coalesce(sum(rounded_hours) FILTER (NOT covered), 0) AS uncovered_hours
FROM (
    SELECT *, EXISTS (SELECT 1 FROM cover WHERE cover.project_id = entry.project_id
                      AND spent_date BETWEEN period_start AND period_end) AS covered
    FROM ({PROJECT_ENTRIES}) entry WHERE spent_date IS NOT NULL
)
GROUP BY ALL
"""
