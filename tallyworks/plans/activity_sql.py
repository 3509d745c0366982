"""DuckDB reference SQL for the exact counts that the sketches estimate."""

from tallyworks.plans.common_sql import LIVE
from tallyworks.plans.time_tracking_sql import ISSUE_IDENTIFIER

EXACT_ISSUES_WORKED = f"""
SELECT coalesce(month, 'all') AS period, count(*) AS row_count, count(DISTINCT {ISSUE_IDENTIFIER}) AS issue_count,
       count(DISTINCT client_id) AS client_count, count(DISTINCT user_id) AS user_count
FROM (SELECT *, strftime(spent_date, '%Y-%m') AS month FROM time_entries WHERE {LIVE} AND spent_date IS NOT NULL)
GROUP BY ROLLUP (month)
"""
