"""DuckDB SQL for the models' training and scoring populations and their ground-truth labels."""

from tallyworks.plans.common_sql import LIVE
from tallyworks.plans.time_tracking_sql import CURRENT_ENTRIES, CURRENT_TASKS

CUTOFF = "DATE '2025-04-01'"

ISSUE_TRAIN_TEST_SPLIT = f"""
SELECT id AS issue_id, estimate, created_at < {CUTOFF} AND estimate IS NOT NULL AS trains FROM issues WHERE {LIVE}
"""

ENTRIES_WITH_NOTES = f"""
SELECT id AS time_entry_id, task, (task IS NOT NULL AND spent_date < {CUTOFF}) IS TRUE AS trains
FROM ({CURRENT_ENTRIES}) LEFT JOIN ({CURRENT_TASKS}) USING (task_id) WHERE notes <> ''
"""

RUNNING_SUBSCRIPTIONS = f"""
SELECT id AS subscription_id, bool_or(status = 'canceled' AND _fivetran_start < DATE '2025-07-01') IS TRUE AS canceled
FROM subscription_history GROUP BY id
HAVING min(_fivetran_start) < {CUTOFF} AND bool_or(status = 'canceled' AND _fivetran_start < {CUTOFF}) IS NOT TRUE
"""

CLIENT_MONTHS = f"""
SELECT client_id, coalesce(sum(rounded_hours) FILTER (month = '2025-05'), 0) AS last_month_hours,
       coalesce(sum(rounded_hours) FILTER (month = '2025-06'), 0) AS actual_hours
FROM (SELECT *, strftime(spent_date, '%Y-%m') AS month FROM ({CURRENT_ENTRIES}))
WHERE client_id IS NOT NULL GROUP BY client_id HAVING min(month) < '2025-06'
"""
