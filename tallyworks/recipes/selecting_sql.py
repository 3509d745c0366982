"""DuckDB SQL equivalents of the recipes for reading, projecting, filtering, sorting and writing."""

from tallyworks.plans.common_sql import AS_OF, LIVE
from tallyworks.plans.issues_sql import ENRICHED_ISSUES
from tallyworks.plans.subscriptions_sql import VERSIONS

SUBSCRIPTION_ITEMS = """
SELECT id AS item_id, subscription_id, plan_id FROM billing_objects WHERE kind = 'subscription_item'
"""

ISSUE_TEXTS_AS_CSV = "SELECT id, title, description, estimate, created_at FROM issues"

OPEN_ISSUES_VIEW = f"""
SELECT id AS issue_id, identifier, title, due_date FROM issues WHERE {LIVE} AND completed_at IS NULL
"""

ISSUES_WITH_HEADINGS = """
SELECT identifier AS "Issue ID", title AS "Title", estimate AS "Points Assigned", due_date AS "Due On" FROM issues
"""

ENTRIES_WITH_DELAY = f"""
SELECT * EXCLUDE (_fivetran_deleted, _fivetran_synced), {LIVE} AS live,
       date_diff('microsecond', updated_at, _fivetran_synced) / 1e6 AS delay_seconds
FROM time_entries
"""

LIVE_ATTACHMENTS = f"SELECT * EXCLUDE (_fivetran_deleted) FROM attachments WHERE {LIVE}"

VERSIONS_IN_STATUS = "SELECT * FROM subscription_history WHERE status = 'past_due'"

SCHEDULED_ISSUES = f"""
SELECT id AS issue_id, state_type, cycle_id, cycle_number
FROM ({ENRICHED_ISSUES}) WHERE has_state AND (has_cycle OR state_type = 'triage')
"""

PERIODS_CONTAINING = f"""
SELECT subscription_id, status, period_start, period_end
FROM ({VERSIONS}) WHERE {AS_OF} BETWEEN period_start AND period_end
"""

ISSUES_BY_STATUS_AND_POINTS = f"""
SELECT id AS issue_id, state_name, estimate
FROM ({ENRICHED_ISSUES}) ORDER BY state_name NULLS FIRST, estimate DESC NULLS LAST, id
"""

CREATION_DAYS = """
SELECT id, created_at::DATE AS utc_day, timezone('America/New_York', timezone('UTC', created_at))::DATE AS local_day
FROM issues
"""

CHARGE_DAYS = "SELECT id, coalesce(completed_at, started_at, created_at)::DATE AS charged_on FROM issues"

LABELLED_STATUSES = """
SELECT id, _fivetran_start, CASE status WHEN 'active' THEN 'Paying' WHEN 'past_due' THEN 'Behind with payment'
                            WHEN 'trialing' THEN 'On trial' ELSE status END AS label
FROM subscription_history
"""
