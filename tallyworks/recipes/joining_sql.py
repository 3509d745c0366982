"""DuckDB SQL equivalents of the join and deduplication recipes."""

from tallyworks.plans import time_tracking_sql
from tallyworks.plans.common_sql import LIVE, lookup_subquery
from tallyworks.plans.identity_sql import CUSTOMER_PROJECTS
from tallyworks.plans.points_sql import ISSUES_WITH_STATE

ISSUES_WITH_TEAM = f"SELECT issues.id, identifier, team_key FROM issues JOIN {lookup_subquery('team')} team ON team.id = team_id"

ISSUES_OF_TEAM = f"""
SELECT id, identifier, title FROM issues WHERE team_id IN (SELECT id FROM {lookup_subquery("team")} WHERE team_key = 'CORE')
"""

ISSUES_WITH_CYCLE = f"""
SELECT issues.id, cycle_id, cycle_number, starts_at FROM issues LEFT JOIN {lookup_subquery("cycle")} cycle ON cycle.id = cycle_id
"""

ATTACHMENTS_WITH_LIVE_ISSUE = f"""
SELECT id, url, (SELECT identifier FROM issues WHERE issues.id = issue_id AND issues.{LIVE}) AS identifier
FROM attachments
"""

ENTRY_VERSIONS_ON_ISSUES = f"""
SELECT time_entries.id, rounded_hours, issues.id AS issue_id
FROM time_entries JOIN issues ON identifier = {time_tracking_sql.ISSUE_IDENTIFIER} WHERE issues.{LIVE}
"""

CUSTOMER_PROJECT_LINKS = (
    f"SELECT customer_id, linear_project_id AS project_id FROM ({CUSTOMER_PROJECTS})"
)

ISSUES_WORKED_IN_CYCLE = f"""
SELECT issue_id AS id, cycle_number, coalesce(completed_at, started_at, created_at)::DATE AS charged_on,
       (issue.state_type = 'started') IS TRUE AS in_progress
FROM ({ISSUES_WITH_STATE}) issue JOIN {lookup_subquery("cycle")} cycle ON cycle.id = cycle_id
WHERE in_progress OR charged_on BETWEEN starts_at::DATE AND ends_at::DATE
"""

NEWEST_CODE_LINKS = f"""
SELECT DISTINCT ON (issues.id) issues.id AS issue_id, code.url AS link, code.created_at AS linked_at
FROM issues LEFT JOIN (SELECT * FROM attachments WHERE {LIVE} AND source_type = 'code') code
  ON code.issue_id = issues.id
WHERE issues.{LIVE}
ORDER BY issues.id, code.created_at DESC NULLS LAST, code.id DESC
"""

CURRENT_CLIENTS = time_tracking_sql.CURRENT_CLIENTS

CURRENT_TASKS = time_tracking_sql.CURRENT_TASKS

SUBSCRIPTIONS_LAST_SEEN_ACTIVE = """
SELECT * FROM (SELECT DISTINCT ON (id) * FROM subscription_history ORDER BY id, _fivetran_start DESC)
WHERE status = 'active'
"""

NAMED_ENTRIES = f"SELECT id, client, task, spent_date, rounded_hours FROM ({time_tracking_sql.REPORTABLE_ENTRIES})"
