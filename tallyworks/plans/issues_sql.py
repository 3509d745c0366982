"""DuckDB SQL for the issue tracker reports."""

from tallyworks.plans.common_sql import AS_OF, LIVE, lookup_subquery

ENRICHED_ISSUES = f"""
SELECT issues.*, team.team_key, state.state_name, state.state_type, cycle.cycle_number, cycle.starts_at,
       cycle.ends_at, team.id IS NOT NULL AS has_team, state.id IS NOT NULL AS has_state,
       cycle.id IS NOT NULL AS has_cycle
FROM issues
LEFT JOIN {lookup_subquery("team")} team ON team.id = team_id
LEFT JOIN {lookup_subquery("workflow_state")} state ON state.id = state_id
LEFT JOIN {lookup_subquery("cycle")} cycle ON cycle.id = cycle_id
WHERE {LIVE}
"""

LATEST_CHAT_LINKS = f"""
SELECT DISTINCT ON (issue_id) issue_id, id AS attachment_id, url AS slack_link, created_at AS linked_at,
       count(*) OVER (PARTITION BY issue_id) AS links
FROM attachments WHERE {LIVE} AND source_type = 'slack'
ORDER BY issue_id, created_at DESC NULLS LAST, id DESC
"""

ISSUE_EXPORT = f"""
SELECT id AS issue_id, identifier, title, description, created_at, started_at, completed_at, team_key, team_id,
       state_name AS status, state_type AS status_type, cycle_id, estimate, priority_label AS priority,
       starts_at AS cycle_start, ends_at AS cycle_end, slack_link
FROM ({ENRICHED_ISSUES}) LEFT JOIN ({LATEST_CHAT_LINKS}) link ON link.issue_id = id
WHERE has_team AND has_state
"""

TEAM_CYCLE_ISSUES = f"""
SELECT id AS issue_id, created_at::DATE AS created_date, due_date, completed_at::DATE AS completed_date, created_at,
       state_name AS status, cycle_id, cycle_number, starts_at::DATE AS cycle_start_date, ends_at::DATE AS cycle_end
FROM ({ENRICHED_ISSUES})
WHERE team_key = 'CORE' AND has_state AND (has_cycle OR state_type = 'triage')
"""

CYCLE_VELOCITY = f"""
SELECT *, avg(completed_points) OVER (
              PARTITION BY team_id ORDER BY cycle_number NULLS FIRST, cycle_id ROWS 2 PRECEDING) AS rolling_points
FROM (
    SELECT team_id, cycle_id, team_key, cycle_number, count(*) AS issues,
           coalesce(sum(estimate), 0) AS planned_points,
           coalesce(sum(estimate) FILTER (completed_at::DATE <= ends_at::DATE), 0) AS completed_points
    FROM ({ENRICHED_ISSUES}) WHERE has_team AND has_cycle GROUP BY ALL
)
"""

CYCLE_BURNDOWN = f"""
WITH issue_days AS (
    SELECT *, unnest(generate_series(starts_at::DATE, ends_at::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM ({ENRICHED_ISSUES})
), judged AS (
    SELECT *, created_at::DATE <= day AS in_scope, in_scope AND coalesce(completed_at::DATE > day, true) AS remains
    FROM issue_days
)
SELECT cycle_id, day, coalesce(sum(estimate) FILTER (in_scope), 0) AS scope_points,
       coalesce(sum(estimate) FILTER (remains), 0) AS remaining_points, count(*) FILTER (remains) AS remaining_issues
FROM judged GROUP BY ALL
"""

PROJECT_BACKLOG_BY_WEEK = f"""
WITH issue_weeks AS (
    SELECT *, unnest(generate_series(DATE '2024-01-07', {AS_OF}, INTERVAL 7 DAY))::DATE AS week_end
    FROM ({ENRICHED_ISSUES}) WHERE project_id IS NOT NULL AND state_type IS DISTINCT FROM 'canceled'
)
SELECT project_id, week_end, count(*) AS open_issues, coalesce(sum(estimate), 0) AS open_points,
       count(*) FILTER (started_at::DATE <= week_end) AS in_progress, count(*) FILTER (due_date < week_end) AS overdue
FROM issue_weeks
WHERE created_at::DATE <= week_end AND coalesce(completed_at::DATE > week_end, true)
GROUP BY ALL
"""

ISSUE_LEAD_TIMES = f"""
SELECT team_id, priority, team_key, len(sorted) AS issues, sorted[(issues + 1) // 2] AS median_hours,
       sorted[(9 * issues + 9) // 10] AS p90_hours, missed_due
FROM (
    SELECT team_id, priority_label AS priority, team_key,
           list_sort(list(date_diff('microsecond', created_at, completed_at) / 3.6e9)) AS sorted,
           count(*) FILTER (completed_at::DATE > due_date) AS missed_due
    FROM ({ENRICHED_ISSUES}) WHERE has_team AND completed_at >= created_at GROUP BY ALL
)
"""

ISSUE_FLOW_BY_LOCAL_DAY = f"""
SELECT team_id, timezone('America/New_York', timezone('UTC', moment))::DATE AS day,
       count(*) FILTER (stage = 1) AS created, count(*) FILTER (stage = 2) AS started,
       count(*) FILTER (stage = 3) AS completed, coalesce(sum(estimate) FILTER (stage = 3), 0) AS completed_points
FROM (
    SELECT team_id, estimate, unnest([1, 2, 3]) AS stage, unnest([created_at, started_at, completed_at]) AS moment
    FROM issues WHERE {LIVE}
)
WHERE moment IS NOT NULL GROUP BY ALL
"""

ISSUE_TREE_POINTS = f"""
WITH RECURSIVE counted AS (
    SELECT * FROM issues WHERE {LIVE}
), below AS (
    SELECT id AS top, id, 0 AS steps FROM counted
    UNION ALL
    SELECT top, child.id, steps + 1 FROM below JOIN counted child ON child.parent_id = below.id WHERE child.id <> top
)
SELECT top AS issue_id, count(*) AS tree_issues, coalesce(sum(estimate), 0) AS tree_points,
       coalesce(sum(estimate) FILTER (completed_at IS NULL), 0) AS open_points, max(steps) AS levels
FROM below JOIN counted USING (id) GROUP BY top
"""
