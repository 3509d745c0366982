"""The time tracking reports as DuckDB SQL."""

from tallyworks.plans.common_sql import (
    LIVE,
    NEWEST_FIRST,
    parse_json,
    lookup_subquery,
    json_scalar,
)

ISSUE_IDENTIFIER = json_scalar(parse_json("external_reference"), "$.id")

CURRENT_TASKS = f"""
SELECT id AS task_id, name AS task FROM time_names WHERE kind = 'task' AND {LIVE}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1
"""

CURRENT_CLIENTS = f"""
SELECT id AS client_id, name AS client FROM time_names WHERE kind = 'client'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1
"""

CURRENT_ENTRIES = f"""
SELECT *, {ISSUE_IDENTIFIER} AS identifier FROM time_entries WHERE {LIVE}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1
"""

REPORTABLE_ENTRIES = f"""
SELECT *, {ISSUE_IDENTIFIER} AS identifier
FROM time_entries JOIN ({CURRENT_TASKS}) USING (task_id) JOIN ({CURRENT_CLIENTS}) USING (client_id)
WHERE {LIVE}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1
"""

PROJECT_ENTRIES = f"""
SELECT entry.*, issue.project_id
FROM ({CURRENT_ENTRIES}) entry
JOIN (SELECT * FROM issues WHERE {LIVE} QUALIFY id = min(id) OVER (PARTITION BY identifier)) issue USING (identifier)
WHERE issue.project_id IS NOT NULL
"""

HOURS_SPENT = f"""
SELECT entry.id AS time_entry_id, client, task, rounded_hours, entry.identifier AS linear_identifier, estimate,
       title, state_name AS issue_status, created_at::DATE AS issue_created, started_at::DATE AS issue_started,
       completed_at::DATE AS issue_completed
FROM ({REPORTABLE_ENTRIES}) entry
LEFT JOIN (SELECT * FROM issues WHERE {LIVE}) issue USING (identifier)
LEFT JOIN {lookup_subquery("workflow_state")} state ON state.id = issue.state_id
"""

CURRENT_TIME_NAMES = f"""
SELECT kind, id, name, updated_at, versions
FROM (SELECT *, count(*) OVER (PARTITION BY kind, id) AS versions FROM (SELECT DISTINCT * FROM time_names))
WHERE kind = 'client' OR (kind = 'task' AND {LIVE})
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY {NEWEST_FIRST}) = 1
"""

STALE_ENTRY_AUDIT = f"""
WITH judged AS (
    SELECT *, CASE WHEN _fivetran_deleted THEN 'deleted'
                   WHEN _fivetran_deleted IS NULL THEN 'null_flag'
                   WHEN (task_id IN (SELECT task_id FROM ({CURRENT_TASKS}))) IS NOT TRUE THEN 'unknown_task'
                   WHEN (client_id IN (SELECT client_id FROM ({CURRENT_CLIENTS}))) IS NOT TRUE THEN 'unknown_client'
              END AS fault
    FROM time_entries
), newest AS (
    SELECT DISTINCT ON (id) * FROM judged ORDER BY id, {NEWEST_FIRST}
), shown AS (
    SELECT DISTINCT ON (id) * FROM judged WHERE fault IS NULL ORDER BY id, {NEWEST_FIRST}
)
SELECT newest.id AS time_entry_id, newest.fault AS reason, newest.rounded_hours AS newest_hours,
       shown.id IS NOT NULL AS reported, shown.rounded_hours AS reported_hours
FROM newest LEFT JOIN shown ON shown.id = newest.id
WHERE newest.fault IS NOT NULL
"""

DOUBLED_HOURS = f"""
SELECT linear_identifier AS identifier, max(times) AS issues, count(*) AS entries,
       coalesce(sum(rounded_hours), 0) AS hours, coalesce(sum(rounded_hours * (times - 1)), 0) AS excess_hours
FROM (SELECT time_entry_id, linear_identifier, rounded_hours, count(*) AS times FROM ({HOURS_SPENT}) GROUP BY ALL)
WHERE times > 1 GROUP BY ALL
"""

CLIENT_HOURS_ROLLUP = f"""
SELECT CASE grouping(client_id, month, task) WHEN 0 THEN 'task' WHEN 1 THEN 'month' WHEN 3 THEN 'client'
       ELSE 'total' END AS level,
       client_id, month, task, client, count(*) AS entries, sum(coalesce(rounded_hours, 0)) AS hours
FROM (SELECT *, date_trunc('month', spent_date)::DATE AS month FROM ({REPORTABLE_ENTRIES}))
GROUP BY GROUPING SETS ((client_id, client, month, task), (client_id, client, month), (client_id, client), ())
HAVING count(*) > 0
"""

ISSUE_HOURS_VS_ESTIMATE = f"""
SELECT issue.id AS issue_id, issue.identifier, estimate, count(entry.id) AS entries,
       count(DISTINCT user_id) AS people, coalesce(sum(rounded_hours), 0) AS hours,
       min(spent_date) AS first_day, max(spent_date) AS last_day,
       CASE WHEN estimate > 0 THEN hours / estimate END AS hours_per_point
FROM (SELECT * FROM issues WHERE {LIVE}) issue LEFT JOIN ({CURRENT_ENTRIES}) entry USING (identifier)
GROUP BY issue.id, issue.identifier, estimate
"""

UNLINKED_HOURS = f"""
SELECT client_id, link_state, count(*) AS entries, sum(coalesce(rounded_hours, 0)) AS hours
FROM (
    SELECT *, CASE WHEN coalesce(external_reference, '') = '' THEN 'no_reference'
                   WHEN identifier IS NULL THEN 'no_id'
                   WHEN identifier IN (SELECT identifier FROM issues WHERE {LIVE}) THEN 'linked'
                   WHEN identifier IN (SELECT identifier FROM issues) THEN 'issue_not_live'
                   WHEN upper(trim(identifier, ' ')) IN (SELECT upper(trim(identifier, ' ')) FROM issues)
                       THEN 'misspelt'
                   ELSE 'unknown_issue' END AS link_state
    FROM ({CURRENT_ENTRIES})
)
GROUP BY ALL
"""

RESTATED_HOURS = f"""
WITH versions AS (
    SELECT *, date_trunc('month', spent_date)::DATE AS month FROM time_entries WHERE {LIVE}
), at_close AS (
    SELECT versions.*, closed.month AS closed_month
    FROM versions JOIN (SELECT DISTINCT id, month FROM versions) closed
      ON closed.id = versions.id AND _fivetran_synced < closed.month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY versions.id, closed.month ORDER BY {NEWEST_FIRST}) = 1
), both_views AS (
    SELECT client_id, month, rounded_hours AS was, 0 AS now FROM at_close WHERE month = closed_month
    UNION ALL
    SELECT client_id, date_trunc('month', spent_date)::DATE, 0, rounded_hours
    FROM ({CURRENT_ENTRIES}) WHERE spent_date IS NOT NULL
)
SELECT client_id, month, coalesce(sum(was), 0) AS hours_at_close, coalesce(sum(now), 0) AS hours_now,
       hours_now - hours_at_close AS restated
FROM both_views GROUP BY client_id, month
"""

WEEKLY_USER_HOURS = f"""
WITH entries AS (
    SELECT user_id, client_id, spent_date, date_trunc('week', spent_date)::DATE AS week_start,
           coalesce(rounded_hours, 0) AS hours
    FROM ({CURRENT_ENTRIES}) WHERE user_id IS NOT NULL AND spent_date IS NOT NULL
), weeks AS (
    SELECT user_id, week_start, sum(hours) AS hours, count(DISTINCT spent_date) AS days_worked
    FROM entries GROUP BY ALL
), main AS (
    SELECT user_id, week_start, client_id AS main_client_id FROM entries WHERE client_id IS NOT NULL
    GROUP BY user_id, week_start, client_id
    QUALIFY row_number() OVER (PARTITION BY user_id, week_start ORDER BY sum(hours) DESC, client_id) = 1
)
SELECT weeks.*,
       (SELECT sum(hours) / 4 FROM weeks recent WHERE recent.user_id = weeks.user_id
           AND weeks.week_start - recent.week_start BETWEEN 0 AND 21) AS four_week_average,
       main_client_id
FROM weeks LEFT JOIN main USING (user_id, week_start)
"""
