"""DuckDB SQL equivalents of the points reports."""

from tallyworks.plans.common_sql import lookup_subquery
from tallyworks.plans.identity_sql import CUSTOMER_LINKS, CUSTOMER_PROJECTS
from tallyworks.plans.subscriptions_sql import (
    ACTIVE_SUBSCRIPTIONS,
    ITEMS,
    LATEST_CREATED_VERSIONS,
    LATEST_EFFECTIVE_VERSIONS,
    VERSIONS,
)

IN_PERIOD = "coalesce(completed_at, started_at, created_at)::DATE BETWEEN period_start AND period_end"

ISSUES_WITH_STATE = f"""
SELECT issues.id AS issue_id, issues.* EXCLUDE (id), state_name, state_type
FROM issues JOIN {lookup_subquery("workflow_state")} state ON state.id = state_id
"""


def subscription_issues_sql(current_versions_query: str) -> str:
    return f"""
    SELECT * FROM ({current_versions_query})
    JOIN ({ITEMS}) USING (subscription_id)
    JOIN ({CUSTOMER_PROJECTS}) USING (customer_id)
    JOIN ({ISSUES_WITH_STATE}) ON project_id = linear_project_id
    WHERE running AND has_product AND (state_type = 'started' OR {IN_PERIOD})
    """


POINTS_TRACKER = f"""
SELECT company_name, company_id, linear_customer_id, linear_project_id, period_start AS current_period_start,
       period_end AS current_period_end, monthly_points, identifier AS linear_issue_identifier,
       state_name AS linear_issue_status, url AS linear_issue_url, title AS linear_issue_title, estimate AS points,
       created_at::DATE AS linear_issue_created_at, started_at::DATE AS linear_issue_started_at,
       completed_at::DATE AS linear_issue_completed_at
FROM ({subscription_issues_sql(LATEST_CREATED_VERSIONS)})
"""

SUBSCRIPTION_STATUS = f"""
SELECT identifier AS "Linear Issue ID", state_name AS "Issue Status", estimate AS "Points Assigned",
       created_at::DATE AS "Created At", started_at::DATE AS "Started At", completed_at::DATE AS "Completed At"
FROM ({subscription_issues_sql(LATEST_EFFECTIVE_VERSIONS)})
ORDER BY state_name NULLS FIRST, estimate DESC NULLS LAST
"""

POINTS_BY_STATUS = f"""
SELECT "Issue Status", sum("Points Assigned") AS "Points Assigned" FROM ({SUBSCRIPTION_STATUS}) GROUP BY ALL
"""

POINTS_ALLOWANCE_USAGE = f"""
WITH active AS ({ACTIVE_SUBSCRIPTIONS}), charged AS (
    SELECT subscription_id, issue_id, estimate
    FROM active JOIN ({CUSTOMER_LINKS}) USING (customer_id) JOIN ({ISSUES_WITH_STATE}) USING (project_id)
    WHERE state_type = 'started' OR {IN_PERIOD}
)
SELECT subscription_id, customer_id, allowance, count(issue_id) AS issues, coalesce(sum(estimate), 0) AS points_used,
       allowance - points_used AS points_left, points_used > allowance AS over_allowance
FROM active LEFT JOIN charged USING (subscription_id)
GROUP BY subscription_id, customer_id, allowance
"""

POINTS_BY_BILLING_PERIOD = f"""
WITH periods AS (
    SELECT subscription_id, period_start, period_end, arg_max_null(customer_id, _fivetran_start) AS customer_id
    FROM ({VERSIONS}) WHERE status = 'active' AND period_start IS NOT NULL AND period_end IS NOT NULL GROUP BY ALL
), customer_issues AS (
    SELECT * FROM ({CUSTOMER_LINKS}) JOIN issues USING (project_id)
)
SELECT periods.*, count(issue.id) AS issues, coalesce(sum(estimate), 0) AS points
FROM periods LEFT JOIN customer_issues issue ON issue.customer_id = periods.customer_id AND {IN_PERIOD}
GROUP BY ALL
"""

POINTS_DOUBLE_COUNTING = f"""
SELECT issue_id, identifier, count(*) AS appearances, count(DISTINCT subscription_id) AS subscriptions,
       count(DISTINCT item_id) AS subscription_items, count(DISTINCT company_id) AS companies,
       estimate * (appearances - 1) AS excess_points
FROM ({subscription_issues_sql(LATEST_EFFECTIVE_VERSIONS)})
GROUP BY issue_id, identifier, estimate HAVING appearances > 1
"""
