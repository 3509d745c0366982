"""DuckDB SQL equivalent of the daily points snapshots."""

from tallyworks.plans.common_sql import AS_OF, lookup_subquery
from tallyworks.plans.identity_sql import CUSTOMER_LINKS
from tallyworks.plans.subscriptions_sql import VERSIONS

DAILY_POINTS_SNAPSHOTS = f"""
WITH calendar AS (
    SELECT unnest(generate_series(DATE '2024-01-01', {AS_OF}, INTERVAL 1 DAY))::DATE AS day
), standing AS (
    SELECT DISTINCT ON (day, subscription_id) day, subscription_id, customer_id, period_start, period_end, status
    FROM calendar JOIN ({VERSIONS}) ON _fivetran_start::DATE <= day
    ORDER BY day, subscription_id, _fivetran_start DESC
), active AS MATERIALIZED (
    SELECT * EXCLUDE (status) FROM standing WHERE status = 'active' AND day BETWEEN period_start AND period_end
), work AS MATERIALIZED (
    SELECT customer_id, estimate, state_type, created_at::DATE AS created_on, started_at::DATE AS started_on,
           completed_at::DATE AS completed_on
    FROM issues JOIN ({CUSTOMER_LINKS}) USING (project_id) JOIN {lookup_subquery("workflow_state")} state ON state.id = state_id
), used AS (
    SELECT day, subscription_id, count(*) AS charged, sum(estimate) AS points
    FROM active JOIN work USING (customer_id)
    WHERE created_on <= day AND (
        CASE WHEN completed_on <= day THEN completed_on WHEN started_on <= day THEN started_on ELSE created_on END
            BETWEEN period_start AND period_end
        OR started_on <= day AND (completed_on > day OR state_type = 'started'))
    GROUP BY ALL
)
SELECT active.*, coalesce(charged, 0) AS issues, coalesce(points, 0) AS points_used
FROM active LEFT JOIN used USING (day, subscription_id)
"""
