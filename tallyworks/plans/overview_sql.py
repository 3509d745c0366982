"""DuckDB SQL for the company overview."""

from tallyworks.plans.billing_sql import DEFERRED_REVENUE
from tallyworks.plans.common_sql import AS_OF, LIVE, lookup_subquery
from tallyworks.plans.crm_sql import COMPANIES, EMAIL_ADDRESSES
from tallyworks.plans.subscriptions_sql import ACTIVE_SUBSCRIPTIONS
from tallyworks.plans.time_tracking_sql import PROJECT_ENTRIES

COMPANY_OVERVIEW = f"""
WITH company AS MATERIALIZED ({COMPANIES}), own_customers AS (
    SELECT DISTINCT company_id, id AS customer_id
    FROM billing_objects JOIN ({EMAIL_ADDRESSES}) address ON email_address = email JOIN company USING (domain)
    WHERE kind = 'customer'
), own_projects AS (
    SELECT DISTINCT first_sheet.attio_company_id AS company_id, second_sheet.linear_project_id AS project_id
    FROM id_sheets first_sheet JOIN id_sheets second_sheet USING (linear_customer_id)
    WHERE first_sheet.sheet = 'company_ids' AND second_sheet.sheet = 'project_ids' AND project_id IS NOT NULL
), facts AS (
    SELECT company_id, customer_id FROM own_customers
    UNION ALL BY NAME SELECT company_id, project_id FROM own_projects
    UNION ALL BY NAME
    SELECT company_id, subscription_id FROM own_customers JOIN ({ACTIVE_SUBSCRIPTIONS}) USING (customer_id)
    UNION ALL BY NAME
    SELECT company_id, billed AS amount FROM own_customers JOIN ({DEFERRED_REVENUE}) USING (customer_id)
    UNION ALL BY NAME
    SELECT company_id, issues.id AS issue_id, estimate
    FROM own_projects JOIN issues USING (project_id) JOIN {lookup_subquery("workflow_state")} state ON state.id = state_id
    WHERE {LIVE} AND state_type NOT IN ('completed', 'canceled')
    UNION ALL BY NAME
    SELECT company_id, rounded_hours
    FROM own_projects JOIN ({PROJECT_ENTRIES}) USING (project_id) WHERE spent_date <= {AS_OF}
)
SELECT company_id, company_name, count(customer_id) AS customers, count(project_id) AS projects,
       count(subscription_id) AS subscriptions, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS billed,
       count(issue_id) AS open_issues, coalesce(sum(estimate), 0) AS open_points,
       coalesce(sum(rounded_hours), 0) AS hours
FROM company LEFT JOIN facts USING (company_id) GROUP BY company_id, company_name
"""
