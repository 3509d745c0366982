"""DuckDB SQL for identity resolution from billing customers to tracker projects."""

from tallyworks.plans.common_sql import normalize_text, json_scalar
from tallyworks.plans.crm_sql import ATTRIBUTE_ELEMENTS, COMPANIES, EMAIL_ADDRESSES

IDENTITY_CHAIN_PATHS = f"""
SELECT customer.id AS customer_id, email, record_id, address.domain, company_id, company_name,
       first_sheet.linear_customer_id, second_sheet.linear_project_id, second_sheet.row_id IS NOT NULL AS complete
FROM (SELECT * FROM billing_objects WHERE kind = 'customer') customer
LEFT JOIN ({EMAIL_ADDRESSES}) address ON email_address = email
LEFT JOIN ({COMPANIES}) company ON company.domain = address.domain
LEFT JOIN (SELECT * FROM id_sheets WHERE sheet = 'company_ids') first_sheet ON attio_company_id = company_id
LEFT JOIN (SELECT * FROM id_sheets WHERE sheet = 'project_ids') second_sheet USING (linear_customer_id)
"""

CUSTOMER_PROJECTS = (
    f"SELECT * EXCLUDE (complete) FROM ({IDENTITY_CHAIN_PATHS}) WHERE complete"
)

CUSTOMER_LINKS = f"""
SELECT DISTINCT customer_id, linear_project_id AS project_id FROM ({CUSTOMER_PROJECTS}) WHERE project_id IS NOT NULL
"""

IDENTITY_CHAIN_GAPS = f"""
SELECT customer_id, stage, CASE stage WHEN 'linked' THEN reached ELSE 0 END AS projects,
       (stage = 'no_person' AND {normalize_text("email")} IN (SELECT {normalize_text("email_address")} FROM ({EMAIL_ADDRESSES})))
           IS TRUE AS fixable_email
FROM (
    SELECT customer_id, email, count(DISTINCT linear_project_id) AS reached,
           CASE WHEN coalesce(email, '') = '' THEN 'no_email' WHEN count(record_id) = 0 THEN 'no_person'
                WHEN count(company_id) = 0 THEN 'no_company' WHEN count(linear_customer_id) = 0 THEN 'no_sheet_row'
                WHEN count(linear_project_id) = 0 THEN 'no_project' ELSE 'linked' END AS stage
    FROM ({IDENTITY_CHAIN_PATHS}) GROUP BY customer_id, email
)
"""

SHADOWED_DOMAINS = f"""
SELECT domain, count(DISTINCT customer_id) AS customers, count(DISTINCT listed.record_id) AS companies,
       min(listed.record_id) AS company_id
FROM ({IDENTITY_CHAIN_PATHS}) path JOIN ({ATTRIBUTE_ELEMENTS}) listed ON {json_scalar("element", "$.domain")} = domain
WHERE path.company_id IS NULL AND singular_noun = 'Company' AND name = 'domains'
GROUP BY domain
"""
