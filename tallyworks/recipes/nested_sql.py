"""DuckDB SQL equivalents of the nested JSON recipes for CRM attributes, pages and workflows."""

from tallyworks.plans.common_sql import parse_json, elements, json_scalar
from tallyworks.plans.crm_sql import ATTRIBUTE_ELEMENTS
from tallyworks.plans.exports_sql import (
    UNPIVOTED_CONTACT_EMAILS,
    EXPORT_COMPANIES,
    EXPORT_INVOICES,
    EXPORT_TASKS,
)
from tallyworks.plans.pages_sql import (
    COVER_TYPE,
    LISTED_PAGES,
    PROPERTY_COUNT,
    property_scalar,
    pages,
    title,
)
from tallyworks.plans.time_tracking_sql import ISSUE_IDENTIFIER
from tallyworks.plans.updates_sql import BOOKS
from tallyworks.plans.workflows_sql import WORKFLOW_NODES, WORKFLOWS

REFERENCED_IDENTIFIERS = (
    f"SELECT id, {ISSUE_IDENTIFIER} AS identifier FROM time_entries"
)

ATTRIBUTE_ARRAYS = f"""
SELECT record_id, name, len(items)::INT AS elements, {json_scalar("items[-1]", "$.value")} AS last_value
FROM (SELECT *, {elements(parse_json("value"))} AS items FROM record_values)
"""

RECORD_DOMAINS = f"""
SELECT record_id, {json_scalar("element", "$.domain")} AS domain FROM ({ATTRIBUTE_ELEMENTS}) WHERE name = 'domains'
"""

PEOPLE = f"""
SELECT record_id, max({json_scalar("element", "$.first_name")}) FILTER (name = 'name') AS first_name,
       max({json_scalar("element", "$.last_name")}) FILTER (name = 'name') AS last_name,
       max({json_scalar("element", "$.value")}) FILTER (name = 'job_title') AS job_title
FROM ({ATTRIBUTE_ELEMENTS}) WHERE singular_noun = 'Person' GROUP BY record_id
"""

NUMBERED_INVOICES = (
    f"SELECT * FROM ({EXPORT_INVOICES}) WHERE invoice_number IS NOT NULL"
)

TASKS_WITH_IDENTIFIER = f"SELECT * FROM ({EXPORT_TASKS}) WHERE identifier <> ''"

PROPERTY_VALUES = f"""
SELECT page_set, page_id, {property_scalar("remoteImageUrl", "url")} AS value FROM ({LISTED_PAGES})
"""

CONTACT_EMAIL_COLUMNS_AS_ROWS = UNPIVOTED_CONTACT_EMAILS

PAGE_IMAGES = f"""
SELECT page_id, coalesce({COVER_TYPE}, 'none') AS cover_type,
       coalesce({json_scalar("page", "$.icon.type")}, 'none') AS icon_type,
       {json_scalar("page", "$.icon.external.url")} AS icon_url
FROM ({LISTED_PAGES})
"""

BOOK_TITLES = f"SELECT page_id, book_title FROM ({BOOKS})"

BOOK_RECORDS = f"SELECT * EXCLUDE (listed) FROM ({BOOKS})"

COMPANY_NUMBERS = (
    f"SELECT page_id, campany_id AS company_number FROM ({EXPORT_COMPANIES})"
)

TYPED_COMPANY_FIELDS = f"""
SELECT page_id, try_cast(regexp_extract({property_scalar("ID", "unique_id.number")}, '^[0-9]{{1,9}}$') AS BIGINT) AS number,
       length({title("Company Name")})::INT AS name_length, {PROPERTY_COUNT} AS property_count
FROM {pages("companies")}
"""

INVOICES_AND_TASKS = f"({EXPORT_INVOICES}) UNION ALL BY NAME ({EXPORT_TASKS})"

FIRST_APPS = f"""
SELECT export_id, workflow_position, arg_min(app, node_position) FILTER (app <> '') AS app
FROM ({WORKFLOWS}) LEFT JOIN ({WORKFLOW_NODES}) USING (export_id, workflow_position) GROUP BY ALL
"""

NODE_KEYS = f"SELECT export_id, node_key, root_id FROM ({WORKFLOW_NODES})"
