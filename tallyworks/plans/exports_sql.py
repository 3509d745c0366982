"""DuckDB SQL for the CSV exports."""

from tallyworks.plans.pages_sql import property_scalar, pages, rich_text, title

EXPORT_COMPANIES = f"""
SELECT page_id, {title("Company Name")} AS name, {property_scalar("Website", "url")} AS url,
       'COM-' || nullif(regexp_extract({property_scalar("ID", "unique_id.number")}, '^(-?[0-9]+)([.]0+)?$', 1), '') AS campany_id
FROM {pages("companies")}
"""

EXPORT_INVOICES = f"""SELECT page_id, {title("Invoice Number")} AS invoice_number FROM {pages("invoices")}"""

UNPIVOTED_CONTACT_EMAILS = f"""
SELECT page_id, unnest(['Primary', 'Secondary']) AS email_type,
       unnest([{property_scalar("Primary Email", "email")}, {property_scalar("Secondary Email", "email")}]) AS email
FROM {pages("contacts")}
"""

EXPORT_CONTACT_EMAILS = f"SELECT * FROM ({UNPIVOTED_CONTACT_EMAILS}) WHERE email <> ''"

EXPORT_MEETINGS = f"""
SELECT page_id, {rich_text("Google Calendar Event ID")} AS event_id,
       {property_scalar("Date", "date.start")} AS start_date, {property_scalar("Date", "date.end")} AS end_date
FROM {pages("meetings")} WHERE event_id IS NOT NULL
"""

EXPORT_TASKS = f"""
SELECT page_id, {rich_text("Issue Identifier")} AS identifier, {rich_text("Issue ID")} AS issue_id
FROM {pages("tasks")}
"""
