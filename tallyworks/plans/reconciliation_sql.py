"""DuckDB SQL equivalents of the reconciliation checks on exported pages."""

from tallyworks.plans.common_sql import normalize_text, json_scalar
from tallyworks.plans.crm_sql import ATTRIBUTE_ELEMENTS, COMPANIES, EMAIL_ADDRESSES
from tallyworks.plans.exports_sql import (
    EXPORT_COMPANIES,
    EXPORT_CONTACT_EMAILS,
    EXPORT_INVOICES,
    EXPORT_MEETINGS,
    EXPORT_TASKS,
)
from tallyworks.plans.pages_sql import (
    ISO_DATE_PATTERN,
    ISO_TIME_PATTERN,
    ISO_ZONE_PATTERN,
    parse_utc_timestamp,
)

RECONCILE_TASK_PAGES = f"""
WITH matched AS (
    SELECT *, (SELECT id FROM issues WHERE id::VARCHAR = task.issue_id) AS by_id,
           (SELECT min(id) FROM issues WHERE issues.identifier = nullif(task.identifier, '')) AS by_identifier
    FROM (SELECT DISTINCT * FROM ({EXPORT_TASKS})) task
)
SELECT page_id, matched.identifier, issue_id,
       CASE WHEN by_id IS NOT NULL AND issues.identifier = nullif(matched.identifier, '') THEN 'agrees'
            WHEN by_id IS NOT NULL THEN 'identifier_differs' WHEN by_identifier IS NOT NULL THEN 'identifier_only'
            WHEN concat(matched.identifier, issue_id) = '' THEN 'blank' ELSE 'unknown' END AS finding,
       id AS matched_issue_id, issues.identifier AS current_identifier,
       CASE WHEN id IS NOT NULL THEN _fivetran_deleted IS FALSE END AS issue_live
FROM matched LEFT JOIN issues ON id = coalesce(by_id, by_identifier)
"""

MATCH_CONTACTS_TO_CRM = f"""
SELECT page_id, email_type, email, count(DISTINCT record_id) AS records, min(record_id) AS record_id,
       min(company_id) AS company_id
FROM ({EXPORT_CONTACT_EMAILS})
LEFT JOIN ({EMAIL_ADDRESSES}) ON {normalize_text("email_address")} = {normalize_text("email")}
LEFT JOIN ({COMPANIES}) company ON {normalize_text("company.domain")} = {normalize_text("regexp_extract(email, '@([^@]*)$', 1)")}
GROUP BY page_id, email_type, email
"""

MATCH_COMPANY_PAGES = rf"""
WITH sites AS (
    SELECT page_id, url, regexp_replace({normalize_text("url")}, '^(https?://)?(www\.)?', '') AS bare,
           nullif(regexp_split_to_array(bare, '[/:?#]')[1], '') AS host
    FROM ({EXPORT_COMPANIES})
), domains AS (
    SELECT record_id, {normalize_text(json_scalar("element", "$.domain"))} AS host
    FROM ({ATTRIBUTE_ELEMENTS}) WHERE singular_noun = 'Company' AND name = 'domains'
)
SELECT page_id, url, host, count(DISTINCT record_id) AS companies, min(record_id) AS company_id
FROM sites LEFT JOIN domains USING (host) GROUP BY page_id, url, host
"""

INVOICE_NUMBER_AUDIT = f"""
WITH split AS (
    SELECT page_id, string_split(trim(invoice_number, ' '), '-') AS parts FROM ({EXPORT_INVOICES})
), used AS (
    SELECT array_to_string(parts[:-2], '-') AS series, try_cast(parts[-1] AS BIGINT) AS number,
           count(DISTINCT page_id) AS pages
    FROM split WHERE page_id IS NOT NULL AND len(parts) > 1 AND regexp_full_match(parts[-1], '[0-9]{{1,9}}')
    GROUP BY ALL
)
SELECT series, number AS first_number, number AS last_number, 'duplicate' AS finding, pages FROM used WHERE pages > 1
UNION ALL
SELECT series, number + 1, lead(number) OVER (PARTITION BY series ORDER BY number) - 1 AS last_unused, 'gap', 0
FROM used QUALIFY last_unused > number
"""

MEETING_TIME_BY_WEEK = f"""
WITH timed AS (
    SELECT *, {parse_utc_timestamp("start_date")} AS starts, {parse_utc_timestamp("end_date")} AS ends,
           regexp_full_match(start_date, '{ISO_DATE_PATTERN}{ISO_TIME_PATTERN}{ISO_ZONE_PATTERN}') AS start_has_time,
           regexp_full_match(end_date, '{ISO_DATE_PATTERN}{ISO_TIME_PATTERN}{ISO_ZONE_PATTERN}') AS end_has_time
    FROM ({EXPORT_MEETINGS}) WHERE trim(event_id, ' ') <> ''
), events AS (
    SELECT DISTINCT ON (event_id) starts,
           CASE WHEN start_has_time AND end_has_time AND ends >= starts
                THEN date_diff('microsecond', starts, ends) / 6e7 END AS length
    FROM timed WHERE starts IS NOT NULL AND (start_has_time OR regexp_full_match(start_date, '{ISO_DATE_PATTERN}'))
    ORDER BY event_id, starts, length DESC NULLS LAST
)
SELECT date_trunc('week', starts)::DATE AS week_start, count(*) AS meetings, count(length) AS timed_meetings,
       coalesce(sum(length), 0) AS minutes
FROM events GROUP BY ALL
"""
