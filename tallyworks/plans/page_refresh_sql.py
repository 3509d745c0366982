"""DuckDB SQL for the counts returned by the page export refresh."""

from tallyworks.plans import exports_sql
from tallyworks.plans.pages_sql import CURSOR_CHAIN_CHECK, RESPONSES, pages


def export_counts_sql(output_name: str, page_set: str, export_query: str) -> str:
    page_set_filter = f"request = 'query' AND page_set = '{page_set}'"
    return f"""
    SELECT '{output_name}' AS output_name, '{page_set}' AS page_set, (SELECT count(*) FROM {pages(page_set)}) AS listed_pages,
           count(*) AS row_count, count(DISTINCT page_id) AS exported_pages,
           (SELECT count(*) FROM ({RESPONSES}) WHERE {page_set_filter} AND page IS NULL) AS unreadable_responses,
           (SELECT count(DISTINCT pull_id) FROM page_responses JOIN broken USING (pull_id) WHERE {page_set_filter})
               AS incomplete_pulls
    FROM ({export_query})
    """


REFRESH_PAGE_EXPORTS = f"""
WITH broken AS MATERIALIZED (SELECT pull_id FROM ({CURSOR_CHAIN_CHECK}) WHERE NOT complete)
{export_counts_sql("export_companies", "companies", exports_sql.EXPORT_COMPANIES)}
UNION ALL {export_counts_sql("export_invoices", "invoices", exports_sql.EXPORT_INVOICES)}
UNION ALL {export_counts_sql("export_contact_emails", "contacts", exports_sql.EXPORT_CONTACT_EMAILS)}
UNION ALL {export_counts_sql("export_meetings", "meetings", exports_sql.EXPORT_MEETINGS)}
UNION ALL {export_counts_sql("export_tasks", "tasks", exports_sql.EXPORT_TASKS)}
"""
