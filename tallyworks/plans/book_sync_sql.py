"""DuckDB reference SQL for the verdicts of a book page sync that replays logged responses."""

from tallyworks.plans.pages_sql import COVER_URL, NAME, RESPONSES
from tallyworks.plans.updates_sql import BOOKS, OUTCOMES

SYNC_BOOK_PAGES = f"""
WITH sent AS MATERIALIZED (
    SELECT request, page_id, new_value, error, (received_at, response_id) AS replied
    FROM ({OUTCOMES}) JOIN (SELECT page_id, max(listed) AS listed FROM ({BOOKS}) GROUP BY ALL) USING (page_id, listed)
), reads AS MATERIALIZED (
    SELECT page_id AS read_id, (received_at, response_id) AS answered, page
    FROM ({RESPONSES}) WHERE request = 'get_page'
)
SELECT request, page_id, new_value, error, if(request = 'set_title', {NAME}, {COVER_URL}) AS observed,
       CASE WHEN error IS NOT NULL THEN 'failed' WHEN page IS NULL THEN 'unread'
            WHEN observed = new_value THEN 'confirmed' ELSE 'differs' END AS verdict
FROM sent LEFT JOIN reads ON read_id = page_id AND answered > replied AND error IS NULL
QUALIFY row_number() OVER (PARTITION BY request, page_id ORDER BY answered) = 1
"""
