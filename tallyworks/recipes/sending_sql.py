"""DuckDB SQL equivalents of the write-back recipes."""

from tallyworks.plans.common_sql import parse_json
from tallyworks.plans.pages_sql import RESPONSES
from tallyworks.plans.updates_sql import (
    BOOKS,
    COVER_PAYLOAD,
    ERROR,
    OUTCOMES,
    PLANNED_UPDATES,
    TITLE_PAYLOAD,
)

TITLE_OUTCOMES = f"SELECT * FROM ({OUTCOMES}) WHERE request = 'set_title'"

BOOKS_TO_NAME = f"SELECT page_id, name, book_title FROM ({BOOKS}) WHERE coalesce(name, '') = '' AND book_title <> ''"

TITLE_REQUESTS = (
    f"SELECT page_id, {TITLE_PAYLOAD} AS payload FROM ({BOOKS}) WHERE book_title <> ''"
)

COVER_REQUESTS = (
    f"SELECT page_id, {COVER_PAYLOAD} AS payload FROM ({BOOKS}) WHERE image_url <> ''"
)

NEXT_TITLE_UPDATES = f"""
SELECT page_id, old_value, new_value FROM ({PLANNED_UPDATES}) WHERE request = 'set_title' ORDER BY listed LIMIT 10
"""

COVER_ATTEMPTS = f"""
SELECT DISTINCT page_id, payload, http_status, body
FROM ({OUTCOMES}) WHERE request = 'set_cover' AND page_id IS NOT NULL
"""

REPLAYED_CALLS = """
SELECT response_id, page_id, http_status, CASE WHEN http_status IS NULL THEN 'TimeoutError: no reply' END AS failure
FROM page_responses WHERE request IN ('set_title', 'set_cover')
"""

CHECKED_COVER_REPLIES = f"""
SELECT response_id, {ERROR} AS error, error IS NULL AS success
FROM (SELECT *, NULL AS new_value FROM ({RESPONSES})) WHERE request = 'set_cover'
"""

REPLY_COVER_PREVIEWS = f"""
SELECT response_id, left(CASE WHEN json_type(cover) = 'OBJECT' THEN json_normalize(cover) END, 1000) AS preview
FROM (SELECT *, json_extract({parse_json("body")}, '$.cover') AS cover FROM page_responses) WHERE request = 'set_cover'
"""

NAMED_BOOKS = f"SELECT page_id, new_value FROM ({TITLE_OUTCOMES}) WHERE success"

FIRST_NAMED_BOOK = f"{NAMED_BOOKS} ORDER BY listed LIMIT 1"

VERIFICATION_GATE = f"SELECT count(*) AS updates, count(*) FILTER (success) > 0 AS any_success FROM ({TITLE_OUTCOMES})"
