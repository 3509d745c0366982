"""The expected write-back results when replaying the response log, as DuckDB SQL."""

from tallyworks.plans.pages_sql import (
    COVER_TYPE,
    COVER_URL,
    NAME,
    RESPONSES,
    property_scalar,
    pages,
    rich_text,
    title,
)

BOOKS = f"""
SELECT page_id, (received_at, response_id, position) AS listed, {NAME} AS name, {COVER_URL} AS cover_url,
       CASE WHEN json_array_length(page, '$.properties.bookTitle.rich_text') > 0 THEN {rich_text("bookTitle")}
            ELSE {title("bookTitle")} END AS book_title,
       {property_scalar("remoteImageUrl", "url")} AS image_url
FROM {pages("books")}
"""

TITLE_PAYLOAD = """
'{"properties":{"Name":{"title":[{"type":"text","text":{"content":' || to_json(book_title) || '}}]}}}'
"""

COVER_PAYLOAD = """'{"cover":{"type":"external","external":{"url":' || to_json(image_url) || '}}}'"""

PLANNED_UPDATES = f"""
SELECT 'set_title' AS request, page_id, listed, name AS old_value, book_title AS new_value, {TITLE_PAYLOAD} AS payload
FROM ({BOOKS}) WHERE coalesce(name, '') = '' AND book_title <> ''
UNION ALL
SELECT 'set_cover', page_id, listed, cover_url, image_url, {COVER_PAYLOAD} FROM ({BOOKS}) WHERE image_url <> ''
"""

ERROR = f"""
CASE WHEN http_status IS NULL THEN 'No response' WHEN http_status <> 200 THEN 'HTTP ' || http_status
     WHEN page IS NULL THEN 'Invalid response'
     WHEN request = 'set_title' AND {NAME} IS DISTINCT FROM new_value THEN 'Name not set in response'
     WHEN request = 'set_cover' AND {COVER_TYPE} IS DISTINCT FROM 'external' THEN 'Cover not set in response'
END
"""

NUMBERED_REPLIES = f"""
SELECT *, row_number() OVER (PARTITION BY request, page_id ORDER BY received_at, response_id) AS attempt
FROM ({RESPONSES})
"""

OUTCOMES = f"""
SELECT * EXCLUDE (page), {ERROR} AS error, error IS NULL AS success
FROM ({PLANNED_UPDATES}) LEFT JOIN (SELECT * FROM ({NUMBERED_REPLIES}) WHERE attempt = 1) USING (request, page_id)
"""

BACKFILL_TITLES = f"""
SELECT page_id, old_value AS current_name, new_value AS book_title, success, error
FROM ({OUTCOMES}) WHERE request = 'set_title'
"""

SET_COVERS = f"SELECT page_id, new_value AS cover_url, success, error FROM ({OUTCOMES}) WHERE request = 'set_cover'"

SET_COVERS_FLAT = f"""
SELECT page_id, new_value AS cover_url, (http_status = 200) IS TRUE AS success
FROM ({OUTCOMES}) WHERE request = 'set_cover'
"""

SUMMARIZE_OUTCOMES = f"""
WITH outcomes AS ({OUTCOMES}), by_job AS (
    SELECT if(request = 'set_title', 'backfill_titles', 'set_covers') AS job, page_id, listed, success FROM outcomes
    UNION ALL
    SELECT 'set_covers_flat', page_id, listed, (http_status = 200) IS TRUE FROM outcomes WHERE request = 'set_cover'
)
SELECT job, count(success) AS total, count(*) FILTER (success) AS successful, count(*) FILTER (NOT success) AS failed,
       successful > 0 AS any_success, first(page_id ORDER BY listed) FILTER (success) AS first_success_page_id
FROM (SELECT unnest(['backfill_titles', 'set_covers_flat', 'set_covers']) AS job) LEFT JOIN by_job USING (job)
GROUP BY job
"""

FAILED_UPDATES = f"""
SELECT request, page_id, new_value, error, http_status, left(body, 1000) AS response_preview
FROM ({OUTCOMES}) WHERE NOT success
"""

VERIFY_UPDATES = f"""
SELECT request, page_id, new_value AS expected, if(request = 'set_title', {NAME}, {COVER_URL}) AS observed,
       if(request = 'set_title', observed IS NOT NULL, (json_type(page, '$.cover') = 'OBJECT') IS TRUE) AS present,
       (observed = expected) IS TRUE AS matches
FROM ({OUTCOMES}) LEFT JOIN (
    SELECT page_id, page FROM ({RESPONSES}) WHERE request = 'get_page'
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY received_at DESC, response_id DESC) = 1
) USING (page_id)
WHERE success
"""

PLAN_PAGE_UPDATES = f"""
SELECT request, page_id, new_value, payload, (request = 'set_cover' AND old_value = new_value) IS NOT TRUE AS changes
FROM ({PLANNED_UPDATES})
"""

PREVIEW_PAGE_UPDATES = f"""
SELECT request, (row_number() OVER (PARTITION BY request ORDER BY listed))::INT AS place, page_id, new_value,
       count(*) OVER (PARTITION BY request) AS pending
FROM ({PLANNED_UPDATES}) QUALIFY place <= if(request = 'set_title', 5, 3)
"""


def delivery_attempts_sql(max_attempts: int) -> str:
    return f"""
    WITH possible AS (
        SELECT request, page_id, unnest(range(1, {max_attempts} + 1)) AS attempt
        FROM (SELECT DISTINCT request, page_id FROM ({PLANNED_UPDATES}) WHERE page_id IS NOT NULL)
    )
    SELECT DISTINCT ON (request, page_id) request, page_id, attempt::INT AS attempts, http_status,
           CASE WHEN http_status = 200 THEN 'accepted' WHEN http_status <> 429 AND http_status < 500 THEN 'rejected'
                ELSE 'exhausted' END AS outcome
    FROM possible LEFT JOIN ({NUMBERED_REPLIES}) USING (request, page_id, attempt)
    WHERE outcome <> 'exhausted' OR attempt = {max_attempts}
    ORDER BY request, page_id, attempt
    """


RETRY_PAGE_UPDATES = delivery_attempts_sql(3)

THROTTLED_WRITE_BACK = delivery_attempts_sql(5)
