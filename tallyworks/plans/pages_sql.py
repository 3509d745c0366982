"""DuckDB SQL equivalents of the page jobs."""

from tallyworks.plans.common_sql import parse_json, elements, json_scalar

ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
ISO_TIME_PATTERN = r"T\d\d:\d\d(:\d\d(\.\d+)?)?"
ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def property_scalar(property_name: str, path: str, page_col: str = "page") -> str:
    """Return SQL that extracts the scalar at a JSON path within a page property."""
    return json_scalar(page_col, f'$.properties."{property_name}".{path}')


def title(property_name: str, page_col: str = "page") -> str:
    return property_scalar(property_name, "title[0].plain_text", page_col)


def rich_text(property_name: str) -> str:
    return property_scalar(property_name, "rich_text[0].plain_text")


def parse_utc_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string into a UTC timestamp."""
    with_seconds = rf"regexp_replace({expr}, '(T\d\d:\d\d)(Z|[+-]|$)', '\1:00\2')"
    return rf"""CASE WHEN regexp_full_match({expr}, '{ISO_DATE_PATTERN}{ISO_TIME_PATTERN}{ISO_ZONE_PATTERN}')
                     THEN timezone('UTC', try_cast({with_seconds} AS TIMESTAMPTZ))
                     WHEN regexp_full_match({expr}, '{ISO_DATE_PATTERN}({ISO_TIME_PATTERN})?')
                     THEN try_cast({with_seconds} AS TIMESTAMP) END"""


NAME = title("Name")
COVER_TYPE = json_scalar("page", "$.cover.type")
COVER_URL = json_scalar("page", "$.cover.external.url")
PROPERTY_COUNT = "coalesce(len(json_keys(page, '$.properties')), 0)::INT"

RESPONSES = f"""
SELECT *, CASE WHEN http_status = 200 AND json_type({parse_json("body")}) = 'OBJECT' THEN {parse_json("body")} END AS page
FROM page_responses
"""

LISTED_PAGES = f"""
SELECT *, {json_scalar("page", "$.id")} AS page_id
FROM (
    SELECT response_id, pull_id, page_set, received_at, unnest(results) AS page,
           generate_subscripts(results, 1)::INT - 1 AS position
    FROM (SELECT * EXCLUDE (page), {elements("page", "$.results")} AS results FROM ({RESPONSES}))
    WHERE request = 'query'
)
WHERE json_type(page) = 'OBJECT'
"""


def pages(page_set: str) -> str:
    return f"(SELECT * FROM ({LISTED_PAGES}) WHERE page_set = '{page_set}')"


def latest_listings_sql(listings_subquery: str) -> str:
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY page_id) AS listings FROM {listings_subquery} WHERE page_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY received_at DESC, response_id DESC, position DESC) = 1
    )"""


SCAN_PAGE_BATCHES = f"""
SELECT response_id, position, pull_id, page_set, page_id,
       {parse_utc_timestamp(json_scalar("page", "$.last_edited_time"))} AS last_edited_time,
       {PROPERTY_COUNT} AS property_count, {COVER_TYPE} AS cover_type
FROM ({LISTED_PAGES})
"""

PAGE_PROPERTIES = f"""
SELECT * EXCLUDE (page), unnest(json_keys(page, '$.properties')) AS property,
       unnest(json_extract(page, '$.properties.*')) AS content
FROM ({LISTED_PAGES})
"""

FLATTEN_PAGES = f"""
WITH leaves AS (
    SELECT response_id, position, page_set, page_id, 'properties.' || property || '.' AS stem,
           {json_scalar("content", "$.title[0].plain_text")} AS "title.plain_text",
           {json_scalar("content", "$.rich_text[0].plain_text")} AS "rich_text.plain_text",
           {json_scalar("content", "$.url")} AS url, {json_scalar("content", "$.email")} AS email,
           {json_scalar("content", "$.date.start")} AS "date.start", {json_scalar("content", "$.date.end")} AS "date.end",
           {json_scalar("content", "$.unique_id.number")} AS "unique_id.number"
    FROM ({PAGE_PROPERTIES})
    UNION ALL BY NAME
    SELECT response_id, position, page_set, page_id, '' AS stem,
           {COVER_TYPE} AS "cover.type", {COVER_URL} AS "cover.external.url",
           {json_scalar("page", "$.icon.type")} AS "icon.type",
           {json_scalar("page", "$.icon.external.url")} AS "icon.external.url"
    FROM ({LISTED_PAGES})
)
SELECT response_id, position, stem || leaf AS column_name, page_set, page_id, value
FROM (UNPIVOT leaves ON COLUMNS(* EXCLUDE (response_id, position, page_set, page_id, stem)) INTO NAME leaf VALUE value)
"""

DISCOVER_PAGE_PROPERTIES = f"""
SELECT page_set, property, property_type, count(*) AS pages,
       count(*) FILTER (json_extract(content, '/' || property_type)::VARCHAR NOT IN ('null', '""', '[]')) AS filled,
       count(*) / set_size AS share
FROM (SELECT *, {json_scalar("content", "$.type")} AS property_type FROM ({PAGE_PROPERTIES}))
JOIN (SELECT page_set, count(*) AS set_size FROM ({LISTED_PAGES}) GROUP BY ALL) USING (page_set)
GROUP BY page_set, property, property_type, set_size
"""

LOOKUP_PAGES = f"""
SELECT page_id, page_set, {NAME} AS name, {COVER_TYPE} AS cover_type, {COVER_URL} AS cover_url
FROM {latest_listings_sql(f"({LISTED_PAGES})")}
WHERE page_id IN (SELECT page_id FROM page_responses WHERE request IN ('set_title', 'set_cover') AND http_status >= 400)
"""

MERGE_PAGE_UPDATES = f"""
WITH updates AS (
    SELECT request, page_id, {NAME} AS name, {COVER_URL} AS cover_url FROM ({RESPONSES}) WHERE page IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request, page_id ORDER BY received_at DESC, response_id DESC) = 1
), merged AS (
    SELECT book.page_id, {NAME} AS listed_name, {COVER_URL} AS listed_url,
           if(titled.page_id IS NULL, listed_name, titled.name) AS name,
           if(covered.page_id IS NULL, listed_url, covered.cover_url) AS cover_url
    FROM {latest_listings_sql(pages("books"))} book
    LEFT JOIN updates titled ON titled.page_id = book.page_id AND titled.request = 'set_title'
    LEFT JOIN updates covered ON covered.page_id = book.page_id AND covered.request = 'set_cover'
)
SELECT page_id, name, cover_url, name IS DISTINCT FROM listed_name AS name_changed,
       cover_url IS DISTINCT FROM listed_url AS cover_changed
FROM merged
"""

CURSOR_CHAIN_CHECK = f"""
WITH RECURSIVE landed AS MATERIALIZED (
    SELECT pull_id, response_id, start_cursor, {json_scalar("page", "$.next_cursor")} AS next_cursor,
           json_extract(page, '$.has_more')::VARCHAR IS NOT DISTINCT FROM 'true' AS has_more,
           len(list_filter({elements("page", "$.results")}, lambda result: json_type(result) = 'OBJECT')) AS pages
    FROM ({RESPONSES}) WHERE request = 'query' AND page IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pull_id, start_cursor ORDER BY received_at, response_id) = 1
), walk AS (
    SELECT *, [response_id] AS visited FROM landed WHERE start_cursor IS NULL
    UNION ALL
    SELECT landed.*, list_append(visited, landed.response_id)
    FROM walk JOIN landed ON landed.pull_id = walk.pull_id AND landed.start_cursor = walk.next_cursor
    WHERE walk.has_more AND NOT list_contains(visited, landed.response_id)
)
SELECT pull_id, coalesce(bool_or(NOT has_more), false) AS complete, count(response_id) AS batches,
       coalesce(sum(walk.pages), 0)::BIGINT AS pages,
       (SELECT count(*) FROM landed WHERE landed.pull_id = pulls.pull_id) - batches AS stranded_batches,
       CASE WHEN NOT complete THEN arg_max_null(next_cursor, len(visited)) END AS resume_cursor
FROM (SELECT DISTINCT pull_id FROM page_responses WHERE request = 'query' AND pull_id IS NOT NULL) pulls
LEFT JOIN walk USING (pull_id)
GROUP BY pull_id
"""
