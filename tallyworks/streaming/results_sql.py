"""DuckDB SQL for the expected output of each streaming job after it has processed its entire source table."""

from tallyworks.plans.common_sql import LIVE, json_scalar
from tallyworks.plans.issues_sql import LATEST_CHAT_LINKS
from tallyworks.plans.pages_sql import (
    COVER_URL,
    LISTED_PAGES,
    NAME,
    PROPERTY_COUNT,
    RESPONSES,
    latest_listings_sql,
)
from tallyworks.plans.points_sql import POINTS_ALLOWANCE_USAGE
from tallyworks.plans.time_tracking_sql import CURRENT_ENTRIES, HOURS_SPENT
from tallyworks.plans.updates_sql import BACKFILL_TITLES

STREAM_HOURS_SPENT = HOURS_SPENT

STREAM_DAILY_CLIENT_HOURS = f"""
SELECT client_id, spent_date, count(*) AS entries, coalesce(sum(rounded_hours), 0) AS hours
FROM ({CURRENT_ENTRIES}) GROUP BY ALL
"""

STREAM_ALLOWANCE_ALERTS = f"""
SELECT subscription_id, customer_id, allowance, points_used, points_used - allowance AS points_over
FROM ({POINTS_ALLOWANCE_USAGE}) WHERE over_allowance
"""

STREAM_ISSUE_CHAT_LINKS = f"""
SELECT issue_id, identifier, attachment_id, slack_link, linked_at, links
FROM issues JOIN ({LATEST_CHAT_LINKS}) ON issue_id = id WHERE {LIVE}
"""

STREAM_PAGE_SNAPSHOT = f"""
SELECT page_id, page_set, response_id, {json_scalar("page", "$.last_edited_time")} AS last_edited_time,
       {PROPERTY_COUNT} AS property_count, {COVER_URL} AS cover_url, listings
FROM {latest_listings_sql(f"({LISTED_PAGES})")}
"""

STREAM_BACKFILL_TITLES = f"""
SELECT DISTINCT page_id, book_title, success, error FROM ({BACKFILL_TITLES}) WHERE page_id IS NOT NULL
"""

STREAM_CALL_HEALTH = """
SELECT time_bucket(INTERVAL 5 MINUTE, received_at) - to_minutes(back) AS window_start, request, count(*) AS calls,
       count(*) FILTER (http_status = 429) AS throttled, count(*) FILTER (http_status IS NULL) AS unanswered,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed, failed / calls AS failure_rate
FROM (SELECT *, unnest([0, 5]) AS back FROM page_responses)
GROUP BY window_start, request
"""

STREAM_VERIFY_UPDATES = f"""
WITH seen AS (SELECT *, {NAME} AS name, {COVER_URL} AS cover_url FROM ({RESPONSES}) WHERE page IS NOT NULL)
SELECT DISTINCT ON (sent.response_id) sent.response_id, sent.request, sent.page_id,
       back.response_id AS read_response_id,
       CASE WHEN back.response_id IS NULL THEN 'unchecked'
            WHEN sent.request = 'set_title' AND sent.name IS NOT DISTINCT FROM back.name THEN 'kept'
            WHEN sent.request = 'set_cover' AND sent.cover_url IS NOT DISTINCT FROM back.cover_url THEN 'kept'
            ELSE 'lost' END AS verdict
FROM seen sent LEFT JOIN (SELECT * FROM seen WHERE request = 'get_page') back ON back.page_id = sent.page_id
    AND back.received_at BETWEEN sent.received_at AND sent.received_at + INTERVAL 15 MINUTE
WHERE sent.request IN ('set_title', 'set_cover')
ORDER BY sent.response_id, back.received_at, back.response_id
"""
