"""The subscription reports as DuckDB SQL."""

from tallyworks.plans.common_sql import AS_OF, parse_json, lookup_subquery, json_scalar

VERSIONS = f"""
SELECT id AS subscription_id, *, current_period_start::DATE AS period_start, current_period_end::DATE AS period_end,
       (status = 'active' AND {AS_OF} BETWEEN period_start AND period_end) IS TRUE AS running
FROM subscription_history
"""

LATEST_EFFECTIVE_VERSIONS = (
    f"SELECT DISTINCT ON (id) * FROM ({VERSIONS}) ORDER BY id, _fivetran_start DESC"
)

LATEST_CREATED_VERSIONS = f"""
SELECT DISTINCT ON (id) * FROM ({VERSIONS}) ORDER BY id, created DESC NULLS LAST, _fivetran_start DESC
"""

ITEMS = f"""
SELECT item.id AS item_id, subscription_id, product.id IS NOT NULL AS has_product,
       {json_scalar(parse_json("product.metadata"), "$.monthly_points")} AS monthly_points
FROM billing_objects item
LEFT JOIN {lookup_subquery("price")} price ON price.id = plan_id
LEFT JOIN {lookup_subquery("product")} product ON product.id = price.product_id
WHERE item.kind = 'subscription_item'
"""

ACTIVE_SUBSCRIPTIONS = f"""
SELECT subscription_id, customer_id, period_start, period_end, count(item_id) AS item_count,
       sum(CASE WHEN regexp_full_match(monthly_points, '[0-9]{{1,9}}') THEN monthly_points::BIGINT END)::BIGINT
           AS allowance
FROM ({LATEST_EFFECTIVE_VERSIONS}) LEFT JOIN ({ITEMS}) USING (subscription_id)
WHERE running GROUP BY ALL
"""

SUBSCRIPTION_STATUS_SPANS = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _fivetran_start)
              - row_number() OVER (PARTITION BY id, status ORDER BY _fivetran_start) AS run
    FROM (SELECT DISTINCT id, status, _fivetran_start FROM subscription_history)
), runs AS (
    SELECT id, status, min(_fivetran_start) AS valid_from, count(*) AS versions FROM numbered GROUP BY id, status, run
)
SELECT id AS subscription_id, valid_from, lead(valid_from) OVER in_order AS valid_to, status,
       lag(status) OVER in_order AS previous_status, versions
FROM runs WINDOW in_order AS (PARTITION BY id ORDER BY valid_from)
"""

SUBSCRIPTION_VERSION_CONFLICTS = f"""
SELECT subscription_id, tracker._fivetran_start AS tracker_start, latest._fivetran_start AS latest_start,
       tracker.status AS tracker_status, latest.status AS latest_status,
       tracker.running AS tracker_active, latest.running AS latest_active
FROM ({LATEST_CREATED_VERSIONS}) tracker JOIN ({LATEST_EFFECTIVE_VERSIONS}) latest USING (subscription_id)
WHERE tracker_start <> latest_start
"""

SUBSCRIPTION_MONTHLY_MOVEMENT = """
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(_fivetran_start)), max(_fivetran_start), INTERVAL 1 MONTH))
           ::DATE AS month
    FROM subscription_history
), month_ends AS (
    SELECT month, id, arg_max(status IS NOT DISTINCT FROM 'active', _fivetran_start) AS is_on
    FROM months JOIN subscription_history ON _fivetran_start < month + INTERVAL 1 MONTH GROUP BY ALL
), moves AS (
    SELECT *, lag(is_on, 1, false) OVER own AS was_on, count(*) FILTER (is_on) OVER own AS months_on
    FROM month_ends WINDOW own AS (PARTITION BY id ORDER BY month)
)
SELECT month, count(*) FILTER (is_on) AS active, count(*) FILTER (is_on AND months_on = 1) AS gained,
       count(*) FILTER (is_on AND NOT was_on AND months_on > 1) AS returned,
       count(*) FILTER (was_on AND NOT is_on) AS lost
FROM moves GROUP BY month
"""
