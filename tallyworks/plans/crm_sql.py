"""DuckDB SQL for the CRM views and data quality checks."""

from tallyworks.plans.common_sql import (
    parse_json,
    elements,
    normalize_text,
    lookup_subquery,
    json_scalar,
)

ATTRIBUTE_ELEMENTS = f"""
SELECT record_id, singular_noun, name, unnest({elements(parse_json("value"))}) AS element
FROM record_values LEFT JOIN {lookup_subquery("crm_object")} object ON object.id = record_object_id
"""

EMAIL_ADDRESSES = f"""
SELECT record_id, {json_scalar("element", "$.email_address")} AS email_address,
       {json_scalar("element", "$.email_domain")} AS domain
FROM ({ATTRIBUTE_ELEMENTS}) WHERE name = 'email_addresses'
"""

COMPANIES = f"""
SELECT record_id AS company_id, max({json_scalar("element", "$.value")}) FILTER (name = 'name') AS company_name,
       max({json_scalar("element", "$.domain")}) FILTER (name = 'domains') AS domain
FROM ({ATTRIBUTE_ELEMENTS}) WHERE singular_noun = 'Company' GROUP BY record_id
"""

CRM_VALUE_AUDIT = f"""
SELECT singular_noun AS object_noun, name AS attribute,
       CASE WHEN value IS NULL THEN 'missing' WHEN NOT json_valid(value) THEN 'invalid'
            WHEN items IS NULL THEN 'not_array' WHEN len(items) = 0 THEN 'empty'
            WHEN len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) < len(items) THEN 'mixed'
            ELSE 'ok' END AS shape,
       count(*) AS row_count, count(DISTINCT record_id) AS records, coalesce(sum(len(items)), 0)::BIGINT AS elements
FROM (SELECT *, {elements(parse_json("value"))} AS items FROM record_values)
LEFT JOIN {lookup_subquery("crm_object")} object ON object.id = record_object_id
GROUP BY ALL
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE tokens AS MATERIALIZED (
    SELECT DISTINCT record_id, name, CASE name
        WHEN 'domains' THEN {normalize_text(json_scalar("element", "$.domain"))}
        WHEN 'email_addresses' THEN {normalize_text(json_scalar("element", "$.email_address"))} END AS token
    FROM ({ATTRIBUTE_ELEMENTS})
), reach AS (
    SELECT DISTINCT record_id, record_id AS reached FROM record_values
    UNION
    SELECT reach.record_id, there.record_id
    FROM reach JOIN tokens here ON here.record_id = reached JOIN tokens there USING (name, token)
)
SELECT record_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY record_id
"""

MERGE_CRM_RECORDS = f"""
WITH held AS (
    SELECT record_id, name AS attribute, CASE name
        WHEN 'domains' THEN {normalize_text(json_scalar("element", "$.domain"))}
        WHEN 'email_addresses' THEN {normalize_text(json_scalar("element", "$.email_address"))}
        WHEN 'name' THEN trim(coalesce(
            {json_scalar("element", "$.value")},
            concat_ws(' ', {json_scalar("element", "$.first_name")}, {json_scalar("element", "$.last_name")})), ' ') END AS value
    FROM ({ATTRIBUTE_ELEMENTS})
)
SELECT cluster_id AS survivor_id, attribute, value, count(DISTINCT record_id) AS records,
       row_number() OVER (PARTITION BY cluster_id, attribute ORDER BY records DESC, value DESC) = 1 AS is_primary
FROM held JOIN ({IDENTITY_CLUSTERS}) USING (record_id) WHERE value <> '' GROUP BY cluster_id, attribute, value
"""
