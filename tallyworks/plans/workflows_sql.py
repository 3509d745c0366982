"""DuckDB SQL equivalents of the workflow reports."""

from tallyworks.plans.common_sql import parse_json, elements, json_scalar

READABLE_EXPORTS = f"""
SELECT export_id, account_id, zaps, lag(export_id) OVER in_order AS previous_id,
       lead(export_id) OVER in_order AS next_id
FROM (SELECT *, {elements(parse_json("body"), "$.zaps")} AS zaps FROM workflow_exports) WHERE zaps IS NOT NULL
WINDOW in_order AS (PARTITION BY account_id ORDER BY exported_at, export_id)
"""

WORKFLOWS = f"""
SELECT * EXCLUDE (workflow), {json_scalar("workflow", "$.id")} AS workflow_id, {json_scalar("workflow", "$.title")} AS title,
       {json_scalar("workflow", "$.status")} AS status, json_keys(workflow, '$.nodes') AS node_keys,
       coalesce({elements("workflow", "$.nodes")}, json_extract(workflow, '$.nodes.*')) AS members,
       len(list_filter(members, lambda member: json_type(member) = 'OBJECT'))::INT AS node_count
FROM (
    SELECT * EXCLUDE (zaps), unnest(zaps) AS workflow, generate_subscripts(zaps, 1)::INT - 1 AS workflow_position
    FROM ({READABLE_EXPORTS})
)
WHERE json_type(workflow) = 'OBJECT'
"""

WORKFLOW_NODES = f"""
SELECT export_id, workflow_position, node_position, coalesce(member_name, (node_position + 1)::VARCHAR) AS node_key,
       workflow_id, title, {json_scalar("node", "$.id")} AS node_id, {json_scalar("node", "$.parent_id")} AS parent_id,
       {json_scalar("node", "$.root_id")} AS root_id, {json_scalar("node", "$.app")} AS app
FROM (
    SELECT export_id, workflow_position, workflow_id, title, unnest(members) AS node,
           unnest(node_keys) AS member_name, generate_subscripts(members, 1)::INT - 1 AS node_position
    FROM ({WORKFLOWS})
)
WHERE json_type(node) = 'OBJECT'
"""

WORKFLOW_ROOTS = f"""
SELECT arg_min(root_id, node_position) FILTER (root_id <> '') AS root_id, workflow.title
FROM ({WORKFLOWS}) workflow LEFT JOIN ({WORKFLOW_NODES}) USING (export_id, workflow_position)
GROUP BY export_id, workflow_position, workflow.title
"""

WORKFLOW_STEP_DEPTHS = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, node_position = min(node_position) OVER (PARTITION BY export_id, workflow_position, node_id) AS owns_id
    FROM ({WORKFLOW_NODES})
), traced AS (
    SELECT *, 0 AS depth, node_id AS trigger_id FROM steps WHERE parent_id IS NULL
    UNION ALL
    SELECT child.*, depth + 1, trigger_id
    FROM traced JOIN steps child ON child.export_id = traced.export_id
        AND child.workflow_position = traced.workflow_position AND child.parent_id = traced.node_id
    WHERE traced.owns_id
)
SELECT export_id, workflow_position, node_position, steps.node_id, depth, trigger_id,
       (steps.root_id <> '' AND steps.root_id <> trigger_id) IS TRUE AS stale_root
FROM steps LEFT JOIN traced USING (export_id, workflow_position, node_position)
"""

WORKFLOW_CHANGES = f"""
WITH named AS MATERIALIZED (
    SELECT * FROM ({WORKFLOWS}) WHERE workflow_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_id, workflow_id ORDER BY workflow_position) = 1
)
SELECT coalesce(later.export_id, earlier.next_id) AS export_id,
       coalesce(later.workflow_id, earlier.workflow_id) AS workflow_id,
       coalesce(later.account_id, earlier.account_id) AS account_id,
       CASE WHEN earlier.export_id IS NULL THEN 'added' WHEN later.export_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       earlier.title AS old_title, later.title AS new_title, earlier.status AS old_status,
       later.status AS new_status, earlier.node_count AS old_nodes, later.node_count AS new_nodes
FROM (SELECT * FROM named WHERE next_id IS NOT NULL) earlier
FULL JOIN (SELECT * FROM named WHERE previous_id IS NOT NULL) later
  ON later.export_id = earlier.next_id AND later.workflow_id = earlier.workflow_id
WHERE old_title IS DISTINCT FROM new_title OR old_status IS DISTINCT FROM new_status
   OR old_nodes IS DISTINCT FROM new_nodes
"""

WORKFLOW_APP_USAGE = f"""
SELECT app, count(*) AS nodes, count(DISTINCT (export_id, workflow_position)) AS workflows,
       count(DISTINCT (export_id, workflow_position)) FILTER (status = 'on') AS running_workflows,
       count(DISTINCT account_id) AS accounts
FROM ({WORKFLOWS}) JOIN ({WORKFLOW_NODES}) USING (export_id, workflow_position)
WHERE next_id IS NULL GROUP BY app
"""
