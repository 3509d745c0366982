"""DuckDB SQL equivalents of the replication jobs."""

from tallyworks.plans.common_sql import NEWEST_FIRST, lookup_subquery

UPSERT_TIME_ENTRIES = (
    f"SELECT DISTINCT ON (id) * FROM time_entries ORDER BY id, {NEWEST_FIRST}"
)


def foreign_key_audit_sql(
    foreign_key: str, target_relation: str, source_filter: str = "true"
) -> str:
    table, column = foreign_key.split(".")
    return f"""
    SELECT '{foreign_key}' AS link, count(*) AS row_count, count(*) FILTER ({column} IS NULL) AS null_rows,
           count({column}) FILTER (target.id IS NULL) AS dangling_rows,
           count(DISTINCT {column}) FILTER (target.id IS NULL) AS dangling_ids
    FROM {table} LEFT JOIN (SELECT DISTINCT id FROM {target_relation}) target ON target.id = {column} WHERE {source_filter}
    """


REFERENCE_AUDIT = "UNION ALL".join(
    [
        foreign_key_audit_sql(
            "time_entries.client_id", "time_names WHERE kind = 'client'"
        ),
        foreign_key_audit_sql("time_entries.task_id", "time_names WHERE kind = 'task'"),
        foreign_key_audit_sql("issues.team_id", lookup_subquery("team")),
        foreign_key_audit_sql("issues.state_id", lookup_subquery("workflow_state")),
        foreign_key_audit_sql("issues.cycle_id", lookup_subquery("cycle")),
        foreign_key_audit_sql("issues.parent_id", "issues"),
        foreign_key_audit_sql("attachments.issue_id", "issues"),
        foreign_key_audit_sql(
            "subscription_history.customer_id",
            "billing_objects WHERE kind = 'customer'",
        ),
        foreign_key_audit_sql(
            "contracts.customer_id", "billing_objects WHERE kind = 'customer'"
        ),
        foreign_key_audit_sql(
            "billing_objects.subscription_id",
            "subscription_history",
            "kind = 'subscription_item'",
        ),
        foreign_key_audit_sql(
            "billing_objects.plan_id",
            lookup_subquery("price"),
            "kind = 'subscription_item'",
        ),
        foreign_key_audit_sql(
            "record_values.record_object_id", lookup_subquery("crm_object")
        ),
        foreign_key_audit_sql(
            "id_sheets.attio_company_id",
            "(SELECT record_id AS id FROM record_values)",
            "sheet = 'company_ids'",
        ),
    ]
)

SORTED_SYNC_LAGS = """
SELECT source, date_trunc('month', _fivetran_synced)::DATE AS month,
       list_sort(list(date_diff('microsecond', changed_at, _fivetran_synced) / 1e6)) AS lags
FROM (
    SELECT 'time_entries' AS source, updated_at AS changed_at, _fivetran_synced FROM time_entries
    UNION ALL
    SELECT 'subscription_history', _fivetran_start, _fivetran_synced FROM subscription_history
)
WHERE changed_at IS NOT NULL GROUP BY ALL
"""
