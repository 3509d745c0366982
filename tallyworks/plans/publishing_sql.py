"""DuckDB SQL for the row and ID counts of the published catalog."""

from tallyworks.plans.crm_sql import COMPANIES, EMAIL_ADDRESSES


def object_counts_sql(
    qualified_name: str,
    from_clause: str,
    id_col: str = "id",
    object_kind: str = "table",
) -> str:
    namespace, object_name = qualified_name.split(".")
    return f"""
    SELECT '{namespace}' AS namespace, '{object_name}' AS object_name, '{object_kind}' AS object_kind,
           count(*) AS row_count, count(DISTINCT {id_col}) AS id_count
    FROM {from_clause}
    """


PUBLISH_CATALOG = f"""
{object_counts_sql("harvest.time_entry", "time_entries")}
UNION ALL {object_counts_sql("harvest.client", "time_names WHERE kind = 'client'")}
UNION ALL {object_counts_sql("harvest.task", "time_names WHERE kind = 'task'")}
UNION ALL {object_counts_sql("linear.issue", "issues")}
UNION ALL {object_counts_sql("linear.attachment", "attachments")}
UNION ALL {object_counts_sql("linear.team", "lookups WHERE kind = 'team'")}
UNION ALL {object_counts_sql("linear.workflow_state", "lookups WHERE kind = 'workflow_state'")}
UNION ALL {object_counts_sql("linear.cycle", "lookups WHERE kind = 'cycle'")}
UNION ALL {object_counts_sql("stripe.subscription_history", "subscription_history")}
UNION ALL {object_counts_sql("stripe.subscription_item", "billing_objects WHERE kind = 'subscription_item'")}
UNION ALL {object_counts_sql("stripe.customer", "billing_objects WHERE kind = 'customer'")}
UNION ALL {object_counts_sql("stripe.price", "lookups WHERE kind = 'price'")}
UNION ALL {object_counts_sql("stripe.product", "lookups WHERE kind = 'product'")}
UNION ALL {object_counts_sql("attio.object", "lookups WHERE kind = 'crm_object'")}
UNION ALL {object_counts_sql("attio.record_value", "record_values", "record_id")}
UNION ALL {object_counts_sql("google_sheets.company_ids", "id_sheets WHERE sheet = 'company_ids'", "row_id")}
UNION ALL {object_counts_sql("google_sheets.project_ids", "id_sheets WHERE sheet = 'project_ids'", "row_id")}
UNION ALL {object_counts_sql("attio.email_addresses", f"({EMAIL_ADDRESSES})", "record_id", "view")}
UNION ALL {object_counts_sql("attio.companies", f"({COMPANIES})", "company_id", "view")}
"""
