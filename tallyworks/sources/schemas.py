"""Declared schemas of the source tables. Timestamps are in UTC and JSON is stored as strings."""

TABLE_SCHEMAS = {
    "time_entries": """
        id bigint, client_id bigint, task_id bigint, user_id bigint, spent_date date, rounded_hours double,
        notes string, external_reference string, updated_at timestamp_ntz, _fivetran_deleted boolean,
        _fivetran_synced timestamp_ntz""",
    "time_names": """
        id bigint, kind string, name string, updated_at timestamp_ntz, _fivetran_deleted boolean,
        _fivetran_synced timestamp_ntz""",
    "issues": """
        id bigint, identifier string, title string, description string, url string, team_id bigint,
        state_id bigint, cycle_id bigint, project_id bigint, parent_id bigint, estimate double,
        priority_label string, due_date date, created_at timestamp_ntz, started_at timestamp_ntz,
        completed_at timestamp_ntz, _fivetran_deleted boolean""",
    "attachments": """
        id bigint, issue_id bigint, url string, source_type string, created_at timestamp_ntz,
        _fivetran_deleted boolean""",
    "lookups": """
        id bigint, kind string, team_key string, state_name string, state_type string, cycle_number bigint,
        starts_at timestamp_ntz, ends_at timestamp_ntz, singular_noun string, product_id bigint,
        metadata string""",
    "subscription_history": """
        id bigint, customer_id bigint, status string, created timestamp_ntz,
        current_period_start timestamp_ntz, current_period_end timestamp_ntz, _fivetran_start timestamp_ntz,
        _fivetran_synced timestamp_ntz""",
    "billing_objects": "id bigint, kind string, email string, subscription_id bigint, plan_id bigint",
    "record_values": "record_id bigint, record_object_id bigint, name string, value string",
    "id_sheets": """
        row_id bigint, sheet string, attio_company_id bigint, linear_customer_id bigint,
        linear_project_id bigint""",
    "contracts": """
        contract_id bigint, customer_id bigint, start_date date, end_date date, total_amount decimal(18,2)""",
    "page_responses": """
        response_id bigint, request string, page_set string, pull_id bigint, start_cursor string,
        page_id string, http_status int, received_at timestamp_ntz, body string""",
    "response_headers": "response_id bigint, name string, value string",
    "workflow_exports": "export_id bigint, account_id bigint, exported_at timestamp_ntz, body string",
}
