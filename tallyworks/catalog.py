"""Registry of jobs by name. Each job is a function taking ``(spark, data_dir)`` and optional parameters."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyworks.models import cancel_risk, client_hours, entry_task, issue_points
from tallyworks.plans import (
    activity,
    billing,
    book_sync,
    crm,
    exports,
    identity,
    issues,
    overview,
    page_refresh,
    pages,
    points,
    publishing,
    reconciliation,
    refresh,
    replication,
    sheet_links,
    snapshots,
    subscriptions,
    time_tracking,
    updates,
    workflows,
)
from tallyworks.streaming import (
    attachments,
    page_responses,
    subscription_history,
    time_entries,
)

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Scheduled refresh": (
        publishing.publish_catalog,
        refresh.refresh_reports,
        page_refresh.refresh_page_exports,
        book_sync.sync_book_pages,
        snapshots.daily_points_snapshots,
    ),
    "Time tracking": (
        time_tracking.hours_spent,
        time_tracking.current_time_names,
        time_tracking.stale_entry_audit,
        time_tracking.doubled_hours,
        time_tracking.client_hours_rollup,
        time_tracking.issue_hours_vs_estimate,
        time_tracking.unlinked_hours,
        time_tracking.restated_hours,
        time_tracking.weekly_user_hours,
        activity.approx_issues_worked,
    ),
    "Issue tracker": (
        issues.issue_export,
        issues.team_cycle_issues,
        issues.cycle_velocity,
        issues.cycle_burndown,
        issues.project_backlog_by_week,
        issues.issue_lead_times,
        issues.issue_flow_by_local_day,
        issues.issue_tree_points,
    ),
    "CRM and identities": (
        crm.email_addresses,
        crm.companies,
        crm.crm_value_audit,
        crm.identity_clusters,
        crm.merge_crm_records,
        crm.similar_company_names,
        identity.customer_projects,
        identity.identity_chain_gaps,
        identity.shadowed_domains,
        sheet_links.suggest_sheet_links,
        overview.company_overview,
    ),
    "Subscriptions and points": (
        subscriptions.active_subscriptions,
        subscriptions.subscription_status_spans,
        subscriptions.subscription_version_conflicts,
        subscriptions.subscription_monthly_movement,
        points.points_tracker,
        points.subscription_status,
        points.points_by_status,
        points.points_allowance_usage,
        points.points_by_billing_period,
        points.points_double_counting,
    ),
    "Billing": (
        billing.amortize,
        billing.short_final_periods,
        billing.revenue_by_month,
        billing.deferred_revenue,
        billing.customer_hourly_rate,
        billing.uncovered_hours,
    ),
    "Pages": (
        pages.scan_page_batches,
        pages.cursor_chain_check,
        pages.flatten_pages,
        pages.discover_page_properties,
        pages.lookup_pages,
        pages.merge_page_updates,
    ),
    "Exports": (
        exports.export_companies,
        exports.export_invoices,
        exports.export_contact_emails,
        exports.export_meetings,
        exports.export_tasks,
        reconciliation.reconcile_task_pages,
        reconciliation.match_contacts_to_crm,
        reconciliation.match_company_pages,
        reconciliation.invoice_number_audit,
        reconciliation.meeting_time_by_week,
    ),
    "Write-backs": (
        updates.plan_page_updates,
        updates.preview_page_updates,
        updates.backfill_titles,
        updates.set_covers,
        updates.set_covers_flat,
        updates.retry_page_updates,
        updates.throttled_write_back,
        updates.summarize_outcomes,
        updates.failed_updates,
        updates.verify_updates,
    ),
    "Workflows": (
        workflows.workflow_roots,
        workflows.workflow_nodes,
        workflows.workflow_step_depths,
        workflows.workflow_changes,
        workflows.workflow_app_usage,
    ),
    "Replication": (
        replication.upsert_time_entries,
        replication.reference_audit,
        replication.approx_sync_lag,
    ),
    "Streams": (
        time_entries.stream_hours_spent,
        time_entries.stream_daily_client_hours,
        subscription_history.stream_allowance_alerts,
        attachments.stream_issue_chat_links,
        page_responses.stream_page_snapshot,
        page_responses.stream_backfill_titles,
        page_responses.stream_call_health,
        page_responses.stream_verify_updates,
    ),
    "Models": (
        issue_points.predict_issue_points,
        entry_task.predict_entry_task,
        cancel_risk.predict_subscription_cancel,
        client_hours.forecast_client_hours,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
