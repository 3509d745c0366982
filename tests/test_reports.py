"""Tests for business rules in the recurring reports that a plausible but incorrect query would break."""

from datetime import date

import pytest

from tallyworks.plans.crm import companies, crm_value_audit, email_addresses
from tallyworks.plans.issues import issue_export, team_cycle_issues
from tallyworks.plans.points import (
    points_allowance_usage,
    points_tracker,
    subscription_status,
)
from tallyworks.plans.time_tracking import hours_spent, restated_hours
from tallyworks.recipes.selecting import issues_by_status_and_points
from tests.builders import (
    attribute,
    day,
    issue,
    build_linked_customer_tables,
    subscription,
    version,
)
from tests.support import collect_rows

TRACKER_ROWS = [
    {"id": 1, "kind": "team", "team_key": "CORE"},
    {"id": 2, "kind": "workflow_state", "state_name": "New", "state_type": "triage"},
    {"id": 3, "kind": "workflow_state", "state_name": "Doing", "state_type": "started"},
    {"id": 4, "kind": "cycle", "cycle_number": 9},
]
COMPANY_OBJECT_ROWS = [{"id": 1, "kind": "crm_object", "singular_noun": "Company"}]


def make_completed_issue(issue_id, **columns):
    return issue(
        issue_id, **{"project_id": 7, "state_id": 4, "estimate": 3.0, **columns}
    )


def get_charged_issue_identifiers(report_df):
    return sorted(row.linear_issue_identifier for row in report_df.collect())


def test_deleted_versions_are_excluded_for_tasks_but_not_clients(spark, tables):
    names = [
        version(1, version_num, deleted, kind=kind, name=f"{kind} {version_num}")
        for kind in ("task", "client")
        for version_num, deleted in ((1, False), (2, None), (3, True))
    ]
    data_dir = tables(
        time_names=names, time_entries=[version(1, 1, task_id=1, client_id=1)]
    )
    assert collect_rows(hours_spent(spark, data_dir).select("task", "client")) == [
        ("task 1", "client 3")
    ]


def test_falls_back_to_older_entry_version_when_latest_has_unknown_task(spark, tables):
    names = [version(1, 1, kind="task"), version(1, 1, kind="client")]
    entries = [
        version(
            1,
            version_num,
            client_id=1,
            task_id=version_num,
            rounded_hours=float(version_num),
        )
        for version_num in (1, 2)
    ]
    report_df = hours_spent(spark, tables(time_names=names, time_entries=entries))
    assert collect_rows(report_df.select("rounded_hours")) == [(1.0,)]


def test_redated_entry_counts_in_old_month_at_close_and_new_month_after_restatement(
    spark, tables
):
    entries = [
        version(1, 20, client_id=1, spent_date=date(2025, 6, 20), rounded_hours=2.0),
        version(1, 40, client_id=1, spent_date=date(2025, 5, 20), rounded_hours=3.0),
    ]
    assert sorted(
        collect_rows(restated_hours(spark, tables(time_entries=entries)))
    ) == [
        (1, date(2025, 5, 1), 0.0, 3.0, 3.0),
        (1, date(2025, 6, 1), 2.0, 0.0, -2.0),
    ]


def test_issue_with_only_deleted_link_is_exported_with_null_link(spark, tables):
    link = {
        "id": 1,
        "issue_id": 1,
        "url": "gone",
        "source_type": "slack",
        "_fivetran_deleted": True,
    }
    issues = [
        issue(issue_id, deleted, team_id=1, state_id=2)
        for issue_id, deleted in ((1, False), (2, None), (3, True))
    ]
    export_df = issue_export(
        spark, tables(lookups=TRACKER_ROWS, issues=issues, attachments=[link])
    )
    assert collect_rows(export_df.select("issue_id", "slack_link")) == [(1, None)]


def test_unmatched_cycle_id_does_not_qualify_issue(spark, tables):
    cases = ((1, 2, 99), (2, 3, 99), (3, 3, 4))
    issues = [
        issue(issue_id, team_id=1, state_id=state, cycle_id=cycle)
        for issue_id, state, cycle in cases
    ]
    report_df = team_cycle_issues(spark, tables(lookups=TRACKER_ROWS, issues=issues))
    assert sorted(
        collect_rows(report_df.select("issue_id", "cycle_id", "cycle_number"))
    ) == [(1, 99, None), (3, 4, 9)]


def test_company_uses_max_domain_and_requires_non_empty_attribute(spark, tables):
    values = [
        attribute(1, "domains", [{"domain": "b.example"}, {"domain": "a.example"}]),
        attribute(2, "description", [{"value": "text"}]),
        attribute(3, "name", []),
    ]
    companies_df = companies(
        spark, tables(lookups=COMPANY_OBJECT_ROWS, record_values=values)
    )
    assert sorted(collect_rows(companies_df)) == [
        (1, None, "b.example"),
        (2, None, None),
    ]


@pytest.mark.parametrize("publish", [companies, email_addresses])
def test_rerun_replaces_view(spark, tables, publish):
    for num_records in (1, 2):
        values = [
            attribute(record_id, "email_addresses", [{}])
            for record_id in range(num_records)
        ]
        publish(spark, tables(lookups=COMPANY_OBJECT_ROWS, record_values=values))
        assert spark.sql(f"SELECT * FROM {publish.__name__}").count() == num_records


def test_invalid_crm_values_are_quarantined_with_their_shape(spark, tables, output_dir):
    shape_by_invalid_value = {
        "": "invalid",
        "[{}": "invalid",
        "null": "not_array",
        "{}": "not_array",
        "[{},1]": "mixed",
    }
    values = [
        {"record_id": 1, "name": "name", "value": value}
        for value in [*shape_by_invalid_value, None, "[]", "[{}]"]
    ]
    crm_value_audit(spark, tables(record_values=values), output_dir)
    quarantine_df = spark.read.parquet(f"{output_dir}/crm_value_audit/quarantine")
    assert (
        dict(collect_rows(quarantine_df.select("value", "shape")))
        == shape_by_invalid_value
    )


def test_billing_period_includes_full_last_day_and_in_progress_and_deleted_issues(
    spark, tables
):
    issues = [
        make_completed_issue(1, completed_at=day(30, 23.99)),
        make_completed_issue(2, completed_at=day(31)),
        make_completed_issue(3, created_at=day(1), state_id=5),
        make_completed_issue(4, created_at=day(1)),
        make_completed_issue(5, deleted=True),
    ]
    data_dir = tables(
        **build_linked_customer_tables(),
        issues=issues,
        subscription_history=[subscription(1, 1)],
    )
    assert get_charged_issue_identifiers(points_tracker(spark, data_dir)) == [
        "I-1",
        "I-3",
        "I-5",
    ]
    assert (
        get_charged_issue_identifiers(
            points_tracker(spark, data_dir, as_of=date(2025, 7, 1))
        )
        == []
    )


def test_canceled_subscription_does_not_fall_back_to_older_active_version(
    spark, tables
):
    history = [subscription(1, 1), subscription(1, 2, "canceled")]
    data_dir = tables(
        **build_linked_customer_tables(),
        issues=[make_completed_issue(1)],
        subscription_history=history,
    )
    assert get_charged_issue_identifiers(points_tracker(spark, data_dir)) == []


def test_points_tracker_and_subscription_status_order_versions_differently(
    spark, tables
):
    history = [
        subscription(1, 1, created=day(2)),
        subscription(1, 2, "canceled", created=day(1)),
    ]
    data_dir = tables(
        **build_linked_customer_tables(),
        issues=[make_completed_issue(1)],
        subscription_history=history,
    )
    assert get_charged_issue_identifiers(points_tracker(spark, data_dir)) == ["I-1"]
    assert subscription_status(spark, data_dir).count() == 0


def test_second_subscription_item_duplicates_report_rows_but_not_points_used(
    spark, tables
):
    data_dir = tables(
        **build_linked_customer_tables(items=2),
        issues=[make_completed_issue(1)],
        subscription_history=[subscription(1, 1)],
    )
    assert get_charged_issue_identifiers(points_tracker(spark, data_dir)) == [
        "I-1",
        "I-1",
    ]
    assert collect_rows(points_allowance_usage(spark, data_dir)) == [
        (1, 1, 10, 1, 3.0, 7.0, False)
    ]


def test_email_join_is_case_sensitive(spark, tables):
    data_dir = tables(
        **build_linked_customer_tables("Ann@a.example"),
        issues=[make_completed_issue(1)],
        subscription_history=[subscription(1, 1)],
    )
    assert get_charged_issue_identifiers(points_tracker(spark, data_dir)) == []


def test_subscription_status_sorts_by_status_then_points_descending(spark, tables):
    issues = [
        make_completed_issue(1, estimate=None),
        make_completed_issue(2, estimate=1.0),
        make_completed_issue(3, estimate=8.0),
        make_completed_issue(4, state_id=5),
    ]
    data_dir = tables(
        **build_linked_customer_tables(),
        issues=issues,
        subscription_history=[subscription(1, 1)],
    )
    assert [row[0] for row in subscription_status(spark, data_dir).collect()] == [
        "I-4",
        "I-3",
        "I-2",
        "I-1",
    ]


def test_issue_report_sorts_by_status_then_points_descending(spark, tables):
    states_and_points = [(4, None), (4, 1.0), (5, 2.0), (4, 3.0), (None, 0.0), (4, 3.0)]
    issues = [
        issue(n, state_id=state, estimate=points)
        for n, (state, points) in enumerate(states_and_points)
    ]
    report_df = issues_by_status_and_points(
        spark, tables(issues=issues, lookups=build_linked_customer_tables()["lookups"])
    )
    assert [row.issue_id for row in report_df.collect()] == [4, 2, 3, 5, 1, 0]
