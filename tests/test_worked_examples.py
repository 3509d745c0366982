"""Test jobs on small synthetic inputs against hand-calculated results."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyworks.catalog import JOBS
from tests.builders import (
    attribute,
    day,
    make_text_property,
    issue,
    build_linked_customer_tables,
    make_query_response,
    subscription,
    version,
)
from tests.support import assert_same_rows, collect_rows

TEAM = {"id": 1, "kind": "team", "team_key": "CORE"}


@pytest.fixture
def expect(spark, tables):
    """Return a helper that runs a job on the input tables and asserts that its full output matches the expected rows."""
    return lambda job_name, expected, **inputs: assert_same_rows(
        collect_rows(JOBS[job_name](spark, tables(**inputs))), expected
    )


def make_contract(contract_id, customer_id, start, end, amount):
    terms = {"start_date": start, "end_date": end, "total_amount": Decimal(amount)}
    return {"contract_id": contract_id, "customer_id": customer_id, **terms}


def cycle(cycle_id, start_day, end_day):
    return {
        "id": cycle_id,
        "kind": "cycle",
        "cycle_number": cycle_id,
        "starts_at": day(start_day),
        "ends_at": end_day and day(end_day),
    }


def make_workflow_export(export_id, account_id, export_day, *workflows):
    body = json.dumps({"zaps": workflows})
    return {
        "export_id": export_id,
        "account_id": account_id,
        "exported_at": day(export_day),
        "body": body,
    }


def to_decimals(*amounts):
    return map(Decimal, amounts)


# Contract 1 bills 103.33, 98.34 and 98.33; contract 2 bills -20 for 20 days, then -42; contract 3 ends before it starts.
CONTRACTS = [
    make_contract(1, 1, date(2025, 5, 1), date(2025, 8, 1), "300"),
    make_contract(2, None, date(2025, 6, 21), date(2025, 8, 11), "-62"),
    make_contract(3, 2, date(2025, 6, 10), date(2025, 6, 1), "999"),
]


def test_booked_amounts_are_eventually_fully_billed(expect):
    expected = [
        (date(2025, 5, 1), 1, *to_decimals("103.33", "300", "196.67")),
        (date(2025, 6, 1), 2, *to_decimals("78.34", "-62", "56.33")),
        (date(2025, 7, 1), 2, *to_decimals("56.33", "0", "0")),
    ]
    expect("revenue_by_month", expected, contracts=CONTRACTS)


def test_current_period_revenue_is_prorated_by_day(expect):
    expected = [
        (1, 1, *to_decimals("201.67", "201.67", "0")),
        (None, 1, *to_decimals("-20", "-10", "-10")),
    ]
    expect("deferred_revenue", expected, contracts=CONTRACTS)


def test_velocity_counts_points_completed_by_cycle_end_and_averages_three_cycles(
    expect,
):
    completions = [
        (1, 3.0, day(7, 23)),
        (1, 5.0, day(8)),
        (2, 6.0, day(9)),
        (4, None, day(9)),
        (5, 9.0, day(9)),
    ]
    issues = [
        issue(n, team_id=1, cycle_id=c, estimate=e, completed_at=ts)
        for n, (c, e, ts) in enumerate(completions)
    ]
    lookups = [
        TEAM,
        cycle(1, 1, 7),
        cycle(2, 8, 14),
        cycle(3, 15, 21),
        cycle(4, 22, 28),
        cycle(5, 29, None),
    ]
    expected = [
        (1, 1, "CORE", 1, 2, 8.0, 3.0, 3.0),
        (1, 2, "CORE", 2, 1, 6.0, 6.0, 4.5),
        (1, 4, "CORE", 4, 1, 0.0, 0.0, 3.0),
        (1, 5, "CORE", 5, 1, 9.0, 0.0, 2.0),
    ]
    expect("cycle_velocity", expected, issues=issues, lookups=lookups)


def test_burndown_covers_every_day_and_includes_scope_added_mid_cycle(expect):
    issues = [
        issue(1, cycle_id=1, estimate=3.0, created_at=day(1), completed_at=day(11, 20)),
        issue(2, cycle_id=1, estimate=2.0, created_at=day(12, 5)),
        issue(3, cycle_id=1, estimate=8.0, deleted=None),
        issue(4, cycle_id=2, estimate=8.0),
    ]
    daily_metrics = [
        (10, 3.0, 3.0, 1),
        (11, 3.0, 0.0, 0),
        (12, 5.0, 2.0, 1),
        (13, 5.0, 2.0, 1),
    ]
    expected = [
        (1, date(2025, 6, day_of_month), *metrics)
        for day_of_month, *metrics in daily_metrics
    ]
    expect(
        "cycle_burndown",
        expected,
        issues=issues,
        lookups=[cycle(1, 10, 13), cycle(2, 13, 10)],
    )


def test_lead_times_use_discrete_percentiles_and_exclude_negative_durations(expect):
    common_fields = {"team_id": 1, "due_date": date(2025, 6, 10)}
    issues = [
        issue(n, completed_at=day(10, hours), **common_fields)
        for n, hours in enumerate([-1, 0.5, 2, 10, 30])
    ]
    expect(
        "issue_lead_times",
        [(1, None, "CORE", 4, 2.0, 30.0, 1)],
        issues=issues,
        lookups=[TEAM],
    )


def test_points_rollup_stops_at_deleted_issue(expect):
    issues = [
        issue(1, estimate=1.0),
        issue(2, parent_id=1, estimate=2.0, completed_at=day(11)),
        issue(3, parent_id=2, estimate=4.0, deleted=True),
        issue(4, parent_id=3, estimate=8.0),
        issue(5, parent_id=2),
    ]
    expected = [
        (1, 3, 3.0, 1.0, 2),
        (2, 2, 2.0, 0.0, 1),
        (4, 1, 8.0, 8.0, 0),
        (5, 1, 0.0, 0.0, 0),
    ]
    expect("issue_tree_points", expected, issues=issues)


def test_records_cluster_by_email_or_domain_without_cross_matching(expect):
    values = [
        attribute(1, "email_addresses", [{"email_address": " Ann@a.example"}]),
        attribute(2, "email_addresses", [{"email_address": "ann@a.example"}]),
        attribute(2, "domains", [{"domain": "b.example"}, {"domain": ""}]),
        attribute(3, "domains", [{"domain": "B.example"}]),
        attribute(4, "domains", [{"domain": "ann@a.example"}, {"domain": ""}]),
    ]
    expect(
        "identity_clusters",
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
        record_values=values,
    )


@pytest.mark.parametrize(
    ("email", "sheet_rows", "finding"),
    [
        ("ann@a.example", 2, ("linked", 1, False)),
        ("ann@a.example", 1, ("no_project", 0, False)),
        (" ANN@a.example", 2, ("no_person", 0, True)),
    ],
)
def test_identity_chain_gaps_reports_first_missing_link(
    expect, email, sheet_rows, finding
):
    inputs = build_linked_customer_tables(email)
    expect(
        "identity_chain_gaps",
        [(1, *finding)],
        **inputs | {"id_sheets": inputs["id_sheets"][:sheet_rows]},
    )


def test_task_pages_match_by_id_before_identifier(expect):
    expected = [
        ("a", "I-1", "1", "agrees", 1, "I-1", True),
        ("b", "I-1", "2", "identifier_differs", 2, "I-2", False),
        ("c", "I-1", "01", "identifier_only", 1, "I-1", True),
        ("d", "i-1", "9", "unknown", None, None, None),
        ("e", "", "", "blank", None, None, None),
    ]
    property_names = ("Issue Identifier", "Issue ID")
    pages = [
        {
            "id": row[0],
            "properties": {
                name: make_text_property("rich_text", text)
                for name, text in zip(property_names, row[1:])
            },
        }
        for row in expected
    ]
    responses = [make_query_response(1, *pages, pages[0], page_set="tasks")]
    expect(
        "reconcile_task_pages",
        expected,
        page_responses=responses,
        issues=[issue(1), issue(2, deleted=None)],
    )


def test_invoice_audit_finds_duplicates_across_pages_and_gaps_within_series(expect):
    invoices = [
        ("a", "A-1-001"),
        ("b", " A-1-1"),
        ("c", "A-1-5"),
        ("c", "A-1-5"),
        ("d", "A-1-900000000"),
        ("e", "B-9"),
    ]
    pages = [
        {
            "id": page_id,
            "properties": {"Invoice Number": make_text_property("title", text)},
        }
        for page_id, text in invoices
    ]
    expected = [
        ("A-1", 1, 1, "duplicate", 2),
        ("A-1", 2, 4, "gap", 0),
        ("A-1", 6, 899_999_999, "gap", 0),
    ]
    expect(
        "invoice_number_audit",
        expected,
        page_responses=[make_query_response(1, *pages, page_set="invoices")],
    )


def test_return_to_previous_status_starts_new_span(expect):
    history = [(1, "active"), (2, "active"), (2, "active"), (90, None), (200, "active")]
    expected = [
        (1, day(1), day(90), "active", None, 2),
        (1, day(90), day(200), None, "active", 1),
        (1, day(200), None, "active", None, 1),
    ]
    expect(
        "subscription_status_spans",
        expected,
        subscription_history=[subscription(1, *record) for record in history],
    )


def test_subscription_counts_as_new_once_then_as_reactivated(expect):
    history = [(1, "active"), (3, "paused"), (4, "active")]
    versions = [
        subscription(1, 1, status, _fivetran_start=datetime(2025, month, 9))
        for month, status in history
    ]
    monthly_counts = [(1, 1, 0, 0), (1, 0, 0, 0), (0, 0, 0, 1), (1, 0, 1, 0)]
    expected = [
        (date(2025, month, 1), *counts)
        for month, counts in enumerate(monthly_counts, 1)
    ]
    expect("subscription_monthly_movement", expected, subscription_history=versions)


def test_weekly_hours_average_includes_empty_weeks_and_ties_pick_lowest_client_id(
    expect,
):
    logged_hours = [(2, 5, 4.0), (8, 3, 4.0), (23, None, 2.0), (30, 5, None)]
    entries = [
        version(
            n,
            1,
            user_id=1,
            spent_date=date(2025, 6, day_of_month),
            client_id=client_id,
            rounded_hours=hours,
        )
        for n, (day_of_month, client_id, hours) in enumerate(logged_hours)
    ]
    weeks = [(2, 8.0, 2, 2.0, 3), (23, 2.0, 1, 2.5, None), (30, 0.0, 1, 0.5, 5)]
    expect(
        "weekly_user_hours",
        [(1, date(2025, 6, monday), *metrics) for monday, *metrics in weeks],
        time_entries=entries,
    )


def test_unlinked_hours_classifies_each_link_state(expect):
    references = {
        "no_reference": "",
        "no_id": '{"id":"I-1"',
        "linked": '{"id":"I-1"}',
        "issue_not_live": '{"id":"I-2"}',
        "misspelt": '{"id":" i-2"}',
        "unknown_issue": '{"id":"I-3"}',
    }
    entries = [
        version(n, 1, rounded_hours=1.5, external_reference=text)
        for n, text in enumerate(references.values())
    ]
    issues = [issue(1), issue(2, deleted=True), issue(4, identifier="I-1")]
    expect(
        "unlinked_hours",
        [(None, state, 1, 1.5) for state in references],
        time_entries=entries,
        issues=issues,
    )


def test_workflow_changes_skips_malformed_but_not_empty_exports(expect):
    unchanged = {"id": 1, "title": "Same"}
    original = {"id": 2, "nodes": [{}]}
    updated = {"id": 2, "nodes": {"b": {}, "a": {}}}
    exports = [
        make_workflow_export(9, 1, 1, unchanged, original),
        make_workflow_export(8, 1, 2) | {"body": '{"zaps":['},
        make_workflow_export(
            7,
            1,
            100,
            unchanged,
            updated,
            original,
            {"id": 3, "status": "on"},
            {"title": "Without an id"},
        ),
        make_workflow_export(6, 2, 1, unchanged),
        make_workflow_export(5, 2, 2),
    ]
    expected = [
        (7, "2", 1, "changed", None, None, None, None, 1, 2),
        (7, "3", 1, "added", None, None, None, "on", None, 0),
        (5, "1", 2, "removed", "Same", None, None, None, 0, None),
    ]
    expect("workflow_changes", expected, workflow_exports=exports)


def test_app_usage_counts_latest_export_per_account(expect):
    enabled_workflow = {"status": "on", "nodes": [{"app": "mail"}, {"app": "mail"}, {}]}
    exports = [
        make_workflow_export(1, 1, 1, {"nodes": [{"app": "fax"}]}),
        make_workflow_export(2, 1, 2, enabled_workflow, enabled_workflow),
        make_workflow_export(
            3, 2, 1, {"status": "ON", "nodes": {"a": {"app": "mail"}}}
        ),
    ]
    expect(
        "workflow_app_usage",
        [("mail", 5, 3, 2, 2), (None, 2, 2, 2, 1)],
        workflow_exports=exports,
    )


def test_workflow_root_is_first_valid_root_id_in_document_order(expect):
    map_workflow = {
        "title": "Keyed",
        "nodes": {"z": {"root_id": ""}, "y": {"root_id": 100000}, "a": {"root_id": 2}},
    }
    array_workflow = {
        "title": "Listed",
        "nodes": [3, {"root_id": [1]}, {"root_id": " 7"}],
    }
    expected = [
        ("100000", "Keyed"),
        (" 7", "Listed"),
        (None, None),
        ("100000", "Keyed"),
    ]
    exports = [
        make_workflow_export(1, 1, 1, array_workflow, "stray", map_workflow, {}),
        make_workflow_export(2, 1, 2, map_workflow),
    ]
    expect("workflow_roots", expected, workflow_exports=exports)
