"""Test the company overview and CRM record merging against hand-computed rows. All names are synthetic."""

from datetime import date
from decimal import Decimal

from tallyworks.plans.crm import merge_crm_records
from tallyworks.plans.overview import company_overview
from tests.builders import (
    attribute,
    issue,
    build_linked_customer_tables,
    subscription,
    version,
)
from tests.support import assert_same_rows, get_output_row_counts, collect_rows


def on_sheet(row_id, company_id, customer_id):
    return {
        "row_id": row_id,
        "sheet": "company_ids",
        "attio_company_id": company_id,
        "linear_customer_id": customer_id,
    }


def make_project_mapping(row_id, customer_id, project_id):
    return {
        "row_id": row_id,
        "sheet": "project_ids",
        "linear_customer_id": customer_id,
        "linear_project_id": project_id,
    }


def test_overview_deduplicates_links_and_attributes_full_totals_to_each_company(
    spark, tables
):
    rows = build_linked_customer_tables()
    rows["record_values"] += [
        rows["record_values"][0],
        *[attribute(key, "name", [{"value": "B"}]) for key in (3, 4)],
    ]
    rows["id_sheets"] += [
        on_sheet(3, 2, 8),
        make_project_mapping(4, 8, 7),
        make_project_mapping(5, 8, 9),
        make_project_mapping(6, 8, None),
    ]
    rows["id_sheets"] += [on_sheet(7, 3, 6), on_sheet(8, 3, 6)]
    issues = [
        issue(key, deleted, project_id=7, state_id=state, estimate=estimate)
        for key, deleted, state, estimate in [
            (1, False, 5, 3),
            (2, False, 5, None),
            (3, False, 4, 5),
            (4, True, 5, 8),
        ]
    ]
    entries = [
        version(
            key,
            1,
            spent_date=spent_date,
            rounded_hours=1.5,
            external_reference='{"id":"I-3"}',
        )
        for key, spent_date in enumerate([date(2025, 6, 30), date(2025, 7, 1)])
    ]
    terms = {
        "start_date": date(2024, 7, 1),
        "end_date": date(2024, 10, 1),
        "total_amount": Decimal(300),
    }
    contracts = [{"contract_id": 1, "customer_id": 1, **terms}]
    history = [subscription(1, 1), subscription(2, 1, "canceled")]
    data_dir = tables(
        **rows,
        issues=issues,
        time_entries=entries,
        contracts=contracts,
        subscription_history=history,
    )
    expected = [
        (2, None, 1, 2, 1, 300, 2, 3.0, 1.5),
        (3, "B", 0, 1, 0, 0, 2, 3.0, 1.5),
        (4, "B", 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(collect_rows(company_overview(spark, data_dir)), expected)


def test_overview_avoids_join_fanout_on_shared_customers_and_projects(spark, tables):
    ids = range(1000)
    addresses = [
        {"email_address": f"{n}@a.example", "email_domain": "a.example"} for n in ids
    ]
    companies = [attribute(n, "domains", [{"domain": "a.example"}]) for n in ids]
    data_dir = tables(
        lookups=build_linked_customer_tables()["lookups"],
        billing_objects=[
            {"id": n, "kind": "customer", "email": f"{n}@a.example"} for n in ids
        ],
        record_values=[attribute(-1, "email_addresses", addresses, 9), *companies],
        id_sheets=[
            row
            for n in ids
            for row in (on_sheet(2 * n, n, 6), make_project_mapping(2 * n + 1, 6, n))
        ],
    )
    overview_df = company_overview(spark, data_dir)
    assert {(row.customers, row.projects) for row in overview_df.collect()} == {
        (1000, 1000)
    }
    assert max(get_output_row_counts(overview_df, "Join")) == 1000


def test_merged_records_keep_all_values_and_prefer_most_frequent(
    spark, tables, output_dir
):
    values = [
        attribute(
            1,
            "email_addresses",
            [{"email_address": " Ann@a.example"}, {"email_address": "z@a.example"}] * 2,
        ),
        attribute(
            1,
            "name",
            [
                {"first_name": "Ann", "last_name": "Lee"},
                {"value": " ", "first_name": "Unused"},
            ],
        ),
        attribute(2, "email_addresses", [{"email_address": "ann@a.example"}]),
        attribute(2, "name", [{"last_name": "Lee "}]),
        attribute(3, "domains", [{"domain": "A.example"}, "stray"]),
        attribute(4, "stage", [{"value": "Lead"}]),
    ]
    expected = [
        (1, "email_addresses", "ann@a.example", 2, True),
        (1, "email_addresses", "z@a.example", 1, False),
        (1, "name", "Ann Lee", 1, False),
        (1, "name", "Lee", 1, True),
        (3, "domains", "a.example", 1, True),
    ]
    assert_same_rows(
        collect_rows(
            merge_crm_records(spark, tables(record_values=values), output_dir)
        ),
        expected,
    )
    survivors_df = spark.read.parquet(f"{output_dir}/merge_crm_records/survivors")
    assert_same_rows(collect_rows(survivors_df), [(1, 1), (2, 1), (3, 3), (4, 4)])
