"""Tests that query plans scale to large and skewed tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyworks.operators import joins
from tallyworks.operators.joins import fan_out_left_join, prefilter_by_keys, skew_join
from tallyworks.operators.versions import latest_per_key
from tallyworks.plans.exports import task_rows
from tallyworks.plans.issues import team_cycle_issues
from tallyworks.plans.points import points_by_status, points_double_counting
from tallyworks.plans.time_tracking import client_hours_rollup, hours_spent
from tallyworks.plans.time_tracking_sql import HOURS_SPENT
from tallyworks.session import scoped_settings
from tallyworks.sources import tables as table_sources
from tallyworks.sources.pages import listed_pages
from tallyworks.sources.tables import Tables
from tests.builders import (
    attribute,
    issue,
    build_linked_customer_tables,
    subscription,
    version,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    get_output_row_counts,
    collect_rows,
)

# Disable auto-broadcast and lower the AQE thresholds so Spark plans kilobytes of test data as if it were gigabytes.
LARGE_SCALE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with scoped_settings(spark, LARGE_SCALE_SPARK_CONF):
        yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_splits_hot_key_when_other_side_is_window_deduplicated(spark, how):
    facts_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS fact"
    )
    dim_df = latest_per_key(
        spark.range(180_000).selectExpr("id % 90000 AS key", "id"), ["key"], ["id"]
    )
    baseline_df, skew_join_df = (
        joined_df.groupBy("key")
        .agg(count("fact").alias("rows"), F.max("fact").alias("top"))
        .where("rows > 1")
        for joined_df in (
            facts_df.join(dim_df, "key", how),
            skew_join(facts_df, dim_df, "key", how),
        )
    )
    assert skew_join_df.collect() == baseline_df.collect()
    assert "skew=true" in get_physical_plan(
        skew_join_df
    ) and "skew=true" not in get_physical_plan(baseline_df)


def test_fan_out_left_join_splits_hot_key_on_right_side(spark):
    right_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS fact"
    )
    left_df = spark.createDataFrame([(0,), (0,), (1,), (3,), (None,)], "key bigint")
    counts_df = fan_out_left_join(left_df, right_df, "key").agg(
        count("*"), count_if(col("fact") != 0)
    )
    assert tuple(counts_df.collect()[0]) == (60_003, 60_001)
    assert "skew=true" in get_physical_plan(counts_df)


def test_hours_report_is_unchanged_when_ids_are_treated_as_hot_keys(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_MATCHES", 1)
    assert_matches_sql(hours_spent(spark, messy_dir), messy_dir, HOURS_SPENT)


def test_prefilter_broadcasts_keys_only_within_limit(spark, monkeypatch):
    assert prefilter_by_keys(spark.range(100), spark.range(5), ["id"]).count() == 5
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 4)
    unfiltered_df = prefilter_by_keys(spark.range(100), spark.range(5), ["id"])
    assert unfiltered_df.count() == 100 and "Broadcast" not in get_physical_plan(
        unfiltered_df
    )


def test_versions_are_partially_deduplicated_before_shuffle(spark, messy_dir):
    plan = get_physical_plan(
        latest_per_key(Tables(spark, messy_dir).read("time_entries"), ["id"])
    )
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_scans_prune_columns_and_push_down_soft_delete_filter(spark, messy_dir):
    plan = get_physical_plan(hours_spent(spark, messy_dir))
    assert "notes" not in plan and "description" not in plan
    assert plan.count("EqualNullSafe(_fivetran_deleted,false)") == 3


def test_rollup_aggregates_in_one_shuffle_without_client_names(spark, messy_dir):
    plan = get_physical_plan(client_hours_rollup(spark, messy_dir))
    partial_sums = [line for line in plan.splitlines() if "partial_sum" in line]
    assert len(partial_sums) == 1 and "client#" not in partial_sums[0]


def test_rollup_deduplicates_rows_and_separates_null_groups_from_subtotals(
    spark, tables
):
    def make_entry(entry_id, version_num, client=1, task=1, **columns):
        return version(entry_id, version_num, client_id=client, task_id=task, **columns)

    names = [
        version(1, 1, kind="client", name="Old"),
        version(1, 2, kind="client"),
        version(1, 1, kind="task"),
    ]
    entries = [
        make_entry(1, 1, spent_date=date(2025, 6, 9), rounded_hours=2.0),
        make_entry(1, 2, client=None, rounded_hours=4.0),
        make_entry(2, 1),
        make_entry(3, 1, task=None, rounded_hours=8.0),
        make_entry(4, 1, client=9, rounded_hours=16.0),
    ]
    rollup_df = client_hours_rollup(
        spark, tables(time_entries=entries * 2, time_names=names * 2)
    )
    monthly_hours = [(date(2025, 6, 1), 2.0), (None, 0.0)]
    expected_groups = [
        (level, 1, month, None, None, 1, hours)
        for level in ("task", "month")
        for month, hours in monthly_hours
    ]
    expected_totals = [
        ("client", 1, None, None, None, 2, 2.0),
        ("total", None, None, None, None, 2, 2.0),
    ]
    assert_same_rows(collect_rows(rollup_df), expected_groups + expected_totals)
    assert collect_rows(client_hours_rollup(spark, tables(time_names=names))) == []


def test_export_pushes_down_page_set_filter_and_does_not_shuffle(spark, messy_dir):
    plan = get_physical_plan(
        task_rows(
            listed_pages(Tables(spark, messy_dir).read("page_responses"), "tasks")
        )
    )
    assert (
        "EqualTo(page_set,tasks)" in plan
        and "EqualTo(request,query)" in plan
        and "Exchange" not in plan
    )


def test_lookups_are_broadcast_only_within_size_limit(spark, messy_dir, monkeypatch):
    assert (
        get_physical_plan(team_cycle_issues(spark, messy_dir)).count(
            "BroadcastHashJoin"
        )
        == 3
    )
    monkeypatch.setattr(table_sources, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_physical_plan(team_cycle_issues(spark, messy_dir))


def test_shared_domain_does_not_cause_customer_company_join_explosion(spark, tables):
    size = 4000
    billing_rows = []
    crm_values = []
    sheet_rows = []
    for n in range(size):
        email = f"{n}@free.example"
        billing_rows.append({"id": n, "kind": "customer", "email": email})
        billing_rows.append(
            {"id": n, "kind": "subscription_item", "subscription_id": n, "plan_id": 2}
        )
        crm_values.append(
            attribute(
                -n - 1,
                "email_addresses",
                [{"email_address": email, "email_domain": "free"}],
                9,
            )
        )
        crm_values.append(attribute(n, "domains", [{"domain": "free"}]))
        sheet_rows.append(
            {"sheet": "company_ids", "attio_company_id": n, "linear_customer_id": n}
        )
        sheet_rows.append(
            {"sheet": "project_ids", "linear_customer_id": n, "linear_project_id": n}
        )
    data_dir = tables(
        lookups=build_linked_customer_tables()["lookups"],
        billing_objects=billing_rows,
        record_values=crm_values,
        id_sheets=sheet_rows,
        subscription_history=[subscription(n, 1, customer_id=n) for n in range(size)],
        issues=[issue(n, project_id=n, state_id=4, estimate=2.0) for n in range(size)],
    )
    totals_df = points_by_status(spark, data_dir)
    double_counted_df = points_double_counting(spark, data_dir)
    assert collect_rows(totals_df) == [("Done", 2.0 * size * size)]
    assert sorted(collect_rows(double_counted_df)) == [
        (n, f"I-{n}", size, size, size, 1, 2.0 * (size - 1)) for n in range(size)
    ]
    assert (
        max(
            get_output_row_counts(totals_df, "Join")
            + get_output_row_counts(double_counted_df, "Join")
        )
        == size
    )
