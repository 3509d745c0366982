"""Tests for daily points usage snapshots: point-in-time correctness and incremental runs."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyworks.plans import snapshots as snapshot_plans
from tallyworks.plans.snapshots import daily_points_snapshots
from tallyworks.sources.daily_table import DailyTable
from tests.builders import day, issue, build_linked_customer_tables, subscription
from tests.support import (
    Stop,
    assert_same_rows,
    get_output_row_counts,
    collect_rows,
    inject_failure,
    read_job_summary,
)

DONE, DOING = 4, 5


def june(day_of_month):
    return date(2025, 6, day_of_month)


def work(issue_id, estimate, state=DONE, **timestamps):
    return issue(
        issue_id, project_id=7, state_id=state, estimate=estimate, **timestamps
    )


@pytest.fixture
def snapshots(spark, tables, output_dir):
    """Return a function that runs the job for a range of June days and maps each snapshot day to (issues, points)."""

    def run(issues, first_day, last_day, versions=(subscription(1, 1),), **options):
        data_dir = tables(
            **build_linked_customer_tables(),
            issues=issues,
            subscription_history=versions
        )
        rows = daily_points_snapshots(
            spark, data_dir, output_dir, june(first_day), june(last_day), **options
        ).collect()
        assert len(rows) == len({row.day for row in rows})
        return {row.day.day: (row.issues, row.points_used) for row in rows}

    return run


def test_snapshots_are_point_in_time_correct(snapshots):
    issues = [
        work(1, 1.0, created_at=day(6)),
        work(2, 2.0, created_at=day(1), started_at=day(2), completed_at=day(8)),
        work(3, 4.0, created_at=day(1), completed_at=day(7)),
        work(4, 8.0, created_at=day(1), started_at=day(2), completed_at=day(3)),
        work(5, 16.0, DOING, created_at=day(1), started_at=day(8), completed_at=day(2)),
        work(6, None, created_at=day(8), completed_at=day(5)),
        work(7, 32.0, state=None, created_at=day(6)),
    ]
    versions = [subscription(1, 1), subscription(1, 1), subscription(1, 9, "canceled")]
    assert snapshots(issues, 3, 10, versions) == {
        5: (1, 2.0),
        6: (2, 3.0),
        7: (3, 7.0),
        8: (5, 23.0),
    }


def test_usage_is_zero_before_first_charge_and_large_estimate_does_not_affect_later_precision(
    snapshots,
):
    issues = [
        work(1, 1e18, created_at=day(1), started_at=day(6), completed_at=day(20)),
        work(2, 0.25, DOING, created_at=day(1), started_at=day(7)),
    ]
    versions = [subscription(1, 1), subscription(1, 21, current_period_start=day(21))]
    usage_by_day = snapshots(issues, 5, 22, versions)
    assert [usage_by_day[n] for n in (5, 6, 7, 20, 21)] == [
        (0, 0.0),
        (1, 1e18),
        (2, 1e18),
        (2, 1e18),
        (1, 0.25),
    ]
    assert sorted(usage_by_day) == list(range(5, 23))


def test_null_join_keys_do_not_match_and_duplicates_are_preserved(spark, tables):
    linked_tables = build_linked_customer_tables()
    linked_tables["billing_objects"] *= 2
    issues = [
        *[work(1, 2.0, created_at=day(6))] * 2,
        issue(2, state_id=DONE, estimate=4.0, created_at=day(5)),
    ]
    versions = [
        subscription(1, 1),
        subscription(2, 1, customer_id=None),
        subscription(None, 1, customer_id=9),
    ]
    data_dir = tables(**linked_tables, issues=issues, subscription_history=versions)
    snapshots_df = daily_points_snapshots(
        spark, data_dir, first_day=june(5), last_day=june(6)
    )
    unmatched_rows = [(june(n), key, 0, 0.0) for n in (5, 6) for key in (2, None)]
    assert_same_rows(
        collect_rows(
            snapshots_df.select("day", "subscription_id", "issues", "points_used")
        ),
        [(june(5), 1, 0, 0.0), (june(6), 1, 2, 4.0)] * 2 + unmatched_rows,
    )


def test_no_subscriptions_produce_no_snapshots(snapshots):
    assert snapshots([work(1, 1.0)], 5, 20, versions=[]) == {}


def test_daily_rows_are_not_shuffled_and_partitions_scale_with_subscriptions(
    spark, tables, monkeypatch
):
    def fake_fill(_, days, df):
        assert len(df.collect()) == 100 * len(days) == 2600
        assert (
            max(get_output_row_counts(df, "Exchange", "shuffleRecordsWritten")) <= 500
        )
        partition_counts = (
            df.groupBy(spark_partition_id().alias("task")).count().collect()
        )
        assert (
            len(partition_counts) == 8
            and max(row["count"] for row in partition_counts) <= 500
        )

    monkeypatch.setattr(DailyTable, "fill", fake_fill)
    monkeypatch.setattr(snapshot_plans, "MAX_TASK_ROWS", 500)
    versions = [subscription(key, 1) for key in range(100)]
    data_dir = tables(
        **build_linked_customer_tables(),
        issues=[work(1, 1.0)],
        subscription_history=versions
    )
    daily_points_snapshots(spark, data_dir, first_day=june(5), last_day=june(30))


def test_incremental_runs_backfill_missing_days_and_redo_overwrites_only_requested_days(
    spark, snapshots, output_dir
):
    assert snapshots([], 4, 5) == {5: (0, 0.0)}
    assert snapshots([], 7, 7) == {7: (0, 0.0)}
    issues = [work(1, 3.0, created_at=day(5))]
    assert snapshots(issues, 4, 8) == {
        5: (0, 0.0),
        6: (1, 3.0),
        7: (0, 0.0),
        8: (1, 3.0),
    }
    assert read_job_summary(output_dir, "daily_points_snapshots")["days_written"] == 2

    assert snapshots(
        issues, 5, 6, [subscription(1, 1), subscription(1, 6, "paused")], redo=True
    ) == {5: (1, 3.0)}
    assert snapshots([], 4, 8) == {5: (1, 3.0), 7: (0, 0.0), 8: (1, 3.0)}
    day_df = spark.read.parquet(
        str(Path(output_dir, "daily_points_snapshots", "days"))
    ).where("day = '2025-06-08'")
    assert len(collect_rows(day_df)) == 1 and get_output_row_counts(
        day_df, "Scan", "numFiles"
    ) == [1]


def test_failed_run_leaves_no_partial_days_and_next_run_backfills(
    snapshots, monkeypatch
):
    issues = [work(1, 3.0, created_at=day(5))]
    snapshots([], 5, 6)
    inject_failure(monkeypatch, DailyTable, "fill", call=1)
    with pytest.raises(Stop):
        snapshots(issues, 6, 6, redo=True)
    assert snapshots(issues, 5, 6) == {5: (0, 0.0), 6: (1, 3.0)}


def test_today_resolves_to_utc_date(spark, tables):
    data_dir = tables(
        subscription_history=[
            subscription(1, 1, current_period_end=datetime(2999, 1, 1))
        ]
    )
    start_date = datetime.now(UTC).date()
    days = [
        row.day
        for row in daily_points_snapshots(
            spark, data_dir, first_day=start_date, last_day="today"
        ).collect()
    ]
    assert start_date <= max(days) <= datetime.now(UTC).date()
