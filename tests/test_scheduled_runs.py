"""Tests for the scheduled report refresh, incremental loads and the CLI."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyworks import cli
from tallyworks.catalog import JOBS
from tallyworks.plans import refresh
from tallyworks.plans.replication import (
    merge_load,
    reference_audit,
    upsert_time_entries,
)
from tallyworks.plans.replication_sql import UPSERT_TIME_ENTRIES
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.runs import FINISHED_MARKER, get_run_checkpoint_dir
from tallyworks.sources.schemas import TABLE_SCHEMAS
from tallyworks.sources.storage import Location
from tallyworks.sources.tables import SchemaMismatchError, Tables
from tests.builders import version
from tests.support import (
    Stop,
    assert_matches_sql,
    collect_rows,
    run_sql,
    get_reference_sql,
    inject_failure,
)


def test_interrupted_refresh_resumes_without_recomputing_finished_reports(
    spark, messy_dir, output_dir, monkeypatch
):
    inject_failure(monkeypatch, refresh, "issue_export", call=1)
    with pytest.raises(Stop):
        refresh.refresh_reports(spark, messy_dir, output_dir)
    finished_files = set(Path(output_dir, "refresh_reports", "hours_spent").iterdir())

    outputs = refresh.refresh_reports(spark, messy_dir, output_dir).collect()
    assert (
        set(Path(output_dir, "refresh_reports", "hours_spent").iterdir())
        == finished_files
    )
    assert [output.output_kind for output in outputs] == ["view"] * 2 + ["table"] * 6
    for name, kind, row_count, location in outputs:
        published_df = (
            spark.table(location) if kind == "view" else spark.read.parquet(location)
        )
        assert_matches_sql(published_df, messy_dir, get_reference_sql(JOBS[name]))
        assert row_count == len(run_sql(messy_dir, get_reference_sql(JOBS[name]))[1])


def test_only_latest_run_resumes_if_unfinished_with_same_parameters(spark, tmp_path):
    runs_dir = Location(spark, tmp_path)
    interrupted_run = get_run_checkpoint_dir(runs_dir, "june")
    assert get_run_checkpoint_dir(runs_dir, "june").path == interrupted_run.path
    other_run = get_run_checkpoint_dir(runs_dir, "may")
    rerun = get_run_checkpoint_dir(runs_dir, "june")
    (rerun / FINISHED_MARKER).write_text()
    assert (
        len(
            {
                interrupted_run.path,
                other_run.path,
                rerun.path,
                get_run_checkpoint_dir(runs_dir, "june").path,
            }
        )
        == 4
    )


def test_refresh_writes_nothing_on_schema_drift(spark, tables, output_dir):
    data_dir = tables()
    pq.write_table(
        pa.table({"row_id": ["1"], "sheet": ["company_ids"]}),
        f"{data_dir}/id_sheets.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="row_id is string, expected bigint.*linear_project_id is missing",
    ):
        refresh.refresh_reports(spark, data_dir, output_dir)
    assert not Path(output_dir).exists()


def test_interrupted_upsert_resumes_from_first_unmerged_load(
    spark, messy_dir, output_dir, monkeypatch
):
    inject_failure(monkeypatch, Location, "write_text", call=2)
    with pytest.raises(Stop):
        upsert_time_entries(spark, messy_dir, output_dir)
    for _ in range(2):
        assert_matches_sql(
            upsert_time_entries(spark, messy_dir, output_dir),
            messy_dir,
            UPSERT_TIME_ENTRIES,
        )
    assert (
        len(
            list(
                Path(output_dir, "upsert_time_entries", "current", "commits").glob("0*")
            )
        )
        == 3
    )


@pytest.mark.parametrize(
    "boundary",
    [date(2025, 1, 1), date(2025, 7, 1)],
    ids=["last load", "end not reached"],
)
def test_open_load_is_merged_again_when_new_rows_arrive(
    spark, tables, output_dir, boundary
):
    versions = [version(1, 1, notes="first"), version(1, 2, deleted=True)]
    upsert_time_entries(
        spark, tables(time_entries=versions[:1]), output_dir, [boundary]
    )
    current_df = upsert_time_entries(
        spark, tables(time_entries=versions), output_dir, [boundary]
    )
    assert collect_rows(current_df.select("notes", "_fivetran_deleted")) == [
        (None, True)
    ]


def test_merge_load_is_order_independent_and_idempotent(spark, messy_dir, tmp_path):
    versions_df = Tables(spark, messy_dir).read("time_entries")
    table = KeyedTable(Location(spark, tmp_path), ["id"], TABLE_SCHEMAS["time_entries"])
    for load_name, comparison in (("late", ">="), ("early", "<"), ("late again", ">=")):
        merge_load(
            table,
            load_name,
            versions_df.where(f"_fivetran_synced {comparison} '2025-05-01'"),
        )
    assert_matches_sql(table.read(), messy_dir, UPSERT_TIME_ENTRIES)


def test_reference_audit_writes_dangling_foreign_keys(spark, tables, output_dir):
    contracts = [
        {"contract_id": key, "customer_id": customer_id}
        for key, customer_id in enumerate([1, 2, 2, None])
    ]
    billing_objects = [
        {"id": 1, "kind": "customer"},
        {"id": 2, "kind": "subscription_item"},
    ]
    reference_audit(
        spark, tables(contracts=contracts, billing_objects=billing_objects), output_dir
    )
    assert collect_rows(
        spark.read.parquet(f"{output_dir}/reference_audit/dangling")
    ) == [("contracts.customer_id", 2, 2)]


def test_cli_passes_parameters_and_writes_result(spark, messy_dir, output_dir):
    cli.main(
        [
            "active_subscriptions",
            "--data-dir",
            messy_dir,
            "--output-dir",
            output_dir,
            "--as-of",
            "2025-03-09",
        ]
    )
    result_df = spark.read.parquet(f"{output_dir}/active_subscriptions/result")
    march_rows, default_rows = (
        set(JOBS["active_subscriptions"](spark, messy_dir, **options).collect())
        for options in ({"as_of": date(2025, 3, 9)}, {})
    )
    assert set(result_df.collect()) == march_rows != default_rows


def test_cli_format_none_writes_only_job_outputs(spark, messy_dir, output_dir):
    cli.main(
        [
            "export_tasks",
            "--data-dir",
            messy_dir,
            "--output-dir",
            output_dir,
            "--format",
            "none",
        ]
    )
    assert sorted(
        path.name for path in Path(output_dir, "export_tasks").glob("[!.]*")
    ) == ["csv", "summary.json"]


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)
