"""Streaming jobs over time entry versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyworks.functions.numbers import total
from tallyworks.operators.joins import semi_join_null_safe
from tallyworks.operators.versions import VERSION_ORDER, filter_live, join_dimensions
from tallyworks.plans.time_tracking import (
    get_current_names,
    build_hours_report,
    get_issue_details,
    add_issue_identifier,
)
from tallyworks.session import run_concurrently
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.storage import get_job_folder, materialize, scratch_table
from tallyworks.sources.tables import Tables
from tallyworks.streaming.runner import process_available_batches, read_table_stream

VERSION_SCHEMA = "updated_at timestamp_ntz, _fivetran_synced timestamp_ntz"
REPORT_SCHEMA = f"""
    time_entry_id bigint, client string, task string, rounded_hours double, linear_identifier string,
    estimate double, title string, issue_status string, issue_created date, issue_started date,
    issue_completed date, {VERSION_SCHEMA}"""
MEMBER_SCHEMA = "id bigint, client_id bigint, spent_date date, rounded_hours double"
ENTRY_SCHEMA = f"{MEMBER_SCHEMA}, {VERSION_SCHEMA}"
TOTAL_SCHEMA = "client_id bigint, spent_date date, entries bigint, hours double"


def stream_hours_spent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update the hours ``report`` as time entry versions arrive.

    A newer live version with a known task and client replaces all rows for its entry. Other versions are ignored.
    """
    tables = Tables(spark, data_dir)
    folder = get_job_folder(spark, output_dir, "stream_hours_spent")
    report = KeyedTable(folder / "report", ["time_entry_id"], REPORT_SCHEMA)
    dimensions = get_current_names(tables)
    dimensions = dict(
        zip(dimensions, run_concurrently(spark, materialize, dimensions.values()))
    )
    issues = get_issue_details(tables)

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        entries = report.newer_rows(
            join_dimensions(add_issue_identifier(batch_df), dimensions),
            VERSION_ORDER,
            batch=batch_df,
        )
        report.replace(batch_label, build_hours_report(entries, issues, *VERSION_ORDER))

    live_versions = filter_live(
        arrivals or read_table_stream(tables, "time_entries", folder)
    )
    required_columns = [
        "task_id",
        "client_id",
        "rounded_hours",
        "external_reference",
        *VERSION_ORDER,
    ]
    process_available_batches(
        live_versions.select(col("id").alias("time_entry_id"), *required_columns),
        folder,
        upsert_batch,
    )
    return report.read().drop(*VERSION_ORDER)


def stream_daily_client_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Maintain ``totals``, the entry count and hours per client and day, as time entry versions arrive.

    A correction affects both the entry's old group and its new one. Those groups are recomputed rather than
    adjusted by a delta, so rounding errors do not accumulate. Entries are stored twice, by id in ``entries``
    and by group in ``members``, so that a batch needs no full scan of either table.
    """
    folder = get_job_folder(spark, output_dir, "stream_daily_client_hours")
    group_keys = ["client_id", "spent_date"]
    entries = KeyedTable(folder / "entries", ["id"], ENTRY_SCHEMA)
    members = KeyedTable(
        folder / "members", [*group_keys, "id"], MEMBER_SCHEMA, looked_up_by=group_keys
    )
    totals = KeyedTable(folder / "totals", group_keys, TOTAL_SCHEMA)
    if entries.exists() and not members.exists():
        members.replace("rebuilt", entries.read())

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        with scratch_table(entries.newer_rows(batch_df, VERSION_ORDER)) as updates:
            superseded = entries.read_for(updates).join(updates, "id", "left_semi")
            with scratch_table(
                updates.unionByName(superseded).select(*group_keys, "id")
            ) as changed_keys:
                affected_groups = changed_keys.select(*group_keys).distinct()
                unchanged = semi_join_null_safe(
                    members.read_for(changed_keys), affected_groups, group_keys
                ).join(updates, "id", "left_anti")
                group_totals = (
                    updates.select(*members.columns)
                    .unionByName(unchanged)
                    .groupBy(*group_keys)
                )
                group_totals = group_totals.agg(
                    count("*").alias("entries"), total("rounded_hours").alias("hours")
                )
                # Write totals first: until the entries are also written, a replayed batch detects the same changes.
                totals.replace(batch_label, group_totals, keys=affected_groups)
            members.replace(batch_label, updates, keys=superseded)
            entries.replace(batch_label, updates)

    live_versions = filter_live(
        arrivals or read_table_stream(Tables(spark, data_dir), "time_entries", folder)
    )
    process_available_batches(
        live_versions.select(*entries.columns), folder, upsert_batch
    )
    return totals.read()
