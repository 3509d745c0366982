"""Scheduled job that rebuilds the CRM views and the six recurring reports."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit

from tallyworks import defaults
from tallyworks.functions.structs import record
from tallyworks.plans.identity import IdentityChain
from tallyworks.plans.issues import issue_export, team_cycle_issues
from tallyworks.plans.points import (
    build_status_report,
    sum_points_by_status,
    build_tracker_report,
)
from tallyworks.plans.time_tracking import hours_spent
from tallyworks.session import run_concurrently
from tallyworks.sources.runs import (
    FINISHED_MARKER,
    get_run_checkpoint_dir,
    run_step_once,
)
from tallyworks.sources.storage import get_job_folder
from tallyworks.sources.tables import Tables

SOURCES = (
    "time_entries",
    "time_names",
    "issues",
    "attachments",
    "lookups",
    "subscription_history",
    "billing_objects",
    "record_values",
    "id_sheets",
)
VIEWS = ("email_addresses", "companies")


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = defaults.AS_OF,
    team_key: str = defaults.TEAM_KEY,
    source_type: str = defaults.CHAT_SOURCE,
) -> DataFrame:
    """Validate the sources, publish both CRM views, overwrite the six reports and return a manifest of the outputs.

    After an interruption, a rerun with the same parameters and ``output_dir`` writes only the missing reports.
    """
    tables = Tables(spark, data_dir)
    tables.check(SOURCES)
    chain = IdentityChain.of(tables)
    folder = get_job_folder(spark, output_dir, "refresh_reports")
    checkpoint_dir = get_run_checkpoint_dir(
        folder / "runs", data_dir, as_of, team_key, source_type
    )

    def read_output(name: str) -> DataFrame:
        return (
            spark.table(name)
            if name in VIEWS
            else spark.read.parquet((folder / name).path)
        )

    report_builders: dict[str, Callable[[], DataFrame]] = {
        "hours_spent": lambda: hours_spent(spark, data_dir),
        "issue_export": lambda: issue_export(spark, data_dir, source_type),
        "team_cycle_issues": lambda: team_cycle_issues(spark, data_dir, team_key),
        "points_tracker": lambda: build_tracker_report(tables, chain, as_of),
        "subscription_status": lambda: build_status_report(tables, chain, as_of),
        "points_by_status": lambda: sum_points_by_status(
            read_output("subscription_status")
        ),
    }

    def publish(name: str) -> Column:
        if name in report_builders:
            run_step_once(
                checkpoint_dir / name,
                lambda: (folder / name).store(report_builders[name]()),
            )
        return record(
            output_name=name,
            output_kind="table" if name in report_builders else "view",
            row_count=lit(read_output(name).count()).cast("bigint"),
            location=(folder / name).path if name in report_builders else name,
        )

    *independent_reports, dependent_report = report_builders
    outputs = [
        *run_concurrently(spark, publish, [*VIEWS, *independent_reports]),
        publish(dependent_report),
    ]
    (checkpoint_dir / FINISHED_MARKER).write_text()
    return spark.range(1).select(inline(array(*outputs)))
