"""Recipes for reading, projecting, filtering, sorting and writing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, desc_nulls_last, lit

from tallyworks import defaults
from tallyworks.functions.dates import day_of, effective_date, seconds_between
from tallyworks.functions.text import recode
from tallyworks.operators.joins import in_period
from tallyworks.operators.versions import (
    DELETED_COLUMN,
    SYNCED_COLUMN,
    filter_live,
    is_live,
)
from tallyworks.plans.issues import filter_in_triage_or_cycle, get_live_issues
from tallyworks.plans.subscriptions import (
    EFFECTIVE_FROM_COLUMN,
    get_subscription_versions,
)
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.storage import get_job_folder
from tallyworks.sources.tables import Tables
from tallyworks.sources.views import replace_temp_view

STATUS_LABELS = {
    "active": "Paying",
    "past_due": "Behind with payment",
    "trialing": "On trial",
}


def subscription_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the subscription items from a source file shared with another table."""
    return Tables(spark, data_dir).subscription_items()


def issue_texts_as_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write issue titles and descriptions to CSV, preserving quotes and line breaks, and read them back."""
    issues = (
        Tables(spark, data_dir)
        .read("issues")
        .select("id", "title", "description", "estimate", "created_at")
    )
    return write_csv(
        issues, get_job_folder(spark, output_dir, "issue_texts_as_csv") / "csv"
    )


def open_issues_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the live issues that are not completed as the temp view ``open_issues``."""
    open_issues = get_live_issues(Tables(spark, data_dir)).where(
        col("completed_at").isNull()
    )
    return replace_temp_view(
        open_issues.select("issue_id", "identifier", "title", "due_date"), "open_issues"
    )


def issues_with_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename issue columns to spreadsheet headers, which may contain spaces."""
    headers = {
        "identifier": "Issue ID",
        "title": "Title",
        "estimate": "Points Assigned",
        "due_date": "Due On",
    }
    return (
        Tables(spark, data_dir).read("issues").select(*headers).toDF(*headers.values())
    )


def entries_with_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entry versions, replacing the replication columns with ``live`` and the sync lag in seconds."""
    sync_lag = seconds_between(col("updated_at"), col(SYNCED_COLUMN)).cast("double")
    versions = Tables(spark, data_dir).read("time_entries")
    return versions.withColumns({"live": is_live(), "delay_seconds": sync_lag}).drop(
        DELETED_COLUMN, SYNCED_COLUMN
    )


def live_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attachments whose soft-delete flag is false. Rows with a null flag are excluded."""
    return filter_live(Tables(spark, data_dir).read("attachments")).drop(DELETED_COLUMN)


def versions_in_status(
    spark: SparkSession, data_dir: str, status: str = "past_due"
) -> DataFrame:
    """Return subscription versions whose status exactly matches ``status``."""
    return (
        Tables(spark, data_dir)
        .read("subscription_history")
        .where(col("status") == status)
    )


def scheduled_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live issues across all teams that are in triage or assigned to an existing cycle."""
    tables = Tables(spark, data_dir)
    return filter_in_triage_or_cycle(get_live_issues(tables), tables).select(
        "issue_id", "state_type", "cycle_id", "cycle_number"
    )


def periods_containing(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return subscription versions whose billing period contains ``as_of``, inclusive of both bounds."""
    versions = get_subscription_versions(
        Tables(spark, data_dir).read("subscription_history")
    )
    return versions.where(in_period(lit(as_of))).select(
        "subscription_id", "status", "period_start", "period_end"
    )


def issues_by_status_and_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort live issues by status, then by points descending. The id breaks ties and avoids partition skew."""
    tables = Tables(spark, data_dir)
    issues = (
        get_live_issues(tables)
        .join(tables.states(), "state_id", "left")
        .select("issue_id", "state_name", "estimate")
    )
    return issues.orderBy(
        asc_nulls_first("state_name"), desc_nulls_last("estimate"), "issue_id"
    )


def creation_days(
    spark: SparkSession, data_dir: str, time_zone: str = defaults.BUSINESS_TIME_ZONE
) -> DataFrame:
    """Return each issue's creation date in UTC and in the business time zone."""
    date_columns = day_of("created_at").alias("utc_day"), day_of(
        "created_at", time_zone
    ).alias("local_day")
    return Tables(spark, data_dir).read("issues").select("id", *date_columns)


def charge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date on which each issue is charged to a subscription."""
    return (
        Tables(spark, data_dir)
        .read("issues")
        .select("id", effective_date().alias("charged_on"))
    )


def labelled_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each subscription version's status to a display label, leaving unmapped statuses unchanged."""
    versions = Tables(spark, data_dir).read("subscription_history")
    return versions.select(
        "id", EFFECTIVE_FROM_COLUMN, recode(col("status"), STATUS_LABELS).alias("label")
    )
