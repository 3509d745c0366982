"""Recipes for joining tables and deduplicating versioned rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks import defaults
from tallyworks.functions.dates import day_of
from tallyworks.operators.joins import join_period, skew_join
from tallyworks.operators.versions import join_latest_child, latest_then_filter
from tallyworks.plans.identity import IdentityChain
from tallyworks.plans.issues import (
    ATTACHMENT_ORDER,
    filter_attachments_by_source,
    get_live_issues,
)
from tallyworks.plans.points import get_chargeable_issues
from tallyworks.plans.subscriptions import EFFECTIVE_ORDER, is_active
from tallyworks.plans.time_tracking import (
    get_current_names,
    get_reportable_entries,
    add_issue_identifier,
)
from tallyworks.sources.tables import Tables


def issues_with_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join issues to teams to add the team key."""
    tables = Tables(spark, data_dir)
    return (
        tables.read("issues")
        .join(tables.teams(), "team_id")
        .select("id", "identifier", "team_key")
    )


def issues_of_team(
    spark: SparkSession, data_dir: str, team_key: str = defaults.TEAM_KEY
) -> DataFrame:
    """Filter issues to the team with the given key, using a left semi join."""
    tables = Tables(spark, data_dir)
    team = tables.teams().where(col("team_key") == team_key)
    return (
        tables.read("issues")
        .join(team, "team_id", "left_semi")
        .select("id", "identifier", "title")
    )


def issues_with_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join issues to cycles to add the cycle number and start time."""
    tables = Tables(spark, data_dir)
    issues = tables.read("issues").join(tables.cycles(), "cycle_id", "left")
    return issues.select("id", "cycle_id", "cycle_number", "starts_at")


def attachments_with_live_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join attachments to live issues to add the issue identifier.

    Issues are filtered before the join, so no attachments are dropped.
    """
    tables = Tables(spark, data_dir)
    issues = get_live_issues(tables).select("issue_id", "identifier")
    return skew_join(tables.read("attachments"), issues, "issue_id", "left").select(
        "id", "url", "identifier"
    )


def entry_versions_on_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join time entry versions to live issues on the identifier in their external reference JSON."""
    tables = Tables(spark, data_dir)
    joined = skew_join(
        add_issue_identifier(tables.read("time_entries")),
        get_live_issues(tables),
        "identifier",
    )
    return joined.select("id", "rounded_hours", "issue_id")


def customer_project_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing customer and project pairs, one row per path linking them in the identity chain."""
    return (
        IdentityChain.of(Tables(spark, data_dir))
        .paths()
        .select("customer_id", "project_id")
    )


def issues_worked_in_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues that are in progress or whose effective date falls within their assigned cycle."""
    tables = Tables(spark, data_dir)
    cycles = tables.cycles().withColumns(
        {"period_start": day_of("starts_at"), "period_end": day_of("ends_at")}
    )
    joined = join_period(
        cycles,
        get_chargeable_issues(tables),
        "cycle_id",
        col("charged_on"),
        col("in_progress"),
    )
    return joined.select("id", "cycle_number", "charged_on", "in_progress")


def newest_code_links(
    spark: SparkSession, data_dir: str, source_type: str = "code"
) -> DataFrame:
    """Left join each live issue to its latest live attachment of the given source type."""
    tables = Tables(spark, data_dir)
    issues = get_live_issues(tables).select("issue_id")
    links = filter_attachments_by_source(tables.read("attachments"), source_type)
    return join_latest_child(
        issues,
        links,
        "issue_id",
        ATTACHMENT_ORDER,
        {"link": "url", "linked_at": "created_at"},
    )


def current_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name from each client's latest version, including soft-deleted versions."""
    return get_current_names(Tables(spark, data_dir))["client_id"]


def current_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name from each task's latest live version."""
    return get_current_names(Tables(spark, data_dir))["task_id"]


def subscriptions_last_seen_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate subscriptions to their latest version, then keep the active ones."""
    return latest_then_filter(
        Tables(spark, data_dir).read("subscription_history"),
        ["id"],
        EFFECTIVE_ORDER,
        is_active(),
    )


def named_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each time entry's latest version among the live ones with a matching task and client."""
    tables = Tables(spark, data_dir)
    entries = get_reportable_entries(tables.read("time_entries"), tables)
    return entries.select("id", "client", "task", "spent_date", "rounded_hours")
