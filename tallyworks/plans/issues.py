"""Issue tracker reports."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    inline,
    least,
    lit,
    nullif,
    when,
    zeroifnull,
)

from tallyworks import defaults
from tallyworks.functions.dates import day_of, micros_between
from tallyworks.functions.numbers import total
from tallyworks.operators.hierarchy import roll_up
from tallyworks.operators.quantiles import exact_quantiles
from tallyworks.operators.spans import span, sum_over_spans
from tallyworks.operators.versions import filter_live, join_latest_child
from tallyworks.sources.tables import Tables

ATTACHMENT_ORDER = ("created_at", "id")
MICROS_PER_HOUR = 3_600_000_000
SUNDAY = 6


def get_live_issues(tables: Tables) -> DataFrame:
    """Return non-deleted issues, with ``id`` renamed to ``issue_id``."""
    return filter_live(tables.read("issues")).withColumnRenamed("id", "issue_id")


def filter_attachments_by_source(attachments: DataFrame, source_type: str) -> DataFrame:
    """Return non-deleted attachments with the given source type."""
    return filter_live(attachments).where(col("source_type") == source_type)


def filter_in_triage_or_cycle(issues: DataFrame, tables: Tables) -> DataFrame:
    """Return issues that are in triage or in an existing cycle, joined with their state and cycle columns."""
    cycles = tables.cycles().withColumn("in_cycle", lit(True))
    joined = issues.join(tables.states(), "state_id").join(cycles, "cycle_id", "left")
    return joined.where((col("state_type") == "triage") | col("in_cycle")).drop(
        "in_cycle"
    )


def issue_export(
    spark: SparkSession, data_dir: str, source_type: str = defaults.CHAT_SOURCE
) -> DataFrame:
    """Return all non-deleted issues that have a known team and state, with their cycle and latest chat link."""
    tables = Tables(spark, data_dir)
    issues = (
        get_live_issues(tables)
        .join(tables.teams(), "team_id")
        .join(tables.states(), "state_id")
    )
    chat_links = filter_attachments_by_source(tables.read("attachments"), source_type)
    issues_with_links = join_latest_child(
        issues, chat_links, "issue_id", ATTACHMENT_ORDER, {"slack_link": "url"}
    )
    return issues_with_links.join(tables.cycles(), "cycle_id", "left").select(
        "issue_id",
        "identifier",
        "title",
        "description",
        "created_at",
        "started_at",
        "completed_at",
        "team_key",
        "team_id",
        col("state_name").alias("status"),
        col("state_type").alias("status_type"),
        "cycle_id",
        "estimate",
        col("priority_label").alias("priority"),
        col("starts_at").alias("cycle_start"),
        col("ends_at").alias("cycle_end"),
        "slack_link",
    )


def team_cycle_issues(
    spark: SparkSession, data_dir: str, team_key: str = defaults.TEAM_KEY
) -> DataFrame:
    """Return one team's non-deleted issues that are in triage or assigned to a cycle."""
    tables = Tables(spark, data_dir)
    issues = get_live_issues(tables).join(
        tables.teams().where(col("team_key") == team_key), "team_id"
    )
    return filter_in_triage_or_cycle(issues, tables).select(
        "issue_id",
        day_of("created_at").alias("created_date"),
        "due_date",
        day_of("completed_at").alias("completed_date"),
        "created_at",
        col("state_name").alias("status"),
        "cycle_id",
        "cycle_number",
        day_of("starts_at").alias("cycle_start_date"),
        day_of("ends_at").alias("cycle_end"),
    )


def cycle_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points planned and completed on time per team and cycle, with a three-cycle rolling average."""
    tables = Tables(spark, data_dir)
    issues = (
        get_live_issues(tables)
        .join(tables.teams(), "team_id")
        .join(tables.cycles(), "cycle_id")
    )
    cycle_totals = issues.groupBy(
        "team_id", "cycle_id", "team_key", "cycle_number"
    ).agg(
        count("*").alias("issues"),
        total("estimate").alias("planned_points"),
        total("estimate", day_of("completed_at") <= day_of("ends_at")).alias(
            "completed_points"
        ),
    )
    rolling_window = (
        Window.partitionBy("team_id")
        .orderBy("cycle_number", "cycle_id")
        .rowsBetween(-2, 0)
    )
    return cycle_totals.withColumn(
        "rolling_points", avg("completed_points").over(rolling_window)
    )


def cycle_burndown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points in scope, remaining points and remaining issues for each day of each cycle."""
    tables = Tables(spark, data_dir)
    issues = get_live_issues(tables).join(
        tables.cycles().dropna(subset=["starts_at", "ends_at"]), "cycle_id"
    )

    def days_since_cycle_start(timestamp_col: str) -> Column:
        return datediff(day_of(timestamp_col), day_of("starts_at"))

    points = zeroifnull("estimate")
    last_day = days_since_cycle_start("ends_at")
    first_day = greatest(days_since_cycle_start("created_at"), lit(0))
    last_open_day = least(days_since_cycle_start("completed_at") - 1, last_day)
    spans = array(
        span(0, last_day, scope_points=0.0, remaining_points=0.0, remaining_issues=0),
        span(
            first_day,
            last_day,
            scope_points=points,
            remaining_points=0.0,
            remaining_issues=0,
        ),
        span(
            first_day,
            last_open_day,
            scope_points=0.0,
            remaining_points=points,
            remaining_issues=1,
        ),
    )
    measures = ["scope_points", "remaining_points", "remaining_issues"]
    daily_totals = sum_over_spans(
        issues.select("cycle_id", "starts_at", inline(spans)),
        ["cycle_id", "starts_at"],
        measures,
    )
    return daily_totals.select(
        "cycle_id", date_add(day_of("starts_at"), "step").alias("day"), *measures
    )


def project_backlog_by_week(
    spark: SparkSession,
    data_dir: str,
    since: date = defaults.HISTORY_START,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """Count each project's open, in-progress and overdue issues as of every Sunday, excluding canceled issues."""
    tables = Tables(spark, data_dir)
    canceled_states = tables.states().where(col("state_type") == "canceled")
    issues = (
        get_live_issues(tables)
        .where(col("project_id").isNotNull())
        .join(canceled_states, "state_id", "left_anti")
    )
    first_sunday = since + timedelta(days=SUNDAY - since.weekday())
    last_week = (as_of - first_sunday).days // 7

    def get_week_index(day: Column) -> Column:
        return coalesce(
            ceil(datediff(day, lit(first_sunday)) / 7), lit(last_week + 1)
        ).cast("int")

    opened_week = greatest(get_week_index(day_of("created_at")), lit(0))
    started_week = greatest(get_week_index(day_of("started_at")), opened_week)
    overdue_week = greatest(get_week_index(date_add("due_date", 1)), opened_week)
    last_open_week = least(get_week_index(day_of("completed_at")) - 1, lit(last_week))
    spans = array(
        span(
            opened_week,
            last_open_week,
            open_issues=1,
            open_points=zeroifnull("estimate"),
            in_progress=0,
            overdue=0,
        ),
        span(
            started_week,
            last_open_week,
            open_issues=0,
            open_points=0.0,
            in_progress=1,
            overdue=0,
        ),
        span(
            overdue_week,
            last_open_week,
            open_issues=0,
            open_points=0.0,
            in_progress=0,
            overdue=1,
        ),
    )
    measures = ["open_issues", "open_points", "in_progress", "overdue"]
    weekly_totals = sum_over_spans(
        issues.select("project_id", inline(spans)), ["project_id"], measures
    )
    return weekly_totals.select(
        "project_id",
        date_add(lit(first_sunday), col("step") * 7).alias("week_end"),
        *measures,
    )


def issue_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and 90th-percentile hours from creation to completion, and count missed due dates.

    Returns one row per team and priority. Issues completed before they were created are excluded.
    """
    tables = Tables(spark, data_dir)
    completed = get_live_issues(tables).where(col("completed_at") >= col("created_at"))
    lead_times = completed.select(
        "team_id",
        col("priority_label").alias("priority"),
        micros_between(col("created_at"), col("completed_at")).alias("micros"),
        when(day_of("completed_at") > col("due_date"), 1)
        .otherwise(0)
        .alias("missed_due"),
    )
    quantiles = {"median_hours": Fraction(1, 2), "p90_hours": Fraction(9, 10)}
    lead_time_stats = exact_quantiles(
        lead_times, ["team_id", "priority"], "micros", quantiles, sums=["missed_due"]
    )
    return lead_time_stats.join(tables.teams(), "team_id").select(
        "team_id",
        "priority",
        "team_key",
        col("row_count").alias("issues"),
        *[(col(name) / MICROS_PER_HOUR).alias(name) for name in quantiles],
        "missed_due",
    )


def issue_flow_by_local_day(
    spark: SparkSession, data_dir: str, time_zone: str = defaults.BUSINESS_TIME_ZONE
) -> DataFrame:
    """Count issues created, started and completed per team and calendar day in the business time zone."""
    stages = ("created", "started", "completed")
    issues = get_live_issues(Tables(spark, data_dir))
    events = issues.unpivot(
        ["team_id", "estimate"], [f"{stage}_at" for stage in stages], "event", "at"
    )
    events_by_day = events.where(col("at").isNotNull()).groupBy(
        "team_id", day_of("at", time_zone).alias("day")
    )
    return events_by_day.agg(
        *[count_if(col("event") == f"{stage}_at").alias(stage) for stage in stages],
        total("estimate", col("event") == "completed_at").alias("completed_points"),
    )


def issue_tree_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, points, open points and depth of the subtree rooted at each non-deleted issue."""
    points = zeroifnull("estimate")
    nodes = get_live_issues(Tables(spark, data_dir)).select(
        col("issue_id").alias("node"),
        nullif("parent_id", "issue_id").alias("parent"),
        lit(1).cast("bigint").alias("tree_issues"),
        points.alias("tree_points"),
        when(col("completed_at").isNull(), points).otherwise(0.0).alias("open_points"),
    )
    return roll_up(
        nodes, ["tree_issues", "tree_points", "open_points"]
    ).withColumnRenamed("node", "issue_id")
