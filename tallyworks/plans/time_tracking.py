"""Time tracking reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    grouping,
    lead,
    lit,
    min_by,
    struct,
    trim,
    unix_date,
    upper,
    when,
    zeroifnull,
)

from tallyworks.functions.dates import day_of, truncate_to_month, truncate_to_week
from tallyworks.functions.numbers import total
from tallyworks.functions.text import has_text
from tallyworks.operators.documents import with_json_member
from tallyworks.operators.joins import fan_out_left_join, skew_join
from tallyworks.operators.versions import (
    DELETED_COLUMN,
    SYNCED_COLUMN,
    VERSION_ORDER,
    filter_live,
    is_live,
    latest_after_join,
    latest_live_per_key,
    latest_per_key,
)
from tallyworks.sources.tables import Tables


def get_current_names(tables: Tables) -> dict[str, DataFrame]:
    """Return the task and client name lookups by join key. Soft-deleted versions are excluded for tasks only."""
    return {
        "task_id": latest_live_per_key(tables.task_versions(), ["task_id"]).select(
            "task_id", "task"
        ),
        "client_id": latest_per_key(tables.client_versions(), ["client_id"]).select(
            "client_id", "client"
        ),
    }


def add_issue_identifier(entries: DataFrame) -> DataFrame:
    """Add the linked issue's ``identifier``, extracted from each entry's external reference.

    Call this before ranking versions to keep the much larger JSON string out of the shuffles.
    """
    return with_json_member(entries, "identifier", "external_reference", "id")


def get_current_entries(versions: DataFrame) -> DataFrame:
    """Return the latest live version of each time entry."""
    return latest_live_per_key(versions, ["id"])


def get_reportable_entries(versions: DataFrame, tables: Tables) -> DataFrame:
    """Return each time entry's latest live version among those that match a ``task`` and a ``client``."""
    return latest_after_join(versions, get_current_names(tables), ["id"])


def aggregate_project_hours(tables: Tables, *keys: str, where: Column) -> DataFrame:
    """Aggregate ``entries`` and ``hours`` by ``project_id`` and ``keys`` for current entries matching ``where``.

    Each entry takes its project from the linked issue. If several live issues share an identifier, the one
    with the lowest id is used to avoid double counting.
    """
    entries = get_current_entries(
        add_issue_identifier(tables.read("time_entries"))
    ).where(where)
    issue_totals = entries.groupBy("identifier", *keys).agg(
        count("*").alias("entries"), total("rounded_hours").alias("hours")
    )
    issues = filter_live(tables.read("issues")).groupBy("identifier")
    projects = issues.agg(min_by("project_id", "id").alias("project_id")).where(
        col("project_id").isNotNull()
    )
    by_project = skew_join(issue_totals, projects, "identifier").groupBy(
        "project_id", *keys
    )
    return by_project.agg(
        F.sum("entries").alias("entries"), F.sum("hours").alias("hours")
    )


def get_issue_details(tables: Tables) -> DataFrame:
    """Return the live issues with the columns used by the hours report."""
    issues = filter_live(tables.read("issues")).join(
        tables.states(), "state_id", "left"
    )
    return issues.select(
        "identifier",
        "estimate",
        "title",
        col("state_name").alias("issue_status"),
        day_of("created_at").alias("issue_created"),
        day_of("started_at").alias("issue_started"),
        day_of("completed_at").alias("issue_completed"),
    )


def build_hours_report(
    entries: DataFrame, issues: DataFrame, *extra_columns: str
) -> DataFrame:
    """Left join time entries to ``issues`` from ``get_issue_details``, retaining the entries' ``extra_columns``.

    ``entries`` must have client and task names, and the ``identifier`` from ``add_issue_identifier``.
    """
    return fan_out_left_join(entries, issues, "identifier").select(
        "time_entry_id",
        "client",
        "task",
        "rounded_hours",
        col("identifier").alias("linear_identifier"),
        *issues.drop("identifier").columns,
        *extra_columns,
    )


def hours_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current time entry with its client, task and linked issue.

    Hours are not aggregated. An entry appears once per live issue matching its identifier, or once with
    null issue columns if there is no match.
    """
    tables = Tables(spark, data_dir)
    entries = get_reportable_entries(
        add_issue_identifier(tables.read("time_entries")), tables
    )
    return build_hours_report(
        entries.withColumnRenamed("id", "time_entry_id"), get_issue_details(tables)
    )


def current_time_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current name and version count of each client and task."""
    versions = (
        Tables(spark, data_dir)
        .read("time_names")
        .where(col("kind").isin("client", "task"))
    )
    sort_key = when(
        (col("kind") == "client") | is_live(), struct(*VERSION_ORDER, "name")
    )
    names = versions.groupBy("kind", "id").agg(
        F.max(sort_key).alias("newest"), count_distinct(SYNCED_COLUMN).alias("versions")
    )
    return names.where(col("newest").isNotNull()).select(
        "kind", "id", "newest.name", "newest.updated_at", "versions"
    )


def stale_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entries whose latest version the hours report excludes, with the reason and any hours reported instead."""
    tables = Tables(spark, data_dir)
    versions = tables.read("time_entries")
    for key, names in (
        ("task_id", filter_live(tables.task_versions())),
        ("client_id", tables.client_versions()),
    ):
        known_keys = names.select(key).distinct().withColumn(f"known_{key}", lit(True))
        versions = skew_join(versions, known_keys, key, "left")
    exclusion_reason = (
        when(col(DELETED_COLUMN), "deleted")
        .when(col(DELETED_COLUMN).isNull(), "null_flag")
        .when(col("known_task_id").isNull(), "unknown_task")
        .when(col("known_client_id").isNull(), "unknown_client")
    )
    version = struct(*VERSION_ORDER, "fault", "rounded_hours")
    entries = (
        versions.withColumn("fault", exclusion_reason)
        .groupBy("id")
        .agg(
            F.max(version).alias("newest"),
            F.max(when(col("fault").isNull(), version)).alias("shown"),
        )
    )
    return entries.where(col("newest.fault").isNotNull()).select(
        col("id").alias("time_entry_id"),
        col("newest.fault").alias("reason"),
        col("newest.rounded_hours").alias("newest_hours"),
        col("shown").isNotNull().alias("reported"),
        col("shown.rounded_hours").alias("reported_hours"),
    )


def doubled_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate identifiers among live issues and the excess hours their join fan-out adds to the hours report."""
    tables = Tables(spark, data_dir)
    issue_counts = (
        filter_live(tables.read("issues"))
        .groupBy("identifier")
        .agg(count("*").alias("issues"))
    )
    entries = get_reportable_entries(
        add_issue_identifier(tables.read("time_entries")), tables
    )
    totals = entries.groupBy("identifier").agg(
        count("*").alias("entries"), total("rounded_hours").alias("hours")
    )
    duplicates = issue_counts.where(col("issues") > 1).join(totals, "identifier")
    return duplicates.withColumn("excess_hours", col("hours") * (col("issues") - 1))


def client_hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reported hours by client, month and task name, with subtotals and a grand total, for invoicing.

    ``level`` distinguishes subtotal rows from groups with a null month or task name.
    """
    tables = Tables(spark, data_dir)
    entries = get_reportable_entries(tables.read("time_entries"), tables)
    entries = entries.withColumn("month", truncate_to_month("spent_date"))
    level = (
        when(grouping("task") == 0, "task")
        .when(grouping("month") == 0, "month")
        .when(grouping("client_id") == 0, "client")
        .otherwise("total")
    )
    totals = entries.rollup("client_id", "month", "task").agg(
        level.alias("level"),
        count("*").alias("entries"),
        total("rounded_hours").alias("hours"),
    )
    # Join client names after the rollup to keep them out of the ranking and aggregation shuffles.
    enriched = skew_join(
        totals, get_current_names(tables)["client_id"], "client_id", "left"
    )
    return enriched.select(
        "level", "client_id", "month", "task", "client", "entries", "hours"
    )


def issue_hours_vs_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each live issue's logged hours to its point estimate, including contributor count and date range."""
    tables = Tables(spark, data_dir)
    entries = get_current_entries(add_issue_identifier(tables.read("time_entries")))
    issue_totals = entries.groupBy("identifier").agg(
        count("*").alias("entries"),
        count_distinct("user_id").alias("people"),
        F.sum("rounded_hours").alias("hours"),
        F.min("spent_date").alias("first_day"),
        F.max("spent_date").alias("last_day"),
    )
    issues = skew_join(
        filter_live(tables.read("issues")), issue_totals, "identifier", "left"
    )
    return issues.select(
        col("id").alias("issue_id"),
        "identifier",
        "estimate",
        *[
            zeroifnull(column).alias(column)
            for column in ("entries", "people", "hours")
        ],
        "first_day",
        "last_day",
    ).withColumn(
        "hours_per_point", when(col("estimate") > 0, col("hours") / col("estimate"))
    )


def unlinked_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hours by client and ``link_state``: either linked to a live issue, or the reason for no match."""
    tables = Tables(spark, data_dir)
    normalized_id = upper(trim("identifier")).alias("spelling")
    versions = add_issue_identifier(tables.read("time_entries")).withColumn(
        "has_reference", has_text("external_reference")
    )
    references = (
        get_current_entries(versions)
        .groupBy("client_id", "has_reference", "identifier")
        .agg(count("*").alias("entries"), total("rounded_hours").alias("hours"))
    )
    issues = tables.read("issues")
    exact_lookup = issues.groupBy("identifier").agg(
        bool_or(is_live()).alias("issue_live")
    )
    normalized_lookup = (
        issues.select(normalized_id).distinct().withColumn("has_alike", lit(True))
    )
    joined = skew_join(references, exact_lookup, "identifier", "left")
    joined = skew_join(
        joined.select("*", normalized_id), normalized_lookup, "spelling", "left"
    )
    link_state = (
        when(~col("has_reference"), "no_reference")
        .when(col("identifier").isNull(), "no_id")
        .when(col("issue_live"), "linked")
        .when(~col("issue_live"), "issue_not_live")
        .when(col("has_alike"), "misspelt")
        .otherwise("unknown_issue")
    )
    return joined.groupBy("client_id", link_state.alias("link_state")).agg(
        F.sum("entries").alias("entries"), F.sum("hours").alias("hours")
    )


def restated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's monthly hours as of month-end close with the current totals.

    Differences come from late-arriving entries and corrections. Only versions synced before month end count
    toward the close, so each entry's history is first deduplicated to its latest live version per sync month.
    """
    versions = (
        Tables(spark, data_dir)
        .read("time_entries")
        .withColumn("arrived", truncate_to_month(SYNCED_COLUMN))
    )
    arrival_window = Window.partitionBy("id").orderBy("arrived")
    version = struct(
        *VERSION_ORDER,
        "client_id",
        truncate_to_month("spent_date").alias("month"),
        "rounded_hours",
    )
    history = latest_live_per_key(versions, ["id", "arrived"]).select(
        "arrived",
        lead("arrived").over(arrival_window).alias("next_arrival"),
        F.max(version).over(arrival_window).alias("best"),
    )
    month = col("best.month")
    is_current = col("next_arrival").isNull()
    is_valid_at_close = (col("arrived") <= month) & (
        is_current | (col("next_arrival") > month)
    )
    effective_versions = history.where(
        month.isNotNull() & (is_current | is_valid_at_close)
    )
    monthly_totals = effective_versions.groupBy("best.client_id", "best.month").agg(
        total("best.rounded_hours", is_valid_at_close).alias("hours_at_close"),
        total("best.rounded_hours", is_current).alias("hours_now"),
    )
    return monthly_totals.withColumn(
        "restated", col("hours_now") - col("hours_at_close")
    )


def weekly_user_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's weekly hours and days worked, with a four-week rolling average and top client by hours."""
    entries = get_current_entries(Tables(spark, data_dir).read("time_entries")).dropna(
        subset=["user_id", "spent_date"]
    )
    weekday_bit = expr("shiftleft(1, weekday(spent_date))")
    client_totals = entries.groupBy(
        "user_id", truncate_to_week("spent_date").alias("week_start"), "client_id"
    ).agg(total("rounded_hours").alias("hours"), bit_or(weekday_bit).alias("weekdays"))
    client_sort_key = when(
        col("client_id").isNotNull(), struct(-col("hours"), "client_id")
    )
    weekly_totals = client_totals.groupBy("user_id", "week_start").agg(
        F.sum("hours").alias("hours"),
        bit_count(bit_or("weekdays")).cast("bigint").alias("days_worked"),
        F.min(client_sort_key)["client_id"].alias("main_client_id"),
    )
    four_week_window = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    rolling_average = (F.sum("hours").over(four_week_window) / 4).alias(
        "four_week_average"
    )
    return weekly_totals.select(
        "user_id",
        "week_start",
        "hours",
        "days_worked",
        rolling_average,
        "main_client_id",
    )
