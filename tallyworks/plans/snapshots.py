"""Daily snapshots of the points used by each active subscription."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    array_distinct,
    array_union,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyworks import defaults
from tallyworks.functions.dates import as_date, day_of
from tallyworks.functions.structs import record
from tallyworks.operators.joins import skew_join
from tallyworks.operators.versions import latest_per_key
from tallyworks.plans.identity import IdentityChain
from tallyworks.plans.points import PERIOD_COLUMNS, get_chargeable_issues
from tallyworks.plans.subscriptions import (
    EFFECTIVE_ORDER,
    EFFECTIVE_FROM_COLUMN,
    is_active,
    get_subscription_versions,
)
from tallyworks.sources.daily_table import DailyTable
from tallyworks.sources.storage import get_job_folder, observe_metrics, scratch_table
from tallyworks.sources.tables import Tables

SNAPSHOT_SCHEMA = """
    day date, subscription_id bigint, customer_id bigint, period_start date, period_end date, issues bigint,
    points_used double"""

# Start and end columns of a date range, both inclusive.
SPAN = ("since", "until")

# Subscriptions that share this key have identical points usage on any given day.
USAGE_KEY = ("portfolio", "period_start")

WEEK_DAYS = 7

# Each write task sorts its snapshots by day, which takes about 100 bytes per row.
MAX_TASK_ROWS = 500_000


def _sum_usage(rows: DataFrame, *keys: Column | str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("issues").alias("issues"), F.sum("points_used").alias("points_used")
    )


def _explode_spans_to_days(spans: DataFrame) -> DataFrame:
    return spans.withColumn("day", explode(sequence(*SPAN))).drop(*SPAN)


def build_active_spans(history: DataFrame, first: date, last: date) -> DataFrame:
    """Return the ``SPAN`` in which each subscription version is current and active, clipped to ``[first, last]``.

    Versions are deduplicated to the latest per day, so each window partition holds at most one row per day.
    """
    versions = get_subscription_versions(history).where(
        day_of(EFFECTIVE_FROM_COLUMN) <= last
    )
    versions = versions.withColumn(
        "since", greatest(day_of(EFFECTIVE_FROM_COLUMN), lit(first))
    )
    superseded_on = lead("since").over(
        Window.partitionBy("subscription_id").orderBy("since")
    )
    spans = latest_per_key(
        versions, ["subscription_id", "since"], EFFECTIVE_ORDER
    ).withColumns(
        {
            "since": greatest("since", "period_start"),
            "until": least(superseded_on - 1, "period_end", lit(last)),
        }
    )
    active_spans = spans.where(is_active() & (col("since") <= col("until"))).dropna(
        subset=list(PERIOD_COLUMNS)
    )
    return active_spans.select("subscription_id", "customer_id", *PERIOD_COLUMNS, *SPAN)


def split_issues_into_phases(issues: DataFrame, first: date, last: date) -> DataFrame:
    """Split the lifecycle of each ``portfolio`` issue at its start and completion dates, clipped to ``[first, last]``.

    ``charged_on`` and ``in_progress`` hold the issue's point-in-time state, which is constant over a phase's ``SPAN``.
    """
    created, started, completed = map(
        day_of, ("created_at", "started_at", "completed_at")
    )
    boundaries = array(
        *[greatest(day, created, lit(first)) for day in (created, started, completed)]
    )
    phases = issues.withColumn("turns", sort_array(array_distinct(boundaries)))
    phases = phases.select("*", posexplode("turns").alias("place", "since"))
    since = col("since")
    return phases.where(since <= last).select(
        "portfolio",
        "since",
        least(get("turns", col("place") + 1) - 1, lit(last)).alias("until"),
        when(completed <= since, completed)
        .when(started <= since, started)
        .otherwise(created)
        .alias("charged_on"),
        ((started <= since) & ((completed > since) | col("in_progress")))
        .eqNullSafe(True)
        .alias("in_progress"),
        lit(1).alias("issues"),
        col("estimate").alias("points_used"),
    )


def aggregate_period_charges(spans: DataFrame, phases: DataFrame) -> DataFrame:
    """Sum the issues and points charged per ``USAGE_KEY`` and ``SPAN``. ``from`` and ``to`` bound the key's active days.

    Identical spans are aggregated, so a key has at most one row per date pair regardless of its issue count.
    """
    phases = _sum_usage(phases, "portfolio", *SPAN, "charged_on", "in_progress")
    periods = spans.groupBy(*USAGE_KEY).agg(
        F.min("since").alias("from"), F.max("until").alias("to")
    )
    since = greatest("since", "from")
    until = least("until", "to")
    is_charged = col("in_progress") | (col("charged_on") >= col("period_start"))
    charges = skew_join(
        phases, periods, "portfolio", condition=is_charged & (since <= until)
    )
    return _sum_usage(
        charges, *USAGE_KEY, "from", "to", since.alias("since"), until.alias("until")
    )


def aggregate_usage_intervals(charges: DataFrame) -> DataFrame:
    """Sum the output of ``aggregate_period_charges`` over intervals in which the set of charges is constant.

    Each interval runs from ``step_start`` to ``step_end``. Totals use addition only, so a very large estimate
    cannot cause floating-point precision loss on the days after it stops being charged.
    """
    # A zero charge spanning the key's full range ensures that days without issues also get an interval.
    zero_charge = record(since=col("from"), until=col("to"), issues=0, points_used=0.0)
    charge_array = array_append(
        collect_list(struct(*SPAN, "issues", "points_used")), zero_charge
    )
    # Repartition to avoid skew: with the join's partitioning, one task would sum all periods of a large portfolio.
    charges_by_key = (
        charges.repartition(*USAGE_KEY)
        .groupBy(*USAGE_KEY, "from", "to")
        .agg(charge_array.alias("charges"))
    )
    boundaries = sort_array(
        array_union("charges.since", transform("charges.until", lambda day: day + 1))
    )
    intervals = charges_by_key.withColumn("turns", boundaries).select(
        "*", posexplode("turns").alias("place", "step_start")
    )
    intervals = intervals.withColumn(
        "step_end", get("turns", col("place") + 1) - 1
    ).select("*", inline("charges"))
    return _sum_usage(
        intervals.where(col("step_start").between(*map(col, SPAN))),
        *USAGE_KEY,
        "step_start",
        "step_end",
    )


def repartition_by_week(
    spans: DataFrame, first: date, last: date, subscriptions: int
) -> DataFrame:
    """Split spans into weeks counted from ``first``, then repartition by week and subscription hash bucket.

    The bucket count is based on the expected row count after exploding to days, estimated from ``subscriptions``.
    Spark would size the partitions by shuffle bytes, which are far smaller than the exploded data.
    """
    num_days = (last - first).days + 1
    num_buckets = max(
        1, math.ceil(subscriptions * min(num_days, WEEK_DAYS) / MAX_TASK_ROWS)
    )
    weeks = sequence(
        *[(datediff(day, lit(first)) / WEEK_DAYS).cast("int") for day in SPAN]
    )
    week_start = date_add(lit(first), col("week") * WEEK_DAYS)
    weekly_spans = spans.withColumn("week", explode(weeks)).withColumns(
        {
            "since": greatest("since", week_start),
            "until": least("until", week_start + (WEEK_DAYS - 1)),
        }
    )
    partition_id = col("week") * num_buckets + pmod(
        F.hash("subscription_id"), lit(num_buckets)
    )
    return weekly_spans.repartitionById(
        math.ceil(num_days / WEEK_DAYS) * num_buckets, partition_id
    ).drop("week")


def build_daily_snapshots(
    spans: DataFrame, phases: DataFrame, first: date, last: date, subscriptions: int
) -> DataFrame:
    """Build daily snapshots, keeping each day's rows in a small number of partitions.

    ``spans`` is the output of ``build_active_spans`` with the customer's ``portfolio`` added. Subscriptions are never
    joined directly to issues, only to the ``aggregate_usage_intervals`` result. That is computed once per key, and
    the number of distinct period start dates is bounded. Spans are exploded to days after the final shuffle.
    """
    since = greatest("since", "step_start")
    until = least("until", "step_end")
    usage = skew_join(
        spans,
        aggregate_usage_intervals(aggregate_period_charges(spans, phases)),
        USAGE_KEY,
        "left",
        condition=since <= until,
    )
    measures = [zeroifnull(name).alias(name) for name in ("issues", "points_used")]
    usage = usage.select(
        since.alias("since"),
        until.alias("until"),
        "subscription_id",
        "customer_id",
        *PERIOD_COLUMNS,
        *measures,
    )
    return _explode_spans_to_days(
        repartition_by_week(usage, first, last, subscriptions)
    )


def daily_points_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | str = defaults.HISTORY_START,
    last_day: date | str = defaults.AS_OF,
    redo: bool = False,
) -> DataFrame:
    """Write a point-in-time snapshot of the issues and points charged to each active subscription for each day in a range.

    Each run writes only the days missing from the ``days`` table, so a schedule with ``last_day="today"`` backfills
    automatically. ``redo`` overwrites every day in the range. Each issue is counted once, by its state as of that day.
    """
    first = as_date(first_day)
    last = as_date(last_day)
    tables = Tables(spark, data_dir)
    folder = get_job_folder(spark, output_dir, "daily_points_snapshots")
    snapshots = DailyTable(folder, SNAPSHOT_SCHEMA)
    if redo:
        snapshots.reopen(first, last)
    if missing_days := snapshots.missing(first, last):
        portfolios = IdentityChain.of(tables).portfolios()
        phases = split_issues_into_phases(
            skew_join(get_chargeable_issues(tables), portfolios.projects, "project_id"),
            missing_days[0],
            missing_days[-1],
        )
        active_spans = build_active_spans(
            tables.read("subscription_history"), missing_days[0], missing_days[-1]
        )
        active_spans = skew_join(
            active_spans, portfolios.members, "customer_id", "left"
        )
        active_spans, observation = observe_metrics(
            active_spans, subscriptions=approx_count_distinct("subscription_id")
        )
        with scratch_table(active_spans) as spans:
            snapshots.fill(
                missing_days,
                build_daily_snapshots(
                    spans,
                    phases,
                    missing_days[0],
                    missing_days[-1],
                    observation.get["subscriptions"],
                ),
            )
    folder.report(first_day=first, last_day=last, days_written=len(missing_days))
    return snapshots.read(first, last)
