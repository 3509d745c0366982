"""Reports built from the subscription version history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tallyworks import defaults
from tallyworks.functions.dates import (
    day_of,
    truncate_to_month,
    calendar_months_between,
)
from tallyworks.functions.text import whole_number
from tallyworks.operators.documents import with_json_member
from tallyworks.operators.joins import in_period
from tallyworks.operators.ordered import collapse_runs
from tallyworks.operators.versions import latest_then_filter
from tallyworks.sources.storage import get_job_folder
from tallyworks.sources.tables import Tables

EFFECTIVE_FROM_COLUMN = "_fivetran_start"

# The two sort orders that reports use to select a subscription's current version.
EFFECTIVE_ORDER = (EFFECTIVE_FROM_COLUMN,)
CREATION_ORDER = ("created", EFFECTIVE_FROM_COLUMN)


def get_subscription_versions(history: DataFrame) -> DataFrame:
    """Rename ``id`` to ``subscription_id`` and add the billing period dates ``period_start`` and ``period_end``."""
    period_columns = {
        "period_start": day_of("current_period_start"),
        "period_end": day_of("current_period_end"),
    }
    return history.withColumnRenamed("id", "subscription_id").withColumns(
        period_columns
    )


def is_active() -> Column:
    """Return whether a version's status is exactly ``active``; never null."""
    return col("status").eqNullSafe("active")


def is_active_on(day: date) -> Column:
    """Return whether a version is active and its billing period contains ``day``; never null."""
    return is_active() & in_period(lit(day)).eqNullSafe(True)


def get_active_subscriptions(
    tables: Tables, as_of: date, order_by: Sequence[str] = EFFECTIVE_ORDER
) -> DataFrame:
    """Return the current version of each subscription, provided that version is active on ``as_of``."""
    versions = get_subscription_versions(tables.read("subscription_history"))
    current = latest_then_filter(
        versions, ["subscription_id"], order_by, is_active_on(as_of)
    )
    return current.select(
        "subscription_id", "customer_id", "period_start", "period_end"
    )


def get_active_periods(tables: Tables) -> DataFrame:
    """Return all active versions that have a billing period, including superseded ones."""
    versions = get_subscription_versions(tables.read("subscription_history"))
    return versions.where(is_active()).dropna(subset=["period_start", "period_end"])


def get_plan_points(tables: Tables) -> DataFrame:
    """Return ``monthly_points`` as a string for each ``plan_id`` whose price belongs to a product."""
    products = with_json_member(
        tables.products(), "monthly_points", "metadata", "monthly_points"
    )
    return tables.small(
        tables.prices().join(products, "product_id").select("plan_id", "monthly_points")
    )


def compute_allowances(tables: Tables) -> DataFrame:
    """Compute ``item_count`` and ``allowance``, the sum of valid item points, for each subscription with items."""
    items = tables.subscription_items().join(get_plan_points(tables), "plan_id", "left")
    return items.groupBy("subscription_id").agg(
        count("*").alias("item_count"),
        F.sum(whole_number(col("monthly_points"))).alias("allowance"),
    )


def active_subscriptions(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return the subscriptions active on ``as_of``, with their billing period and monthly points allowance."""
    tables = Tables(spark, data_dir)
    subscriptions = get_active_subscriptions(tables, as_of).join(
        compute_allowances(tables), "subscription_id", "left"
    )
    return subscriptions.fillna({"item_count": 0})


def subscription_status_spans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 table ``spans``, with one row per contiguous interval a subscription spent in one status.

    ``valid_to`` is exclusive, and null for the current interval.
    """
    runs = collapse_runs(
        Tables(spark, data_dir).read("subscription_history"),
        "id",
        EFFECTIVE_FROM_COLUMN,
        "status",
    )
    spans = runs.select(
        col("id").alias("subscription_id"),
        col("run_start").alias("valid_from"),
        col("run_end").alias("valid_to"),
        "status",
        col("previous").alias("previous_status"),
        col("run_length").alias("versions"),
    )
    return (
        get_job_folder(spark, output_dir, "subscription_status_spans") / "spans"
    ).store(spans)


def subscription_version_conflicts(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Find subscriptions for which the points tracker and the status report select different current versions."""
    versions = get_subscription_versions(
        Tables(spark, data_dir).read("subscription_history")
    )
    status_columns = ["status", is_active_on(as_of).alias("active")]
    current_versions = versions.groupBy("subscription_id").agg(
        F.max(struct(*CREATION_ORDER, *status_columns)).alias("tracker"),
        F.max(struct(*EFFECTIVE_ORDER, *status_columns)).alias("latest"),
    )
    fields = {"start": EFFECTIVE_FROM_COLUMN, "status": "status", "active": "active"}
    comparison_columns = [
        col(version)[field].alias(f"{version}_{suffix}")
        for suffix, field in fields.items()
        for version in ("tracker", "latest")
    ]
    return current_versions.select("subscription_id", *comparison_columns).where(
        col("tracker_start") != col("latest_start")
    )


def subscription_monthly_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subscriptions active at each month end, along with the month's new, reactivated and churned ones."""
    history = Tables(spark, data_dir).read("subscription_history")
    month_end_status = history.groupBy(
        "id", truncate_to_month(EFFECTIVE_FROM_COLUMN).alias("month")
    ).agg(max_by(is_active(), EFFECTIVE_FROM_COLUMN).alias("is_active"))
    subscription_window = Window.partitionBy("id").orderBy("month")
    transitions = month_end_status.withColumns(
        {
            "was_active": lag("is_active", default=False).over(subscription_window),
            "times": count_if("is_active").over(subscription_window),
        }
    )
    became_active = col("is_active") & ~col("was_active")
    monthly_counts = transitions.groupBy("month").agg(
        count_if(became_active & (col("times") == 1)).alias("gained"),
        count_if(became_active & (col("times") > 1)).alias("returned"),
        count_if(col("was_active") & ~col("is_active")).alias("lost"),
    )

    # An unpartitioned window is safe with one row per month. Each row is forward-filled into the missing months after it.
    global_window = Window.orderBy("month")
    gap_months = zeroifnull(
        calendar_months_between(col("month"), lead("month").over(global_window)) - 1
    )
    active_count = F.sum(col("gained") + col("returned") - col("lost")).over(
        global_window
    )
    running_totals = monthly_counts.withColumns(
        {"active": active_count, "quiet_months": gap_months}
    )
    return running_totals.withColumn(
        "later", explode(sequence(lit(0), "quiet_months"))
    ).select(
        add_months("month", "later").alias("month"),
        "active",
        *[
            when(col("later") == 0, col(metric)).otherwise(0).alias(metric)
            for metric in ("gained", "returned", "lost")
        ],
    )
