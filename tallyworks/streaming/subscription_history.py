"""Streaming jobs over subscription versions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from tallyworks import defaults
from tallyworks.plans.identity import IdentityChain
from tallyworks.plans.points import (
    get_chargeable_issues,
    aggregate_daily_points,
    add_period_points,
)
from tallyworks.plans.subscriptions import (
    EFFECTIVE_FROM_COLUMN,
    compute_allowances,
    is_active_on,
    get_subscription_versions,
)
from tallyworks.session import run_concurrently
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.storage import get_job_folder, materialize, scratch_table
from tallyworks.sources.tables import Tables
from tallyworks.streaming.runner import process_available_batches, read_table_stream

ALERT_SCHEMA = "subscription_id bigint, customer_id bigint, allowance bigint, points_used double, points_over double"


def stream_allowance_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """Maintain ``alerts``, the subscriptions over their points allowance, as subscription versions arrive.

    The streaming state holds the latest version of each subscription. Whenever a subscription appears in a
    batch, its alert is inserted, updated or deleted.
    """
    tables = Tables(spark, data_dir)
    folder = get_job_folder(spark, output_dir, "stream_allowance_alerts")
    alerts = KeyedTable(folder / "alerts", ["subscription_id"], ALERT_SCHEMA)
    portfolios = IdentityChain.of(tables).portfolios()
    static_dfs = [
        compute_allowances(tables),
        portfolios.members,
        aggregate_daily_points(get_chargeable_issues(tables), portfolios.projects),
    ]
    allowances, members, daily_points = run_concurrently(spark, materialize, static_dfs)

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        with scratch_table(batch_df, spark) as batch_df:
            active = (
                batch_df.select("subscription_id", "version.*")
                .where("active")
                .join(allowances, "subscription_id")
            )
            usage = add_period_points(active, members, daily_points).withColumnRenamed(
                "points", "points_used"
            )
            overage = usage.withColumn(
                "points_over", col("points_used") - col("allowance")
            )
            alerts.replace(
                batch_label, overage.where(col("points_over") > 0), keys=batch_df
            )

    versions = get_subscription_versions(
        arrivals or read_table_stream(tables, "subscription_history", folder)
    )
    version = struct(
        "customer_id", "period_start", "period_end", is_active_on(as_of).alias("active")
    )
    process_available_batches(
        versions.groupBy("subscription_id").agg(
            max_by(version, EFFECTIVE_FROM_COLUMN).alias("version")
        ),
        folder,
        upsert_batch,
    )
    return alerts.read()
