"""Approximate distinct counts of issues, clients and users with logged time, using mergeable sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from tallyworks.functions.dates import truncate_to_month
from tallyworks.functions.numbers import total
from tallyworks.operators.versions import filter_live
from tallyworks.plans.time_tracking import add_issue_identifier
from tallyworks.sources.storage import get_job_folder
from tallyworks.sources.tables import Tables

# HyperLogLog with 2 ** 14 buckets has a standard error of 0.8%.
HLL_PRECISION = 14
COUNTED_COLUMNS = {"issue": "identifier", "client": "client_id", "user": "user_id"}


def build_monthly_sketches(entry_versions: DataFrame) -> DataFrame:
    """Count live rows per ``month`` and build HyperLogLog sketches of their issue identifiers, clients and users."""

    def build_sketch(column: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), HLL_PRECISION
        )

    entries = add_issue_identifier(
        filter_live(entry_versions).where(col("spent_date").isNotNull())
    )
    sketches = [
        build_sketch(column).alias(f"{name}_sketch")
        for name, column in COUNTED_COLUMNS.items()
    ]
    return entries.groupBy(truncate_to_month("spent_date").alias("month")).agg(
        count("*").alias("row_count"), *sketches
    )


def merge_sketches(sketches: DataFrame, *keys: Column | str) -> DataFrame:
    """Estimate distinct counts from any ``build_monthly_sketches`` rows, overall or per ``keys`` (e.g. quarter)."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(f"{name}_sketch", True)).alias(
            f"{name}_count"
        )
        for name in COUNTED_COLUMNS
    ]
    return sketches.groupBy(*keys).agg(
        total("row_count").alias("row_count"), *estimates
    )


def approx_issues_worked(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct issues, clients and users with logged time, per month and across ``all`` months.

    The monthly ``sketches`` are stored, so ``merge_sketches`` can cover any range without rereading the entries.
    """
    job_dir = get_job_folder(spark, output_dir, "approx_issues_worked")
    sketches = (job_dir / "sketches").store(
        build_monthly_sketches(Tables(spark, data_dir).read("time_entries"))
    )
    monthly_estimates = merge_sketches(
        sketches, date_format("month", "yyyy-MM").alias("period")
    )
    return monthly_estimates.unionByName(
        merge_sketches(sketches).withColumn("period", lit("all"))
    )
