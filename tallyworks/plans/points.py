"""Reports on the issue points charged to subscriptions.

An issue is charged to the billing period that contains its effective date. All in-progress issues are also
charged to the current period. Deleted issues are included.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    max_by,
)

from tallyworks import defaults
from tallyworks.functions.dates import day_of, effective_date
from tallyworks.functions.numbers import total
from tallyworks.operators.joins import join_period, skew_join
from tallyworks.plans.identity import IdentityChain
from tallyworks.plans.subscriptions import (
    CREATION_ORDER,
    EFFECTIVE_ORDER,
    EFFECTIVE_FROM_COLUMN,
    get_active_periods,
    compute_allowances,
    get_plan_points,
    get_active_subscriptions,
)
from tallyworks.sources.storage import materialize
from tallyworks.sources.tables import Tables

# Issues with the same values in these columns are charged to the same periods.
CHARGE_GROUP_COLUMNS = ("project_id", "charged_on", "in_progress")
PERIOD_COLUMNS = ("period_start", "period_end")


def get_chargeable_issues(tables: Tables) -> DataFrame:
    """Return the issues with a known workflow state, adding ``charged_on`` and ``in_progress``."""
    issues = tables.read("issues").join(tables.states(), "state_id")
    in_progress = col("state_type").eqNullSafe("started")
    return issues.withColumns(
        {"charged_on": effective_date(), "in_progress": in_progress}
    )


def join_issues_to_periods(
    periods: DataFrame, issues: DataFrame, join_key: str = "project_id"
) -> DataFrame:
    """Join periods on ``join_key`` to the issues, or issue aggregates, that are charged to them."""
    return join_period(
        periods, issues, join_key, col("charged_on"), always=col("in_progress")
    )


def aggregate_daily_points(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Aggregate ``issues`` and ``points`` by portfolio, day and ``in_progress``: at most two rows per portfolio per day."""
    per_project = issues.groupBy(*CHARGE_GROUP_COLUMNS).agg(
        count("*").alias("issues"), F.sum("estimate").alias("points")
    )
    per_portfolio = skew_join(per_project, projects, "project_id").groupBy(
        "portfolio", "charged_on", "in_progress"
    )
    return per_portfolio.agg(
        F.sum("issues").alias("issues"), F.sum("points").alias("points")
    )


def add_period_points(
    periods: DataFrame, portfolio_members: DataFrame, daily_points: DataFrame
) -> DataFrame:
    """Add ``issues`` and ``points`` totals to distinct customer periods, from their portfolio's ``daily_points``."""
    charged = join_issues_to_periods(
        skew_join(periods, portfolio_members, "customer_id"), daily_points, "portfolio"
    )
    with_empty_periods = charged.unionByName(periods, allowMissingColumns=True).groupBy(
        *periods.columns
    )
    return with_empty_periods.agg(
        total("issues").alias("issues"), total("points").alias("points")
    )


def get_billed_items(
    tables: Tables, as_of: date, version_order: Sequence[str]
) -> DataFrame:
    """Return one row per active subscription and item that has a product."""
    items = tables.subscription_items().join(get_plan_points(tables), "plan_id")
    return skew_join(
        get_active_subscriptions(tables, as_of, version_order), items, "subscription_id"
    )


def get_billed_projects(
    tables: Tables, chain: IdentityChain, as_of: date, version_order: Sequence[str]
) -> DataFrame:
    """Return one row per billed item and join path from its customer to a project."""
    return skew_join(
        get_billed_items(tables, as_of, version_order), chain.paths(), "customer_id"
    )


def count_item_domain_paths(items: DataFrame, chain: IdentityChain) -> DataFrame:
    """Count the join paths (``ways``) from billed items to each domain, per period. Periods have low cardinality."""
    return (
        skew_join(items, chain.people(), "customer_id")
        .groupBy("domain", *PERIOD_COLUMNS)
        .agg(count("*").alias("ways"))
    )


def count_domain_project_paths(chain: IdentityChain) -> DataFrame:
    """Count the join ``paths`` from each domain to each project, and the ``companies`` on those paths."""
    per_company = chain.accounts().groupBy("domain", "project_id", "company_id").count()
    per_project = per_company.groupBy("domain", "project_id")
    return per_project.agg(F.sum("count").alias("paths"), count("*").alias("companies"))


def build_tracker_report(
    tables: Tables, chain: IdentityChain, as_of: date
) -> DataFrame:
    """Build the ``points_tracker`` report from an identity chain whose views are already published."""
    return join_issues_to_periods(
        get_billed_projects(tables, chain, as_of, CREATION_ORDER),
        get_chargeable_issues(tables),
    ).select(
        "company_name",
        "company_id",
        "linear_customer_id",
        col("project_id").alias("linear_project_id"),
        col("period_start").alias("current_period_start"),
        col("period_end").alias("current_period_end"),
        "monthly_points",
        col("identifier").alias("linear_issue_identifier"),
        col("state_name").alias("linear_issue_status"),
        col("url").alias("linear_issue_url"),
        col("title").alias("linear_issue_title"),
        col("estimate").alias("points"),
        day_of("created_at").alias("linear_issue_created_at"),
        day_of("started_at").alias("linear_issue_started_at"),
        day_of("completed_at").alias("linear_issue_completed_at"),
    )


def build_status_report(tables: Tables, chain: IdentityChain, as_of: date) -> DataFrame:
    """Build the ``subscription_status`` report from an identity chain whose views are already published."""
    report = join_issues_to_periods(
        get_billed_projects(tables, chain, as_of, EFFECTIVE_ORDER),
        get_chargeable_issues(tables),
    ).select(
        col("identifier").alias("Linear Issue ID"),
        col("state_name").alias("Issue Status"),
        col("estimate").alias("Points Assigned"),
        day_of("created_at").alias("Created At"),
        day_of("started_at").alias("Started At"),
        day_of("completed_at").alias("Completed At"),
    )
    # Status and points have low cardinality. The extra sort keys let range partitioning split large groups.
    return report.orderBy(
        "Issue Status",
        desc_nulls_last("Points Assigned"),
        "Linear Issue ID",
        "Created At",
    )


def sum_points_by_status(report: DataFrame) -> DataFrame:
    """Sum the points of a status report by status. The sum is null for a status with no estimates."""
    return report.groupBy("Issue Status").agg(
        F.sum("Points Assigned").alias("Points Assigned")
    )


def points_tracker(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return the issues charged to each active subscription's current billing period, with company and allowance.

    Rows are not deduplicated: an issue appears once per subscription item and join path that leads to it.
    """
    tables = Tables(spark, data_dir)
    return build_tracker_report(tables, IdentityChain.of(tables), as_of)


def subscription_status(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return the issues charged to all current billing periods, sorted by status and then by points descending.

    Unlike ``points_tracker``, this uses the subscription version that took effect most recently.
    """
    tables = Tables(spark, data_dir)
    return build_status_report(tables, IdentityChain.of(tables), as_of)


def points_by_status(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Sum the points of ``subscription_status`` by status without building the row-level report.

    Each half of the identity chain is pre-aggregated to path counts per domain, and the points are multiplied by both.
    """
    tables = Tables(spark, data_dir)
    chain = IdentityChain.of(tables)
    charge_groups = (
        get_chargeable_issues(tables)
        .groupBy(*CHARGE_GROUP_COLUMNS, "state_name")
        .agg(F.sum("estimate").alias("points"))
    )
    daily_points = (
        skew_join(
            charge_groups,
            chain.accounts().groupBy("domain", "project_id").count(),
            "project_id",
        )
        .groupBy(
            "domain",
            "charged_on",
            "in_progress",
            col("state_name").alias("Issue Status"),
        )
        .agg(F.sum(col("points") * col("count")).alias("points"))
    )
    charged = join_issues_to_periods(
        count_item_domain_paths(
            get_billed_items(tables, as_of, EFFECTIVE_ORDER), chain
        ),
        daily_points,
        "domain",
    )
    return sum_points_by_status(
        charged.withColumn("Points Assigned", col("points") * col("ways"))
    )


def points_allowance_usage(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Compare each active subscription's points in the current period with its allowance, counting each issue once."""
    tables = Tables(spark, data_dir)
    active_subscriptions = get_active_subscriptions(tables, as_of).join(
        compute_allowances(tables), "subscription_id", "left"
    )
    portfolios = IdentityChain.of(tables).portfolios()
    daily_points = aggregate_daily_points(
        get_chargeable_issues(tables), portfolios.projects
    )
    return add_period_points(
        active_subscriptions, portfolios.members, daily_points
    ).select(
        "subscription_id",
        "customer_id",
        "allowance",
        "issues",
        col("points").alias("points_used"),
        (col("allowance") - col("points")).alias("points_left"),
        (col("points") > col("allowance")).alias("over_allowance"),
    )


def points_by_billing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issue and point totals for every billing period in which a subscription was ever active.

    Issues are assigned by effective date only, because their current state does not apply to past periods.
    """
    tables = Tables(spark, data_dir)
    period_keys = ["subscription_id", "period_start", "period_end"]
    periods = (
        get_active_periods(tables)
        .groupBy(*period_keys)
        .agg(max_by("customer_id", EFFECTIVE_FROM_COLUMN).alias("customer_id"))
    )
    issues = tables.read("issues").withColumns(
        {"charged_on": effective_date(), "in_progress": lit(False)}
    )
    portfolios = IdentityChain.of(tables).portfolios()
    return add_period_points(
        periods, portfolios.members, aggregate_daily_points(issues, portfolios.projects)
    )


def points_double_counting(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return the issues duplicated in ``subscription_status``, with the sources of join fan-out and the excess points.

    Appearances are counted per charge group by multiplying the path counts of the identity chain's two halves, which
    avoids joining customers to companies. Each company has one domain and each subscription has one portfolio, so
    their distinct counts are additive.
    """
    tables = Tables(spark, data_dir)
    chain = IdentityChain.of(tables)
    issues = get_chargeable_issues(tables)
    charge_groups = issues.select(*CHARGE_GROUP_COLUMNS).distinct()
    items = materialize(get_billed_items(tables, as_of, EFFECTIVE_ORDER))
    by_domain = (
        join_issues_to_periods(
            count_item_domain_paths(items, chain),
            skew_join(charge_groups, count_domain_project_paths(chain), "project_id"),
            "domain",
        )
        .groupBy(*CHARGE_GROUP_COLUMNS, "domain", "companies")
        .agg(F.sum(col("ways") * col("paths")).alias("appearances"))
    )
    portfolios = chain.portfolios()
    periods = (
        skew_join(items, portfolios.members, "customer_id")
        .groupBy("portfolio", *PERIOD_COLUMNS)
        .agg(
            count_distinct("subscription_id").alias("subscriptions"),
            count_distinct("item_id").alias("subscription_items"),
        )
    )
    by_portfolio = join_issues_to_periods(
        periods,
        skew_join(charge_groups, portfolios.projects, "project_id"),
        "portfolio",
    )
    counts = (
        by_domain.unionByName(by_portfolio, allowMissingColumns=True)
        .groupBy(*CHARGE_GROUP_COLUMNS)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (
                    "appearances",
                    "subscriptions",
                    "subscription_items",
                    "companies",
                )
            ]
        )
    )
    return skew_join(
        issues, counts.where(col("appearances") > 1), CHARGE_GROUP_COLUMNS
    ).select(
        col("id").alias("issue_id"),
        "identifier",
        *counts.drop(*CHARGE_GROUP_COLUMNS).columns,
        (col("estimate") * (col("appearances") - 1)).alias("excess_points"),
    )
