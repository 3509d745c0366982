"""Company overview: one row per CRM company, with billing, issue tracker and time tracking metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from tallyworks import defaults
from tallyworks.functions.numbers import MONEY_TOTAL
from tallyworks.functions.structs import record
from tallyworks.operators.joins import skew_join
from tallyworks.operators.versions import filter_live
from tallyworks.plans.billing import compute_billed_to_date
from tallyworks.plans.identity import IdentityChain
from tallyworks.plans.subscriptions import get_active_subscriptions
from tallyworks.plans.time_tracking import aggregate_project_hours
from tallyworks.sources.tables import Tables

CLOSED_STATES = ("completed", "canceled")


def _count_and_sum_by_key(
    df: DataFrame, key: str, count_alias: str, *measures: str
) -> DataFrame:
    return df.groupBy(key).agg(
        count("*").alias(count_alias), *[F.sum(name).alias(name) for name in measures]
    )


def aggregate_billing_by_domain(
    tables: Tables, chain: IdentityChain, as_of: date
) -> DataFrame:
    """Aggregate ``customers``, ``subscriptions`` and ``billed`` per domain, pre-aggregating customers by email."""
    subscriptions = _count_and_sum_by_key(
        get_active_subscriptions(tables, as_of), "customer_id", "subscriptions"
    )
    customers = chain.customers.join(subscriptions, "customer_id", "left")
    customers = customers.join(
        compute_billed_to_date(tables, as_of), "customer_id", "left"
    )
    measures = "customers", "subscriptions", "billed"
    addresses = chain.addresses.select("email", "domain").distinct()
    by_domain = skew_join(
        addresses, _count_and_sum_by_key(customers, "email", *measures), "email"
    ).groupBy("domain")
    return by_domain.agg(*[F.sum(name).alias(name) for name in measures])


def aggregate_work_by_company(
    tables: Tables, chain: IdentityChain, as_of: date
) -> DataFrame:
    """Aggregate ``projects``, ``open_issues``, ``open_points`` and ``hours`` per company mapped to a project.

    Companies that the sheets map to the same single tracker customer share an ``account``. Projects are aggregated
    per account, which avoids a many-to-many join between those companies and their projects.
    """
    open_states = tables.states().where(~col("state_type").isin(*CLOSED_STATES))
    issues = filter_live(tables.read("issues")).join(
        open_states, "state_id", "left_semi"
    )
    backlog = _count_and_sum_by_key(
        issues.withColumnRenamed("estimate", "open_points"),
        "project_id",
        "open_issues",
        "open_points",
    )
    hours = aggregate_project_hours(tables, where=col("spent_date") <= as_of).select(
        "project_id", "hours"
    )

    company_mappings = chain.company_sheet.dropna()
    min_customer_id = F.min("linear_customer_id")
    max_customer_id = F.max("linear_customer_id")
    account_key = record(
        customer=min_customer_id,
        company=when(min_customer_id != max_customer_id, col("company_id")),
    )
    company_accounts = company_mappings.groupBy("company_id").agg(
        account_key.alias("account")
    )
    accounts = (
        skew_join(company_mappings, company_accounts, "company_id")
        .select("account", "linear_customer_id")
        .distinct()
    )
    account_projects = skew_join(
        accounts, chain.project_sheet.dropna().distinct(), "linear_customer_id"
    )
    projects = account_projects.select("account", "project_id").distinct()
    project_metrics = skew_join(
        projects, backlog.join(hours, "project_id", "full"), "project_id", "left"
    )
    totals = _count_and_sum_by_key(
        project_metrics, "account", "projects", "open_issues", "open_points", "hours"
    )
    return skew_join(company_accounts, totals, "account").drop("account")


def company_overview(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Summarize each CRM company's customers, subscriptions, billings, projects, open work and logged hours.

    Each item counts once per company, even if several join paths lead to it, and in full for every company sharing it.
    Projects come only from the mapping sheets, so companies without a billing customer still get work metrics.
    """
    tables = Tables(spark, data_dir)
    chain = IdentityChain.of(tables)
    companies = chain.companies.join(
        aggregate_work_by_company(tables, chain, as_of), "company_id", "left"
    )
    return skew_join(
        companies, aggregate_billing_by_domain(tables, chain, as_of), "domain", "left"
    ).select(
        "company_id",
        "company_name",
        *[
            zeroifnull(name).alias(name)
            for name in ("customers", "projects", "subscriptions")
        ],
        zeroifnull("billed").cast(MONEY_TOTAL).alias("billed"),
        *[
            zeroifnull(name).alias(name)
            for name in ("open_issues", "open_points", "hours")
        ],
    )
