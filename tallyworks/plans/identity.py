"""Identity resolution from billing customers to tracker projects.

The join chain matches a customer's email to a CRM address and its domain to a CRM company, then uses two manually
maintained mapping sheets to find the tracker customer and its projects. All joins are exact matches.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat, count, count_distinct, lit, when

from tallyworks.functions.text import normalize_text, has_text
from tallyworks.operators.joins import skew_join
from tallyworks.plans.crm import (
    get_company_domains,
    publish_companies,
    publish_email_addresses,
)
from tallyworks.sources.storage import materialize
from tallyworks.sources.tables import Tables


@dataclass(frozen=True)
class CustomerPortfolios:
    """A customer-to-project mapping that avoids materializing every customer-project pair.

    Customers whose emails map to the same single domain link to the same projects and share a portfolio. An email
    with several domains gets its own portfolio. Reports aggregate per portfolio and join the totals to its members.
    """

    members: DataFrame
    """``customer_id`` and ``portfolio``, one row per customer whose email is in the CRM."""

    domains: DataFrame
    """Distinct ``portfolio`` and ``domain``."""

    projects: DataFrame
    """Distinct ``portfolio`` and ``project_id``."""


@dataclass(frozen=True)
class IdentityChain:
    """The five tables in the customer-to-project join chain.

    The customer side and the project side are resolved separately, then joined on domain. This limits fan-out on
    free email domains, which many people and companies share: only customers and mapped companies are paired.
    """

    customers: DataFrame
    addresses: DataFrame
    companies: DataFrame
    company_sheet: DataFrame
    project_sheet: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> "IdentityChain":
        """Publish the two CRM views and build the chain from them."""
        return cls(
            customers=tables.customers(),
            addresses=publish_email_addresses(tables).withColumnRenamed(
                "email_address", "email"
            ),
            companies=publish_companies(tables),
            company_sheet=tables.company_sheet(),
            project_sheet=tables.project_sheet(),
        )

    def people(self) -> DataFrame:
        """Return the customer side: one row per join path from a customer to a ``domain``."""
        return skew_join(self.customers, self.addresses, "email")

    def accounts(self) -> DataFrame:
        """Return the project side: one row per join path from a ``domain`` to a project."""
        mapped_companies = skew_join(self.companies, self.company_sheet, "company_id")
        return skew_join(mapped_companies, self.project_sheet, "linear_customer_id")

    def paths(self) -> DataFrame:
        """Return one row per join path from a customer to a project. Duplicate addresses and sheet rows fan out."""
        return skew_join(self.people(), self.accounts(), "domain")

    def portfolios(self) -> CustomerPortfolios:
        """Map customers to projects through portfolios, deduplicating at each step to avoid join fan-out."""
        emails = self.customers.select("email").distinct()
        addresses = self.addresses.select("email", "domain").distinct()
        matched_addresses = materialize(
            skew_join(addresses, emails, "email", "left_semi")
        )
        has_one_domain = F.min("domain") == F.max("domain")
        domain_key = when(has_one_domain, concat(lit("domain "), F.min("domain")))
        portfolio_keys = matched_addresses.groupBy("email").agg(
            domain_key.otherwise(concat(lit("email "), "email")).alias("portfolio")
        )
        domains = (
            skew_join(matched_addresses, portfolio_keys, "email")
            .select("portfolio", "domain")
            .distinct()
        )
        mapped_companies = skew_join(
            self.companies, self.company_sheet.distinct(), "company_id"
        )
        accounts = (
            skew_join(domains, mapped_companies, "domain")
            .select("portfolio", "linear_customer_id")
            .distinct()
        )
        projects = skew_join(
            accounts, self.project_sheet.dropna().distinct(), "linear_customer_id"
        )
        return CustomerPortfolios(
            members=skew_join(self.customers, portfolio_keys, "email").drop("email"),
            domains=domains,
            projects=projects.select("portfolio", "project_id").distinct(),
        )


def customer_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every complete join path from a billing customer to a tracker project, including duplicates."""
    paths = IdentityChain.of(Tables(spark, data_dir)).paths()
    return paths.select(
        "customer_id",
        "email",
        "record_id",
        "domain",
        "company_id",
        "company_name",
        "linear_customer_id",
        col("project_id").alias("linear_project_id"),
    )


def _summarize_portfolio_coverage(
    chain: IdentityChain, portfolios: CustomerPortfolios
) -> DataFrame:
    """For each portfolio with a company, return whether any company is ``on_sheet`` and the ``projects`` count."""
    mapped_company_ids = (
        chain.company_sheet.dropna()
        .select("company_id", lit(True).alias("listed"))
        .distinct()
    )
    companies = chain.companies.join(mapped_company_ids, "company_id", "left")
    domain_coverage = companies.groupBy("domain").agg(
        (count("listed") > 0).alias("on_sheet")
    )
    return (
        skew_join(portfolios.domains, domain_coverage, "domain")
        .unionByName(portfolios.projects, allowMissingColumns=True)
        .groupBy("portfolio")
        .agg(
            bool_or("on_sheet").alias("on_sheet"), count("project_id").alias("projects")
        )
    )


def identity_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each billing customer's join chain fails, since the points reports silently drop such customers.

    ``fixable_email`` flags customers whose email matches the CRM only after ignoring case and surrounding spaces.
    """
    chain = IdentityChain.of(Tables(spark, data_dir))
    normalized_email = normalize_text("email").alias("spelling")
    crm_emails = (
        chain.addresses.select(normalized_email)
        .distinct()
        .withColumn("has_alike", lit(True))
    )
    portfolios = chain.portfolios()
    coverage = _summarize_portfolio_coverage(chain, portfolios)
    customer_coverage = skew_join(
        chain.customers.join(portfolios.members, "customer_id", "left"),
        coverage,
        "portfolio",
        "left",
    )
    customers = skew_join(
        customer_coverage.select("*", normalized_email), crm_emails, "spelling", "left"
    )
    stage = (
        when(~has_text("email"), "no_email")
        .when(col("portfolio").isNull(), "no_person")
        .when(col("on_sheet").isNull(), "no_company")
        .when(~col("on_sheet"), "no_sheet_row")
        .when(col("projects") == 0, "no_project")
        .otherwise("linked")
    )
    return customers.withColumn("stage", stage).select(
        "customer_id",
        "stage",
        when(col("stage") == "linked", col("projects")).otherwise(0).alias("projects"),
        ((col("stage") == "no_person") & col("has_alike").isNotNull()).alias(
            "fixable_email"
        ),
    )


def shadowed_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find billing customer domains that belong to a CRM company but have no match in the ``companies`` view.

    This happens because the view keeps one domain per company. ``customers`` counts the affected customers,
    ``companies`` counts the companies to correct, and ``company_id`` is the minimum id among those companies.
    """
    tables = Tables(spark, data_dir)
    chain = IdentityChain.of(tables)
    customer_domains = skew_join(
        chain.customers, chain.addresses.select("email", "domain").distinct(), "email"
    )
    customer_counts = customer_domains.groupBy("domain").agg(
        count("*").alias("customers")
    )
    companies_by_domain = get_company_domains(tables).groupBy("domain")
    companies_by_domain = companies_by_domain.agg(
        count_distinct("company_id").alias("companies"),
        F.min("company_id").alias("company_id"),
    )
    return customer_counts.join(companies_by_domain, "domain").join(
        chain.companies.select("domain").distinct(), "domain", "left_anti"
    )
