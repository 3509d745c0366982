"""Reconciliation of exported pages against the issue tracker and the CRM, plus internal consistency checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    inline,
    regexp_extract,
    trim,
    when,
    zeroifnull,
)

from tallyworks.functions.dates import (
    iso_has_time,
    iso_has_zone,
    parse_iso,
    seconds_between,
    truncate_to_week,
)
from tallyworks.functions.numbers import total
from tallyworks.functions.structs import record
from tallyworks.functions.text import (
    email_domain,
    normalize_text,
    has_text,
    website_host,
)
from tallyworks.operators.joins import skew_join
from tallyworks.operators.ordered import number_block, with_previous
from tallyworks.operators.versions import top_n_per_key, is_live
from tallyworks.plans.crm import (
    get_company_domains,
    publish_companies,
    publish_email_addresses,
)
from tallyworks.plans.exports import (
    company_rows,
    contact_email_rows,
    invoice_rows,
    meeting_rows,
    task_rows,
)
from tallyworks.sources.pages import read_listed_pages
from tallyworks.sources.tables import Tables

# Invoice number format: <series>-<sequence number within the series>.
INVOICE_NUMBER_PATTERN = r"(?s)\A(.*)-([0-9]{1,9})\z"


def reconcile_task_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each task page to a tracker issue by id, falling back to the identifier, and classify the result."""
    tables = Tables(spark, data_dir)
    tasks = task_rows(read_listed_pages(tables, "tasks")).distinct()
    issues = tables.read("issues")
    issue_struct = record(
        matched_issue_id=col("id"),
        current_identifier=col("identifier"),
        issue_live=is_live(),
    )
    by_id = issues.select(
        col("id").cast("string").alias("issue_id"), issue_struct.alias("by_id")
    )
    by_identifier = (
        issues.where(has_text("identifier"))
        .groupBy("identifier")
        .agg(F.min(issue_struct).alias("by_identifier"))
    )
    matched = skew_join(
        skew_join(tasks, by_id, "issue_id", "left"), by_identifier, "identifier", "left"
    )
    finding = (
        when(
            has_text("identifier")
            & (col("by_id.current_identifier") == col("identifier")),
            "agrees",
        )
        .when(col("by_id").isNotNull(), "identifier_differs")
        .when(col("by_identifier").isNotNull(), "identifier_only")
        .when(has_text("identifier") | has_text("issue_id"), "unknown")
        .otherwise("blank")
    )
    findings = matched.withColumns(
        {"finding": finding, "issue": coalesce("by_id", "by_identifier")}
    )
    return findings.select(*tasks.columns, "finding", "issue.*")


def match_contacts_to_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each contact email to CRM records by address and to a CRM company by domain.

    Matching ignores case and leading or trailing spaces. ``records`` is 0 for contacts missing from the CRM.
    """
    tables = Tables(spark, data_dir)
    contacts = contact_email_rows(read_listed_pages(tables, "contacts")).distinct()
    crm_records = publish_email_addresses(tables).groupBy(
        normalize_text("email_address").alias("address")
    )
    crm_records = crm_records.agg(
        count_distinct("record_id").alias("records"),
        F.min("record_id").alias("record_id"),
    )
    domains = publish_companies(tables).groupBy(
        normalize_text("domain").alias("domain")
    )
    domains = domains.agg(F.min("company_id").alias("company_id"))
    normalized = contacts.withColumns(
        {
            "address": normalize_text("email"),
            "domain": normalize_text(email_domain(col("email"))),
        }
    )
    matched = skew_join(
        skew_join(normalized, crm_records, "address", "left"), domains, "domain", "left"
    )
    return matched.select(
        *contacts.columns,
        zeroifnull("records").alias("records"),
        "record_id",
        "company_id"
    )


def match_company_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk from company pages to CRM companies by joining the website host to the company domains."""
    tables = Tables(spark, data_dir)
    websites = (
        company_rows(read_listed_pages(tables, "companies"))
        .select("page_id", "url")
        .distinct()
    )
    hosts = get_company_domains(tables).groupBy(normalize_text("domain").alias("host"))
    hosts = hosts.agg(
        count_distinct("company_id").alias("companies"),
        F.min("company_id").alias("company_id"),
    )
    matched = skew_join(
        websites.withColumn("host", website_host("url")), hosts, "host", "left"
    )
    return matched.select(
        "page_id",
        "url",
        "host",
        zeroifnull("companies").alias("companies"),
        "company_id",
    )


def invoice_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice numbers duplicated across pages and gaps in the numbering of each series."""
    invoices = invoice_rows(read_listed_pages(Tables(spark, data_dir), "invoices"))
    invoice_number = trim("invoice_number")
    series, digits = (
        regexp_extract(invoice_number, INVOICE_NUMBER_PATTERN, group)
        for group in (1, 2)
    )
    number_counts = (
        invoices.where(
            col("page_id").isNotNull() & invoice_number.rlike(INVOICE_NUMBER_PATTERN)
        )
        .groupBy(series.alias("series"), digits.try_cast("bigint").alias("number"))
        .agg(count_distinct("page_id").alias("uses"))
    )

    def build_finding(
        finding_type: str, first: Column, last: Column, pages: Column | int
    ) -> Column:
        return record(
            first_number=first, last_number=last, finding=finding_type, pages=pages
        )

    number = col("number")
    previous = col("previous")
    page_count = col("uses")
    duplicate = when(
        page_count > 1, build_finding("duplicate", number, number, page_count)
    )
    gap = when(number > previous + 1, build_finding("gap", previous + 1, number - 1, 0))
    lagged = with_previous(
        number_counts,
        "series",
        ["number"],
        number_block("number"),
        "number",
        "previous",
    )
    return lagged.select("series", inline(array_compact(array(duplicate, gap))))


def meeting_time_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate meeting counts and minutes per week, deduplicating calendar events by keeping the earliest start.

    All-day meetings are counted but have no duration. Timestamps without a time zone are ambiguous and are ignored.
    """
    meetings = meeting_rows(
        read_listed_pages(Tables(spark, data_dir), "meetings")
    ).where(trim("event_id") != "")
    start = col("start_date")
    end = col("end_date")
    parsed = meetings.select(
        "event_id",
        when(iso_has_zone(start) | ~iso_has_time(start), parse_iso(start)).alias(
            "start"
        ),
        when(iso_has_zone(start) & iso_has_zone(end), parse_iso(end)).alias("end"),
    )
    duration = when(
        col("end") >= col("start"), seconds_between(col("start"), col("end"))
    )
    dedup_order = [asc_nulls_last("start"), desc_nulls_last("seconds")]
    events = top_n_per_key(
        parsed.withColumn("seconds", duration), ["event_id"], dedup_order
    )
    dated_events = events.where(col("start").isNotNull())
    return dated_events.groupBy(truncate_to_week("start").alias("week_start")).agg(
        count("*").alias("meetings"),
        count("seconds").alias("timed_meetings"),
        (total("seconds").cast("double") / 60).alias("minutes"),
    )
