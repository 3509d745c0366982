"""CSV exports of the page sets.

Each export overwrites the ``csv`` folder with one row per page listing, leaving values unchanged, and returns the rows
read back from it. Unparseable responses are skipped and counted in ``summary.json``. If ``pages_dir`` is set, the
``pages`` table written by ``scan_page_batches`` is read instead of the response log, so responses are not reparsed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallyworks.functions.page_values import get_property_leaf, rich_text, title_text
from tallyworks.functions.text import format_id, has_text
from tallyworks.operators.documents import select_without_inlining
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.pages import explode_pages, read_batches, read_listed_pages
from tallyworks.sources.storage import get_job_folder, observe_metrics
from tallyworks.sources.tables import Tables


def company_rows(pages: DataFrame) -> DataFrame:
    """Select the company export columns. Downstream consumers expect the misspelled ``campany_id``."""
    return select_without_inlining(
        pages,
        "page_id",
        title_text("Company Name").alias("name"),
        get_property_leaf("Website", "url").alias("url"),
        format_id("COM-", get_property_leaf("ID", "unique_id.number")).alias(
            "campany_id"
        ),
    )


def invoice_rows(pages: DataFrame) -> DataFrame:
    """Select the invoice number of each invoice page, exactly as entered."""
    return select_without_inlining(
        pages, "page_id", title_text("Invoice Number").alias("invoice_number")
    )


def unpivot_contact_emails(pages: DataFrame) -> DataFrame:
    """Unpivot each contact page into a ``Primary`` and a ``Secondary`` row, including null and empty emails."""
    email_types = ["Primary", "Secondary"]
    wide = pages.select(
        "page_id",
        *[
            get_property_leaf(f"{email_type} Email", "email").alias(email_type)
            for email_type in email_types
        ],
    )
    return wide.unpivot("page_id", email_types, "email_type", "email")


def contact_email_rows(pages: DataFrame) -> DataFrame:
    """Return the rows of ``unpivot_contact_emails`` that have a non-empty email."""
    return unpivot_contact_emails(pages).where(has_text("email"))


def meeting_rows(pages: DataFrame) -> DataFrame:
    """Select the event id, start and end of each meeting page with a non-null event id. Empty ids are kept."""
    meetings = select_without_inlining(
        pages,
        "page_id",
        rich_text("Google Calendar Event ID").alias("event_id"),
        get_property_leaf("Date", "date.start").alias("start_date"),
        get_property_leaf("Date", "date.end").alias("end_date"),
    )
    return meetings.where(col("event_id").isNotNull())


def task_rows(pages: DataFrame) -> DataFrame:
    """Select the issue identifier and issue id of each task page, as strings."""
    return select_without_inlining(
        pages,
        "page_id",
        rich_text("Issue Identifier").alias("identifier"),
        rich_text("Issue ID").alias("issue_id"),
    )


# Maps each export job to its source page set and transform function.
EXPORTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "export_companies": ("companies", company_rows),
    "export_invoices": ("invoices", invoice_rows),
    "export_contact_emails": ("contacts", contact_email_rows),
    "export_meetings": ("meetings", meeting_rows),
    "export_tasks": ("tasks", task_rows),
}


def _export(
    tables: Tables, output_dir: str | None, pages_dir: str | None, job_name: str
) -> DataFrame:
    page_set, transform = EXPORTS[job_name]
    folder = get_job_folder(tables.spark, output_dir, job_name)
    if pages_dir:
        return write_csv(
            transform(read_listed_pages(tables, page_set, pages_dir)), folder / "csv"
        )
    batches = read_batches(tables.read("page_responses"), page_set).drop("body")
    batches, metrics = observe_metrics(
        batches, responses=count("*"), unreadable=count_if(col("batch").isNull())
    )
    exported = write_csv(transform(explode_pages(batches)), folder / "csv")
    folder.report(**metrics.get)
    return exported


def export_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Export the company pages with their name, website and ``COM-`` number."""
    return _export(Tables(spark, data_dir), output_dir, pages_dir, "export_companies")


def export_invoices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Export the invoice pages with their invoice numbers."""
    return _export(Tables(spark, data_dir), output_dir, pages_dir, "export_invoices")


def export_contact_emails(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Export one row per email address of a contact page, labelled ``Primary`` or ``Secondary``."""
    return _export(
        Tables(spark, data_dir), output_dir, pages_dir, "export_contact_emails"
    )


def export_meetings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Export the meeting pages that have a calendar event id, with their raw start and end values."""
    return _export(Tables(spark, data_dir), output_dir, pages_dir, "export_meetings")


def export_tasks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Export all task pages with the identifier and id of the referenced issue."""
    return _export(Tables(spark, data_dir), output_dir, pages_dir, "export_tasks")
