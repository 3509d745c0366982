"""Recipes for parsing and flattening nested JSON: CRM attributes, pages and workflows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    inline_outer,
    length,
    lit,
    try_element_at,
)

from tallyworks import defaults
from tallyworks.functions.json_values import json_elements, json_scalar
from tallyworks.functions.page_values import (
    rich_text_or_title,
    image_type,
    image_url,
    property_count,
    get_property_leaf,
    title_text,
)
from tallyworks.functions.text import (
    first_non_blank,
    format_id,
    has_text,
    quoted,
    whole_number,
)
from tallyworks.operators.documents import (
    explode_json,
    select_without_inlining,
    pivot_attributes,
    with_json,
)
from tallyworks.operators.flatten import flatten, property_column_name
from tallyworks.plans.crm import get_object_attribute_values
from tallyworks.plans.exports import unpivot_contact_emails, invoice_rows, task_rows
from tallyworks.plans.time_tracking import add_issue_identifier
from tallyworks.plans.workflows import read_parsed_exports
from tallyworks.sources.pages import read_listed_pages
from tallyworks.sources.tables import Tables
from tallyworks.sources.workflows import explode_workflows


def referenced_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the issue identifier from each entry version's external reference, or null if not a JSON scalar."""
    return add_issue_identifier(Tables(spark, data_dir).read("time_entries")).select(
        "id", "identifier"
    )


def attribute_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CRM attribute's array size and the ``value`` field of its last element."""
    values = with_json(
        Tables(spark, data_dir).read("record_values"), "parsed", "value", "variant"
    )
    elements = json_elements("parsed")
    last_value = json_scalar(try_element_at(elements, lit(-1)), "$.value")
    return values.select(
        "record_id",
        "name",
        array_size(elements).alias("elements"),
        last_value.alias("last_value"),
    )


def record_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each CRM record's ``domains`` attribute into one row per domain."""
    values = (
        Tables(spark, data_dir).read("record_values").where(col("name") == "domains")
    )
    return explode_json(values, "value", {"domain": "domain"}).select(
        "record_id", "domain"
    )


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot attribute rows into columns, returning one row per CRM person."""
    attributes = {
        "first_name": ("name", "first_name"),
        "last_name": ("name", "last_name"),
        "job_title": ("job_title", "value"),
    }
    return pivot_attributes(
        get_object_attribute_values(Tables(spark, data_dir), "Person"),
        "record_id",
        attributes,
    )


def numbered_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice pages with a non-null invoice number. Empty strings are kept."""
    return invoice_rows(read_listed_pages(Tables(spark, data_dir), "invoices")).where(
        col("invoice_number").isNotNull()
    )


def tasks_with_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task pages whose issue identifier is neither null nor empty."""
    return task_rows(read_listed_pages(Tables(spark, data_dir), "tasks")).where(
        has_text("identifier")
    )


def property_values(
    spark: SparkSession,
    data_dir: str,
    name: str = defaults.COVER_PROPERTY,
    leaf: str = "url",
) -> DataFrame:
    """Select one column of the flattened pages, for a property specified at runtime."""
    column_name = property_column_name(name, leaf)
    flattened_pages = flatten(read_listed_pages(Tables(spark, data_dir)), [column_name])
    return flattened_pages.select(
        "page_set", "page_id", quoted(column_name).alias("value")
    )


def contact_email_columns_as_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the two email columns into two rows per contact page, keeping null and empty values."""
    return unpivot_contact_emails(
        read_listed_pages(Tables(spark, data_dir), "contacts")
    )


def page_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed page's cover and icon types (``none`` if missing) and its icon URL."""
    type_columns = [
        coalesce(image_type(image), lit("none")).alias(f"{image}_type")
        for image in ("cover", "icon")
    ]
    return read_listed_pages(Tables(spark, data_dir)).select(
        "page_id", *type_columns, image_url("icon").alias("icon_url")
    )


def book_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listed book's title from a property whose type is rich text or title, depending on the page."""
    books = read_listed_pages(Tables(spark, data_dir), defaults.BOOK_PAGES)
    return books.select(
        "page_id", rich_text_or_title(defaults.BOOK_TITLE_PROPERTY).alias("book_title")
    )


def book_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each listed book into one row with all the fields used by the write-backs."""
    return select_without_inlining(
        read_listed_pages(Tables(spark, data_dir), defaults.BOOK_PAGES),
        "page_id",
        title_text(defaults.NAME_PROPERTY).alias("name"),
        image_url("cover").alias("cover_url"),
        rich_text_or_title(defaults.BOOK_TITLE_PROPERTY).alias("book_title"),
        get_property_leaf(defaults.COVER_PROPERTY, "url").alias("image_url"),
    )


def company_numbers(
    spark: SparkSession, data_dir: str, prefix: str = "COM-"
) -> DataFrame:
    """Format each listed company's number with the given prefix."""
    company_number = format_id(prefix, get_property_leaf("ID", "unique_id.number"))
    return read_listed_pages(Tables(spark, data_dir), "companies").select(
        "page_id", company_number.alias("company_number")
    )


def typed_company_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed company's number cast to an integer, its name length and its property count."""
    return read_listed_pages(Tables(spark, data_dir), "companies").select(
        "page_id",
        whole_number(get_property_leaf("ID", "unique_id.number")).alias("number"),
        length(title_text("Company Name")).alias("name_length"),
        property_count().alias("property_count"),
    )


def invoices_and_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all batches of invoice and task pages by column name, keeping duplicates."""
    tables = Tables(spark, data_dir)
    invoices = invoice_rows(read_listed_pages(tables, "invoices"))
    tasks = task_rows(read_listed_pages(tables, "tasks"))
    return invoices.unionByName(tasks, allowMissingColumns=True)


def first_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-blank app among each workflow's nodes, in document order."""
    workflows = explode_workflows(read_parsed_exports(spark, data_dir), ["app"])
    return workflows.select(
        "export_id", "workflow_position", first_non_blank(col("nodes.app")).alias("app")
    )


def node_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each workflow's nodes into rows of node key and root id."""
    nodes = explode_workflows(read_parsed_exports(spark, data_dir), ["root_id"]).select(
        "export_id", inline_outer("nodes")
    )
    return nodes.where(col("key").isNotNull()).select(
        "export_id", col("key").alias("node_key"), "root_id"
    )
