"""Parse pages from the page service's responses, read from the response log or from landed files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    posexplode,
    regexp_extract,
    when,
)

from tallyworks.functions.json_values import json_scalar
from tallyworks.operators.documents import with_json
from tallyworks.operators.versions import latest_per_key
from tallyworks.sources.json_files import read_json_files
from tallyworks.sources.tables import Tables

# Request types in the response log.
QUERY = "query"
GET_PAGE = "get_page"
SET_TITLE = "set_title"
SET_COVER = "set_cover"

HTTP_OK = 200

# A valid Retry-After header value. Longer numbers are rejected because they would stall a write-back indefinitely.
RETRY_AFTER_PATTERN = r" *([0-9]{1,5}(?:\.[0-9]+)?) *"

# Properties are a map, so a new property needs neither a schema change nor a schema inference pass.
PAGE_SCHEMA = """struct<
    id: variant, last_edited_time: variant, cover: variant, icon: variant, properties: map<string, variant>>"""
BATCH_SCHEMA = f"struct<results: array<{PAGE_SCHEMA}>>"
LISTING_SCHEMA = """
    response_id bigint, pull_id bigint, page_set string, received_at timestamp_ntz, position int, page_id string,
    last_edited_time string, cover variant, icon variant, properties map<string, variant>"""

RESPONSE_ORDER = ("received_at", "response_id")
LISTING_ORDER = (*RESPONSE_ORDER, "position")


def read_response_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read response bodies from ``<landing_dir>/<page set>/*.json`` into the layout of the response log."""
    return read_json_files(spark, landing_dir).select(
        col("file_id").alias("response_id"),
        lit(QUERY).alias("request"),
        col("folder_name").alias("page_set"),
        lit(None).cast("bigint").alias("pull_id"),
        lit(None).cast("string").alias("start_cursor"),
        lit(HTTP_OK).alias("http_status"),
        col("modified_at").alias("received_at"),
        "body",
    )


def parse_responses(
    responses_df: DataFrame, output_col: str, schema: str = PAGE_SCHEMA
) -> DataFrame:
    """Add the parsed body as ``output_col``. It is null unless the status is 200 and the body is a JSON object."""
    return with_json(
        responses_df,
        output_col,
        when(col("http_status") == HTTP_OK, col("body")),
        schema,
    )


def get_parse_error(parsed_col: str) -> Column:
    """Return the reason ``parse_responses`` failed to populate ``parsed_col``, or null if it succeeded."""
    status = col("http_status")
    return (
        when(status.isNull(), "No response")
        .when(status != HTTP_OK, concat(lit("HTTP "), status.cast("string")))
        .when(col(parsed_col).isNull(), "Invalid response")
    )


def add_retry_after(responses_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Add ``retry_after``: the response's largest valid Retry-After value in seconds, or null if there is none."""
    seconds = regexp_extract("value", rf"\A{RETRY_AFTER_PATTERN}\z", 1).try_cast(
        "double"
    )
    grouped_headers = headers_df.where(lower("name") == "retry-after").groupBy(
        "response_id"
    )
    return responses_df.join(
        grouped_headers.agg(F.max(seconds).alias("retry_after")), "response_id", "left"
    )


def read_batches(responses_df: DataFrame, page_set: str | None = None) -> DataFrame:
    """Parse query responses into ``batch``, optionally for one page set. Only failed responses retain ``body``."""
    queries_df = responses_df.where(col("request") == QUERY)
    if page_set is not None:
        queries_df = queries_df.where(col("page_set") == page_set)
    batches_df = parse_responses(queries_df, "batch", BATCH_SCHEMA)
    return batches_df.withColumn("body", when(col("batch").isNull(), col("body")))


def explode_pages(batches_df: DataFrame) -> DataFrame:
    """Explode batches into one row per page listing, with its ``position`` in the batch. Duplicates are kept."""
    response_cols = ["response_id", "pull_id", "page_set", "received_at"]
    exploded_df = batches_df.select(
        *response_cols, posexplode("batch.results").alias("position", "page")
    )
    return exploded_df.where(col("page").isNotNull()).select(
        *response_cols,
        "position",
        json_scalar("page.id").alias("page_id"),
        json_scalar("page.last_edited_time").alias("last_edited_time"),
        "page.cover",
        "page.icon",
        "page.properties",
    )


def unreadable(batches_df: DataFrame) -> DataFrame:
    """Return the raw responses that could not be parsed into a batch, with the failure ``reason``."""
    log_cols = [
        "response_id",
        "pull_id",
        "page_set",
        "http_status",
        "received_at",
        "body",
    ]
    return batches_df.where(col("batch").isNull()).select(
        *log_cols, get_parse_error("batch").alias("reason")
    )


def listed_pages(responses_df: DataFrame, page_set: str | None = None) -> DataFrame:
    """Return the pages from all valid query responses. ``responses_df`` may be a streaming DataFrame."""
    return explode_pages(read_batches(responses_df, page_set))


def read_listed_pages(
    tables: Tables, page_set: str | None = None, pages_dir: str | None = None
) -> DataFrame:
    """Return ``listed_pages`` for the response log, or read previously loaded pages from ``pages_dir`` if given."""
    if pages_dir is None:
        return listed_pages(tables.read("page_responses"), page_set)
    pages_df = tables.spark.read.schema(LISTING_SCHEMA).parquet(pages_dir)
    return pages_df if page_set is None else pages_df.where(col("page_set") == page_set)


def get_latest_listings(pages_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``page_id`` and ``columns`` from the latest listing of each page, dropping rows with a null ID."""
    valid_df = pages_df.select("page_id", *LISTING_ORDER, *columns).where(
        col("page_id").isNotNull()
    )
    return latest_per_key(valid_df, ["page_id"], LISTING_ORDER).drop(*LISTING_ORDER)
