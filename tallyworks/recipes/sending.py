"""Recipes for the individual steps of a write-back. All API responses are replayed from the response log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from tallyworks import defaults
from tallyworks.functions.json_values import is_object, json_preview
from tallyworks.functions.page_values import cover_payload, build_title_payload
from tallyworks.functions.text import has_text
from tallyworks.operators.documents import with_json
from tallyworks.plans.updates import (
    read_book_pages,
    build_cover_update,
    needs_backfill,
    read_outcomes,
    build_title_backfill,
)
from tallyworks.recipes.nested import book_records
from tallyworks.sources.pages import SET_COVER, SET_TITLE, parse_responses
from tallyworks.sources.storage import scratch_folder
from tallyworks.sources.tables import Tables
from tallyworks.writeback.calls import apply_capturing_errors
from tallyworks.writeback.ledger import RequestLedger
from tallyworks.writeback.transport import ReplayTransport


def _read_logged_responses(
    spark: SparkSession, data_dir: str, *requests: str
) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .read("page_responses")
        .where(col("request").isin(*requests))
    )


def _read_title_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_outcomes(Tables(spark, data_dir), None, [build_title_backfill()])


def books_to_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed books with a blank name and a non-blank book title."""
    books = book_records(spark, data_dir).select("page_id", "name", "book_title")
    return books.where(needs_backfill(col("name"), col("book_title")))


def title_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a request payload that sets the name to the book title, for each listed book that has one."""
    books = book_records(spark, data_dir).where(has_text("book_title"))
    return books.select(
        "page_id",
        build_title_payload(defaults.NAME_PROPERTY, col("book_title")).alias("payload"),
    )


def cover_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a request payload that sets the cover to the image URL, for each listed book that has one."""
    books = book_records(spark, data_dir).where(has_text("image_url"))
    return books.select("page_id", cover_payload(col("image_url")).alias("payload"))


def next_title_updates(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Preview the first ``rows`` title updates that a backfill would send, in listing order."""
    changes = build_title_backfill().changes(read_book_pages(Tables(spark, data_dir)))
    return (
        changes.orderBy("listed")
        .limit(rows)
        .select("page_id", "old_value", "new_value")
    )


def cover_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each distinct cover request once and return the attempts recorded in the ledger."""
    tables = Tables(spark, data_dir)
    ledger = RequestLedger(
        scratch_folder(spark, "cover_attempts"),
        ReplayTransport(tables.read("page_responses")),
    )
    ledger.deliver(build_cover_update().changes(read_book_pages(tables)))
    return ledger.attempts().select("page_id", "payload", "http_status", "body")


def replayed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged update through a client that raises on a missing response, capturing errors as rows."""

    def replay_request(request: dict) -> tuple[int]:
        if request["logged_status"] is None:
            raise TimeoutError("no reply")
        return (request["logged_status"],)

    logged_responses = _read_logged_responses(spark, data_dir, SET_TITLE, SET_COVER)
    requests = logged_responses.select(
        "response_id", "page_id", col("http_status").alias("logged_status")
    )
    return apply_capturing_errors(
        requests, lambda: replay_request, "http_status int"
    ).drop("logged_status")


def checked_cover_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged cover update response, returning its error (if any) and a success flag."""
    responses = parse_responses(
        _read_logged_responses(spark, data_dir, SET_COVER), "reply"
    )
    validated = responses.select(
        "response_id", build_cover_update().error.alias("error")
    )
    return validated.withColumn("success", col("error").isNull())


def reply_cover_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cover from each cover update response as compact JSON, truncated for an audit log."""
    responses = with_json(
        _read_logged_responses(spark, data_dir, SET_COVER),
        "reply",
        "body",
        "struct<cover: variant>",
    )
    return responses.select(
        "response_id",
        when(is_object("reply.cover"), json_preview("reply.cover")).alias("preview"),
    )


def named_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful title updates."""
    return (
        _read_title_outcomes(spark, data_dir)
        .where("success")
        .select("page_id", "new_value")
    )


def first_named_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first successful title update in listing order, for a spot check."""
    return (
        _read_title_outcomes(spark, data_dir)
        .where("success")
        .orderBy("listed")
        .limit(1)
        .select("page_id", "new_value")
    )


def verification_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the title updates and flag whether any succeeded, which determines if verification is needed."""
    any_success = coalesce(bool_or("success"), lit(False))
    return _read_title_outcomes(spark, data_dir).agg(
        count("*").alias("updates"), any_success.alias("any_success")
    )
