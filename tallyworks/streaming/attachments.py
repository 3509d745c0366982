"""Streaming jobs over attachments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tallyworks import defaults
from tallyworks.plans.issues import (
    ATTACHMENT_ORDER,
    filter_attachments_by_source,
    get_live_issues,
)
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.storage import get_job_folder, scratch_table
from tallyworks.sources.tables import Tables
from tallyworks.streaming.runner import process_available_batches, read_table_stream

LINK_SCHEMA = """
    issue_id bigint, identifier string, attachment_id bigint, slack_link string, linked_at timestamp_ntz,
    links bigint"""


def stream_issue_chat_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
    source_type: str = defaults.CHAT_SOURCE,
) -> DataFrame:
    """Upsert each live issue's latest chat link and link count into ``links`` as attachments arrive."""
    tables = Tables(spark, data_dir)
    folder = get_job_folder(spark, output_dir, "stream_issue_chat_links")
    links = KeyedTable(folder / "links", ["issue_id"], LINK_SCHEMA)
    issues = get_live_issues(tables).select("issue_id", "identifier")

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        with scratch_table(batch_df, spark) as batch_df:
            latest_links = batch_df.join(issues, "issue_id").select(
                "issue_id", "identifier", "links", "newest.*"
            )
            column_mapping = {
                "id": "attachment_id",
                "url": "slack_link",
                "created_at": "linked_at",
            }
            links.replace(batch_label, latest_links.withColumnsRenamed(column_mapping))

    attachments = filter_attachments_by_source(
        arrivals or read_table_stream(tables, "attachments", folder), source_type
    )
    links_per_issue = attachments.groupBy("issue_id").agg(
        F.max(struct(*ATTACHMENT_ORDER, "url")).alias("newest"),
        count("*").alias("links"),
    )
    process_available_batches(links_per_issue, folder, upsert_batch)
    return links.read()
