"""Scheduled job that ingests the page responses and rewrites all CSV exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tallyworks.plans.exports import EXPORTS
from tallyworks.plans.pages import ingest_pages, validate_cursor_chains
from tallyworks.session import run_concurrently
from tallyworks.sources.csv_files import read_csv, write_csv
from tallyworks.sources.pages import (
    QUERY,
    read_batches,
    read_response_files,
    read_listed_pages,
    unreadable,
)
from tallyworks.sources.runs import (
    FINISHED_MARKER,
    get_run_checkpoint_dir,
    run_step_once,
)
from tallyworks.sources.storage import get_job_folder
from tallyworks.sources.tables import Tables

COUNTS = [
    "listed_pages",
    "row_count",
    "exported_pages",
    "unreadable_responses",
    "incomplete_pulls",
]


def incomplete_pulls(responses: DataFrame) -> DataFrame:
    """Return the incomplete paginated pulls of each ``page_set``, with their ``resume_cursor``."""
    page_sets = (
        responses.where(col("request") == QUERY)
        .select("pull_id", "page_set")
        .distinct()
    )
    return page_sets.join(
        validate_cursor_chains(responses).where(~col("complete")).drop("complete"),
        "pull_id",
    )


def refresh_page_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
    json_dir: str | None = None,
) -> DataFrame:
    """Ingest the page responses once, write all five CSV exports from the stored pages, and return completeness counts.

    Responses come from the response log or the files in ``json_dir``. Unreadable responses are written to
    ``quarantine``. Interrupted pulls are recorded in ``incomplete_pulls``, but their pages are still exported. If
    ``pages_dir`` is set, that existing page table is exported and any responses are only validated. Rerunning an
    interrupted job with the same parameters and ``output_dir`` skips the completed steps.
    """
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, output_dir, "refresh_page_exports")
    if json_dir:
        responses = read_response_files(spark, json_dir)
    else:
        responses = (
            tables.read_if_present("page_responses")
            if pages_dir
            else tables.read("page_responses")
        )
    checkpoint_dir = get_run_checkpoint_dir(
        job_dir / "runs", data_dir, pages_dir, json_dir
    )
    quarantine_dir = job_dir / "quarantine"
    incomplete_pulls_dir = job_dir / "incomplete_pulls"

    if pages_dir:
        run_step_once(
            checkpoint_dir / "quarantine",
            lambda: quarantine_dir.store(unreadable(read_batches(responses))),
        )
    else:
        run_step_once(
            checkpoint_dir / "pages", lambda: ingest_pages(responses, job_dir)
        )
    run_step_once(
        checkpoint_dir / "incomplete_pulls",
        lambda: incomplete_pulls_dir.store(incomplete_pulls(responses)),
    )
    pages = read_listed_pages(tables, pages_dir=pages_dir or (job_dir / "pages").path)

    def run_export(name: str) -> DataFrame:
        page_set, build_export = EXPORTS[name]
        export_df = build_export(pages.where(col("page_set") == page_set))
        run_step_once(
            checkpoint_dir / name, lambda: write_csv(export_df, job_dir / name)
        )
        return read_csv(job_dir / name, export_df.schema).agg(
            lit(name).alias("output_name"),
            lit(page_set).alias("page_set"),
            count("*").alias("row_count"),
            count_distinct("page_id").alias("exported_pages"),
        )

    summary = reduce(
        DataFrame.unionByName, run_concurrently(spark, run_export, EXPORTS)
    )
    metric_sources = {
        "listed_pages": pages,
        "unreadable_responses": spark.read.parquet(quarantine_dir.path),
        "incomplete_pulls": spark.read.parquet(incomplete_pulls_dir.path),
    }
    for metric, df in metric_sources.items():
        summary = summary.join(
            df.groupBy("page_set").agg(count("*").alias(metric)), "page_set", "left"
        )
    summary = (job_dir / "outputs").store(
        summary.fillna(0, COUNTS).select("output_name", "page_set", *COUNTS)
    )
    (checkpoint_dir / FINISHED_MARKER).write_text()
    return summary
