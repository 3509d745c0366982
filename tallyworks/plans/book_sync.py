"""End-to-end write-back: plan title and cover updates, send them, and verify each by reading the page back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tallyworks import defaults
from tallyworks.functions.page_values import image_url, title_text
from tallyworks.plans.pages import ingest_pages
from tallyworks.plans.updates import read_book_pages, build_latest_book_updates
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.pages import GET_PAGE, SET_TITLE, parse_responses
from tallyworks.sources.runs import (
    FINISHED_MARKER,
    get_run_checkpoint_dir,
    run_step_once,
)
from tallyworks.sources.storage import get_job_folder, observe_metrics, scratch_table
from tallyworks.sources.tables import Tables
from tallyworks.writeback.ledger import FIELD_KEY, RequestLedger
from tallyworks.writeback.transport import ReadBackReplayTransport, Transport

VERDICTS = ("confirmed", "differs", "unread", "failed")


def read_back_requests(outcomes: DataFrame) -> DataFrame:
    """Build a page read request for each successful update, with the update's request type as ``payload``."""
    update_type = col("request")
    return outcomes.where("success").select(
        lit(GET_PAGE).alias("request"),
        "page_id",
        update_type.alias("payload"),
        update_type.alias("listed"),
    )


def verify_updates(outcomes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compare each update with its read-back in ``attempts``, adding the ``observed`` value and a ``verdict``."""
    responses = parse_responses(
        attempts.where(col("request") == GET_PAGE), "page"
    ).where(col("page").isNotNull())
    title = title_text(defaults.NAME_PROPERTY, "page.properties")
    cover_url = image_url("page.cover")
    observed_df = responses.select(
        col("payload").alias("request"),
        "page_id",
        when(col("payload") == SET_TITLE, title).otherwise(cover_url).alias("observed"),
        lit(True).alias("was_read"),
    )
    verdict = (
        when(~col("success"), "failed")
        .when(col("was_read").isNull(), "unread")
        .when(col("observed") == col("new_value"), "confirmed")
        .otherwise("differs")
    )
    joined_df = outcomes.join(observed_df, FIELD_KEY, "left")
    return joined_df.select(
        *FIELD_KEY, "new_value", "error", "observed", verdict.alias("verdict")
    )


def sync_book_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Send title and cover updates based on each book page's latest listing, and verify each with a fresh read.

    The plan is built from the page table in ``pages_dir``, or from one that the run ingests first. Without a
    ``transport``, the job is a dry run that replays logged responses. The ``verdicts`` are stored and also exported
    to ``csv``. Each run has its own plan and ledger: an interrupted run resumes with its unsent requests, while a
    new run resends everything.
    """
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, output_dir, "sync_book_pages")
    transport = transport or ReadBackReplayTransport(tables.read("page_responses"))
    if transport.is_rehearsal and (job_dir / "runs").exists():
        raise ValueError(
            f"A rehearsal would overwrite the verdicts of the live run in {job_dir.path}"
        )
    run_dir = get_run_checkpoint_dir(
        job_dir / ("rehearsals" if transport.is_rehearsal else "runs"),
        data_dir,
        pages_dir,
    )
    write_back = build_latest_book_updates()
    ledger = RequestLedger(run_dir, transport)

    def store_plan() -> None:
        if not pages_dir:
            ingest_pages(
                tables.read("page_responses").where(
                    col("page_set") == defaults.BOOK_PAGES
                ),
                job_dir,
            )
        (run_dir / "plan").store(
            write_back.changes(
                read_book_pages(tables, pages_dir or (job_dir / "pages").path)
            )
        )

    run_step_once(run_dir / "planned", store_plan)
    plan = spark.read.parquet((run_dir / "plan").path)
    ledger.deliver(plan)
    with scratch_table(write_back.outcomes(plan, ledger.attempts())) as outcomes:
        ledger.deliver(read_back_requests(outcomes))
        verdict_counts = {
            verdict: count_if(col("verdict") == verdict) for verdict in VERDICTS
        }
        verified_df, observation = observe_metrics(
            verify_updates(outcomes, ledger.attempts()), **verdict_counts
        )
        verdicts = (job_dir / "verdicts").store(
            verified_df.withColumn("rehearsed", lit(transport.is_rehearsal))
        )
    write_csv(verdicts, job_dir / "csv")
    job_dir.report(**observation.get)
    (run_dir / FINISHED_MARKER).write_text()
    return verdicts.drop("rehearsed")
