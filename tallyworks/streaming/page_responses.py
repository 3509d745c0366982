"""Streaming jobs over page service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    explode,
    max_by,
    sequence,
    struct,
    when,
    window,
    zeroifnull,
)

from tallyworks import defaults
from tallyworks.functions.dates import time_bucket
from tallyworks.functions.numbers import total
from tallyworks.functions.page_values import image_url, property_count, title_text
from tallyworks.operators.joins import (
    MAX_BROADCAST_KEYS,
    join_next_within,
    semi_join_null_safe,
)
from tallyworks.operators.versions import latest_per_key
from tallyworks.plans.updates import build_title_backfill
from tallyworks.sources.buckets import BucketedLog
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.pages import (
    GET_PAGE,
    HTTP_OK,
    LISTING_ORDER,
    RESPONSE_ORDER,
    SET_COVER,
    SET_TITLE,
    listed_pages,
    explode_pages,
    parse_responses,
    read_batches,
    unreadable,
)
from tallyworks.sources.storage import (
    cached,
    get_job_folder,
    observe_metrics,
    scratch_table,
)
from tallyworks.sources.tables import Tables
from tallyworks.streaming.runner import process_available_batches, read_table_stream
from tallyworks.writeback.calls import TOO_MANY_REQUESTS
from tallyworks.writeback.ledger import RequestLedger
from tallyworks.writeback.transport import ReplayTransport, Transport

SNAPSHOT_SCHEMA = """
    page_id string, listings bigint, received_at timestamp_ntz, response_id bigint, position int, page_set string,
    last_edited_time string, cover variant, icon variant, properties map<string, variant>"""
TITLE_OUTCOME_SCHEMA = (
    "page_id string, book_title string, success boolean, error string"
)
WINDOW_SCHEMA = """
    window_start timestamp_ntz, request string, calls bigint, throttled bigint, unanswered bigint, failed bigint,
    failure_rate double"""
SIGHTING_SCHEMA = """
    response_id bigint, request string, page_id string, received_at timestamp_ntz, slot bigint, title string,
    cover_url string"""
VERDICT_SCHEMA = "response_id bigint, request string, page_id string, read_response_id bigint, verdict string"

READ_BACK_SECONDS = 15 * 60


def stream_page_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Upsert each page's latest listing and properties into ``pages`` as responses arrive.

    Unreadable responses are written to ``quarantine`` with the reason.
    """
    folder = get_job_folder(spark, output_dir, "stream_page_snapshot")
    snapshot = KeyedTable(folder / "pages", ["page_id"], SNAPSHOT_SCHEMA)
    page_struct = struct(
        *[
            column
            for column in snapshot.columns
            if column not in ("page_id", "listings")
        ]
    )

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        if snapshot.has(batch_label):
            return
        with cached(batch_df) as batch_df:
            observed_df, metrics = observe_metrics(
                batch_df, size=total(array_size("batch.results"))
            )
            (folder / "quarantine" / f"load={batch_label}").store(
                unreadable(observed_df)
            )
            listings = explode_pages(batch_df).where(col("page_id").isNotNull())
            existing = snapshot.read_for(listings, metrics.get["size"], superseded=True)
            # read_for already filters the stored rows by key unless the batch is too large to broadcast.
            if metrics.get["size"] > MAX_BROADCAST_KEYS:
                existing = existing.join(
                    listings.select("page_id").distinct(), "page_id", "left_semi"
                )
            # A page's count and latest listing are monotonic, so its current row sorts above superseded ones.
            merged = (
                listings.unionByName(existing, allowMissingColumns=True)
                .groupBy("page_id")
                .agg(
                    count_if(col("listings").isNull()).alias("new"),
                    zeroifnull(F.max("listings")).alias("earlier"),
                    max_by(page_struct, struct(*LISTING_ORDER, "listings")).alias(
                        "page"
                    ),
                )
            )
            changed = merged.where(col("new") > 0).withColumn(
                "listings", col("earlier") + col("new")
            )
            snapshot.replace(
                batch_label, changed.select("page_id", "listings", "page.*")
            )

    process_available_batches(
        read_batches(
            arrivals
            or read_table_stream(Tables(spark, data_dir), "page_responses", folder)
        ),
        folder,
        upsert_batch,
    )
    return snapshot.read().select(
        "page_id",
        "page_set",
        "response_id",
        "last_edited_time",
        property_count().alias("property_count"),
        image_url("cover").alias("cover_url"),
        "listings",
    )


def stream_backfill_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Backfill blank book titles as pages arrive, sending each distinct update once and appending to ``outcomes``.

    A dry run checkpoints to a separate folder, so a later live run still starts from the beginning.
    """
    tables = Tables(spark, data_dir)
    folder = get_job_folder(spark, output_dir, "stream_backfill_titles")
    transport = transport or ReplayTransport(tables.read("page_responses"))
    if transport.is_rehearsal:
        folder = folder / "rehearsal"
    backfill = build_title_backfill()
    ledger = RequestLedger(folder, transport)
    outcomes = BucketedLog(folder / "outcomes", ["page_id"], TITLE_OUTCOME_SCHEMA)

    def send_batch(changes: DataFrame, _: str) -> None:
        keys = ["page_id", "book_title"]
        deduplicated = latest_per_key(
            changes.withColumn("book_title", col("new_value")), keys, ["listed"]
        )
        with (
            scratch_table(deduplicated, spark) as candidates,
            scratch_table(
                candidates.join(outcomes.read_for(candidates), keys, "left_anti")
            ) as pending,
        ):
            ledger.deliver(pending)
            outcomes.append(
                backfill.outcomes(pending, ledger.attempts(pending)).select(
                    *keys, "success", "error"
                )
            )

    pages = listed_pages(
        arrivals or read_table_stream(tables, "page_responses", folder),
        defaults.BOOK_PAGES,
    )
    process_available_batches(
        backfill.changes(pages.where(col("page_id").isNotNull())), folder, send_batch
    )
    return outcomes.read()


def stream_call_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Upsert call, throttling and failure counts per request type into ``windows``.

    Counts are aggregated over ten-minute windows that slide every five minutes.
    """
    folder = get_job_folder(spark, output_dir, "stream_call_health")
    windows = KeyedTable(folder / "windows", ["window_start", "request"], WINDOW_SCHEMA)
    responses = arrivals or read_table_stream(
        Tables(spark, data_dir), "page_responses", folder
    )
    status = col("http_status")
    counts = responses.groupBy(
        window("received_at", "10 minutes", "5 minutes"), "request"
    ).agg(
        count("*").alias("calls"),
        count_if(status == TOO_MANY_REQUESTS).alias("throttled"),
        count_if(status.isNull()).alias("unanswered"),
        count_if(~status.eqNullSafe(HTTP_OK)).alias("failed"),
    )
    failure_rate = col("failed") / col("calls")
    rates = counts.withColumns(
        {"window_start": col("window.start"), "failure_rate": failure_rate}
    )
    process_available_batches(
        rates,
        folder,
        lambda batch_df, batch_label: windows.replace(batch_label, batch_df),
    )
    return windows.read()


def verify_updates_by_read_back(updates: DataFrame, reads: DataFrame) -> DataFrame:
    """Verify each update against the first subsequent read-back of its page within ``READ_BACK_SECONDS``."""
    reads = reads.select("page_id", *RESPONSE_ORDER, "title", "cover_url")
    joined = join_next_within(
        updates, reads, "page_id", RESPONSE_ORDER, READ_BACK_SECONDS, "read"
    )
    title_matches, cover_matches = (
        col(field).eqNullSafe(col("read")[field]) for field in ("title", "cover_url")
    )
    is_persisted = when(col("request") == SET_TITLE, title_matches).otherwise(
        cover_matches
    )
    verdict = (
        when(col("read").isNull(), "unchecked")
        .when(is_persisted, "kept")
        .otherwise("lost")
    )
    return joined.withColumns(
        {"read_response_id": col("read.response_id"), "verdict": verdict}
    )


def stream_verify_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Record in ``verdicts`` whether a read-back within 15 minutes shows that each accepted update persisted.

    Updates and read-backs can arrive out of order, so both are stored in ``sightings``. For each page and
    15-minute bucket in a batch, the page's updates in that bucket and the previous one are verified again.
    """
    folder = get_job_folder(spark, output_dir, "stream_verify_updates")
    verdicts = KeyedTable(folder / "verdicts", ["response_id"], VERDICT_SCHEMA)
    events_folder = folder / "sightings"

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_df, slot_bounds = observe_metrics(
            batch_df, first=F.min("slot") - 1, last=F.max("slot") + 1
        )
        batch_df = (events_folder / f"load={batch_label}").store(batch_df)
        # The bounds are pushed down to the scan, which skips files from earlier time buckets.
        events = events_folder.load(SIGHTING_SCHEMA).where(
            col("slot").between(slot_bounds.get["first"], slot_bounds.get["last"])
        )

        def filter_to_affected_slots(df: DataFrame, slots_after: int) -> DataFrame:
            slots = sequence(col("slot") - 1, col("slot") + slots_after)
            affected_keys = batch_df.select(
                "page_id", explode(slots).alias("slot")
            ).distinct()
            return semi_join_null_safe(df, affected_keys, ["page_id", "slot"])

        is_read = col("request") == GET_PAGE
        updates = filter_to_affected_slots(events.where(~is_read), 0)
        reads = filter_to_affected_slots(events.where(is_read), 1)
        verdicts.replace(batch_label, verify_updates_by_read_back(updates, reads))

    responses = arrivals or read_table_stream(
        Tables(spark, data_dir), "page_responses", folder
    )
    parsed = parse_responses(
        responses.where(col("request").isin(SET_TITLE, SET_COVER, GET_PAGE)), "page"
    )
    accepted = parsed.where(col("page").isNotNull()).select(
        "response_id",
        "request",
        "page_id",
        "received_at",
        time_bucket(col("received_at"), READ_BACK_SECONDS).alias("slot"),
        title_text(defaults.NAME_PROPERTY, "page.properties").alias("title"),
        image_url("page.cover").alias("cover_url"),
    )
    process_available_batches(accepted, folder, upsert_batch)
    return verdicts.read()
