"""Check that streaming jobs produce the same result regardless of arrival order, batching and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.catalog import JOBS
from tallyworks.operators import joins
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.schemas import TABLE_SCHEMAS
from tallyworks.streaming import page_responses
from tallyworks.writeback.ledger import RequestLedger
from tallyworks.writeback.transport import ClientTransport
from tests.builders import (
    book,
    day,
    issue,
    build_linked_customer_tables,
    make_query_response,
    reply,
    make_response,
    subscription,
    version,
)
from tests.service import FAST_RATE_LIMIT, read_logged_calls, make_fake_service
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    get_reference_sql,
    inject_failure,
)


@pytest.fixture
def feed(spark, tmp_path, output_dir):
    """Return a helper that appends source rows, runs a streaming job until caught up, and collects its output."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest(job_name, data_dir, table_name, *rows, **options):
        pq.write_table(
            make_arrow_table(table_name, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        stream_df = spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
            str(landing_dir)
        )
        return collect_rows(
            JOBS[job_name](spark, data_dir, output_dir, stream_df, **options)
        )

    return ingest


@pytest.mark.parametrize(
    ("name", "owner", "method", "call"),
    [
        ("stream_hours_spent", KeyedTable, "replace", 2),
        ("stream_daily_client_hours", KeyedTable, "replace", 3),
        ("stream_daily_client_hours", KeyedTable, "replace", 4),
        ("stream_daily_client_hours", KeyedTable, "replace", 5),
        ("stream_daily_client_hours", KeyedTable, "replace", 6),
        ("stream_allowance_alerts", KeyedTable, "replace", 2),
        ("stream_issue_chat_links", KeyedTable, "replace", 2),
        ("stream_page_snapshot", KeyedTable, "replace", 2),
        ("stream_call_health", KeyedTable, "replace", 2),
        ("stream_verify_updates", KeyedTable, "replace", 2),
        ("stream_backfill_titles", RequestLedger, "deliver", 2),
    ],
)
def test_failure_between_write_and_checkpoint_creates_no_duplicates(
    spark, messy_dir, output_dir, monkeypatch, name, owner, method, call
):
    inject_failure(monkeypatch, owner, method, call, after=True)
    with pytest.raises(StreamingQueryException, match="Stop"):
        JOBS[name](spark, messy_dir, output_dir)
    assert_matches_sql(
        JOBS[name](spark, messy_dir, output_dir),
        messy_dir,
        get_reference_sql(JOBS[name]),
    )
    assert len(list(Path(output_dir, name).glob("**/checkpoint/commits/[0-9]*"))) == 3


def test_new_files_in_table_directory_are_ingested(
    spark, messy_rows, tmp_path, output_dir
):
    table_dir = tmp_path / "data" / "page_responses.parquet"
    job = JOBS["stream_call_health"]
    table_dir.mkdir(parents=True)
    for part in range(2):
        pq.write_table(
            make_arrow_table("page_responses", messy_rows["page_responses"][part::2]),
            table_dir / f"{part}.parquet",
        )
        call_count = sum(
            row.calls for row in job(spark, str(table_dir.parent), output_dir).collect()
        )
        assert call_count == (part + 1) * len(messy_rows["page_responses"])


def test_correction_retracts_previous_hours_without_precision_loss(tables, feed):
    def ingest(*versions):
        return sorted(
            feed("stream_daily_client_hours", tables(), "time_entries", *versions)
        )

    def make_entry(entry_id, version_number, client_id, hours):
        return version(
            entry_id, version_number, client_id=client_id, rounded_hours=hours
        )

    initial_totals = [(1, None, 2, 1e18), (3, None, 1, 1.0)]
    assert (
        ingest(
            make_entry(1, 1, 1, 1e18),
            make_entry(2, 1, 1, 0.25),
            make_entry(3, 1, 3, 1.0),
        )
        == initial_totals
    )
    corrected_totals = [(1, None, 1, 0.25), (2, None, 2, 3.0)]
    assert (
        ingest(make_entry(1, 3, 2, 2.0), make_entry(3, 3, 2, 1.0)) == corrected_totals
    )
    assert ingest(make_entry(1, 2, 9, 9.0)) == corrected_totals


def test_alert_is_raised_then_cleared_and_ignores_late_version(tables, feed):
    data_dir = tables(
        **build_linked_customer_tables(),
        issues=[issue(1, project_id=7, state_id=4, estimate=8.0)],
    )

    def ingest(*versions):
        return feed(
            "stream_allowance_alerts", data_dir, "subscription_history", *versions
        )

    assert ingest(subscription(1, 1)) == [(1, 1, 5, 8.0, 3.0)]
    assert ingest(subscription(1, 3, current_period_start=day(20))) == []
    assert ingest(subscription(1, 2)) == []


def test_verification_handles_reads_arriving_before_and_after_update(tables, feed):
    def ingest(*responses):
        return [
            row[3:]
            for row in feed(
                "stream_verify_updates", tables(), "page_responses", *responses
            )
        ]

    assert (
        ingest(
            reply(26, "get_page", book("a", "New")),
            reply(25, "get_page", book("a", "New")),
        )
        == []
    )
    assert ingest(reply(10, "set_title", book("a", "New"))) == [(25, "kept")]
    assert ingest(
        reply(16, "get_page", book("a", "Old")), reply(9, "get_page", book("a", "New"))
    ) == [(16, "lost")]


def test_title_is_resent_only_when_changed(tables, feed, tmp_path):
    call_log = tmp_path / "calls"
    for response_id, title in enumerate(["One", "One", "Two"]):
        response = make_query_response(
            response_id, book("a", title=title), book("a", title=title)
        )
        transport = ClientTransport(make_fake_service(call_log), FAST_RATE_LIMIT)
        outcomes = feed(
            "stream_backfill_titles",
            tables(),
            "page_responses",
            response,
            transport=transport,
        )
    assert sorted(outcomes) == [("a", "One", True, None), ("a", "Two", True, None)]
    assert read_logged_calls(call_log) == ["a", "a"]


def test_invalid_query_responses_are_quarantined(spark, tables, feed, output_dir):
    feed(
        "stream_page_snapshot",
        tables(),
        "page_responses",
        make_query_response(1, book("a")),
        make_response(2, "query", None, 502),
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/stream_page_snapshot/quarantine")
    assert collect_rows(quarantine_df.select("response_id", "reason")) == [
        (2, "HTTP 502")
    ]


@pytest.fixture
def land_pages(tables, feed):
    """Return a helper that ingests responses and returns each snapshot page's latest response ID and listing count."""

    def ingest(*responses):
        pages = feed("stream_page_snapshot", tables(), "page_responses", *responses)
        return sorted(
            (page_id, response_id, listing_count)
            for page_id, _, response_id, *_, listing_count in pages
        )

    return ingest


@pytest.mark.parametrize("large_batches", [False, True])
def test_listing_counts_handle_duplicate_late_and_empty_responses(
    land_pages, monkeypatch, large_batches
):
    if large_batches:
        for module in (joins, page_responses):
            monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", 0)
    assert land_pages(
        *[make_query_response(2, book("a"), book("b"), book(None), None)] * 2
    ) == [("a", 2, 2), ("b", 2, 2)]
    assert land_pages(make_query_response(4, book("a"), book("a"))) == [
        ("a", 4, 4),
        ("b", 2, 2),
    ]
    final_snapshot = [("a", 4, 5), ("b", 2, 2), ("c", 3, 1)]
    assert land_pages(make_query_response(3, book("a"), book("c"))) == final_snapshot
    assert (
        land_pages(make_query_response(5), make_response(6, "query", None))
        == final_snapshot
    )
    assert land_pages(reply(7, "get_page", book("a"))) == final_snapshot
    assert land_pages() == final_snapshot


def test_batch_scans_snapshot_once_and_writes_only_affected_pages(
    land_pages, monkeypatch
):
    original_replace, writes = KeyedTable.replace, []

    def spy_replace(table, label, df):
        plan = get_physical_plan(df)
        written_ids = "".join(
            sorted(row.page_id for row in df.select("page_id").collect())
        )
        writes.append(
            (
                written_ids,
                plan.count("FileScan parquet [page_id"),
                "BroadcastExchange" in plan,
            )
        )
        original_replace(table, label, df)

    monkeypatch.setattr(KeyedTable, "replace", spy_replace)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    for response_id, page_ids in enumerate(["a", "b", "c", "ad"]):
        land_pages(make_query_response(response_id, *map(book, page_ids)))
    # One scan reads the base snapshot and one reads all deltas. The last batch is too large to broadcast.
    assert writes == [("a", 0, False), ("b", 1, True), ("c", 2, True), ("ad", 2, False)]
