"""Tests for write-back: request selection, idempotency, rate limiting, retries and failure handling."""

import io
import time
import urllib.error
from unittest.mock import Mock

import pytest

from tallyworks.plans import updates
from tallyworks.writeback import ledger
from tallyworks.writeback.calls import (
    HttpClient,
    RateLimitedClient,
    RateLimit,
    ApiResponse,
)
from tallyworks.writeback.transport import ClientTransport
from tests.builders import book, make_query_response, reply
from tests.service import FAST_RATE_LIMIT, read_logged_calls, make_fake_service
from tests.support import (
    Stop,
    make_arrow_table,
    assert_same_rows,
    collect_rows,
    inject_failure,
    read_job_summary,
)


def untitled(*page_ids):
    return [
        make_query_response(1, *[book(page_id, title="Title") for page_id in page_ids])
    ]


def test_records_failures_as_rows_and_rerun_is_idempotent(
    spark, tables, tmp_path, output_dir
):
    call_log = tmp_path / "calls"
    data_dir = tables(
        page_responses=untitled("ok", "ok", "raises", "404", "ignores", None)
    )
    expected = [
        ("ok", True, None),
        ("ok", True, None),
        ("raises", False, "No response"),
        ("404", False, "HTTP 404"),
        ("ignores", False, "Name not set in response"),
        (None, False, "No response"),
    ]
    for _ in range(2):
        outcomes_df = updates.backfill_titles(
            spark,
            data_dir,
            output_dir,
            ClientTransport(make_fake_service(call_log), FAST_RATE_LIMIT),
        )
        assert_same_rows(
            collect_rows(outcomes_df.select("page_id", "success", "error")), expected
        )

    assert updates.failed_updates(spark, data_dir, output_dir).count() == 4
    assert updates.verify_updates(spark, data_dir, output_dir).count() == 2
    assert sorted(
        collect_rows(updates.summarize_outcomes(spark, data_dir, output_dir))
    ) == [
        ("backfill_titles", 6, 2, 4, True, "ok"),
        ("set_covers", 0, 0, 0, False, None),
        ("set_covers_flat", 0, 0, 0, False, None),
    ]
    assert read_logged_calls(call_log) == ["404", "ignores", "ok", "raises"]
    assert read_job_summary(output_dir, "backfill_titles") == {
        "total": 6,
        "successful": 2,
        "failed": 4,
    }
    assert (
        spark.read.csv(f"{output_dir}/backfill_titles/csv", header=True).columns
        == outcomes_df.columns
    )
    failures_df = (
        spark.read.parquet(f"{output_dir}/backfill_titles/attempts")
        .select("failure")
        .dropna()
    )
    assert collect_rows(failures_df) == [("TimeoutError: no answer",)]


def test_interrupted_run_resumes_from_unsent_batches(
    spark, tables, tmp_path, output_dir, monkeypatch
):
    call_log = tmp_path / "calls"
    page_ids = [f"page-{i:02}" for i in range(30)]
    data_dir = tables(page_responses=untitled(*page_ids))
    transport = ClientTransport(make_fake_service(call_log), FAST_RATE_LIMIT)
    transport.wave_size = 10
    inject_failure(monkeypatch, ClientTransport, "send", call=2)
    with pytest.raises(Stop):
        updates.backfill_titles(spark, data_dir, output_dir, transport)
    assert 0 < len(read_logged_calls(call_log)) < 30
    assert (
        updates.backfill_titles(spark, data_dir, output_dir, transport)
        .where("success")
        .count()
        == 30
    )
    assert read_logged_calls(call_log) == page_ids


def test_worker_crash_repeats_calls_without_losing_outcomes(
    spark, tables, tmp_path, output_dir
):
    call_log = tmp_path / "calls"
    page_ids = [*(f"page-{i}" for i in range(9)), "crashes"]
    transport = ClientTransport(make_fake_service(call_log), FAST_RATE_LIMIT)
    outcomes_df = updates.backfill_titles(
        spark, tables(page_responses=untitled(*page_ids)), output_dir, transport
    )
    assert_same_rows(
        collect_rows(outcomes_df.select("page_id", "success")),
        [(page_id, True) for page_id in page_ids],
    )
    assert read_logged_calls(call_log).count("crashes") == 2
    assert spark.read.parquet(f"{output_dir}/backfill_titles/attempts").count() == len(
        page_ids
    )


def test_dry_run_does_not_block_or_overwrite_live_run(
    spark, tables, tmp_path, output_dir
):
    call_log = tmp_path / "calls"
    data_dir = tables(page_responses=untitled("ok"))
    assert collect_rows(
        updates.backfill_titles(spark, data_dir, output_dir).select("error")
    ) == [("No response",)]
    live_df = updates.backfill_titles(
        spark,
        data_dir,
        output_dir,
        ClientTransport(make_fake_service(call_log), FAST_RATE_LIMIT),
    )
    assert collect_rows(live_df.select("success")) == [(True,)] and read_logged_calls(
        call_log
    ) == ["ok"]
    with pytest.raises(ValueError, match="live run"):
        updates.backfill_titles(spark, data_dir, output_dir)


def test_skips_client_creation_when_no_pages_are_eligible(spark, tables):
    data_dir = tables(
        page_responses=[
            make_query_response(
                1, book("named", "Name", "Title"), book("untitled", "", "")
            )
        ]
    )
    assert (
        updates.backfill_titles(
            spark, data_dir, transport=ClientTransport(lambda: 1 / 0, FAST_RATE_LIMIT)
        ).count()
        == 0
    )


def test_mismatched_external_cover_succeeds_but_fails_verification(spark, tables):
    returned_page = book("a", cover="other")
    responses = [
        make_query_response(1, book("a", image="wanted")),
        reply(2, "set_cover", returned_page),
        reply(3, "get_page", returned_page),
    ]
    verified_df = updates.verify_updates(spark, tables(page_responses=responses))
    assert collect_rows(verified_df) == [
        ("set_cover", "a", "wanted", "other", True, False)
    ]


def test_null_outcome_counts_only_toward_total(spark):
    outcomes_df = spark.createDataFrame([(True,), (False,), (None,)], "success boolean")
    assert collect_rows(
        outcomes_df.agg(*updates.build_outcome_aggregates().values())
    ) == [(3, 1, 1)]


def test_retries_only_transient_failures_and_dead_letters_failed_requests(
    spark, tables, tmp_path, output_dir, monkeypatch
):
    call_log = tmp_path / "calls"
    data_dir = tables(page_responses=untitled("ok", "404", "503"))
    transport = ClientTransport(make_fake_service(call_log), FAST_RATE_LIMIT)
    inject_failure(monkeypatch, ClientTransport, "send", call=3)
    with pytest.raises(Stop):
        updates.retry_page_updates(spark, data_dir, output_dir, transport)
    outcomes_df = updates.retry_page_updates(spark, data_dir, output_dir, transport)
    expected = [
        ("404", 1, 404, "rejected"),
        ("503", 3, 503, "exhausted"),
        ("ok", 1, 200, "accepted"),
    ]
    assert sorted(collect_rows(outcomes_df.drop("request"))) == expected
    assert read_logged_calls(call_log) == ["404", "503", "503", "503", "ok"]
    dead_letters_df = spark.read.parquet(
        f"{output_dir}/retry_page_updates/dead_letters"
    )
    assert sorted(row.page_id for row in dead_letters_df.collect() if row.payload) == [
        "404",
        "503",
    ]


def test_enforces_rate_limit_across_workers(spark, tables, tmp_path, output_dir):
    rate_limit = RateLimit(per_second=50, workers=4)
    data_dir = tables(page_responses=untitled(*[f"page-{i}" for i in range(150)]))
    updates.throttled_write_back(
        spark, data_dir, output_dir, make_fake_service(tmp_path / "calls"), rate_limit
    )
    attempts_df = spark.read.parquet(f"{output_dir}/throttled_write_back/attempts")
    timestamps = [row.sent_at for row in attempts_df.collect()]
    peak_per_second = max(
        sum(start <= ts < start + 1 for ts in timestamps) for start in timestamps
    )
    assert (
        len(timestamps) == 150
        and peak_per_second <= rate_limit.per_second + rate_limit.workers
    )


def test_backoff_doubles_on_429_and_resets_on_success():
    clock = Mock(now=0.0)
    clock.monotonic = clock.time = lambda: clock.now
    clock.sleep = lambda seconds: setattr(clock, "now", clock.now + seconds)
    throttled = ApiResponse(429, None)
    accepted = ApiResponse(200, "{}")
    responses = iter(
        [
            throttled,
            throttled,
            throttled,
            ApiResponse(429, None, retry_after=30),
            accepted,
            throttled,
            accepted,
        ]
    )
    rate_limit = RateLimit(per_second=4, workers=2, first_backoff=1, max_backoff=3)
    client = RateLimitedClient(lambda _: next(responses), rate_limit, clock=clock)
    assert [client({})[2] for _ in range(7)] == [0.5, 1.5, 3.5, 6.5, 36.5, 37.0, 38.0]
    assert (
        RateLimitedClient(lambda _: accepted, rate_limit, attempt=3, clock=clock)({})[2]
        == 40.5
    )


def test_http_client_sends_patch_and_returns_error_response(monkeypatch):
    http_error = urllib.error.HTTPError(
        "", 429, "", {"Retry-After": "7"}, io.BytesIO(b"slow down")
    )
    mock_urlopen = Mock(side_effect=http_error)
    monkeypatch.setattr("urllib.request.urlopen", mock_urlopen)
    # Dummy token, not a real credential.
    client = HttpClient(
        "https://pages.example/v1/pages", {"Authorization": "Bearer made-up"}
    )
    assert client({"page_id": "a/b", "payload": "{}"}) == ApiResponse(
        429, "slow down", 7.0
    )
    (sent_request,) = mock_urlopen.call_args.args
    assert (sent_request.method, sent_request.full_url, sent_request.data) == (
        "PATCH",
        "https://pages.example/v1/pages/a%2Fb",
        b"{}",
    )
    assert "made-up" not in repr(client)


@pytest.mark.parametrize(
    "header, pause",
    [(" 1.5 ", 1.5), ("0", 0.0), ("-3", None), ("9" * 20, None), ("soon", None)],
)
def test_http_client_sends_get_and_ignores_invalid_retry_after(
    monkeypatch, header, pause
):
    mock_urlopen = Mock(
        side_effect=urllib.error.HTTPError(
            "", 503, "", {"Retry-After": header}, io.BytesIO()
        )
    )
    monkeypatch.setattr("urllib.request.urlopen", mock_urlopen)
    read_back_request = {"request": "get_page", "page_id": "a", "payload": "set_title"}
    assert HttpClient("https://pages.example/v1/pages")(
        read_back_request
    ) == ApiResponse(503, "", pause)
    (sent_request,) = mock_urlopen.call_args.args
    assert (sent_request.method, sent_request.data) == ("GET", None)


def test_dry_run_uses_max_valid_retry_after_from_logged_headers(
    spark, tables, monkeypatch
):
    delays, page = [], book("page", "Title")
    monkeypatch.setattr(ledger, "time", Mock(time=time.time, sleep=delays.append))
    headers = [
        ("Retry-After", "5"),
        ("RETRY-AFTER", " 600"),
        ("retry-after", "9" * 20),
        ("X-RateLimit-Remaining", "900"),
    ]
    data_dir = tables(
        page_responses=[
            *untitled("page"),
            reply(2, "set_title", page, 503),
            reply(3, "set_title", page),
        ],
        response_headers=[
            {"response_id": 2, "name": name, "value": value} for name, value in headers
        ],
    )
    outcomes_df = updates.throttled_write_back(
        spark, data_dir, limit=RateLimit(1000, 2, 0.001, max_backoff=1000)
    )
    assert collect_rows(outcomes_df.select("attempts", "outcome")) == [(2, "accepted")]
    assert delays[0] == 0 and 500 < delays[1] <= 600


def test_resends_update_when_value_reverts(spark, tables, tmp_path, output_dir):
    call_log, query_responses = tmp_path / "calls", []
    for response_id, title in enumerate("ABAA"):
        query_responses.append(
            make_query_response(response_id, book("page", title=title))
        )
        data_dir = tables(page_responses=query_responses)
        transport = ClientTransport(make_fake_service(call_log), FAST_RATE_LIMIT)
        assert updates.backfill_titles(spark, data_dir, output_dir, transport).where(
            "success"
        ).count() == len(query_responses)
    attempt_rows = (
        spark.read.parquet(f"{output_dir}/backfill_titles/attempts")
        .orderBy("sent_at")
        .collect()
    )
    assert ['"A"' in row.payload for row in attempt_rows] == [
        True,
        False,
        True,
    ] and read_logged_calls(call_log) == ["page"] * 3
    assert (
        not spark.read.parquet(f"{output_dir}/backfill_titles/outcomes")
        .first()
        .rehearsed
    )


def test_honors_retry_after_across_attempts_and_runs(
    spark, tables, output_dir, monkeypatch
):
    delays = []
    data_dir = tables(page_responses=untitled("page"))
    monkeypatch.setattr(ledger, "time", Mock(time=time.time, sleep=delays.append))
    for max_attempts in (2, 3):
        updates.throttled_write_back(
            spark,
            data_dir,
            output_dir,
            lambda: lambda _: ApiResponse(429, "", 600),
            FAST_RATE_LIMIT,
            max_attempts,
        )
    assert [delay > 500 for delay in delays] == [False, True, True]


def test_batches_read_disjoint_files(spark):
    requests_df = spark.range(40).selectExpr("string(id) AS page_id")
    batch_stats = [
        (batch_df.inputFiles(), batch_df.count())
        for batch_df in ledger._split_into_batches(requests_df, 10)
    ]
    assert (
        len({file for files, _ in batch_stats for file in files})
        == len(batch_stats)
        == 4
    )
    assert sum(count for _, count in batch_stats) == 40


def test_failed_updates_raises_when_outcomes_are_missing(spark, tables, output_dir):
    with pytest.raises(FileNotFoundError):
        updates.failed_updates(spark, tables(), output_dir)


def test_provided_read_backs_override_logged_responses(spark, tables):
    responses = [
        make_query_response(1, book("a", image="new")),
        reply(2, "set_cover", book("a", cover="new")),
    ]
    read_backs_df = spark.createDataFrame(
        make_arrow_table(
            "page_responses", [reply(3, "get_page", book("a", cover="new"))]
        )
    )
    verified_df = updates.verify_updates(
        spark, tables(page_responses=responses), read_backs=read_backs_df
    )
    assert collect_rows(verified_df) == [("set_cover", "a", "new", "new", True, True)]
