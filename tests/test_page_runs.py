"""Tests for the two pipelines that read stored pages: the export refresh and the book sync."""

import json
from pathlib import Path

import pytest

from tallyworks.plans import book_sync, page_refresh
from tallyworks.plans.pages import scan_page_batches
from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.storage import Location
from tallyworks.writeback.calls import ApiResponse
from tallyworks.writeback.transport import ClientTransport
from tests.builders import (
    book,
    make_text_property,
    make_query_response,
    reply,
    make_response,
)
from tests.service import FAST_RATE_LIMIT
from tests.support import (
    Stop,
    assert_same_rows,
    collect_rows,
    inject_failure,
    read_job_summary,
)

INVOICE = {
    "id": "a",
    "properties": {"Invoice Number": make_text_property("title", 'INV "1"\n')},
}
PARTIAL_QUERY_BODY = {
    "results": [INVOICE, INVOICE, {}],
    "has_more": True,
    "next_cursor": "c2",
}
RESPONSES = [
    make_response(1, "query", PARTIAL_QUERY_BODY, page_set="invoices", pull_id=1),
    make_response(
        2, "query", "", 503, page_set="invoices", pull_id=1, start_cursor="c2"
    ),
    make_query_response(3, {"id": "m"}, page_set="meetings", pull_id=2),
]


def filled(outputs_df):
    rows = collect_rows(outputs_df)
    assert len(rows) == 5
    return {row[0]: row[2:] for row in rows if any(row[2:])}


def test_interrupted_refresh_keeps_pages_and_completed_exports(
    spark, tables, output_dir, monkeypatch
):
    data_dir = tables(page_responses=RESPONSES)
    job_dir = Path(output_dir, "refresh_page_exports")
    inject_failure(monkeypatch, page_refresh, "write_csv", call=5)
    with pytest.raises(Stop):
        page_refresh.refresh_page_exports(spark, data_dir, output_dir)
    files_before_resume = set(job_dir.rglob("part-*"))

    outputs_df = page_refresh.refresh_page_exports(spark, data_dir, output_dir)
    assert files_before_resume < set(job_dir.rglob("part-*"))
    assert filled(outputs_df) == {
        "export_invoices": (3, 3, 1, 1, 1),
        "export_meetings": (1, 0, 0, 0, 0),
    }
    invoices_df = read_csv(
        Location(spark, job_dir / "export_invoices"),
        "page_id string, invoice_number string",
    )
    assert_same_rows(
        collect_rows(invoices_df),
        [("a", 'INV "1"\n'), ("a", 'INV "1"\n'), (None, None)],
    )
    assert collect_rows(
        spark.read.parquet(f"{job_dir}/incomplete_pulls").select(
            "pull_id", "resume_cursor"
        )
    ) == [(1, "c2")]
    assert collect_rows(
        spark.read.parquet(f"{job_dir}/quarantine").select("response_id", "reason")
    ) == [(2, "HTTP 503")]


def test_refresh_reads_json_files_or_stored_pages_without_response_log(
    spark, tmp_path, output_dir
):
    landing_dir = tmp_path / "landed" / "invoices"
    landing_dir.mkdir(parents=True)
    (landing_dir / "whole.json").write_text(json.dumps(PARTIAL_QUERY_BODY))
    # Deliberately truncated JSON.
    (landing_dir / "cut.json").write_text('{"results": [')
    outputs_df = page_refresh.refresh_page_exports(
        spark, str(tmp_path), output_dir, json_dir=str(landing_dir.parent)
    )
    assert filled(outputs_df) == {"export_invoices": (3, 3, 1, 1, 0)}
    pages_dir = f"{output_dir}/refresh_page_exports/pages"
    outputs_df = page_refresh.refresh_page_exports(
        spark, str(tmp_path), pages_dir=pages_dir
    )
    assert filled(outputs_df) == {"export_invoices": (3, 3, 1, 0, 0)}


def test_each_update_is_verified_against_first_read_after_its_response(spark, tables):
    responses = [
        make_query_response(1, book("both", title="Old"), book("named", title="T")),
        make_query_response(
            2,
            book("both", title="T", image="u"),
            book("named", "Name"),
            book(None, title="T"),
        ),
        make_query_response(
            3,
            book("early", title="T"),
            book("refused", title="T"),
            book("gone", title="T"),
        ),
        reply(4, "get_page", book("early", "T")),
        reply(5, "set_title", book("early", "T")),
        reply(6, "set_title", book("both", "T")),
        reply(7, "get_page", book("both", "T", cover="u")),
        reply(8, "set_cover", book("both", "T", cover="u")),
        reply(9, "get_page", book("both", "Changed", cover="v")),
        reply(10, "set_title", book("refused"), 409),
        reply(11, "get_page", book("refused", "T")),
        reply(12, "set_title", book("gone", "T")),
        reply(13, "get_page", book("gone", "T"), 404),
        reply(14, "get_page", book("gone", "T")),
    ]
    expected = [
        ("set_title", "both", "T", None, "T", "confirmed"),
        ("set_cover", "both", "u", None, "v", "differs"),
        ("set_title", "early", "T", None, None, "unread"),
        ("set_title", "refused", "T", "HTTP 409", None, "failed"),
        ("set_title", "gone", "T", None, None, "unread"),
    ]
    assert_same_rows(
        collect_rows(
            book_sync.sync_book_pages(spark, tables(page_responses=responses))
        ),
        expected,
    )


def test_live_sync_resumes_without_resending_and_new_run_resends(
    spark, tables, tmp_path, monkeypatch
):
    call_log = tmp_path / "calls"
    output_dir = str(tmp_path / "output")
    page_json = json.dumps(book("kept", "T", cover="u"))

    def fake_client(request):
        with open(call_log, "a") as log_file:
            log_file.write(f"{request['page_id']}:{request['request']}\n")
        if (request["page_id"], request["request"]) == ("silent", "get_page"):
            raise TimeoutError("no answer")
        return ApiResponse(200, page_json)

    data_dir = tables(
        page_responses=[
            make_query_response(
                1, book("kept", title="T", image="u"), book("silent", title="T")
            )
        ]
    )
    scan_page_batches(spark, data_dir, output_dir)
    live_kwargs = {
        "transport": ClientTransport(lambda: fake_client, FAST_RATE_LIMIT),
        "pages_dir": f"{output_dir}/scan_page_batches/pages",
    }
    for failing_step, expected_calls in (("read_back_requests", 3), ("write_csv", 6)):
        inject_failure(monkeypatch, book_sync, failing_step, call=1)
        with pytest.raises(Stop):
            book_sync.sync_book_pages(spark, str(tmp_path), output_dir, **live_kwargs)
        assert len(call_log.read_text().split()) == expected_calls

    for expected_calls in (6, 12):
        verdicts_df = book_sync.sync_book_pages(
            spark, str(tmp_path), output_dir, **live_kwargs
        ).select("page_id", "verdict")
        assert_same_rows(
            collect_rows(verdicts_df),
            [("kept", "confirmed"), ("kept", "confirmed"), ("silent", "unread")],
        )
        assert len(call_log.read_text().split()) == expected_calls
    assert read_job_summary(output_dir, "sync_book_pages") == {
        "confirmed": 2,
        "differs": 0,
        "unread": 1,
        "failed": 0,
    }
    assert not any(
        row.rehearsed
        for row in spark.read.parquet(
            f"{output_dir}/sync_book_pages/verdicts"
        ).collect()
    )
    with pytest.raises(ValueError, match="rehearsal"):
        book_sync.sync_book_pages(spark, data_dir, output_dir)
