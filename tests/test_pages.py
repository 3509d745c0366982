"""Tests for loading, flattening and exporting pages and workflows. The malformed response bodies are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from tallyworks.operators.flatten import cell
from tallyworks.plans.exports import export_companies
from tallyworks.plans.pages import flatten_pages, merge_page_updates, scan_page_batches
from tallyworks.plans.workflows import workflow_roots
from tallyworks.recipes.nested import book_titles
from tallyworks.recipes.sending import reply_cover_previews
from tallyworks.session import scoped_settings
from tallyworks.sources.keyed_table import KeyedTable
from tests.builders import (
    book,
    make_text_property,
    make_query_response,
    reply,
    make_response,
)
from tests.support import (
    Stop,
    assert_same_rows,
    collect_rows,
    inject_failure,
    read_job_summary,
)

MALFORMED_RESPONSES = [
    make_response(7, "query", '{"results":[{"id":"whole"},{"id":"cu'),
    make_response(8, "query", {"results": [{"id": "refused"}]}, 502),
    make_response(9, "query", None, None),
]
PAGE_WITH_NOTES = {
    "id": "p",
    "icon": {"type": "emoji"},
    "properties": {
        "Notes": make_text_property("rich_text", "A", "B"),
        "notes": make_text_property("rich_text", ""),
        "a.b": {"url": "u"},
    },
}


def read_case_sensitive_rows(spark, path):
    with scoped_settings(spark, {"spark.sql.caseSensitive": "true"}):
        return [row.asDict() for row in spark.read.parquet(path).collect()]


def test_scan_partitions_nested_pages_by_set_and_quarantines_bad_responses(
    spark, tables, output_dir
):
    scan_page_batches(
        spark,
        tables(page_responses=[make_query_response(1, book("old"), page_set="gone")]),
        output_dir,
    )
    responses = [
        make_query_response(1, book("b", "Name")),
        make_query_response(2, PAGE_WITH_NOTES, page_set="tasks"),
        *MALFORMED_RESPONSES,
    ]
    assert (
        scan_page_batches(spark, tables(page_responses=responses), output_dir).count()
        == 2
    )

    job_dir = f"{output_dir}/scan_page_batches"
    tasks_df = spark.read.parquet(f"{job_dir}/pages/page_set=tasks")
    assert (
        json.loads(tasks_df.selectExpr("to_json(properties)").first()[0])
        == PAGE_WITH_NOTES["properties"]
    )
    reasons = dict(
        collect_rows(
            spark.read.parquet(f"{job_dir}/quarantine").select("response_id", "reason")
        )
    )
    assert reasons == {7: "Invalid response", 8: "HTTP 502", 9: "No response"}


def test_scan_reads_directory_of_response_files(spark, tables, tmp_path):
    landing_dir = tmp_path / "landed" / "my books+"
    landing_dir.mkdir(parents=True)
    (landing_dir / "1.json").write_text(
        json.dumps({"results": [book("a"), 7, book("b")]}, indent=2)
    )
    (landing_dir / "2.json").write_text("<html>")
    pages_df = scan_page_batches(spark, tables(), json_dir=str(landing_dir.parent))
    expected = [("my books+", 0, "a"), ("my books+", 2, "b")]
    assert_same_rows(
        collect_rows(pages_df.select("page_set", "position", "page_id")), expected
    )


def test_wide_tables_preserve_dots_and_case_in_column_names(spark, tables, output_dir):
    responses = [
        make_query_response(1, PAGE_WITH_NOTES, page_set="tasks"),
        make_query_response(2, {"id": "bare"}),
    ]
    flatten_pages(spark, tables(page_responses=responses), output_dir)
    assert read_case_sensitive_rows(
        spark, f"{output_dir}/flatten_pages/wide_books"
    ) == [{"id": "bare"}]
    assert read_case_sensitive_rows(
        spark, f"{output_dir}/flatten_pages/wide_tasks"
    ) == [
        {
            "id": "p",
            "icon.type": "emoji",
            "properties.Notes.rich_text.plain_text": "A",
            "properties.a.b.url": "u",
            "properties.notes.rich_text.plain_text": "",
        }
    ]


def test_flatten_selects_columns_by_name_or_pattern(spark, tables):
    data_dir = tables(page_responses=[make_query_response(1, PAGE_WITH_NOTES)])

    def collect_values(**selection):
        return sorted(
            row.value for row in flatten_pages(spark, data_dir, **selection).collect()
        )

    assert collect_values(columns=["icon.type"]) == ["emoji"]
    assert collect_values(pattern=r"\.Notes\.") == ["A"]
    assert collect_values(columns=["icon.type"], pattern="url$") == ["emoji", "u"]
    with pytest.raises(ValueError, match="names no cell"):
        cell("properties.Notes.checkbox")


def test_flatten_creates_column_for_every_cell_of_very_wide_page(
    spark, tables, output_dir
):
    page = {
        "id": "p",
        "properties": {
            f"Link {n}": {"type": "url", "url": str(n)} for n in range(1010)
        },
    }
    flatten_pages(
        spark, tables(page_responses=[make_query_response(1, page)]), output_dir
    )
    (row,) = pq.read_table(f"{output_dir}/flatten_pages/wide_books").to_pylist()
    assert row == {
        "id": "p",
        **{f"properties.Link {n}.url": str(n) for n in range(1010)},
    }


def test_falls_back_to_title_only_when_rich_text_has_no_fragments(spark, tables):
    def make_titled_page(page_id, *fragments):
        title_property = {
            **make_text_property("title", "T"),
            **make_text_property("rich_text", *fragments),
        }
        return {"id": page_id, "properties": {"bookTitle": title_property}}

    data_dir = tables(
        page_responses=[
            make_query_response(
                1,
                make_titled_page("two", "A", "B"),
                make_titled_page("none"),
                make_titled_page("blank", ""),
            )
        ]
    )
    assert dict(collect_rows(book_titles(spark, data_dir))) == {
        "two": "A",
        "none": "T",
        "blank": "",
    }


def test_export_counts_skipped_responses(spark, tables, output_dir):
    pages = [
        {"id": "a", "properties": {"ID": {"unique_id": {"number": 100000}}}},
        {"id": "b"},
    ]
    responses = [
        {**row, "page_set": "companies"}
        for row in (make_query_response(1, *pages), *MALFORMED_RESPONSES)
    ]
    export_df = export_companies(spark, tables(page_responses=responses), output_dir)
    assert dict(collect_rows(export_df.select("page_id", "campany_id"))) == {
        "a": "COM-100000",
        "b": None,
    }
    assert read_job_summary(output_dir, "export_companies") == {
        "responses": 4,
        "unreadable": 3,
    }


def test_updates_merge_into_stored_snapshot_without_query_responses(
    spark, tables, output_dir, monkeypatch
):
    inject_failure(monkeypatch, KeyedTable, "replace", call=2)
    with pytest.raises(Stop):
        merge_page_updates(
            spark,
            tables(
                page_responses=[make_query_response(1, book("a", "Old", cover="kept"))]
            ),
            output_dir,
        )
    updates_dir = tables(
        page_responses=[
            reply(2, "set_title", book("a", "New")),
            reply(3, "set_title", book("b", "No")),
        ]
    )
    for _ in range(2):
        assert collect_rows(merge_page_updates(spark, updates_dir, output_dir)) == [
            ("a", "New", "kept", True, False)
        ]


def test_root_id_is_first_in_document_order_in_multiline_json(
    spark, tables, tmp_path, output_dir
):
    nodes = {
        "9": {"root_id": None},
        "5": {"root_id": ""},
        "30": {"root_id": 100000},
        "1": {"root_id": "8"},
    }
    workflows = [
        {"title": "keyed", "nodes": nodes},
        {"title": "listed", "nodes": [{"root_id": "2"}]},
        {"title": "bare"},
    ]
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    (landing_dir / "whole.json").write_text(json.dumps({"zaps": workflows}, indent=2))
    (landing_dir / "cut.json").write_text(json.dumps({"zaps": workflows})[:-1])
    roots_df = workflow_roots(spark, tables(), output_dir, json_dir=str(landing_dir))
    assert_same_rows(
        collect_rows(roots_df), [("100000", "keyed"), ("2", "listed"), (None, "bare")]
    )
    assert read_job_summary(output_dir, "workflow_roots") == {
        "exports": 2,
        "unreadable": 1,
    }


def test_empty_and_hidden_files_are_quarantined_and_valid_files_exported(
    spark, tables, tmp_path, output_dir
):
    landing_dir = tmp_path / "landed" / "companies"
    landing_dir.mkdir(parents=True)
    for name, text in {
        "a b.json": '{"results": [{"id": "a"}]}',
        "empty one.json": "",
        "_hidden.json": "{}",
    }.items():
        (landing_dir / name).write_text(text)
    scan_page_batches(spark, tables(), output_dir, json_dir=str(landing_dir.parent))
    quarantine_df = spark.read.parquet(f"{output_dir}/scan_page_batches/quarantine")
    assert (
        collect_rows(quarantine_df.select("page_set", "reason"))
        == [("companies", "Invalid response")] * 2
    )
    export_df = export_companies(
        spark, tables(), pages_dir=f"{output_dir}/scan_page_batches/pages"
    )
    assert collect_rows(export_df) == [("a", None, None, None)]


def test_company_id_requires_whole_number(spark, tables):
    expected = {
        "": None,
        "NA": None,
        True: None,
        1.5: None,
        1e3: "COM-1000",
        12345678901: "COM-12345678901",
    }
    pages = [
        {"id": str(number), "properties": {"ID": {"unique_id": {"number": number}}}}
        for number in expected
    ]
    export_df = export_companies(
        spark,
        tables(page_responses=[make_query_response(1, *pages, page_set="companies")]),
    )
    assert dict(collect_rows(export_df.select("page_id", "campany_id"))) == {
        str(key): expected[key] for key in expected
    }


def test_incremental_merge_includes_newly_arrived_query_responses(
    spark, tables, output_dir
):
    initial_responses = [make_query_response(5, book("a", "Old"), book("b", "Kept"))]
    merge_page_updates(spark, tables(page_responses=initial_responses), output_dir)
    new_responses = [
        make_query_response(6, book("a", "New")),
        make_query_response(1, book("b", "Outdated"), book("c", "Late")),
    ]
    merged_df = merge_page_updates(
        spark, tables(page_responses=initial_responses + new_responses), output_dir
    )
    assert sorted(collect_rows(merged_df.select("page_id", "name"))) == [
        ("a", "New"),
        ("b", "Kept"),
        ("c", "Late"),
    ]


def test_preview_preserves_all_cover_fields(spark, tables):
    page = {"id": "a", "cover": {"type": "file", "file": {"url": "u"}}}
    ((_, preview),) = collect_rows(
        reply_cover_previews(
            spark, tables(page_responses=[reply(1, "set_cover", page)])
        )
    )
    assert json.loads(preview) == page["cover"]
