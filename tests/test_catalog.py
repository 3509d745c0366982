"""Tests for catalog publishing and the reports that read from the catalog."""

import pytest

from tallyworks.catalog import JOBS
from tallyworks.plans.publishing import publish_catalog
from tallyworks.plans.publishing_sql import PUBLISH_CATALOG
from tallyworks.plans.refresh import VIEWS, refresh_reports
from tallyworks.sources.tables import SchemaMismatchError, Tables
from tests.builders import build_linked_customer_tables
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    get_reference_sql,
)


def test_reports_and_views_match_reference_sql_after_republishing(
    spark, data_root, messy_dir
):
    for data_dir in (str(data_root / "sf0.01"), messy_dir):
        assert_matches_sql(
            publish_catalog(spark.newSession(), data_dir), data_dir, PUBLISH_CATALOG
        )
        for name in VIEWS:
            assert_matches_sql(
                spark.newSession().table(f"attio.{name}"),
                data_dir,
                get_reference_sql(JOBS[name]),
            )

    reader_session = spark.newSession()
    for report in (
        refresh_reports(reader_session, "namespaces:")
        .where("output_kind = 'table'")
        .collect()
    ):
        assert_matches_sql(
            spark.read.parquet(report.location),
            messy_dir,
            get_reference_sql(JOBS[report.output_name]),
        )
    assert reader_session.table("linear.workflow_state").columns == [
        "id",
        "name",
        "type",
    ]
    assert (
        get_physical_plan(Tables(reader_session, "namespaces:").teams()).count(
            "FileScan"
        )
        == 1
    )


def test_views_reflect_table_changes_in_renamed_namespace(spark, tables, output_dir):
    published = collect_rows(
        publish_catalog(
            spark,
            tables(**build_linked_customer_tables()),
            output_dir,
            ["attio=contacts"],
        )
    )
    assert len(published) == 19
    assert {
        ("contacts", "companies", "view", 1, 1),
        ("linear", "issue", "table", 0, 0),
    } <= set(published)

    spark.sql(
        """INSERT INTO contacts.record_value VALUES (2, 1, 'name', '[{"value":"Acme","x":1,"x":2}]')"""
    )
    expected = [(2, "Acme", "a.example")]
    assert (
        collect_rows(JOBS["companies"](spark.newSession(), "namespaces:attio=contacts"))
        == expected
    )
    assert collect_rows(spark.newSession().table("contacts.companies")) == expected


def test_rejects_unknown_systems_and_missing_namespaces(spark, tables):
    with pytest.raises(ValueError, match="SYSTEM=NAME"):
        publish_catalog(spark, tables(), namespaces=["payroll=wages"])
    with pytest.raises(SchemaMismatchError, match="issues is missing"):
        refresh_reports(spark, "namespaces:linear=nowhere")
