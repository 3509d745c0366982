"""Test that sketches stay within their error bounds and that link suggestions recover held-out mappings."""

import math
import random

import pyarrow.parquet as pq
import pytest

from tallyworks.plans.activity import approx_issues_worked, merge_sketches
from tallyworks.plans.activity_sql import EXACT_ISSUES_WORKED
from tallyworks.plans.replication import approx_sync_lag
from tallyworks.plans.replication_sql import SORTED_SYNC_LAGS
from tallyworks.plans.sheet_links import suggest_sheet_links
from tests.support import run_sql


@pytest.fixture(params=["generated", "messy"])
def data_dir(request, data_root, messy_dir):
    return messy_dir if request.param == "messy" else str(data_root / "sf0.1")


def test_distinct_counts_are_within_five_percent(spark, data_dir, output_dir):
    columns, exact_rows = run_sql(data_dir, EXACT_ISSUES_WORKED)
    estimates_df = approx_issues_worked(spark, data_dir, output_dir)
    assert estimates_df.dtypes == columns
    for estimated, exact in zip(
        sorted(estimates_df.collect()), sorted(exact_rows), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)

    sketches_df = spark.read.parquet(
        f"{output_dir}/approx_issues_worked/sketches"
    ).where("year(month) = 2025")
    ((client_count,),) = run_sql(
        data_dir,
        "SELECT count(DISTINCT client_id) FROM time_entries WHERE NOT _fivetran_deleted AND year(spent_date) = 2025",
    )[1]
    assert merge_sketches(sketches_df).first().client_count == pytest.approx(
        client_count, rel=0.05
    )


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = sorted(run_sql(data_dir, SORTED_SYNC_LAGS)[1])
    for actual, (source, month, lags) in zip(
        sorted(approx_sync_lag(spark, data_dir).collect()), groups, strict=True
    ):
        assert actual[:4] == (source, month, len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[4:], strict=True):
            min_rank = math.floor((quantile - 0.005) * len(lags))
            max_rank = math.ceil((quantile + 0.005) * len(lags))
            assert (
                lags[max(min_rank, 1) - 1]
                <= estimate
                <= lags[min(max_rank, len(lags)) - 1]
            )


def test_suggestions_recover_held_out_sheet_rows(spark, data_root, tables):
    names = (
        "id_sheets",
        "record_values",
        "lookups",
        "time_names",
        "time_entries",
        "issues",
    )
    rows = {
        name: pq.read_table(data_root / "sf0.01" / f"{name}.parquet").to_pylist()
        for name in names
    }
    held_out = random.Random(1).sample(rows["id_sheets"], 100)
    rows["id_sheets"] = [row for row in rows["id_sheets"] if row not in held_out]
    suggestions = suggest_sheet_links(spark, tables(**rows)).collect()

    def mapping_key(row):
        return row["sheet"], row["attio_company_id"], row["linear_project_id"]

    top_suggestions = {
        mapping_key(row): row.linear_customer_id
        for row in suggestions
        if row["rank"] == 1
    }
    for sheet in ("company_ids", "project_ids"):
        predicted = [
            row
            for row in held_out
            if row["sheet"] == sheet and mapping_key(row) in top_suggestions
        ]
        correct = [
            row
            for row in predicted
            if top_suggestions[mapping_key(row)] == row["linear_customer_id"]
        ]
        assert len(correct) >= 0.85 * len(predicted)
        assert len(correct) >= 0.5 * sum(row["sheet"] == sheet for row in held_out)
    existing_links = {
        (*mapping_key(row), row["linear_customer_id"]) for row in rows["id_sheets"]
    }
    assert all(
        0 < row.score <= 1
        and (*mapping_key(row), row.linear_customer_id) not in existing_links
        for row in suggestions
    )
