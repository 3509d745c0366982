"""Check that each job and recipe with reference SQL returns exactly the same columns and rows as that query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyworks.catalog import JOBS
from tallyworks.recipes.catalog import RECIPES
from tallyworks.sources.storage import Location
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    get_reference_sql,
    write_tables,
)

# All sessions share one catalog, so publish_catalog cannot run concurrently. It is covered in test_catalog.py.
JOBS_WITH_SQL = {
    name: job
    for name, job in {**JOBS, **RECIPES}.items()
    if get_reference_sql(job) and name != "publish_catalog"
}

# Python UDFs are allowed only for calling the page service.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow(?! call_all)"
)

# Jobs that are iterative, stateful, or return rows even for empty input.
EMPTY_INPUT_SENSITIVE_JOBS = """
    client_hours_rollup issue_tree_points identity_clusters cursor_chain_check flatten_pages export_tasks
    scan_page_batches summarize_outcomes throttled_write_back reference_audit upsert_time_entries
    stream_daily_client_hours stream_call_health subscription_monthly_movement refresh_page_exports sync_book_pages
    daily_points_snapshots merge_crm_records""".split()

CASES = [
    *[(name, dataset) for name in JOBS_WITH_SQL for dataset in ("generated", "messy")],
    *[(name, "empty") for name in EMPTY_INPUT_SENSITIVE_JOBS],
]


def assert_scalable_plan(df):
    assert not UNSCALABLE_OPERATOR_PATTERN.findall(get_physical_plan(df))
    return df


def compare(spark, job, data_dir):
    assert_matches_sql(
        assert_scalable_plan(job(spark, data_dir)), data_dir, get_reference_sql(job)
    )


@pytest.fixture(scope="module", autouse=True)
def stored_plans_are_checked():
    """Check each physical plan before the write, since a materialized result's plan is only a file scan."""
    store = Location.store
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Location,
            "store",
            lambda self, df, *args, **kwargs: store(
                self, assert_scalable_plan(df), *args, **kwargs
            ),
        )
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, messy_dir, tmp_path_factory):
    """Run the selected cases concurrently, each in its own session. Query planning dominates their runtime."""
    data_dirs = {
        "generated": str(data_root / "sf0.01"),
        "messy": messy_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(
            compare, spark.newSession(), JOBS_WITH_SQL[case[0]], data_dirs[case[1]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_result_matches_reference_sql(comparisons, case):
    comparisons[case].result()
