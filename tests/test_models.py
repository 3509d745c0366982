"""Tests that models beat their baselines on holdout data, avoid data leakage, and are reused once saved."""

import math
from collections import Counter
from datetime import date, datetime
from statistics import fmean

import pytest
from pyspark.ml import Pipeline

from tallyworks.models import entry_task
from tallyworks.models.cancel_risk import predict_subscription_cancel
from tallyworks.models.client_hours import forecast_client_hours
from tallyworks.models.entry_task import predict_entry_task
from tallyworks.models.issue_points import predict_issue_points
from tallyworks.models.populations_sql import (
    CLIENT_MONTHS,
    ENTRIES_WITH_NOTES,
    RUNNING_SUBSCRIPTIONS,
    ISSUE_TRAIN_TEST_SPLIT,
)
from tests.builders import version
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    inject_failure,
    read_job_summary,
)

CUTOFF = datetime(2025, 4, 1)

# Reference SQL for each job, covering every output column except the last (the prediction).
POPULATION_QUERIES = {
    predict_issue_points: f"SELECT issue_id, estimate FROM ({ISSUE_TRAIN_TEST_SPLIT}) WHERE NOT trains",
    predict_entry_task: f"SELECT time_entry_id, task FROM ({ENTRIES_WITH_NOTES}) WHERE NOT trains",
    predict_subscription_cancel: RUNNING_SUBSCRIPTIONS,
    forecast_client_hours: CLIENT_MONTHS,
}


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def collect_predictions(result_df):
    return [(row[0], row[-1]) for row in collect_rows(result_df)]


def perturb_holdout_data(rows_by_table):
    """Return each job's input tables with the holdout labels changed and the training data left intact."""

    def override_holdout_rows(table, is_holdout, **overrides):
        return {
            **rows_by_table,
            table: [
                {**row, **overrides} if is_holdout(row) else row
                for row in rows_by_table[table]
            ],
        }

    def spent_on_or_after(start_date):
        return lambda row: (row["spent_date"] or date.min) >= start_date

    def starts_on_or_after_cutoff(row):
        return row["_fivetran_start"] >= CUTOFF

    return {
        predict_entry_task: override_holdout_rows(
            "time_entries", spent_on_or_after(CUTOFF.date()), task_id=1
        ),
        predict_issue_points: override_holdout_rows(
            "issues", lambda row: row["created_at"] >= CUTOFF, estimate=99.0
        ),
        forecast_client_hours: override_holdout_rows(
            "time_entries", spent_on_or_after(date(2025, 6, 1)), rounded_hours=9.0
        ),
        predict_subscription_cancel: override_holdout_rows(
            "subscription_history", starts_on_or_after_cutoff, status="canceled"
        ),
    }


@pytest.mark.parametrize("job", POPULATION_QUERIES)
def test_predicts_every_row_without_holdout_leakage(
    spark, messy_rows, messy_dir, tables, job
):
    result_df = job(spark, messy_dir)
    assert_matches_sql(
        result_df.drop(result_df.columns[-1]), messy_dir, POPULATION_QUERIES[job]
    )
    assert all(
        isinstance(prediction, str) or 0 <= prediction < math.inf
        for _, prediction in collect_predictions(result_df)
    )
    assert_same_rows(
        collect_predictions(
            job(spark, tables(**perturb_holdout_data(messy_rows)[job]))
        ),
        collect_predictions(result_df),
    )


@pytest.mark.parametrize("job", POPULATION_QUERIES)
def test_returns_results_without_training_data(spark, messy_rows, tables, job):
    def get_rows_since(table, column, since):
        return [
            row for row in messy_rows[table] if row[column] and row[column] >= since
        ]

    data_dir = tables(
        issues=get_rows_since("issues", "created_at", CUTOFF),
        time_entries=get_rows_since("time_entries", "spent_date", date(2025, 5, 1)),
        subscription_history=get_rows_since(
            "subscription_history", "_fivetran_start", datetime(2025, 2, 1)
        ),
    )
    result_df = job(spark, data_dir)
    assert_matches_sql(
        result_df.drop(result_df.columns[-1]), data_dir, POPULATION_QUERIES[job]
    )
    assert {prediction is None for _, prediction in collect_predictions(result_df)} == {
        job is predict_entry_task
    }


@pytest.mark.parametrize(
    "job", [predict_issue_points, predict_entry_task, predict_subscription_cancel]
)
def test_rerun_reuses_saved_model_without_retraining(
    spark, messy_dir, output_dir, monkeypatch, job
):
    initial_predictions = collect_predictions(job(spark, messy_dir, output_dir))
    inject_failure(monkeypatch, Pipeline, "fit", call=1)
    inject_failure(monkeypatch, entry_task, "count_terms", call=1)
    assert_same_rows(
        collect_predictions(job(spark, messy_dir, output_dir)), initial_predictions
    )


def test_issue_points_model_beats_median_baseline(spark, large_dir, output_dir):
    labeled_rows = predict_issue_points(spark, large_dir, output_dir).dropna().collect()
    ((median,),) = run_sql(
        large_dir,
        f"SELECT median(estimate) FROM ({ISSUE_TRAIN_TEST_SPLIT}) WHERE trains",
    )[1]
    mae = fmean(abs(row.estimate - row.predicted_points) for row in labeled_rows)
    baseline_mae = fmean(abs(row.estimate - median) for row in labeled_rows)
    assert mae <= 0.85 * baseline_mae
    expected_metrics = {
        "held_out": len(labeled_rows),
        "mean_absolute_error": mae,
        "baseline_error": baseline_mae,
    }
    assert read_job_summary(output_dir, "predict_issue_points") == pytest.approx(
        expected_metrics
    )


def test_entry_task_model_beats_majority_class_baseline(spark, large_dir, output_dir):
    labeled_rows = predict_entry_task(spark, large_dir, output_dir).dropna().collect()
    train_task_counts = Counter(
        task
        for (task,) in run_sql(
            large_dir, f"SELECT task FROM ({ENTRIES_WITH_NOTES}) WHERE trains"
        )[1]
    )
    ((majority_task, _),) = train_task_counts.most_common(1)
    accuracy = fmean(row.task == row.predicted_task for row in labeled_rows)
    baseline_accuracy = fmean(row.task == majority_task for row in labeled_rows)
    assert accuracy >= baseline_accuracy + 0.3
    expected_metrics = {
        "held_out": len(labeled_rows),
        "accuracy": accuracy,
        "baseline_accuracy": baseline_accuracy,
    }
    assert read_job_summary(output_dir, "predict_entry_task") == pytest.approx(
        expected_metrics
    )


def test_cancel_risk_model_ranks_canceled_subscriptions_higher(
    spark, large_dir, output_dir
):
    scores = predict_subscription_cancel(spark, large_dir, output_dir).collect()
    canceled_risks, retained_risks = (
        [row.risk for row in scores if row.canceled == label] for label in (True, False)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in canceled_risks
        for neg in retained_risks
    )
    assert auc >= 0.6 and all(0 <= row.risk <= 1 for row in scores)
    assert read_job_summary(output_dir, "predict_subscription_cancel")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.002)


def test_hours_forecast_beats_last_month_baseline(spark, large_dir, output_dir):
    forecasts = forecast_client_hours(spark, large_dir, output_dir).collect()
    error = sum(abs(row.forecast_hours - row.actual_hours) for row in forecasts)
    baseline_error = sum(
        abs(row.last_month_hours - row.actual_hours) for row in forecasts
    )
    assert error <= 0.95 * baseline_error
    summary = read_job_summary(output_dir, "forecast_client_hours")
    assert (summary["absolute_error"], summary["baseline_error"]) == pytest.approx(
        (error, baseline_error)
    )


def test_entry_task_model_supports_thousands_of_classes(spark, tables):
    names = [version(task, 1, kind="task", name=f"Task {task}") for task in range(2000)]
    entries = [
        version(
            n,
            1,
            task_id=n % 2000,
            notes=f"work on t{n % 2000}",
            spent_date=date(2025, 1 + n // 2000, 1),
        )
        for n in range(8000)
    ]
    predictions_df = predict_entry_task(
        spark, tables(time_names=names, time_entries=entries)
    )
    assert predictions_df.where("task = predicted_task").count() == 2000
