"""Predict story points for issues, since the points reports count unestimated issues as zero."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    expm1,
    greatest,
    least,
    length,
    lit,
    log1p,
    log2,
    percentile_approx,
    transform,
)

from tallyworks import defaults
from tallyworks.functions.numbers import is_finite
from tallyworks.functions.text import words
from tallyworks.models.store import load_or_fit
from tallyworks.plans.issues import get_live_issues
from tallyworks.sources.storage import cached, get_job_folder, observe_metrics
from tallyworks.sources.tables import Tables

# Feature hashing buckets per input column. Kept small enough to solve the regression in a single pass.
HASH_SLOTS = {"terms": 2048, "tags": 256}
# L2 regularization strength: shrinks a term's weight as if this many extra issues had shown it to have no effect.
PRIOR_ISSUES = 10
# This cap exists only to keep extreme predictions finite after exponentiation.
MAX_POINTS = 1e9


def issue_features() -> dict[str, Column]:
    """Return the features ``terms`` (title and description words) and ``tags`` (description size, priority, team)."""

    def add_prefix(prefix: str, value: Column | str) -> Column:
        return concat_ws(":", lit(prefix), value)

    size_bucket = F.round(2 * log2(length("description") + 1))
    return {
        "terms": concat(
            transform(words("title"), lambda word: add_prefix("title", word)),
            words("description"),
        ),
        "tags": array(
            add_prefix("size", size_bucket),
            add_prefix("priority", "priority_label"),
            add_prefix("team", "team_id"),
        ),
    }


def fit_points_model(training: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression on log-transformed points, or return None if there are no usable examples.

    The mean in log space approximates the median, which minimizes absolute error.
    """
    label = log1p(greatest("estimate", lit(0.0)))
    examples = training.where(is_finite(col("estimate"))).select(
        *HASH_SLOTS, label.alias("label")
    )
    with cached(examples) as examples:
        num_examples = examples.count()
        if not num_examples:
            return None
        hashers = [
            HashingTF(
                inputCol=name,
                outputCol=f"hashed_{name}",
                numFeatures=num_features,
                binary=True,
            )
            for name, num_features in HASH_SLOTS.items()
        ]
        assembler = VectorAssembler(
            inputCols=[hasher.getOutputCol() for hasher in hashers],
            outputCol="features",
        )
        regression = LinearRegression(
            solver="normal", regParam=PRIOR_ISSUES / num_examples, standardization=False
        )
        return Pipeline(stages=[*hashers, assembler, regression]).fit(examples)


def predict_issue_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = defaults.TRAINING_CUTOFF,
    retrain: bool = False,
) -> DataFrame:
    """Train on live issues that have an estimate and were created before ``cutoff``, and predict points for the rest.

    A model saved in ``output_dir`` is reused unless ``retrain`` is set. The summary reports the mean absolute
    error on held-out issues that have an estimate, along with that of a baseline that predicts the training median.
    """
    folder = get_job_folder(spark, output_dir, "predict_issue_points")
    issues = get_live_issues(Tables(spark, data_dir)).withColumns(issue_features())
    is_training = (col("created_at") < cutoff) & col("estimate").isNotNull()
    training = issues.where(is_training)
    to_score = issues.where(~is_training)
    model = load_or_fit(
        folder / f"model-{cutoff}", lambda: fit_points_model(training), retrain
    )

    scored = (
        model.transform(to_score)
        if model
        else to_score.withColumn("prediction", lit(0.0))
    )
    points = least(greatest(expm1("prediction"), lit(0.0)), lit(MAX_POINTS))
    median = training.agg(percentile_approx("estimate", 0.5)).first()[0]
    predictions, observation = observe_metrics(
        scored.select("issue_id", "estimate", points.alias("predicted_points")),
        held_out=count("estimate"),
        mean_absolute_error=avg(F.abs(col("estimate") - col("predicted_points"))),
        baseline_error=avg(F.abs(col("estimate") - lit(median))),
    )
    stored = (folder / "predictions").store(predictions)
    folder.report(**observation.get)
    return stored
