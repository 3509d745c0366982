"""Churn prediction: score the risk that a subscription is canceled within the next quarter."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    log1p,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyworks import defaults
from tallyworks.functions.dates import day_of
from tallyworks.models.store import load_or_fit
from tallyworks.plans.subscriptions import (
    EFFECTIVE_FROM_COLUMN,
    get_subscription_versions,
)
from tallyworks.sources.storage import get_job_folder, scratch_table
from tallyworks.sources.tables import Tables

HORIZON_MONTHS = 3
TRAINING_QUARTERS = 4
RISK_HISTOGRAM_BINS = 10_000


def build_subscription_snapshots(
    history: DataFrame, cutoff: date, num_quarters: int = TRAINING_QUARTERS
) -> DataFrame:
    """Build point-in-time features for active subscriptions at ``cutoff`` and at each of ``num_quarters`` before it.

    The ``canceled`` label is true if the subscription was canceled within the horizon following the snapshot.
    """
    version_columns = [EFFECTIVE_FROM_COLUMN, "status", "period_start", "period_end"]
    cutoffs = array(
        *[
            add_months(lit(cutoff), -HORIZON_MONTHS * quarters_ago)
            for quarters_ago in range(num_quarters + 1)
        ]
    )
    effective_date = day_of(EFFECTIVE_FROM_COLUMN)
    status = col("status")
    before_cutoff = effective_date < col("cutoff")
    before_horizon_end = effective_date < add_months("cutoff", HORIZON_MONTHS)
    snapshots = (
        get_subscription_versions(history)
        .select("subscription_id", *version_columns)
        .distinct()
        .withColumn("cutoff", explode(cutoffs))
        .groupBy("subscription_id", "cutoff")
        .agg(
            F.min(effective_date).alias("first_day"),
            count_if(before_cutoff).alias("versions"),
            count_if(before_cutoff & (status == "past_due")).alias("past_due"),
            count_if(before_cutoff & (status == "paused")).alias("paused"),
            F.max(when(before_cutoff, struct(*version_columns))).alias("last"),
            count_if(before_cutoff & (status == "canceled")).alias("ended"),
            (count_if(before_horizon_end & (status == "canceled")) > 0).alias(
                "canceled"
            ),
        )
    )
    active_df = snapshots.where((col("versions") > 0) & (col("ended") == 0))
    features = {
        name: zeroifnull(value.cast("double"))
        for name, value in risk_features().items()
    }
    return active_df.withColumns(features).select(
        "subscription_id", "cutoff", "canceled", *features
    )


def risk_features() -> dict[str, Column]:
    """Return the churn feature expressions, which use only data from before the cutoff to avoid leakage."""
    period_end = col("last.period_end")
    return {
        "tenure": log1p(datediff("cutoff", "first_day")),
        "late_payments": log1p("past_due"),
        "late_share": col("past_due") / (col("versions") + 1),
        "ever_paused": col("paused") > 0,
        "period_length": log1p(datediff(period_end, "last.period_start")),
        "renewal_due": period_end < add_months("cutoff", HORIZON_MONTHS),
        "lapsed": period_end < col("cutoff"),
        **{
            f"is_{status}": col("last.status") == status
            for status in ("trialing", "past_due", "paused")
        },
    }


def fit_risk_model(train_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression pipeline, or return None if the training data does not contain both classes."""
    if train_df.select("canceled").distinct().count() < 2:
        return None
    stages = [
        VectorAssembler(inputCols=list(risk_features()), outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=30),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", col("canceled").cast("double"))
    )


def compute_auc(scores: DataFrame) -> float | None:
    """Approximate ROC AUC from a risk histogram: the fraction of canceled/retained pairs that are ranked correctly."""
    histogram = scores.groupBy(
        floor(col("risk") * RISK_HISTOGRAM_BINS).alias("step")
    ).agg(
        count_if("canceled").alias("left"),
        count_if(~col("canceled")).cast("double").alias("stayed"),
    )
    negatives_below = F.sum("stayed").over(Window.orderBy("step")) - col("stayed") / 2
    auc = try_divide(
        F.sum(col("left") * col("outranked")), F.sum("left") * F.sum("stayed")
    )
    return histogram.withColumn("outranked", negatives_below).agg(auc).first()[0]


def predict_subscription_cancel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = defaults.TRAINING_CUTOFF,
    retrain: bool = False,
    training_quarters: int = TRAINING_QUARTERS,
) -> DataFrame:
    """Predict the risk that each subscription active at ``cutoff`` is canceled in the following three months.

    The model is trained on snapshots at the start of each of the preceding ``training_quarters``, built from the full
    history up to that date. A model saved in ``output_dir`` is reused unless ``retrain`` is set.
    ``canceled`` holds the actual outcome, and the job summary reports the ROC AUC.
    """
    folder = get_job_folder(spark, output_dir, "predict_subscription_cancel")
    history = Tables(spark, data_dir).read("subscription_history")
    with scratch_table(
        build_subscription_snapshots(history, cutoff, training_quarters)
    ) as snapshots:
        train_df = snapshots.where(col("cutoff") < cutoff)
        test_df = snapshots.where(col("cutoff") == cutoff)
        model = load_or_fit(
            folder / f"model-{cutoff}-{training_quarters}",
            lambda: fit_risk_model(train_df),
            retrain,
        )
        predictions = model.transform(test_df) if model else test_df
        risk = vector_to_array(col("probability"))[1] if model else lit(0.5)
        scores = (folder / "scores").store(
            predictions.select("subscription_id", "canceled", risk.alias("risk"))
        )
    folder.report(area_under_roc=compute_auc(scores), baseline=0.5)
    return scores
