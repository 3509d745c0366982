"""Forecast each client's hours for the coming month."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_entries,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tallyworks import defaults
from tallyworks.functions.dates import calendar_months_between
from tallyworks.functions.numbers import is_finite, total
from tallyworks.plans.time_tracking import get_current_entries
from tallyworks.sources.storage import get_job_folder, observe_metrics, scratch_table
from tallyworks.sources.tables import Tables

BACKTEST_MONTHS = 3

# Hyperparameter grid: the monthly weight decay, a growth factor applied to the weighted mean, and an offset in hours
# subtracted from it. Work is bursty, so the forecast that minimizes absolute error is slightly below the mean.
DECAYS = (0.0, 0.3, 0.5, 0.7, 0.85, 1.0)
FACTORS = (0.8, 0.9, 1.0, 1.1, 1.2)
OFFSETS = (0.0, 1.0, 2.0, 3.0, 5.0)
BASELINE_PARAMS = {"decay": 1.0, "factor": 1.0, "offset": 0.0}


def build_monthly_series(entries: DataFrame, month: date) -> DataFrame:
    """Build a monthly time series for each client with entries before ``month``.

    ``hours`` maps the lag in months to the hours logged, and ``age`` is the lag of the client's first month.
    """
    hours_by_lag = map_from_entries(sort_array(collect_list(struct("back", "hours"))))
    return (
        entries.withColumn(
            "back", calendar_months_between(col("spent_date"), lit(month)).cast("int")
        )
        .where(col("client_id").isNotNull() & (col("back") >= 0))
        .groupBy("client_id", "back")
        .agg(total("rounded_hours").alias("hours"))
        .groupBy("client_id")
        .agg(hours_by_lag.alias("hours"), F.max("back").alias("age"))
        .where(col("age") > 0)
    )


def lagged_hours(lag: Column) -> Column:
    """Return the client's hours ``lag`` months ago, or 0 if that month has no entries."""
    return coalesce(try_element_at("hours", lag), lit(0.0))


def exponential_weighted_mean(lag: Column, decay: Column) -> Column:
    """Return the exponentially weighted mean of the client's hours over months older than ``lag``, floored at 0."""

    def add_weighted_month(acc: Column, month: Column) -> Column:
        weight = when(month["key"] > lag, F.pow(decay, month["key"] - lag - 1))
        return acc + when(weight > 0, weight * month["value"]).otherwise(0.0)

    num_months = col("age") - lag
    total_weight = when(
        decay < 1, (1 - F.pow(decay, num_months)) / (1 - decay)
    ).otherwise(num_months)
    mean = aggregate(map_entries("hours"), lit(0.0), add_weighted_month) / total_weight
    return when(is_finite(mean * max(FACTORS)) & (mean > 0), mean).otherwise(0.0)


def adjusted_forecast(
    mean: Column, factor: Column | float, offset: Column | float
) -> Column:
    """Scale the smoothed mean by ``factor``, subtract ``offset`` and floor the result at 0."""
    return greatest(mean * factor - offset, lit(0.0))


def tune_forecast_params(series: DataFrame) -> dict[str, float]:
    """Grid search for the ``decay``, ``factor`` and ``offset`` with the lowest backtest error on recent months."""
    error = F.abs(
        adjusted_forecast(col("mean"), col("factor"), col("offset"))
        - lagged_hours(col("back"))
    )
    best = (
        series.withColumn("back", explode(sequence(lit(1), lit(BACKTEST_MONTHS))))
        .where(col("age") > col("back"))
        .withColumn("decay", explode(lit(list(DECAYS))))
        .withColumn("mean", exponential_weighted_mean(col("back"), col("decay")))
        .withColumn("factor", explode(lit(list(FACTORS))))
        .withColumn("offset", explode(lit(list(OFFSETS))))
        .groupBy(*BASELINE_PARAMS)
        # Cast to single precision so that equal sums tie regardless of summation order.
        .agg(total(error, is_finite(error)).cast("float").alias("error"))
        .orderBy("error", *BASELINE_PARAMS)
        .first()
    )
    return {name: best[name] for name in BASELINE_PARAMS} if best else BASELINE_PARAMS


def forecast_client_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = defaults.AS_OF,
) -> DataFrame:
    """Forecast each client's hours for the calendar month containing ``month``, using exponential smoothing.

    The smoothing is tuned on and applied to earlier months only. The summary reports the absolute error against
    the actual hours, along with that of a naive baseline that repeats the previous month.
    """
    folder = get_job_folder(spark, output_dir, "forecast_client_hours")
    entries = get_current_entries(Tables(spark, data_dir).read("time_entries"))
    with scratch_table(build_monthly_series(entries, month)) as series:
        params = tune_forecast_params(series)
        mean = exponential_weighted_mean(lit(0), lit(params["decay"]))
        forecasts, observation = observe_metrics(
            series.select(
                "client_id",
                lagged_hours(lit(1)).alias("last_month_hours"),
                lagged_hours(lit(0)).alias("actual_hours"),
                adjusted_forecast(mean, params["factor"], params["offset"]).alias(
                    "forecast_hours"
                ),
            ),
            absolute_error=F.sum(F.abs(col("forecast_hours") - col("actual_hours"))),
            baseline_error=F.sum(F.abs(col("last_month_hours") - col("actual_hours"))),
        )
        stored = (folder / "forecasts").store(forecasts)
    folder.report(**params, **observation.get)
    return stored
