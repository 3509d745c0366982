"""Aggregate and merge intervals of days or weeks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, sequence

from tallyworks.functions.structs import record


def span(first: Column | int, last: Column | int, **measures: Column | float) -> Column:
    """Build a struct of ``measures`` that apply to every step from ``first`` to ``last``, inclusive."""
    return record(first=first, last=last, **measures)


def sum_over_spans(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` per key and ``step`` over the rows whose range ``first`` to ``last`` includes that step.

    Identical spans are pre-aggregated, which limits each key to one row per pair of steps. Spans are exploded
    after the last shuffle, and nothing is subtracted, so floating-point sums do not drift.
    """
    sum_aggs = [F.sum(measure).alias(measure) for measure in measures]
    distinct_spans = (
        spans.where(col("first") <= col("last"))
        .groupBy(*keys, "first", "last")
        .agg(*sum_aggs)
    )
    steps = distinct_spans.repartition(*keys).withColumn(
        "step", explode(sequence("first", "last"))
    )
    return steps.groupBy(*keys, "step").agg(*sum_aggs)


def merge_overlapping_periods(periods: DataFrame, key: str) -> DataFrame:
    """Merge each key's overlapping ``period_start`` to ``period_end`` ranges into disjoint periods.

    Only the longest range per start date is kept, which limits each key to one row per day.
    """
    start = col("period_start")
    end = col("period_end")
    window = Window.partitionBy(key).orderBy("period_start")
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.where(start <= end)
        .groupBy(key, "period_start")
        .agg(F.max(end).alias("period_end"))
        .withColumn("_after_gap", start > max_previous_end)
        .withColumn("_stretch", count_if("_after_gap").over(window))
        .groupBy(key, "_stretch")
        .agg(F.min(start).alias("period_start"), F.max(end).alias("period_end"))
        .drop("_stretch")
    )
