"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    inline,
    shiftright,
    struct,
    when,
)

from tallyworks.functions.structs import record
from tallyworks.operators.joins import skew_join


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    sums: Sequence[str] = (),
    block_bits: int = 24,
) -> DataFrame:
    """Compute per key the ``row_count``, the ``sums``, and for each quantile q the value at rank ``ceil(q * row_count)``.

    ``value_col`` must be a non-null integer. Spark's built-in exact percentile holds all of a group's values
    in one task. Instead, a first pass counts rows in blocks of ``2 ** block_bits`` values to find the block
    containing each rank, and a second pass sorts only the distinct values in those blocks.
    """
    df = df.select(
        struct(*keys).alias("_group"),
        shiftright(value_col, block_bits).alias("_block"),
        value_col,
        *sums
    )
    total_cols = ["row_count", *sums]
    target_blocks = _locate_quantile_blocks(df, quantiles, sums)
    candidates = skew_join(df.drop(*sums), target_blocks, ["_group", "_block"])
    value_counts = candidates.groupBy(
        "_group", *total_cols, "_quantile", "_place", value_col
    ).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_group", "_quantile").orderBy(value_col)
    )
    at_or_above_rank = value_counts.withColumn("_last_place", cumulative_count).where(
        col("_last_place") >= col("_place")
    )
    quantile_aggs = [
        F.min(when(col("_quantile") == name, col(value_col))).alias(name)
        for name in quantiles
    ]
    return (
        at_or_above_rank.groupBy("_group", *total_cols)
        .agg(*quantile_aggs)
        .select("_group.*", *total_cols, *quantiles)
    )


def _locate_quantile_blocks(
    df: DataFrame, quantiles: Mapping[str, Fraction], sums: Sequence[str]
) -> DataFrame:
    """Return, per group and quantile, the containing block, the rank within that block, and the group totals."""
    group_window = Window.partitionBy("_group")
    blocks = df.groupBy("_group", "_block").agg(
        count("*").alias("_size"), *[F.sum(s).alias(s) for s in sums]
    )
    blocks = blocks.withColumns(
        {
            "_before": F.sum("_size").over(group_window.orderBy("_block"))
            - col("_size"),
            "row_count": F.sum("_size").over(group_window),
            **{name: F.sum(name).over(group_window) for name in sums},
        }
    )
    target_ranks = [
        record(
            _quantile=name,
            _place=ceil(col("row_count") * q.numerator / q.denominator)
            - col("_before"),
        )
        for name, q in quantiles.items()
    ]
    candidate_blocks = blocks.select("*", inline(array(*target_ranks)))
    return candidate_blocks.where(col("_place").between(1, col("_size"))).drop(
        "_size", "_before"
    )
