"""Skew-tolerant window operations over the ordered rows of a key.

A window partitioned only by key sorts all of that key's rows in one task. These operators bucket rows into blocks
of the ordering column and process each block independently. Only each block's boundary rows are combined within
its section, then only each section's boundary rows, so even a key with one row per block is spread across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    struct,
)

from tallyworks.functions.dates import time_bucket

BLOCK_BITS = 16
BLOCK_SECONDS = 3600

# A section has 1,024 blocks.
SECTION_BITS = 10


def number_block(number: Column | str) -> Column:
    """Return the block ID of an integer. Each block covers 65,536 consecutive values."""
    return shiftright(number, BLOCK_BITS)


def time_block(timestamp_col: str) -> Column:
    """Return the block ID of a timestamp. Each block covers one hour."""
    return time_bucket(col(timestamp_col), BLOCK_SECONDS)


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    block: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the ``value_col`` of the key's previous row in ``order_by`` order.

    ``value_col`` must not be null. ``block`` must be non-decreasing in ``order_by``; see ``number_block``
    and ``time_block``.
    """

    def fill_previous(input_df: DataFrame, *partition_cols: Column) -> DataFrame:
        window = Window.partitionBy(key, *partition_cols).orderBy(*order_by)
        previous = coalesce(output_col, lag(value_col).over(window))
        return input_df.withColumns(
            {output_col: previous, "_closes": lead("_closes").over(window).isNull()}
        )

    typed_null = lit(None).cast(df.schema[value_col].dataType)
    is_boundary = col(output_col).isNull() | col("_closes")
    block_df = fill_previous(
        df.withColumns({"_block": block, output_col: typed_null, "_closes": lit(True)}),
        col("_block"),
    )
    section_df = fill_previous(
        block_df.where(is_boundary), shiftright("_block", SECTION_BITS)
    )
    interior_df = block_df.unionByName(section_df).where(~is_boundary)
    return interior_df.unionByName(fill_previous(section_df.where(is_boundary))).drop(
        "_block", "_closes"
    )


def with_preceding_max(
    df: DataFrame, key: str, sequence_number: Column, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the maximum ``value`` over the key's rows with a lower ``sequence_number``, or null."""
    preceding_frame = (Window.unboundedPreceding, -1)
    df = df.withColumn("_block", number_block(sequence_number))
    preceding_blocks = (
        Window.partitionBy(key).orderBy("_block").rowsBetween(*preceding_frame)
    )
    preceding_max_df = df.groupBy(key, "_block").agg(
        F.max(F.max(value)).over(preceding_blocks).alias("_carried")
    )
    local_max = F.max(value).over(
        Window.partitionBy(key, "_block")
        .orderBy(sequence_number)
        .rowsBetween(*preceding_frame)
    )
    joined_df = df.join(preceding_max_df, [key, "_block"])
    return joined_df.withColumn(output_col, greatest(local_max, "_carried")).drop(
        "_block", "_carried"
    )


def collapse_runs(df: DataFrame, key: str, time_col: str, value_col: str) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_col`` into one row per run. Duplicates count once.

    Returns the key, ``value_col``, ``previous`` (the previous run's value), ``run_start``, ``run_end`` (the
    start of the next run) and ``run_length``.
    """
    distinct_df = df.select(key, col(time_col).alias("run_start"), value_col).distinct()
    block_runs = _collapse_runs_within_blocks(
        distinct_df.withColumn("_value", struct(value_col)), key
    )
    is_boundary = col("_previous").isNull() | col("run_end").isNull()
    section_runs = _merge_boundary_runs(
        block_runs.where(is_boundary),
        key,
        shiftright(time_block("run_start"), SECTION_BITS),
    )
    interior_runs = block_runs.unionByName(section_runs).where(~is_boundary)
    all_runs = interior_runs.unionByName(
        _merge_boundary_runs(section_runs.where(is_boundary), key, lit(0))
    )
    unwrapped_cols = {
        value_col: col("_value")[value_col],
        "previous": col("_previous")[value_col],
    }
    return all_runs.withColumns(unwrapped_cols).drop("_value", "_previous")


def _collapse_runs_within_blocks(df: DataFrame, key: str) -> DataFrame:
    """Collapse runs per block. Values are structs, so a null ``_previous`` or ``run_end`` marks a block boundary."""
    block_window = Window.partitionBy(key, "_block")
    ordered_window = block_window.orderBy("run_start")
    numbered_df = df.withColumn("_block", time_block("run_start")).withColumns(
        {
            "_previous": lag("_value").over(ordered_window),
            "_place": row_number().over(ordered_window),
            "_size": count("*").over(block_window),
        }
    )
    next_run_position = coalesce(lead("_place").over(ordered_window), col("_size") + 1)
    return numbered_df.where(~col("_value").eqNullSafe(col("_previous"))).select(
        key,
        "_value",
        "_previous",
        "run_start",
        lead("run_start").over(ordered_window).alias("run_end"),
        (next_run_position - col("_place")).alias("run_length"),
    )


def _merge_boundary_runs(runs: DataFrame, key: str, partition_col: Column) -> DataFrame:
    """Link boundary runs within each ``partition_col`` group and merge adjacent runs with equal values."""
    window = Window.partitionBy(key, "_stretch").orderBy("run_start")
    linked_runs = runs.withColumn("_stretch", partition_col).withColumns(
        {
            "_previous": coalesce("_previous", lag("_value").over(window)),
            "run_end": coalesce("run_end", lead("run_start").over(window)),
        }
    )
    run_id = count_if(~col("_value").eqNullSafe(col("_previous"))).over(window)
    grouped_runs = linked_runs.withColumn("_run", run_id).groupBy(
        key, "_stretch", "_run", "_value"
    )
    return grouped_runs.agg(
        min_by("_previous", "run_start").alias("_previous"),
        F.min("run_start").alias("run_start"),
        max_by("run_end", "run_start").alias("run_end"),
        F.sum("run_length").alias("run_length"),
    ).drop("_stretch", "_run")
