"""Shared utilities for multi-job operators: materialized intermediate tables and skew-resistant running totals."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, shiftright

from tallyworks.session import apply_runtime_settings, scoped_settings
from tallyworks.sources.storage import ManagedFolder, observe_metrics, scratch_folder

STEP_SPARK_CONF = {
    # A materialized step is never recomputed, so its shuffle files can be deleted as soon as it is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class Workspace:
    """Writes intermediate tables to shared storage, so they truncate lineage and survive executor loss."""

    def __init__(self, folder: ManagedFolder):
        self._folder = folder

    def store(self, rows: DataFrame) -> DataFrame:
        return ManagedFolder(self._folder, "step").store(rows)

    def measure(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``store``, but also return sum or count metrics observed in the same pass (0 for empty input)."""
        rows, observation = observe_metrics(rows, **metrics)
        return self.store(rows), {name: observation.get[name] or 0 for name in metrics}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary ``Workspace`` that is deleted on exit. Use ``materialize`` for results that must outlive it."""
    folder = scratch_folder(apply_runtime_settings(spark), "steps")
    try:
        with scoped_settings(spark, STEP_SPARK_CONF):
            yield Workspace(folder)
    finally:
        folder.remove()


def get_bucket_count(spark: SparkSession, min_buckets: int = 0) -> int:
    """Return the number of hash buckets needed to spread rows evenly across the session's shuffle partitions."""
    return max(8 * int(spark.conf.get("spark.sql.shuffle.partitions")), min_buckets)


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to [0, 1), preserving order."""
    return shiftright(hash_col, 12) / float(1 << 52) + 0.5


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    relative_position: Column,
    order_by: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``weight`` per key in ``order_by`` order, and the key's ``total``.

    ``relative_position`` must increase with ``order_by`` and be evenly distributed over [0, 1]. It range-partitions
    each key into blocks that are sorted independently, so a task processes one block of a key or one subtotal per
    block, never all rows of a hot key. Keys must not be null.
    """
    rows = rows.withColumns(
        {
            "_block": floor(relative_position * get_bucket_count(rows.sparkSession)),
            "_weight": weight,
        }
    )
    block_totals_df = rows.groupBy(*keys, "_block").agg(
        F.sum("_weight").alias("_weight")
    )
    key_window = Window.partitionBy(*keys)
    offsets_df = block_totals_df.select(
        *keys,
        "_block",
        (F.sum("_weight").over(key_window.orderBy("_block")) - col("_weight")).alias(
            "_offset"
        ),
        F.sum("_weight").over(key_window).alias("total"),
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exclusive_sum = (
        col("_offset") + F.sum("_weight").over(block_window) - col("_weight")
    )
    return (
        rows.join(offsets_df, [*keys, "_block"])
        .withColumn("before", exclusive_sum)
        .drop("_block", "_weight", "_offset")
    )
