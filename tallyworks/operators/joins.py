"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyworks.functions.dates import seconds_between, time_bucket

# Each key is broadcast as an 8-byte hash.
MAX_BROADCAST_KEYS = 1_000_000

# A key with more rows than this on the right side of a left join is treated as skewed.
MAX_MATCHES = 10_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join, with an optional extra ``condition``, so that Spark can split skewed partitions.

    Adaptive query execution (AQE) splits an oversized join partition and replicates the other side, but
    only if both sides come directly from a shuffle. A side that was just grouped or ranked by the join
    key would reuse that partitioning and send the skewed key to a single task. Wrapping the keys in a
    no-op expression forces a new shuffle on each side. Spark still broadcasts a side that is small
    enough. For non-inner joins, only ``left`` can be split.

    Rank by the join key before the join: directly after it, Spark would shuffle all rows of the key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    wrapped_keys = {key: greatest(key, key) for key in keys}
    left = left.withColumns(wrapped_keys)
    right = right.withColumns(wrapped_keys)
    if condition is None:
        return left.join(right, keys, how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in right_aliases.items()]
    return left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, condition], how
    ).drop(*right_aliases.values())


def fan_out_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join two DataFrames where the join key may also be skewed on the right side.

    Skew is detected by counting the right side's rows per key. If a key is skewed, matches come from an inner
    join, where both sides can be split, and the unmatched rows are added in a second pass.
    """
    key_counts = right.where(col(key).isNotNull()).groupBy(key).count()
    if key_counts.where(col("count") > MAX_MATCHES).isEmpty():
        return skew_join(left, right, key, "left")
    unmatched_df = skew_join(left, key_counts, key, "left_anti")
    return skew_join(left, right, key).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def semi_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Semi or anti join using null-safe equality, so null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), key_conditions, how)


def prefilter_by_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str], size: int | None = None
) -> DataFrame:
    """Prefilter a large table by a batch's keys, so that joining a small batch does not shuffle the whole table.

    If the batch is small, its key hashes are broadcast and only matching rows are kept. Otherwise ``rows`` is
    returned unfiltered. The result always includes every row whose key is in the batch, and may include others.

    The batch is counted unless ``size``, an upper bound on its row count, is given.
    """
    if (batch.count() if size is None else size) > MAX_BROADCAST_KEYS:
        return rows
    key_hashes = broadcast(batch.select(xxhash64(*keys).alias("_wanted")))
    return rows.join(key_hashes, xxhash64(*keys) == col("_wanted"), "left_semi")


def in_period(date_col: Column) -> Column:
    """Return whether a date is between ``period_start`` and ``period_end``, inclusive."""
    return date_col.between(col("period_start"), col("period_end"))


def join_period(
    periods: DataFrame,
    facts: DataFrame,
    key: str,
    date_col: Column,
    always: Column | None = None,
) -> DataFrame:
    """Join facts to periods on ``key`` where ``date_col`` falls within the period or ``always`` is true."""
    condition = in_period(date_col) if always is None else in_period(date_col) | always
    return skew_join(facts, periods, key, condition=condition)


def join_next_within(
    events: DataFrame,
    next_events: DataFrame,
    key: str,
    order_by: Sequence[str],
    tolerance_seconds: int,
    name: str,
) -> DataFrame:
    """Forward as-of join: add the key's first ``next_events`` row within ``tolerance_seconds`` as the struct ``name``.

    ``order_by`` lists the time column followed by the tie-breakers for ``next_events``. To avoid generating
    row pairs, both sides are unioned and sorted per key and time bucket of ``tolerance_seconds``, and each
    bucket's first candidate is also copied to the preceding bucket. Each window partition therefore holds
    one bucket of a key, however long the key's history is.
    """
    time_col = order_by[0]
    bucket = time_bucket(col(time_col), tolerance_seconds).alias("_slot")
    fields = [
        *order_by,
        *[column for column in next_events.columns if column not in (key, *order_by)],
    ]
    bucketed_df = next_events.where(col(key).isNotNull()).select(
        key, bucket, struct(*fields).alias(name)
    )
    next_bucket_df = bucketed_df.groupBy(key, (col("_slot") - 1).alias("_slot")).agg(
        F.min(name).alias(name)
    )
    candidates = bucketed_df.unionByName(next_bucket_df).withColumn(
        time_col, col(name)[time_col]
    )

    keyed_events = events.where(col(key).isNotNull()).select(
        "*", bucket, lit(True).alias("_is_event")
    )
    desc_window = Window.partitionBy(key, "_slot").orderBy(desc(time_col))
    combined_df = keyed_events.unionByName(
        candidates, allowMissingColumns=True
    ).withColumn(name, F.min(name).over(desc_window))
    within_tolerance = (
        seconds_between(col(time_col), col(name)[time_col]) <= tolerance_seconds
    )
    matched_df = (
        combined_df.where("_is_event")
        .withColumn(name, when(within_tolerance, col(name)))
        .drop("_slot", "_is_event")
    )
    return matched_df.unionByName(
        events.where(col(key).isNull()), allowMissingColumns=True
    )
