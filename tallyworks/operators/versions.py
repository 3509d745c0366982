"""Deduplicate replicated tables, which retain old versions and soft-deleted rows, to their current state.

The result depends on whether deduplication runs before or after filters and joins, so each order has its
own function. All rank with ``row_number``, for which Spark keeps only a key's top rows in each input
partition before the shuffle, so a key with many versions costs no more than any other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number

from tallyworks.operators.joins import skew_join

DELETED_COLUMN = "_fivetran_deleted"
SYNCED_COLUMN = "_fivetran_synced"
VERSION_ORDER = ("updated_at", SYNCED_COLUMN)


def is_live() -> Column:
    """Return whether the row's soft-delete flag is false. A null flag is not live."""
    return col(DELETED_COLUMN).eqNullSafe(False)


def filter_live(df: DataFrame) -> DataFrame:
    """Keep rows whose soft-delete flag is false. The predicate is pushed down to the Parquet scan."""
    return df.where(is_live())


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with their 1-based rank in ``rank_col`` if given."""
    ranked_df = df.withColumn(
        "_place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_df = ranked_df.where(col("_place") <= n)
    return (
        top_df.withColumnRenamed("_place", rank_col)
        if rank_col
        else top_df.drop("_place")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the latest row per key, sorting by ``order_by`` descending with nulls last."""
    return top_n_per_key(df, keys, [desc_nulls_last(column) for column in order_by])


def latest_live_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the latest live version per key, falling back to an older version if the latest is deleted."""
    return latest_per_key(filter_live(df), keys, order_by)


def latest_then_filter(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], condition: Column
) -> DataFrame:
    """Return the latest version per key if it satisfies ``condition``, never falling back to an older version."""
    return latest_per_key(df, keys, order_by).where(condition)


def join_dimensions(df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Inner join each of ``dimensions`` (join key to DataFrame), dropping unmatched rows."""
    for key, dimension in dimensions.items():
        df = skew_join(df, dimension, key)
    return df


def latest_after_join(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    keys: Sequence[str],
    order_by: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the latest live version per key among those matching all ``dimensions``, with the dimension columns."""
    return latest_per_key(join_dimensions(filter_live(df), dimensions), keys, order_by)


def join_latest_child(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add ``columns`` (output name to child column) from each parent's latest child, or nulls if it has none.

    Children are deduplicated to one per parent before the join, so parent rows never fan out.
    """
    latest_children = latest_per_key(children, [key], order_by)
    child_cols = [col(source).alias(name) for name, source in columns.items()]
    return parents.join(latest_children.select(key, *child_cols), key, "left")
