"""Exact top-k inner product search over a forest of M-trees.

Vectors are hash-partitioned into trees of bounded size, materialized as a table with one row per page. Queries are
hash-partitioned into blocks of bounded size. Each task searches one tree for one block, and Spark merges the per-tree
top hits for each query. Nothing is broadcast or collected, so both the index and the query set can scale.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyworks.llm.arrays import Ragged, concat_ranges
from tallyworks.llm.mtree import BestFirstSearch, Page, bulk_load
from tallyworks.sources.storage import materialize

TREE_ROWS = 16_384
PAGE_CAPACITY = 128
QUERY_BLOCK_ROWS = 16_384
QUERY_BATCH_SIZE = 1024

PAGE_SCHEMA = (
    "tree long, page long, ids array<long>, vectors array<long>, lifts array<double>, "
    "parent_distances array<double>, radii array<double>, children array<long>"
)


class MTreeForest(NamedTuple):
    """Reusable vector index: the materialized ``pages`` and the number of ``trees``."""

    pages: DataFrame
    trees: int


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or any component is null or non-finite."""
    is_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def build_forest(
    vectors: DataFrame, tree_rows: int = TREE_ROWS, page_capacity: int = PAGE_CAPACITY
) -> MTreeForest:
    """Build an index from ``vec_id`` and ``vector`` (an integer array). Rows with a null in either are skipped."""
    if page_capacity < 2:
        raise ValueError("A page must hold at least two entries")
    valid_df = _filter_valid_vectors(vectors)
    num_trees = _get_partition_count(valid_df, tree_rows)

    def build_tree(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        pages = bulk_load(
            group["vec_id"].to_numpy(), _to_matrix(group["vector"]), page_capacity
        )
        fields = {
            name: [np.ravel(values) for values in column]
            for name, column in zip(Page._fields, zip(*pages))
        }
        return pa.table(
            {
                "tree": pa.repeat(group["tree"][0], len(pages)),
                "page": np.arange(len(pages)),
                **fields,
            }
        )

    pages = (
        valid_df.withColumn("tree", _assign_partition(num_trees))
        .groupBy("tree")
        .applyInArrow(build_tree, PAGE_SCHEMA)
    )
    return MTreeForest(materialize(pages), num_trees)


def search_top_k(
    forest: MTreeForest,
    queries: DataFrame,
    k: int = 10,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top inner product matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have the same schema as the input of ``build_forest`` and never match a vector with their own id. Ties are
    broken by the smaller id. Query rows are deduplicated, different vectors with the same id are ranked separately, and
    duplicate indexed rows are returned once per occurrence. Shorter vectors are zero-padded. Scores saturate at the
    int64 limits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("variant", xxhash64("vector"))
    )
    num_blocks = _get_partition_count(queries, block_rows)

    def search_tree(page_table: pa.Table, query_table: pa.Table) -> pa.Table:
        pages = _read_pages(page_table)
        results = [np.zeros((4, 0), np.int64)]
        for offset in range(0, len(query_table) if pages else 0, QUERY_BATCH_SIZE):
            batch = query_table.slice(offset, QUERY_BATCH_SIZE)
            ids = batch["vec_id"].to_numpy()
            variants = batch["variant"].to_numpy()
            hits = BestFirstSearch(pages, ids, _to_matrix(batch["vector"]), k).run()
            results.append(
                np.array(
                    [ids[hits.queries], variants[hits.queries], hits.ids, hits.scores]
                )
            )
        return pa.table(
            list(np.hstack(results)), ["query_id", "variant", "vec_id", "score"]
        )

    grouped_pages = forest.pages.withColumn(
        "block", _explode_partition_ids(num_blocks)
    ).groupBy("tree", "block")
    replicated_queries = queries.withColumn(
        "block", _assign_partition(num_blocks)
    ).withColumn("tree", _explode_partition_ids(forest.trees))
    hits = grouped_pages.cogroup(
        replicated_queries.groupBy("tree", "block")
    ).applyInArrow(search_tree, "query_id long, variant long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _get_partition_count(df: DataFrame, rows_per_partition: int) -> int:
    return max(-(-df.count() // rows_per_partition), 1)


def _assign_partition(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_partitions - 1)))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    rows = Ragged.from_arrow(vectors)
    matrix = np.zeros((len(vectors), rows.lengths.max()), np.int64)
    matrix[rows.owners, concat_ranges(0, rows.lengths)] = rows.values
    return matrix


def _read_pages(page_table: pa.Table) -> list[Page]:
    page_table = page_table.sort_by("page")
    fields = [Ragged.from_arrow(page_table[name]) for name in Page._fields]
    pages = [
        Page(*(field.row(page_index) for field in fields))
        for page_index in range(len(page_table))
    ]
    return [
        page._replace(vectors=page.vectors.reshape(len(page.ids), -1)) for page in pages
    ]
