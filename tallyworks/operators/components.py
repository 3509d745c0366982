"""Connected components by iterative graph contraction.

Each node is merged into the lowest-ranked of itself and its neighbours, and the edges between the merged nodes
form the next, smaller graph. Ranks are rehashed on each iteration, so the graph shrinks by a constant factor
regardless of its topology and the number of iterations is logarithmic in the size of the largest component
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyworks.operators.joins import skew_join
from tallyworks.sources.storage import materialize, observe_metrics, scratch_table


def build_star_edges(links: DataFrame, node_col: str, token_col: str) -> DataFrame:
    """Connect nodes that share a token with an edge ``(a, b)`` from each node to the token's minimum node."""
    centres = links.groupBy(token_col).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("_greatest")
    )
    shared_tokens = centres.where(col("b") < col("_greatest"))
    return skew_join(links, shared_tokens, token_col).select(
        col(node_col).alias("a"), "b"
    )


def connected_components(
    edges: DataFrame,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
    finalize_threshold: int = 0,
) -> DataFrame:
    """Label each ``node`` that has an edge to another with its ``component`` (minimum node id) and component ``size``.

    Once at most ``finalize_threshold`` edges remain, they are passed to ``finalize``, which must assign the same
    ``target`` to all connected nodes. Intermediate tables are deleted after the result is materialized.
    """
    with ExitStack() as stack:
        edges, num_edges = _materialize_edges(edges, stack)
        mappings = []
        while num_edges > finalize_threshold:
            mappings.append(_compute_merge_targets(edges, seed=len(mappings)))
            for endpoint in ("a", "b"):
                joined = skew_join(
                    edges, mappings[-1].withColumnRenamed("node", endpoint), endpoint
                )
                edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
            edges, num_edges = _materialize_edges(edges, stack)

        labels = (
            finalize(edges)
            if num_edges
            else _compute_merge_targets(edges.limit(0), seed=0)
        )
        for mapping in reversed(mappings):
            target_labels = labels.select(
                col("node").alias("target"), col("target").alias("_final")
            )
            labels = skew_join(mapping, target_labels, "target", "left")
            labels = labels.select("node", coalesce("_final", "target").alias("target"))
        labels = materialize(labels)
    components = labels.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_join(labels, components, "target").drop("target")


def _materialize_edges(edges: DataFrame, stack: ExitStack) -> tuple[DataFrame, int]:
    without_self_loops = edges.where(col("a") != col("b"))
    deduplicated = without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    deduplicated, observation = observe_metrics(deduplicated, edges=count("*"))
    return stack.enter_context(scratch_table(deduplicated)), observation.get["edges"]


def _compute_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return the merge ``target`` of each ``node``. The first iteration ranks by id to collapse all stars at once."""

    def rank(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    min_rank_endpoint = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        min_rank_endpoint.alias("target"), explode(array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(
        min_by("target", rank("target")).alias("target")
    )
