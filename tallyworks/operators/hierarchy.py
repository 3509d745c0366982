"""Traverse graphs in which each node has at most one outgoing edge, supporting any depth and cycles.

All operators use pointer doubling: joining each node's n-step pointer to that of its target yields its
2n-step pointer. A chain of length n takes log2(n) iterations, each storing at most one row per node,
whereas a transitive closure table would grow quadratically with depth.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyworks.functions.structs import record
from tallyworks.operators.joins import skew_join
from tallyworks.operators.ordered import with_preceding_max
from tallyworks.sources.storage import (
    IterationCheckpoint,
    materialize,
    observe_metrics,
    scratch_table,
)


def compute_distances_from_start(links: DataFrame) -> DataFrame:
    """Given ``(node, next, is_start)``, return each ``node`` reachable from a start and its distance in ``steps``."""
    state = links.select(
        "node", col("next").alias("jump"), when(col("is_start"), 0).alias("steps")
    )
    checkpoint, stride = IterationCheckpoint(), 1
    while True:
        active = state.where(col("steps").isNotNull() & col("jump").isNotNull())
        messages = active.select(
            col("jump").alias("node"), (col("steps") + stride).alias("steps")
        )
        merged = (
            _double_jump_pointers(state)
            .unionByName(messages, allowMissingColumns=True)
            .groupBy("node")
        )
        merged = merged.agg(F.max("jump").alias("jump"), F.min("steps").alias("steps"))
        state, metrics = checkpoint.store(merged, farthest=F.max("steps"))
        stride *= 2
        if metrics["farthest"] != stride - 1:
            return state.where(col("steps").isNotNull()).select("node", "steps")


def roll_up(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Given ``(node, parent, *measures)``, sum the measures over each node and its descendants, counting each once.

    ``levels`` is the distance to the deepest descendant. A node whose parent is missing from ``nodes`` is treated
    as a root. Nodes in a cycle are descendants of each other, so they have the same totals.
    """
    state = nodes.withColumnRenamed("parent", "jump").withColumns(
        {"levels": lit(0), "known": lit(True)}
    )
    parts, stride, prev_receiver_count = [], 1, None
    with ExitStack() as stack:
        while True:
            parts.append(state.where(col("jump").isNull()))
            propagated = _propagate_to_ancestors(
                state.where(col("jump").isNotNull()), measures, stride
            )
            propagated, observation = observe_metrics(
                propagated, senders=count("jump"), receivers=count("received")
            )
            state, metrics = (
                stack.enter_context(scratch_table(propagated)),
                observation.get,
            )
            # The receiver count decreases on every iteration until only nodes in cycles remain.
            if not metrics["senders"] or metrics["receivers"] == prev_receiver_count:
                break
            stride, prev_receiver_count = stride * 2, metrics["receivers"]

        combined = reduce(
            lambda acc, part: acc.unionByName(part, allowMissingColumns=True),
            parts,
            state,
        )
        totals = (
            combined.groupBy("node")
            .agg(*_rollup_aggregations(measures))
            .where("known")
            .drop("known")
        )
        if not metrics["senders"]:
            return materialize(totals)
        cycle_ids = state.where("received").select("node")
        acyclic_totals = materialize(totals.join(cycle_ids, "node", "left_anti"))
        return acyclic_totals.unionByName(
            _compute_cycle_totals(nodes, cycle_ids, acyclic_totals, measures)
        )


def _rollup_aggregations(measures: Sequence[str]) -> list[Column]:
    sums = [F.sum(measure).alias(measure) for measure in measures]
    return [*sums, F.max("levels").alias("levels"), bool_or("known").alias("known")]


def _double_jump_pointers(state: DataFrame) -> DataFrame:
    next_jumps = state.where(col("jump").isNotNull()).select(
        col("node").alias("jump"), col("jump").alias("_far")
    )
    return (
        skew_join(state, next_jumps, "jump", "left")
        .drop("jump")
        .withColumnRenamed("_far", "jump")
    )


def _propagate_to_ancestors(
    senders: DataFrame, measures: Sequence[str], stride: int
) -> DataFrame:
    """Add each node's partial sums, which cover ``stride`` levels, to its ancestor ``stride`` levels up."""
    messages = senders.select(
        col("jump").alias("node"),
        *measures,
        (col("levels") + stride).alias("levels"),
        lit(True).alias("received"),
    )
    merged = (
        _double_jump_pointers(senders.drop("received"))
        .unionByName(messages, allowMissingColumns=True)
        .groupBy("node")
    )
    return merged.agg(
        *_rollup_aggregations(measures),
        F.max("jump").alias("jump"),
        bool_or("received").alias("received"),
    )


def _compute_cycle_totals(
    nodes: DataFrame,
    cycle_ids: DataFrame,
    acyclic_totals: DataFrame,
    measures: Sequence[str],
) -> DataFrame:
    cycle_nodes = nodes.join(cycle_ids, "node", "left_semi")
    own_measures = cycle_nodes.select(
        "node", *measures, lit(0).alias("levels"), lit(True).alias("known")
    )
    subtree_totals = acyclic_totals.join(nodes.select("node", "parent"), "node").select(
        col("parent").alias("node"), *measures, (col("levels") + 1).alias("levels")
    )
    members = (
        own_measures.unionByName(subtree_totals, allowMissingColumns=True)
        .groupBy("node")
        .agg(*_rollup_aggregations(measures))
    )
    members = materialize(members.join(_compute_cycle_positions(cycle_nodes), "node"))
    cycle_totals = members.groupBy("head").agg(
        count("*").alias("length"), *[F.sum(m).alias(m) for m in measures]
    )

    # Members farther from the head reach this node directly; nearer members must wrap around past the head.
    depth_below_head = col("levels") + col("place")
    members = with_preceding_max(
        members, "head", -col("place"), depth_below_head, "_farther"
    )
    members = with_preceding_max(
        members, "head", col("place"), depth_below_head, "_nearer"
    )
    max_depth = greatest(depth_below_head, "_farther", col("_nearer") + col("length"))
    with_totals = skew_join(members.drop(*measures), cycle_totals, "head")
    return with_totals.select(
        "node", *measures, (max_depth - col("place")).cast("int").alias("levels")
    )


def _compute_cycle_positions(cycle_nodes: DataFrame) -> DataFrame:
    """For each ``node``, return ``head``, the minimum node in its cycle, and ``place``, the distance to that head."""
    state = cycle_nodes.withColumns(
        {"jump": col("parent"), "head": col("node"), "place": lit(0)}
    )
    checkpoint, stride = IterationCheckpoint(), 1
    while True:
        target_state = state.select(
            col("node").alias("jump"), struct("jump", "head", "place").alias("ahead")
        )
        has_smaller_head = col("ahead.head") < col("head")
        next_state = state.join(target_state, "jump").select(
            "node",
            "ahead.jump",
            least("head", "ahead.head").alias("head"),
            when(has_smaller_head, col("ahead.place") + stride)
            .otherwise(col("place"))
            .alias("place"),
            has_smaller_head.alias("improved"),
        )
        state, metrics = checkpoint.store(next_state, improved=count_if("improved"))
        if not metrics["improved"]:
            return state.select("node", "head", "place")
        stride *= 2


def trace_roots_in_array(df: DataFrame, nodes_col: str, output_col: str) -> DataFrame:
    """Find each node's root, without a shuffle, in a tree stored as an array of ``(id, parent_id)`` structs.

    Adds ``output_col``, an array with ``(depth, root_id)`` for each node, or null if the traversal hits a missing
    parent or a cycle. If an id is duplicated, its first occurrence is used as the parent.
    """
    tree = col(nodes_col)
    sorted_ids = col("_by_id")
    strides = col("_strides")

    def binary_search(target_id: Column) -> Column:
        def advance(position: Column, stride: Column) -> Column:
            return when(
                get(sorted_ids, position + stride - 1)["id"] < target_id,
                position + stride,
            ).otherwise(position)

        def get_match_index(position: Column) -> Column:
            return when(
                get(sorted_ids, position)["id"] == target_id,
                get(sorted_ids, position)["index"],
            )

        return aggregate(strides, lit(0), advance, get_match_index)

    def init_pointer(node: Column, index: Column) -> Column:
        has_parent = node["parent_id"].isNotNull()
        target = when(has_parent, binary_search(node["parent_id"])).otherwise(index)
        return record(to=target, steps=has_parent.cast("int"))

    def double_pointers(pointers: Column, _: Column) -> Column:
        def follow_pointer(pointer: Column) -> Column:
            next_pointer = get(pointers, pointer["to"])
            return record(
                to=next_pointer["to"], steps=pointer["steps"] + next_pointer["steps"]
            )

        return transform(pointers, follow_pointer)

    def resolve_root(pointer: Column) -> Column:
        end_node = get(tree, pointer["to"])
        is_root = end_node.isNotNull() & end_node["parent_id"].isNull()
        return when(is_root, record(depth=pointer["steps"], root_id=end_node["id"]))

    indexed = transform(tree, lambda node, index: record(id=node["id"], index=index))
    exponents = sequence(length(F.bin(size(tree))) - 1, lit(0), lit(-1))
    prepared = df.withColumns(
        {
            "_by_id": sort_array(
                F.filter(indexed, lambda entry: entry["id"].isNotNull())
            ),
            "_strides": transform(
                exponents, lambda exponent: F.pow(2, exponent).cast("int")
            ),
        }
    )
    roots = transform(
        aggregate(strides, transform(tree, init_pointer), double_pointers), resolve_root
    )
    return prepared.withColumn(output_col, roots).drop("_by_id", "_strides")
