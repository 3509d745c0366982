"""Tests for the graph operators against plain Python reference implementations."""

import random
from collections import defaultdict

from pyspark.sql.functions import col

from tallyworks.operators.components import connected_components
from tallyworks.operators.hierarchy import (
    roll_up,
    compute_distances_from_start,
    trace_roots_in_array,
)
from tallyworks.sources import storage
from tests.support import assert_same_rows, collect_rows


def get_ancestor_path(parents, node):
    """Map ``node`` and its ancestors to their distance from it, stopping at a root, missing parent or cycle."""
    path = {}
    while node in parents and node not in path:
        path[node] = len(path)
        node = parents[node]
    return path


def generate_parent_links():
    """Build a parent map with a long chain, a star, simple cycles, and random links with cycles and missing parents."""
    rng = random.Random(5)
    parents = {node: node - 1 if node else None for node in range(70)}
    parents |= {node: 3 for node in range(100, 140)}
    for first, length in ((200, 1), (210, 2), (220, 8), (230, 21)):
        parents |= {
            first + offset: first + (offset + 1) % length for offset in range(length)
        }
    parents |= {
        node: rng.choice([*range(200, 260), *range(300, 400)])
        for node in range(300, 400)
    }
    return parents


def test_roll_up_counts_each_descendant_once(spark):
    parents = generate_parent_links()
    descendants = defaultdict(dict)
    for node in parents:
        for ancestor, distance in get_ancestor_path(parents, node).items():
            descendants[ancestor][node] = distance
    nodes_df = spark.createDataFrame(
        parents.items(), "node bigint, parent bigint"
    ).withColumn("weight", col("node"))
    expected = [
        (node, sum(subtree), max(subtree.values()))
        for node, subtree in descendants.items()
    ]
    assert_same_rows(collect_rows(roll_up(nodes_df, ["weight"])), expected)


def test_traversal_stops_at_terminal_nodes_and_cycles(spark):
    parents = generate_parent_links()
    start_nodes = (64, 200, 211, 240)
    rows = [(node, parent, node in start_nodes) for node, parent in parents.items()]
    distances_df = compute_distances_from_start(
        spark.createDataFrame(rows, "node bigint, next bigint, is_start boolean")
    )
    assert_same_rows(
        collect_rows(distances_df),
        [
            visit
            for start in start_nodes
            for visit in get_ancestor_path(parents, start).items()
        ],
    )


def test_iterative_operators_keep_only_final_scratch_table(
    spark, tmp_path, monkeypatch
):
    scratch = storage.Location(spark, tmp_path)
    monkeypatch.setattr(
        storage,
        "scratch_folder",
        lambda _, label: storage.ManagedFolder(scratch, label),
    )
    chain_df = spark.range(9).selectExpr(
        "id AS node", "nullif(id + 1, 9) AS next", "id = 0 AS is_start"
    )
    distances_df = compute_distances_from_start(chain_df)
    rollup_df = roll_up(
        chain_df.selectExpr("node", "next AS parent", "1L AS weight"), ["weight"]
    )
    assert len(scratch.names()) == 2
    assert max(collect_rows(distances_df)) == (8, 8) and max(
        collect_rows(rollup_df)
    ) == (8, 9, 8)


def test_traces_roots_within_array_column(spark):
    parents = generate_parent_links()
    shuffled_ids = random.Random(6).sample(list(parents), len(parents))
    nodes = [
        (str(node), None if parents[node] is None else str(parents[node]))
        for node in shuffled_ids
    ]
    df = spark.createDataFrame(
        [(nodes,), ([],)], "nodes array<struct<id: string, parent_id: string>>"
    )
    expected = [
        (path[0], "0") if 0 in (path := get_ancestor_path(parents, node)) else None
        for node in shuffled_ids
    ]
    assert [
        row.traces for row in trace_roots_in_array(df, "nodes", "traces").collect()
    ] == [expected, []]


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(7)
    edges = [(node, node + 1) for node in range(300)] + [
        (1500, node) for node in range(1000, 1200)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    result_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert_same_rows(
        collect_rows(result_df),
        [(node, min(members), len(members)) for node, members in components.items()],
    )
