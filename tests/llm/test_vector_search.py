import random

import numpy as np
import pytest

from tallyworks.llm.mtree import BestFirstSearch, bulk_load
from tallyworks.llm.vector_search import build_forest, quantize, search_top_k

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.parametrize("capacity", [2, 16])
def test_tree_search_is_exact_and_prunes_most_clustered_data(capacity):
    rng = np.random.default_rng(1)
    centroids = rng.normal(0, 1000, (30, 6))[rng.integers(30, size=1500)]
    vectors = (centroids + rng.normal(0, 20, (1500, 6))).astype(np.int64)
    ids = np.arange(1500)
    search = BestFirstSearch(
        bulk_load(ids, vectors, capacity), ids[:20], vectors[:20], 5
    )
    hits = search.run()
    rows = list(zip(ids.tolist(), vectors.tolist()))
    assert list(zip(*hits)) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows, rows[:20], 5)
    ]
    assert search.distances_computed < 0.4 * 20 * 1500


def test_forest_search_is_exact_with_ties_duplicates_and_edge_cases(frame, cluttered):
    rng = random.Random(2)
    rows = [(i, [rng.randint(-2, 2) for _ in range(4)]) for i in range(150)]
    rows += [(i, [1, 1, 1, 1]) for i in range(150, 230)]
    rows += [
        (300, []),
        (310, [0, 0, 0, 0]),
        (320, [5]),
        (330, [2**29 + 1, 2**29, 3, 0, 9]),
    ]
    rows += [(340, [2**30 + 1, -7]), rows[10]]
    vectors_df = cluttered(
        frame([*rows, (None, [9, 9]), (400, None), (410, [9, None])], VECTOR_SCHEMA),
        "tree",
        "score",
    )
    result_df = search_top_k(
        build_forest(vectors_df, tree_rows=60, page_capacity=4),
        vectors_df.where("vec_id % 10 = 0"),
        block_rows=12,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        rows, [row for row in rows[:-1] if row[0] % 10 == 0], 10
    )


def test_handles_fewer_than_k_candidates_and_int64_score_overflow(frame):
    vectors_df = frame([(1, [2**40]), (2, [2**41]), (3, [-(2**41)])], VECTOR_SCHEMA)
    assert sorted(
        search_top_k(build_forest(vectors_df), vectors_df.limit(1)).collect()
    ) == [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))]
    assert (
        search_top_k(build_forest(frame([], VECTOR_SCHEMA)), vectors_df).collect() == []
    )
    assert (
        search_top_k(build_forest(vectors_df), frame([], VECTOR_SCHEMA)).collect() == []
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(frame):
    rows = [
        ([0.5, -0.0001],),
        ([1.0, float("nan")],),
        ([float("-inf")],),
        ([None],),
        (None,),
        ([],),
        ([1e30],),
    ]
    quantized_rows = (
        frame(rows, "embedding array<float>").select(quantize("embedding")).collect()
    )
    assert [row[0] for row in quantized_rows] == [
        [512, -1],
        None,
        None,
        None,
        None,
        [],
        [2**63 - 1],
    ]
