"""An M-tree for exact maximum inner product search (MIPS) over integer vectors.

Based on Ciaccia, Patella and Zezula, "M-tree: an efficient access method for similarity search in metric spaces", 1997.
The inner product is not a metric, so each vector is augmented with a component that raises its norm to the maximum
norm, and each query with a zero. A higher inner product then means a smaller Euclidean distance (Bachrach et al.,
2014). Distances are used only for pruning, with a tolerance for rounding error. Scores use integer arithmetic.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import is_run_start, concat_ranges, find_run_offsets

LEAF_ENTRY = -1

# Relative to the vector norms. The rounding error of a distance derived from an inner product is far smaller.
ROUNDING_TOLERANCE = 1e-5


class Page(NamedTuple):
    """A tree node. Each entry holds a vector, its id and its distance to the page's routing vector in the parent.

    Internal entry ``i`` points to page ``children[i]``, whose vectors all lie within ``radii[i]`` of the entry's.
    """

    ids: np.ndarray
    vectors: np.ndarray
    lifts: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


class SearchResults(NamedTuple):
    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def bulk_load(ids: np.ndarray, vectors: np.ndarray, capacity: int) -> list[Page]:
    """Build a balanced tree and return its pages, with the root last. Requires at least one vector."""
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages = []

    def build_subtree(members: np.ndarray, subtree_size: int) -> tuple[int, float, int]:
        """Add a page with up to ``subtree_size`` members per entry. Return (routing index, radius, page index)."""
        entries = members
        radii = np.zeros(len(members))
        children = np.full(len(members), LEAF_ENTRY)
        if subtree_size > 1:
            subtrees = [
                build_subtree(cluster, subtree_size // capacity)
                for cluster in _split_into_clusters(points, members, subtree_size)
            ]
            entries, radii, children = map(np.array, zip(*subtrees))
        member_points = points[members]
        routing_idx = entries[
            np.linalg.norm(
                points[entries] - member_points.mean(axis=0), axis=1
            ).argmin()
        ]
        parent_distances = np.linalg.norm(points[entries] - points[routing_idx], axis=1)
        pages.append(
            Page(
                ids[entries],
                vectors[entries],
                points[entries, -1],
                parent_distances,
                radii,
                children,
            )
        )
        return (
            routing_idx,
            np.linalg.norm(member_points - points[routing_idx], axis=1).max(),
            len(pages) - 1,
        )

    subtree_size = 1
    while subtree_size * capacity < len(ids):
        subtree_size *= capacity
    build_subtree(np.arange(len(ids)), subtree_size)
    return pages


def _split_into_clusters(
    points: np.ndarray, members: np.ndarray, max_size: int
) -> Iterator[np.ndarray]:
    """Yield clusters of at most ``max_size`` members by recursively bisecting between two distant pivots.

    Each side of a split gets at least a quarter of the members.
    """
    if len(members) <= max_size:
        yield members
        return
    member_points = points[members]
    pivot = member_points[(member_points @ member_points[0]).argmin()]
    projections = member_points @ (
        pivot - member_points[(member_points @ pivot).argmin()]
    )
    min_size = max(len(members) // 4, 1)
    split_idx = np.clip(
        np.count_nonzero(projections < 0), min_size, len(members) - min_size
    )
    for side in np.split(members[np.argsort(projections, kind="stable")], [split_idx]):
        yield from _split_into_clusters(points, side, max_size)


class BestFirstSearch:
    """Batched top-``k`` search of a tree, excluding vectors that have the same id as the query.

    Each query has a priority queue of pages, ordered by a lower bound on the distance to their vectors. Once there are
    hits, the number of pages dequeued doubles on each iteration. Queries that need the same page scan it as one batch.
    """

    def __init__(
        self, pages: list[Page], query_ids: np.ndarray, queries: np.ndarray, k: int
    ):
        root, num_queries = pages[-1], len(queries)
        dim = root.vectors.shape[1]
        self.pages = pages
        self.query_ids = query_ids
        self.k = k
        self.queries = np.pad(
            queries[:, :dim], [(0, 0), (0, max(dim - queries.shape[1], 0))]
        )
        self.points = self.queries.astype(float)
        self.squares = (
            np.square(self.points).sum(axis=1)
            + np.square(root.vectors[0], dtype=float).sum()
        )
        self.squares += root.lifts[0] ** 2
        self.slack = ROUNDING_TOLERANCE * np.sqrt(self.squares)

        self.queued = np.full((num_queries, len(pages)), np.inf)
        self.queued[:, -1] = 0
        self.to_routing = np.full((num_queries, len(pages)), np.nan)
        self.reach = np.full(num_queries, np.finfo(float).max)
        self.best = SearchResults(*np.zeros((3, 0), np.int64))
        self.distances_computed = 0

    def run(self) -> SearchResults:
        """Run the search and return the hits, sorted by query, score descending and id ascending."""
        pages_per_query = 1
        while (is_pending := self.queued <= self.reach[:, None]).any():
            nearest_pages = np.argpartition(self.queued, pages_per_query - 1, axis=1)[
                :, :pages_per_query
            ]
            query_indices, positions = np.nonzero(
                np.take_along_axis(is_pending, nearest_pages, axis=1)
            )
            page_indices = nearest_pages[query_indices, positions]
            self.queued[query_indices, page_indices] = np.inf
            order = np.argsort(page_indices, kind="stable")
            batches = np.split(order, find_run_offsets(page_indices[order])[1:-1])
            self._keep_best(
                [
                    hits
                    for batch in batches
                    for hits in self._read(page_indices[batch[0]], query_indices[batch])
                ]
            )
            if len(self.best.ids):
                pages_per_query = min(2 * pages_per_query, len(self.pages))
        return self.best

    def _read(
        self, page_idx: int, query_indices: np.ndarray
    ) -> Iterator[SearchResults]:
        page = self.pages[page_idx]
        # Prune entries with the triangle inequality on stored distances before computing any new ones.
        lower_bounds = (
            np.abs(
                self.to_routing[query_indices, page_idx, None] - page.parent_distances
            )
            - page.radii
        )
        is_candidate = ~(lower_bounds > self.reach[query_indices, None])
        query_indices = query_indices[is_candidate.any(axis=1)]
        entry_indices = np.flatnonzero(is_candidate.any(axis=0))

        products = self.points[query_indices] @ page.vectors[entry_indices].T.astype(
            float
        )
        distances = np.sqrt(
            np.maximum(self.squares[query_indices, None] - 2 * products, 0)
        )
        self.distances_computed += distances.size
        rows, columns = np.nonzero(
            distances - page.radii[entry_indices] <= self.reach[query_indices, None]
        )
        pair_queries = query_indices[rows]
        pair_entries = entry_indices[columns]
        pair_distances = distances[rows, columns]
        if page.children[0] != LEAF_ENTRY:
            self.queued[pair_queries, page.children[pair_entries]] = (
                pair_distances - page.radii[pair_entries]
            )
            self.to_routing[pair_queries, page.children[pair_entries]] = pair_distances
            return
        not_self = page.ids[pair_entries] != self.query_ids[pair_queries]
        pair_queries = pair_queries[not_self]
        pair_entries = pair_entries[not_self]
        approx_scores = products[rows, columns][not_self]
        scores = np.einsum(
            "ij,ij->i", self.queries[pair_queries], page.vectors[pair_entries]
        )
        overflowed = np.abs(approx_scores - scores) > 2.0**62
        limits = np.iinfo(np.int64)
        scores[overflowed] = np.where(
            approx_scores[overflowed] > 0, limits.max, limits.min
        )
        yield _select_top_k(
            SearchResults(pair_queries, page.ids[pair_entries], scores), self.k
        )

    def _keep_best(self, new_hits: list[SearchResults]) -> None:
        self.best = _select_top_k(
            SearchResults(*map(np.concatenate, zip(self.best, *new_hits))), self.k
        )
        offsets = find_run_offsets(self.best.queries)
        kth_indices = offsets[1:][np.diff(offsets) == self.k] - 1
        full_queries = self.best.queries[kth_indices]
        self.reach[full_queries] = (
            np.sqrt(
                np.maximum(
                    self.squares[full_queries] - 2.0 * self.best.scores[kth_indices], 0
                )
            )
            + self.slack[full_queries]
        )


def _select_top_k(hits: SearchResults, k: int) -> SearchResults:
    order = np.lexsort((hits.ids, ~hits.scores, hits.queries))
    run_starts = np.flatnonzero(is_run_start(hits.queries[order]))
    order = order[
        concat_ranges(run_starts, np.minimum(np.diff(run_starts, append=len(order)), k))
    ]
    return SearchResults(*(column[order] for column in hits))
