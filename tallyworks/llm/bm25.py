"""A BM25 inverted index that uses block-max WAND to find every entry that meets a score threshold.

The traversal follows Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011, vectorized over
a batch of queries. Scores are normalized by each entry's score against its own text, so one threshold works for
entries of any length. They are also quantized to integers, so upper bounds and scores compare exactly.
"""

import numpy as np

from tallyworks.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)

MAX_SCORE = 1 << 24
BLOCK_POSTINGS = 16

# Standard BM25 parameters: term frequency saturation (K1) and length normalization (B).
K1 = 1.2
B = 0.75

# An entry's most common terms, up to this fraction of the threshold, are excluded from the posting lists. They cannot
# produce a match on their own, so their impacts are only added to candidates found through the other terms.
LOW_IMPACT_SHARE = 0.5


def compute_bm25_impacts(
    entries: Ragged, idf: np.ndarray, mean_length: float
) -> tuple[Ragged, np.ndarray]:
    """Return each entry's distinct terms and their impacts, i.e. each term's share of ``MAX_SCORE``."""
    terms, term_freqs = entries.tally()
    entry_ids = terms.owners
    weights = (
        idf[terms.values]
        * term_freqs
        / (term_freqs + K1 * (1 - B + B * entries.lengths[entry_ids] / mean_length))
    )
    return terms, np.ceil(
        MAX_SCORE * weights / np.bincount(entry_ids, weights)[entry_ids]
    ).astype(np.int64)


class Bm25Index:
    """An inverted index over ``entries``, each a row of term ids. Postings are keyed by ``term * stride + entry``."""

    def __init__(
        self, entries: Ragged, idf: np.ndarray, mean_length: float, threshold: float
    ):
        self.size = len(entries.lengths)
        self.term_count = len(idf)
        self.stride = self.size + 1
        self.threshold = max(int(threshold * MAX_SCORE), 1)
        terms, impacts = compute_bm25_impacts(entries, idf, mean_length)
        entry_ids = terms.owners

        idf_order = np.lexsort((idf[terms.values], entry_ids))
        cum_impacts = lengths_to_offsets(impacts[idf_order])
        is_low_impact = np.zeros(len(impacts), bool)
        is_low_impact[idf_order] = (
            cum_impacts[1:] - cum_impacts[terms.bounds[entry_ids]]
            < LOW_IMPACT_SHARE * self.threshold
        )
        self.light_terms = terms.where(is_low_impact)
        self.light_impacts = Ragged(impacts, terms.bounds).where(is_low_impact)
        self.needed = self.threshold - np.bincount(
            entry_ids, impacts * is_low_impact, self.size
        )

        keys = (terms.values * self.stride + entry_ids)[~is_low_impact]
        order = np.argsort(keys)
        self.keys = np.append(keys[order], self.term_count * self.stride)
        self.impacts = np.append(impacts[~is_low_impact][order], 0)
        self.list_bounds = np.searchsorted(
            self.keys, np.arange(self.term_count + 1) * self.stride
        )
        self.list_max = np.zeros(self.term_count, np.int64)
        np.maximum.at(self.list_max, self.keys[:-1] // self.stride, self.impacts[:-1])

        # Each block spans the entry ids up to the next block in its posting list; the last spans all remaining ids.
        block_counts = -(-np.diff(self.list_bounds) // BLOCK_POSTINGS)
        block_terms = np.repeat(np.arange(self.term_count), block_counts)
        block_starts = self.list_bounds[block_terms] + BLOCK_POSTINGS * concat_ranges(
            0, block_counts
        )
        self.block_max = np.maximum.reduceat(self.impacts, block_starts)
        self.block_ends = np.minimum(
            self.keys[np.append(block_starts, -1)[1:]],
            block_terms * self.stride + self.size,
        )

    def search(self, queries: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, entry id and score (0 to 1) of each match. Query terms must be distinct and ascending."""
        query, entry, score = self._traverse(
            queries.where(self.list_max[queries.values] > 0)
        )
        terms = self.light_terms.rows(entry)
        query_keys = np.append(
            queries.owners * self.term_count + queries.values, np.iinfo(np.int64).max
        )
        lookup_keys = query[terms.owners] * self.term_count + terms.values
        in_query = query_keys[np.searchsorted(query_keys, lookup_keys)] == lookup_keys
        score = score + np.bincount(
            terms.owners, self.light_impacts.rows(entry).values * in_query, len(entry)
        )
        is_match = score >= self.threshold
        return (
            query[is_match],
            entry[is_match],
            np.minimum(score[is_match] / MAX_SCORE, 1),
        )

    def _traverse(self, queries: Ragged) -> tuple[np.ndarray, ...]:
        """Find candidates whose posting list score meets their per-entry threshold, with one cursor per query term."""
        min_threshold = self.needed.min(initial=self.threshold)
        query, term = queries.owners, queries.values
        entry = self.keys[self.list_bounds[term]] - term * self.stride
        candidates = [(query[:0], entry[:0], np.zeros(0))]
        while len(query):
            order = np.argsort(query * self.stride + entry, kind="stable")
            term, entry = term[order], entry[order]
            is_group_start = is_run_start(query)
            group_starts = np.flatnonzero(is_group_start)
            group = np.cumsum(is_group_start) - 1

            # The pivot is the first entry at which the cumulative score upper bound reaches the minimum threshold.
            upper_bound = lengths_to_offsets(self.list_max[term])
            can_match = (
                upper_bound[1:] - upper_bound[group_starts][group] >= min_threshold
            )
            pivot = np.minimum.reduceat(
                np.where(can_match, entry, self.size), group_starts
            )
            has_pivot = (pivot < self.size)[group]
            past_pivot = entry > pivot[group]
            lead_cursors = np.flatnonzero(has_pivot & ~past_pivot)
            lead_groups = group[lead_cursors]
            base_keys = term[lead_cursors] * self.stride

            # If the block-max bound at the pivot is too low, skip ahead until a block ends or another list begins.
            pivot_keys = base_keys + pivot[lead_groups]
            block = np.searchsorted(self.block_ends, pivot_keys, side="right")
            should_score = (
                np.bincount(lead_groups, self.block_max[block], len(group_starts))
                >= min_threshold
            )
            next_entry = np.minimum.reduceat(
                np.where(past_pivot, entry, self.size), group_starts
            )
            np.minimum.at(next_entry, lead_groups, self.block_ends[block] - base_keys)
            next_entry[should_score] = pivot[should_score] + 1

            scored = np.flatnonzero(should_score[lead_groups])
            pos = np.searchsorted(self.keys, pivot_keys[scored])
            score = np.bincount(
                lead_groups[scored],
                self.impacts[pos] * (self.keys[pos] == pivot_keys[scored]),
                len(group_starts),
            )
            hits = np.flatnonzero(should_score)
            hits = hits[score[hits] >= self.needed[pivot[hits]]]
            candidates.append((query[group_starts[hits]], pivot[hits], score[hits]))

            entry[lead_cursors] = (
                self.keys[
                    np.searchsorted(self.keys, base_keys + next_entry[lead_groups])
                ]
                - base_keys
            )
            active_cursors = np.flatnonzero(has_pivot & (entry < self.size))
            query = query[active_cursors]
            term = term[active_cursors]
            entry = entry[active_cursors]
        return tuple(map(np.concatenate, zip(*candidates)))
