"""Parity sketches of sets, used to bound Jaccard similarity.

A sketch is an array of cells, and each token is XOR-ed into the cell selected by its hash. Shared tokens cancel out, so
the Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference. Pairwise
comparison uses one bit per cell. Join keys use 64-bit cells that XOR the full token hashes, because a few single bits
have too few distinct values to separate unrelated sets.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from tallyworks.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, splitmix64
from tallyworks.llm.words import hash_ngrams, hash_words


class JaccardSimilarity:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``shingle_words`` produces a
    single shingle. A text with no words produces an empty set and never matches.
    """

    def __init__(self, shingle_words: int = 5, threshold: float = 0.8):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self.shingle_words = shingle_words
        self.shared, self.of = (
            Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )

    def sets(self, texts: Sequence[bytes]) -> Ragged:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = hash_words([text.lower() for text in texts])
        return hash_ngrams(words, range(self.shingle_words), pad=True).distinct()

    def signatures(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, join key and ``(band, spare)`` pair for the cells of each text's sketches.

        The join key combines a cell's position and value. Band ``b`` covers set sizes with bit length ``b``, and a pair
        is joined in the band of its smaller set. A sketch has more cells than matching sets can differ in, so by the
        pigeonhole principle they share a key. This still holds if each drops its last ``spare`` keys under any common
        ordering (prefix filtering).
        """
        sets = self.sets(texts)
        max_band, min_band = (
            np.frexp(sizes)[1]
            for sizes in (sets.lengths, -(-sets.lengths * self.shared // self.of))
        )
        sketch_counts = np.where(sets.lengths > 0, max_band - min_band + 1, 0)
        text_idx = np.repeat(np.arange(len(texts)), sketch_counts)
        band = concat_ranges(min_band, sketch_counts)
        max_sizes = (1 << band) - 1
        widths = self._most_different(max_sizes) * 5 // 4 + 16
        spare = (
            widths
            - self._most_different(np.minimum(sets.lengths[text_idx], max_sizes))
            - 1
        )

        tokens = sets.rows(text_idx)
        cells = Ragged(np.zeros(widths.sum(), np.uint64), lengths_to_offsets(widths))
        cell_idx = (tokens.values >> 32).view(np.int64) * np.repeat(
            widths, tokens.lengths
        ) >> 32
        np.bitwise_xor.at(
            cells.values,
            cell_idx + np.repeat(cells.bounds[:-1], tokens.lengths),
            tokens.values,
        )

        # Drop empty cells first: they carry no information and are shared by a very large number of sets.
        sketch_idx = cells.owners
        is_empty = cells.values == 0
        cumulative_empty = lengths_to_offsets(is_empty)
        retained_idx = np.flatnonzero(
            ~is_empty
            | (
                cumulative_empty[1:]
                > (cumulative_empty[cells.bounds[:-1]] + spare)[sketch_idx]
            )
        )
        spare = np.maximum(spare - np.diff(cumulative_empty[cells.bounds]), 0)
        sketch_idx = sketch_idx[retained_idx]
        positions = band[sketch_idx] << 48 | retained_idx - cells.bounds[sketch_idx]
        return (
            text_idx[sketch_idx],
            cells.values[retained_idx] ^ splitmix64(positions),
            np.column_stack([band, spare]).take(sketch_idx, axis=0),
        )

    def links(
        self, sets: Ragged, groups: np.ndarray, spanning: bool
    ) -> Iterator[tuple[int, int, int]]:
        """Yield both indices and the intersection size for each matching pair of sets from different ``groups``.

        If ``spanning`` is true, each match merges its two groups, giving a spanning forest with fewer edges than sets.
        """
        sizes = sets.lengths
        groups = groups.copy()
        sketches = compute_parity_sketches(sets, 4 * int(sets.lengths.max()) + 1024)
        for i in range(1, len(sizes)):
            max_diff = (
                (sizes[:i] + sizes[i])
                * (self.of - self.shared)
                // (self.of + self.shared)
            )
            candidates = np.flatnonzero(
                (groups[:i] != groups[i]) & (np.abs(sizes[:i] - sizes[i]) <= max_diff)
            )
            within_bound = (
                np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
                <= max_diff[candidates]
            )
            for j in candidates[within_bound].tolist():
                if groups[j] == groups[i]:
                    continue
                intersection_size = len(
                    np.intersect1d(sets.row(j), sets.row(i), assume_unique=True)
                )
                if sizes[j] + sizes[i] - 2 * intersection_size <= max_diff[j]:
                    yield j, i, intersection_size
                    if spanning:
                        groups[groups == groups[i]] = groups[j]

    def _most_different(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size of a matching pair, given the size of its smaller set."""
        return smaller_size * (self.of - self.shared) // self.shared


def compute_parity_sketches(sets: Ragged, min_bits: int) -> np.ndarray:
    """Return one sketch per set, with at least ``min_bits`` parity bits packed into a row of 64-bit words."""
    num_words = -(-min_bits // 64)
    sketches = np.zeros(len(sets.lengths) * num_words, np.uint64)
    word_idx = sets.owners * num_words + (sets.values >> 6).view(np.int64) % num_words
    np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (sets.values & np.uint64(63)))
    return sketches.reshape(-1, num_words)
