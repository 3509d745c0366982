"""Split texts into segments so that identical byte windows always fall in segments with the same key.

A window's key is its minimizer (Roberts et al., 2004), the smallest hash among its k-grams (substrings of ``k`` bytes).
The minimizer depends only on the window's bytes. Adjacent windows usually share it and are merged into one segment.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    is_run_start,
    splitmix64,
)

POSITION_BITS = 17
WINDOWS_AT_ONCE = MAX_WINDOW_BYTES = 1 << POSITION_BITS - 1


class Segments(NamedTuple):
    """Text index, start offset, size and key of each segment. Only ``periodic`` ones can contain duplicate windows."""

    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    periodic: np.ndarray


def split_by_minimizer(texts: Sequence[bytes], window_size: int, k: int) -> Segments:
    """Split texts into segments that together contain every window of ``window_size`` bytes exactly once."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    window_ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.append(offsets, window_ends)

    batches = [
        Segments(*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))
    ]
    for batch_start in range(0, len(data) - window_size + 1, WINDOWS_AT_ONCE):
        hashes = _hash_kgrams(
            data[batch_start : batch_start + WINDOWS_AT_ONCE + window_size - 1], k
        )
        minimizer_idx = _sliding_window_argmin(hashes, window_size - k + 1)
        is_split = is_run_start(minimizer_idx)
        is_split[
            boundaries[
                (boundaries >= batch_start) & (boundaries < batch_start + len(is_split))
            ]
            - batch_start
        ] = True
        splits = np.flatnonzero(is_split)
        text_idx = np.searchsorted(offsets, batch_start + splits, side="right") - 1
        keys = hashes[minimizer_idx[splits]]
        in_bounds = batch_start + splits < window_ends[text_idx]

        runs = np.flatnonzero(is_run_start(text_idx, keys, in_bounds))
        sizes = np.diff(splits[runs], append=len(is_split)) + window_size - 1
        starts = batch_start + splits[runs] - offsets[text_idx[runs]]
        segments = Segments(
            text_idx[runs],
            starts,
            sizes,
            splitmix64(keys[runs]),
            np.diff(runs, append=len(splits)) > 1,
        )
        batches.append(Segments(*(column[in_bounds[runs]] for column in segments)))
    return Segments(*map(np.concatenate, zip(*batches)))


def _hash_kgrams(data: np.ndarray, k: int) -> np.ndarray:
    """Hash the ``k`` bytes starting at each position by repeatedly doubling the hashed span."""
    span = 8 if k >= 8 else 1
    hashes = (
        np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=(1,)).astype(
            np.uint64
        )
        * GOLDEN_GAMMA
    )
    while span < k:
        step = min(span, k - span)
        mixed = hashes[:-step] >> 29
        mixed ^= hashes[:-step]
        mixed *= GOLDEN_GAMMA
        mixed += hashes[step:]
        hashes, span = mixed, span + step
    return hashes


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing only the high bits. Ties go to the leftmost."""
    minima = hashes >> POSITION_BITS
    minima <<= POSITION_BITS
    minima |= np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima.view(np.int64) & (1 << POSITION_BITS) - 1
