"""NumPy suffix array construction with the DC3 (skew) algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from tallyworks.llm.arrays import is_run_start


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Symbols must be 64-bit integers from 1 to roughly ``len(symbols)``.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.append(symbols, np.zeros(4, np.int64))
    alphabet_size = int(symbols.max()) + 1
    radix = max(alphabet_size, size + 2)
    pairs = text[:-1] * alphabet_size + text[1:]
    if alphabet_size**2 * radix >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort and rank the sampled triples, recursing on the ranks if there are ties. When size % 3 == 1, a padding triple
    # past the end separates the mod-1 and mod-2 halves of the reduced string.
    mod1_starts = np.arange(1, size + 1, 3)
    sample = np.append(mod1_starts, np.arange(2, size, 3))
    triples = pairs[sample] * alphabet_size + text[sample + 2]
    order = np.argsort(triples)
    is_new_triple = is_run_start(triples[order])
    if not is_new_triple.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_new_triple)
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    is_mod1 = order < len(mod1_starts)
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Merge in the mod-0 suffixes. A mod-0 and a mod-1 suffix are both in the sample after skipping one symbol, so their
    # ranks can be compared; a mod-0 and a mod-2 suffix require skipping two.
    mod1_keys = text[:-2] * radix + rank[1:]
    mod2_keys = pairs[:-2] * radix + rank[2:]
    mod0_starts = 3 * np.argsort(mod1_keys[:size:3])
    insert_indices = np.searchsorted(
        mod1_keys[sample.compress(is_mod1)], mod1_keys[mod0_starts]
    )
    insert_indices += np.searchsorted(
        mod2_keys[sample.compress(~is_mod1)], mod2_keys[mod0_starts]
    )
    return np.insert(sample, insert_indices, mod0_starts)[-size:]


def min_position_by_prefix(
    data: np.ndarray, starts: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """For each suffix, return the minimum of ``positions`` among the suffixes that share its first ``length`` bytes.

    ``starts`` must be in suffix order. Equal prefixes are then adjacent, so each is compared only with its predecessor.
    """
    prefixes = np.ndarray(len(data) - length + 1, f"V{length}", data, strides=(1,))
    is_group_start = np.ones(len(starts), bool)
    batch_size = max((1 << 22) // length, 1)
    for offset in range(1, len(starts), batch_size):
        batch = prefixes[starts[offset - 1 : offset + batch_size]]
        is_group_start[offset : offset + batch_size] = batch[1:] != batch[:-1]
    return np.minimum.reduceat(positions, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
