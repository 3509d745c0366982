"""Vectorized 64-bit hashing of words and n-grams over batches of texts, without allocating a string per word."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from tallyworks.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def find_word_spans(texts: Sequence[bytes]) -> tuple[np.ndarray, Ragged, np.ndarray]:
    """Return the space-padded concatenation of the texts, each text's word offsets into it, and the word lengths.

    A word is a run of bytes other than ASCII whitespace (space and U+0009 to U+000D).
    """
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
    is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
    word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = word_boundaries[0::2].copy()
    bounds = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return data, Ragged(starts, bounds), word_boundaries[1::2] - starts


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_words(texts: Sequence[bytes]) -> Ragged:
    """Hash every word of each text, preserving order."""
    data, (starts, bounds), lengths = find_word_spans(texts)
    uint64_view = _sliding_uint64_view(data)
    hashes = splitmix64(
        uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_word_indices = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_block_counts)
    offsets = 8 * concat_ranges(1, extra_block_counts)
    blocks = (
        uint64_view[starts[word_indices] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        word_indices,
        splitmix64(splitmix64(blocks) + offsets.view(np.uint64) * GOLDEN_GAMMA),
    )
    return Ragged(splitmix64(hashes), bounds)


def hash_stems(texts: Sequence[bytes], sizes: Sequence[int]) -> Iterator[Ragged]:
    """For each size (at most 8 bytes), yield the hashes of word prefixes of that size in order, skipping shorter words."""
    data, (starts, bounds), lengths = find_word_spans(texts)
    prefixes = _sliding_uint64_view(data)[starts]
    for size in sizes:
        is_long_enough = lengths >= size
        yield Ragged(
            splitmix64(prefixes[is_long_enough] & LOW_BYTE_MASKS[size]),
            lengths_to_offsets(is_long_enough)[bounds],
        )


def hash_ngrams(tokens: Ragged, offsets: Sequence[int], pad: bool = False) -> Ragged:
    """Hash every group of tokens at the given offsets: ``range(n)`` gives n-grams and ``(0, 2)`` gives skip-grams.

    Rows that are too short produce no n-grams. With ``pad``, they produce one shorter n-gram of all their tokens, unless
    they are empty.
    """
    max_offset, lengths = offsets[-1], tokens.lengths
    counts = np.maximum(lengths - max_offset, np.minimum(lengths, int(pad)))
    padded = np.insert(
        tokens.values.astype(np.uint64, copy=False),
        np.repeat(tokens.bounds[1:], max_offset),
        0,
    )
    sums = np.zeros(max(len(padded) - max_offset, 0), np.uint64)
    for offset, multiplier in zip(
        offsets, splitmix64(np.array(offsets) + 1) | np.uint64(1)
    ):
        sums += padded[offset : offset + len(sums)] * multiplier
    starts = tokens.bounds[:-1] + max_offset * np.arange(len(lengths))
    return Ragged(
        splitmix64(sums[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )


def map_code_points(texts: Sequence[bytes], map_char: Callable[[str], str]) -> Ragged:
    """Pad each text with a space on both sides, apply ``map_char`` to every character and return the code points.

    Invalid UTF-8 is decoded as U+FFFD.
    """
    strings = [f" {text.decode(errors='replace')} " for text in texts]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    alphabet = [*range(128), *np.unique(code_points[code_points >= 128]).tolist()]
    lookup_table = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup_table[alphabet] = [ord(map_char(chr(code_point))) for code_point in alphabet]
    return Ragged(
        lookup_table.take(code_points),
        lengths_to_offsets([len(string) for string in strings]),
    )


def translate_texts(
    texts: Sequence[bytes], map_char: Callable[[str], str]
) -> list[bytes]:
    """Apply ``map_char`` to every character of each text."""
    code_points, bounds = map_code_points(texts, map_char)
    joined = code_points.tobytes().decode("utf-32-le")
    return [
        joined[start:end].encode()
        for start, end in zip(bounds.tolist(), bounds[1:].tolist())
    ]


def fold_letter(character: str) -> str:
    """Lowercase a letter or combining mark, and return a space for any other character."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def normalize_texts(texts: Sequence[bytes]) -> list[bytes]:
    """Lowercase the texts and replace everything except Unicode letters, marks and digits with spaces."""
    return translate_texts(
        texts,
        lambda character: character if character.isdigit() else fold_letter(character),
    )


def hash_normalized_words(texts: Sequence[bytes]) -> Ragged:
    """Hash each run of Unicode letters and digits, ignoring case and punctuation."""
    return hash_words(normalize_texts(texts))
