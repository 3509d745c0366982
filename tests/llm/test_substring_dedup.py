import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.minimizers import split_by_minimizer
from tallyworks.llm.substring_dedup import remove_duplicate_substrings
from tallyworks.llm.suffix_array import build_suffix_array
from tests.llm.corpus import INTERNAL_COLUMN_NAMES, edited, generate_text


@given(st.lists(st.integers(1, 3), max_size=60), st.sampled_from([1, 1_000_000]))
@settings(deadline=None, max_examples=400)
def test_suffix_array_matches_naive_sort(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


@given(
    st.lists(st.from_regex(rb"[ab]{0,40}", fullmatch=True), max_size=6),
    st.integers(1, 12),
)
@settings(deadline=None)
def test_segments_cover_each_window_once_and_equal_windows_share_a_key(
    texts, ngram_size
):
    key_by_window, positions = {}, []
    for text_index, start, size, key, is_periodic in zip(
        *split_by_minimizer(texts, 12, ngram_size)
    ):
        windows = [
            texts[text_index][i : i + 12] for i in range(start, start + size - 11)
        ]
        assert all(key_by_window.setdefault(window, key) == key for window in windows)
        assert is_periodic or len(set(windows)) == len(windows)
        positions += [(text_index, start + offset) for offset in range(len(windows))]
    assert positions == [
        (text_index, i)
        for text_index, text in enumerate(texts)
        for i in range(len(text) - 11)
    ]


def brute_force_substring_dedup(rows, min_length):
    def corpus_sort_key(row):
        return (
            row[0] is None,
            row[0] or 0,
            hashlib.sha256((row[1] or "").encode()).digest(),
        )

    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=corpus_sort_key):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if data[i : i + min_length] in seen:
                removal_mask[i : i + min_length] = b"\1" * min_length
            seen.add(data[i : i + min_length])
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results[doc_id, text] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return Counter((*row, *results[row]) for row in rows)


def outcome(result_df):
    return Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    )


def test_removes_100_byte_duplicates_from_edge_case_documents(frame, cluttered):
    rng = random.Random(1)
    base_text = generate_text(rng, 200)
    passage = generate_text(rng, 60, "cc")
    long_text = generate_text(rng, 25_000)
    texts = [
        base_text,
        base_text,
        edited(rng, base_text, 5),
        None,
        "",
        "short",
        "short",
        "z" * 100,
        "y" * 101,
        "xw" * 70_000,
    ]
    texts += [
        long_text + base_text + long_text[70_000:70_300],
        "#" + base_text[:99] + "#",
        "%" + base_text[300:400] + "%",
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 30))} {passage} {generate_text(rng, 20)}"
        for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    other_text = generate_text(rng, 50, "bb")
    rows += [
        rows[2],
        rows[10],
        (None, base_text),
        (None, other_text),
        (None, "+" + other_text),
    ]
    rows += [(-99, passage + "1"), (-99, passage + "2")]
    # Use small buckets so that the shared passage is a hot key that overflows a single bucket.
    result_df = remove_duplicate_substrings(
        cluttered(frame(rows), "kept"), bucket_bytes=2000
    )
    assert outcome(result_df) == brute_force_substring_dedup(rows, 100)
    assert result_df.columns == [
        "doc_id",
        "text",
        *INTERNAL_COLUMN_NAMES,
        "spans",
        "kept",
    ]


def test_removes_short_duplicates_with_two_letter_alphabet(frame):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("aé", k=rng.randint(0, 80)))) for i in range(60)]
    assert outcome(
        remove_duplicate_substrings(frame(rows), length=19)
    ) == brute_force_substring_dedup(rows, 19)


def test_handles_empty_table(frame):
    assert remove_duplicate_substrings(frame([])).collect() == []
