import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import jaccard_join
from tallyworks.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    near_copy_groups,
    similar_pairs,
)
from tallyworks.llm.parity import JaccardSimilarity, compute_parity_sketches
from tests.llm.corpus import (
    find_connected_components,
    edited,
    brute_force_jaccard_pairs,
    generate_text,
)


@given(
    st.integers(1, 300),
    st.integers(0, 40),
    st.integers(0, 40),
    st.sampled_from([30, 80, 90, 100]),
    st.integers(),
)
@settings(deadline=None, max_examples=300)
def test_sketches_have_no_false_negatives(
    num_common, num_left_only, num_right_only, threshold_pct, salt
):
    tokens = [f"{salt}:{i}" for i in range(num_left_only + num_common + num_right_only)]
    texts = [
        " ".join(part).encode()
        for part in (tokens[: num_left_only + num_common], tokens[num_left_only:])
    ]
    similarity = JaccardSimilarity(1, threshold_pct / 100)
    left_sketch, right_sketch = compute_parity_sketches(similarity.sets(texts), 256)
    assert (
        np.bitwise_count(left_sketch ^ right_sketch).sum()
        <= num_left_only + num_right_only
    )

    text_indices, keys, metadata = similarity.signatures(texts)
    probe_keys = [set(), set()]
    for text_index, band, num_skipped in set(zip(text_indices, *metadata.T)):
        probe_keys[text_index].update(
            np.sort(keys[(text_indices == text_index) & (metadata[:, 0] == band)])[
                num_skipped:
            ]
        )
    assert probe_keys[0] & probe_keys[1] or 100 * num_common < threshold_pct * len(
        tokens
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    base_text = generate_text(rng, 130)
    boilerplate = generate_text(rng, 80)
    long_text = generate_text(rng, 12_000)
    texts = [edited(rng, base_text, rng.randint(0, 4)) for _ in range(50)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(3, 12))}" for _ in range(25)
    ]
    chained_text = generate_text(rng, 66, "bb")
    texts += [chained_text := edited(rng, chained_text, 1) for _ in range(12)]
    # Boundary case: these sets of 9 and 10 shingles have a Jaccard similarity of exactly 0.9.
    eleven_words = "a b c d e f g h i j k"
    texts += [
        eleven_words,
        eleven_words + " l",
        eleven_words + " m n",
        "One  two",
        "one\ttwo",
        "É",
        "é",
    ]
    texts += [long_text, edited(rng, long_text, 90), None, None, "", "", " \n"]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (None, base_text),
        (None, "alone"),
        (-1, "twice over"),
        (-1, "twice over"),
    ]


def test_near_duplicate_groups_match_brute_force(frame, rows, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MAX_LINKS_IN_TASK", 20)
    shingle_sets, edges = brute_force_jaccard_pairs(rows, 3, 90)
    labels = find_connected_components(len(rows), edges)
    labelled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    min_id_by_label = dict(sorted(labelled_ids, reverse=True))
    expected = Counter(
        (row[0], len(shingles), min_id_by_label.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    )
    assert (
        Counter(
            map(
                tuple,
                near_copy_groups(
                    frame(rows), JaccardSimilarity(3, 0.9), block=3
                ).collect(),
            )
        )
        == expected
    )


def test_similar_pairs_match_brute_force(frame, rows):
    distinct_rows = list(
        {text: (doc_id, text) for doc_id, text in rows if doc_id is not None}.values()
    )
    shingle_sets, edges = brute_force_jaccard_pairs(distinct_rows, 5, 80)
    expected = [
        (
            *sorted((distinct_rows[a][0], distinct_rows[b][0])),
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in edges
    ]
    assert sorted(similar_pairs(frame(distinct_rows), block=5).collect()) == sorted(
        expected
    )


def test_link_counts_match_brute_force(frame, cluttered, rows):
    shingle_sets, edges = brute_force_jaccard_pairs(rows, 3, 90)
    degrees = Counter(node for edge in edges for node in edge)
    expected = Counter()
    for i, (doc_id, text) in enumerate(rows):
        duplicate_ids = [
            other_id
            for other_id, other_text in rows
            if other_text == text and shingle_sets[i] and other_id is not None
        ]
        expected[doc_id, min(duplicate_ids, default=doc_id), degrees[i]] += 1
    result_df = count_links(
        cluttered(frame(rows), "others"), JaccardSimilarity(3, 0.9), block=7
    )
    assert Counter(map(tuple, result_df.collect())) == expected


def test_deduplicates_large_group_without_all_pairs_comparison(
    frame, cluttered, monkeypatch
):
    rng = random.Random(2)
    base_text = generate_text(rng, 150)
    near_duplicates = [(i, edited(rng, base_text, 1)) for i in range(10, 600)]
    other_rows = [
        (1, None),
        (1, None),
        (2, ""),
        (3, generate_text(rng, 50)),
        (None, "alone"),
    ]
    monkeypatch.delattr(jaccard_join, "_all_tiles")
    docs_df = cluttered(
        frame([*near_duplicates, near_duplicates[0], (None, base_text), *other_rows]),
        "keeper",
    )
    deduplicated_df = drop_near_duplicates(docs_df, block=16)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [near_duplicates[0], *other_rows]
    )


@pytest.mark.parametrize("operator", [near_copy_groups, similar_pairs, count_links])
def test_handles_empty_table(frame, operator):
    assert operator(frame([])).collect() == []
