import random

import numpy as np
import pytest

from tallyworks.llm.arrays import Ragged, lengths_to_offsets
from tallyworks.llm.bm25 import K1, B, Bm25Index
from tallyworks.llm.decontamination import (
    ContaminationRule,
    split_into_completions,
    decontaminate,
    find_contamination,
)
from tests.llm.corpus import edited, generate_text

ITEM_SCHEMA = "item_id long, question string, answer string"


def make_ragged_array(rows):
    return Ragged(
        np.array([value for row in rows for value in row], np.int64),
        lengths_to_offsets([len(row) for row in rows]),
    )


@pytest.mark.parametrize("threshold", [0.11, 0.41, 0.83])
def test_block_max_wand_matches_brute_force(threshold):
    rng = random.Random(1)
    zipf_weights = [1 / (term + 1) for term in range(120)]
    entries = [
        rng.choices(range(120), zipf_weights, k=rng.randint(1, 25)) for _ in range(400)
    ]
    queries = [
        sorted(set(rng.choices(range(120), zipf_weights, k=rng.randint(0, 60))))
        for _ in range(40)
    ]
    idf = np.log1p(np.arange(1, 121) / 4)

    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = K1 * (1 - B + B * len(entry) / 13)
        weights = {
            term: idf[term]
            * entry.count(term)
            * (K1 + 1)
            / (entry.count(term) + length_norm)
            for term in entry
        }
        for query_id, query in enumerate(queries):
            if (
                score := sum(weights.get(term, 0) for term in query)
                / sum(weights.values())
            ) >= threshold:
                expected[query_id, entry_id] = score
    query_ids, entry_ids, scores = Bm25Index(
        make_ragged_array(entries), idf, 13, threshold
    ).search(make_ragged_array(queries))
    assert len(scores) == len(expected) > 0
    assert dict(zip(zip(query_ids, entry_ids), scores)) == pytest.approx(
        expected, abs=1e-5
    )


@pytest.fixture(scope="module")
def case(frame, cluttered):
    rng = random.Random(2)
    question = generate_text(rng, 30)
    answer = generate_text(rng, 10)
    long_question = generate_text(rng, 300, "cc")
    short_question = generate_text(rng, 12, "bb")
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, long_question, None),
        (None, short_question, "42"),
        (4, None, None),
    ]
    items += [
        (5, "ka", "lo"),
        *[(i, generate_text(rng, 25), generate_text(rng, 5)) for i in range(6, 40)],
    ]
    texts = {
        1: f"{generate_text(rng, 55)} {question} {answer} {generate_text(rng, 200)}",
        2: f"{generate_text(rng, 100_000)} {question.upper().replace(' ', ', ')}?\n{answer}",
        3: f"{edited(rng, question, 2)} {answer}",
        4: f"{generate_text(rng, 20)} {question}",
        5: f"{generate_text(rng, 33)} {long_question} and {short_question} 42",
        6: " ".join(sorted(f"{question} {answer}".split())),
        7: f"{answer} ka lo {generate_text(rng, 500)}",
        8: "",
        None: None,
    }
    return cluttered(frame([*texts.items(), (8, "")]), "leaks"), frame(
        items, ITEM_SCHEMA
    )


def test_detects_quoted_items_but_not_reordered_words(case):
    leaks = {row.doc_id: row.leaks for row in find_contamination(*case).collect()}
    item_ids_by_doc = {
        doc_id: [leak.item_id for leak in doc_leaks]
        for doc_id, doc_leaks in leaks.items()
    }
    assert item_ids_by_doc == {
        1: [1],
        2: [1],
        3: [1],
        4: [1],
        5: [None, 2],
        6: [],
        7: [],
        8: [],
        None: [],
    }
    assert leaks[1] == [(1, 1.0, 1.0, 1.0)] and leaks[4][0][2:] == (1.0, 0.0)
    assert [leak.answer_overlap for leak in leaks[5]] == [1.0, None]


def test_partitioned_index_matches_single_index(case):
    single_df, partitioned_df = (
        find_contamination(*case, max_index_words=limit).select("doc_id", "leaks")
        for limit in (10**6, 600)
    )
    assert sorted(single_df.collect(), key=str) == sorted(
        partitioned_df.collect(), key=str
    )


def test_decontaminate_preserves_clean_rows(case):
    docs_df, items_df = case
    clean_rows = decontaminate(
        docs_df, items_df, ContaminationRule(require_answer=True)
    ).collect()
    assert clean_rows == [
        row for row in docs_df.collect() if row.doc_id not in (1, 2, 3, 5)
    ]


def test_handles_empty_tables(frame, case):
    docs_df, items_df = case
    assert decontaminate(docs_df, frame([], ITEM_SCHEMA)).count() == docs_df.count()
    assert find_contamination(frame([]), items_df).collect() == []


def test_splits_text_into_question_and_answer(frame):
    items_df = frame(
        [(1, "a b\nc d e f  g h"), (2, "a"), (3, ""), (4, None)],
        "item_id long, text string",
    )
    assert split_into_completions(items_df).collect() == [
        (1, "a b c d e f", "g h"),
        (2, "a", ""),
        (3, "", ""),
        (4, None, None),
    ]
