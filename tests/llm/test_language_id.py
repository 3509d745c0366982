import random
from dataclasses import replace

import numpy as np
import pytest

from tallyworks.llm.language_id import (
    NUM_BLOOM_HASHES,
    identify_language,
    filter_by_language,
    train_language_filters,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    INTERNAL_COLUMN_NAMES,
    generate_text,
)


@pytest.fixture(scope="module")
def filters(frame):
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, 80, language), language)
        for language in SYLLABLES
        for i in range(40)
    ]
    mislabelled_rows = [(0, generate_text(rng, 80, "bb"), "aa")]
    edge_case_rows = [(None, None, "aa"), (1, "", "bb"), (2, "kalo", None)]
    # Add enough languages to require a second byte per Bloom filter cell.
    extra_language_rows = [
        (i, f"{letter}{letter}{letter} " * 9, letter)
        for i, letter in enumerate("αβγδεζηθ")
    ]
    return train_language_filters(
        frame(
            rows + mislabelled_rows + edge_case_rows + extra_language_rows,
            DOCUMENT_SCHEMA,
        )
    )


def test_identifies_language_of_unseen_texts(frame, filters):
    rng = random.Random(2)
    rows = [
        (i, generate_text(rng, 3 + i, language).upper(), language)
        for language in SYLLABLES
        for i in range(20)
    ]
    predictions = identify_language(
        frame([*rows, (0, "θθθ θθθ", "θ")], DOCUMENT_SCHEMA), filters
    ).collect()
    assert len(predictions) == 61 and all(
        row.lang_pred == row.lang and 0.8 < row.score <= 1 for row in predictions
    )


def test_handles_edge_cases_and_column_name_collisions(frame, cluttered, filters):
    rng = random.Random(3)
    mixed_language_text = (
        generate_text(rng, 30_000, "aa") + " " + generate_text(rng, 70_000, "cc")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (None, "k"),
        (5, mixed_language_text),
        (6, "漢字"),
        (6, "漢字"),
    ]
    predictions = identify_language(cluttered(frame(rows), "Score"), filters).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "aa",
        "cc",
        "aa",
        "aa",
    ]
    assert [row.score == 0 for row in predictions] == [
        True,
        True,
        True,
        False,
        False,
        True,
        True,
    ]
    assert list(predictions[0].asDict()) == [
        "doc_id",
        "text",
        *INTERNAL_COLUMN_NAMES,
        "lang_pred",
        "score",
    ]


def test_corrects_for_false_positives_in_saturated_bloom_filter(filters):
    rng = random.Random(4)
    text = (
        generate_text(rng, 300, "bb")
        + " "
        + "".join(rng.choices("abcdefghijklmnopqrstuvwxyzàáâãäåæèêë", k=4000))
    ).encode()
    saturated_cells = filters.cells.copy()
    saturated_cells[0] |= (
        np.random.default_rng(0).random(saturated_cells.shape[1]) < 0.9
    )
    fp_rates = np.append(0.9**NUM_BLOOM_HASHES, filters.false_positive_rates[1:])
    assert (
        replace(filters, cells=saturated_cells).predict([text])[0]["lang_pred"].as_py()
        == "aa"
    )
    assert (
        replace(filters, cells=saturated_cells, false_positive_rates=fp_rates)
        .predict([text])[0]["lang_pred"]
        .as_py()
        == "bb"
    )


def test_filter_keeps_requested_languages_and_all_columns(frame, cluttered, filters):
    docs_df = cluttered(
        frame([(1, "kalomi tusa"), (2, "brüax zögé"), (3, "xxxjjj hhh"), (4, None)]),
        "score",
    )
    assert filter_by_language(docs_df, filters).collect() == docs_df.collect()[:2]
    assert [
        row.doc_id for row in filter_by_language(docs_df, filters, ["bb"]).collect()
    ] == [2]


def test_handles_empty_training_set_and_empty_input(frame):
    empty_df = frame([], DOCUMENT_SCHEMA)
    untrained_filters = train_language_filters(empty_df)
    assert identify_language(frame([(1, "kalo")]), untrained_filters).first()[2:] == (
        "und",
        0.0,
    )
    assert identify_language(empty_df, untrained_filters).collect() == []
