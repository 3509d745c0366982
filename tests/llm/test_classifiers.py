import random

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm.ftrl import FtrlOptimizer, build_labelled_examples, sigmoid
from tallyworks.llm.quality import (
    score_quality,
    ordinal_slopes,
    compute_ordinal_thresholds,
    train_quality_model,
)
from tallyworks.llm.toxicity import score_toxicity, train_toxicity_model
from tallyworks.llm.words import hash_stems
from tests.llm.corpus import INTERNAL_COLUMN_NAMES, generate_text, words

EXAMPLE_SCHEMA = "text string, label int"


def generate_toxicity_examples(rng, num_examples):
    """Generate synthetic examples with one toxic unigram and one order-sensitive toxic skip-gram."""
    rows = []
    for i in range(num_examples):
        filler = words(rng, 1)[0]
        phrase = [
            "snarf",
            f"you {filler} blorp",
            f"blorp {filler} you",
            "you",
            "blorp",
            "",
        ][i % 6]
        rows.append(
            (
                f"{generate_text(rng, 20)} {phrase} {generate_text(rng, 20)}",
                int(i % 6 < 2),
            )
        )
    return rows


@pytest.fixture(scope="module")
def toxicity_model(frame):
    rows = [
        *generate_toxicity_examples(random.Random(1), 900),
        (None, 0),
        ("", 0),
        ("snarf", None),
    ]
    return train_toxicity_model(
        frame(rows, EXAMPLE_SCHEMA), optimizer=FtrlOptimizer(shard_rows=400)
    )


def test_toxicity_model_learns_unigrams_and_skip_grams_with_sparse_weights(
    frame, toxicity_model
):
    scored = score_toxicity(
        frame(generate_toxicity_examples(random.Random(2), 300), EXAMPLE_SCHEMA),
        toxicity_model,
    ).collect()
    assert sum(row.predicted == row.label for row in scored) >= 297
    assert 2 <= len(toxicity_model.weights) < 60


def test_toxicity_model_generalizes_to_unseen_forms_of_a_stem(frame):
    rng = random.Random(5)
    # One synthetic toxic stem, with a unique suffix in every text.
    rows = [
        (
            f"{generate_text(rng, 30)} {['calm', 'brisk', 'Grönk'][i % 3]}{i}",
            int(i % 3 == 2),
        )
        for i in range(400)
    ]
    train_df = frame(rows[:300], EXAMPLE_SCHEMA)
    test_df = frame(rows[300:], EXAMPLE_SCHEMA)
    assert all(
        row.predicted == row.label
        for row in score_toxicity(test_df, train_toxicity_model(train_df)).collect()
    )


def test_hash_stems_uses_byte_prefixes_and_skips_short_words():
    stems_4, stems_8 = hash_stems(
        [b"walks to walk", b"", b"a talk walking_stick"], (4, 8)
    )
    assert stems_4.lengths.tolist() == [2, 0, 2] and stems_8.lengths.tolist() == [
        0,
        0,
        1,
    ]
    assert (stems_4.values == stems_4.values[0]).tolist() == [True, True, False, True]


def test_score_toxicity_handles_edge_cases(frame, cluttered, toxicity_model):
    long_text = "calm " * 200_000
    rows = [
        (1, None),
        (None, ""),
        (3, long_text),
        (4, long_text + "SNARF!"),
        (4, long_text + "SNARF!"),
    ]
    scored = score_toxicity(cluttered(frame(rows), "score"), toxicity_model).collect()
    assert [row.predicted for row in scored] == [0, 0, 0, 1, 1]
    assert 0 < scored[0].score == scored[1].score and all(
        scored[0][name] == name for name in INTERNAL_COLUMN_NAMES
    )
    assert score_toxicity(frame([]), toxicity_model).collect() == []


def test_ftrl_matches_published_update_rule():
    optimizer = FtrlOptimizer(rate=0.5, l1=0.4, l2=0.2, batch_rows=1)
    rng = random.Random(3)
    rows = [
        {"features": rng.sample(range(6), 2), "values": [1.0, 2.0], "label": i % 2}
        for i in range(40)
    ]
    z, n = np.zeros(6), np.zeros(6)
    for row in rows:
        w = np.where(
            abs(z) <= 0.4, 0, -(z - np.sign(z) * 0.4) / ((1 + np.sqrt(n)) / 0.5 + 0.2)
        )
        error = sigmoid(w[row["features"]] @ row["values"]) - row["label"]
        for i, value in zip(row["features"], row["values"]):
            z[i] += (
                error * value
                - (np.sqrt(n[i] + (error * value) ** 2) - np.sqrt(n[i])) / 0.5 * w[i]
            )
            n[i] += (error * value) ** 2

    def compute_gradients(scores, intercepts, labels):
        return sigmoid(scores) - labels, intercepts

    (deltas,) = optimizer.run_shard(
        np.zeros((2, 6)), 6, compute_gradients, [pa.RecordBatch.from_pylist(rows)]
    )
    assert deltas["pull"].to_pylist() == pytest.approx(z) and deltas[
        "squares"
    ].to_pylist() == pytest.approx(n)


def test_labelled_examples_are_limited_and_deduplicated(frame):
    docs_df = frame([(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d"), (5, "e")])
    labels_df = frame(
        [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (5, 0)], "doc_id long, label int"
    )
    assert sorted(
        build_labelled_examples(docs_df, labels_df, None).collect(), key=str
    ) == [("a", 1), ("e", 0), (None, 0)]
    assert build_labelled_examples(docs_df, labels_df, 2).count() == 2


def test_ordinal_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    params = rng.normal(size=12 + 4)
    labels = np.arange(12) % 5

    def compute_loss(x):
        cumulative_probs = sigmoid(
            np.concatenate([[-np.inf], compute_ordinal_thresholds(x[12:]), [np.inf]])
            - x[:12, None]
        )
        return -np.log(np.diff(cumulative_probs)[np.arange(12), labels]).sum()

    numerical_gradients = [
        (compute_loss(params + 1e-6 * unit) - compute_loss(params - 1e-6 * unit)) / 2e-6
        for unit in np.eye(16)
    ]
    assert np.concatenate(
        ordinal_slopes(params[:12], params[12:], labels)
    ) == pytest.approx(numerical_gradients, abs=1e-6)


def generate_quality_examples(rng, num_examples):
    """Generate graded texts in which lower grades have a higher fraction of corrupted words."""
    rows = []
    for i in range(num_examples):
        corruption_rate = [1.0, 0.45, 0.12, 0.0][i % 4]
        text = " ".join(
            f"{word}$$" if position < 60 * corruption_rate else word
            for position, word in enumerate(words(rng, 60))
        )
        rows.append((text, i % 4))
    return rows


@pytest.fixture(scope="module")
def quality_model(frame):
    return train_quality_model(
        frame(
            [
                *generate_quality_examples(random.Random(5), 800),
                (None, 0),
                ("x", None),
                ("x", 9),
            ],
            EXAMPLE_SCHEMA,
        ),
        grades=4,
    )


def test_expected_grade_and_keep_flag_match_held_out_labels(frame, quality_model):
    scored = score_quality(
        frame(generate_quality_examples(random.Random(6), 200), EXAMPLE_SCHEMA),
        quality_model,
        min_grade=2,
    ).collect()
    assert np.all(np.diff(quality_model.thresholds) > 0)
    assert sum(round(row.expected_grade) == row.label for row in scored) >= 190
    assert sum(row.keep == (row.label >= 2) for row in scored) >= 196


def test_score_quality_handles_edge_cases(frame, cluttered, quality_model):
    clean_text = generate_text(random.Random(7), 30_000)
    rows = [
        (1, None),
        (None, ""),
        (3, clean_text),
        (3, clean_text),
        (4, clean_text + " spoiled$$" * 200_000),
    ]
    scored = score_quality(
        cluttered(frame(rows), "keep"), quality_model, min_grade=2
    ).collect()
    assert [row.keep for row in scored] == [False, False, True, True, False]
    assert scored[0].expected_grade == scored[1].expected_grade and all(
        scored[0][name] == name for name in INTERNAL_COLUMN_NAMES
    )
    assert score_quality(frame([]), quality_model).collect() == []


def test_models_handle_empty_training_set(frame):
    empty_df = frame([], EXAMPLE_SCHEMA)
    docs_df = frame([(1, "text")])
    assert score_toxicity(
        docs_df, train_toxicity_model(empty_df)
    ).first().score == pytest.approx(0.1)
    assert score_quality(
        docs_df, train_quality_model(empty_df, grades=3)
    ).first().expected_grade == pytest.approx(1)
