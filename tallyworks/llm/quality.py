"""Quality grading using ordinal regression with a cumulative logit link (McCullagh, 1980).

All grades share one score that is linear in hashed text features: ``P(grade > k) = sigmoid(score - thresholds[k])``.
The thresholds are parameterized as an offset plus positive gaps, which keeps them ordered and the probabilities
consistent.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.llm.arrays import Ragged, is_run_start, splitmix64, struct_array
from tallyworks.llm.columns import make_text_udf, with_struct_fields
from tallyworks.llm.ftrl import SPARSE_VECTOR_SCHEMA, FtrlOptimizer, fit, sigmoid
from tallyworks.llm.steps import workspace
from tallyworks.llm.words import map_code_points, hash_ngrams, hash_normalized_words

QUALITY_OPTIMIZER = FtrlOptimizer(
    rate=2.0, smoothing=0.1, l1=0.3, l2=0.0, intercept_rate=0.3
)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the tail probability ``P(grade >= k)`` for each text and each grade ``k >= 1``."""
        indices, values = extract_text_features(texts, len(self.weights))
        scores = np.bincount(
            indices.owners, self.weights[indices.values] * values, len(texts)
        )
        return sigmoid(scores[:, None] - self.thresholds)


def train_quality_model(
    examples: DataFrame,
    grades: int,
    num_features: int = 1 << 18,
    optimizer: FtrlOptimizer = QUALITY_OPTIMIZER,
) -> QualityModel:
    """Train a model on all rows of ``text`` and ``label``, where labels range from 0 (worst) to ``grades - 1``.

    Rows with a null or invalid label are ignored. With no examples, the model predicts the middle grade for every text.
    """
    if grades < 2:
        raise ValueError("There must be at least two grades")

    def vectorize(texts: list[bytes]) -> pa.Array:
        indices, values = extract_text_features(texts, num_features)
        return struct_array(
            features=indices.to_arrow(),
            values=Ragged(values, indices.bounds).to_arrow(),
        )

    with workspace(examples.sparkSession) as ws:
        train_df = examples.where(col("label").isin(*range(grades))).select(
            "text", col("label").cast("int")
        )
        features_col = make_text_udf(vectorize, SPARSE_VECTOR_SCHEMA)("text")
        weights, threshold_params = fit(
            optimizer,
            ws.store(train_df),
            features_col,
            num_features,
            grades - 1,
            ordinal_slopes,
        )
    return QualityModel(
        weights.astype(np.float32), compute_ordinal_thresholds(threshold_params)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``keep``, replacing any input columns with those names.

    ``tail_probability`` is ``P(grade >= min_grade)``, and ``keep`` is true if it is at least ``min_probability``.
    Scoring uses only the untruncated ``text``, so identical texts get identical results. Null text is scored as an
    empty string, and ``keep`` is false for both.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be from 1 to {len(model.thresholds)}")

    def score_batch(texts: list[bytes]) -> pa.Array:
        tail_probs = model.tails(texts)
        min_grade_prob = tail_probs[:, min_grade - 1]
        keep = (min_grade_prob >= min_probability) & [
            bool(text.strip()) for text in texts
        ]
        return struct_array(
            expected_grade=tail_probs.sum(axis=1),
            tail_probability=min_grade_prob,
            keep=keep,
        )

    return with_struct_fields(
        docs,
        make_text_udf(
            score_batch, "expected_grade double, tail_probability double, keep boolean"
        )("text"),
    )


def compute_ordinal_thresholds(steps: np.ndarray) -> np.ndarray:
    """Return ordered thresholds centered on ``steps[0]``, with gaps of ``softplus(steps[1:])``."""
    offsets = np.cumsum(np.append(0, np.logaddexp(0, steps[1:])))
    return steps[0] + offsets - offsets[-1] / 2


def ordinal_slopes(
    scores: np.ndarray, steps: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to ``scores`` and ``steps``.

    ``steps`` holds the threshold parameters (see ``compute_ordinal_thresholds``). To avoid catastrophic cancellation,
    the likelihood of a grade between the thresholds ``low`` and ``high`` is factored as
    ``sigmoid(high - score) * sigmoid(score - low) * (1 - exp(low - high))``.
    """
    cutpoints = np.concatenate([[-np.inf], compute_ordinal_thresholds(steps), [np.inf]])
    low = cutpoints[labels]
    high = cutpoints[labels + 1]
    prob_above = sigmoid(scores - high)
    prob_below = sigmoid(low - scores)
    gap_term = np.exp(low - high) / np.maximum(-np.expm1(low - high), 1e-12)
    cutpoint_grads = np.bincount(
        labels, prob_below + gap_term, len(cutpoints)
    ) - np.bincount(labels + 1, prob_above + gap_term, len(cutpoints))
    suffix_sums = np.cumsum(cutpoint_grads[-2:0:-1])[::-1]
    return prob_above - prob_below, np.append(
        suffix_sums[0], (suffix_sums[1:] - suffix_sums[0] / 2) * sigmoid(steps[1:])
    )


def extract_text_features(
    texts: Sequence[bytes], num_features: int
) -> tuple[Ragged, np.ndarray]:
    """Return the hashed feature indices and values for each text.

    There are three feature groups, each L2-normalized: words, bigrams of character classes (with consecutive repeats
    collapsed), and binned word count and lexical diversity.
    """
    words = hash_normalized_words(texts)
    char_classes = map_code_points(texts, _character_class)
    is_class_start = is_run_start(char_classes.values)
    is_class_start[char_classes.bounds[:-1]] = True
    term_counts = words.tally()
    length_bin = np.log2(words.lengths + 1).astype(np.int64)
    diversity_bin = 10 * term_counts[0].lengths // np.maximum(words.lengths, 1)
    bin_ids = np.column_stack(
        [1 + length_bin, 100 + diversity_bin, 1000 + 16 * length_bin + diversity_bin]
    )
    bin_hashes = Ragged(splitmix64(bin_ids.ravel()), 3 * np.arange(len(texts) + 1))

    indices, values = [], []
    for hashes, counts in (
        term_counts,
        hash_ngrams(char_classes.where(is_class_start), range(2)).tally(),
        bin_hashes.tally(),
    ):
        totals = np.repeat(
            np.bincount(hashes.owners, counts, len(texts)), hashes.lengths
        )
        indices.append(
            Ragged(
                (hashes.values % np.uint64(num_features)).astype(np.int32),
                hashes.bounds,
            )
        )
        values.append(Ragged(np.sqrt(counts / totals, dtype=np.float32), hashes.bounds))
    return Ragged.side_by_side(indices), Ragged.side_by_side(values).values


def _character_class(character: str) -> str:
    if unicodedata.category(character)[0] in "LM":
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else character
