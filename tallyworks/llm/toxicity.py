"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams, trained with FTRL-Proximal.

Features are binary, so a few abusive words carry the same weight in a long text as in a short one. Each is scaled by a
conservative estimate of its log odds ratio in the training data, as in Wang and Manning, "Baselines and bigrams",
2012. L1 regularization makes the model sparse, and only the nonzero weights are kept and broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, least, lit, log, sqrt

from tallyworks.llm.arrays import KeyIndex, Ragged, struct_array
from tallyworks.llm.columns import make_text_udf
from tallyworks.llm.ftrl import SPARSE_VECTOR_SCHEMA, FtrlOptimizer, fit, sigmoid
from tallyworks.llm.steps import workspace
from tallyworks.llm.words import hash_ngrams, hash_stems, hash_words, normalize_texts


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hash word n-grams with the given offset patterns into ``2**hash_bits`` slots, which bounds the model size.

    Words are also truncated to each length in ``stem_bytes``. This acts as language-independent stemming: inflected
    forms of an insult share features, and forms missing from the training data are still recognized.
    """

    patterns: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2))
    hash_bits: int = 26
    stem_bytes: tuple[int, ...] = (4, 5, 6, 7)

    def of(self, texts: Sequence[bytes]) -> Ragged:
        """Return each text's feature slots, including duplicates, stored in the high bits of 64-bit integers."""
        texts = normalize_texts(texts)
        unused_bits = 64 - self.hash_bits
        word_hashes = hash_words(texts)
        ngram_hashes = [hash_ngrams(word_hashes, offsets) for offsets in self.patterns]
        hashes, bounds = Ragged.side_by_side(
            [*ngram_hashes, *hash_stems(texts, self.stem_bytes)]
        )
        return Ragged(hashes >> unused_bits << unused_bits, bounds)


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeaturizer
    slots: KeyIndex
    weights: np.ndarray
    intercept: float

    def scores(self, texts: Sequence[bytes]) -> pa.Array:
        feature_indices = self.slots.known(self.features.of(texts)).distinct()
        return pa.array(
            sigmoid(
                self.intercept
                + np.bincount(
                    feature_indices.owners,
                    self.weights[feature_indices.values],
                    len(texts),
                )
            )
        )


def train_toxicity_model(
    examples: DataFrame,
    featurizer: NgramFeaturizer = NgramFeaturizer(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    z_score: float = 2.5,
) -> ToxicityModel:
    """Train a model on ``text`` and ``label`` (1: toxic, 0: non-toxic). Rows with a null label are ignored.

    A feature's value is 0 unless its toxic rate differs from the base rate by more than ``z_score`` standard errors.
    Unless both classes are present, every text scores the smoothed base rate, which is 0.1 for an empty training set.
    """
    with workspace(examples.sparkSession) as ws:
        labelled_df = examples.select(
            "text", (col("label").cast("int") > 0).cast("int").alias("label")
        )
        train_df, metrics = ws.measure(
            labelled_df.dropna(subset="label"), rows=count("*"), toxic=F.sum("label")
        )
        base_rate = (metrics["toxic"] + 0.1) / (metrics["rows"] + 1)
        prior_log_odds = float(np.log(base_rate / (1 - base_rate)))
        slots, log_odds = _compute_feature_log_odds(
            train_df, featurizer, base_rate, z_score
        )
        slot_index = KeyIndex(slots)

        def vectorize(texts: list[bytes]) -> pa.Array:
            feature_indices, bounds = slot_index.known(featurizer.of(texts)).distinct()
            values = Ragged(log_odds[feature_indices], bounds).to_arrow()
            return struct_array(
                features=Ragged(feature_indices.astype(np.int32), bounds).to_arrow(),
                values=values,
            )

        def compute_gradients(
            scores: np.ndarray, intercept: np.ndarray, labels: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            errors = sigmoid(prior_log_odds + intercept + scores) - labels
            return errors, errors.sum(keepdims=True)

        weights, intercept = fit(
            optimizer,
            train_df,
            make_text_udf(vectorize, SPARSE_VECTOR_SCHEMA)("text"),
            len(slots),
            1,
            compute_gradients,
        )
    is_nonzero = weights != 0
    return ToxicityModel(
        featurizer,
        KeyIndex(slots[is_nonzero]),
        (weights * log_odds)[is_nonzero],
        prior_log_odds + float(intercept[0]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``predicted``, 1 if ``score >= threshold``.

    Only ``text`` is read, so identical texts get identical scores. Null or empty text is scored like a text with no
    known features. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", make_text_udf(model.scores, "double")("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _compute_feature_log_odds(
    examples: DataFrame, featurizer: NgramFeaturizer, base_rate: float, z_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted slots whose Wilson interval for the toxic rate excludes ``base_rate``, and their log odds.

    Each value is the absolute log odds ratio between the nearest interval bound and ``base_rate``.
    """
    slots_udf = make_text_udf(
        lambda texts: featurizer.of(texts).distinct().to_arrow(), "array<long>"
    )
    occurrences = examples.withColumn("slots", slots_udf("text")).select(
        "label", explode("slots").alias("slot")
    )
    counts = occurrences.groupBy("slot").agg(
        count("*").alias("texts"), F.sum("label").alias("toxic")
    )

    text_count = col("texts")
    toxic_count = col("toxic")
    z_squared = z_score**2
    centre = (toxic_count + z_squared / 2) / (text_count + z_squared)
    margin = (
        z_score
        * sqrt(toxic_count * (1 - toxic_count / text_count) + z_squared / 4)
        / (text_count + z_squared)
    )
    nearest_bound = least(greatest(lit(base_rate), centre - margin), centre + margin)
    log_odds = F.abs(
        log(nearest_bound / (1 - nearest_bound) * (1 - base_rate) / base_rate)
    ).cast("float")
    significant_features = (
        counts.where((text_count > 1) & (F.abs(centre - base_rate) > margin))
        .select("slot", log_odds)
        .toArrow()
    )
    slots = significant_features[0].to_numpy().view(np.uint64)
    order = np.argsort(slots)
    return slots[order], significant_features[1].to_numpy()[order]
