"""Distributed training of sparse linear models with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches", 2013: each weight has its own
learning rate and stays exactly zero until its accumulated gradient exceeds the L1 penalty. In each epoch, all shards
are trained from the same initial state and Spark averages their updates (iterative parameter mixing).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from tallyworks.llm.arrays import Ragged
from tallyworks.llm.columns import with_struct_fields
from tallyworks.operators.joins import MAX_BROADCAST_KEYS, skew_join
from tallyworks.sources.storage import cached

SPARSE_VECTOR_SCHEMA = "features array<int>, values array<float>"

MAX_EXAMPLES = 20_000

# Maps (scores, intercepts, labels) to the gradients of the loss with respect to the scores and the intercepts.
GradientFn = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def build_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int | None = MAX_EXAMPLES
) -> DataFrame:
    """Join ``docs`` to ``labels`` on ``doc_id`` and return the distinct (``text``, ``label``) pairs.

    Null ids and labels are ignored, and an id with several labels takes the maximum. Only the ``max_examples`` ids
    with the lowest hashes are sampled, which avoids shuffling the corpus. Pass None to use all ids.
    """
    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    if max_examples is not None:
        doc_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        doc_labels = (
            broadcast(doc_labels) if max_examples <= MAX_BROADCAST_KEYS else doc_labels
        )
    return (
        skew_join(docs.select("doc_id", "text"), doc_labels, "doc_id")
        .select("text", "label")
        .distinct()
    )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer with per-weight learning rate ``rate / (smoothing + sqrt(sum of squared gradients))``."""

    rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    intercept_rate: float = 1.0
    epochs: int = 5
    batch_rows: int = 32
    shard_rows: int = 4096

    def weights(
        self, z: np.ndarray, n: np.ndarray, is_penalized: np.ndarray
    ) -> np.ndarray:
        rate = np.where(is_penalized, self.rate, self.intercept_rate)
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1 * is_penalized, 0)
        return -thresholded_z / (
            (self.smoothing + np.sqrt(n)) / rate + self.l2 * is_penalized
        )

    def run_shard(
        self,
        initial_state: np.ndarray,
        num_features: int,
        gradient_fn: GradientFn,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Run one pass over a shard and yield the deltas of the FTRL accumulators.

        In the paper's notation, ``z`` (column ``pull``) is the adjusted gradient sum and ``n`` (column ``squares``) is
        the sum of squared gradients.
        """
        z, n = initial_state.copy()
        intercept_idx = np.arange(num_features, len(z))
        for batch in batches:
            for offset in range(0, len(batch), self.batch_rows):
                minibatch = batch.slice(offset, self.batch_rows)
                vectors = Ragged.from_arrow(minibatch["features"])
                values = minibatch["values"].flatten().to_numpy()
                feature_idx, inverse = np.unique(vectors.values, return_inverse=True)
                idx = np.concatenate([feature_idx, intercept_idx])
                row_idx = vectors.owners
                weights = self.weights(z[idx], n[idx], idx < num_features)

                scores = np.bincount(row_idx, weights[inverse] * values, len(minibatch))
                score_grad, intercept_grad = gradient_fn(
                    scores, weights[len(feature_idx) :], minibatch["label"].to_numpy()
                )
                gradient = np.concatenate(
                    [
                        np.bincount(
                            inverse, score_grad[row_idx] * values, len(feature_idx)
                        ),
                        intercept_grad,
                    ]
                )
                sqrt_n_delta = np.sqrt(n[idx] + gradient**2) - np.sqrt(n[idx])
                z[idx] += gradient - weights * sqrt_n_delta / np.where(
                    idx < num_features, self.rate, self.intercept_rate
                )
                n[idx] += gradient**2
        idx = np.flatnonzero(z != initial_state[0])
        yield pa.record_batch(
            {
                "at": idx,
                "pull": z[idx] - initial_state[0, idx],
                "squares": n[idx] - initial_state[1, idx],
            }
        )


def fit(
    optimizer: FtrlOptimizer,
    examples: DataFrame,
    vector_col: Column,
    num_features: int,
    num_intercepts: int,
    gradient_fn: GradientFn,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and unpenalized intercepts on materialized (``text``, ``label``) rows. All zero for empty input.

    ``vector_col`` computes each row's features as a ``SPARSE_VECTOR_SCHEMA`` struct. Rows are sharded and sorted by
    their hash, so task retries are deterministic.
    """
    num_shards = max(-(-examples.count() // optimizer.shard_rows), 1)
    row_hash = xxhash64("text", "label")
    sharded = examples.repartitionById(
        num_shards, pmod(row_hash, lit(num_shards)).cast("int")
    ).sortWithinPartitions(row_hash)
    state = np.zeros((2, num_features + num_intercepts))
    with cached(with_struct_fields(sharded, vector_col).drop("text")) as vectors:
        for _ in range(optimizer.epochs):
            train_shard = partial(optimizer.run_shard, state, num_features, gradient_fn)
            deltas = vectors.mapInArrow(
                train_shard, "at long, pull double, squares double"
            )
            idx, *delta_sums = (
                deltas.groupBy("at").sum("pull", "squares").toArrow().columns
            )
            state[:, idx.to_numpy()] += (
                np.array([column.to_numpy() for column in delta_sums]) / num_shards
            )
    weights = optimizer.weights(*state, np.arange(state.shape[1]) < num_features)
    return weights[:num_features], weights[num_features:]
