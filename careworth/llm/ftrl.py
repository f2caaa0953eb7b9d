"""Sparse logistic regression with FTRL-Proximal (McMahan et al., KDD 2013).

Each shard is trained online in its own task. After every epoch, the shard states are averaged to
initialise the next epoch (iterative parameter mixing; McDonald et al., 2010).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# The last coordinate is the intercept: a constant feature, scaled to match an informative one.
_INTERCEPT_VALUE = 3.0


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters and update rule.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. A
    weight is exactly zero while the magnitude of its accumulated gradient is at most ``l1``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    epochs: int = 4

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights from ``state``, whose rows are the paper's ``z`` and ``n``."""
        z, n = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place from one sparse example with ``values`` at ``indices``."""
        z, n = active_state = state[:, indices]
        weights = self.weights(active_state)
        probability = (1 + np.tanh(weights @ values / 2)) / 2
        gradient = (probability - label) * values
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
        state[:, indices] = z + gradient - sigma * weights, n + gradient**2


def lookup_feature_indices(vocabulary: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the indices of ``features`` in the sorted ``vocabulary``, skipping unknown ones."""
    indices = np.searchsorted(vocabulary, features)
    in_bounds = indices < len(vocabulary)
    return indices[in_bounds][vocabulary[indices[in_bounds]] == features[in_bounds]]


def fit_ftrl(
    examples: DataFrame, vocabulary: np.ndarray, values: np.ndarray, config: FtrlConfig
) -> tuple[np.ndarray, float]:
    """Fit the model and return the weights for the sorted ``vocabulary`` and the intercept.

    Args:
        examples: staged rows ``(shard, features, scale, label)``. Each shard's rows must be
            contiguous within one partition and in training order.
        values: the base value of each feature, multiplied by an example's ``scale`` when the
            feature is present.
    """
    state = np.zeros((2, len(vocabulary) + 1))
    for _ in range(config.epochs):
        if shard_states := _train_shards(examples, vocabulary, values, state, config):
            state = np.mean(shard_states, axis=0)
    weights = config.weights(state)
    return weights[:-1], float(weights[-1]) * _INTERCEPT_VALUE


def _train_shards(
    examples: DataFrame,
    vocabulary: np.ndarray,
    values: np.ndarray,
    initial_state: np.ndarray,
    config: FtrlConfig,
) -> list[np.ndarray]:
    """Train each shard for one epoch from ``initial_state`` and return the shard states."""
    broadcast = examples.sparkSession.sparkContext.broadcast(
        (vocabulary, values, initial_state)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, feature_values, base_state = broadcast.value
        for shard, rows in groupby(_iter_examples(batches), itemgetter(0)):
            state = base_state.copy()
            for _, features, scale, label in rows:
                indices = lookup_feature_indices(vocab, features)
                example_values = np.append(
                    scale * feature_values[indices], _INTERCEPT_VALUE
                )
                config.learn(
                    state, np.append(indices, len(vocab)), example_values, label
                )
            yield pa.record_batch({"shard": [int(shard)], "state": [state.tobytes()]})

    results = sorted(
        examples.mapInArrow(train_partition, "shard LONG, state BINARY").collect()
    )
    broadcast.destroy()
    return [np.frombuffer(row.state).reshape(initial_state.shape) for row in results]


def _iter_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        columns = batch.select(["shard", "features", "scale", "label"]).columns
        yield from zip(*(column.to_numpy(zero_copy_only=False) for column in columns))
