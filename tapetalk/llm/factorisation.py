"""A second-order factorisation machine for binary classification (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tapetalk.llm.texts import lengths_to_offsets, positions_in_runs


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Row ``r`` spans entries ``bounds[r]:bounds[r + 1]`` and must not be empty."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = np.repeat(
            self.bounds[row_indices], lengths
        ) + positions_in_runs(lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Return the per-row sums of an array with one value per sparse entry along its last axis."""
        return np.add.reduceat(entry_values, self.bounds[:-1], axis=-1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch AdaGrad on the logistic loss. Small datasets still train for ``min_steps``."""

    rank: int = 8
    epochs: int = 3
    min_steps: int = 300
    batch_rows: int = 64
    rate: float = 0.1
    factor_rate: float = 0.02
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """A linear weight and a column of latent ``factors`` per feature. Factor dot products weight pairwise interactions."""

    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Per factor, the pairwise interactions sum to (square of the sum - sum of squares) / 2.
        # This makes the cost per row linear rather than quadratic in its number of features.
        factor_terms = self.factors.take(rows.features, axis=1) * rows.values
        factor_sums = rows.sums(factor_terms)
        interactions = (factor_sums**2 - rows.sums(factor_terms**2)).sum(axis=0) / 2
        log_odds = rows.sums(self.weights[rows.features] * rows.values) + interactions
        return (1 + np.tanh(log_odds / 2)) / 2, factor_terms, factor_sums

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        config: TrainingConfig,
    ) -> FactorisationMachine:
        """Train a model on labelled sparse rows. With no training rows, the model always predicts 0.5."""
        if not len(labels):
            return cls(np.zeros(num_features), np.zeros((config.rank, num_features)))
        rng = np.random.default_rng(config.seed)
        parameters = np.vstack(
            [np.zeros(num_features), rng.normal(0, 0.01, (config.rank, num_features))]
        )
        model = cls(parameters[0], parameters[1:])
        learning_rates = np.array([config.rate] + [config.factor_rate] * config.rank)[
            :, None
        ]
        # A positive initial accumulator prevents a full-size update the first time a rare feature appears.
        squared_grad_sums = np.full(parameters.shape, 1e-3)

        num_steps = max(
            config.min_steps, config.epochs * len(labels) // config.batch_rows
        )
        for batch_indices in rng.integers(
            len(labels), size=(num_steps, config.batch_rows)
        ):
            active_features, gradient = model._gradient(
                rows.take(batch_indices), labels[batch_indices]
            )
            gradient += config.penalty * parameters[:, active_features]
            squared_grad_sums[:, active_features] += gradient**2
            parameters[:, active_features] -= (
                learning_rates
                * gradient
                / np.sqrt(squared_grad_sums[:, active_features])
            )
        return model

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's active features and the gradient of the mean loss for their weights and factors."""
        probabilities, factor_terms, factor_sums = self._forward(rows)
        lengths = np.diff(rows.bounds)
        weight_grads = (
            np.repeat((probabilities - labels) / len(labels), lengths) * rows.values
        )
        active_features, inverse_indices = np.unique(rows.features, return_inverse=True)
        entry_grads = [
            weight_grads,
            *((np.repeat(factor_sums, lengths, axis=1) - factor_terms) * weight_grads),
        ]
        return active_features, np.array(
            [np.bincount(inverse_indices, grads) for grads in entry_grads]
        )
