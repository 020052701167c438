"""A factorization machine (Rendle, 2010) with logistic loss over binary features.

Each feature has a linear weight and a latent factor vector, and each pair of active features adds the dot product of
their vectors. This captures interactions between features that have no effect on their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillstar.llm import ragged
from tillstar.llm.adam import Adam

_BATCH_SIZE = 256
_PER_FEATURE_WEIGHTS = ("linear", "factors")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `dropout` randomly masks active features to prevent co-adaptation."""

    factors: int = 8
    steps: int = 1500
    rate: float = 0.05
    dropout: float = 0.25
    weight_penalty: float = 0.01
    factor_penalty: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in CSR format: row `i` has the distinct column indices `features[offsets[i]:offsets[i + 1]]`."""

    features: np.ndarray
    offsets: np.ndarray
    width: int

    # Make NumPy defer `array @ matrix` to `__rmatmul__`.
    __array_ufunc__ = None

    def __matmul__(self, feature_values: np.ndarray) -> np.ndarray:
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums = np.zeros(
            (len(self.offsets) - 1, *feature_values.shape[1:]), feature_values.dtype
        )
        sums[nonempty_rows] = np.add.reduceat(
            feature_values.take(self.features, axis=0), self.offsets[nonempty_rows]
        )
        return sums

    def __rmatmul__(self, row_values: np.ndarray) -> np.ndarray:
        if row_values.ndim > 1:
            return np.array([values @ self for values in row_values])
        repeated = np.repeat(row_values.astype(np.float64), np.diff(self.offsets))
        return np.bincount(self.features, repeated, self.width).astype(row_values.dtype)

    def take(self, rows: np.ndarray) -> SparseBinaryMatrix:
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return SparseBinaryMatrix(
            self.features[ragged.concat_ranges(starts, lengths)],
            ragged.lengths_to_offsets(lengths),
            self.width,
        )

    def thinned(self, dropout: float, rng: np.random.Generator) -> SparseBinaryMatrix:
        keep_indices = np.flatnonzero(
            rng.random(len(self.features), np.float32) >= dropout
        )
        return SparseBinaryMatrix(
            self.features[keep_indices],
            np.searchsorted(keep_indices, self.offsets),
            self.width,
        )

    def narrowed(self) -> tuple[np.ndarray, SparseBinaryMatrix]:
        """Return the ids of the features active in any row, and the matrix restricted to those columns."""
        is_active = np.zeros(self.width, bool)
        column_map = np.empty(self.width, np.int32)
        is_active[self.features] = True
        active_ids = np.flatnonzero(is_active)
        column_map[active_ids] = np.arange(len(active_ids))
        return active_ids, SparseBinaryMatrix(
            column_map[self.features], self.offsets, len(active_ids)
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary classifier whose linear weights are multiplied by `scales`. Smaller scales mean stronger regularisation."""

    scales: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: SparseBinaryMatrix,
        labels: np.ndarray,
        scales: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> FactorizationMachine:
        """Train on one label per row. Unseen features get zero weight; with no rows, the model always predicts 1/3."""
        rng = np.random.default_rng(config.seed)
        num_positives = labels.sum()
        seen_ids, features = features.narrowed()
        weights = {
            "bias": np.log([(num_positives + 1) / (len(labels) - num_positives + 2)]),
            "linear": np.zeros(len(seen_ids)),
            "factors": rng.normal(0, 0.05, (len(seen_ids), config.factors)),
        }
        scales, weights = scales.astype(np.float32), {
            name: array.astype(np.float32) for name, array in weights.items()
        }
        optimiser = Adam(weights)
        for step in range(config.steps if len(labels) else 0):
            rows = rng.integers(len(labels), size=_BATCH_SIZE)
            active_ids, batch = (
                features.take(rows).thinned(config.dropout, rng).narrowed()
            )
            batch_weights = weights | {
                name: weights[name].take(active_ids, axis=0)
                for name in _PER_FEATURE_WEIGHTS
            }
            batch_gradients = cls(
                scales[seen_ids[active_ids]], batch_weights
            ).gradients(batch, labels[rows])
            gradients = {
                "bias": batch_gradients["bias"],
                "linear": config.weight_penalty / len(labels) * weights["linear"],
                "factors": config.factor_penalty
                / len(labels) ** 0.5
                * weights["factors"],
            }
            for name in _PER_FEATURE_WEIGHTS:
                gradients[name][active_ids] = (
                    gradients[name].take(active_ids, axis=0) + batch_gradients[name]
                )
            optimiser.step(gradients, config.rate * (1 - step / config.steps))

        full_weights = {
            name: np.zeros((len(scales), *weights[name].shape[1:]), np.float32)
            for name in _PER_FEATURE_WEIGHTS
        }
        for name in _PER_FEATURE_WEIGHTS:
            full_weights[name][seen_ids] = weights[name]
        return cls(scales, weights | full_weights)

    def probabilities(self, features: SparseBinaryMatrix | np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of binary features."""
        return self._forward(features)[0]

    def gradients(
        self, features: SparseBinaryMatrix | np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean logistic loss."""
        probabilities, factor_sums, pair_scale = self._forward(features)
        errors = ((probabilities - labels) / len(labels)).astype(factor_sums.dtype)
        grad_pairs = errors * pair_scale
        grad_factors = ((grad_pairs * factor_sums.T) @ features).T - (
            grad_pairs @ features
        )[:, None] * self.weights["factors"]
        return {
            "bias": errors.sum(keepdims=True),
            "linear": errors @ features * self.scales,
            "factors": grad_factors,
        }

    def _forward(
        self, features: SparseBinaryMatrix | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing the pairwise term in linear time as (squared sum - sum of squares) / 2.

        That term is divided by the square root of the active feature count so that it does not dominate in long rows.
        """
        factors = self.weights["factors"]
        factor_sums = features @ factors
        pair_scale = 1 / np.sqrt(np.maximum(features @ np.ones_like(self.scales), 1))
        interactions = 0.5 * (
            (factor_sums**2).sum(axis=1)
            - features @ np.einsum("ij,ij->i", factors, factors)
        )
        logits = (
            self.weights["bias"]
            + features @ (self.scales * self.weights["linear"])
            + pair_scale * interactions
        )
        return (
            np.exp(-np.logaddexp(0, -logits.astype(np.float64))),
            factor_sums,
            pair_scale,
        )
