"""A factorization machine over sparse features (Rendle, 2010), trained on a bounded sample.

The score is `bias + sum(w[i] x[i]) + sum over i < j of dot(v[i], v[j]) x[i] x[j]`. Pairwise interactions take
linear time, computed as half the difference of the squared sum and the sum of squares. Rank 0 gives a linear model.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from classmill.llm.arrays import Ragged

_BIAS_PACE, _FACTOR_PACE = 0.5, 0.05


class SparseRows(NamedTuple):
    """The feature indices of each row, and their values in the same flattened order."""

    features: Ragged
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.features.take(rows),
            Ragged(self.values, self.features.offsets).take(rows).values,
        )


@dataclass(frozen=True)
class FitSettings:
    """Settings for mini-batch AdaGrad on the mean log loss. `l1` regularizes the weights and `l2` the factors.

    Each step zeroes a `dropout` fraction of its values, so that co-occurring features also learn to predict alone.
    """

    rank: int
    steps: int
    batch_rows: int
    learning_rate: float
    l1: float = 0.0
    l2: float = 0.0
    dropout: float = 0.0


class FactorizationMachine(NamedTuple):
    """Model parameters. `factors` has one column per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        targets: np.ndarray,
        lr_scale: np.ndarray,
        settings: FitSettings,
    ) -> "FactorizationMachine":
        """Fit a model to `targets` in [0, 1]. The result is deterministic for the same input in the same order.

        `lr_scale` holds a learning rate multiplier for each feature's weight.
        """
        rng = np.random.default_rng(0)
        prior = (targets.sum() + 0.5) / (len(targets) + 2)
        factors = rng.normal(0, 0.01, (settings.rank, len(lr_scale))).astype(np.float32)
        model = cls(
            np.array([np.log(prior / (1 - prior))]), np.zeros(len(lr_scale)), factors
        )
        scales = (_BIAS_PACE, lr_scale, _FACTOR_PACE)
        accumulators = [np.full(param.shape, 1e-6) for param in model]
        for _ in range(settings.steps if len(targets) else 0):
            batch = rng.integers(len(targets), size=settings.batch_rows)
            features, values = rows.take(batch)
            if settings.dropout:
                values = values * (rng.random(len(values)) >= settings.dropout)
            gradients = model._gradients(SparseRows(features, values), targets[batch])
            rates = []
            for param, scale, accumulator, gradient in zip(
                model, scales, accumulators, gradients, strict=True
            ):
                accumulator += gradient**2
                rates.append(settings.learning_rate * scale / np.sqrt(accumulator))
                param -= rates[-1] * gradient
            model.weights[:] -= np.clip(
                model.weights, -settings.l1 * rates[1], settings.l1 * rates[1]
            )
            factors /= 1 + 2 * settings.l2 * rates[2]
        return model

    def to_document(self) -> dict:
        return {name: param.tolist() for name, param in self._asdict().items()}

    @classmethod
    def from_document(cls, document: dict) -> "FactorizationMachine":
        weights = np.array(document["weights"], float)
        factors = np.array(document["factors"], np.float32).reshape(
            len(document["factors"]), len(weights)
        )
        return cls(np.array(document["bias"]), weights, factors)

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features.values, axis=1) * rows.values
        sums = rows.features.sums(terms)
        unary_terms = (
            self.weights[rows.features.values] * rows.values
            - (terms**2).sum(axis=0) / 2
        )
        scores = self.bias + rows.features.sums(unary_terms) + (sums**2).sum(axis=0) / 2
        return np.exp(-np.logaddexp(0, -scores)), terms, sums

    def _gradients(
        self, rows: SparseRows, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probabilities, terms, sums = self._forward(rows)
        errors = (probabilities - targets) / len(targets)
        entry_grads = np.repeat(errors, rows.features.lengths) * rows.values
        other_sums = np.repeat(sums, rows.features.lengths, axis=1) - terms

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features.values, values, len(self.weights))

        factor_grads = np.array(
            [sum_by_feature(entry_grads * x) for x in other_sums]
        ).reshape(self.factors.shape)
        return errors.sum(keepdims=True), sum_by_feature(entry_grads), factor_grads
