"""Immutable dataclasses for a fitted scaler and a fitted linear classifier."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np

Label = int | str | bool | float

INTERCEPT = "intercept"

_LABEL_TYPES = {bool: "boolean", int: "bigint", float: "double", str: "string"}


@dataclass(frozen=True)
class Scaler:
    """Ordered feature names with the mean and scale used to standardise each feature."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def identity(cls, features: Sequence[str]) -> "Scaler":
        """Return a scaler that leaves the features unchanged."""
        return cls(tuple(features), (0.0,) * len(features), (1.0,) * len(features))

    def __iter__(self) -> Iterator[tuple[str, float, float]]:
        return zip(self.features, self.means, self.scales, strict=True)

    def without(self, feature: str) -> "Scaler":
        """Return a copy of the scaler with `feature` removed."""
        return Scaler(*zip(*(entry for entry in self if entry[0] != feature)))


@dataclass(frozen=True)
class Classifier:
    """A linear classifier that takes raw features and standardises them internally.

    The score of `classes[k]` is `intercepts[k] + sum(weights[k][j] * z[j])`, where `z` holds the
    standardised features. Classes are in ascending order, each with a row of coefficients. In a
    fitted binary model, the lower class's row is zero.
    """

    scaler: Scaler
    classes: tuple[Label, ...]
    weights: tuple[tuple[float, ...], ...]
    intercepts: tuple[float, ...]

    def __post_init__(self) -> None:
        if not len(self.classes) == len(self.weights) == len(self.intercepts) >= 2:
            raise ValueError(
                "a classifier needs two or more classes, each with weights and an intercept"
            )
        if any(len(row) != len(self.features) for row in self.weights):
            raise ValueError("every class needs one weight per feature")

    @classmethod
    def from_matrix(
        cls, scaler: Scaler, classes: Sequence[Label], matrix: np.ndarray
    ) -> "Classifier":
        """Build a model from a coefficient matrix with one row per class and intercepts in the last column."""
        weights = tuple(map(tuple, matrix[:, :-1].tolist()))
        return cls(scaler, tuple(classes), weights, tuple(matrix[:, -1].tolist()))

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> "Classifier":
        """Deserialise a model from the output of `to_record`, ignoring extra keys."""
        scaler = Scaler(
            tuple(record["features"]), tuple(record["means"]), tuple(record["scales"])
        )
        weights = tuple(map(tuple, record["weights"]))
        return cls(
            scaler, tuple(record["classes"]), weights, tuple(record["intercepts"])
        )

    def to_record(self) -> dict[str, Any]:
        """Serialise the model to the fields stored in model files and model tables."""
        return {
            "features": self.features,
            "classes": self.classes,
            "means": self.scaler.means,
            "scales": self.scaler.scales,
            "weights": self.weights,
            "intercepts": self.intercepts,
        }

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    @property
    def label_type(self) -> str:
        """The Spark SQL type of the class labels."""
        return _LABEL_TYPES[type(self.classes[0])]

    @property
    def json_classes(self) -> list[str]:
        """The class labels, JSON-encoded to preserve their types."""
        return [json.dumps(label, ensure_ascii=False) for label in self.classes]

    @property
    def matrix(self) -> np.ndarray:
        """The coefficient matrix, with one row per class and intercepts in the last column."""
        return np.column_stack([self.weights, self.intercepts])

    @property
    def unit_weights(self) -> np.ndarray:
        """The weights on the scale of the raw features."""
        return np.divide(self.weights, self.scaler.scales)

    @property
    def weight_norm(self) -> float:
        """The L2 (Frobenius) norm of the weights, excluding the intercepts."""
        return float(np.linalg.norm(self.weights))

    def coefficients(self, every_class: bool = False) -> list[tuple[Label, str, float]]:
        """Return (label, term, value) for each weight and intercept.

        The higher class fully determines a binary model, so the lower is omitted unless `every_class` is set.
        """
        start = 1 if len(self.classes) == 2 and not every_class else 0
        return [
            (label, term, value)
            for label, row in zip(self.classes[start:], self.matrix[start:].tolist())
            for term, value in zip((*self.features, INTERCEPT), row)
        ]

    def for_standardized_input(self) -> "Classifier":
        """Return a copy for input already standardised by this model's scaler, such as the stored splits."""
        return replace(self, scaler=Scaler.identity(self.features))

    def rescaled(self, scaler: Scaler) -> "Classifier":
        """Return a model that produces the same scores using `scaler`. Extra features get zero weight."""
        indices = [scaler.features.index(name) for name in self.features]
        matrix = np.zeros((len(self.classes), len(scaler.features) + 1))
        matrix[:, indices] = self.unit_weights * np.take(scaler.scales, indices)
        matrix[:, -1] = self.intercepts + self.unit_weights @ (
            np.take(scaler.means, indices) - self.scaler.means
        )
        return Classifier.from_matrix(scaler, self.classes, matrix)
