"""An in-memory reference logistic regression for validating the distributed solver. The two share no code."""

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd


class Solution(NamedTuple):
    classes: np.ndarray
    matrix: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _softmax(_add_intercept_column(x) @ self.matrix.T)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.classes[self.probabilities(x).argmax(axis=1)]

    def accuracy(self, x: np.ndarray, y: np.ndarray) -> float:
        return float(np.mean(self.predict(x) == y))

    def log_loss(self, x: np.ndarray, y: np.ndarray) -> float:
        true_class_probs = (self.probabilities(x) * (y[:, None] == self.classes)).sum(
            axis=1
        )
        return float(-np.log(np.maximum(true_class_probs, 1e-15)).mean())

    def unclipped_log_loss(self, x: np.ndarray, y: np.ndarray) -> float:
        logits = _add_intercept_column(x) @ self.matrix.T
        return float(
            (
                np.logaddexp.reduce(logits, axis=1) - logits[y[:, None] == self.classes]
            ).mean()
        )

    def coefficients(self, features: list[str]) -> list[tuple]:
        rows = list(zip(self.classes.tolist(), self.matrix.tolist()))[
            1 if len(self.classes) == 2 else 0 :
        ]
        return [
            (label, term, weight)
            for label, row in rows
            for term, weight in zip([*features, "intercept"], row)
        ]


def objective_and_gradient(
    matrix: np.ndarray, x: np.ndarray, y: np.ndarray, c: float = 1.0
) -> tuple:
    design = _add_intercept_column(x)
    one_hot = y[:, None] == np.unique(y)
    logits = design @ matrix.T
    objective = (
        c * (np.logaddexp.reduce(logits, axis=1) - logits[one_hot]).sum()
        + (matrix[:, :-1] ** 2).sum() / 2
    )
    gradient = c * (_softmax(logits) - one_hot).T @ design
    gradient[:, :-1] += matrix[:, :-1]
    if len(matrix) == 2:
        gradient[0] = 0
    return objective, gradient


def solve(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> Solution:
    """Fit with Newton's method, raising `AssertionError` unless the gradient converges to zero."""
    classes = np.unique(y)
    design = _add_intercept_column(x)
    matrix = np.zeros((len(classes), design.shape[1]))
    free = range(1 if len(classes) == 2 else 0, len(classes))
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    for _ in range(100):
        objective, gradient = objective_and_gradient(matrix, x, y, c)
        if np.abs(gradient).max() < 1e-8 * c:
            matrix[:, -1] -= matrix[:, -1].mean() if len(classes) > 2 else 0
            return Solution(classes, matrix)
        p = _softmax(design @ matrix.T)
        blocks = [
            [(design.T * p[:, a] * ((a == b) - p[:, b])) @ design for b in free]
            for a in free
        ]
        hessian = c * np.block(blocks) + np.kron(np.eye(len(free)), penalty)
        step = np.zeros_like(matrix)
        step[free] = np.linalg.lstsq(hessian, gradient[free].ravel(), rcond=1e-12)[
            0
        ].reshape(len(free), -1)
        while objective_and_gradient(matrix - step, x, y, c)[0] > objective * (
            1 + 1e-12
        ):
            step /= 2
        matrix -= step
    raise AssertionError("the brute-force solver did not converge")


def standardized(x: np.ndarray, x_train: np.ndarray | None = None) -> np.ndarray:
    x_fit = x if x_train is None else x_train
    is_constant = x_fit.min(axis=0) == x_fit.max(axis=0)
    return (x - np.where(is_constant, x_fit[0], x_fit.mean(axis=0))) / np.where(
        is_constant, 1, x_fit.std(axis=0)
    )


def draw(key: object, seed: int = 42) -> str:
    return hashlib.md5(f"{seed}:{key}".encode()).hexdigest()


def shuffle_by_key(df: pd.DataFrame, key: str) -> pd.DataFrame:
    return df.sort_values(key, key=lambda keys: keys.map(draw)).reset_index(drop=True)


def _add_intercept_column(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
