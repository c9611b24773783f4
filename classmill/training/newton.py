"""Numerical routines for one iteration of Newton's method.

The loss, gradient and Hessian are sums over rows, so each task computes partial sums (`loss_sums`),
Spark aggregates them, and `advance` uses the totals to compute the next iterate.

A *point* is a coefficient matrix with one row of weights and intercept for every class except the
first, which is the reference class. This removes the redundant degree of freedom in softmax.
"""

from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from classmill.errors import ConvergenceError, DataError

MAX_PASSES = 200

# The partial sums grow quadratically with the number of coefficients, to about 70 MB per task at this limit.
MAX_COEFFICIENTS = 4_096

# The final step is still applied, leaving an error of about its square. The per-row gradient must
# also be small, because the curvature of a single extreme outlier can shrink the step before convergence.
STEP_TOLERANCE = 5e-4
GRADIENT_TOLERANCE = 1e-5

# Armijo condition: a step must achieve this fraction of the decrease predicted by its slope, up to summation error.
_MIN_PROGRESS = 1e-4
_NOISE = 1e-11
_ROUNDING = 1e-14

# A step longer than `_SAFE_LENGTH` is damped if it exceeds `_MAX_GROWTH` times the previous step.
_SAFE_LENGTH = 3.0
_MAX_GROWTH = 3.0

# If the objective rises this many times more steeply than it fell, the line search has hit an outlier's loss barrier.
_WALL = 100.0

# A row is an outlier if a value exceeds its feature's typical magnitude by a factor of max(`_FAR`, `_PULL` * rows).
_FAR = 1e7
_PULL = 100.0

_CHUNK_VALUES = 1 << 18

# Approximate sample sizes of the two successive pilot fits, their iteration limit, and their weakest regularisation.
_ROUGH_ROWS = 3_000
_PILOT_ROWS = 64_000
_PILOT_PASSES = 10
_PILOT_MAX_C = 10.0

# A pilot fit is reused for about this many rows.
_ANCHOR_ROWS = 320_000


class Rows(NamedTuple):
    """Training rows in a task. `design` has one column per row: its features, then a 1 for the intercept."""

    design: np.ndarray
    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def standardized(
        cls,
        values: np.ndarray,
        means: ArrayLike,
        scales: ArrayLike,
        classes: np.ndarray,
        weights: np.ndarray,
    ) -> "Rows":
        """Build standardised rows from raw `values`, which has one row per feature."""
        design = np.ones((len(values) + 1, len(classes)))
        design[:-1] = (values - np.reshape(means, (-1, 1))) / np.reshape(
            scales, (-1, 1)
        )
        return cls(design, classes, weights)

    @classmethod
    def none(cls, n_terms: int) -> "Rows":
        return cls(np.zeros((n_terms, 0)), np.zeros(0, int), np.zeros(0))

    def take(self, rows: slice) -> "Rows":
        return Rows(
            np.ascontiguousarray(self.design[:, rows]),
            self.classes[rows],
            self.weights[rows],
        )

    def thinned(self, max_rows: int) -> "Rows":
        return self.take(slice(None, None, len(self.classes) // max_rows + 1))

    def clipped(self) -> "Rows":
        """Clip each feature to its 1st and 99th percentiles."""
        low, high = np.percentile(
            self.design, [1, 99], axis=1, keepdims=True, method="nearest"
        )
        return self._replace(design=np.clip(self.design, low, high))

    def tempered(self, reach: np.ndarray) -> "Rows":
        """Scale down each outlier row's logits by the factor by which it exceeds the thresholds in `reach`.

        An outlier's loss acts as a barrier: zero while the row is classified correctly, and larger than
        all other rows can offset as soon as it is not. At 1e20 the transition is narrower than the gap
        between adjacent doubles, so no line search could land on it. Temperature scaling keeps the barrier
        in place and just as effective, but widens the transition to about 1e-6 in the weights.
        """
        if (
            np.maximum(
                self.design.max(axis=1, initial=0), -self.design.min(axis=1, initial=0)
            )
            <= reach
        ).all():
            return self
        return self._replace(
            design=self.design
            / (np.abs(self.design) / reach[:, None]).max(axis=0, initial=1)
        )


class Search(NamedTuple):
    """Optimiser state between iterations.

    `trial` is evaluated next, and is the result once `done`. `objective` and `max_gradient` refer
    to `best`, the last accepted point, and `slope` is the directional derivative from there to `trial`.
    """

    trial: np.ndarray
    best: np.ndarray
    objective: float
    slope: float = 0.0
    max_gradient: float = np.inf
    done: bool = False

    @classmethod
    def start(cls, initial_guess: np.ndarray, n_rows: float) -> "Search":
        """Start from `initial_guess`, with all zeros as the fallback if it is rejected."""
        return cls(
            initial_guess,
            np.zeros_like(initial_guess),
            n_rows * np.log(len(initial_guess) + 1),
        )


def magnitude_sums(rows: Rows, n_classes: int) -> np.ndarray:
    """Compute per-feature partial sums for `compute_outlier_thresholds`.

    These are the count of sampled non-zero values, their median log magnitude times that count,
    and the weighted total magnitude for each class.
    """
    magnitudes = np.abs(rows.design)
    log_magnitudes = [
        np.log(feature[feature > 0])
        for feature in np.abs(rows.thinned(_ROUGH_ROWS).design)
    ]
    log_stats = np.array(
        [
            (len(logs), len(logs) * np.median(logs)) if len(logs) else (0, 0)
            for logs in log_magnitudes
        ]
    )
    class_totals = np.array(
        [
            np.bincount(rows.classes, feature * rows.weights, n_classes)
            for feature in magnitudes
        ]
    )
    return np.hstack([log_stats, class_totals]).ravel()


def compute_outlier_thresholds(
    sums: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Return the per-feature magnitude above which a row is an outlier.

    A magnitude counts as typical if it is shared by most rows or by every class.
    """
    counts, log_sums, *class_totals = sums.reshape(-1, len(class_counts) + 2).T
    min_class_mean = np.min(
        [total / n for total, n in zip(class_totals, class_counts) if n], axis=0
    )
    with np.errstate(over="ignore"):
        typical_magnitude = np.maximum(
            np.exp(np.maximum(log_sums, 0) / np.maximum(counts, 1)), min_class_mean
        )
        return typical_magnitude * max(_FAR, _PULL * class_counts.sum())


def loss_sums_length(point: np.ndarray) -> int:
    """Return the length of the `loss_sums` vector, or raise `DataError` if `point` exceeds `MAX_COEFFICIENTS`."""
    if point.size > MAX_COEFFICIENTS:
        raise DataError(
            f"{point.size:,} coefficients are too many for Newton's method; choose the solver 'lbfgs'"
        )
    n_free, n_terms = point.shape
    return 1 + point.size + n_free * (n_free + 1) // 2 * n_terms**2


def loss_sums(rows: Rows, point: np.ndarray) -> np.ndarray:
    """Return the log loss at `point`, its gradient, and the Hessian block for each class pair, as one vector."""
    class_i, class_j = _class_pairs(len(point))
    sums = np.zeros(loss_sums_length(point))
    chunk_rows = max(_CHUNK_VALUES // (len(class_i) * point.shape[1]), 64)
    for start in range(0, len(rows.classes), chunk_rows):
        design, classes, weights = rows.take(slice(start, start + chunk_rows))
        logits = np.vstack([np.zeros(len(classes)), point @ design])
        logits -= logits.max(axis=0)
        exp_logits = np.exp(logits)
        normalizer = exp_logits.sum(axis=0)
        probabilities = exp_logits[1:] / normalizer
        one_hot = classes == np.arange(len(logits))[:, None]

        loss = weights @ (np.log(normalizer) - (logits * one_hot).sum(axis=0))
        gradient = ((probabilities - one_hot[1:]) * weights) @ design.T
        hessian_weights = (
            probabilities[class_i]
            * ((class_i == class_j)[:, None] - probabilities[class_j])
            * weights
        )
        hessian_blocks = (hessian_weights[:, None, :] * design).reshape(
            -1, len(classes)
        ) @ design.T
        sums += np.concatenate([[loss], gradient.ravel(), hessian_blocks.ravel()])
    return sums


def advance(state: Search, sums: np.ndarray, n_rows: float, c: float) -> Search:
    """Take the Newton step from `state.trial`, or backtrack if the objective did not decrease enough."""
    objective, gradient, step = _newton_step(sums, state.trial, c)
    increase = objective - state.objective
    if state.slope:
        if increase > _MIN_PROGRESS * state.slope + _NOISE * state.objective:
            # Backtrack using quadratic interpolation along the search direction.
            step_size = np.clip(state.slope / (2 * (state.slope - increase)), 0.1, 0.5)
            trial_slope = np.sum(gradient * (state.trial - state.best))
            if trial_slope > max(-_WALL * state.slope, increase) and increase > 0:
                # A quadratic fits a loss barrier poorly. The barrier starts where the endpoint tangents intersect.
                step_size = (trial_slope - increase) / (trial_slope - state.slope)
            next_trial = state.best + step_size * (state.trial - state.best)
            return state._replace(trial=next_trial, slope=step_size * state.slope)
    elif (state.trial != state.best).any() and (
        increase > 0 or -np.sum(gradient * step) > objective
    ):
        # Reject an initial guess that is worse than all zeros, or whose predicted decrease exceeds the objective.
        return state._replace(trial=state.best)
    prev_norm = np.linalg.norm(state.trial - state.best)
    if (
        state.slope
        and prev_norm > _NOISE
        and np.linalg.norm(step) > max(_MAX_GROWTH * prev_norm, _SAFE_LENGTH)
    ):
        # Where probabilities saturate, curvature vanishes and steps overshoot. Damp the Hessian with
        # a fraction of the effective curvature of the previous step to limit the length of this one.
        _, _, step = _newton_step(
            sums, state.trial, c, -state.slope / prev_norm**2 / _MAX_GROWTH
        )
    # In full softmax the reference class has coefficients too; their gradient is the negated sum of the others.
    max_gradient = (
        max(np.abs(gradient).max(), np.abs(gradient.sum(axis=0)).max()) / n_rows
    )
    max_relative_step = np.abs(step / np.maximum(np.abs(state.trial), 1)).max()
    converged = bool(
        max_relative_step <= STEP_TOLERANCE
        and _has_converged(gradient, sums, state.trial, n_rows)
    )
    return Search(
        state.trial + step,
        state.trial,
        objective,
        np.sum(gradient * step),
        max_gradient,
        converged,
    )


def minimize(
    rows: Rows, initial_guess: np.ndarray, c: float, max_passes: int = MAX_PASSES
) -> Search:
    """Run Newton's method locally on the rows of a single task."""
    n_rows = rows.weights.sum()
    state = Search.start(initial_guess, n_rows)
    for _ in range(max_passes):
        state = advance(state, loss_sums(rows, state.trial), n_rows, c)
        if state.done:
            break
    return state


class WarmStart:
    """Computes one task's partial sums for a single-pass estimate of the optimum over all `n_rows`.

    The task fits a pilot model on a sample of its rows, and approximates the loss of all its rows by a
    second-order Taylor expansion around that fit. These quadratics can be summed across tasks even
    though each has a different expansion point.
    """

    def __init__(self, initial_guess: np.ndarray, n_rows: float, c: float) -> None:
        self._guess = initial_guess
        self._n_rows = n_rows
        self._c = c
        self._anchor = initial_guess
        self._anchor_counts = np.zeros(len(initial_guess) + 1)
        self._rows_left = 0

    def sums(self, rows: Rows) -> np.ndarray:
        """Return the next batch's partial sums, refitting the pilot after `_ANCHOR_ROWS` or on an unseen class."""
        if not len(rows.classes):
            return np.zeros(loss_sums_length(self._guess))
        counts = np.bincount(rows.classes, rows.weights, len(self._guess) + 1)
        rows = rows.tempered(
            compute_outlier_thresholds(magnitude_sums(rows, len(counts)), counts)
        )
        if self._rows_left <= 0 or counts[self._anchor_counts == 0].any():
            self._anchor, self._anchor_counts, self._rows_left = (
                self._fit(rows),
                counts,
                _ANCHOR_ROWS,
            )
        self._rows_left -= len(rows.classes)
        sums = loss_sums(rows, self._anchor)
        sums[1 : 1 + self._anchor.size] -= (
            _hessian(sums, self._anchor.shape) @ self._anchor.ravel()
        )
        return sums

    def _fit(self, rows: Rows) -> np.ndarray:
        point = self._guess
        # Outliers slow convergence far from the optimum, so the first, coarse fit clips them.
        for sample in (rows.thinned(_ROUGH_ROWS).clipped(), rows.thinned(_PILOT_ROWS)):
            c = min(self._c * self._n_rows / sample.weights.sum(), _PILOT_MAX_C)
            point = minimize(sample, point, c, _PILOT_PASSES).best
        return point


def init_search_from_warm_start(
    sums: np.ndarray, shape: tuple[int, int], n_rows: float, c: float
) -> Search:
    """Start a search at the minimum of the aggregated quadratic approximations."""
    _, _, initial_guess = _newton_step(sums, np.zeros(shape), c)
    return Search.start(initial_guess, n_rows)


def to_matrix(point: np.ndarray) -> np.ndarray:
    """Expand `point` to a coefficient matrix with one row of weights and intercept for every class."""
    matrix = np.vstack([np.zeros(point.shape[1]), point])
    return matrix if len(matrix) == 2 else matrix - matrix.mean(axis=0)


def _class_pairs(n_free: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-triangular index pairs of the non-reference classes, including the diagonal."""
    return np.tri(n_free).nonzero()


def _penalty_hessian(shape: tuple[int, int], c: float) -> np.ndarray:
    """Return the Hessian of the L2 penalty on the weights from `to_matrix`, which centres three or more classes."""
    n_free, n_terms = shape
    class_factor = np.eye(n_free) - (1 / (n_free + 1) if n_free > 1 else 0)
    term_factor = np.diag([1 / c] * (n_terms - 1) + [0])
    return (class_factor[:, None, :, None] * term_factor[:, None, :]).reshape(
        n_free * n_terms, -1
    )


def _hessian(sums: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    n_free, n_terms = shape
    i, j = _class_pairs(n_free)
    hessian = np.empty((n_free, n_terms, n_free, n_terms))
    hessian[i, :, j] = hessian[j, :, i] = sums[1 + n_free * n_terms :].reshape(
        -1, n_terms, n_terms
    )
    return hessian.reshape(n_free * n_terms, -1)


def _has_converged(
    gradient: np.ndarray, sums: np.ndarray, point: np.ndarray, n_rows: float
) -> bool:
    """Check that the gradient is within tolerance, allowing for rounding of `point` between two loss barriers."""
    hessian = np.abs(_hessian(sums, point.shape))
    rounding_error = _ROUNDING * (
        hessian @ np.abs(point.ravel()) + np.sqrt(np.diag(hessian))
    )
    return bool(
        (np.abs(gradient.ravel()) <= GRADIENT_TOLERANCE * n_rows + rounding_error).all()
    )


def _newton_step(
    sums: np.ndarray, point: np.ndarray, c: float, damping: float = 0.0
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the regularised objective at `point`, its gradient, and the Newton step."""
    if not np.isfinite(sums).all():
        raise ConvergenceError("the features are too large to fit; standardise them")
    penalty = _penalty_hessian(point.shape, c)
    penalty_gradient = penalty @ point.ravel()
    gradient = sums[1 : 1 + point.size] + penalty_gradient
    hessian = _hessian(sums, point.shape) + penalty + damping * np.eye(point.size)
    # Scaling to a unit diagonal handles features of very different magnitudes. Eigenvalues that are
    # still lost in floating-point noise are floored, so that the step is always a descent direction.
    scale = 1 / np.sqrt(np.maximum(np.diag(hessian), 1e-12))
    eigenvalues, eigenvectors = np.linalg.eigh(hessian * np.outer(scale, scale))
    step = -scale * (
        eigenvectors
        @ ((scale * gradient) @ eigenvectors / np.maximum(eigenvalues, 1e-14))
    )
    return (
        sums[0] + penalty_gradient @ point.ravel() / 2,
        gradient.reshape(point.shape),
        step.reshape(point.shape),
    )
