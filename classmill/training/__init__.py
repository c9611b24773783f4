"""L2-regularised logistic regression: softmax for three or more classes, a sigmoid for two.

Every fit minimises `c * (summed log loss) + (sum of squared weights) / 2`. Intercepts are not
regularised and, for softmax, sum to zero.
"""

from classmill.training.fitting import (
    Candidate,
    Fit,
    Solver,
    fit_candidates,
    fit_logistic_regression,
    trace_fit,
)
from classmill.training.groups import fit_per_group

__all__ = [
    "Candidate",
    "Fit",
    "Solver",
    "fit_candidates",
    "fit_logistic_regression",
    "fit_per_group",
    "trace_fit",
]
