"""Minimise the training objective with MLlib's L-BFGS solver, for models too large for Newton's method."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bool_and, coalesce, lit

from classmill.errors import ConvergenceError, DataError
from classmill.frames import collect_at_most
from classmill.functions.sql import column
from classmill.functions.values import all_finite, any_missing
from classmill.model import Label, Scaler
from classmill.operators.features import feature_vector
from classmill.operators.scaling import standardize
from classmill.training.blocks import MAX_STRATA

MAX_ITERATIONS = 2_000


def count_classes(
    df: DataFrame, features: Sequence[str], label: str, weight: str | None
) -> dict[Label, int]:
    """Count rows per class, sorted by label. Raises `DataError` on a missing label or non-finite feature."""
    is_valid = coalesce(all_finite(features), lit(False)) & ~any_missing(df, [label])
    counts_df = df.groupBy(column(label)).agg(
        F.sum(column(weight) if weight else lit(1)), bool_and(is_valid)
    )
    rows = collect_at_most(counts_df, MAX_STRATA, "distinct labels")
    if not all(all_valid for _, _, all_valid in rows):
        raise DataError("training rows need a label and finite features")
    return {class_label: round(count) for class_label, count, _ in sorted(rows)}


def fit_with_lbfgs(
    df: DataFrame,
    scaler: Scaler,
    label: str,
    class_counts: Mapping[Label, int],
    c: float,
    weight: str | None,
) -> np.ndarray:
    """Fit a model and return one row of weights and intercept per class. `class_counts` must be sorted by label."""
    train_df = standardize(df, scaler).select(
        array_to_vector(feature_vector(scaler.features)).alias("features"),
        (array_position(lit(list(class_counts)), column(label)) - 1).alias("label"),
        (column(weight) if weight else lit(1)).alias("weight"),
    )
    # MLlib averages the loss instead of summing it, and penalises rescaled weights by default.
    model = LogisticRegression(
        regParam=1 / (c * sum(class_counts.values())),
        standardization=False,
        weightCol="weight",
        tol=1e-12,
        maxIter=MAX_ITERATIONS,
    ).fit(train_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(f"no optimum after {MAX_ITERATIONS} iterations")

    matrix = np.column_stack(
        [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
    )
    return (
        np.vstack([np.zeros_like(matrix), matrix])
        if len(matrix) == 1
        else matrix - matrix.mean(axis=0)
    )
