"""A compact, mergeable summary of all the rows that a model has been trained on.

Rows of the same class and grid cell are aggregated into their count, mean and covariance, which
determine their loss up to second order under any model. Cells are binned coarsely on the features
and finely on the current model's margins, where the loss is nonlinear. Unlike incremental gradient
updates, this retains every row's contribution and does not depend on which batch introduces a class.

The number of cells plateaus as rows accumulate, but grows steeply with the number of features,
so this is best suited to low-dimensional models.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, percentile_approx, posexplode, struct

from classmill.functions.sql import array_sql, column, quoted
from classmill.model import Classifier, Scaler
from classmill.operators.features import feature_vector
from classmill.operators.prediction import predict
from classmill.operators.scaling import Moments, z_score_sql

WEIGHT_COLUMN = "_n_rows"
COVARIANCE_COLUMN = "_covariance"
CELLS_PER_DEVIATION = 1.5
CELLS_PER_LOG_ODDS = 2


def robust_moments(df: DataFrame, features: Sequence[str]) -> list[Moments]:
    """Estimate feature moments from quantiles, so that outliers cannot coarsen a grid built from them.

    A robust alternative to `feature_moments`. The centre is the median and the deviation is half the
    width of the central 68% interval, or half the full range if that width is zero.
    """
    values_df = df.select(posexplode(feature_vector(features)).alias("position", "x"))
    quantiles = percentile_approx("x", [0.0, 0.16, 0.5, 0.84, 1.0], accuracy=200)
    stats_df = values_df.groupBy("position").agg(count("x"), quantiles)
    moments = [Moments()] * len(features)
    for position, n, (minimum, p16, median, p84, maximum) in stats_df.collect():
        moments[position] = Moments(n, median, (p84 - p16 or maximum - minimum) / 2)
    return moments


def to_weighted_points(
    df: DataFrame, summary_df: DataFrame | None, features: Sequence[str], label: str
) -> DataFrame:
    """Combine new rows and a summary into training data with columns (label, features, `WEIGHT_COLUMN`).

    Each cell expands to two sigma points per principal axis, which together preserve its mean and covariance.
    """
    points_df = _with_unit_weight(df, features, label)
    n_features = len(features)

    def expand_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in (pa.RecordBatch.from_struct_array(batch[0]) for batch in batches):
            covariance = (
                cells[COVARIANCE_COLUMN]
                .flatten()
                .to_numpy()
                .reshape(-1, n_features, n_features)
            )
            # Decompose the correlation matrix, so that low-variance features are not lost to rounding error.
            stddev = np.sqrt(np.maximum(np.diagonal(covariance, axis1=1, axis2=2), 0))[
                :, :, None
            ]
            scale = np.where(stddev > 0, stddev, 1)
            eigenvalues, eigenvectors = np.linalg.eigh(
                covariance / scale / scale.swapaxes(1, 2)
            )
            scaled_axes = (
                stddev
                * eigenvectors
                * np.sqrt(n_features * np.maximum(eigenvalues, 0))[:, None, :]
            )
            offsets = np.concatenate([scaled_axes, -scaled_axes], axis=2)
            values = [
                (cells[name].to_numpy()[:, None] + offsets[:, j]).ravel()
                for j, name in enumerate(features)
            ]
            cell_index = np.repeat(np.arange(len(cells)), 2 * n_features)
            weights = cells[WEIGHT_COLUMN].to_numpy()[cell_index] / (2 * n_features)
            yield pa.record_batch(
                [cells[label].take(cell_index), *values, weights],
                [label, *features, WEIGHT_COLUMN],
            )

    if summary_df is None:
        return points_df
    # Spark cannot pass a column with a dot in its name to Python, so wrap the columns in a struct.
    return points_df.union(
        summary_df.select(struct("*").alias("cell")).mapInArrow(
            expand_cells, points_df.schema
        )
    )


def update_summary(
    df: DataFrame,
    summary_df: DataFrame | None,
    grid: Scaler,
    model: Classifier | None,
    label: str,
) -> DataFrame:
    """Merge new rows into an existing summary, returning (label, features, `WEIGHT_COLUMN`, `COVARIANCE_COLUMN`).

    Bins are log-spaced away from `grid`'s mean and from the decision boundary, so outliers add few cells.
    """
    cells_df = _with_unit_weight(df, grid.features, label).withColumn(
        COVARIANCE_COLUMN, lit(None).cast("array<double>")
    )
    if summary_df is not None:
        cells_df = cells_df.unionByName(summary_df)
    bin_exprs = [
        f"floor({CELLS_PER_DEVIATION} * asinh({z_score_sql(*feature)}))"
        for feature in grid
    ]
    if model:
        cells_df = predict(model, cells_df, ["classes", "margins"])
        margin = f"margins[int(array_position(classes, {quoted(label)})) - 1]"
        bin_exprs.append(
            f"floor({CELLS_PER_LOG_ODDS} * asinh(IF({margin} > 0, -{margin}, sort_array(margins)[1])))"
        )

    def mean_sql(expr: str) -> str:
        return f"(sum(({expr}) * {WEIGHT_COLUMN}) / sum({WEIGHT_COLUMN}))"

    centred = [f"({z_score_sql(name, centre, 1.0)})" for name, centre, _ in grid]
    covariance = [
        f"{mean_sql(f'{a} * {b} + coalesce({COVARIANCE_COLUMN}[{i * len(centred) + j}], 0D)')} - {mean_sql(a)} * {mean_sql(b)}"
        for i, a in enumerate(centred)
        for j, b in enumerate(centred)
    ]
    cell_keys = {f"_cell{i}": F.expr(bin_expr) for i, bin_expr in enumerate(bin_exprs)}
    means = [F.expr(mean_sql(quoted(name))).alias(name) for name in grid.features]
    grouped = cells_df.withColumns(cell_keys).groupBy(column(label), *cell_keys)
    return grouped.agg(
        *means,
        F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN),
        F.expr(array_sql(covariance)).alias(COVARIANCE_COLUMN),
    ).drop(*cell_keys)


def _with_unit_weight(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    feature_columns = [column(name).cast("double").alias(name) for name in features]
    return df.select(column(label), *feature_columns, lit(1.0).alias(WEIGHT_COLUMN))
