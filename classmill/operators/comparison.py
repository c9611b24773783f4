"""Evaluate multiple models on the same rows in a single scan.

Column expressions would require one row per model and input row. Instead, each task scores an Arrow
batch with one matrix product per model and emits only the confusion counts.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from classmill.functions.sql import column
from classmill.functions.values import all_finite
from classmill.model import Classifier
from classmill.operators.features import feature_vector
from classmill.operators.metrics import unify_label_types
from classmill.operators.prediction import OVERFLOW_SCALE, OVERFLOW_THRESHOLD

MODEL_NO = "model_no"

# Log loss clips probabilities to this minimum, including for classes unknown to the model.
MIN_PROBABILITY = 1e-15


class ModelMetrics(NamedTuple):
    """Evaluation metrics for one model. Accuracy and log loss are None if no rows were evaluated."""

    n: int = 0
    n_correct: int = 0
    log_loss: float | None = None

    @property
    def accuracy(self) -> float | None:
        return self.n_correct / self.n if self.n else None


def confusion_counts_by_model(
    models: Sequence[Classifier],
    df: DataFrame,
    label: str,
    model_index: Column | None = None,
    with_loss: bool = False,
) -> DataFrame:
    """Return confusion counts per model as (model_no, true_label, predicted_label, n).

    Rows with a label and finite features are scored by all models, or only by `models[model_index]` if given.
    `with_loss` adds `loss`, each cell's total log loss. All models must have the same features.
    """
    features = models[0].features
    if any(model.features != features for model in models):
        raise ValueError("models that are compared must have the same features")
    use_all_models = model_index is None

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if use_all_models:
                rows_by_model = dict.fromkeys(range(len(models)), _Rows.of(batch))
            else:
                selected_indices = set(batch["choice"].unique().to_pylist()) & set(
                    range(len(models))
                )
                rows_by_model = {
                    i: _Rows.of(batch.filter(pc.equal(batch["choice"], i)))
                    for i in selected_indices
                }
            if counts := [
                _batch_confusion_counts(i, models[i], rows, with_loss)
                for i, rows in rows_by_model.items()
            ]:
                yield from pa.Table.from_batches(counts).combine_chunks().to_batches()

    valid_df = df.filter(all_finite(features) & column(label).isNotNull()).select(
        column(label).alias("label"),
        feature_vector(features).alias("values"),
        *([] if use_all_models else [model_index.alias("choice")]),
    )
    label_ddl = f"true_label {df.schema[label].dataType.simpleString()}, predicted_label {models[0].label_type}"
    measures = {"n": "bigint", "loss": "double"} if with_loss else {"n": "bigint"}
    schema = ", ".join(
        [
            f"{MODEL_NO} int",
            label_ddl,
            *(f"{name} {dtype}" for name, dtype in measures.items()),
        ]
    )
    grouped = unify_label_types(
        valid_df.mapInArrow(evaluate_partition, schema)
    ).groupBy(MODEL_NO, "true_label", "predicted_label")
    return grouped.agg(*(F.sum(name).alias(name) for name in measures))


def evaluate_models(
    models: Sequence[Classifier],
    df: DataFrame,
    label: str,
    model_index: Column | None = None,
) -> list[ModelMetrics]:
    """Aggregate `confusion_counts_by_model` into metrics for each model, in the order of `models`."""
    if not models:
        return []
    totals = (
        confusion_counts_by_model(models, df, label, model_index, with_loss=True)
        .groupBy(MODEL_NO)
        .agg(
            F.sum("n"),
            expr("sum(IF(true_label = predicted_label, n, 0))"),
            expr("sum(loss) / sum(n)"),
        )
    )
    metrics_by_model = {
        model_no: ModelMetrics(*values) for model_no, *values in totals.collect()
    }
    return [
        metrics_by_model.get(model_no, ModelMetrics())
        for model_no in range(len(models))
    ]


class _Rows(NamedTuple):
    """An Arrow batch prepared for scoring. `values` has one row per feature; `truth` indexes into `labels`."""

    values: np.ndarray
    damping: np.ndarray
    truth: np.ndarray
    labels: pa.Array

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Rows":
        values = (
            batch["values"].flatten().to_numpy().reshape(batch.num_rows, -1).T.copy()
        )
        scale_factors = np.where(
            np.abs(values).max(axis=0) > OVERFLOW_THRESHOLD, OVERFLOW_SCALE, 1.0
        )
        encoded = batch["label"].dictionary_encode()
        return cls(
            values, scale_factors, encoded.indices.to_numpy(), encoded.dictionary
        )


def _batch_confusion_counts(
    model_no: int, model: Classifier, rows: _Rows, with_loss: bool
) -> pa.RecordBatch:
    """Compute one model's confusion counts for a batch."""
    centred = (rows.values - np.reshape(model.scaler.means, (-1, 1))) * rows.damping
    # Unlike BLAS, `einsum` sums every class's terms in the same order, so identical coefficients tie exactly.
    scores = np.einsum("kj,jn->kn", model.unit_weights, centred) + np.outer(
        model.intercepts, rows.damping
    )
    cell_indices = rows.truth * len(model.classes) + scores.argmax(axis=0)
    counts = np.bincount(cell_indices)
    nonzero_cells = np.flatnonzero(counts)
    columns = {
        MODEL_NO: np.full(len(nonzero_cells), model_no, np.int32),
        "true_label": rows.labels.take(nonzero_cells // len(model.classes)),
        "predicted_label": pa.array(model.classes).take(
            nonzero_cells % len(model.classes)
        ),
        "n": counts[nonzero_cells],
    }
    if with_loss:
        columns["loss"] = np.bincount(cell_indices, _log_losses(model, rows, scores))[
            nonzero_cells
        ]
    return pa.record_batch(columns)


def _log_losses(model: Classifier, rows: _Rows, scores: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        exp_scores = np.exp((scores - scores.max(axis=0)) / rows.damping)
    class_mask = np.array(
        [
            [label == class_label for label in rows.labels.to_pylist()]
            for class_label in model.classes
        ]
    )
    probability = (exp_scores * class_mask.take(rows.truth, axis=1)).sum(
        axis=0
    ) / exp_scores.sum(axis=0)
    return -np.log(np.maximum(probability, MIN_PROBABILITY))
