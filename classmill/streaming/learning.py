"""Streaming job that trains a classifier incrementally, without reprocessing earlier batches."""

from collections.abc import Sequence
from dataclasses import astuple
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from classmill.frames import run_concurrently
from classmill.functions.sql import column
from classmill.functions.values import all_finite
from classmill.operators.scaling import Moments, feature_moments, scaler_from_moments
from classmill.sources.model_store import load_model, save_model
from classmill.storage import (
    get_latest_sequence_number,
    numbered_path,
    read_json,
    staged,
    write_json,
)
from classmill.streaming.runtime import checkpoint_path, output_path
from classmill.training import Candidate, Fit, fit_candidates
from classmill.training.summary import (
    WEIGHT_COLUMN,
    to_weighted_points,
    robust_moments,
    update_summary,
)


class _Progress(NamedTuple):
    """Training state saved with each batch's summary: the fit and per-feature exact and robust (`bulk`) moments."""

    fit: Fit
    exact: list[Moments]
    bulk: list[Moments]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "_Progress":
        stats = read_json(spark, f"{folder}/statistics.json")
        class_counts = dict(stats["class_counts"])
        fit = Fit(
            load_model(spark, folder) if len(class_counts) > 1 else None, class_counts
        )
        return cls(
            fit,
            [Moments(*m) for m in stats["exact"]],
            [Moments(*m) for m in stats["bulk"]],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        stats = {
            "class_counts": list(self.fit.class_counts.items()),
            "exact": [astuple(moments) for moments in self.exact],
            "bulk": [astuple(moments) for moments in self.bulk],
        }
        write_json(spark, f"{folder}/statistics.json", stats)
        if self.fit.model:
            save_model(spark, self.fit.model, folder)


def learn_incrementally(
    rows: DataFrame, features: Sequence[str], label: str, folder: str
) -> DataStreamWriter:
    """Train on every row with finite features and a non-null label, saving a model after each batch.

    Each fit warm-starts from the previous model and uses the batch plus a summary of earlier batches (see
    `training.summary`). The batch is then merged into the summary. The summary, statistics and model are
    committed atomically, in one folder per batch, so replaying a batch after a restart is idempotent.
    """
    spark = rows.sparkSession

    def train_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < _count_trained_batches(spark, folder):
            return
        empty_moments = [Moments()] * len(features)
        prev_state, summary_df = (
            _Progress(Fit(None, {}), empty_moments, empty_moments),
            None,
        )
        if batch_id:
            prev_folder = _batch_folder(folder, batch_id)
            prev_state, summary_df = _Progress.load(
                spark, prev_folder
            ), spark.read.parquet(f"{prev_folder}/summary")

        exact_stats, robust_stats = run_concurrently(
            spark,
            lambda: feature_moments(batch_df, features),
            lambda: robust_moments(batch_df, features),
        )
        exact_stats = [old + new for old, new in zip(prev_state.exact, exact_stats)]
        robust_stats = [old + new for old, new in zip(prev_state.bulk, robust_stats)]
        candidate = Candidate(
            scaler_from_moments(features, exact_stats), start=prev_state.fit.model
        )
        (fit,) = fit_candidates(
            to_weighted_points(batch_df, summary_df, features, label),
            label,
            [candidate],
            weight=WEIGHT_COLUMN,
        )
        with staged(spark, _batch_folder(folder, batch_id + 1)) as staging_path:
            update_summary(
                batch_df,
                summary_df,
                scaler_from_moments(features, robust_stats),
                fit.model,
                label,
            ).write.parquet(f"{staging_path}/summary")
            _Progress(fit, exact_stats, robust_stats).save(spark, staging_path)

    trainable_df = rows.filter(all_finite(features) & column(label).isNotNull())
    return trainable_df.writeStream.foreachBatch(train_batch).option(
        "checkpointLocation", checkpoint_path(folder)
    )


def latest_fit(spark: SparkSession, folder: str) -> Fit:
    """Return the latest fit from `learn_incrementally`. Its model is None until two classes have been seen."""
    n_batches = _count_trained_batches(spark, folder)
    return (
        _Progress.load(spark, _batch_folder(folder, n_batches)).fit
        if n_batches
        else Fit(None, {})
    )


def _count_trained_batches(spark: SparkSession, folder: str) -> int:
    return get_latest_sequence_number(spark, output_path(folder), "batch")


def _batch_folder(folder: str, n_batches: int) -> str:
    """Return the path of the training state saved after `n_batches` batches."""
    return numbered_path(output_path(folder), "batch", n_batches)
