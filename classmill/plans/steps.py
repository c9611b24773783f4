"""Reusable pipeline steps, each responsible for writing its own artifacts."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif

from classmill.frames import create_local_df, run_concurrently, union_all
from classmill.functions.sql import column, quoted
from classmill.functions.values import invalid_reason
from classmill.model import Classifier, Scaler
from classmill.operators.features import feature_columns
from classmill.operators.metrics import confusion_counts
from classmill.operators.pairing import PAIRED, attach_unique_labels
from classmill.operators.prediction import predict
from classmill.operators.preprocessing import (
    SPLIT_COLUMN,
    PreparedDataset,
    is_complete,
    scale_and_split,
)
from classmill.operators.profiling import profile, profile_parts
from classmill.sources.csv_files import read_csv, read_exported_csv, write_csv
from classmill.sources.labelled import FileFormat
from classmill.sources.metrics_files import write_evaluation
from classmill.sources.model_store import (
    publish_model,
    read_model_uri,
    save_model,
    save_scaler,
    write_model_metadata,
)
from classmill.sources.quarantine import REASON_COLUMN, quarantine_invalid_rows
from classmill.storage import make_unique_path, move, store, write_json
from classmill.training import Fit, Solver, fit_logistic_regression

log = logging.getLogger(__name__)

DEFAULT_PREFIX = "models/flowers"
SPLIT_NAMES = ("train", "test")


def resolve_job_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return `output_dir` if set, otherwise a unique path under the cluster's shared directory."""
    folder = output_dir.rstrip("/") if output_dir else make_unique_path(spark, job)
    log.info("%s writes to %s", job, folder)
    return folder


def default_model_store_uri(folder: str) -> str:
    """Return the default model store URI, located under the job's output folder."""
    return f"{folder}/store"


def report(spark: SparkSession, path: str, stats: dict) -> None:
    log.info("%s: %s", path, stats)
    write_json(spark, path, stats)


def report_profile(df: DataFrame, columns: Sequence[str], path: str) -> None:
    """Log and write a table's shape and missing-value counts."""
    report(df.sparkSession, path, profile(df, columns).to_report())


def write_and_read_back(df: DataFrame, path: str, file_format: FileFormat) -> DataFrame:
    """Write a dataset and read it back from the output files."""
    if file_format == "parquet":
        return store(df, path)
    write_csv(df, path)
    return read_exported_csv(df.sparkSession, path, df.schema)


def import_csv(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Import CSV files with headers into `<folder>/table`, report the table's profile, and return the table.

    The schema is inferred from the files alone, and strings are preserved verbatim.
    """
    df = store(
        read_csv(spark, path, line_breaks=True, lenient=False), f"{folder}/table"
    )
    report_profile(df, df.columns, f"{folder}/profile.json")
    return df


def preprocess_and_store(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    folder: str,
    file_format: FileFormat,
    **options: Any,
) -> tuple[PreparedDataset, dict[str, DataFrame]]:
    """Profile, clean, scale, split and write a table with a unique key; return the prepared and stored datasets."""
    columns = [*feature_columns(df, key, label), label]
    _, prepared = run_concurrently(
        df.sparkSession,
        lambda: report_profile(df, columns, f"{folder}/profile.json"),
        lambda: scale_and_split(
            df.filter(is_complete(df, key, label)), key, label, **options
        ),
    )
    return prepared, store_datasets(prepared, folder, file_format)


def rejoin_datasets(datasets: Mapping[str, DataFrame], key: Sequence[str]) -> DataFrame:
    """Combine the four split datasets into one DataFrame of (key, split, features, label)."""

    def join_split(split: str) -> DataFrame:
        joined = datasets[f"{split}_features"].join(
            datasets[f"{split}_labels"], list(key)
        )
        return joined.select(
            *map(quoted, key),
            lit(split).alias("split"),
            *map(quoted, joined.columns[len(key) :]),
        )

    return join_split("train").union(join_split("test"))


def store_datasets(
    prepared: PreparedDataset, folder: str, file_format: FileFormat
) -> dict[str, DataFrame]:
    """Write the four datasets, their shapes and the scaler; fail if either split has missing labels.

    Features and labels are each written in one pass, partitioned by split. Labels are validated and
    counted from the written files, which scans one narrow column instead of the full table.
    """
    spark = prepared.rows.sparkSession
    datasets = prepared.datasets()

    def write_splits(kind: str) -> dict[str, DataFrame]:
        staging_path = f"{folder}/_{kind}"
        schema = datasets[kind].drop(SPLIT_COLUMN).schema
        stored = {}
        if file_format == "csv":
            write_csv(datasets[kind], staging_path, by=SPLIT_COLUMN)
        else:
            datasets[kind].write.parquet(staging_path, partitionBy=SPLIT_COLUMN)
        for split in SPLIT_NAMES:
            path = f"{folder}/{split}_{kind}"
            move(spark, f"{staging_path}/{SPLIT_COLUMN}={split}", path)
            if file_format == "csv":
                stored[f"{split}_{kind}"] = read_exported_csv(spark, path, schema)
            else:
                stored[f"{split}_{kind}"] = spark.read.schema(schema).parquet(path)
        return stored

    def write_labels() -> tuple[dict[str, DataFrame], dict]:
        stored = write_splits("labels")
        combined = union_all(
            stored[f"{split}_labels"].withColumn(SPLIT_COLUMN, lit(split))
            for split in SPLIT_NAMES
        )
        return stored, profile_parts(combined, [prepared.label], col(SPLIT_COLUMN))

    features, (labels, label_profiles) = run_concurrently(
        spark, lambda: write_splits("features"), write_labels
    )
    shapes = {}
    for split in SPLIT_NAMES:
        label_profiles[split].require_complete(f"the {split} split")
        n_rows = label_profiles[split].n_rows
        shapes |= {
            f"{split}_features": [n_rows, len(prepared.scaler.features)],
            f"{split}_labels": [n_rows, 1],
        }
    report(spark, f"{folder}/shapes.json", shapes)
    save_scaler(spark, prepared.scaler, f"{folder}/scaler.json")
    return features | labels


def join_features_and_labels(
    features: DataFrame, labels: DataFrame, key: Sequence[str], label: str, folder: str
) -> DataFrame:
    """Join features and labels on a key that is unique in both; quarantine unmatched and invalid rows."""
    joined = attach_unique_labels(
        features, labels.select(*map(quoted, (*key, label))), key
    )
    feature_names = [name for name in features.columns if name not in key]
    reason = coalesce(
        nullif("status", lit(PAIRED)), invalid_reason(feature_names, label)
    )
    return quarantine_invalid_rows(
        joined.select(
            *map(quoted, (*key, *feature_names, label)), reason.alias(REASON_COLUMN)
        ),
        f"{folder}/pairs",
    )


def train_and_publish(
    df: DataFrame,
    scaler: Scaler,
    label: str,
    folder: str,
    base_uri: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    start: Classifier | None = None,
    solver: Solver = "newton",
) -> tuple[Fit, str]:
    """Fit a model, save it in `folder` and publish a copy; return the fit and the URI recorded in the metadata."""
    spark = df.sparkSession
    fit = fit_logistic_regression(df, scaler, label, start=start, solver=solver)
    save_model(spark, fit.model, f"{folder}/model")
    write_model_metadata(
        spark,
        publish_model(
            spark, fit.model, base_uri or default_model_store_uri(folder), prefix
        ),
        folder,
    )
    return fit, read_model_uri(spark, folder)


def evaluate_model(
    model: Classifier, df: DataFrame, label: str, folder: str, key: str | None = None
) -> DataFrame:
    """Score labelled rows, write the metrics (grouped by `key`, if given) and return the confusion counts."""
    # Copy the label first, since scoring would overwrite a label column named "prediction".
    scored = predict(model, df.withColumn("_truth", column(label)))
    return write_evaluation(
        confusion_counts(scored, "_truth", by=[key] if key else []), folder, key
    )


def coefficient_table(spark: SparkSession, model: Classifier) -> DataFrame:
    """Return the model coefficients as (label, term, weight), where term is a feature name or 'intercept'."""
    return create_local_df(
        spark,
        model.coefficients(),
        f"label {model.label_type}, term string, weight double",
    )
