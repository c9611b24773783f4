"""Jobs on uploaded CSV files, which have no row key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from classmill.frames import run_concurrently
from classmill.model import Scaler
from classmill.operators.csv_lines import (
    LINE_KEY,
    validate_labelled_lines,
    validate_pairs,
    infer_schemas,
    pair_by_position,
)
from classmill.plans.steps import (
    coefficient_table,
    evaluate_model,
    resolve_job_folder,
    preprocess_and_store,
    rejoin_datasets,
    train_and_publish,
)
from classmill.sources.catalog import Catalog
from classmill.sources.csv_files import read_upload_folder
from classmill.sources.labelled import UploadInput
from classmill.sources.quarantine import (
    REASON_COLUMN,
    restrict_quarantine_reasons,
    quarantine_invalid_rows,
    write_by_outcome,
)
from classmill.sources.tables import FEATURES, LABEL, read_table, table_path


def read_csv_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Parse the labelled uploads: missing-value tokens become null, and invalid lines are flagged `malformed`.

    Malformed lines are also quarantined with their raw text. If `csv_folder` is set, lines are read
    from the CSV files in that folder instead of the `csv_lines` table.
    """
    folder = resolve_job_folder(spark, output_dir, "read_csv_uploads")
    lines_df = (
        read_upload_folder(spark, csv_folder)
        if csv_folder
        else read_table(spark, data_dir, "csv_lines")
    )
    stored_df = write_by_outcome(
        restrict_quarantine_reasons(
            validate_labelled_lines(lines_df, FEATURES, LABEL), ["malformed"]
        ),
        f"{folder}/lines",
    )
    return stored_df.select(
        *LINE_KEY, *FEATURES, LABEL, col(REASON_COLUMN).isNotNull().alias("malformed")
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's schema from all its lines; return each column's name, type and missing count."""
    return infer_schemas(read_table(spark, data_dir, "csv_lines"))


def pair_csv_by_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each upload's feature and label files by row position, and report uploads whose row counts differ."""
    folder = resolve_job_folder(spark, output_dir, "pair_csv_by_position")
    pairs_df, uploads_df = pair_by_position(read_table(spark, data_dir, "csv_lines"))
    _write_rejected_uploads(uploads_df, folder)
    return pairs_df


def preprocess_csv_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, clean, standardise and split all labelled uploads into four CSV datasets, and read them back."""
    folder = resolve_job_folder(spark, output_dir, "preprocess_csv_uploads")
    labelled_df = UploadInput(table_path(data_dir, "csv_lines"), FEATURES, LABEL).read(
        spark, f"{folder}/lines"
    )
    _, datasets = preprocess_and_store(labelled_df, LINE_KEY, LABEL, folder, "csv")
    return rejoin_datasets(datasets, LINE_KEY)


def train_from_csv_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and publish a classifier on the unscaled rows of all paired uploads; return its coefficients."""
    folder = resolve_job_folder(spark, output_dir, "train_from_csv_pairs")
    valid_df, _ = _load_valid_pairs(spark, data_dir, folder)
    fit, _ = train_and_publish(valid_df, Scaler.identity(FEATURES), LABEL, folder)
    return coefficient_table(spark, fit.model).withColumn(
        "n_train", lit(fit.n_rows).cast("bigint")
    )


def evaluate_csv_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the latest stored model on each paired upload, and write per-upload metrics.

    Returns (upload_id, refused, n_scored, n_correct, accuracy).
    """
    folder = resolve_job_folder(spark, output_dir, "evaluate_csv_pairs")
    model = Catalog.read(spark, data_dir).newest().model
    valid_df, uploads_df = _load_valid_pairs(spark, data_dir, folder)
    totals_df = (
        evaluate_model(model, valid_df, LABEL, folder, "upload_id")
        .groupBy("upload_id")
        .agg(
            F.sum("n").alias("n_scored"),
            expr("sum(IF(true_label = predicted_label, n, 0))").alias("n_correct"),
        )
    )
    metrics_df = (
        uploads_df.select("upload_id", "refused")
        .join(totals_df, "upload_id", "left")
        .fillna(0, totals_df.columns[1:])
    )
    return metrics_df.withColumn("accuracy", try_divide("n_correct", "n_scored"))


def _load_valid_pairs(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Quarantine invalid pairs; return the valid parsed pairs and the uploads with their row counts."""
    pairs_df, uploads_df = pair_by_position(read_table(spark, data_dir, "csv_lines"))
    valid_df, _ = run_concurrently(
        spark,
        lambda: quarantine_invalid_rows(
            validate_pairs(pairs_df, FEATURES, LABEL), f"{folder}/pairs"
        ),
        lambda: _write_rejected_uploads(uploads_df, folder),
    )
    return valid_df, uploads_df


def _write_rejected_uploads(uploads_df: DataFrame, folder: str) -> None:
    uploads_df.filter("refused").drop("refused").write.parquet(
        f"{folder}/refused_uploads"
    )
