"""End-to-end jobs that train a model on a labelled table and then publish, evaluate or serve it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from classmill.frames import run_concurrently
from classmill.operators.prediction import predict
from classmill.operators.requests import explode_instances
from classmill.plans.inputs import (
    SCAN_KEY,
    SPECIMEN_KEY,
    prepare_specimens,
    valid_requests,
)
from classmill.plans.steps import (
    DEFAULT_PREFIX,
    resolve_job_folder,
    default_model_store_uri,
    train_and_publish,
)
from classmill.plans.workflow import WorkflowRun, run_workflow
from classmill.sources.labelled import MatrixInput, TableInput, UploadInput
from classmill.sources.model_store import list_versions, load_model
from classmill.sources.tables import FEATURES, LABEL, table_path
from classmill.storage import store


def run_training_workflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_uri: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Run the full workflow on the specimens and return the published model's hold-out report.

    The report has one (entry, precision, recall, f1, support) row for each label, the accuracy,
    and the macro and weighted averages.
    """
    folder = resolve_job_folder(spark, output_dir, "run_training_workflow")
    return run_workflow(
        spark,
        _specimens_input(data_dir),
        base_uri or default_model_store_uri(folder),
        prefix,
        folder,
    ).report()


def resume_training_workflow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop the workflow after the publish step, resume it, and return its hold-out predictions.

    The resumed run only evaluates, so `n_versions`, the number of versions in the model store, stays 1.
    """
    folder = resolve_job_folder(spark, output_dir, "resume_training_workflow")
    base_uri = default_model_store_uri(folder)
    run_workflow(
        spark,
        _specimens_input(data_dir),
        base_uri,
        DEFAULT_PREFIX,
        folder,
        stop_after="publish",
    )
    resumed = run_workflow(
        spark, _specimens_input(data_dir), base_uri, DEFAULT_PREFIX, folder
    )
    n_versions = len(list_versions(spark, base_uri, DEFAULT_PREFIX))
    return _holdout_predictions(resumed).withColumn(
        "n_versions", lit(n_versions).cast("bigint")
    )


def run_matrix_workflow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full workflow on the scans (a wide matrix with string labels) and return hold-out predictions."""
    folder = resolve_job_folder(spark, output_dir, "run_matrix_workflow")
    names_path = table_path(data_dir, "scan_features")
    scans = MatrixInput(
        table_path(data_dir, "scans"),
        names_path,
        SCAN_KEY,
        "readings",
        LABEL,
        trust_key=True,
    )
    return _holdout_predictions(
        run_workflow(
            spark, scans, default_model_store_uri(folder), "models/scans", folder
        )
    )


def run_upload_workflow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full workflow on the raw text of all labelled CSV uploads and return hold-out predictions."""
    folder = resolve_job_folder(spark, output_dir, "run_upload_workflow")
    uploads = UploadInput(table_path(data_dir, "csv_lines"), FEATURES, LABEL)
    return _holdout_predictions(
        run_workflow(
            spark, uploads, default_model_store_uri(folder), "models/uploads", folder
        )
    )


def train_then_serve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model on the specimens, publish it, and use it to score every valid request.

    Serving needs only the model URI. Requests contain unscaled values; the scaler is saved with the model.
    """
    folder = resolve_job_folder(spark, output_dir, "train_then_serve")

    def train() -> str:
        prepared = prepare_specimens(spark, data_dir)
        _, published_uri = train_and_publish(
            prepared.train, prepared.scaler, LABEL, folder
        )
        return published_uri

    uri, requests = run_concurrently(
        spark, train, lambda: valid_requests(spark, data_dir, folder)
    )
    model = load_model(spark, uri)
    scored = predict(
        model,
        explode_instances(requests, model.features, ["request_id"]),
        ["prediction", "probability"],
    )
    return store(scored.drop(*model.features), f"{folder}/predictions")


def _specimens_input(data_dir: str) -> TableInput:
    return TableInput(
        table_path(data_dir, "specimens"), SPECIMEN_KEY, LABEL, FEATURES, trust_key=True
    )


def _holdout_predictions(run: WorkflowRun) -> DataFrame:
    output_cols = ["prediction", "probability"]
    return predict(run.model, run.prepared.test, output_cols).select(
        *run.key, run.source.label, *output_cols
    )
