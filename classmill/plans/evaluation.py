"""Jobs that evaluate stored models on labelled data. Labels unseen in training count as misclassifications."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, row_number

from classmill.frames import create_local_df, run_concurrently
from classmill.functions.sql import constant
from classmill.operators.comparison import (
    MODEL_NO,
    evaluate_models,
    confusion_counts_by_model,
)
from classmill.operators.estimates import approx_auc, bootstrap_intervals
from classmill.operators.metrics import (
    classification_report,
    confusion_counts,
    full_report,
    summarize,
)
from classmill.operators.prediction import predict
from classmill.operators.shuffling import sample_rows
from classmill.plans.inputs import (
    SPECIMEN_KEY,
    labelled_observations,
    scorable_specimens,
)
from classmill.plans.steps import evaluate_model, resolve_job_folder
from classmill.sources.catalog import Catalog
from classmill.sources.tables import LABEL

ERRORS_PER_CLASS = 20
SAMPLE_SIZE = 10_000


def evaluate_stored_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the latest model on the observations and their latest labels; write and return its report."""
    folder = resolve_job_folder(spark, output_dir, "evaluate_stored_model")
    latest_version, observations = run_concurrently(
        spark,
        Catalog.read(spark, data_dir).newest,
        lambda: labelled_observations(spark, data_dir, folder),
    )
    return full_report(
        evaluate_model(latest_version.model, observations, LABEL, folder)
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored version's accuracy and macro F1 on the specimens, and its accuracy rank within its prefix."""
    versions = Catalog.read(spark, data_dir).oldest_first()
    counts = confusion_counts_by_model(
        [version.model for version in versions],
        scorable_specimens(spark, data_dir),
        LABEL,
    )
    model_ids = constant([version.model_id for version in versions], "array<bigint>")
    prefixes = constant([version.prefix for version in versions], "array<string>")
    metrics = summarize(
        classification_report(counts, [MODEL_NO]), [MODEL_NO]
    ).withColumns(
        {"model_id": get(model_ids, MODEL_NO), "prefix": get(prefixes, MODEL_NO)}
    )
    rank = F.rank().over(Window.partitionBy("prefix").orderBy(desc("n_correct")))
    return metrics.select(
        "model_id", "prefix", "n", "accuracy", "macro_f1", rank.alias("place")
    )


def evaluate_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's accuracy and macro F1 per site, to show where it underperforms."""
    scored = predict(
        Catalog.read(spark, data_dir).newest().model,
        scorable_specimens(spark, data_dir),
    )
    report = classification_report(
        confusion_counts(scored, LABEL, by=["site_id"]), ["site_id"]
    )
    return summarize(report, ["site_id"]).select(
        "site_id", "n", "n_correct", "accuracy", "macro_f1"
    )


def most_confident_errors(
    spark: SparkSession, data_dir: str, per_class: int = ERRORS_PER_CLASS
) -> DataFrame:
    """Return, for each class, the specimens that the latest model misclassifies by the largest score margin."""
    model = Catalog.read(spark, data_dir).newest().model
    specimens = scorable_specimens(spark, data_dir).filter(
        col(LABEL).isin(list(model.classes))
    )
    margin_expr = f"margins[int(array_position(classes, {LABEL})) - 1] AS margin"
    # Select the errors with a generator: a filter would be pushed down and evaluate the scoring expressions again.
    errors = predict(model, specimens, ["prediction", "classes", "margins"]).selectExpr(
        LABEL,
        "specimen_id",
        f"inline(IF(prediction != {LABEL}, array(struct(prediction, {margin_expr})), NULL))",
    )
    # Spark applies the window group limit before the shuffle, so no task receives all rows of a large class.
    rank = row_number().over(
        Window.partitionBy(LABEL).orderBy(desc("margin"), "specimen_id")
    )
    ranked = errors.select(
        LABEL, rank.alias("place"), "specimen_id", "prediction", "margin"
    )
    return ranked.filter(col("place") <= per_class)


def sampled_model_accuracy(
    spark: SparkSession, data_dir: str, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Estimate the accuracy of every stored version from one reproducible, uniform sample of the specimens."""
    specimens = scorable_specimens(spark, data_dir)
    versions, n_rows = run_concurrently(
        spark, Catalog.read(spark, data_dir).oldest_first, specimens.count
    )
    sample = sample_rows(specimens, SPECIMEN_KEY, sample_size, n_rows)
    scores = (
        evaluate_models([version.model for version in versions], sample, LABEL)
        if n_rows
        else []
    )
    results = [
        (version.model_id, n_rows, score.n, score.accuracy)
        for version, score in zip(versions, scores)
    ]
    return create_local_df(
        spark, results, "model_id bigint, n bigint, n_sampled bigint, accuracy double"
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 95% bootstrap confidence intervals for the latest model's accuracy and F1 averages on the specimens."""
    scored = predict(
        Catalog.read(spark, data_dir).newest().model,
        scorable_specimens(spark, data_dir),
    )
    return bootstrap_intervals(confusion_counts(scored, LABEL))


def approx_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latest model's per-class ROC AUC on the specimens, to within 0.002."""
    model = Catalog.read(spark, data_dir).newest().model
    return approx_auc(model, scorable_specimens(spark, data_dir), LABEL)
