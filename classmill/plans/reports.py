"""Jobs that compute metrics from the logged true and predicted labels of external classifiers.

Pairs with a null true or predicted label are excluded.
"""

from pyspark.sql import DataFrame, SparkSession

from classmill.operators import metrics
from classmill.plans.steps import resolve_job_folder
from classmill.sources.metrics_files import read_metrics, write_metrics
from classmill.sources.tables import read_table

CLASSIFIER = "classifier_id"


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's counts by true and predicted label, including zero-count cells."""
    return metrics.confusion_matrix(
        _compute_confusion_counts(spark, data_dir), [CLASSIFIER]
    )


def confusion_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid position and colour intensity (0 to 1) of each confusion matrix cell."""
    return metrics.confusion_heatmap(
        _compute_confusion_counts(spark, data_dir), [CLASSIFIER]
    ).drop("n")


def confusion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each confusion matrix for plotting, with one row of counts and intensities per true label."""
    return metrics.confusion_grid(
        _compute_confusion_counts(spark, data_dir), [CLASSIFIER]
    )


def accuracy_by_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's accuracy and number of skipped label pairs."""
    return metrics.accuracy(
        read_table(spark, data_dir, "label_pairs"),
        "true_label",
        "predicted_label",
        [CLASSIFIER],
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and support per classifier and label."""
    return metrics.classification_report(
        _compute_confusion_counts(spark, data_dir), [CLASSIFIER]
    ).drop("hits")


def report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the macro and support-weighted averages of each classifier's report."""
    return metrics.report_averages(
        metrics.classification_report(
            _compute_confusion_counts(spark, data_dir), [CLASSIFIER]
        ),
        [CLASSIFIER],
    )


def write_metrics_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each classifier's accuracy line and JSON report as text, then read the metrics back."""
    path = f"{resolve_job_folder(spark, output_dir, 'write_metrics_reports')}/metrics"
    write_metrics(_compute_confusion_counts(spark, data_dir), path, CLASSIFIER)
    return read_metrics(spark, path, CLASSIFIER)


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = read_table(spark, data_dir, "label_pairs")
    return metrics.confusion_counts(
        pairs, "true_label", "predicted_label", [CLASSIFIER]
    )
