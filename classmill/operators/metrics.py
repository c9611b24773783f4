"""Classification metrics, computed over a whole table or grouped by the `by` columns.

Scored rows are aggregated once into `confusion_counts`, from which the confusion matrix, report and
averages are derived. A group's labels are the union of its true and predicted labels, and a ratio
with a zero denominator is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from classmill.functions.sql import column

METRICS = ("precision", "recall", "f1")

# Maps each average's name in the report to its column prefix in `summary_aggregates`.
AVERAGES = {"macro avg": "macro", "weighted avg": "weighted"}


def confusion_counts(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Count observed label pairs as (`by`, true_label, predicted_label, n), skipping pairs with a null."""
    pairs = df.select(
        *by,
        column(label).alias("true_label"),
        column(prediction).alias("predicted_label"),
    )
    # Avoid filtering on the prediction: predicate pushdown would evaluate the scoring expression twice.
    n = expr("count(true_label, predicted_label)")
    return (
        unify_label_types(pairs)
        .groupBy(*pairs.columns)
        .agg(n.alias("n"))
        .filter("n > 0")
    )


def unify_label_types(pairs: DataFrame) -> DataFrame:
    """Cast `true_label` and `predicted_label` to the wider of their types, as the metrics require."""
    label_cols = ("true_label", "predicted_label")
    common_type = pairs.select(coalesce(*label_cols)).schema[0].dataType
    return pairs.withColumns({name: col(name).cast(common_type) for name in label_cols})


def accuracy(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Return (`by`, n, n_correct, n_skipped, accuracy). Accuracy is null if no rows can be evaluated."""
    is_correct = column(label) == column(prediction)
    counts = df.groupBy(*by).agg(
        count(is_correct).alias("n"),
        count_if(is_correct).alias("n_correct"),
        count_if(is_correct.isNull()).alias("n_skipped"),
    )
    return counts.withColumn("accuracy", try_divide("n_correct", "n"))


def confusion_heatmap(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every matrix cell as (`by`, row_no, column_no, true_label, predicted_label, n, intensity).

    Labels are in ascending order on both axes. Intensity is the count min-max scaled to [0, 1]
    within each group, or 0 if all counts are equal.
    """
    axes = counts.groupBy(*by).agg(
        sort_array(
            array_union(collect_set("true_label"), collect_set("predicted_label"))
        ).alias("labels"),
        count("*").alias("n_filled"),
        F.min("n").alias("low"),
        F.max("n").alias("high"),
    )
    grid = (
        axes.withColumn(
            "low", expr("IF(n_filled = bigint(size(labels)) * size(labels), low, 0)")
        )
        .select("*", posexplode("labels").alias("row_no", "true_label"))
        .select("*", posexplode("labels").alias("column_no", "predicted_label"))
    )
    join_keys = [*by, "true_label", "predicted_label"]
    join_condition = [
        col(f"grid.{name}").eqNullSafe(col(f"counts.{name}")) for name in join_keys
    ]
    n = coalesce("counts.n", lit(0))
    return (
        grid.alias("grid")
        .join(counts.alias("counts"), join_condition, "left")
        .select(
            *(
                f"grid.{name}"
                for name in (
                    *by,
                    "row_no",
                    "column_no",
                    "true_label",
                    "predicted_label",
                )
            ),
            n.alias("n"),
            _safe_divide(n - col("low"), col("high") - col("low")).alias("intensity"),
        )
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion counts with missing cells zero-filled, giving K * K rows for K labels."""
    return confusion_heatmap(counts, by).select(
        *by, "true_label", "predicted_label", "n"
    )


def confusion_grid(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reshape the heatmap for plotting as (`by`, row_no, true_label, counts, intensities).

    Both arrays have one element per predicted label, in the same label order as the rows.
    """
    cells = sort_array(collect_list(struct("column_no", "n", "intensity")))
    grouped = confusion_heatmap(counts, by).groupBy(*by, "row_no", "true_label")
    return grouped.agg(
        cells["n"].alias("counts"), cells["intensity"].alias("intensities")
    )


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return per-class metrics as (`by`, label, precision, recall, f1, support, hits)."""
    stacked = counts.selectExpr(
        *by,
        "stack(2, true_label, n, 0L, IF(true_label = predicted_label, n, 0L), predicted_label, 0L, n, 0L)"
        " AS (label, support, predicted, hits)",
    )
    totals = stacked.groupBy(*by, "label").agg(
        *(F.sum(name).alias(name) for name in ("support", "predicted", "hits"))
    )
    support = col("support")
    n_predicted = col("predicted")
    true_positives = col("hits")
    return totals.select(
        *by,
        "label",
        _safe_divide(true_positives, n_predicted).alias("precision"),
        _safe_divide(true_positives, support).alias("recall"),
        _safe_divide(2 * true_positives, n_predicted + support).alias("f1"),
        support,
        true_positives,
    )


def summary_aggregates() -> list[Column]:
    """Return a report's aggregate expressions: n, n_correct, accuracy, and `macro_` and `weighted_` averages."""
    expressions = [
        "sum(support) AS n",
        "sum(hits) AS n_correct",
        "try_divide(sum(hits), sum(support)) AS accuracy",
        *(f"avg({metric}) AS macro_{metric}" for metric in METRICS),
        *(
            f"try_divide(sum({metric} * support), sum(support)) AS weighted_{metric}"
            for metric in METRICS
        ),
    ]
    return [expr(expression) for expression in expressions]


def summarize(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `summary_aggregates` for each group with at least one evaluated row."""
    return report.groupBy(*by).agg(*summary_aggregates()).filter("n > 0")


def report_averages(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the macro and support-weighted averages as (`by`, average, precision, recall, f1, support)."""
    return _summary_rows(report, by, _average_rows()).withColumnRenamed(
        "entry", "average"
    )


def full_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return (`by`, entry, precision, recall, f1, support) for each label, 'accuracy' and both averages."""
    report = classification_report(counts, by)
    label_rows = report.select(
        *by, col("label").cast("string").alias("entry"), *METRICS, "support"
    )
    return label_rows.union(
        _summary_rows(
            report, by, {"accuracy": ["accuracy"] * len(METRICS), **_average_rows()}
        )
    )


def _average_rows() -> dict[str, list[str]]:
    return {
        name: [f"{prefix}_{metric}" for metric in METRICS]
        for name, prefix in AVERAGES.items()
    }


def _summary_rows(
    report: DataFrame, by: Sequence[str], entries: dict[str, list[str]]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{entry}', {', '.join(columns)}" for entry, columns in entries.items()
    )
    stack_expr = f"stack({len(entries)}, {stack_args}) AS (entry, {', '.join(METRICS)})"
    return summarize(report, by).selectExpr(*by, stack_expr, "n AS support")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
