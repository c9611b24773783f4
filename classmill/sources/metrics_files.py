"""Metrics text files: an `Accuracy: <value>` line, followed by the full report as one JSON object.

A single evaluation produces one file. Grouped reports share files to avoid the small files problem.
In that case, each two-line report is preceded by a `<key>: <value>` line and followed by a blank
line.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    expr,
    format_string,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    to_json,
)

from classmill.frames import run_concurrently
from classmill.operators.metrics import (
    AVERAGES,
    classification_report,
    confusion_heatmap,
    summary_aggregates,
)
from classmill.storage import store

ACCURACY_PREFIX = "Accuracy: "
_RECORD_SEPARATOR = "\n\n"

# The keys of an entry in the JSON report.
METRIC_KEYS = ("precision", "recall", "f1-score", "support")


def write_evaluation(
    counts_df: DataFrame, folder: str, key: str | None = None
) -> DataFrame:
    """Write the confusion counts, metrics text and heatmap; return the stored counts.

    The scored rows are scanned once to materialise the counts. All other outputs derive from those.
    """
    stored_df = store(counts_df, f"{folder}/confusion_counts")
    if key is None:
        # A single confusion matrix is small regardless of input size, so use one partition to avoid shuffles.
        stored_df = stored_df.coalesce(1)
    run_concurrently(
        counts_df.sparkSession,
        lambda: write_metrics(stored_df, f"{folder}/metrics", key),
        lambda: confusion_heatmap(stored_df, [key] if key else []).write.parquet(
            f"{folder}/confusion_matrix"
        ),
    )
    return stored_df


def read_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the confusion counts that `write_evaluation` wrote to `folder`."""
    return spark.read.parquet(f"{folder}/confusion_counts")


def write_metrics(counts_df: DataFrame, path: str, key: str | None = None) -> None:
    """Write metrics text computed from confusion counts, optionally grouped by the integer column `key`."""
    group_columns = [key] if key else []
    entry = _json_member(
        col("label").cast("string"),
        _metrics_struct("precision", "recall", "f1", "support"),
    )
    entries = sort_array(collect_list(struct("label", entry.alias("text"))))["text"]
    summary_df = (
        classification_report(counts_df, group_columns)
        .groupBy(*group_columns)
        .agg(entries.alias("entries"), *summary_aggregates())
    )
    averages = [
        _json_member(
            lit(name),
            _metrics_struct(
                f"{prefix}_precision", f"{prefix}_recall", f"{prefix}_f1", "n"
            ),
        )
        for name, prefix in AVERAGES.items()
    ]
    members = concat_ws(
        ",", "entries", _json_member(lit("accuracy"), col("accuracy")), *averages
    )
    lines = [
        format_string(f"{ACCURACY_PREFIX}%s", "accuracy"),
        format_string("{%s}", members),
    ]
    header = [concat(lit(f"{key}: "), col(key).cast("string"))] if key else []
    records_df = summary_df.filter("n > 0").select(concat_ws("\n", *header, *lines))
    records_df.write.text(path, lineSep=_RECORD_SEPARATOR if key else "\n")


def read_metrics(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    """Read stored reports as ([key], entry, metric, value). The `accuracy` value comes from the accuracy line."""
    group_columns = [key] if key else []
    records_df = spark.read.text(path, lineSep=_RECORD_SEPARATOR).select(
        split("value", "\n").alias("lines")
    )
    reports_df = records_df.selectExpr(
        *(
            f"bigint(substring_index(lines[0], ' ', -1)) AS {name}"
            for name in group_columns
        ),
        f"double(substring_index(lines[{len(group_columns)}], ' ', -1)) AS accuracy",
        f"explode(from_json(lines[{len(group_columns) + 1}], 'map<string, string>')) AS (entry, json)",
    )
    metrics_sql = "IF(startswith(json, '{'), from_json(json, 'map<string, double>'), map(entry, accuracy))"
    return reports_df.selectExpr(
        *group_columns, "entry", f"explode({metrics_sql}) AS (metric, value)"
    )


def _metrics_struct(*columns: str) -> Column:
    return expr(
        f"struct({', '.join(f'{name} AS `{key}`' for name, key in zip(columns, METRIC_KEYS))})"
    )


def _json_member(name: Column, value: Column) -> Column:
    """Serialise a `"name":value` JSON member. Report members have mixed types, so a map column cannot hold them."""
    return regexp_replace(to_json(create_map(name, value)), r"^\{|\}$", "")
