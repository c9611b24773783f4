"""Join separately stored features and labels by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from classmill.errors import DataError
from classmill.functions.sql import column, quoted

PAIRED = "paired"


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `order_by`.

    Uses an aggregate rather than a window, so skewed keys are partially aggregated before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*key, *order_by)]
    latest = df.groupBy(*map(column, key)).agg(
        F.max(struct(*map(column, (*order_by, *value_columns)))).alias("_latest")
    )
    return latest.select(*map(quoted, key), "_latest.*").select(
        *map(quoted, df.columns)
    )


def attach_labels(
    features: DataFrame, labels: DataFrame, key: Sequence[str], strict: bool = False
) -> DataFrame:
    """Full outer join features and labels into one row per key, adding `n_labels` and `status`.

    The status is the first match among 'no_features', 'several_features', 'no_label',
    'several_labels' and 'paired'. Label columns are null unless the key is paired. With `strict`,
    any other status raises `DataError`. Both sides are aggregated to one row per key before the join,
    so duplicate keys cannot cause fan-out.
    """
    pairs = _with_status(
        _aggregate_by_key(features, key, "_n_features"),
        _aggregate_by_key(labels, key, "n_labels"),
        key,
    )
    if strict:
        unpaired_counts = dict(
            pairs.filter(col("status") != PAIRED).groupBy("status").count().collect()
        )
        if unpaired_counts:
            raise DataError(
                f"features and labels do not pair one to one: {unpaired_counts}"
            )
    return pairs


def attach_unique_labels(
    features: DataFrame, labels: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join like `attach_labels`, skipping the aggregation for tables whose keys are known to be unique."""
    row_count = lit(1).cast("bigint")
    return _with_status(
        features.withColumn("_n_features", row_count),
        labels.withColumn("n_labels", row_count),
        key,
    )


def _with_status(
    features: DataFrame, labels: DataFrame, key: Sequence[str]
) -> DataFrame:
    label_columns = [name for name in labels.columns if name not in (*key, "n_labels")]
    joined = features.join(labels, list(key), "full")
    status = (
        when(col("_n_features").isNull(), "no_features")
        .when(col("_n_features") > 1, "several_features")
        .when(col("n_labels").isNull(), "no_label")
        .when(col("n_labels") > 1, "several_labels")
        .otherwise(PAIRED)
    )
    return joined.withColumns(
        {
            "status": status,
            "n_labels": coalesce("n_labels", lit(0)),
            **{name: when(status == PAIRED, column(name)) for name in label_columns},
        }
    ).drop("_n_features")


def _aggregate_by_key(
    df: DataFrame, key: Sequence[str], count_column: str
) -> DataFrame:
    """Return each key's row count and its values, which are null if the key is duplicated."""
    values = [
        expr(f"IF(count(*) = 1, first({quoted(name)}), NULL)").alias(name)
        for name in df.columns
        if name not in key
    ]
    return df.groupBy(*map(column, key)).agg(count("*").alias(count_column), *values)
