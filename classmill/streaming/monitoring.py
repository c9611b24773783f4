"""Streaming jobs that maintain running metrics in a table. Each batch writes only the rows it changed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from classmill.frames import create_local_df
from classmill.functions.calendar import utc_day, utc_hour
from classmill.functions.moments import mean_sql, scale_sql
from classmill.functions.sql import column
from classmill.functions.values import all_finite
from classmill.model import Classifier
from classmill.operators.features import unpivot_features
from classmill.operators.metrics import accuracy, confusion_counts
from classmill.operators.pairing import latest_per_key
from classmill.operators.prediction import predict
from classmill.operators.requests import validate_requests
from classmill.sources.stored_tables import DailyTable, KeyedTable
from classmill.streaming.runtime import (
    checkpoint_path,
    deduplicate_stream,
    is_next_load,
    load_each_batch,
    output_path,
)

LABEL_WINDOW = timedelta(weeks=1)


def confusion_table(spark: SparkSession, folder: str) -> KeyedTable:
    key_cols = ["classifier_id", "true_label", "predicted_label"]
    schema = "classifier_id bigint, true_label bigint, predicted_label bigint, n bigint"
    return KeyedTable(
        spark,
        output_path(folder),
        schema,
        lambda df: latest_per_key(df, key_cols, ["n"]),
    )


def track_confusion(pairs: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain each classifier's confusion matrix counts in `confusion_table`."""
    counts_df = confusion_counts(
        pairs, "true_label", "predicted_label", ["classifier_id"]
    )
    return _upsert_changes(
        counts_df, confusion_table(pairs.sparkSession, folder), folder
    )


def scaler_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "feature_name string, n_rows bigint, n_missing bigint, n bigint, mean double, scale double"
    return KeyedTable(
        spark,
        output_path(folder),
        schema,
        lambda df: latest_per_key(df, ["feature_name"], ["n_rows"]),
    )


def scaler_statistics(
    spark: SparkSession, features: Sequence[str], folder: str
) -> DataFrame:
    """Read `scaler_table`, adding a zero-count row for each feature that has no data yet."""
    table = scaler_table(spark, folder)
    defaults_df = create_local_df(
        spark, [(name, 0, 0, 0, None, None) for name in features], table.schema
    )
    return table.combine(table.read().union(defaults_df))


def track_scaler(
    df: DataFrame, features: Sequence[str], label: str, folder: str
) -> DataStreamWriter:
    """Maintain each feature's missing count, and its mean and scale over trainable rows, in `scaler_table`."""
    flagged_df = df.withColumn(
        "_trainable", all_finite(features) & column(label).isNotNull()
    )
    unpivoted_df = unpivot_features(
        flagged_df, ["_trainable"], features, "value"
    ).withColumn("x", expr("IF(_trainable, value, NULL)"))
    stats_df = unpivoted_df.groupBy("feature_name").agg(
        count("*").alias("n_rows"),
        expr("count_if(value IS NULL OR isnan(value))").alias("n_missing"),
        count("x").alias("n"),
        expr(mean_sql("x")).alias("mean"),
        expr(scale_sql("x")).alias("scale"),
    )
    return _upsert_changes(stats_df, scaler_table(df.sparkSession, folder), folder)


def request_health_table(spark: SparkSession, folder: str) -> KeyedTable:
    key_types = {"service_name": "string", "day": "date", "hour": "int"}
    return _totals_table(
        spark, folder, key_types, ["n_requests", "n_invalid", "n_instances"]
    )


def track_request_health(
    requests_df: DataFrame, n_features: int, folder: str
) -> DataStreamWriter:
    """Count requests, invalid bodies and instances per service and UTC hour in `request_health_table`."""
    # Reduce request bodies to counts before deduplicating, so only a few numbers per request are shuffled.
    metrics_df = validate_requests(requests_df, n_features).select(
        "request_id",
        "service_name",
        utc_day("received_at").alias("day"),
        utc_hour("received_at").alias("hour"),
        expr("1L AS n_requests"),
        expr("IF(error IS NULL, 0L, 1L) AS n_invalid"),
        expr("bigint(coalesce(array_size(instances), 0)) AS n_instances"),
    )
    table = request_health_table(requests_df.sparkSession, folder)
    return load_each_batch(
        deduplicate_stream(metrics_df, "request_id").drop("request_id"),
        table,
        table.upsert,
        folder,
    )


def daily_accuracy_table(spark: SparkSession, folder: str) -> KeyedTable:
    return _totals_table(spark, folder, {"day": "date"}, ["n", "n_correct"])


def track_delayed_accuracy(
    observations_df: DataFrame,
    identifications_df: DataFrame,
    model: Classifier,
    folder: str,
    window: timedelta = LABEL_WINDOW,
) -> DataStreamWriter:
    """Join predictions to labels assigned within `window`, and maintain the counts in `daily_accuracy_table`.

    Either side can arrive first and arbitrarily late, which rules out a watermark. A stream-stream
    join would then keep every row in state, with all labels for an observation in one task.
    Instead, events are appended to a history table, and each batch is joined to the days of history
    within `window` of its own. This is a batch join, so adaptive query execution can split skewed keys.
    """
    spark = observations_df.sparkSession
    predictions_df = predict(
        model, observations_df.filter(all_finite(model.features))
    ).selectExpr(
        "false AS is_label",
        "observation_id AS id",
        "observation_id",
        "observed_at AS time",
        "prediction AS class",
    )
    labels_df = identifications_df.filter("target IS NOT NULL").selectExpr(
        "true AS is_label",
        "identification_id AS id",
        "observation_id",
        "identified_at AS time",
        "target AS class",
    )
    events_df = predictions_df.unionByName(labels_df).withColumns(
        {"day": utc_day("time"), "time": unix_micros("time")}
    )
    history_table = DailyTable(
        spark, f"{folder}/arrivals", events_df.schema.toNullable().toDDL()
    )
    accuracy_table = daily_accuracy_table(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_next_load(history_table, batch_id):
            history_table.insert_absent(batch_df, ["is_label", "id"])
        if is_next_load(accuracy_table, batch_id):
            days = history_table.days_of(batch_id + 1)
            window_days = -(-window // timedelta(days=1))
            candidates_df = history_table.read(
                {
                    day + timedelta(days=offset)
                    for day in days
                    for offset in range(-window_days, window_days + 1)
                }
            )
            new_df = history_table.read(days).filter(col("load_no") > batch_id)
            matched_df = _join_new_arrivals(
                candidates_df.filter(col("load_no") <= batch_id),
                new_df,
                window // timedelta(microseconds=1),
            )
            accuracy_table.upsert(
                accuracy(matched_df, "label", "prediction", ["day"]).select(
                    *accuracy_table.schema.names
                )
            )

    return events_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path(folder)
    )


def _join_new_arrivals(
    existing_df: DataFrame, new_df: DataFrame, window_micros: int
) -> DataFrame:
    """Return the prediction-label pairs where at least one side comes from `new_df`."""
    # Adding a time bucket to the join key reduces skew when one observation has very many labels.
    bucket_micros = max(2 * window_micros, 1)

    def join_labels(predictions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        buckets_sql = f"explode(sequence(time div {bucket_micros}, (time + {window_micros}) div {bucket_micros})) AS period"
        left_df = predictions_df.filter("NOT is_label").selectExpr(
            "observation_id", buckets_sql, "day", "time", "class AS prediction"
        )
        right_df = labels_df.filter("is_label").selectExpr(
            "observation_id",
            f"time div {bucket_micros} AS period",
            "time AS label_time",
            "class AS label",
        )
        return left_df.join(right_df, ["observation_id", "period"]).filter(
            f"label_time - time BETWEEN 0 AND {window_micros}"
        )

    return join_labels(new_df, existing_df.union(new_df)).union(
        join_labels(existing_df, new_df)
    )


def _totals_table(
    spark: SparkSession,
    folder: str,
    key_types: dict[str, str],
    counter_cols: Sequence[str],
) -> KeyedTable:
    """Return a `KeyedTable` that sums `counter_cols` per key across loads."""
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {
            **key_types,
            **dict.fromkeys(counter_cols, "bigint"),
        }.items()
    )
    sum_exprs = [F.sum(name).alias(name) for name in counter_cols]
    return KeyedTable(
        spark,
        output_path(folder),
        schema,
        lambda df: df.groupBy(*key_types).agg(*sum_exprs),
    )


def _upsert_changes(
    aggregated_df: DataFrame, table: KeyedTable, folder: str
) -> DataStreamWriter:
    return load_each_batch(aggregated_df, table, table.upsert, folder).outputMode(
        "update"
    )
