"""Batch jobs that process logged scoring requests. Redelivered requests are deduplicated."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from classmill.functions.sql import double_sql
from classmill.functions.values import all_finite
from classmill.operators.estimates import approx_quantiles
from classmill.operators.features import feature_vector, unpivot_features
from classmill.operators.prediction import OVERFLOW_SCALE, predict_by_row
from classmill.operators.requests import score_deduplicated_requests, explode_instances
from classmill.plans.inputs import valid_requests, validated_requests
from classmill.plans.steps import resolve_job_folder
from classmill.sources.catalog import Catalog
from classmill.sources.tables import FEATURES, read_table
from classmill.storage import store

PERCENTS = (1, 25, 50, 75, 99)

# Sums of squares could overflow above this threshold, so larger z-scores are first scaled down by a power of two.
_LARGE_Z = 2.0**400


def parse_instances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode valid requests into one row of named features per instance, and quarantine invalid requests."""
    folder = resolve_job_folder(spark, output_dir, "parse_instances")
    return explode_instances(
        valid_requests(spark, data_dir, folder), FEATURES, ["request_id"]
    )


def score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each request with its service's model; write and return the responses, including errors."""
    folder = resolve_job_folder(spark, output_dir, "score_requests")
    requests = read_table(spark, data_dir, "scoring_requests").drop("received_at")
    responses = score_deduplicated_requests(
        requests, Catalog.read(spark, data_dir).routes()
    )
    return store(responses, f"{folder}/responses").drop("model_id")


def shadow_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service's predictions with those of the latest version in its model family.

    Returns instance counts by served class and candidate class.
    """
    upgrades, max_classes, _ = Catalog.read(spark, data_dir).upgrades()
    scored = _load_instances(spark, data_dir).join(upgrades, "service_name")
    for model_col, output_col in (
        ("model", "served_class"),
        ("candidate", "candidate_class"),
    ):
        scored = predict_by_row(scored, FEATURES, model_col, max_classes).withColumn(
            output_col, _predicted_class()
        )
    candidate_id = col("candidate_id").alias("candidate_model_id")
    return scored.groupBy(
        "service_name", "served_class", "candidate_class", candidate_id
    ).agg(count("*").alias("n"))


def replay_requests_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with the latest version in its model family as of `received_at`."""
    route_history, max_classes, _ = Catalog.read(spark, data_dir).routes_over_time()
    as_of_condition = "valid_from <= received_at AND (valid_until IS NULL OR received_at < valid_until)"
    requests = validated_requests(spark, data_dir, "service_name", "received_at")
    routed = requests.join(route_history, "service_name").filter(as_of_condition)
    instances = explode_instances(routed, FEATURES, ["request_id", "model_id", "model"])
    scored = predict_by_row(instances, FEATURES, "model", max_classes)
    return scored.select(
        "request_id", "instance_no", "model_id", _predicted_class().alias("prediction")
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score mean and standard deviation per service and feature, using the served model's scaler.

    Expect about 0 and 1 for healthy traffic. Other values suggest drift, wrong units or already scaled input.
    """
    routed = _load_instances(spark, data_dir).join(
        Catalog.read(spark, data_dir).routes().table, "service_name"
    )
    values = routed.select(
        "service_name",
        "model",
        posexplode(feature_vector(FEATURES)).alias("feature_no", "x"),
    )
    centred = "(x - model.means[feature_no])"
    scale = "model.scales[feature_no]"
    z_scores = values.withColumns(
        {
            "z": expr(f"{centred} / {scale}"),
            "damped": expr(f"{centred} * {double_sql(OVERFLOW_SCALE)} / {scale}"),
        }
    )

    def aggregate_safely(agg_fn: Callable[[str], Column]) -> Column:
        return when(
            F.max(F.abs("z")) > _LARGE_Z, agg_fn("damped") / OVERFLOW_SCALE
        ).otherwise(agg_fn("z"))

    stats = z_scores.groupBy("service_name", "feature_no").agg(
        count("*").alias("n"),
        aggregate_safely(avg).alias("mean_z"),
        aggregate_safely(stddev_pop).alias("std_z"),
    )
    feature_name = get(lit(list(FEATURES)), "feature_no").alias("feature_name")
    return stats.select("service_name", feature_name, "n", "mean_z", "std_z")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles per feature for the 'training' specimens and the 'serving' requests."""
    datasets = {
        "training": read_table(spark, data_dir, "specimens").select(*FEATURES),
        "serving": explode_instances(
            validated_requests(spark, data_dir), FEATURES, []
        ).select(*FEATURES),
    }
    training, serving = (
        df.withColumn("dataset", lit(name)) for name, df in datasets.items()
    )
    values = unpivot_features(
        training.union(serving), ["dataset"], FEATURES, "value"
    ).filter(all_finite(["value"]))
    return approx_quantiles(values, "value", PERCENTS, ["dataset", "feature_name"])


def _load_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_instances(
        validated_requests(spark, data_dir, "service_name"), FEATURES, ["service_name"]
    )


def _predicted_class() -> Column:
    """Cast the prediction to bigint: routes encode classes as JSON text, but `model_versions` uses integers."""
    return col("prediction").cast("bigint")
