"""Check physical query plans for scalability regressions."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from classmill import frames
from classmill.operators.estimates import POINTS_PER_SKETCH, sketch_distribution
from classmill.plans import (
    datasets,
    evaluation,
    preparation,
    quality,
    reports,
    scoring,
    serving,
    streams,
    uploads,
)
from classmill.streaming.runtime import session_settings
from tests.sql_support import executed_plans, get_query_plan


@pytest.mark.parametrize(
    "job, max_shuffles",
    [
        (quality.drop_missing_rows, 0),
        (quality.has_missing_by_site_day, 1),
        (datasets.assemble_features, 0),
        (datasets.encode_labels, 0),
        (datasets.attach_labels, 3),
        (preparation.train_test_split, 0),
        (preparation.stable_approx_split, 0),
        (preparation.preprocess_scale_on_train, 0),
        (preparation.apply_stored_scaler, 1),
        (uploads.infer_csv_schema, 2),
        (uploads.pair_csv_by_position, 4),
        (scoring.predict_probabilities, 1),
        (reports.classification_report, 2),
        (reports.confusion_matrix, 5),
        (evaluation.compare_model_versions, 4),
        (evaluation.most_confident_errors, 1),
        (serving.replay_requests_by_version, 1),
        (serving.shadow_score_requests, 2),
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_extra_shuffles(
    spark, sample_dir, job, max_shuffles
):
    plan = get_query_plan(job(spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan
    )
    assert len(re.findall(r"\bExchange ", plan)) <= max_shuffles


@pytest.mark.parametrize(
    "job",
    [
        serving.shadow_score_requests,
        serving.replay_requests_by_version,
        serving.request_feature_drift,
        serving.approx_feature_quantiles,
    ],
)
def test_request_body_is_parsed_once(spark, sample_dir, job):
    assert get_query_plan(job(spark, sample_dir), "formatted").count("from_json(") == 1


def test_most_confident_errors_prunes_columns_and_pushes_down_limit_and_filters(
    spark, sample_dir
):
    plan = get_query_plan(evaluation.most_confident_errors(spark, sample_dir))
    assert re.search("Exchange .*WindowGroupLimit .*Partial", plan, re.DOTALL)
    assert "PushedFilters: [IsNotNull(sepal_length)" in plan
    assert "site_id" not in plan


@pytest.mark.parametrize("job", [serving.score_requests, streams.serve_request_stream])
def test_request_bodies_are_not_shuffled_or_sent_to_python_workers(
    spark, sample_dir, job
):
    with executed_plans(spark) as plans:
        job(spark, sample_dir)
    scoring_plans = [plan for plan in plans if "from_json(" in plan]
    assert scoring_plans and not any(re.search("Python|Arrow", plan) for plan in plans)
    for plan in scoring_plans:
        shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
        assert shuffle_inputs and not any(
            "body#" in columns or "instances#" in columns for columns in shuffle_inputs
        )
        assert re.search(
            r"Exchange \(\d+\)\n.*HashAggregate", plan
        ), "copies are combined before the shuffle"


def test_salted_join_distributes_skewed_key_when_broadcast_is_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    skewed_df = spark.range(8_000).withColumn("key", lit(0))
    lookup_df = spark.range(3).select(col("id").cast("int").alias("key"))
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, conf_overrides):
        joined_df = frames.salted_join(
            skewed_df, lookup_df, "key", skewed_df.id % 64, lit(64)
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 2_500


def test_sketches_merge_in_groups_of_about_sqrt_partition_count(spark):
    points_df = sketch_distribution(spark.range(6_400, numPartitions=64), "id", [])
    assert dict(points_df.groupBy("weight").count().collect()) == dict.fromkeys(
        range(100, 1_600, 200), POINTS_PER_SKETCH
    )
