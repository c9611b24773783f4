import json
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from classmill.frames import create_local_df
from classmill.model import Classifier, Scaler
from classmill.operators.comparison import evaluate_models
from classmill.operators.prediction import predict
from classmill.operators.requests import (
    Routes,
    score_deduplicated_requests,
    validate_requests,
)
from classmill.sources.ml_export import to_pipeline_model
from tests.awkward_tables import BODIES_BY_ERROR
from tests.brute_force import Solution

SCALER = Scaler(("a", "b"), (1.0, -1.0), (0.25, 2.0))
MODEL = Classifier(
    SCALER, (-1, 2, 10), ((-3.0, 1.0), (0.0, 0.0), (3.0, -1.0)), (0.0, 0.5, 0.0)
)
NEAR_MAX_DOUBLE = 1.7e308


def collect_predictions(spark, samples, model=MODEL):
    df = create_local_df(spark, samples, "a double, b double")
    return (
        predict(model, df, ["prediction", "probability", "probabilities"])
        .drop("a", "b")
        .collect()
    )


def test_null_or_non_finite_features_yield_null_predictions(spark):
    rows = collect_predictions(spark, [(None, 1.0), (1.0, math.nan), (-math.inf, 1.0)])
    assert [row[:2] for row in rows] == [(None, None)] * 3


def test_overflowing_scores_yield_valid_probabilities(spark):
    assert collect_predictions(
        spark,
        [
            (NEAR_MAX_DOUBLE, NEAR_MAX_DOUBLE),
            (-NEAR_MAX_DOUBLE, -NEAR_MAX_DOUBLE),
            (1e6, 0.0),
        ],
    ) == [
        (10, 1.0, [0.0, 0.0, 1.0]),
        (-1, 1.0, [1.0, 0.0, 0.0]),
        (10, 1.0, [0.0, 0.0, 1.0]),
    ]


def test_ties_resolve_to_lowest_class(spark):
    tied_model = Classifier(
        SCALER,
        ("it's", "x\\${y}", "z"),
        ((1.0, 1.0), (2.0, 1.0), (2.0, 1.0)),
        (0.0, 0.0, 0.0),
    )
    assert [
        row.prediction
        for row in collect_predictions(spark, [(1.0, 5.0), (9.0, 5.0)], tied_model)
    ] == ["it's", "x\\${y}"]


def test_multi_model_evaluation_matches_individual_predictions(spark):
    models = [MODEL, Classifier(SCALER, (2, 6), ((0.7, 0.1), (0.7, 0.1)), (0.3, 0.3))]
    samples = [
        (0.0, 0.0, -1),
        (2.0, 1.0, 2),
        (NEAR_MAX_DOUBLE, NEAR_MAX_DOUBLE, 10),
        (-NEAR_MAX_DOUBLE, NEAR_MAX_DOUBLE, 2),
        (1.0, -1.0, 2),
        (1.0, 1.0, 77),
    ]
    df = create_local_df(
        spark,
        [*samples, (math.inf, 0.0, 2), (1.0, 1.0, None)],
        "a double, b double, y int",
    )
    for model, metrics in zip(models, evaluate_models(models, df, "y")):
        scored = list(
            zip(
                collect_predictions(spark, [sample[:2] for sample in samples], model),
                (sample[2] for sample in samples),
            )
        )
        true_class_probs = [
            dict(zip(model.classes, row.probabilities)).get(label, 0)
            for row, label in scored
        ]
        assert metrics[:2] == (
            len(samples),
            sum(row.prediction == label for row, label in scored),
        )
        assert metrics.log_loss == pytest.approx(
            -np.log(np.maximum(true_class_probs, 1e-15)).mean()
        )


def test_model_with_no_assigned_rows_has_null_metrics(spark):
    df = create_local_df(
        spark,
        [(9.0, 0.0, 10, 1), (9.0, 0.0, 2, None)],
        "a double, b double, y bigint, choice int",
    )
    unused, used = evaluate_models([MODEL, MODEL], df, "y", col("choice"))
    assert (unused.n, unused.accuracy, unused.log_loss, used.n, used.accuracy) == (
        0,
        None,
        None,
        1,
        1.0,
    )


def test_exported_pipeline_preserves_predictions_after_save_and_load(spark, tmp_path):
    model = Classifier(SCALER, ("${x}", "it's", "ñ\\"), MODEL.weights, MODEL.intercepts)
    df = create_local_df(
        spark,
        [(0.0, 0.0), (1.0, -1.0), (NEAR_MAX_DOUBLE, 1.0), (None, 1.0)],
        "a double, b double",
    )
    to_pipeline_model(model).save(f"{tmp_path}/model")
    restored = PipelineModel.load(f"{tmp_path}/model")
    assert (
        restored.transform(df).collect()
        == predict(model, df, ["prediction", "probability"]).collect()
    )


@pytest.mark.parametrize("n_features, n_classes", [(30, 9), (400, 12)])
def test_wide_models_match_reference_predictions(spark, n_features, n_classes):
    rng = np.random.default_rng(1)
    feature_cols = [f"x{j}" for j in range(n_features)]
    matrix = rng.normal(size=(n_classes, n_features + 1)) / 10
    x = rng.normal(size=(20, n_features))
    model = Classifier.from_matrix(
        Scaler.identity(feature_cols), range(n_classes), matrix
    )
    df = create_local_df(
        spark,
        [*x.tolist(), [None] * n_features],
        ", ".join(f"{name} double" for name in feature_cols),
    )
    *result, null_row = (
        predict(model, df, ["prediction", "probabilities"])
        .drop(*feature_cols)
        .collect()
    )
    expected = Solution(np.arange(n_classes), matrix)
    assert [row.prediction for row in result] == list(expected.predict(x))
    assert np.array([row.probabilities for row in result]) == pytest.approx(
        expected.probabilities(x), abs=1e-12
    )
    assert null_row.prediction is None


def test_rescaling_model_preserves_probabilities(spark):
    samples = [(0.3, 2.0), (1.2, -4.0)]
    rescaled_model = MODEL.rescaled(Scaler(("b", "a"), (7.0, 8.0), (3.0, 0.1)))
    for before, after in zip(
        collect_predictions(spark, samples),
        collect_predictions(spark, samples, rescaled_model),
    ):
        assert after.probabilities == pytest.approx(before.probabilities)


def test_validate_requests_returns_expected_error_for_each_body(spark):
    cases = [
        (body, error) for error, bodies in BODIES_BY_ERROR.items() for body in bodies
    ]
    validated = validate_requests(
        create_local_df(spark, [case[:1] for case in cases], "body string"), 4
    ).collect()
    assert [(row.body, row.error) for row in validated] == cases
    assert all((row.instances is None) == (row.error is not None) for row in validated)


def test_response_lists_predictions_in_instance_order(spark):
    instances = [
        [9, 0],
        [1, -1],
        [-9, 0],
        [NEAR_MAX_DOUBLE, NEAR_MAX_DOUBLE],
        [1, -1],
        [-NEAR_MAX_DOUBLE, -NEAR_MAX_DOUBLE],
    ]
    request = (7, "s", json.dumps({"instances": instances}))
    requests_df = create_local_df(
        spark, [request] * 3, "request_id bigint, service_name string, body string"
    )
    binary_model = Classifier(SCALER, (5, 6), ((0.0, 0.0), (1.0, 1.0)), (0.0, 0.0))
    responses_df = score_deduplicated_requests(
        requests_df, Routes.of(spark, {"other": binary_model, "s": MODEL})
    )
    assert responses_df.collect() == [
        (7, "s", 1, '{"predictions":[10,2,-1,10,2,-1]}', None)
    ]
