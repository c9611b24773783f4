import logging
import math

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, expr, when

from classmill import frames
from classmill.errors import DataError
from classmill.frames import create_local_df
from classmill.model import Classifier, Scaler
from classmill.operators.prediction import predict
from classmill.training import (
    Candidate,
    fit_candidates,
    fit_logistic_regression,
    fit_per_group,
    fitting,
    newton,
)
from classmill.training.groups import group_coefficients
from tests.brute_force import objective_and_gradient, solve, standardized
from tests.sql_support import assert_same_rows

FEATURE_NAMES = ["x.1", "x (2)"]
IDENTITY_SCALER = Scaler.identity(FEATURE_NAMES)
POINTS = np.array(
    [
        (1, 1),
        (2, 1),
        (1, 2),
        (3, 3),
        (5, 1),
        (6, 2),
        (5, 3),
        (3, 2),
        (2, 6),
        (3, 5),
        (4, 6),
        (4, 4),
    ]
)
LABELS = np.repeat([-1, 2, 10], 4)


def make_training_df(spark, x, y, n_partitions=3):
    rows = [
        (i, *values, label)
        for i, (values, label) in enumerate(zip(x.tolist(), y.tolist()))
    ]
    return create_local_df(
        spark, rows, "id bigint, `x.1` double, `x (2)` double, y bigint"
    ).coalesce(n_partitions)


def make_blobs(n_rows, spread=1.0):
    rng = np.random.default_rng(3)
    y = rng.choice(3, n_rows, p=[0.6, 0.38, 0.02])
    return rng.normal(np.array([(0, 0), (2, 1), (0, 3)])[y], spread), y


@pytest.mark.parametrize("solver", ["newton", "lbfgs"])
def test_multiclass_and_binary_fits_match_known_coefficients(spark, solver):
    candidates = [
        Candidate(IDENTITY_SCALER),
        Candidate(IDENTITY_SCALER, cohorts={0, 1}),
        Candidate(IDENTITY_SCALER, cohorts={2}),
    ]
    multiclass_fit, binary_fit, single_class_fit = fit_candidates(
        make_training_df(spark, POINTS, LABELS),
        "y",
        candidates,
        expr("id div 4"),
        solver=solver,
    )
    expected = [
        [-0.761733, -0.407068, 3.810717],
        [0.735036, -0.619303, -0.444012],
        [0.026697, 1.026371, -3.366705],
    ]
    assert multiclass_fit.model.matrix == pytest.approx(np.array(expected), abs=1e-5)
    assert binary_fit.model.matrix == pytest.approx(
        np.array([[0, 0, 0], [1.128964, -0.095678, -3.395973]]), abs=1e-5
    )
    assert (
        binary_fit.model.classes,
        single_class_fit.model,
        single_class_fit.class_counts,
    ) == ((-1, 2), None, {10: 4})
    predictions = predict(
        multiclass_fit.model, make_training_df(spark, POINTS, LABELS)
    ).collect()
    assert {
        row.id: row.prediction for row in predictions if row.prediction != row.y
    } == {7: -1}


@pytest.mark.parametrize("solver", ["newton", "lbfgs"])
def test_sample_weights_are_equivalent_to_repeated_rows(spark, solver):
    df = make_training_df(spark, POINTS, LABELS).withColumn("copies", col("id") + 1)
    (fit,) = fit_candidates(
        df, "y", [Candidate(IDENTITY_SCALER, c=0.3)], weight="copies", solver=solver
    )
    repeat_counts = np.arange(1, 13)
    assert fit.n_rows == repeat_counts.sum()
    expected = solve(
        POINTS.repeat(repeat_counts, axis=0), LABELS.repeat(repeat_counts), c=0.3
    )
    assert fit.model.matrix == pytest.approx(expected.matrix, abs=1e-4)


def test_fit_converges_within_four_passes(spark, caplog):
    with caplog.at_level(logging.INFO, "classmill.training"):
        fit_logistic_regression(
            make_training_df(spark, *make_blobs(40_000)), IDENTITY_SCALER, "y"
        )
    assert caplog.records[-1].args[-1] <= 4


@pytest.mark.parametrize("spread", [1.0, 0.05], ids=["overlapping", "separable"])
def test_partitioning_by_label_does_not_change_optimum(spark, spread):
    x, y = make_blobs(3_000, spread)
    fit = fit_logistic_regression(
        make_training_df(spark, x, y).repartitionByRange(6, "y", "`x.1`"),
        IDENTITY_SCALER,
        "y",
    )
    assert fit.model.matrix == pytest.approx(solve(x, y).matrix, abs=1e-5)


@pytest.mark.parametrize("outlier, label", [(1e6, 1), (1e6, 0), (1e12, 1), (-1e9, 2)])
def test_unscaled_outlier_does_not_cause_premature_convergence(spark, outlier, label):
    x, y = make_blobs(500)
    x[0], y[0] = (outlier, 0.0), label
    matrix = fit_logistic_regression(
        make_training_df(spark, x, y), IDENTITY_SCALER, "y"
    ).model.matrix
    objective, _ = objective_and_gradient(matrix, x, y)
    for index in np.ndindex(matrix.shape):
        for delta in (1e-4, -1e-4):
            perturbed = matrix.copy()
            perturbed[index] += delta
            assert objective_and_gradient(perturbed, x, y)[0] >= objective - 1e-7


@pytest.mark.parametrize("label", [0, 1, 2])
@pytest.mark.parametrize("outlier", [1e12, 1e20, 3.4e38])
def test_fit_finds_best_model_that_classifies_extreme_outlier_correctly(
    spark, caplog, outlier, label
):
    x, y = make_blobs(2_000)
    with caplog.at_level(logging.INFO, "classmill.training"):
        fit = fit_logistic_regression(
            make_training_df(spark, np.vstack([x, (outlier, 1)]), np.append(y, label)),
            IDENTITY_SCALER,
            "y",
        )
    assert fit.n_rows == 2_001 and caplog.records[-1].args[-1] <= 30

    # KKT conditions: the gradient over the other rows is nonzero only where the outlier constrains two weights to be equal.
    _, gradient = objective_and_gradient(fit.model.matrix, x, y)
    margins = fit.model.matrix[label, 0] - fit.model.matrix[:, 0]
    tied_classes = np.flatnonzero(margins < 1e-5)
    assert (
        np.delete(margins, label).min() > 0
        and (gradient[tied_classes[tied_classes != label], 0] < 0).all()
    )
    gradient[tied_classes, 0] = gradient[tied_classes, 0].sum()
    assert np.abs(gradient).max() < 1e-3


def test_extreme_outliers_with_different_labels_force_equal_coefficients(spark):
    x, y = make_blobs(2_000)
    df = make_training_df(
        spark, np.vstack([x, (1e20, 1), (1e300, 0)]), np.append(y, (1, 2))
    )
    weights = fit_logistic_regression(df, IDENTITY_SCALER, "y").model.matrix[:, 0]
    assert weights[0] < weights[1] == pytest.approx(weights[2], abs=1e-5)


def test_unsupported_fit_raises_instead_of_switching_solver(spark, monkeypatch):
    df = make_training_df(spark, POINTS, LABELS)
    with pytest.raises(ValueError, match="cannot continue"):
        fit_logistic_regression(
            df,
            IDENTITY_SCALER,
            "y",
            start=fit_logistic_regression(df, IDENTITY_SCALER, "y").model,
            solver="lbfgs",
        )
    monkeypatch.setattr(newton, "MAX_COEFFICIENTS", 5)
    with pytest.raises(DataError, match="choose the solver 'lbfgs'"):
        fit_logistic_regression(df, IDENTITY_SCALER, "y")


def test_newton_solver_converges_on_small_degenerate_problems():
    rng = np.random.default_rng(11)
    for _ in range(300):
        y = np.unique(
            [0, 9, *rng.integers(5, size=int(10 ** rng.uniform(0, 3)))],
            return_inverse=True,
        )[1]
        x = rng.normal(
            rng.normal(0, rng.choice([0, 1, 5]), (6, 4))[y], rng.choice([0.01, 0.5])
        )
        x[:, 0] = rng.choice([0, 10]) * x[:, 1]
        x[rng.integers(len(y)), 2] *= rng.choice([1, 1_000])
        x = standardized(x)
        rows = newton.Rows.standardized(
            x.T, np.zeros(4), np.ones(4), y, np.ones(len(y))
        )
        result = newton.minimize(
            rows, rng.normal(0, rng.choice([0, 3]), (y.max(), 5)), c=1.0
        )
        assert result.done
        assert newton.to_matrix(result.trial) == pytest.approx(
            solve(x, y).matrix, abs=1e-4
        )


def test_cached_blocks_evicted_between_passes_are_recomputed(spark, monkeypatch):
    def evict_blocks_then_sum(*args, **kwargs):
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master().removeRdd(
                rdd_id, True
            )
            evicted_rdd_ids.append(rdd_id)
        return original_sum_over(*args, **kwargs)

    evicted_rdd_ids = []
    original_sum_over = fitting._sum_over
    monkeypatch.setattr(fitting, "_sum_over", evict_blocks_then_sum)
    x, y = make_blobs(3_000)
    fit = fit_logistic_regression(
        make_training_df(spark, x, y).repartition(5), IDENTITY_SCALER, "y"
    )
    assert evicted_rdd_ids and not spark.sparkContext._jsc.getPersistentRDDs()
    assert fit.model.matrix == pytest.approx(solve(x, y).matrix, abs=1e-5)


def test_poor_warm_start_does_not_change_optimum(spark):
    mismatched_scaler = Scaler(tuple(FEATURE_NAMES), (9.0, -9.0), (0.1, 3.0))
    initial_model = Classifier(
        mismatched_scaler, (2, 77), ((500.0, -80.0), (0.0, 1.0)), (40.0, 0.0)
    )
    fit = fit_logistic_regression(
        make_training_df(spark, POINTS, LABELS),
        IDENTITY_SCALER,
        "y",
        start=initial_model,
    )
    assert fit.model.matrix == pytest.approx(solve(POINTS, LABELS).matrix, abs=1e-6)


@pytest.mark.parametrize("row", [(None, 1), (math.nan, 1), (math.inf, 1), (1.0, None)])
def test_rejects_rows_with_null_or_non_finite_values(spark, row):
    df = create_local_df(spark, [(0.0, 0), (1.0, 1), row], "x double, y bigint")
    with pytest.raises(DataError, match="a label and finite features"):
        fit_logistic_regression(df, Scaler.identity(["x"]), "y")


@pytest.mark.parametrize(
    "key, shard_rows, broadcast",
    [("id", 50_000, True), ("id", 100, True), ("y", 100, True), ("id", 100, False)],
    ids=["whole groups", "shards", "some empty shards", "salted joins"],
)
def test_fit_per_group_finds_optimum_for_any_group_size(
    spark, monkeypatch, key, shard_rows, broadcast
):
    if not broadcast:
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    x, y = make_blobs(1_500)
    y[1_000:1_300] = np.minimum(y[1_000:1_300], 1)
    y[1_380:] = 7
    bounds = {
        "hot": (0, 1_000),
        "two classes": (1_000, 1_300),
        "small": (1_300, 1_380),
        "one class": (1_380, 1_500),
    }
    site = coalesce(*(when(col("id") < end, name) for name, (_, end) in bounds.items()))
    df = make_training_df(spark, x, y).withColumn("site", site)
    models_df, skipped_df = fit_per_group(
        df, [key], "site", FEATURE_NAMES, "y", shard_rows=shard_rows
    )

    expected = [
        (name, *coefficient, end - start)
        for name, (start, end) in list(bounds.items())[:3]
        for coefficient in solve(standardized(x[start:end]), y[start:end]).coefficients(
            FEATURE_NAMES
        )
    ]
    assert_same_rows(
        group_coefficients(models_df, "site", FEATURE_NAMES).collect(), expected, 1e-5
    )
    assert skipped_df.collect() == [("one class", 120, [7])]
