"""Tests that every training job matches a brute-force reference fit on sample and edge-case tables."""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest

from classmill.errors import DataError
from classmill.plans import end_to_end, experiments, models, streams, uploads
from classmill.plans.evaluation_sql import LABELLED_OBSERVATIONS
from classmill.plans.inputs_sql import (
    COMPLETE_SCAN_READINGS,
    COMPLETE_SPECIMENS,
    LATEST_MODEL,
    USABLE_LABELLED_LINES,
)
from classmill.plans.serving_sql import PARSE_INSTANCES
from classmill.plans.uploads_sql import USABLE_PAIRS
from classmill.sources.catalog import StoredCatalog
from classmill.sources.model_store import list_versions, load_model, read_model_uri
from classmill.sources.tables import FEATURES
from tests import brute_force
from tests.awkward_tables import START, make_edge_case_tables, write_tables
from tests.brute_force import Solution, solve, standardized
from tests.sql_support import assert_same_rows, table_to_rows, run_sql

FEATURE_NAMES = list(FEATURES)
TOLERANCE = 2e-5


class Shuffled(NamedTuple):
    """Complete rows in seeded shuffle order, with the first 20% held out as the test set."""

    table: pd.DataFrame
    raw: np.ndarray
    x: np.ndarray
    y: np.ndarray
    train: slice
    test: slice

    @classmethod
    def of(cls, pdf: pd.DataFrame, key_col: str, feature_cols: list[str]) -> "Shuffled":
        pdf = brute_force.shuffle_by_key(pdf, key_col)
        x_raw = pdf[feature_cols].to_numpy()
        n_test = -(-len(pdf) // 5)
        return cls(
            pdf,
            x_raw,
            standardized(x_raw),
            pdf["target"].to_numpy(),
            slice(n_test, None),
            slice(n_test),
        )

    def fit(self, c: float = 1.0) -> Solution:
        return solve(self.x[self.train], self.y[self.train], c)

    def holdout_predictions(self, key_col: str) -> list[tuple]:
        model, x = self.fit(), self.x[self.test]
        columns = (
            self.table[key_col][self.test],
            self.y[self.test],
            model.predict(x),
            model.probabilities(x).max(axis=1),
        )
        return list(zip(*(column.tolist() for column in columns)))


@pytest.fixture(scope="module")
def specimens(data_dir):
    return Shuffled.of(
        run_sql(data_dir, COMPLETE_SPECIMENS).to_pandas(), "specimen_id", FEATURE_NAMES
    )


@pytest.fixture(scope="module")
def scans(data_dir):
    readings = run_sql(data_dir, COMPLETE_SCAN_READINGS).to_pandas()
    pivoted = readings.pivot(
        index=["scan_id", "target"], columns="feature_name", values="reading"
    )
    return Shuffled.of(pivoted.reset_index(), "scan_id", list(pivoted.columns)), list(
        pivoted.columns
    )


def assert_df_matches_rows(df, expected):
    assert_same_rows(table_to_rows(df.toArrow()), expected, TOLERANCE)


def figures(model, x, y):
    return model.accuracy(x, y), model.log_loss(x, y)


def test_run_training_workflow(spark, data_dir, specimens):
    y_true = specimens.y[specimens.test]
    y_pred = specimens.fit().predict(specimens.x[specimens.test])
    expected = []
    for label in np.union1d(y_true, y_pred):
        support = int((y_true == label).sum())
        n_predicted = int((y_pred == label).sum())
        true_positives = int(((y_true == label) & (y_pred == label)).sum())
        f1 = 2 * true_positives / (support + n_predicted)
        expected.append(
            (
                str(label),
                true_positives / max(n_predicted, 1),
                true_positives / max(support, 1),
                f1,
                support,
            )
        )
    metrics = [row[1:4] for row in expected]
    supports = [row[4] for row in expected]
    expected += [
        ("macro avg", *np.mean(metrics, axis=0), len(y_true)),
        ("weighted avg", *np.average(metrics, axis=0, weights=supports), len(y_true)),
        ("accuracy", *[np.mean(y_true == y_pred)] * 3, len(y_true)),
    ]
    assert_df_matches_rows(end_to_end.run_training_workflow(spark, data_dir), expected)


def test_resume_training_workflow(spark, data_dir, specimens):
    expected = [(*row, 1) for row in specimens.holdout_predictions("specimen_id")]
    assert_df_matches_rows(
        end_to_end.resume_training_workflow(spark, data_dir), expected
    )


def test_run_matrix_workflow(spark, data_dir, scans):
    assert_df_matches_rows(
        end_to_end.run_matrix_workflow(spark, data_dir),
        scans[0].holdout_predictions("scan_id"),
    )


def test_run_upload_workflow(spark, data_dir):
    lines = run_sql(
        data_dir,
        f"SELECT *, upload_id || ':' || line_no AS line FROM ({USABLE_LABELLED_LINES})",
    )
    predictions = Shuffled.of(
        lines.to_pandas(), "line", FEATURE_NAMES
    ).holdout_predictions("line")
    expected = [
        (*map(int, line_key.split(":")), *values) for line_key, *values in predictions
    ]
    assert_df_matches_rows(end_to_end.run_upload_workflow(spark, data_dir), expected)


def test_train_then_serve(spark, data_dir, specimens):
    instances = run_sql(data_dir, PARSE_INSTANCES).to_pandas()
    model = specimens.fit()
    x = standardized(instances[FEATURE_NAMES].to_numpy(), specimens.raw)
    columns = (
        instances["request_id"],
        instances["instance_no"],
        model.predict(x),
        model.probabilities(x).max(axis=1),
    )
    assert_df_matches_rows(
        end_to_end.train_then_serve(spark, data_dir),
        list(zip(*(column.tolist() for column in columns))),
    )


def test_train_and_publish_model(spark, data_dir, tmp_path):
    pairs = run_sql(data_dir, LABELLED_OBSERVATIONS).to_pandas()
    result_df = models.train_and_publish_model(spark, data_dir, str(tmp_path))
    (uri,) = list_versions(spark, f"{tmp_path}/store", "models/flowers")
    path = uri.removeprefix(f"{tmp_path}/store/")
    expected = solve(
        pairs[FEATURE_NAMES].to_numpy(), pairs["target"].to_numpy()
    ).coefficients(FEATURE_NAMES)
    assert_df_matches_rows(result_df, [(*row, len(pairs), path) for row in expected])
    assert read_model_uri(spark, str(tmp_path)) == uri
    assert load_model(spark, f"{tmp_path}/model") == load_model(spark, uri)
    reasons = {
        row.reason
        for row in spark.read.parquet(f"{tmp_path}/pairs/outcome=quarantined").collect()
    }
    assert reasons == {
        "no_features",
        "no_label",
        "missing_label",
        "missing_value",
        "infinite_value",
    }


def test_train_from_csv_pairs(spark, data_dir):
    pairs = run_sql(data_dir, USABLE_PAIRS).to_pandas()
    expected = solve(
        pairs[FEATURE_NAMES].to_numpy(), pairs["target"].to_numpy()
    ).coefficients(FEATURE_NAMES)
    assert_df_matches_rows(
        uploads.train_from_csv_pairs(spark, data_dir),
        [(*row, len(pairs)) for row in expected],
    )


def test_fit_multiclass_classifier(spark, data_dir, scans):
    dataset, feature_cols = scans
    assert_df_matches_rows(
        models.fit_multiclass_classifier(spark, data_dir),
        solve(dataset.x, dataset.y).coefficients(feature_cols),
    )


def test_fit_binary_classifier(spark, data_dir, specimens):
    is_positive = specimens.y == 2
    coefficients = solve(specimens.x, is_positive).coefficients(FEATURE_NAMES)
    expected = [
        (term, weight, len(is_positive), int(is_positive.sum()))
        for _, term, weight in coefficients
    ]
    assert_df_matches_rows(models.fit_binary_classifier(spark, data_dir), expected)


def test_train_per_site_models(spark, data_dir, specimens, tmp_path):
    expected, skipped_sites = [], set()
    for site_id, site_pdf in specimens.table.groupby("site_id"):
        if site_pdf["target"].nunique() < 2:
            skipped_sites.add(site_id)
            continue
        model = solve(
            standardized(site_pdf[FEATURE_NAMES].to_numpy()),
            site_pdf["target"].to_numpy(),
        )
        expected += [
            (int(site_id), *row, len(site_pdf))
            for row in model.coefficients(FEATURE_NAMES)
        ]
    assert_df_matches_rows(
        models.train_per_site_models(spark, data_dir, str(tmp_path)), expected
    )
    assert {
        row.site_id for row in spark.read.parquet(f"{tmp_path}/skipped_sites").collect()
    } == skipped_sites


def test_warm_start_refit(spark, data_dir, specimens, tmp_path):
    (old_version,) = run_sql(data_dir, LATEST_MODEL).to_pylist()
    old_weights = {
        row[:2]: row[2]
        for row in solution_from_model_version(old_version).coefficients(FEATURE_NAMES)
    }
    refitted = solve(
        (specimens.raw - old_version["means"]) / old_version["scales"], specimens.y
    ).coefficients(FEATURE_NAMES)
    expected = [
        (label, term, old_weights.get((label, term)), weight)
        for label, term, weight in refitted
    ]
    assert_df_matches_rows(
        models.warm_start_refit(spark, data_dir, str(tmp_path)), expected
    )
    (uri,) = list_versions(spark, f"{tmp_path}/store", old_version["prefix"])
    assert list(load_model(spark, uri).scaler.means) == old_version["means"]


def test_training_convergence_trace(spark, data_dir, specimens):
    trace = sorted(models.training_convergence_trace(spark, data_dir).collect())
    x, y = specimens.x, specimens.y
    assert [row.iteration for row in trace] == list(range(len(trace)))
    assert not any(trace[0].coefficients)
    for row in trace:
        objective, gradient = brute_force.objective_and_gradient(
            np.reshape(row.coefficients, (-1, 5)), x, y
        )
        assert row.objective == pytest.approx(objective / len(y), abs=1e-10)
        assert row.max_gradient == pytest.approx(
            np.abs(gradient).max() / len(y), abs=1e-10
        )
    assert all(
        previous.objective >= current.objective
        for previous, current in zip(trace, trace[1:])
    )
    assert [row.max_gradient <= 1e-4 for row in trace] == [False] * (len(trace) - 1) + [
        True
    ]
    assert trace[-1].objective <= 1.001 * brute_force.objective_and_gradient(
        solve(x, y).matrix, x, y
    )[0] / len(y)


def test_retrain_and_promote(spark, data_dir, specimens, tmp_path):
    test = specimens.test
    new_accuracy = specimens.fit().accuracy(specimens.x[test], specimens.y[test])
    services = run_sql(
        data_dir, "FROM model_services LEFT JOIN model_versions USING (model_id)"
    ).to_pylist()
    expected = []
    for service in services:
        old_accuracy = None
        if service["classes"]:
            x = (specimens.raw[test] - service["means"]) / service["scales"]
            old_accuracy = solution_from_model_version(service).accuracy(
                x, specimens.y[test]
            )
        expected.append(
            (
                service["service_name"],
                old_accuracy,
                new_accuracy,
                old_accuracy is None or new_accuracy - old_accuracy > 0.02,
            )
        )
    assert_df_matches_rows(
        models.retrain_and_promote(spark, data_dir, str(tmp_path)), expected
    )

    catalog = StoredCatalog(spark, f"{tmp_path}/catalog").read()
    latest = catalog.newest()
    assert latest.model == load_model(spark, read_model_uri(spark, str(tmp_path)))
    assert dict(catalog.services.collect()) == {
        service["service_name"]: latest.model_id if decision[3] else service["model_id"]
        for service, decision in zip(services, expected)
    }


def test_cross_validate_classifier(spark, data_dir, specimens):
    x, y = specimens.x, specimens.y
    expected = []
    for fold in range(5):
        in_fold = 5 * np.arange(len(y)) // len(y) == fold
        expected.append(
            (
                fold,
                int((~in_fold).sum()),
                int(in_fold.sum()),
                *figures(solve(x[~in_fold], y[~in_fold]), x[in_fold], y[in_fold]),
            )
        )
    assert_df_matches_rows(
        experiments.cross_validate_classifier(spark, data_dir), expected
    )


def test_tune_regularization(spark, data_dir, specimens, tmp_path):
    fitted_models = {
        exponent: specimens.fit(10.0**exponent) for exponent in range(-4, 2)
    }
    metrics = {
        e: figures(model, specimens.x[specimens.test], specimens.y[specimens.test])
        for e, model in fitted_models.items()
    }
    best_exponent = min(metrics, key=lambda e: metrics[e][1])
    expected = [
        (e, np.linalg.norm(model.matrix[:, :-1]), *metrics[e], e == best_exponent)
        for e, model in fitted_models.items()
    ]
    assert_df_matches_rows(
        experiments.tune_regularization(spark, data_dir, str(tmp_path)), expected
    )
    assert load_model(spark, f"{tmp_path}/model").matrix == pytest.approx(
        fitted_models[best_exponent].matrix, abs=1e-4
    )


def test_learning_curve(spark, data_dir, specimens):
    x = specimens.x
    y = specimens.y
    test = specimens.test
    expected = []
    for percent in (5, 10, 25, 50, 100):
        n_train = -(-percent * len(y[specimens.train]) // 100)
        expected.append(
            (
                percent,
                n_train,
                *figures(solve(x[-n_train:], y[-n_train:]), x[test], y[test]),
            )
        )
    assert_df_matches_rows(experiments.learning_curve(spark, data_dir), expected)


def test_learning_curve_returns_null_metrics_for_single_class_subset(spark, tmp_path):
    rows = [(i, 1, START, float(i), 1.0, 1.0, 1.0, i) for i in range(10)]
    curve = experiments.learning_curve(
        spark, write_tables(tmp_path, {"specimens": rows})
    ).collect()
    assert [(row.n_train, row.accuracy) for row in curve] == [
        (1, None),
        (1, None),
        (2, 0.0),
        (4, 0.0),
        (8, 0.0),
    ]
    assert curve[-1].log_loss == pytest.approx(-math.log(1e-15))


def test_feature_ablation(spark, data_dir, specimens):
    y = specimens.y
    train = specimens.train
    test = specimens.test
    expected = []
    for dropped_feature in ("none", *FEATURE_NAMES):
        x = specimens.x[:, [name != dropped_feature for name in FEATURE_NAMES]]
        expected.append(
            (
                dropped_feature,
                len(y[test]),
                *figures(solve(x[train], y[train]), x[test], y[test]),
            )
        )
    assert_df_matches_rows(experiments.feature_ablation(spark, data_dir), expected)


def test_monthly_retrain_backtest(spark, data_dir, specimens):
    pdf = specimens.table.dropna(subset="measured_at")
    x_raw = pdf[FEATURE_NAMES].to_numpy()
    y = pdf["target"].to_numpy()
    months = (
        pdf["measured_at"]
        .dt.tz_convert("UTC")
        .map(lambda ts: ts.date().replace(day=1))
        .to_numpy()
    )
    expected = []
    for month in np.unique(months):
        train, test = months < month, months == month
        if len(set(y[train])) > 1:
            x = standardized(x_raw, x_raw[train])
            model = solve(x[train], y[train])
            expected.append(
                (
                    month,
                    int(train.sum()),
                    int(test.sum()),
                    *figures(model, x[test], y[test]),
                )
            )
    assert_df_matches_rows(
        experiments.monthly_retrain_backtest(spark, data_dir), expected
    )


def test_stream_incremental_training_approximates_batch_fit(spark, data_dir, specimens):
    result_pdf = streams.stream_incremental_training(spark, data_dir).toPandas()
    matrix = result_pdf.pivot(index="label", columns="term", values="weight")[
        [*FEATURE_NAMES, "intercept"]
    ]
    incremental_model = Solution(matrix.index.to_numpy(), matrix.to_numpy())
    assert set(result_pdf["n_seen"]) == {len(specimens.y)}
    assert list(incremental_model.classes) == sorted(set(specimens.y))
    batch_loss = solve(specimens.x, specimens.y).unclipped_log_loss(
        specimens.x, specimens.y
    )
    assert (
        incremental_model.unclipped_log_loss(specimens.raw, specimens.y)
        <= batch_loss + 0.002
    )


@pytest.mark.parametrize(
    "job",
    [
        end_to_end.run_training_workflow,
        models.fit_binary_classifier,
        models.train_per_site_models,
        models.training_convergence_trace,
        experiments.cross_validate_classifier,
        experiments.monthly_retrain_backtest,
    ],
)
def test_job_raises_on_infinite_feature(spark, tmp_path, job):
    rows = [
        *make_edge_case_tables()["specimens"],
        (10**6, 999, START, 1.0, math.inf, 1.0, 1.0, 2),
    ]
    with pytest.raises(DataError, match="infinite"):
        job(spark, write_tables(tmp_path, {"specimens": rows}))


@pytest.mark.parametrize(
    "job",
    [
        end_to_end.run_training_workflow,
        models.fit_binary_classifier,
        models.warm_start_refit,
        models.training_convergence_trace,
        experiments.cross_validate_classifier,
    ],
)
def test_job_raises_on_single_class(spark, tmp_path, job):
    tables = make_edge_case_tables()
    tables["specimens"] = [row for row in tables["specimens"] if row[-1] == 2]
    with pytest.raises(DataError, match="two or more classes"):
        job(spark, write_tables(tmp_path, tables))


@pytest.mark.parametrize(
    "job",
    [
        models.train_per_site_models,
        experiments.monthly_retrain_backtest,
        streams.stream_incremental_training,
    ],
)
def test_job_returns_no_models_for_empty_input(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, {})).collect() == []


def solution_from_model_version(version):
    return Solution(
        np.array(version["classes"]),
        np.column_stack([version["weights"], version["intercepts"]]),
    )
