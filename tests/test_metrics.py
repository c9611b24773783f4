import json

import numpy as np
import pytest

from classmill.frames import create_local_df
from classmill.model import Classifier, Scaler
from classmill.operators.estimates import approx_auc, bootstrap_intervals
from classmill.operators.metrics import (
    accuracy,
    confusion_counts,
    confusion_heatmap,
    full_report,
)
from classmill.plans import evaluation, serving
from classmill.plans.evaluation_sql import EXACT_CLASS_AUC, SCORED_SPECIMENS
from classmill.plans.serving_sql import PARSE_INSTANCES
from classmill.sources.metrics_files import (
    read_metrics,
    write_evaluation,
    write_metrics,
)
from tests.sql_support import assert_matches_sql, assert_same_rows, run_sql

# Class 2 is never predicted and class 3 never appears as a true label.
LABEL_PREDICTION_PAIRS = [(0, 0)] * 3 + [
    (0, 1),
    (1, 1),
    (1, 1),
    (1, 0),
    (1, 3),
    (2, 1),
    (2, 1),
    (None, None),
    (9, None),
]


@pytest.fixture
def pairs(spark):
    return create_local_df(
        spark, LABEL_PREDICTION_PAIRS, "label bigint, prediction bigint"
    )


def test_accuracy_skips_pairs_with_nulls(pairs):
    assert accuracy(pairs, "label").collect() == [(10, 5, 2, 0.5)]


def test_confusion_heatmap_includes_zero_count_cells(pairs):
    cells = sorted(confusion_heatmap(confusion_counts(pairs, "label")).collect())
    assert [cell.n for cell in cells] == [
        3,
        1,
        0,
        0,
        1,
        2,
        0,
        1,
        0,
        2,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert [cell.intensity for cell in cells] == [cell.n / 3 for cell in cells]


def test_full_report_matches_hand_computed_metrics(pairs):
    expected = [
        ("0", 0.75, 0.75, 0.75, 4),
        ("1", 0.4, 0.5, 0.444444, 4),
        ("2", 0.0, 0.0, 0.0, 2),
        ("3", 0.0, 0.0, 0.0, 0),
        ("accuracy", 0.5, 0.5, 0.5, 10),
        ("macro avg", 0.2875, 0.3125, 0.298611, 10),
        ("weighted avg", 0.46, 0.5, 0.477778, 10),
    ]
    assert_same_rows(
        full_report(confusion_counts(pairs, "label")).collect(), expected, 1e-6
    )


def test_metrics_file_contains_accuracy_line_and_json_report(spark, tmp_path):
    special_label = 'tab\t"quote"\n{100%s} é'
    scored_df = create_local_df(
        spark,
        [("a", "a"), (special_label, "a"), (special_label, special_label)],
        "label string, prediction string",
    )
    write_evaluation(confusion_counts(scored_df, "label"), str(tmp_path))

    (file,) = tmp_path.glob("metrics/part-*")
    accuracy_line, report_line = file.read_text(encoding="utf-8").splitlines()
    report = json.loads(report_line)
    assert accuracy_line == f"Accuracy: {2 / 3}"
    assert list(report) == ["a", special_label, "accuracy", "macro avg", "weighted avg"]
    assert report[special_label] == {
        "precision": 1.0,
        "recall": 0.5,
        "f1-score": 2 / 3,
        "support": 2,
    }
    metrics = read_metrics(spark, f"{tmp_path}/metrics").collect()
    assert {(special_label, "recall", 0.5), ("accuracy", "accuracy", 2 / 3)} <= set(
        metrics
    )


def test_grouped_reports_keep_two_line_format_in_shared_file(spark, tmp_path):
    scored_df = create_local_df(
        spark, [(-7, 1, 1), (8, 1, 2)], "team long, label int, prediction int"
    )
    write_metrics(
        confusion_counts(scored_df, "label", by=["team"]), f"{tmp_path}/metrics", "team"
    )
    records = (
        "".join(file.read_text() for file in tmp_path.glob("metrics/part-*"))
        .strip()
        .split("\n\n")
    )
    actual = sorted(
        (key, line, json.loads(report)["accuracy"])
        for key, line, report in map(str.splitlines, records)
    )
    assert actual == [("team: -7", "Accuracy: 1.0", 1), ("team: 8", "Accuracy: 0.0", 0)]


def test_approx_class_auc(spark, data_dir):
    assert_matches_sql(
        evaluation.approx_class_auc(spark, data_dir),
        data_dir,
        EXACT_CLASS_AUC,
        tolerance=0.0014,
    )


def test_auc_distinguishes_nearly_equal_probabilities(spark):
    model = Classifier(Scaler.identity(["x"]), (0, 1), ((0.0,), (1e-12,)), (0.0, 0.0))
    df = spark.range(4_000).selectExpr(
        "double(id div 1000) AS x", "IF(id < 1500, 0, 1) AS y"
    )
    for row in approx_auc(model, df, "y").collect():
        assert row.auc == pytest.approx(1 - 500 * 500 / 2 / (1_500 * 2_500), abs=0.0014)


def test_approx_feature_quantiles(spark, data_dir):
    tables = {
        "training": run_sql(data_dir, "FROM specimens"),
        "serving": run_sql(data_dir, PARSE_INSTANCES),
    }
    rows = serving.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == 2 * 4 * 5
    for row in rows:
        values = tables[row.dataset][row.feature_name].to_numpy()
        values = np.sort(values[np.isfinite(values)])
        ranks = np.flatnonzero(values == row.value) + 1
        assert row.n == len(values)
        assert np.abs(ranks - row.n * row.percent / 100).min() <= 0.001 * row.n + 1


def test_bootstrap_intervals_match_row_level_resampling(spark, data_dir):
    scored = run_sql(data_dir, SCORED_SPECIMENS)
    labels, codes = np.unique(
        [scored["target"], scored["prediction"]], return_inverse=True
    )
    n_rows = len(scored)

    def compute_metrics(y_true, y_pred):
        correct = y_true[y_true == y_pred]
        support, n_predicted, true_positives = (
            np.bincount(y, minlength=len(labels)) for y in (y_true, y_pred, correct)
        )
        present = support + n_predicted > 0
        f1 = 2 * true_positives[present] / (support + n_predicted)[present]
        return {
            "accuracy": true_positives.sum() / n_rows,
            "macro_f1": f1.mean(),
            "weighted_f1": f1 @ support[present] / n_rows,
        }

    rng = np.random.default_rng(0)
    resamples = [
        compute_metrics(*codes[:, rng.integers(n_rows, size=n_rows)])
        for _ in range(4_000)
    ]
    rows = evaluation.bootstrap_metric_intervals(spark, data_dir).collect()
    assert len(rows) == 3
    for row in rows:
        expected_bounds = np.percentile(
            [resample[row.metric] for resample in resamples], [2.5, 97.5]
        )
        assert (row.n, row.estimate) == (
            n_rows,
            pytest.approx(compute_metrics(*codes)[row.metric]),
        )
        assert (row.lower, row.upper) == pytest.approx(
            expected_bounds, abs=1 / n_rows + np.ptp(expected_bounds) / 5
        )


def test_bootstrap_handles_large_confusion_matrix(spark):
    counts_df = spark.range(150 * 150).selectExpr(
        "id div 150 AS true_label",
        "id % 150 AS predicted_label",
        "IF(id % 151 = 0, 149L, 1L) AS n",
    )
    row = (
        bootstrap_intervals(counts_df, resamples=300)
        .filter("metric = 'accuracy'")
        .first()
    )
    margin = 1.96 * (0.25 / row.n) ** 0.5
    assert (row.n, row.estimate) == (2 * 149 * 150, 0.5)
    assert (row.lower, row.upper) == pytest.approx(
        (0.5 - margin, 0.5 + margin), abs=margin / 4
    )


def test_bootstrap_returns_no_intervals_for_empty_input(pairs):
    assert (
        bootstrap_intervals(confusion_counts(pairs.limit(0), "label")).collect() == []
    )
