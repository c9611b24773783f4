"""Test that operators give the same results for narrow column types as for doubles and 64-bit labels."""

from functools import partial

import pytest

from classmill.operators.comparison import MODEL_NO, confusion_counts_by_model
from classmill.operators.metrics import classification_report, confusion_counts
from classmill.operators.prediction import predict
from classmill.operators.scaling import fit_scaler
from classmill.sources.tables import ParquetTable
from classmill.streaming import learning
from classmill.streaming.replay import backfill
from classmill.training import fit_logistic_regression

FEATURES = ["size", "thorny"]


@pytest.fixture(scope="module")
def narrow(spark):
    df = spark.range(600, numPartitions=2)
    return df.selectExpr(
        "float(id % 3 + id % 7 / 4) AS size",
        "id % 5 = 0 AS thorny",
        "int(id % 3) AS kind",
    )


@pytest.fixture(scope="module")
def wide(narrow):
    return narrow.selectExpr(
        "double(size) AS size", "double(thorny) AS thorny", "bigint(kind) AS kind"
    )


def test_model_comparison_report_matches_wide_types(narrow, wide):
    model = fit_logistic_regression(narrow, fit_scaler(narrow, FEATURES), "kind").model
    actual_df = classification_report(
        confusion_counts_by_model([model], narrow, "kind").drop(MODEL_NO)
    )
    expected_df = classification_report(confusion_counts(predict(model, wide), "kind"))
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_incremental_learning_matches_wide_types(spark, narrow, wide, tmp_path):
    def train(df, folder):
        table = ParquetTable(f"{folder}/rows", df.schema.toDDL())
        df.write.parquet(table.path)
        job = partial(
            learning.learn_incrementally, features=FEATURES, label="kind", folder=folder
        )
        backfill(spark, [table], job, n_batches=1)
        return learning.latest_fit(spark, folder).model.matrix

    assert train(narrow, f"{tmp_path}/narrow") == pytest.approx(
        train(wide, f"{tmp_path}/wide"), abs=1e-5
    )
