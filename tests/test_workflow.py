import json
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from classmill.errors import DataError
from classmill.operators.prediction import predict
from classmill.operators.preprocessing import preprocess
from classmill.plans import workflow
from classmill.plans.workflow import Settings, run_workflow
from classmill.sources import model_store
from classmill.sources.csv_files import read_csv
from classmill.sources.labelled import MatrixInput, TableInput
from tests.sql_support import executed_plans, get_query_plan


@pytest.fixture
def source(tmp_path):
    rng = np.random.default_rng(2)
    lines = [
        f"{i},{rng.normal(i % 2 * 3):.3f},{i % 7},{['low', 'high'][i % 2]}"
        for i in range(150)
    ]
    (tmp_path / "input").mkdir()
    (tmp_path / "input/a.csv").write_text(
        "\n".join(["id,size (cm),n.spots,kind", *lines, "150,NA,1,low", "151,1,1,"])
    )
    return TableInput(f"{tmp_path}/input", ("id",), "kind", file_format="csv")


@pytest.fixture
def start(spark, source, tmp_path):
    return lambda **kwargs: run_workflow(
        spark, source, f"{tmp_path}/store", "m", f"{tmp_path}/run", **kwargs
    )


def fail(*_):
    raise OSError("the cluster went away")


def test_workflow_writes_all_outputs(spark, start):
    run = start(settings=Settings(dataset_format="csv"))
    preprocess_dir, evaluate_dir = (
        Path(run.outputs[step]["folder"]) for step in ("preprocess", "evaluate")
    )
    assert json.loads((preprocess_dir / "profile.json").read_text()) == {
        "n_rows": 152,
        "n_columns": 3,
        "n_missing": {"size (cm)": 1, "n.spots": 0, "kind": 1},
    }
    shapes = {
        "train_features": [120, 2],
        "train_labels": [120, 1],
        "test_features": [30, 2],
        "test_labels": [30, 1],
    }
    assert json.loads((preprocess_dir / "shapes.json").read_text()) == shapes
    datasets = {name: read_csv(spark, str(preprocess_dir / name)) for name in shapes}
    assert {
        name: [df.count(), len(df.columns) - 1] for name, df in datasets.items()
    } == shapes

    report = {row.entry: row for row in run.report().collect()}
    assert report["accuracy"].f1 > 0.8
    assert (
        next(evaluate_dir.glob("metrics/part-*"))
        .read_text()
        .startswith(f"Accuracy: {report['accuracy'].f1}\n")
    )
    assert spark.read.parquet(str(evaluate_dir / "confusion_matrix")).count() == 4

    # Predictions on raw features must match applying the coefficients directly to the stored, scaled features.
    scaled_features = datasets["test_features"].toPandas().set_index("id")
    class_indices = (
        scaled_features.to_numpy() @ np.transpose(run.model.weights)
        + run.model.intercepts
    ).argmax(axis=1)
    predictions = dict(
        predict(run.model, run.prepared.test).select("id", "prediction").collect()
    )
    assert predictions == dict(
        zip(scaled_features.index, np.take(run.model.classes, class_indices))
    )


def test_reruns_only_steps_with_changed_inputs_or_parameters(start, tmp_path):
    assert start(stop_after="train").reused == []
    assert start().reused == ["load", "preprocess", "train"]
    assert start().reused == list(workflow.STEPS)
    assert start(settings=Settings(c=0.1), stop_after="train").reused == [
        "load",
        "preprocess",
    ]
    assert start(settings=Settings(seed=1), stop_after="preprocess").reused == ["load"]
    (tmp_path / "input/b.csv").write_text("id,size (cm),n.spots,kind\n999,1.5,1,low")
    assert start(stop_after="load").table.count() == 153


def test_label_split_prunes_feature_columns(start):
    labels_df = start(stop_after="preprocess").prepared.datasets()["labels"]
    assert (
        "ReadSchema: struct<id:bigint,kind:string,_complete:boolean,_draw_42:string>"
        in get_query_plan(labels_df, "formatted")
    )
    assert labels_df.where("_side = 'train'").count() == 120


def test_loaded_table_is_scanned_five_times(spark, start):
    with executed_plans(spark) as plans:
        table_location = f"{start().outputs['load']['folder']}/table]"
    scans = [
        plan
        for plan in plans
        if table_location in plan and "CollectMetrics" not in plan
    ]
    cached_scans = [plan for plan in scans if "InMemoryRelation" in plan]
    assert cached_scans and len(scans) - len(cached_scans) + 1 == 5


@pytest.mark.parametrize(
    "rows, message", [("false", "train side empty"), ("true", "infinite")]
)
def test_rejects_empty_table_or_infinite_feature(spark, tmp_path, rows, message):
    df = (
        spark.range(9).where(rows).selectExpr("id", "double('inf') AS x", "id % 2 AS y")
    )
    df.write.parquet(f"{tmp_path}/table")
    for key in (("id",), ()):
        with pytest.raises(DataError, match=message):
            run_workflow(
                spark,
                TableInput(f"{tmp_path}/table", key, "y"),
                f"{tmp_path}/store",
                "m",
            )


def test_keys_are_validated_unless_trusted(spark, sample_dir, tmp_path):
    df = spark.range(9).selectExpr("nullif(id, 3) AS id", "id * 1D AS x", "id % 2 AS y")
    with pytest.raises(DataError, match="null or repeated"):
        preprocess(df, ["id"], "y")
    assert preprocess(df, ["id"], "y", trust_key=True).split.n_test == 2
    paths = (f"{sample_dir}/{name}.parquet" for name in ("scans", "scan_features"))
    with pytest.raises(DataError, match="null or repeated"):
        MatrixInput(*paths, ("site_id",), "readings", "target").read(
            spark, f"{tmp_path}/quarantine"
        )


def test_rejects_label_that_dataset_format_cannot_represent(spark, tmp_path):
    spark.range(20).selectExpr(
        "id", "id * 1D AS x", "IF(id < 9, '', 'a') AS y"
    ).write.parquet(f"{tmp_path}/table")
    source = TableInput(f"{tmp_path}/table", ("id",), "y")
    with pytest.raises(DataError, match="split has missing values"):
        run_workflow(
            spark,
            source,
            f"{tmp_path}/store",
            "m",
            settings=Settings(dataset_format="csv"),
        )


def test_separate_labels_file_must_join_one_to_one(spark, tmp_path):
    (tmp_path / "x.csv").write_text("id,x\n1,0.5\n2,1.5\n")
    (tmp_path / "y.csv").write_text("id,y\n2,b\n1,a\n")
    source = TableInput(
        f"{tmp_path}/x.csv",
        ("id",),
        "y",
        file_format="csv",
        labels_path=f"{tmp_path}/y.csv",
    )
    run_load_step = partial(
        run_workflow,
        spark,
        source,
        f"{tmp_path}/store",
        "m",
        f"{tmp_path}/run",
        stop_after="load",
    )
    assert sorted(run_load_step().table.collect()) == [(1, 0.5, "a"), (2, 1.5, "b")]
    (tmp_path / "y.csv").write_text("id,y\n2,b\n")
    with pytest.raises(DataError, match="no_label"):
        run_load_step()


@pytest.fixture
def accuracy_of(spark, tmp_path):
    """Return a function computing workflow hold-out accuracy for a 300-row table. The last column is the label."""

    def compute_accuracy(*column_exprs):
        df = spark.range(300, numPartitions=2).selectExpr("id", *column_exprs)
        df.write.parquet(f"{tmp_path}/table")
        source = TableInput(f"{tmp_path}/table", ("id",), df.columns[-1])
        return (
            run_workflow(spark, source, f"{tmp_path}/store", "m")
            .report()
            .where("entry = 'accuracy'")
            .first()
            .f1
        )

    return compute_accuracy


@pytest.mark.parametrize(
    "feature_type, label_type",
    [("boolean", "int"), ("decimal(5, 2)", "float"), ("tinyint", "boolean")],
)
def test_supports_narrow_feature_and_label_types(accuracy_of, feature_type, label_type):
    assert (
        accuracy_of(
            f"CAST(id % 2 AS {feature_type}) AS x",
            f"CAST(id % 2 * 1.1 AS {label_type}) AS y",
        )
        == 1
    )


def test_label_column_named_prediction_is_not_compared_with_itself(accuracy_of):
    assert accuracy_of("hash(id) AS noise", "id % 3 AS prediction") < 0.6


def test_reruns_step_after_partial_write(start, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr("classmill.plans.steps.save_scaler", fail)
        start()
    run = start()
    assert run.reused == ["load"]
    assert run.report().count() == 5


def test_retry_after_post_publish_crash_does_not_duplicate_model_version(
    spark, start, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(model_store, "write_model_metadata", fail)
        start()
    uri = start().model_uri
    assert model_store.list_versions(spark, f"{tmp_path}/store", "m") == [uri]
    assert model_store.read_model_uri(spark, uri) == uri


def test_declared_key_must_be_unique(spark, source, tmp_path):
    duplicate_key_source = TableInput(
        source.path, ("n.spots",), "kind", file_format="csv"
    )
    with pytest.raises(DataError, match="null or repeated"):
        run_workflow(spark, duplicate_key_source, f"{tmp_path}/store", "m")


def test_rejects_table_missing_label_column(spark, source, tmp_path):
    missing_label_source = TableInput(
        source.path, source.key, "target", ("size (cm)",), "csv"
    )
    with pytest.raises(DataError, match="target"):
        run_workflow(spark, missing_label_source, f"{tmp_path}/store", "m")
