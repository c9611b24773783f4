import contextlib
import io
from pathlib import Path

import numpy as np
import pytest

from classmill import cli
from classmill.sources.model_store import load_model, read_model_uri
from classmill.streaming.serving import response_table

CLASS_LABELS = ["low", "mid", "tall"]


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Train on a CSV file with no key column and return its path and the captured stdout lines."""
    base_dir = tmp_path_factory.mktemp("cli")
    rng = np.random.default_rng(0)
    lines = [
        f"{rng.normal(3 * (i % 3)):.1f},{i % 2},{CLASS_LABELS[i % 3]}"
        for i in range(150)
    ]
    csv_path = base_dir / "plants.csv"
    csv_path.write_text("\n".join(["length (cm),thorns,target", *lines]))
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        output_args = [
            "--store",
            f"{base_dir}/store",
            "--prefix",
            "plants",
            "--run-dir",
            f"{base_dir}/run",
        ]
        cli.main(["train", f"{base_dir}/*.csv", "--format", "csv", *output_args])
    return str(csv_path), stdout.getvalue().splitlines()


@pytest.fixture
def uri(trained):
    return trained[1][-1]


def test_train_prints_report_and_model_uri(trained, uri):
    assert "/store/plants/model_" in uri
    assert any("weighted avg" in line and "|30 " in line for line in trained[1])


def test_predict_scores_raw_rows(spark, trained, uri, tmp_path):
    cli.main(["predict", uri, trained[0], f"{tmp_path}/scored", "--format", "csv"])
    assert (
        spark.read.parquet(f"{tmp_path}/scored").filter("prediction = target").count()
        > 125
    )


def test_evaluate_reads_labels_from_separate_file(uri, tmp_path):
    (tmp_path / "x.csv").write_text("length (cm),thorns\n0,1\n6,0\n3,0\n3,1\n")
    (tmp_path / "y.csv").write_text("target\nlow\ntall\nmid\nlow\n")
    cli.main(
        [
            "evaluate",
            uri,
            f"{tmp_path}/x.csv",
            f"{tmp_path}/out",
            "--labels-file",
            f"{tmp_path}/y.csv",
        ]
    )
    assert (
        next(tmp_path.glob("out/metrics/part-*"))
        .read_text()
        .startswith("Accuracy: 0.75\n")
    )


def test_evaluate_quarantines_invalid_rows(spark, uri, tmp_path):
    (tmp_path / "x.csv").write_text(
        "length (cm),thorns,target\n0,1,low\nNA,0,low\ninf,0,tall\n3,1,\n"
    )
    cli.main(
        ["evaluate", uri, f"{tmp_path}/x.csv", f"{tmp_path}/out", "--format", "csv"]
    )
    reasons = sorted(
        row.reason for row in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    )
    assert reasons == ["infinite_value", "missing_label", "missing_value"]
    assert spark.read.parquet(f"{tmp_path}/out/confusion_counts").collect() == [
        ("low", "low", 1)
    ]


def test_individual_steps_on_stored_datasets_reproduce_workflow(
    spark, trained, uri, tmp_path
):
    run_dir = Path(trained[0]).with_name("run")
    (datasets_dir,), (metrics_path,) = run_dir.glob(
        "preprocess/attempt-*"
    ), run_dir.glob("evaluate/*/metrics/part-*")

    def build_split_args(split):
        return [
            f"{datasets_dir}/{split}_features",
            "--key",
            "row_key",
            "--labels-file",
            f"{datasets_dir}/{split}_labels",
        ]

    cli.main(
        [
            "fit",
            *build_split_args("train"),
            f"{tmp_path}/fit",
            "--store",
            f"{tmp_path}/store",
            "--prefix",
            "plants",
        ]
    )
    refitted_uri = read_model_uri(spark, f"{tmp_path}/fit")
    assert load_model(spark, refitted_uri).matrix == pytest.approx(
        load_model(spark, uri).matrix, abs=1e-5
    )
    for name, model_args in (
        ("refitted", [refitted_uri]),
        ("original", ["--standardized", uri]),
    ):
        cli.main(
            ["evaluate", *model_args, *build_split_args("test"), f"{tmp_path}/{name}"]
        )
        assert (
            next(tmp_path.glob(f"{name}/metrics/part-*")).read_text().split()[:2]
            == metrics_path.read_text().split()[:2]
        )


def test_serve_processes_each_request_file_once_across_restarts(spark, uri, tmp_path):
    (tmp_path / "inbox").mkdir()
    bodies = {
        "1.json": '{\n "instances": [\n  [6.1, 0],\n  [0, 1]\n ]\n}\n',
        "2.json": '{"instances":[[1]]}',
    }
    for name, body in bodies.items():
        (tmp_path / "inbox" / name).write_text(body)
        cli.main(
            ["serve", uri, f"{tmp_path}/inbox", f"{tmp_path}/service", "--until-idle"]
        )
    responses_df = (
        response_table(spark, f"{tmp_path}/service")
        .read()
        .select("request_id", "response", "error")
    )
    assert sorted(responses_df.collect()) == [
        (1, '{"predictions":["tall","low"]}', None),
        (2, None, "wrong_width"),
    ]


def test_run_writes_job_result_alongside_artifacts(spark, awkward_dir, tmp_path):
    cli.main(["run", "fit_scaler", awkward_dir, f"{tmp_path}/a"])
    cli.main(["run", "table_shapes", awkward_dir, f"{tmp_path}/b"])
    for name in ("a/scaler", "a/result", "b/result"):
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == 6


def test_jobs_lists_every_job_with_description(capsys):
    cli.main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())
