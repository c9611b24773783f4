"""Test streaming jobs under crashes and adversarial arrival orders."""

from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from classmill.frames import create_local_df
from classmill.model import Classifier, Scaler
from classmill.plans import streams, streams_sql
from classmill.sources.catalog import StoredCatalog
from classmill.sources.tables import SCHEMAS, ParquetTable
from classmill.streaming import learning, monitoring, replay, runtime, serving
from tests.awkward_tables import START
from tests.brute_force import Solution, solve, standardized
from tests.sql_support import assert_matches_sql, run_sql


@pytest.fixture
def crash_before_commit(monkeypatch, tmp_path):
    """Simulate a crash between write and commit by deleting the latest checkpoint commit before each restart."""
    replayed_batch_ids = []

    def drop_commit_and_start(spark, writer):
        for commit in sorted(tmp_path.glob("checkpoint/commits/[0-9]"))[-1:]:
            replayed_batch_ids.append(commit.name)
            commit.unlink()
            commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)
        return runtime.start(spark, writer)

    monkeypatch.setattr(replay, "start", drop_commit_and_start)
    yield
    assert replayed_batch_ids


@pytest.mark.parametrize(
    "job",
    [
        streams.serve_request_stream,
        streams.stream_score_observations,
        streams.stream_csv_ingest,
        streams.stream_confusion_matrix,
        streams.stream_scaler_statistics,
        streams.stream_delayed_label_accuracy,
        streams.stream_request_health,
    ],
)
def test_batch_replay_is_idempotent(
    spark, awkward_dir, tmp_path, crash_before_commit, job
):
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        getattr(streams_sql, job.__name__.upper()),
    )


def test_incremental_learning_applies_replayed_batch_once(
    spark, awkward_dir, tmp_path, crash_before_commit
):
    result_df = streams.stream_incremental_training(spark, awkward_dir, str(tmp_path))
    n_valid = run_sql(awkward_dir, streams_sql.STREAM_SCALER_STATISTICS)["n"][0].as_py()
    assert {row.n_seen for row in result_df.collect()} == {n_valid}
    assert (
        len(list(tmp_path.glob("output/batch=*/model.json")))
        == streams.TRAINING_BATCHES
    )


def test_running_service_picks_up_catalog_updates_and_deduplicates_requests(
    spark, tmp_path
):
    catalog = StoredCatalog(spark, f"{tmp_path}/catalog")

    def deploy_constant_model(prediction):
        model = Classifier(
            Scaler.identity(["x"]), (0, prediction), ((0.0,), (0.0,)), (0.0, 1.0)
        )
        catalog.point(
            create_local_df(
                spark,
                [("kiosk", catalog.add_model(model, "m"))],
                SCHEMAS["model_services"],
            )
        )

    def send_requests(*request_ids):
        rows = [
            (request_id, "kiosk", START, '{"instances":[[1]]}')
            for request_id in request_ids
        ]
        create_local_df(spark, rows, SCHEMAS["scoring_requests"]).coalesce(
            1
        ).write.parquet(f"{tmp_path}/inbox", "append")

    deploy_constant_model(prediction=10)
    send_requests(1, 2)
    requests_df = spark.readStream.schema(SCHEMAS["scoring_requests"]).parquet(
        f"{tmp_path}/inbox"
    )
    query = runtime.start(
        spark,
        serving.serve_requests(
            requests_df, serving.make_routes_provider(catalog), str(tmp_path)
        ),
    )
    try:
        query.processAllAvailable()
        deploy_constant_model(prediction=20)
        send_requests(1, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    responses_df = (
        serving.response_table(spark, str(tmp_path))
        .read()
        .select("request_id", "model_id", "response")
    )
    old_response = '{"predictions":[10]}'
    new_response = '{"predictions":[20]}'
    assert sorted(responses_df.collect()) == [
        (1, 1, old_response),
        (2, 1, old_response),
        (3, 2, new_response),
    ]


def process_batch(spark, folder: Path, schema, batch, job):
    """Append one batch to a file source and run the job until all available data is processed."""
    create_local_df(spark, batch, schema).write.mode("append").parquet(
        str(folder / "inbox")
    )
    stream_df = spark.readStream.schema(schema).parquet(str(folder / "inbox"))
    runtime.start(spark, job(stream_df).trigger(availableNow=True)).awaitTermination()


def test_incremental_learning_handles_single_class_batches(spark, tmp_path):
    rng = np.random.default_rng(4)
    y = np.repeat([2, 0, 1], [6_000, 3_000, 500])
    x = rng.normal(np.array([(1e6, 0), (1e6 + 2, 1e-4), (1e6 - 1, 3e-4)])[y], (1, 1e-4))
    rows = [(*values, label) for values, label in zip(x.tolist(), y.tolist())]
    for batch in (
        [(None, 1.0, 5)],
        rows[:1],
        rows[1:6_000],
        rows[6_000:9_000],
        rows[9_000:],
    ):
        process_batch(
            spark,
            tmp_path,
            "a double, b double, y bigint",
            batch,
            lambda stream_df: learning.learn_incrementally(
                stream_df, ["a", "b"], "y", str(tmp_path)
            ),
        )

    fit = learning.latest_fit(spark, str(tmp_path))
    solution = Solution(
        np.array(fit.model.classes),
        fit.model.rescaled(Scaler.identity(["a", "b"])).matrix,
    )
    assert fit.class_counts == {0: 3_000, 1: 500, 2: 6_000}
    assert (
        solution.unclipped_log_loss(x, y)
        <= solve(standardized(x), y).unclipped_log_loss(standardized(x), y) + 0.002
    )
    assert (
        spark.read.parquet(
            str(max(tmp_path.glob("output/batch=*")) / "summary")
        ).count()
        < len(rows) / 10
    )


def test_incremental_learning_is_robust_to_outliers(spark, tmp_path):
    rng = np.random.default_rng(6)
    y = rng.integers(2, size=40_000)
    x = rng.normal(np.array([(-1, 0), (1, 0.5)])[y])
    x[::100, 0] = (2 * y[::100] - 1) * 300
    table = ParquetTable(f"{tmp_path}/rows", "a double, b double, y bigint")
    create_local_df(spark, zip(*x.T.tolist(), y.tolist()), table.schema).coalesce(
        1
    ).write.parquet(table.path)
    job = partial(
        learning.learn_incrementally,
        features=["a", "b"],
        label="y",
        folder=str(tmp_path),
    )
    replay.replay_with_restart(spark, [table], job)

    model = learning.latest_fit(spark, str(tmp_path)).model.rescaled(
        Scaler.identity(["a", "b"])
    )
    full_batch_loss = solve(standardized(x), y).unclipped_log_loss(standardized(x), y)
    assert (
        Solution(np.array(model.classes), model.matrix).unclipped_log_loss(x, y)
        <= full_batch_loss + 0.002
    )


@pytest.mark.parametrize("gap, steepness", [(0.14, 1.5), (0.05, 1.5), (0.02, 50)])
def test_incremental_learning_recovers_signal_from_nearly_collinear_features(
    spark, tmp_path, gap, steepness
):
    rng = np.random.default_rng(7)
    feature_cols = list("abcd")
    x = rng.normal(size=(60_000, 4))
    y = (rng.logistic(size=len(x)) < steepness * x[:, 3]).astype(int)
    x[:, 3] = x[:, 2] + gap * x[:, 3]
    table = ParquetTable(
        f"{tmp_path}/rows", "a double, b double, c double, d double, y bigint"
    )
    create_local_df(spark, zip(*x.T.tolist(), y.tolist()), table.schema).coalesce(
        1
    ).write.parquet(table.path)
    job = partial(
        learning.learn_incrementally,
        features=feature_cols,
        label="y",
        folder=str(tmp_path),
    )
    replay.backfill(spark, [table], job, n_batches=4)

    model = learning.latest_fit(spark, str(tmp_path)).model.rescaled(
        Scaler.identity(feature_cols)
    )
    full_batch_loss = solve(standardized(x), y).unclipped_log_loss(standardized(x), y)
    assert (
        Solution(np.array(model.classes), model.matrix).unclipped_log_loss(x, y)
        <= full_batch_loss + 0.002
    )


def test_rejects_output_table_from_different_checkpoint(spark, tmp_path):
    table = monitoring.confusion_table(spark, str(tmp_path))
    for _ in range(2):
        table.upsert(create_local_df(spark, [(1, 1, 1, 1)], table.schema))
    with pytest.raises(StreamingQueryException, match="does not fit a checkpoint"):
        job = partial(monitoring.track_confusion, folder=str(tmp_path))
        process_batch(
            spark, tmp_path, SCHEMAS["label_pairs"], [(1, 1, START, 0, 0)], job
        )


def test_replay_cleans_up_and_rejects_accidental_rerun(spark, awkward_dir, tmp_path):
    original_conf = spark.conf.getAll
    streams.stream_confusion_matrix(spark, awkward_dir, str(tmp_path))
    assert (spark.conf.getAll, spark.streams.active) == (original_conf, [])
    assert not list(Path(original_conf["spark.checkpoint.dir"]).glob("replay-*"))
    with pytest.raises(FileExistsError):
        streams.stream_confusion_matrix(spark, awkward_dir, str(tmp_path))
