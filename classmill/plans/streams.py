"""Jobs that replay full tables through the streaming jobs in `classmill.streaming`.

Rows arrive in several micro-batches. Unless noted otherwise, the query is stopped after the first
batch and restarted from its checkpoint. Each job returns the stream's final stored output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from classmill.frames import create_local_df
from classmill.model import INTERCEPT, Scaler
from classmill.operators.requests import Routes
from classmill.plans.steps import resolve_job_folder
from classmill.sources.catalog import Catalog, StoredCatalog
from classmill.sources.quarantine import read_accepted
from classmill.sources.tables import FEATURES, LABEL, FEATURES_SCHEMA, locate_table
from classmill.storage import exists
from classmill.streaming import learning, monitoring, serving
from classmill.streaming.replay import backfill, replay_with_restart
from classmill.streaming.runtime import checkpoint_path, output_path

TRAINING_BATCHES = 4


def serve_request_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Respond to each incoming request exactly once, with its service model's predictions or an error."""
    folder = _require_new_folder(spark, output_dir, "serve_request_stream")
    routes = Catalog.read(spark, data_dir).routes()
    replay_with_restart(
        spark,
        [locate_table(data_dir, "scoring_requests")],
        lambda requests: serving.serve_requests(requests, lambda: routes, folder),
    )
    return (
        serving.response_table(spark, folder)
        .read()
        .select("request_id", "response", "error")
    )


def serve_with_live_model_swap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve requests while hot-swapping each service to its model family's latest version, without a query restart.

    The catalog starts with only the deployed versions. After the first batch, the latest versions are
    added and the services are routed to them. Each response includes the `model_id` that produced it.
    """
    folder = _require_new_folder(spark, output_dir, "serve_with_live_model_swap")
    catalog = Catalog.read(spark, data_dir)
    live_catalog = StoredCatalog(spark, f"{folder}/catalog")
    live_catalog.take_over(catalog.in_use())
    outdated = catalog.upgrades().table.filter("model_id != candidate_id")
    rollout = Catalog(
        catalog.versions,
        lambda: outdated.selectExpr("service_name", "candidate_id AS model_id"),
    )
    responses = serving.response_table(spark, folder)
    get_current_routes = serving.make_routes_provider(live_catalog)

    def get_next_batch_routes() -> Routes:
        if responses.last_load() == 1:
            live_catalog.take_over(rollout.in_use())
        return get_current_routes()

    backfill(
        spark,
        [locate_table(data_dir, "scoring_requests")],
        lambda requests: serving.serve_requests(
            requests, get_next_batch_routes, folder
        ),
    )
    return responses.read().drop("day", "load_no")


def stream_score_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming observation exactly once with the latest model; return its prediction and probability."""
    folder = _require_new_folder(spark, output_dir, "stream_score_observations")
    model = Catalog.read(spark, data_dir).newest().model
    replay_with_restart(
        spark,
        [locate_table(data_dir, "observations")],
        lambda observations: serving.score_rows(
            observations, "observation_id", model, folder
        ),
    )
    return read_accepted(
        spark,
        output_path(folder),
        "observation_id bigint, prediction bigint, probability double",
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse a stream of uploaded CSV lines into a labelled table, excluding invalid lines."""
    folder = _require_new_folder(spark, output_dir, "stream_csv_ingest")
    replay_with_restart(
        spark,
        [locate_table(data_dir, "csv_lines")],
        lambda lines: serving.ingest_labelled_lines(lines, FEATURES, LABEL, folder),
    )
    schema = f"upload_id bigint, line_no bigint, {FEATURES_SCHEMA}, {LABEL} bigint"
    return read_accepted(spark, output_path(folder), schema)


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each classifier's confusion counts as label pairs arrive."""
    folder = _require_new_folder(spark, output_dir, "stream_confusion_matrix")
    replay_with_restart(
        spark,
        [locate_table(data_dir, "label_pairs")],
        lambda pairs: monitoring.track_confusion(pairs, folder),
    )
    return monitoring.confusion_table(spark, folder).read()


def stream_scaler_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each feature's missing-value count, mean and scale as specimens arrive."""
    folder = _require_new_folder(spark, output_dir, "stream_scaler_statistics")
    replay_with_restart(
        spark,
        [locate_table(data_dir, "specimens")],
        lambda specimens: monitoring.track_scaler(specimens, FEATURES, LABEL, folder),
    )
    return monitoring.scaler_statistics(spark, FEATURES, folder).drop("n_rows")


def stream_delayed_label_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the latest model's daily accuracy against labels assigned within a week of each observation."""
    folder = _require_new_folder(spark, output_dir, "stream_delayed_label_accuracy")
    model = Catalog.read(spark, data_dir).newest().model
    replay_with_restart(
        spark,
        [
            locate_table(data_dir, "observations"),
            locate_table(data_dir, "identifications"),
        ],
        lambda observations, labels: monitoring.track_delayed_accuracy(
            observations, labels, model, folder
        ),
    )
    daily_counts = monitoring.daily_accuracy_table(spark, folder).read()
    return daily_counts.withColumn("accuracy", col("n_correct") / col("n"))


def stream_request_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count requests, invalid bodies and instances per service and UTC hour as requests arrive."""
    folder = _require_new_folder(spark, output_dir, "stream_request_health")
    replay_with_restart(
        spark,
        [locate_table(data_dir, "scoring_requests")],
        lambda requests: monitoring.track_request_health(
            requests, len(FEATURES), folder
        ),
    )
    return monitoring.request_health_table(spark, folder).read()


def stream_incremental_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train incrementally on batches of specimens; return the final model's coefficients for unscaled features."""
    folder = _require_new_folder(spark, output_dir, "stream_incremental_training")
    replay_with_restart(
        spark,
        [locate_table(data_dir, "specimens")],
        lambda specimens: learning.learn_incrementally(
            specimens, FEATURES, LABEL, folder
        ),
        TRAINING_BATCHES,
    )
    fit = learning.latest_fit(spark, folder)
    if fit.model:
        coefficients = fit.model.rescaled(Scaler.identity(FEATURES)).coefficients(
            every_class=True
        )
    else:
        coefficients = [
            (label, term, 0.0)
            for label in fit.class_counts
            for term in (*FEATURES, INTERCEPT)
        ]
    rows = [(*coefficient, fit.n_rows) for coefficient in coefficients]
    return create_local_df(
        spark, rows, "label bigint, term string, weight double, n_seen bigint"
    )


def _require_new_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Resolve the job folder and fail if it has a checkpoint, since a second replay would be read as new rows."""
    folder = resolve_job_folder(spark, output_dir, job)
    if exists(spark, checkpoint_path(folder)):
        raise FileExistsError(f"{folder} already holds a replay")
    return folder
