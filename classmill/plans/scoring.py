"""Jobs that score observations with the latest stored model. Redelivered rows are deduplicated."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from classmill.frames import run_concurrently
from classmill.functions.calendar import utc_day
from classmill.functions.values import all_finite, invalid_reason
from classmill.model import Classifier
from classmill.operators.prediction import predict
from classmill.plans.inputs import OBSERVATION_KEY
from classmill.plans.steps import resolve_job_folder
from classmill.sources.catalog import Catalog
from classmill.sources.ml_export import to_pipeline_model
from classmill.sources.model_store import load_model, save_model
from classmill.sources.quarantine import REASON_COLUMN
from classmill.sources.stored_tables import DailyTable
from classmill.sources.tables import FEATURES, SCHEMAS, locate_table, read_table
from classmill.storage import store
from classmill.streaming.replay import replay_in_loads


def predict_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each observation's predicted class, or null if any feature is not finite."""
    folder = resolve_job_folder(spark, output_dir, "predict_classes")
    latest = Catalog.read(spark, data_dir).newest()
    scored = predict(
        latest.model, read_table(spark, data_dir, "observations")
    ).dropDuplicates(["observation_id"])
    predictions = scored.select(
        "observation_id",
        lit(latest.model_id).cast("bigint").alias("model_id"),
        "prediction",
    )
    return store(predictions, f"{folder}/predictions")


def predict_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the model, then return class probabilities for each observation with finite features."""
    uri = f"{resolve_job_folder(spark, output_dir, 'predict_probabilities')}/model"
    save_model(spark, Catalog.read(spark, data_dir).newest().model, uri)
    df = (
        read_table(spark, data_dir, "observations")
        .filter(all_finite(FEATURES))
        .dropDuplicates(["observation_id"])
    )
    scored = predict(load_model(spark, uri), df, ["classes", "probabilities"])
    return scored.selectExpr(
        "observation_id",
        "inline(arrays_zip(classes, probabilities)) AS (label, probability)",
    )


def predict_with_exported_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the model in Spark ML format and score with the export, as an external application would."""
    path = f"{resolve_job_folder(spark, output_dir, 'predict_with_exported_model')}/spark_ml_model"
    to_pipeline_model(Catalog.read(spark, data_dir).newest().model).save(path)
    df = (
        read_table(spark, data_dir, "observations")
        .filter(all_finite(FEATURES))
        .dropDuplicates(["observation_id"])
    )
    return (
        PipelineModel.load(path)
        .transform(df)
        .select("observation_id", "prediction", "probability")
    )


def incremental_batch_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score observations incrementally into a stored table and return the class distribution per UTC day.

    One load runs twice to simulate a retry; the writes are idempotent.
    """
    folder = resolve_job_folder(spark, output_dir, "incremental_batch_scoring")
    scorer = IncrementalScorer(
        spark, Catalog.read(spark, data_dir).newest().model, folder
    )
    replay_in_loads(spark, locate_table(data_dir, "observations"), scorer.score)
    counts = (
        scorer.predictions.read()
        .groupBy("day", "prediction")
        .agg(count("*").alias("n"))
    )
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("day"))
    )


class IncrementalScorer:
    """Stores exactly one prediction or one quarantined row per input observation."""

    def __init__(self, spark: SparkSession, model: Classifier, folder: str):
        self.model = model
        prediction_schema = (
            f"observation_id bigint, day date, prediction {model.label_type}"
        )
        self.predictions = DailyTable(spark, f"{folder}/predictions", prediction_schema)
        quarantine_schema = (
            f"{SCHEMAS['observations']}, day date, {REASON_COLUMN} string"
        )
        self.quarantine = DailyTable(spark, f"{folder}/quarantine", quarantine_schema)

    def score(self, load: DataFrame) -> None:
        features = self.model.features
        load = load.withColumn("day", utc_day("observed_at"))
        scored = predict(self.model, load.filter(all_finite(features)))
        invalid = load.withColumn(REASON_COLUMN, invalid_reason(features)).filter(
            col(REASON_COLUMN).isNotNull()
        )
        run_concurrently(
            load.sparkSession,
            partial(self.predictions.insert_absent, scored, OBSERVATION_KEY),
            partial(self.quarantine.insert_absent, invalid, OBSERVATION_KEY),
        )
