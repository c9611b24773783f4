"""Streaming jobs for serving requests, scoring rows and ingesting CSV lines."""

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when
from pyspark.sql.streaming import DataStreamWriter

from classmill.functions.calendar import utc_day
from classmill.functions.sql import quoted
from classmill.functions.values import invalid_reason
from classmill.model import Classifier
from classmill.operators.csv_lines import validate_labelled_lines
from classmill.operators.features import feature_vector
from classmill.operators.prediction import predict
from classmill.operators.requests import Routes, score_each_request
from classmill.sources.catalog import StoredCatalog
from classmill.sources.quarantine import REASON_COLUMN
from classmill.sources.stored_tables import DailyTable
from classmill.streaming.runtime import (
    append_by_outcome,
    deduplicate_stream,
    load_each_batch,
    output_path,
)


def read_request_stream(
    spark: SparkSession, input_path: str, service_name: str
) -> DataFrame:
    """Read a service's requests as a stream of `<request id>.json` files in `input_path`.

    Files named any other way use a hash of the file name as their request ID. Spark skips empty files.
    """
    file_name = "_metadata.file_name"
    request_id = f"coalesce(try_cast(regexp_replace({file_name}, r'\\.json$', '') AS BIGINT), xxhash64({file_name}))"
    requests_df = spark.readStream.text(input_path, wholetext=True).selectExpr(
        f"{request_id} AS request_id",
        "_metadata.file_modification_time AS received_at",
        "value AS body",
    )
    return requests_df.withColumn("service_name", lit(service_name))


def response_table(spark: SparkSession, folder: str) -> DailyTable:
    schema = "request_id bigint, service_name string, day date, model_id bigint, response string, error string"
    return DailyTable(spark, output_path(folder), schema)


def serve_requests(
    requests_df: DataFrame, routes_provider: Callable[[], Routes], folder: str
) -> DataStreamWriter:
    """Append one response per request ID to `response_table`. Redeliveries must keep the same `received_at`.

    Requests are scored in the task that reads them to avoid shuffling request bodies. The small responses
    are then deduplicated, first within each task and then against stored responses from the same day.

    `routes_provider` is called once per micro-batch. It can return static routes, or track a catalog
    that changes while the query runs (see `make_routes_provider`).
    """
    table = response_table(requests_df.sparkSession, folder)
    dated_df = requests_df.select(
        "request_id", "service_name", utc_day("received_at").alias("day"), "body"
    )

    def process_batch(batch_df: DataFrame) -> None:
        table.insert_absent(
            score_each_request(batch_df, routes_provider()), ["request_id"]
        )

    return load_each_batch(dated_df, table, process_batch, folder)


def make_routes_provider(catalog: StoredCatalog) -> Callable[[], Routes]:
    """Return a callable that gets the current routes, reloading models only when the catalog revision changes."""
    load_routes = lru_cache(maxsize=1)(lambda revision: catalog.read(revision).routes())
    return lambda: load_routes(catalog.revision())


def score_rows(
    stream_df: DataFrame, key: str, model: Classifier, folder: str
) -> DataStreamWriter:
    """Append (key, prediction, probability) once per key and quarantine rows that cannot be scored."""
    deduplicated_df = deduplicate_stream(
        stream_df.select(*map(quoted, (key, *model.features))), key
    )
    reason = invalid_reason(model.features)
    scored_df = predict(model, deduplicated_df, ["prediction", "probability"]).select(
        quoted(key),
        "prediction",
        "probability",
        reason.alias(REASON_COLUMN),
        when(reason.isNotNull(), feature_vector(model.features)).alias("features"),
    )
    return append_by_outcome(scored_df, folder)


def ingest_labelled_lines(
    lines_df: DataFrame, features: Sequence[str], label: str, folder: str
) -> DataStreamWriter:
    """Parse and append 'labelled' CSV lines, quarantining invalid lines with their raw text."""
    return append_by_outcome(validate_labelled_lines(lines_df, features, label), folder)
