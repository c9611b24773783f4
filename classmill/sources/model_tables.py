"""Convert models to and from table rows, and publish or load them in bulk on the executors."""

import json
from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, row_number, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from classmill.model import Classifier
from classmill.sources.model_store import URI_KEY, version_path
from classmill.storage import json_bytes, qualify_path
from classmill.task_files import read_file, write_if_absent

# Classes are JSON-encoded so that one table can hold labels of any type.
MODEL_SCHEMA = (
    "features array<string>, classes array<string>, means array<double>, scales array<double>, "
    "weights array<array<double>>, intercepts array<double>, label_type string"
)


def to_row(model: Classifier) -> dict[str, Any]:
    """Convert a model to a dict of the `MODEL_SCHEMA` columns, in schema order."""
    return model.to_record() | {
        "classes": model.json_classes,
        "label_type": model.label_type,
    }


def from_row(row: Mapping[str, Any]) -> Classifier:
    return Classifier.from_record(
        {**row, "classes": [json.loads(label) for label in row["classes"]]}
    )


def publish_versions(versions_df: DataFrame, base_uri: str) -> DataFrame:
    """Publish each version under its own timestamp and return (model_id, prefix, published_at, model_path, uri).

    If several versions share a `model_path`, the earliest is published, with ties broken by lowest id.
    The rest are rejected, as is any version whose path already holds a different model. Rejected
    versions write nothing and get a null `uri`; published ones get the URI recorded in the store.

    Files are written lazily, when the result is evaluated. Writes are idempotent, so re-evaluation
    (e.g. a task retry) finds the existing models and returns the same rows.
    """
    base_uri = qualify_path(versions_df.sparkSession, base_uri)

    @arrow_udf("string")
    def version_path_udf(prefixes: pa.Array, timestamps: pa.Array) -> pa.Array:
        return pa.array(
            map(version_path, prefixes.to_pylist(), timestamps.to_pylist()), pa.string()
        )

    def publish_version(path: str, row: dict) -> str | None:
        uri = f"{base_uri}/{path}"
        content = json_bytes(from_row(row).to_record())
        write_if_absent(f"{uri}/model.json", content)
        if read_file(f"{uri}/model.json") != content:
            return None
        write_if_absent(f"{uri}/metadata.json", json_bytes({URI_KEY: uri}))
        return json.loads(read_file(f"{uri}/metadata.json"))[URI_KEY]

    @arrow_udf("string")
    def publish_version_udf(paths: pa.Array, models: pa.Array) -> pa.Array:
        pairs = zip(paths.to_pylist(), models.to_pylist(), strict=True)
        return pa.array(
            [path and publish_version(path, row) for path, row in pairs], pa.string()
        )

    row_num = row_number().over(
        Window.partitionBy("model_path").orderBy("published_at", "model_id")
    )
    ranked_df = versions_df.withColumn(
        "model_path", version_path_udf("prefix", "published_at")
    ).withColumn("is_first", row_num == 1)
    uri = publish_version_udf(
        when(ranked_df.is_first, ranked_df.model_path),
        struct(*StructType.fromDDL(MODEL_SCHEMA).names),
    )
    return ranked_df.select(
        "model_id", "prefix", "published_at", "model_path", uri.alias("uri")
    )


def load_models(versions_df: DataFrame) -> DataFrame:
    """Load the model at each row's `uri` and add its `MODEL_SCHEMA` columns, which are null if `uri` is null."""
    arrow_type = to_arrow_type(StructType.fromDDL(MODEL_SCHEMA))

    def load_model_row(uri: str) -> dict:
        return to_row(
            Classifier.from_record(json.loads(read_file(f"{uri}/model.json")))
        )

    @arrow_udf(MODEL_SCHEMA)
    def load_model_udf(uris: pa.Array) -> pa.Array:
        return pa.array(
            [load_model_row(uri) if uri else {} for uri in uris.to_pylist()], arrow_type
        )

    return versions_df.withColumn("_model", load_model_udf("uri")).select(
        *versions_df.columns, "_model.*"
    )
