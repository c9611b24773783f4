"""Model serialization and the versioned model store.

A model is stored as a folder whose `model.json` holds its features, scaler, classes and coefficients.
Published models are stored at `<base>/<prefix>/model_<YYYYMMDD_HHMMSS>` and also have a `metadata.json`.
"""

import logging
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from classmill.model import Classifier, Scaler
from classmill.storage import exists, list_matching_names, read_json, write_json

log = logging.getLogger(__name__)

# Downstream consumers depend on this version name format and metadata key.
VERSION_NAME = "model_%Y%m%d_%H%M%S"
URI_KEY = "model_s3_path"


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> None:
    write_json(
        spark,
        path,
        [
            {"feature": name, "mean": mean, "scale": scale}
            for name, mean, scale in scaler
        ],
    )


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    return Scaler(
        *zip(
            *(
                (row["feature"], row["mean"], row["scale"])
                for row in read_json(spark, path)
            )
        )
    )


def save_model(spark: SparkSession, model: Classifier, uri: str) -> None:
    """Save a model with its scaler and classes. Raise `FileExistsError` if `uri` already holds a model."""
    write_json(spark, f"{uri}/model.json", model.to_record())


def load_model(spark: SparkSession, uri: str) -> Classifier:
    return Classifier.from_record(read_json(spark, f"{uri}/model.json"))


def write_model_metadata(spark: SparkSession, uri: str, folder: str) -> None:
    """Record a published model's URI in `folder`."""
    write_json(spark, f"{folder}/metadata.json", {URI_KEY: uri})


def read_model_uri(spark: SparkSession, folder: str) -> str:
    """Return the model URI that `write_model_metadata` recorded in `folder`."""
    return read_json(spark, f"{folder}/metadata.json")[URI_KEY]


def version_path(prefix: str, now: datetime) -> str:
    """Return the path of a version published at `now`, relative to the store's base URI."""
    if {"", ".", ".."} & set(prefix.split("/")):
        raise ValueError(f"a prefix must be a plain relative path, not {prefix!r}")
    return f"{prefix}/{now.astimezone(timezone.utc).strftime(VERSION_NAME)}"


def version_uri(base_uri: str, prefix: str, now: datetime) -> str:
    return f"{base_uri.rstrip('/')}/{version_path(prefix, now)}"


def publish_model(
    spark: SparkSession,
    model: Classifier,
    base_uri: str,
    prefix: str,
    now: datetime | None = None,
) -> str:
    """Publish a new model version and return its URI.

    Versions are immutable: publishing to a prefix twice in the same second raises `FileExistsError`.
    """
    uri = version_uri(base_uri, prefix, now or datetime.now(timezone.utc))
    save_model(spark, model, uri)
    write_model_metadata(spark, uri, uri)
    log.info("published %s", uri)
    return uri


def list_versions(spark: SparkSession, base_uri: str, prefix: str) -> list[str]:
    """Return the URIs of the versions under `prefix`, newest first."""
    prefix_uri = f"{base_uri.rstrip('/')}/{prefix}"
    version_uris = (
        f"{prefix_uri}/{name}"
        for name in list_matching_names(spark, prefix_uri, "model_*")
    )
    return [uri for uri in version_uris if exists(spark, f"{uri}/model.json")]


def publish_model_idempotent(
    spark: SparkSession, model: Classifier, base_uri: str, prefix: str, since: datetime
) -> str:
    """Publish a model, reusing any identical version published at or after `since` so retries are safe."""
    earliest_uri = version_uri(base_uri, prefix, since)
    for uri in list_versions(spark, base_uri, prefix):
        if uri >= earliest_uri and load_model(spark, uri) == model:
            if not exists(spark, f"{uri}/metadata.json"):
                write_model_metadata(spark, uri, uri)
            return uri
    return publish_model(spark, model, base_uri, prefix)
