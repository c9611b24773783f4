"""Catalog of stored model versions and the services that serve them."""

from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, lit, unix_micros

from classmill.frames import (
    broadcast_if_small,
    collect_at_most,
    create_local_df,
    run_concurrently,
)
from classmill.model import Classifier
from classmill.operators.pairing import latest_per_key
from classmill.operators.requests import Routes
from classmill.sources.model_store import load_model
from classmill.sources.model_tables import MODEL_SCHEMA, from_row, load_models, to_row
from classmill.sources.stored_tables import AppendTable, KeyedTable
from classmill.sources.tables import FEATURES, SCHEMAS, read_table

MAX_LOADED_VERSIONS = 20_000
VERSION_SCHEMA = f"model_id bigint, prefix string, published_at timestamp, uri string, {MODEL_SCHEMA}"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_UNIT_WEIGHTS = "transform(weights, row -> zip_with(row, scales, (weight, scale) -> weight / scale))"
_MODEL = f"struct(classes, means, scales, {_UNIT_WEIGHTS} AS unit_weights, intercepts) AS model"


class ModelVersion(NamedTuple):
    model_id: int
    prefix: str
    published_at: datetime
    model: Classifier
    uri: str | None


class Catalog(NamedTuple):
    """Model versions conforming to `VERSION_SCHEMA`, and the services that serve them.

    Versions are ordered by publish time; on a tie, the higher id is the newer version.
    The services table is loaded lazily.
    """

    versions: DataFrame
    open_services: Callable[[], DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Catalog":
        """Read the `model_versions` and `model_services` tables, whose models use the standard `FEATURES`."""
        column_overrides = {
            "uri": lit(None).cast("string"),
            "features": lit(list(FEATURES)),
            "label_type": lit("bigint"),
            "classes": col("classes").cast("array<string>"),
        }
        versions_df = read_table(spark, data_dir, "model_versions").withColumns(
            column_overrides
        )
        return cls(versions_df, lambda: read_table(spark, data_dir, "model_services"))

    @property
    def services(self) -> DataFrame:
        """The service-to-model mapping: (service_name, model_id)."""
        return self.open_services()

    def in_use(self) -> "Catalog":
        """Return the catalog filtered to versions referenced by at least one service."""
        return self._replace(
            versions=self.versions.join(self.services, "model_id", "left_semi")
        )

    def newest(self) -> ModelVersion:
        row = self._loadable().orderBy(desc("micros"), desc("model_id")).first()
        if row is None:
            raise LookupError("the catalog holds no model version")
        return _load(row)

    def oldest_first(self) -> list[ModelVersion]:
        rows = collect_at_most(
            self._loadable(), MAX_LOADED_VERSIONS, "model versions to load at once"
        )
        return [
            _load(row)
            for row in sorted(rows, key=lambda row: (row.micros, row.model_id))
        ]

    def routes(self) -> Routes:
        """Return (service_name, model_id, model) routes for the services whose model exists."""
        return self._routes(self._served())

    def upgrades(self) -> Routes:
        """Return routes with the model family's latest version added as `candidate_id` and `candidate`."""
        latest_df = self._terms().filter("valid_until IS NULL")
        candidates_df = latest_df.selectExpr(
            "prefix", "model_id AS candidate_id", "model AS candidate"
        )
        return self._routes(self._served().join(candidates_df, "prefix"))

    def routes_over_time(self) -> Routes:
        """Return a route per version in each service's model family, with the interval in which it was the latest."""
        families_df = self._served().select("service_name", "prefix")
        return self._routes(families_df.join(self._terms(), "prefix"))

    def _routes(self, routes_df: DataFrame) -> Routes:
        lookup_df, (max_classes, feature_counts) = run_concurrently(
            routes_df.sparkSession,
            lambda: broadcast_if_small(routes_df.drop("prefix")),
            self.versions.selectExpr(
                "coalesce(max(size(classes)), 2)", "collect_set(size(means))"
            ).first,
        )
        return Routes(lookup_df, max_classes, frozenset(feature_counts))

    def _served(self) -> DataFrame:
        return self.services.join(self.versions, "model_id").selectExpr(
            "service_name", "prefix", "model_id", _MODEL
        )

    def _terms(self) -> DataFrame:
        next_published_at = lead("published_at").over(
            Window.partitionBy("prefix").orderBy("published_at", "model_id")
        )
        intervals_df = self.versions.withColumn("valid_until", next_published_at)
        return intervals_df.selectExpr(
            "prefix", "model_id", _MODEL, "published_at AS valid_from", "valid_until"
        )

    def _loadable(self) -> DataFrame:
        return self.versions.withColumn("micros", unix_micros("published_at")).drop(
            "published_at"
        )


def _load(row: Row) -> ModelVersion:
    published_at = _EPOCH + timedelta(microseconds=row.micros)
    return ModelVersion(
        row.model_id, row.prefix, published_at, from_row(row.asDict()), row.uri
    )


class StoredCatalog:
    """A catalog persisted in a folder that supports updates during concurrent reads."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = AppendTable(spark, f"{folder}/versions", VERSION_SCHEMA)
        self._services = KeyedTable(
            spark,
            f"{folder}/services",
            f"{SCHEMAS['model_services']}, revision bigint",
            lambda df: latest_per_key(df, ["service_name"], ["revision"]),
        )

    def revision(self) -> int:
        """Return the revision number, which increases with every upsert to the services table."""
        return self._services.last_load()

    def read(self, revision: int | None = None) -> Catalog:
        # Read services first: versions are written before the services that reference them.
        services_df = self._services.read(revision).drop("revision")
        return Catalog(self._versions.read(), lambda: services_df)

    def take_over(self, catalog: Catalog) -> None:
        """Merge in another catalog: append its versions with new ids, then upsert its services."""
        self._add_new(catalog.versions)
        self.point(catalog.services)

    def add_published(self, versions_df: DataFrame) -> None:
        """Append (model_id, prefix, published_at, uri) rows with new ids. Executors load each model from its URI."""
        self._add_new(
            load_models(versions_df.select("model_id", "prefix", "published_at", "uri"))
        )

    def add_model(self, model: Classifier, prefix: str, uri: str | None = None) -> int:
        """Register a model with any features and labels as its family's latest version; return the assigned id."""
        # A service may still reference a deleted model, so that id must not be reused.
        ids_df = (
            self._versions.read()
            .select("model_id")
            .union(self._services.read().select("model_id"))
        )
        model_id = (ids_df.agg(F.max("model_id")).first()[0] or 0) + 1
        row = (
            model_id,
            prefix,
            datetime.now(timezone.utc),
            uri,
            *to_row(model).values(),
        )
        self._versions.append(create_local_df(self._spark, [row], VERSION_SCHEMA))
        return model_id

    def deploy(self, service_name: str, uri: str, prefix: str) -> int:
        """Register the model published at `uri` and route a service to it; return the assigned id."""
        model_id = self.add_model(load_model(self._spark, uri), prefix, uri)
        self.point(
            create_local_df(
                self._spark, [(service_name, model_id)], SCHEMAS["model_services"]
            )
        )
        return model_id

    def point(self, services_df: DataFrame) -> None:
        """Atomically upsert (service_name, model_id) rows. Other services are unchanged."""
        self._services.upsert(
            services_df.withColumn("revision", lit(self.revision() + 1))
        )

    def _add_new(self, versions_df: DataFrame) -> None:
        self._versions.append(
            versions_df.join(self._versions.read(), "model_id", "left_anti")
        )
