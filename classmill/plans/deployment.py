"""Deploy models with different features and label types to one stored catalog, and serve requests from it."""

from pyspark.sql import DataFrame, SparkSession

from classmill.frames import run_concurrently
from classmill.functions.values import all_finite
from classmill.operators.requests import score_deduplicated_requests
from classmill.operators.scaling import fit_scaler
from classmill.plans.inputs import complete_scans
from classmill.plans.steps import default_model_store_uri, train_and_publish
from classmill.sources.catalog import Catalog, StoredCatalog
from classmill.sources.model_tables import publish_versions
from classmill.sources.tables import LABEL
from classmill.storage import store

SCAN_PREFIX = "models/scans"


def deploy_all_models(
    spark: SparkSession, data_dir: str, folder: str, scan_service: str
) -> StoredCatalog:
    """Publish every served version and a new model trained on the scans, and return a catalog of their URIs.

    Existing services keep their models, and the new model is deployed to `scan_service`. Raises
    `DataError` if the scans contain fewer than two classes.
    """
    active = Catalog.read(spark, data_dir).in_use()
    catalog = StoredCatalog(spark, f"{folder}/catalog")

    def publish_active_versions() -> None:
        # Versions with the same prefix may have timestamps in the same second, so each gets its own folder.
        versions = active.versions.selectExpr(
            "* EXCEPT (prefix)", "prefix || '/' || model_id AS prefix"
        )
        published = store(
            publish_versions(versions, default_model_store_uri(folder)),
            f"{folder}/published",
        )
        catalog.add_published(
            active.versions.drop("uri").join(
                published.select("model_id", "uri"), "model_id"
            )
        )
        catalog.point(active.services)

    def train_on_scans() -> str:
        scans, feature_names = complete_scans(spark, data_dir)
        scans = scans.filter(all_finite(feature_names))
        _, uri = train_and_publish(
            scans, fit_scaler(scans, feature_names), LABEL, folder, prefix=SCAN_PREFIX
        )
        return uri

    _, scan_model_uri = run_concurrently(spark, publish_active_versions, train_on_scans)
    catalog.deploy(scan_service, scan_model_uri, SCAN_PREFIX)
    return catalog


def serve_backlog(
    requests: DataFrame, catalog: StoredCatalog, folder: str
) -> DataFrame:
    """Score (`service_name`, `body`) requests using the catalog's current routes; write and return the responses."""
    return store(
        score_deduplicated_requests(requests, catalog.read().routes()),
        f"{folder}/responses",
    )
