"""Tests that the catalog can serve any published model and that jobs read only the tables they need."""

import json
from datetime import datetime, timezone
from pathlib import Path

import pytest

from classmill.frames import create_local_df
from classmill.model import Classifier, Scaler
from classmill.operators.prediction import predict_by_row
from classmill.plans import evaluation, serving
from classmill.plans.deployment import serve_backlog
from classmill.sources.catalog import Catalog, StoredCatalog
from classmill.sources.model_store import load_model, publish_model
from classmill.sources.model_tables import publish_versions
from classmill.sources.tables import SCHEMAS

NOW = datetime(2025, 3, 1, tzinfo=timezone.utc)


def make_last_feature_classifier(features, classes):
    zeros = (0.0,) * len(features)
    return Classifier(
        Scaler.identity(features), classes, (zeros, (*zeros[1:], 1.0)), (0.0, 0.0)
    )


MODELS = {
    "reordered": make_last_feature_classifier(
        ["petal_width", "sepal_width", "petal_length", "sepal_length"], (0, 1)
    ),
    "wide": make_last_feature_classifier(list("abcdef"), ('say "ñ"', "z ")),
    "flag": make_last_feature_classifier(["x"], (False, True)),
    "fraction": make_last_feature_classifier(["x"], (1.0, 2.5)),
}


def symlink_tables(source_dir, folder, *table_names):
    for name in table_names:
        (folder / f"{name}.parquet").symlink_to(Path(source_dir, f"{name}.parquet"))


def test_catalog_preserves_models_and_uris_and_validates_feature_count(spark, tmp_path):
    catalog = StoredCatalog(spark, f"{tmp_path}/catalog")
    uris = [
        publish_model(spark, model, f"{tmp_path}/store", name)
        for name, model in MODELS.items()
    ]
    *initial_models, (last_name, last_uri) = zip(MODELS, uris)
    version_rows = [
        (model_id, name, NOW, uri)
        for model_id, (name, uri) in enumerate(initial_models)
    ]
    schema = "model_id long, prefix string, published_at timestamp, uri string"
    catalog.add_published(create_local_df(spark, version_rows, schema))
    services = [(name, model_id) for model_id, name, _, _ in version_rows] + [
        ("withdrawn", 3)
    ]
    catalog.point(create_local_df(spark, services, SCHEMAS["model_services"]))
    catalog.deploy(last_name, last_uri, last_name)
    assert [
        (version.model, version.uri) for version in catalog.read().oldest_first()
    ] == [*zip(MODELS.values(), uris)]

    cases = [
        ("reordered", [[-9, 0, 0, 1]], '{"predictions":[1]}', None),
        (
            "wide",
            [[0, 0, 0, 0, 0, -1], [0, 0, 0, 0, 0, 1]],
            '{"predictions":["say \\"ñ\\"","z "]}',
            None,
        ),
        ("wide", [[0, 0, 0, 1]], None, "wrong_width"),
        ("flag", [[1], [0]], '{"predictions":[true,false]}', None),
        ("fraction", [[-1]], '{"predictions":[1.0]}', None),
        ("withdrawn", [[1]], None, "no_model"),
    ]
    rows = [
        (i, service, json.dumps({"instances": instances}))
        for i, (service, instances, *_) in enumerate(cases)
    ]
    requests_df = create_local_df(
        spark, rows, "request_id long, service_name string, body string"
    )
    responses_df = serve_backlog(requests_df, catalog, str(tmp_path)).orderBy(
        "request_id"
    )
    assert responses_df.select("response", "error").collect() == [
        case[2:] for case in cases
    ]

    routes_df, max_classes, _ = catalog.read().routes()
    scored_df = predict_by_row(
        routes_df.selectExpr("*", "1D AS x"), ["x"], "model", max_classes
    )
    assert {
        row.service_name for row in scored_df.filter("prediction IS NULL").collect()
    } == {"reordered", "wide"}


def test_publish_versions_is_idempotent_and_never_overwrites_another_model(
    spark, sample_dir, tmp_path
):
    catalog = Catalog.read(spark, sample_dir)
    latest = catalog.newest()
    existing_uri = publish_model(
        spark, MODELS["flag"], str(tmp_path), latest.prefix, latest.published_at
    )
    results_df = publish_versions(catalog.versions, str(tmp_path))
    uris = dict(results_df.select("model_id", "uri").collect())
    files = sorted(tmp_path.rglob("*"))
    assert (
        dict(results_df.select("model_id", "uri").collect()),
        sorted(tmp_path.rglob("*")),
    ) == (uris, files)
    assert (uris[latest.model_id], load_model(spark, existing_uri)) == (
        None,
        MODELS["flag"],
    )
    published = [
        version for version in catalog.oldest_first() if uris[version.model_id]
    ]
    assert published and all(
        load_model(spark, uris[version.model_id]) == version.model
        for version in published
    )


def test_evaluate_by_site_runs_without_model_services_table(
    spark, sample_dir, tmp_path
):
    symlink_tables(sample_dir, tmp_path, "specimens", "model_versions")
    assert evaluation.evaluate_by_site(spark, str(tmp_path)).count() > 0


def test_feature_drift_does_not_overflow_on_large_values(spark, sample_dir, tmp_path):
    symlink_tables(sample_dir, tmp_path, "model_versions", "model_services")
    route = Catalog.read(spark, sample_dir).routes().table.first()
    request = (1, route.service_name, NOW, '{"instances":[[1e200,1,1,1],[3,3,1,1]]}')
    create_local_df(spark, [request], SCHEMAS["scoring_requests"]).write.parquet(
        f"{tmp_path}/scoring_requests.parquet"
    )
    drift = {
        row.feature_name: row
        for row in serving.request_feature_drift(spark, str(tmp_path)).collect()
    }
    assert drift["sepal_length"][-2:] == pytest.approx(
        [5e199 / route.model.scales[0]] * 2
    )
    assert drift["sepal_width"].std_z == pytest.approx(1 / route.model.scales[1])
