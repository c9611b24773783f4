"""Jobs that fit, publish and promote models. Coefficients are returned as (label, term, weight) rows."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from classmill.frames import create_local_df, run_concurrently
from classmill.model import Classifier, Scaler
from classmill.operators.comparison import evaluate_models
from classmill.operators.scaling import fit_scaler
from classmill.plans.inputs import (
    SPECIMEN_KEY,
    complete_scans,
    complete_specimens,
    labelled_observations,
    prepare_specimens,
    scorable_specimens,
)
from classmill.plans.steps import (
    DEFAULT_PREFIX,
    coefficient_table,
    resolve_job_folder,
    default_model_store_uri,
    train_and_publish,
)
from classmill.sources.catalog import Catalog, ModelVersion, StoredCatalog
from classmill.sources.model_store import load_model
from classmill.sources.model_tables import load_models, publish_versions
from classmill.sources.tables import FEATURES, LABEL
from classmill.storage import store
from classmill.training import Solver, fit_logistic_regression, fit_per_group, trace_fit
from classmill.training.groups import group_coefficients

POSITIVE_CLASS = 2

# A new model replaces a service's current model only if it improves accuracy by more than this margin.
PROMOTION_MARGIN = Fraction(2, 100)


def train_and_publish_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_uri: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Fit on the unscaled observations and their latest labels, publish, and return the reloaded model's coefficients.

    `model_path` is the new version's URI relative to the model store's base URI.
    """
    folder = resolve_job_folder(spark, output_dir, "train_and_publish_model")
    base_uri = base_uri or default_model_store_uri(folder)
    observations = labelled_observations(spark, data_dir, folder)
    fit, uri = train_and_publish(
        observations, Scaler.identity(FEATURES), LABEL, folder, base_uri, prefix
    )
    model_path = uri.removeprefix(base_uri).lstrip("/")
    coefficients = coefficient_table(spark, load_model(spark, uri))
    return coefficients.withColumns(
        {"n_train": lit(fit.n_rows).cast("bigint"), "model_path": lit(model_path)}
    )


def fit_multiclass_classifier(
    spark: SparkSession, data_dir: str, solver: Solver = "newton"
) -> DataFrame:
    """Fit a multiclass classifier on the complete, standardised scans and return its coefficients."""
    scans, feature_names = complete_scans(spark, data_dir)
    fit = fit_logistic_regression(
        scans, fit_scaler(scans, feature_names), LABEL, solver=solver
    )
    return coefficient_table(spark, fit.model)


def fit_binary_classifier(
    spark: SparkSession, data_dir: str, positive: int = POSITIVE_CLASS
) -> DataFrame:
    """Fit a one-vs-rest classifier on the complete, standardised specimens and return its coefficients."""
    specimens = complete_specimens(spark, data_dir).withColumn(
        LABEL, col(LABEL) == positive
    )
    fit = fit_logistic_regression(specimens, fit_scaler(specimens, FEATURES), LABEL)
    terms = [
        (term, weight, fit.n_rows, fit.class_counts[True])
        for _, term, weight in fit.model.coefficients()
    ]
    return create_local_df(
        spark, terms, "term string, weight double, n_train bigint, n_positive bigint"
    )


def train_per_site_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a scaler and a classifier for each site; single-class sites are skipped and reported."""
    folder = resolve_job_folder(spark, output_dir, "train_per_site_models")
    specimens = complete_specimens(spark, data_dir, "site_id")
    models, skipped = fit_per_group(specimens, SPECIMEN_KEY, "site_id", FEATURES, LABEL)
    stored_models, _ = run_concurrently(
        spark,
        lambda: store(models, f"{folder}/models"),
        lambda: skipped.write.parquet(f"{folder}/skipped_sites"),
    )
    return group_coefficients(stored_models, "site_id", FEATURES)


def warm_start_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the latest stored model on the specimens, reusing its scaler, and publish it under the same prefix.

    Returns each coefficient with its `old_weight`, which is null for new classes.
    """
    folder = resolve_job_folder(spark, output_dir, "warm_start_refit")
    previous = Catalog.read(spark, data_dir).newest()
    rows = scorable_specimens(spark, data_dir)
    fit, _ = train_and_publish(
        rows,
        previous.model.scaler,
        LABEL,
        folder,
        prefix=previous.prefix,
        start=previous.model,
    )
    old_weights = {
        (label, term): weight
        for label, term, weight in previous.model.coefficients(every_class=True)
    }
    rows = [
        (label, term, old_weights.get((label, term)), weight)
        for label, term, weight in fit.model.coefficients()
    ]
    return create_local_df(
        spark, rows, "label bigint, term string, old_weight double, weight double"
    )


def training_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the specimens and return the coefficients, objective and maximum gradient per iteration."""
    specimens = complete_specimens(spark, data_dir)
    trace = [
        (
            iteration,
            [weight for _, _, weight in state.model.coefficients()],
            state.objective,
            state.max_gradient,
        )
        for iteration, state in enumerate(
            trace_fit(specimens, fit_scaler(specimens, FEATURES), LABEL)
        )
    ]
    return create_local_df(
        spark,
        trace,
        "iteration int, coefficients array<double>, objective double, max_gradient double",
    )


def publish_model_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each catalog version to a model store under its own timestamp, then reload it.

    If version paths collide, the store accepts the first version and rejects the rest.
    """
    folder = resolve_job_folder(spark, output_dir, "publish_model_versions")
    outcomes = store(
        publish_versions(
            Catalog.read(spark, data_dir).versions, default_model_store_uri(folder)
        ),
        f"{folder}/outcomes",
    )
    return load_models(outcomes).selectExpr(
        "model_id",
        "model_path",
        "uri IS NOT NULL AS published",
        "array_size(classes) AS n_classes",
        "aggregate(flatten(weights), 0D, (norm, weight) -> hypot(norm, weight)) AS weight_norm",
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on the specimens, publish, and promote the model wherever its accuracy gain exceeds `PROMOTION_MARGIN`.

    All models are compared on the same hold-out set, and a service without a model always gets the new one.
    Promotions are applied to a copy of the catalog at `<output_dir>/catalog`.
    """
    folder = resolve_job_folder(spark, output_dir, "retrain_and_promote")
    catalog = Catalog.read(spark, data_dir)
    catalog_copy = StoredCatalog(spark, f"{folder}/catalog")
    prepared, champions = run_concurrently(
        spark, lambda: prepare_specimens(spark, data_dir), catalog.in_use().oldest_first
    )
    (fit, _), _ = run_concurrently(
        spark,
        lambda: train_and_publish(prepared.train, prepared.scaler, LABEL, folder),
        lambda: catalog_copy.take_over(catalog),
    )
    new_model_id, decisions = run_concurrently(
        spark,
        lambda: catalog_copy.add_model(fit.model, DEFAULT_PREFIX),
        lambda: _decide_promotions(
            catalog.services, champions, fit.model, prepared.test
        ),
    )
    catalog_copy.point(
        decisions.filter("promoted").select(
            "service_name", lit(new_model_id).alias("model_id")
        )
    )
    return decisions


def _decide_promotions(
    services: DataFrame,
    champions: Sequence[ModelVersion],
    challenger: Classifier,
    test_df: DataFrame,
) -> DataFrame:
    """Return (service_name, old_accuracy, new_accuracy, promoted), using exact arithmetic to compare the margin."""
    new_score, *old_scores = evaluate_models(
        [challenger, *(version.model for version in champions)], test_df, LABEL
    )
    comparisons = [
        (
            version.model_id,
            old_score.accuracy,
            Fraction(new_score.n_correct - old_score.n_correct, new_score.n)
            > PROMOTION_MARGIN,
        )
        for version, old_score in zip(champions, old_scores, strict=True)
    ]
    comparison_df = create_local_df(
        test_df.sparkSession,
        comparisons,
        "model_id bigint, old_accuracy double, beaten boolean",
    )
    return services.join(comparison_df, "model_id", "left").select(
        "service_name",
        "old_accuracy",
        lit(new_score.accuracy).alias("new_accuracy"),
        coalesce("beaten", lit(True)).alias("promoted"),
    )
