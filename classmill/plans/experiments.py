"""Jobs that train and compare multiple models on the specimens.

Each job fits all its models in shared passes over the data and evaluates them in one additional pass.
"""

import math
from collections.abc import Sequence
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, trunc, unix_date

from classmill.frames import create_local_df, run_concurrently
from classmill.functions.calendar import utc_day
from classmill.functions.sql import constant
from classmill.operators.comparison import ModelMetrics, evaluate_models
from classmill.operators.scaling import (
    Moments,
    fit_scaler,
    moments_by_part,
    scaler_from_moments,
)
from classmill.operators.shuffling import find_split_boundaries
from classmill.operators.splitting import find_folds, count_test_rows
from classmill.plans.inputs import SPECIMEN_KEY, complete_specimens, prepare_specimens
from classmill.plans.steps import resolve_job_folder
from classmill.sources.model_store import save_model
from classmill.sources.tables import FEATURES, LABEL
from classmill.training import Candidate, fit_candidates

N_FOLDS = 5
C_EXPONENTS = (-4, -3, -2, -1, 0, 1)
TRAIN_PERCENTS = (5, 10, 25, 50, 100)


def cross_validate_classifier(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return cross-validation accuracy and log loss per fold. With five folds, fold 0 is the hold-out set."""
    specimens = complete_specimens(spark, data_dir)
    scaler, folds = run_concurrently(
        spark,
        lambda: fit_scaler(specimens, FEATURES),
        lambda: find_folds(specimens, SPECIMEN_KEY, n_folds),
    )
    candidates = [
        Candidate(scaler, cohorts=set(range(n_folds)) - {fold})
        for fold in range(n_folds)
    ]
    fits = fit_candidates(specimens, LABEL, candidates, folds.part())
    scores = evaluate_models(
        [fit.require_model() for fit in fits], specimens, LABEL, folds.part()
    )
    results = [
        (fold, fits[fold].n_rows, score.n, score.accuracy, score.log_loss)
        for fold, score in enumerate(scores)
    ]
    return create_local_df(
        spark,
        results,
        "fold int, n_train bigint, n_test bigint, accuracy double, log_loss double",
    )


def tune_regularization(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exponents: Sequence[int] = C_EXPONENTS,
) -> DataFrame:
    """Fit with c = 10^exponent for each exponent, and save the model with the lowest hold-out log loss."""
    folder = resolve_job_folder(spark, output_dir, "tune_regularization")
    prepared = prepare_specimens(spark, data_dir)
    candidates = [
        Candidate(prepared.scaler, c=10.0**exponent) for exponent in exponents
    ]
    models = [
        fit.require_model() for fit in fit_candidates(prepared.train, LABEL, candidates)
    ]
    scores = evaluate_models(models, prepared.test, LABEL)
    best_index = min(
        range(len(models)), key=lambda i: (scores[i].log_loss, exponents[i])
    )
    save_model(spark, models[best_index], f"{folder}/model")
    results = [
        (exponent, model.weight_norm, score.accuracy, score.log_loss, i == best_index)
        for i, (exponent, model, score) in enumerate(zip(exponents, models, scores))
    ]
    schema = "c_exponent int, weight_norm double, accuracy double, log_loss double, is_best boolean"
    return create_local_df(spark, results, schema)


def learning_curve(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = TRAIN_PERCENTS
) -> DataFrame:
    """Return hold-out accuracy and log loss for models fitted on nested training subsets of increasing size.

    The subsets come from the end of the shuffled order and the hold-out set from its start. Metrics
    are null for a subset with fewer than two classes.
    """
    percents = sorted(percents, reverse=True)

    def get_offsets(n_rows: int) -> list[int]:
        n_test = count_test_rows(n_rows)
        return [
            n_test,
            *(
                n_rows - math.ceil(Fraction(percent * (n_rows - n_test), 100))
                for percent in percents
            ),
        ]

    specimens = complete_specimens(spark, data_dir)
    scaler, splits = run_concurrently(
        spark,
        lambda: fit_scaler(specimens, FEATURES),
        lambda: find_split_boundaries(specimens, SPECIMEN_KEY, get_offsets),
    )
    # Boundary 0 ends the hold-out set; each later boundary starts a training subset that includes all later splits.
    last_split = len(splits.bounds)
    candidates = [
        Candidate(scaler, cohorts=range(boundary + 1, last_split + 1))
        for boundary in range(1, last_split)
    ]
    fits = dict(
        zip(
            percents,
            fit_candidates(
                specimens.filter(~splits.before(0)), LABEL, candidates, splits.part()
            ),
        )
    )
    models = {percent: fit.model for percent, fit in fits.items() if fit.model}
    scores = dict.fromkeys(sorted(percents), ModelMetrics())
    scores.update(
        zip(
            models,
            evaluate_models(
                list(models.values()), specimens.filter(splits.before(0)), LABEL
            ),
        )
    )
    results = [
        (percent, fits[percent].n_rows, score.accuracy, score.log_loss)
        for percent, score in scores.items()
    ]
    return create_local_df(
        spark, results, "percent int, n_train bigint, accuracy double, log_loss double"
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hold-out accuracy and log loss with each feature dropped in turn; 'none' is the all-features baseline."""
    prepared = prepare_specimens(spark, data_dir)
    scalers = {
        "none": prepared.scaler,
        **{name: prepared.scaler.without(name) for name in FEATURES},
    }
    fits = fit_candidates(
        prepared.train, LABEL, [Candidate(scaler) for scaler in scalers.values()]
    )
    scores = evaluate_models(
        [fit.require_model().rescaled(prepared.scaler) for fit in fits],
        prepared.test,
        LABEL,
    )
    results = [
        (left_out, score.n, score.accuracy, score.log_loss)
        for left_out, score in zip(scalers, scores)
    ]
    return create_local_df(
        spark,
        results,
        "left_out string, n_test bigint, accuracy double, log_loss double",
    )


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and log loss per UTC month, using a scaler and model fitted on all earlier months."""
    specimens = complete_specimens(spark, data_dir, "measured_at")
    month_col = unix_date(trunc(utc_day("measured_at"), "month"))
    moments = moments_by_part(specimens, FEATURES, month_col)
    months = sorted(moments)

    candidates, cumulative_moments = [], [Moments()] * len(FEATURES)
    for i, month in enumerate(months):
        candidates.append(
            Candidate(
                scaler_from_moments(FEATURES, cumulative_moments), cohorts=months[:i]
            )
        )
        cumulative_moments = [
            acc + monthly for acc, monthly in zip(cumulative_moments, moments[month])
        ]
    fits = {
        month: fit
        for month, fit in zip(
            months, fit_candidates(specimens, LABEL, candidates, month_col)
        )
        if fit.model
    }

    model_index = array_position(constant(list(fits), "array<int>"), month_col) - 1
    scores = evaluate_models(
        [fit.model for fit in fits.values()], specimens, LABEL, model_index
    )
    results = [
        (
            date(1970, 1, 1) + timedelta(days=month),
            fit.n_rows,
            score.n,
            score.accuracy,
            score.log_loss,
        )
        for (month, fit), score in zip(fits.items(), scores)
    ]
    return create_local_df(
        spark,
        results,
        "month date, n_train bigint, n_test bigint, accuracy double, log_loss double",
    )
