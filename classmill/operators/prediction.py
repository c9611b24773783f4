"""Score rows with classifiers, using native column expressions that work in batch and streaming.

Scoring adds any of these columns; a row with a null, NaN or infinite feature gets nulls.

- `prediction`: the class with the highest score, ties going to the lowest class.
- `probability`: the probability of that class.
- `classes`: the model's classes, in ascending order.
- `probabilities`: the probability of each class.
- `margins`: the highest score minus each class's score.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from classmill.functions.sql import array_sql, constant_sql, double_sql, quoted, sum_sql
from classmill.model import Classifier

# Finite features can still overflow a score. If a feature's magnitude exceeds `OVERFLOW_THRESHOLD`, all
# scores in that row are multiplied by `OVERFLOW_SCALE`. It is a power of two, so order and ties are preserved.
OVERFLOW_THRESHOLD = 2.0**500
OVERFLOW_SCALE = 2.0**-600


class _ModelSql(NamedTuple):
    """Model parameters as SQL expressions. Numbers are never null, and weights apply to unscaled features."""

    classes: str
    means: Sequence[str]
    weights: Sequence[Sequence[str]]
    intercepts: Sequence[str]


def predict(
    model: Classifier, df: DataFrame, outputs: Sequence[str] = ("prediction",)
) -> DataFrame:
    """Score rows of raw features and add the `outputs` columns, replacing any with the same name."""
    return _apply(df, scoring_projections(model, outputs), outputs)


def predict_by_row(
    df: DataFrame,
    features: Sequence[str],
    model_column: str,
    max_classes: int,
    outputs: Sequence[str] = ("prediction",),
) -> DataFrame:
    """Score each row with the model struct in `model_column`, which has at most `max_classes` classes.

    The struct has the fields `classes`, `means`, `unit_weights` and `intercepts` of a `Classifier`.
    Outputs are null if the model's feature count does not match `features`.
    """
    feature_indices = range(len(features))
    class_indices = range(max_classes)
    model_sql = _ModelSql(
        f"{model_column}.classes",
        [f"coalesce(get({model_column}.means, {j}), 0D)" for j in feature_indices],
        [
            [
                f"coalesce(get(get({model_column}.unit_weights, {k}), {j}), 0D)"
                for j in feature_indices
            ]
            for k in class_indices
        ],
        # Pad models that have fewer classes with scores of negative infinity.
        [
            f"coalesce(get({model_column}.intercepts, {k}), double('-inf'))"
            for k in class_indices
        ],
    )
    width_matches = f"size({model_column}.means) = {len(features)}"
    return _apply(
        df, _build_projections(features, model_sql, outputs, width_matches), outputs
    )


def predictions_sql(instances: str, model_column: str, widths: Collection[int]) -> str:
    """Build SQL that predicts a class for each feature vector in the `instances` array.

    Vectors must be finite and match the width of the model struct. Each row's model may have any
    of the `widths` and any number of classes.
    """

    def build_scores_sql(width: int) -> str:
        def build_centred_sql(scale: float) -> str:
            factor = "" if scale == 1 else f" * {double_sql(scale)}"
            return array_sql(
                [
                    *(
                        f"(x[{j}] - {model_column}.means[{j}]){factor}"
                        for j in range(width)
                    ),
                    double_sql(scale),
                ]
            )

        may_overflow = f"greatest(0D, {', '.join(f'abs(x[{j}])' for j in range(width))}) > {double_sql(OVERFLOW_THRESHOLD)}"
        vectors = f"transform({instances}, x -> IF({may_overflow}, {build_centred_sql(OVERFLOW_SCALE)}, {build_centred_sql(1)}))"
        score = f"intercept * z[{width}] + {sum_sql([f'w[{j}] * z[{j}]' for j in range(width)])}"
        class_scores = f"zip_with({model_column}.unit_weights, {model_column}.intercepts, (w, intercept) -> {score})"
        return f"WHEN {width} THEN transform({vectors}, z -> {class_scores})"

    all_scores = f"CASE size({model_column}.means) {' '.join(map(build_scores_sql, sorted(widths) or [1]))} END"
    return f"transform({all_scores}, s -> {model_column}.classes[int(array_position(s, array_max(s))) - 1])"


def scoring_projections(model: Classifier, outputs: Sequence[str]) -> list[list[str]]:
    """Return the SQL select lists that implement `predict` when applied in order."""
    model_sql = _ModelSql(
        constant_sql(model.classes, f"array<{model.label_type}>"),
        [double_sql(mean) for mean in model.scaler.means],
        [[double_sql(weight) for weight in row] for row in model.unit_weights],
        [double_sql(intercept) for intercept in model.intercepts],
    )
    return _build_projections(model.features, model_sql, outputs)


def _apply(
    df: DataFrame, projections: Sequence[Sequence[str]], outputs: Sequence[str]
) -> DataFrame:
    # A feature may share its name with an output. Only the first projection reads features, so drop after it.
    scored = df.selectExpr(*projections[0]).drop(*outputs)
    for projection in projections[1:]:
        scored = scored.selectExpr(*projection)
    return scored


def _build_projections(
    features: Sequence[str],
    model_sql: _ModelSql,
    outputs: Sequence[str],
    width_matches: str = "true",
) -> list[list[str]]:
    """Build the scoring projections, structured around the JVM's 8 KB limit on JIT-compiled methods.

    Nulls are converted to NaN first, so later stages need no null checks. Long expressions are
    repeated within their projection, which makes Spark extract each into a separate method.
    """
    values = {
        f"_value{j}": f"coalesce(double({quoted(name)}), double('nan'))"
        for j, name in enumerate(features)
    }
    max_abs = f"greatest(0D, {', '.join(f'abs({value})' for value in values)})"
    guards = {
        "_finite": f"{max_abs} < double('inf') AND {width_matches}",
        "_damping": f"IF({max_abs} > {double_sql(OVERFLOW_THRESHOLD)}, {double_sql(OVERFLOW_SCALE)}, 1D)",
        "_undamping": f"IF({max_abs} > {double_sql(OVERFLOW_THRESHOLD)}, {double_sql(1 / OVERFLOW_SCALE)}, 1D)",
    }
    centred = {
        f"_x{j}": f"({value} - {mean}) * _damping"
        for j, (value, mean) in enumerate(zip(values, model_sql.means))
    }
    scores = {
        f"_score{k}": f"{intercept} * _damping + {sum_sql([f'{weight} * {x}' for weight, x in zip(row, centred)])}"
        for k, (row, intercept) in enumerate(
            zip(model_sql.weights, model_sql.intercepts)
        )
    }
    max_score = {"_best": f"greatest({', '.join(scores.values())})"}
    exp_scores = [f"exp(({score} - _best) * _undamping)" for score in scores]
    max_probability = {"_share": f"pow({sum_sql(exp_scores)}, -1D)"}
    argmax_cases = " ".join(f"WHEN {score} THEN {k}" for k, score in enumerate(scores))
    output_exprs = {
        "prediction": f"get({model_sql.classes}, CASE _best {argmax_cases} END)",
        "probability": "_share",
        "classes": model_sql.classes,
        "probabilities": array_sql(f"{exp_score} * _share" for exp_score in exp_scores),
        "margins": array_sql(f"(_best - {score}) * _undamping" for score in scores),
    }

    stages = [values, guards, centred, scores | max_score, max_probability]
    temp_columns = ", ".join(name for stage in stages for name in stage)
    return [
        *(
            ["*", *(f"{sql} AS {name}" for name, sql in stage.items())]
            for stage in stages
        ),
        [
            f"* EXCEPT ({temp_columns})",
            *(f"IF(_finite, {output_exprs[name]}, NULL) AS {name}" for name in outputs),
        ],
    ]
