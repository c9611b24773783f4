"""JSON scoring requests: `{"instances": [[...], ...]}` in, `{"predictions": [...]}` out.

An invalid request gets an `error` code instead of failing the job:

- `no_model`: its service has no model.
- `unreadable`: the body is not a strict JSON object whose `instances` is a list of lists of finite
  numbers and nulls.
- `wrong_width`: an instance does not have exactly one value per feature.
- `missing_value`: a value is null.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, expr, flatten, posexplode

from classmill.frames import broadcast_if_small, create_local_df
from classmill.functions.json_body import envelope_sql, instances_sql
from classmill.functions.sql import quoted
from classmill.model import Classifier
from classmill.operators.features import name_features
from classmill.operators.prediction import predictions_sql


class Routes(NamedTuple):
    """A lookup table from `service_name` to models, ready to be joined to requests.

    Models are structs in the format `predict_by_row` expects, with at most `max_classes` classes and a
    feature count in `widths`. Classes are JSON-encoded so that labels of different types can share the table.
    """

    table: DataFrame
    max_classes: int
    widths: frozenset[int]

    @classmethod
    def of(cls, spark: SparkSession, models: Mapping[str, Classifier]) -> "Routes":
        """Build routes from models keyed by service name, without a catalog. `model_id` is the index in `models`."""
        numeric_fields = "means array<double>, unit_weights array<array<double>>, intercepts array<double>"
        schema = f"service_name string, model_id bigint, model struct<classes array<string>, {numeric_fields}>"
        rows = [
            (
                name,
                model_id,
                (
                    model.json_classes,
                    model.scaler.means,
                    model.unit_weights.tolist(),
                    model.intercepts,
                ),
            )
            for model_id, (name, model) in enumerate(models.items())
        ]
        max_classes = max(len(model.classes) for model in models.values())
        widths = frozenset(len(model.features) for model in models.values())
        return cls(
            broadcast_if_small(create_local_df(spark, rows, schema)),
            max_classes,
            widths,
        )


def validate_requests(requests: DataFrame, n_features: int) -> DataFrame:
    """Parse and validate `body`, adding `error` and `instances` (null for invalid requests)."""
    return _validate_instances(_parse_requests(requests), n_features)


def explode_instances(
    validated: DataFrame, features: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Explode requests into one row per instance: (`keep_columns`, instance_no, `features`)."""
    # Given a bare column, Spark would infer a non-empty filter and parse each body again to evaluate it.
    exploded = posexplode(coalesce("instances", array()))
    return name_features(
        validated.select(*keep_columns, exploded.alias("instance_no", "_instance")),
        "_instance",
        features,
    )


def score_each_request(requests: DataFrame, routes: Routes) -> DataFrame:
    """Replace `body` with `model_id`, `response` and `error`. Exactly one of `response` and `error` is null.

    Instances must list features in the order of the service's model. Scoring needs no shuffle
    unless the routes table is too large to broadcast.
    """
    # Validate against the first instance's width before joining, so raw bodies are not carried through the join.
    parsed = (
        _parse_requests(requests)
        .drop("body")
        .withColumn("_width", expr("array_size(get(instances, 0))"))
    )
    routed = _validate_instances(parsed, "_width").join(
        routes.table, "service_name", "left"
    )
    error = """CASE
        WHEN model_id IS NULL THEN 'no_model'
        WHEN _width != size(model.means) AND error IS DISTINCT FROM 'unreadable' THEN 'wrong_width'
        ELSE error
    END"""
    predictions = (
        f"array_join({predictions_sql('instances', 'model', routes.widths)}, ',')"
    )
    return routed.selectExpr(
        *(quoted(name) for name in requests.columns if name != "body"),
        "model_id",
        f"""IF({error} IS NULL, '{{"predictions":[' || {predictions} || ']}}', NULL) AS response""",
        f"{error} AS error",
    )


def score_deduplicated_requests(requests: DataFrame, routes: Routes) -> DataFrame:
    """Deduplicate the output of `score_each_request`. Only the small responses are shuffled, after partial aggregation."""
    return score_each_request(requests, routes).distinct()


def _parse_requests(requests: DataFrame) -> DataFrame:
    with_envelope = requests.withColumn("_envelope", expr(envelope_sql("body")))
    return with_envelope.withColumn(
        "instances", expr(instances_sql("_envelope", "body"))
    ).drop("_envelope")


def _validate_instances(parsed: DataFrame, width: int | str) -> DataFrame:
    # JSON has no NaN, so searching for it with array_contains returns null if and only if a value is null.
    error = f"""CASE
        WHEN _values IS NULL OR greatest(array_max(_values), -array_min(_values)) = double('inf') THEN 'unreadable'
        WHEN exists(instances, instance -> size(instance) != {width}) THEN 'wrong_width'
        WHEN array_contains(_values, double('nan')) IS NULL THEN 'missing_value'
    END"""
    return (
        parsed.withColumn("_values", flatten("instances"))
        .withColumn("error", expr(error))
        .withColumn("instances", expr("IF(error IS NULL, instances, NULL)"))
        .drop("_envelope", "_values")
    )
