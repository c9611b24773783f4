"""Export models to Spark ML for applications that do not have this package installed."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from classmill.model import Classifier
from classmill.operators.prediction import scoring_projections


def to_pipeline_model(
    model: Classifier, outputs: Sequence[str] = ("prediction", "probability")
) -> PipelineModel:
    """Build a Spark ML model that scores raw features exactly like `predict`, using one built-in stage.

    Persist it with `save` and load it with `PipelineModel.load` from any language that Spark supports.
    """
    query = "__THIS__"
    for projection in scoring_projections(model, outputs):
        query = f"(SELECT {', '.join(projection)} FROM {query})"
    return PipelineModel([SQLTransformer(statement=query)])
