"""Approximate statistics with known error bounds, each computed in one scan without sorting the input."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    map_from_arrays,
    percentile,
    percentile_approx,
    pmod,
    posexplode,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from classmill.frames import create_local_df
from classmill.functions.sql import column, constant
from classmill.model import Classifier
from classmill.operators.metrics import classification_report, summarize
from classmill.operators.prediction import predict
from classmill.operators.shuffling import SEED
from classmill.storage import store

# A quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000
POINTS_PER_SKETCH = 2_000
CELLS_PER_BLOCK = 1_000
BOOTSTRAP_METRICS = ("accuracy", "macro_f1", "weighted_f1")


def sketch_distribution(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return (`by`, value, weight): weighted input values approximating each group's distribution within 0.0005.

    A group's weights sum to `POINTS_PER_SKETCH` times its row count. Sketches are merged in two
    stages, so with `n` partitions no reducer receives more than about 2 * sqrt(n) of them.
    """
    midpoints = constant(
        [(i + 0.5) / POINTS_PER_SKETCH for i in range(POINTS_PER_SKETCH)],
        "array<double>",
    )
    partition_groups = df.withColumn(
        "_team", floor(sqrt(spark_partition_id()))
    ).groupBy(*by, "_team")
    sketches = partition_groups.agg(
        count(column(value_col)).alias("weight"),
        percentile_approx(column(value_col), midpoints, SKETCH_ACCURACY).alias(
            "points"
        ),
    )
    return sketches.select(*by, explode("points").alias("value"), "weight")


def approx_quantiles(
    df: DataFrame, value_col: str, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return (`by`, percent, n, value) with an input value near each percentile and the exact count."""
    group_window = Window.partitionBy(*by)
    points = sketch_distribution(df, value_col, by).withColumns(
        {
            "up_to": F.sum("weight").over(group_window.orderBy("value")),
            "total": F.sum("weight").over(group_window),
        }
    )
    quantiles = [
        F.min(when(points.up_to / points.total >= percent / 100, points.value))
        for percent in percents
    ]
    quantiles_df = points.groupBy(*by).agg(
        expr(f"max(total) div {POINTS_PER_SKETCH} AS n"),
        array(*quantiles).alias("quantiles"),
    )
    by_percent = explode(map_from_arrays(lit(list(percents)), "quantiles")).alias(
        "percent", "value"
    )
    return quantiles_df.select(*by, "n", by_percent).select(
        *by, "percent", "n", "value"
    )


def approx_auc(model: Classifier, df: DataFrame, label: str) -> DataFrame:
    """Estimate one-vs-rest ROC AUC over scorable rows, as (label, n_positive, n_negative, auc).

    The probabilities of positive and negative examples are each approximated with `sketch_distribution`.
    This changes the AUC by at most 0.001, regardless of their distribution. The AUC is null if a
    class has no positive or no negative examples.
    """
    scored = predict(model, df, ["classes", "probabilities"])
    per_class = scored.select(
        column(label).alias("truth"), inline(arrays_zip("classes", "probabilities"))
    )
    one_vs_rest = per_class.selectExpr(
        "classes AS label", "truth = classes AS positive", "probabilities"
    )
    points = sketch_distribution(
        one_vs_rest, "probabilities", ["label", "positive"]
    ).selectExpr(
        "label",
        "value",
        "IF(positive, weight, 0) AS positives",
        "IF(NOT positive, weight, 0) AS negatives",
    )
    # Zero-weight placeholders keep classes with no rows in the output.
    placeholders = create_local_df(
        df.sparkSession, [(name, 0.0, 0, 0) for name in model.classes], points.schema
    )

    # AUC is the fraction of positive-negative pairs where the positive scores higher; ties count as half.
    cumulative_window = Window.partitionBy("label").orderBy("value")
    ties_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    negatives_below = (
        F.sum("negatives").over(cumulative_window)
        - F.sum("negatives").over(ties_window) / 2
    )
    return (
        points.union(placeholders)
        .withColumn("wins", col("positives") * negatives_below)
        .groupBy("label")
        .agg(
            expr(f"sum(positives) div {POINTS_PER_SKETCH} AS n_positive"),
            expr(f"sum(negatives) div {POINTS_PER_SKETCH} AS n_negative"),
            expr(
                "try_divide(sum(wins), double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )


def bootstrap_intervals(
    counts: DataFrame,
    resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute percentile bootstrap intervals from confusion counts, as (metric, n, estimate, lower, upper).

    Sampling n rows with replacement is equivalent to one multinomial draw over the confusion matrix
    cells, so individual rows are never resampled and the cost is independent of the row count.
    """
    resampled = _resample(store(counts), resamples, seed)
    summaries = summarize(
        classification_report(resampled.filter("n > 0"), ["resample"]), ["resample"]
    )
    metric_values = summaries.unpivot(
        ["resample", "n"], list(BOOTSTRAP_METRICS), "metric", "value"
    )
    bootstrap_value = when(col("resample") > 0, col("value"))
    return metric_values.groupBy("metric", "n").agg(
        F.max(when(col("resample") == 0, col("value"))).alias("estimate"),
        percentile(bootstrap_value, (1 - confidence) / 2).alias("lower"),
        percentile(bootstrap_value, (1 + confidence) / 2).alias("upper"),
    )


def _resample(counts: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Generate confusion counts for each bootstrap `resample`. Resample 0 holds the observed counts.

    Cells are hash-partitioned into blocks. Every task uses the same seed to sample the row count of
    each block, then samples how its own block's rows are distributed across cells.
    """
    n_blocks = 1 + counts.count() // CELLS_PER_BLOCK
    cell_key = ["true_label", "predicted_label"]
    blocks = counts.withColumn(
        "block", pmod(xxhash64(*cell_key), lit(n_blocks))
    ).groupBy("block")
    totals = blocks.agg(F.sum("n").alias("n")).toArrow()
    block_counts = np.zeros(n_blocks, np.int64)
    block_counts[totals["block"].to_numpy()] = totals["n"]

    def resample_block(cells: pa.Table) -> pa.Table:
        cells, block = (
            cells.sort_by([(name, "ascending") for name in cell_key]),
            cells["block"][0].as_py(),
        )
        shared_rng = np.random.default_rng(seed)
        n_rows = block_counts.sum()
        cell_counts = cells["n"].to_numpy()
        sample_sizes = [
            shared_rng.multinomial(n_rows, block_counts / n_rows)[block]
            for _ in range(resamples)
        ]
        samples = np.random.default_rng([seed, block, 1]).multinomial(
            sample_sizes, cell_counts / cell_counts.sum()
        )
        counts_by_cell = pa.array(
            list(np.vstack([cell_counts, samples]).T.copy()), pa.list_(pa.int64())
        )
        return cells.select(cell_key).append_column("sizes", counts_by_cell)

    resampled = blocks.applyInArrow(
        resample_block,
        f"{counts.select(*cell_key).schema.toDDL()}, sizes array<bigint>",
    )
    return resampled.select(*cell_key, posexplode("sizes").alias("resample", "n"))
