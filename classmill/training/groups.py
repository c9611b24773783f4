"""Fit a scaler and a classifier per group, for any number of groups of any size.

Each small group is fitted in a single task. Large groups are sharded and fitted together in shared
Newton passes: each shard computes partial sums, and each group's solver state is a row in a
materialised table. Neither group size nor group count creates a single-node bottleneck.

The number of tasks is derived from the row count, so the data per task does not grow with the table.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classmill.errors import ConvergenceError, DataError
from classmill.frames import cached, salted_join, small_arrow_batches, union_all
from classmill.functions.moments import mean_sql, scale_sql
from classmill.functions.sql import array_sql, column, quoted
from classmill.functions.values import all_finite_sql
from classmill.model import INTERCEPT
from classmill.operators.features import feature_vector
from classmill.storage import scratch_folder, store
from classmill.training import newton

SHARD_ROWS = 25_000

# Target bytes of row data sorted per task. Each row adds `_ROW_BYTES` of overhead on top of its features.
_TASK_BYTES = 96 << 20
_ROW_BYTES = 96
_MAX_SALTS = 4_096
_COEFFICIENTS = "weights array<array<double>>, intercepts array<double>"
_SEARCH = "trial array<array<double>>, best array<array<double>>, objective double, slope double, done boolean"

_Record = dict[str, Any]


class GroupModels(NamedTuple):
    """`models` has columns (group, n_train, classes, means, scales, weights, intercepts), one row per model.

    `skipped` has columns (group, n_train, classes) and lists the groups with fewer than two classes.
    """

    models: DataFrame
    skipped: DataFrame


def fit_per_group(
    df: DataFrame,
    key: Sequence[str],
    group: str,
    features: Sequence[str],
    label: str,
    c: float = 1.0,
    shard_rows: int = SHARD_ROWS,
) -> GroupModels:
    """Standardise and fit each group independently. Raises `DataError` on a null or infinite value.

    The row `key` is only used to distribute a large group's rows evenly across its shards.
    """
    stats_df = store(_compute_group_stats(df, group, features, label))
    is_trainable = size("classes") > 1
    is_large = col("n_train") > shard_rows
    row_counts = (
        zeroifnull(F.sum(when(condition, col("n_train"))))
        for condition in (is_large, ~is_large)
    )
    n_invalid_groups, n_large_rows, n_small_rows = stats_df.agg(
        count_if(~col("usable")), *row_counts
    ).first()
    if n_invalid_groups:
        raise DataError(
            f"{n_invalid_groups} groups have rows with a missing or infinite value"
        )

    groups = stats_df.where(is_trainable).drop("usable")
    rows = df.select(
        column(group).alias("group"),
        column(label).alias("label"),
        feature_vector(features).alias("values"),
        xxhash64(*map(column, key)).alias("hash"),
    )
    large_tasks, small_tasks = (
        _count_tasks(df.sparkSession, n, len(features))
        for n in (n_large_rows, n_small_rows)
    )
    if n_large_rows:
        # A large group has far more rows than salts, so replicating its statistics per salt is cheap.
        n_salts = lit(min(8 * large_tasks, _MAX_SALTS))
        packed_df = _pack_shards(
            rows, groups.where(is_large), shard_rows, n_salts, large_tasks
        )
        with small_arrow_batches(df.sparkSession), cached(packed_df) as shards:
            large_models_df = _fit_large_groups(
                shards, groups.where(is_large), c, shard_rows
            )
        large_groups_df = stats_df.where(is_large).select("group")
        remaining_df = salted_join(
            rows, large_groups_df, "group", pmod("hash", n_salts), n_salts, "left_anti"
        )
        models_df = _fit_small_groups(
            remaining_df, groups.where(~is_large), c, small_tasks
        ).union(large_models_df)
    else:
        models_df = _fit_small_groups(rows, groups, c, small_tasks)
    skipped_df = stats_df.where(~is_trainable).select("group", "n_train", "classes")
    return GroupModels(
        models_df.withColumnRenamed("group", group),
        skipped_df.withColumnRenamed("group", group),
    )


def group_coefficients(
    models_df: DataFrame, group: str, features: Sequence[str]
) -> DataFrame:
    """Return coefficients as (group, label, term, weight, n_train). Binary models list only the higher label."""
    per_class_df = models_df.select(
        quoted(group),
        "n_train",
        size("classes").alias("n_classes"),
        posexplode(arrays_zip("classes", "weights", "intercepts")),
    ).where("pos > 0 OR n_classes > 2")
    terms = map_from_arrays(
        lit([*features, INTERCEPT]), array_append("col.weights", col("col.intercepts"))
    )
    return per_class_df.select(
        quoted(group),
        col("col.classes").alias("label"),
        explode(terms).alias("term", "weight"),
        "n_train",
    )


def _compute_group_stats(
    df: DataFrame, group: str, features: Sequence[str], label: str
) -> DataFrame:
    """Return per-group statistics as (group, n_train, classes, means, scales, usable).

    Classes are collected in a separate scan, because collecting a set in the same aggregation would force a sort.
    """
    feature_exprs = [f"double({quoted(name)})" for name in features]
    is_valid = f"({all_finite_sql(features)} AND {quoted(label)} IS NOT NULL AND {quoted(group)} IS NOT NULL) IS TRUE"
    stats_df = df.groupBy(column(group).alias("group")).agg(
        count("*").alias("n_train"),
        expr(array_sql(map(mean_sql, feature_exprs))).alias("means"),
        expr(array_sql(map(scale_sql, feature_exprs))).alias("scales"),
        expr(f"bool_and({is_valid})").alias("usable"),
    )
    labels_df = df.select(
        column(group).alias("group"), column(label).alias("label")
    ).distinct()
    classes_df = labels_df.groupBy("group").agg(
        sort_array(collect_list("label")).alias("classes")
    )
    return stats_df.join(classes_df, "group", "left").select(
        "group", "n_train", "classes", "means", "scales", "usable"
    )


def _count_tasks(spark: SparkSession, n_rows: int, n_features: int) -> int:
    n_bytes = n_rows * (_ROW_BYTES + 8 * n_features)
    return max(math.ceil(n_bytes / _TASK_BYTES), spark.sparkContext.defaultParallelism)


def _cogroup_with_stats(
    rows: DataFrame, stats_df: DataFrame, keys: Sequence[str], n_tasks: int
) -> PandasCogroupedOps:
    """Cogroup rows and statistics by `keys` into `n_tasks` partitions, ignoring `spark.sql.shuffle.partitions`."""
    grouped_rows, grouped_stats = (
        df.repartition(n_tasks, *keys).groupBy(*keys) for df in (rows, stats_df)
    )
    return grouped_rows.cogroup(grouped_stats)


def _fit_small_groups(
    rows: DataFrame, groups: DataFrame, c: float, n_tasks: int
) -> DataFrame:
    schema = StructType.fromDDL(f"{groups.schema.toDDL()}, {_COEFFICIENTS}")
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group_rows: pa.Table, stats: pa.Table) -> pa.Table:
        if not stats.num_rows:
            return arrow_schema.empty_table()
        (group,) = stats.to_pylist()
        search = newton.minimize(
            _standardize_rows(_to_matrix(group_rows, group), group),
            _zero_coefficients(group),
            c,
        )
        if not search.done:
            raise ConvergenceError(f"no optimum for the group {group['group']}")
        return pa.Table.from_pylist([group | _coefficients(search)], arrow_schema)

    return _cogroup_with_stats(
        rows.drop("hash"), groups, ["group"], n_tasks
    ).applyInArrow(fit_group, schema)


def _fit_large_groups(
    shards: DataFrame, groups: DataFrame, c: float, shard_rows: int
) -> DataFrame:
    converged_dfs = []
    run_pass = partial(_run_solver_pass, shards, shard_rows)
    with scratch_folder(shards.sparkSession, "passes") as folder:
        warm_start_df = run_pass(
            groups, partial(_compute_warm_start_sums, c=c), partial(_init_search, c=c)
        )
        pending_df = store(warm_start_df, f"{folder}/pilot")
        for i in range(newton.MAX_PASSES):
            state_df = store(
                run_pass(pending_df, _compute_loss_sums, partial(_advance_search, c=c)),
                f"{folder}/{i}",
            )
            converged_dfs.append(
                state_df.where("done").select(*groups.columns, "weights", "intercepts")
            )
            pending_df = state_df.where("NOT done")
            if pending_df.isEmpty():
                return store(union_all(converged_dfs))
    raise ConvergenceError(
        f"some groups have no optimum after {newton.MAX_PASSES} passes"
    )


def _pack_shards(
    rows: DataFrame, groups: DataFrame, shard_rows: int, n_salts: Column, n_tasks: int
) -> DataFrame:
    """Pack the rows of `groups` into binary matrices of about `shard_rows` rows, as (group, shard, matrix)."""

    def pack_shard(shard: pa.Table, stats: pa.Table) -> pa.Table:
        (group,) = stats.to_pylist()
        return stats.select(["group", "shard"]).append_column(
            "matrix", [[_to_matrix(shard, group).tobytes()]]
        )

    stats_df = groups.select(
        "group", "classes", "means", ceil(col("n_train") / shard_rows).alias("n_shards")
    )
    joined_df = salted_join(
        rows,
        stats_df.select("group", "n_shards"),
        "group",
        pmod("hash", n_salts),
        n_salts,
    )
    sharded_df = joined_df.selectExpr(
        "group", "pmod(hash, n_shards) AS shard", "label", "values"
    )
    shard_stats_df = stats_df.withColumn(
        "shard", expr("explode(sequence(0L, n_shards - 1))")
    )
    cogrouped = _cogroup_with_stats(
        sharded_df, shard_stats_df, ["group", "shard"], n_tasks
    )
    return cogrouped.applyInArrow(
        pack_shard,
        f"{groups.select('group').schema.toDDL()}, shard bigint, matrix binary",
    )


def _run_solver_pass(
    shards: DataFrame,
    shard_rows: int,
    groups: DataFrame,
    share: Callable[[newton.Rows, _Record], np.ndarray],
    step: Callable[[np.ndarray, _Record], newton.Search],
) -> DataFrame:
    """Aggregate the per-shard partial sums from `share` by group, then update each solver state with `step`."""

    def compute_shard_sums(shard: _Record) -> _Record:
        matrix = np.frombuffer(shard["matrix"]).reshape(len(shard["means"]) + 1, -1)
        return {
            "group": shard["group"],
            "sums": share(_standardize_rows(matrix, shard), shard),
        }

    def update_state(group: _Record) -> _Record:
        search = step(np.array(group["sums"]), group)
        points = {"trial": search.trial.tolist(), "best": search.best.tolist()}
        return group | search._asdict() | points | _coefficients(search)

    key_ddl = groups.select("group").schema.toDDL()
    stats_ddl = groups.select(
        "group", "n_train", "classes", "means", "scales"
    ).schema.toDDL()
    joined_df = salted_join(
        shards, groups, "group", col("shard"), ceil(col("n_train") / shard_rows)
    )
    partial_sums_df = _map_records(
        joined_df, compute_shard_sums, f"{key_ddl}, sums array<double>"
    )
    totals_df = _sum_vectors_by_key(partial_sums_df, "group", "sums").join(
        groups, "group"
    )
    return _map_records(
        totals_df, update_state, f"{stats_ddl}, {_COEFFICIENTS}, {_SEARCH}"
    )


def _compute_warm_start_sums(rows: newton.Rows, group: _Record, c: float) -> np.ndarray:
    return newton.WarmStart(_zero_coefficients(group), group["n_train"], c).sums(rows)


def _init_search(sums: np.ndarray, group: _Record, c: float) -> newton.Search:
    return newton.init_search_from_warm_start(
        sums, _zero_coefficients(group).shape, group["n_train"], c
    )


def _compute_loss_sums(rows: newton.Rows, group: _Record) -> np.ndarray:
    return newton.loss_sums(rows, np.array(group["trial"]))


def _advance_search(sums: np.ndarray, group: _Record, c: float) -> newton.Search:
    search = newton.Search(
        np.array(group["trial"]),
        np.array(group["best"]),
        group["objective"],
        group["slope"],
    )
    return newton.advance(search, sums, group["n_train"], c)


def _sum_vectors_by_key(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    """Sum vectors element-wise per key, using partial aggregation so no task receives all of a key's vectors."""
    totals_df = (
        df.select(key, posexplode(vector_col))
        .groupBy(key, "pos")
        .agg(F.sum("col").alias("total"))
    )
    sorted_elements = sort_array(collect_list(struct("pos", "total")))
    return totals_df.groupBy(key).agg(sorted_elements["total"].alias(vector_col))


def _zero_coefficients(group: _Record) -> np.ndarray:
    return np.zeros((len(group["classes"]) - 1, len(group["means"]) + 1))


def _coefficients(search: newton.Search) -> _Record:
    matrix = newton.to_matrix(search.trial)
    return {"weights": matrix[:, :-1].tolist(), "intercepts": matrix[:, -1].tolist()}


def _to_matrix(rows: pa.Table, group: _Record) -> np.ndarray:
    """Build a matrix with one column per training row: its class index followed by its features."""
    classes = pc.index_in(
        rows["label"], pa.array(group["classes"], rows["label"].type)
    ).to_numpy()
    values = pc.list_flatten(rows["values"]).to_numpy().reshape(-1, len(group["means"]))
    return np.vstack([classes, values.T])


def _standardize_rows(matrix: np.ndarray, group: _Record) -> newton.Rows:
    classes = matrix[0].astype(int)
    return newton.Rows.standardized(
        matrix[1:], group["means"], group["scales"], classes, np.ones(len(classes))
    )


def _map_records(
    df: DataFrame, map_fn: Callable[[_Record], _Record], schema: str
) -> DataFrame:
    """Apply `map_fn` to each row, where a row represents an entire group or shard."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [map_fn(record) for record in batch.to_pylist()], arrow_schema
            )

    return df.mapInArrow(map_batches, spark_schema)
