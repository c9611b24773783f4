"""Utilities for creating, joining and caching DataFrames and running Spark actions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classmill.errors import DataError

BROADCAST_ROWS = 20_000
BROADCAST_BYTES = 32 << 20
ARROW_BATCH_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each session's original value of this setting, with one entry per active `small_arrow_batches` context.
_saved_batch_bytes: dict[SparkSession, list[str | None]] = {}
_batch_lock = Lock()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory rows that Spark can read without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast the lookup side of a join if it is within the row and byte limits.

    A small DataFrame is collected once and broadcast. A larger one is returned unchanged, so the
    join shuffles and adaptive query execution handles skewed keys.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > BROADCAST_BYTES:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt: Column,
    n_salts: Column,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, salting the join key to mitigate skew.

    Each row of `df` has a `salt` in [0, `n_salts`), where `n_salts` is a per-key column of `lookup_df`.
    Unless the lookup table is small enough to broadcast, its rows are replicated for every salt value,
    which distributes each key's rows across that many tasks.
    """
    broadcast_df = broadcast_if_small(lookup_df)
    if broadcast_df is not lookup_df:
        return df.join(broadcast_df, key, how)
    salted_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0).cast("bigint"), n_salts - 1))
    )
    return (
        df.withColumn("_salt", salt)
        .join(salted_lookup_df, [key, "_salt"], how)
        .drop("_salt")
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small aggregate, raising `DataError` instead of truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DataError(f"more than {limit:,} {description}")
    return rows


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` within the context. Lineage is preserved, so partitions are recomputed after executor loss."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to about `ARROW_BATCH_BYTES`.

    Spark's default limit is tens of megabytes, which batches reach when each row holds a matrix.
    Contexts may overlap across threads; the last to exit restores the session's original setting.
    """
    with _batch_lock:
        saved_values = _saved_batch_bytes.setdefault(spark, [])
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(_BATCH_SETTING, None)
        )
        spark.conf.set(_BATCH_SETTING, ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        with _batch_lock:
            original_value = saved_values.pop()
            if not saved_values:
                del _saved_batch_bytes[spark]
                if original_value is None:
                    spark.conf.unset(_BATCH_SETTING)
                else:
                    spark.conf.set(_BATCH_SETTING, original_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that none is blocked by another's straggler tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
