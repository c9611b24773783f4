"""Test helpers to run DuckDB SQL on a data directory, compare results with DataFrames, and inspect Spark plans."""

import contextlib
import io
import math
import os
from collections.abc import Iterator
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from classmill.sources.tables import SCHEMAS, table_path
from classmill.streaming.runtime import session_settings


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, tolerance: float = 1e-8
) -> None:
    """Assert that `df` has the same column names, types and rows as the SQL result, ignoring row order."""
    expected = run_sql(data_dir, sql)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(table_to_rows(df.toArrow()), table_to_rows(expected), tolerance)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 0.0
) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def table_to_rows(table: pa.Table) -> list[tuple]:
    return [tuple(record.values()) for record in table.to_pylist()]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextlib.contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the formatted plan of each query executed in the block."""

    def get_recent_executions() -> dict[int, Any]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(200)
        )
        return {
            recent.apply(i).executionId(): recent.apply(i) for i in range(recent.size())
        }

    plans = []
    last_id = max(get_recent_executions(), default=-1)
    with session_settings(spark, {"spark.sql.ui.explainMode": "formatted"}):
        yield plans
    plans += [
        execution.physicalPlanDescription()
        for exec_id, execution in get_recent_executions().items()
        if exec_id > last_id
    ]


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point noise does not reorder rows."""
    exact_key = ["float" if isinstance(value, float) else repr(value) for value in row]
    return exact_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
