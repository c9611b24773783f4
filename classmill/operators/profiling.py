"""Table profiling: shape, missing values and previews."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
)

from classmill.errors import DataError
from classmill.frames import collect_at_most
from classmill.functions.sql import array_sql, column
from classmill.functions.values import any_missing, missing_sql

MAX_PROFILED_PARTS = 1_000


class TableProfile(NamedTuple):
    """A table's row count and the number of missing values per column."""

    n_rows: int
    n_missing: dict[str, int]

    def require_complete(self, description: str) -> None:
        """Raise `DataError` if any value is missing."""
        missing_by_column = {
            name: count for name, count in self.n_missing.items() if count
        }
        if missing_by_column:
            raise DataError(f"{description} has missing values: {missing_by_column}")

    def to_report(self) -> dict:
        return {
            "n_rows": self.n_rows,
            "n_columns": len(self.n_missing),
            "n_missing": self.n_missing,
        }


def table_shape(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return (`group_by`, n_rows, n_columns), where `n_columns` excludes the grouping columns."""
    return df.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"),
        lit(len(df.columns) - len(group_by)).alias("n_columns"),
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Compute (column_name, n_rows, n_missing) for every column in a single scan."""
    counts = df.agg(*profile_aggregates(df, df.columns))
    missing_by_column = map_from_arrays(lit(df.columns), "n_missing")
    exploded = counts.select(
        "n_rows", explode(missing_by_column).alias("column_name", "n_missing")
    )
    return exploded.select("column_name", "n_rows", "n_missing")


def has_missing(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    group_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Return (`group_by`, n_rows, has_missing), flagging groups with a missing value in `columns`."""
    missing_flag = coalesce(bool_or(any_missing(df, columns)), lit(False))
    return df.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"), missing_flag.alias("has_missing")
    )


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in `columns` (default: all)."""
    return df.filter(~any_missing(df, columns))


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> TableProfile:
    columns = columns or df.columns
    row = df.agg(*profile_aggregates(df, columns)).first()
    return TableProfile(row.n_rows, dict(zip(columns, row.n_missing)))


def profile_parts(
    df: DataFrame, columns: Sequence[str], group_by: Column
) -> dict[object, TableProfile]:
    """Profile a small number of groups, such as splits, in a single scan. Missing groups get an empty profile."""
    counts = df.groupBy(group_by.alias("part")).agg(*profile_aggregates(df, columns))
    profiles = defaultdict(lambda: TableProfile(0, dict.fromkeys(columns, 0)))
    for row in collect_at_most(counts, MAX_PROFILED_PARTS, "parts to profile"):
        profiles[row.part] = TableProfile(row.n_rows, dict(zip(columns, row.n_missing)))
    return profiles


def assert_no_missing(
    df: DataFrame, columns: Sequence[str] | None = None, description: str = "the table"
) -> None:
    """Eagerly check `columns` and raise `DataError` if any value is missing."""
    profile(df, columns).require_complete(description)


def preview(
    df: DataFrame, key: str, edge_rows: int = 5, truncate_threshold: int = 60
) -> DataFrame:
    """Return the first and last `edge_rows` rows in key order, or all rows of a small table.

    Adds `row_no`, the position in that order, and `n_rows`. To avoid a global sort, the head and tail
    are top-k queries, and positions are derived from the row count.
    """
    n_rows = df.count()

    def take_with_row_numbers(
        order_by: Column, limit: int, first_row_no: int
    ) -> DataFrame:
        top_rows = df.orderBy(order_by).limit(limit)
        collected = top_rows.agg(
            sort_array(
                collect_list(struct(column(key).alias("key"), struct("*").alias("row")))
            )
        )
        exploded = collected.toDF("rows").select(posexplode("rows"))
        row_no = col("pos").cast("bigint") + first_row_no
        return exploded.select(
            "col.row.*",
            row_no.alias("row_no"),
            lit(n_rows).cast("bigint").alias("n_rows"),
        )

    if n_rows <= max(truncate_threshold, 2 * edge_rows):
        return take_with_row_numbers(column(key), n_rows, 0)
    return take_with_row_numbers(column(key), edge_rows, 0).union(
        take_with_row_numbers(column(key).desc(), edge_rows, n_rows - edge_rows)
    )


def profile_aggregates(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Build the aggregates for `n_rows` and `n_missing`, an array with one count per column."""
    counts = array_sql(f"count_if({missing_sql(df.schema[name])})" for name in columns)
    return [F.count("*").alias("n_rows"), expr(counts).alias("n_missing")]
