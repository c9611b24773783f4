"""Predicates for missing and invalid values. Missing means null or NaN; infinity is not missing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField

from classmill.functions.sql import column, quoted


def missing_sql(field: StructField) -> str:
    """Check whether a column's value is missing. A floating-point array is missing if any element is."""
    name = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"({name} IS NULL OR isnan({name}))"
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, (DoubleType, FloatType)
    ):
        # `array_contains` returns null if the array is null, or if it contains a null but no NaN.
        return f"(array_contains({name}, double('nan')) IS NOT FALSE)"
    return f"({name} IS NULL)"


def finite_sql(value: str) -> str:
    """Check whether a number is finite, propagating nulls. NaN fails because Spark orders it above infinity."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def all_finite_sql(features: Sequence[str]) -> str:
    return " AND ".join(finite_sql(f"double({quoted(name)})") for name in features)


def any_missing(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Check whether a row has a missing value in any of `columns` (default: all). Never evaluates to null."""
    return expr(
        " OR ".join(missing_sql(df.schema[name]) for name in columns or df.columns)
    )


def all_finite(features: Sequence[str]) -> Column:
    """Check that all features are finite, as scoring requires. The predicate is pushed down to the file scan."""
    return expr(all_finite_sql(features))


def any_infinite(features: Sequence[str]) -> Column:
    return expr(
        " OR ".join(
            f"double({quoted(name)}) IN (double('inf'), double('-inf'))"
            for name in features
        )
    )


def invalid_reason(features: Sequence[str], label: str | None = None) -> Column:
    """Return the reason a row is invalid for scoring (or for training, if `label` is given), or null if valid."""
    label_reason = when(column(label).isNull(), "missing_label") if label else None
    return (
        when(all_finite(features), label_reason)
        .when(any_infinite(features), "infinite_value")
        .otherwise("missing_value")
    )
