"""Convert between named feature columns, feature vectors and separate label tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, expr, get, lit, posexplode
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from classmill.errors import DataError
from classmill.functions.sql import array_sql, column, quoted

_FEATURE_TYPES = (NumericType, BooleanType)
_LABEL_TYPES = (IntegralType, DoubleType, FloatType, StringType, BooleanType)


def feature_columns(
    df: DataFrame, key_cols: Sequence[str], label: str
) -> tuple[str, ...]:
    """Return the non-key, non-label column names in schema order. They must be numeric or boolean (read as 0/1)."""
    missing_cols = [name for name in (*key_cols, label) if name not in df.columns]
    if missing_cols:
        raise DataError(f"the table lacks the columns {missing_cols}")
    if not isinstance(df.schema[label].dataType, _LABEL_TYPES):
        raise DataError(
            f"the label {label!r} must be an integer, a float, text or a boolean"
        )
    features = tuple(name for name in df.columns if name not in (*key_cols, label))
    if not features:
        raise DataError("the table has no feature column")
    non_numeric_cols = [
        name
        for name in features
        if not isinstance(df.schema[name].dataType, _FEATURE_TYPES)
    ]
    if non_numeric_cols:
        raise DataError(f"the features {non_numeric_cols} are not numeric")
    return features


def separate_features_label(
    df: DataFrame, key_cols: Sequence[str], label: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into feature and label DataFrames, keeping the join key in both."""
    features = feature_columns(df, key_cols, label)
    return df.select(*map(quoted, (*key_cols, *features))), df.select(
        *map(quoted, (*key_cols, label))
    )


def feature_vector(features: Sequence[str]) -> Column:
    """Combine the feature columns, in order, into an array of doubles."""
    return expr(array_sql(f"double({quoted(name)})" for name in features))


def assemble_features(df: DataFrame, key_cols: Sequence[str], label: str) -> DataFrame:
    """Return (`key_cols`, features, `label`), with all other columns assembled into the `features` vector."""
    vector = feature_vector(feature_columns(df, key_cols, label))
    return df.select(*map(quoted, key_cols), vector.alias("features"), quoted(label))


def name_features(df: DataFrame, vector_col: str, features: Sequence[str]) -> DataFrame:
    """Expand an array column into one double column per feature, at the same position in the schema."""
    elements = [
        expr(f"double(get({quoted(vector_col)}, {i}))").alias(name)
        for i, name in enumerate(features)
    ]
    index = df.columns.index(vector_col)
    return df.select(
        *map(quoted, df.columns[:index]),
        *elements,
        *map(quoted, df.columns[index + 1 :]),
    )


def load_labeled_table(
    matrix: DataFrame,
    key_cols: Sequence[str],
    vector_col: str,
    features: Sequence[str],
    label: str,
) -> tuple[DataFrame, DataFrame]:
    """Convert a feature matrix to (`key_cols`, named feature columns, `label`).

    Also returns the rejected rows, whose vector is null or differs in length from `features`.
    """
    has_valid_length = array_size(column(vector_col)).eqNullSafe(len(features))
    valid_df = matrix.filter(has_valid_length).select(
        *map(quoted, (*key_cols, vector_col, label))
    )
    return name_features(valid_df, vector_col, features), matrix.filter(
        ~has_valid_length
    )


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot to one row per input row and feature: (`id_cols`, feature_name, `value_col`)."""
    exploded = df.select(
        *map(quoted, id_cols),
        posexplode(feature_vector(features)).alias("feature_name", value_col),
    )
    return exploded.withColumn("feature_name", get(lit(list(features)), "feature_name"))
