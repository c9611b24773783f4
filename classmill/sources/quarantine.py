"""Quarantine invalid rows with a rejection reason instead of dropping them silently.

A *validated* DataFrame has a `reason` column that is null for valid rows. It is written once,
partitioned into `outcome=accepted` and `outcome=quarantined`, to avoid recomputing the validation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

REASON_COLUMN = "reason"
OUTCOME_COLUMN = "outcome"


def restrict_quarantine_reasons(
    validated_df: DataFrame, reasons: Sequence[str]
) -> DataFrame:
    """Clear any reason not listed in `reasons`, so those rows are treated as valid."""
    return validated_df.withColumn(
        REASON_COLUMN, when(col(REASON_COLUMN).isin(*reasons), col(REASON_COLUMN))
    )


def with_outcome(validated_df: DataFrame) -> DataFrame:
    return validated_df.withColumn(
        OUTCOME_COLUMN, expr(f"IF({REASON_COLUMN} IS NULL, 'accepted', 'quarantined')")
    )


def write_by_outcome(validated_df: DataFrame, folder: str) -> DataFrame:
    """Write validated rows partitioned by outcome and read all of them back."""
    outcome_df = with_outcome(validated_df)
    outcome_df.write.partitionBy(OUTCOME_COLUMN).parquet(folder)
    return validated_df.sparkSession.read.schema(outcome_df.schema).parquet(folder)


def quarantine_invalid_rows(validated_df: DataFrame, folder: str) -> DataFrame:
    """Write validated rows partitioned by outcome and read back only the accepted ones."""
    return _filter_accepted(write_by_outcome(validated_df, folder)).drop(REASON_COLUMN)


def read_accepted(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the accepted rows from `folder` using `schema`."""
    return _filter_accepted(
        spark.read.schema(f"{schema}, {OUTCOME_COLUMN} string").parquet(folder)
    )


def _filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(col(OUTCOME_COLUMN) == "accepted").drop(OUTCOME_COLUMN)
