"""Pack training rows into numeric blocks to avoid row-by-row conversion on every pass.

A *stratum* is a (cohort, label) pair present in the data. An unpacked block is a matrix with one
column per training row, holding its stratum index, its sample weight and then its features.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classmill.errors import DataError
from classmill.frames import collect_at_most
from classmill.functions.sql import array_sql, column, quoted
from classmill.model import Label

MAX_STRATA = 100_000

# A task holds a few copies of one matrix, so this bounds task memory regardless of row or column count.
_MATRIX_BYTES = 6 << 20


class Stratum(NamedTuple):
    cohort: int
    label: Label


def pack_blocks(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    cohort: Column,
    weight: str | None,
) -> DataFrame:
    """Pack each Arrow batch of `df` into one row holding its matrix, strata and stratum sizes. Does not shuffle."""
    stratum_ddl = f"struct<cohort bigint, label {df.schema[label].dataType.simpleString()}, size double>"
    schema = StructType.fromDDL(
        f"strata array<{stratum_ddl}>, finite boolean, height int, numbers binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = (
                batch["numbers"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(batch.num_rows, -1)
                .T.copy()
            )
            encoded = batch["label"].dictionary_encode(null_encoding="encode")
            labels = encoded.dictionary.to_pylist()
            codes, stratum_ids = np.unique(
                matrix[0].astype(int) * len(labels) + encoded.indices,
                return_inverse=True,
            )
            sizes = np.bincount(stratum_ids, weights=matrix[1])
            matrix[0] = stratum_ids
            block = {
                "strata": [
                    (code // len(labels), labels[code % len(labels)], size)
                    for code, size in zip(codes, sizes)
                ],
                "finite": np.isfinite(matrix).all(),
                "height": len(matrix),
                "numbers": matrix.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([block], arrow_schema)

    # A single array column is much cheaper to transfer to Python than the equivalent separate columns.
    value_exprs = ["_cohort", quoted(weight) if weight else "1", *map(quoted, features)]
    values = F.expr(array_sql(f"double({expr})" for expr in value_exprs))
    input_df = df.withColumn("_cohort", cohort).select(
        column(label).alias("label"), values.alias("numbers")
    )
    return input_df.mapInArrow(pack_batches, schema)


def count_strata(blocks: DataFrame) -> dict[Stratum, int]:
    """Count the rows in each stratum. Raises `DataError` on a missing label or non-finite feature."""
    strata_df = blocks.select("finite", inline("strata"))
    agg_df = strata_df.groupBy("cohort", "label").agg(
        F.sum("size").alias("size"), bool_and("finite").alias("finite")
    )
    rows = collect_at_most(agg_df, MAX_STRATA, "distinct labels")
    if not all(
        row.finite and row.label is not None and row.label == row.label for row in rows
    ):
        raise DataError("training rows need a label and finite features")
    return {Stratum(row.cohort, row.label): round(row.size) for row in rows}


def unpack(
    batches: Iterator[pa.RecordBatch], strata: Sequence[Stratum]
) -> Iterator[np.ndarray]:
    """Concatenate a task's blocks into matrices of about `_MATRIX_BYTES`, reindexing strata to match `strata`."""
    stratum_ids = {stratum: index for index, stratum in enumerate(strata)}

    def decode_blocks() -> Iterator[np.ndarray]:
        for batch in batches:
            for entries, height, data in zip(
                batch["strata"].to_pylist(),
                batch["height"].to_pylist(),
                batch["numbers"],
            ):
                matrix = np.frombuffer(data.as_buffer()).reshape(height, -1).copy()
                matrix[0] = np.take(
                    [stratum_ids[s["cohort"], s["label"]] for s in entries],
                    matrix[0].astype(int),
                )
                yield matrix

    buffer, n_bytes = [], 0
    for matrix in decode_blocks():
        buffer.append(matrix)
        n_bytes += matrix.nbytes
        if n_bytes >= _MATRIX_BYTES:
            concatenated = np.hstack(buffer)
            buffer = []
            n_bytes = 0
            yield concatenated
    if buffer:
        yield np.hstack(buffer)
