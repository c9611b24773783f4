"""Encode labels as class indices 0 to K - 1, in sorted order.

Numbers sort by value and strings by code point. MLlib's `StringIndexer` would sort numbers as strings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from classmill.frames import BROADCAST_ROWS, create_local_df
from classmill.functions.sql import column
from classmill.storage import store


def build_label_index(
    df: DataFrame, label: str, max_broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Build a (class_label, class_index) lookup table of the distinct non-null labels.

    Small label sets are indexed on the driver and broadcast. Larger ones are indexed per range partition.
    """
    labels = df.select(column(label).alias("class_label")).dropna().distinct()
    head = labels.limit(max_broadcast_rows + 1).collect()
    if len(head) <= max_broadcast_rows:
        rows = [(row.class_label, index) for index, row in enumerate(sorted(head))]
        return broadcast(
            create_local_df(
                df.sparkSession, rows, f"{labels.schema.toDDL()}, class_index int"
            )
        )

    partitioned = store(
        labels.repartitionByRange("class_label").withColumn(
            "range_no", spark_partition_id()
        )
    )
    counts = partitioned.groupBy("range_no").count()
    offsets = counts.select(
        "range_no",
        (F.sum("count").over(Window.orderBy("range_no")) - col("count")).alias("start"),
    )
    index = (
        col("start")
        + row_number().over(Window.partitionBy("range_no").orderBy("class_label"))
        - 1
    )
    return partitioned.join(offsets, "range_no").select(
        "class_label", index.cast("int").alias("class_index")
    )


def encode_labels(df: DataFrame, label: str, label_index: DataFrame) -> DataFrame:
    """Replace `label` with `class_index`, which is null for a null or unknown label."""
    return df.join(
        label_index.withColumnRenamed("class_label", label), label, "left"
    ).drop(label)


def decode_labels(df: DataFrame, label: str, label_index: DataFrame) -> DataFrame:
    """Add the `label` column by looking up `class_index` in `label_index`."""
    return df.join(
        label_index.withColumnRenamed("class_label", label), "class_index", "left"
    )
