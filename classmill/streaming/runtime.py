"""Shared utilities for streaming jobs: deduplication, exactly-once sinks and query startup."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from classmill.sources.quarantine import OUTCOME_COLUMN, with_outcome
from classmill.sources.stored_tables import IncrementalTable

# Rows can arrive arbitrarily late, so state never expires. Use RocksDB to keep it on disk instead of the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, applying any `STATE_STORE_DEFAULTS` not already set on the session."""
    defaults = {
        key: value
        for key, value in STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, defaults):
        return writer.start()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Queries started inside the context keep the overrides."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, no matter how late duplicates arrive. Only keys are stored in state.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so a burst of duplicates
    for one key would all go to a single task. To limit this skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def append_by_outcome(validated_df: DataFrame, folder: str) -> DataStreamWriter:
    """Append validated rows to `<folder>/output`, with valid and quarantined rows in separate partitions."""
    writer = (
        with_outcome(validated_df)
        .writeStream.format("parquet")
        .partitionBy(OUTCOME_COLUMN)
    )
    return writer.options(
        path=output_path(folder), checkpointLocation=checkpoint_path(folder)
    )


def load_each_batch(
    stream_df: DataFrame,
    table: IncrementalTable,
    load_fn: Callable[[DataFrame], None],
    folder: str,
) -> DataStreamWriter:
    """Load each micro-batch into `table` exactly once using `load_fn`, even if a restart replays it."""

    def load_once(batch_df: DataFrame, batch_id: int) -> None:
        if is_next_load(table, batch_id):
            load_fn(batch_df)
        else:
            consume_batch(batch_df)

    return stream_df.writeStream.foreachBatch(load_once).option(
        "checkpointLocation", checkpoint_path(folder)
    )


def is_next_load(table: IncrementalTable, batch_id: int) -> bool:
    """Return whether the micro-batch still needs to be loaded. Batch 0 corresponds to load 1."""
    n_loads = table.last_load()
    if n_loads not in (batch_id, batch_id + 1):
        raise RuntimeError(
            f"{table.folder} has {n_loads} loads, which does not fit a checkpoint at batch {batch_id}"
        )
    return n_loads == batch_id


def consume_batch(batch_df: DataFrame) -> None:
    """Evaluate a replayed micro-batch without rewriting its output, so its stateful operators can commit."""
    batch_df.write.format("noop").mode("append").save()


def output_path(folder: str) -> str:
    return f"{folder}/output"


def checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoint"
