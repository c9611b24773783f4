"""Replay stored tables through a streaming or incremental job in batches, for backfills or testing.

Tables are read in place, a subset of files at a time. A table is first copied to a scratch folder
only if it has fewer files than the requested number of batches.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from classmill.frames import run_concurrently
from classmill.sources.tables import ParquetTable
from classmill.storage import escape_glob, scratch_folder, size_in_bytes
from classmill.streaming.runtime import session_settings, start

# Both sizes are in bytes of Parquet input. A failed backfill loses at most one batch of work.
BYTES_PER_BATCH = 4 << 40
BYTES_PER_STATE_PARTITION = 256 << 20

# With this trigger interval, a query processes one batch immediately and then idles until stopped.
_ONE_BATCH_ONLY = "365000 days"
_POLL_SECONDS = 0.02

# Takes one streaming DataFrame per table.
StreamJob = Callable[..., DataStreamWriter]


def replay_in_loads(
    spark: SparkSession,
    table: ParquetTable,
    apply: Callable[[DataFrame], None],
    n_loads: int = 3,
) -> None:
    """Pass a table to `apply` in `n_loads` loads, then repeat the first load to simulate a retry."""
    with _prepare_replay_sources(spark, [table], n_loads) as (source,):
        load_dfs = source.loads(n_loads)
        for load_df in (*load_dfs, load_dfs[0]):
            apply(load_df)


def backfill(
    spark: SparkSession,
    tables: Sequence[ParquetTable],
    job: StreamJob,
    n_batches: int = 2,
) -> None:
    """Process entire tables with a single uninterrupted query, in `n_batches` or more batches."""
    with _prepare_replay_sources(spark, tables, n_batches) as sources:
        with _run_replay_query(sources, job, n_batches, availableNow=True) as query:
            query.awaitTermination()


def replay_with_restart(
    spark: SparkSession,
    tables: Sequence[ParquetTable],
    job: StreamJob,
    n_batches: int = 2,
) -> None:
    """Like `backfill`, but stop after the first batch and resume from the checkpoint with a new query."""
    with _prepare_replay_sources(spark, tables, n_batches) as sources:
        if any(source.files for source in sources):
            with _run_replay_query(
                sources, job, n_batches, processingTime=_ONE_BATCH_ONLY
            ) as query:
                while query.lastProgress is None and not query.awaitTermination(
                    _POLL_SECONDS
                ):
                    continue
        with _run_replay_query(sources, job, n_batches, availableNow=True) as query:
            query.awaitTermination()


class _Source(NamedTuple):
    """A table and its sorted file paths. Partition discovery is enabled unless `nested` is set."""

    spark: SparkSession
    table: ParquetTable
    nested: bool
    rows: DataFrame
    files: list[str]

    @classmethod
    def of(
        cls, spark: SparkSession, table: ParquetTable, nested: bool = False
    ) -> "_Source":
        df = spark.read.schema(table.schema).parquet(
            table.path, recursiveFileLookup=nested
        )
        return cls(spark, table, nested, df, sorted(map(unquote, df.inputFiles())))

    def loads(self, n_loads: int) -> list[DataFrame]:
        """Split into loads of consecutive files, which tend to hold adjacent keys. Each reads only its own files."""
        reader = self.spark.read.schema(self.table.schema)
        if not self.nested:
            reader = reader.option("basePath", self.table.path)
        boundaries = [len(self.files) * i // n_loads for i in range(n_loads + 1)]
        file_groups = [
            self.files[start_idx:end_idx] for start_idx, end_idx in pairwise(boundaries)
        ]
        return [
            reader.parquet(*map(escape_glob, paths)) if paths else self.rows.limit(0)
            for paths in file_groups
        ]

    def stream(self, n_batches: int) -> DataFrame:
        """Stream the files oldest first, sizing triggers evenly to give at least `n_batches` batches if possible."""
        n_files = len(self.files)
        files_per_batch = math.ceil(n_files / n_batches)
        if files_per_batch * (n_batches - 1) >= n_files:
            files_per_batch = max(files_per_batch - 1, 1)
        reader = self.spark.readStream.schema(self.table.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(self.table.path, recursiveFileLookup=self.nested)


@contextmanager
def _prepare_replay_sources(
    spark: SparkSession, tables: Sequence[ParquetTable], n_parts: int
) -> Iterator[list[_Source]]:
    """Yield one source per table, each with at least `n_parts` files if it has that many rows."""

    def prepare_source(table: ParquetTable, folder: str) -> _Source:
        source = _Source.of(spark, table)
        if len(source.files) >= n_parts:
            return source
        # Partition round-robin, so each partition spans the full time range and duplicates are spread across them.
        partition_col = pmod(
            monotonically_increasing_id() + spark_partition_id(), lit(n_parts)
        )
        source.rows.withColumn("part", partition_col).write.partitionBy("part").parquet(
            folder
        )
        return _Source.of(spark, table._replace(path=folder), nested=True)

    with scratch_folder(spark, "replay") as scratch_path:
        yield run_concurrently(
            spark,
            *(
                partial(prepare_source, table, f"{scratch_path}/{i}")
                for i, table in enumerate(tables)
            ),
        )


@contextmanager
def _run_replay_query(
    sources: Sequence[_Source], job: StreamJob, n_batches: int, **trigger: str | bool
) -> Iterator[StreamingQuery]:
    """Run a query with batches and state partitions sized to the input, which a replay knows in advance."""
    spark = sources[0].spark
    n_bytes = sum(size_in_bytes(spark, source.table.path) for source in sources)
    parallelism = spark.sparkContext.defaultParallelism
    n_batches = max(n_batches, math.ceil(n_bytes / BYTES_PER_BATCH))
    n_partitions = max(n_bytes // BYTES_PER_STATE_PARTITION, parallelism)

    writer = job(*(source.stream(n_batches) for source in sources)).trigger(**trigger)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
        query = start(spark, writer)
    try:
        yield query
    finally:
        query.stop()
