"""Test that a replay delivers every row exactly once, regardless of the table's file layout."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from classmill.sources.tables import ParquetTable
from classmill.streaming import replay

N_ROWS = 60
SECONDS_PER_MONTH = 30 * 86_400


def make_partitioned_table(folder: Path, n_files: int) -> ParquetTable:
    """Write a partitioned table of IDs, with file mtimes a month apart, under a path that needs escaping."""
    for partition in range(n_files):
        file = folder / "läte 100%" / f"shelf={partition}" / "rows.parquet"
        file.parent.mkdir(parents=True)
        pq.write_table(pa.table({"id": range(partition, N_ROWS, n_files)}), file)
        os.utime(file, (0, (600 - partition) * SECONDS_PER_MONTH))
    return ParquetTable(str(folder / "läte 100%"), "id bigint, shelf int")


def get_expected_rows(n_files: int) -> list[tuple]:
    return [(key, key % n_files) for key in range(N_ROWS)]


class BatchRecorder:
    """Streaming job that records the micro-batches of each run and whether a staged copy of the table existed."""

    def __init__(self, spark, folder: Path):
        self.checkpoint = f"{folder}/checkpoint"
        self.shared = Path(spark.conf.get("spark.checkpoint.dir"))
        self.starts, self.saw_copy = [], False

    def __call__(self, stream_df):
        batches = []
        self.starts.append(batches)
        self.saw_copy |= any(self.shared.glob("replay-*"))
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(batch_df.collect())
        )
        return writer.option("checkpointLocation", self.checkpoint)

    def rows(self) -> list[tuple]:
        return sorted(
            row for batches in self.starts for batch in batches for row in batch
        )


@pytest.mark.parametrize("n_files, n_batches", [(1, 4), (5, 5), (7, 4)])
def test_replay_restarts_after_first_batch_and_copies_table_only_if_too_few_files(
    spark, tmp_path, n_files, n_batches
):
    job = BatchRecorder(spark, tmp_path)
    replay.replay_with_restart(
        spark, [make_partitioned_table(tmp_path, n_files)], job, n_batches=4
    )
    assert [len(batches) for batches in job.starts] == [1, n_batches - 1]
    assert job.rows() == get_expected_rows(n_files)
    assert job.saw_copy == (n_files < 4)
    assert len(list(tmp_path.glob("*/shelf=*/rows.parquet"))) == n_files


def test_large_backfill_uses_more_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "BYTES_PER_BATCH", 1)
    job = BatchRecorder(spark, tmp_path)
    replay.backfill(spark, [make_partitioned_table(tmp_path, 3)], job)
    assert [len(batches) for batches in job.starts] == [3]
    assert job.rows() == get_expected_rows(3)


def test_replay_aborts_when_first_batch_fails(spark, tmp_path):
    def failing_job(stream_df):
        writer = stream_df.selectExpr(
            "string(raise_error('bad batch'))"
        ).writeStream.format("noop")
        return writer.option("checkpointLocation", f"{tmp_path}/checkpoint")

    with pytest.raises(StreamingQueryException, match="bad batch"):
        replay.replay_with_restart(
            spark, [make_partitioned_table(tmp_path, 2)], failing_job
        )


@pytest.mark.parametrize("n_files", [1, 3, 7])
def test_replay_in_loads_covers_all_rows_and_redelivers_first_load(
    spark, tmp_path, n_files
):
    loads = []
    replay.replay_in_loads(
        spark,
        make_partitioned_table(tmp_path, n_files),
        lambda df: loads.append(sorted(df.collect())),
    )
    first, second, third, redelivered = loads
    assert first and second and third and redelivered == first
    assert sorted(first + second + third) == get_expected_rows(n_files)


def test_load_reads_only_its_own_files(spark, tmp_path):
    table = make_partitioned_table(tmp_path, 3)
    loads = []
    # Corrupt one file so that any load that opens it fails.
    Path(table.path, "shelf=2", "rows.parquet").write_text("not Parquet at all")
    replay.replay_in_loads(spark, table, loads.append)
    assert [len(df.collect()) for df in loads[:2]] == [N_ROWS // 3] * 2
