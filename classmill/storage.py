"""Utilities for folders and small files on any file system that Spark is configured for.

Paths are plain strings or URIs (`file:`, `hdfs:`, `s3a:`, `gs:`); credentials belong in the Hadoop
configuration. Existing files are never overwritten, and only a run's own scratch folders are deleted.
"""

import json
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class FileSummary(NamedTuple):
    """Total size of a set of files, and a `digest` that changes when one is added, removed or rewritten."""

    n_bytes: int
    digest: int


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="classmill-"))
    return sc.getCheckpointDir()


def make_unique_name(stem: str) -> str:
    return f"{stem}-{uuid.uuid4().hex[:16]}"


def make_unique_path(spark: SparkSession, stem: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{make_unique_name(stem)}"


@contextmanager
def scratch_folder(spark: SparkSession, stem: str) -> Iterator[str]:
    """Yield a temporary path from `make_unique_path` and delete it on exit."""
    folder = make_unique_path(spark, stem)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet, in the shared folder by default, and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = path or make_unique_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for `path`, which resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_matching_names(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Yield the names in `folder` that match a glob pattern, in descending order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = fs.globStatus(hadoop_path) or []
    for i in reversed(range(len(statuses))):
        yield statuses[i].getPath().getName()


def numbered_path(folder: str, stem: str, number: int) -> str:
    """Return the folder path for a 1-based sequence number."""
    return f"{folder}/{stem}={number:012d}"


def get_latest_sequence_number(spark: SparkSession, folder: str, stem: str) -> int:
    """Return the highest number whose `numbered_path` exists, or 0 if there is none."""
    return int(
        next(list_matching_names(spark, folder, f"{stem}=*"), "0").removeprefix(
            f"{stem}="
        )
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise `FileExistsError` if `target` already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise (
            FileExistsError(target)
            if fs.exists(target_path)
            else OSError(f"cannot create {target}")
        )
    # If a concurrent writer created the target first, Hadoop has moved the source inside it.
    if fs.isDirectory(target_path) and exists(
        spark, f"{target}/{source_path.getName()}"
    ):
        raise FileExistsError(target)


@contextmanager
def staged(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to `target` only if the block succeeds."""
    staging_path = posixpath.join(
        posixpath.dirname(target), make_unique_name("_staging")
    )
    yield staging_path
    move(spark, staging_path, target)


def json_bytes(document: Any) -> bytes:
    return (json.dumps(document, ensure_ascii=False, allow_nan=False) + "\n").encode()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON file atomically. Raise `FileExistsError` if `path` already exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    content = json_bytes(document)
    with staged(spark, path) as staging_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def summarize_files(spark: SparkSession, paths: list[str]) -> FileSummary:
    """Summarize the data files at `paths`, which may be folders or globs, without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    totals = files_df.selectExpr(
        "sum(length)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return FileSummary(*(total or 0 for total in totals))


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
