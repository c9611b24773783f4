"""Parquet tables written incrementally in numbered loads.

Each load is written to a hidden staging folder and committed by renaming it to `load=<number>`, so
readers never see a partial load and a failed load leaves the table unchanged. Like a streaming
checkpoint, a table supports one writer at a time and requires atomic folder renames.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from classmill.errors import DataError
from classmill.frames import collect_at_most, create_local_df
from classmill.functions.sql import column, constant
from classmill.storage import (
    escape_glob,
    get_latest_sequence_number,
    list_matching_names,
    numbered_path,
    read_json,
    staged,
    write_json,
)

MAX_DAYS = 100_000
SEGMENTS_PER_MERGE = 4
SHARED_FOLDER_ROWS = 50_000


class IncrementalTable:
    """Base class that defines the folder layout shared by all table types."""

    def __init__(self, spark: SparkSession, folder: str, schema: str | StructType):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def last_load(self) -> int:
        """Return the 1-based number of the last committed load, or 0 for a new table."""
        return get_latest_sequence_number(self.spark, self.folder, "load")

    def read_loads(self, load_numbers: Iterable[int]) -> DataFrame:
        return self._read(
            [escape_glob(self._load_folder(load_no)) for load_no in load_numbers]
        )

    def _read(self, patterns: Sequence[str]) -> DataFrame:
        if not patterns:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *patterns, recursiveFileLookup=True
        )

    def _commit(self, df: DataFrame, load_no: int) -> None:
        with staged(self.spark, self._load_folder(load_no)) as staging_path:
            df.to(self.schema).write.parquet(staging_path)

    def _load_folder(self, load_no: int) -> str:
        return numbered_path(self.folder, "load", load_no)


class AppendTable(IncrementalTable):
    """An append-only table intended for a small number of loads."""

    def read(self) -> DataFrame:
        return self._read(
            [f"{escape_glob(self.folder)}/load=*"] if self.last_load() else []
        )

    def append(self, df: DataFrame) -> None:
        self._commit(df, self.last_load() + 1)


class _DaySegment(NamedTuple):
    """The rows that one load wrote for one day, stored in that load's `_span=<span>` partition."""

    load: int
    span: int
    level: int


class DailyTable(IncrementalTable):
    """An append-only table indexed by `day`, where a load reads and writes only the days it touches.

    Each load writes one *segment* per affected day, plus an index of every day's active segments, so
    no other data is opened or listed. Large segments get their own folder; small ones from the same
    month share one. Once a day has `SEGMENTS_PER_MERGE` segments at one level, the next load that touches
    it compacts them into one at the next level. A day touched n times thus has about log(n) segments.

    The `load_no` column records which load inserted each row.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        super().__init__(spark, folder, f"{schema}, load_no bigint, _run string")

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all rows, or only those for the given `days`."""
        index = self._index(self.last_load())
        selected_days = index if days is None else map(str, days)
        return self._read_runs(
            [(day, segment) for day in selected_days for segment in index.get(day, [])]
        )

    def days_of(self, load_no: int) -> list[date]:
        """Return the days affected by the given load."""
        return [
            date.fromisoformat(day)
            for day, segments in self._index(load_no).items()
            if segments[-1].load == load_no
        ]

    def insert_absent(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert one row per new key. Rows that share a key must be identical, and `day` must not be null."""
        load_no = self.last_load() + 1
        day_counts = dict(
            collect_at_most(df.groupBy("day").count(), MAX_DAYS, "days in one load")
        )
        if None in day_counts:
            raise DataError(f"a row for {self.folder} has no day")
        existing_df = self.read(day_counts)
        new_df = (
            df.withColumn("load_no", lit(load_no))
            .to(existing_df.schema)
            .distinct()
            .join(existing_df, list(key_cols), "left_anti")
        )

        index = self._index(load_no - 1)
        span_by_day = _assign_days_to_folders(day_counts)
        segments_to_compact = []
        for day, span in span_by_day.items():
            segments, level = index.get(day, []), 0
            while (
                len(segments) >= SEGMENTS_PER_MERGE
                and segments[-SEGMENTS_PER_MERGE].level == segments[-1].level
            ):
                segments_to_compact += [
                    (day, segment) for segment in segments[-SEGMENTS_PER_MERGE:]
                ]
                segments, level = segments[:-SEGMENTS_PER_MERGE], segments[-1].level + 1
            index[day] = [*segments, _DaySegment(load_no, span, level)]

        day = col("day").cast("string")
        layout_cols = {
            "_run": concat(day, lit(f"/{load_no}")),
            "_span": constant(span_by_day, "map<string, int>")[day],
        }
        output_df = (
            new_df.unionByName(self._read_runs(segments_to_compact))
            .withColumns(layout_cols)
            .hint("rebalance", "_span")
        )
        with staged(self.spark, self._load_folder(load_no)) as staging_path:
            output_df.sortWithinPartitions(
                "_span", "day", *map(column, key_cols)
            ).write.parquet(staging_path, partitionBy="_span")
            written_partitions = set(
                list_matching_names(self.spark, staging_path, "_span=*")
            )
            for day in (
                day
                for day, span in span_by_day.items()
                if f"_span={span}" not in written_partitions
            ):
                index[day].pop()
            write_json(
                self.spark,
                f"{staging_path}/_index.json",
                {day: segments for day, segments in index.items() if segments},
            )

    def _index(self, load_no: int) -> dict[str, list[_DaySegment]]:
        """Return each day's active segments as of the given load, oldest first."""
        raw_index = (
            read_json(self.spark, f"{self._load_folder(load_no)}/_index.json")
            if load_no
            else {}
        )
        return {
            day: [_DaySegment(*segment) for segment in segments]
            for day, segments in raw_index.items()
        }

    def _read_runs(self, segments: Sequence[tuple[str, _DaySegment]]) -> DataFrame:
        folders = sorted(
            {
                escape_glob(f"{self._load_folder(segment.load)}/_span={segment.span}")
                for _, segment in segments
            }
        )
        segment_ids_sql = ", ".join(
            f"'{day}/{segment.load}'" for day, segment in segments
        )
        return (
            self._read(folders)
            .filter(f"_run IN ({segment_ids_sql or 'NULL'})")
            .drop("_run")
        )


def _assign_days_to_folders(day_counts: Mapping[date, int]) -> dict[str, int]:
    """Map each day to a folder number. Successive days in a month share one, up to `SHARED_FOLDER_ROWS` rows."""
    span_by_day, span, month, n_rows = {}, 0, None, 0
    for day, count in sorted(day_counts.items()):
        if day.replace(day=1) != month or n_rows + count > SHARED_FOLDER_ROWS:
            span = span + 1
            month = day.replace(day=1)
            n_rows = 0
        span_by_day[str(day)], n_rows = span, n_rows + count
    return span_by_day


class KeyedTable(IncrementalTable):
    """A merge-on-read table with one row per key, updated through upserts.

    `combine` reduces rows to one per key, for example by keeping the latest or summing them. It must
    be associative and commutative.

    Rewriting the table on every load would cost as much for ten changed rows as for a billion.
    Instead, the lowest set bit of n determines how many recent loads are compacted into load n: load 6
    covers 5 and 6, and load 8 covers 1 to 8. After n loads, a row has been rewritten at most log2(n)
    times and a read merges at most log2(n) + 1 folders. Superseded folders only serve time travel
    and can be deleted once earlier versions are no longer needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, folder, schema)
        self.combine = combine

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot after load `as_of`."""
        active_loads = get_active_loads(self.last_load() if as_of is None else as_of)
        df = self.read_loads(active_loads)
        return self.combine(df).to(self.schema) if len(active_loads) > 1 else df

    def upsert(self, df: DataFrame) -> None:
        load_no = self.last_load() + 1
        superseded_df = self.read_loads(
            get_active_loads(load_no - 1) - get_active_loads(load_no)
        )
        self._commit(self.combine(superseded_df.unionByName(df)), load_no)


def get_active_loads(load_no: int) -> set[int]:
    """Return the load numbers whose folders make up a `KeyedTable` snapshot as of `load_no`."""
    return {load_no} | get_active_loads(load_no & (load_no - 1)) if load_no else set()
