"""Read gzip-compressed WARC archives in parallel byte ranges, without an index.

Each record is a gzip member. A task scans its range for the gzip magic bytes, finds the first offset
that decompresses to a valid WARC record, and reads members sequentially from there.
It owns the members that start inside its range, even if they end outside it.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, first, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classmill.errors import DataError
from classmill.task_files import open_file

RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, target_uri string, refers_to string, "
    "fields map<string, string>, http_head binary, payload binary"
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_BLANK_LINE = b"\r\n\r\n"
_MAX_STORED_BLOCK = 65_535
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 16 << 10
_BATCH_BYTES = 8 << 20


class _GzipMember(NamedTuple):
    start: int
    end: int
    records: list[tuple[dict[str, str], bytes]]


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the `path` and `length` of the `.warc.gz` files at a path, folder or glob, without opening them."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.warc.gz")
        .load(path)
    )
    return files.select("path", "length")


def read_warc(archives: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """Read the files given by `path` and `length` in splits of `split_bytes`, returning one row per record.

    `offset` is the start of the record's gzip member, and `fields` holds its headers keyed by lowercase
    name. An HTTP record's block is split into `http_head` and `payload`, with any transfer or
    content encoding left as captured; for other records the whole block is the `payload`.

    Results do not depend on `split_bytes`, and records may be any length. A corrupt or truncated archive
    raises `DataError`; nothing is skipped. Empty files and rows with a null path or length produce no
    records, duplicate file entries are read once, and other columns are ignored.
    """
    files = (
        archives.select("path", "length")
        .where(col("path").isNotNull() & (col("length") > 0))
        .distinct()
    )
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.select("path", explode(starts).alias("start"))
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for batch in batches:
            for split in batch.to_pylist():
                for row in read_range(
                    split["path"], split["start"], split["start"] + split_bytes
                ):
                    rows.append(row)
                    n_bytes += len(row["payload"]) + 1024
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        archives.sparkSession.sparkContext.defaultParallelism,
        total_bytes // max(split_bytes, _READ_BYTES),
    )
    return splits.repartition(n_partitions).mapInArrow(read_partition, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add `original_<column>` from the record each revisit refers to; null for other records and unmatched revisits.

    Only revisits are shuffled as full rows. `records` is scanned three times, so materialize it first if expensive.
    """
    originals = records.groupBy(col("record_id").alias("refers_to")).agg(
        *(first(name).alias(f"original_{name}") for name in columns)
    )
    records = records.drop(*originals.columns[1:])
    revisits = records.where(col("refers_to").isNotNull()).join(
        originals, "refers_to", "left"
    )
    return records.where(col("refers_to").isNull()).unionByName(
        revisits, allowMissingColumns=True
    )


def read_range(path: str, start: int, end: int) -> Iterator[dict]:
    """Yield the records whose gzip members start in the byte range `[start, end)`."""
    with open_file(path) as file:
        reader = _ArchiveReader(file, path)
        first_offset = reader.find_member(start, end) if start else 0
        if first_offset is None:
            return
        for member in reader.members(first_offset):
            for fields, block in member.records:
                yield _record_to_row(path, member.start, fields, block)
            if member.end >= end:
                # Validate past the boundary: the next split would skip corruption here as a false positive.
                reader.confirm(member.end)
                return


class _ArchiveReader:
    def __init__(self, file: pa.NativeFile, path: str) -> None:
        self._file = file
        self._path = path
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def find_member(self, start: int, end: int) -> int | None:
        """Return the offset of the first valid gzip member in `[start, end)`, or None."""
        for chunk_start in range(start, min(end, self._size), _READ_BYTES):
            data = self._read(
                chunk_start, min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            for match in re.finditer(_GZIP_MAGIC, data):
                try:
                    self.confirm(chunk_start + match.start())
                except DataError:
                    continue
                return chunk_start + match.start()
        return None

    def confirm(self, start: int) -> None:
        """Raise `DataError` unless valid members are contiguous from `start` for 64 KiB or until EOF.

        One valid member is not enough: a payload may be a nested archive, which deflate stores
        verbatim. Stored blocks are under 64 KiB, so a block boundary interrupts any run of nested members.
        """
        for member in self.members(start):
            if member.end - start > _MAX_STORED_BLOCK:
                return

    def members(self, start: int) -> Iterator[_GzipMember]:
        while start < self._size:
            try:
                content, end = self._inflate(start)
                member = _GzipMember(start, end, list(_parse_records(content)))
            except (zlib.error, ValueError) as error:
                raise DataError(
                    f"{self._path} has no sound record at byte {start}: {error}"
                ) from error
            yield member
            start = end

    def _inflate(self, position: int) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        content = bytearray()
        while not decompressor.eof:
            data = self._read(position, _INFLATE_BYTES)
            if not data:
                raise ValueError("the file ends inside it")
            content += decompressor.decompress(data)
            position += len(data)
            if not b"WARC/".startswith(content[:5]):
                raise ValueError("it holds other data")
        return bytes(content), position - len(decompressor.unused_data)

    def _read(self, position: int, n_bytes: int) -> bytes:
        n_bytes = min(n_bytes, self._size - position)
        offset = position - self._buffer_start
        if offset < 0 or offset + n_bytes > len(self._buffer):
            self._buffer, self._buffer_start, offset = (
                self._file.read_at(max(n_bytes, _READ_BYTES), position),
                position,
                0,
            )
        return self._buffer[offset : offset + n_bytes]


def _parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and block of each record in a member. Raise `ValueError` on malformed content."""
    position = 0
    while position == 0 or position < len(content):
        version = _VERSION_LINE.match(content, position)
        if not version:
            raise ValueError("no version line")
        header_end = content.index(_BLANK_LINE, position)
        fields = {}
        header = content[version.end() : header_end].decode(errors="replace")
        for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n"):
            name, value = line.split(":", 1)
            name, value = name.lower(), value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        if not fields.get("content-length", "").isdigit():
            raise ValueError("no length")
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(fields["content-length"])
        if not content.startswith(_BLANK_LINE, block_end):
            raise ValueError("its block has another length than it states")
        yield fields, content[block_start:block_end]
        position = block_end + len(_BLANK_LINE)


def _record_to_row(
    path: str, offset: int, fields: dict[str, str], block: bytes
) -> dict:
    http_head, payload = None, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_head, payload, *_ = *re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""
    return {
        "path": path,
        "offset": offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "fields": list(fields.items()),
        "http_head": http_head,
        "payload": payload,
    }
