"""Write web pages as WARC 1.1 archives with one gzip member per record, deduplicating large payloads."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    max_by,
    md5,
    struct,
    to_json,
    unhex,
)

from classmill.llm.expressions import coalesce_to_empty
from classmill.llm.joins import materialize_lookup
from classmill.storage import qualify_path
from classmill.task_files import create_file

MANIFEST_SCHEMA = "name string, length long, n_records long"
PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGES_PER_BATCH = 256


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html`, and return the `list_committed_archives` result.

    Among duplicate payloads of at least `min_revisit_bytes`, the page with the highest id (ties broken by
    URL) is stored as a `response`; the others become `revisit` records that refer to it. Each task rolls
    over to a new file after `file_bytes`.

    The manifest is committed last and each task attempt uses unique file names, so a lost executor
    leaves at most orphan files. Fails if the folder already has a manifest.

    A null `html` becomes an empty payload, a null or empty `url` becomes `about:blank`, and a null `page_id`
    omits its header field. Duplicate rows each produce an identical record. Empty input
    produces no archives, and other columns are ignored.
    """
    folder = qualify_path(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce_to_empty(pages["html"]).cast("binary")
    captures = pages.select(
        pages["page_id"].cast("long").alias("page_id"),
        coalesce_to_empty(pages["url"]).alias("url"),
        payload.alias("payload"),
        unhex(F.sha1(payload)).alias("digest"),
    ).withColumn("record", unhex(md5(to_json(struct("page_id", "url", "digest")))))
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            max_by("record", struct("page_id", "url")).alias("original"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
        .drop("n")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _PAGES_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _PAGES_PER_BATCH)
        )
        members = (
            _gzip(_serialize_record(warc_date, **row))
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        for first_member in members:
            name = f"{uuid.uuid4().hex}.warc.gz"
            length = 0
            n_records = 0
            with create_file(f"{folder}/{name}") as file:
                for member in chain([first_member], members):
                    length, n_records = length + file.write(member), n_records + 1
                    if length >= file_bytes:
                        break
            yield pa.record_batch(
                {"name": [name], "length": [length], "n_records": [n_records]}
            )

    records = captures.join(materialize_lookup(originals), "digest", "left")
    records.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return list_committed_archives(pages.sparkSession, folder)


def list_committed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the `path`, `length` and `n_records` of the files that `write_warc` committed to `folder`."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    path = concat(lit(f"{qualify_path(spark, folder)}/"), "name")
    return manifest.select(path.alias("path"), "length", "n_records")


def _serialize_record(
    warc_date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: bytes,
    record: bytes,
    original: bytes | None,
) -> bytes:
    is_revisit = original not in (None, record)
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(record),
        "WARC-Date": warc_date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        )
        or "about:blank",
        PAGE_ID_FIELD: page_id,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _format_record_id(original) if is_revisit else None,
        "WARC-Payload-Digest": _format_sha1_digest(digest),
        "WARC-Block-Digest": _format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _format_record_id(digest: bytes) -> str:
    return f"<{uuid.UUID(bytes=digest, version=3).urn}>"


def _format_sha1_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _gzip(data: bytes) -> bytes:
    compressor = zlib.compressobj(level=4, wbits=zlib.MAX_WBITS | 16)
    return compressor.compress(data) + compressor.flush()
