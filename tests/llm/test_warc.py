import gzip
import hashlib
import random
from collections import Counter

import pytest

from classmill.errors import DataError
from classmill.frames import create_local_df
from classmill.llm import queries
from classmill.llm.warc_reader import list_archives, read_range, read_warc
from classmill.llm.warc_writer import write_warc
from tests.llm.corpus import generate_text, with_clashing_columns

PAGES = [
    *((page_id, f"http://a.example/{page_id}", "é" * 500) for page_id in (5, 9, -7)),
    *((page_id, "http://a.example/small", "x" * 999) for page_id in (1, 2)),
    (3, None, None),
    (4, "http://a.example/ü b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (6, "http://b.example/", generate_text(0, 300_000)),
    *[(8, "http://b.example/twice", generate_text(1, 300))] * 2,
    (None, "", ""),
]


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "page_id long, url string, html string").coalesce(
            2
        )
    )


def make_gzip_member(block, level=6):
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n over lines\r\nContent-Length: %d\r\n\r\n"
        % len(block)
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_payloads(path, split_bytes):
    split_offsets = range(0, path.stat().st_size, split_bytes)
    return [
        row["payload"]
        for start in split_offsets
        for row in read_range(str(path), start, start + split_bytes)
    ]


def test_edge_case_pages_round_trip_with_large_duplicates_as_revisits(spark, tmp_path):
    make_pages_df(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")

    def make_expected_row(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = page_id in (5, -7)
        type_and_reference = ("revisit", 9) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    assert Counter(queries.archive_pages(spark, str(tmp_path)).collect()) == Counter(
        make_expected_row(*page) for page in PAGES
    )


def test_archives_are_valid_gzip_and_split_size_does_not_affect_records(
    spark, tmp_path
):
    output_dir = tmp_path / "100% ü"
    archives_df = write_warc(
        make_pages_df(spark, PAGES), str(output_dir), file_bytes=1_500
    )
    files = list(output_dir.glob("*.warc.gz"))
    assert len(files) == archives_df.count() > 2
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    unsplit_rows = read_warc(archives_df).collect()
    assert len(unsplit_rows) == len(PAGES)
    split_rows = read_warc(
        list_archives(spark, str(output_dir)), split_bytes=700
    ).collect()
    assert sorted(row[:6] for row in split_rows) == sorted(
        row[:6] for row in unsplit_rows
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_warc(write_warc(make_pages_df(spark, []), str(tmp_path))).collect() == []
    )


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 97, 10_000])
def test_read_range_returns_records_starting_within_range(tmp_path, split_bytes):
    blocks = [b"", b"\x1f\x8b\x08" * 40, gzip.compress(b"not a record"), b"last"]
    (tmp_path / "a").write_bytes(
        b"".join(make_gzip_member(block, level=0) for block in blocks)
    )
    assert read_payloads(tmp_path / "a", split_bytes) == blocks
    assert next(read_range(f"{tmp_path}/a", 0, 1))["fields"][1] == (
        "note",
        "folded over lines",
    )


@pytest.mark.parametrize("split_bytes", [1_111, 50_000])
def test_archive_nested_in_payload_is_not_parsed_as_records(tmp_path, split_bytes):
    rng = random.Random(0)
    nested_archive = b"".join(
        make_gzip_member(rng.randbytes(2_000)) for _ in range(100)
    )
    blocks = [
        b"first",
        nested_archive,
        make_gzip_member(b"short"),
        nested_archive,
        b"last",
    ]
    (tmp_path / "a").write_bytes(
        b"".join(make_gzip_member(block, level=0) for block in blocks)
    )
    assert read_payloads(tmp_path / "a", split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [500, 30_000, 1 << 20])
@pytest.mark.parametrize("at", [0, 31_000, 150_000, -3])
def test_corruption_at_any_offset_raises_data_error(tmp_path, split_bytes, at):
    rng = random.Random(1)
    data = bytearray(
        b"".join(make_gzip_member(rng.randbytes(2_000)) for _ in range(100))
    )
    del data[at]
    (tmp_path / "a").write_bytes(data)
    with pytest.raises(DataError, match="no sound record"):
        read_payloads(tmp_path / "a", split_bytes)
