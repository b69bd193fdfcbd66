"""Tests for WARC reading and writing. All pages and archives, valid or corrupt, are synthetic."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from loadcurve.llm.warc import read_pages, restore_pages, write_pages
from loadcurve.llm.warc_reader import (
    CorruptArchiveError,
    _read_member,
    read_records,
    with_payloads,
)
from tests.llm.corpus import edge_case_documents, generate_prose, count_row_occurrences

PAGES_SCHEMA = "page_id bigint, url string, html string"


def create_pages_df(spark, rows):
    conflicting_columns = (
        f"1 AS {name}" for name in ("doc_id", "text", "payload", "original", "size")
    )
    return (
        spark.createDataFrame(rows, PAGES_SCHEMA)
        .coalesce(3)
        .selectExpr("*", *conflicting_columns)
    )


def build_gzip_member(
    block: bytes, extra_headers: bytes = b"", level: int = 6
) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\n%bContent-Length: %d" % (
        extra_headers,
        len(block),
    )
    return gzip.compress(b"\r\n\r\n".join([header, block, b""]), level)


@pytest.mark.parametrize("least", [0, 5])
def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, least):
    pages = [
        *edge_case_documents(),
        *((n, "same é") for n in (9, 8, 8, None, *range(20, 300))),
    ]
    pages += [
        (None, "no id"),
        (None, "no id"),
        (3, "tiny"),
        (2, "tiny"),
        (4, "0 " * 2_500_000),
    ]
    pages += [(5, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n")]
    expected = Counter()
    for page_id, html in ((page_id, html or "") for page_id, html in pages):
        matching_ids = [
            other_id
            for other_id, text in pages
            if (text or "") == html and other_id is not None
        ]
        original_id = min(matching_ids, default=None)
        payload = html.encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_stored = page_id == original_id or len(payload) < least
        record = (
            ("response", None, html) if is_stored else ("revisit", original_id, None)
        )
        expected[
            page_id, f"http://example.com/{page_id}", len(payload), digest, *record
        ] += 1

    rows = [(page_id, f"http://example.com/{page_id}", html) for page_id, html in pages]
    archive_dir = str(tmp_path / "crawl é 100%")
    assert write_pages(
        create_pages_df(spark, rows), archive_dir, min_revisit_bytes=least
    ) == len(rows)
    assert (
        count_row_occurrences(read_pages(spark, archive_dir, range_bytes=9000))
        == expected
    )


def test_writes_gzipped_warc_with_unsafe_or_null_urls(spark, tmp_path):
    rows = [(1, "http://example.com/é a\r\nWARC-Type: x", "<p>"), (2, None, "<p>")]
    write_pages(
        create_pages_df(spark, rows),
        f"{tmp_path}/a",
        dt.datetime(2026, 5, 8, tzinfo=dt.UTC),
    )
    response, revisit = (
        gzip.decompress(f.read_bytes()) for f in sorted(tmp_path.glob("a/*.gz"))
    )
    assert response.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert response.endswith(b"Content-Length: 3\r\n\r\n<p>\r\n\r\n")
    assert revisit.endswith(b"Content-Length: 3\r\n\r\n\r\n\r\n")

    response_headers, revisit_headers = (
        row.headers for row in sorted(read_records(spark, f"{tmp_path}/a").collect())
    )
    assert (
        response_headers["warc-target-uri"]
        == "http://example.com/%C3%A9%20a%0D%0AWARC-Type:%20x"
    )
    assert revisit_headers["warc-target-uri"] == "about:blank"
    assert revisit_headers["warc-date"] == "2026-05-08T00:00:00Z"
    assert (
        revisit_headers["warc-refers-to"]
        == response_headers["warc-record-id"]
        != revisit_headers["warc-record-id"]
    )
    with pytest.raises(FileExistsError):
        write_pages(create_pages_df(spark, rows), f"{tmp_path}/a")


@pytest.mark.parametrize("range_bytes", [1, 2, 97, 10**6])
def test_reads_each_record_exactly_once_for_any_split_size(
    spark, tmp_path, range_bytes
):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"no record"),
        build_gzip_member(b"inner") * 2,
        b"end",
    ]
    members = [
        build_gzip_member(block, b"X-Note: a\r\n b\r\nx-note: c\r\n", level=0)
        for block in blocks
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_records(spark, str(tmp_path), range_bytes)
    sizes = [len(member) for member in members]
    expected = zip(
        accumulate(sizes, initial=0), sizes, blocks, ["a b, c"] * len(blocks)
    )
    assert count_row_occurrences(
        records_df, "offset", "length", "payload", "headers.x-note"
    ) == Counter(expected)


def test_large_nested_archive_is_read_as_single_payload(spark, tmp_path):
    rng = random.Random(23)
    blocks = [
        b"first",
        b"".join(build_gzip_member(rng.randbytes(3000)) for _ in range(100)),
        b"last",
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(build_gzip_member(block, level=0) for block in blocks)
    )
    assert count_row_occurrences(
        read_records(spark, str(tmp_path), 20_000), "payload"
    ) == Counter(zip(blocks))


def test_accepts_records_without_trailing_crlf(spark, tmp_path):
    record = gzip.decompress(build_gzip_member(b"a\r\n"))
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(record[:-2]) + gzip.compress(record[:-4])
    )
    assert count_row_occurrences(read_records(spark, str(tmp_path)), "payload") == {
        (b"a\r\n",): 2
    }


@pytest.mark.parametrize("damage", ["cut off", "changed", "no archive", "one member"])
def test_corrupt_archive_fails_job_instead_of_dropping_records(spark, tmp_path, damage):
    rng = random.Random(24)
    valid_archive = b"".join(
        build_gzip_member(generate_prose(rng, 300).encode()) for _ in range(400)
    )
    corrupt_archives = {
        "cut off": valid_archive[:-5],
        "changed": valid_archive[:150_000] + bytes(9) + valid_archive[150_009:],
        "no archive": gzip.compress(b"plain text"),
        "one member": gzip.compress(gzip.decompress(valid_archive)),
    }
    (tmp_path / "a.warc.gz").write_bytes(corrupt_archives[damage])
    with pytest.raises(PythonException, match=r"a\.warc\.gz: .* at byte \d+"):
        read_records(spark, str(tmp_path), 20_000).collect()


@pytest.mark.parametrize("range_bytes", [7001, 100_000, 10**7])
def test_salvage_keeps_valid_records_and_reports_corrupt_byte_ranges(
    spark, tmp_path, range_bytes
):
    rng = random.Random(25)
    blocks = [rng.randbytes(3000) for _ in range(200)]
    blocks[100] = b"".join(build_gzip_member(rng.randbytes(3000)) for _ in range(40))
    members = [build_gzip_member(block, level=0) for block in blocks]
    corrupt_members = {
        0: b"junk",
        50: members[50][:999],
        100: members[100][1:],
        199: members[199][:-5],
    }
    members = [
        corrupt_members.get(index, member) for index, member in enumerate(members)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))

    sizes = [len(member) for member in members]
    payloads = [
        None if index in corrupt_members else block
        for index, block in enumerate(blocks)
    ]
    expected = zip(
        accumulate(sizes, initial=0),
        sizes,
        payloads,
        [block is None for block in payloads],
    )
    records_df = read_records(spark, str(tmp_path), range_bytes, salvage=True)
    result_df = records_df.selectExpr(
        "offset", "length", "payload", "damage IS NOT NULL AS damaged"
    )
    assert count_row_occurrences(result_df) == Counter(expected)


def test_rejects_whole_file_gzip_before_fully_decompressing():
    record = gzip.decompress(build_gzip_member(random.Random(26).randbytes(50_000)))
    file = io.BytesIO(gzip.compress(record * 100))
    with pytest.raises(CorruptArchiveError):
        _read_member(file, 0)
    assert file.tell() < 2 * len(record)


def test_restore_recovers_html_for_every_page(spark, tmp_path):
    pages = [
        *edge_case_documents(),
        *((n, "same é") for n in (9, 8, 8, None, *range(20, 300))),
    ]
    pages += [(8, "another text"), (None, "no id"), (None, "no id")]
    pages += [(n, "0 " * 2_500_000) for n in (4, 5)]
    rows = [(page_id, f"http://example.com/{page_id}", html) for page_id, html in pages]
    archive_dir = str(tmp_path / "crawl é 100%")
    write_pages(create_pages_df(spark, rows), archive_dir)

    restored = (
        restore_pages(spark, archive_dir)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert Counter(row[:3] for row in restored) == Counter(
        (*row[:2], row[2] or "") for row in rows
    )
    assert len({row[3] for row in restored if row.html == "same é"}) > 1


def test_restore_rejects_incomplete_directory(spark, tmp_path):
    record = (
        b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Refers-To: <gone>\r\nContent-Length: 0"
    )
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record + b"\r\n" * 4))
    with pytest.raises(CorruptArchiveError, match="not written to its end"):
        restore_pages(spark, str(tmp_path))
    for count, expected_error in {
        "2": "1 records, but 2 were",
        "1": "responses of 1 revisits",
    }.items():
        (tmp_path / "_SUCCESS").write_text(count)
        with pytest.raises(CorruptArchiveError, match=expected_error):
            restore_pages(spark, str(tmp_path))


def test_reads_payloads_by_path_and_offset(spark, tmp_path):
    large_payload = b"x" * 1_500_000
    path = str(tmp_path / "a.warc.gz")
    (tmp_path / "a.warc.gz").write_bytes(
        b"junk" + build_gzip_member(large_payload) + build_gzip_member(b"last")
    )
    rows = [(path, 4, n, large_payload) for n in range(3)] + [
        (path, 4 + len(build_gzip_member(large_payload)), 3, b"last")
    ]
    rows += [(None, 4, 4, None), (path, None, 5, None)]
    schema = "path string, offset bigint, n int, payload string"
    locations_df = spark.createDataFrame(
        [(*row[:3], "clash") for row in rows], schema
    ).coalesce(1)
    assert count_row_occurrences(with_payloads(locations_df)) == Counter(rows)
    with pytest.raises(PythonException, match=r"a\.warc\.gz: .* at byte 0"):
        with_payloads(locations_df.selectExpr("path", "0L AS offset")).collect()


def test_handles_empty_input(spark, tmp_path):
    assert write_pages(create_pages_df(spark, []), f"{tmp_path}/a") == 0
    assert read_pages(spark, f"{tmp_path}/a").collect() == []
    assert restore_pages(spark, f"{tmp_path}/a").collect() == []
