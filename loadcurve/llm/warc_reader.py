"""Read gzipped WARC archives by byte range, so that a large file can be split across many tasks.

Each record is a separate gzip member. A task scans its range for the gzip magic number, validates
each candidate by decoding its WARC header, and owns the records that start inside the range, even
if they extend past its end.

A payload may itself be an archive, whose members can then appear verbatim inside the outer one.
Deflate limits stored blocks to 65,535 bytes, so a candidate is confirmed only if it starts a
contiguous run of members that is longer than that or reaches the end of the file.

Records just before a corrupt one cannot be confirmed this way. A task therefore keeps reading past
its range, and past any corruption, until it reaches a member that a later task can confirm.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.types import StructType

from loadcurve.llm.batches import BATCH_BYTES, arrow_schema
from loadcurve.storage.task_files import resolve_filesystem

BLANK_LINE = b"\r\n\r\n"
RANGE_BYTES = 16 * 2**20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_MAX_STORED_BLOCK_BYTES = 65_535
_CHUNK_BYTES = 2**14
_BUFFER_BYTES = 2**20

_RECORD_SCHEMA = (
    "path string, offset bigint, length bigint, record_type string, headers map<string, string>, "
    "http_status string, http_headers map<string, string>, payload binary, payload_sha1 string, "
    "damage string"
)


class CorruptArchiveError(ValueError):
    """Raised when a valid record is not found where one is expected."""


class _GzipMember(NamedTuple):
    """A WARC record or, if ``damage`` is set, a corrupt byte range between records."""

    start: int
    end: int
    headers: dict[str, str] | None = None
    block: bytes = b""
    damage: str | None = None


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _parse_headers(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse a message into its first line, header fields keyed by lower-case name, and body."""
    head, _, body = message.partition(BLANK_LINE)
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\r\n")
    fields = {}
    for name, _, value in (line.partition(":") for line in lines):
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line, fields, body


def _may_be_single_record(prefix: bytearray) -> bool:
    """Return whether the bytes decompressed so far could still be a single WARC record.

    Used to stop decompression early, since any other kind of member could exhaust memory.
    """
    if not b"WARC/".startswith(prefix[:5]):
        return False
    if (header_end := prefix.find(BLANK_LINE)) < 0:
        return True
    length = _parse_headers(bytes(prefix[:header_end]))[1].get("content-length", "")
    return length.isdecimal() and not prefix[
        header_end + len(BLANK_LINE) + int(length) :
    ].strip(b"\r\n")


def _read_member(file: BinaryIO, start: int) -> _GzipMember:
    file.seek(start)
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    record = bytearray()
    try:
        while not decompressor.eof and _may_be_single_record(record):
            if not (chunk := file.read(_CHUNK_BYTES)):
                break
            record += decompressor.decompress(chunk)
    except zlib.error as error:
        raise CorruptArchiveError(f"no gzip member at byte {start}: {error}") from error
    version, headers, body = _parse_headers(bytes(record))
    if not decompressor.eof or not re.fullmatch(r"WARC/\d+\.\d+", version):
        raise CorruptArchiveError(
            f"the member at byte {start} is cut off, or is no WARC record"
        )
    length = headers.get("content-length", "")
    # WARC writers differ in how many trailing newlines they put after a block.
    if (
        not length.isdecimal()
        or len(body) < int(length)
        or body[int(length) :].strip(b"\r\n")
    ):
        raise CorruptArchiveError(
            f"the member at byte {start} is not one record of its stated length"
        )
    return _GzipMember(
        start, file.tell() - len(decompressor.unused_data), headers, body[: int(length)]
    )


def _is_member_boundary(file: BinaryIO, start: int, size: int) -> bool:
    """Return whether ``start`` is the offset of a confirmed top-level member or the end of file."""
    lookahead_end = min(size, start + _MAX_STORED_BLOCK_BYTES + 1)
    try:
        while start < lookahead_end:
            start = _read_member(file, start).end
    except CorruptArchiveError:
        return False
    return True


def _find_first_member(file: BinaryIO, start: int, stop: int, size: int) -> int:
    """Return the offset of the first confirmed member in ``[start, stop)``, or ``stop`` if none."""
    for chunk_start in range(start, stop, _CHUNK_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_CHUNK_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1)
        for candidate in re.finditer(_GZIP_MAGIC, chunk):
            if _is_member_boundary(file, chunk_start + candidate.start(), size):
                return chunk_start + candidate.start()
    return stop


def _iter_range_members(
    file: BinaryIO, start: int, stop: int, size: int, salvage: bool
) -> Iterator[_GzipMember]:
    """Yield members from the range's first confirmed boundary up to the first one past its end."""
    if (offset := _find_first_member(file, start, stop, size) if start else 0) == stop:
        return
    while offset < stop or not _is_member_boundary(file, offset, size):
        try:
            member = _read_member(file, offset)
        except CorruptArchiveError as error:
            if not salvage:
                raise
            member = _GzipMember(
                offset,
                _find_first_member(file, offset + 1, size, size),
                damage=str(error),
            )
        yield member
        offset = member.end


def _member_to_row(path: str, member: _GzipMember) -> dict:
    location = {
        "path": path,
        "offset": member.start,
        "length": member.end - member.start,
    }
    if member.damage:
        return location | {"damage": member.damage}
    status = None
    http_headers = None
    payload = member.block
    if member.headers.get("content-type", "").startswith("application/http"):
        status, http_headers, payload = _parse_headers(payload)
    return location | {
        "record_type": member.headers.get("warc-type"),
        "headers": member.headers,
        "http_status": status,
        "http_headers": http_headers,
        "payload": payload,
        "payload_sha1": base32_sha1(payload),
    }


def _read_range(
    path: str, start: int, stop: int, size: int, salvage: bool
) -> Iterator[list[dict]]:
    """Yield the rows of one byte range in batches of roughly ``BATCH_BYTES``."""
    fs, fs_path = resolve_filesystem(path)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES) as file:
        try:
            for member in _iter_range_members(file, start, stop, size, salvage):
                rows.append(_member_to_row(path, member))
                buffered_bytes += len(member.block) + member.end - member.start
                if buffered_bytes >= BATCH_BYTES:
                    yield rows
                    rows, buffered_bytes = [], 0
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from error
    yield rows


def read_records(
    spark: SparkSession,
    path: str,
    range_bytes: int = RANGE_BYTES,
    salvage: bool = False,
) -> DataFrame:
    """Read every record in the ``*.warc.gz`` files at or under ``path`` exactly once.

    Returns ``path``, ``offset`` and ``length`` (of the gzip member), ``record_type``, ``headers``,
    ``http_status`` (the first line), ``http_headers``, ``payload`` and ``payload_sha1`` (base32,
    computed from the payload as read). Header names are lower-cased, and values of repeated headers
    are joined with commas. For an HTTP message, the payload is the raw body as sent. For any other
    record, it is the whole block and the HTTP columns are null.

    ``range_bytes`` does not affect the result. Empty files yield no records. A truncated or corrupt
    file fails the job with its path and offset, so records are never silently dropped.

    With ``salvage``, reading resumes at the next confirmed member instead. The skipped bytes become
    a row with only ``path``, ``offset``, ``length`` and the error message in ``damage``, which is
    null in all other rows. A file's rows therefore still cover each byte exactly once. Valid
    records between two corrupt regions less than 64 KB apart are treated as corrupt too.
    """
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    files = spark.read.load(path, "binaryFile", **options).selectExpr(
        "path", "length AS size"
    )
    starts = explode(sequence(lit(0), col("size") - 1, lit(range_bytes)))
    ranges = files.withColumn("start", starts)
    ranges = ranges.withColumn("stop", least(col("start") + range_bytes, "size"))
    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // max(range_bytes, _BUFFER_BYTES),
    )
    schema = arrow_schema(_RECORD_SCHEMA)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in (row for batch in batches for row in batch.to_pylist()):
            for rows in _read_range(**byte_range, salvage=salvage):
                yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartitionByRange(num_partitions, "path", "start").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _read_payloads(locations: Iterable[tuple[str, int]]) -> Iterator[bytes]:
    """Yield the payload at each ``(path, offset)``, reading consecutive duplicates only once."""
    for path, file_locations in groupby(locations, itemgetter(0)):
        fs, fs_path = resolve_filesystem(path)
        with io.BufferedReader(fs.open_input_file(fs_path), _CHUNK_BYTES) as file:
            for offset, duplicates in groupby(file_locations, itemgetter(1)):
                try:
                    payload = _member_to_row(path, _read_member(file, offset))[
                        "payload"
                    ]
                except CorruptArchiveError as error:
                    raise CorruptArchiveError(f"{path}: {error}") from error
                yield from (payload for _ in duplicates)


def with_payloads(index: DataFrame) -> DataFrame:
    """Add or replace ``payload`` by reading the record at each row's ``path`` and ``offset``.

    Both columns come from `read_records`, so a table of its metadata columns can serve as an index
    for random access to selected records. The payload is null if either column is null, and the job
    fails if no valid record starts at a location. All rows and other columns are preserved, and no
    shuffle is performed.
    """
    index = index.drop("payload")

    def fetch_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = list(
                zip(batch["path"].to_pylist(), batch["offset"].to_pylist())
            )
            payload_iter = _read_payloads(
                location for location in locations if None not in location
            )
            payloads, buffered_bytes = [], 0
            for end, location in enumerate(locations, 1):
                payloads.append(None if None in location else next(payload_iter))
                buffered_bytes += len(payloads[-1] or b"")
                if buffered_bytes >= BATCH_BYTES or end == len(locations):
                    rows = batch.slice(end - len(payloads), len(payloads))
                    yield rows.append_column("payload", pa.array(payloads, pa.binary()))
                    payloads, buffered_bytes = [], 0

    schema = StructType([*index.schema]).add("payload", "binary")
    return index.sortWithinPartitions("path", "offset").mapInArrow(
        fetch_payloads, schema
    )
