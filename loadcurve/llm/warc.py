"""Write web pages to WARC 1.1 archives with deduplicated payloads, and read them back.

Each page becomes a ``response`` record or, if it duplicates another page's payload, a ``revisit``
record that refers to that page. Page ids are stored in the extension fields ``WARC-Page-ID`` and
``WARC-Refers-To-Page-ID``. See `loadcurve.llm.warc_reader` for reading arbitrary archives.
"""

from __future__ import annotations

import base64
import datetime as dt
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    length,
    sha1,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)

from loadcurve.functions.frames import salted_join
from loadcurve.llm.batches import rebatch_by_bytes, text_or_empty
from loadcurve.llm.tables import document_key, settle, exclude_documents
from loadcurve.llm.warc_reader import (
    BLANK_LINE,
    RANGE_BYTES,
    CorruptArchiveError,
    base32_sha1,
    read_records,
    with_payloads,
)
from loadcurve.storage.files import Folder
from loadcurve.storage.scratch import Workspace
from loadcurve.storage.task_files import resolve_filesystem

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_COUNT_FILE = "_SUCCESS"


def _encode_uri(url: bytes | None) -> str:
    """Percent-encode ``url`` to visible ASCII so it cannot inject a line break into a header."""
    return quote(url, safe=punctuation) if url else _PLACEHOLDER_URL


def _record_id(date: str, page: dict, digest: str) -> str:
    name = f"{date} {page['page_id']} {_encode_uri(page['url'])} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def _build_gzip_member(page: dict, date: str) -> bytes:
    """Serialise a page with either a ``payload`` or an ``original`` as a gzipped WARC record."""
    payload = page["payload"] or b""
    original = page["original"]
    digest = (
        base64.b32encode(original["sha1"]).decode()
        if original
        else base32_sha1(payload)
    )
    size = original["size"] if original else len(payload)
    http_fields = {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}
    block = _format_headers("HTTP/1.1 200 OK", http_fields) + payload
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(date, page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original, digest),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return zlib.compress(
        _format_headers("WARC/1.1", fields) + block + BLANK_LINE,
        wbits=16 + zlib.MAX_WBITS,
    )


def _write_archives(pages: DataFrame, folder: str, date: str) -> int:
    """Write one archive per non-empty partition and return the total record count.

    Each archive is written to a temporary file and renamed once complete. A retried task overwrites
    its own output.
    """

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = rebatch_by_bytes(batches)
        if (first_batch := next(batches, None)) is None:
            return
        (fs, path), task = resolve_filesystem(folder), TaskContext.get()
        fs.create_dir(path)
        temp_path = f"{path}/_attempt-{task.taskAttemptId()}"
        record_count = 0
        with fs.open_output_stream(temp_path, compression=None) as file:
            for batch in chain([first_batch], batches):
                file.write(
                    b"".join(
                        _build_gzip_member(page, date) for page in batch.to_pylist()
                    )
                )
                record_count += batch.num_rows
        fs.move(temp_path, f"{path}/part-{task.partitionId():05d}.warc.gz")
        yield pa.record_batch({"records": [record_count]})

    return (
        pages.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return pages that duplicate the payload of a lower-id page, with that ``original``."""
    page = struct(col("doc_id").alias("page_id"), "url", "size", "sha1")
    originals = digests.groupBy("sha256").agg(
        F.min(when(isnotnull("doc_id"), page)).alias("original"),
        count("*").alias("pages"),
    )
    duplicate_groups = originals.where("pages > 1 AND original IS NOT NULL")
    joined = salted_join(digests, duplicate_groups, ["sha256"], salt_by="doc_id")
    return joined.where("doc_id IS DISTINCT FROM original.page_id")


def write_pages(
    pages: DataFrame,
    folder: str,
    crawled_at: dt.datetime | None = None,
    min_revisit_bytes: int = 0,
) -> int:
    """Archive pages (``page_id``, ``url``, ``html``) in a new folder and return the record count.

    Each row becomes one record, dated ``crawled_at`` (default: now). Its payload is the full HTML
    in UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the smallest ``page_id`` is written as a response and the others as revisits of it.
    Null ids sort last, and rows tied for the smallest id are all responses. A null or empty URL is
    written as ``about:blank``; otherwise everything except visible ASCII is percent-encoded. Other
    columns are ignored, and empty input produces a folder with no archives.

    Only digests are shuffled to find duplicates. The ``_SUCCESS`` marker is written last and
    contains the record count.
    """
    spark = pages.sparkSession
    target = Folder(pages.sparkSession, folder)
    if target.contains("."):
        raise FileExistsError(folder)
    date = f"{(crawled_at or dt.datetime.now()).astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    docs = pages.selectExpr(
        "bigint(page_id) doc_id", "binary(string(url)) url", "html text"
    )
    payload = text_or_empty().cast("binary")
    digests = docs.where(length(payload) >= min_revisit_bytes).select(
        document_key(),
        "doc_id",
        "url",
        length(payload).alias("size"),
        unhex(sha1(payload)).alias("sha1"),
        # SHA-1 collisions can be crafted, so use SHA-256 as the deduplication key.
        unhex(sha2(payload, 256)).alias("sha256"),
    )
    with Workspace(spark, "page-digests") as workspace:
        revisits = settle(_find_revisits(settle(digests, workspace)), workspace)
        responses = exclude_documents(docs, revisits).select(
            "doc_id", "url", payload.alias("payload")
        )
        records = responses.unionByName(
            revisits.select("doc_id", "url", "original"), allowMissingColumns=True
        )
        records = records.withColumnRenamed("doc_id", "page_id")
        record_count = _write_archives(records, target.full_path(), date)
    target.publish_text(_COUNT_FILE, str(record_count))
    return record_count


def read_pages(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the records written by `write_pages` using `read_records`. Corruption fails the job.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type``, ``refers_to`` (a page id) and ``html``. For a response, the size and digest are
    computed from the bytes read. For a revisit, they are those of the original as declared in the
    headers, and ``html`` is null.
    """
    records = read_records(spark, folder, range_bytes)
    headers = col("headers")
    is_response = col("record_type") == RESPONSE
    declared_size = col("http_headers")["content-length"].try_cast("bigint")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return records.where(col("record_type").isin(RESPONSE, REVISIT)).select(
        headers["warc-page-id"].cast("bigint").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        when(is_response, length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        when(is_response, col("payload_sha1"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        headers["warc-refers-to-page-id"].cast("bigint").alias("refers_to"),
        when(is_response, col("payload").cast("string")).alias("html"),
    )


def restore_pages(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Restore all pages passed to `write_pages`, including revisits.

    Returns ``page_id``, ``url`` and ``html``. URLs are returned as stored, and null HTML becomes an
    empty string. Duplicate rows and null ids are preserved. Raises `CorruptArchiveError` if the
    write did not complete, if records have since been lost or added, or if a revisit's response is
    missing.

    Revisits are joined to the file location of their response, and each task reads the payloads it
    needs. This avoids shuffling payloads and spreads the revisits of one page across many tasks.
    """
    source = Folder(spark, folder)
    if not source.contains(_COUNT_FILE):
        raise CorruptArchiveError(f"{folder} was not written to its end")
    headers = col("headers")
    index = read_records(spark, folder, range_bytes).select(
        headers["warc-page-id"].cast("bigint").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response"
        ),
        expr(
            f"if(record_type = '{RESPONSE}', struct(path, offset, length), NULL) AS place"
        ),
    )
    with Workspace(spark, "page-index") as workspace:
        index = settle(index, workspace)
        responses = index.groupBy("response").agg(F.min("place").alias("place"))
        pages = salted_join(
            index.drop("place"), responses, ["response"], salt_by="page_id"
        )
        pages = settle(pages.select("page_id", "url", "place.*"))

    num_records, num_resolved, total_bytes = pages.agg(
        count("*"), count("path"), F.sum("length")
    ).first()
    if (num_written := int(source.read_text(_COUNT_FILE))) != num_records:
        raise CorruptArchiveError(
            f"{folder} has {num_records} records, but {num_written} were written"
        )
    if num_resolved < num_records:
        raise CorruptArchiveError(
            f"{folder} lacks the responses of {num_records - num_resolved} revisits"
        )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, (total_bytes or 0) // RANGE_BYTES
    )
    pages = with_payloads(
        pages.repartitionByRange(num_partitions, "path", "offset", "page_id", "url")
    )
    return pages.select("page_id", "url", col("payload").cast("string").alias("html"))
