"""Read captures from a landing directory, where a fetcher writes one file per attempt.

Each attempt has a unique filename that encodes its metadata::

    daily/<area_id>_<series_id>_<yyyyMMdd>_<captured>[_<http_status>][_id<capture_id>].csv
    monthly/<area_id>_<series_id>_<yyyyMM>_<captured>[_id<capture_id>].csv
    weather/<area_id>_<captured>[_id<capture_id>].json

``<captured>`` is ``yyyyMMddTHHmmss``, with up to six fractional digits, and the status defaults to
200. The capture id breaks ties between files with the same timestamp; it is unique within a feed
and defaults to a hash of the path. Files may be nested in subdirectories of their feed. Every file
is ingested, even an empty or misnamed one, unless its name starts with ``.`` or ``_``; use such a
prefix while a file is still being written.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    when,
    xxhash64,
)

from loadcurve.functions.logic import any_of
from loadcurve.schemas import DAILY, MONTHLY, WEATHER
from loadcurve.sources.tables import MAX_FILE_AGE
from loadcurve.storage.files import Folder, escape_glob

# Columns that landed captures have in addition to ``path`` and the feed's capture table columns.
LANDED_AT = "landed_at"
MISNAMED = "misnamed"

# Placeholder feed name for files outside any known feed directory.
STRAY = "stray"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_CAPTURED_AT_PATTERN = r"\d{8}T\d{6}(?:\.\d{1,6})?"
_FILENAME_PATTERNS = {
    DAILY: rf"(-?\d+_-?\d+_\d{{8}}_{_CAPTURED_AT_PATTERN}(?:_\d{{3}})?)(?:_id(-?\d+))?\.csv",
    MONTHLY: rf"(-?\d+_-?\d+_\d{{6}}_{_CAPTURED_AT_PATTERN})(?:_id(-?\d+))?\.csv",
    WEATHER: rf"(-?\d+_{_CAPTURED_AT_PATTERN})(?:_id(-?\d+))?\.json",
}


def _normalize_uri(column: str) -> Column:
    """Normalize a file URI, since listings return "file:///" where scans return "file:/"."""
    return regexp_replace(column, r"\A(\w+:)///", "$1/").alias("uri")


def _select_file_columns(scan: DataFrame) -> DataFrame:
    landed_at = col("modificationTime").alias(LANDED_AT)
    return scan.select(_normalize_uri("_metadata.file_path"), landed_at, "content")


def with_empty_files(
    files: DataFrame,
    listing: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Append to ``files`` the files in the ``path`` column of ``listing`` that the scan skipped.

    Spark skips empty files. They are given a far-future timestamp so that they sort as the latest.
    ``materialize`` can persist them for reuse.
    """
    empty_files = materialize(
        listing.select(_normalize_uri("path")).join(
            files.select("uri"), "uri", "left_anti"
        )
    )
    return files.union(empty_files.selectExpr("uri", "TIMESTAMP '9999-01-01'", "X''"))


def _list_input_files(scan: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a scan, without leaving the JVM."""
    spark = scan.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def _parse_filename(feed: str, default_id: Column) -> dict[str, Column]:
    """Parse a filename into metadata columns. At least one is null if the name is invalid."""
    stem, explicit_id = (
        regexp_extract("uri", rf"/{_FILENAME_PATTERNS[feed]}\z", group)
        for group in (1, 2)
    )
    parts = split(stem, "_")

    def parse_datetime(digits: Column, data_type: str) -> Column:
        iso_text = regexp_replace(digits, r"\A(?!0000)(....)(..)", "$1-$2-")
        return regexp_replace(iso_text, "T(..)(..)", " $1:$2:").try_cast(data_type)

    columns = {
        "capture_id": when(explicit_id == "", default_id).otherwise(
            explicit_id.try_cast("bigint")
        ),
        "area_id": get(parts, 0).try_cast("bigint"),
    }
    if feed != WEATHER:
        columns["series_id"] = get(parts, 1).try_cast("bigint")
    if feed == DAILY:
        columns["file_date"] = parse_datetime(get(parts, 2), "date")
        columns["http_status"] = coalesce(get(parts, 4).cast("int"), lit(200))
    if feed == MONTHLY:
        columns["file_month"] = parse_datetime(concat(get(parts, 2), lit("01")), "date")
    columns["captured_at"] = parse_datetime(
        get(parts, 1 if feed == WEATHER else 3), "timestamp_ntz"
    )
    return columns


def glob_excluding(names: Collection[str], never_first: str = "._") -> str:
    """Build a glob matching all non-hidden names except ``names``, which are plain words or dates.

    Globs can only negate single characters, so the pattern is built recursively: a name matches if
    its first character differs, or if it shares the first character and its suffix differs.
    """
    suffixes_by_char = defaultdict(list)
    for name in sorted(filter(None, names)):
        suffixes_by_char[name[0]].append(name[1:])
    excluded_chars = "".join(suffixes_by_char) + never_first
    patterns = [f"[!{excluded_chars}]*" if excluded_chars else "?*"]
    patterns += [
        char + glob_excluding(suffixes, never_first="")
        for char, suffixes in suffixes_by_char.items()
    ]
    patterns += [
        char for char, suffixes in suffixes_by_char.items() if "" not in suffixes
    ]
    return f"{{{','.join(patterns)}}}"


def files_to_captures(files: DataFrame, feed: str) -> DataFrame:
    """Convert files (``uri``, `LANDED_AT`, ``content``) of one feed, or of `STRAY`, to captures.

    If a filename cannot be parsed, its path is put in the `MISNAMED` column so that the jobs can
    quarantine the file.
    """
    path_hash = xxhash64(substring_index("uri", f"/{feed}/", -1))
    null_columns = {
        "capture_id": lit(None),
        "captured_at": lit(None).cast("timestamp_ntz"),
    }
    columns = null_columns if feed == STRAY else _parse_filename(feed, path_hash)
    is_misnamed = any_of(column.isNull() for column in columns.values())
    columns["capture_id"] = when(is_misnamed, path_hash).otherwise(
        columns["capture_id"]
    )
    return files.select(
        *(column.alias(name) for name, column in columns.items()),
        "content",
        LANDED_AT,
        col("uri").alias("path"),
        when(is_misnamed, col("uri")).alias(MISNAMED),
    )


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    feed: str,
    name_glob: str = "*",
    subpaths: str | Sequence[str] = "",
) -> DataFrame:
    """Read the captures of one feed whose filenames match ``name_glob``.

    ``subpaths`` is one or more globs selecting where to look within the feed's directory. The
    result is empty if that directory does not exist yet.
    """
    subpath_globs = [subpaths] if isinstance(subpaths, str) else subpaths
    paths = [
        f"{escape_glob(landing_dir)}/{feed}/{subpath}" for subpath in subpath_globs
    ]
    if Folder(spark, landing_dir).contains(".") and not Folder(
        spark, landing_dir
    ).contains(feed):
        paths = []
    options = {"pathGlobFilter": name_glob, "recursiveFileLookup": "true"}
    scan = spark.read.load(paths, "binaryFile", _FILE_SCHEMA, **options)
    return files_to_captures(
        with_empty_files(_select_file_columns(scan), _list_input_files(scan)), feed
    )


def stream_files(
    spark: SparkSession,
    landing_dir: str,
    feed: str | None,
    max_files_per_trigger: int,
    excluded_dirs: Mapping[str, Collection[str]] | None = None,
) -> DataFrame:
    """Stream the files of one feed, or of all feeds, as ``uri``, `LANDED_AT` and ``content``.

    ``excluded_dirs`` maps any of the streamed feeds to subdirectories to leave out of the listing.
    A file deleted between listing and reading is skipped, like an empty file.
    """
    globs = [feed] if feed else []
    if excluded_dirs:
        globs = [
            f"{name}/{glob_excluding(subdirs)}"
            for name, subdirs in excluded_dirs.items()
        ]
        globs += [] if feed else [glob_excluding(excluded_dirs)]
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    reader = reader.options(
        maxFileAge=MAX_FILE_AGE, maxFilesPerTrigger=max_files_per_trigger
    )
    reader = reader.options(recursiveFileLookup=True, ignoreMissingFiles=True)
    # Use a glob so that the feed's directory does not have to exist yet.
    return _select_file_columns(
        reader.load(
            escape_glob(landing_dir) + (f"/{{{','.join(globs)}}}" if globs else "")
        )
    )


def feed_from_uri(landing_dir: str) -> Column:
    """Return the feed that ``uri`` belongs to, or `STRAY`. ``landing_dir`` must be a full path."""
    feed_dir = split("uri", "/")[landing_dir.rstrip("/").count("/") + 1]
    return when(feed_dir.isin(*_FILENAME_PATTERNS), feed_dir).otherwise(STRAY)
