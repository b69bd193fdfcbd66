"""Archive the raw bytes of every fetched demand file.

The publisher withdraws daily files and silently corrects monthly ones, so the archive is the only
source for reprocessing after a parser bug.
"""

from __future__ import annotations

from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, to_date

from loadcurve.functions.frames import keep_first, repartition_if_needed
from loadcurve.jobs.bookmarks import recent_captures
from loadcurve.jobs.loads import LOADS, LoadReport
from loadcurve.jobs.parallel import run_concurrently
from loadcurve.jobs.screening import get_capture_months, narrowed, quarantine_misnamed
from loadcurve.schemas import DAILY, MONTHLY
from loadcurve.sources.daily import with_header
from loadcurve.storage.store import Store
from loadcurve.storage.table import Table

_KEY = ["series_id", "source", "period", "captured_at"]

# Per feed: the date column that identifies the requested file, and its format in ``period``.
_PERIODS = {DAILY: ("file_date", "yyyyMMdd"), MONTHLY: ("file_month", "yyyyMM")}


def _archive_table(store: Store) -> Table:
    return store.table(
        "raw_archive",
        "series_id bigint, source string, period string, captured_at timestamp_ntz, "
        "capture_id bigint, area_id bigint, http_status int, content binary",
        partition_by=["source"],
        month_of="captured_at",
        sort_by=["period", "series_id"],
        compression="zstd",
    )


def _archive_feed(
    store: Store, archive: Table, source: str, captures: DataFrame
) -> int:
    captures, misnamed_count = quarantine_misnamed(store, source, captures)
    key_cols = {"source": lit(source), "period": F.date_format(*_PERIODS[source])}
    captures = captures.withColumns(key_cols)
    unarchived_ctx = nullcontext(captures)
    if archive.exists():
        archived = archive.read(source=[source], month=get_capture_months(captures))
        unarchived_ctx = narrowed(
            store, captures, captures.join(archived, _KEY, "left_anti")
        )
    with unarchived_ctx as unarchived:
        archive.append(
            keep_first(
                unarchived.where(col("content").isNotNull()), _KEY, ["capture_id"]
            )
        )
    return misnamed_count


def archive_captures(store: Store, daily: DataFrame, monthly: DataFrame) -> int:
    """Append each new response body unparsed, including error pages and undecodable bytes.

    New captures are identified by key, so content that is already archived is never shuffled.
    Returns the number of misnamed files, whose bytes are stored in the quarantine instead.
    """
    archive_feed = partial(_archive_feed, store, _archive_table(store))
    actions = partial(archive_feed, DAILY, daily), partial(
        archive_feed, MONTHLY, monthly
    )
    return sum(run_concurrently(store.spark, *actions))


def archive_landing(store: Store, landing: str) -> int:
    """Run `archive_captures` on a landing folder, without listing already archived day folders."""
    open_recent = partial(recent_captures, store, landing, job="archive")
    with open_recent(DAILY) as daily, open_recent(MONTHLY) as monthly:
        return archive_captures(store, daily, monthly)


def restore_captures(store: Store, source: str) -> DataFrame:
    """Read one feed's archived files as captures that can be reloaded."""
    date_col, date_format = _PERIODS[source]
    archived = _archive_table(store).read(source=[source])
    return archived.withColumn(date_col, to_date("period", date_format)).drop(
        "source", "period"
    )


def reload_archive(store: Store) -> list[LoadReport]:
    """Reparse and reload every archived file, as is needed after a parser fix.

    All rows loaded from archived files are replaced, so a file that is now rejected or parsed
    differently leaves no stale rows. Any remaining rows from other origins are preserved.
    """

    def reload_feed(source: str) -> LoadReport:
        captures = repartition_if_needed(restore_captures(store, source), "capture_id")
        return LOADS[source](store, captures, afresh=True)

    return run_concurrently(
        store.spark, lambda: reload_feed(DAILY), lambda: reload_feed(MONTHLY)
    )


def build_inventory(store: Store) -> DataFrame:
    """Return each file's size, checksum and publisher update timestamp, from the archived bytes."""
    return with_header(_archive_table(store).read()).select(
        *_KEY,
        "capture_id",
        octet_length("content").cast("bigint").alias("byte_count"),
        sha2("content", 256).alias("sha256"),
        "source_stamp",
    )
