"""Load downloaded monthly and weather files from arbitrary paths, regardless of file name.

A request supplies the metadata normally encoded in a landed file's name: the feed, the area, the
series (monthly files only) and the download time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, xxhash64

from loadcurve.functions.frames import repartition_if_needed
from loadcurve.jobs.loads import LOADS
from loadcurve.jobs.parallel import run_concurrently
from loadcurve.jobs.screening import ScreenedFiles, get_capture_months
from loadcurve.operators.deletions import count_deleted_by_month, count_deleted_by_span
from loadcurve.schemas import MONTHLY, WEATHER
from loadcurve.sources.paths import UNREADABLE, read_paths
from loadcurve.storage.scratch import materialize
from loadcurve.storage.store import Store
from loadcurve.storage.table import Table
from loadcurve.verdicts import EXIT_FAILED, is_accepted

REQUESTS_SCHEMA = (
    "feed string, path string, area_id bigint, series_id bigint, captured_at timestamp_ntz, "
    "capture_id bigint"
)


def deletions_table(store: Store) -> Table:
    """Return the table of deleted row counts per accepted request. The run log has the rest."""
    schema = "feed string, capture_id bigint, rows_deleted bigint"
    return store.table(
        "request_deletions", schema, partition_by=["feed"], rebalance=True
    )


def _record_deletion_counts(store: Store, counts: Table, batch: ScreenedFiles) -> None:
    """Record how many rows each file will delete. Reruns find them gone, so keep the first count."""
    partitions = {"month": batch.months, "bucket": batch.buckets}
    if batch.feed == MONTHLY:
        deleted = count_deleted_by_month(
            store.demand.read(source=[MONTHLY], **partitions), batch.accepted
        )
    else:
        weather_rows = store.weather.scan(**partitions)
        weather_rows = weather_rows.join(
            batch.months_per_key(), ["area_id", "month"], "left_semi"
        )
        deleted = count_deleted_by_span(weather_rows, batch.accepted)
    counts.append(
        deleted.withColumn("feed", lit(batch.feed)), ["capture_id"], feed=[batch.feed]
    )


def _read_requested_captures(requests: DataFrame, feed: str) -> DataFrame:
    required_cols = ["area_id", "captured_at", *["series_id"] * (feed == MONTHLY)]
    null_errors = (
        when(isnull(name), f"the request has no {name}") for name in required_cols
    )
    files = read_paths(
        repartition_if_needed(requests.where(col("feed") == feed), "capture_id")
    )
    return files.withColumn(UNREADABLE, coalesce(*null_errors, UNREADABLE))


def load_requests(store: Store, requests: DataFrame) -> DataFrame:
    """Load the requested files as if sequentially in capture order, leaving the files untouched.

    ``requests`` must follow `REQUESTS_SCHEMA`. Identical requests are deduplicated, and a null
    ``capture_id`` is derived from the other columns. A missing or rejected file, or an incomplete
    request, changes no data and does not block other files; the quarantine records the reason.

    Returns per request ``feed``, ``capture_id``, ``path``, ``exit_code``, ``reason`` and, if it was
    loaded, ``first_ts``, ``last_ts``, ``rows_deleted`` (rows in its month or span just before it
    was applied) and ``rows_inserted``. Idempotent: a rerun produces the same tables and result.
    """
    column_names = [column.split()[0] for column in REQUESTS_SCHEMA.split(",")]
    capture_id = coalesce("capture_id", xxhash64(*column_names))
    requests = (
        requests.select(column_names).distinct().withColumn("capture_id", capture_id)
    )
    requests, counts = materialize(requests, "requests"), deletions_table(store)

    def load_feed(feed: str) -> None:
        record_deletions = partial(_record_deletion_counts, store, counts)
        LOADS[feed](
            store,
            _read_requested_captures(requests, feed),
            before_writing=record_deletions,
        )

    requested = (
        requests.where(col("feed").isin(MONTHLY, WEATHER)).select("feed").distinct()
    )
    feeds = [feed for (feed,) in requested.collect()]
    run_concurrently(store.spark, *(partial(load_feed, feed) for feed in feeds))

    log_entries = store.run_log.read(command=feeds, month=get_capture_months(requests))
    log_entries = log_entries.withColumnRenamed("command", "feed")
    outcomes = log_entries.join(
        counts.read(feed=feeds), ["feed", "capture_id"], "left"
    ).select(
        struct("feed", "capture_id", "path", "captured_at").alias("request"),
        "exit_code",
        "reason",
        "first_ts",
        "last_ts",
        when(is_accepted(), col("rows_deleted")).alias("rows_deleted"),
        when(is_accepted(), col("rows_written")).alias("rows_inserted"),
    )
    requested = requests.select(
        struct("feed", "capture_id", "path", "captured_at").alias("request")
    )
    report = requested.join(outcomes, "request", "left").select(
        "request.*", *outcomes.columns[1:]
    )
    return report.drop("captured_at").fillna(
        {"exit_code": EXIT_FAILED, "reason": "request"}
    )
