"""Shared first stage of every job: select captured files, parse them once and validate them."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_size,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    to_date,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from loadcurve.functions.frames import broadcast_if_small
from loadcurve.functions.times import month_start, month_sequence
from loadcurve.schemas import DAILY, MONTHLY, WEATHER
from loadcurve.sources import daily, monthly, weather
from loadcurve.sources.landing import LANDED_AT, MISNAMED
from loadcurve.sources.paths import UNREADABLE
from loadcurve.storage.scratch import staged
from loadcurve.storage.store import Store
from loadcurve.storage.table import Table, parse_partition_values
from loadcurve.verdicts import EXIT_FAILED, HALT, OK, exit_code_for, is_accepted


@contextmanager
def narrowed(
    store: Store, captures: DataFrame, chosen: DataFrame
) -> Iterator[DataFrame]:
    """Yield the ``captures`` in ``chosen``, a subset that is evaluated without reading content.

    Files that arrived before the earliest chosen one are not read at all.
    """
    time_col = LANDED_AT if LANDED_AT in captures.columns else "captured_at"
    with staged(
        store.spark, chosen.select("capture_id", time_col), "chosen-captures"
    ) as keys:
        count, min_time = keys.agg(F.count("*"), F.min(time_col).cast("string")).first()
        recent = captures.where(col(time_col) >= min_time)
        ids = broadcast_if_small(keys.select("capture_id"), count)
        yield recent.join(ids, "capture_id", "left_semi")


def get_capture_months(captures: DataFrame) -> list[dt.date | None]:
    """Return the distinct months of ``captured_at``, including None if any value is null."""
    return [
        month
        for (month,) in captures.select(month_start("captured_at")).distinct().collect()
    ]


@contextmanager
def unlogged(
    store: Store, feed: str, captures: DataFrame, key: str = "capture_id"
) -> Iterator[DataFrame]:
    """Yield the ``captures`` whose ``key`` is not in the run log, reading only their log months."""
    log_entries = store.run_log.read(command=[feed], month=get_capture_months(captures))
    with narrowed(
        store, captures, captures.join(log_entries, key, "left_anti")
    ) as new_captures:
        yield new_captures


def _halt_columns(reason: str) -> dict[str, Column]:
    """Return the outcome columns for a file that is rejected regardless of its content."""
    outcome = {
        "verdict": HALT,
        "reason": reason,
        "exit_code": EXIT_FAILED,
        "rows_written": 0,
    }
    return {name: lit(value) for name, value in outcome.items()}


def _mark_halted(
    files: DataFrame, condition: Column, reason: str, **overrides: Column
) -> DataFrame:
    """Override the outcome of parsed ``files`` that match ``condition`` with a halt verdict."""
    outcome = (
        _halt_columns(reason)
        | {"first_ts": lit(None), "last_ts": lit(None)}
        | overrides
    )
    return files.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in outcome.items()
        }
    )


def _resolve_duplicate_ids(files: DataFrame) -> DataFrame:
    """Where paths share a capture id, halt all but the first and assign each of those a new id."""
    duplicate_ids = files.groupBy("capture_id").count().where("count > 1")
    if "path" not in files.columns or duplicate_ids.isEmpty():
        return files
    row_num = row_number().over(
        Window.partitionBy("capture_id").orderBy("captured_at", "path")
    )
    overrides = {
        "capture_id": xxhash64("path", "turn"),
        "detail": col("capture_id").cast("string"),
    }
    return _mark_halted(
        files.withColumn("turn", row_num), col("turn") > 1, "repeated_id", **overrides
    )


def quarantine_misnamed(
    store: Store, feed: str, captures: DataFrame
) -> tuple[DataFrame, int]:
    """Quarantine and log misnamed landed files. Return the other captures and the misnamed count."""
    if MISNAMED not in captures.columns:
        return captures, 0
    rejected = captures.where(col(MISNAMED).isNotNull()).withColumnRenamed(
        MISNAMED, "detail"
    )
    if misnamed_count := rejected.count():
        rejected = rejected.withColumns(_halt_columns("name") | {"command": lit(feed)})
        with unlogged(store, feed, rejected) as new_rejects:
            store.quarantine.append(new_rejects, ["capture_id"], command=[feed])
            store.run_log.append(new_rejects)
    return captures.where(col(MISNAMED).isNull()).drop(MISNAMED), misnamed_count


def _parse_captures(
    feed: str, captures: DataFrame, optional: Mapping[str, str] | None
) -> DataFrame:
    """Parse captures and add the run log columns. Raw content is kept only for rejected files."""
    if feed == DAILY:
        parsed = daily.parse(captures)
        detail_col = "pending_periods"
        months = array_distinct(transform("rows.ts", month_start))
    elif feed == MONTHLY:
        parsed = monthly.parse(captures, optional)
        detail_col = "missing_columns"
        months = array("data_month")
    else:
        parsed = weather.parse(captures)
        detail_col = "missing_keys"
        months = month_sequence("first_ts", "last_ts")
    files = parsed.withColumns(
        {
            "command": lit(feed),
            "detail": col(detail_col),
            "months": months,
            "exit_code": exit_code_for(col("verdict"), col("reason")),
            "rows_written": zeroifnull(array_size("rows")),
            "dropped_rows": col("dropped_rows") if feed == MONTHLY else lit(0),
            "first_ts": array_min("rows.ts"),
            "last_ts": array_max("rows.ts"),
            "content": when(~is_accepted(), col("content")),
        }
    )
    if UNREADABLE not in captures.columns:
        return files
    return _mark_halted(
        files, isnotnull(UNREADABLE), UNREADABLE, detail=col(UNREADABLE)
    )


@dataclass
class ScreenedFiles:
    """A feed's parsed files, with summary statistics that let writes prune partitions."""

    feed: str
    files: DataFrame
    verdicts: Counter[str] = field(default_factory=Counter)
    exit_codes: set[int] = field(default_factory=set)
    months: set[dt.date] = field(default_factory=set)
    buckets: set[int] = field(default_factory=set)
    edge_days: set[dt.date] = field(default_factory=set)
    first_captured: dt.date = dt.date.max
    dropped_rows: int = 0

    @property
    def accepted(self) -> DataFrame:
        return self.files.where(is_accepted())

    def ids(self) -> DataFrame:
        return broadcast_if_small(
            self.files.select("capture_id"), self.verdicts.total()
        )

    def months_per_key(self) -> DataFrame:
        """Return the series (or area) and ``month`` pairs covered by the accepted files."""
        key_col = "area_id" if self.feed == WEATHER else "series_id"
        keys = self.accepted.select(key_col, explode("months").alias("month"))
        max_months_per_file = 1 if self.feed == MONTHLY else len(self.months)
        return broadcast_if_small(keys, self.verdicts[OK] * max_months_per_file)

    def not_captured_earlier(self) -> Column:
        return (to_date("captured_at") >= str(self.first_captured)) | isnull(
            "captured_at"
        )

    def recent_partitions(self, log_table: Table) -> dict[str, Collection]:
        """Return the feed's run log or quarantine partitions that can match `not_captured_earlier`."""
        values = {
            parse_partition_values(folder)["month"]
            for folder in log_table.folders(command=[self.feed])
        }
        months = map(dt.date.fromisoformat, values - {None})
        recent_months = [
            month for month in months if month >= self.first_captured.replace(day=1)
        ]
        return {"command": [self.feed], "month": [*recent_months, None]}

    def quarantine(self, store: Store) -> None:
        """Quarantine rejected files and release previously rejected ones that are now accepted."""
        self._record(store.quarantine, self.files.where(~is_accepted()))

    def log(self, store: Store) -> None:
        """Upsert each file's outcome into the run log."""
        self._record(store.run_log, self.files)

    def _record(self, table: Table, outcomes: DataFrame) -> None:
        def replace_outcomes(existing: DataFrame) -> DataFrame:
            unchanged = existing.join(self.ids(), "capture_id", "left_anti")
            return unchanged.unionByName(table.conform(outcomes))

        partitions = self.recent_partitions(table)
        table.rewrite(
            replace_outcomes,
            self.not_captured_earlier(),
            holding=[self.ids()],
            **partitions,
        )


def _summarize_files(feed: str, files: DataFrame, bucket: Column) -> ScreenedFiles:
    # One row per outcome and set of months, so the collect scales with date range, not file count.
    groups = files.groupBy("verdict", "exit_code", "months").agg(
        F.count("*").alias("files"),
        collect_set(bucket).alias("buckets"),
        F.sum("dropped_rows").alias("dropped_rows"),
        to_date(F.min("captured_at")).alias("first_captured"),
        to_date(F.min("first_ts")).alias("first_day"),
        to_date(F.max("last_ts")).alias("last_day"),
    )
    batch = ScreenedFiles(feed, files)
    for group in groups.collect():
        batch.verdicts[group.verdict] += group.files
        batch.exit_codes.add(group.exit_code)
        batch.first_captured = min(
            batch.first_captured, group.first_captured or dt.date.max
        )
        if group.verdict == OK:
            batch.months.update(group.months)
            batch.buckets.update(group.buckets)
            batch.edge_days.update([group.first_day, group.last_day])
            batch.dropped_rows += group.dropped_rows
    return batch


@contextmanager
def screened(
    store: Store,
    feed: str,
    captures: DataFrame,
    target: Table,
    optional: Mapping[str, str] | None = None,
) -> Iterator[ScreenedFiles]:
    """Parse and validate captures for ``target``; ``optional`` names additional monthly columns."""
    captures, misnamed_count = quarantine_misnamed(store, feed, captures)
    with staged(
        store.spark, _parse_captures(feed, captures, optional), f"{feed}-captures"
    ) as files:
        batch = _summarize_files(feed, _resolve_duplicate_ids(files), target.bucket())
        if misnamed_count:
            batch.verdicts[HALT] += misnamed_count
            batch.exit_codes.add(EXIT_FAILED)
        yield batch
