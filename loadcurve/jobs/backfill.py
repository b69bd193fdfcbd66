"""Backfill historical data from the archive of monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from loadcurve.functions.frames import broadcast_if_small, keep_last
from loadcurve.functions.stats import array_sum
from loadcurve.functions.times import month_start
from loadcurve.jobs.screening import narrowed, quarantine_misnamed
from loadcurve.operators.archive import LOADED, plan_backfill
from loadcurve.operators.captures import apply_monthly
from loadcurve.schemas import CAPTURE_ORDER, MONTHLY
from loadcurve.sources import monthly
from loadcurve.storage.scratch import staged
from loadcurve.storage.store import Store

_PROGRESS_SCHEMA = (
    "series_id bigint, file_month date, capture_id bigint, status string, rows_loaded bigint, "
    "demand_sum_mw double, reason string"
)


def _select_monthly_captures(captures: DataFrame) -> DataFrame:
    """Select the latest capture for each series and month, preferring captures with content."""
    annotated = captures.withColumns(
        {"month": month_start("file_month"), "available": col("content").isNotNull()}
    )
    return keep_last(annotated, ["series_id", "month"], ["available", *CAPTURE_ORDER])


def backfill(store: Store, captures: DataFrame) -> DataFrame:
    """Load each series' months in chronological order, halting at its first invalid file.

    Months before a halt stay loaded. Returns the status of every month and the ``reason`` for its
    file, as written to the ``backfill_progress`` table.
    """
    captures, _ = quarantine_misnamed(store, MONTHLY, captures)
    total_mw = array_sum(col("rows.demand_mw"))
    is_loaded = col("status") == LOADED

    def parse(df: DataFrame) -> DataFrame:
        return monthly.parse(df).withColumn("total_mw", total_mw).drop("content")

    with (
        narrowed(store, captures, _select_monthly_captures(captures)) as candidates,
        staged(store.spark, parse(candidates), "archive-captures") as files,
        staged(
            store.spark, plan_backfill(files.drop("rows")), "archive-months"
        ) as months,
    ):
        counts_by_month = dict(
            months.where(is_loaded).groupBy("data_month").count().collect()
        )
        file_count = sum(counts_by_month.values())
        # Files requested for different months may contain the same month; keep the later file.
        latest_files = keep_last(
            months.where(is_loaded), ["series_id", "data_month"], ["file_month"]
        )
        latest_files = broadcast_if_small(latest_files, file_count)
        accepted = files.join(latest_files, "capture_id", "left_semi")
        store.demand.rewrite(
            lambda existing: apply_monthly(existing, accepted, file_count),
            holding=[latest_files.selectExpr("series_id", "data_month AS month")],
            source=[MONTHLY],
            month=counts_by_month,
        )
        progress = store.table(
            "backfill_progress", _PROGRESS_SCHEMA, sort_by=["series_id", "file_month"]
        )
        metrics = {
            "rows_loaded": when(is_loaded, col("row_count")).otherwise(0),
            "demand_sum_mw": when(is_loaded, col("total_mw")),
        }
        progress.replace(months.withColumns(metrics))
    return progress.read()
