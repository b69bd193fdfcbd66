"""Rebuild the version history (SCD Type 2) of each half-hour's reading from its source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from loadcurve.schemas import CAPTURE_ORDER, DAILY, DEMAND_MEASURES, MONTHLY
from loadcurve.sources.monthly import with_wind_solar

_PERIOD_KEY = ["series_id", "ts"]


def _monthly_rows(accepted_files: DataFrame) -> DataFrame:
    """Explode each monthly file that was ever current; ``until`` is when it was superseded."""
    capture_window = Window.partitionBy("series_id", "data_month").orderBy(
        *CAPTURE_ORDER
    )
    files = accepted_files.withColumn("until", lead("captured_at").over(capture_window))
    files = files.where(~col("until").eqNullSafe(col("captured_at")))
    return with_wind_solar(
        files.select("series_id", *CAPTURE_ORDER, "until", inline("rows"))
    )


def _build_change_events(daily_files: DataFrame, monthly_files: DataFrame) -> DataFrame:
    """Return each feed's change event, if any, per half-hour and ``valid_from`` timestamp.

    A superseded monthly file also emits a tombstone: an event with a null ``reading``.
    """
    daily_rows = daily_files.select("series_id", *CAPTURE_ORDER, inline("rows"))
    rows = _monthly_rows(monthly_files).withColumn("source", lit(MONTHLY))
    rows = rows.unionByName(daily_rows.withColumn("source", lit(DAILY)), True)
    event_times = explode(array_compact(array("captured_at", "until")))
    # The only shuffle of readings: all later aggregations and windows reuse this partitioning.
    rows = rows.repartition(*_PERIOD_KEY).withColumn("valid_from", event_times)

    is_capture_event = col("valid_from") == col("captured_at")
    event = struct(
        when(is_capture_event, struct("source", *DEMAND_MEASURES)).alias("reading")
    )
    sort_key = struct(*CAPTURE_ORDER, "line_no")
    return rows.groupBy(*_PERIOD_KEY, "valid_from").agg(
        *(
            max_by(event, when(col("source") == feed, sort_key)).alias(feed)
            for feed in (DAILY, MONTHLY)
        )
    )


def revision_history(daily_files: DataFrame, monthly_files: DataFrame) -> DataFrame:
    """Return every version of each current reading, from the accepted captures of both feeds.

    A version is valid from ``valid_from`` until ``valid_to``, which is null if it is still current.
    Captures with the same timestamp are applied together, and unchanged values create no new
    version. When a monthly file retracts a half-hour, it falls back to the latest daily row, if any.
    """
    history_window = Window.partitionBy(*_PERIOD_KEY).orderBy("valid_from")
    latest_by_feed = (
        last(feed, ignorenulls=True).over(history_window)["reading"]
        for feed in (MONTHLY, DAILY)
    )
    return (
        _build_change_events(daily_files, monthly_files)
        .withColumn("reading", coalesce(*latest_by_feed))
        .withColumn("before", lag("reading").over(history_window))
        .where(~col("reading").eqNullSafe(col("before")))
        .withColumn("valid_to", lead("valid_from").over(history_window))
        .where(col("reading").isNotNull())
        .withColumn("version_no", row_number().over(history_window))
        .select(*_PERIOD_KEY, "version_no", "valid_from", "valid_to", "reading.*")
    )
