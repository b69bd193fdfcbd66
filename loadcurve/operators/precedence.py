"""Reconcile the preliminary daily feed with the corrected monthly one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, to_date, when

from loadcurve.functions.frames import divide_if_large, keep_first
from loadcurve.functions.times import month_start, filter_date_range, period_bounds
from loadcurve.schemas import MONTHLY

CURRENT_VIEW = "area_demand_current"

# Grouping or windowing current readings by keys that start with these needs no further shuffle.
SERIES_DAY_KEY = ("series_id", "month", "day")


def _with_month_and_day(demand: DataFrame) -> DataFrame:
    return demand.withColumns({"month": month_start("ts"), "day": to_date("ts")})


def _series_month_window() -> WindowSpec:
    """Return a series-month window that sorts each correction right after the row it corrects."""
    return Window.partitionBy("series_id", "month").orderBy(
        "day", "ts", col("source") == MONTHLY
    )


def current_readings(
    demand: DataFrame, ts_filter: Column | None = None, at_most: int = 0
) -> DataFrame:
    """Deduplicate by series and half-hour, preferring the whole monthly row over the daily one.

    ``ts_filter`` is a predicate on ``ts``. It is pushed down to the scan when passed here, but not
    when applied to the result.

    ``at_most`` is a precomputed upper bound on the row count of ``demand``. When given, a large
    table is shuffled into fixed-size partitions, so neither the per-task sort nor later
    partition-local aggregations grow with the table.

    The result has the added columns ``month`` and ``day``, and is partitioned by series and month.
    That key is fine-grained enough to avoid skew, yet coarse enough for later partial aggregation
    to reduce the data, regardless of the partition count. A table bucketed by series needs no
    bound, and is then not shuffled at all.
    """
    is_superseded = lead("ts").over(_series_month_window()).eqNullSafe(col("ts"))
    rows = _with_month_and_day(demand if ts_filter is None else demand.where(ts_filter))
    return (
        divide_if_large(rows, at_most, "series_id", "month")
        .withColumn("superseded", is_superseded)
        .where(~col("superseded"))
        .drop("superseded")
    )


def aggregate_by_day(
    readings: DataFrame, *aggregates: Column, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate current readings by ``series_id``, ``by`` and ``day`` without another shuffle."""
    return (
        readings.groupBy("series_id", *by, "month", "day")
        .agg(*aggregates)
        .drop("month")
    )


def publish_current_view(demand: DataFrame, name: str = CURRENT_VIEW) -> DataFrame:
    """Register the current readings as a temporary view for SQL reports, and return that view.

    Filters on ``series_id`` and ``ts`` are pushed down to the scan, as are filters on the
    partition column ``month`` if ``demand`` has one.
    """
    dedup_key = [
        column for column in ("series_id", "ts", "month") if column in demand.columns
    ]
    correction_first = [col("source") != MONTHLY]
    keep_first(demand, dedup_key, correction_first).createOrReplaceTempView(name)
    return demand.sparkSession.table(name)


def day_slice(demand: DataFrame, period: str) -> DataFrame:
    """Return current demand for a day (``2026-04-01``), month (``2026-04``) or year (``2026``)."""
    readings = current_readings(filter_date_range(demand, period_bounds(period)))
    return readings.select("series_id", "ts", "demand_mw")


def source_agreement(demand: DataFrame, tolerance_mw: float) -> DataFrame:
    """Measure, per series, how often and how much the two feeds differ on overlapping half-hours.

    The comparison count is always included, so that feeds which never overlap are not mistaken
    for feeds that agree.
    """
    window = _series_month_window()

    def abs_diff(measure: str) -> Column:
        in_both_feeds = lead("ts").over(window) == col("ts")
        return when(in_both_feeds, F.abs(lead(measure).over(window) - col(measure)))

    differences = _with_month_and_day(demand).select(
        "series_id",
        abs_diff("demand_mw").alias("demand"),
        abs_diff("wind_solar_mw").alias("wind_solar"),
    )
    return differences.groupBy("series_id").agg(
        count("demand").alias("half_hours_compared"),
        count_if(col("demand") > tolerance_mw).alias("demand_disagreements"),
        F.max("demand").alias("max_abs_demand_diff_mw"),
        count("wind_solar").alias("wind_solar_compared"),
        count_if(col("wind_solar") > tolerance_mw).alias("wind_solar_disagreements"),
        F.max("wind_solar").alias("max_abs_wind_solar_diff_mw"),
    )
