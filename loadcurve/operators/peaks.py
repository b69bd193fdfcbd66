"""Daily peak demand per series and per area. All functions take `current_readings` output."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    format_string,
    hour,
    min_by,
    minute,
    rint,
    row_number,
    struct,
    try_divide,
    when,
)

from loadcurve.functions.frames import divide_if_large
from loadcurve.functions.logic import case_when
from loadcurve.functions.stats import percent, round_half_away
from loadcurve.functions.times import SATURDAY, SUNDAY, day_of_week, is_holiday
from loadcurve.operators.precedence import SERIES_DAY_KEY, aggregate_by_day
from loadcurve.schemas import DAILY, PERIODS_PER_DAILY_FILE

_WATTS_PER_MW = 1e6


def _with_day_peak(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Add ``is_peak``: whether a reading is the maximum for its series, day and ``extra_keys``."""
    daily_max = F.max("demand_mw").over(
        Window.partitionBy(*SERIES_DAY_KEY, *extra_keys)
    )
    return readings.withColumn("is_peak", col("demand_mw") == daily_max)


def _first_peak_ts() -> Column:
    return F.min(when(col("is_peak"), col("ts")))


def daily_peaks(readings: DataFrame) -> DataFrame:
    """Return every reading that equals its day's maximum, so ties produce multiple rows."""
    return (
        _with_day_peak(readings)
        .where("is_peak")
        .select(
            "series_id",
            col("ts").alias("peak_ts"),
            "day",
            day_of_week("day").alias("dow"),
            format_string("%02d:%02d", hour("ts"), minute("ts")).alias("peak_time"),
            col("demand_mw").alias("peak_mw"),
        )
    )


def daily_summary(readings: DataFrame, threshold_mw: float) -> DataFrame:
    """Return each day's mean, earliest peak, and over-threshold and preliminary period counts."""
    return aggregate_by_day(
        _with_day_peak(readings),
        count("*").alias("periods"),
        count_if(col("source") == DAILY).alias("preliminary_periods"),
        count_if(col("demand_mw") > threshold_mw).alias("periods_over"),
        round_half_away(avg("demand_mw"), 1).alias("avg_mw"),
        F.max("demand_mw").alias("peak_mw"),
        _first_peak_ts().alias("peak_ts"),
    )


def peak_timing_by_day_type(
    readings: DataFrame, holidays: Collection[dt.date]
) -> DataFrame:
    """Return the distribution of peak hours per area and day type, using complete days only."""
    series_days = aggregate_by_day(
        _with_day_peak(readings, "area_id"),
        count("*").alias("periods"),
        F.max("demand_mw").alias("peak_mw"),
        hour(_first_peak_ts()).alias("peak_hour"),
        by=["area_id"],
    ).where(col("periods") >= PERIODS_PER_DAILY_FILE)
    day_type = case_when(
        (is_holiday("day", holidays), "holiday"),
        (day_of_week("day") == SATURDAY, "saturday"),
        (day_of_week("day") == SUNDAY, "sunday"),
        otherwise="weekday",
    )
    total_series_days = F.sum("series_days").over(
        Window.partitionBy("area_id", "day_type")
    )
    return (
        series_days.groupBy("area_id", day_type.alias("day_type"), "peak_hour")
        .agg(count("*").alias("series_days"), avg("peak_mw").alias("avg_peak_mw"))
        .withColumn("pct_of_days", percent(col("series_days"), total_series_days))
    )


def area_coincident_peaks(readings: DataFrame, at_most: int = 0) -> DataFrame:
    """Compare each area's daily coincident peak with the sum of its individual series' peaks.

    Each series' peak is attached to one of its readings, so a single shuffle by area and day yields
    both sums. A task holds only the per-half-hour sums, however many series an area has.

    ``at_most`` is a precomputed upper bound on the row count of ``readings``. When given, the
    shuffle produces fixed-size partitions.
    """
    rank_window = Window.partitionBy(*SERIES_DAY_KEY, "area_id").orderBy(
        desc("demand_mw"), "ts"
    )
    series_peak = when(row_number().over(rank_window) == 1, col("demand_mw"))
    area_loads = (
        readings.withColumn("own_peak_mw", series_peak)
        .repartition("area_id", "day")
        .transform(divide_if_large, at_most, "area_id", "day")
        .groupBy("area_id", "day", "ts")
        .agg(
            F.sum("demand_mw").alias("peak_mw"),
            count("*").alias("series_at_peak"),
            F.sum("own_peak_mw").alias("own_peaks_mw"),
        )
    )
    # Round to the watt before ranking, so floating-point summation order cannot break a tie.
    peak_sort_key = struct(-rint(col("peak_mw") * _WATTS_PER_MW), "ts")
    peak_struct = struct(col("ts").alias("peak_ts"), "peak_mw", "series_at_peak")
    area_days = area_loads.groupBy("area_id", "day").agg(
        min_by(peak_struct, peak_sort_key).alias("peak"),
        F.sum("own_peaks_mw").alias("sum_of_series_peaks_mw"),
    )
    factor = try_divide("peak.peak_mw", "sum_of_series_peaks_mw")
    return area_days.select(
        "area_id",
        "day",
        "peak.*",
        "sum_of_series_peaks_mw",
        when(factor > 1, 1.0).otherwise(factor).alias("coincidence_factor"),
    )
