"""Load profiles by hour, day and day type.

``readings`` is the output of `current_readings`. Reports on a subset of days take the ``demand``
table instead, so that the filter is applied before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, hour, lit, when

from loadcurve.functions.logic import case_when
from loadcurve.functions.stats import percent, round_half_away
from loadcurve.functions.times import (
    day_of_week,
    is_holiday,
    is_weekend,
    filter_date_range,
)
from loadcurve.operators.precedence import current_readings, aggregate_by_day
from loadcurve.schemas import PERIODS_PER_DAY


def _mean_mw() -> Column:
    return round_half_away(avg("demand_mw"), 1)


def exceedance_column_name(threshold_mw: float) -> str:
    """Return the name of the column that counts the periods above a threshold."""
    return f"periods_over_{threshold_mw:.15g}".replace(".", "_")


def _count_over(threshold_mw: float) -> Column:
    return count_if(col("demand_mw") > threshold_mw)


def _completeness_counts() -> list[Column]:
    return [
        count("*").alias("rows_present"),
        count("demand_mw").alias("values_present"),
    ]


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Aggregate demand by series and hour of day, with row and null counts to show missing data."""
    return readings.groupBy("series_id", hour("ts").alias("hour_of_day")).agg(
        count("*").alias("readings"),
        count_if(col("demand_mw").isNull()).alias("null_readings"),
        _mean_mw().alias("avg_demand_mw"),
        F.min("demand_mw").alias("min_demand_mw"),
        F.max("demand_mw").alias("max_demand_mw"),
    )


def incomplete_days(
    readings: DataFrame, expected_periods: int = PERIODS_PER_DAY
) -> DataFrame:
    """Return the days that have readings but an unexpected number of rows or non-null values."""
    daily_counts = aggregate_by_day(readings, *_completeness_counts())
    return daily_counts.where(
        (col("rows_present") != expected_periods)
        | (col("values_present") != expected_periods)
    )


def daily_exceedance(readings: DataFrame, threshold_mw: float) -> DataFrame:
    """Return each day's mean demand and the share of its readings strictly above the threshold."""
    exceedance_count = _count_over(threshold_mw)
    return aggregate_by_day(
        readings,
        _mean_mw().alias("avg_mw"),
        exceedance_count.alias(exceedance_column_name(threshold_mw)),
        round_half_away(percent(exceedance_count, count("*")), 1).alias("pct_over"),
    )


def day_type_profile(
    readings: DataFrame, holidays: Collection[dt.date], threshold_mw: float
) -> DataFrame:
    """Aggregate demand and exceedances by weekday, weekend and holiday; holiday takes priority."""
    daily_totals = aggregate_by_day(
        readings,
        count("*").alias("periods"),
        F.sum("demand_mw").alias("total_mw"),
        F.max("demand_mw").alias("max_mw"),
        _count_over(threshold_mw).alias("over"),
    )
    day_type = case_when(
        (is_holiday("day", holidays), "holiday"),
        (is_weekend("day"), "weekend"),
        otherwise="weekday",
    )
    return daily_totals.groupBy("series_id", day_type.alias("day_type")).agg(
        count("*").alias("days"),
        F.sum("periods").alias("periods"),
        round_half_away(F.sum("total_mw") / F.sum("periods"), 1).alias("avg_mw"),
        F.max("max_mw").alias("max_mw"),
        F.sum("over").alias(exceedance_column_name(threshold_mw)),
        round_half_away(percent(F.sum("over"), F.sum("periods")), 1).alias("pct_over"),
    )


def weekday_holiday_effect(
    readings: DataFrame, holidays: Collection[dt.date]
) -> DataFrame:
    """Return mean demand per day of week, including and excluding holidays."""
    non_holiday_demand = when(~is_holiday("day", holidays), col("demand_mw"))
    return readings.groupBy("series_id", day_of_week("day").alias("dow")).agg(
        _mean_mw().alias("avg_all"),
        round_half_away(avg(non_holiday_demand), 1).alias("avg_excl_holiday"),
    )


def day_audit(demand: DataFrame, series: DataFrame, day: dt.date) -> DataFrame:
    """Summarize one day for every registered series; series without data get zero counts."""
    daily_stats = aggregate_by_day(
        current_readings(filter_date_range(demand, [day])),
        *_completeness_counts(),
        _mean_mw().alias("avg_mw"),
        F.max("demand_mw").alias("max_mw"),
    )
    return series.join(daily_stats, "series_id", "left").select(
        "series_id",
        lit(day).alias("day"),
        coalesce("rows_present", lit(0)).alias("rows_present"),
        coalesce("values_present", lit(0)).alias("values_present"),
        "avg_mw",
        "max_mw",
    )


def same_weekday_thresholds(
    demand: DataFrame, weekday: int, thresholds_mw: Sequence[float]
) -> DataFrame:
    """Count exceedances of each threshold for every date that falls on ``weekday``.

    Using several thresholds distinguishes days just below a threshold from low-demand days.
    """
    return aggregate_by_day(
        current_readings(demand, day_of_week("ts") == weekday),
        _mean_mw().alias("avg_mw"),
        F.max("demand_mw").alias("max_mw"),
        *(
            _count_over(threshold).alias(exceedance_column_name(threshold))
            for threshold in thresholds_mw
        ),
    )
