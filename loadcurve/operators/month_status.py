"""Report correction status per series and month, including months awaiting their monthly file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bitmap_construct_agg,
    bitmap_count,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    floor,
    greatest,
    last_day,
    lead,
    lit,
    struct,
    timestamp_diff,
    when,
    zeroifnull,
)

from loadcurve.functions.logic import case_when
from loadcurve.functions.times import month_start, month_sequence
from loadcurve.schemas import MONTHLY, PERIOD_MINUTES, PERIODS_PER_DAY

OPEN = "open"
BACKLOG = "backlog"
PARTIAL = "partial"
COMPLETE = "complete"

_PERIOD_MICROSECONDS = PERIOD_MINUTES * 60 * 10**6


def _aggregate_by_month(demand: DataFrame) -> DataFrame:
    """Aggregate by series and month, counting half-hours in bitmaps to avoid shuffling readings."""
    offset_micros = timestamp_diff(
        "MICROSECOND", month_start("ts").cast("timestamp_ntz"), "ts"
    )
    period_index = when(
        offset_micros % _PERIOD_MICROSECONDS == 0,
        floor(offset_micros / _PERIOD_MICROSECONDS),
    )

    def count_distinct(positions: Column) -> Column:
        return bitmap_count(bitmap_construct_agg(positions))

    totals = struct(
        count("*").alias("rows"),
        F.sum("demand_mw").alias("demand_sum_mw"),
        count_distinct(when(col("source") == MONTHLY, period_index)).alias("corrected"),
        count_distinct(period_index).alias("present"),
    )
    return demand.groupBy("series_id", month_start("ts").alias("first")).agg(
        totals.alias("totals")
    )


def month_status(demand: DataFrame, as_of: dt.date) -> DataFrame:
    """Return the correction status of each series and month.

    Months run from a series' first reading through its last reading or the last closed month,
    whichever is later. Each half-hour is corrected, preliminary or missing. The month of ``as_of``
    and later months are ``open``. A closed month is ``complete`` if all its half-hours are
    corrected, ``backlog`` if none are, and ``partial`` otherwise.
    """
    current_month = lit(as_of.replace(day=1))
    next_data_month = lead("first").over(
        Window.partitionBy("series_id").orderBy("first")
    )
    fill_end_month = greatest(
        "first", add_months(coalesce(next_data_month, current_month), -1)
    )
    months = (
        _aggregate_by_month(demand)
        .withColumn("last", fill_end_month)
        .withColumn("data_month", explode(month_sequence("first", "last")))
        .withColumn("totals", when(col("data_month") == col("first"), col("totals")))
    )
    expected_count = PERIODS_PER_DAY * dayofmonth(last_day("data_month"))
    corrected_count = zeroifnull("totals.corrected")
    present_count = zeroifnull("totals.present")
    status = case_when(
        (col("data_month") >= current_month, OPEN),
        (corrected_count == 0, BACKLOG),
        (corrected_count == expected_count, COMPLETE),
        otherwise=PARTIAL,
    )
    return months.select(
        "series_id",
        "data_month",
        zeroifnull("totals.rows").alias("stored_rows"),
        "totals.demand_sum_mw",
        corrected_count.alias("corrected_periods"),
        (present_count - corrected_count).alias("preliminary_periods"),
        (expected_count - present_count).alias("missing_periods"),
        status.alias("status"),
    )
