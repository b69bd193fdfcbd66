"""Date and time expressions on wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    dayofweek,
    expr,
    lit,
    sequence,
    to_date,
    trunc,
    window,
)

from loadcurve.schemas import PERIOD_MINUTES

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(7)


def period_interval() -> Column:
    return expr(f"INTERVAL {PERIOD_MINUTES} MINUTES")


def floor_to_hour(ts: Column | str) -> Column:
    """Floor ``ts`` to the hour, avoiding the time zone conversion that ``date_trunc`` performs.

    Spark allows one such expression per projection, and drops rows whose ``ts`` is null.
    """
    return window(ts, "1 hour").start


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(ts), "month")


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return the first day of each month from the month of ``start`` through that of ``end``."""
    return sequence(month_start(start), month_start(end), expr("INTERVAL 1 MONTH"))


def list_months_spanned(days: Collection[dt.date]) -> list[dt.date]:
    """Like `month_sequence`, but as a Python list, from the earliest to the latest of ``days``."""
    first, last = (12 * day.year + day.month - 1 for day in (min(days), max(days)))
    return [dt.date(month // 12, month % 12 + 1, 1) for month in range(first, last + 1)]


def in_date_range(ts: Column | str, days: Collection[dt.date]) -> Column:
    """Check whether ``ts`` falls between the earliest and the latest of ``days``, inclusive."""
    return to_date(ts).between(str(min(days)), str(max(days))) if days else lit(False)


def filter_date_range(df: DataFrame, days: Collection[dt.date]) -> DataFrame:
    """Filter ``ts`` with `in_date_range`, using a ``month`` column, if any, for partition pruning."""
    if days and "month" in df.columns:
        df = df.where(
            col("month").between(str(min(days).replace(day=1)), str(max(days)))
        )
    return df.where(in_date_range("ts", days))


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return dayofweek(day) - 1


def is_weekend(day: Column | str) -> Column:
    return day_of_week(day).isin(SATURDAY, SUNDAY)


def is_holiday(day: Column | str, holidays: Collection[dt.date]) -> Column:
    return to_date(day).isin(list(holidays))


def is_non_working_day(day: Column | str, holidays: Collection[dt.date]) -> Column:
    return is_weekend(day) | is_holiday(day, holidays)


def period_bounds(period: str) -> tuple[dt.date, dt.date]:
    """Return the first and last day of a period given as ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd``."""
    if not re.fullmatch(r"\d{4}(-\d{2}){0,2}", period):
        raise ValueError(f"{period!r} is not a period: use yyyy, yyyy-MM or yyyy-MM-dd")
    match [int(part) for part in period.split("-")]:
        case [year]:
            return dt.date(year, 1, 1), dt.date(year, 12, 31)
        case [year, month]:
            first_day = dt.date(year, month, 1)
            return first_day, (first_day + dt.timedelta(days=31)).replace(
                day=1
            ) - dt.timedelta(days=1)
        case parts:
            return dt.date(*parts), dt.date(*parts)
