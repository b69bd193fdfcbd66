"""Load one day's preliminary files on demand, with an outcome independent of all other days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, zeroifnull

from loadcurve.functions.times import list_months_spanned, filter_date_range
from loadcurve.jobs.loads import load_daily
from loadcurve.jobs.screening import get_capture_months
from loadcurve.operators.precedence import publish_current_view
from loadcurve.schemas import CAPTURE_ORDER, DAILY, RETENTION_DAYS
from loadcurve.storage.store import Store
from loadcurve.storage.table import Table
from loadcurve.verdicts import (
    EXIT_RETRY,
    EXIT_UNAVAILABLE,
    RETRY,
    SKIP,
    is_accepted,
    worst_exit_code,
)

# View of the current readings for the month that contains the most recently loaded day.
NAMED_DAY_VIEW = "named_month_current"


def day_reports_table(store: Store) -> Table:
    """Return the table of per-series outcomes and stored totals for each day run by `load_day`."""
    return store.table(
        "day_reports",
        "series_id bigint, file_date date, attempts bigint, capture_id bigint, verdict string, "
        "exit_code int, periods bigint, demand_sum_mw double",
        partition_by=["file_date"],
        sort_by=["series_id"],
    )


def _get_series_outcomes(store: Store, captures: DataFrame) -> DataFrame:
    """Return each series' ``attempts`` and ``deciding`` attempt: latest accepted, else latest."""
    log_entries = store.run_log.read(
        command=[DAILY], month=get_capture_months(captures)
    )
    log_entries = log_entries.join(
        captures.select("capture_id"), "capture_id", "left_semi"
    )
    priority = struct(is_accepted(), *CAPTURE_ORDER)
    return log_entries.groupBy("series_id").agg(
        count("*").alias("attempts"),
        max_by(struct("capture_id", "verdict", "exit_code"), priority).alias(
            "deciding"
        ),
    )


def load_day(
    store: Store, captures: DataFrame, series: DataFrame, day: dt.date, as_of: dt.date
) -> int:
    """Load or reload the captures for ``day`` and return the worst exit code across series.

    A registered series without a capture is marked for retry, or skipped if the publisher has
    withdrawn the file by ``as_of``. Details are written to `day_reports_table`.
    """
    captures = captures.where(col("file_date") == day)
    load_daily(store, captures)

    is_expired = (as_of - day).days >= RETENTION_DAYS
    default_verdict, default_code = (
        (SKIP, EXIT_UNAVAILABLE) if is_expired else (RETRY, EXIT_RETRY)
    )
    month_demand = store.demand_by_month(month=list_months_spanned([day]))
    readings = filter_date_range(
        publish_current_view(month_demand, NAMED_DAY_VIEW), [day]
    )
    totals = readings.groupBy("series_id").agg(
        count("*").alias("periods"), F.sum("demand_mw").alias("demand_sum_mw")
    )
    expected_series = series.where(col("capture_start") <= day).select("series_id")
    report = (
        expected_series.join(_get_series_outcomes(store, captures), "series_id", "full")
        .join(totals, "series_id", "left")
        .withColumns(
            {
                "file_date": lit(day),
                "attempts": zeroifnull("attempts"),
                "capture_id": col("deciding.capture_id"),
                "verdict": coalesce("deciding.verdict", lit(default_verdict)),
                "exit_code": coalesce("deciding.exit_code", lit(default_code)),
                "periods": zeroifnull("periods"),
            }
        )
    )
    reports = day_reports_table(store)
    reports.replace(report, file_date=[day])
    exit_codes = reports.read(file_date=[day]).select("exit_code").distinct().collect()
    worst_code = worst_exit_code([code for (code,) in exit_codes] or [default_code])
    store.record_status("day", {"day": day, "as_of": as_of, "exit_code": worst_code})
    return worst_code
