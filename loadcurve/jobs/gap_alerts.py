"""Nightly check for missing daily files, and the acknowledgements that suppress its alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, when

from loadcurve.functions.logic import case_when
from loadcurve.operators import gaps
from loadcurve.storage.scratch import materialize
from loadcurve.storage.store import Store
from loadcurve.storage.table import Table
from loadcurve.verdicts import EXIT_OK, EXIT_OPEN_GAPS

# Keep the messages distinct: a recoverable gap needs a fetch, a permanent one only reports a loss.
_ALERT_TEMPLATES = {
    gaps.RECOVERABLE: "Series %d has no daily file for %s. Fetch it today: tomorrow it is gone.",
    gaps.NEWLY_PERMANENT: "Series %d has just lost its daily file for %s. Acknowledge the loss.",
    gaps.PERMANENT: "Series %d lost its daily file for %s. The loss is still not acknowledged.",
}


def gap_reports_table(store: Store) -> Table:
    """Return the table of nightly gaps by ``run_date``. Alerting gaps have a ``message``."""
    return store.table(
        "gap_reports",
        "series_id bigint, gap_date date, age_days int, state string, acked_at timestamp_ntz, "
        "alert boolean, message string, run_date date",
        partition_by=["run_date"],
        sort_by=gaps.GAP_KEY,
    )


def _alert_message() -> Column:
    def render(template: str) -> Column:
        return format_string(template, "series_id", col("gap_date").cast("string"))

    return case_when(
        *(
            (col("state") == state, render(text))
            for state, text in _ALERT_TEMPLATES.items()
        )
    )


def report_gaps(
    store: Store,
    series: DataFrame,
    captured_days: DataFrame,
    acks: DataFrame,
    as_of: dt.date,
) -> int:
    """Write the nightly gap report and return a failing exit code if any gap raises an alert.

    ``captured_days`` lists the days that have daily rows; see `loadcurve.jobs.captured_days`.
    """
    gaps_df = gaps.find_capture_gaps(series, captured_days, acks, as_of).withColumns(
        {"message": when(col("alert"), _alert_message()), "run_date": lit(as_of)}
    )
    reports = gap_reports_table(store)
    reports.replace(gaps_df, run_date=[as_of])
    alert_count = reports.read(run_date=[as_of]).where("alert").count()
    exit_code = EXIT_OPEN_GAPS if alert_count else EXIT_OK
    status = {
        "run_date": as_of,
        "alerts": alert_count,
        "failed": alert_count > 0,
        "exit_code": exit_code,
    }
    store.record_status("gaps", status)
    return exit_code


def acknowledge(
    store: Store, requests: DataFrame, series: DataFrame, captured_days: DataFrame
) -> DataFrame:
    """Record the first valid request for each permanent gap and return each request's ``outcome``.

    The table is append-only because it is the only record of the data loss. A day acknowledged in
    an earlier run keeps its entry, and other requests for that day are reported as ``repeat``.
    """
    validated = materialize(
        gaps.validate_ack_requests(requests, series, captured_days), "ack-requests"
    )
    store.acks.append(
        gaps.earliest_valid_requests(validated), unless_stored=[*gaps.GAP_KEY, "source"]
    )
    join_keys = ["request_id", *gaps.GAP_KEY, "acked_at"]
    stored_acks = store.acks.read().select(
        *join_keys, lit("accepted").alias("recorded")
    )
    return validated.join(stored_acks, join_keys, "left").select(
        *join_keys, coalesce("recorded", "refusal", lit("repeat")).alias("outcome")
    )
