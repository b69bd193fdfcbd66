"""Detect missing data: half-hours within a series, and days that the daily feed never delivered.

A daily file can be fetched for one day after its date, so a missing day is recoverable for exactly
one nightly run and permanently lost afterwards. A gap keeps alerting until it is manually
acknowledged, so a run without alerts always means that no new data was lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    first,
    format_string,
    hour,
    lead,
    least,
    lit,
    max_by,
    min_by,
    minute,
    row_number,
    sequence,
    struct,
    timestamp_diff,
    to_date,
    when,
)

from loadcurve.functions.frames import keep_first, salted_join
from loadcurve.functions.logic import case_when, is_true
from loadcurve.functions.times import month_start, period_interval
from loadcurve.schemas import (
    CAPTURE_ORDER,
    DAILY,
    MONTHLY,
    PERIOD_MINUTES,
    RETENTION_DAYS,
    UNPUBLISHED_PERIOD,
)
from loadcurve.verdicts import HALT, OK, RETRY, SKIP, is_accepted

GAP_KEY = ["series_id", "gap_date"]

RECOVERABLE = "recoverable"
NEWLY_PERMANENT = "newly_permanent"
PERMANENT = "permanent"


def missing_period_runs(demand: DataFrame) -> DataFrame:
    """Return each run of missing half-hours between a series' first and last reading.

    Consecutive readings are compared within each month and then across month boundaries, so no
    task holds a whole series. ``expected`` flags the 23:30 period that the daily feed omits.
    """
    # A correction sorts after the row that it corrects, so a run always starts at a current row.
    month_window = Window.partitionBy("series_id", "month").orderBy("ts", "corrected")
    rows = demand.select(
        "series_id",
        month_start("ts").alias("month"),
        "ts",
        (col("source") == MONTHLY).alias("corrected"),
    ).withColumns(
        {
            "next_ts": lead("ts").over(month_window),
            "first_ts": first("ts").over(month_window),
        }
    )
    next_month_ts = lead("first_ts").over(
        Window.partitionBy("series_id").orderBy("month")
    )
    boundary_rows = rows.where(col("next_ts").isNull()).withColumn(
        "next_ts", next_month_ts
    )

    gap_start = col("ts") + period_interval()
    gap_micros = timestamp_diff("MICROSECOND", gap_start, "next_ts")
    missing_periods = ceil(gap_micros / (PERIOD_MINUTES * 60e6))
    start_time = format_string("%02d:%02d", hour(gap_start), minute(gap_start))
    is_expected = (
        (missing_periods == 1) & (start_time == UNPUBLISHED_PERIOD) & ~col("corrected")
    )
    return (
        rows.unionByName(boundary_rows)
        .where(col("next_ts") > gap_start)
        .select(
            "series_id",
            gap_start.alias("gap_start"),
            col("next_ts").alias("gap_end"),
            missing_periods.alias("missing_periods"),
            is_expected.alias("expected"),
        )
    )


def _explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` through ``end``, or none if ``end`` is earlier."""
    return explode(when(start <= end, sequence(start, end)))


def expected_days(series: DataFrame, as_of: dt.date) -> DataFrame:
    """Return each series' dates from ``capture_start`` through the day before ``as_of``."""
    days = _explode_date_range(col("capture_start"), lit(as_of - dt.timedelta(days=1)))
    return series.select("series_id", days.alias("gap_date"))


def captured_days(demand: DataFrame) -> DataFrame:
    """Return each series' days with any daily row. Monthly rows do not fill daily feed gaps."""
    daily_rows = demand.where(col("source") == DAILY)
    return daily_rows.select("series_id", to_date("ts").alias("gap_date")).distinct()


def _gap_state(age_days: Column) -> Column:
    return case_when(
        (age_days < RETENTION_DAYS, RECOVERABLE),
        (age_days == RETENTION_DAYS, NEWLY_PERMANENT),
        otherwise=PERMANENT,
    )


def _is_acked_after_expiry() -> Column:
    return datediff(to_date("acked_at"), "gap_date") >= RETENTION_DAYS


def _first_valid_acks(acks: DataFrame, as_of: dt.date) -> DataFrame:
    """Return each gap's earliest acknowledgement, ignoring those made before retention expired."""
    is_valid = (
        (col("source") == DAILY)
        & _is_acked_after_expiry()
        & (to_date("acked_at") <= as_of)
    )
    return (
        acks.where(is_valid).groupBy(*GAP_KEY).agg(F.min("acked_at").alias("acked_at"))
    )


def find_capture_gaps(
    series: DataFrame, captured: DataFrame, acks: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return the expected days missing from `captured_days`; unacknowledged ones set ``alert``."""
    age_days = datediff(lit(as_of), "gap_date")
    return (
        expected_days(series, as_of)
        .join(captured, GAP_KEY, "left_anti")
        .join(_first_valid_acks(acks, as_of), GAP_KEY, "left")
        .select(
            *GAP_KEY,
            age_days.alias("age_days"),
            _gap_state(age_days).alias("state"),
            "acked_at",
            col("acked_at").isNull().alias("alert"),
        )
    )


def alert_history(
    series: DataFrame, arrivals: DataFrame, acks: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return one row per expected day and nightly run that alerted on it, through ``as_of``.

    ``arrivals`` has the ``series_id``, ``file_date`` and ``captured_at`` of accepted files. A gap
    alerts on every run from the following day until the file arrives or the gap is acknowledged.
    """
    first_arrivals = arrivals.groupBy(
        "series_id", col("file_date").alias("gap_date")
    ).agg(F.min("captured_at").alias("arrived_at"))
    resolved_date = to_date(least("arrived_at", "acked_at"))
    run_dates = _explode_date_range(
        date_add("gap_date", 1), least(date_sub(resolved_date, 1), lit(as_of))
    )
    return (
        expected_days(series, as_of)
        .join(first_arrivals, GAP_KEY, "left")
        .join(_first_valid_acks(acks, as_of), GAP_KEY, "left")
        .select(*GAP_KEY, run_dates.alias("run_date"))
        .withColumn("state", _gap_state(datediff("run_date", "gap_date")))
    )


def validate_ack_requests(
    requests: DataFrame, series: DataFrame, captured: DataFrame
) -> DataFrame:
    """Add ``refusal``: the reason an acknowledgement request is rejected, or null if it is valid.

    Requests for days that can still be fetched are rejected, since silencing the alert would turn
    a recoverable gap into permanent data loss.
    """
    rejection_reason = case_when(
        (col("gap_date").isNull() | ~col("source").eqNullSafe(DAILY), "invalid"),
        (~is_true(col("capture_start") <= col("gap_date")) | col("captured"), "no_gap"),
        (~_is_acked_after_expiry(), RECOVERABLE),
    )
    with_series = requests.join(
        series.select("series_id", "capture_start"), "series_id", "left"
    )
    captured = captured.withColumn("captured", lit(True))
    enriched = salted_join(
        with_series, captured, GAP_KEY, "request_id", "left", salts=2
    )
    return enriched.select(*requests.columns, rejection_reason.alias("refusal"))


def earliest_valid_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the earliest request for each gap among those that pass `validate_ack_requests`."""
    valid_requests = validated_requests.where(col("refusal").isNull())
    return keep_first(valid_requests, GAP_KEY, ["acked_at", "request_id"])


def triage_expected_days(
    series: DataFrame, verdicts: DataFrame, as_of: dt.date
) -> DataFrame:
    """Assign an outcome to each expected daily file, including those that were never attempted."""
    last_attempt = max_by(struct("verdict", "reason"), struct(*CAPTURE_ORDER))
    attempts = verdicts.groupBy("series_id", "file_date").agg(
        count("*").alias("attempts"),
        bool_or(is_accepted()).alias("done"),
        last_attempt.alias("last"),
    )
    age_days = datediff(lit(as_of), "file_date")
    outcome = case_when(
        (col("done"), OK),
        (col("last.verdict") == HALT, HALT),
        (col("last.reason") == "pending", RETRY),
        (age_days < RETENTION_DAYS, RETRY),
        otherwise=SKIP,
    )
    return (
        expected_days(series, as_of)
        .withColumnRenamed("gap_date", "file_date")
        .join(attempts, ["series_id", "file_date"], "left")
        .select(
            "series_id",
            "file_date",
            age_days.alias("age_days"),
            coalesce("attempts", lit(0)).alias("attempts"),
            outcome.alias("outcome"),
        )
    )


def retry_progress(verdicts: DataFrame) -> DataFrame:
    """Classify the retry progress of each daily file that was ever fetched partially published.

    Progress is ``completed`` once any attempt is accepted, and ``seen_once`` while there is only
    one pending attempt. Otherwise the last two pending attempts are compared: more periods mean
    ``republishing`` and fewer mean ``withdrawn``. If the counts are equal, a changed source
    timestamp means ``republishing``, an unchanged one ``stalled``, and a missing one ``unclear``.
    """
    file_key = ["series_id", "file_date"]
    is_pending = col("reason") == "pending"
    totals = verdicts.groupBy(*file_key).agg(
        count("*").alias("attempts"),
        count_if(is_pending).alias("pending_attempts"),
        bool_or(is_accepted()).alias("done"),
    )
    recency_window = Window.partitionBy(*file_key).orderBy(*map(desc, CAPTURE_ORDER))
    ranked = verdicts.where(is_pending).withColumn(
        "age", row_number().over(recency_window)
    )
    source_stamp = when(~col("source_stamp").isin("?", ""), col("source_stamp"))
    snapshot = struct(
        col("measured_rows").alias("periods"), source_stamp.alias("stamp")
    )
    last_two = ranked.where("age <= 2").groupBy(*file_key)
    last_two = last_two.agg(
        min_by(snapshot, "age").alias("now"), max_by(snapshot, "age").alias("was")
    )

    period_delta = col("now.periods") - col("was.periods")
    stamp_changed = col("now.stamp") != col("was.stamp")
    progress = case_when(
        (col("done"), "completed"),
        (col("pending_attempts") == 1, "seen_once"),
        (period_delta < 0, "withdrawn"),
        ((period_delta > 0) | stamp_changed, "republishing"),
        (~stamp_changed, "stalled"),
        otherwise="unclear",
    )
    return totals.join(last_two, file_key).select(
        *file_key,
        "attempts",
        "pending_attempts",
        col("now.periods").alias("periods_published"),
        progress.alias("progress"),
    )
