"""Queries for anomalous readings, missing half-hours and daily files, and permanent gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loadcurve.functions.frames import repartition_if_needed
from loadcurve.jobs import gap_alerts
from loadcurve.operators import gaps
from loadcurve.operators.suspects import AnomalyThresholds, find_anomalous_runs
from loadcurve.plans import defaults, inputs
from loadcurve.plans.inputs import READINGS_SQL
from loadcurve.schemas import DAILY
from loadcurve.sources import daily
from loadcurve.sources.tables import read_captures
from loadcurve.storage.scratch import materialize

_CAPTURED_SQL = """
captured AS (
    SELECT DISTINCT series_id, ts::DATE AS gap_date, true AS is_captured
    FROM area_demand WHERE source = 'daily'
)"""


def missing_period_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive missing half-hours within a series, including whole days."""
    return gaps.missing_period_runs(inputs.demand(spark, data_dir))


MISSING_PERIOD_RUNS_SQL = f"""WITH {READINGS_SQL}
SELECT series_id, gap_start, gap_end,
       ceil(epoch(gap_end - gap_start) / 1800)::BIGINT AS missing_periods,
       missing_periods = 1 AND strftime(gap_start, '%H:%M') = '23:30' AND source = 'daily'
           AS expected
FROM (SELECT series_id, source, ts + INTERVAL 30 MINUTE AS gap_start,
             lead(ts) OVER (PARTITION BY series_id ORDER BY ts) AS gap_end
      FROM readings)
WHERE gap_end > gap_start
"""


def suspect_reading_runs(
    spark: SparkSession,
    data_dir: str,
    stuck_readings: int = AnomalyThresholds.stuck_readings,
    spike_mw: float = AnomalyThresholds.spike_mw,
) -> DataFrame:
    """Detect stuck demand or temperature sensors, isolated spikes and out-of-range demand."""
    demand = inputs.demand(spark, data_dir)
    weather = inputs.weather(spark, data_dir)
    return find_anomalous_runs(
        demand, weather, AnomalyThresholds(stuck_readings, spike_mw)
    )


SUSPECT_READING_RUNS_SQL = f"""WITH {READINGS_SQL},
signals (signal, owner_id, ts, value, step) AS (
    SELECT 'demand', series_id, ts, demand_mw, INTERVAL 30 MINUTE FROM readings
    UNION ALL
    SELECT 'temperature', area_id, ts, temperature_c, INTERVAL 1 HOUR FROM weather_hourly
    WHERE temperature_c IS NOT NULL
),
linked AS (
    SELECT *, if(lag(ts) OVER one + step = ts, lag(value) OVER one, NULL) AS earlier,
           if(lead(ts) OVER one - step = ts, lead(value) OVER one, NULL) AS later
    FROM signals WINDOW one AS (PARTITION BY signal, owner_id ORDER BY ts)
),
members AS (
    SELECT *, 'stuck' AS kind, earlier = value AS continues FROM linked
    UNION ALL
    SELECT *, 'out_of_range', earlier NOT BETWEEN 1500 AND 6000 FROM linked
    WHERE signal = 'demand' AND value NOT BETWEEN 1500 AND 6000
    UNION ALL
    SELECT *, 'spike', false FROM linked
    WHERE signal = 'demand' AND (value - earlier > 200 AND value - later > 200
                                 OR earlier - value > 200 AND later - value > 200)
)
SELECT signal, owner_id, kind, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, count(*) FILTER (continues IS NOT TRUE)
                    OVER (PARTITION BY signal, owner_id, kind ORDER BY ts) AS run
      FROM members)
GROUP BY signal, owner_id, kind, run HAVING kind <> 'stuck' OR count(*) >= 12
"""


def triage_expected_days(
    spark: SparkSession, data_dir: str, as_of: dt.date = defaults.REPORT_DATE
) -> DataFrame:
    """Classify each expected daily file, captured or not, as done, retry, skip or investigate."""
    parsed_captures = daily.parse(read_captures(spark, data_dir, DAILY))
    return gaps.triage_expected_days(
        inputs.series(spark, data_dir), parsed_captures, as_of
    )


def retry_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each partially published daily file is still being updated."""
    captures = inputs.table(spark, data_dir, "daily_files")
    captures = repartition_if_needed(
        inputs.union_optional_table(spark, data_dir, captures, "daily_polls"),
        "capture_id",
    )
    parsed_captures = daily.parse(captures).drop("content", "rows", "pending_periods")
    return gaps.retry_progress(materialize(parsed_captures, "daily-verdicts"))


def nightly_gap_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: dt.date = defaults.REPORT_DATE,
) -> DataFrame:
    """Report the days missing from the daily feed on ``as_of`` and which ones trigger an alert."""
    store = inputs.create_empty_store(spark, data_dir, out_dir)
    series = inputs.series(spark, data_dir)
    captured_days = inputs.captured(spark, data_dir)
    gap_alerts.report_gaps(
        store, series, captured_days, inputs.acks(spark, data_dir), as_of
    )
    return (
        gap_alerts.gap_reports_table(store)
        .read(run_date=[as_of])
        .drop("message", "run_date")
    )


NIGHTLY_GAP_REPORT_SQL = f"""WITH {_CAPTURED_SQL},
expected AS (
    SELECT series_id,
           unnest(generate_series(capture_start, DATE '2026-05-07', INTERVAL 1 DAY))::DATE
               AS gap_date
    FROM demand_series
),
acks AS (
    SELECT series_id, gap_date, min(acked_at) AS acked_at FROM ack_requests
    WHERE source = 'daily' AND acked_at::DATE BETWEEN gap_date + 2 AND DATE '2026-05-08'
    GROUP BY ALL
)
SELECT series_id, gap_date, (DATE '2026-05-08' - gap_date)::INT AS age_days,
       CASE age_days WHEN 1 THEN 'recoverable' WHEN 2 THEN 'newly_permanent' ELSE 'permanent' END
           AS state,
       acked_at, acked_at IS NULL AS alert
FROM expected ANTI JOIN captured USING (series_id, gap_date)
LEFT JOIN acks USING (series_id, gap_date)
"""


def acknowledge_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record operator acknowledgements of permanent gaps and return each request's outcome."""
    return gap_alerts.acknowledge(
        inputs.create_empty_store(spark, data_dir, out_dir),
        inputs.table(spark, data_dir, "ack_requests"),
        inputs.series(spark, data_dir),
        inputs.captured(spark, data_dir),
    )


ACKNOWLEDGE_GAPS_SQL = f"""WITH {_CAPTURED_SQL},
screened AS (
    SELECT request_id, series_id, gap_date, acked_at,
           CASE WHEN gap_date IS NULL OR source IS DISTINCT FROM 'daily' THEN 'invalid'
                WHEN capture_start IS NULL OR capture_start > gap_date OR is_captured THEN 'no_gap'
                WHEN acked_at::DATE < gap_date + 2 THEN 'recoverable' END AS refusal
    FROM ack_requests
    LEFT JOIN demand_series USING (series_id)
    LEFT JOIN captured USING (series_id, gap_date)
)
SELECT * EXCLUDE (refusal),
       coalesce(refusal, if(row_number() OVER one_gap = 1, 'accepted', 'repeat')) AS outcome
FROM screened
WINDOW one_gap AS (PARTITION BY series_id, gap_date, refusal ORDER BY acked_at, request_id)
"""
