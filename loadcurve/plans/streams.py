"""Streaming queries that process all available input and return the result.

Rerunning a query with the same ``out_dir`` resumes with the files added since the last run. The
three loads stream raw files from ``landing`` if it is given, and otherwise their capture table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators.profiles import exceedance_column_name
from loadcurve.plans import defaults, inputs
from loadcurve.plans.inputs import READINGS_SQL, rounded_sql
from loadcurve.schemas import DAILY, MONTHLY, WEATHER
from loadcurve.sources.tables import read_table, stream_table
from loadcurve.storage.store import Store
from loadcurve.streaming.captures import run_capture_stream
from loadcurve.streaming.gap_alerts import run_gap_alert_stream
from loadcurve.streaming.landing import follow_landing
from loadcurve.streaming.readings import (
    run_daily_summary_stream,
    stream_join_demand_with_weather,
)


def _run_capture_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    landing: str | None,
    feed: str,
) -> Store:
    store = inputs.create_seeded_store(spark, data_dir, out_dir)
    if landing:
        follow_landing(store, landing, feed)
    else:
        run_capture_stream(store, feed, stream_table(spark, data_dir, f"{feed}_files"))
    return store


def stream_daily_capture(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Stream daily files into the demand table and return the table."""
    return _run_capture_stream(spark, data_dir, out_dir, landing, DAILY).demand_rows()


def stream_monthly_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Stream monthly corrections, however late they arrive, and return the demand table."""
    return _run_capture_stream(spark, data_dir, out_dir, landing, MONTHLY).demand_rows()


def stream_weather_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Stream weather downloads, which may be late or overlap, and return the weather table."""
    return _run_capture_stream(
        spark, data_dir, out_dir, landing, WEATHER
    ).weather_rows()


def stream_current_daily_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold_mw: float = defaults.PEAK_MW,
) -> DataFrame:
    """Maintain daily means, peaks and peak period counts as corrections supersede daily rows."""
    demand = stream_table(spark, data_dir, "area_demand")
    store = inputs.create_empty_store(spark, data_dir, out_dir)
    summary = run_daily_summary_stream(store, demand, threshold_mw)
    return summary.read().withColumnRenamed(
        "periods_over", exceedance_column_name(threshold_mw)
    )


STREAM_CURRENT_DAILY_SUMMARY_SQL = f"""WITH {READINGS_SQL}
SELECT series_id, day, count(*) AS periods,
       count(*) FILTER (source = 'daily') AS preliminary_periods,
       count(*) FILTER (demand_mw > 3500) AS periods_over_3500,
       {rounded_sql("avg(demand_mw)", 1)} AS avg_mw, max(demand_mw) AS peak_mw,
       first(ts ORDER BY demand_mw DESC, ts) AS peak_ts
FROM readings GROUP BY ALL
"""


def stream_late_weather_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Left-join current readings to temperature, flagging those whose weather has not arrived."""
    demand = stream_table(spark, data_dir, "area_demand")
    weather = stream_table(spark, data_dir, "weather_hourly")
    joined_table = stream_join_demand_with_weather(
        inputs.create_empty_store(spark, data_dir, out_dir), demand, weather
    )
    return joined_table.read().drop("hour_ts")


STREAM_LATE_WEATHER_PAIRS_SQL = f"""WITH {READINGS_SQL}
SELECT series_id, r.ts, r.area_id, source, demand_mw, w.ts IS NOT NULL AS has_weather, temperature_c
FROM readings AS r LEFT JOIN weather_hourly AS w ON w.area_id = r.area_id AND w.ts = r.hour_ts
"""


def stream_gap_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: dt.date = defaults.REPORT_DATE,
) -> DataFrame:
    """Emit a nightly alert for each missing daily file until it arrives or is acknowledged."""
    return run_gap_alert_stream(
        inputs.create_empty_store(spark, data_dir, out_dir),
        stream_table(spark, data_dir, "daily_files"),
        inputs.series(spark, data_dir),
        read_table(spark, data_dir, "ack_requests"),
        as_of,
    ).read()
