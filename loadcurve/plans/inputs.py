"""Shared query inputs and their equivalent SQL definitions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from loadcurve.functions.times import list_months_spanned
from loadcurve.jobs.captured_days import get_captured_days
from loadcurve.operators import gaps
from loadcurve.operators.alignment import hourly_pairs
from loadcurve.operators.precedence import current_readings
from loadcurve.schemas import TABLES
from loadcurve.sources.tables import read_table
from loadcurve.storage.files import Folder
from loadcurve.storage.scratch import new_scratch_path
from loadcurve.storage.store import MAX_BUCKETS, Store

# Input bytes per bucket in a single-query store, on the order of a million readings.
BUCKET_BYTES = 32 * 2**20


def _resolve_table_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return ``data_dir`` or, for a store without the table, its last-used data directory."""
    if Folder(spark, data_dir).contains(f"{name}.parquet"):
        return data_dir
    return (Store(spark, data_dir).last_status("opened") or {}).get(
        "tables"
    ) or data_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory, or from the data directory associated with a store."""
    return read_table(spark, _resolve_table_dir(spark, data_dir, name), name)


def union_optional_table(
    spark: SparkSession, data_dir: str, rows: DataFrame, name: str
) -> DataFrame:
    """Union ``rows`` with the optional table ``name``, if it exists."""
    table_dir = _resolve_table_dir(spark, data_dir, name)
    if not Folder(spark, table_dir).contains(f"{name}.parquet"):
        return rows
    return rows.drop("month").unionByName(read_table(spark, table_dir, name))


def demand(
    spark: SparkSession, data_dir: str, days: Collection[dt.date] = ()
) -> DataFrame:
    """Read the demand table from a data directory, or from a store with its ``month`` column.

    If ``days`` is given, a store's month partitions outside their range are pruned without being
    listed.
    """
    store = Store(spark, data_dir)
    if store.demand.exists():
        return store.demand_by_month(
            **{"month": list_months_spanned(days)} if days else {}
        )
    return table(spark, data_dir, "area_demand")


def captured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' days with daily-feed rows. A store avoids scanning older readings."""
    store = Store(spark, data_dir)
    if store.demand.exists():
        return get_captured_days(store)
    return gaps.captured_days(table(spark, data_dir, "area_demand"))


def acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a data directory's gap acknowledgement requests, or those a store has accepted."""
    store = Store(spark, data_dir)
    return (
        store.acks.read()
        if store.demand.exists()
        else table(spark, data_dir, "ack_requests")
    )


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather table from a data directory or a store."""
    store = Store(spark, data_dir)
    if store.weather.exists():
        return store.weather_rows()
    return table(spark, data_dir, "weather_hourly")


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "demand_series")


def readings_with_count_bound(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int]:
    """Return the current readings and an upper bound on their count, for sizing later shuffles."""
    demand_df = demand(spark, data_dir)
    max_rows = demand_df.count()
    return current_readings(demand_df, at_most=max_rows), max_rows


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings_with_count_bound(spark, data_dir)[0]


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_pairs(readings(spark, data_dir), weather(spark, data_dir))


def create_empty_store(
    spark: SparkSession, data_dir: str, out_dir: str | None, **baselines: DataFrame
) -> Store:
    """Open the store at ``out_dir``, or create a scratch store in the shared checkpoint directory.

    A store at ``out_dir`` is sized for growth. A scratch store only holds the current contents of
    ``data_dir``, so its bucket count scales with the input size to avoid hundreds of small files.
    """
    if out_dir:
        return Store(spark, out_dir, **baselines)
    input_bytes = Folder(spark, data_dir).size(f"{{{','.join(TABLES)}}}*")
    num_buckets = min(MAX_BUCKETS, 1 + input_bytes // BUCKET_BYTES)
    return Store(
        spark, new_scratch_path(spark, "store"), buckets=num_buckets, **baselines
    )


def create_seeded_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Store:
    """Like `create_empty_store`, but seeded with the data directory's demand and weather."""
    baselines = {"demand": demand(spark, data_dir), "weather": weather(spark, data_dir)}
    return create_empty_store(spark, data_dir, out_dir, **baselines)


READINGS_SQL = """
readings AS (
    SELECT *, ts::DATE AS day, date_trunc('hour', ts) AS hour_ts
    FROM area_demand AS d
    WHERE source = 'monthly' OR NOT EXISTS (
        FROM area_demand AS m
        WHERE m.series_id = d.series_id AND m.ts = d.ts AND m.source = 'monthly')
)"""

PAIRS_SQL = f"""{READINGS_SQL},
pairs AS (
    SELECT h.*, hour(hour_ts)::INT AS hour_of_day, temperature_c
    FROM (SELECT series_id, area_id, hour_ts, avg(demand_mw) AS demand_mw
          FROM readings GROUP BY ALL) AS h
    JOIN weather_hourly AS w ON w.area_id = h.area_id AND w.ts = h.hour_ts
    WHERE temperature_c IS NOT NULL
)"""


def rounded_sql(expression: str, digits: int) -> str:
    """Build SQL that rounds half away from zero, using DECIMAL to avoid floating-point error."""
    return f"round(({expression})::DECIMAL(38, 9), {digits})::DOUBLE"
