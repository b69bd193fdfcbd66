"""Streaming reports that handle corrected readings and late-arriving weather data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    struct,
    to_date,
    when,
)

from loadcurve.functions.frames import broadcast_if_small
from loadcurve.functions.logic import is_true
from loadcurve.functions.times import filter_date_range, in_date_range
from loadcurve.jobs.parallel import run_concurrently
from loadcurve.operators.alignment import AREA_HOUR_KEY, select_temperatures, with_hour
from loadcurve.operators.peaks import daily_summary
from loadcurve.operators.precedence import current_readings
from loadcurve.storage.scratch import staged
from loadcurve.storage.store import Store
from loadcurve.storage.table import Table
from loadcurve.streaming.runner import run_stream

_READING_COLUMNS = ["series_id", "ts", "area_id", "source", "demand_mw"]
_READING_SCHEMA = "series_id bigint, ts timestamp_ntz, area_id bigint, source string, demand_mw double"
_SERIES_DAY_KEY = ["series_id", "day"]


def _distinct_months(dates: Iterable[dt.date]) -> set[dt.date]:
    return {date.replace(day=1) for date in dates}


def summary_tables(store: Store) -> tuple[Table, Table]:
    """Return the reading log and summary tables used by `run_daily_summary_stream`."""
    log_layout = {"bucket_of": "series_id", "month_of": "ts", "sort_by": ["ts"]}
    log_table = store.table("summarised_readings", _READING_SCHEMA, **log_layout)
    summary_table = store.table(
        "daily_summary",
        "series_id bigint, day date, periods bigint, preliminary_periods bigint, "
        "periods_over bigint, avg_mw double, peak_mw double, peak_ts timestamp_ntz",
        month_of="day",
        bucket_of="series_id",
        sort_by=_SERIES_DAY_KEY,
    )
    return log_table, summary_table


def pairing_tables(store: Store) -> tuple[Table, Table]:
    """Return the weather log and joined output tables used by `stream_join_demand_with_weather`."""
    weather_table = store.table(
        "paired_hours",
        "area_id bigint, ts timestamp_ntz, temperature_c double",
        month_of="ts",
        bucket_of="area_id",
        sort_by=["ts"],
    )
    joined_table = store.table(
        "weather_pairs",
        f"{_READING_SCHEMA}, has_weather boolean, temperature_c double, hour_ts timestamp_ntz",
        month_of="ts",
        bucket_of="series_id",
        sort_by=["area_id", "ts"],
    )
    return weather_table, joined_table


def run_daily_summary_stream(
    store: Store, demand_df: DataFrame, threshold_mw: float, every: str | None = None
) -> Table:
    """Incrementally update `daily_summary` from a stream of demand rows.

    A correction can lower a peak, which a running aggregate cannot retract. Readings are therefore
    appended to a log, and each day affected by a micro-batch is recomputed from that log.
    """
    log_table, summary_table = summary_tables(store)

    def upsert_summaries(days_df: DataFrame) -> None:
        key_count, dates, log_buckets, summary_buckets = days_df.agg(
            count("*"),
            *map(collect_set, ("day", log_table.bucket(), summary_table.bucket())),
        ).first()
        days_df, months = broadcast_if_small(days_df, key_count), _distinct_months(
            dates
        )
        readings_df = filter_date_range(
            log_table.read(month=months, bucket=log_buckets), dates
        )
        readings_df = readings_df.withColumn("day", to_date("ts")).join(
            days_df, _SERIES_DAY_KEY, "left_semi"
        )
        # Replayed rows are logged twice; `current_readings` deduplicates them.
        updates_df = daily_summary(current_readings(readings_df), threshold_mw)
        summary_table.rewrite(
            lambda existing_df: existing_df.join(
                days_df, _SERIES_DAY_KEY, "left_anti"
            ).unionByName(updates_df),
            holding=[days_df],
            month=months,
            bucket=summary_buckets,
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_days_df = (
            log_table.append(batch_df)
            .select("series_id", to_date("ts").alias("day"))
            .distinct()
        )
        with staged(store.spark, affected_days_df, "touched-days") as days_df:
            upsert_summaries(days_df)

    run_stream(
        store,
        "daily_summary",
        demand_df.select(*_READING_COLUMNS),
        process_batch,
        every,
    )
    return summary_table


def _fill_hourly_temperature(
    readings_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Set each reading's temperature from ``weather_df`` where its area and hour match."""
    lookup_df = weather_df.select(
        *AREA_HOUR_KEY, struct("temperature_c").alias("weather")
    )
    return readings_df.join(lookup_df, AREA_HOUR_KEY, "left").select(
        *_READING_COLUMNS,
        "hour_ts",
        (is_true(col("has_weather")) | col("weather").isNotNull()).alias("has_weather"),
        coalesce("weather.temperature_c", "temperature_c").alias("temperature_c"),
    )


def stream_join_demand_with_weather(
    store: Store, demand_df: DataFrame, weather_df: DataFrame, every: str | None = None
) -> Table:
    """Join each current reading to its hourly temperature, regardless of arrival order.

    Unmatched readings keep ``has_weather`` false until weather arrives, with no timeout. A
    micro-batch rewrites only folders containing readings that it corrects or whose ``hour_ts`` it
    supplies weather for. Both streams run as one query so that the table has a single writer.
    """
    weather_table, joined_table = pairing_tables(store)
    is_weather = col("series_id").isNull()

    def upsert_batch(batch_df: DataFrame) -> None:
        stats_df = batch_df.agg(
            count_if(is_weather),
            count_if(~is_weather),
            collect_set(to_date("ts")),
            collect_set(when(~is_weather, weather_table.bucket())),
        )
        (weather_count, reading_count, dates, area_buckets), _ = run_concurrently(
            store.spark,
            stats_df.first,
            lambda: weather_table.append(batch_df.where(is_weather)),
        )
        new_weather_df = broadcast_if_small(
            select_temperatures(batch_df.where(is_weather)), weather_count
        )
        stored_weather_df = select_temperatures(
            filter_date_range(
                weather_table.read(month=_distinct_months(dates), bucket=area_buckets),
                dates,
            )
        )
        # Weather compresses so well that Spark's file-size estimate would broadcast millions of rows.
        stored_weather_df = broadcast_if_small(
            stored_weather_df, stored_weather_df.count()
        )
        new_readings_df = joined_table.conform(with_hour(batch_df.where(~is_weather)))
        reading_keys_df = broadcast_if_small(
            new_readings_df.select("series_id", "ts"), reading_count
        )

        def merge_readings(existing_df: DataFrame) -> DataFrame:
            # Apply precedence last so that it also deduplicates replayed rows.
            merged_df = _fill_hourly_temperature(
                existing_df, new_weather_df
            ).unionByName(_fill_hourly_temperature(new_readings_df, stored_weather_df))
            return current_readings(merged_df)

        key_dfs = [reading_keys_df, new_weather_df.select(*AREA_HOUR_KEY)]
        joined_table.rewrite(
            merge_readings,
            in_date_range("ts", dates),
            key_dfs,
            month=_distinct_months(dates),
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staged(store.spark, batch_df, "arrivals") as staged_df:
            upsert_batch(staged_df)

    combined_df = demand_df.select(*_READING_COLUMNS).unionByName(
        weather_df.select("area_id", "ts", "temperature_c"), allowMissingColumns=True
    )
    run_stream(store, "weather_pairs", combined_df, process_batch, every)
    return joined_table
