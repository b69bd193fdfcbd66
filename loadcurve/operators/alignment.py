"""Join half-hourly demand with hourly weather without interpolating either.

The weather table grows with the number of areas, so no broadcast is forced. Every join key includes
time as well as area, which spreads a large area over many tasks; adaptive query execution handles
any remaining skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from loadcurve.functions.frames import salted_join
from loadcurve.functions.times import floor_to_hour, month_start
from loadcurve.operators.precedence import SERIES_DAY_KEY

AREA_HOUR_KEY = ["area_id", "hour_ts"]


def with_hour(df: DataFrame) -> DataFrame:
    """Add ``hour_ts``, which is ``ts`` truncated to the hour."""
    return df.withColumn("hour_ts", floor_to_hour("ts"))


def select_temperatures(weather: DataFrame) -> DataFrame:
    """Select temperatures from the weather table, keyed for a join on area and hour."""
    return weather.select("area_id", col("ts").alias("hour_ts"), "temperature_c")


def bridge_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each reading to its hour's temperature, dropping readings with no weather row."""
    joined = with_hour(readings).join(select_temperatures(weather), AREA_HOUR_KEY)
    return joined.select("series_id", "ts", "area_id", "demand_mw", "temperature_c")


def unmatched_periods(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the readings that `bridge_weather` drops. A null temperature counts as a match."""
    unmatched = with_hour(readings).join(
        select_temperatures(weather), AREA_HOUR_KEY, "left_anti"
    )
    return unmatched.select("series_id", "ts", "area_id")


def with_weather(
    df: DataFrame, weather: DataFrame, measure: str = "temperature_c"
) -> DataFrame:
    """Add ``hour_of_day`` and the weather ``measure`` at ``hour_ts`` (null if missing).

    Intended for use before an aggregation. Joining on the exact hour would spread a series over all
    partitions and make partial aggregation ineffective. This join instead co-locates a series' rows
    by ``month`` and hour of day, then looks up each timestamp in a map of at most 31 values.
    """
    join_key = ["area_id", "month", "hour_of_day"]
    weather_lookup = (
        with_hour(weather)
        .where(col("ts") == col("hour_ts"))
        .withColumns({"month": month_start("ts"), "hour_of_day": F.hour("ts")})
        .groupBy(*join_key)
        .agg(map_from_entries(collect_list(struct("ts", measure))).alias("by_time"))
    )
    keyed = df.withColumn("hour_of_day", F.hour("hour_ts"))
    return salted_join(
        keyed, weather_lookup, join_key, "series_id", "left", salts=2
    ).select(*keyed.columns, try_element_at("by_time", "hour_ts").alias(measure))


def join_coverage(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Count each series' readings that match a weather row by hour and by exact timestamp."""
    ts = col("ts")
    hour = col("hour_ts")
    is_matched = col("found")
    is_hour_key = col("tried") == hour
    is_exact_key = col("tried") == ts
    weather_keys = weather.select(
        "area_id", ts.alias("tried"), lit(True).alias("found")
    )
    # Explode both keys so a single join checks them; they are equal for readings on the hour.
    candidate_keys = when(ts == hour, array(ts)).otherwise(array(ts, hour))
    return (
        with_hour(readings)
        .withColumn("tried", explode(candidate_keys))
        .join(weather_keys, ["area_id", "tried"], "left")
        .groupBy("series_id")
        .agg(
            count_if(is_hour_key).alias("demand_rows"),
            count_if(is_hour_key & is_matched).alias("matched_rows"),
            count_if(is_exact_key & is_matched).alias("matched_rows_exact"),
        )
    )


def resample_hourly(readings: DataFrame, *group_cols: str) -> DataFrame:
    """Average demand per series, hour and ``group_cols``. MW is power, so it is never summed."""
    return (
        with_hour(readings)
        .groupBy(*SERIES_DAY_KEY, *group_cols, "hour_ts")
        .agg(count("*").alias("readings"), avg("demand_mw").alias("demand_mw"))
    )


def _join_temperature(df: DataFrame, weather: DataFrame) -> DataFrame:
    return with_weather(df, weather).where(col("temperature_c").isNotNull())


def hourly_pairs(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Join hourly mean demand to the start-of-hour temperature, dropping hours without one."""
    return _join_temperature(resample_hourly(readings, "area_id"), weather)


def half_hourly_pairs(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each reading to the start-of-hour temperature, dropping readings without one."""
    return _join_temperature(with_hour(readings), weather)
