"""Descriptive statistics on the relationship between demand and weather."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    count,
    floor,
    get,
    sort_array,
    struct,
    to_date,
    try_divide,
)

from loadcurve.functions.frames import salted_join
from loadcurve.functions.logic import case_when
from loadcurve.functions.stats import array_sum, round_half_away
from loadcurve.functions.times import day_of_week, is_non_working_day, month_start
from loadcurve.operators.precedence import current_readings, aggregate_by_day
from loadcurve.schemas import PERIODS_PER_DAILY_FILE


def daily_temperatures(weather: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum temperature per area and day with weather rows."""
    return weather.groupBy("area_id", to_date("ts").alias("day")).agg(
        avg("temperature_c").alias("avg_temp_c"),
        F.min("temperature_c").alias("min_temp_c"),
        F.max("temperature_c").alias("max_temp_c"),
    )


def daily_demand_weather(
    demand: DataFrame, weather: DataFrame, weekday: int
) -> DataFrame:
    """Join daily demand to daily temperature for all dates that fall on ``weekday``.

    Both sides are aggregated by day before the join, so neither is weighted by the other's grain.
    """
    on_weekday = day_of_week("ts") == weekday
    daily_demand = aggregate_by_day(
        current_readings(demand, on_weekday),
        round_half_away(avg("demand_mw"), 1).alias("avg_mw"),
        F.max("demand_mw").alias("max_mw"),
        by=["area_id"],
    )
    daily_temps = daily_temperatures(weather.where(on_weekday))
    return salted_join(
        daily_demand, daily_temps, ["area_id", "day"], "series_id"
    ).select(*daily_demand.columns, "avg_temp_c", "min_temp_c", "max_temp_c")


def temperature_bands(pairs: DataFrame, width_c: int) -> DataFrame:
    """Return mean demand per temperature band, absolute and relative to the hour-of-day baseline.

    ``pairs`` is the result of `hourly_pairs`. It is pre-aggregated by hour and band, so each hour's
    baseline is computed from a few dozen rows instead of a second pass over the pairs.
    """
    band_start = (floor(col("temperature_c") / width_c) * width_c).cast("int")
    hour_band_totals = pairs.groupBy(
        "series_id", "hour_of_day", band_start.alias("band_start_c")
    ).agg(count("*").alias("n"), F.sum("demand_mw").alias("total_mw"))
    hour_window = Window.partitionBy("series_id", "hour_of_day")
    baseline_mw = F.sum("total_mw").over(hour_window) / F.sum("n").over(hour_window)
    return (
        hour_band_totals.withColumn("usual_mw", col("n") * baseline_mw)
        .groupBy("series_id", "band_start_c")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("total_mw") / F.sum("n")).alias("avg_demand_mw"),
            try_divide(F.sum("total_mw"), F.sum("usual_mw")).alias("relative_demand"),
        )
    )


def diagnose_low_demand_days(
    demand: DataFrame,
    weather: DataFrame,
    holidays: Collection[dt.date],
    threshold_mw: float,
    near_miss_mw: float = 200.0,
    warm_by_c: float = 5.0,
) -> DataFrame:
    """Assign a likely cause to each working day on which demand never exceeded the threshold.

    The first match applies: ``data_gap``; ``warm``, compared with the same weekday's other dates in
    that month; ``near_miss``, within ``near_miss_mw`` of the threshold; otherwise ``unexplained``.
    """
    peer_group_cols = {"month": month_start("day"), "dow": day_of_week("day")}
    peer_key = ["area_id", *peer_group_cols]
    low_demand_days = aggregate_by_day(
        current_readings(demand, ~is_non_working_day("ts", holidays)),
        count("*").alias("periods"),
        F.max("demand_mw").alias("max_mw"),
        by=["area_id"],
    ).where(col("max_mw") <= threshold_mw)
    # The collected list stays small: a weekday occurs at most five times in a month.
    peers = (
        daily_temperatures(weather.where(col("temperature_c").isNotNull()))
        .withColumns(peer_group_cols)
        .groupBy(*peer_key)
        .agg(sort_array(collect_list(struct("day", "avg_temp_c"))).alias("dates"))
    )
    same_day_temps = F.filter("dates", lambda x: x["day"] == col("day"))["avg_temp_c"]
    peer_temps = F.filter("dates", lambda x: x["day"] != col("day"))["avg_temp_c"]
    cause = case_when(
        (col("periods") < PERIODS_PER_DAILY_FILE, "data_gap"),
        (col("avg_temp_c") - col("peer_temp_c") > warm_by_c, "warm"),
        (col("max_mw") >= threshold_mw - near_miss_mw, "near_miss"),
        otherwise="unexplained",
    )
    return (
        salted_join(
            low_demand_days.withColumns(peer_group_cols),
            peers,
            peer_key,
            "series_id",
            "left",
        )
        .select(
            *low_demand_days.columns,
            get(same_day_temps, 0).alias("avg_temp_c"),
            try_divide(array_sum(peer_temps), array_size(peer_temps)).alias(
                "peer_temp_c"
            ),
        )
        .withColumn("cause", cause)
    )
