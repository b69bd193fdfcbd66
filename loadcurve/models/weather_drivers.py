"""Partial correlation of demand with humidity, wind, precipitation and snowfall.

Demand and each driver are both regressed on hour-of-day fixed effects and temperature, and their
residuals are correlated. Centering the cross products on each hour's means removes the fixed
effects, and temperature is then partialled out of those sums. This gives the results for every
series in a single pass, without computing individual residuals.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    inline,
    isnotnull,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from loadcurve.operators.alignment import resample_hourly, with_weather

# Instantaneous measures apply at the timestamp; accumulated ones cover the preceding hour.
INSTANTANEOUS_MEASURES = ("relative_humidity_pct", "wind_speed_kmh")
ACCUMULATED_MEASURES = ("precipitation_mm", "snowfall_cm")

# Residuals with a root mean square below this are too small to correlate.
MIN_RESIDUAL = 0.001

# Temperature variance below this is only rounding error from computing the mean.
_CONSTANT_TEMPERATURE_TOLERANCE = 1e-18
_VARIABLES = ("temperature", "value", "demand")


def _align_hourly_conditions(weather: DataFrame) -> DataFrame:
    """Add ``conditions`` for the hour starting at ``ts``, dropping rows without a temperature."""
    instantaneous = weather.select(
        "area_id", "ts", "temperature_c", *INSTANTANEOUS_MEASURES
    )
    accumulated = weather.selectExpr(
        "area_id", "ts - INTERVAL 1 HOUR AS ts", *ACCUMULATED_MEASURES
    )
    # Force a sort-merge join: the sides have equal row counts, but Spark would broadcast one of
    # them based on its file size.
    accumulated = accumulated.hint("merge")
    hourly = instantaneous.where(isnotnull("temperature_c")).join(
        accumulated, ["area_id", "ts"], "left"
    )
    return hourly.withColumn(
        "conditions",
        struct("temperature_c", *INSTANTANEOUS_MEASURES, *ACCUMULATED_MEASURES),
    )


def _centred_sums(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute ``n`` and cross-product sums per series and driver, centered by hour of day."""
    hourly = resample_hourly(readings, "area_id")
    drivers = (
        struct(lit(name).alias("driver"), col("conditions")[name].alias("value"))
        for name in INSTANTANEOUS_MEASURES + ACCUMULATED_MEASURES
    )
    pairs = with_weather(
        hourly, _align_hourly_conditions(weather), "conditions"
    ).select(
        "series_id",
        "hour_of_day",
        col("demand_mw").alias("demand"),
        col("conditions.temperature_c").alias("temperature"),
        inline(array(*drivers)),
    )
    products = {
        "_".join(cols): cols for cols in combinations_with_replacement(_VARIABLES, 2)
    }
    by_hour = pairs.where(isnotnull("value")).groupBy(
        "series_id", "driver", "hour_of_day"
    )
    by_hour = by_hour.agg(
        count("*").alias("n"),
        *(covar_pop(*cols).alias(name) for name, cols in products.items()),
    )
    return by_hour.groupBy("series_id", "driver").agg(
        F.sum("n").alias("n"),
        *(F.sum(col("n") * col(name)).alias(name) for name in products),
    )


def driver_effects(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the hour count ``n``, ``partial_r`` and ``mw_per_unit`` per series and ``driver``.

    An hour that is missing one driver still counts for the others. Both statistics are null if
    demand or the driver has negligible residual variance after controlling for hour of day and
    temperature, for example when there is no snowfall.
    """
    n = col("n")
    temperature_ss = col("temperature_temperature")

    def residual_product(left: str, right: str) -> Column:
        explained = (
            col(f"temperature_{left}") * col(f"temperature_{right}") / temperature_ss
        )
        temperature_varies = temperature_ss > n * _CONSTANT_TEMPERATURE_TOLERANCE
        return col(f"{left}_{right}") - when(temperature_varies, explained).otherwise(0)

    driver_rss = residual_product("value", "value")
    demand_rss = residual_product("demand", "demand")
    is_measurable = least(driver_rss, demand_rss) >= n * MIN_RESIDUAL**2
    cross_product = when(is_measurable, residual_product("value", "demand"))
    return _centred_sums(readings, weather).select(
        "series_id",
        "driver",
        "n",
        try_divide(cross_product, sqrt(driver_rss * demand_rss)).alias("partial_r"),
        try_divide(cross_product, driver_rss).alias("mw_per_unit"),
    )
