"""Queries that fit demand models and report their predictions and residuals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from loadcurve.models import (
    forecast,
    heating_cooling,
    robust_slope,
    shape_clusters,
    wind_curve,
)
from loadcurve.models.weather_drivers import driver_effects
from loadcurve.plans import defaults, inputs
from loadcurve.plans.inputs import PAIRS_SQL


def robust_temperature_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' MW per degree at a fixed hour of day, robust to spikes and dropouts."""
    return robust_slope.robust_temperature_slope(inputs.pairs(spark, data_dir))


def wind_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each series' wind output as a non-decreasing function of wind speed and score the fit."""
    demand = inputs.demand(spark, data_dir)
    weather = inputs.weather(spark, data_dir)
    return wind_curve.wind_power_curve(demand, weather)


def weather_driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of humidity, wind, precipitation and snow on demand.

    The estimates control for hour of day and temperature.
    """
    return driver_effects(
        inputs.readings(spark, data_dir), inputs.weather(spark, data_dir)
    )


WEATHER_DRIVER_EFFECTS_SQL = f"""WITH {PAIRS_SQL},
drivers AS (
    SELECT area_id, driver, value,
           if(driver IN ('precipitation_mm', 'snowfall_cm'), ts - INTERVAL 1 HOUR, ts) AS hour_ts
    FROM (UNPIVOT weather_hourly ON COLUMNS(* EXCLUDE (area_id, ts, temperature_c))
          INTO NAME driver VALUE value)
),
centred AS (
    SELECT series_id, driver, round(temperature_c - avg(temperature_c) OVER one_hour, 12) AS t,
           value - avg(value) OVER one_hour AS x, demand_mw - avg(demand_mw) OVER one_hour AS y
    FROM pairs JOIN drivers USING (area_id, hour_ts)
    WINDOW one_hour AS (PARTITION BY series_id, driver, hour_of_day)
),
residuals AS (
    SELECT series_id, driver,
           x - t * coalesce(sum(t * x) OVER fit / nullif(sum(t * t) OVER fit, 0), 0) AS dx,
           y - t * coalesce(sum(t * y) OVER fit / nullif(sum(t * t) OVER fit, 0), 0) AS dy
    FROM centred WINDOW fit AS (PARTITION BY series_id, driver)
)
SELECT series_id, driver, count(*) AS n,
       if(least(avg(dx * dx), avg(dy * dy)) >= 1e-6, corr(dx, dy), NULL) AS partial_r,
       if(partial_r IS NOT NULL, sum(dx * dy) / sum(dx * dx), NULL) AS mw_per_unit
FROM residuals GROUP BY series_id, driver
"""


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster complete days by load shape and report each day's cluster and calendar group."""
    return shape_clusters.daily_shape_clusters(inputs.readings(spark, data_dir))


def heating_cooling_model(
    spark: SparkSession,
    data_dir: str,
    holidays: Collection[dt.date] = defaults.HOLIDAYS,
) -> DataFrame:
    """Fit each series' response to heating, cooling and non-working days."""
    return heating_cooling.heating_cooling_model(
        inputs.pairs(spark, data_dir), holidays
    )


def unexplained_days(
    spark: SparkSession,
    data_dir: str,
    holidays: Collection[dt.date] = defaults.HOLIDAYS,
) -> DataFrame:
    """Flag unusually low or high days, controlling for temperature, hour and non-working days."""
    return heating_cooling.flag_anomalous_days(inputs.pairs(spark, data_dir), holidays)


def day_ahead_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = defaults.TRAINING_CUTOFF,
    holidays: Collection[dt.date] = defaults.HOLIDAYS,
) -> DataFrame:
    """Return actual and forecast hourly demand from ``cutoff`` on, training on earlier days."""
    demand = inputs.demand(spark, data_dir)
    weather = inputs.weather(spark, data_dir)
    return forecast.day_ahead_forecast(demand, weather, cutoff, holidays)


def exceedance_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = defaults.TRAINING_CUTOFF,
    holidays: Collection[dt.date] = defaults.HOLIDAYS,
    threshold_mw: float = defaults.PEAK_MW,
) -> DataFrame:
    """Return the peak probability and actual label for each half-hour from ``cutoff`` on."""
    demand = inputs.demand(spark, data_dir)
    weather = inputs.weather(spark, data_dir)
    return forecast.exceedance_probability(
        demand, weather, cutoff, holidays, threshold_mw
    )
