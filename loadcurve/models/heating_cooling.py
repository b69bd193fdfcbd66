"""Estimate heating, cooling and non-working-day effects on demand, and flag anomalous days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, greatest, lit, sqrt

from loadcurve.functions.frames import salted_join
from loadcurve.functions.logic import case_when
from loadcurve.functions.stats import round_half_away
from loadcurve.functions.times import is_non_working_day
from loadcurve.models.regression import fit_ridge, fitted_demand
from loadcurve.storage.scratch import materialize

HEATING_BELOW_C = 18.0
COOLING_ABOVE_C = 22.0

# Require a week of data so the non-working-day effect can be separated from the weather effect.
MIN_HOURS = 168
MIN_HOURS_PER_DAY = 20
MIN_LIMIT_MW = 1.0


def response_features(holidays: Collection[dt.date]) -> dict[str, Column]:
    """Return heating degrees, cooling degrees and a non-working-day flag, by coefficient name."""
    temperature = col("temperature_c")
    return {
        "heating_mw_per_c": greatest(HEATING_BELOW_C - temperature, lit(0.0)),
        "cooling_mw_per_c": greatest(temperature - COOLING_ABOVE_C, lit(0.0)),
        "rest_day_mw": is_non_working_day("day", holidays).cast("double"),
    }


def _fit_response_model(pairs: DataFrame, features: dict[str, Column]) -> DataFrame:
    models = fit_ridge(pairs, list(features.values()), col("hour_of_day"))
    return models.where(col("n") >= MIN_HOURS)


def heating_cooling_model(pairs: DataFrame, holidays: Collection[dt.date]) -> DataFrame:
    """Fit response coefficients per series from `hourly_pairs`, controlling for hour of day."""
    features = response_features(holidays)
    return _fit_response_model(pairs, features).select(
        "series_id",
        "n",
        *(
            round_half_away(col("coefficients")[i], 3).alias(name)
            for i, name in enumerate(features)
        ),
        round_half_away("rmse_mw", 3).alias("rmse_mw"),
    )


def flag_anomalous_days(pairs: DataFrame, holidays: Collection[dt.date]) -> DataFrame:
    """Flag days whose mean demand deviates from the model by over twice the series' daily RMSE."""
    features = response_features(holidays)
    fitted = fitted_demand(list(features.values()), col("hour_of_day"))
    model_input = pairs.select(
        "series_id", "month", "day", "hour_of_day", "temperature_c", "demand_mw"
    )
    pairs = materialize(model_input, "hourly-pairs")
    daily_demand = (
        salted_join(pairs, _fit_response_model(pairs, features), ["series_id"], "month")
        .groupBy("series_id", "day")
        .agg(
            count("*").alias("hours"),
            avg("demand_mw").alias("actual_mw"),
            avg(fitted).alias("expected_mw"),
        )
        .where(col("hours") >= MIN_HOURS_PER_DAY)
    )
    residual = col("actual_mw") - col("expected_mw")
    daily_rmse = sqrt(avg(residual * residual).over(Window.partitionBy("series_id")))
    threshold = greatest(2 * daily_rmse, lit(MIN_LIMIT_MW))
    flag = case_when(
        (residual < -threshold, "low"),
        (residual > threshold, "high"),
        otherwise="normal",
    )
    return daily_demand.withColumn("flag", flag)
