"""Forecast demand and peak-period probability from weather and calendar features.

Each series gets its own regression, trained on the days before a cutoff and scored on the days
from the cutoff onwards. Demand from the test period never leaks into a prediction.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, floor, greatest, hour, lit, minute, to_date

from loadcurve.functions.frames import salted_join
from loadcurve.functions.stats import round_half_away
from loadcurve.functions.times import (
    SUNDAY,
    day_of_week,
    is_holiday,
    is_non_working_day,
)
from loadcurve.models.heating_cooling import MIN_HOURS, response_features
from loadcurve.models.regression import fit_ridge, fitted_demand
from loadcurve.operators.alignment import half_hourly_pairs, hourly_pairs
from loadcurve.operators.precedence import current_readings
from loadcurve.schemas import PERIOD_HOURS, PERIOD_MINUTES

WORKING_HOURS = (8, 17)

# RMSE floor that stops a perfectly fitted series' probabilities from becoming a step function.
_MIN_ERROR_MW = 1.0


def _build_features(ts_col: str, holidays: Collection[dt.date]) -> list[Column]:
    """Return the response features plus two flags that capture additional drops in demand.

    The flags mark Sundays or holidays, and working hours on non-working days.
    """
    is_sunday_or_holiday = (day_of_week("day") == SUNDAY) | is_holiday("day", holidays)
    is_non_working_daytime = is_non_working_day("day", holidays) & hour(ts_col).between(
        *WORKING_HOURS
    )
    calendar_features = [
        flag.cast("double") for flag in (is_sunday_or_holiday, is_non_working_daytime)
    ]
    return [*response_features(holidays).values(), *calendar_features]


def _train_test_split(
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    demand: DataFrame,
    weather: DataFrame,
    cutoff: dt.date,
) -> tuple[DataFrame, DataFrame]:
    """Return training and test sets of demand joined with weather, split at ``cutoff``.

    Filtering before the join lets each set scan only its own date range.
    """
    is_train = to_date("ts") < cutoff
    is_test = to_date("ts") >= cutoff
    row_count = demand.count()
    return (
        join_fn(
            current_readings(demand, is_train, at_most=row_count),
            weather.where(is_train),
        ),
        join_fn(
            current_readings(demand, is_test, at_most=row_count), weather.where(is_test)
        ),
    )


def day_ahead_forecast(
    demand: DataFrame,
    weather: DataFrame,
    cutoff: dt.date,
    holidays: Collection[dt.date],
) -> DataFrame:
    """Return actual and predicted hourly demand from ``cutoff`` onwards.

    Series with less than a week of training data are excluded.
    """
    train, test = _train_test_split(hourly_pairs, demand, weather, cutoff)
    features = _build_features("hour_ts", holidays)
    slot = col("hour_of_day")
    models = fit_ridge(train, features, slot).where(col("n") >= MIN_HOURS)
    predicted = greatest(fitted_demand(features, slot), lit(0.0))
    return salted_join(test, models, ["series_id"], "day").select(
        "series_id",
        "area_id",
        "hour_ts",
        col("demand_mw").alias("actual_mw"),
        round_half_away(predicted, 3).alias("predicted_mw"),
    )


def exceedance_probability(
    demand: DataFrame,
    weather: DataFrame,
    cutoff: dt.date,
    holidays: Collection[dt.date],
    threshold_mw: float,
) -> DataFrame:
    """Return the exceedance outcome and probability for each half-hour from ``cutoff`` onwards.

    This is the probability that predicted demand plus a logistic error, scaled to the series'
    training RMSE, exceeds the threshold. Regressing on demand rather than on a binary label also
    works for series that never exceeded the threshold in training.
    """
    train, test = _train_test_split(half_hourly_pairs, demand, weather, cutoff)
    features = _build_features("ts", holidays)
    slot = floor((hour("ts") * 60 + minute("ts")) / PERIOD_MINUTES)
    models = fit_ridge(train, features, slot).where(
        col("n") >= MIN_HOURS / PERIOD_HOURS
    )
    scale = greatest("rmse_mw", lit(_MIN_ERROR_MW)) * (math.sqrt(3) / math.pi)
    probability = 1 / (1 + exp((threshold_mw - fitted_demand(features, slot)) / scale))
    return salted_join(test, models, ["series_id"], "day").select(
        "series_id",
        "ts",
        (col("demand_mw") > threshold_mw).alias("exceeded"),
        round_half_away(probability, 5).alias("probability"),
    )
