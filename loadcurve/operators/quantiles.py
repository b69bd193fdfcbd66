"""Approximate quantiles of demand and ramps per area, using mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, percentile_approx

from loadcurve.operators.ramps import pair_readings

# The relative rank error of an estimate is at most 1 / ACCURACY.
ACCURACY = 1000


def _approx_percentiles(
    value: Column, percentiles: Sequence[int], accuracy: int
) -> Column:
    return percentile_approx(value, [p / 100 for p in percentiles], accuracy).alias(
        "estimates"
    )


def _percentile_columns(percentiles: Sequence[int]) -> list[Column]:
    return [
        col("estimates")[i].alias(f"p{p:02d}_mw") for i, p in enumerate(percentiles)
    ]


def load_duration(
    readings: DataFrame,
    percentiles: Sequence[int] = (5, 50, 95, 99),
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Return the minimum, maximum and approximate percentiles of demand per area and month."""
    return (
        readings.groupBy("area_id", col("month").alias("data_month"))
        .agg(
            count("*").alias("n"),
            F.min("demand_mw").alias("min_mw"),
            F.max("demand_mw").alias("max_mw"),
            _approx_percentiles(col("demand_mw"), percentiles, accuracy),
        )
        .select(
            "area_id",
            "data_month",
            "n",
            "min_mw",
            *_percentile_columns(percentiles),
            "max_mw",
        )
    )


def ramp_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Return approximate percentiles of absolute ramp size per area and hour of day."""
    return (
        pair_readings(readings)
        .where(col("ramp_mw").isNotNull())
        .groupBy("area_id", hour("half_hour").alias("hour_of_day"))
        .agg(
            count("*").alias("n"),
            _approx_percentiles(F.abs("ramp_mw"), percentiles, accuracy),
        )
        .select("area_id", "hour_of_day", "n", *_percentile_columns(percentiles))
    )
