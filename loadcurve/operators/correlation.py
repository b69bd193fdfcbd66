"""Correlation of temperature and demand, always with an explicit grain and sample size.

Demand and temperature both rise in the daytime, so their pooled correlation is often positive even
though it is negative within every hour of day. Controlling for hour of day reveals this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    minute,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from loadcurve.functions.logic import is_true
from loadcurve.functions.stats import binomial_tail_probability, round_half_away
from loadcurve.operators.alignment import resample_hourly, with_hour, with_weather
from loadcurve.operators.precedence import SERIES_DAY_KEY

HALF_HOURLY = "half_hourly"
ON_THE_HOUR = "on_the_hour"
HOURLY_MEANS = "hourly_means"
GRAINS = (HALF_HOURLY, ON_THE_HOUR, HOURLY_MEANS)


def _with_grain_columns(readings: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Add one demand column per grain, null on rows that the grain excludes.

    The wide format lets all grains share a single join with the weather table.
    """
    if not grains or not set(grains) <= set(GRAINS):
        raise ValueError(f"grains must be among {GRAINS}, not {grains}")
    if set(grains) == {HOURLY_MEANS}:
        return resample_hourly(readings, "area_id").withColumnRenamed(
            "demand_mw", HOURLY_MEANS
        )
    hour_window = Window.partitionBy(*SERIES_DAY_KEY, "hour_ts", "area_id")
    is_first_in_hour = col("ts") == F.min("ts").over(hour_window)
    return with_hour(readings).withColumns(
        {
            HALF_HOURLY: col("demand_mw"),
            ON_THE_HOUR: when(minute("ts") == 0, col("demand_mw")),
            HOURLY_MEANS: when(is_first_in_hour, avg("demand_mw").over(hour_window)),
        }
    )


def _compute_moments(
    readings: DataFrame, weather: DataFrame, grains: Sequence[str], *group_cols: str
) -> DataFrame:
    """Compute centered sums of temperature ``x`` and demand ``y`` per series, group and grain.

    Readings without a temperature are excluded from the sums. A group containing only such readings
    still appears in the result, with ``n`` equal to 0.
    """

    def build_moments_struct(grain: str) -> Column:
        x = when(col(grain).isNotNull(), col("temperature_c"))
        y = when(col("temperature_c").isNotNull(), col(grain))
        n = count(y)
        return struct(
            lit(grain).alias("grain"),
            n.alias("n"),
            avg(x).alias("mean_x"),
            avg(y).alias("mean_y"),
            (n * var_pop(x)).alias("sxx"),
            (n * var_pop(y)).alias("syy"),
            (n * covar_pop(x, y)).alias("sxy"),
            F.min(x).alias("min_x"),
            F.max(x).alias("max_x"),
            F.min(y).alias("min_y"),
            F.max(y).alias("max_y"),
        )

    return (
        with_weather(_with_grain_columns(readings, grains), weather)
        .groupBy("series_id", *group_cols)
        .agg(array(*map(build_moments_struct, grains)).alias("moments"))
        .select("series_id", *group_cols, inline("moments"))
    )


def _pearson(sxx: Column, syy: Column, sxy: Column, both_vary: Column) -> Column:
    """Compute Pearson's r to 3 decimals, or null unless ``both_vary`` is true.

    The flag is needed because floating-point error can give a constant column non-zero variance.
    """
    return when(both_vary, round_half_away(try_divide(sxy, sqrt(sxx) * sqrt(syy)), 3))


def _with_pearson_r(moments: DataFrame) -> DataFrame:
    both_vary = (col("min_x") < col("max_x")) & (col("min_y") < col("max_y"))
    return moments.withColumn(
        "r", _pearson(col("sxx"), col("syy"), col("sxy"), both_vary)
    )


def correlate_by_hour(readings: DataFrame, weather: DataFrame, grain: str) -> DataFrame:
    """Return the pair count, means and correlation for each series and hour of day with pairs."""
    return (
        _with_pearson_r(_compute_moments(readings, weather, [grain], "hour_of_day"))
        .where(col("n") > 0)
        .select(
            "series_id",
            "hour_of_day",
            "n",
            col("mean_x").alias("avg_temp_c"),
            round_half_away("mean_y", 1).alias("avg_demand_mw"),
            col("r").alias("pearson_r"),
        )
    )


def correlate_pooled(
    readings: DataFrame, weather: DataFrame, *grains: str
) -> DataFrame:
    """Return the pooled correlation per series and grain, null if either variable is constant."""
    return _with_pearson_r(_compute_moments(readings, weather, grains)).select(
        "series_id", "grain", "n", "r"
    )


def sign_reversal_check(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Detect Simpson's paradox: a pooled correlation opposite in sign to every hourly correlation.

    ``sign_test_p`` is the probability of at least as many negative hours if signs were random. The
    pooled correlation is derived from the 24 hourly sums, so the readings are scanned only once.
    """
    grain_window = Window.partitionBy("series_id", "grain")
    n, r = col("n"), col("r")

    def deviation_from_grand_mean(mean_col: str) -> Column:
        total = F.sum(n * col(mean_col)).over(grain_window)
        return col(mean_col) - try_divide(total, F.sum(n).over(grain_window))

    def pooled_sum(within_col: str, left_col: str, right_col: str) -> Column:
        return F.sum(col(within_col) + n * col(left_col) * col(right_col))

    pooled_r = _pearson(
        pooled_sum("sxx", "dx", "dx"),
        pooled_sum("syy", "dy", "dy"),
        pooled_sum("sxy", "dx", "dy"),
        (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y")),
    )
    sign_summary = (
        _with_pearson_r(_compute_moments(readings, weather, GRAINS, "hour_of_day"))
        .withColumns(
            {
                "dx": deviation_from_grand_mean("mean_x"),
                "dy": deviation_from_grand_mean("mean_y"),
            }
        )
        .groupBy("series_id", "grain")
        .agg(
            pooled_r.alias("pooled_r"),
            count(r).alias("hours"),
            count_if(r < 0).alias("negative_hours"),
            count_if(r > 0).alias("positive_hours"),
            F.min(r).alias("min_r"),
            F.max(r).alias("max_r"),
        )
    )
    num_trials = col("negative_hours") + col("positive_hours")
    reverses_to_negative = (col("pooled_r") > 0) & (col("max_r") < 0)
    reverses_to_positive = (col("pooled_r") < 0) & (col("min_r") > 0)
    return sign_summary.withColumns(
        {
            "sign_test_p": when(
                num_trials > 0,
                binomial_tail_probability(col("negative_hours"), num_trials),
            ),
            "reversal": is_true(reverses_to_negative | reverses_to_positive),
        }
    )
