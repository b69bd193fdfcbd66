"""Intra-hour demand ramps. All functions take `current_readings` output.

A ramp is the reading at minute 30 minus the one exactly 30 minutes before. It never crosses an
hour boundary or spans a missing period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, minute, row_number, when

from loadcurve.functions.stats import percent, round_half_away
from loadcurve.functions.times import day_of_week, period_interval
from loadcurve.operators.precedence import aggregate_by_day

# Hourly averaging hides material variation once a ramp exceeds this percentage of mean demand.
MATERIAL_RAMP_PCT = 5.0


def pair_readings(readings: DataFrame) -> DataFrame:
    """Pivot each hour's :00 and :30 readings into a row; ``ramp_mw`` is null if one is missing.

    Readings are matched by timestamp, not row order, so an off-grid reading at :15 does not break
    a pair.
    """
    is_minute_00 = minute("ts") == 0
    is_minute_30 = minute("ts") == 30
    demand = col("demand_mw")
    half_hour = when(is_minute_00, col("ts") + period_interval()).otherwise(col("ts"))
    pairs = aggregate_by_day(
        readings,
        F.max(when(is_minute_30, col("area_id"))).alias("area_id"),
        F.max(when(is_minute_00, demand)).alias("mw_at_00"),
        F.max(when(is_minute_30, demand)).alias("mw_at_30"),
        count("*").alias("readings"),
        F.sum(demand).alias("total_mw"),
        by=[half_hour.alias("half_hour")],
    )
    return pairs.withColumn("ramp_mw", col("mw_at_30") - col("mw_at_00"))


def intra_hour_ramps(readings: DataFrame) -> DataFrame:
    """Return one row per ramp, with its :00 and :30 readings."""
    ramps = pair_readings(readings).where(col("ramp_mw").isNotNull())
    return ramps.select("series_id", "half_hour", "mw_at_00", "mw_at_30", "ramp_mw")


def top_ramps(readings: DataFrame, k: int) -> DataFrame:
    """Return each series' top ``k`` ramps by absolute size, breaking ties by earliest time."""
    rank_window = Window.partitionBy("series_id").orderBy(
        F.abs("ramp_mw").desc(), "half_hour"
    )
    return (
        intra_hour_ramps(readings)
        .withColumn("ramp_rank", row_number().over(rank_window))
        .where(col("ramp_rank") <= k)
        .withColumn("dow", day_of_week("half_hour"))
        .select(
            "series_id",
            "ramp_rank",
            "half_hour",
            "dow",
            "mw_at_00",
            "mw_at_30",
            "ramp_mw",
        )
    )


def ramp_summary(
    readings: DataFrame, material_pct: float = MATERIAL_RAMP_PCT
) -> DataFrame:
    """Summarize each series' ramps and flag whether they justify keeping the half-hourly grain."""
    max_abs_ramp = F.max(F.abs("ramp_mw"))
    pct_of_mean = percent(max_abs_ramp, F.sum("total_mw") / F.sum("readings"))
    return (
        pair_readings(readings)
        .groupBy("series_id")
        .agg(
            count("ramp_mw").alias("pairs"),
            max_abs_ramp.alias("max_abs_ramp_mw"),
            F.max("ramp_mw").alias("largest_up_ramp_mw"),
            F.min("ramp_mw").alias("largest_down_ramp_mw"),
            round_half_away(avg(F.abs("ramp_mw")), 1).alias("mean_abs_ramp_mw"),
            round_half_away(pct_of_mean, 2).alias("pct_of_mean_demand"),
            (pct_of_mean > material_pct).alias("half_hour_grain_justified"),
        )
    )


def ramps_by_hour(readings: DataFrame) -> DataFrame:
    """Aggregate ramps by series and hour of day. ``max_up`` is negative if demand always falls."""
    return (
        intra_hour_ramps(readings)
        .groupBy("series_id", hour("half_hour").alias("hour_of_day"))
        .agg(
            count("*").alias("pairs"),
            round_half_away(avg("ramp_mw"), 1).alias("mean_signed_ramp"),
            round_half_away(avg(F.abs("ramp_mw")), 1).alias("mean_abs_ramp"),
            F.max("ramp_mw").alias("max_up"),
            F.min("ramp_mw").alias("max_down"),
        )
    )
