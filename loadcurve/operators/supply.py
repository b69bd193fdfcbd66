"""Supply mix by component, and curtailment of wind and solar power."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from loadcurve.functions.times import month_start, period_interval
from loadcurve.operators.energy import SERIES_MONTH_KEY, latest_capture_per_month
from loadcurve.schemas import CAPTURE_ORDER, PERIOD_HOURS
from loadcurve.sources.monthly import SUPPLY_COLUMNS


def supply_mix(supply: DataFrame) -> DataFrame:
    """Return the energy supplied and absorbed per series, month and supply component.

    Storage and interconnectors are bidirectional, so the two directions are not netted. A component
    with no values gets nulls rather than zeros and does not contribute to the shares.
    """

    def aggregate_component(col_name: str) -> Column:
        def sum_positive_energy(power: Column) -> Column:
            return F.sum(when(power < 0, 0).otherwise(power)) * PERIOD_HOURS

        return struct(
            lit(col_name.removesuffix("_mw")).alias("component"),
            count(col_name).alias("periods"),
            sum_positive_energy(col(col_name)).alias("supplied_mwh"),
            sum_positive_energy(-col(col_name)).alias("absorbed_mwh"),
        )

    monthly = supply.groupBy(
        "series_id", month_start("ts").alias("data_month"), "capture_id"
    )
    monthly = monthly.agg(
        array(*map(aggregate_component, SUPPLY_COLUMNS)).alias("accounts")
    )
    total = aggregate(
        "accounts.supplied_mwh", lit(0.0), lambda acc, x: acc + zeroifnull(x)
    )
    return monthly.select("*", total.alias("total_mwh"), inline("accounts")).select(
        *SERIES_MONTH_KEY,
        "component",
        "capture_id",
        "periods",
        "supplied_mwh",
        "absorbed_mwh",
        try_divide(100 * col("supplied_mwh"), "total_mwh").alias("share_pct"),
    )


def _curtailed_periods(fuel: str) -> Column:
    """Build an array with one episode for each period of a file in which ``fuel`` was curtailed."""

    def to_episode(row: Column) -> Column:
        curtailed_mw = row[f"{fuel}_curtailed_mw"]
        return struct(
            lit(fuel).alias("fuel"),
            row["ts"].alias("start_ts"),
            (row["ts"] + period_interval()).alias("end_ts"),
            lit(1).alias("periods"),
            (curtailed_mw * PERIOD_HOURS).alias("curtailed_mwh"),
            (row[f"{fuel}_mw"] * PERIOD_HOURS).alias("produced_mwh"),
            curtailed_mw.alias("peak_curtailed_mw"),
            (row["demand_mw"] - (row["solar_mw"] + row["wind_mw"])).alias(
                "min_net_demand_mw"
            ),
        )

    return transform(
        F.filter("rows", lambda row: row[f"{fuel}_curtailed_mw"] > 0), to_episode
    )


def _merge_adjacent_episodes(episodes: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge each episode with the previous one if it starts exactly when that one ends."""
    key_cols = ["series_id", *partition_cols, "fuel"]
    window = Window.partitionBy(*key_cols).orderBy("start_ts")
    is_contiguous = lag("end_ts").over(window).eqNullSafe(col("start_ts"))
    labelled = episodes.withColumn("opens", ~is_contiguous)
    labelled = labelled.withColumn("chain", count_if("opens").over(window))
    return labelled.groupBy(*key_cols, "chain").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        *(
            F.sum(name).alias(name)
            for name in ("periods", "curtailed_mwh", "produced_mwh")
        ),
        F.max("peak_curtailed_mw").alias("peak_curtailed_mw"),
        F.min("min_net_demand_mw").alias("min_net_demand_mw"),
    )


def curtailment_episodes(parsed: DataFrame) -> DataFrame:
    """Return each run of consecutive half-hours with curtailment, per series and fuel.

    ``parsed`` holds monthly captures read with the curtailment columns; only the latest valid one
    per month is used. Only curtailed periods are shuffled. They are merged within each month
    first, so no task holds the periods of a whole series.
    """
    periods = concat(_curtailed_periods("solar"), _curtailed_periods("wind")).alias(
        "curtailed"
    )
    latest_captures = latest_capture_per_month(
        parsed.select(*SERIES_MONTH_KEY, *CAPTURE_ORDER, "verdict", periods)
    )
    monthly_episodes = _merge_adjacent_episodes(
        latest_captures.select(*SERIES_MONTH_KEY, inline("curtailed")), "data_month"
    )
    return _merge_adjacent_episodes(monthly_episodes).drop("chain")
