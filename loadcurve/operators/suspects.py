"""Anomaly detection for readings that pass the table constraints but would distort the reports.

Two readings of a series or area are *neighbours* if they are consecutive and exactly one step
apart. A run is a sequence of neighbours. Runs are detected per month, and only the segments at
month boundaries are then merged, so no task holds a whole series.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    size,
    struct,
    when,
)

from loadcurve.functions.logic import is_true
from loadcurve.functions.times import month_start, period_interval
from loadcurve.schemas import MONTHLY
from loadcurve.sources.daily import DEFAULT_BOUNDS

DEMAND, TEMPERATURE = "demand", "temperature"
STUCK = "stuck"
OUT_OF_RANGE = "out_of_range"
SPIKE = "spike"

_SIGNAL_KEY = ["signal", "owner_id"]


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds for flagging readings as anomalous.

    Attributes:
        stuck_readings: A run of at least this many equal values indicates a stuck sensor.
        spike_mw: Demand more than this above both its neighbours, or below both, is a spike.
        plausible_mw: Demand outside these limits is out of range.
    """

    stuck_readings: int = 12
    spike_mw: float = 200
    plausible_mw: tuple[float, float] = DEFAULT_BOUNDS.demand_mw


def _union_signals(demand: DataFrame, weather: DataFrame) -> DataFrame:
    is_correction = col("source") == MONTHLY
    demand_signals = demand.select(
        lit(DEMAND), "series_id", "ts", "demand_mw", period_interval(), is_correction
    )
    temperature_signals = weather.where(isnotnull("temperature_c")).select(
        lit(TEMPERATURE),
        "area_id",
        "ts",
        "temperature_c",
        2 * period_interval(),
        lit(False),
    )
    return demand_signals.union(temperature_signals).toDF(
        *_SIGNAL_KEY, "ts", "value", "step", "is_correction"
    )


def _with_neighbours(signals: DataFrame) -> DataFrame:
    """Return the current readings with their neighbouring values as ``before`` and ``after``.

    The window is partitioned by signal, owner and ``month``. A reading within one step of a month
    boundary is replicated into the adjacent month so that it can serve as a neighbour there.
    """
    ts, step = col("ts"), col("step")
    months = array_distinct(array(*map(month_start, (ts - step, ts, ts + step))))
    rows = signals.withColumn("at_end", size(months) > 1).withColumn(
        "month", explode(months)
    )
    window = Window.partitionBy(*_SIGNAL_KEY, "month").orderBy("ts", "is_correction")
    rows = rows.withColumn("next_ts", lead("ts").over(window)).where(
        "NOT next_ts <=> ts"
    )

    def neighbour_value(offset: int) -> Column:
        is_adjacent = lead("ts", offset).over(window) == ts + offset * step
        return when(is_adjacent, lead("value", offset).over(window))

    rows = rows.withColumns(
        {"before": neighbour_value(-1), "after": neighbour_value(1)}
    )
    return rows.where(col("month") == month_start("ts"))


def _monthly_run_segments(
    readings: DataFrame, thresholds: AnomalyThresholds
) -> DataFrame:
    """Return one segment per run and month. ``start`` is null if the run began before the month."""
    value = col("value")
    before = col("before")
    after = col("after")
    is_demand = col("signal") == DEMAND
    margin = thresholds.spike_mw
    is_spike_up = (value - before > margin) & (value - after > margin)
    is_spike_down = (before - value > margin) & (after - value > margin)
    run_conditions = {
        STUCK: (value == before)
        | (value == after)
        | lit(thresholds.stuck_readings < 2),
        OUT_OF_RANGE: is_demand & ~value.between(*thresholds.plausible_mw),
        SPIKE: is_demand & (is_spike_up | is_spike_down),
    }
    continuation_conditions = {
        STUCK: value == before,
        OUT_OF_RANGE: ~before.between(*thresholds.plausible_mw),
    }

    running_window = Window.partitionBy(*_SIGNAL_KEY, "month").orderBy("ts")
    run_starts = {
        kind: F.max(when(~is_true(continues_run), col("ts"))).over(running_window)
        for kind, continues_run in continuation_conditions.items()
    }
    run_labels = (
        when(in_run, struct(lit(kind).alias("kind"), col(kind).alias("start")))
        for kind, in_run in run_conditions.items()
    )
    labelled = readings.withColumns({**run_starts, SPIKE: col("ts")})
    labelled = labelled.select("*", inline(array(*run_labels)))
    return (
        labelled.where(isnotnull("kind"))
        .groupBy(*_SIGNAL_KEY, "month", "kind", "start")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            bool_or("at_end").alias("at_end"),
        )
    )


def find_anomalous_runs(
    demand: DataFrame,
    weather: DataFrame,
    thresholds: AnomalyThresholds = AnomalyThresholds(),
) -> DataFrame:
    """Return one row per anomaly in current demand and temperature, without correcting the data.

    An anomaly is a maximal run that is ``stuck`` or, for demand, ``out_of_range``, or a single
    reading that is a ``spike``. Runs can span days, months and sources, and kinds may overlap.
    """
    is_anomaly = (col("kind") != STUCK) | (col("readings") >= thresholds.stuck_readings)
    segments = _monthly_run_segments(
        _with_neighbours(_union_signals(demand, weather)), thresholds
    )
    segments = segments.where(is_anomaly | col("at_end"))
    # A segment that touches no month boundary is a complete run, so it gets its own group.
    segments = segments.withColumn("inside", when(~col("at_end"), col("start")))
    group_cols = [*_SIGNAL_KEY, "kind", "inside"]
    run_start = F.max("start").over(Window.partitionBy(*group_cols).orderBy("last_ts"))
    runs = segments.withColumn("first_ts", run_start).groupBy(*group_cols, "first_ts")
    runs = runs.agg(
        F.max("last_ts").alias("last_ts"),
        F.sum("readings").alias("readings"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    return runs.where(is_anomaly).drop("inside")
