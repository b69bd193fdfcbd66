"""Estimate each series' MW per degree with Huber regression, robust to spikes and dropouts.

With a single slope ``b`` there is no need to iterate. The derivative of the loss is piecewise
linear and non-decreasing in ``b``, with a knot wherever a residual reaches the Huber threshold::

    derivative(b) = b * curvature - offset

where both terms are cumulative sums over the knots below ``b``. The knots are aggregated into
coarse bins, then into fine bins within the coarse bin where the derivative crosses zero. This takes
two partial aggregations, and no task has to hold all the points of a series in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    first,
    floor,
    lead,
    least,
    lit,
    map_from_entries,
    signum,
    struct,
    when,
    zeroifnull,
)

from loadcurve.functions.frames import keep_first, salted_join
from loadcurve.functions.stats import compensated_sum
from loadcurve.storage.scratch import materialize

HUBER_THRESHOLD_MW = 100.0

# Bins per unit of asinh(slope). The fine bins resolve a slope to seven significant digits.
_COARSE, _FINE = 2**3, 2**24


def _hourly_means(pairs: DataFrame) -> DataFrame:
    """Build a per-series ``means`` map from hour of day to mean temperature ``x``, demand ``y``."""
    temperature = col("temperature_c")
    demand = col("demand_mw")
    # Averaging identical values can introduce rounding error, which would look like variance.
    constant_temperature = when(
        F.min(temperature) == F.max(temperature), F.min(temperature)
    )
    means = struct(
        coalesce(constant_temperature, avg(temperature)).alias("x"),
        (compensated_sum(demand) / count("*")).alias("y"),
    )
    return (
        pairs.groupBy("series_id", "hour_of_day")
        .agg(means.alias("means"))
        .groupBy("series_id")
        .agg(
            map_from_entries(collect_list(struct("hour_of_day", "means"))).alias(
                "means"
            )
        )
    )


def _center_pairs(pairs: DataFrame, series_stats: DataFrame) -> DataFrame:
    """Join ``series_stats`` and add ``x`` and ``y``, centered on the hourly ``means``."""
    mean = element_at("means", col("hour_of_day"))
    centered_cols = {
        "x": col("temperature_c") - mean["x"],
        "y": col("demand_mw") - mean["y"],
    }
    return (
        salted_join(pairs, series_stats, ["series_id"], "month")
        .withColumns(centered_cols)
        .drop("means")
    )


def _huber_knots(points: DataFrame, threshold: float) -> DataFrame:
    """Explode each point into the two knots (slopes) between which its loss is quadratic.

    The two ``pull`` values sum to the magnitude of the point's gradient outside that interval.
    """
    x, y = col("x"), col("y")
    side = col("side")
    return (
        points.where(x != 0)
        .withColumn("side", explode(lit([-1.0, 1.0])))
        .select(
            "*",
            (y / x + side * threshold / F.abs(x)).alias("knot"),
            (-side * x * x).alias("weight"),
            (F.abs(x) * threshold / 2).alias("pull"),
        )
    )


def _knot_bin(resolution: int) -> Column:
    return floor(signum("knot") * asinh(F.abs("knot")) * resolution)


def _aggregate_bins(
    knots: DataFrame, resolution: int, *passthrough_cols: str
) -> DataFrame:
    return knots.groupBy(
        "series_id", *passthrough_cols, _knot_bin(resolution).alias("cell")
    ).agg(
        F.sum("weight").alias("weight"),
        F.sum(col("weight") * col("knot")).alias("moment"),
        F.sum("pull").alias("pull"),
        F.min("knot").alias("first_knot"),
        F.max("knot").alias("last_knot"),
    )


def _find_zero_crossing_bin(
    bins: DataFrame, curvature: Column, offset: Column
) -> DataFrame:
    """Return each series' first bin that ends with a derivative >= 0, and the sums preceding it.

    ``curvature`` and ``offset`` are the initial values of the cumulative sums.
    """
    bin_window = Window.partitionBy("series_id").orderBy("cell")
    preceding_window = bin_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative = bins.withColumns(
        {
            "curvature": curvature + zeroifnull(F.sum("weight").over(preceding_window)),
            "offset": offset + zeroifnull(F.sum("moment").over(preceding_window)),
            "is_last": lead("cell").over(bin_window).isNull(),
        }
    )
    # If the loss is flat at its minimum, floating-point error can keep the derivative just below 0.
    candidates = cumulative.where(
        "last_knot * (curvature + weight) >= offset + moment OR is_last"
    )
    return keep_first(candidates, ["series_id"], ["cell"])


def _solve_slopes(pairs: DataFrame, means: DataFrame, threshold: float) -> DataFrame:
    points = _center_pairs(pairs, means)
    initial_offset = F.sum("pull").over(Window.partitionBy("series_id"))
    coarse = _find_zero_crossing_bin(
        _aggregate_bins(_huber_knots(points, threshold), _COARSE),
        lit(0.0),
        initial_offset,
    )
    brackets = coarse.select("series_id", "cell", "curvature", "offset").join(
        means, "series_id"
    )
    bracket_knots = _huber_knots(_center_pairs(pairs, brackets), threshold).where(
        _knot_bin(_COARSE) == col("cell")
    )
    fine = _find_zero_crossing_bin(
        _aggregate_bins(bracket_knots, _FINE, "curvature", "offset"),
        col("curvature"),
        col("offset"),
    )
    # The root lies either on the linear segment before the bin or within the bin itself.
    root = when(col("curvature") > 0, col("offset") / col("curvature"))
    return fine.select("series_id", least(root, "first_knot").alias("slope_mw_per_c"))


def robust_temperature_slope(
    pairs: DataFrame, threshold_mw: float = HUBER_THRESHOLD_MW
) -> DataFrame:
    """Return the slope that minimizes Huber loss, and that loss, controlling for hour of day.

    ``pairs`` is the output of `hourly_pairs`. The loss is quadratic up to ``threshold_mw`` and
    linear beyond it. Series whose temperature never varies within an hour of day are omitted.
    """
    projected = pairs.select(
        "series_id", "month", "hour_of_day", "temperature_c", "demand_mw"
    )
    pairs = materialize(projected, "hourly-pairs")
    means = materialize(_hourly_means(pairs), "hourly-means")
    abs_error = F.abs(col("y") - col("slope_mw_per_c") * col("x"))
    clipped_error = least(abs_error, lit(threshold_mw))
    return (
        _center_pairs(
            pairs, _solve_slopes(pairs, means, threshold_mw).join(means, "series_id")
        )
        .groupBy("series_id")
        .agg(
            count("*").alias("n"),
            first("slope_mw_per_c").alias("slope_mw_per_c"),
            compensated_sum(clipped_error * (abs_error - clipped_error / 2)).alias(
                "huber_loss"
            ),
        )
    )
