"""Fit each series' wind output as a non-decreasing function of wind speed (isotonic regression).

The fit is the slope of the lower convex hull of cumulative output against cumulative hour count,
ordered by speed. This needs only one aggregated row per integer speed, so a series' hourly rows
are never collected in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    call_function,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    get,
    inline,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from loadcurve.operators.alignment import AREA_HOUR_KEY, with_hour
from loadcurve.schemas import MONTHLY


def _aggregate_by_speed(demand: DataFrame, weather: DataFrame) -> DataFrame:
    wind_readings = demand.where(
        (col("source") == MONTHLY) & col("wind_mw").isNotNull()
    )
    hourly = (
        with_hour(wind_readings)
        .groupBy("series_id", *AREA_HOUR_KEY)
        .agg(avg("wind_mw").alias("mw"))
    )
    speed = floor("wind_speed_kmh").try_cast("int").alias("speed_kmh")
    speeds = weather.select("area_id", col("ts").alias("hour_ts"), speed).dropna()
    pairs = hourly.join(speeds, AREA_HOUR_KEY)
    return pairs.groupBy("series_id", "speed_kmh").agg(
        count("*").alias("n"),
        F.sum("mw").alias("total"),
        (var_pop("mw") * count("*")).alias("scatter"),
        F.min("mw").alias("lowest"),
        F.max("mw").alias("highest"),
    )


def _slope(start: Column, end: Column) -> Column:
    return (end["total"] - start["total"]) / (end["n"] - start["n"])


def _lower_hull(points: Column) -> Column:
    """Build the lower convex hull of ``points``, starting from the origin.

    Each new point connects to the vertex with the steepest slope to it; later vertices are dropped.
    """

    def add_point(hull: Column, point: Column) -> Column:
        slopes = transform(hull, lambda vertex: _slope(vertex, point))
        num_vertices = call_function("array_position", slopes, array_max(slopes)).cast(
            "int"
        )
        return concat(F.slice(hull, 1, num_vertices), array(point))

    origin = expr("CAST(array((0, 0)) AS array<struct<n: bigint, total: double>>)")
    return aggregate(points, origin, add_point)


def wind_power_curve(demand: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the hour count, mean output and fitted output per series and 1 km/h speed bin.

    Hourly means of the monthly feed's wind output are paired with the speed at the hour's start.
    ``unexplained_pct`` is the percentage of the series' variance that the fit does not explain, or
    null if its output is constant.
    """
    series_window = Window.partitionBy("series_id")
    cumulative_sums = (
        F.sum(name).over(series_window.orderBy("speed_kmh")).alias(name)
        for name in ("n", "total")
    )
    speed_bins = _aggregate_by_speed(demand, weather).withColumn(
        "point", struct(*cumulative_sums)
    )
    sorted_bins = sort_array(
        collect_list(struct(*speed_bins.drop("series_id").columns))
    )
    curves = speed_bins.groupBy("series_id").agg(sorted_bins.alias("speeds"))
    curves = curves.withColumn("hull", _lower_hull(col("speeds.point")))

    vertex_idx = size(F.filter("hull", lambda vertex: vertex["n"] < col("point.n")))
    n = col("n")
    mean = col("avg_wind_mw")
    fitted = col("fitted_mw")
    fitted_bins = curves.select("series_id", "hull", inline("speeds")).withColumns(
        {
            "avg_wind_mw": col("total") / n,
            "fitted_mw": _slope(get("hull", vertex_idx - 1), get("hull", vertex_idx)),
            "overall": F.sum("total").over(series_window)
            / F.sum(n).over(series_window),
        }
    )

    def sum_squared_errors(prediction: Column) -> Column:
        return F.sum(col("scatter") + n * (mean - prediction) ** 2).over(series_window)

    output_varies = F.min("lowest").over(series_window) < F.max("highest").over(
        series_window
    )
    residual_pct = try_divide(
        100 * sum_squared_errors(fitted), sum_squared_errors(col("overall"))
    )
    unexplained_pct = when(output_varies, residual_pct).alias("unexplained_pct")
    return fitted_bins.select(
        "series_id", "speed_kmh", n, mean, fitted, unexplained_pct
    )
