"""Ridge regression of demand for all series at once, with an unpenalised intercept per time slot.

A single aggregation reduces each series to sums and cross products per time-of-day slot. Centring
then eliminates the intercepts, leaving a linear system with one equation per feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    map_from_entries,
    map_values,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    transform_values,
    try_element_at,
)

from loadcurve.functions.stats import array_sum, dot_product, solve_linear


def fit_ridge(
    df: DataFrame, features: Sequence[Column], slot: Column, penalty: float = 1.0
) -> DataFrame:
    """Fit ``demand_mw = level[slot] + coefficients . features`` per ``series_id``.

    Minimises the sum of squared errors plus ``penalty`` times the sum of squared coefficients, so a
    feature that is always zero gets a coefficient of 0. Returns one row per series with ``n``,
    ``coefficients``, ``levels`` (the intercept for each slot), ``mean_level`` and ``rmse_mw``.
    """
    y_idx = len(features)
    indices = range(y_idx + 1)
    index_pairs = [
        pair
        for pair in combinations_with_replacement(indices, 2)
        if pair != (y_idx, y_idx)
    ]
    value_cols = [
        value.alias(f"v{i}") for i, value in enumerate([*features, col("demand_mw")])
    ]

    # Feature values are small, so raw cross products are numerically safe. Demand values are large,
    # so their sum of squares uses the numerically stable var_pop.
    slot_stats = (
        df.select("series_id", slot.alias("slot"), *value_cols)
        .groupBy("series_id", "slot")
        .agg(
            count("*").alias("n"),
            array(*(avg(f"v{i}") for i in indices)).alias("means"),
            expr(f"count(*) * var_pop(v{y_idx})").alias(f"s{y_idx}_{y_idx}"),
            *(
                expr(f"sum(v{i} * v{j}) - sum(v{i}) * sum(v{j}) / count(*) AS s{i}_{j}")
                for i, j in index_pairs
            ),
        )
    )

    def build_normal_equation(i: int) -> Column:
        entries = (
            f"sum(s{min(i, j)}_{max(i, j)}) + {penalty * (i == j)!r}D" for j in indices
        )
        return expr(f"array({', '.join(entries)})")

    normal_equations = slot_stats.groupBy("series_id").agg(
        F.sum("n").alias("n"),
        F.sum(f"s{y_idx}_{y_idx}").alias("total_squares"),
        array(*map(build_normal_equation, range(y_idx))).alias("system"),
        map_from_entries(sort_array(collect_list(struct("slot", "means")))).alias(
            "means"
        ),
    )
    explained_ss = dot_product(
        "coefficients", transform("system", lambda row: row[y_idx])
    )
    residual_ss = (
        col("total_squares")
        - explained_ss
        - penalty * dot_product("coefficients", "coefficients")
    )
    intercepts = transform_values(
        "means", lambda _, means: means[y_idx] - dot_product("coefficients", means)
    )
    return (
        normal_equations.withColumn("coefficients", solve_linear(col("system")))
        .withColumn("levels", intercepts)
        .select(
            "series_id",
            "n",
            "coefficients",
            "levels",
            (array_sum(map_values("levels")) / size("levels")).alias("mean_level"),
            sqrt(greatest(residual_ss, lit(0.0)) / col("n")).alias("rmse_mw"),
        )
    )


def fitted_demand(features: Sequence[Column], slot: Column) -> Column:
    """Return the predicted demand for rows joined to their series' `fit_ridge` output.

    Time slots not seen in training fall back to the mean intercept.
    """
    intercept = coalesce(try_element_at("levels", slot), "mean_level")
    return sum(
        (col("coefficients")[i] * feature for i, feature in enumerate(features)),
        intercept,
    )
