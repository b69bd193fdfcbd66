"""Validate models and estimates against full-series NumPy references and held-out days."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from loadcurve.models import forecast
from loadcurve.models.robust_slope import robust_temperature_slope
from loadcurve.models.shape_clusters import daily_shape_clusters
from loadcurve.operators.precedence import current_readings
from loadcurve.plans import demand, inputs, modelling, ramps
from loadcurve.plans.defaults import HOLIDAYS, TRAINING_CUTOFF
from tests import brute_force
from tests.samples import HALF_HOUR, half_hours, make_reading
from tests.support import (
    assert_same_rows,
    group_rows_by,
    read_tables,
    collect_rows,
    collect_sorted_values,
)


def load_pairs_by_series(data_dir: str) -> dict[int, list[dict]]:
    tables = read_tables(data_dir)
    pairs = brute_force.hourly_pairs(tables["area_demand"], tables["weather_hourly"])
    return group_rows_by(pairs, lambda pair: pair["series_id"])


def load_current_readings(data_dir: str) -> list[dict]:
    return brute_force.current_readings(read_tables(data_dir)["area_demand"])


def fit_ridge(pairs: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return ridge coefficients and fitted values, using least squares with three L2 penalty rows."""

    def build_features(pair: dict) -> list[float]:
        is_rest_day = pair["ts"].weekday() > 4 or pair["ts"].date() in HOLIDAYS
        return [
            max(18 - pair["x"], 0),
            max(pair["x"] - 22, 0),
            is_rest_day,
            *np.eye(24)[pair["ts"].hour],
        ]

    design = np.array([build_features(pair) for pair in pairs])
    target = [pair["y"] for pair in pairs] + [0, 0, 0]
    solution = np.linalg.lstsq(np.vstack([design, np.eye(3, 27)]), target)[0]
    return solution[:3], design @ solution


def test_heating_cooling_model_matches_ridge_regression(spark, data_dir):
    expected = []
    for series_id, pairs in load_pairs_by_series(data_dir).items():
        if len(pairs) >= 168:
            coefficients, fitted = fit_ridge(pairs)
            rmse = math.sqrt(np.mean((fitted - [pair["y"] for pair in pairs]) ** 2))
            coefficient_names = ["heating_mw_per_c", "cooling_mw_per_c", "rest_day_mw"]
            fit_summary = {"series_id": series_id, "n": len(pairs), "rmse_mw": rmse}
            expected.append(fit_summary | dict(zip(coefficient_names, coefficients)))
    actual = collect_rows(modelling.heating_cooling_model(spark, data_dir))
    assert_same_rows(actual, expected, tolerance=0.000501)


def test_days_with_large_residuals_are_flagged_as_anomalous(spark, data_dir):
    expected = []
    for series_id, pairs in load_pairs_by_series(data_dir).items():
        if len(pairs) < 168:
            continue
        scored = [pair | {"fit": fit} for pair, fit in zip(pairs, fit_ridge(pairs)[1])]
        days = [
            {
                "series_id": series_id,
                "day": day,
                "hours": len(rows),
                "actual_mw": np.mean([row["y"] for row in rows]),
                "expected_mw": np.mean([row["fit"] for row in rows]),
            }
            for day, rows in group_rows_by(
                scored, lambda pair: pair["ts"].date()
            ).items()
            if len(rows) >= 20
        ]
        residuals = np.array([day["actual_mw"] - day["expected_mw"] for day in days])
        threshold = max(1, 2 * math.sqrt(np.mean(residuals**2)))
        for day, residual in zip(days, residuals):
            flag = (
                "normal"
                if abs(residual) <= threshold
                else "high" if residual > 0 else "low"
            )
            expected.append(day | {"flag": flag})
    assert {"low", "normal"} <= {day["flag"] for day in expected}
    assert_same_rows(
        collect_rows(modelling.unexplained_days(spark, data_dir)), expected, 1e-6
    )


def assert_minimizes_huber_loss(
    results: list[dict], pairs_by_series: dict[int, list[dict]]
) -> None:
    results_by_series = {row["series_id"]: row for row in results}
    for series_id, pairs in pairs_by_series.items():
        hour_groups = group_rows_by(pairs, lambda pair: pair["ts"].hour).values()
        blocks = [
            np.array([(pair["x"], pair["y"]) for pair in rows]) for rows in hour_groups
        ]
        if not any(np.ptp(block[:, 0]) for block in blocks):
            continue
        x, y = np.vstack([block - block.mean(axis=0) for block in blocks]).T

        def huber_loss(slope: float, x=x, y=y) -> float:
            error = np.abs(y - slope * x)
            return np.where(error <= 100, error**2 / 2, 100 * (error - 50)).sum()

        low, high = -1e9, 1e9
        for _ in range(200):
            mid = (low + high) / 2
            is_loss_decreasing = x @ np.clip(y - mid * x, -100, 100) > 0
            low, high = (mid, high) if is_loss_decreasing else (low, mid)
        result = results_by_series.pop(series_id)
        assert result["n"] == len(pairs)
        assert result["huber_loss"] == pytest.approx(
            huber_loss(result["slope_mw_per_c"]), abs=1e-6
        )
        assert result["huber_loss"] <= huber_loss(low) + (1 + huber_loss(low)) / 1e6
    assert not results_by_series


def test_robust_slope_minimizes_huber_loss(spark, data_dir):
    results = collect_rows(modelling.robust_temperature_slope(spark, data_dir))
    assert_minimizes_huber_loss(results, load_pairs_by_series(data_dir))


def check_robust_slopes(spark, pairs: list[dict]) -> None:
    pairs_df = spark.createDataFrame(
        [(p["series_id"], p["ts"].date(), p["ts"].hour, p["x"], p["y"]) for p in pairs],
        "series_id long, month date, hour_of_day int, temperature_c double, demand_mw double",
    )
    results = collect_rows(robust_temperature_slope(pairs_df))
    assert_minimizes_huber_loss(
        results, group_rows_by(pairs, lambda pair: pair["series_id"])
    )


def test_robust_slope_handles_small_samples_outliers_and_exact_fits(spark):
    rng = np.random.default_rng(3)
    times = half_hours("2026-04-01", 4)
    pairs = []
    for series_id in range(400):
        slope = rng.choice([0, -30, 5000])
        noise = rng.choice([0, 50, 1e4])
        for i in range(rng.choice([1, 2, 3, 4, 9, 60])):
            x = float(rng.integers(-3, 4) * (0.001 if series_id % 5 == 0 else 1.1))
            y = float(slope * x + rng.standard_cauchy() * noise)
            pairs.append({"series_id": series_id, "ts": times[i % 4], "x": x, "y": y})
    check_robust_slopes(spark, pairs)


def test_robust_slope_converges_when_minimum_is_not_unique(spark):
    # The two hours have equal and opposite gradients, so the loss is flat between their slopes.
    rng, pairs = np.random.default_rng(4), []
    for series_id in range(2000):
        temperatures = rng.uniform(0, 20, 6).tolist()
        for ts, sign in zip(half_hours("2026-04-01", 3)[::2], (-1, 1)):
            slope = sign * float(rng.uniform(3000, 9000))
            for x in temperatures:
                pairs.append({"series_id": series_id, "ts": ts, "x": x, "y": slope * x})
    check_robust_slopes(spark, pairs)


def fit_k_means(readings: list[dict], max_iterations: int) -> list[dict]:
    aligned_rows = [
        row for row in readings if row["ts"].minute % 30 == row["ts"].second == 0
    ]
    aligned_rows.sort(key=lambda row: row["ts"])
    by_series_day = group_rows_by(
        aligned_rows, lambda row: (row["series_id"], row["ts"].date())
    )
    curves = {
        key: np.array([row["demand_mw"] for row in rows])
        for key, rows in by_series_day.items()
    }
    curves = {
        key: curve for key, curve in curves.items() if len(curve) == 48 and curve.any()
    }
    shapes = np.array([curve / curve.mean() for curve in curves.values()])
    labels = calendar_groups = np.array(
        [max(day.weekday() - 4, 0) for _, day in curves]
    )
    for _ in range(max_iterations):
        cluster_ids, prev_labels = np.unique(labels), labels
        centroids = np.array(
            [shapes[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
        )
        distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
        labels = cluster_ids[distances.argmin(axis=1)]
        if (labels == prev_labels).all():
            break
    column_names = ["series_id", "day", "calendar_group", "cluster_no", "distance"]
    records = zip(curves, calendar_groups, labels, distances.min(axis=1))
    return [dict(zip(column_names, [*key, *values])) for key, *values in records]


def test_shape_clusters_match_k_means_initialized_from_calendar_groups(spark, data_dir):
    actual = collect_rows(modelling.daily_shape_clusters(spark, data_dir))
    assert_same_rows(actual, fit_k_means(load_current_readings(data_dir), 20))


def test_shape_clusters_stop_at_max_iterations(table):
    rng = np.random.default_rng(1)
    times = [ts for ts in half_hours("2026-01-01", 48 * 150) if ts.weekday() != 5]
    rows = [
        make_reading(ts, 1000 + float(rng.random()) * 900 * (ts.hour == 9))
        for ts in times
    ]
    assert fit_k_means(rows, 2) != fit_k_means(rows, 3)
    clusters_df = daily_shape_clusters(
        current_readings(table("area_demand", rows)), max_iterations=2
    )
    assert_same_rows(collect_rows(clusters_df), fit_k_means(rows, 2))


def test_identical_shapes_are_assigned_to_lowest_cluster_number(table):
    rows = [
        make_reading(ts, (100 + ts.hour) * ts.day * 0.7)
        for ts in half_hours("2026-04-01", 48 * 14)
    ]
    clusters_df = daily_shape_clusters(current_readings(table("area_demand", rows)))
    assert collect_sorted_values(clusters_df, "cluster_no") == [(0,)] * 14
    assert daily_shape_clusters(
        current_readings(table("area_demand", rows[:47]))
    ).isEmpty()


def held_out(
    points: list[dict], min_training_points: int
) -> dict[tuple, tuple[float, float]]:
    """Return each holdout point's ``y`` and hourly training mean, for series with enough training data."""
    holdout = {}
    for series_id, rows in group_rows_by(
        points, lambda point: point["series_id"]
    ).items():
        splits = group_rows_by(rows, lambda point: point["ts"].date() < TRAINING_CUTOFF)
        training_by_hour = group_rows_by(splits[True], lambda point: point["ts"].hour)
        for point in splits[False] if len(splits[True]) >= min_training_points else []:
            baseline = np.mean(
                [row["y"] for row in training_by_hour[point["ts"].hour] or splits[True]]
            )
            holdout[series_id, point.get("area_id"), point["ts"]] = point["y"], baseline
    return holdout


def test_forecast_beats_hourly_mean_baseline_on_holdout(spark, sample_dir):
    holdout = held_out(sum(load_pairs_by_series(sample_dir).values(), []), 168)
    rows = collect_rows(modelling.day_ahead_forecast(spark, sample_dir))
    keys = [(row["series_id"], row["area_id"], row["hour_ts"]) for row in rows]
    actual, baseline = np.array([holdout.pop(key) for key in keys]).T
    predicted = np.array([row["predicted_mw"] for row in rows])
    assert not holdout and len(rows) > 1000 and (predicted >= 0).all()
    assert [row["actual_mw"] for row in rows] == pytest.approx(actual)
    assert np.abs(predicted - actual).mean() <= 0.5 * np.abs(baseline - actual).mean()


def test_exceedance_probability_beats_hourly_base_rate_on_holdout(spark, sample_dir):
    weather_rows = read_tables(sample_dir)["weather_hourly"]
    keys_with_temperature = {
        (row["area_id"], row["ts"])
        for row in weather_rows
        if row["temperature_c"] is not None
    }
    points = [
        {"series_id": row["series_id"], "ts": row["ts"], "y": row["demand_mw"] > 3500}
        for row in load_current_readings(sample_dir)
        if (row["area_id"], row["ts"].replace(minute=0)) in keys_with_temperature
    ]
    holdout = held_out(points, 336)
    rows = collect_rows(modelling.exceedance_classifier(spark, sample_dir))
    actual, baseline = np.array(
        [holdout.pop((row["series_id"], None, row["ts"])) for row in rows]
    ).T
    probabilities = np.array([row["probability"] for row in rows])
    assert not holdout and ((0 <= probabilities) & (probabilities <= 1)).all()
    assert [row["exceeded"] for row in rows] == list(actual)
    assert np.mean((probabilities - actual) ** 2) <= 0.6 * np.mean(
        (baseline - actual) ** 2
    )


def test_predictions_have_no_target_leakage(spark, awkward_dir):
    readings_df = inputs.readings(spark, awkward_dir)
    weather_df = inputs.weather(spark, awkward_dir)
    perturbed_demand = when(col("day") >= TRAINING_CUTOFF, 2).otherwise(1) * col(
        "demand_mw"
    )

    def collect_predictions(df) -> list:
        forecast_df = forecast.day_ahead_forecast(
            df, weather_df, TRAINING_CUTOFF, HOLIDAYS
        )
        exceedance_df = forecast.exceedance_probability(
            df, weather_df, TRAINING_CUTOFF, HOLIDAYS, 3500
        )
        return [
            *collect_sorted_values(forecast_df, "series_id", "hour_ts", "predicted_mw"),
            *collect_sorted_values(exceedance_df, "series_id", "ts", "probability"),
        ]

    original = collect_predictions(readings_df)
    assert original and all(math.isfinite(value) for *_, value in original)
    assert (
        collect_predictions(readings_df.withColumn("demand_mw", perturbed_demand))
        == original
    )


def assert_quantiles(
    results: list[dict], key: Callable, groups: dict[tuple, list[dict]]
) -> None:
    assert sorted(map(key, results)) == sorted(groups)
    for result in results:
        values = sorted(row["value"] for row in groups[key(result)])
        n = len(values)
        assert result["n"] == n
        assert result.get("min_mw", values[0]) == values[0]
        assert result.get("max_mw", values[-1]) == values[-1]
        for name in (name for name in result if name.startswith("p")):
            quantile = int(name[1:3]) / 100
            min_rank = math.floor((quantile - 0.005) * n)
            max_rank = math.ceil((quantile + 0.005) * n) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= result[name]
                <= values[min(max_rank, n) - 1]
            )


def test_load_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    rows = [
        row | {"value": row["demand_mw"]} for row in load_current_readings(data_dir)
    ]
    groups = group_rows_by(
        rows, lambda row: (row["area_id"], row["ts"].date().replace(day=1))
    )
    results = collect_rows(demand.approx_load_duration(spark, data_dir))
    assert_quantiles(results, lambda row: (row["area_id"], row["data_month"]), groups)


def test_ramp_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    readings = load_current_readings(data_dir)
    lagged_demand = {
        (row["series_id"], row["ts"] + HALF_HOUR): row["demand_mw"] for row in readings
    }
    rows = [
        row
        | {"value": abs(row["demand_mw"] - lagged_demand[row["series_id"], row["ts"]])}
        for row in readings
        if row["ts"].minute == 30 and (row["series_id"], row["ts"]) in lagged_demand
    ]
    groups = group_rows_by(rows, lambda row: (row["area_id"], row["ts"].hour))
    results = collect_rows(ramps.approx_ramp_quantiles(spark, data_dir))
    assert_quantiles(results, lambda row: (row["area_id"], row["hour_of_day"]), groups)
