"""Tests for anomaly detection and the effects of weather drivers other than temperature."""

from __future__ import annotations

import datetime as dt
from itertools import groupby
from random import Random

import numpy as np
import pytest

from loadcurve.models.weather_drivers import (
    ACCUMULATED_MEASURES,
    INSTANTANEOUS_MEASURES,
    driver_effects,
)
from loadcurve.operators.precedence import current_readings
from loadcurve.operators.suspects import AnomalyThresholds, find_anomalous_runs
from tests import brute_force
from tests.samples import HALF_HOUR, half_hours, make_reading, make_weather_row
from tests.support import parse_datetime, group_rows_by, collect_sorted_values

HOUR = dt.timedelta(hours=1)


def reference_findings(points: list[tuple], thresholds: AnomalyThresholds):
    """Yield the kind and the (timestamp, value) points of each anomaly in one series."""
    segments = groupby(
        enumerate(sorted(points)), lambda item: item[1][0] - item[0] * HALF_HOUR
    )
    for segment in (
        [point for _, point in indexed_points] for _, indexed_points in segments
    ):
        for run in (list(run) for _, run in groupby(segment, lambda point: point[1])):
            yield from [("stuck", run)] * (len(run) >= thresholds.stuck_readings)
        for is_in_range, run in groupby(
            segment, lambda point: 1500 <= point[1] <= 6000
        ):
            yield from [("out_of_range", list(run))] * (not is_in_range)
        for (_, prev_value), (ts, value), (_, next_value) in zip(
            segment, segment[1:], segment[2:]
        ):
            if (
                max(
                    value - max(prev_value, next_value),
                    min(prev_value, next_value) - value,
                )
                > thresholds.spike_mw
            ):
                yield "spike", [(ts, value)]


@pytest.mark.parametrize(
    "rule", [AnomalyThresholds(), AnomalyThresholds(3, 4500), AnomalyThresholds(1)]
)
def test_anomalies_across_month_boundaries_match_reference(table, rule):
    rng, rows = Random(2), []
    for series_id in range(150):
        value = 3000.0
        offset = dt.timedelta(minutes=rng.choice([0, 0, 10]))
        for ts in half_hours("2025-12-31 16:00", 32):
            if rng.random() < 0.5 / (1 + series_id % 9):
                value = rng.choice([0.0, 1500.0, 3000.0, 3200.0, 6000.0, 6001.0])
            ts += offset + dt.timedelta(minutes=5 * (rng.random() < 0.02))
            sources = rng.choices(
                [[], ["daily"], ["monthly"], ["monthly", "daily"]], [1, 9, 9, 9]
            )
            for source, demand_mw in zip(*sources, [value, 7.0]):
                rows.append(make_reading(ts, demand_mw, source, series_id=series_id))
    rows += [
        make_reading(ts, 0.0, series_id=-1)
        for ts in half_hours("2026-01-31 23:30", 60 * 48)
    ]

    expected = []
    by_series = group_rows_by(
        brute_force.current_readings(rows), lambda row: row["series_id"]
    )
    for series_id, series_rows in by_series.items():
        for kind, run in reference_findings(
            [(row["ts"], row["demand_mw"]) for row in series_rows], rule
        ):
            times, values = zip(*run)
            run_stats = times[0], times[-1], len(run), min(values), max(values)
            expected.append(("demand", series_id, kind, *run_stats))
    anomalies_df = find_anomalous_runs(
        table("area_demand", rows), table("weather_hourly", []), rule
    )
    assert collect_sorted_values(anomalies_df, *anomalies_df.columns) == sorted(
        expected
    )


def test_null_temperature_ends_stuck_run(table):
    start = parse_datetime("2026-03-31 18:00")
    weather_rows = [
        make_weather_row(start + n * HOUR, None if n == 12 else -3.0) for n in range(24)
    ]
    anomalies_df = find_anomalous_runs(
        table("area_demand", []), table("weather_hourly", weather_rows)
    )
    assert anomalies_df.collect() == [
        ("temperature", 10, "stuck", start, start + 11 * HOUR, 12, -3, -3)
    ]


@pytest.mark.parametrize("temperature_spread", [0, 5])
def test_driver_effects_match_regression_on_least_squares_residuals(
    table, temperature_spread
):
    rng = np.random.default_rng(3)
    times = [parse_datetime("2026-03-27") + n * HOUR for n in range(240)]
    weather_by_ts = {
        ts: make_weather_row(ts, 3.3 + temperature_spread * rng.normal())
        | {
            name: rng.uniform(0, 9) if rng.random() < 0.9 else None
            for name in INSTANTANEOUS_MEASURES
        }
        | {"precipitation_mm": rng.uniform(0, 9), "snowfall_cm": 0.0}
        for ts in times
        if rng.random() < 0.9
    }
    precipitation = {
        ts - HOUR: row["precipitation_mm"] for ts, row in weather_by_ts.items()
    }
    demand = {
        ts: 3000 + 20 * ts.hour + 7 * precipitation.get(ts, 0) + rng.normal()
        for ts in times
    }
    readings_df = current_readings(
        table("area_demand", [make_reading(*item) for item in demand.items()])
    )
    effects_df = driver_effects(
        readings_df, table("weather_hourly", [*weather_by_ts.values()])
    )
    actual = {row.driver: row[2:] for row in effects_df.collect()}

    for name in INSTANTANEOUS_MEASURES + ACCUMULATED_MEASURES:
        values = {
            ts: weather_by_ts.get(ts + HOUR * (name in ACCUMULATED_MEASURES), {}).get(
                name
            )
            for ts in weather_by_ts
        }
        valid_times = [ts for ts in weather_by_ts if values[ts] is not None]
        design = np.array(
            [
                [*np.eye(24)[ts.hour], weather_by_ts[ts]["temperature_c"]]
                for ts in valid_times
            ]
        )
        targets = np.array([[values[ts], demand[ts]] for ts in valid_times])
        x, y = (targets - design @ np.linalg.lstsq(design, targets)[0]).T
        expected_stats = (
            (np.corrcoef(x, y)[0, 1], x @ y / (x @ x)) if x.any() else (None, None)
        )
        assert actual[name] == pytest.approx((len(valid_times), *expected_stats))
    assert actual["precipitation_mm"][2] == pytest.approx(7, abs=0.1)
