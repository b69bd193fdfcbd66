"""Operator unit tests with custom parameters and small, hand-verifiable inputs."""

from __future__ import annotations

import pytest

from loadcurve.functions.times import TUESDAY, period_bounds
from loadcurve.operators import (
    alignment,
    constraints,
    correlation,
    gaps,
    peaks,
    profiles,
    ramps,
)
from loadcurve.operators.precedence import (
    current_readings,
    day_slice,
    publish_current_view,
)
from loadcurve.operators.registry import plants_by_prefix, plants_over_capacity
from loadcurve.operators.writes import replace_days, replace_months
from loadcurve.schemas import DEMAND_KEY, DEMAND_MEASURES
from loadcurve.sources import daily
from tests.samples import (
    make_capture,
    csv_bytes,
    daily_grid,
    half_hours,
    make_reading,
    make_weather_row,
)
from tests.support import parse_datetime, parse_date, collect_sorted_values


@pytest.fixture
def current(table):
    return lambda rows: current_readings(table("area_demand", rows))


def test_current_view_takes_all_columns_from_corrected_row(spark, table):
    rows = [
        make_reading("2026-04-01 00:00", 1.0, "daily"),
        make_reading("2026-04-01 00:00", 2.0, wind_solar_mw=None),
        make_reading("2026-04-01 00:30", 3.0, "daily"),
    ]
    publish_current_view(table("area_demand", rows))
    view_df = spark.sql("SELECT * FROM area_demand_current")
    assert collect_sorted_values(view_df, "demand_mw", "wind_solar_mw") == [
        (2, None),
        (3, 50),
    ]


def test_day_slice_filters_by_day_month_or_year(current):
    timestamps = ["2025-11-30 23:30", "2025-12-01", "2025-12-31 23:30", "2026-01-01"]
    readings_df = current([make_reading(ts, 1.0) for ts in timestamps])
    counts = [
        day_slice(readings_df, period).count()
        for period in ("2025-12-31", "2025-12", "2025")
    ]
    assert counts == [1, 2, 3]
    assert period_bounds("2024-02") == (
        parse_date("2024-02-01"),
        parse_date("2024-02-29"),
    )
    with pytest.raises(ValueError, match="not a period"):
        period_bounds("April")


def test_missing_weather_hour_leaves_two_readings_unmatched(current, table):
    timestamps = half_hours("2026-04-01", 6)
    readings_df = current([make_reading(ts, 1.0) for ts in timestamps])
    weather_df = table(
        "weather_hourly",
        [make_weather_row(timestamps[0], 4.0), make_weather_row(timestamps[4], None)],
    )
    assert collect_sorted_values(
        alignment.unmatched_periods(readings_df, weather_df), "ts"
    ) == [*zip(timestamps[2:4])]
    assert tuple(alignment.join_coverage(readings_df, weather_df).first()) == (
        1,
        6,
        4,
        2,
    )


def test_thresholds_are_exclusive_and_appear_in_column_names(current):
    rows = [
        make_reading(ts, mw)
        for ts, mw in zip(half_hours("2026-04-07", 2), (10.0, 10.1))
    ]
    result = profiles.same_weekday_thresholds(current(rows), TUESDAY, [9.5, 10]).first()
    assert (result.periods_over_9_5, result.periods_over_10, result.avg_mw) == (
        2,
        1,
        10.1,
    )


def test_daily_peaks_keeps_ties(current):
    rows = [
        make_reading(ts, mw)
        for ts, mw in zip(half_hours("2026-04-05 09:00", 3), (7.0, 5.0, 7.0))
    ]
    actual = collect_sorted_values(peaks.daily_peaks(current(rows)), "dow", "peak_time")
    assert actual == [(0, "09:00"), (0, "10:00")]


def test_ramps_do_not_cross_hour_boundaries(current):
    demand_by_time = {"00:00": 10, "00:15": 99, "00:30": 7, "01:00": 50, "02:30": 1}
    rows = [
        make_reading(f"2026-04-01 {time}", float(mw))
        for time, mw in demand_by_time.items()
    ]
    actual = collect_sorted_values(
        ramps.intra_hour_ramps(current(rows)), "half_hour", "ramp_mw"
    )
    assert actual == [(parse_datetime("2026-04-01 00:30"), -3)]


@pytest.mark.parametrize("base_mw", [3000, 1e9])
def test_detects_simpsons_paradox_at_any_demand_magnitude(current, table, base_mw):
    # Temperature and demand both rise through the day, but at a given hour a warmer day has
    # lower demand.
    timestamps = half_hours("2026-04-01", 48 * 3)
    readings_df = current(
        [make_reading(ts, base_mw + 50.0 * ts.hour - 10 * ts.day) for ts in timestamps]
    )
    weather_df = table(
        "weather_hourly",
        [make_weather_row(ts, ts.hour + ts.day / 2) for ts in timestamps[::2]],
    )
    results = correlation.sign_reversal_check(readings_df, weather_df).collect()
    assert len(results) == 3
    for row in results:
        assert row.pooled_r > 0.99 and row.reversal
        assert (row.negative_hours, row.min_r, row.max_r, row.sign_test_p) == (
            24,
            -1,
            -1,
            2**-24,
        )


def test_gap_is_expected_only_for_last_period_of_daily_source_day(table):
    rows = [
        make_reading("2026-04-30 23:00", 1.0, "daily"),
        make_reading("2026-05-01 00:00", 1.0, "daily"),
        make_reading("2026-07-01 23:00", 1.0, "daily"),
        make_reading("2026-07-01 23:00", 1.0),
        make_reading("2026-07-02 00:00", 1.0),
    ]
    gaps_df = gaps.missing_period_runs(table("area_demand", rows))
    actual = [
        row[1:]
        for row in collect_sorted_values(
            gaps_df, "gap_start", "missing_periods", "expected"
        )
    ]
    assert actual == [(1, True), (61 * 48 + 45, False), (1, False)]


@pytest.mark.parametrize(
    ("replace", "left"), [(replace_days, [2, 3, 4]), (replace_months, [3, 4])]
)
def test_reload_overwrites_only_matching_source_and_period(table, replace, left):
    existing_rows = [
        make_reading("2026-04-30 23:30", 1.0),
        make_reading("2026-04-29", 2.0),
        make_reading("2026-05-01", 3.0),
        make_reading("2026-04-30", 4.0, "daily"),
    ]
    batch_df = table("area_demand", [make_reading("2026-04-30", 9.0)])
    reloaded_df = replace(
        replace(table("area_demand", existing_rows), batch_df), batch_df
    )
    assert collect_sorted_values(reloaded_df, "demand_mw") == [*zip([*left, 9])]


def test_audit_counts_invalid_rows_and_duplicate_keys(table):
    rows = [make_reading("2026-04-01", mw) for mw in (1.0, 2.0, -3.0)]
    demand_df = table("area_demand", rows)
    audit_df = constraints.audit_table(
        demand_df, DEMAND_KEY, DEMAND_MEASURES, constraints.demand_violations()
    )
    actual = collect_sorted_values(audit_df.where("breaches > 0"), "rule", "breaches")
    assert actual == [("bad_demand", 1), ("repeated_key", 2)]


def test_retry_progress_uses_publisher_timestamp(table):
    def make_partial_csv(published_at: str) -> bytes:
        grid = daily_grid()
        grid[1], grid[40][4] = [published_at], ""
        return csv_bytes(grid)

    first_attempt = make_partial_csv("20:00")
    retries_by_series = {
        1: [csv_bytes(daily_grid())],
        2: [make_partial_csv("21:00")],
        3: [first_attempt],
        4: [],
    }
    attempts = [
        make_capture(10 * series_id + i, content, series_id=series_id)
        for series_id, retries in retries_by_series.items()
        for i, content in enumerate([first_attempt, *retries])
    ]
    progress_df = gaps.retry_progress(daily.parse(table("daily_files", attempts)))
    actual = [
        progress
        for _, progress in collect_sorted_values(progress_df, "series_id", "progress")
    ]
    assert actual == ["completed", "republishing", "stalled", "seen_once"]


def test_filters_plants_by_prefix_and_capacity(table):
    capacity_by_name = {"Ko_1": 600.0, "kO_2": 900.0, "Kox": 500.0, "Ｋo_3": None}
    rows = [
        {"plant_name": name, "capacity_mw": mw} for name, mw in capacity_by_name.items()
    ]
    plants_df = table("power_plants", rows)
    assert collect_sorted_values(plants_by_prefix(plants_df, "ko_"), "plant_name") == [
        ("Ko_1",),
        ("kO_2",),
    ]
    assert [
        row.capacity_mw for row in plants_over_capacity(plants_df, 500).collect()
    ] == [900, 600]
