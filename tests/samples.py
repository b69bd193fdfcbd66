"""Builders for small test input rows and files. All data is synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable

from tests.support import parse_datetime, parse_date

HALF_HOUR = dt.timedelta(minutes=30)

DAILY_HEADER = [
    "日付",
    "時間コマ",
    "時間帯_自",
    "時間帯_至",
    "エリア総需要量(kWh)",
    "エリア総発電量(kWh)",
    "エリア風力・太陽光発電量(kWh)",
]
MONTHLY_HEADER = [
    "DATE",
    "TIME",
    "エリア需要",
    "太陽光発電実績",
    "風力発電実績",
    "合計",
]

Grid = list[list[str]]


def half_hours(start: str, count: int) -> list[dt.datetime]:
    return [parse_datetime(start) + i * HALF_HOUR for i in range(count)]


def csv_bytes(grid: Grid, line_terminator: str = "\n") -> bytes:
    return "".join(",".join(cells) + line_terminator for cells in grid).encode("cp932")


def daily_grid(day: str = "2026-05-01", demand_mw: float = 2400) -> Grid:
    """Build valid daily CSV rows: two preamble lines, the header, 47 periods and a blank period."""
    date_str = day.replace("-", "")
    grid = [["更新日", "更新時間"], [date_str, "23:40:00"], list(DAILY_HEADER)]
    for period in range(48):
        times = [f"{p // 2}:{p % 2 * 30:02d}" for p in (period, period + 1)]
        measurements = (
            [f"{demand_mw * 500:.0f}", "1500000", "110000"] if period < 47 else [""] * 3
        )
        grid.append([date_str, str(period + 1), *times, *measurements])
    return grid


def monthly_grid(timestamps: Iterable[dt.datetime], demand_mw: float = 3000) -> Grid:
    """Build valid monthly CSV rows: a preamble line, the header, the periods and a blank row."""
    values = [str(demand_mw), "40", "2.5", "3001"]
    periods = [
        [f"{ts.year}/{ts.month}/{ts.day}", f"{ts.hour}:{ts:%M}", *values]
        for ts in timestamps
    ]
    return [
        ["単位[MW平均]"],
        list(MONTHLY_HEADER),
        *periods,
        [""] * len(MONTHLY_HEADER),
    ]


def weather_arrays(
    timestamps: Iterable[dt.datetime], temperature_c: float = 5.0
) -> dict[str, list]:
    iso_times = [f"{ts:%Y-%m-%dT%H:%M}" for ts in timestamps]
    values = {
        "temperature_2m": temperature_c,
        "relative_humidity_2m": 60,
        "wind_speed_10m": 12.5,
        "precipitation": 0.2,
        "snowfall": 0,
    }
    return {
        "time": iso_times,
        **{key: [value] * len(iso_times) for key, value in values.items()},
    }


def json_bytes(arrays: dict[str, object]) -> bytes:
    return json.dumps({"elevation": 12, "hourly": arrays}).encode()


def make_capture(capture_id: int, content: bytes | None, **columns: object) -> dict:
    """Build a capture row for any feed. By default, ``captured_at`` increases with the ID."""
    return {
        "capture_id": capture_id,
        "series_id": 1,
        "area_id": 10,
        "file_date": parse_date("2026-05-01"),
        "file_month": parse_date("2026-04-01"),
        "captured_at": parse_datetime("2026-05-02 01:00")
        + dt.timedelta(seconds=capture_id),
        "http_status": 200,
        "content": content,
        **columns,
    }


def make_reading(
    ts: str | dt.datetime, demand_mw: float, source: str = "monthly", **columns
) -> dict:
    """Build a demand table row that passes the table's validation rules."""
    supply_breakdown = {"solar_mw": 30.0, "wind_mw": 20.0, "supply_total_mw": demand_mw}
    return {
        "series_id": 1,
        "area_id": 10,
        "ts": parse_datetime(ts) if isinstance(ts, str) else ts,
        "source": source,
        "demand_mw": demand_mw,
        "wind_solar_mw": 50.0,
        **(supply_breakdown if source == "monthly" else {}),
        **columns,
    }


def make_weather_row(
    ts: str | dt.datetime, temperature_c: float | None, area_id: int = 10
) -> dict:
    ts = parse_datetime(ts) if isinstance(ts, str) else ts
    return {"area_id": area_id, "ts": ts, "temperature_c": temperature_c}
