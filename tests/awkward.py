"""Generate a small dataset of edge cases that the schemas allow but typical data rarely contains.

All data is synthetic, including the deliberately corrupted files.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from random import Random

from tests.samples import (
    HALF_HOUR,
    Grid,
    make_capture,
    csv_bytes,
    daily_grid,
    half_hours,
    json_bytes,
    monthly_grid,
    make_reading,
    weather_arrays,
    make_weather_row,
)
from tests.support import parse_datetime, parse_date

EDGE_CASE_CELLS = [
    *(
        "",
        " ",
        "　",
        '""',
        '" "',
        "-",
        "NaN",
        "12d",
        "0x10",
        "1_0",
        "１２",
        "Infinity",
        ".",
    ),
    *(
        "-1",
        "-0",
        "+1200000",
        "1.2e6",
        "1200000.",
        ".5",
        "750000",
        "3000000",
        "3000001",
        "1e",
    ),
    *(
        '"1,402"',
        '"1200000"',
        '"12""00"',
        '"120"0000',
        ' "1200000"',
        '"open',
        "\t1200000\r",
    ),
    *(
        "23:30",
        " 23:30",
        "24:00",
        "7:5",
        "07:60",
        "7:00:00",
        "20260230",
        "2026051",
        "00000101",
    ),
    *(
        "2026/4/31",
        "2026/04/01",
        "2026-04-01",
        "2026/5/1",
        "26/4/1",
        "DATE",
        "合計",
        "日付",
    ),
]
EDGE_CASE_COLUMN_NAMES = [
    *(
        "エリア総需要量（kWh）",
        "エリア総需要量( kWh ） ",
        "エリア総需要量(kWh/h)",
        "エリア総需要量( )",
    ),
    *(
        "エリア総需要量",
        " エリア総需要量(kWh)",
        "エリア総需要量(kWh)速報",
        "エリア総需要量(KWH)",
    ),
    *(
        "エリア風力・太陽光発電量(速報)(kWh)",
        " 日付",
        '"時間帯_自"',
        " 合計　",
        "エリア需要",
        "",
    ),
]
EDGE_CASE_JSON_VALUES = [
    *(None, "12", "n/a", True, [1], {"a": 1}, -0.1, 100, 100.5, 1e3, 10**30),
    *(
        "2026-04-01T00:00:59",
        "2026-04-01T00:15",
        "2026-04-01T24:00",
        "2026-02-30T00:00",
    ),
    *("2026-04-01 00:00", "2026-04-01T00:00Z", "2026-04-01T00:00:60", "2026-4-1T0:00"),
]


def _synthetic_temperature(ts: dt.datetime) -> float:
    return round(14 * math.sin(ts.toordinal() * 1.7) + 12 - abs(ts.hour - 13) / 2, 1)


def _generate_demand_rows(rng: Random) -> list[dict]:
    def simulate_demand(ts: dt.datetime) -> float:
        expected_mw = (
            3700
            - 60 * abs(ts.hour - 13)
            - 6 * _synthetic_temperature(ts)
            - 150 * (ts.weekday() > 4)
        )
        return (
            round(expected_mw + rng.gauss(0, 40), 1)
            * rng.choices([1, 0, 1.5], [200, 1, 1])[0]
        )

    def make_series(
        series_id: int,
        area_id: int,
        timestamps: list,
        demand_fn,
        source: str = "monthly",
    ) -> list:
        ids = {"series_id": series_id, "area_id": area_id}
        return [make_reading(ts, demand_fn(ts), source, **ids) for ts in timestamps]

    def sample(timestamps: list, fraction: float) -> list:
        return [ts for ts in timestamps if rng.random() < fraction]

    april_times, daily_times = half_hours("2026-04-13", 48 * 18), half_hours(
        "2026-04-27", 48 * 10
    )
    daily_times = [ts for ts in daily_times if f"{ts:%H:%M}" != "23:30" and ts.day != 3]
    unaligned_times = [
        ts + dt.timedelta(seconds=s) for ts in april_times[:150] for s in (0, 20, 900)
    ]
    rows = [
        *make_series(1, 10, sample(april_times, 0.995), simulate_demand),
        *make_series(1, 10, daily_times, simulate_demand, "daily"),
        # The two feeds report different area IDs for the same series.
        *make_series(2, 10, sample(april_times, 0.7), simulate_demand),
        *make_series(2, 11, sample(april_times, 0.7), simulate_demand, "daily"),
        *make_series(3, 11, sample(unaligned_times, 0.8), simulate_demand),
        *make_series(3, 11, sample(unaligned_times, 0.3), simulate_demand, "daily"),
        # Constant demand, all-zero demand, constant temperature, and an area with no weather data.
        *make_series(4, 10, april_times, lambda _: 3300.1),
        *make_series(5, 13, april_times[:200], lambda _: 0.0),
        *make_series(6, 12, april_times, simulate_demand),
        *make_series(7, 99, daily_times[:1], simulate_demand, "daily"),
        # A year boundary, a long gap, and a date with a DST transition in some time zones.
        *make_series(
            8,
            10,
            half_hours("2025-12-31", 96),
            lambda ts: simulate_demand(ts) // 250 * 250,
        ),
        *make_series(
            8,
            10,
            half_hours("2026-03-08", 48) + half_hours("2026-03-31", 47),
            simulate_demand,
            "daily",
        ),
        *make_series(8, 10, half_hours("2026-04-01", 49), simulate_demand),
    ]
    for row in rows:
        for column in ("wind_solar_mw", "supply_total_mw"):
            row[column] = rng.choices([row.get(column), None, 51.25], [20, 1, 1])[0]
    rng.shuffle(rows)
    return rows


def _generate_weather_rows(rng: Random) -> list[dict]:
    spans = [("2025-12-31", 96), ("2026-03-08", 48), ("2026-03-30", 48 * 34)]
    hours = [ts for span in spans for ts in half_hours(*span)[::2]]
    rows = [make_weather_row(ts, 0.1, 12) for ts in hours]
    rows += [
        make_weather_row(ts + HALF_HOUR, -0.1, 11) for ts in hours if rng.random() < 0.1
    ]
    for area_id in (10, 11, 13):
        for ts in hours:
            is_null = rng.random() < 0.03 or (area_id, ts.day) == (11, 20)
            if rng.random() < 0.98 and (area_id, ts.day) != (11, 15):
                rows.append(
                    make_weather_row(
                        ts, None if is_null else _synthetic_temperature(ts), area_id
                    )
                )
    return [
        row | {"wind_speed_kmh": i % 23 * 0.7 if i % 9 else None}
        for i, row in enumerate(rows)
    ]


def _generate_malformed_csv(rng: Random, grid: Grid, header_index: int) -> bytes | None:
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        index, header = rng.randrange(header_index + 1, len(grid)), grid[header_index]
        match rng.randrange(12):
            case 0:
                header[rng.randrange(len(header))] = rng.choice(EDGE_CASE_COLUMN_NAMES)
            case 1:
                header.append(rng.choice(EDGE_CASE_COLUMN_NAMES))
            case 2:
                grid[index] = grid[index][: rng.randrange(1, 7)]
            case 3:
                grid.insert(
                    index, rng.choice([[""], [" "], ["", '""'], [*grid[index]]])
                )
            case 4:
                grid[index][:3] = rng.choice(grid[header_index + 1 :])[:3]
            case 5:
                grid[header_index:] = [cells[::-1] for cells in grid[header_index:]]
            case 6:
                template = rng.choice(['"{}"', " {}　"])
                grid[index - 1 :] = [
                    [template.format(c) for c in cells] for cells in grid[index - 1 :]
                ]
            case _:
                grid[index][rng.randrange(len(grid[index]))] = rng.choice(
                    EDGE_CASE_CELLS
                )
    if rng.random() < 0.1:
        grid[:header_index] = [[rng.choice([" 注記①　", ""])]] * rng.choice(
            [0, 1, 9, 10]
        )
    data = csv_bytes(grid, rng.choice(["\n", "\r\n"]))
    lines = data.splitlines(keepends=True)
    variants = [
        None,
        b"",
        b"\n",
        data + b"\x81",
        data[:-1],
        data[: rng.randrange(len(data))],
    ]
    variants += [
        data.decode("cp932").encode(),
        b"\x81 " + data,
        b"".join(lines[: header_index + 1]),
    ]
    return rng.choice(variants) if rng.random() < 0.15 else data


def _random_capture_time(rng: Random, day: dt.date) -> dt.datetime:
    """Pick from a small set of timestamps so that captures tie on capture time."""
    return parse_datetime(f"{day} 23:59") + dt.timedelta(days=rng.randrange(4))


def _generate_daily_files(rng: Random) -> list[dict]:
    files = []
    for capture_id in rng.sample(range(1000), 300):
        day = parse_date("2026-04-28") + dt.timedelta(days=rng.randrange(10))
        grid = daily_grid(str(day - dt.timedelta(days=rng.random() < 0.05)))
        for cells in grid[3:-1]:
            cells[4] = str(rng.randrange(1_200_000, 1_900_000))
        files.append(
            make_capture(
                capture_id,
                _generate_malformed_csv(rng, grid, 2),
                series_id=rng.randrange(1, 16),
                area_id=rng.choice([10, 11]),
                file_date=day,
                captured_at=_random_capture_time(rng, day),
                http_status=rng.choices([200, 404, 503, None], [20, 2, 1, 1])[0],
            )
        )
    return files


def _generate_monthly_files(rng: Random) -> list[dict]:
    files = []
    start_dates = ["2025-12-31", "2026-01-01", "2026-03-08", "2026-04-13", "2026-04-30"]
    for capture_id in rng.sample(range(1000), 200):
        start = rng.choice(start_dates)
        grid = monthly_grid(rng.sample(half_hours(start, rng.choice([12, 12, 50])), 8))
        curtailment_columns = ["太陽光出力制御量", "風力出力制御量", "火力出力制御量"][
            : rng.randrange(4)
        ]
        grid[1] += curtailment_columns
        for cells in grid[2:-1]:
            cells[2:] = rng.choice([["3300.1", "30", "20", "3300.1"], cells[2:]])
            cells[2] = rng.choice([cells[2], str(rng.randrange(2000, 4000))])
            cells += [rng.choice(["0", "1.5", "", "-"]) for _ in curtailment_columns]
        requested_month = parse_date(
            start if rng.random() < 0.9 else rng.choice(start_dates)
        ).replace(day=1)
        files.append(
            make_capture(
                capture_id,
                _generate_malformed_csv(rng, grid, 1),
                series_id=rng.choice([1, 4, 8, *range(1, 40)]),
                area_id=rng.choice([10, 11]),
                file_month=requested_month,
                captured_at=_random_capture_time(rng, parse_date("2026-05-01")),
            )
        )
    return files


def _generate_malformed_json(rng: Random, arrays: dict[str, list]) -> bytes | None:
    key = rng.choice(["time", "relative_humidity_2m", *arrays])
    match rng.randrange(12):
        case 0:
            arrays[key.upper()] = arrays.pop(key)
        case 1:
            arrays[key] = rng.choice(
                [None, "[]", {}, 5, [], arrays[key][1:], [None] * 6]
            )
        case 2:
            arrays = {
                name: arrays[name] * rng.choice([0, 2, 2, 2, 2, 2]) for name in arrays
            }
        case 3 | 4 | 5:
            arrays[key][0] = rng.choice(EDGE_CASE_JSON_VALUES)
    data = json_bytes(arrays)
    variants = [
        None,
        b"",
        b"null",
        b"[]",
        b'"text"',
        b'{"hourly":[]}',
        b'{"hourly":{}}',
        b"{}",
    ]
    variants += [data[:-1], data + b"}", data + data, data + b" \n", b"[" + data + b"]"]
    variants += [
        b"\xef\xbb\xbf" + data,
        data.replace(b'"', b"'"),
        data.replace(b"12,", b"NaN,"),
    ]
    variants += [
        data.replace(b"elevation", b"\xff"),
        data.replace(b"12,", b'1,"elevation":2,', 1),
    ]
    variants += [json.dumps({"hourly": arrays}, indent=2).encode()]
    variants += [json_bytes(dict.fromkeys(arrays, []))]
    return rng.choice(variants) if rng.random() < 0.3 else data


def _generate_weather_files(rng: Random) -> list[dict]:
    files = []
    for capture_id in rng.sample(range(1000), 250):
        start = rng.choice(
            ["2025-12-31", "2026-03-08", "2026-04-13", "2026-04-30", "2026-05-02"]
        )
        timestamps = half_hours(start, rng.choice([16, 60, 120]))[
            :: rng.choice([1, 2, 2])
        ]
        arrays = weather_arrays(rng.sample(timestamps, len(timestamps) * 3 // 4))
        arrays["temperature_2m"] = [
            rng.randrange(-50, 250) / 10 for _ in arrays["time"]
        ]
        content = _generate_malformed_json(rng, arrays)
        captured_at = _random_capture_time(rng, parse_date("2026-05-04"))
        area_id = rng.choice([10, 10, 11, *range(12, 20)])
        files.append(
            make_capture(capture_id, content, area_id=area_id, captured_at=captured_at)
        )
    return files


def _generate_batches(rng: Random) -> list[dict]:
    overrides = [
        *({"ts": None}, {"source": None}, {"source": "Daily"}, {"source": "daily"}),
        {"series_id": 77},
        *({"demand_mw": value} for value in (None, math.nan, -1.0, -0.0)),
        *({"wind_solar_mw": value} for value in (None, math.nan, 50.04, 50.06, -1.0)),
        *({"solar_mw": -1.0}, {"supply_total_mw": math.nan}, {"write_mode": "merge"}),
    ]
    rows = []
    for batch_id in range(-20, 230):
        mode = rng.choices(
            ["merge", "replace_day", "replace_month", "Merge"], [12, 6, 2, 1]
        )[0]
        source, series_id = rng.choice(["daily", "monthly"]), rng.choice(
            [1, 2, 4, 8, 50]
        )
        start = rng.choice(["2025-12-31 21:00", "2026-04-29 21:00", "2026-04-30 21:00"])
        batch_rows = [
            make_reading(
                ts,
                float(rng.randrange(4000)),
                source,
                series_id=series_id,
                area_id=batch_id,
            )
            | {"batch_id": batch_id, "line_no": line_no, "write_mode": mode}
            for line_no, ts in enumerate(
                rng.choices(half_hours(start, 7), k=rng.randrange(1, 4))
            )
        ]
        if rng.random() < 0.3:
            rng.choice(batch_rows).update(rng.choice(overrides))
        rows += batch_rows + batch_rows[: rng.randrange(2)]
    rng.shuffle(rows)
    return rows


def _generate_legacy_rows() -> list[dict]:
    overrides = [
        {},
        {"solar_mw": None},
        {"wind_mw": -1.0},
        {"demand_mw": -1.0},
        {"source": "Monthly"},
    ]
    overrides += [
        {"supply_total_mw": -1.0},
        {"source": "daily"},
        {"source": "daily", "wind_mw": -1.0},
    ]
    return [
        make_reading(ts, 2500.0, series_id=series_id) | (override if ts.hour else {})
        for series_id, override in enumerate(overrides)
        for ts in half_hours("2026-03-31 23:30", 3)
    ]


def _generate_ack_requests(rng: Random) -> list[dict]:
    requests = []
    sources = ["daily", "monthly", "Daily", " daily", None]
    for request_id in rng.sample(range(1000), 200):
        day = parse_date("2026-05-01") + dt.timedelta(days=rng.randrange(8))
        requests.append(
            {
                "request_id": request_id,
                "series_id": rng.choice([1, 2, 3, 4, 9, 77]),
                "gap_date": rng.choices([day, None], [20, 1])[0],
                "source": rng.choices(sources, [20, 1, 1, 1, 1])[0],
                "acked_at": _random_capture_time(rng, day),
            }
        )
    return requests


def _generate_plants(rng: Random) -> list[dict]:
    return [
        {
            "plant_id": plant_id,
            "plant_name": rng.choice(
                ["Tama", "tama", " Tama", "Ｔama", "Ťama", "", "%"]
            ),
            "plant_type": rng.choice(["hydro", "Hydro", "hydro ", "", "水力"]),
            "capacity_mw": rng.choice([None, 500.0, 500.5, 900.0, 0.0]),
            "prefecture_id": rng.choice([None, 1, 2, 99]),
        }
        for plant_id in rng.sample(range(1000), 50)
    ]


def _generate_plant_files(rng: Random) -> list[dict]:
    capacities = ["500", "501", " +0700　", "-5", "7.0", "", "x", "７００", "1,2"]
    capacities += ["2147483647", "2147483648", "-2147483648", "0" * 30 + "600"]

    def generate_line() -> str:
        name = rng.choice(["Tama", "", '"Ko', " a\rb ", "\\", "水"])
        fields = [name, rng.choice(["wind", "Wind", ""]), rng.choice(capacities)]
        return ",".join(fields[: rng.choices([3, 2, 0], [10, 1, 1])[0]])

    contents = [None, "", "\n", "\n\n", "name,type,capacity", "a,b,600\na,b,600\r"]
    for line_end in ["\n", "\r\n"] * 5:
        contents.append(
            line_end.join(generate_line() for _ in range(12))
            + rng.choice(["", line_end])
        )
    return [
        {"file_id": i, "content": text}
        for i, text in enumerate(contents + contents[-1:])
    ]


def _generate_invalid_demand_rows() -> list[dict]:
    overrides = [
        {"ts": None},
        {"source": None},
        {"demand_mw": math.nan},
        {"wind_mw": -1.0},
        {},
    ]
    return [make_reading("2026-04-13", 1.0) | override for override in overrides]


def _generate_invalid_weather_rows() -> list[dict]:
    overrides = [
        {"ts": None},
        *({"relative_humidity_pct": x} for x in (100.0, 100.5, math.nan)),
    ]
    return [make_weather_row("2026-04-13", 1.0) | override for override in overrides]


def _generate_new_year_curtailment() -> list[dict]:
    """Generate a curtailment event that spans two monthly files and overlaps battery charging."""
    files = []
    for capture_id, start in enumerate(["2025-12-31 22:30", "2026-01-01"], 1000):
        grid = monthly_grid(half_hours(start, 3))
        grid[1] += ["風力出力制御量", "蓄電池"]
        for cells, battery_mw in zip(grid[2:], ["-4", "2.5", ""]):
            cells += ["7", battery_mw]
        files.append(make_capture(capture_id, csv_bytes(grid), series_id=50))
    return files


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    capture_starts = {
        1: "2026-04-26",
        2: "2026-04-29",
        3: None,
        4: "2026-05-07",
        5: "2026-05-08",
    }
    capture_starts |= {6: "2026-06-01", 9: "2026-05-02", 60: "2026-04-30"}
    return {
        "demand_series": [
            {
                "series_id": series_id,
                "area_id": 10,
                "capture_start": start and parse_date(start),
            }
            for series_id, start in capture_starts.items()
        ],
        "area_demand": _generate_demand_rows(rng),
        "weather_hourly": _generate_weather_rows(rng),
        "daily_files": _generate_daily_files(rng),
        "monthly_files": _generate_monthly_files(rng)
        + _generate_new_year_curtailment(),
        "weather_files": _generate_weather_files(rng),
        "demand_batches": _generate_batches(rng),
        "legacy_demand": _generate_legacy_rows(),
        "ack_requests": _generate_ack_requests(rng),
        "prefectures": [
            {"prefecture_id": i, "prefecture_name": "Kita", "region_name": "North"}
            for i in (1, 2, 3)
        ],
        "power_plants": _generate_plants(rng),
        "plant_files": _generate_plant_files(rng),
        "daily_polls": [
            c | {"capture_id": 1000 + c["capture_id"]}
            for c in _generate_daily_files(rng)
        ],
        "unchecked_demand": _generate_invalid_demand_rows(),
        "unchecked_weather": _generate_invalid_weather_rows(),
    }
