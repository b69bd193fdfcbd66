"""Parser tests that inject one defect per synthetic file and check the validation result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.functions import col

from loadcurve.functions.text import split_cells, split_lines, to_number
from loadcurve.operators.gaps import retry_progress
from loadcurve.sources import daily, monthly, weather
from tests.samples import (
    MONTHLY_HEADER,
    Grid,
    make_capture,
    csv_bytes,
    daily_grid,
    half_hours,
    json_bytes,
    monthly_grid,
    weather_arrays,
)
from tests.support import (
    parse_datetime,
    parse_date,
    collect_rows,
    collect_sorted_values,
)

HEADER, FIRST, LAST = 2, 3, 50
DATE, START, DEMAND, RENEWABLE = 0, 2, 4, 6
TIMES = half_hours("2026-04-01", 4)


def make_edited_csv(grid: Grid, *edits: tuple[int, int, str]) -> bytes:
    for row_index, column_index, value in edits:
        grid[row_index][column_index] = value
    return csv_bytes(grid)


def check_reasons(
    parse: Callable, table: Callable, table_name: str, cases: list[tuple]
) -> list[dict]:
    """Parse each ``(expected reason, content)`` case, assert its reason and return the rows."""
    captures = [make_capture(i, content) for i, (_, content) in enumerate(cases)]
    parsed_rows = collect_rows(parse(table(table_name, captures)).orderBy("capture_id"))
    assert [row["reason"] for row in parsed_rows] == [reason for reason, _ in cases]
    return parsed_rows


def apply_column_function(spark, column_fn: Callable, texts: list) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_split_lines_splits_only_on_lf_or_crlf(spark):
    cases = {
        "": [],
        "\n": [""],
        "a\r\nb\n": ["a", "b"],
        "a\n\nb": ["a", "", "b"],
        None: None,
    }
    cases |= {"a\rb\r": ["a\rb\r"], "a\r\r\n": ["a\r"], "a b\x85": ["a b\x85"]}
    assert apply_column_function(spark, split_lines, list(cases)) == cases


def test_split_cells_handles_quoted_fields(spark):
    long_field = "x,y" * 50_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b",c': ["a,b", "c"],
        '"a""b",""': ['a"b', ""],
    }
    cases |= {
        'a"b, "c"': ['a"b', ' "c"'],
        '"open,end': ["open,end"],
        f'"{long_field}",1': [long_field, "1"],
    }
    assert apply_column_function(spark, split_cells, list(cases)) == cases


def test_to_number_accepts_only_ascii_decimals(spark):
    cases = {"12": 12.0, "-1.5": -1.5, "+.5": 0.5, "2.": 2.0, "1E3": 1000.0}
    cases |= dict.fromkeys(
        ["", "-", "NaN", "Infinity", "12d", "1,402", "0x1p3", "１２", "1\n"]
    )
    assert apply_column_function(spark, to_number, list(cases)) == cases


def test_daily_file_validation(table):
    valid_grid = daily_grid()
    cases = [
        ("ok", csv_bytes(valid_grid)),
        ("ok", csv_bytes([cells[::-1] for cells in valid_grid[HEADER:]], "\r\n")),
        ("ok", csv_bytes([[""]] * 7 + valid_grid + [[" ", "　"]])),
        (
            "ok",
            make_edited_csv(daily_grid(), (HEADER, DEMAND, "エリア総需要量（kWh）")),
        ),
        (
            "ok",
            make_edited_csv(
                daily_grid(), (FIRST, DEMAND, "750000"), (FIRST + 1, DEMAND, "3000000")
            ),
        ),
        ("encoding", None),
        ("encoding", csv_bytes(valid_grid) + b"\x81"),
        ("header", b""),
        ("header", csv_bytes([[""]] * 8 + valid_grid)),
        (
            "unit",
            make_edited_csv(daily_grid(), (HEADER, DEMAND, "エリア総需要量(kWh/h)")),
        ),
        ("unit", make_edited_csv(daily_grid(), (HEADER, DEMAND, "エリア総需要量"))),
        (
            "unit",
            make_edited_csv(daily_grid(), (HEADER, 5, valid_grid[HEADER][DEMAND])),
        ),
        ("unit", csv_bytes([cells[:RENEWABLE] for cells in valid_grid])),
        ("row", make_edited_csv(daily_grid(), (FIRST, DEMAND, "749999"))),
        ("row", make_edited_csv(daily_grid(), (FIRST, RENEWABLE, "-"))),
        ("row", make_edited_csv(daily_grid(), (FIRST, DATE, "20260431"))),
        (
            "row",
            make_edited_csv(
                daily_grid(), (FIRST, START, "24:00"), (FIRST + 1, DEMAND, "")
            ),
        ),
        ("pending", make_edited_csv(daily_grid(), (FIRST, DEMAND, " "))),
        ("count", csv_bytes(valid_grid[:FIRST] + valid_grid[FIRST + 1 :])),
        ("count", make_edited_csv(daily_grid(), (LAST, DEMAND, "1200000"))),
    ]
    for row in check_reasons(daily.parse, table, "daily_files", cases):
        assert row["verdict"] == {"ok": "ok", "pending": "retry"}.get(
            row["reason"], "halt"
        )
        assert len(row["rows"] or []) == (47 if row["verdict"] == "ok" else 0)


def test_missing_daily_file_is_retried_until_expiry(table):
    captures = [
        make_capture(
            1, b"", http_status=404, captured_at=parse_datetime("2026-05-02 23:59:59")
        ),
        make_capture(
            2, b"", http_status=404, captured_at=parse_datetime("2026-05-03 00:00")
        ),
        make_capture(3, csv_bytes(daily_grid()), http_status=503),
        make_capture(4, None, http_status=None),
    ]
    assert collect_sorted_values(
        daily.parse(table("daily_files", captures)), "capture_id", "verdict"
    ) == [
        (1, "retry"),
        (2, "skip"),
        (3, "retry"),
        (4, "retry"),
    ]


def test_reports_all_pending_periods(table):
    content = make_edited_csv(
        daily_grid(), (5, DEMAND, ""), (9, DEMAND, ""), (9, START, "")
    )
    row = daily.parse(table("daily_files", [make_capture(1, content)])).first()
    assert (row.pending_periods, row.measured_rows) == ("1:00,line 10", 45)


def test_daily_reader_converts_kwh_to_mw_and_blanks_to_null(table):
    content = make_edited_csv(
        daily_grid(), (FIRST, RENEWABLE, "90250"), (FIRST + 1, RENEWABLE, "")
    )
    demand_df = daily.read_demand(table("daily_files", [make_capture(1, content)]))
    assert collect_sorted_values(
        demand_df, "line_no", "ts", "demand_mw", "wind_solar_mw"
    )[:2] == [
        (4, parse_datetime("2026-05-01 00:00"), 2400.0, 180.5),
        (5, parse_datetime("2026-05-01 00:30"), 2400.0, None),
    ]


def test_demand_bounds_are_configurable(table):
    captures_df = table(
        "daily_files", [make_capture(1, csv_bytes(daily_grid(demand_mw=800)))]
    )
    assert daily.parse(captures_df).first().reason == "row"
    assert (
        daily.parse(captures_df, daily.Bounds(demand_mw=(500, 1000))).first().reason
        == "ok"
    )


def test_monthly_file_validation(table):
    valid_grid = monthly_grid(TIMES)
    cases = [
        ("ok", csv_bytes(valid_grid, "\r\n")),
        ("ok", csv_bytes([['"点検, 予定"', *cells[::-1]] for cells in valid_grid])),
        (
            "ok",
            make_edited_csv(
                monthly_grid(TIMES),
                (2, 0, " 2026/04/01"),
                (2, 1, "00:00　"),
                (2, 5, "-"),
            ),
        ),
        ("unavailable", None),
        ("encoding", b"\x81 " + csv_bytes(valid_grid)),
        ("columns", b""),
        ("columns", csv_bytes(valid_grid[1:])),
        ("timestamp", make_edited_csv(monthly_grid(TIMES), (2, 0, "2026-04-01"))),
        ("timestamp", make_edited_csv(monthly_grid(TIMES), (2, 1, "24:00"))),
        ("empty", csv_bytes(monthly_grid([]))),
        ("months", csv_bytes(monthly_grid(half_hours("2026-04-30 23:30", 2)))),
        ("values", make_edited_csv(monthly_grid(TIMES), (2, 3, ""))),
        ("values", make_edited_csv(monthly_grid(TIMES), (2, 2, "-1"))),
        ("duplicate", csv_bytes(monthly_grid(TIMES + TIMES[:1]))),
    ]
    for row in check_reasons(monthly.parse, table, "monthly_files", cases)[:3]:
        assert row["data_month"] == parse_date("2026-04-01")
        assert (row["row_count"], row["dropped_rows"]) == (4, 1)
        assert [(r["ts"], r["demand_mw"]) for r in row["rows"]] == [
            (ts, 3000) for ts in TIMES
        ]


def test_reports_each_missing_monthly_column(table):
    cases = [
        ("columns", make_edited_csv(monthly_grid(TIMES), (1, i, "x"))) for i in range(6)
    ]
    parsed_rows = check_reasons(monthly.parse, table, "monthly_files", cases)
    assert [row["missing_columns"] for row in parsed_rows] == MONTHLY_HEADER


def test_weather_file_validation(table):
    valid_arrays = weather_arrays(TIMES[:2])

    def make_payload(**overrides: object) -> bytes:
        return json_bytes(valid_arrays | overrides)

    cases = [
        ("ok", make_payload(cloud_cover=["x"])),
        (
            "ok",
            make_payload(
                time=["2026-04-01T00:30:59", "2026-04-01T00:00"], snowfall=[None, None]
            ),
        ),
        ("unavailable", None),
        ("json", make_payload()[:-1]),
        ("json", make_payload() + b"{}"),
        ("json", make_payload() + b",{}"),
        ("json", make_payload() + b',"extra":1'),
        ("json", b""),
        ("json", make_payload(snowfall=[0, float("nan")])),
        ("json", make_payload().replace(b"elevation", b"\xff")),
        ("hourly", b'{"error": true}'),
        ("hourly", b'{"hourly": [1]}'),
        ("hourly", b"null"),
        ("keys", make_payload(time=None, snowfall="[0, 0]")),
        ("lengths", make_payload(precipitation=[0.0])),
        ("empty", json_bytes(weather_arrays([]))),
        ("time", make_payload(time=["2026-04-01T00:00", "2026-04-31T00:00"])),
        ("time", make_payload(time=["2026-04-01T00:00", None])),
        ("values", make_payload(temperature_2m=[1.5, "2.5"])),
        ("values", make_payload(relative_humidity_2m=[100, 100.1])),
        ("duplicate", make_payload(time=["2026-04-01T00:00", "2026-04-01T00:00:30"])),
    ]
    parsed_rows = check_reasons(weather.parse, table, "weather_files", cases)
    assert {(row["first_ts"], row["last_ts"]) for row in parsed_rows[:2]} == {
        (TIMES[0], TIMES[1])
    }
    assert {row["missing_keys"] for row in parsed_rows} == {None, "time,snowfall"}


def test_monthly_file_without_header_reports_all_columns_missing(table):
    cases = [("columns", b""), ("columns", b"banner"), ("columns", b"banner\r\n")]
    parsed_rows = check_reasons(monthly.parse, table, "monthly_files", cases)
    assert {row["missing_columns"] for row in parsed_rows} == {
        ",".join(monthly.REQUIRED_COLUMNS)
    }


def test_cp932_accepts_windows_single_bytes_and_rejects_lone_lead_byte(table):
    content = csv_bytes(monthly_grid(TIMES))
    cases = [
        ("ok", bytes([byte, 32]) + content) for byte in (0x80, 0xA0, 0xFD, 0xFE, 0xFF)
    ]
    check_reasons(
        monthly.parse,
        table,
        "monthly_files",
        [*cases, ("encoding", b"\x81 " + content)],
    )


def test_retry_progress_compares_last_two_partial_captures(table):
    def make_attempt_csv(published_at: str | None, published_periods: int) -> bytes:
        grid = daily_grid()
        grid[1][1] = published_at or ""
        for cells in grid[FIRST + published_periods :]:
            cells[DEMAND] = ""
        return csv_bytes(grid if published_at else grid[HEADER:])

    cases = [
        ("stalled", [("10:00", 20), ("15:00", 30), ("15:00", 30), ("15:00", 30)]),
        ("republishing", [(None, 20), (None, 40)]),
        ("republishing", [("10:00", 20), ("10:00", 20), ("10:30", 20)]),
        ("unclear", [("10:00", 20), (None, 20)]),
        ("withdrawn", [("15:00", 30), ("10:00", 20)]),
        ("seen_once", [("10:00", 20)]),
        ("completed", [("10:00", 20), ("23:40", 47)]),
    ]
    captures = [
        make_capture(
            10 * series_id + index, make_attempt_csv(*attempt), series_id=series_id
        )
        for series_id, (_, attempts) in enumerate(cases)
        for index, attempt in enumerate(attempts)
    ]
    progress_df = retry_progress(daily.parse(table("daily_files", captures[::-1])))
    assert collect_sorted_values(progress_df, "series_id", "progress") == [
        *enumerate(status for status, _ in cases)
    ]
