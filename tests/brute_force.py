"""Brute-force reference implementations of the file queries, processed sequentially in Python.

Each function named after a query takes all tables as lists of dicts and yields the expected rows.
"""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import json
import re
import statistics
from collections.abc import Iterable, Iterator
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

from loadcurve.plans.defaults import REPORT_DATE
from loadcurve.schemas import DEMAND_COLUMNS, DEMAND_MEASURES
from loadcurve.sources import daily, monthly, weather
from tests.samples import HALF_HOUR
from tests.support import group_rows_by

Tables = dict[str, list[dict]]
Rows = Iterator[dict]

DAY = dt.timedelta(days=1)
VERDICTS = {"ok": "ok", "expired": "skip", "unavailable": "skip"}
VERDICTS |= dict.fromkeys(["unpublished", "http", "pending"], "retry")


def _select_columns(row: dict, columns: str) -> dict:
    return {name: row.get(name) for name in columns.split()}


def _first_matching_status(**conditions: object) -> str:
    return next((status for status, matches in conditions.items() if matches), "ok")


def _outcome_for_reason(reason: str) -> dict:
    return {"verdict": VERDICTS.get(reason, "halt"), "reason": reason}


def _sort_captures(captures: list[dict]) -> list[dict]:
    return sorted(captures, key=lambda c: (c["captured_at"], c["capture_id"]))


def _decode_lines(content: bytes | None, encoding: str = "cp932") -> list[str] | None:
    try:
        lines = re.split(r"\r?\n", content.decode(encoding))
    except (UnicodeDecodeError, AttributeError):
        return None
    return lines if lines[-1] else lines[:-1]


def _parse_csv_line(line: str) -> list[str]:
    """Split a CSV line into cells, masking lone carriage returns that csv treats as line ends."""
    cells = next(csv.reader([line.replace("\r", "￿")]))
    return [cell.replace("￿", "\r") for cell in cells]


def _parse_number(text: str) -> float | None:
    try:
        return float(text) if set(text) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def _parse_timestamp(text: object, pattern: str) -> dt.datetime | None:
    try:
        parts = re.fullmatch(pattern, text, re.ASCII).groups("0")
        return dt.datetime(*map(int, parts)).replace(second=0)
    except (TypeError, AttributeError, ValueError):
        return None


def _month_start(ts: dt.date) -> dt.date:
    return dt.date(ts.year, ts.month, 1)


def _round_half_up(value: float, digits: int) -> float:
    return float(
        Decimal(f"{value:.9f}").quantize(Decimal(10) ** -digits, ROUND_HALF_UP)
    )


def _find_measure_column(header: list[str], prefix: str) -> dict:
    matches = [i for i, name in enumerate(header, 1) if name.startswith(prefix)]
    column_no = unit = None
    if len(matches) == 1:
        column_no = matches[0]
        name = header[column_no - 1].strip().translate(str.maketrans("（）", "()"))
        if name.endswith(")") and "(" in name:
            unit = name[:-1].rpartition("(")[2].strip() or None
    status = _first_matching_status(
        absent=not matches, ambiguous=len(matches) > 1, wrong_unit=unit != "kWh"
    )
    return {
        "matches": len(matches),
        "column_no": column_no,
        "unit": unit,
        "status": status,
    }


def _parse_daily_period(date: str, start: str, demand: str, renewable: str) -> dict:
    null_fields = {"ts": None, "demand_mw": None, "wind_solar_mw": None}
    if not demand:
        return null_fields | {
            "status": "expected_blank" if start == "23:30" else "pending"
        }
    ts = _parse_timestamp(f"{date} {start}", r"(\d{4})(\d\d)(\d\d) (\d\d?):(\d\d?)")
    demand_kwh = _parse_number(demand)
    renewable_kwh = _parse_number(renewable or "0")
    if None in (ts, demand_kwh, renewable_kwh):
        return null_fields | {"status": "unparseable"}
    in_range = 750_000 <= demand_kwh <= 3_000_000 and 0 <= renewable_kwh <= 1_500_000
    return {
        "status": "ok" if in_range else "out_of_range",
        "ts": ts,
        "demand_mw": demand_kwh / 500,
        "wind_solar_mw": renewable_kwh / 500 if renewable else None,
    }


def _parse_daily_file(capture: dict) -> SimpleNamespace:
    http_status = capture["http_status"]
    lines = _decode_lines(capture["content"]) if http_status == 200 else None
    file = SimpleNamespace(
        lines=lines, header_line=None, stamp=None, columns={}, periods=[]
    )
    for line_no, cells in enumerate(map(_parse_csv_line, lines or []), 1):
        if file.header_line is None:
            columns = {
                k: _find_measure_column(cells, p)
                for k, p in daily.MEASURE_PREFIXES.items()
            }
            if (
                line_no <= 10
                and {"日付", "時間帯_自"} <= {*cells}
                and columns["demand"]["matches"]
            ):
                file.header_line, file.header, file.columns = line_no, cells, columns
                file.stamp = ["?", *lines][line_no - 1].strip()
        elif (
            all(c["status"] == "ok" for c in file.columns.values())
            and "".join(cells).strip()
        ):
            padded = [cell.strip() for cell in cells] + [""] * len(file.header)
            record = dict(zip(file.header, padded))
            measures = (padded[c["column_no"] - 1] for c in file.columns.values())
            period = _parse_daily_period(record["日付"], record["時間帯_自"], *measures)
            file.periods.append(
                period | {"line_no": line_no, "start": record["時間帯_自"]}
            )

    by_status = group_rows_by(file.periods, lambda period: period["status"])
    file.measured, file.pending = by_status["ok"], by_status["pending"]
    file.reason = _first_matching_status(
        expired=http_status == 404
        and capture["captured_at"].date() >= capture["file_date"] + 2 * DAY,
        unpublished=http_status == 404,
        http=http_status != 200,
        encoding=lines is None,
        header=file.header_line is None,
        unit=any(column["status"] != "ok" for column in file.columns.values()),
        row=by_status["unparseable"] or by_status["out_of_range"],
        pending=file.pending,
        count=len(file.measured) != 47,
    )
    file.rows = file.measured if file.reason == "ok" else []
    return file


def _parse_monthly_file(capture: dict) -> SimpleNamespace:
    lines = _decode_lines(capture["content"])
    csv_rows = [
        [cell.strip() for cell in _parse_csv_line(line)] for line in lines or []
    ]
    header = csv_rows[1] if len(csv_rows) > 1 else []
    file = SimpleNamespace(periods=[], dropped=0)
    file.missing = [name for name in monthly.REQUIRED_COLUMNS if name not in header]
    for line_no, cells in enumerate([] if file.missing else csv_rows[2:], 3):
        record = dict(zip(header, cells + [""] * len(header)))
        if not record["DATE"]:
            file.dropped += lines[line_no - 1] != ""
            continue
        labels = (
            monthly.MEASURE_COLUMNS
            | monthly.CURTAILMENT_COLUMNS
            | monthly.SUPPLY_COLUMNS
        )
        row = {
            name: _parse_number(record.get(label, "")) for name, label in labels.items()
        }
        renewables = [row["solar_mw"], row["wind_mw"]]
        row["wind_solar_mw"] = None if None in renewables else sum(renewables)
        ts_text = f"{record['DATE']} {record['TIME']}"
        row["ts"] = _parse_timestamp(
            ts_text, r"(\d{4})/(\d\d?)/(\d\d?) (\d\d?):(\d\d?)"
        )
        file.periods.append(row | {"line_no": line_no})

    timestamps = [row["ts"] for row in file.periods]
    values = [
        row[name]
        for row in file.periods
        for name in ("demand_mw", "solar_mw", "wind_mw")
    ]
    file.reason = _first_matching_status(
        unavailable=capture["content"] is None,
        encoding=lines is None,
        columns=file.missing,
        timestamp=None in timestamps,
        empty=not timestamps,
        months=len({_month_start(ts) for ts in timestamps if ts}) > 1,
        values=any(value is None or value < 0 for value in values),
        duplicate=len({*timestamps}) < len(timestamps),
    )
    file.rows = file.periods if file.reason == "ok" else []
    file.month = _month_start(timestamps[0]) if file.rows else None
    return file


def _parse_weather_file(capture: dict) -> SimpleNamespace:
    file = SimpleNamespace(rows=[], missing=[])
    try:
        document = json.loads(capture["content"].decode(), parse_constant=int)
    except (AttributeError, ValueError):
        file.reason = "unavailable" if capture["content"] is None else "json"
        return file
    if not isinstance(document, dict) or not isinstance(document.get("hourly"), dict):
        file.reason = "hourly"
        return file

    arrays = {key: document["hourly"].get(key) for key in weather.REQUIRED_KEYS}
    file.missing = [
        key for key, values in arrays.items() if not isinstance(values, list)
    ]
    arrays |= dict.fromkeys(file.missing, [])
    pattern = r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d)(?::(\d\d))?"
    timestamps = [_parse_timestamp(text, pattern) for text in arrays.pop("time")]
    value_types = {type(value) for values in arrays.values() for value in values}
    file.reason = _first_matching_status(
        keys=file.missing,
        lengths=any(len(values) != len(timestamps) for values in arrays.values()),
        empty=not timestamps,
        time=None in timestamps,
        values=value_types - {int, float, type(None)}
        or any(
            not 0 <= (value or 0) <= 100 for value in arrays["relative_humidity_2m"]
        ),
        duplicate=len({*timestamps}) < len(timestamps),
    )
    for i, ts in enumerate(timestamps if file.reason == "ok" else []):
        measures = {name: arrays[key][i] for name, key in weather.MEASURE_KEYS.items()}
        file.rows.append({"area_id": capture["area_id"], "ts": ts, **measures})
    return file


def locate_daily_header(tables: Tables) -> Rows:
    for capture in tables["daily_files"]:
        if capture["http_status"] == 200:
            file = _parse_daily_file(capture)
            status = _first_matching_status(
                encoding=file.lines is None, found=file.header_line, no_header=True
            )
            yield _select_columns(capture, "capture_id") | {
                "status": status,
                "header_line": file.header_line,
                "column_count": file.header_line and len(file.header),
                "source_stamp": file.stamp,
            }


def resolve_unit_columns(tables: Tables) -> Rows:
    for capture in tables["daily_files"]:
        for measure, column in _parse_daily_file(capture).columns.items():
            yield _select_columns(capture, "capture_id") | {"measure": measure} | column


def convert_and_bound_daily(tables: Tables) -> Rows:
    for capture in tables["daily_files"]:
        for period in _parse_daily_file(capture).periods:
            yield _select_columns(
                capture | period, "capture_id line_no status ts demand_mw wind_solar_mw"
            )


def gate_daily_captures(tables: Tables) -> Rows:
    for capture in tables["daily_files"]:
        file = _parse_daily_file(capture)
        pending_periods = ",".join(
            period["start"] or f"line {period['line_no']}" for period in file.pending
        )
        has_row_count = file.reason in ("pending", "count", "ok")
        yield {
            **_select_columns(capture, "capture_id series_id file_date"),
            **_outcome_for_reason(file.reason),
            "measured_rows": len(file.measured) if has_row_count else None,
            "pending_periods": pending_periods if file.reason == "pending" else None,
        }


def read_daily_demand(tables: Tables) -> Rows:
    for capture in tables["daily_files"]:
        for row in _parse_daily_file(capture).rows:
            yield _select_columns(
                capture | row, "capture_id line_no series_id ts demand_mw wind_solar_mw"
            )


def monthly_file_verdicts(tables: Tables) -> Rows:
    for capture in tables["monthly_files"]:
        file = _parse_monthly_file(capture)
        yield {
            **_select_columns(capture, "capture_id"),
            **_outcome_for_reason(file.reason),
            "missing_columns": (
                ",".join(file.missing) if file.reason == "columns" else None
            ),
            "data_month": file.month,
            "row_count": len(file.rows) or None,
            "dropped_rows": file.dropped if file.rows else None,
        }


def read_monthly_demand(tables: Tables) -> Rows:
    measures = "demand_mw solar_mw wind_mw wind_solar_mw supply_total_mw"
    for capture in tables["monthly_files"]:
        file = _parse_monthly_file(capture)
        for row in file.periods if file.reason != "timestamp" else []:
            yield _select_columns(
                capture | row, f"capture_id line_no series_id ts {measures}"
            )


def weather_file_verdicts(tables: Tables) -> Rows:
    for capture in tables["weather_files"]:
        file = _parse_weather_file(capture)
        timestamps = [row["ts"] for row in file.rows]
        yield {
            **_select_columns(capture, "capture_id"),
            **_outcome_for_reason(file.reason),
            "missing_keys": ",".join(file.missing) or None,
            "row_count": len(timestamps) or None,
            "first_ts": min(timestamps, default=None),
            "last_ts": max(timestamps, default=None),
        }


def read_weather(tables: Tables) -> Rows:
    for capture in tables["weather_files"]:
        for element_no, row in enumerate(_parse_weather_file(capture).rows, 1):
            yield _select_columns(capture, "capture_id") | {
                "element_no": element_no
            } | row


def profile_files(tables: Tables) -> Rows:
    for feed in ("daily", "monthly", "weather"):
        for capture in tables[f"{feed}_files"]:
            if (content := capture["content"]) is None:
                continue
            decoded = {
                name: _decode_lines(content, name)
                for name in ("utf-8", "cp932", "shift_jis")
            }
            encoding = next(
                (name for name, lines in decoded.items() if lines is not None), None
            )
            lines = decoded.get(encoding, [])
            field_counts = [line.count(",") + 1 for line in lines[:2]] + [0, 0]
            yield {
                "feed": feed,
                "capture_id": capture["capture_id"],
                "byte_count": len(content),
                "line_count": len(_decode_lines(content, "latin-1")),
                "line_ending": _first_matching_status(
                    CRLF=b"\r\n" in content, LF=b"\n" in content, none=True
                ),
                **{
                    f"is_{name.replace('-', '')}": decoded[name] is not None
                    for name in decoded
                },
                "encoding": encoding,
                "first_lines": encoding and "\n".join(lines[:3]),
                "fields_line1": encoding and field_counts[0],
                "fields_line2": encoding and field_counts[1],
            }


def _iter_monthly_captures_by_series(
    tables: Tables,
) -> Iterator[tuple[int, dict[dt.date, dict | None]]]:
    """For each series, map every month in its range to the latest capture with content, or None."""
    for series_id, captures in group_rows_by(
        tables["monthly_files"], lambda c: c["series_id"]
    ).items():
        file_months = [capture["file_month"] for capture in captures]
        day_offsets = range((max(file_months) - min(file_months)).days + 1)
        latest_by_month = {
            _month_start(min(file_months) + i * DAY): None for i in day_offsets
        }
        latest_by_month |= {
            c["file_month"]: c
            for c in _sort_captures(captures)
            if c["content"] is not None
        }
        yield series_id, latest_by_month


def layout_drift(tables: Tables) -> Rows:
    def read_header(capture: dict | None) -> str | None:
        try:
            return (
                _decode_lines(capture["content"], "latin-1")[1]
                .encode("latin-1")
                .decode("cp932")
            )
        except (TypeError, IndexError, UnicodeDecodeError):
            return None

    for series_id, latest_by_month in _iter_monthly_captures_by_series(tables):
        layouts = group_rows_by(
            latest_by_month, lambda month: read_header(latest_by_month[month])
        )
        ordered_headers = [None, *(header for header in layouts if header is not None)]
        for header, months in layouts.items():
            yield {
                "series_id": series_id,
                "layout_no": ordered_headers.index(header),
                "header": header,
                "column_count": None if header is None else len(header.split(",")),
                "month_count": len(months),
                "first_month": months[0],
                "last_month": months[-1],
                "months": ",".join(f"{month:%Y%m}" for month in months),
            }


def backfill_monthly_archive(tables: Tables) -> Rows:
    for series_id, latest_by_month in _iter_monthly_captures_by_series(tables):
        halted = False
        for month, capture in latest_by_month.items():
            rows = _parse_monthly_file(capture).rows if capture and not halted else []
            status = _first_matching_status(
                not_reached=halted, loaded=rows, halted=capture, skipped=True
            )
            halted |= status == "halted"
            yield {
                "series_id": series_id,
                "file_month": month,
                "capture_id": capture and capture["capture_id"],
                "status": status,
                "rows_loaded": len(rows),
                "demand_sum_mw": (
                    sum(row["demand_mw"] for row in rows) if rows else None
                ),
            }


def _get_latest_monthly_files(tables: Tables) -> list[tuple[dict, list[dict]]]:
    latest_files = {}
    for capture in _sort_captures(tables["monthly_files"]):
        if (file := _parse_monthly_file(capture)).rows:
            metadata = _select_columns(capture, "series_id capture_id") | {
                "data_month": file.month
            }
            latest_files[capture["series_id"], file.month] = metadata, file.rows
    return list(latest_files.values())


def curtailment_share(tables: Tables) -> Rows:
    for result, rows in _get_latest_monthly_files(tables):
        for name in ("solar_mw", "wind_mw", *monthly.CURTAILMENT_COLUMNS):
            values = [row[name] for row in rows if row[name] is not None]
            result[f"{name}h"] = sum(values) / 2 if values else None
        for fuel in ("solar", "wind"):
            curtailed_mwh = result[f"{fuel}_curtailed_mwh"]
            potential_mwh = (
                curtailed_mwh is not None and curtailed_mwh + result[f"{fuel}_mwh"]
            )
            result[f"{fuel}_curtailed_pct"] = (
                100 * curtailed_mwh / potential_mwh if potential_mwh else None
            )
        yield result


def curtailment_episodes(tables: Tables) -> Rows:
    periods = [
        metadata | row
        for metadata, rows in _get_latest_monthly_files(tables)
        for row in rows
    ]
    for series_id, rows in group_rows_by(periods, lambda row: row["series_id"]).items():
        for fuel in ("solar", "wind"):
            curtailed_col, episodes = f"{fuel}_curtailed_mw", []
            for row in sorted(
                (r for r in rows if (r[curtailed_col] or 0) > 0), key=lambda r: r["ts"]
            ):
                if not episodes or episodes[-1][-1]["ts"] + HALF_HOUR != row["ts"]:
                    episodes.append([])
                episodes[-1].append(row)
            for episode in episodes:
                yield {
                    "series_id": series_id,
                    "fuel": fuel,
                    "start_ts": episode[0]["ts"],
                    "end_ts": episode[-1]["ts"] + HALF_HOUR,
                    "periods": len(episode),
                    "curtailed_mwh": sum(row[curtailed_col] for row in episode) / 2,
                    "produced_mwh": sum(row[f"{fuel}_mw"] for row in episode) / 2,
                    "peak_curtailed_mw": max(row[curtailed_col] for row in episode),
                    "min_net_demand_mw": min(
                        r["demand_mw"] - r["wind_solar_mw"] for r in episode
                    ),
                }


def load_supply_mix(tables: Tables) -> Rows:
    for metadata, rows in _get_latest_monthly_files(tables):
        columns = {
            n: [r[n] for r in rows if r[n] is not None] for n in monthly.SUPPLY_COLUMNS
        }
        total = sum(mw for values in columns.values() for mw in values if mw > 0)
        for name, values in columns.items():
            supplied = sum(mw for mw in values if mw > 0)
            yield metadata | {
                "component": name.removesuffix("_mw"),
                "periods": len(values),
                "supplied_mwh": supplied / 2 if values else None,
                "absorbed_mwh": (
                    sum(-mw for mw in values if mw < 0) / 2 if values else None
                ),
                "share_pct": 100 * supplied / total if values and total else None,
            }


def _group_demand_by_month(tables: Tables) -> dict[tuple, list[dict]]:
    return group_rows_by(
        tables["area_demand"],
        lambda r: (r["series_id"], r["source"], _month_start(r["ts"])),
    )


def monthly_correction_diff(tables: Tables) -> Rows:
    def index_by_ts(rows: list[dict]) -> dict:
        return {
            row["ts"]: _select_columns(
                row, "demand_mw solar_mw wind_mw supply_total_mw"
            )
            for row in rows
        }

    demand_by_month = _group_demand_by_month(tables)
    for metadata, rows in _get_latest_monthly_files(tables):
        old, new = index_by_ts(
            demand_by_month[metadata["series_id"], "monthly", metadata["data_month"]]
        ), index_by_ts(rows)
        common_ts = old.keys() & new.keys()
        abs_changes = [
            abs(old[ts]["demand_mw"] - new[ts]["demand_mw"]) for ts in common_ts
        ]
        yield metadata | {
            "added": len(new.keys() - common_ts),
            "retracted": len(old.keys() - common_ts),
            "changed": sum(old[ts] != new[ts] for ts in common_ts),
            "unchanged": sum(old[ts] == new[ts] for ts in common_ts),
            "max_abs_change_mw": max(abs_changes, default=None),
        }


def load_daily_captures(tables: Tables) -> Rows:
    stored = {
        (row["series_id"], row["ts"], row["source"]): row
        for row in tables["area_demand"]
    }
    for capture in _sort_captures(tables["daily_files"]):
        for row in _parse_daily_file(capture).rows:
            key = capture["series_id"], row["ts"], "daily"
            update = _select_columns(
                capture | row, "series_id area_id ts demand_mw wind_solar_mw"
            )
            default_row = dict.fromkeys(DEMAND_COLUMNS) | {"source": "daily"}
            stored[key] = stored.get(key, default_row) | update
    yield from stored.values()


def load_monthly_files(tables: Tables) -> Rows:
    demand_by_month = _group_demand_by_month(tables)
    for capture in _sort_captures(tables["monthly_files"]):
        if (file := _parse_monthly_file(capture)).rows:
            demand_by_month[capture["series_id"], "monthly", file.month] = [
                _select_columns(
                    capture | row | {"source": "monthly"}, " ".join(DEMAND_COLUMNS)
                )
                for row in file.rows
            ]
    for rows in demand_by_month.values():
        yield from rows


def load_weather_files(tables: Tables) -> Rows:
    rows_by_area = group_rows_by(tables["weather_hourly"], lambda row: row["area_id"])
    for capture in _sort_captures(tables["weather_files"]):
        if rows := _parse_weather_file(capture).rows:
            timestamps, area_id = sorted(row["ts"] for row in rows), capture["area_id"]
            retained_rows = [
                row
                for row in rows_by_area[area_id]
                if not timestamps[0] <= row["ts"] <= timestamps[-1]
            ]
            rows_by_area[area_id] = retained_rows + rows
    for rows in rows_by_area.values():
        yield from rows


def run_load_commands(tables: Tables) -> Rows:
    feeds = {
        "daily": (_parse_daily_file, ["header", "unit", "row", "count"]),
        "monthly": (_parse_monthly_file, ["columns", "timestamp"]),
        "weather": (_parse_weather_file, ["hourly", "keys", "lengths"]),
    }
    for command, (parse_file, schema_error_reasons) in feeds.items():
        for capture in tables[f"{command}_files"]:
            file = parse_file(capture)
            verdict = _outcome_for_reason(file.reason)["verdict"]
            halt_code = 65 if file.reason in schema_error_reasons else 70
            yield {
                "command": command,
                "capture_id": capture["capture_id"],
                "verdict": verdict,
                "exit_code": {"ok": 0, "retry": 75, "skip": 69, "halt": halt_code}[
                    verdict
                ],
                "rows_written": len(file.rows),
            }


def current_readings(demand: list[dict]) -> list[dict]:
    by_precedence = sorted(demand, key=lambda row: row["source"] == "monthly")
    return list({(row["series_id"], row["ts"]): row for row in by_precedence}.values())


def load_named_day(tables: Tables) -> Rows:
    day = REPORT_DATE - DAY
    captures = _sort_captures(
        [c for c in tables["daily_files"] if c["file_date"] == day]
    )
    day_tables = tables | {
        "daily_files": captures,
        "monthly_files": [],
        "weather_files": [],
    }
    outcomes = [
        capture | result
        for capture, result in zip(captures, run_load_commands(day_tables))
    ]
    attempts = group_rows_by(outcomes, lambda row: row["series_id"])
    readings = current_readings(
        [r for r in load_daily_captures(day_tables) if r["ts"].date() == day]
    )
    capture_starts = {
        row["series_id"]: row["capture_start"] for row in tables["demand_series"]
    }
    for series_id in {
        *attempts,
        *(key for key, start in capture_starts.items() if start and start <= day),
    }:
        candidates = [{"verdict": "retry", "exit_code": 75}, *attempts[series_id]]
        final_outcome = (
            [row for row in candidates if row["verdict"] == "ok"] or candidates
        )[-1]
        demands = [
            row["demand_mw"] for row in readings if row["series_id"] == series_id
        ]
        yield _select_columns(final_outcome, "capture_id verdict exit_code") | {
            "series_id": series_id,
            "file_date": day,
            "attempts": len(candidates) - 1,
            "periods": len(demands),
            "demand_sum_mw": sum(demands) if demands else None,
        }


def demand_revision_history(tables: Tables) -> Rows:
    captures = [
        c | {"source": s} for s in ("daily", "monthly") for c in tables[f"{s}_files"]
    ]
    for series_id, series_captures in group_rows_by(
        _sort_captures(captures), lambda c: c["series_id"]
    ).items():
        preliminary, rows_by_month, current, versions = {}, {}, {}, {}
        for captured_at, batch in group_rows_by(
            series_captures, lambda c: c["captured_at"]
        ).items():
            for capture in batch:
                file = (
                    _parse_daily_file
                    if capture["source"] == "daily"
                    else _parse_monthly_file
                )(capture)
                columns = " ".join(["source", *DEMAND_MEASURES])
                rows = {
                    row["ts"]: _select_columns(capture | row, columns)
                    for row in file.rows
                }
                if capture["source"] == "daily":
                    preliminary |= rows
                elif rows:
                    rows_by_month[file.month] = rows
            corrected = {
                ts: row
                for month_rows in rows_by_month.values()
                for ts, row in month_rows.items()
            }
            previous = current
            current = preliminary | corrected
            for ts in {*previous, *current}:
                if previous.get(ts) == current.get(ts):
                    continue
                history = versions.setdefault(ts, [])
                if ts in previous:
                    history[-1]["valid_to"] = captured_at
                if ts in current:
                    history.append(
                        current[ts] | {"valid_from": captured_at, "valid_to": None}
                    )
        for ts, history in versions.items():
            for version_no, version in enumerate(history, 1):
                yield {
                    "series_id": series_id,
                    "ts": ts,
                    "version_no": version_no,
                } | version


def hourly_pairs(demand: list[dict], hours: list[dict]) -> Rows:
    temperatures = {(row["area_id"], row["ts"]): row["temperature_c"] for row in hours}
    by_hour = group_rows_by(
        current_readings(demand),
        lambda row: (
            row["series_id"],
            row["area_id"],
            row["ts"].replace(minute=0, second=0),
        ),
    )
    for (series_id, area_id, ts), rows in by_hour.items():
        if (x := temperatures.get((area_id, ts))) is not None:
            y = statistics.fmean(row["demand_mw"] for row in rows)
            yield {"series_id": series_id, "area_id": area_id, "ts": ts, "x": x, "y": y}


def files_to_temperature_report(tables: Tables) -> Rows:
    initial_tables = tables | {"area_demand": [], "weather_hourly": []}
    demand = [*load_daily_captures(initial_tables), *load_monthly_files(initial_tables)]
    pairs = hourly_pairs(demand, list(load_weather_files(initial_tables)))
    for (series_id, hour), rows in group_rows_by(
        pairs, lambda p: (p["series_id"], p["ts"].hour)
    ).items():
        x = [row["x"] for row in rows]
        y = [row["y"] for row in rows]
        has_variance = len({*x}) > 1 and len({*y}) > 1
        yield {
            "series_id": series_id,
            "hour_of_day": hour,
            "n": len(rows),
            "avg_temp_c": statistics.fmean(x),
            "avg_demand_mw": _round_half_up(statistics.fmean(y), 1),
            "pearson_r": (
                _round_half_up(statistics.correlation(x, y), 3)
                if has_variance
                else None
            ),
        }


def archive_raw_captures(tables: Tables) -> Rows:
    archive = {}
    for source in ("daily", "monthly"):
        for capture in sorted(tables[f"{source}_files"], key=lambda c: c["capture_id"]):
            if (content := capture["content"]) is None:
                continue
            is_daily = source == "daily"
            requested_date = capture["file_date" if is_daily else "file_month"]
            period = requested_date.strftime("%Y%m%d" if is_daily else "%Y%m")
            entry = _select_columns(capture, "series_id captured_at capture_id") | {
                "source": source,
                "period": period,
                "byte_count": len(content),
                "sha256": hashlib.sha256(content).hexdigest(),
                "source_stamp": _parse_daily_file(capture).stamp if is_daily else None,
            }
            archive.setdefault(
                (entry["series_id"], source, period, entry["captured_at"]), entry
            )
    yield from archive.values()


def reload_from_raw_archive(tables: Tables) -> Rows:
    archived_keys = {
        (entry["source"], entry["capture_id"]) for entry in archive_raw_captures(tables)
    }
    archived_tables = {
        f"{feed}_files": [
            c
            for c in tables[f"{feed}_files"]
            if (feed, c["capture_id"]) in archived_keys
        ]
        for feed in ("daily", "monthly")
    }
    yield from load_daily_captures(archived_tables | {"area_demand": []})
    yield from load_monthly_files(archived_tables | {"area_demand": []})


def retry_progress(tables: Tables) -> Rows:
    fetches = _sort_captures(tables["daily_files"] + tables["daily_polls"])
    for attempts in group_rows_by(
        fetches, lambda c: (c["series_id"], c["file_date"])
    ).values():
        files_by_reason = group_rows_by(
            map(_parse_daily_file, attempts), lambda file: file.reason
        )
        if pending := files_by_reason["pending"]:
            period_counts = [len(file.measured) for file in pending[-2:]]
            source_stamps = {file.stamp for file in pending[-2:]}
            yield _select_columns(attempts[0], "series_id file_date") | {
                "attempts": len(attempts),
                "pending_attempts": len(pending),
                "periods_published": period_counts[-1],
                "progress": _first_matching_status(
                    completed=files_by_reason["ok"],
                    seen_once=len(pending) == 1,
                    withdrawn=period_counts[-1] < period_counts[0],
                    unclear=period_counts[-1] == period_counts[0]
                    and source_stamps & {"?", ""},
                    stalled=period_counts[-1] == period_counts[0]
                    and len(source_stamps) == 1,
                    republishing=True,
                ),
            }


def _iter_expected_days(tables: Tables) -> Iterator[tuple[int, dt.date, list[dict]]]:
    attempts = group_rows_by(
        _sort_captures(tables["daily_files"]),
        lambda c: (c["series_id"], c["file_date"]),
    )
    for series in tables["demand_series"]:
        day = series["capture_start"]
        while day and day < REPORT_DATE:
            yield series["series_id"], day, attempts[series["series_id"], day]
            day += DAY


def triage_expected_days(tables: Tables) -> Rows:
    for series_id, day, attempts in _iter_expected_days(tables):
        reasons = ["http"] + [_parse_daily_file(capture).reason for capture in attempts]
        age_days = (REPORT_DATE - day).days
        outcome = _first_matching_status(
            ok="ok" in reasons,
            halt=reasons[-1] not in VERDICTS,
            retry=reasons[-1] == "pending" or age_days < 2,
            skip=True,
        )
        yield {
            "series_id": series_id,
            "file_date": day,
            "age_days": age_days,
            "attempts": len(attempts),
            "outcome": outcome,
        }


def stream_gap_alerts(tables: Tables) -> Rows:
    acks = group_rows_by(
        tables["ack_requests"], lambda r: (r["series_id"], r["gap_date"], r["source"])
    )
    for series_id, day, attempts in _iter_expected_days(tables):
        arrival_dates = [
            c["captured_at"].date() for c in attempts if _parse_daily_file(c).rows
        ]
        ack_dates = [
            request["acked_at"].date() for request in acks[series_id, day, "daily"]
        ]
        for age_days in range(1, (REPORT_DATE - day).days + 1):
            run_date = day + age_days * DAY
            acknowledged = any(day + 2 * DAY <= date <= run_date for date in ack_dates)
            if acknowledged or any(date <= run_date for date in arrival_dates):
                continue
            state = _first_matching_status(
                recoverable=age_days == 1, newly_permanent=age_days == 2, permanent=True
            )
            yield {
                "series_id": series_id,
                "gap_date": day,
                "run_date": run_date,
                "state": state,
            }


def wind_power_curve(tables: Tables) -> Rows:
    def area_hour_key(row: dict) -> tuple:
        return row["area_id"], row["ts"].replace(minute=0, second=0, microsecond=0)

    speeds = {
        (r["area_id"], r["ts"]): r["wind_speed_kmh"] for r in tables["weather_hourly"]
    }
    valid_rows = [
        row
        for row in tables["area_demand"]
        if row["source"] == "monthly"
        and None not in (row["wind_mw"], speeds.get(area_hour_key(row)))
    ]
    for series_id, rows in group_rows_by(
        valid_rows, lambda row: row["series_id"]
    ).items():
        mw_by_speed, pools = {}, []
        for area_hour, readings in group_rows_by(rows, area_hour_key).items():
            hourly_mean = statistics.fmean(row["wind_mw"] for row in readings)
            mw_by_speed.setdefault(int(speeds[area_hour] // 1), []).append(hourly_mean)

        def pool_mean(pool: list[int]) -> float:
            return statistics.fmean(mw for speed in pool for mw in mw_by_speed[speed])

        for speed in sorted(mw_by_speed):
            pools.append([speed])
            while len(pools) > 1 and pool_mean(pools[-2]) > pool_mean(pools[-1]):
                pools[-2:] = [pools[-2] + pools[-1]]
        fitted, overall_mean = {
            s: pool_mean(pool) for pool in pools for s in pool
        }, pool_mean([*mw_by_speed])
        ss_residual = sum(
            (mw - fitted[speed]) ** 2
            for speed in mw_by_speed
            for mw in mw_by_speed[speed]
        )
        ss_total = sum(
            (mw - overall_mean) ** 2
            for speed in mw_by_speed
            for mw in mw_by_speed[speed]
        )
        for speed in mw_by_speed:
            yield {
                "series_id": series_id,
                "speed_kmh": speed,
                "n": len(mw_by_speed[speed]),
                "avg_wind_mw": pool_mean([speed]),
                "fitted_mw": fitted[speed],
                "unexplained_pct": (
                    100 * ss_residual / ss_total if ss_total > 1e-12 else None
                ),
            }


def landed_file_outcomes(tables: Tables) -> Rows:
    """Yield each capture's verdict and retained-row stats after a full load into empty tables."""
    for feed, parse_file in (
        ("daily", _parse_daily_file),
        ("monthly", _parse_monthly_file),
        ("weather", _parse_weather_file),
    ):
        files = [
            (capture, parse_file(capture))
            for capture in _sort_captures(tables[f"{feed}_files"])
        ]
        stored = {}
        for capture, file in ((capture, file) for capture, file in files if file.rows):
            target_rows = stored.setdefault(
                capture["area_id" if feed == "weather" else "series_id"], {}
            )
            for ts in _filter_to_delete_scope(feed, file.rows, target_rows):
                del target_rows[ts]
            target_rows |= {
                row["ts"]: row | {"capture_id": capture["capture_id"]}
                for row in file.rows
            }
        rows = (row for rows_by_ts in stored.values() for row in rows_by_ts.values())
        rows_by_capture = group_rows_by(rows, lambda row: row["capture_id"])
        for capture, file in files:
            retained_rows = rows_by_capture[capture["capture_id"]]
            demands, temperatures = (
                [row[name] for row in retained_rows if row.get(name) is not None]
                for name in ("demand_mw", "temperature_c")
            )
            yield _outcome_for_reason(file.reason) | {
                "command": feed,
                "capture_id": capture["capture_id"],
                "rows_kept": len(retained_rows),
                "demand_sum_mw": sum(demands) if demands else None,
                "max_temp_c": max(temperatures, default=None),
            }


def _filter_to_delete_scope(
    feed: str, rows: list[dict], timestamps: Iterable[dt.datetime]
) -> list[dt.datetime]:
    """Return the ``timestamps`` that are deleted when a file with these rows is loaded."""
    first_ts = min(row["ts"] for row in rows)
    last_ts = max(row["ts"] for row in rows)
    if feed == "monthly":
        return [ts for ts in timestamps if _month_start(ts) == _month_start(first_ts)]
    return [ts for ts in timestamps if feed == "weather" and first_ts <= ts <= last_ts]


def request_outcomes(tables: Tables) -> Rows:
    """Yield the delete and insert counts from loading each monthly and weather capture in order."""
    exit_codes = {
        (r["command"], r["capture_id"]): r["exit_code"]
        for r in run_load_commands(tables)
    }
    monthly_rows = [row for row in tables["area_demand"] if row["source"] == "monthly"]
    for feed, parse_file, key_col, rows in (
        ("monthly", _parse_monthly_file, "series_id", monthly_rows),
        ("weather", _parse_weather_file, "area_id", tables["weather_hourly"]),
    ):
        stored = {}
        for row in rows:
            stored.setdefault(row[key_col], set()).add(row["ts"])
        for capture in _sort_captures(tables[f"{feed}_files"]):
            exit_code = (
                70
                if capture["content"] is None
                else exit_codes[feed, capture["capture_id"]]
            )
            metrics = [None] * 4
            if new_rows := parse_file(capture).rows:
                existing_ts = stored.get(capture[key_col], set())
                new_ts = {row["ts"] for row in new_rows}
                deleted_ts = _filter_to_delete_scope(feed, new_rows, existing_ts)
                stored[capture[key_col]] = existing_ts.difference(deleted_ts) | new_ts
                metrics = min(new_ts), max(new_ts), len(deleted_ts), len(new_ts)
            metadata = {
                "feed": feed,
                "capture_id": capture["capture_id"],
                "exit_code": exit_code,
            }
            metric_names = "first_ts", "last_ts", "rows_deleted", "rows_inserted"
            yield metadata | dict(zip(metric_names, metrics))
