"""Tests for the output and idempotency of write jobs not covered elsewhere."""

from __future__ import annotations

import json
from functools import partial

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr

from loadcurve.functions.frames import keep_first
from loadcurve.functions.text import to_wall_clock
from loadcurve.jobs import exports, gap_alerts, raw_archive
from loadcurve.jobs.backfill import backfill
from loadcurve.jobs.batches import rejected_batches_table, write_batches
from loadcurve.jobs.migration import migration_rejects_table, migrate_legacy
from loadcurve.jobs.supply import area_supply_table, load_supply
from loadcurve.operators.gaps import captured_days
from loadcurve.plans import loads
from loadcurve.sources import daily
from loadcurve.sources import monthly as monthly_feed
from loadcurve.storage.store import Store
from tests import brute_force
from tests.samples import (
    make_capture,
    csv_bytes,
    daily_grid,
    half_hours,
    monthly_grid,
    make_reading,
)
from tests.support import (
    assert_same_rows,
    parse_datetime,
    group_rows_by,
    parse_date,
    read_tables,
    collect_rows,
    collect_sorted_values,
)


def make_batch(batch_id: int, mode: str, *rows: dict) -> list[dict]:
    batch_fields = {"batch_id": batch_id, "write_mode": mode}
    return [
        batch_fields | {"line_no": line_no} | row for line_no, row in enumerate(rows)
    ]


def test_batches_apply_in_order_and_invalid_batches_are_rejected_entirely(store, table):
    first_ts = "2025-12-31 00:00"
    second_ts = "2025-12-31 00:30"
    other_day_ts = "2025-12-01 00:00"
    batch_rows = [
        *make_batch(1, "merge", make_reading("2025-12-15", 1.0)),
        *make_batch(
            2,
            "replace_month",
            *(make_reading(ts, 2.0) for ts in (other_day_ts, first_ts, second_ts)),
        ),
        *make_batch(3, "replace_day", make_reading(first_ts, 3.0)),
        *make_batch(
            4,
            "merge",
            make_reading(first_ts, 0.0),
            make_reading(first_ts, 4.0),
            make_reading(second_ts, 4.0),
        ),
        *make_batch(
            5, "merge", make_reading(first_ts, 5.0), make_reading(second_ts, -5.0)
        ),
        *make_batch(
            6,
            "replace_month",
            make_reading(first_ts, 6.0),
            make_reading("2026-01-01", 6.0),
        ),
    ]
    for _ in range(2):
        status_counts = write_batches(store, table("demand_batches", batch_rows))
        assert status_counts == {"ok": 4, "constraint": 1, "scope": 1}
        assert collect_sorted_values(
            store.demand_rows(), "ts", "demand_mw", "supply_total_mw"
        ) == [
            (parse_datetime(other_day_ts), 2.0, 2.0),
            (parse_datetime(first_ts), 4.0, 3.0),
            (parse_datetime(second_ts), 4.0, None),
        ]
        rejected = collect_sorted_values(
            rejected_batches_table(store).read(), "batch_id", "verdict"
        )
        assert rejected == [(5, "constraint")] * 2 + [(6, "scope")] * 2


def test_backfill_keeps_months_loaded_before_failure_and_resumes_after_fix(
    store, table
):
    def make_monthly_capture(
        capture_id: int, month: int, content: bytes | None = None
    ) -> dict:
        valid_content = csv_bytes(
            monthly_grid(half_hours(f"2026-0{month}-01", 1), month)
        )
        return make_capture(
            capture_id,
            content or valid_content,
            file_month=parse_date(f"2026-0{month}-01"),
        )

    files = [
        make_monthly_capture(1, 1),
        make_monthly_capture(2, 3, b"made-up\nerror page\n"),
        make_monthly_capture(3, 4),
    ]
    progress_df = backfill(store, table("monthly_files", files))
    assert [
        row[1:]
        for row in collect_sorted_values(progress_df, "file_month", "status", "reason")
    ] == [
        ("loaded", "ok"),
        ("skipped", None),
        ("halted", "columns"),
        ("not_reached", "ok"),
    ]
    assert collect_sorted_values(store.demand_rows(), "source", "demand_mw") == [
        ("monthly", 1)
    ]

    backfill(store, table("monthly_files", [*files, make_monthly_capture(4, 3)]))
    assert collect_sorted_values(store.demand_rows(), "demand_mw") == [(1,), (3,), (4,)]


def test_migration_rejects_entire_series_until_invalid_rows_are_fixed(store, table):
    valid_rows = [
        make_reading("2026-04-01", 1.0),
        make_reading("2026-04-01", 2.0, "daily", series_id=2),
    ]
    invalid_row = make_reading("2026-04-02", 3.0, series_id=2, wind_mw=None)
    assert (
        migrate_legacy(store, table("legacy_demand", [*valid_rows, invalid_row])) == 1
    )
    assert collect_sorted_values(
        migration_rejects_table(store).read(), "series_id", "broken_rules"
    ) == [(2, "bad_sum")]
    assert collect_sorted_values(store.demand_rows(), "demand_mw") == [(1,)]

    assert (
        migrate_legacy(
            store, table("legacy_demand", [*valid_rows, invalid_row | {"wind_mw": 5.0}])
        )
        == 0
    )
    migrated = collect_sorted_values(store.demand_rows(), "demand_mw", "wind_solar_mw")
    assert migrated == [(1, 50), (2, None), (3, 35)]


def test_archive_rerun_does_not_shuffle_already_archived_content(
    store, table, monkeypatch
):
    files = [make_capture(n, b"made-up body") for n in range(5)]
    monthly_df = table("monthly_files", [])
    raw_archive.archive_captures(store, table("daily_files", files[1:]), monthly_df)
    shuffled_ids = []

    def keep_first_spy(df, *args):
        shuffled_ids.extend(collect_sorted_values(df, "capture_id"))
        return keep_first(df, *args)

    monkeypatch.setattr(raw_archive, "keep_first", keep_first_spy)
    raw_archive.archive_captures(store, table("daily_files", files), monthly_df)
    assert shuffled_ids == [(0,)]


def test_reload_removes_rows_written_by_faulty_parser(spark, store, table, monkeypatch):
    daily_files = [
        daily_grid(),
        daily_grid(demand_mw=9000),
        daily_grid("2026-05-02", 9000),
    ]
    daily_files = table(
        "daily_files",
        [make_capture(n, csv_bytes(grid)) for n, grid in enumerate(daily_files)],
    )
    monthly_csv = csv_bytes(monthly_grid(half_hours("2026-04-01", 2)))
    fresh_store = Store(spark, f"{store.root}-fresh")
    for target_store in (store, fresh_store):
        target_store.demand.append(
            table("area_demand", [make_reading("2026-05-03", 1.0, "daily")])
        )
        raw_archive.archive_captures(
            target_store,
            daily_files,
            table("monthly_files", [make_capture(7, monthly_csv)]),
        )

    with monkeypatch.context() as patch:
        patch.setattr(
            daily, "parse", partial(daily.parse, bounds=daily.Bounds((0, 1e5)))
        )
        offset = expr("INTERVAL 40 DAYS")
        patch.setattr(
            monthly_feed, "to_wall_clock", lambda *args: to_wall_clock(*args) + offset
        )
        raw_archive.reload_archive(store)
    assert store.demand_rows().where("demand_mw = 9000").count() == 2 * 47

    for target_store in (store, fresh_store):
        raw_archive.reload_archive(target_store)
    for name in ("demand", "run_log", "quarantine"):
        assert_same_rows(
            *(
                collect_rows(getattr(target_store, name).read())
                for target_store in (store, fresh_store)
            )
        )
    assert store.demand_rows().count() == 1 + 47 + 2


def test_supply_month_is_overwritten_only_by_newer_file(store, table):
    times = half_hours("2026-04-01", 4)
    for capture_id in (1, 2, 0):
        capture = make_capture(capture_id, csv_bytes(monthly_grid(times[capture_id:])))
        assert load_supply(store, table("monthly_files", [capture])) == 0
    stored = collect_sorted_values(
        area_supply_table(store).read(), "ts", "capture_id", "solar_mw", "coal_mw"
    )
    assert stored == [(ts, 2, 40, None) for ts in times[2:]]


def test_gap_alerts_nightly_until_acknowledged(store, table):
    series_df = table(
        "demand_series", [{"series_id": 1, "capture_start": parse_date("2026-05-01")}]
    )
    rows = [make_reading(f"2026-05-0{day}", 1.0, "daily") for day in range(2, 6)]
    captured_days_df = captured_days(
        table("area_demand", [*rows, make_reading("2026-05-01", 1.0)])
    )

    def run_gap_report(day: int) -> tuple:
        as_of = parse_date(f"2026-05-0{day}")
        exit_code = gap_alerts.report_gaps(
            store, series_df, captured_days_df, store.acks.read(), as_of
        )
        assert store.last_status("gaps")["failed"] == (exit_code != 0)
        [gap] = gap_alerts.gap_reports_table(store).read(run_date=[as_of]).collect()
        return exit_code, gap.state, gap.message

    def submit_ack(request_id: int, acked_at: str) -> str:
        row = {
            "request_id": request_id,
            "series_id": 1,
            "gap_date": parse_date("2026-05-01"),
        }
        requests_df = table(
            "ack_requests",
            [row | {"source": "daily", "acked_at": parse_datetime(acked_at)}],
        )
        return (
            gap_alerts.acknowledge(store, requests_df, series_df, captured_days_df)
            .first()
            .outcome
        )

    assert submit_ack(1, "2026-05-02 23:59") == "recoverable"
    exit_codes, states, messages = zip(*map(run_gap_report, (2, 3, 4)))
    assert exit_codes == (66, 66, 66)
    assert states == ("recoverable", "newly_permanent", "permanent")
    assert len(set(messages)) == 3 and all(
        "2026-05-01" in message for message in messages
    )

    assert (
        submit_ack(2, "2026-05-04 09:00")
        == submit_ack(2, "2026-05-04 09:00")
        == "accepted"
    )
    assert submit_ack(3, "2026-05-03 09:00") == "repeat"
    assert collect_sorted_values(store.acks.read(), "request_id") == [(2,)]
    assert run_gap_report(5) == (0, "permanent", None)


def test_exported_documents_match_current_readings(spark, data_dir):
    readings = brute_force.current_readings(read_tables(data_dir)["area_demand"])
    readings.sort(key=lambda row: row["ts"])
    by_series_day = group_rows_by(
        readings, lambda row: (row["series_id"], row["ts"].date())
    )
    exported = collect_rows(loads.export_day_json(spark, data_dir))
    assert sorted((row["series_id"], row["day"]) for row in exported) == sorted(
        by_series_day
    )
    for row in exported:
        expected_rows = [
            {"datetime_jst": f"{r['ts']:%Y-%m-%d %H:%M}", "demand_mw": r["demand_mw"]}
            for r in by_series_day[row["series_id"], row["day"]]
        ]
        expected = {
            "date": str(row["day"]),
            "count": len(expected_rows),
            "rows": expected_rows,
        }
        assert (json.loads(row["document"]), row["row_count"]) == (
            expected,
            len(expected_rows),
        )


def test_document_lookup_by_series_and_day(spark, table, tmp_path):
    rows = [make_reading("2026-04-09", float(i), series_id=i) for i in (1, 2, 11)]
    rows += [make_reading("2026-04-08", 0.0), make_reading("2026-03-31", 0.0)]
    demand_df = table("area_demand", rows)
    output_dir = str(tmp_path / "documents")
    exports.export_day_documents(demand_df, output_dir, rows_per_shard=1)
    assert len([*tmp_path.glob("documents/month=2026-04-01/shard=*")]) > 1
    exports.export_day_documents(demand_df, f"{output_dir}-small")
    assert len([*tmp_path.glob("documents-small/**/*.txt")]) == 2

    def find_document(series_id: int, day: str) -> str | None:
        return exports.find_day_document(spark, output_dir, series_id, parse_date(day))

    for series_id in (1, 2, 11):
        assert (
            json.loads(find_document(series_id, "2026-04-09"))["rows"][0]["demand_mw"]
            == series_id
        )
    assert find_document(11, "2026-04-10") is find_document(11, "2026-05-09") is None
    with pytest.raises(AnalysisException, match="already exists"):
        exports.export_day_documents(demand_df, output_dir)


def test_plant_export_accounts_for_every_input_line(spark, table, tmp_path):
    content = 'name,type,capacity\n"Kita",hydro, +0600\nNishi,wind,500\nMinami,wind,many\nHigashi\n'
    files_df = table("plant_files", [{"file_id": 7, "content": content}])
    output_dir = str(tmp_path)
    report = exports.export_large_plants(files_df, output_dir, 500)
    assert report == {"valid": 2, "exported": 1, "set_aside": 2}
    assert collect_sorted_values(
        exports.read_exported_plants(spark, output_dir), "line"
    ) == [('"Kita",hydro,600',)]
    rejected = collect_sorted_values(
        spark.read.parquet(f"{output_dir}/set_aside"), "file_id", "line_no", "reason"
    )
    assert rejected == [(7, 4, "capacity"), (7, 5, "field_count")]
