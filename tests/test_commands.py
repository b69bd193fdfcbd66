"""End-to-end CLI tests, from landing files to exit codes. All files are synthetic."""

from __future__ import annotations

import re

import pytest

from loadcurve import cli
from loadcurve.jobs.named_day import day_reports_table
from loadcurve.jobs.raw_archive import archive_captures, build_inventory
from loadcurve.jobs.revisions import demand_history_table
from loadcurve.jobs.supply import area_supply_table
from loadcurve.sources.landing import read_landing
from loadcurve.storage.store import Store
from tests.samples import (
    make_capture,
    csv_bytes,
    daily_grid,
    half_hours,
    monthly_grid,
    make_reading,
)
from tests.support import (
    parse_datetime,
    write_landing_file,
    parse_date,
    collect_sorted_values,
    write_tables,
)

TIMES = half_hours("2026-05-01", 3)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner with ``store``, ``landing`` and ``data`` next to the config file."""
    series = [{"series_id": 7, "area_id": 3, "capture_start": parse_date("2026-04-30")}]
    write_tables(tmp_path / "data", demand_series=series)
    (tmp_path / "landing").mkdir()
    config_path = tmp_path / "loadcurve.toml"
    config_path.write_text('store = "store"\nlanding = "landing"\ntables = "data"')
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(["--config", str(config_path), *args])


def test_exit_code_reflects_most_severe_new_file(run, tmp_path):
    write_landing_file(
        tmp_path, "daily/3_7_20260429_20260502T010000_404.csv", b"not found"
    )
    write_landing_file(
        tmp_path, "daily/3_7_20260501_20260502T010000.csv", b"a new format"
    )
    assert run("daily", "--only-new") == 65
    write_landing_file(
        tmp_path, "daily/3_7_20260428_20260503T010000_404.csv", b"not found"
    )
    assert run("daily", "--only-new") == 69
    assert run("daily", "--only-new") == 0


def test_archive_and_downstream_commands_populate_tables(run, store, tmp_path):
    write_landing_file(
        tmp_path, "daily/3_7_20260501_20260502T010000.csv", csv_bytes(daily_grid())
    )
    write_landing_file(
        tmp_path,
        "monthly/3_7_202605_20260602T020000.csv",
        csv_bytes(monthly_grid(TIMES)),
    )
    write_landing_file(
        tmp_path, "monthly/3_7_202606_20260702T020000.csv", b"a new format"
    )
    assert (run("archive"), run("backfill")) == (0, 65)
    assert collect_sorted_values(build_inventory(store), "period") == [
        ("202605",),
        ("20260501",),
        ("202606",),
    ]
    assert store.demand_rows(month=[parse_date("2026-05-01")]).count() == 3

    assert (run("reload"), run("history"), run("supply")) == (65, 0, 65)
    tables = store.demand, demand_history_table(store), area_supply_table(store)
    assert [output_table.read().count() for output_table in tables] == [50, 50, 3]


@pytest.mark.parametrize("flags", [[], ["--only-new"]])
def test_empty_and_misnamed_files_are_logged_without_blocking_valid_files(
    run, store, tmp_path, flags
):
    write_landing_file(
        tmp_path, "daily/a b/3_7_20260501_20260502T010000.csv", csv_bytes(daily_grid())
    )
    write_landing_file(tmp_path, "daily/a b/3_8_20260501_20260502T010000.csv", b"")
    write_landing_file(tmp_path, "daily/copy [1] é.txt", b"kept")
    write_landing_file(tmp_path, "monthly/3_7_202613_20260502T010000.csv", b"")
    write_landing_file(
        tmp_path, "daily/.3_9_20260501_20260502T010000.csv", b"still being written"
    )

    assert run("daily", *flags) == 70
    assert run("daily", *flags) == (0 if flags else 70)
    outcomes = collect_sorted_values(store.run_log.read(), "exit_code", "reason")
    assert outcomes == [(0, "ok"), (65, "header"), (70, "name")]
    assert store.demand_rows().count() == 47

    assert run("archive") == 70
    assert collect_sorted_values(
        build_inventory(store).where("byte_count = 0"), "series_id"
    ) == [(8,)]
    assert build_inventory(store).count() == 2
    quarantined = collect_sorted_values(store.quarantine.read(), "command", "content")
    assert quarantined == [("daily", b""), ("daily", b"kept"), ("monthly", b"")]


def test_processed_files_are_not_reread(spark, run, tmp_path, request):
    write_landing_file(
        tmp_path, "daily/3_7_20260501_20260502T010000.csv", csv_bytes(daily_grid())
    )
    write_landing_file(tmp_path, "monthly/misnamed.csv", bytes(200))
    assert (run("daily", "--only-new"), run("archive")) == (0, 70)

    write_landing_file(
        tmp_path, "daily/3_7_20260502_20260503T010000_404.csv", b"not found"
    )
    # Lower the size limit so that rereading either of the earlier files would fail.
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 100)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    )
    assert run("daily", "--only-new") == 75
    landing_dfs = (
        read_landing(spark, f"{tmp_path}/landing", feed)
        for feed in ("daily", "monthly")
    )
    assert archive_captures(Store(spark, tmp_path / "store"), *landing_dfs) == 1


def test_single_day_or_file_load_returns_its_own_exit_code(run, store, tmp_path):
    write_landing_file(
        tmp_path, "daily/3_7_20260430_20260501T010000.csv", b"a new format"
    )
    write_landing_file(
        tmp_path, "daily/3_7_20260501_20260502T010000.csv", csv_bytes(daily_grid())
    )
    write_landing_file(tmp_path, "monthly/3_7_202604_20260502T020000.csv", b"")
    write_landing_file(
        tmp_path,
        "monthly/3_7_202605_20260502T020000.csv",
        csv_bytes(monthly_grid(TIMES)),
    )

    assert run("monthly", "--file", "3_7_202605_20260502T020000.csv") == 0
    assert run("monthly", "--file", "*.csv") == 70
    assert run("day", "--as-of", "2026-05-02") == 0
    assert run("day", "2026-04-30") == 65
    assert [
        run("day", "2026-05-02", "--as-of", f"2026-05-0{day}") for day in (3, 4)
    ] == [75, 69]
    report_df = day_reports_table(store).read(file_date=[parse_date("2026-05-01")])
    assert collect_sorted_values(report_df, "periods", "demand_sum_mw") == [
        (47, 3 * 3000 + 44 * 2400)
    ]
    assert run("backfill") == 65


def test_parameterized_queries_run_against_store(spark, run, store, table, tmp_path):
    def run_query(name: str, *params: str):
        output_dir = str(tmp_path / name)
        flags = (f"--set={param}" for param in params)
        assert run("query", name, "--on-store", "--save", output_dir, *flags) == 0
        return spark.read.parquet(output_dir)

    rows = [
        make_reading("2026-05-04", 5.0, series_id=7),
        make_reading("2026-05-05", -1.0, series_id=7),
    ]
    store.demand.append(table("area_demand", rows))
    store.weather.append(table("weather_hourly", []))

    assert collect_sorted_values(
        run_query("day_slice", "period=2026-05-04"), "demand_mw"
    ) == [(5,)]
    assert collect_sorted_values(
        run_query("day_audit", "day=2026-05-05"), "series_id", "max_mw"
    ) == [(7, -1)]
    mondays_df = run_query("same_weekday_thresholds", "thresholds_mw=4,6")
    assert collect_sorted_values(mondays_df, "periods_over_4", "periods_over_6") == [
        (1, 0)
    ]
    violations_df = run_query("audit_stored_tables").where("breaches > 0")
    assert collect_sorted_values(violations_df, "rule", "breaches") == [
        ("bad_demand", 1)
    ]
    assert run("query", "day_slice", "--set", "day=2026-05-04") == 78


def test_store_queries_include_optional_tables(spark, run, store, table, tmp_path):
    partial_grid = daily_grid()
    partial_grid[-2][4] = ""
    polls = [make_capture(1, csv_bytes(partial_grid))]
    write_tables(
        tmp_path / "data", daily_files=[], daily_polls=polls, weather_hourly=[]
    )
    write_tables(tmp_path / "store", unchecked_demand=[make_reading("2026-05-04", 6.0)])
    store.demand.append(table("area_demand", [make_reading("2026-05-04", 5.0)]))

    for name in ("audit_stored_tables", "retry_progress"):
        assert run("query", name, "--on-store", "--save", f"{tmp_path}/{name}") == 0
    violations_df = spark.read.parquet(f"{tmp_path}/audit_stored_tables").where(
        "breaches > 0"
    )
    assert collect_sorted_values(violations_df, "rule") == [("repeated_key",)]
    assert (
        spark.read.parquet(f"{tmp_path}/retry_progress").first().progress == "seen_once"
    )


def test_month_lifecycle_from_landing_through_manual_load_to_close(
    spark, run, store, tmp_path
):
    def run_and_read_output(*args: str):
        assert run(*args, "--save", f"{tmp_path}/{args[0]}") == 0
        return spark.read.parquet(f"{tmp_path}/{args[0]}")

    write_landing_file(
        tmp_path, "daily/3_7_20260501_20260502T010000.csv", csv_bytes(daily_grid())
    )
    assert run("follow") == 0

    download_path = tmp_path / "需給 202605 (1).csv"
    download_path.write_bytes(csv_bytes(monthly_grid(TIMES)))
    capture_flags = "--area=3", "--series=7", "--captured-at=2026-06-01"
    load_report_df = run_and_read_output(
        "load", "monthly", str(download_path), *capture_flags
    )
    assert collect_sorted_values(load_report_df, "rows_deleted", "rows_inserted") == [
        (0, 3)
    ]

    download_path.write_bytes(csv_bytes(monthly_grid(TIMES[:2])))
    header = "feed,path,area_id,series_id,captured_at,capture_id"
    (tmp_path / "list.csv").write_text(
        f"{header}\nmonthly,{download_path},3,7,2026-06-02T09:00:00,\n"
    )
    correction_report_df = run_and_read_output("load-list", f"{tmp_path}/list.csv")
    assert collect_sorted_values(
        correction_report_df, "rows_deleted", "rows_inserted"
    ) == [(3, 2)]

    month_status_df = run_and_read_output("close", "--as-of=2026-06-03")
    assert collect_sorted_values(month_status_df, "stored_rows", "status") == [
        (49, "partial")
    ]
    assert collect_sorted_values(
        run_and_read_output("files"), "rows_written", "rows_kept"
    ) == [(2, 2), (3, 0), (47, 47)]
    assert len(store.run_log.folders()) == 2


@pytest.mark.parametrize(
    "settings",
    [
        "not toml",
        'landing = "landing"',
        'store = "store"',
        'store = 5\nlanding = "landing"',
        'store = "store"\nlandings = "landing"',
        'store = "store"\nlanding = "nowhere"',
        'store = "store"\nlanding = "landing"\nlog_level = "loud"',
        'store = "loadcurve.toml"\nlanding = "landing"',
        'store = "unknown://host/store"\nlanding = "landing"',
    ],
)
def test_invalid_config_fails_before_loading(run, tmp_path, settings):
    write_landing_file(
        tmp_path, "daily/3_7_20260501_20260502T010000.csv", csv_bytes(daily_grid())
    )
    (tmp_path / "loadcurve.toml").write_text(settings)
    assert run("daily") == 78
    assert not (tmp_path / "store").exists()


def test_query_result_is_saved_as_parquet(spark, run, tmp_path):
    write_tables(
        tmp_path / "data", power_plants=[{"plant_id": 1, "plant_type": "hydro"}]
    )
    assert run("query", "plant_types", "--save", str(tmp_path / "types")) == 0
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "types")), "plant_type"
    ) == [("hydro",)]
