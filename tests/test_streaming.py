"""Test that streams match batch results regardless of order, batching, restarts and duplicates."""

from __future__ import annotations

import os
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from loadcurve.functions import frames
from loadcurve.plans import inputs, streams
from loadcurve.plans.catalog import sql_statements
from loadcurve.plans.defaults import REPORT_DATE
from loadcurve.sources.tables import read_table, stream_table
from loadcurve.storage.table import Table
from loadcurve.streaming.gap_alerts import run_gap_alert_stream
from tests import brute_force
from tests.samples import make_reading, make_weather_row
from tests.support import (
    assert_same_rows,
    parse_date,
    read_tables,
    collect_rows,
    rows_written,
    run_sql,
    collect_sorted_values,
    write_tables,
)

# Query name -> (streaming source tables, brute-force reference or None if it has reference SQL).
STREAMS = {
    "stream_daily_capture": (["daily_files"], brute_force.load_daily_captures),
    "stream_monthly_corrections": (["monthly_files"], brute_force.load_monthly_files),
    "stream_weather_loads": (["weather_files"], brute_force.load_weather_files),
    "stream_gap_alerts": (["daily_files"], brute_force.stream_gap_alerts),
    "stream_current_daily_summary": (["area_demand"], None),
    "stream_late_weather_pairs": (["area_demand", "weather_hourly"], None),
}


def shuffled(rows: list[dict]) -> list[dict]:
    return Random(5).sample(rows, len(rows))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_despite_late_data_duplicates_and_restart(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    source_tables, reference_fn = STREAMS[name]
    tables = read_tables(awkward_dir)
    landing_dir = tmp_path / "data"
    write_tables(
        landing_dir,
        **{key: rows for key, rows in tables.items() if key not in source_tables},
    )

    def write_splits(*split_indices: int) -> None:
        for key in source_tables:
            write_tables(
                landing_dir,
                **{
                    key: [r for i in split_indices for r in shuffled(tables[key])[i::3]]
                },
            )

    def run_stream():
        return getattr(streams, name)(spark, str(landing_dir), str(tmp_path / "store"))

    original_rewrite = Table.rewrite

    def rewrite_then_fail(*args, **kwargs) -> None:
        original_rewrite(*args, **kwargs)
        raise InterruptedError

    write_splits(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "rewrite", rewrite_then_fail)
        run_stream()
    write_splits(1)
    run_stream()
    existing_files = set(landing_dir.glob("*/*"))
    write_splits(2, 0)
    # Backdate the new files: a file moved into the landing directory keeps its original mtime.
    for file in set(landing_dir.glob("*/*")) - existing_files:
        os.utime(file, (1e9, 1e9))

    if reference_fn:
        expected = list(reference_fn(tables))
    else:
        expected = run_sql(awkward_dir, sql_statements()[name]).to_pylist()
    assert_same_rows(collect_rows(run_stream()), expected)


def test_late_weather_updates_only_matching_readings(spark, tmp_path):
    def ingest_and_collect(**new_rows_by_table: list[dict]) -> list[tuple]:
        data_dir = write_tables(tmp_path, **new_rows_by_table)
        pairs_df = streams.stream_late_weather_pairs(
            spark, data_dir, str(tmp_path / "store")
        )
        return collect_sorted_values(
            pairs_df, "demand_mw", "has_weather", "temperature_c"
        )

    readings = [
        make_reading("2026-04-01 00:30", 1.0),
        make_reading("2026-04-02 00:30", 2.0),
    ]
    first_result = ingest_and_collect(
        area_demand=readings, weather_hourly=[make_weather_row("2026-04-01", 4.0)]
    )
    assert first_result == [(1, True, 4), (2, False, None)]
    second_result = ingest_and_collect(
        weather_hourly=[make_weather_row("2026-04-02", None)]
    )
    assert second_result == [(1, True, 4), (2, True, None)]


def test_weather_over_row_limit_is_not_broadcast_despite_small_files(
    spark, tmp_path, monkeypatch, capsys
):
    original_write = Table._write

    def explain_and_write(table: Table, df):
        if table.path.endswith("weather_pairs"):
            df.explain()
        return original_write(table, df)

    monkeypatch.setattr(Table, "_write", explain_and_write)
    monkeypatch.setattr(frames, "BROADCAST_ROW_LIMIT", 10)
    data_dir = write_tables(
        tmp_path,
        area_demand=[make_reading("2026-04-01 05:30", 1.0)],
        weather_hourly=[
            make_weather_row(f"2026-04-01 {n:02}:00", float(n)) for n in range(24)
        ],
    )
    pairs_df = streams.stream_late_weather_pairs(
        spark, data_dir, str(tmp_path / "store")
    )
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert collect_sorted_values(pairs_df, "has_weather", "temperature_c") == [
        (True, 5)
    ]


def test_correction_lowers_peak_only_for_affected_day(spark, tmp_path):
    def ingest_and_collect(*new_rows: dict) -> list[tuple]:
        data_dir = write_tables(tmp_path, area_demand=list(new_rows))
        summary_df = streams.stream_current_daily_summary(
            spark, data_dir, str(tmp_path / "store")
        )
        return [
            row[1:]
            for row in collect_sorted_values(
                summary_df, "day", "peak_mw", "periods_over_3500"
            )
        ]

    demand_by_time = {"01 09:00": 3600.0, "01 09:30": 3400.0, "02 09:00": 3700.0}
    preliminary_rows = (
        make_reading(f"2026-04-{time}", mw, "daily")
        for time, mw in demand_by_time.items()
    )
    assert ingest_and_collect(*preliminary_rows) == [(3600, 1), (3700, 1)]
    assert ingest_and_collect(make_reading("2026-04-01 09:00", 3300.0)) == [
        (3400, 0),
        (3700, 1),
    ]


def test_micro_batch_rewrites_only_affected_buckets(spark, store, tmp_path):
    def get_rewritten_series_ids(
        query, table_name: str, **new_rows_by_table: list[dict]
    ) -> set[int]:
        with rows_written(store.table(table_name, "series_id bigint")) as rows:
            query(
                spark,
                write_tables(tmp_path / table_name, **new_rows_by_table),
                store.root,
            )
        return {row["series_id"] for row in rows}

    run_pairs = partial(
        get_rewritten_series_ids, streams.stream_late_weather_pairs, "weather_pairs"
    )
    run_summary = partial(
        get_rewritten_series_ids, streams.stream_current_daily_summary, "daily_summary"
    )
    initial_rows = [
        make_reading("2026-04-01", 1.0, "daily", series_id=n, area_id=n)
        for n in range(80)
    ]
    correction = [make_reading("2026-04-01", 2.0, series_id=5, area_id=5)]
    assert (
        len(run_pairs(area_demand=initial_rows, weather_hourly=[]))
        == len(run_summary(area_demand=initial_rows))
        == 80
    )

    bucket_series_ids = run_summary(area_demand=correction)
    assert 5 in bucket_series_ids and len(bucket_series_ids) < 20
    assert run_pairs(area_demand=correction) == bucket_series_ids
    assert (
        run_pairs(weather_hourly=[make_weather_row("2026-04-01", 3.0, area_id=5)])
        == bucket_series_ids
    )
    assert (
        run_pairs(weather_hourly=[make_weather_row("2026-04-01", 3.0, area_id=999)])
        == set()
    )


def test_gap_alerts_match_reference_across_micro_batches(
    spark, awkward_dir, store, tmp_path
):
    tables = read_tables(awkward_dir)
    captures = shuffled(tables["daily_files"])
    for split_index in range(3):
        landing_dir = write_tables(
            tmp_path / "data", daily_files=captures[split_index::3]
        )
    alerts_table = run_gap_alert_stream(
        store,
        stream_table(spark, landing_dir, "daily_files", batch_bytes=1),
        inputs.series(spark, awkward_dir),
        read_table(spark, awkward_dir, "ack_requests"),
        REPORT_DATE,
    )
    assert_same_rows(
        collect_rows(alerts_table.read()), list(brute_force.stream_gap_alerts(tables))
    )


def test_gap_alerts_fire_when_no_files_arrive(spark, tmp_path):
    series = [
        {"series_id": 1, "area_id": 10, "capture_start": parse_date("2026-05-01")}
    ]
    data_dir = write_tables(
        tmp_path, demand_series=series, ack_requests=[], daily_files=[]
    )

    def get_alert_states(run_date: str) -> list[tuple]:
        alerts_df = streams.stream_gap_alerts(
            spark, data_dir, str(tmp_path / "store"), parse_date(run_date)
        )
        return collect_sorted_values(alerts_df, "state")

    assert get_alert_states("2026-05-02") == [("recoverable",)]
    assert get_alert_states("2026-05-03") == [
        ("newly_permanent",),
        ("recoverable",),
        ("recoverable",),
    ]
