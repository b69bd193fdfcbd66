"""Tests for landing directory streaming and incremental file listing. All files are synthetic."""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from concurrent.futures import Future
from pathlib import Path
from random import Random

import pytest

from loadcurve.jobs import raw_archive
from loadcurve.plans import streams
from loadcurve.sources.landing import glob_excluding
from loadcurve.storage.files import Folder
from tests import brute_force
from tests.support import (
    assert_same_rows,
    parse_datetime,
    write_landing_file,
    read_tables,
    collect_rows,
)

FEEDS = ("daily", "monthly", "weather")


def landing_file_name(feed: str, capture: dict) -> str:
    template = {
        "daily": "{area_id}_{series_id}_{file_date:%Y%m%d}_{time}_{http_status}_id{capture_id}.csv",
        "monthly": "{area_id}_{series_id}_{file_month:%Y%m}_{time}_id{capture_id}.csv",
        "weather": "{area_id}_{time}_id{capture_id}.json",
    }[feed]
    return f"{feed}/" + template.format(
        **capture, time=f"{capture['captured_at']:%Y%m%dT%H%M%S.%f}"
    )


def drop_fetches_without_files(tables: dict) -> dict:
    """Return the tables, excluding fetches that produced no landing file."""

    def filter_landed(captures: list[dict]) -> list[dict]:
        return [
            c
            for c in captures
            if c["content"] is not None and c.get("http_status", 200)
        ]

    return tables | {
        f"{feed}_files": filter_landed(tables[f"{feed}_files"]) for feed in FEEDS
    }


@pytest.mark.parametrize(
    ("feed", "query", "batch_load"),
    [
        ("daily", streams.stream_daily_capture, brute_force.load_daily_captures),
        ("monthly", streams.stream_monthly_corrections, brute_force.load_monthly_files),
        ("weather", streams.stream_weather_loads, brute_force.load_weather_files),
    ],
)
def test_streaming_load_matches_batch_load_for_each_feed(
    spark, awkward_dir, tmp_path, feed, query, batch_load
):
    tables = drop_fetches_without_files(read_tables(awkward_dir))
    for feed_name in FEEDS:
        for capture in tables[f"{feed_name}_files"]:
            write_landing_file(
                tmp_path, landing_file_name(feed_name, capture), capture["content"]
            )
    result_df = query(spark, awkward_dir, landing=str(tmp_path / "landing"))
    assert_same_rows(collect_rows(result_df), list(batch_load(tables)))


def write_dated_landing_file(base_dir: Path, day: str, series_id: int = 7) -> Path:
    """Write a landing file to a date directory and set the directory's mtime to that date."""
    compact_date = day.replace("-", "")
    path = write_landing_file(
        base_dir,
        f"daily/{day}/3_{series_id}_{compact_date}_{compact_date}T010000.csv",
        b"made up",
    )
    os.utime(path.parent, (parse_datetime(day).timestamp(),) * 2)
    return path


def test_archive_file_listing_does_not_grow_with_history(store, tmp_path, monkeypatch):
    listed_file_counts = []
    real_archive_captures = raw_archive.archive_captures

    def archive_spy(store, daily_df, monthly_df):
        listed_file_counts.append(len(daily_df.inputFiles()))
        return real_archive_captures(store, daily_df, monthly_df)

    monkeypatch.setattr(raw_archive, "archive_captures", archive_spy)
    for days in (range(1, 20), [20], [21]):
        for day in days:
            write_dated_landing_file(tmp_path, f"2025-04-{day:02d}")
        raw_archive.archive_landing(store, str(tmp_path / "landing"))
    assert listed_file_counts == [19, 3, 3]
    assert raw_archive.build_inventory(store).count() == 21


def test_glob_excludes_only_exact_name_matches(spark, tmp_path):
    excluded = ["2025-04-01", "2025-04-02", "2025-04-10", "2026-01-31", "daily"]
    included = [
        "2",
        "2025-04",
        "2025-04-01 copy",
        "2025-04-03",
        "2025_04",
        "dai",
        "daily2",
        "é{,}",
    ]
    for name in [*excluded, *included, "_draft", ".hidden"]:
        (tmp_path / name).mkdir()
    assert Folder(spark, tmp_path).find(glob_excluding(excluded)) == sorted(included)


def wait_for(future: Future, condition: Callable[[], bool]) -> None:
    deadline = time.monotonic() + 300
    while not condition():
        assert not future.done() and time.monotonic() < deadline
        time.sleep(0.2)
