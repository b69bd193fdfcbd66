"""Entry point for scheduled loads. Each run returns an exit code that a scheduler can act on.

====  ==================================================================
0     All files were loaded.
65    A file's format changed. Stop and investigate.
69    A file is permanently unavailable. Continue.
70    A file is otherwise invalid, or an unexpected error occurred. Stop.
75    A file is not complete yet. Retry later.
78    The configuration is invalid. Nothing was loaded.
====  ==================================================================
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadcurve.config import Config, ConfigError
from loadcurve.jobs.bookmarks import recent_captures
from loadcurve.jobs.loads import LOADS
from loadcurve.jobs.parallel import run_concurrently
from loadcurve.jobs.screening import unlogged
from loadcurve.sources.landing import read_landing
from loadcurve.sources.tables import read_captures, read_table
from loadcurve.storage.files import Folder, escape_glob
from loadcurve.storage.store import Store
from loadcurve.verdicts import EXIT_BAD_CONFIG, EXIT_FAILED, HALT, worst_exit_code

log = logging.getLogger(__name__)

COMMANDS = tuple(LOADS)


@dataclass(frozen=True)
class RunResult:
    """Result of a run. ``error`` is set if it aborted, in which case files may lack a verdict."""

    exit_code: int
    error: Exception | None = None


def open_store(spark: SparkSession, config: Config) -> Store:
    """Open the configured store and verify that it is writable, or raise `ConfigError`."""

    def read_if_exists(name: str) -> DataFrame | None:
        if config.tables and Folder(spark, config.tables).contains(f"{name}.parquet"):
            return read_table(spark, config.tables, name)
        return None

    try:
        for folder in filter(None, (config.tables, config.landing)):
            if not Folder(spark, folder).contains("."):
                raise FileNotFoundError(f"there is no folder {folder}")
        baselines = read_if_exists("area_demand"), read_if_exists("weather_hourly")
        store = Store(spark, config.store, *baselines, config.buckets)
        store.record_status(
            "opened", {"tables": config.tables, "landing": config.landing}
        )
    except Exception as error:
        raise ConfigError(
            f"cannot open the store at {config.store}: {error}"
        ) from error
    return store


@dataclass(frozen=True)
class FileSelection:
    """Filters for the files that a command loads from a feed. Selects all files by default.

    Attributes:
        only_new: Skip files that are already in the run log. Unless ``under`` is given, fully
            processed day folders are not listed at all; see `loadcurve.jobs.bookmarks`.
        file: Load only this file: a landed file's name or, without a landing folder, a capture id.
        day: Load only the daily files for this date.
        under: Search only this subfolder of the feed's landing folder. May be a glob.
    """

    only_new: bool = False
    file: str | None = None
    day: dt.date | None = None
    under: str = ""


def read_configured_captures(
    spark: SparkSession,
    config: Config,
    feed: str,
    selection: FileSelection = FileSelection(),
) -> DataFrame:
    """Read a feed's captures from the landing folder if configured, else from the data folder."""
    file, day = selection.file, selection.day
    if config.landing:
        name_glob = escape_glob(file) if file else f"*_{day:%Y%m%d}_*" if day else "*"
        captures = read_landing(spark, config.landing, feed, name_glob, selection.under)
    else:
        captures = read_captures(spark, config.tables, feed)
        if file:
            captures = captures.where(col("capture_id") == lit(file).try_cast("bigint"))
    return captures.where(col("file_date") == day) if day else captures


def _open_captures(
    store: Store, config: Config, feed: str, selection: FileSelection
) -> AbstractContextManager[DataFrame]:
    if config.landing and selection == FileSelection(only_new=True):
        return recent_captures(store, config.landing, feed, job="load")
    return nullcontext(read_configured_captures(store.spark, config, feed, selection))


def _run_load_command(
    store: Store, config: Config, command: str, selection: FileSelection
) -> int:
    try:
        with _open_captures(store, config, command, selection) as captures:
            if selection.file and captures.isEmpty():
                raise FileNotFoundError(f"there is no {command} file {selection.file}")
            if not selection.only_new:
                return LOADS[command](store, captures).exit_code
            with unlogged(store, command, captures) as new_captures:
                return LOADS[command](store, new_captures).exit_code
    except Exception as error:
        store.record_status(
            command, {"verdict": HALT, "exit_code": EXIT_FAILED, "error": error}
        )
        raise


def run_loads(
    spark: SparkSession,
    config: Config,
    commands: Sequence[str],
    selection: FileSelection = FileSelection(),
) -> RunResult:
    """Run any of the commands ``daily``, ``monthly`` and ``weather`` against one store.

    Each file's outcome is written to the store's run log. The exit code reflects only the selected
    files.
    """
    try:
        store = open_store(spark, config)
    except ConfigError as error:
        log.error("%s", error)
        return RunResult(EXIT_BAD_CONFIG, error)

    loads = (
        partial(_run_load_command, store, config, command, selection)
        for command in commands
    )
    try:
        return RunResult(worst_exit_code(run_concurrently(spark, *loads)))
    except Exception as error:
        log.exception("the loads failed in an unforeseen way")
        return RunResult(EXIT_FAILED, error)
