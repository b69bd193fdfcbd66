"""Queries that load captured files or export tables, and return the written data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loadcurve.config import Config
from loadcurve.jobs import (
    backfill,
    commands,
    exports,
    loads,
    migration,
    named_day,
    raw_archive,
    rebuild,
    revisions,
    supply,
)
from loadcurve.operators.supply import supply_mix
from loadcurve.plans import defaults, inputs
from loadcurve.schemas import DAILY, MONTHLY, WEATHER
from loadcurve.sources.tables import read_captures, read_table
from loadcurve.storage.scratch import new_scratch_path
from loadcurve.storage.store import Store


def load_daily_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert every accepted daily file and return the demand table."""
    store = inputs.create_seeded_store(spark, data_dir, out_dir)
    loads.load_daily(store, read_captures(spark, data_dir, DAILY))
    return store.demand_rows()


def load_monthly_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the month covered by each accepted monthly file and return the demand table."""
    store = inputs.create_seeded_store(spark, data_dir, out_dir)
    loads.load_monthly(store, read_captures(spark, data_dir, MONTHLY))
    return store.demand_rows()


def load_weather_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the time range of each accepted download and return the weather table."""
    store = inputs.create_seeded_store(spark, data_dir, out_dir)
    loads.load_weather(store, read_captures(spark, data_dir, WEATHER))
    return store.weather_rows()


def load_named_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: dt.date | None = None,
    as_of: dt.date = defaults.REPORT_DATE,
) -> DataFrame:
    """Load one day and return each series' outcome and readings.

    ``day`` defaults to the day before ``as_of``.
    """
    store = inputs.create_seeded_store(spark, data_dir, out_dir)
    day = day or as_of - dt.timedelta(days=1)
    captures = read_captures(spark, data_dir, DAILY)
    series = inputs.series(spark, data_dir)
    named_day.load_day(store, captures, series, day, as_of)
    return named_day.day_reports_table(store).read(file_date=[day])


def load_supply_mix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load supply data from the monthly files and return monthly energy by component."""
    store = inputs.create_empty_store(spark, data_dir, out_dir)
    supply.load_supply(store, read_captures(spark, data_dir, MONTHLY))
    return supply_mix(supply.area_supply_table(store).read())


def demand_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every version of each half-hourly reading with its validity interval."""
    captures = (read_captures(spark, data_dir, feed) for feed in (DAILY, MONTHLY))
    return revisions.rebuild_history(
        inputs.create_empty_store(spark, data_dir, out_dir), *captures
    )


def run_load_commands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all three loads as the CLI does and return each file's logged outcome."""
    store = inputs.create_empty_store(spark, data_dir, out_dir)
    config = Config(store=store.root, tables=data_dir, buckets=store.buckets)
    result = commands.run_loads(spark, config, commands.COMMANDS)
    if result.error:
        raise RuntimeError(
            f"the loads ended with exit code {result.exit_code}"
        ) from result.error
    run_log = store.run_log.read()
    return run_log.select(
        "command", "capture_id", "verdict", "exit_code", "rows_written"
    )


def backfill_monthly_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill an empty demand table from the monthly archive and return each month's outcome."""
    store = inputs.create_empty_store(spark, data_dir, out_dir)
    return backfill.backfill(store, read_captures(spark, data_dir, MONTHLY)).drop(
        "reason"
    )


def files_to_temperature_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the store from raw files alone, then correlate temperature and demand by hour."""
    captures = (
        read_captures(spark, data_dir, feed) for feed in (DAILY, MONTHLY, WEATHER)
    )
    return rebuild.rebuild_and_report(
        inputs.create_empty_store(spark, data_dir, out_dir), *captures
    )


def migrate_legacy_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate legacy demand to the new schema, excluding series that violate its constraints."""
    store = inputs.create_empty_store(spark, data_dir, out_dir)
    migration.migrate_legacy(store, read_table(spark, data_dir, "legacy_demand"))
    return store.demand_rows()


MIGRATE_LEGACY_DEMAND_SQL = """
SELECT * EXCLUDE (supply_total_mw),
       CASE WHEN source = 'monthly' THEN wind_mw + solar_mw END AS wind_solar_mw, supply_total_mw
FROM legacy_demand
WHERE series_id NOT IN (
    SELECT series_id FROM legacy_demand
    WHERE source NOT IN ('daily', 'monthly') OR demand_mw < 0 OR solar_mw < 0 OR wind_mw < 0
       OR source = 'monthly' AND (solar_mw IS NULL OR wind_mw IS NULL))
"""


def _build_archived_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Store:
    store = inputs.create_empty_store(spark, data_dir, out_dir)
    captures = (
        read_table(spark, data_dir, f"{feed}_files") for feed in (DAILY, MONTHLY)
    )
    raw_archive.archive_captures(store, *captures)
    return store


def archive_raw_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive every fetched demand file unmodified and return the archive inventory."""
    return raw_archive.build_inventory(_build_archived_store(spark, data_dir, out_dir))


def reload_from_raw_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the demand files, then rebuild the demand table using only the raw archive."""
    store = _build_archived_store(spark, data_dir, out_dir)
    raw_archive.reload_archive(store)
    return store.demand_rows()


def export_day_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export demand as one JSON document per series and day, and read the documents back."""
    export_dir = out_dir or new_scratch_path(spark, "day-documents")
    exports.export_day_documents(inputs.demand(spark, data_dir), export_dir)
    return exports.read_day_documents(spark, export_dir)
