"""Queries that parse and validate captured files without loading them into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadcurve.functions.frames import repartition_if_needed, union_all
from loadcurve.operators import energy, inspection, supply
from loadcurve.plans import inputs
from loadcurve.schemas import DAILY, MONTHLY, WEATHER
from loadcurve.sources import daily, monthly, weather
from loadcurve.sources.tables import read_captures, read_table
from loadcurve.storage.scratch import materialize


def locate_daily_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily file's header position and the publisher's update timestamp above it."""
    return daily.locate_headers(read_captures(spark, data_dir, DAILY))


def resolve_unit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily file's measurement columns and units, to detect silent unit changes."""
    return daily.resolve_unit_columns(read_captures(spark, data_dir, DAILY))


def convert_and_bound_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every line of the daily files from kWh to MW and classify it."""
    return daily.classify_lines(read_captures(spark, data_dir, DAILY))


def gate_daily_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily capture's validation verdict and the periods not yet published."""
    return daily.parse(read_captures(spark, data_dir, DAILY)).select(
        "capture_id",
        "series_id",
        "file_date",
        "verdict",
        "reason",
        "measured_rows",
        "pending_periods",
    )


def read_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the half-hourly rows of all accepted daily files."""
    return daily.read_demand(read_captures(spark, data_dir, DAILY))


def monthly_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly file's validation verdict and any rejection reason."""
    return monthly.parse(read_captures(spark, data_dir, MONTHLY)).select(
        "capture_id",
        "verdict",
        "reason",
        "missing_columns",
        "data_month",
        "row_count",
        "dropped_rows",
    )


def read_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the half-hourly rows of all parseable monthly files, regardless of column layout."""
    return monthly.read_demand(read_captures(spark, data_dir, MONTHLY))


def weather_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather download's validation verdict and any rejection reason."""
    return weather.parse(read_captures(spark, data_dir, WEATHER)).select(
        "capture_id",
        "verdict",
        "reason",
        "missing_keys",
        "row_count",
        "first_ts",
        "last_ts",
    )


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly rows of all accepted weather downloads."""
    return weather.read_weather(read_captures(spark, data_dir, WEATHER))


def profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, line endings, candidate encodings and first lines of every landed file."""
    files = union_all(
        read_table(spark, data_dir, f"{feed}_files").select(
            lit(feed).alias("feed"), "capture_id", "content"
        )
        for feed in (DAILY, MONTHLY, WEATHER)
    )
    return inspection.profile_files(repartition_if_needed(files, "capture_id"))


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift and unreadable months in each series' monthly archive."""
    return inspection.layout_drift(read_table(spark, data_dir, "monthly_files"))


def curtailment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curtailed energy per series and month, using the month's latest valid file."""
    captures = read_captures(spark, data_dir, MONTHLY)
    return energy.curtailment_share(
        monthly.parse(captures, monthly.CURTAILMENT_COLUMNS)
    )


def curtailment_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous episode of solar or wind curtailment and the energy curtailed."""
    captures = read_captures(spark, data_dir, MONTHLY)
    return supply.curtailment_episodes(
        monthly.parse(captures, monthly.CURTAILMENT_COLUMNS)
    )


def monthly_correction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what loading the monthly files would insert, update and delete."""
    parsed = monthly.parse(read_captures(spark, data_dir, MONTHLY)).drop("content")
    corrections = materialize(energy.latest_capture_per_month(parsed), "corrections")
    return energy.correction_diff(corrections, inputs.demand(spark, data_dir))
