"""Command-line interface: ``python -m loadcurve --config loadcurve.toml <command>``."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from loadcurve.config import Config, ConfigError, read_config
from loadcurve.jobs import gap_alerts
from loadcurve.jobs.backfill import backfill
from loadcurve.jobs.captured_days import get_captured_days, update_day_index
from loadcurve.jobs.commands import (
    COMMANDS,
    FileSelection,
    read_configured_captures,
    open_store,
    run_loads,
)
from loadcurve.jobs.month_end import close_months
from loadcurve.jobs.named_day import day_reports_table, load_day
from loadcurve.jobs.raw_archive import (
    archive_captures,
    archive_landing,
    reload_archive,
    restore_captures,
)
from loadcurve.jobs.requests import REQUESTS_SCHEMA, load_requests
from loadcurve.jobs.revisions import rebuild_history
from loadcurve.jobs.screening import quarantine_misnamed
from loadcurve.jobs.supply import area_supply_table, load_supply
from loadcurve.operators.archive import HALTED
from loadcurve.operators.captures import rows_kept
from loadcurve.operators.month_status import BACKLOG, PARTIAL
from loadcurve.plans.catalog import all_queries, parse_parameters
from loadcurve.schemas import DAILY, MONTHLY, SOURCES, TABLES, WEATHER
from loadcurve.session import build_session
from loadcurve.sources.tables import read_table
from loadcurve.storage.files import Folder
from loadcurve.streaming.gap_alerts import alert_tables
from loadcurve.streaming.landing import follow_landing
from loadcurve.streaming.readings import pairing_tables, summary_tables
from loadcurve.verdicts import (
    EXIT_BAD_CONFIG,
    EXIT_FAILED,
    EXIT_OK,
    EXIT_REFUSED,
    HALT,
    exit_code_for,
    worst_exit_code,
)

log = logging.getLogger(__name__)


def _get_tables_dir(config: Config) -> str:
    if not config.tables:
        raise ConfigError("this command needs the setting 'tables'")
    return config.tables


def _read_series(spark: SparkSession, config: Config) -> DataFrame:
    return read_table(spark, _get_tables_dir(config), "demand_series")


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _run_follow(
    spark: SparkSession, config: Config, options: argparse.Namespace
) -> int:
    if not config.landing:
        raise ConfigError("this command needs the setting 'landing'")
    return follow_landing(
        open_store(spark, config), config.landing, options.feed, options.every
    )


def _run_load_requests(
    config: Config, requests: DataFrame, options: argparse.Namespace
) -> int:
    outcomes = load_requests(open_store(requests.sparkSession, config), requests)
    _output_result(outcomes, options)
    return worst_exit_code(
        code for (code,) in outcomes.select("exit_code").distinct().collect()
    )


def _run_load_path(
    spark: SparkSession, config: Config, options: argparse.Namespace
) -> int:
    path = Folder(spark, options.path).full_path()
    request = (
        options.feed,
        path,
        options.area,
        options.series,
        options.captured_at,
        None,
    )
    return _run_load_requests(
        config, spark.createDataFrame([request], REQUESTS_SCHEMA), options
    )


def _run_load_list(
    spark: SparkSession, config: Config, options: argparse.Namespace
) -> int:
    csv_options = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
    return _run_load_requests(
        config,
        spark.read.csv(options.requests, REQUESTS_SCHEMA, **csv_options),
        options,
    )


def _files(spark: SparkSession, config: Config, options: argparse.Namespace) -> int:
    store = open_store(spark, config)
    _output_result(
        rows_kept(store.run_log.read(), store.demand.read(), store.weather.read()),
        options,
    )
    return EXIT_OK


def _run_close_months(
    spark: SparkSession, config: Config, options: argparse.Namespace
) -> int:
    store = open_store(spark, config)
    streaming_tables = (
        *summary_tables(store),
        *pairing_tables(store),
        *alert_tables(store),
    )
    months = close_months(
        store, options.as_of, [area_supply_table(store), *streaming_tables]
    )
    pending_months = months.where(col("status").isin(BACKLOG, PARTIAL))
    _output_result(months if options.save else pending_months, options)
    return EXIT_OK


def _run_load(spark: SparkSession, config: Config, options: argparse.Namespace) -> int:
    selection = FileSelection(options.only_new, options.file, under=options.under)
    return run_loads(spark, config, [options.command], selection).exit_code


def _run_load_day(
    spark: SparkSession, config: Config, options: argparse.Namespace
) -> int:
    store = open_store(spark, config)
    empty_series = spark.createDataFrame([], TABLES["demand_series"])
    series = _read_series(spark, config) if config.tables else empty_series
    day = options.day or options.as_of - dt.timedelta(days=1)
    captures = read_configured_captures(
        spark, config, DAILY, FileSelection(day=day, under=options.under)
    )
    exit_code = load_day(store, captures, series, day, options.as_of)
    day_reports_table(store).read(file_date=[day]).orderBy(
        desc("exit_code"), "series_id"
    ).show()
    return exit_code


def _read_demand_captures(
    spark: SparkSession, config: Config, under: str = ""
) -> list[DataFrame]:
    return [
        read_configured_captures(spark, config, feed, FileSelection(under=under))
        for feed in SOURCES
    ]


def _run_archive(
    spark: SparkSession, config: Config, options: argparse.Namespace
) -> int:
    store = open_store(spark, config)
    if config.landing and not options.under:
        misnamed = archive_landing(store, config.landing)
    else:
        misnamed = archive_captures(
            store, *_read_demand_captures(spark, config, options.under)
        )
    return EXIT_FAILED if misnamed else EXIT_OK


def _run_reload(spark: SparkSession, config: Config, _: argparse.Namespace) -> int:
    return worst_exit_code(
        report.exit_code for report in reload_archive(open_store(spark, config))
    )


def _run_history(spark: SparkSession, config: Config, _: argparse.Namespace) -> int:
    store = open_store(spark, config)
    rebuild_history(store, *(restore_captures(store, source) for source in SOURCES))
    return EXIT_OK


def _run_supply(
    spark: SparkSession, config: Config, options: argparse.Namespace
) -> int:
    store = open_store(spark, config)
    selection = FileSelection(under=options.under)
    return load_supply(
        store, read_configured_captures(spark, config, MONTHLY, selection)
    )


def _run_backfill(spark: SparkSession, config: Config, _: argparse.Namespace) -> int:
    store = open_store(spark, config)
    captures = read_configured_captures(spark, config, MONTHLY)
    captures, misnamed = quarantine_misnamed(store, MONTHLY, captures)
    halted = backfill(store, captures).where(col("status") == HALTED)
    exit_codes = (
        halted.select(exit_code_for(lit(HALT), col("reason"))).distinct().collect()
    )
    return EXIT_FAILED if misnamed else worst_exit_code(code for (code,) in exit_codes)


def _run_gaps(spark: SparkSession, config: Config, options: argparse.Namespace) -> int:
    series = _read_series(spark, config)
    store = open_store(spark, config)
    update_day_index(store)
    captured_days = get_captured_days(store)
    acks = store.acks.read()
    return gap_alerts.report_gaps(store, series, captured_days, acks, options.as_of)


def _run_ack(spark: SparkSession, config: Config, options: argparse.Namespace) -> int:
    series = _read_series(spark, config)
    store = open_store(spark, config)
    request_id = uuid.uuid4().int % 2**63
    row = (
        request_id,
        options.series_id,
        options.day,
        DAILY,
        dt.datetime.now(),
        options.note,
    )
    request = spark.createDataFrame([row], TABLES["ack_requests"])
    outcome = (
        gap_alerts.acknowledge(store, request, series, get_captured_days(store))
        .first()
        .outcome
    )
    print(outcome)
    return EXIT_OK if outcome in ("accepted", "repeat") else EXIT_REFUSED


def _run_query(spark: SparkSession, config: Config, options: argparse.Namespace) -> int:
    query = all_queries()[options.name]
    try:
        parameters = parse_parameters(query, options.set)
    except ValueError as error:
        raise ConfigError(str(error)) from error
    data_dir = (
        open_store(spark, config).root if options.on_store else _get_tables_dir(config)
    )
    _output_result(query(spark, data_dir, **parameters), options)
    return EXIT_OK


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loadcurve", description="Demand and weather jobs on Spark."
    )
    parser.add_argument("--config", type=Path, default=Path("loadcurve.toml"))
    subparsers = parser.add_subparsers(dest="command", required=True)

    subfolder_args = argparse.ArgumentParser(add_help=False)
    subfolder_args.add_argument(
        "--under", default="", help="look only in this subfolder of a feed"
    )
    save_args = argparse.ArgumentParser(add_help=False)
    save_args.add_argument(
        "--save", metavar="FOLDER", help="write the result here, as Parquet"
    )
    as_of_args = argparse.ArgumentParser(add_help=False)
    as_of_args.add_argument(
        "--as-of", type=dt.date.fromisoformat, default=dt.date.today()
    )

    follow_parser = subparsers.add_parser(
        "follow", help="load what has landed since the last time"
    )
    follow_parser.add_argument(
        "--feed", choices=COMMANDS, help="follow only this feed's folder"
    )
    follow_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep looking, as in '5 minutes'"
    )
    follow_parser.set_defaults(run=_run_follow)

    load_parser = subparsers.add_parser(
        "load", parents=[save_args], help="load one download from any path"
    )
    load_parser.add_argument("feed", choices=(MONTHLY, WEATHER))
    load_parser.add_argument("path")
    load_parser.add_argument("--area", type=int, required=True)
    load_parser.add_argument("--series", type=int, help="needed for a monthly file")
    load_parser.add_argument(
        "--captured-at", type=dt.datetime.fromisoformat, default=dt.datetime.now()
    )
    load_parser.set_defaults(run=_run_load_path)

    load_list_parser = subparsers.add_parser(
        "load-list", parents=[save_args], help="load a list of downloads"
    )
    load_list_parser.add_argument(
        "requests", help=f"a CSV file with a header and the columns {REQUESTS_SCHEMA}"
    )
    load_list_parser.set_defaults(run=_run_load_list)

    for feed in COMMANDS:
        feed_parser = subparsers.add_parser(
            feed, parents=[subfolder_args], help=f"load the {feed} files"
        )
        selection_group = feed_parser.add_mutually_exclusive_group()
        selection_group.add_argument(
            "--only-new", action="store_true", help="pass over files seen before"
        )
        selection_group.add_argument(
            "--file", help="load only the file with this name or capture id"
        )
        feed_parser.set_defaults(run=_run_load)

    day_parser = subparsers.add_parser(
        "day", parents=[subfolder_args, as_of_args], help="load one day's daily files"
    )
    day_parser.add_argument(
        "day", nargs="?", type=dt.date.fromisoformat, help="by default yesterday"
    )
    day_parser.set_defaults(run=_run_load_day)

    for name, handler, parents, help_text in (
        (
            "supply",
            _run_supply,
            [subfolder_args],
            "load the monthly files' supply by fuel",
        ),
        ("archive", _run_archive, [subfolder_args], "retain the demand files"),
        ("reload", _run_reload, [], "load the retained files afresh"),
        (
            "history",
            _run_history,
            [],
            "rebuild every reading's versions from the retained files",
        ),
        ("backfill", _run_backfill, [], "load months in order"),
        (
            "gaps",
            _run_gaps,
            [as_of_args],
            "report the days missing from the daily feed",
        ),
        (
            "files",
            _files,
            [save_args],
            "list every file's outcome, and what the tables keep of it",
        ),
        (
            "close",
            _run_close_months,
            [as_of_args, save_args],
            "merge past months, and list those not yet corrected",
        ),
    ):
        subparsers.add_parser(name, parents=parents, help=help_text).set_defaults(
            run=handler
        )

    ack_parser = subparsers.add_parser(
        "ack", help="acknowledge that a series' day is lost for good"
    )
    ack_parser.add_argument("series_id", type=int)
    ack_parser.add_argument("day", type=dt.date.fromisoformat)
    ack_parser.add_argument("--note")
    ack_parser.set_defaults(run=_run_ack)

    query_parser = subparsers.add_parser(
        "query", parents=[save_args], help="run a ready-made query"
    )
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    query_parser.add_argument(
        "--on-store", action="store_true", help="report on what has been loaded"
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code; the codes are documented in `loadcurve.jobs.commands`."""
    options = _build_parser().parse_args(argv)
    try:
        config = read_config(options.config)
        logging.basicConfig()
        logging.getLogger("loadcurve").setLevel(config.log_level)
        return options.run(build_session(), config, options)
    except ConfigError as error:
        print(f"unusable configuration: {error}", file=sys.stderr)
        return EXIT_BAD_CONFIG
    except Exception:
        log.exception("%s failed in an unforeseen way", options.command)
        return EXIT_FAILED
