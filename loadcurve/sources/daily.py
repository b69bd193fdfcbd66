"""Read the preliminary feed: one CP932 CSV file per series and day, in kWh per half-hour.

Each file is parsed and validated as a single row, with its lines in an array column. This avoids
a shuffle and lets a file be accepted or rejected as a whole before it is exploded into readings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    array_size,
    col,
    concat,
    create_map,
    datediff,
    exists,
    explode,
    get,
    inline,
    lit,
    nullifzero,
    regexp_extract,
    regexp_replace,
    struct,
    to_date,
    transform,
    when,
)

from loadcurve.functions.decoding import CP932, decode_strictly, limit_arrow_batch_size
from loadcurve.functions.frames import with_columns_evaluated_once
from loadcurve.functions.logic import all_of, case_when
from loadcurve.functions.text import (
    cell_at,
    find_column_position,
    lines_after,
    split_cells,
    split_lines,
    to_number,
    to_wall_clock,
    trim,
    trimmed_cells,
)
from loadcurve.schemas import (
    PERIODS_PER_DAILY_FILE,
    PERIOD_HOURS,
    RETENTION_DAYS,
    UNPUBLISHED_PERIOD,
)
from loadcurve.verdicts import OK, verdict_for

# Source column names: date, period start, and the prefixes of the two measures.
DATE_COLUMN = "日付"
START_COLUMN = "時間帯_自"
MEASURE_PREFIXES = {
    "demand": "エリア総需要量",
    "wind_solar": "エリア風力・太陽光発電量",
}

UNIT = "kWh"
KWH_PER_MW = 1000 * PERIOD_HOURS
LAST_HEADER_LINE = 10

_BRACKETS_AT_END = r"[(（]([^()（）]*)[)）]\z"


@dataclass(frozen=True)
class Bounds:
    """Inclusive ranges of plausible values, used to catch values reported in the wrong unit."""

    demand_mw: tuple[float, float] = (1500.0, 6000.0)
    wind_solar_mw: tuple[float, float] = (0.0, 3000.0)


DEFAULT_BOUNDS = Bounds()


def _is_http_ok() -> Column:
    return col("http_status").eqNullSafe(200)


def with_header(captures: DataFrame) -> DataFrame:
    """Add the decoded ``lines``, the ``header_line`` number and the ``header`` cells.

    Also adds ``source_stamp``: the publisher's update timestamp from the line above the header,
    or ``?`` if the file has no banner.
    """

    def is_header(cells: Column) -> Column:
        return (
            array_contains(cells, DATE_COLUMN)
            & array_contains(cells, START_COLUMN)
            & exists(cells, lambda cell: cell.startswith(MEASURE_PREFIXES["demand"]))
        )

    text = decode_strictly(when(_is_http_ok(), col("content")), CP932)
    header_candidates = transform(F.slice("lines", 1, LAST_HEADER_LINE), split_cells)
    position = array_position(transform(header_candidates, is_header), True).cast("int")
    files = with_columns_evaluated_once(
        limit_arrow_batch_size(captures), lines=split_lines(text)
    )
    files = with_columns_evaluated_once(files, header_line=nullifzero(position))
    line_no = col("header_line")
    return with_columns_evaluated_once(
        files,
        header=split_cells(get("lines", line_no - 1)),
        source_stamp=when(line_no == 1, "?").otherwise(trim(get("lines", line_no - 2))),
    )


def _resolve_column(prefix: str) -> Column:
    """Resolve the position and unit of the single header column that starts with ``prefix``."""
    matching_names = F.filter("header", lambda name: name.startswith(prefix))
    match_count = array_size(matching_names)
    name = when(match_count == 1, get(matching_names, 0))
    unit = trim(regexp_extract(trim(name), _BRACKETS_AT_END, 1))
    status = case_when(
        (match_count == 0, "absent"),
        (match_count > 1, "ambiguous"),
        (unit == UNIT, OK),
        otherwise="wrong_unit",
    )
    return struct(
        match_count.alias("matches"),
        array_position("header", name).cast("int").alias("column_no"),
        when(unit != "", unit).alias("unit"),
        status.alias("status"),
    )


def _with_column_positions(captures: DataFrame) -> DataFrame:
    """Add the positions of the date and start columns, and one struct per measure."""
    return with_columns_evaluated_once(
        with_header(captures),
        date_column=find_column_position(col("header"), DATE_COLUMN),
        start_column=find_column_position(col("header"), START_COLUMN),
        **{
            measure: _resolve_column(prefix)
            for measure, prefix in MEASURE_PREFIXES.items()
        },
    )


def _units_ok() -> Column:
    return all_of(col(measure)["status"] == OK for measure in MEASURE_PREFIXES)


def _with_periods(captures: DataFrame, bounds: Bounds) -> DataFrame:
    """Add ``periods``: every non-blank line below the header, parsed and classified."""

    def extract_fields(cells: Column, index: Column) -> Column:
        return struct(
            (col("header_line") + 1 + index).alias("line_no"),
            exists(cells, lambda cell: cell != "").alias("filled"),
            cell_at(cells, col("date_column")).alias("date"),
            cell_at(cells, col("start_column")).alias("start"),
            cell_at(cells, col("demand.column_no")).alias("demand"),
            cell_at(cells, col("wind_solar.column_no")).alias("wind_solar"),
        )

    def parse_fields(raw: Column) -> Column:
        ts_text = concat(raw["date"], lit(" "), raw["start"])
        iso_text = regexp_replace(ts_text, r"\A(....)(..)", "$1-$2-")
        return struct(
            raw.alias("text"),
            to_wall_clock(ts_text, r"\d{8} \d\d?:\d\d?", iso_text).alias("ts"),
            (to_number(raw["demand"]) / KWH_PER_MW).alias("demand_mw"),
            (to_number(raw["wind_solar"]) / KWH_PER_MW).alias("wind_solar_mw"),
        )

    def classify_line(line: Column) -> Column:
        raw = line["text"]
        is_parsed = (
            line["ts"].isNotNull()
            & line["demand_mw"].isNotNull()
            & (line["wind_solar_mw"].isNotNull() | (raw["wind_solar"] == ""))
        )
        blank_status = when(
            raw["start"] == UNPUBLISHED_PERIOD, "expected_blank"
        ).otherwise("pending")
        status = case_when(
            (raw["demand"] == "", blank_status),
            (~is_parsed, "unparseable"),
            (~line["demand_mw"].between(*bounds.demand_mw), "out_of_range"),
            (~line["wind_solar_mw"].between(*bounds.wind_solar_mw), "out_of_range"),
            otherwise=OK,
        )
        value_fields = ("ts", "demand_mw", "wind_solar_mw")
        return struct(
            raw["line_no"].alias("line_no"),
            raw["start"].alias("start"),
            status.alias("status"),
            *(when(is_parsed, line[name]).alias(name) for name in value_fields),
        )

    body = when(_units_ok(), lines_after(col("lines"), col("header_line")))
    raw_rows = transform(transform(body, trimmed_cells), extract_fields)
    non_blank_rows = F.filter(raw_rows, lambda raw: raw["filled"])
    periods = transform(transform(non_blank_rows, parse_fields), classify_line)
    return with_columns_evaluated_once(
        _with_column_positions(captures), periods=periods
    )


def locate_headers(captures: DataFrame) -> DataFrame:
    """Locate the header of each HTTP 200 capture by content, since the banner length varies."""
    status = case_when(
        (col("lines").isNull(), "encoding"),
        (col("header_line").isNull(), "no_header"),
        otherwise="found",
    )
    return with_header(captures.where(_is_http_ok())).select(
        "capture_id",
        status.alias("status"),
        "header_line",
        array_size("header").alias("column_count"),
        "source_stamp",
    )


def resolve_unit_columns(captures: DataFrame) -> DataFrame:
    """Return the column position and declared unit of each measure in each file with a header.

    The unit must be exactly kWh. A substring match, such as kWh/h, would load values at the wrong
    scale, which the range check may not catch.
    """
    measures = create_map(
        *(x for name in MEASURE_PREFIXES for x in (lit(name), col(name)))
    )
    return (
        _with_column_positions(captures)
        .where(col("header_line").isNotNull())
        .select("capture_id", explode(measures).alias("measure", "resolved"))
        .select("capture_id", "measure", "resolved.*")
    )


def classify_lines(captures: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Return each data line in MW with its status. Out-of-range values are flagged, not clamped."""
    return (
        _with_periods(captures, bounds)
        .select("capture_id", inline("periods"))
        .drop("start")
    )


def parse(captures: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Validate each capture, adding ``verdict``, ``reason`` and, if accepted, its ``rows``.

    The period count must match exactly: a 48th measured period indicates an upstream change.
    """

    def filter_by_status(*statuses: str) -> Column:
        return F.filter("periods", lambda line: line["status"].isin(*statuses))

    def format_period_name(line: Column) -> Column:
        fallback_name = concat(lit("line "), line["line_no"].cast("string"))
        return when(line["start"] == "", fallback_name).otherwise(line["start"])

    measured = filter_by_status(OK)
    pending = filter_by_status("pending")
    not_found = col("http_status") == 404
    age_days = datediff(to_date("captured_at"), "file_date")
    reason_expr = case_when(
        (not_found & (age_days >= RETENTION_DAYS), "expired"),
        (not_found, "unpublished"),
        (~_is_http_ok(), "http"),
        (col("lines").isNull(), "encoding"),
        (col("header_line").isNull(), "header"),
        (~_units_ok(), "unit"),
        (array_size(filter_by_status("unparseable", "out_of_range")) > 0, "row"),
        (array_size(pending) > 0, "pending"),
        (array_size(measured) != PERIODS_PER_DAILY_FILE, "count"),
        otherwise=OK,
    )
    reason = col("reason")
    has_row_count = reason.isin("pending", "count", OK)
    pending_names = array_join(transform(pending, format_period_name), ",")
    rows = transform(measured, lambda line: line.dropFields("start", "status"))
    return with_columns_evaluated_once(
        _with_periods(captures, bounds), reason=reason_expr
    ).select(
        *captures.columns,
        verdict_for(reason).alias("verdict"),
        reason,
        "source_stamp",
        when(has_row_count, array_size(measured)).cast("bigint").alias("measured_rows"),
        when(reason == "pending", pending_names).alias("pending_periods"),
        when(reason == OK, rows).alias("rows"),
    )


def read_demand(captures: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Return the half-hourly readings of every accepted file, in MW."""
    rows = parse(captures, bounds).select("capture_id", "series_id", inline("rows"))
    return rows.select(
        "capture_id", "line_no", "series_id", "ts", "demand_mw", "wind_solar_mw"
    )
