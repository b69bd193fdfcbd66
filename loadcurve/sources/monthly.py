"""Read the corrected feed: one CP932 CSV file per series and month, in MW.

Column order differs between layouts, so positions are resolved from each file's header. As with
daily files, each file is parsed and validated as a single row, which avoids a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    get,
    inline,
    lit,
    replace,
    struct,
    transform,
    when,
)

from loadcurve.functions.decoding import CP932, decode_strictly, limit_arrow_batch_size
from loadcurve.functions.frames import with_columns_evaluated_once
from loadcurve.functions.logic import all_of, case_when, is_true
from loadcurve.functions.text import (
    cell_at,
    find_column_position,
    lines_after,
    split_lines,
    to_number,
    to_wall_clock,
    trimmed_cells,
)
from loadcurve.functions.times import month_start
from loadcurve.schemas import DEMAND_MEASURES
from loadcurve.verdicts import OK, verdict_for

HEADER_LINE = 2

# Source column names, keyed by output column name.
DATE_COLUMN = "DATE"
TIME_COLUMN = "TIME"
MEASURE_COLUMNS = {
    "demand_mw": "エリア需要",
    "solar_mw": "太陽光発電実績",
    "wind_mw": "風力発電実績",
    "supply_total_mw": "合計",
}
CURTAILMENT_COLUMNS = {
    "solar_curtailed_mw": "太陽光出力制御量",
    "wind_curtailed_mw": "風力出力制御量",
    "thermal_curtailed_mw": "火力出力制御量",
    "biomass_curtailed_mw": "バイオマス出力制御量",
}
SUPPLY_COLUMNS = {
    "nuclear_mw": "原子力",
    "lng_mw": "火力(LNG)",
    "coal_mw": "火力(石炭)",
    "oil_mw": "火力(石油)",
    "thermal_other_mw": "火力(その他)",
    "hydro_mw": "水力",
    "geothermal_mw": "地熱",
    "biomass_mw": "バイオマス",
    "solar_mw": "太陽光発電実績",
    "wind_mw": "風力発電実績",
    "pumped_storage_mw": "揚水",
    "battery_mw": "蓄電池",
    "interconnector_mw": "連系線",
    "other_mw": "その他",
}

REQUIRED_COLUMNS = (DATE_COLUMN, TIME_COLUMN, *MEASURE_COLUMNS.values())


def _with_periods(captures: DataFrame, optional: Mapping[str, str]) -> DataFrame:
    """Add ``lines``, the ``missing`` column names, and ``periods`` (parsed lines with a date)."""
    measures = {**MEASURE_COLUMNS, **optional}
    source_columns = {"date": DATE_COLUMN, "time": TIME_COLUMN, **measures}

    def extract_fields(cells: Column, index: Column) -> Column:
        return struct(
            (index + (HEADER_LINE + 1)).alias("line_no"),
            *(
                cell_at(cells, col(f"{name}_column")).alias(name)
                for name in source_columns
            ),
        )

    def parse_fields(raw: Column) -> Column:
        ts_text = concat(raw["date"], lit(" "), raw["time"])
        iso_text = replace(ts_text, lit("/"), lit("-"))
        return struct(
            raw["line_no"].alias("line_no"),
            to_wall_clock(ts_text, r"\d{4}/\d\d?/\d\d? \d\d?:\d\d?", iso_text).alias(
                "ts"
            ),
            *(to_number(raw[name]).alias(name) for name in measures),
        )

    header_line = coalesce(get("lines", HEADER_LINE - 1), lit(""))
    text = decode_strictly(col("content"), CP932)
    files = with_columns_evaluated_once(
        limit_arrow_batch_size(captures), lines=split_lines(text)
    )
    files = with_columns_evaluated_once(files, header=trimmed_cells(header_line))
    files = with_columns_evaluated_once(
        files,
        missing=array_except(lit(list(REQUIRED_COLUMNS)), "header"),
        **{
            f"{name}_column": find_column_position(col("header"), label)
            for name, label in source_columns.items()
        },
    )
    body = when(array_size("missing") == 0, lines_after(col("lines"), HEADER_LINE))
    raw_rows = transform(transform(body, trimmed_cells), extract_fields)
    dated_rows = F.filter(raw_rows, lambda raw: raw["date"] != "")
    return with_columns_evaluated_once(
        files, periods=transform(dated_rows, parse_fields)
    )


def _has_bad_timestamp() -> Column:
    return exists("periods", lambda period: period["ts"].isNull())


def with_wind_solar(rows: DataFrame) -> DataFrame:
    """Add the sum of wind and solar, the only renewable measure available from both feeds."""
    return rows.withColumn("wind_solar_mw", col("solar_mw") + col("wind_mw"))


def parse(captures: DataFrame, optional: Mapping[str, str] | None = None) -> DataFrame:
    """Validate each capture, adding ``verdict``, ``reason`` and, if accepted, month and ``rows``.

    ``optional`` specifies extra columns to read into ``rows``; they are null if a file lacks them.
    """

    def has_invalid_values(period: Column) -> Column:
        return ~is_true(
            all_of(period[name] >= 0 for name in ("demand_mw", "solar_mw", "wind_mw"))
        )

    timestamps = col("periods.ts")
    row_count = array_size("periods")
    data_month = month_start(array_min(timestamps))
    reason_expr = case_when(
        (col("content").isNull(), "unavailable"),
        (col("lines").isNull(), "encoding"),
        (array_size("missing") > 0, "columns"),
        (_has_bad_timestamp(), "timestamp"),
        (row_count == 0, "empty"),
        (data_month != month_start(array_max(timestamps)), "months"),
        (exists("periods", has_invalid_values), "values"),
        (array_size(array_distinct(timestamps)) < row_count, "duplicate"),
        otherwise=OK,
    )
    reason = col("reason")
    body_line_count = array_size(
        array_remove(lines_after(col("lines"), HEADER_LINE), "")
    )
    return with_columns_evaluated_once(
        _with_periods(captures, optional or {}), reason=reason_expr
    ).select(
        *captures.columns,
        verdict_for(reason).alias("verdict"),
        reason,
        when(reason == "columns", array_join("missing", ",")).alias("missing_columns"),
        when(reason == OK, data_month).alias("data_month"),
        when(reason == OK, row_count).cast("bigint").alias("row_count"),
        when(reason == OK, body_line_count - row_count)
        .cast("bigint")
        .alias("dropped_rows"),
        when(reason == OK, col("periods")).alias("rows"),
    )


def read_demand(captures: DataFrame) -> DataFrame:
    """Return the half-hourly readings of every parseable file, even if it fails validation."""
    return (
        _with_periods(captures, {})
        .where(~_has_bad_timestamp())
        .select("capture_id", "series_id", inline("periods"))
        .transform(with_wind_solar)
        .select("capture_id", "line_no", "series_id", "ts", *DEMAND_MEASURES)
    )
