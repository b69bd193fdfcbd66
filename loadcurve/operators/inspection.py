"""Profile raw, unvalidated landed files: their sizes, encodings and column layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    date_format,
    decode,
    encode,
    get,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    replace,
    sort_array,
    transform,
    try_validate_utf8,
    when,
)

from loadcurve.functions.decoding import CP932, decode_strictly, limit_arrow_batch_size
from loadcurve.functions.frames import with_columns_evaluated_once
from loadcurve.functions.logic import case_when
from loadcurve.functions.text import split_lines
from loadcurve.operators.archive import build_month_spine
from loadcurve.sources.monthly import HEADER_LINE

PREVIEW_LINES = 3

# Maps each byte to one character, so raw bytes can be searched and sliced before decoding.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def _head_lines(text: Column, count: int) -> Column:
    return split_lines(regexp_extract(text, rf"\A(?:[^\n]*+\n?){{{count}}}", 0))


def _field_count(line: Column) -> Column:
    return regexp_count(line, lit(",")) + 1


def profile_files(captures: DataFrame) -> DataFrame:
    """Replace ``content`` with its size, line endings, candidate encodings and first lines."""
    content = col("content")
    raw = col("raw")
    preview = col("preview")
    decoded = {
        "utf-8": try_validate_utf8(content.cast("string")),
        CP932: decode_strictly(content, CP932),
        "shift_jis": decode_strictly(content, "shift_jis"),
    }
    files = limit_arrow_batch_size(captures).where(content.isNotNull())
    files = with_columns_evaluated_once(
        files, raw=decode(content, _SINGLE_BYTE_CHARSET), **decoded
    )
    files = with_columns_evaluated_once(
        files, preview=_head_lines(coalesce(*decoded), PREVIEW_LINES)
    )

    def count_line_fields(line_no: int) -> Column:
        field_count = coalesce(_field_count(get(preview, line_no - 1)), lit(0))
        return when(preview.isNotNull(), field_count).alias(f"fields_line{line_no}")

    newline_count = octet_length(raw) - octet_length(replace(raw, lit("\n")))
    unterminated_line_count = ((raw != "") & ~raw.endswith("\n")).cast("bigint")
    line_ending = (
        when(raw.contains("\r\n"), "CRLF")
        .when(raw.contains("\n"), "LF")
        .otherwise("none")
    )
    return files.select(
        *(name for name in captures.columns if name != "content"),
        octet_length(content).cast("bigint").alias("byte_count"),
        (newline_count + unterminated_line_count).alias("line_count"),
        line_ending.alias("line_ending"),
        *(
            col(name).isNotNull().alias(f"is_{name.replace('-', '')}")
            for name in decoded
        ),
        case_when(*((col(name).isNotNull(), name) for name in decoded)).alias(
            "encoding"
        ),
        array_join(preview, "\n").alias("first_lines"),
        count_line_fields(1),
        count_line_fields(2),
    )


def layout_drift(captures: DataFrame) -> DataFrame:
    """Detect schema drift by grouping each series' months by their latest file's exact header.

    Layouts are numbered from 1 in order of first appearance. Layout 0 holds the months whose header
    cannot be read. Only the header is decoded, so invalid bytes later in the file do not affect it.
    """
    leading_lines = _head_lines(decode("content", _SINGLE_BYTE_CHARSET), HEADER_LINE)
    header_bytes = encode(get(leading_lines, HEADER_LINE - 1), _SINGLE_BYTE_CHARSET)
    headers = limit_arrow_batch_size(captures).withColumns(
        {
            "available": col("content").isNotNull(),
            "header": decode_strictly(header_bytes, CP932),
        }
    )
    layouts = (
        build_month_spine(headers.drop("content"))
        .groupBy("series_id", "header")
        .agg(sort_array(collect_list("file_month")).alias("months"))
    )
    layout_window = Window.partitionBy("series_id").orderBy(array_min("months"))
    running_header_count = F.count("header").over(layout_window)
    layout_no = when(col("header").isNull(), 0).otherwise(running_header_count)
    month_labels = transform("months", lambda month: date_format(month, "yyyyMM"))
    return layouts.select(
        "series_id",
        layout_no.cast("int").alias("layout_no"),
        "header",
        _field_count(col("header")).alias("column_count"),
        array_size("months").cast("bigint").alias("month_count"),
        array_min("months").alias("first_month"),
        array_max("months").alias("last_month"),
        array_join(month_labels, ",").alias("months"),
    )
