"""Strict parsing of lines, CSV cells, numbers and timestamps with native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    btrim,
    coalesce,
    concat,
    element_at,
    get,
    lit,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Unicode whitespace. Spark's built-in `trim` would leave a carriage return or an ideographic space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A cast alone would also accept "12d", "NaN" and hexadecimal.
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Printable ASCII, excluding space and the double quote.
_PLAIN_LINE_PATTERN = r"\A[!#-~]*+\z"

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_AFTER_COMMA_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN})?[^,]*+)'
_QUOTED_CELL_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)'


def trim(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def split_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF. A trailing newline does not add an empty line."""
    normalized = replace(text, lit("\r\n"), lit("\n"))

    def drop_trailing_empty(parts: Column) -> Column:
        return F.slice(
            parts, 1, array_size(parts) - (element_at(parts, -1) == "").cast("int")
        )

    # Bind the parts to a lambda variable so the text is split only once.
    return transform(array(split(normalized, "\n")), drop_trailing_empty)[0]


def lines_after(lines: Column, line_no: Column | int) -> Column:
    """Return the lines after the 1-based line number ``line_no``."""
    return F.slice(lines, line_no + 1, array_size(lines))


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells, without trimming them."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(
            regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), lit('""'), lit('"')
        )
        suffix = regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)
        return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)

    cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_AFTER_COMMA_PATTERN))
    return when(line.contains('"'), transform(cells, unquote)).otherwise(
        split(line, ",")
    )


def trimmed_cells(line: Column) -> Column:
    """Split a CSV line into unquoted, trimmed cells. Most lines take the fast path, a plain split."""
    parsed_cells = transform(split_cells(line), trim)
    return when(line.rlike(_PLAIN_LINE_PATTERN), split(line, ",")).otherwise(
        parsed_cells
    )


def find_column_position(header: Column, name: str) -> Column:
    """Return the 1-based position of the last column called ``name``, or null if there is none."""
    position_from_end = nullifzero(array_position(reverse(header), name))
    return (array_size(header) + 1 - position_from_end).cast("int")


def cell_at(cells: Column, position: Column) -> Column:
    """Return the cell at the 1-based ``position``, or an empty string if the line is too short."""
    return coalesce(get(cells, position - 1), lit(""))


def to_number(text: Column) -> Column:
    """Parse an ASCII decimal with optional sign, fraction and exponent; return null otherwise."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_wall_clock(text: Column, pattern: str, iso_text: Column) -> Column:
    """Cast ``iso_text`` to a timestamp if ``text`` fully matches ``pattern``; return null if invalid.

    The pattern restricts the text to a single format, which the cast alone would not.
    """
    return when(
        text.rlike(rf"\A(?!0000){pattern}\z"), iso_text.try_cast("timestamp_ntz")
    )
