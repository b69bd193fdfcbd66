"""Read manually maintained plant lists: a header followed by ``name,type,capacity`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, get, posexplode, split, when

from loadcurve.functions.logic import case_when
from loadcurve.functions.text import split_lines, trim
from loadcurve.verdicts import OK

_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def read_plant_lines(files: DataFrame) -> DataFrame:
    """Return every line below the header with its ``status``; fields are null unless it is ``ok``.

    The lists are typed by hand, not written by a CSV library, so quotes are treated as literals.
    """
    fields = split("raw_line", ",")
    capacity_text = trim(get(fields, 2))
    capacity = when(
        capacity_text.rlike(_INTEGER_PATTERN), capacity_text.try_cast("int")
    )
    status = case_when(
        (array_size(fields) != 3, "field_count"),
        (capacity.isNull(), "capacity"),
        otherwise=OK,
    )
    is_valid = col("status") == OK
    return (
        files.select(
            "file_id", posexplode(split_lines(col("content"))).alias("i", "raw_line")
        )
        .where(col("i") > 0)
        .withColumn("status", status)
        .select(
            "file_id",
            (col("i") + 1).alias("line_no"),
            "raw_line",
            "status",
            when(is_valid, fields[0]).alias("plant_name"),
            when(is_valid, fields[1]).alias("plant_type"),
            when(is_valid, capacity).cast("bigint").alias("capacity_mw"),
        )
    )


def valid_plants(files: DataFrame) -> DataFrame:
    """Return the valid lines of all lists, without deduplicating lines or files."""
    return read_plant_lines(files).where(col("status") == OK)
