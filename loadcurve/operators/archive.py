"""Build a month spine and a backfill plan from each series' archive of monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, explode, lead, when

from loadcurve.functions.frames import keep_last
from loadcurve.functions.logic import case_when
from loadcurve.functions.times import month_start, month_sequence
from loadcurve.schemas import CAPTURE_ORDER
from loadcurve.verdicts import HALT

LOADED = "loaded"
HALTED = "halted"


def build_month_spine(captures: DataFrame) -> DataFrame:
    """Return one row per series and calendar month, from the first to the last month requested.

    Each month has the columns of its latest capture with ``available`` true, or nulls if there is
    none. Captures are first deduplicated to one per month to keep the per-series window small.
    """
    key = ["series_id", "file_month"]
    latest = keep_last(
        captures.withColumn("file_month", month_start("file_month")),
        key,
        ["available", *CAPTURE_ORDER],
    )
    next_requested_month = lead("file_month").over(
        Window.partitionBy("series_id").orderBy("file_month")
    )
    has_capture = col("available") & (col("month") == col("file_month"))
    value_cols = [name for name in captures.columns if name not in (*key, "available")]
    return (
        latest.withColumn(
            "until", coalesce(add_months(next_requested_month, -1), "file_month")
        )
        .withColumn("month", explode(month_sequence("file_month", "until")))
        .select(
            "series_id",
            col("month").alias("file_month"),
            *(when(has_capture, col(name)).alias(name) for name in value_cols),
        )
    )


def plan_backfill(verdicts: DataFrame) -> DataFrame:
    """Add a ``status`` to each `build_month_spine` row: loaded, skipped, halted or not_reached.

    Unavailable months are skipped. An invalid file makes every later file in its series suspect,
    so the backfill for that series halts there.
    """
    months = build_month_spine(
        verdicts.withColumn("available", col("reason") != "unavailable")
    )
    halt_month = when(col("verdict") == HALT, col("file_month"))
    first_halt_month = F.min(halt_month).over(Window.partitionBy("series_id"))
    status = case_when(
        (col("file_month") > first_halt_month, "not_reached"),
        (col("file_month") == first_halt_month, HALTED),
        (col("capture_id").isNull(), "skipped"),
        otherwise=LOADED,
    )
    return months.withColumn("status", status)
