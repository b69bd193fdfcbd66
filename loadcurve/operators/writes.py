"""Write modes for applying a batch to a table, each as ``(table, batch) -> new contents``.

All are idempotent. A batch only deletes rows within a scope that it replaces in full. A demand
scope always includes the source, since both feeds may contain the same half-hour.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    sequence,
    struct,
    to_date,
    when,
)

from loadcurve.functions.frames import broadcast_if_small, keep_last
from loadcurve.functions.times import month_start

# Identifies the rows that a replace overwrites. ``period`` is a day, or the first day of a month.
REPLACE_SCOPE_KEY = ["series_id", "source", "period"]


def upsert(
    table: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Insert or update rows by ``key_cols``, without deleting any.

    The batch is deduplicated by key, keeping the last row by ``order_cols``. Only columns present
    in the batch are updated, even if the new value is null. If the table stores leading columns of
    ``order_cols``, a stored row that is newer by those columns is left unchanged.
    """
    update_cols = [
        name for name in table.columns if name in batch.columns and name not in key_cols
    ]
    updates = keep_last(batch, key_cols, order_cols).select(
        *key_cols, struct(*update_cols).alias("update")
    )
    update = col("update")
    should_update = update.isNotNull()
    if version_cols := [name for name in order_cols if name in update_cols]:
        should_update &= struct(
            *(update[name].alias(name) for name in version_cols)
        ) >= struct(*version_cols)
    merged_values = {
        name: when(should_update, update[name]).otherwise(col(name))
        for name in update_cols
    }
    return (
        table.join(updates, list(key_cols), "full")
        .withColumns(merged_values)
        .select(*table.columns)
    )


def _replace_periods(
    table: DataFrame,
    batch: DataFrame,
    scopes: DataFrame | None,
    to_period: Callable[[str], Column],
) -> DataFrame:
    if scopes is None:
        scopes = (
            batch.withColumn("period", to_period("ts"))
            .select(*REPLACE_SCOPE_KEY)
            .distinct()
        )
    retained_rows = table.withColumn("period", to_period("ts")).join(
        scopes, REPLACE_SCOPE_KEY, "left_anti"
    )
    return retained_rows.unionByName(batch, allowMissingColumns=True).select(
        *table.columns
    )


def replace_days(
    table: DataFrame, batch: DataFrame, scopes: DataFrame | None = None
) -> DataFrame:
    """Overwrite the calendar days present in the batch, per series and source.

    If these days are already known, pass their `REPLACE_SCOPE_KEY` columns as ``scopes`` to avoid
    an extra pass over the batch.
    """
    return _replace_periods(table, batch, scopes, to_date)


def replace_months(
    table: DataFrame, batch: DataFrame, scopes: DataFrame | None = None
) -> DataFrame:
    """Like `replace_days`, for whole calendar months. Periods the batch omits are deleted."""
    return _replace_periods(table, batch, scopes, month_start)


def replace_spans(
    table: DataFrame,
    batch: DataFrame,
    spans: DataFrame,
    order_cols: Sequence[str],
    span_days: int,
) -> DataFrame:
    """Union stored and new weather rows, dropping those covered by a newer span.

    ``spans`` has ``area_id`` and the inclusive bounds ``first_ts`` and ``last_ts``. All three
    DataFrames have ``order_cols``, which define recency. Spans are split at midnight and identical
    segments are deduplicated to the latest, so each row joins against only a few segments however
    many downloads overlap in its area. ``span_days``, the total number of days across all spans,
    is an upper bound on the number of segments.
    """
    day_start = col("span_day").cast("timestamp_ntz")
    day_end = day_start + expr("INTERVAL '23:59:59.999999' HOUR TO SECOND")
    days = explode(sequence(to_date("first_ts"), to_date("last_ts")))
    segments = spans.withColumn("span_day", days).select(
        col("area_id").alias("span_area"),
        "span_day",
        greatest("first_ts", day_start).alias("span_from"),
        least("last_ts", day_end).alias("span_to"),
        struct(*order_cols).alias("span_rank"),
    )
    latest_segments = keep_last(
        segments, ["span_area", "span_day", "span_from", "span_to"], ["span_rank"]
    )
    is_superseded = (
        (col("area_id") == col("span_area"))
        & (to_date("ts") == col("span_day"))
        & col("ts").between(col("span_from"), col("span_to"))
        & (struct(*order_cols) < col("span_rank"))
    )
    all_rows = table.unionByName(batch.select(*table.columns))
    return all_rows.join(
        broadcast_if_small(latest_segments, span_days), is_superseded, "left_anti"
    )
