"""Apply a backlog of merges, day reloads and month reloads in bulk, as if run sequentially.

Only three writes determine a half-hour's final state: the last reload of its month, the last reload
of its day after that, and the last merge after both. Applying just those, in that order, gives the
same table as replaying the whole log.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_date

from loadcurve.functions.frames import broadcast_if_small, keep_last
from loadcurve.functions.times import month_start
from loadcurve.operators.constraints import (
    MERGE,
    REPLACE_DAY,
    REPLACE_MONTH,
    nan_as_null,
)
from loadcurve.operators.writes import (
    REPLACE_SCOPE_KEY,
    replace_days,
    replace_months,
    upsert,
)
from loadcurve.schemas import DEMAND_COLUMNS, DEMAND_KEY

_WRITE_ORDER = ["batch_id", "line_no"]

# Ordered from the widest scope to the narrowest.
_REPLACE_MODES = (
    (REPLACE_MONTH, month_start, replace_months),
    (REPLACE_DAY, to_date, replace_days),
)


def _drop_overwritten(
    writes: DataFrame, period: Column, reloads: DataFrame
) -> DataFrame:
    """Drop the ``writes`` that are overwritten by a later reload of their ``period``."""
    reload_scopes = reloads.select(
        *REPLACE_SCOPE_KEY, col("batch_id").alias("reload_id")
    )
    return (
        writes.withColumn("period", period)
        .join(reload_scopes, REPLACE_SCOPE_KEY, "left")
        .where(col("reload_id").isNull() | (col("reload_id") < col("batch_id")))
        .select(*writes.columns)
    )


def replay_batches(
    table: DataFrame,
    batches: DataFrame,
    accepted: DataFrame,
    batch_counts: Mapping[str, int],
    merge_predicate: Column | None = None,
) -> DataFrame:
    """Apply the ``accepted`` batches from `check_batches` to ``table`` in ``batch_id`` order.

    ``batch_counts`` is the number of accepted batches per write mode. ``merge_predicate`` is a
    predicate on ``ts`` that all merged rows satisfy; other rows skip the upsert's shuffle. Merges
    do not update ``supply_total_mw``, which keeps its existing value.
    """
    rows = nan_as_null(batches)

    def filter_by_mode(writes: DataFrame, mode: str) -> DataFrame:
        return writes.where(col("write_mode") == mode)

    def get_batch_rows(selected_batches: DataFrame, mode: str) -> DataFrame:
        return filter_by_mode(rows, mode).join(
            selected_batches.select("batch_id"), "batch_id", "left_semi"
        )

    merge_count = batch_counts.get(MERGE, 0)
    merges = get_batch_rows(
        broadcast_if_small(filter_by_mode(accepted, MERGE), merge_count), MERGE
    )
    merges = keep_last(merges.drop("supply_total_mw"), DEMAND_KEY, _WRITE_ORDER)
    for mode, period_fn, replace_fn in _REPLACE_MODES:
        if not batch_counts.get(mode):
            continue
        reloads = filter_by_mode(accepted, mode).withColumn(
            "period", to_date("scope_start")
        )
        last_reloads = broadcast_if_small(
            keep_last(reloads, REPLACE_SCOPE_KEY, ["batch_id"]), batch_counts[mode]
        )
        table = replace_fn(
            table,
            get_batch_rows(last_reloads, mode).select(*DEMAND_COLUMNS).distinct(),
            last_reloads,
        )
        accepted = _drop_overwritten(accepted, period_fn("scope_start"), last_reloads)
        merges = _drop_overwritten(merges, period_fn("ts"), last_reloads)
    if not merge_count:
        return table
    in_scope = lit(True) if merge_predicate is None else merge_predicate
    return upsert(table.where(in_scope), merges, DEMAND_KEY, _WRITE_ORDER).union(
        table.where(~in_scope)
    )
