"""Maintain the nightly alert history for missing daily files as new files arrive."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame

from loadcurve.functions.frames import repartition_if_needed
from loadcurve.functions.times import month_start
from loadcurve.operators.gaps import alert_history
from loadcurve.sources import daily
from loadcurve.storage.store import Store
from loadcurve.storage.table import Table
from loadcurve.streaming.runner import run_stream
from loadcurve.verdicts import is_accepted


def alert_tables(store: Store) -> tuple[Table, Table]:
    """Return the accepted-file log and alert history tables used by `run_gap_alert_stream`."""
    arrivals_table = store.table(
        "daily_arrivals",
        "series_id bigint, file_date date, captured_at timestamp_ntz",
        month_of="file_date",
        rebalance=True,
    )
    alerts_table = store.table(
        "gap_alert_history",
        "series_id bigint, gap_date date, run_date date, state string",
        month_of="gap_date",
        sort_by=["series_id", "gap_date", "run_date"],
        rebalance=True,
    )
    return arrivals_table, alerts_table


def run_gap_alert_stream(
    store: Store,
    captures_df: DataFrame,
    series_df: DataFrame,
    acks_df: DataFrame,
    as_of: dt.date,
) -> Table:
    """Ingest available daily captures and update alerts through the nightly run on ``as_of``.

    Alerts are derived from the expected files, so a series with no captures also raises alerts.
    Each run does one full refresh to pick up the new run date and acknowledgements, even if no
    files have arrived. Subsequent micro-batches refresh only the affected month partitions.
    """
    arrivals_table, alerts_table = alert_tables(store)
    fully_refreshed = False

    def refresh_all() -> None:
        nonlocal fully_refreshed
        alerts_table.replace(
            alert_history(series_df, arrivals_table.read(), acks_df, as_of)
        )
        fully_refreshed = True

    def refresh_months(months: Collection[dt.date]) -> None:
        history_df = alert_history(
            series_df, arrivals_table.read(month=months), acks_df, as_of
        )
        alerts_table.replace(
            history_df.where(month_start("gap_date").isin(months)), month=months
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        appended_df = arrivals_table.append(
            daily.parse(repartition_if_needed(batch_df, "capture_id")).where(
                is_accepted()
            )
        )
        if fully_refreshed:
            refresh_months(
                [
                    row[0]
                    for row in appended_df.select(month_start("file_date"))
                    .distinct()
                    .collect()
                ]
            )
        else:
            refresh_all()

    run_stream(store, "gap_alerts", captures_df, process_batch)
    if not fully_refreshed:
        refresh_all()
    return alerts_table
