"""Rebuild the revision history of readings, which the publisher corrects without versioning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadcurve.jobs.parallel import run_concurrently
from loadcurve.jobs.screening import screened
from loadcurve.operators.revisions import revision_history
from loadcurve.schemas import DAILY, MONTHLY
from loadcurve.storage.store import Store
from loadcurve.storage.table import Table


def demand_history_table(store: Store) -> Table:
    """Return the table that holds the most recently rebuilt `revision_history`."""
    return store.table(
        "demand_history",
        "series_id bigint, ts timestamp_ntz, version_no int, valid_from timestamp_ntz, "
        "valid_to timestamp_ntz, source string, demand_mw double, solar_mw double, "
        "wind_mw double, wind_solar_mw double, supply_total_mw double",
        month_of="ts",
        sort_by=["series_id", "ts", "version_no"],
        rebalance=True,
    )


def rebuild_history(store: Store, daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Quarantine rejected captures and rebuild `demand_history_table` from the accepted ones."""
    history = demand_history_table(store)
    with (
        screened(store, DAILY, daily, store.demand) as daily_batch,
        screened(store, MONTHLY, monthly, store.demand) as monthly_batch,
    ):
        run_concurrently(
            store.spark,
            lambda: history.replace(
                revision_history(daily_batch.accepted, monthly_batch.accepted)
            ),
            lambda: daily_batch.quarantine(store),
            lambda: monthly_batch.quarantine(store),
        )
    store.record_status(
        "history", {DAILY: daily_batch.verdicts, MONTHLY: monthly_batch.verdicts}
    )
    return history.read()
