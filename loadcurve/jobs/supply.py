"""Load the monthly files' breakdown of supply by fuel, storage and interconnector."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadcurve.jobs.parallel import run_concurrently
from loadcurve.jobs.screening import screened
from loadcurve.operators.captures import apply_monthly
from loadcurve.schemas import MONTHLY
from loadcurve.sources.monthly import SUPPLY_COLUMNS
from loadcurve.storage.store import PROVENANCE_SCHEMA, Store
from loadcurve.storage.table import Table
from loadcurve.verdicts import OK, worst_exit_code


def area_supply_table(store: Store) -> Table:
    """Return the table of half-hourly supply in MW per component.

    Values are negative while a component absorbs power, and null if not published.
    """
    component_ddl = ", ".join(f"{name} double" for name in SUPPLY_COLUMNS)
    return store.table(
        "area_supply",
        f"series_id bigint, ts timestamp_ntz, source string, {component_ddl}, {PROVENANCE_SCHEMA}",
        month_of="ts",
        bucket_of="series_id",
        sort_by=["series_id", "ts"],
    )


def load_supply(store: Store, captures: DataFrame) -> int:
    """Overwrite each series' month in `area_supply` with its latest valid file.

    Returns the job's exit code.
    """
    table = area_supply_table(store)
    with screened(store, MONTHLY, captures, table, SUPPLY_COLUMNS) as batch:

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            return apply_monthly(existing_df, batch.accepted, batch.verdicts[OK])

        partitions = {"month": batch.months, "bucket": batch.buckets}
        run_concurrently(
            store.spark,
            lambda: table.rewrite(
                apply_updates, holding=[batch.months_per_key()], **partitions
            ),
            lambda: batch.quarantine(store),
        )
    exit_code = worst_exit_code(batch.exit_codes)
    store.record_status("supply", {"exit_code": exit_code, "verdicts": batch.verdicts})
    return exit_code
