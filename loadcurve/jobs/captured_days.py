"""Index of the days on which each series has daily rows, to avoid rescanning the readings.

A small table lists the series and days in each folder of daily readings. Folders are immutable, so
the index is updated incrementally by scanning unindexed folders and dropping entries for folders
no longer in use. This works whichever job wrote or deleted the rows, and after any interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, sort_array, to_date

from loadcurve.operators import gaps
from loadcurve.schemas import DAILY
from loadcurve.storage.store import Store
from loadcurve.storage.table import Table, partition_filter


def day_index_table(store: Store) -> Table:
    """Return the index of ``days`` with daily rows, per series and demand folder (``origin``)."""
    return store.table(
        "captured_days",
        "origin string, series_id bigint, data_month date, days array<date>",
        month_of="data_month",
        sort_by=["series_id"],
        rebalance=True,
    )


def _diff_indexed_folders(store: Store) -> tuple[set[str], set[str]]:
    """Return the daily folders missing from the index, and the indexed folders no longer in use."""
    demand = store.demand
    active = {
        path.removeprefix(f"{demand.path}/") for path in demand.folders(source=[DAILY])
    }
    origins = day_index_table(store).read().select("origin").distinct()
    indexed = {origin for (origin,) in origins.collect()}
    return active - indexed, indexed - active


def _build_index_entries(store: Store, folders: set[str]) -> DataFrame:
    readings = store.demand.read_folders(folders)
    days = sort_array(collect_set(to_date("ts"))).alias("days")
    entries = readings.groupBy("folder", "series_id", "month").agg(days)
    return entries.withColumnsRenamed({"folder": "origin", "month": "data_month"})


def update_day_index(store: Store) -> None:
    """Index the folders written since the last update and drop stale entries."""
    added, removed = _diff_indexed_folders(store)
    if added or removed:
        day_index_table(store).rewrite(
            lambda _: _build_index_entries(store, added),
            partition_filter(origin=removed),
        )


def get_captured_days(store: Store) -> DataFrame:
    """Return `gaps.captured_days` for the current store, scanning only unindexed readings."""
    if not store.demand.exists():
        return gaps.captured_days(store.demand_rows())
    added, removed = _diff_indexed_folders(store)
    entries = day_index_table(store).read().where(~partition_filter(origin=removed))
    entries = entries.unionByName(_build_index_entries(store, added))
    return entries.select("series_id", explode("days").alias("gap_date")).distinct()
