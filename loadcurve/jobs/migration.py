"""Migrate the legacy demand table, which has no wind-plus-solar column, into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from loadcurve.functions.frames import broadcast_if_small
from loadcurve.functions.logic import any_of
from loadcurve.operators.constraints import demand_violations
from loadcurve.schemas import DEMAND_KEY, MONTHLY, TABLES
from loadcurve.storage.scratch import staged
from loadcurve.storage.store import Store
from loadcurve.storage.table import Table


def migration_rejects_table(store: Store) -> Table:
    """Return the table of rows that blocked their series' migration, with the rules they violate."""
    schema = f"{TABLES['legacy_demand']}, broken_rules string"
    return store.table("migration_held_back", schema, sort_by=["series_id", "ts"])


def migrate_legacy(store: Store, legacy: DataFrame) -> int:
    """Migrate each series whose rows all pass validation and return the number of rejected series.

    Rows already in the store are left unchanged, so the migration can be rerun once the rejected
    series are fixed. The legacy table is not modified.
    """
    wind_solar_mw = when(col("source") == MONTHLY, col("wind_mw") + col("solar_mw"))
    rows = legacy.withColumn("wind_solar_mw", wind_solar_mw)

    violations = demand_violations()
    broken_rules = concat_ws(
        ",", *(when(violated, name) for name, violated in violations.items())
    )
    rejects = migration_rejects_table(store)
    rejects.replace(
        rows.where(any_of(violations.values())).withColumn("broken_rules", broken_rules)
    )

    with staged(
        store.spark, rejects.read().select("series_id").distinct(), "held-back"
    ) as rejected_ids:
        rejected_count = rejected_ids.count()
        valid_rows = rows.join(
            broadcast_if_small(rejected_ids, rejected_count), "series_id", "left_anti"
        )
        store.demand.append(valid_rows, unless_stored=DEMAND_KEY)
    store.record_status("migration", {"series_held_back": rejected_count})
    return rejected_count
