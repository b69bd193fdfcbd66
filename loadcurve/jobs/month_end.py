"""Month-end compaction, so a store's folder count grows per month rather than per nightly load.

A nightly load adds a small folder to each bucket and leaves earlier ones untouched. Once a month
ends, each of its partitions is compacted into a single folder. No row changes, and daily rows are
kept alongside the monthly rows that supersede them. A late-arriving file fragments a closed month
again, and the next run compacts only the affected partitions.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Collection, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, input_file_name, isnull, xxhash64

from loadcurve.jobs.captured_days import day_index_table, update_day_index
from loadcurve.jobs.parallel import run_concurrently
from loadcurve.operators.month_status import month_status
from loadcurve.storage.store import Store
from loadcurve.storage.table import Table, parse_partition_values

_CLOSINGS_SCHEMA = "table_name string, data_month date, closed_on date, files_before bigint, files_after bigint"


class CompactionMismatchError(RuntimeError):
    """The compacted rows differ from the originals, so the original files remain in use."""


def month_closings_table(store: Store) -> Table:
    """Return the log with one row per closing of a table's month, and file counts before and after."""
    return store.table(
        "month_closings", _CLOSINGS_SCHEMA, sort_by=["table_name", "data_month"]
    )


def _checksum(rows: DataFrame) -> Row:
    """Return the row count and an order-independent sum of row hashes."""
    # xxhash64 skips nulls, so also hash null flags to distinguish which column is null.
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    return rows.agg(count("*"), F.sum(row_hash.cast("decimal(28)"))).first()


def merge_folders(table: Table, **partitions: Collection[object]) -> None:
    """Compact each selected partition that spans several folders into one. Selects all by default.

    The new files are read back and verified against the old ones before replacing them.
    """
    counts = Counter(
        tuple(parse_partition_values(folder).values())
        for folder in table.folders(**partitions)
    )
    fragmented = [values for values, folder_count in counts.items() if folder_count > 1]

    def verify_checksum(old: DataFrame, new: DataFrame) -> None:
        before, after = run_concurrently(
            table.spark, partial(_checksum, old), partial(_checksum, new)
        )
        if before != after:
            raise CompactionMismatchError(
                f"{table.path}: rows and checksum {[*before]} became {[*after]}"
            )

    if fragmented:
        partition_keys = ["/".join(filter(None, values)) for values in fragmented]
        predicate = concat_ws("/", *table.levels()).isin(partition_keys)
        partition_filters = dict(zip(table.levels(), map(set, zip(*fragmented))))
        table.rewrite(
            lambda rows: rows, predicate, check=verify_checksum, **partition_filters
        )


def _count_files(table: Table, months: Collection[dt.date]) -> dict[dt.date, int]:
    files = table.scan(month=months).select("month", input_file_name()).distinct()
    return dict(files.groupBy("month").count().collect())


def _compact_table(
    table: Table, as_of: dt.date, recorded: Collection[tuple]
) -> list[dict]:
    """Compact fragmented or unrecorded months before ``as_of``; return `month_closings_table` rows."""
    table_name = table.path.rpartition("/")[2]
    current_month = str(as_of.replace(day=1))
    folder_counts = Counter(
        tuple(parse_partition_values(folder).items()) for folder in table.folders()
    )
    months = ((dict(partition)["month"], n) for partition, n in folder_counts.items())
    past_months = [
        (dt.date.fromisoformat(month), n)
        for month, n in months
        if month and month < current_month
    ]
    due_months = {
        month
        for month, n in past_months
        if n > 1 or (table_name, month) not in recorded
    }
    if not due_months:
        return []
    before = _count_files(table, due_months)
    merge_folders(table, month=due_months)
    after = _count_files(table, due_months)
    make_record = partial(dict, table_name=table_name, closed_on=as_of)
    return [
        make_record(data_month=m, files_before=before[m], files_after=after[m])
        for m in due_months
    ]


def close_months(
    store: Store, as_of: dt.date, extra_tables: Sequence[Table] = ()
) -> DataFrame:
    """Compact the months before that of ``as_of`` and return the demand table's `month_status`.

    Covers demand, weather and the month-partitioned ``extra_tables``. Files of open months are not
    touched. Whenever a month is closed, fragmented log partitions are compacted too. A month still
    awaiting its corrected file is only reported, because that file arrives weeks later and can be
    fetched at any time.
    """
    closings = month_closings_table(store)
    recorded = set(
        map(tuple, closings.read().select("table_name", "data_month").collect())
    )
    tables = [store.demand, store.weather, *extra_tables]
    results = run_concurrently(
        store.spark, *(partial(_compact_table, t, as_of, recorded) for t in tables)
    )
    if records := [record for table_records in results for record in table_records]:
        closings.append(
            store.spark.createDataFrame(pa.Table.from_pylist(records)).coalesce(1)
        )
        if day_index_table(store).exists():
            update_day_index(store)
        log_tables = store.run_log, store.quarantine, store.acks, day_index_table(store)
        run_concurrently(
            store.spark, *(partial(merge_folders, table) for table in log_tables)
        )
    store.record_status("close", {"as_of": as_of, "months_closed": len(records)})
    return month_status(store.demand_rows(), as_of)
