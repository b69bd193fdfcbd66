"""Write batches of already parsed rows to the demand table."""

from __future__ import annotations

from collections import Counter
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, struct, when

from loadcurve.functions.frames import broadcast_if_small
from loadcurve.functions.logic import any_of
from loadcurve.functions.times import month_sequence, in_date_range
from loadcurve.jobs.parallel import run_concurrently
from loadcurve.operators.constraints import MERGE, REPLACE_MONTH, check_batches
from loadcurve.operators.replay import replay_batches
from loadcurve.schemas import SOURCES, TABLES
from loadcurve.storage.scratch import staged
from loadcurve.storage.store import Store
from loadcurve.storage.table import Table, partition_filter
from loadcurve.verdicts import OK, is_accepted


def rejected_batches_table(store: Store) -> Table:
    """Return the table that holds the rows of every rejected batch, with its verdict."""
    schema = f"{TABLES['demand_batches']}, verdict string"
    return store.table("refused_batches", schema, sort_by=["batch_id", "line_no"])


def _count_batches_by_verdict(verdicts: DataFrame, bucket: Column) -> list[Row]:
    """Count batches per verdict and, for accepted batches, per ``target``.

    The result is safe to collect: its size is bounded by the date range, not the data volume.
    """
    target = when(is_accepted(), struct("write_mode", "source", "months"))
    groups = verdicts.groupBy("verdict", target.alias("target")).agg(
        count("*").alias("batches"),
        collect_set(bucket).alias("buckets"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    return groups.collect()


def _get_affected_partitions(groups: list[Row]) -> dict[str, set]:
    """Return the demand table partitions affected by the accepted batches in ``groups``."""
    accepted = [row for row in groups if row.target]
    return {
        "source": {row.target.source for row in accepted},
        "month": {month for row in accepted for month in row.target.months},
        "bucket": {bucket for row in accepted for bucket in row.buckets},
    }


def _affected_rows_filter(groups: list[Row], mode: str, source: str) -> Column:
    """Build a predicate for existing rows that accepted batches of one mode and source can change."""
    groups = [row for row in groups if row.target and row.target[:2] == (mode, source)]
    partition_predicate = partition_filter(**_get_affected_partitions(groups))
    if mode == REPLACE_MONTH:
        return partition_predicate
    return partition_predicate & in_date_range(
        "ts", [d for row in groups for d in (row.first_day, row.last_day)]
    )


def write_batches(
    store: Store, batches: DataFrame, mode: str | None = None
) -> dict[str, int]:
    """Apply the batches that pass `check_batches` in ``batch_id`` order, and quarantine the rest.

    If ``mode`` is given, batches with other write modes are left for another run. Returns the
    number of batches per verdict.
    """
    checked = check_batches(batches)
    if mode is not None:
        checked = checked.where(
            (col("write_mode") == mode) | (col("verdict") == "mixed")
        )
    months = when(is_accepted(), month_sequence("first_day", "last_day"))

    with staged(
        store.spark, checked.withColumn("months", months), "batch-verdicts"
    ) as verdicts:
        groups = _count_batches_by_verdict(verdicts, store.demand.bucket())
        verdict_counts, mode_counts, merge_dates, month_count = (
            Counter(),
            Counter(),
            [],
            0,
        )
        for row in groups:
            verdict_counts[row.verdict] += row.batches
            if target := row.target:
                mode_counts[target.write_mode] += row.batches
                month_count += row.batches * len(target.months)
                merge_dates += (
                    [row.first_day, row.last_day] if target.write_mode == MERGE else []
                )

        is_affected = any_of(
            _affected_rows_filter(groups, *target)
            for target in product(mode_counts, SOURCES)
        )
        accepted = verdicts.where(is_accepted())
        targets = accepted.select(
            "series_id", "source", explode("months").alias("month")
        )
        targets = broadcast_if_small(targets, month_count)
        rejected = broadcast_if_small(
            verdicts.where(~is_accepted()).select("batch_id", "verdict"),
            verdict_counts.total() - verdict_counts[OK],
        )

        def apply_batches(existing: DataFrame) -> DataFrame:
            return replay_batches(
                existing,
                batches,
                accepted,
                mode_counts,
                in_date_range("ts", merge_dates),
            )

        run_concurrently(
            store.spark,
            lambda: store.demand.rewrite(
                apply_batches,
                is_affected,
                [targets],
                **_get_affected_partitions(groups),
            ),
            lambda: rejected_batches_table(store).append(
                batches.join(rejected, "batch_id"),
                unless_stored=["batch_id", "line_no"],
            ),
        )
    store.record_status("batches", verdict_counts)
    return dict(verdict_counts)
