"""Streaming ingestion from a capture table. For raw files, see `landing`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadcurve.functions.frames import repartition_if_needed
from loadcurve.jobs.loads import LOADS
from loadcurve.storage.store import Store
from loadcurve.streaming.runner import run_stream
from loadcurve.verdicts import worst_exit_code


def run_capture_stream(
    store: Store, feed: str, captures_df: DataFrame, every: str | None = None
) -> int:
    """Run the feed's batch load on each micro-batch and return the most severe exit code.

    The load ranks captures by capture time rather than arrival order, so the resulting tables
    match those of a single batch load.
    """
    exit_codes: set[int] = set()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        exit_codes.add(
            LOADS[feed](store, repartition_if_needed(batch_df, "capture_id")).exit_code
        )

    run_stream(store, feed, captures_df, process_batch, every)
    return worst_exit_code(exit_codes)
