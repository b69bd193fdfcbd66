"""Spark session settings for corpus jobs. They are set by the application, never by operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from loadcurve.llm.batches import BATCH_BYTES

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

CORPUS_SETTINGS = {
    # At the default of 64 MB, Arrow buffers use hundreds of megabytes of off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BATCH_BYTES),
    # Delete shuffle files when each query finishes instead of at the next garbage collection.
    _SHUFFLE_CLEANUP_KEY: "true",
}


def corpus_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an entry point to apply any `CORPUS_SETTINGS` missing from its session.

    Shuffle cleanup, if enabled here, is unset after the call. The batch size stays set because the
    result is evaluated lazily.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        missing_keys = [
            key for key in CORPUS_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, CORPUS_SETTINGS[key])
        try:
            return job(spark, *args, **kwargs)
        finally:
            if _SHUFFLE_CLEANUP_KEY in missing_keys:
                spark.conf.unset(_SHUFFLE_CLEANUP_KEY)

    return wrapper
