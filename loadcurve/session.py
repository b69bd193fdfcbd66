"""SparkSession builder with settings tuned for these jobs. Any other session also works."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One area can hold a large share of all readings, which skews the weather join.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A small write can touch hundreds of partitions, which a single task would create serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Each capture row holds a whole file, so the default of 4096 could exhaust task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The reports share their first stages; the default codegen cache is too small to hold them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the cluster."""
    settings = {**SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName("loadcurve").config(map=settings).getOrCreate()
    # Above 32 directories, Spark lists a table in a job with one task per directory. In local mode
    # the driver lists a thousand faster without a job, and more tasks than cores do not help.
    discovery_conf = {
        "threshold": 1000,
        "parallelism": spark.sparkContext.defaultParallelism,
    }
    for name, value in discovery_conf.items():
        if (
            is_local(spark)
            and spark.conf.get(f"{_PARTITION_DISCOVERY_PREFIX}.{name}", None) is None
        ):
            spark.conf.set(f"{_PARTITION_DISCOVERY_PREFIX}.{name}", value)
    return spark


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing to one task per core, unless it is already configured.

    By default Spark starts one task per path, up to 10,000, and a file stream passes it the path
    of every file in a micro-batch.
    """
    conf_key = f"{_PARTITION_DISCOVERY_PREFIX}.parallelism"
    if was_unset := spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(conf_key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
