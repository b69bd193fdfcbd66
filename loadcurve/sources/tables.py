"""Read the input tables in a data directory using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from loadcurve.functions.frames import repartition_if_needed
from loadcurve.schemas import TABLES

# Process a backlog in micro-batches of about this size, so an interruption keeps earlier progress.
MICRO_BATCH_BYTES = 2**40
# By default, a file stream ignores files more than a week older than the newest one.
MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_captures(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the captured files of one feed, repartitioning if needed to parallelize parsing."""
    return repartition_if_needed(
        read_table(spark, data_dir, f"{feed}_files"), "capture_id"
    )


def file_stream(
    spark: SparkSession, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader that picks up every file regardless of age."""
    return spark.readStream.options(
        maxFileAge=MAX_FILE_AGE, maxBytesPerTrigger=batch_bytes
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read a table as a stream, processing each Parquet file once."""
    reader = file_stream(spark, batch_bytes).schema(TABLES[name])
    # A file stream requires a directory unless its path is a glob, so pass the table as a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
