"""Intermediate table and join helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
    struct,
    xxhash64,
)

from loadcurve.functions.frames import broadcast_if_small
from loadcurve.llm.batches import text_or_empty
from loadcurve.storage.scratch import Workspace

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

# Rows hold megabytes of compressed data, so use small row groups and skip re-encoding.
_LARGE_ROW_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 32 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def settle(df: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """Materialise ``df`` to shared storage to truncate its lineage.

    The data is kept for the lifetime of ``workspace``, or of the application if none is given.
    """
    return (workspace or Workspace(df.sparkSession, "corpus")).store(df)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a table name to be dropped on exit. Spark gets bucketing info only from a catalog."""
    table_name = f"loadcurve_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> DataFrame:
    """Write large rows bucketed by ``key``, so grouping or joining on it needs no shuffle."""
    spark = df.sparkSession
    with _temporary_table(spark) as table_name:
        writer = df.write.bucketBy(num_buckets, key).options(
            path=path, **_LARGE_ROW_OPTIONS
        )
        writer.saveAsTable(table_name, "parquet")
        return spark.table(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a directory written by `write_bucketed`."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add column ``name`` with a contiguous, zero-based row index ordered by ``order_by``.

    Rows are range-partitioned and sorted, and even rows with equal sort keys can be split across
    partitions. Only the partition sizes are collected to the driver.
    """
    partitioned = df.withColumn(name, spark_partition_id()).repartitionByRange(
        *order_by, name
    )
    ordered = partitioned.sortWithinPartitions(*order_by)
    materialised = settle(ordered.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    local_index = col(name) % 2**_ROW_BITS
    sizes = dict(materialised.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offsets_col = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    return materialised.withColumn(name, offsets_col[partition_id] + local_index)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Return a join key that distinguishes documents even if their ids are null or duplicated."""
    doc_id = col("doc_id").cast("bigint")
    text_hash = xxhash64(text_or_empty())
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash")).alias(
        "document"
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` by `document_key` against the ``document`` column of ``excluded``."""
    key_name = unique_column_name(docs, "unwanted")
    keys = settle(excluded.select(col("document").alias(key_name)))
    keys = broadcast_if_small(keys, keys.count())
    return docs.join(keys, document_key() == col(key_name), "left_anti")
