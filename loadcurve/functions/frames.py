"""General DataFrame helpers that keep query plans efficient and robust to data skew."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

# With a few fixed-width key columns per row, this many rows build a hash table of about 50 MB.
BROADCAST_ROW_LIMIT = 500_000
# A task that sorts this many narrow rows and then groups by a high-cardinality key uses ~200 MB.
TASK_ROWS = 500_000


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order``.

    Spark applies the limit in each input partition before the shuffle, so even a hot key sends
    only one row per partition to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .where(col("_position") == 1)
        .drop("_position")
    )


def keep_last(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row in ``order``. Nulls sort first."""
    return keep_first(rows, key, [desc_nulls_last(name) for name in order])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    After ``withColumns`` the optimizer may inline an expression into every later filter and lambda
    that references it, which would parse a file once per use. It never inlines generator output.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if ``df`` has fewer partitions than there are cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )


def divide_if_large(rows: DataFrame, at_most: int, *key: str) -> DataFrame:
    """Repartition by ``key`` into one task per `TASK_ROWS` rows, if that is more tasks than cores.

    ``at_most`` is an upper bound on the row count. By default Spark sizes tasks by compressed
    bytes, while a sort or hash table needs several times that much memory, and it never creates
    more tasks than the session has shuffle partitions.
    """
    num_partitions = math.ceil(at_most / TASK_ROWS)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_partitions, *key) if num_partitions > num_cores else rows
    )


def broadcast_if_small(keys: DataFrame, at_most: int) -> DataFrame:
    """Hint a broadcast join if the row count bound ``at_most`` allows it, else a sort-merge join."""
    return keys.hint("broadcast" if at_most <= BROADCAST_ROW_LIMIT else "merge")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
    salts: int = 4,
) -> DataFrame:
    """Join ``rows``, which may have a hot key, with a ``lookup`` that has one row per key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which a lookup aggregated by the join key does not. Salting on the ``salt_by`` column splits a
    hot key ``salts`` ways, and forces the lookup shuffle that lets Spark split it further.
    """
    salted_rows = rows.withColumn("_salt", pmod(F.hash(salt_by), lit(salts)))
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    if how == "inner":
        # Spark overestimates the size of an aggregate, and might broadcast ``rows`` instead.
        salted_lookup = salted_lookup.hint("merge")
    return salted_rows.join(salted_lookup, [*key, "_salt"], how).drop("_salt")
