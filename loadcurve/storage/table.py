"""A partitioned Parquet table where each write replaces only the affected partition folders::

    <table>/write=<id>/source=daily/month=2026-04-01/bucket=5/part-*.parquet

Partitions are pruned before their paths are passed to Spark, so it never lists unrelated folders.
Writes are committed through `loadcurve.storage.publishing`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, substring_index

from loadcurve.functions.frames import union_all
from loadcurve.functions.logic import all_of, is_true
from loadcurve.functions.times import month_start
from loadcurve.storage.files import Folder, escape_glob, unique_name
from loadcurve.storage.publishing import Manifest, read_latest_manifest, commit_manifest

# Spark's placeholder for a null partition value in a folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_filter(**wanted: Collection[object]) -> Column:
    """Build a predicate on partition columns, e.g. ``source=["daily"], month=[...], bucket=[3]``."""

    def build_predicate(name: str) -> Column:
        non_null_values = [value for value in wanted[name] if value is not None]
        literals = [
            f"DATE '{x}'" if isinstance(x, dt.date) else repr(x)
            for x in non_null_values
        ]
        predicate = expr(f"{name} IN ({', '.join(literals)})" if literals else "false")
        return predicate | isnull(name) if None in wanted[name] else predicate

    return all_of(map(build_predicate, wanted))


def parse_partition_values(folder: str) -> dict[str, str | None]:
    """Parse a folder path into a mapping of partition column to string value or None."""
    segments = (
        segment.partition("=")
        for segment in folder.rpartition("write=")[2].split("/")[1:]
    )
    return {
        name: None if value == _NULL_PARTITION else unquote(value)
        for name, _, value in segments
    }


def _prune_folders(
    folders: Collection[str], partitions: Mapping[str, Collection[object]]
) -> list[str]:
    for name, values in partitions.items():
        allowed_values = {None if value is None else str(value) for value in values}
        folders = [
            folder
            for folder in folders
            if parse_partition_values(folder)[name] in allowed_values
        ]
    return list(folders)


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``. Writes from threads sharing an instance are serialized.

    Attributes:
        schema: The schema as a DDL string. Missing columns are filled with nulls on write.
        partition_by: Partition columns.
        month_of: Date or timestamp column from which the ``month`` partition column is derived.
        bucket_of: Key column that is hashed to derive the ``bucket`` partition column.
        buckets: Number of buckets, fixed permanently by the first write.
        sort_by: Sort order within files, which lets scans skip row groups.
        rebalance: Shuffle before writing to produce well-sized files. Always enabled for bucketed
            tables. Large partitions are still split.
        baseline: Initial rows, served until the first write, which incorporates them.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    month_of: str | None = None
    bucket_of: str | None = None
    buckets: int = 1
    sort_by: Sequence[str] = ()
    rebalance: bool = False
    compression: str = "snappy"
    baseline: DataFrame | None = None
    _writing: Lock = field(default_factory=Lock, init=False, repr=False)

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return self._latest().number > 0

    def levels(self) -> list[str]:
        """Return the partition columns in folder nesting order."""
        derived = {"month": self.month_of, "bucket": self.bucket_of}
        return [*self.partition_by, *filter(derived.get, derived)]

    def folders(self, **partitions: Collection[object]) -> list[str]:
        """Return the active folders, for external Parquet readers. Other data folders may be expired.

        In all methods, ``partitions`` follows `partition_filter` and defaults to all partitions.
        """
        return [
            f"{self.path}/{name}"
            for name in _prune_folders(self._latest().folders, partitions)
        ]

    def scan(self, **partitions: Collection[object]) -> DataFrame:
        """Read the current snapshot, with ``month`` and ``bucket``. Later writes do not affect it."""
        return self._contents(self._latest(), partitions).drop("folder")

    def read(self, **partitions: Collection[object]) -> DataFrame:
        """Like `scan`, but return only the columns in ``schema``."""
        return self.scan(**partitions).selectExpr(*self._columns())

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Like `scan`, but read folders given relative to ``path`` and add a ``folder`` column."""
        if not folders:
            return self._unwritten(self.spark.range(0)).where(lit(False))
        schema = self.schema + (", month date" if self.month_of else "")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{escape_glob(self.path)}/{name}" for name in folders))
        depth = 1 + len(self.levels())
        relative_path = substring_index("_metadata.file_path", "/", -depth - 1)
        return df.withColumn("folder", substring_index(relative_path, "/", depth)).drop(
            "write"
        )

    def bucket(self) -> Column:
        """Return the bucket expression, valid on any DataFrame with the ``bucket_of`` column."""
        return expr(
            f"pmod(hash({self.bucket_of}), {self._latest().buckets or self.buckets})"
        )

    def with_partitions(self, df: DataFrame) -> DataFrame:
        """Add the derived ``month`` and ``bucket`` partition columns, if configured."""
        if self.month_of:
            df = df.withColumn("month", month_start(self.month_of))
        return df.withColumn("bucket", self.bucket()) if self.bucket_of else df

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns in ``schema``, filling missing ones with nulls."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in self._columns().items()
            )
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        where: Column | None = None,
        holding: Sequence[DataFrame] = (),
        check: Callable[[DataFrame, DataFrame], None] | None = None,
        **partitions: Collection[object],
    ) -> int:
        """Replace rows in ``partitions`` that match ``where`` with the result of ``transform``.

        Only folders containing matching rows are rewritten. ``holding`` takes DataFrames of join
        keys and further limits the rewrite to folders where a matching row joins to any of them.
        ``check`` receives the rows of the old and new folders and can raise to abort the commit.
        Returns the number of rows replaced.
        """
        predicate = partition_filter(**partitions) & (True if where is None else where)
        with self._writing:
            manifest, folder_counts = self._latest(), {}
            existing_df = self._contents(
                manifest, partitions if manifest.number else {}
            )
            if manifest.number:
                folder_counts = self._count_per_folder(
                    existing_df.where(predicate), holding
                )
                existing_df = self.read_folders(folder_counts)
            elif self.baseline is not None:
                folder_counts = self._count_per_folder(existing_df.where(predicate), ())
            updated_df = self.conform(
                transform(self.conform(existing_df.where(predicate)))
            )
            new_folders = self._write(
                updated_df.union(self.conform(existing_df.where(~is_true(predicate))))
            )
            if check:
                check(
                    self.conform(existing_df),
                    self.conform(self.read_folders(new_folders)),
                )
            self._publish(
                manifest,
                [*set(manifest.folders).difference(folder_counts), *new_folders],
            )
        return sum(folder_counts.values())

    def replace(self, df: DataFrame, **partitions: Collection[object]) -> None:
        """Overwrite the given partitions with ``df``, or the whole table if none are given."""
        self.rewrite(lambda _: df, **partitions)

    def append(
        self,
        df: DataFrame,
        unless_stored: Sequence[str] = (),
        **partitions: Collection[object],
    ) -> DataFrame:
        """Append ``df`` and return the written rows, including ``month`` and ``bucket``.

        Rows whose ``unless_stored`` key already exists in ``partitions`` are skipped.
        """
        with self._writing:
            manifest, df = self._latest(), self.conform(df)
            if unless_stored:
                existing_df = self._contents(manifest, partitions)
                df = df.join(existing_df, list(unless_stored), "left_anti")
            existing_folders = manifest.folders
            if not manifest.number and self.baseline is not None:
                existing_folders = self._write(self.conform(self.baseline))
            new_folders = self._write(df)
            self._publish(manifest, existing_folders + new_folders)
        return self.read_folders(new_folders).drop("folder")

    def _columns(self) -> dict[str, str]:
        return dict(column.split(maxsplit=1) for column in self.schema.split(","))

    def _contents(
        self, manifest: Manifest, partitions: Mapping[str, Collection]
    ) -> DataFrame:
        if not manifest.number and self.baseline is not None:
            return self._unwritten(self.baseline).where(partition_filter(**partitions))
        return self.read_folders(_prune_folders(manifest.folders, partitions))

    def _unwritten(self, df: DataFrame) -> DataFrame:
        return self.with_partitions(self.conform(df)).withColumn("folder", lit(""))

    def _count_per_folder(
        self, df: DataFrame, holding: Sequence[DataFrame]
    ) -> dict[str, int]:
        counts_df = df.groupBy("folder").count()
        if holding:
            matched_dfs = (
                df.join(keys_df, keys_df.columns, "left_semi") for keys_df in holding
            )
            folders_df = union_all(
                matched_df.select("folder") for matched_df in matched_dfs
            ).distinct()
            counts_df = counts_df.join(folders_df, "folder", "left_semi")
        return {unquote(folder): count for folder, count in counts_df.collect()}

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` to a new folder and return the partition folders created in it."""
        write_dir = f"write={unique_name()}"
        partition_cols = self.levels()
        df = self.with_partitions(df)
        if self.rebalance or self.bucket_of:
            df = df.hint("rebalance", *partition_cols)
        df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        df.write.partitionBy(*partition_cols).parquet(
            f"{self.path}/{write_dir}", compression=self.compression
        )
        return Folder(self.spark, self.path).find(
            "/".join([write_dir, *(f"{x}=*" for x in partition_cols)])
        )

    def _latest(self) -> Manifest:
        return read_latest_manifest(Folder(self.spark, self.path))

    def _publish(self, manifest: Manifest, folders: list[str]) -> None:
        if not manifest.number or sorted(folders) != manifest.folders:
            new_manifest = Manifest(
                manifest.number + 1, sorted(folders), manifest.buckets or self.buckets
            )
            commit_manifest(Folder(self.spark, self.path), new_manifest)
